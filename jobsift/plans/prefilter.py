"""Rule-classified domain pool: postings kept by industry tag or domain
keyword, then labelled by first-match keyword rules on two axes
(scientific capability and work role), with mention flags and a count of
the regulatory terms IND and NDA.

The category rules are ordered (the first matching rule wins) and can be
replaced by passing other rule lists; the defaults below are deliberately
conservative keyword sets.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions.text import IND_NDA_PATTERN, as_text, count_occurrences, first_match, joined, lower_joined
from jobsift.operators import reports, triage
from jobsift.sources.tables import read_table

# Seven scientific-capability categories in priority order, each with a
# case-insensitive regex over lower-cased title + description.
TAXONOMY_RULES: tuple[tuple[str, str], ...] = (
    ("AI/ML & TechBio", r"\b(machine learning|deep learning|artificial intelligence|generative ai|llms?|neural networks?|nlp|natural language processing|computer vision|techbio)\b"),
    ("Functional Genomics & Multi-omics", r"\b(genomics?|multi-?omics?|proteomics?|transcriptomics?|metabolomics?|single[- ]cell|rna-seq|sequencing)\b"),
    ("Cell/Gene & Genome Editing Therapies", r"\b(cell therapy|gene therapy|crispr|genome editing|gene editing|car-t|aav|viral vector)\b"),
    ("Engineering Biology & Synthetic Biology", r"\b(synthetic biology|metabolic engineering|strain engineering|protein engineering|directed evolution|engineering biology)\b"),
    ("Computational Biology & Digital Biotech", r"\b(computational biology|bioinformatics?|cheminformatics|computational chemistry|molecular modeling|systems biology|digital health)\b"),
    ("RNA & Nucleic Acid Technologies", r"\b(mrna|sirna|rnai|antisense|oligonucleotides?|nucleic acids?|rna therapeutics?|lipid nanoparticles?)\b"),
    ("Advanced Biomanufacturing & Deep Biotech", r"\b(biomanufacturing|bioprocess(ing)?|fermentation|upstream|downstream|cgmp|gmp|cell culture|bioreactors?)\b"),
)
TAXONOMY_FALLBACK = "General Biotech / Other"

# Seven work-role categories in priority order.
WORK_ROLE_RULES: tuple[tuple[str, str], ...] = (
    ("Biomanufacturing & process operations", r"\b(manufacturing|production|process engineer|operator|technician|validation|quality control|qc|qa|quality assurance|supply chain)\b"),
    ("Clinical development & medical affairs", r"\b(clinical|medical affairs|medical science liaison|pharmacovigilance|regulatory affairs|trial|patient safety)\b"),
    ("Data science & computational biology", r"\b(data scientist|data science|bioinformatics?|biostatistic\w*|statistical programmer|computational|machine learning|analytics)\b"),
    ("Technology & software engineering", r"\b(software|developer|engineer|devops|cloud|it support|information technology|systems administrator)\b"),
    ("Oversight/governance & leadership", r"\b(director|vice president|vp|head of|chief|compliance|governance|audit)\b"),
    ("Commercialization & business strategy", r"\b(sales|marketing|business development|commercial|account manager|market access|strategy|finance|pricing)\b"),
    ("Research & discovery", r"\b(scientist|research|discovery|laboratory|lab|postdoc\w*|assay|biologist|chemist)\b"),
)
WORK_ROLE_FALLBACK = "Other / Unclassified"

# Mention flags: case-insensitive, word-bounded regexes.
AI_ML_MENTION = r"(?i)\b(machine learning|artificial intelligence|deep learning|generative ai|llms?|large language models?|neural networks?|nlp|natural language processing|computer vision|ai/ml)\b"
PYTHON_MENTION = r"(?i)\bpython\b"
SAS_MENTION = r"(?i)\bsas\b"

POOL_COLUMNS = (
    "job_id", "title", "company_name", "location", "formatted_experience_level",
    "min_salary", "med_salary", "max_salary", "normalized_salary", "pay_period", "remote_allowed",
)


def posting_text(lower: bool = True) -> Column:
    cols = ["title", "description"]
    return lower_joined(cols) if lower else joined(cols)


def classify(
    postings: DataFrame,
    taxonomy_rules: Sequence[tuple[str, str]] = TAXONOMY_RULES,
    work_role_rules: Sequence[tuple[str, str]] = WORK_ROLE_RULES,
) -> DataFrame:
    """Add both category columns, the mention flags and the IND/NDA count.

    The capability category reads title and description together; the work
    role is decided by the title when a rule matches it, else by the
    description.
    """
    lower = posting_text(True)
    raw = posting_text(False)
    return postings.withColumns(
        {
            "taxonomy_category": first_match(lower, taxonomy_rules, TAXONOMY_FALLBACK),
            "wrc_category": F.coalesce(
                first_match(F.lower(as_text("title")), work_role_rules, None),
                first_match(F.lower(as_text("description")), work_role_rules, WORK_ROLE_FALLBACK),
            ),
            "ai_ml_mention": raw.rlike(AI_ML_MENTION),
            "python_mention": raw.rlike(PYTHON_MENTION),
            "sas_mention": raw.rlike(SAS_MENTION),
            "ind_nda_hits": count_occurrences(raw, IND_NDA_PATTERN),
        }
    )


def filtered_postings(spark: SparkSession, root: str) -> DataFrame:
    postings = read_table(spark, root, "postings")
    job_industries = read_table(spark, root, "job_industries")
    return triage.domain_prefilter(postings, job_industries)


def domain_prefilter(spark: SparkSession, root: str) -> DataFrame:
    """Postings tagged with a biotech or pharma industry id, or mentioning a
    domain keyword in title or description."""
    return filtered_postings(spark, root).select("job_id", "title", "tagged", "keyword_match")


def ind_nda_count(spark: SparkSession, root: str) -> DataFrame:
    """Occurrences of the whole upper-case words IND and NDA per posting."""
    postings = read_table(spark, root, "postings")
    return postings.select("job_id", count_occurrences(posting_text(False), IND_NDA_PATTERN).alias("ind_nda_hits"))


def mention_flags(spark: SparkSession, root: str) -> DataFrame:
    """AI/ML, Python and SAS mention flags per posting (word-bounded, so
    'Kansas' is not a SAS mention)."""
    postings = read_table(spark, root, "postings")
    raw = posting_text(False)
    return postings.select(
        "job_id",
        raw.rlike(AI_ML_MENTION).alias("ai_ml_mention"),
        raw.rlike(PYTHON_MENTION).alias("python_mention"),
        raw.rlike(SAS_MENTION).alias("sas_mention"),
    )


def rule_classified_pool(spark: SparkSession, root: str) -> DataFrame:
    """The filtered pool with categories, flags, IND/NDA count and text."""
    pool = classify(filtered_postings(spark, root))
    return pool.select(
        *POOL_COLUMNS, "taxonomy_category", "wrc_category", "ai_ml_mention", "python_mention",
        "sas_mention", "ind_nda_hits", "description",
    )


def taxonomy_category(spark: SparkSession, root: str) -> DataFrame:
    """Capability category of each filtered posting."""
    return classify(filtered_postings(spark, root)).select("job_id", "title", "taxonomy_category")


def work_role_category(spark: SparkSession, root: str) -> DataFrame:
    """Work-role category of each filtered posting."""
    return classify(filtered_postings(spark, root)).select("job_id", "title", "wrc_category")


def taxonomy_by_work_role(spark: SparkSession, root: str) -> DataFrame:
    """Capability category by work-role category, zero-filled, with margins."""
    pool = classify(filtered_postings(spark, root))
    return reports.crosstab_long(pool, "taxonomy_category", "wrc_category", "taxonomy_category", "wrc_category")


def category_shares(spark: SparkSession, root: str) -> DataFrame:
    """Share of filtered postings in each category of both axes, including
    the fallbacks, to check how much the keyword rules leave unclassified."""
    pool = classify(filtered_postings(spark, root))
    tax = reports.distribution(pool, "taxonomy_category", "category").withColumn("axis", F.lit("taxonomy"))
    role = reports.distribution(pool, "wrc_category", "category").withColumn("axis", F.lit("work_role"))
    return tax.unionByName(role).select("axis", "category", "count", "percent")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB)

_KEYWORDS_SQL = " OR ".join(
    f"contains(lower(coalesce(title, '') || ' ' || coalesce(description, '')), '{k}')"
    for k in ("biotech", "genomic", "crispr", "gene therapy", "cell therapy", "bioinformatic", "synthetic biology",
              "biomanufacturing", "molecular biology", "life science", "pharma", "clinical trial", "biopharma",
              "proteomic", "multi-omic", "rna therapeutic", "mrna", "nucleic acid", "drug discovery", "biologics",
              "gmp", "genome editing")
)

DOMAIN_POSTINGS_SQL = f"""
SELECT * FROM (
  SELECT p.*, p.job_id IN (SELECT job_id FROM job_industries WHERE industry_id IN (12, 3238, 15)) AS tagged,
         ({_KEYWORDS_SQL}) AS keyword_match
  FROM postings p)
WHERE tagged OR keyword_match
"""

DOMAIN_PREFILTER_SQL = f"SELECT job_id, title, tagged, keyword_match FROM ({DOMAIN_POSTINGS_SQL})"

IND_NDA_COUNT_SQL = r"""
SELECT job_id, CAST(len(regexp_extract_all(
         ' ' || regexp_replace(coalesce(title, '') || ' ' || coalesce(description, ''), '([^\p{L}\p{N}_])', '\1\1', 'g') || ' ',
         '[^\p{L}\p{N}_](IND|NDA)[^\p{L}\p{N}_]')) AS INTEGER) AS ind_nda_hits
FROM postings
"""
