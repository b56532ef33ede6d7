"""Keyword scoring of master rows and the three nested candidate pools.

All rules are narrow column expressions over text views of the master row,
so scoring adds no shuffle: it streams through whatever partitioning the
master table has.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.functions.text import as_text, count_terms, has_any, lower_joined


@dataclass(frozen=True)
class Lexicons:
    """Term lists of the scoring rules; replace any to tune the rules."""

    strong_bio_industry: tuple[str, ...] = lx.STRONG_BIO_INDUSTRY_TERMS
    weak_bio_industry: tuple[str, ...] = lx.WEAK_BIO_INDUSTRY_TERMS
    bio_job: tuple[str, ...] = lx.BIO_JOB_TERMS
    computational_job: tuple[str, ...] = lx.COMPUTATIONAL_JOB_TERMS
    strong_title: tuple[str, ...] = lx.STRONG_TITLE_TERMS
    company_bio: tuple[str, ...] = lx.COMPANY_BIO_TERMS
    company_computational: tuple[str, ...] = lx.COMPANY_COMPUTATIONAL_TERMS
    exclude_title: tuple[str, ...] = lx.EXCLUDE_TITLE_TERMS


@dataclass(frozen=True)
class Weights:
    """Weights of the two scores and the pool thresholds."""

    strong_bio_industry: int = 3
    weak_bio_industry: int = 1
    bio_job: int = 2
    company_bio: int = 1
    strong_title: int = 3
    computational_job: int = 2
    company_computational: int = 1
    biotech_threshold: int = 3
    computational_threshold: int = 3


COUNT_COLUMNS = (
    "strong_bio_industry_count",
    "weak_bio_industry_count",
    "bio_job_count",
    "computational_job_count",
    "strong_title_count",
    "company_bio_count",
    "company_computational_count",
)

# Master and score columns kept in the exported pool tables.
POOL_TABLE_COLUMNS = (
    "job_id", "company_name", "title", "description", "location",
    "formatted_experience_level", "normalized_salary",
    "original_listed_time", "listed_time", "job_posting_url",
    "job_skill_names", "job_industry_names",
    "company_description", "company_industry_names", "company_specialities",
    "biotech_score", "computational_score",
    "strong_bio_industry_count", "weak_bio_industry_count",
    "bio_job_count", "computational_job_count", "strong_title_count",
    "company_bio_count", "company_computational_count",
    "exclude_title",
)


def _ensure_text_columns(df: DataFrame, cols) -> DataFrame:
    missing = [c for c in cols if c not in df.columns]
    return df.withColumns({c: F.lit("") for c in missing}) if missing else df


def text_views(df: DataFrame) -> dict[str, Column]:
    """The four lower-cased views the rules read, nulls as ''."""
    return {
        "_title_view": F.lower(as_text("title")),
        "_job_view": lower_joined(["title", "description", "skills_desc", "job_skill_names"]),
        "_industry_view": F.lower(as_text("job_industry_names")),
        "_company_view": lower_joined(["company_description", "company_industry_names", "company_specialities"]),
    }


def keyword_signals(df: DataFrame, lexicons: Lexicons = Lexicons()) -> DataFrame:
    """Add the seven hit counts and ``exclude_title``.

    Each count is the number of its terms found as substrings of its view
    (each term at most once); absent text columns read as ''.
    """
    df = _ensure_text_columns(
        df,
        ["title", "description", "skills_desc", "job_skill_names", "job_industry_names",
         "company_description", "company_industry_names", "company_specialities"],
    )
    views = df.withColumns(text_views(df))
    t, j, i, c = (F.col(n) for n in ("_title_view", "_job_view", "_industry_view", "_company_view"))
    scored = views.withColumns(
        {
            "strong_bio_industry_count": count_terms(i, lexicons.strong_bio_industry),
            "weak_bio_industry_count": count_terms(i, lexicons.weak_bio_industry),
            "bio_job_count": count_terms(j, lexicons.bio_job),
            "computational_job_count": count_terms(j, lexicons.computational_job),
            "strong_title_count": count_terms(t, lexicons.strong_title),
            "company_bio_count": count_terms(c, lexicons.company_bio),
            "company_computational_count": count_terms(c, lexicons.company_computational),
            "exclude_title": has_any(t, lexicons.exclude_title),
        }
    )
    return scored.drop("_title_view", "_job_view", "_industry_view", "_company_view")


def weighted_scores(df: DataFrame, w: Weights = Weights()) -> DataFrame:
    """Add ``biotech_score`` and ``computational_score``."""
    return df.withColumns(
        {
            "biotech_score": (
                w.strong_bio_industry * F.col("strong_bio_industry_count")
                + w.weak_bio_industry * F.col("weak_bio_industry_count")
                + w.bio_job * F.col("bio_job_count")
                + w.company_bio * F.col("company_bio_count")
            ).cast("int"),
            "computational_score": (
                w.strong_title * F.col("strong_title_count")
                + w.computational_job * F.col("computational_job_count")
                + w.company_computational * F.col("company_computational_count")
            ).cast("int"),
        }
    )


def pool_flags(df: DataFrame, w: Weights = Weights()) -> DataFrame:
    """Mark the nested pools in one pass.

    broad: biotech score at threshold and no excluded title; computational:
    broad and computational score at threshold; core: computational and
    either a strong title term or both a bio and a computational job term.
    """
    broad = (F.col("biotech_score") >= w.biotech_threshold) & ~F.col("exclude_title")
    computational = broad & (F.col("computational_score") >= w.computational_threshold)
    core = computational & (
        (F.col("strong_title_count") >= 1)
        | ((F.col("bio_job_count") >= 1) & (F.col("computational_job_count") >= 1))
    )
    return df.withColumns({"in_broad": broad, "in_computational": computational, "in_core": core})


def score_pools(master: DataFrame, lexicons: Lexicons = Lexicons(), weights: Weights = Weights()) -> DataFrame:
    """Keyword signals, weighted scores and pool flags for every master row."""
    return pool_flags(weighted_scores(keyword_signals(master, lexicons), weights), weights)


def broad_pool(scored: DataFrame) -> DataFrame:
    return scored.where("in_broad")


def computational_pool(scored: DataFrame) -> DataFrame:
    return scored.where("in_computational")


def core_pool(scored: DataFrame) -> DataFrame:
    return scored.where("in_core")


def pool_funnel(scored: DataFrame) -> DataFrame:
    """One row: all rows and the rows in each nested pool."""
    return scored.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("in_broad")).alias("broad_rows"),
        F.count_if(F.col("in_computational")).alias("computational_rows"),
        F.count_if(F.col("in_core")).alias("core_rows"),
    )


def pool_table(scored: DataFrame, flag: str) -> DataFrame:
    """Rows of one pool with the kept master and score columns."""
    keep = [c for c in POOL_TABLE_COLUMNS if c in scored.columns]
    return scored.where(F.col(flag)).select(*keep)


def domain_prefilter(
    postings: DataFrame,
    job_industries: DataFrame,
    industry_ids=lx.DOMAIN_INDUSTRY_IDS,
    keywords=lx.DOMAIN_KEYWORDS,
) -> DataFrame:
    """Postings tagged with a domain industry id, or whose lower-cased title +
    ' ' + description holds a domain keyword.  Repeated rows stay.

    The tagged set is a semi-join input: the distinct job ids carrying one of
    the ids, aggregated before it meets the postings.
    """
    tagged_ids = (
        job_industries.where(F.col("industry_id").isin(list(industry_ids)))
        .select("job_id")
        .distinct()
        .withColumn("tagged", F.lit(True))
    )
    text = lower_joined(["title", "description"])
    return (
        postings.join(tagged_ids, "job_id", "left")
        .withColumns(
            {
                "tagged": F.coalesce(F.col("tagged"), F.lit(False)),
                "keyword_match": has_any(text, [k.lower() for k in keywords]),
            }
        )
        .where(F.col("tagged") | F.col("keyword_match"))
    )
