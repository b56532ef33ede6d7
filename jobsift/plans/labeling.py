"""Label curation queries: merged labeled batches and their audits, rule-based
correction of agent labels, and the label reports.

Inputs are the raw ``labeled_batches`` rows (one per row of an externally
labeled batch file) and ``agent_reviews`` (the review agent's final label
per posting).  :func:`run_batch_merge`, :func:`run_label_cleaning` and
:func:`run_label_reports` are the batch jobs that write the stage outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.functions.text import OUTER_WHITESPACE, as_text, strip_ws
from jobsift.operators import labels, reports
from jobsift.plans.sql_terms import sql_any
from jobsift.session import work_path
from jobsift.sources.batch_files import batch_records
from jobsift.sources.schemas import BATCH_FILE_RECORDS
from jobsift.sources.tables import MissingTableError, read_table, write_csv, write_single_csv, write_table

# ---------------------------------------------------------------------------
# Labeled batches


def labeled_batch_rows(spark: SparkSession, root: str) -> DataFrame:
    batches = read_table(spark, root, "labeled_batches")
    return batches


def merged_batches(spark: SparkSession, root: str) -> DataFrame:
    return labels.merge_batches(labeled_batch_rows(spark, root))


def merge_labeled_batches(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct job id (nulls as one): the label that comes last
    by file name (as text) and position in the file."""
    return merged_batches(spark, root)


def batch_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows before, surplus job id and agent row id rows, rows after."""
    return labels.duplicate_audit(labeled_batch_rows(spark, root))


def raw_batch_label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows per raw agent label, compared exactly, null as one value."""
    return reports.value_counts(merged_batches(spark, root), "ai_manual_label", "label", nulls="keep")


def batch_confidence_counts(spark: SparkSession, root: str) -> DataFrame:
    """Merged rows per raw agent confidence, compared as exact doubles."""
    return reports.value_counts(merged_batches(spark, root), "ai_confidence", "confidence", nulls="keep")


def top_batch_roles(spark: SparkSession, root: str) -> DataFrame:
    """The 20 most frequent agent roles among merged rows, nulls included."""
    return reports.top_values(merged_batches(spark, root), "ai_role", "role", 20, nulls="keep")


def run_batch_merge(spark: SparkSession, batches: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: audit repeats, keep the last label per posting, write the
    merged table and its label, role and confidence counts under ``out``."""
    if not batches.columns or batches.isEmpty():
        raise MissingTableError("no labeled batch rows to merge")
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("merged", "duplicate_audit", "label_counts", "top_roles", "confidence_counts")}
    write_single_csv(labels.duplicate_audit(batches), paths["duplicate_audit"], mode)
    write_table(labels.merge_batches(batches), paths["merged"], mode=mode)
    merged = spark.read.parquet(paths["merged"])
    write_single_csv(reports.value_counts(merged, "ai_manual_label", "label"), paths["label_counts"], mode)
    write_single_csv(reports.top_values(merged, "ai_role", "role", 20, nulls="keep"), paths["top_roles"], mode)
    write_single_csv(reports.value_counts(merged, "ai_confidence", "confidence"), paths["confidence_counts"], mode)
    return paths


def run_file_merge(spark: SparkSession, files: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: merge batch files (file_name, content) as delivered.  Beside
    the outputs of :func:`run_batch_merge` it writes every record, and the
    unreadable files, which add no rows, with their problem."""
    if files.isEmpty():
        raise MissingTableError("no labeled batch files to merge")
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("records", "unreadable_files", "merged", "duplicate_audit")}
    write_table(batch_records(files, BATCH_FILE_RECORDS), paths["records"], mode=mode)
    read = spark.read.parquet(paths["records"])
    write_csv(read.where("problem IS NOT NULL").select("source_batch_file", "problem"), paths["unreadable_files"], mode)
    records = read.where("problem IS NULL").drop("problem")
    write_single_csv(labels.duplicate_audit(records), paths["duplicate_audit"], mode)
    write_table(labels.merge_batches(records), paths["merged"], mode=mode)
    return paths


def merge_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """The last label per posting among the delivered batch files: files
    ordered by name as text, records by position, unreadable files skipped."""
    paths = run_file_merge(spark, read_table(spark, root, "batch_files"), work_path(spark, "batch-files"))
    return spark.read.parquet(paths["merged"]).select(*BATCH_FILE_RECORDS.names, "source_batch_file")


# ---------------------------------------------------------------------------
# Label correction


def cleaned_reviews(spark: SparkSession, root: str) -> DataFrame:
    return labels.clean_labels(read_table(spark, root, "agent_reviews"))


CLEANED_COLUMNS = (
    "job_id", "title_for_agent", "description_for_agent", "agent_loop_clean_label",
    "agent_loop_clean_intensity", "agent_loop_clean_role", "agent_loop_clean_notes",
    "has_strong_core_evidence", "business_fp_title", "exclude_fp_title",
)


def clean_agent_labels(spark: SparkSession, root: str) -> DataFrame:
    """Agent labels with Core corrected by rule, one row per review row."""
    cleaned = cleaned_reviews(spark, root)
    return cleaned.select(
        "job_id",
        as_text("title_for_agent").alias("title_for_agent"),
        as_text("description_for_agent").alias("description_for_agent"),
        *CLEANED_COLUMNS[3:],
    )


def qc_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows per original and cleaned label, and rows hit by each rule."""
    return labels.qc_audit(cleaned_reviews(spark, root))


def top_clean_roles(spark: SparkSession, root: str) -> DataFrame:
    """The 30 most frequent cleaned roles ('' is a value)."""
    return reports.top_values(cleaned_reviews(spark, root), "agent_loop_clean_role", "role", 30, nulls="keep")


def integration_level(spark: SparkSession, root: str) -> DataFrame:
    """Four-level AI-integration target per cleaned row."""
    cleaned = cleaned_reviews(spark, root)
    label = strip_ws("agent_loop_clean_label")
    intensity = strip_ws("agent_loop_clean_intensity")
    return cleaned.select(
        "job_id",
        label.alias("label"),
        intensity.alias("intensity"),
        labels.integration_level(label, intensity).alias("integration_level"),
    )


EXPORT_COLUMNS = (
    "job_id", "title_for_agent", "description_for_agent", "company_name", "job_industry_names",
    "agent_loop_clean_label", "agent_loop_clean_intensity", "agent_loop_clean_role",
)


def core_rows(cleaned: DataFrame) -> DataFrame:
    """Cleaned rows labeled Core, with the review export columns."""
    return cleaned.where(strip_ws("agent_loop_clean_label") == "Core").select(
        "job_id",
        as_text("title_for_agent").alias("title_for_agent"),
        as_text("description_for_agent").alias("description_for_agent"),
        *EXPORT_COLUMNS[3:],
    )


def core_export(spark: SparkSession, root: str) -> DataFrame:
    """The Core rows written to the review CSV."""
    return core_rows(cleaned_reviews(spark, root))


def run_label_cleaning(spark: SparkSession, reviews: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: correct labels, write the cleaned table and the audit."""
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("cleaned", "qc_audit", "top_clean_roles")}
    write_table(labels.clean_labels(reviews), paths["cleaned"], mode=mode)
    cleaned = spark.read.parquet(paths["cleaned"])
    write_single_csv(labels.qc_audit(cleaned), paths["qc_audit"], mode)
    write_single_csv(
        reports.top_values(cleaned, "agent_loop_clean_role", "role", 30, nulls="keep"), paths["top_clean_roles"], mode
    )
    return paths


# ---------------------------------------------------------------------------
# Label reports


def report_rows(spark: SparkSession, root: str) -> DataFrame:
    return labels.normalize_report_columns(cleaned_reviews(spark, root))


LABEL = "agent_loop_clean_label"
ROLE = "agent_loop_clean_role"
INTENSITY = "agent_loop_clean_intensity"
CONFIDENCE = "agent_loop_confidence"
REVIEW = "agent_loop_needs_human_review"


def _is(label: str):
    return F.col(LABEL) == label


REPORT_BUILDERS = {
    "label_distribution": lambda rows: reports.distribution(rows, LABEL, "label"),
    "intensity_distribution": lambda rows: reports.distribution(rows, INTENSITY, "intensity"),
    "role_distribution": lambda rows: reports.distribution(rows, ROLE, "role"),
    "confidence_distribution": lambda rows: reports.distribution(rows, CONFIDENCE, "confidence"),
    "review_flag_distribution": lambda rows: reports.distribution(rows, REVIEW, "needs_human_review"),
    "core_role_distribution": lambda rows: reports.subset_shares(
        rows, _is("Core"), ROLE, "core_role", "percent_of_core"
    ),
    "adjacent_role_distribution": lambda rows: reports.subset_shares(
        rows, _is("Adjacent"), ROLE, "adjacent_role", "percent_of_adjacent"
    ),
    "core_company_distribution": lambda rows: reports.subset_shares(
        rows, _is("Core"), as_text("company_name"), "company_name", "percent_of_core"
    ),
    "core_industry_distribution": lambda rows: reports.subset_shares(
        rows, _is("Core"), as_text("job_industry_names"), "job_industry_names", "percent_of_core"
    ),
    "core_title_counts": lambda rows: reports.value_counts(
        rows.where(_is("Core")), as_text("title_for_agent"), "title"
    ),
    "label_by_confidence": lambda rows: reports.crosstab_long(rows, LABEL, CONFIDENCE, "label", "confidence"),
    "label_by_intensity": lambda rows: reports.crosstab_long(rows, LABEL, INTENSITY, "label", "intensity"),
    "core_role_by_intensity": lambda rows: reports.crosstab_long(
        rows.where(_is("Core")), ROLE, INTENSITY, "core_role", "intensity"
    ),
}


def label_report_tables(rows: DataFrame) -> dict[str, DataFrame]:
    """The thirteen label report tables over normalised cleaned rows."""
    return {name: build(rows) for name, build in REPORT_BUILDERS.items()}


def _report(name: str):
    def query(spark: SparkSession, root: str) -> DataFrame:
        return REPORT_BUILDERS[name](report_rows(spark, root))

    return query


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of all cleaned rows per cleaned label."""
    return _report("label_distribution")(spark, root)


def intensity_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of all cleaned rows per cleaned intensity."""
    return _report("intensity_distribution")(spark, root)


def role_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of all cleaned rows per cleaned role."""
    return _report("role_distribution")(spark, root)


def confidence_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of all cleaned rows per agent confidence."""
    return _report("confidence_distribution")(spark, root)


def review_flag_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Count and percent of all cleaned rows per human-review flag."""
    return _report("review_flag_distribution")(spark, root)


def core_role_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares per role among Core rows."""
    return _report("core_role_distribution")(spark, root)


def adjacent_role_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares per role among Adjacent rows."""
    return _report("adjacent_role_distribution")(spark, root)


def core_company_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares per company name among Core rows."""
    return _report("core_company_distribution")(spark, root)


def core_industry_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Counts and shares per job industry string among Core rows."""
    return _report("core_industry_distribution")(spark, root)


def core_title_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per title among Core rows."""
    return _report("core_title_counts")(spark, root)


def label_by_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled label by confidence cross-tabulation with margins."""
    return _report("label_by_confidence")(spark, root)


def label_by_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled label by intensity cross-tabulation with margins."""
    return _report("label_by_intensity")(spark, root)


def core_role_by_intensity(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled Core role by intensity cross-tabulation with margins."""
    return _report("core_role_by_intensity")(spark, root)


def write_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Total, count and share of each label, and the ten most frequent Core
    roles with their share of Core rows."""
    cleaned = cleaned_reviews(spark, root).select(
        strip_ws(as_text(LABEL)).alias(LABEL), strip_ws(as_text(ROLE)).alias(ROLE)
    )
    return reports.label_summary(cleaned, LABEL, ROLE, lx.RELEVANCE_LABELS)


def summary_text(summary: DataFrame) -> DataFrame:
    """The summary as lines of text, one row per line, in report order."""
    line = (
        F.when(F.col("item") == "total", F.format_string("Postings: %,d", F.col("count")))
        .when(F.col("item") == "label", F.format_string("%s: %,d (%.1f%%)", "name", "count", "percent"))
        .otherwise(F.format_string("Core role %s: %,d (%.1f%% of Core)", "name", "count", "percent"))
    )
    return summary.select(line.alias("value"))


def run_label_reports(spark: SparkSession, cleaned: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: write the thirteen report tables, the Core export and the
    text summary under ``out``."""
    rows = labels.normalize_report_columns(cleaned)
    paths = {}
    for name, table in label_report_tables(rows).items():
        paths[name] = f"{out.rstrip('/')}/{name}"
        write_single_csv(table, paths[name], mode)
    paths["core_export"] = f"{out.rstrip('/')}/core_export"
    write_csv(core_rows(cleaned), paths["core_export"], mode)
    paths["summary"] = f"{out.rstrip('/')}/summary"
    summary = reports.label_summary(
        cleaned.select(strip_ws(as_text(LABEL)).alias(LABEL), strip_ws(as_text(ROLE)).alias(ROLE)),
        LABEL, ROLE, lx.RELEVANCE_LABELS,
    )
    summary_text(summary).coalesce(1).write.mode(mode).text(paths["summary"])
    return paths


def analyze_final_labels(spark: SparkSession, root: str) -> DataFrame:
    """Write every label report and the Core export to a fresh folder under
    the shared working folder; returns one row per written output with its
    path and row count."""
    out = work_path(spark, "label-reports")
    # Cleaned once: every report reads the written table.
    write_table(cleaned_reviews(spark, root), f"{out}/cleaned")
    paths = run_label_reports(spark, spark.read.parquet(f"{out}/cleaned"), out)
    manifest = []
    for name, path in paths.items():
        if name == "summary":
            n = spark.read.text(path).count()
        else:
            n = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(path).count()
        manifest.append((name, path, n))
    return spark.createDataFrame(manifest, "output STRING, path STRING, rows BIGINT")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.

MERGED_BATCHES_SQL = """
SELECT source_batch_file, row_in_file, job_id, agent_row_id, ai_manual_label, ai_role, ai_confidence, labeled_at
FROM (SELECT *, row_number() OVER (PARTITION BY job_id ORDER BY source_batch_file DESC, row_in_file DESC) AS rn
      FROM labeled_batches)
WHERE rn = 1
"""

MERGE_LABELED_BATCHES_SQL = MERGED_BATCHES_SQL

BATCH_DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS rows_before,
       count(*) - (count(DISTINCT job_id) + max(CASE WHEN job_id IS NULL THEN 1 ELSE 0 END)) AS surplus_job_id_rows,
       count(*) - (count(DISTINCT agent_row_id) + max(CASE WHEN agent_row_id IS NULL THEN 1 ELSE 0 END)) AS surplus_agent_row_id_rows,
       count(DISTINCT job_id) + max(CASE WHEN job_id IS NULL THEN 1 ELSE 0 END) AS rows_after
FROM labeled_batches
"""

RAW_BATCH_LABEL_COUNTS_SQL = f"""
SELECT ai_manual_label AS label, count(*) AS count FROM ({MERGED_BATCHES_SQL}) GROUP BY 1
"""

BATCH_CONFIDENCE_COUNTS_SQL = f"""
SELECT ai_confidence AS confidence, count(*) AS count FROM ({MERGED_BATCHES_SQL}) GROUP BY 1
"""

TOP_BATCH_ROLES_SQL = f"""
SELECT role, count, CAST(row_number() OVER (ORDER BY count DESC, role NULLS FIRST) AS INTEGER) AS rank
FROM (SELECT ai_role AS role, count(*) AS count FROM ({MERGED_BATCHES_SQL}) GROUP BY 1)
ORDER BY count DESC, role NULLS FIRST LIMIT 20
"""

_TITLE_VIEW = "(' ' || lower(coalesce(title_for_agent, '')) || ' ')"
_TEXT_VIEW = "(' ' || lower(coalesce(title_for_agent, '') || ' ' || coalesce(description_for_agent, '')) || ' ')"

CLEANED_SQL = f"""
SELECT *,
  CASE WHEN exclude_rule_hit THEN 'Exclude' WHEN business_rule_hit THEN 'Company-context only' ELSE _orig_label END
    AS agent_loop_clean_label,
  CASE WHEN exclude_rule_hit OR business_rule_hit THEN '0' ELSE _intensity END AS agent_loop_clean_intensity,
  CASE WHEN exclude_rule_hit THEN 'Exclude' WHEN business_rule_hit THEN 'Company-context only' ELSE _role END
    AS agent_loop_clean_role,
  CASE WHEN exclude_rule_hit THEN '{labels.EXCLUDE_NOTE}' WHEN business_rule_hit THEN '{labels.BUSINESS_NOTE}'
       ELSE _reason END AS agent_loop_clean_notes
FROM (
  SELECT *,
    _orig_label = 'Core' AND NOT has_strong_core_evidence AND exclude_fp_title AS exclude_rule_hit,
    _orig_label = 'Core' AND NOT has_strong_core_evidence AND business_fp_title AS business_rule_hit
  FROM (
    SELECT *,
      coalesce(agent_loop_final_label, '') AS _orig_label,
      regexp_replace(coalesce(agent_loop_final_intensity, ''), '\\.0$', '') AS _intensity,
      coalesce(agent_loop_final_role, '') AS _role,
      coalesce(qc_decision_reason, '') AS _reason,
      {sql_any(_TEXT_VIEW, lx.STRONG_CORE_TERMS)} AS has_strong_core_evidence,
      {sql_any(_TITLE_VIEW, lx.BUSINESS_TITLE_TERMS)} AS business_fp_title,
      {sql_any(_TITLE_VIEW, lx.EXCLUDE_ROLE_TITLE_TERMS)} AS exclude_fp_title
    FROM agent_reviews))
"""

CLEAN_AGENT_LABELS_SQL = f"""
SELECT job_id, coalesce(title_for_agent, '') AS title_for_agent,
       coalesce(description_for_agent, '') AS description_for_agent, agent_loop_clean_label,
       agent_loop_clean_intensity, agent_loop_clean_role, agent_loop_clean_notes,
       has_strong_core_evidence, business_fp_title, exclude_fp_title
FROM ({CLEANED_SQL})
"""

QC_AUDIT_SQL = f"""
SELECT _orig_label AS original_label, agent_loop_clean_label AS clean_label, count(*) AS rows,
       count_if(business_rule_hit) AS business_rule_rows, count_if(exclude_rule_hit) AS exclude_rule_rows
FROM ({CLEANED_SQL}) GROUP BY 1, 2
"""

TOP_CLEAN_ROLES_SQL = f"""
SELECT role, count, CAST(row_number() OVER (ORDER BY count DESC, role) AS INTEGER) AS rank
FROM (SELECT agent_loop_clean_role AS role, count(*) AS count FROM ({CLEANED_SQL}) GROUP BY 1)
ORDER BY count DESC, role LIMIT 30
"""


def _strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '{OUTER_WHITESPACE}', '', 'g')"


REVIEW_LEVELS_SQL = f"""
SELECT job_id, reviewed_at, label, intensity,
  CASE WHEN label IN ('Exclude', 'Company-context only') THEN 'None'
       WHEN label = 'Adjacent' THEN CASE WHEN coalesce(try_cast(intensity AS DOUBLE), 0) <= 1 THEN 'Low' ELSE 'Moderate' END
       WHEN label = 'Core' THEN CASE WHEN coalesce(try_cast(intensity AS DOUBLE), 0) <= 1 THEN 'Moderate' ELSE 'High' END
  END AS integration_level
FROM (SELECT job_id, reviewed_at, {_strip_sql('agent_loop_clean_label')} AS label,
             {_strip_sql('agent_loop_clean_intensity')} AS intensity FROM ({CLEANED_SQL}))
"""

INTEGRATION_LEVEL_SQL = f"SELECT job_id, label, intensity, integration_level FROM ({REVIEW_LEVELS_SQL})"

CORE_EXPORT_SQL = f"""
SELECT job_id, coalesce(title_for_agent, '') AS title_for_agent, coalesce(description_for_agent, '') AS description_for_agent,
       company_name, job_industry_names, agent_loop_clean_label, agent_loop_clean_intensity, agent_loop_clean_role
FROM ({CLEANED_SQL}) WHERE {_strip_sql('agent_loop_clean_label')} = 'Core'
"""

REPORT_ROWS_SQL = f"""
SELECT title_for_agent, company_name, job_industry_names,
  {_strip_sql("coalesce(agent_loop_clean_label, '')")} AS lbl,
  {_strip_sql("coalesce(agent_loop_clean_role, '')")} AS role,
  CASE WHEN {_strip_sql("coalesce(agent_loop_clean_intensity, '')")} IN ('0.0', '1.0', '2.0', '3.0')
       THEN substr({_strip_sql("coalesce(agent_loop_clean_intensity, '')")}, 1, 1)
       ELSE {_strip_sql("coalesce(agent_loop_clean_intensity, '')")} END AS intensity,
  {_strip_sql("coalesce(agent_loop_confidence, '')")} AS confidence,
  {_strip_sql("coalesce(agent_loop_needs_human_review, '')")} AS review
FROM ({CLEANED_SQL})
"""


def _dist_sql(expr: str, alias: str, where: str = "TRUE", pct: str = "percent") -> str:
    return f"""
SELECT {alias}, count, count / (SELECT count(*) FROM ({REPORT_ROWS_SQL}) WHERE {where}) * 100.0 AS {pct}
FROM (SELECT {expr} AS {alias}, count(*) AS count FROM ({REPORT_ROWS_SQL}) WHERE {where} GROUP BY 1)
"""


LABEL_DISTRIBUTION_SQL = _dist_sql("lbl", "label")
INTENSITY_DISTRIBUTION_SQL = _dist_sql("intensity", "intensity")
ROLE_DISTRIBUTION_SQL = _dist_sql("role", "role")
CONFIDENCE_DISTRIBUTION_SQL = _dist_sql("confidence", "confidence")
REVIEW_FLAG_DISTRIBUTION_SQL = _dist_sql("review", "needs_human_review")
CORE_ROLE_DISTRIBUTION_SQL = _dist_sql("role", "core_role", "lbl = 'Core'", "percent_of_core")
ADJACENT_ROLE_DISTRIBUTION_SQL = _dist_sql("role", "adjacent_role", "lbl = 'Adjacent'", "percent_of_adjacent")
CORE_COMPANY_DISTRIBUTION_SQL = _dist_sql("coalesce(company_name, '')", "company_name", "lbl = 'Core'", "percent_of_core")
CORE_INDUSTRY_DISTRIBUTION_SQL = _dist_sql(
    "coalesce(job_industry_names, '')", "job_industry_names", "lbl = 'Core'", "percent_of_core"
)
CORE_TITLE_COUNTS_SQL = f"""
SELECT coalesce(title_for_agent, '') AS title, count(*) AS count FROM ({REPORT_ROWS_SQL}) WHERE lbl = 'Core' GROUP BY 1
"""


def _crosstab_sql(row: str, col: str, row_alias: str, col_alias: str, where: str = "TRUE") -> str:
    src = f"(SELECT {row} AS r, {col} AS c FROM ({REPORT_ROWS_SQL}) WHERE {where})"
    return f"""
WITH s AS {src},
cells AS (
  SELECT rv.r AS {row_alias}, cv.c AS {col_alias}, count(s.r) AS count
  FROM (SELECT DISTINCT r FROM s) rv, (SELECT DISTINCT c FROM s) cv
  LEFT JOIN s ON s.r = rv.r AND s.c = cv.c
  GROUP BY 1, 2)
SELECT * FROM cells
UNION ALL SELECT r, 'All', count(*) FROM s GROUP BY r
UNION ALL SELECT 'All', c, count(*) FROM s GROUP BY c
UNION ALL SELECT 'All', 'All', count(*) FROM s
"""


LABEL_BY_CONFIDENCE_SQL = _crosstab_sql("lbl", "confidence", "label", "confidence")
LABEL_BY_INTENSITY_SQL = _crosstab_sql("lbl", "intensity", "label", "intensity")
CORE_ROLE_BY_INTENSITY_SQL = _crosstab_sql("role", "intensity", "core_role", "intensity", "lbl = 'Core'")

WRITE_SUMMARY_REPORT_SQL = f"""
WITH s AS (SELECT lbl, role FROM ({REPORT_ROWS_SQL})),
n AS (SELECT count(*) AS n FROM s),
core AS (SELECT count(*) AS n FROM s WHERE lbl = 'Core'),
labels AS (SELECT * FROM (VALUES ('Core'), ('Adjacent'), ('Company-context only'), ('Exclude')) t(name))
SELECT 'label' AS item, labels.name, count(s.lbl) AS count, count(s.lbl) / (SELECT n FROM n) * 100.0 AS percent
FROM labels LEFT JOIN s ON s.lbl = labels.name GROUP BY labels.name
UNION ALL
SELECT 'core_role', role, count, count / (SELECT n FROM core) * 100.0 FROM (
  SELECT role, count(*) AS count FROM s WHERE lbl = 'Core' GROUP BY role ORDER BY count DESC, role LIMIT 10)
UNION ALL
SELECT 'total', '', (SELECT n FROM n), 100.0
"""
