"""Curation queries: master table, candidate pools, funnel, top lists,
labeling batches and raw-posting audits.

Each query takes the folder holding the raw tables and returns a
DataFrame; :func:`run_curation` is the batch job that writes the master
table, the three pool tables and the reports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.operators import approx, reports, triage
from jobsift.operators.audit import count_distinct_rows, distinct_with_null
from jobsift.operators.enrich import COMBINED_TEXT_FIELDS, build_master
from jobsift.operators.ranking import sequence_rows
from jobsift.plans.sql_terms import sql_any, sql_count, sql_lower_join, sql_text
from jobsift.sources.schemas import MASTER_INPUTS
from jobsift.session import work_path
from jobsift.sources.tables import CSV_NULL, read_csv_export, read_tables, write_single_csv, write_table

BATCH_SIZE = 40


def master_table(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, MASTER_INPUTS)
    return build_master(
        t["postings"], t["companies"], t["company_industries"], t["company_specialities"],
        t["job_skills"], t["skills"], t["job_industries"], t["industries"],
    )


def scored_master(spark: SparkSession, root: str) -> DataFrame:
    return triage.score_pools(master_table(spark, root))


def build_master_table(spark: SparkSession, root: str) -> DataFrame:
    """Postings joined with company fields and rolled-up skill, industry and
    speciality names, plus the combined lower-case text."""
    return master_table(spark, root)


SCORE_COLUMNS = (
    "job_id", "title", *triage.COUNT_COLUMNS, "exclude_title", "biotech_score",
    "computational_score", "in_broad", "in_computational", "in_core",
)


def score_candidate_pools(spark: SparkSession, root: str) -> DataFrame:
    """Seven keyword hit counts, the exclusion flag, two weighted scores and
    the three nested pool flags for every master row."""
    return scored_master(spark, root).select(*SCORE_COLUMNS)


def pool_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Master rows and rows in each nested pool, in one row."""
    return triage.pool_funnel(scored_master(spark, root))


def _top_core(spark: SparkSession, root: str, col: str, k: int) -> DataFrame:
    core = triage.core_pool(scored_master(spark, root))
    return reports.top_values(core, col, col, k, nulls="drop")


def top_core_titles(spark: SparkSession, root: str) -> DataFrame:
    """The 80 most frequent titles among core-pool rows."""
    return _top_core(spark, root, "title", 80)


def top_core_job_industries(spark: SparkSession, root: str) -> DataFrame:
    """The 60 most frequent job industry strings among core-pool rows."""
    return _top_core(spark, root, "job_industry_names", 60)


def top_core_company_industries(spark: SparkSession, root: str) -> DataFrame:
    """The 60 most frequent company industry strings among core-pool rows."""
    return _top_core(spark, root, "company_industry_names", 60)


def approx_top_core_titles(spark: SparkSession, root: str, eps: float = 0.001) -> DataFrame:
    """Approximate top 80 core-pool titles from one frequent-items sketch."""
    core = triage.core_pool(scored_master(spark, root))
    return approx.approx_top(core, "title", 80, eps, "title", "est_count")


def approx_distinct_jobs_per_pool(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct job ids among all master rows and in each pool."""
    scored = scored_master(spark, root)
    est = approx.approx_distinct(
        scored,
        "job_id",
        {
            "all": F.lit(True),
            "broad": F.col("in_broad"),
            "computational": F.col("in_computational"),
            "core": F.col("in_core"),
        },
    )
    return est.select(F.col("subset").alias("pool"), F.col("est").cast("long").alias("est_distinct_jobs"))


def labeling_batches(broad: DataFrame, size: int = BATCH_SIZE) -> DataFrame:
    """Number broad-pool rows by job id, listing time and description (nulls
    first) and cut them into batches of ``size``."""
    ranked = sequence_rows(
        broad.select("job_id", "title", "description", "listed_time"),
        [F.col("job_id").asc(), F.col("listed_time").asc(), F.col("description").asc_nulls_first()],
        rank_col="_rank",
    )
    batch = (F.floor((F.col("_rank") - 1) / size) + 1).cast("long")
    return ranked.select(
        "job_id",
        "title",
        "description",
        batch.alias("batch_number"),
        ((F.col("_rank") - 1) % size + 1).cast("int").alias("row_in_batch"),
        F.concat(F.lit("batch_"), batch.cast("string"), F.lit(".csv")).alias("source_batch_file"),
    )


def prepare_labeling_batches(spark: SparkSession, root: str) -> DataFrame:
    """Broad candidate pool split into numbered labeling batches of 40."""
    return labeling_batches(triage.broad_pool(scored_master(spark, root)))


def write_labeling_batches(batches: DataFrame, out: str, mode: str = "errorifexists") -> None:
    """One folder per batch number, each holding that batch's CSV rows.
    ``mode='overwrite'`` replaces all folders, those of other batches too."""
    (
        batches.repartition("batch_number")
        .write.mode(mode)
        .partitionBy("batch_number")
        .option("partitionOverwriteMode", "static")
        .option("header", True)
        .option("escape", '"')
        .option("nullValue", CSV_NULL)
        .csv(out)
    )


def labeling_batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Write the labeling batches to a fresh working folder, and read back how
    many rows and which job ids each batch's folder holds."""
    out = work_path(spark, "labeling-batches")
    batches = prepare_labeling_batches(spark, root)
    write_labeling_batches(batches, out)
    return read_csv_export(spark, out, batches.schema).groupBy("batch_number").agg(
        F.count(F.lit(1)).alias("rows"), F.min("job_id").alias("first_job_id"), F.max("job_id").alias("last_job_id")
    )


def write_pool_tables(scored: DataFrame, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """One table per candidate pool with the kept master and score columns."""
    paths = {}
    for pool in ("broad", "computational", "core"):
        paths[pool] = f"{out.rstrip('/')}/{pool}_pool"
        write_table(triage.pool_table(scored, f"in_{pool}"), paths[pool], mode=mode)
    return paths


def pool_tables(spark: SparkSession, root: str) -> DataFrame:
    """The rows of the three pool tables, as written, under their pool's name."""
    out = work_path(spark, "pools")
    # The other pools lie within the broad one, so it alone is scored and kept.
    write_table(triage.broad_pool(scored_master(spark, root)), f"{out}/scored")
    paths = write_pool_tables(spark.read.parquet(f"{out}/scored"), out)
    tables = [spark.read.parquet(path).select(F.lit(pool).alias("pool"), "*") for pool, path in paths.items()]
    return reduce(DataFrame.unionByName, tables)


def posting_duplicate_audit(spark: SparkSession, root: str) -> DataFrame:
    """Row count, distinct job ids, surplus rows per job id and exact repeats
    in the raw postings."""
    postings = read_tables(spark, root, ["postings"])["postings"]
    distinct_rows = count_distinct_rows(postings)
    return postings.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_distinct("job_id").alias("distinct_job_ids"),
        distinct_with_null("job_id").alias("_jobs"),
    ).select(
        "total_rows",
        "distinct_job_ids",
        (F.col("total_rows") - F.col("_jobs")).alias("surplus_job_id_rows"),
        (F.col("total_rows") - distinct_rows).cast("long").alias("exact_repeat_rows"),
    )


def listing_time_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct jobs and first/last listing time per UTC calendar month
    of first listing."""
    postings = read_tables(spark, root, ["postings"])["postings"]
    ms = F.col("original_listed_time")
    month = F.date_format(F.timestamp_millis(F.floor(ms).cast("long")), "yyyy-MM")
    return postings.groupBy(month.alias("month")).agg(
        F.count(F.lit(1)).alias("postings_rows"),
        F.count_distinct("job_id").alias("distinct_jobs"),
        F.min(ms).alias("first_ms"),
        F.max(ms).alias("last_ms"),
    )


def run_curation(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: write the master table, the scored master, the three pool
    tables, the funnel and the top lists under ``out``.

    The scored master is written once and every later output reads it, so
    the joins and keyword rules run a single time.
    """
    paths = {name: f"{out.rstrip('/')}/{name}" for name in (
        "master", "scored", "pool_funnel",
        "top_core_titles", "top_core_job_industries", "top_core_company_industries",
    )}
    master = master_table(spark, root)
    write_table(triage.score_pools(master), paths["scored"], mode=mode)
    scored = spark.read.parquet(paths["scored"])
    write_table(scored.drop(*SCORE_COLUMNS[2:]), paths["master"], mode=mode)
    paths |= {f"{pool}_pool": path for pool, path in write_pool_tables(scored, out, mode).items()}
    write_single_csv(triage.pool_funnel(scored), paths["pool_funnel"], mode)
    core = triage.core_pool(scored)
    for col, k, name in (
        ("title", 80, "top_core_titles"),
        ("job_industry_names", 60, "top_core_job_industries"),
        ("company_industry_names", 60, "top_core_company_industries"),
    ):
        write_single_csv(reports.top_values(core, col, col, k, nulls="drop"), paths[name], mode)
    return paths


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.

def _rollup_sql(bridge_sql: str, key: str, value: str, alias: str) -> str:
    return (
        f"SELECT {key}, coalesce(string_agg(DISTINCT {value}, '; ' ORDER BY {value}), '') AS {alias} "
        f"FROM ({bridge_sql}) WHERE {key} IS NOT NULL GROUP BY {key}"
    )


MASTER_TABLE_SQL = f"""
WITH js AS ({_rollup_sql("SELECT b.job_id, s.skill_name FROM job_skills b LEFT JOIN skills s ON b.skill_abr = s.skill_abr", "job_id", "skill_name", "job_skill_names")}),
ji AS ({_rollup_sql("SELECT b.job_id, i.industry_name FROM job_industries b LEFT JOIN industries i ON b.industry_id = i.industry_id", "job_id", "industry_name", "job_industry_names")}),
ci AS ({_rollup_sql("SELECT company_id, industry FROM company_industries", "company_id", "industry", "company_industry_names")}),
cs AS ({_rollup_sql("SELECT company_id, speciality FROM company_specialities", "company_id", "speciality", "company_specialities")}),
m AS (
  SELECT p.job_id, p.company_id, p.company_name, p.title, p.description, p.skills_desc, p.location,
         p.formatted_experience_level, p.min_salary, p.med_salary, p.max_salary, p.pay_period,
         p.normalized_salary, p.remote_allowed, p.original_listed_time, p.listed_time, p.job_posting_url,
         c.name AS company_name_from_company_file, c.description AS company_description,
         c.city AS company_city, c.state AS company_state, c.country AS company_country,
         js.job_skill_names, ji.job_industry_names, ci.company_industry_names, cs.company_specialities
  FROM postings p
  LEFT JOIN js ON p.job_id = js.job_id
  LEFT JOIN ji ON p.job_id = ji.job_id
  LEFT JOIN companies c ON p.company_id = c.company_id
  LEFT JOIN ci ON p.company_id = ci.company_id
  LEFT JOIN cs ON p.company_id = cs.company_id
)
SELECT *, {sql_lower_join(COMBINED_TEXT_FIELDS)} AS combined_text_full FROM m
"""

_VIEWS = {
    "t": f"lower({sql_text('title')})",
    "j": sql_lower_join(["title", "description", "skills_desc", "job_skill_names"]),
    "i": f"lower({sql_text('job_industry_names')})",
    "c": sql_lower_join(["company_description", "company_industry_names", "company_specialities"]),
}

SCORED_MASTER_SQL = f"""
WITH master AS ({MASTER_TABLE_SQL}),
v AS (SELECT job_id, title, job_industry_names, company_industry_names,
             {_VIEWS['t']} AS tv, {_VIEWS['j']} AS jv, {_VIEWS['i']} AS iv, {_VIEWS['c']} AS cv
      FROM master),
counts AS (
  SELECT job_id, title, job_industry_names, company_industry_names,
    {sql_count('iv', lx.STRONG_BIO_INDUSTRY_TERMS)} AS strong_bio_industry_count,
    {sql_count('iv', lx.WEAK_BIO_INDUSTRY_TERMS)} AS weak_bio_industry_count,
    {sql_count('jv', lx.BIO_JOB_TERMS)} AS bio_job_count,
    {sql_count('jv', lx.COMPUTATIONAL_JOB_TERMS)} AS computational_job_count,
    {sql_count('tv', lx.STRONG_TITLE_TERMS)} AS strong_title_count,
    {sql_count('cv', lx.COMPANY_BIO_TERMS)} AS company_bio_count,
    {sql_count('cv', lx.COMPANY_COMPUTATIONAL_TERMS)} AS company_computational_count,
    {sql_any('tv', lx.EXCLUDE_TITLE_TERMS)} AS exclude_title
  FROM v),
scores AS (
  SELECT *,
    3*strong_bio_industry_count + weak_bio_industry_count + 2*bio_job_count + company_bio_count AS biotech_score,
    3*strong_title_count + 2*computational_job_count + company_computational_count AS computational_score
  FROM counts)
SELECT *,
  biotech_score >= 3 AND NOT exclude_title AS in_broad,
  biotech_score >= 3 AND NOT exclude_title AND computational_score >= 3 AS in_computational,
  biotech_score >= 3 AND NOT exclude_title AND computational_score >= 3
    AND (strong_title_count >= 1 OR (bio_job_count >= 1 AND computational_job_count >= 1)) AS in_core
FROM scores
"""

SCORE_CANDIDATE_POOLS_SQL = f"""
SELECT {', '.join(SCORE_COLUMNS)} FROM ({SCORED_MASTER_SQL})
"""

POOL_FUNNEL_SQL = f"""
SELECT count(*) AS total_rows, count_if(in_broad) AS broad_rows,
       count_if(in_computational) AS computational_rows, count_if(in_core) AS core_rows
FROM ({SCORED_MASTER_SQL})
"""


def _top_sql(col: str, k: int) -> str:
    return f"""
SELECT {col}, count, CAST(row_number() OVER (ORDER BY count DESC, {col}) AS INTEGER) AS rank FROM (
  SELECT {col}, count(*) AS count FROM ({SCORED_MASTER_SQL}) WHERE in_core AND {col} IS NOT NULL GROUP BY {col}
) ORDER BY count DESC, {col} LIMIT {k}
"""


TOP_CORE_TITLES_SQL = _top_sql("title", 80)
TOP_CORE_JOB_INDUSTRIES_SQL = _top_sql("job_industry_names", 60)
TOP_CORE_COMPANY_INDUSTRIES_SQL = _top_sql("company_industry_names", 60)

PREPARE_LABELING_BATCHES_SQL = f"""
WITH r AS (
  SELECT job_id, title, description,
         row_number() OVER (ORDER BY job_id, listed_time, description NULLS FIRST) AS rk
  FROM ({SCORED_MASTER_SQL.replace('SELECT job_id, title, job_industry_names, company_industry_names,', 'SELECT job_id, title, description, listed_time, job_industry_names, company_industry_names,')})
  WHERE in_broad)
SELECT job_id, title, description, CAST(floor((rk - 1) / {BATCH_SIZE}) + 1 AS BIGINT) AS batch_number,
       CAST((rk - 1) % {BATCH_SIZE} + 1 AS INTEGER) AS row_in_batch,
       'batch_' || CAST(CAST(floor((rk - 1) / {BATCH_SIZE}) + 1 AS BIGINT) AS VARCHAR) || '.csv' AS source_batch_file
FROM r
"""

LABELING_BATCH_FILES_SQL = f"""
SELECT batch_number, count(*) AS rows, min(job_id) AS first_job_id, max(job_id) AS last_job_id
FROM ({PREPARE_LABELING_BATCHES_SQL}) GROUP BY batch_number
"""

POOL_TABLES_SQL = f"""
WITH scored AS ({SCORED_MASTER_SQL.replace('SELECT job_id, title, job_industry_names, company_industry_names,', 'SELECT *,')}),
pools AS (SELECT unnest(['broad', 'computational', 'core']) AS pool)
SELECT pool, {', '.join(triage.POOL_TABLE_COLUMNS)} FROM scored, pools
WHERE (pool = 'broad' AND in_broad) OR (pool = 'computational' AND in_computational) OR (pool = 'core' AND in_core)
"""

POSTING_DUPLICATE_AUDIT_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT job_id) AS distinct_job_ids,
       count(*) - (count(DISTINCT job_id) + max(CASE WHEN job_id IS NULL THEN 1 ELSE 0 END)) AS surplus_job_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM postings)) AS exact_repeat_rows
FROM postings
"""

LISTING_TIME_COVERAGE_SQL = """
SELECT strftime(make_timestamp(CAST(floor(original_listed_time) AS BIGINT) * 1000), '%Y-%m') AS month,
       count(*) AS postings_rows, count(DISTINCT job_id) AS distinct_jobs,
       min(original_listed_time) AS first_ms, max(original_listed_time) AS last_ms
FROM postings GROUP BY 1
"""
