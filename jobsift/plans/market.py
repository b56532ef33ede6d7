"""Reports on the job market behind the postings: vacancies advertised more
than once, pay by AI integration, and the demand for skill terms over time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.functions.text import model_text, strip_ws
from jobsift.operators import labels
from jobsift.operators.quantiles import group_quantiles
from jobsift.operators.similar_texts import group_similar
from jobsift.plans.labeling import REVIEW_LEVELS_SQL
from jobsift.plans.modeling import model_text_sql
from jobsift.plans.prefilter import DOMAIN_POSTINGS_SQL, filtered_postings
from jobsift.plans.sql_terms import quote
from jobsift.sources.tables import read_table

SKILL_TERMS = {
    "ai_ml": lx.AI_ML_TERMS,
    "data_science": lx.DATA_SCIENCE_TERMS,
    "comp_bio": lx.COMPUTATIONAL_BIO_TERMS,
    "biotech_domain": lx.BIOTECH_DOMAIN_TERMS,
    "tools": lx.TOOLS_FRAMEWORK_TERMS,
}

QUARTILES = {"p25": 0.25, "median": 0.5, "p75": 0.75}


def reposts(postings: DataFrame, percent: int = 80) -> DataFrame:
    """Job texts that were advertised more than once: distinct pairs of job id
    and description whose wording is connected with another's, each with the
    job id under which its group was first listed."""
    texts = postings.groupBy("job_id", "description").agg(F.min("listed_time").alias("first_listed"))
    grouped = group_similar(texts, "description", percent)
    groups = grouped.groupBy("text_group").agg(
        F.min(F.struct("first_listed", "job_id")).alias("_first"), F.count(F.lit(1)).alias("group_size")
    )
    return grouped.join(groups.where("group_size > 1"), "text_group").select(
        "job_id", "description", "first_listed", F.col("_first.job_id").alias("original_job_id"), "group_size"
    )


def repost_groups(spark: SparkSession, root: str) -> DataFrame:
    """Vacancies advertised again with edited text, under the same or another
    job id, so that they aren't counted as separate demand."""
    return reposts(read_table(spark, root, "postings"))


def salary_by_integration_level(spark: SparkSession, root: str) -> DataFrame:
    """Salary quartiles of reviewed jobs per experience level and AI-integration
    level, and each median against that of jobs without AI integration."""
    reviews = read_table(spark, root, "agent_reviews").where("job_id IS NOT NULL")
    latest = labels.clean_labels(labels.keep_last(reviews, "job_id", ["reviewed_at"]))
    level = labels.integration_level(strip_ws("agent_loop_clean_label"), strip_ws("agent_loop_clean_intensity"))
    levels = latest.select("job_id", level.alias("integration_level")).where("integration_level IS NOT NULL")
    posting = F.max(F.struct("listed_time", "normalized_salary", "formatted_experience_level"))
    paid = read_table(spark, root, "postings").groupBy("job_id").agg(posting.alias("_last")).select(
        "job_id", F.col("_last.formatted_experience_level").alias("experience_level"), "_last.normalized_salary"
    )
    return salary_quartiles(paid.join(levels, "job_id"))


def salary_quartiles(jobs: DataFrame) -> DataFrame:
    """Counts, quartiles and ``ratio_to_none`` of ``normalized_salary`` per
    ``experience_level`` and ``integration_level``."""
    keys = ["experience_level", "integration_level"]
    counts = jobs.groupBy(*keys).agg(F.count(F.lit(1)).alias("jobs"), F.count("normalized_salary").alias("paid_jobs"))
    quartiles = group_quantiles(jobs, "normalized_salary", keys, QUARTILES).select(
        *[F.col(k).alias(f"_{k}") for k in keys], *QUARTILES
    )
    rows = counts.join(quartiles, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys], "left")
    none = F.max(F.when(F.col("integration_level") == "None", F.col("median")))
    return rows.withColumn("_none", none.over(Window.partitionBy("experience_level"))).select(
        *keys, "jobs", "paid_jobs", *QUARTILES, F.try_divide("median", "_none").alias("ratio_to_none")
    )


def term_trend(postings: DataFrame, term_lists: dict[str, tuple[str, ...]]) -> DataFrame:
    """Jobs that mention each listed term, per month of first listing (UTC),
    with 0 where none does.  Terms are plain substrings of title and
    description; a job counts once a month however often it was posted."""
    terms = F.array(*[
        F.struct(F.lit(name).alias("term_list"), F.lit(term).alias("term")) for name, listed in term_lists.items() for term in listed
    ])
    month = F.date_format(F.timestamp_millis(F.floor("original_listed_time").cast("long")), "yyyy-MM")
    text = F.array(F.lower(model_text(["title", "description"])))
    found = F.element_at(F.transform(text, lambda v: F.filter(terms, lambda t: v.contains(t["term"]))), 1)
    # The entry without a term stands for the posting itself.
    itself = F.array(F.struct(F.lit(None).cast("string").alias("term_list"), F.lit(None).cast("string").alias("term")))
    mentions = postings.select(month.alias("month"), "job_id", F.inline(F.concat(itself, found))).distinct()
    counts = mentions.groupBy("month", "term_list", "term").agg(F.count("job_id").alias("jobs"))
    months = counts.where("term IS NULL").select("month", F.col("jobs").alias("month_jobs"))
    cells = months.select("month", "month_jobs", F.inline(terms))
    ranks = F.rank().over(Window.partitionBy("month").orderBy(F.desc("jobs"))).cast("long")
    return (
        cells.join(counts.where("term IS NOT NULL"), ["month", "term_list", "term"], "left")
        .withColumn("jobs", F.coalesce("jobs", F.lit(0).cast("long")))
        .select(
            "month", "term_list", "term", "month_jobs", "jobs",
            (F.try_divide("jobs", "month_jobs") * 100).alias("percent"), ranks.alias("month_rank"),
        )
    )


def term_demand_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of domain jobs that mention each AI, data and biotech skill term,
    per listing month."""
    return term_trend(filtered_postings(spark, root), SKILL_TERMS)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.

SALARY_BY_INTEGRATION_LEVEL_SQL = f"""
WITH reviewed AS (
  SELECT job_id, any_value(integration_level) AS integration_level
  FROM ({REVIEW_LEVELS_SQL}) r
  WHERE reviewed_at = (SELECT max(reviewed_at) FROM agent_reviews a WHERE a.job_id = r.job_id) GROUP BY job_id),
posted AS (
  SELECT job_id, normalized_salary AS pay, formatted_experience_level AS experience_level FROM postings
  QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY listed_time DESC, normalized_salary DESC NULLS LAST,
                             formatted_experience_level DESC NULLS LAST) = 1),
cells AS (
  SELECT experience_level, integration_level, count(*) AS jobs, count(pay) AS paid_jobs,
         quantile_cont(pay, 0.25) AS p25, quantile_cont(pay, 0.5) AS median, quantile_cont(pay, 0.75) AS p75
  FROM posted JOIN reviewed USING (job_id) WHERE integration_level IS NOT NULL GROUP BY 1, 2)
SELECT c.*, c.median / nullif(n.median, 0) AS ratio_to_none
FROM cells c LEFT JOIN cells n
  ON n.integration_level = 'None' AND n.experience_level IS NOT DISTINCT FROM c.experience_level
"""

_TERM_ROWS = ", ".join(f"({quote(name)}, {quote(term)})" for name, listed in SKILL_TERMS.items() for term in listed)

TERM_DEMAND_TREND_SQL = f"""
WITH kept AS (
  SELECT DISTINCT strftime(make_timestamp(CAST(floor(original_listed_time) AS BIGINT) * 1000), '%Y-%m') AS month, job_id,
         lower({model_text_sql('title', 'description')}) AS text
  FROM ({DOMAIN_POSTINGS_SQL})),
months AS (SELECT month, count(DISTINCT job_id) AS month_jobs FROM kept GROUP BY 1),
counts AS (
  SELECT month, term_list, term, any_value(month_jobs) AS month_jobs,
         (SELECT count(DISTINCT job_id) FROM kept k WHERE k.month = m.month AND contains(k.text, t.term)) AS jobs
  FROM months m, (VALUES {_TERM_ROWS}) t(term_list, term) GROUP BY 1, 2, 3)
SELECT *, jobs / month_jobs * 100 AS percent, rank() OVER (PARTITION BY month ORDER BY jobs DESC) AS month_rank FROM counts
"""
