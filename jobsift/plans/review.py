"""Checks of labels and models against the data they came from: what was
never labeled, which labels look wrong, whether stated confidence means
anything, and how the models do on later postings and on the whole archive.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.functions.text import strip_ws
from jobsift.ml import evaluation, models
from jobsift.operators import labels, triage
from jobsift.operators.ranking import sequence_rows
from jobsift.plans import modeling
from jobsift.plans.curation import SCORED_MASTER_SQL, scored_master
from jobsift.plans.labeling import CLEANED_SQL, MERGED_BATCHES_SQL, merged_batches
from jobsift.plans.prefilter import filtered_postings
from jobsift.plans.sql_terms import quote
from jobsift.session import work_path
from jobsift.sources.tables import read_table, write_single_csv, write_table

# Postings first listed from this moment on test the classifier.
HOLDOUT_FROM = "2024-04-01 00:00:00"


def _valid(label: str):
    return strip_ws(label).isin(list(lx.RELEVANCE_LABELS))


# ---------------------------------------------------------------------------
# Labels


def run_labeling_check(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: write each broad-pool job with its state ('labeled', or where
    its label was lost) and the number of jobs per state."""
    jobs = triage.broad_pool(scored_master(spark, root)).where("job_id IS NOT NULL").select("job_id").distinct()
    reviews = labels.clean_labels(read_table(spark, root, "agent_reviews"))
    reviewed = reviews.groupBy("job_id").agg(F.max(_valid("agent_loop_clean_label")).alias("labeled"))
    batched = read_table(spark, root, "labeled_batches").select("job_id", F.lit(True).alias("batched")).distinct()
    state = (
        F.when(F.col("labeled"), "labeled")
        .when(F.col("has_review"), "invalid label")
        .when(F.col("batched"), "not reviewed")
        .otherwise("not in a batch")
    )
    found = jobs.join(reviewed.withColumn("has_review", F.lit(True)), "job_id", "left").join(batched, "job_id", "left")
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("jobs", "state_counts")}
    write_table(found.select("job_id", state.alias("state")), paths["jobs"], mode=mode)
    counts = spark.read.parquet(paths["jobs"]).groupBy("state").agg(F.count(F.lit(1)).alias("jobs"))
    write_single_csv(counts, paths["state_counts"], mode)
    return paths


def labeling_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Broad-pool jobs without a valid label, and where each was lost."""
    paths = run_labeling_check(spark, root, work_path(spark, "labeling-check"))
    return spark.read.parquet(paths["jobs"]).where("state <> 'labeled'").select("job_id", F.col("state").alias("gap"))


def confidence_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Per confidence the labeling agent stated: how many of its labels were
    reviewed, and how often the latest review ended with the same label."""
    latest = labels.keep_last(read_table(spark, root, "agent_reviews").where("job_id IS NOT NULL"), "job_id", ["reviewed_at"])
    final = labels.clean_labels(latest).select("job_id", "agent_loop_clean_label")
    both = merged_batches(spark, root).join(final, "job_id")
    agrees = _valid("ai_manual_label") & (strip_ws("ai_manual_label") == strip_ws("agent_loop_clean_label"))
    return (
        both.groupBy(F.col("ai_confidence").alias("confidence"))
        .agg(F.count(F.lit(1)).alias("jobs"), F.count_if(agrees).alias("agreeing"))
        .withColumn("agreement", F.col("agreeing") / F.col("jobs"))
    )


def suspect_labels(spark: SparkSession, root: str) -> DataFrame:
    """Training rows from the least to the most believed label, by the
    probability that the fold which held the row out gives it."""
    oof = modeling.cross_validated(spark, root, "relevance").oof
    if oof is None:
        return spark.createDataFrame(
            [], "job_id BIGINT, true_label STRING, predicted_label STRING, label_probability DOUBLE, review_rank BIGINT"
        )
    rows = oof.select("job_id", F.col("label").alias("true_label"), "predicted_label", "label_probability")
    return sequence_rows(rows, ["label_probability", "job_id", "true_label"], rank_col="review_rank")


# ---------------------------------------------------------------------------
# Models


def calibrated(oof: DataFrame) -> DataFrame:
    """Out-of-fold predictions with ``confidence``: how often predictions of a
    similar ``top_probability`` were right in the other folds, by isotonic
    regression."""
    rows = oof.withColumn("_right", (F.col("label") == F.col("predicted_label")).cast("double"))
    isotonic = IsotonicRegression(featuresCol="top_probability", labelCol="_right", predictionCol="confidence")
    folds = [r[0] for r in rows.select("fold").distinct().orderBy("fold").collect()]
    parts = [isotonic.fit(rows.where(F.col("fold") != i)).transform(rows.where(F.col("fold") == i)) for i in folds]
    return reduce(DataFrame.unionByName, parts).drop("_right")


def run_confidence_job(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: write the calibrated predictions, the calibration for the
    final relevance model, and stated against observed shares per tenth of
    confidence, before and after.  Writes nothing if cross-validation was skipped."""
    oof = modeling.cross_validated(spark, root, "relevance").oof
    if oof is None:
        return {}
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("predictions", "calibration", "shares")}
    rows = calibrated(oof).select(
        "job_id", F.col("label").alias("true_label"), "predicted_label", F.col("top_probability").alias("raw_confidence"), "confidence"
    )
    write_table(rows, paths["predictions"], mode=mode)
    written = spark.read.parquet(paths["predictions"])
    right = (F.col("true_label") == F.col("predicted_label")).cast("double")
    final = IsotonicRegression(featuresCol="raw_confidence", labelCol="_right").fit(written.withColumn("_right", right))
    writer = final.write()
    (writer.overwrite() if mode == "overwrite" else writer).save(paths["calibration"])
    stated = F.inline(F.array(*[F.struct(F.lit(n).alias("measure"), F.col(n).alias("stated")) for n in ("raw_confidence", "confidence")]))
    shares = written.select(right.alias("right"), stated).groupBy("measure", F.least(F.floor(F.col("stated") * 10), F.lit(9)).alias("tenth"))
    write_single_csv(shares.agg(F.count("*").alias("rows"), F.avg("stated").alias("stated"), F.avg("right").alias("observed")), paths["shares"], mode)
    return paths


def calibrated_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each training row's out-of-fold prediction with the stated probability
    and the chance that such a prediction is right."""
    paths = run_confidence_job(spark, root, work_path(spark, "calibrated-confidence"))
    if not paths:
        return spark.createDataFrame(
            [], "job_id BIGINT, true_label STRING, predicted_label STRING, raw_confidence DOUBLE, confidence DOUBLE"
        )
    return spark.read.parquet(paths["predictions"])


def run_next_round(spark: SparkSession, root: str, out: str, size: int = 40, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: write the next labeling round as one table and as one folder
    for each batch of ``size`` jobs."""
    reviews = labels.clean_labels(read_table(spark, root, "agent_reviews"))
    done = reviews.where(_valid("agent_loop_clean_label")).select("job_id").distinct()
    jobs = filtered_postings(spark, root).select("job_id").distinct().join(done, "job_id", "left_anti")
    posting = F.struct("listed_time", "description", "title")
    latest = (
        read_table(spark, root, "postings").join(jobs, "job_id", "left_semi")
        .groupBy("job_id").agg(F.max(posting).alias("_row")).select("job_id", "_row.title", "_row.description")
    )
    scored = models.predict_texts(modeling.final_model(spark, root, "relevance"), latest, "job_id").select(
        "job_id", F.col("prediction").alias("predicted_label"), F.array_max(F.map_values("probabilities")).alias("top_probability")
    )
    ranked = sequence_rows(latest.join(scored, "job_id"), ["top_probability", "job_id"], rank_col="labeling_rank")
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("round", "batches")}
    number = (F.floor((F.col("labeling_rank") - 1) / size) + 1).cast("long")
    columns = ("job_id", "title", "description", "predicted_label", "top_probability", "labeling_rank")
    write_table(ranked.select(*columns, number.alias("batch_number")), paths["round"], mode=mode)
    rows = spark.read.parquet(paths["round"])
    rows.repartition("batch_number").write.mode(mode).partitionBy("batch_number").parquet(paths["batches"])
    return paths


def next_labeling_round(spark: SparkSession, root: str) -> DataFrame:
    """All domain postings without a valid label, those the relevance model is
    least sure of first, in batches of forty."""
    return spark.read.parquet(run_next_round(spark, root, work_path(spark, "labeling-round"))["round"])


def out_of_time_predictions(rows: DataFrame, postings: DataFrame, start: str = HOLDOUT_FROM) -> DataFrame:
    """Predictions for the training rows first listed from ``start`` (UTC) on, by
    a classifier fitted on the earlier ones alone.  Rows without a posting are
    left out; without earlier rows the predictions are null."""
    listed = postings.groupBy("job_id").agg(F.min("original_listed_time").alias("_listed"))
    dated = rows.join(listed, "job_id")
    border = F.unix_millis(F.to_timestamp(F.lit(f"{start}+00:00")))
    earlier, later = dated.where(F.col("_listed") < border).drop("_listed"), dated.where(F.col("_listed") >= border)
    if earlier.isEmpty():
        return later.select("job_id", F.col("label").alias("true_label"), F.lit(None).cast("string").alias("predicted_label"))
    once = models.TrainParams(folds=1)
    bundle = models.train_with_cv(earlier, lx.RELEVANCE_LABELS, once).final
    return models.predict_texts(bundle, later, "job_id", "label", text_columns=bundle.text_columns).select(
        "job_id", F.col("label").alias("true_label"), F.col("prediction").alias("predicted_label")
    )


def run_out_of_time_evaluation(spark: SparkSession, root: str, out: str, mode: str = "errorifexists") -> dict[str, str]:
    """Batch job: write the out-of-time predictions, their classification
    report and their confusion matrix."""
    paths = {n: f"{out.rstrip('/')}/{n}" for n in ("predictions", "classification_report", "confusion_matrix")}
    rows = out_of_time_predictions(modeling.relevance_rows(spark, root), read_table(spark, root, "postings"))
    write_table(rows, paths["predictions"], mode=mode)
    written = spark.read.parquet(paths["predictions"])
    write_single_csv(evaluation.classification_report(written, lx.RELEVANCE_LABELS), paths["classification_report"], mode)
    write_single_csv(evaluation.confusion_matrix(written, lx.RELEVANCE_LABELS), paths["confusion_matrix"], mode)
    return paths


def out_of_time_evaluation(spark: SparkSession, root: str) -> DataFrame:
    """The relevance classifier's predictions for postings listed later than
    all it was trained on."""
    paths = run_out_of_time_evaluation(spark, root, work_path(spark, "out-of-time"))
    return spark.read.parquet(paths["predictions"])


def archive_integration_trend(spark: SparkSession, root: str) -> DataFrame:
    """Share of each AI-integration level, and of rejected postings, among the
    domain postings first listed in each month (UTC)."""
    month = F.date_format(F.timestamp_millis(F.floor("original_listed_time").cast("long")), "yyyy-MM")
    relevance = modeling.final_model(spark, root, "relevance")
    integration = modeling.final_model(spark, root, "integration")
    scored = models.gated_predict(
        relevance, integration, filtered_postings(spark, root).withColumn("month", month), key="month"
    )
    return monthly_shares(scored.select("month", F.coalesce("prediction", F.lit("Rejected")).alias("outcome")))


def monthly_shares(outcomes: DataFrame) -> DataFrame:
    """Rows and percent per month and outcome, with 0 where there are none."""
    names = ["Rejected", *lx.INTEGRATION_LEVELS]
    counts = outcomes.groupBy("month").agg(
        F.count(F.lit(1)).alias("month_postings"),
        F.array(*[
            F.struct(F.lit(n).alias("outcome"), F.count_if(F.col("outcome") == n).alias("postings")) for n in names
        ]).alias("_cells"),
    )
    return counts.select("month", "month_postings", F.inline("_cells")).select(
        "month", "outcome", "postings", "month_postings", (F.col("postings") / F.col("month_postings") * 100).alias("percent")
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables registered under their names.

_LABELS = "(" + ", ".join(quote(name) for name in lx.RELEVANCE_LABELS) + ")"

LABELING_GAPS_SQL = f"""
WITH reviews AS ({CLEANED_SQL}),
pool AS (SELECT DISTINCT job_id FROM ({SCORED_MASTER_SQL}) WHERE in_broad AND job_id IS NOT NULL)
SELECT job_id, CASE
    WHEN EXISTS (FROM reviews r WHERE r.job_id = pool.job_id) THEN 'invalid label'
    WHEN EXISTS (FROM labeled_batches b WHERE b.job_id = pool.job_id) THEN 'not reviewed'
    ELSE 'not in a batch' END AS gap
FROM pool
WHERE NOT EXISTS (FROM reviews r WHERE r.job_id = pool.job_id AND trim(r.agent_loop_clean_label) IN {_LABELS})
"""

CONFIDENCE_CALIBRATION_SQL = f"""
WITH latest AS (
  SELECT job_id, trim(any_value(agent_loop_clean_label)) AS label FROM ({CLEANED_SQL}) r
  WHERE reviewed_at = (SELECT max(reviewed_at) FROM agent_reviews a WHERE a.job_id = r.job_id) GROUP BY job_id),
both_labels AS (
  SELECT ai_confidence AS confidence, label IN {_LABELS} AND trim(ai_manual_label) = label AS agrees
  FROM ({MERGED_BATCHES_SQL}) JOIN latest USING (job_id))
SELECT confidence, count(*) AS jobs, count_if(agrees) AS agreeing, count_if(agrees) / count(*) AS agreement
FROM both_labels GROUP BY confidence
"""
