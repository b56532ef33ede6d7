"""Retraining of the relevance model, and the choice of the model in use.

A model folder holds one saved bundle per version and ``promotions``, a log to
which each promotion adds a row.  The last row names the model in use.  A
bundle is complete before its row is written, so a job that stops half-way
leaves the former model in use.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.ml import evaluation, features, models
from jobsift.plans import modeling
from jobsift.session import work_path

# Reviews up to the first moment made the model in use; those from the second
# on judge it and its successor (UTC).
CURRENT_UNTIL = "2024-03-16 00:00:00"
TEST_FROM = "2024-03-25 00:00:00"

RESULT = "model STRING, train_rows BIGINT, test_rows BIGINT, macro_f1 DOUBLE, promoted BOOLEAN"


def _moment(text: str):
    return F.to_timestamp(F.lit(f"{text}+00:00"))


def model_in_use(spark: SparkSession, folder: str) -> str | None:
    """The path of the bundle promoted last, or None for a folder without one."""
    try:
        log = spark.read.parquet(f"{folder}/promotions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return f"{folder}/{log.agg(F.max_by('version', 'number')).first()[0]}"


def promote(bundle: models.Bundle, folder: str, name: str) -> str:
    """Save a bundle as a new version and make it the model in use."""
    spark = bundle.vocabulary.sparkSession
    version = f"{name}-{uuid.uuid4().hex[:12]}"
    models.save_bundle(bundle, f"{folder}/{version}")
    number = 1
    if model_in_use(spark, folder):
        number += spark.read.parquet(f"{folder}/promotions").agg(F.max("number")).first()[0]
    row = spark.createDataFrame([(number, version)], "number BIGINT, version STRING")
    row.coalesce(1).write.mode("append").parquet(f"{folder}/promotions")
    return f"{folder}/{version}"


def macro_f1(bundle: models.Bundle, rows: DataFrame) -> float:
    """Mean F1 of the four relevance labels on labeled rows, 0 for a label
    that neither occurs nor is predicted."""
    scored = models.predict_texts(bundle, rows, "job_id", "label", text_columns=bundle.text_columns)
    named = scored.select(F.col("label").alias("true_label"), F.col("prediction").alias("predicted_label"))
    report = evaluation.classification_report(named, lx.RELEVANCE_LABELS)
    return report.where(F.col("row") == "macro avg").first()["f1"]


def retrain(rows: DataFrame, folder: str, current_until: str = CURRENT_UNTIL, test_from: str = TEST_FROM) -> DataFrame:
    """Fit the relevance model on the reviews before ``current_until`` and
    again on all before ``test_from``; judge both on the later ones.

    ``rows`` are training rows with ``reviewed_at``.  Jobs that occur among the
    test rows are left out of training.  A folder without a model gets the
    current one; the candidate replaces the model in use only if its macro F1 is
    greater.  Returns both models' row counts, macro F1 and whether they won, or
    no rows, and no change to the folder, without test rows or earlier ones.
    """
    spark = rows.sparkSession
    test = rows.where(F.col("reviewed_at") >= _moment(test_from))
    earlier = rows.where(F.col("reviewed_at") < _moment(test_from)).join(
        test.select("job_id").distinct(), "job_id", "left_anti"
    )
    parts = {"current": earlier.where(F.col("reviewed_at") < _moment(current_until)), "candidate": earlier}
    counts = {name: part.count() for name, part in parts.items()}
    test_rows = test.count()
    if not test_rows or not counts["current"]:
        return spark.createDataFrame([], RESULT)
    once = models.TrainParams(folds=1)
    bundles = {name: models.train_with_cv(part, lx.RELEVANCE_LABELS, once).final for name, part in parts.items()}
    scores = {name: macro_f1(bundle, test) for name, bundle in bundles.items()}
    better = "candidate" if scores["candidate"] > scores["current"] else "current"
    if model_in_use(spark, folder) is None:
        promote(bundles["current"], folder, "current")
    if better == "candidate":
        promote(bundles["candidate"], folder, "candidate")
    return spark.createDataFrame([(n, counts[n], test_rows, scores[n], n == better) for n in parts], RESULT)


def retrain_and_promote(spark: SparkSession, root: str) -> DataFrame:
    """The relevance model in use against one that has seen newer reviews, and
    which of them the latest reviews favour."""
    rows = features.training_rows(modeling.cleaned(spark, root), extra=["reviewed_at"])
    return retrain(rows, work_path(spark, "relevance-models"))
