"""Retraining keeps the model in use unless its successor does better."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.ml import features, models
from jobsift.plans import modeling, retraining

COLUMNS = "job_id long, title_for_agent string, description_for_agent string, label string, reviewed_at timestamp"
# Job texts made up for this test: each label has words of its own.
WORDS = {"Core": "genome models", "Adjacent": "assay bench", "Company-context only": "payroll ledger", "Exclude": "forklift shift"}


def _rows(day, first_id, swapped=False):
    names = list(WORDS)
    return [
        (first_id + i, WORDS[names[i % 4]], f"{WORDS[names[i % 4]]} daily", names[(i + swapped) % 4], datetime(2024, 3, day, 12))
        for i in range(24)
    ]


def _results(df):
    return {r.model: r for r in df.collect()}


def test_better_candidate_is_promoted_and_worse_one_is_not(spark, tmp_path):
    folder = str(tmp_path / "models")
    old_wrong = _rows(10, 0, swapped=True)
    newer = _rows(20, 100) + _rows(21, 200) + _rows(22, 300)
    rows = spark.createDataFrame(old_wrong + newer + _rows(26, 400), COLUMNS)
    got = _results(retraining.retrain(rows, folder))
    assert (got["current"].train_rows, got["candidate"].train_rows, got["current"].test_rows) == (24, 96, 24)
    assert (got["current"].macro_f1, got["candidate"].macro_f1) == (0.0, 1.0)
    assert (got["current"].promoted, got["candidate"].promoted) == (False, True)
    chosen = retraining.model_in_use(spark, folder)
    assert os.path.basename(chosen).startswith("candidate-")
    assert retraining.macro_f1(models.load_bundle(spark, chosen), rows.where("job_id >= 400")) == 1.0

    # Equal scores keep the former model, and jobs under test are not trained on.
    same = spark.createDataFrame(_rows(10, 0) + _rows(20, 100) + _rows(20, 400) + _rows(26, 400), COLUMNS)
    got = _results(retraining.retrain(same, folder))
    assert (got["candidate"].train_rows, got["current"].promoted, got["candidate"].promoted) == (48, True, False)
    assert retraining.model_in_use(spark, folder) == chosen


def test_nothing_happens_without_test_or_earlier_rows(spark, tmp_path):
    folder = str(tmp_path / "models")
    for rows in (_rows(10, 0), _rows(26, 0), _rows(20, 0) + _rows(26, 100)):
        assert retraining.retrain(spark.createDataFrame(rows, COLUMNS), folder).count() == 0
    assert retraining.model_in_use(spark, folder) is None


def test_retraining_on_reviews_beats_constant_predictions(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    got = _results(retraining.retrain_and_promote(spark, folder))
    rows = features.training_rows(modeling.cleaned(spark, folder), extra=["reviewed_at"])
    test = rows.where(F.col("reviewed_at") >= F.to_timestamp(F.lit("2024-03-25 00:00:00+00:00")))
    assert {r.test_rows for r in got.values()} == {test.count()}
    shares = [r["count"] / test.count() for r in test.groupBy("label").count().collect()]
    constant = max(2 * s / (1 + s) for s in shares) / len(lx.RELEVANCE_LABELS)
    assert all(r.macro_f1 > constant for r in got.values())
    assert sum(r.promoted for r in got.values()) == 1
