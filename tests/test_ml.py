"""Metrics against published confusion matrices, fold balance laws and
model invariants."""

import math
import os
import threading

import pytest
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.ml import evaluation, models
from jobsift.plans import modeling

RELEVANCE_MATRIX = [[145, 23, 42, 0], [42, 1668, 193, 144], [45, 92, 1518, 41], [4, 87, 89, 724]]
INTEGRATION_MATRIX = [[2290, 259, 51, 0], [230, 1766, 51, 0], [13, 13, 184, 0], [0, 0, 0, 0]]


def _expand(spark, labels, matrix):
    rows = [(labels[i], labels[j], n) for i, r in enumerate(matrix) for j, n in enumerate(r) if n]
    df = spark.createDataFrame(rows, "true_label STRING, predicted_label STRING, n INT")
    return df.select("true_label", "predicted_label", F.explode(F.array_repeat(F.lit(1), F.col("n"))).alias("_"))


@pytest.mark.parametrize(
    "labels,matrix,acc,macro,weighted",
    [
        (lx.RELEVANCE_LABELS, RELEVANCE_MATRIX, 0.8349, 0.7897, 0.8353),
        (lx.INTEGRATION_LEVELS, INTEGRATION_MATRIX, 0.8730, 0.6247, 0.8741),
    ],
)
def test_report_reproduces_published_metrics(spark, labels, matrix, acc, macro, weighted):
    oof = _expand(spark, labels, matrix)
    report = {r.row: r for r in evaluation.classification_report(oof, labels).collect()}
    assert round(report["accuracy"].f1, 4) == acc
    assert round(report["macro avg"].f1, 4) == macro
    assert round(report["weighted avg"].f1, 4) == weighted
    cm = evaluation.confusion_matrix(oof, labels).collect()
    assert len(cm) == 16 and sum(r["count"] for r in cm) == sum(map(sum, matrix))


def test_gate_errors_on_published_matrix(spark):
    oof = _expand(spark, lx.RELEVANCE_LABELS, RELEVANCE_MATRIX)
    row = evaluation.gate_errors(oof).first()
    assert (row.excluded_rows, row.leaked_rows, row.rejected_rows, row.wrong_rejections) == (904, 180, 909, 185)
    assert math.isclose(row.wrong_reject_share, 185 / 909)


def test_fold_sizes(spark):
    sizes = {"Core": 210, "Adjacent": 2047, "Company-context only": 1696, "Exclude": 904}
    rows = [(i, lab) for lab, n in sizes.items() for i in range(n)]
    df = spark.createDataFrame(rows, "job_id BIGINT, label STRING").withColumn("text_md5", F.lit("x"))
    k = evaluation.fold_count(sizes)
    folds = evaluation.stratified_folds(df, k, sizes)
    overall = sorted((r["count"] for r in folds.groupBy("fold").count().collect()), reverse=True)
    assert overall == [972, 972, 971, 971, 971]
    per = folds.groupBy("label", "fold").count().groupBy("label").agg((F.max("count") - F.min("count")).alias("d"))
    assert all(r.d <= 1 for r in per.collect())
    assert evaluation.fold_count({"a": 3, "b": 10}) == 3
    assert evaluation.fold_count({"a": 1, "b": 10}) < 2


@pytest.fixture(scope="module")
def small_root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_relevance_cv_invariants(spark, small_root):
    oof = modeling.train_relevance_model(spark, small_root)
    rows = modeling.training_rows(spark, small_root).count()
    assert oof.count() == rows
    assert oof.where(F.col("predicted_label").isNull()).count() == 0
    metrics = modeling.relevance_fold_metrics(spark, small_root).collect()
    folds = [m for m in metrics if m.fold != "mean"]
    assert sum(m.n_test for m in folds) == rows
    assert all(m.n_train + m.n_test == rows for m in folds)
    truth = oof.groupBy("true_label").count().orderBy(F.desc("count")).first()["count"]
    accuracy = oof.where(F.col("true_label") == F.col("predicted_label")).count() / rows
    assert accuracy > truth / rows


def test_gated_scoring_invariants(spark, small_root):
    scored = modeling.gated_scoring_batch(spark, small_root).collect()
    assert len(scored) == modeling.requests(spark, small_root).count()
    for r in scored:
        assert math.isclose(sum(r.relevance_probabilities.values()), 1.0, rel_tol=1e-9)
        assert r.relevance_prediction == max(r.relevance_probabilities, key=r.relevance_probabilities.get)
        if r.relevance_prediction == "Exclude":
            assert not r.relevant and r.message and r.prediction is None and r.probabilities is None
        else:
            assert r.relevant and r.message is None
            assert math.isclose(sum(r.probabilities.values()), 1.0, rel_tol=1e-9)


def test_save_load_round_trip(spark, small_root):
    before = {r.request_id: r for r in modeling.gated_scoring_batch(spark, small_root).collect()}
    after = {r.request_id: r for r in modeling.model_save_load_roundtrip(spark, small_root).collect()}
    assert before.keys() == after.keys()
    for k, r in before.items():
        assert r.relevance_prediction == after[k].relevance_prediction and r.prediction == after[k].prediction
        for a, b in zip(sorted(r.relevance_probabilities.items()), sorted(after[k].relevance_probabilities.items())):
            assert a[0] == b[0] and math.isclose(a[1], b[1], rel_tol=1e-9)


def test_load_rejects_changed_feature_order(spark, small_root, tmp_path):
    bundle = modeling.cross_validated(spark, small_root, "integration").final
    changed = models.Bundle(bundle.vocabulary, bundle.model, bundle.classes, bundle.text_columns,
                            list(reversed(bundle.structured)), bundle.vocab_size)
    path = str(tmp_path / "bundle")
    models.save_bundle(changed, path)
    with pytest.raises(ValueError):
        models.load_bundle(spark, path, expect_structured=lx.STRUCTURED_FEATURE_NAMES)


def test_report_works_predictions_out_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def predicted(label):
        seen.add(1)
        return label

    rows = spark.createDataFrame([("Core",), ("Exclude",), ("Exclude",)], "true_label STRING")
    scored = rows.withColumn("predicted_label", F.udf(predicted)("true_label"))
    report = {r["row"]: r for r in evaluation.classification_report(scored, ["Core", "Exclude"]).collect()}
    assert (report["Exclude"]["support"], report["accuracy"]["f1"]) == (2, 1.0)
    assert seen.value == 3


def test_fits_that_fill_the_cluster_run_two_at_once(spark, monkeypatch):
    n = 2 * spark.sparkContext.defaultParallelism
    # texts made up for the test
    rows = [(i, "gene model" if i % 2 else "sales office", f"word{i % 3}", "Core" if i % 2 else "Exclude") for i in range(n)]
    table = spark.createDataFrame(rows, "job_id BIGINT, title_for_agent STRING, description_for_agent STRING, label STRING")
    begun, both, met, fit = [], threading.Event(), [], models.fit

    def waiting_fit(*args, **kwargs):
        begun.append(1)
        if len(begun) == 2:
            both.set()
        met.append(both.wait(30))
        return fit(*args, **kwargs)

    monkeypatch.setattr(models, "fit", waiting_fit)
    monkeypatch.setattr(models, "MIN_ROWS_PER_PARTITION", 1)
    result = models.train_with_cv(table, ["Core", "Exclude"], models.TrainParams(folds=2, rows_per_partition=1))
    assert met == [True] * 3
    assert result.oof.where("label = predicted_label").count() == n
