"""Registered model queries: quality, top terms, ranked percents and scoring
that trains no more than it needs, with and without Arrow conversion."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsift.functions import lexicons as lx
from jobsift.ml import models
from jobsift.plans import modeling


@pytest.fixture(scope="module")
def small_root(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(params=["true", "false"])
def arrow(request, spark):
    name = "spark.sql.execution.arrow.pyspark.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, request.param)
    yield request.param
    spark.conf.set(name, before)


def test_scoring_runs_with_and_without_arrow_conversion(spark, small_root, arrow):
    ranked = modeling.ranked_probabilities(spark, small_root)
    sums = ranked.groupBy("request_id", "stage").agg(F.sum("percent").alias("s"), F.count("*").alias("n"), F.max("rank").alias("last"))
    # retried requests repeat their rows
    assert sums.where(F.abs(F.col("s") / (F.col("n") / F.col("last")) - 100) > 1e-6).count() == 0
    falling = Window.partitionBy("request_id", "stage").orderBy("rank", F.desc("percent"))
    assert ranked.withColumn("before", F.lag("percent").over(falling)).where("percent > before + 1e-9").count() == 0
    predicted = modeling.predict_relevance(spark, small_root).collect()
    assert len(predicted) == modeling.requests(spark, small_root).count()
    assert all(r.probabilities[r.prediction] == max(r.probabilities.values()) for r in predicted)


def test_scoring_fits_only_the_final_models(spark, small_root, monkeypatch):
    fits = []
    fit = models.fit
    monkeypatch.setattr(modeling, "_CACHE", {})
    monkeypatch.setattr(modeling, "_FINAL", {})
    monkeypatch.setattr(models, "fit", lambda *a, **k: fits.append(1) or fit(*a, **k))
    modeling.gated_scoring_batch(spark, small_root).count()
    modeling.ranked_probabilities(spark, small_root).count()
    assert len(fits) == 2


def test_relevance_top_terms_are_the_largest_coefficients(spark, small_root):
    bundle = modeling.final_model(spark, small_root, "relevance")
    terms = {r["index"]: r["term"] for r in bundle.vocabulary.collect()}
    got = modeling.relevance_top_terms(spark, small_root).collect()
    for c, name in enumerate(bundle.classes):
        coef = bundle.model.coefficientMatrix.toArray()[c]
        want = sorted(((-coef[i], t) for i, t in terms.items()))[:40]
        mine = sorted((r["rank"], r["term"], r["coefficient"]) for r in got if r["class"] == name)
        assert [(m[0], m[1]) for m in mine] == [(i, t) for i, (_, t) in enumerate(want, 1)]
        assert [m[2] for m in mine] == pytest.approx([-w for w, _ in want])


def test_integration_top_terms_have_both_directions(spark, small_root):
    bundle = modeling.final_model(spark, small_root, "integration")
    terms = {r["index"]: r["term"] for r in bundle.vocabulary.collect()}
    got = modeling.integration_top_terms(spark, small_root).collect()
    assert len(got) == 40 * len(bundle.classes)
    for c, name in enumerate(bundle.classes):
        coef = bundle.model.coefficientMatrix.toArray()[c]
        for direction, sign in (("positive", -1), ("negative", 1)):
            want = sorted((sign * coef[i], t) for i, t in terms.items())[:20]
            mine = sorted((r["rank"], r["term"]) for r in got if r["class"] == name and r["direction"] == direction)
            assert mine == [(i, t) for i, (_, t) in enumerate(want, 1)]


@pytest.mark.parametrize(
    "query,truth,guess,labels",
    [
        (modeling.train_integration_model, "true_level", "predicted_level", lx.INTEGRATION_LEVELS),
        (modeling.train_integration_forest, "true_level", "predicted_level", lx.INTEGRATION_LEVELS),
        (modeling.relevance_cv_refit_per_fold, "true_label", "predicted_label", lx.RELEVANCE_LABELS),
    ],
)
def test_predictions_beat_the_most_frequent_class(spark, data_root, query, truth, guess, labels):
    root = os.path.join(data_root, "sf0.01")
    rows = query(spark, root).collect()
    assert len(rows) == modeling.training_rows(spark, root).count()
    assert {r[guess] for r in rows} <= set(labels)
    most = max(sum(r[truth] == name for r in rows) for name in labels)
    assert sum(r[truth] == r[guess] for r in rows) > most


def test_forest_fold_metrics_have_a_mean(spark, small_root):
    rows = {r["fold"]: r for r in modeling.integration_forest_fold_metrics(spark, small_root).collect()}
    mean = rows.pop("mean")
    assert mean["f1_macro"] == pytest.approx(sum(r["f1_macro"] for r in rows.values()) / len(rows))
    assert all(0 < r["f1_macro"] <= 1 for r in rows.values())
