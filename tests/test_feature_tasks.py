"""Feature building in tasks of bounded size, on texts made up for the test."""

import math

import pytest
from pyspark.sql import functions as F

from jobsift.ml import features
from jobsift.ml.features import VocabularyParams


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(i, f"shared{i % 3} gene", f"word{i % 7} word{i % 7} cell") for i in range(60)] + [(60, None, None)]
    return features.with_model_text(
        spark.createDataFrame(rows, "job_id BIGINT, title_for_agent STRING, description_for_agent STRING")
    )


def test_documents_are_taken_apart_in_small_tasks(texts, monkeypatch):
    monkeypatch.setattr(features, "DOCUMENTS_PER_TASK", 10)
    terms = features.ngram_terms(texts)
    assert terms.rdd.getNumPartitions() == 7
    assert terms.where("term = 'cell'").count() == 60


def test_vectors_hold_the_long_weights_and_need_no_python_process(texts):
    params = VocabularyParams()
    vocabulary = features.fit_vocabulary(texts, params)
    size = vocabulary.count()
    vectors = features.text_vectors(texts, vocabulary, size, params)
    assert "Python" not in vectors._jdf.queryExecution().toString()
    docs = features.ngram_terms(texts, params)
    weights = features.tfidf_long(docs, vocabulary, ["job_id"], params.max_features)
    want = {}
    for r in weights.collect():
        want.setdefault(r.job_id, {})[r["index"]] = r.weight
    for r in vectors.select("job_id", "tfidf").collect():
        assert r.tfidf.size == size
        got = dict(zip(r.tfidf.indices.tolist(), r.tfidf.values.tolist()))
        assert got == pytest.approx(want.get(r.job_id, {}), rel=1e-12)
        assert not got or math.isclose(sum(v * v for v in got.values()), 1.0)


def test_vectors_are_made_row_by_row(texts):
    params = VocabularyParams()
    vocabulary = features.fit_vocabulary(texts, params).cache()
    vectors = features.text_vectors(texts, vocabulary, vocabulary.count(), params)
    plan = vectors._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Aggregate" not in plan


def test_statistics_of_folds_add_up_to_those_of_all_rows(texts):
    stops = VocabularyParams().stops()
    parts = features.term_statistics(texts.withColumn("fold", F.col("job_id") % 3), stops, ["fold"])
    summed = parts.groupBy("term").agg(F.sum("df").alias("df"), F.sum("total").alias("total"))
    whole = {tuple(r) for r in features.term_statistics(texts, stops).collect()}
    assert {tuple(r) for r in summed.collect()} == whole
    assert ("cell", 60, 60) in whole and ("word1", 9, 18) in whole


def test_without_a_vocabulary_vectors_are_empty(texts):
    params = VocabularyParams(min_df=1_000)
    vectors = features.text_vectors(texts, features.fit_vocabulary(texts, params), 0, params)
    assert {r.tfidf.size for r in vectors.collect()} == {0}
