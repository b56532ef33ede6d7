"""Batch files as delivered, label and model checks: hand-computed cases and
the laws their results keep."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift.ml import models
from jobsift.ml.features import VocabularyParams, with_model_text
from jobsift.plans import labeling, modeling, prefilter, review
from jobsift.sources.batch_files import batch_records
from jobsift.sources.tables import MissingTableError

# Made-up batch files: reordered, short, broken and resent ones.
FILES = [
    ("batch_2.csv", '﻿ai_manual_label,job_id,title,extra\r\nCore,37.0,"a, ""b""\nc",x\r\n Exclude ,,t\r\n'),
    ("batch_10.csv", "job_id,agent_row_id,ai_manual_label,ai_confidence\n37,1,Adjacent,0.5\n38,2,,2d\n9007199254740993,3,\"\",85"),
    ("batch_3.csv", 'job_id,title\n38,"never closed\n'),
    ("batch_4.csv", "job_id,title\n38,a,b\n"),
    ("batch_5.csv", ""),
    ("batch_6.csv", "job_id,title\n"),
]


@pytest.fixture(scope="module")
def small_root(data_root):
    return os.path.join(data_root, "sf0.01")


def test_batch_files_merge(spark, tmp_path):
    files = spark.createDataFrame(FILES, "file_name string, content string")
    paths = labeling.run_file_merge(spark, files, str(tmp_path / "out"))
    got = {r.job_id: r for r in spark.read.parquet(paths["merged"]).collect()}
    assert set(got) == {37, 38, None, 9007199254740993}
    assert (got[37].ai_manual_label, got[37].title, got[37].source_batch_file) == ("Core", 'a, "b"\nc', "batch_2.csv")
    assert (got[None].ai_manual_label, got[None].title, got[None].agent_row_id) == (" Exclude ", "t", None)
    assert (got[38].ai_manual_label, got[38].ai_confidence) == (None, None)
    assert (got[9007199254740993].ai_manual_label, got[9007199254740993].ai_confidence) == (None, 85.0)
    unread = spark.read.option("header", True).csv(paths["unreadable_files"]).collect()
    assert {r.source_batch_file for r in unread} == {"batch_3.csv", "batch_4.csv", "batch_5.csv"}
    with pytest.raises(MissingTableError):
        labeling.run_file_merge(spark, files.limit(0), str(tmp_path / "none"))


def test_lone_carriage_return_is_text(spark):
    # made-up file: only LF and CRLF end a record
    content = 'job_id,title\r\n1,x\ry\n2,"a\rb\r\nc"\r\n3,end\r'
    files = spark.createDataFrame([("batch_1.csv", content)], "file_name string, content string")
    schema = StructType.fromDDL("job_id long, title string")
    assert {r.job_id: r.title for r in batch_records(files, schema).collect()} == {1: "x\ry", 2: "a\rb\r\nc", 3: "end\r"}


def test_scores_equal_those_of_the_fitted_model(spark, small_root):
    bundle = modeling.cross_validated(spark, small_root, "integration").final
    texts = with_model_text(modeling.requests(spark, small_root), ("title", "description"))
    texts = texts.select("text_md5", "model_text").dropDuplicates(["text_md5"])
    vectors = models.feature_table(texts, bundle.vocabulary, bundle.vocab_size, VocabularyParams(), True)
    want = {r[0]: r[1] for r in bundle.model.transform(vectors).select("text_md5", vector_to_array("probability")).collect()}
    got = models.score_texts(texts, bundle).collect()
    assert len(got) == len(want)
    for r in got:
        assert [r.probabilities_0[c] for c in bundle.classes] == pytest.approx(want[r.text_md5], abs=1e-9)


def test_suspect_labels_rank_every_training_row(spark, small_root):
    rows = review.suspect_labels(spark, small_root).orderBy("review_rank").collect()
    assert [r.review_rank for r in rows] == list(range(1, modeling.training_rows(spark, small_root).count() + 1))
    keys = [(r.label_probability, r.job_id, r.true_label) for r in rows]
    assert keys == sorted(keys)
    assert all(r.label_probability >= 0.25 if r.true_label == r.predicted_label else r.label_probability <= 0.5 for r in rows)


def test_later_postings_are_predicted_from_earlier_ones(spark):
    # Made-up reviews: what the label depends on is one word.
    day, start = 86_400_000.0, 1_711_929_600_000.0
    words = {"Core": "genomics pipeline", "Exclude": "payroll ledger"}
    rows = [(i, None, f"{words[label]} role", label) for i in range(40) for label in [("Core", "Exclude")[i % 2]]]
    training = spark.createDataFrame(rows, "job_id long, title_for_agent string, description_for_agent string, label string")
    listed = [(i, start + (i - 30) * day) for i in range(39)] + [(35, start + 90 * day)]
    postings = spark.createDataFrame(listed, "job_id long, original_listed_time double")
    got = review.out_of_time_predictions(training, postings).collect()
    assert sorted(r.job_id for r in got) == list(range(30, 39))
    assert all(r.true_label == r.predicted_label for r in got)
    unseen = review.out_of_time_predictions(training.where("job_id >= 30"), postings).collect()
    assert len(unseen) == 9 and all(r.predicted_label is None for r in unseen)


def test_full_context_covers_rows_under_review(spark, small_root):
    rows = modeling.train_relevance_full_context(spark, small_root)
    assert rows.count() == modeling.full_context_rows(spark, small_root).count() > modeling.training_rows(spark, small_root).count()
    hits = rows.where("true_label = predicted_label").count()
    assert hits > rows.groupBy("true_label").count().agg(F.max("count")).first()[0]


def test_monthly_shares_fill_missing_outcomes(spark):
    rows = spark.createDataFrame([("2024-01", "High"), ("2024-01", "Rejected"), ("2024-02", "None")], "month string, outcome string")
    got = {(r.month, r.outcome): (r.postings, r.month_postings, r.percent) for r in review.monthly_shares(rows).collect()}
    assert len(got) == 10
    assert got["2024-01", "High"] == (1, 2, 50.0) and got["2024-02", "None"] == (1, 1, 100.0)
    assert got["2024-02", "Rejected"] == (0, 1, 0.0)


def test_archive_trend_covers_the_domain_postings(spark, small_root):
    rows = review.archive_integration_trend(spark, small_root)
    assert rows.agg(F.sum("postings")).first()[0] == review.filtered_postings(spark, small_root).count()


def test_exported_predictions_have_the_clean_label(spark, small_root):
    rows = modeling.relevance_predictions_export(spark, small_root)
    assert rows.columns == ["job_id", "title_for_agent", "agent_loop_clean_label", "true_label", "predicted_label"]
    assert rows.where("title_for_agent IS NULL").count() == 0


def test_calibrated_confidence_is_closer_to_the_truth(spark, data_root):
    root = os.path.join(data_root, "sf0.1")
    rows = review.calibrated_confidence(spark, root).collect()
    assert len(rows) == modeling.training_rows(spark, root).count() >= 1000
    assert all(0 <= r.confidence <= 1 and 0.25 <= r.raw_confidence <= 1 for r in rows)
    right = [float(r.true_label == r.predicted_label) for r in rows]
    assert abs(sum(r.confidence for r in rows) - sum(right)) / len(rows) < 0.03
    after, before = (sum((getattr(r, c) - x) ** 2 for r, x in zip(rows, right)) for c in ("confidence", "raw_confidence"))
    assert after < before


def test_next_labeling_round_lists_every_unlabeled_job(spark, small_root):
    rows = review.next_labeling_round(spark, small_root).orderBy("labeling_rank").collect()
    assert [r.labeling_rank for r in rows] == list(range(1, len(rows) + 1))
    assert [r.batch_number for r in rows] == [i // 40 + 1 for i in range(len(rows))]
    assert [(r.top_probability, r.job_id) for r in rows] == sorted((r.top_probability, r.job_id) for r in rows)
    posted = {}
    for p in spark.read.parquet(f"{small_root}/postings.parquet").collect():
        order = (p.listed_time, p.description is not None, p.description or "", p.title is not None, p.title or "")
        posted[p.job_id] = max(posted.get(p.job_id, ((-1.0,), None, None)), (order, p.title, p.description), key=lambda x: x[0])
    assert all((r.title, r.description) == posted[r.job_id][1:] for r in rows)
    labeled = {
        r.job_id for r in modeling.cleaned(spark, small_root).collect()
        if r.agent_loop_clean_label.strip() in ("Core", "Adjacent", "Company-context only", "Exclude")
    }
    domain = {r.job_id for r in prefilter.domain_prefilter(spark, small_root).select("job_id").collect()}
    assert {r.job_id for r in rows} == domain - labeled and rows
