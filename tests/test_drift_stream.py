"""The daily vocabulary report counts each request once, on the day it was
sent, however the stream is cut."""

import os
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from jobsift.ml import features
from jobsift.plans import modeling
from jobsift.sources.schemas import SCORING_REQUESTS
from jobsift.streaming import drift_stream


def _at(day, hour=12):
    return datetime(2024, 3, day, hour, tzinfo=timezone.utc)


def _request(number, sent, received, title, description=None):
    values = {"request_id": number, "sent_at": sent, "received_at": received, "title": title, "description": description}
    return tuple(values[name] for name in SCORING_REQUESTS.fieldNames())


def test_report_survives_a_stop_and_counts_retries_once(spark, tmp_path):
    root, folder = str(tmp_path), str(tmp_path / "scoring_requests.parquet")
    vocabulary = spark.createDataFrame([("python",), ("python genome",)], "term string")
    # Requests made up for this test: a retry, a late one and one without words.
    first = [_request(1, _at(1), _at(1), "Python genome PYTHON"), _request(2, _at(2), _at(2), None, " ")]
    later = [_request(1, _at(1), _at(3), "Python genome PYTHON"), _request(3, _at(1, 23), _at(9), "python", "assay")]
    for rows in (first, later):
        spark.createDataFrame(rows, SCORING_REQUESTS).write.mode("append").parquet(folder)
        got = drift_stream.watch_vocabulary(spark, root, vocabulary, f"{root}/out", f"{root}/checkpoint")
        assert {r.day: r.requests for r in got.collect()}[date(2024, 3, 2)] == 1
    # Request 1: python, genome, 'python genome', 'genome python'; request 3: python, assay, 'python assay'.
    assert [tuple(r) for r in got.orderBy("day").collect()] == [
        (date(2024, 3, 1), 2, 7, 3, pytest.approx(300 / 7)), (date(2024, 3, 2), 1, 0, 0, None)
    ]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stream_equals_term_table(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = {r.day: (r.requests, r.terms, r.known_terms) for r in drift_stream.vocabulary_drift_stream(spark, folder).collect()}
    rows = spark.read.parquet(os.path.join(folder, "scoring_requests.parquet"))
    assert sum(r[0] for r in got.values()) == rows.select("request_id").distinct().count()
    firsts = {}
    for r in rows.orderBy("received_at").collect():
        firsts.setdefault(r.request_id, r)
    texts = features.with_model_text(
        spark.createDataFrame(list(firsts.values()), rows.schema), features.REQUEST_TEXT_COLUMNS
    ).withColumnRenamed("request_id", "job_id")
    known = {r.term for r in modeling.fit_vocabulary(spark, folder).select("term").collect()}
    want = {}
    for r in firsts.values():
        want.setdefault(r.sent_at.date(), [0, 0, 0])[0] += 1
    for r in features.ngram_terms(texts).groupBy("job_id").agg(F.collect_set("term").alias("terms")).collect():
        cell = want[firsts[r.job_id].sent_at.date()]
        cell[1] += len(r.terms)
        cell[2] += len(known.intersection(r.terms))
    assert got == {day: tuple(cell) for day, cell in want.items()}
