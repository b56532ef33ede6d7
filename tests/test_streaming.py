"""Streams equal their batch counterparts, whatever the arrival order, and
resume without loss or duplicates."""

import os
import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import oracle
from jobsift.operators.labels import merge_batches
from jobsift.plans import labeling
from jobsift.sources.schemas import LABELED_BATCHES
from jobsift.streaming import batches_stream, runs


def _rows(df):
    return oracle.rows_of(df.toPandas())


def test_upsert_ignores_arrival_order(spark, data_root):
    source = os.path.join(data_root, "odd", "labeled_batches.parquet")
    rows = spark.read.parquet(source)
    root = tempfile.mkdtemp(prefix="jobsift-arrivals-")
    folder = os.path.join(root, "labeled_batches.parquet")
    # Files arrive latest batch file first, so later rows must not be
    # overwritten by earlier ones that arrive after them.
    ranked = rows.withColumn("_part", F.dense_rank().over(Window.orderBy(F.desc("source_batch_file"))) % 4)
    for part in range(4):
        ranked.where(F.col("_part") == part).drop("_part").write.mode("append").parquet(folder)
    base = tempfile.mkdtemp(prefix="jobsift-upsert-")
    got = batches_stream.upsert_stream(spark, root, f"{base}/table", f"{base}/checkpoint")
    assert _rows(got) == _rows(merge_batches(rows))


def test_upsert_resumes_after_stop(spark, data_root):
    rows = spark.read.parquet(os.path.join(data_root, "odd", "labeled_batches.parquet"))
    root = tempfile.mkdtemp(prefix="jobsift-resume-")
    folder = os.path.join(root, "labeled_batches.parquet")
    halves = rows.randomSplit([0.5, 0.5], seed=7)
    base = tempfile.mkdtemp(prefix="jobsift-upsert-")
    halves[0].write.mode("append").parquet(folder)
    batches_stream.upsert_stream(spark, root, f"{base}/table", f"{base}/checkpoint")
    halves[1].write.mode("append").parquet(folder)
    got = batches_stream.upsert_stream(spark, root, f"{base}/table", f"{base}/checkpoint")
    assert _rows(got) == _rows(merge_batches(rows))


def test_runs_cover_every_batch_once():
    for done in range(1, 200):
        covered = [b for level, last in runs.current_runs(done, 3) for b in range(last - 3**level + 1, last + 1)]
        assert covered == list(range(done))


def _label(job, file, at, label):
    return (file, at, job, 1, label, None, None, None)


def test_run_table_writes_in_proportion_and_drops_old_runs(spark):
    path = tempfile.mkdtemp(prefix="jobsift-runs-")
    table = runs.RunTable(spark, path, LABELED_BATCHES, merge_batches, fanout=2)
    everything = []
    for batch in range(5):
        rows = [_label(job, f"batch_{9 - batch}.csv", job + 1, f"label {batch}") for job in range(batch, batch + 3)]
        everything += rows
        table.upsert(spark.createDataFrame(rows, LABELED_BATCHES), batch)
    assert _rows(table.read()) == _rows(merge_batches(spark.createDataFrame(everything, LABELED_BATCHES)))
    assert spark.read.parquet(f"{path}/runs/level=0/last=4").count() == 3
    assert not os.path.exists(f"{path}/runs/level=0/last=0") and not os.path.exists(f"{path}/runs/level=1/last=1")


def test_batch_stopped_before_its_manifest_is_replayed(spark, monkeypatch):
    path = tempfile.mkdtemp(prefix="jobsift-runs-")
    first, second = ([_label(j, "batch_1.csv", j, w) for j in jobs] for jobs, w in (((1, 2), "a"), ((2, 3), "a")))
    runs.RunTable(spark, path, LABELED_BATCHES, merge_batches).upsert(spark.createDataFrame(first, LABELED_BATCHES), 0)
    stopped = runs.RunTable(spark, path, LABELED_BATCHES, merge_batches)
    monkeypatch.setattr(runs, "current_runs", lambda *a: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        stopped.upsert(spark.createDataFrame(second, LABELED_BATCHES), 1)
    monkeypatch.undo()
    again = runs.RunTable(spark, path, LABELED_BATCHES, merge_batches)
    assert {r.job_id for r in again.read().collect()} == {1, 2}
    again.upsert(spark.createDataFrame(second, LABELED_BATCHES), 1)
    assert sorted(r.job_id for r in again.read().collect()) == [1, 2, 3]


def test_only_a_missing_table_counts_as_empty(spark):
    path = tempfile.mkdtemp(prefix="jobsift-runs-")
    assert runs.RunTable(spark, f"{path}/none", LABELED_BATCHES, merge_batches).read().count() == 0
    os.makedirs(f"{path}/manifests")
    with open(f"{path}/manifests/part-0.parquet", "w") as f:
        f.write("not a table")
    with pytest.raises(Exception):
        runs.RunTable(spark, path, LABELED_BATCHES, merge_batches).read().count()


def test_deliveries_are_merged_quarantined_or_replaced(spark):
    # made-up batch files; the second delivery resends a broken one
    first = [
        ("batch_1.csv", "job_id,title\n1,a\n2,b\n  \n"), ("batch_2.csv", 'job_id,title\n3,"open\n'),
        ("batch_3.csv", "job_id\n4,too,many\n"), ("batch_4.csv", "\ufeff \n"), ("batch_5.csv", "job_id,title\n"),
    ]
    second = [("batch_2_resent.csv", "title,job_id\nc,3\nd,2\n")]
    root, base = tempfile.mkdtemp(prefix="jobsift-files-"), tempfile.mkdtemp(prefix="jobsift-deliveries-")
    for files in (first, second):  # the second call resumes from the checkpoint of the first
        spark.createDataFrame(files, "file_name string, content string").coalesce(1).write.mode("append").parquet(f"{root}/batch_files.parquet")
        got = {r[0]: tuple(r)[1:] for r in batches_stream.take_deliveries(spark, root, base, f"{base}/checkpoint").collect()}
    assert got == {
        "batch_1.csv": ("merged", None, 2, 1), "batch_2.csv": ("replaced", "open quote", None, 0),
        "batch_3.csv": ("quarantined", "too many fields", None, 0), "batch_4.csv": ("quarantined", "empty", None, 0),
        "batch_5.csv": ("merged", None, 0, 0), "batch_2_resent.csv": ("merged", None, 2, 2),
    }
    assert {r.file_name for r in spark.read.parquet(f"{base}/quarantine").collect()} == {"batch_2.csv", "batch_3.csv", "batch_4.csv"}


def test_deliveries_keep_what_a_single_merge_keeps(spark, data_root):
    root = os.path.join(data_root, "sf0.01")
    got = batches_stream.batch_delivery_stream(spark, root).collect()
    merged = labeling.merge_batch_files(spark, root).groupBy("source_batch_file").count().collect()
    assert {r.file_name: r.rows_kept for r in got if r.rows_kept} == {r[0]: r[1] for r in merged}
    assert len(got) == spark.read.parquet(f"{root}/batch_files.parquet").count()
