"""Distributed operators against brute-force versions on odd inputs."""

import collections
import math
import os
import tempfile

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from jobsift.operators import labels, reports
from jobsift.operators.ranking import sequence_rows
from jobsift.plans.curation import labeling_batches
from jobsift.sources.batch_files import batch_records, read_batch_folder
from jobsift.sources.schemas import LABELED_BATCHES
from jobsift.sources.tables import read_csv_export, write_single_csv


def test_sequence_rows_matches_row_number(spark):
    rows = [(i % 3 if i % 7 else None, (i * 37) % 11, i) for i in range(500)]
    df = spark.createDataFrame(rows, "g INT, k INT, id INT")
    got = sequence_rows(df, [F.col("k"), F.col("id")], groups=["g"], num_partitions=7)
    w = Window.partitionBy("g").orderBy("k", "id")
    want = df.withColumn("rank", F.row_number().over(w))
    key = lambda r: tuple((v is None, v if v is not None else 0) for v in r)
    assert sorted(got.collect(), key=key) == sorted(want.collect(), key=key)


def test_labeling_batches_sizes(spark):
    n = 4857
    df = spark.range(n).select(
        F.col("id").alias("job_id"), F.lit(1.0).alias("listed_time"), F.lit("d").alias("description"),
        F.lit("t").alias("title"),
    )
    out = labeling_batches(df).groupBy("batch_number").count().collect()
    sizes = {r.batch_number: r["count"] for r in out}
    assert len(sizes) == 122 and sizes[122] == 17 and all(v == 40 for k, v in sizes.items() if k != 122)


def test_keep_last_orders_files_as_text(spark):
    rows = [
        ("batch_10.csv", 1, 7, 1, "Core"),
        ("batch_2.csv", 3, 7, 2, "Exclude"),
        ("batch_2.csv", 1, None, 3, "Adjacent"),
        ("batch_3.csv", 2, None, 4, "Core "),
        ("batch_1.csv", 5, 8, 5, None),
    ]
    df = spark.createDataFrame(rows, "source_batch_file STRING, row_in_file INT, job_id BIGINT, agent_row_id BIGINT, ai_manual_label STRING")
    got = {r.job_id: r for r in labels.merge_batches(df).collect()}
    assert got[7].source_batch_file == "batch_2.csv"
    assert got[None].ai_manual_label == "Core "
    assert len(got) == 3
    audit = labels.duplicate_audit(df).first()
    assert (audit.rows_before, audit.surplus_job_id_rows, audit.surplus_agent_row_id_rows, audit.rows_after) == (5, 2, 0, 3)


def test_batch_csvs_align_columns_by_name(spark):
    folder = tempfile.mkdtemp(prefix="jobsift-batches-")
    with open(os.path.join(folder, "batch_10.csv"), "w") as f:
        f.write("job_id,ai_manual_label,agent_row_id\n7,Core,1\n8,\"Adjacent, maybe\",2\n")
    with open(os.path.join(folder, "batch_2.csv"), "w") as f:
        f.write("agent_row_id,job_id,ai_manual_label\n3,7,Exclude\n4,9,\"multi\nline\"\n")
    df = batch_records(read_batch_folder(spark, folder), LABELED_BATCHES)
    merged = {r.job_id: r for r in labels.merge_batches(df).collect()}
    assert merged[7].ai_manual_label == "Exclude" and merged[7].agent_row_id == 3
    assert merged[8].ai_manual_label == "Adjacent, maybe"
    assert merged[9].ai_manual_label == "multi\nline" and merged[9].row_in_file == 2


def test_csv_export_round_trip(spark):
    # Made-up review rows with commas, quotes, newlines, empty strings and nulls.
    rows = [(1, 'a, "quoted"', "line1\nline2", ""), (2, None, "", None), (3, "plain", "x", "Core")]
    schema = "job_id BIGINT, title STRING, description STRING, label STRING"
    df = spark.createDataFrame(rows, schema)
    path = os.path.join(tempfile.mkdtemp(prefix="jobsift-export-"), "core")
    write_single_csv(df, path)
    back = read_csv_export(spark, path, df.schema)
    assert sorted(back.collect(), key=lambda r: r.job_id) == sorted(df.collect(), key=lambda r: r.job_id)


def test_crosstab_margins_and_case_variants(spark):
    rows = [("Core", "High"), ("Core", "high"), ("Adjacent", "High"), ("Adjacent", ""), (None, "High")]
    df = spark.createDataFrame(rows, "l STRING, c STRING")
    got = {(r.l, r.c): r["count"] for r in reports.crosstab_long(df, "l", "c", "l", "c").collect()}
    assert got[("Core", "High")] == 1 and got[("Core", "")] == 0 and got[("Core", "high")] == 1
    assert got[("Core", "All")] == 2 and got[("All", "High")] == 3 and got[("All", "All")] == 5
    assert got[(None, "High")] == 1
    assert len(got) == 3 * 3 + 3 + 3 + 1


def test_top_values_ties_and_nulls(spark):
    rows = [("b",), ("a",), (None,), ("b",), ("a",), (None,), ("c",)]
    df = spark.createDataFrame(rows, "v STRING")
    got = [(r.v, r["count"], r["rank"]) for r in reports.top_values(df, "v", "v", 3, nulls="keep").collect()]
    assert got == [(None, 2, 1), ("a", 2, 2), ("b", 2, 3)]
    dropped = [r.v for r in reports.top_values(df, "v", "v", 10, nulls="drop").collect()]
    assert dropped == ["a", "b", "c"]


def test_read_table_csv_at_depth_and_missing(spark, tmp_path):
    import pytest

    from jobsift.sources.schemas import SKILLS
    from jobsift.sources.tables import MissingTableError, read_table

    nested = tmp_path / "raw" / "2024" / "lookups"
    nested.mkdir(parents=True)
    # Made-up lookup rows; one name holds a comma, quotes and a line break.
    (nested / "skills.csv").write_text(
        "﻿skill_abr,skill_name\nIT,Information Technology\nRSCH,\"Research, \"\"applied\"\"\nand basic\"\nNONE,\n",
        encoding="utf-8",
    )
    df = read_table(spark, str(tmp_path / "raw"), "skills", SKILLS, fmt="csv")
    rows = {r.skill_abr: r.skill_name for r in df.collect()}
    assert rows == {"IT": "Information Technology", "RSCH": 'Research, "applied"\nand basic', "NONE": None}
    with pytest.raises(MissingTableError):
        read_table(spark, str(tmp_path / "raw"), "industries", fmt="csv")
    with pytest.raises(MissingTableError):
        read_table(spark, str(tmp_path / "raw"), "postings")
