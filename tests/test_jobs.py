"""Batch jobs write every stage output and refuse to overwrite by default."""

import os

import pytest
from pyspark.errors import AnalysisException

from jobsift.plans import curation, labeling
from jobsift.sources.tables import read_table


def test_curation_and_label_jobs(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    out = str(tmp_path)
    paths = curation.run_curation(spark, root, f"{out}/curation")
    scored = spark.read.parquet(paths["scored"])
    assert spark.read.parquet(paths["core_pool"]).count() == scored.where("in_core").count()
    assert len(spark.read.parquet(paths["broad_pool"]).columns) == 25
    with pytest.raises(AnalysisException):
        curation.run_curation(spark, root, f"{out}/curation")
    curation.run_curation(spark, root, f"{out}/curation", mode="overwrite")

    batches = curation.prepare_labeling_batches(spark, root)
    curation.write_labeling_batches(batches, f"{out}/batches")
    folders = [d for d in os.listdir(f"{out}/batches") if d.startswith("batch_number=")]
    assert len(folders) == batches.select("batch_number").distinct().count()

    merged = labeling.run_batch_merge(spark, read_table(spark, root, "labeled_batches"), f"{out}/merge")
    assert spark.read.parquet(merged["merged"]).count() == labeling.merge_labeled_batches(spark, root).count()
    cleaned = labeling.run_label_cleaning(spark, read_table(spark, root, "agent_reviews"), f"{out}/clean")
    reports = labeling.run_label_reports(spark, spark.read.parquet(cleaned["cleaned"]), f"{out}/reports")
    assert len(reports) == 15
    summary = spark.read.text(reports["summary"]).collect()
    assert any(r.value.startswith("Postings: ") for r in summary)
