"""Labeled batches as they arrive.

* :func:`upsert_stream` keeps the last label per posting from a stream of
  labeled rows.
* :func:`take_deliveries` reads whole batch files, merges the readable ones,
  puts the others in quarantine and keeps a register of all of them.

A stored row is replaced only by one that comes later in the order of file
name and position, whatever the arrival time, so the result equals a one-shot
merge of everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift.operators.labels import merge_batches
from jobsift.session import work_path
from jobsift.sources.batch_files import PROBLEMS, file_records, parsed_files
from jobsift.sources.schemas import BATCH_FILE_RECORDS, BATCH_FILES, LABELED_BATCHES, columns
from jobsift.streaming.common import arrivals_in_order, file_stream, read_output, run_to_completion, write_batch
from jobsift.streaming.runs import RunTable

DELIVERED_ROWS = StructType([*BATCH_FILE_RECORDS.fields, *columns("source_batch_file STRING, row_in_file INT").fields])
REGISTER = columns("file_name STRING, reason STRING, records BIGINT")


def upsert_stream(spark: SparkSession, root: str, table: str, checkpoint: str) -> DataFrame:
    """Merge the labeled rows arriving under ``root`` into the stored table and
    return it once all available input is merged."""
    stored = RunTable(spark, table, LABELED_BATCHES, merge_batches)
    writer = (
        file_stream(spark, root, "labeled_batches", LABELED_BATCHES)
        .writeStream.foreachBatch(stored.upsert)
        .option("checkpointLocation", checkpoint)
    )
    run_to_completion(writer)
    return stored.read()


def upsert_labeled_batches(spark: SparkSession, root: str) -> DataFrame:
    """The merged label table, kept up to date from the batch rows in the order
    they were labeled; a fresh run under the shared folder."""
    base = work_path(spark, "label-upsert")
    arrivals = arrivals_in_order(spark, root, "labeled_batches", "labeled_at", f"{base}/arrivals")
    return upsert_stream(spark, arrivals, f"{base}/table", f"{base}/checkpoint")


def take_deliveries(spark: SparkSession, root: str, out: str, checkpoint: str) -> DataFrame:
    """Take in the batch files arriving under ``root`` and return the register.

    Under ``out`` are the merged rows, the unreadable files with their content
    and the register of deliveries.  An unreadable file counts as replaced once
    a readable one has its name with '_resent' before '.csv'.
    """
    merged = RunTable(spark, f"{out}/merged", DELIVERED_ROWS, merge_batches)

    def take(files: DataFrame, batch_id: int) -> None:
        parsed = parsed_files(files, BATCH_FILE_RECORDS).persist()
        merged.upsert(file_records(parsed.where("problem IS NULL"), BATCH_FILE_RECORDS), batch_id)
        reason = F.element_at(F.create_map(*[F.lit(x) for pair in PROBLEMS.items() for x in pair]), F.col("problem"))
        register = parsed.select("file_name", reason.alias("reason"), F.size("records").cast("long").alias("records"))
        register = register.withColumn("records", F.when(F.col("reason").isNull(), F.col("records")))
        broken = files.join(register.where("reason IS NOT NULL").select("file_name", "reason"), "file_name")
        write_batch(broken, f"{out}/quarantine", batch_id)
        write_batch(register, f"{out}/register", batch_id)
        parsed.unpersist()

    run_to_completion(
        file_stream(spark, root, "batch_files", BATCH_FILES).writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    )
    register = read_output(spark, f"{out}/register", REGISTER)
    kept = merged.read().groupBy(F.col("source_batch_file").alias("file_name")).agg(F.count("*").alias("rows_kept"))
    resent = register.where("reason IS NULL AND file_name LIKE '%\\_resent.csv'").select(
        F.regexp_replace("file_name", r"_resent\.csv\z", ".csv").alias("file_name"), F.lit(True).alias("resent")
    )
    status = F.when(F.col("reason").isNull(), "merged").when(F.col("resent"), "replaced").otherwise("quarantined")
    return register.join(kept, "file_name", "left").join(resent, "file_name", "left").select(
        "file_name", status.alias("status"), "reason", "records", F.coalesce("rows_kept", F.lit(0)).alias("rows_kept")
    )


def batch_delivery_stream(spark: SparkSession, root: str) -> DataFrame:
    """What became of every delivered batch file: merged, in quarantine or
    replaced, with its records and how many of them the merged table keeps."""
    base = work_path(spark, "batch-deliveries")
    arrivals = arrivals_in_order(spark, root, "batch_files", "file_name", f"{base}/arrivals", slices=3)
    return take_deliveries(spark, arrivals, f"{base}/out", f"{base}/checkpoint")
