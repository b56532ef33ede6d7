"""Wording of incoming requests that the relevance model doesn't know.

Each micro-batch writes one narrow row of term counts per request, and the
daily report is worked out from these rows.  So a request counts on the day it
was sent however late it arrives, and nothing has to be kept in memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift.ml import features
from jobsift.ml.features import VocabularyParams
from jobsift.operators.joins import sized_broadcast
from jobsift.session import work_path
from jobsift.sources.schemas import SCORING_REQUESTS
from jobsift.streaming.common import arrivals_in_order, file_stream, read_output, run_to_completion, write_batch

TERM_COUNTS = (
    StructType().add("request_id", "long").add("received_at", "timestamp").add("day", "date")
    .add("terms", "long").add("known_terms", "long")
)


def term_counts(requests: DataFrame, vocabulary: DataFrame, params: VocabularyParams = VocabularyParams()) -> DataFrame:
    """Distinct terms of each request, and how many of them ``vocabulary``
    (column ``term``) holds.  Requests without terms have 0 of both."""
    once = requests.dropDuplicates(["request_id", "received_at"])
    texts = features.document_tokens(features.with_model_text(once, features.REQUEST_TEXT_COLUMNS), params.stops())
    day = F.date_from_unix_date(F.floor(F.unix_seconds("sent_at") / 86_400).cast("int"))
    each = texts.select("request_id", "received_at", day.alias("day"), F.explode_outer(F.array_distinct("_terms")).alias("term"))
    known = sized_broadcast(vocabulary.select("term", F.lit(True).alias("_known")), params.max_features)
    return each.join(known, "term", "left").groupBy("request_id", "received_at", "day").agg(
        F.count("term").alias("terms"), F.count("_known").alias("known_terms")
    )


def daily_report(counts: DataFrame) -> DataFrame:
    """Requests, terms and known terms per day of sending (UTC).  Of a request
    that was sent again, the row received first counts."""
    first = counts.groupBy("request_id").agg(F.min_by(F.struct("day", "terms", "known_terms"), "received_at").alias("_row"))
    days = first.select("_row.*").groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("terms").alias("terms"), F.sum("known_terms").alias("known_terms")
    )
    return days.withColumn("known_percent", F.try_divide("known_terms", "terms") * 100)


def watch_vocabulary(spark: SparkSession, root: str, vocabulary: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Count the terms of requests arriving under ``root`` and return the daily
    report of all that have arrived so far.  A later call with the same ``out``
    and ``checkpoint`` goes on where this one stopped."""

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(term_counts(batch, vocabulary), out, batch_id)

    stream = file_stream(spark, root, "scoring_requests", SCORING_REQUESTS)
    run_to_completion(stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint))
    return daily_report(read_output(spark, out, TERM_COUNTS))


def vocabulary_drift_stream(spark: SparkSession, root: str) -> DataFrame:
    """Share of the terms in each day's requests that the relevance model
    knows, to see when it needs retraining."""
    from jobsift.plans import modeling

    base = work_path(spark, "vocabulary-drift")
    modeling.fit_vocabulary(spark, root).write.parquet(f"{base}/vocabulary")
    arrivals = arrivals_in_order(spark, root, "scoring_requests", "received_at", f"{base}/arrivals")
    return watch_vocabulary(spark, arrivals, spark.read.parquet(f"{base}/vocabulary"), f"{base}/out", f"{base}/checkpoint")
