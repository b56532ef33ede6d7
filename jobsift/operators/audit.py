"""Exact duplicate audits that avoid shuffling whole rows.

Counting distinct rows with ``distinct()`` ships every full row (with its
long description) through a shuffle.  :func:`count_distinct_rows` first
shuffles only a 64-bit hash per row; rows whose hash is unique are distinct
for sure, and only rows sharing a hash with another row -- exact repeats and
the rare collision -- are compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsift.operators.joins import sized_broadcast

# Hashes of repeated rows are broadcast up to this many values.
REPEATED_HASHES_BROADCAST_MAX = 5_000_000


def count_distinct_rows(df: DataFrame) -> Column:
    """A scalar Column: the exact number of distinct rows of ``df`` (nulls
    equal to nulls), computed without shuffling full rows."""
    hashed = df.withColumn("_h", F.xxhash64(*[F.col(c) for c in df.columns]))
    per_hash = hashed.groupBy("_h").agg(F.count(F.lit(1)).alias("_n"))
    unique_hashes = per_hash.where(F.col("_n") == 1).select(F.count(F.lit(1))).scalar()
    repeated = sized_broadcast(per_hash.where(F.col("_n") > 1).select("_h"), REPEATED_HASHES_BROADCAST_MAX)
    repeated_distinct = (
        hashed.join(repeated, "_h", "left_semi").distinct().select(F.count(F.lit(1))).scalar()
    )
    return unique_hashes + repeated_distinct


def distinct_with_null(c: str) -> Column:
    """Number of distinct values of column ``c``, null counted as one value."""
    return F.count_distinct(F.col(c)) + F.coalesce(F.max(F.col(c).isNull().cast("long")), F.lit(0))
