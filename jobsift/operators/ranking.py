"""Consecutive row numbers over a total order, without a one-task window.

``row_number()`` over a window with no (or a coarse) partition key moves a
whole group into one task.  :func:`sequence_rows` instead range-partitions
the rows by the order, numbers them inside each range, and adds the number
of rows of the same group in earlier ranges.  The per-range counts form a
table of at most ``partitions x groups`` rows, which is what gets
broadcast; the rows themselves are shuffled once.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsift.operators.joins import sized_broadcast
from jobsift.session import checkpoint_root

# The per-range counts are broadcast up to this many rows.
OFFSETS_BROADCAST_MAX_ROWS = 2_000_000


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sequence_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    groups: Sequence[str] = (),
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: 1, 2, ... in ``order`` within each group of ``groups``.

    Rows equal in every order key receive consecutive numbers, ordered by a
    hash of the whole row; give a unique tie-breaker when the order among
    them matters.  Meant for few groups (labels, classes); the offsets table
    grows with partitions x groups.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A hash of the whole row ends the key, so rows that tie on the order keys
    # (a hot value) still spread over ranges; only exact copies stay together.
    tie = F.xxhash64(*[F.col(c) for c in df.columns])
    keys = [F.col(g) for g in groups] + [_c(o) for o in order] + [tie]
    checkpoint_root(spark)
    # The ranged rows are checkpointed to the shared folder: the per-range
    # counts and the final numbering then read one materialised copy instead
    # of re-running the input plan, and positions stay fixed if an executor
    # is lost.
    ranged = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        .withColumn(
            "_local",
            F.monotonically_increasing_id() - F.shiftleft(F.col("_range").cast("long"), 33),
        )
        .checkpoint(eager=True)
    )
    stats = ranged.groupBy("_range", *groups).agg(
        F.min("_local").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stats.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).select(
        F.col("_range").alias("_o_range"),
        *[F.col(g).alias(f"_o_g{i}") for i, g in enumerate(groups)],
        "_first",
        "_offset",
    )
    offsets = sized_broadcast(offsets, OFFSETS_BROADCAST_MAX_ROWS)
    cond = [F.col("_range") == F.col("_o_range")] + [
        F.col(g).eqNullSafe(F.col(f"_o_g{i}")) for i, g in enumerate(groups)
    ]
    joined = ranged.join(offsets, cond, "inner")
    rank = (F.col("_offset") + F.col("_local") - F.col("_first") + F.lit(1)).alias(rank_col)
    return joined.select(*df.columns, rank)
