"""Helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.session import work_path

NO_ID = (1 << 63) - 1  # stands for a null id, so that it orders last


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared working folder and read it back.

    Cuts the lineage: lost executors do not repeat what came before.
    """
    path = work_path(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def key(column: str) -> Column:
    return F.coalesce(F.col(column).cast("long"), F.lit(NO_ID))


def id_or_null(column: str) -> Column:
    return F.when(F.col(column) != NO_ID, F.col(column))


def scratch_partitions(spark: SparkSession, size: int, each: int) -> int:
    """Number of groups so that one holds about ``each`` units."""
    return max(2 * spark.sparkContext.defaultParallelism, -(-size // each))


class Forest:
    """Union-find whose roots are the smallest members."""

    def __init__(self) -> None:
        self.up: dict[int, int] = {}

    def root(self, x: int) -> int:
        up, path = self.up, []
        while (y := up.get(x, x)) != x:
            path.append(x)
            x = y
        for p in path:
            up[p] = x
        return x

    def join(self, a: int, b: int) -> bool:
        a, b = self.root(a), self.root(b)
        if a == b:
            return False
        self.up[max(a, b)] = min(a, b)
        return True


def forest_edges(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The same connections as edges from each node to its smallest peer."""
    forest = Forest()
    for x, y in zip(a.tolist(), b.tolist(), strict=True):
        forest.join(x, y)
    nodes = np.fromiter(forest.up, np.int64, len(forest.up))
    return nodes, np.fromiter((forest.root(x) for x in nodes.tolist()), np.int64, len(nodes))


def _reduce_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = forest_edges(batch["a"].to_numpy(), batch["b"].to_numpy())
        yield pa.record_batch({"a": a, "b": b})


def connected_components(edges: DataFrame, most_steps: int = 60) -> DataFrame:
    """Columns node and component (its smallest member) for nodes with edges.

    ``edges`` has long columns a and b.  Each batch is first reduced to a
    forest; then every node repeatedly hands its larger and its smaller
    neighbours to the smallest one (star contraction), which needs a number
    of steps logarithmic in the size of a component.  Joins are on the node,
    with one row per node on one side, so that a hub can be split.
    """
    state = stage(edges.where("a <> b").select("a", "b").mapInArrow(_reduce_edges, "a long, b long").distinct(), "edges")
    seen = None
    for _ in range(most_steps):
        both = state.unionByName(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        moved = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        state = stage(
            moved.unionByName(least.select("a", F.col("m").alias("b")))
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct(),
            "edges",
        )
        now = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return state.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                state.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        seen = now
    raise RuntimeError(f"components did not settle in {most_steps} steps")
