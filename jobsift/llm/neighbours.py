"""Nearest neighbours of a query set by a block matrix join.

Queries and candidates are dealt to blocks, and each pair of blocks is one
tile.  A tile multiplies vectors rounded to int8 and bounds the rounding error,
so most candidates are ruled out without a product in full precision; the rest
are recomputed on the original vectors.  Each tile keeps its best candidates
for each query, and the tiles' lists are merged by a heap.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import table
from jobsift.llm.vectors import cosines, usable_vectors

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 8192
TILE_ROWS = 512


def _quantised(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unit vectors as int8 steps, the step of each, and the length of what
    rounding left over."""
    unit = values / np.sqrt((values * values).sum(axis=1))[:, None]
    step = np.abs(unit).max(axis=1) / 127
    rounded = np.rint(unit / step[:, None]).astype(np.int8)
    return rounded, step, np.sqrt(((unit - rounded * step[:, None]) ** 2).sum(axis=1))


def tile_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, values: np.ndarray, k: int
) -> Iterator[tuple[int, list[tuple[float, int]]]]:
    """For each query, its k nearest rows of the tile as (-cosine, id), in order."""
    q, q_step, q_left = _quantised(queries)
    c, c_step, c_left = _quantised(values)
    # products of int8 vectors stay below 2**24 for up to 1,040 dimensions, where single precision sums them exactly
    exact = np.float32 if q.shape[1] <= 1040 else np.float64
    right = c.T.astype(exact)
    for at in range(0, len(q), TILE_ROWS):
        part = slice(at, at + TILE_ROWS)
        near = (q[part].astype(exact) @ right) * q_step[part, None] * c_step
        # |a.b - a'.b'| <= |a - a'| + |b - b'| + |a - a'| |b - b'| for unit a and b
        slack = q_left[part, None] * (1 + c_left) + c_left + 1e-6
        same = query_ids[part, None] == ids
        low = np.where(same, -np.inf, near - slack)
        most = min(k, low.shape[1])
        floor = np.partition(low, low.shape[1] - most, axis=1)[:, low.shape[1] - most]
        for i, row in enumerate((near + slack >= floor[:, None]) & ~same):
            left = np.flatnonzero(row)
            if len(left):
                score = cosines(np.broadcast_to(queries[at + i], (len(left), queries.shape[1])), values[left])
                best = np.lexsort((ids[left], -score))[:k]
                yield int(query_ids[at + i]), list(zip((-score[best]).tolist(), ids[left][best].tolist(), strict=True))


def _tiles(k: int) -> Callable:
    def run(tile: pa.Table) -> pa.Table:
        left, right = tile.filter(tile["asking"]), tile.filter(pc.invert(tile["asking"]))
        out = {"query_id": [], "score": [], "id": []}
        sides = []
        for side in (left, right) if len(left) and len(right) else ():
            rows, values = usable_vectors(side["vector"].combine_chunks())
            ids, first = np.unique(side["id"].to_numpy()[rows], return_index=True)
            sides += [ids, values[first]]
        if sides and len(sides[0]) and len(sides[2]) and sides[1].shape[1] == sides[3].shape[1]:
            for query, best in tile_neighbours(*sides, k):
                out["query_id"].append(query)
                out["score"].append([-s for s, _ in best])
                out["id"].append([i for _, i in best])
        return pa.table(out, schema=_TILE)

    return run


_TILE = pa.schema([("query_id", pa.int64()), ("score", pa.list_(pa.float64())), ("id", pa.list_(pa.int64()))])


def _merge(k: int) -> Callable:
    def run(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[tuple[float, int]] = []
        for batch in batches:
            lists = [
                [(-s, i) for s, i in zip(scores.as_py(), ids.as_py(), strict=True)]
                for scores, ids in zip(batch["score"], batch["id"], strict=True)
            ]
            best = list(dict.fromkeys(heapq.merge(best, *lists)))[:k]
        yield pa.record_batch({
            "query_id": np.full(len(best), group[0].as_py(), np.int64),
            "rank": np.arange(1, len(best) + 1, dtype=np.int32),
            "vec_id": np.array([i for _, i in best], np.int64),
            "score": np.array([-s for s, _ in best], np.float64),
        })

    return run


def nearest_neighbours(
    vectors: DataFrame, is_query: Column, k: int = 5, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The k nearest other rows of each query row by cosine.

    Returns query_id, rank (from 1), vec_id and score, ties to the smaller id.
    Queries are a stated part of the rows, and meet all rows in blocks.
    Vectors that are null, zero or of another length than the others, or hold
    null or non-finite components, take no part; nor do rows without an id.
    Rows that share an id count once.  A query with fewer than k candidates gets all.
    """
    rows = vectors.where(F.col(id_column).isNotNull()).select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), is_query.alias("asks")
    )
    counts = rows.agg(F.count("*"), F.count_if("asks")).first()
    query_blocks, blocks = (max(1, -(-n // size)) for n, size in zip(counts[::-1], (QUERY_BLOCK, CANDIDATE_BLOCK), strict=True))

    def deal(part: DataFrame, asking: bool, own: tuple[str, int], other: tuple[str, int]) -> DataFrame:
        return part.select(
            "id", "vector", F.lit(asking).alias("asking"),
            F.pmod(F.xxhash64("id"), F.lit(own[1])).alias(own[0]),
            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other[1] - 1).cast("long"))).alias(other[0]),
        )

    sides = ("q", query_blocks), ("c", blocks)
    both = deal(rows.where("asks"), True, *sides).unionByName(deal(rows, False, *sides[::-1]))
    tiles = both.groupBy("q", "c").applyInArrow(_tiles(k), "query_id long, score array<double>, id array<long>")
    return tiles.groupBy("query_id").applyInArrow(_merge(k), "query_id long, rank int, vec_id long, score double")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
