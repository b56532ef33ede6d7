"""Ranked lexical search: exact inner products on sparse ball trees.

A text's score for a query is the inner product of two sparse vectors: what the
query's terms weigh, and how much the text makes of each of them.  Every task
arranges its texts in ball trees.  A ball's centroid and radius bound the score
of all texts in it, so a query takes the most promising ball first and stops
once no ball left can reach its best results so far.  Bounds are computed in
doubles and rounded up; texts that remain are scored in whole numbers.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.shared import id_or_null, key, stage, table
from jobsift.llm.words import row_slices, split_words, text_buffers

SLICE_BYTES = 4 << 20
TREE_TEXTS = 8192
TREE_TERMS = 1 << 20
LEAF = 64
QUERY_CELLS = 1 << 23  # queries times terms that are searched at once

# terms are runs of ASCII letters, digits and everything beyond ASCII
IS_TERM = np.zeros(256, dtype=bool)
IS_TERM[0x30:0x3A] = IS_TERM[0x41:0x5B] = IS_TERM[0x61:0x7B] = IS_TERM[0x80:] = True


def term_weight(texts: int, having: int) -> int:
    """What a term weighs that ``having`` of all ``texts`` hold."""
    return floor(1000 * log((2 * texts + 2) / (2 * having + 1)))


def term_impacts(count: np.ndarray, length: np.ndarray, texts: int, total: int) -> np.ndarray:
    """How much texts make of terms that occur ``count`` times in ``length`` terms."""
    norm = 100 - 25 + 25 * length * texts // total
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


@dataclass(frozen=True)
class Queries:
    """Query ids, the sorted hashes of their terms, and how often each query
    (row) has each term (column)."""

    ids: list[int]
    terms: np.ndarray
    counts: np.ndarray


def read_queries(ids: list[int], texts: list[str]) -> Queries:
    words = split_words(*text_buffers(pa.array(texts, pa.string())), lower=True, inside=IS_TERM)
    terms, column = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros((len(ids), len(terms)), np.int64)
    np.add.at(counts, (np.repeat(np.arange(len(ids)), np.diff(words.offsets)), column), 1)
    return Queries(ids, terms, counts)


def _query_blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries in blocks that fit every task."""
    ids, texts, size = [], [], 0
    for row in queries.toLocalIterator():
        ids.append(row["id"])
        texts.append(row["text"])
        size += 1 + len(row["text"]) // 2  # a term has at least one character and one beside it
        if len(ids) * size > QUERY_CELLS:
            yield read_queries(ids, texts)
            ids, texts, size = [], [], 0
    if ids:
        yield read_queries(ids, texts)


def _profile(shared) -> Callable:
    """Length of every text and the query terms in it, with their counts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = shared.value.terms
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for a, b in row_slices(offsets, SLICE_BYTES):
                at = offsets[a : b + 1]
                words = split_words(data[at[0] : at[-1]], at - at[0], lower=True, inside=IS_TERM)
                place = np.minimum(np.searchsorted(terms, words.hashes), max(len(terms) - 1, 0))
                known = terms[place] == words.hashes if len(terms) else np.zeros(len(place), bool)
                row = np.repeat(np.arange(b - a), np.diff(words.offsets))[known]
                pair, count = np.unique(row * len(terms) + place[known], return_counts=True)
                row, term = np.divmod(pair, max(len(terms), 1))
                starts = pa.array(np.searchsorted(row, np.arange(b - a + 1)), pa.int32())
                yield pa.record_batch({
                    "id": batch["id"].slice(a, b - a),
                    "length": np.diff(words.offsets),
                    "terms": pa.ListArray.from_arrays(starts, pa.array(term, pa.int32())),
                    "counts": pa.ListArray.from_arrays(starts, pa.array(count, pa.int32())),
                })

    return run


def _count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of the partition each term occurs."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        found = np.bincount(batch["terms"].flatten().to_numpy(), minlength=len(total))
        found[: len(total)] += total
        total = found
    yield pa.record_batch({"term": np.flatnonzero(total), "texts": total[total > 0]})


@dataclass
class Sparse:
    """Rows of (column, value) pairs; none is empty."""

    starts: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def take(self, rows: np.ndarray) -> Sparse:
        sizes = self.starts[rows + 1] - self.starts[rows]
        starts = np.r_[0, np.cumsum(sizes)]
        at = np.arange(starts[-1]) + np.repeat(self.starts[rows] - starts[:-1], sizes)
        return Sparse(starts, self.columns[at], self.values[at])

    def dot(self, vector: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.values * vector[self.columns], self.starts[:-1])

    def dense(self, row: int, width: int) -> np.ndarray:
        out = np.zeros(width)
        part = slice(self.starts[row], self.starts[row + 1])
        out[self.columns[part]] = self.values[part]
        return out


class BallTree:
    """Nested balls around sparse vectors, halved down to small leaves."""

    def __init__(self, vectors: Sparse, width: int):
        self.centroids: list[np.ndarray] = []
        self.radii: list[float] = []
        self.children: list[tuple[int, int] | None] = []
        self.members: list[np.ndarray] = []
        self._grow(vectors, np.arange(len(vectors.starts) - 1), width)

    def _grow(self, vectors: Sparse, members: np.ndarray, width: int) -> int:
        centroid = np.bincount(vectors.columns, vectors.values, width) / len(members)
        own = np.add.reduceat(vectors.values**2, vectors.starts[:-1])
        middle = centroid @ centroid
        away = own - 2 * vectors.dot(centroid) + middle
        node = len(self.radii)
        self.centroids.append(centroid)
        # what rounding may have taken from the distance is added to it
        self.radii.append(float(np.sqrt(max(away.max(), 0.0) + 1e-9 * (own.max() + middle))))
        self.children.append(None)
        self.members.append(members)
        if len(members) > LEAF:
            one = vectors.dense(int(away.argmax()), width)
            to_one = vectors.dot(one)
            other = vectors.dense(int((own - 2 * to_one).argmax()), width)
            order = np.argsort(to_one - vectors.dot(other), kind="stable")
            halves = np.sort(order[: len(order) // 2]), np.sort(order[len(order) // 2 :])
            self.children[node] = tuple(self._grow(vectors.take(h), members[h], width) for h in halves)
            self.members[node] = members[:0]
        return node


def _search(shared, weights: np.ndarray, texts: int, total: int, k: int) -> Callable:
    """The partition's k best texts of every query."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        exact = queries.counts * weights
        # the root of a weight goes to either side, which keeps balls small where little is at stake
        root = np.sqrt(weights)
        rough = queries.counts * root
        reach = np.sqrt((rough * rough).sum(axis=1))
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in queries.ids]

        def visit(ids: np.ndarray, impacts: Sparse) -> None:
            tree = BallTree(Sparse(impacts.starts, impacts.columns, impacts.values * root[impacts.columns]), len(weights))
            bounds = rough @ np.array(tree.centroids).T + reach[:, None] * np.array(tree.radii)
            bounds = bounds * (1 + 1e-9) + 1
            leaves = {i: impacts.take(m) for i, m in enumerate(tree.members) if len(m)}
            for q in range(len(queries.ids)):
                score, found = best[q]
                least = score[-1] if len(score) == k else 1
                row, bound = exact[q], bounds[q].tolist()
                waiting = [(-bound[0], 0)]
                while waiting and -waiting[0][0] >= least:
                    _, node = heapq.heappop(waiting)
                    if tree.children[node]:
                        for child in tree.children[node]:
                            heapq.heappush(waiting, (-bound[child], child))
                        continue
                    new = leaves[node].dot(row)
                    take = new >= least
                    if take.any():
                        score, found = np.r_[score, new[take]], np.r_[found, ids[tree.members[node][take]]]
                        order = np.lexsort((found, -score))[:k]
                        score, found = score[order], found[order]
                        least = score[-1] if len(score) == k else 1
                best[q] = score, found

        held, size = [], 0
        for batch in batches:
            for at in range(0, len(batch), TREE_TEXTS):
                part = batch.slice(at, TREE_TEXTS)
                held.append(part)
                size += len(part["terms"].flatten())
                if size >= TREE_TERMS or sum(map(len, held)) >= TREE_TEXTS:
                    _with_impacts(held, texts, total, visit)
                    held, size = [], 0
        _with_impacts(held, texts, total, visit)
        for q, (score, found) in zip(queries.ids, best, strict=True):
            if len(score):
                yield pa.record_batch({"query": np.full(len(score), q, np.int64), "id": found, "score": score})

    return run


def _with_impacts(held: list[pa.RecordBatch], texts: int, total: int, visit: Callable) -> None:
    """Hand over the texts that have a query term, with the impact of each."""
    rows = pa.Table.from_batches(held) if held else None
    if not rows or not len(rows):
        return
    rows = rows.combine_chunks()
    ids, length = rows["id"].to_numpy(), rows["length"].to_numpy()
    terms, counts = rows["terms"].combine_chunks(), rows["counts"].combine_chunks()
    sizes = np.diff(terms.offsets.to_numpy()).astype(np.int64)
    impact = term_impacts(counts.flatten().to_numpy().astype(np.int64), np.repeat(length, sizes), texts, total)
    some = sizes > 0
    if some.any():
        visit(ids[some], Sparse(np.r_[0, np.cumsum(sizes[some])], terms.flatten().to_numpy().astype(np.int64), impact))


def search_texts(
    docs: DataFrame, queries: DataFrame, k: int = 20,
    id_column: str = "doc_id", text_column: str = "text", query_id: str = "item_id", query_text: str = "text",
) -> DataFrame:
    """The k best texts for every query: query id, rank (from 1), id, score.

    Terms are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z as a-z.  Rare terms weigh more; repeats in a text count less and
    less, and less in long texts.  Only scores above 0 are listed, equal ones
    by id.  Null and empty texts match nothing and do not count in the
    statistics.  Rows of ``docs`` that share an id are texts of their own; a
    null id orders after all others.  Queries without an id or text give no
    rows, and of queries that share an id only the first text in order counts.

    Queries may be any number; they are read in blocks, and each block goes over
    the texts once.
    """
    spark = docs.sparkSession
    texts = docs.where(F.length(text_column) > 0).select(key(id_column).alias("id"), F.col(text_column).alias("text"))
    asked = (
        queries.where(F.col(query_id).isNotNull() & (F.length(query_text) > 0))
        .groupBy(F.col(query_id).cast("long").alias("id")).agg(F.min(query_text).alias("text"))
    )
    found = spark.createDataFrame([], "query long, id long, score long")
    for block in _query_blocks(asked):
        shared = spark.sparkContext.broadcast(block)
        profile = stage(texts.mapInArrow(_profile(shared), "id long, length long, terms array<int>, counts array<int>"), "query-terms")
        n, total = profile.where("length > 0").agg(F.count("*"), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not n:
            continue
        having = profile.select("terms").mapInArrow(_count_texts, "term long, texts long").groupBy("term").agg(F.sum("texts"))
        weights = np.zeros(len(block.terms), np.int64)  # terms that no text has stay at 0
        for term, count in having.collect():
            weights[term] = term_weight(n, count)
        found = found.unionByName(profile.mapInArrow(_search(shared, weights, n, total, k), "query long, id long, score long"))
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        F.col("query").alias(query_id), "rank", id_or_null("id").alias(id_column), "score"
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return search_texts(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
