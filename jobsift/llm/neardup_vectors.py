"""Links between near-equal vectors by counting projection collisions.

Vectors are projected on many lines: sums of a few signed axes of several
random rotations.  A vector joins the sorted run of a line only where it lies
far out, which keeps runs short.  In each run, every vector collides with those
inside a window centred on it.  Pairs that collide often enough over all runs
are checked exactly.  The count that is asked for comes from simulated pairs of
just the wanted cosine, so that a set share of true pairs passes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.buckets import Packer, unpack
from jobsift.llm.shared import connected_components, scratch_partitions, stage, table
from jobsift.llm.vectors import cosines, usable_vectors

AXES, OUTERMOST = 3, 5
RECORDS_EACH = 1 << 19
PAIRS_AT_ONCE = 1 << 21
RECORD = {"run": "int64", "id": "int64", "value": "float32"}
COLLISION = {"a": "int64", "b": "int64", "times": "int32"}


@dataclass(frozen=True)
class Projections:
    """The lines, the half-width of the windows and the collisions asked for."""

    width: int
    rotations: int
    reach: float
    least: int
    seed: int = 17

    def records(self, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each line position: the run each vector joins, and its place there."""
        unit = values / np.sqrt((values * values).sum(axis=1))[:, None]
        rng = np.random.default_rng(self.seed)
        outermost, axes = min(OUTERMOST, self.width), min(AXES, self.width)
        for rotation in range(self.rotations):
            turned = unit @ np.linalg.qr(rng.normal(size=(self.width, self.width)))[0]
            top = np.sort(np.argpartition(-np.abs(turned), outermost - 1, axis=1)[:, :outermost], axis=1)
            far = np.take_along_axis(turned, top, 1)
            code = 2 * top + (far < 0)
            for chosen in combinations(range(outermost), axes):
                run = np.full(len(unit), rotation, np.int64)
                for i in chosen:
                    run = run * (2 * self.width) + code[:, i]
                yield run, np.abs(far[:, chosen]).sum(axis=1) / np.sqrt(axes)


def calibrate(width: int, cosine: float, recall: float = 0.9995, pairs: int = 4000) -> Projections:
    """The largest number of collisions that ``recall`` of all pairs with just
    this cosine reach, with as many rotations as that needs to be two."""
    rng = np.random.default_rng(5)
    x = rng.normal(size=(pairs, width))
    x /= np.sqrt((x * x).sum(axis=1))[:, None]
    side = rng.normal(size=(pairs, width))
    side -= (side * x).sum(axis=1)[:, None] * x
    side /= np.maximum(np.sqrt((side * side).sum(axis=1)), 1e-12)[:, None]
    y = cosine * x + np.sqrt(1 - cosine * cosine) * side
    reach = 2.5 * np.sqrt((2 - 2 * cosine) / width)
    rotations = 12
    while True:
        trial = Projections(width, rotations, reach, 1)
        (run_x, at_x), (run_y, at_y) = ([np.stack(r, 1) for r in zip(*trial.records(v), strict=True)] for v in (x, y))
        met = np.zeros(pairs, np.int64)
        each = run_x.shape[1] // rotations
        for i in range(0, run_x.shape[1], each):  # runs of different rotations never meet
            one, two = slice(i, i + each), slice(i, i + each)
            same = run_x[:, one, None] == run_y[:, None, two]
            met += (same & (np.abs(at_x[:, one, None] - at_y[:, None, two]) <= reach)).sum(axis=(1, 2))
        least = int(np.quantile(met, 1 - recall, method="lower"))
        if least >= 2 or width < AXES:
            return Projections(width, rotations, reach, max(1, least))
        rotations *= 2


def _project(lines: Projections, groups: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Packer(RECORD)
        for batch in batches:
            rows, values = usable_vectors(batch["vector"])
            if len(rows) and values.shape[1] == lines.width:
                ids = batch["id"].to_numpy()[rows]
                for line, value in lines.records(values):
                    # runs that differ in their last axis only stay together, which lets their collisions add up early
                    yield from out.add(line // (2 * lines.width) * 0x9E3779B1 % groups, line, ids, value)
        yield from out.rest()

    return run


def _collide(reach: float, groups: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        line, ids, value = unpack(batches, RECORD)
        names, index = np.unique(ids, return_inverse=True)
        order = np.lexsort((value, line))
        line, index, value = line[order], index[order], value[order].astype(np.float64)
        place = np.cumsum(np.r_[0, line[1:] != line[:-1]]) * 8.0 + value if len(line) else value
        after = np.searchsorted(place, place + reach, "right")
        count = after - np.arange(len(place)) - 1
        done = np.r_[0, np.cumsum(count)]
        out, at = Packer(COLLISION), 0
        while at < len(place):
            end = max(at + 1, int(np.searchsorted(done, done[at] + PAIRS_AT_ONCE, "right")) - 1)
            first = np.repeat(np.arange(at, end), count[at:end])
            second = first + 1 + np.arange(len(first)) - np.repeat(done[at:end] - done[at], count[at:end])
            a, b = index[first], index[second]
            pair, times = np.unique(np.minimum(a, b) * len(names) + np.maximum(a, b), return_counts=True)
            a, b = names[pair // len(names)], names[pair % len(names)]
            yield from out.add((a * 31 + b) % groups, a, b, times)
            at = end
        yield from out.rest()

    return run


def _frequent(least: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b, times = unpack(batches, COLLISION)
        order = np.lexsort((b, a))
        a, b, times = a[order], b[order], times[order]
        begin = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])]) if len(a) else np.zeros(0, np.int64)
        enough = begin[np.add.reduceat(times, begin) >= least] if len(begin) else begin
        yield pa.record_batch({"a": a[enough], "b": b[enough]})

    return run


def _check(cosine: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch[c].flatten().to_numpy().astype(np.float64).reshape(len(batch), -1) for c in ("x", "y"))
            near = cosines(x, y) >= cosine if len(batch) else np.zeros(0, bool)
            yield batch.select(["a", "b", "na", "nb"]).filter(pa.array(near))

    return run


def link_near_vectors(
    vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Links of every vector with vectors of at least this cosine.

    Returns a row for each id: ``n_links`` (other vectors linked directly),
    ``component_id`` (smallest id reachable by links) and ``kept`` (whether
    that is the vector itself).  Equal vectors are compared once and counted
    as often as they occur.  Vectors that are null, zero, of another length
    than most or with null or non-finite components link with nothing.  Rows
    without an id are left out; of rows that share an id one counts.
    """
    spark = vectors.sparkSession
    rows = vectors.where(F.col(id_column).isNotNull()).select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"))
    rows = rows.groupBy("id").agg(F.min("vector").alias("vector"))
    usable = rows.where("size(vector) > 0 and forall(vector, v -> v is not null and not isnan(v) and abs(v) < double('infinity')) and exists(vector, v -> v <> 0)")
    width = usable.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return rows.select(F.col("id").alias(id_column), F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"), F.lit(True).alias("kept"))
    usable = usable.where(F.size("vector") == width["width"])
    lines = calibrate(width["width"], cosine)
    held = stage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("n")), "vectors")
    each = sum(1 for _ in combinations(range(min(OUTERMOST, lines.width)), min(AXES, lines.width))) * lines.rotations
    groups = scratch_partitions(spark, width["count"] * each, RECORDS_EACH)

    pairs = (
        held.select("id", "vector").mapInArrow(_project(lines, groups), Packer.schema(RECORD))
        .groupBy("bucket").applyInArrow(_collide(lines.reach, groups), Packer.schema(COLLISION))
        .groupBy("bucket").applyInArrow(_frequent(lines.least), "a long, b long")
    )
    a = held.select(F.col("id").alias("a"), F.col("vector").alias("x"), F.col("n").alias("na"))
    b = held.select(F.col("id").alias("b"), F.col("vector").alias("y"), F.col("n").alias("nb"))
    links = stage(pairs.join(a, "a").join(b, "b").select("a", "b", "x", "y", "na", "nb").mapInArrow(_check(cosine), "a long, b long, na long, nb long"), "vector-links")

    both = links.select(F.col("a").alias("rep"), F.col("nb").alias("n")).unionByName(links.select(F.col("b").alias("rep"), F.col("na").alias("n")))
    degree = both.groupBy("rep").agg(F.sum("n").alias("others"))
    parts = connected_components(links.select("a", "b"))
    classes = (
        held.join(degree, held["id"] == degree["rep"], "left").join(parts, held["id"] == parts["node"], "left")
        .select("vector", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    # rows that were left out above find no class
    return rows.join(classes, "vector", "left").select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        (F.coalesce("component_id", "id") == F.col("id")).alias("kept"),
    )


def embedding_links(spark: SparkSession, folder: str) -> DataFrame:
    """Near-equal embeddings of the whole table."""
    return link_near_vectors(table(spark, folder, "embeddings"))
