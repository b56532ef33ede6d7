"""Removal of lines that an earlier document already has.

The lines seen so far are kept as sorted runs of line hashes in levels.  A new
batch of documents is merge-anti-joined with the runs: what is left are the
lines it brings first, and these become a run of their own.  When a level has
``fanout`` runs they are merged into one run of the next level, so a line is
rewritten only a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import key, stage, table
from jobsift.llm.words import join_ranges, row_slices, split_lines, text_buffers

SLICE_BYTES = 4 << 20


class LineRuns:
    """Line hashes seen so far, with the document that owns each."""

    def __init__(self, fanout: int = 3):
        self.fanout, self.levels = fanout, []

    def add(self, lines: DataFrame) -> DataFrame:
        """Take in the lines of a batch (columns hash, check, id) and return
        those not seen before, each once, with the smallest id as owner."""
        fresh = lines.groupBy("hash", "check").agg(F.min("id").alias("id"))
        for run in (r for level in self.levels for r in level):
            fresh = fresh.join(run.hint("merge"), ["hash", "check"], "left_anti")
        fresh = self._run(fresh)
        self._push(fresh, 0)
        return fresh

    @staticmethod
    def _run(lines: DataFrame) -> DataFrame:
        return stage(lines.sortWithinPartitions("hash", "check"), "line-run")

    def _push(self, run: DataFrame, level: int) -> None:
        if len(self.levels) == level:
            self.levels.append([])
        self.levels[level].append(run)
        if len(self.levels[level]) == self.fanout:
            merged = reduce(DataFrame.unionByName, self.levels[level])
            self.levels[level] = []
            self._push(self._run(merged.repartition("hash", "check")), level + 1)


def _long_lines(least: int):
    """Hashes of the lines of at least ``least`` code points, once for each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            data, offsets = text_buffers(batch["text"])
            for a, b in row_slices(offsets, SLICE_BYTES):
                at = offsets[a : b + 1]
                lines = split_lines(data[at[0] : at[-1]], at - at[0])
                take = lines.lengths >= least
                row = np.repeat(np.arange(a, b), np.diff(lines.offsets))[take]
                h, c = lines.hashes[take].view(np.int64), lines.checks[take].view(np.int64)
                order = np.lexsort((c, h, row))
                row, h, c = row[order], h[order], c[order]
                new = np.ones(len(row), dtype=bool)
                new[1:] = (row[1:] != row[:-1]) | (h[1:] != h[:-1]) | (c[1:] != c[:-1])
                yield pa.record_batch({"hash": h[new], "check": c[new], "id": ids[row[new]]})

    return run


def _without(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = text_buffers(batch["text"])
        gone = batch["gone"]
        for a, b in row_slices(offsets, SLICE_BYTES):
            at = offsets[a : b + 1]
            lines = split_lines(data[at[0] : at[-1]], at - at[0])
            keep = np.ones(len(lines.starts), dtype=bool)
            for r in range(a, b):
                if gone[r].is_valid and len(gone[r]):
                    mine = slice(lines.offsets[r - a], lines.offsets[r - a + 1])
                    keep[mine] = (lines.lengths[mine] < least) | ~np.isin(
                        lines.hashes[mine].view(np.int64), gone[r].values.to_numpy(zero_copy_only=False)
                    )
            bounds = np.r_[0, np.cumsum(keep)][lines.offsets]
            total = np.diff(lines.offsets)
            text = join_ranges(data[at[0] : at[-1]], lines.starts[keep], lines.ends[keep], bounds, 0x0A)
            yield pa.record_batch(
                {"rest": batch["rest"].slice(a, b - a), "text": text, "n_lines": total, "n_dropped": total - np.diff(bounds)}
            )


def drop_repeated_lines(
    docs: DataFrame, least: int = 10, batches: int = 4, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Drop lines that a document with a smaller id has too.

    Lines are compared without outer white space and with A-Z as a-z; lines of
    fewer than ``least`` code points then left always stay.  A document keeps
    all repeats of a line that it owns.  Documents are taken in ``batches``
    ranges of ids, in order, as if they had arrived one after the other.

    Returns all columns of ``docs`` with the shortened text, and ``n_lines``
    (before dropping) and ``n_dropped``, which replace columns so named.  A
    null text counts as one empty line and becomes an empty text.  A null id
    orders after all others.  Rows that share an id count as one document.
    """
    texts = docs.select(key(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    cuts = texts.agg(F.percentile_approx("id", [i / batches for i in range(1, batches)], 1000)).first()[0] or []
    lines = stage(texts.mapInArrow(_long_lines(least), "hash long, check long, id long"), "lines")
    runs, gone = LineRuns(), []
    bounds = [None, *sorted(set(cuts)), None]
    for low, high in zip(bounds[:-1], bounds[1:], strict=True):
        batch = lines if low is None else lines.where(F.col("id") > low)
        batch = batch if high is None else batch.where(F.col("id") <= high)
        fresh = runs.add(batch)
        gone.append(batch.join(fresh, ["hash", "check", "id"], "left_anti").select("id", "hash"))
    gone = reduce(DataFrame.unionByName, gone).groupBy("id").agg(F.collect_set("hash").alias("gone"))

    others = [c for c in docs.columns if c not in (text_column, "n_lines", "n_dropped")]
    rows = docs.select(
        key(id_column).alias("id"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text"),
        F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"),
    ).join(gone, "id", "left").select("text", "rest", "gone")
    kind = rows.schema["rest"].dataType.simpleString()
    out = rows.mapInArrow(lambda b: _without(b, least), f"rest {kind}, text string, n_lines long, n_dropped long")
    return out.select(
        *[F.col("text").alias(c) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns if c in (*others, text_column)],
        "n_lines", "n_dropped",
    )


def line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines of earlier documents, as a digest of the kept text."""
    kept = drop_repeated_lines(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
