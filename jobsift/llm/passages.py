"""Removal of passages that repeat an earlier text word for word.

Every window of consecutive words is judged.  Grouping all windows would
shuffle several times the corpus, so a count-min sketch comes first: each
partition sketches its windows, the sketches are merged, and only windows
whose estimated count is two or more are grouped exactly.  An estimate is
never below the true count, so no repeated window is lost.

A window is entered under its anchor, the smallest hash among the shorter
word sequences in it.  Neighbouring windows share anchors, which makes the
sketch about six times smaller; equal windows have equal anchors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.buckets import Packer, unpack
from jobsift.llm.shared import id_or_null, key, scratch_partitions, table
from jobsift.llm.words import Words, join_ranges, row_slices, sequence_hashes, split_words, text_buffers

BLOCK_BITS = 22
SLICE_BYTES = 4 << 20
GROUP_BYTES = 16 << 20
WINDOW = {"hash": "uint64", "check": "uint32", "doc": "int64", "start": "int32"}
FIRST = {"doc": "int64", "start": "int32"}


def _reach(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over each run of ``width`` values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


@dataclass(frozen=True)
class _Windows:
    """Windows of a slice of texts: start word, row of the text and anchor hash."""

    start: np.ndarray
    row: np.ndarray
    anchor: np.ndarray
    anchors: np.ndarray  # hashes of the distinct anchor positions


def _windows(words: Words, length: int) -> _Windows:
    short = max(1, length // 2)
    grams = sequence_hashes(words.hashes, short)
    width = length - short + 1
    n = len(words.hashes) - length + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return _Windows(none, none, np.zeros(0, np.uint64), np.zeros(0, np.uint64))
    anchor = _reach(grams, width, np.minimum)
    row = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    inside = row[:n] == row[length - 1 :]
    padded = np.zeros(n + 2 * (width - 1), np.uint64)
    padded[width - 1 : width - 1 + n] = np.where(inside, anchor, np.uint64(0))
    chosen = _reach(padded, width, np.maximum) == grams
    start = np.flatnonzero(inside)
    return _Windows(start, row[start], anchor[start], grams[chosen])


class _Sketch:
    """Two rows of ``2**bits`` cells; ``repeated`` has a bit for each cell that
    was counted at least twice."""

    def __init__(self, bits: int, repeated: np.ndarray):
        self.bits, self.repeated = bits, repeated

    @staticmethod
    def cells(hashes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
        first = hashes * np.uint64(0x9FB21C651E98DF25) >> np.uint64(64 - bits)
        second = (hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(64 - bits)) + np.uint64(1 << bits)
        return first, second

    def maybe_repeated(self, hashes: np.ndarray) -> np.ndarray:
        out = np.ones(len(hashes), dtype=bool)
        for cell in self.cells(hashes, self.bits):
            out &= (self.repeated[cell >> np.uint64(3)] >> (cell & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
        return out


def _partition_sketch(length: int, bits: int) -> Callable:
    """Sparse sketch of a partition: by block, the cells counted once or more
    and those counted twice or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for a, b in row_slices(offsets, SLICE_BYTES):
                at = offsets[a : b + 1]
                words = split_words(data[at[0] : at[-1]], at - at[0])
                held.append(_windows(words, length).anchors)
                count += len(held[-1])
            if count >= 1 << 22:
                yield _blocks(np.concatenate(held), bits)
                held, count = [], 0
        if count:
            yield _blocks(np.concatenate(held), bits)

    return run


def _blocks(hashes: np.ndarray, bits: int) -> pa.RecordBatch:
    cells = np.sort(np.concatenate(_Sketch.cells(hashes, bits)))
    new = np.r_[True, cells[1:] != cells[:-1]]
    once, twice = cells[new], np.unique(cells[~new])
    blocks = np.unique(once >> np.uint64(BLOCK_BITS))
    low = np.uint64((1 << BLOCK_BITS) - 1)

    def parts(values: np.ndarray) -> pa.Array:
        cuts = np.r_[np.searchsorted(values, blocks << np.uint64(BLOCK_BITS)), len(values)]
        values = (values & low).astype(np.uint32)
        return pa.array([values[a:b].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)], pa.binary())

    return pa.record_batch({"block": blocks.astype(np.int64), "once": parts(once), "twice": parts(twice)})


def _merge_blocks(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    once = np.zeros(1 << BLOCK_BITS, dtype=bool)
    twice = np.zeros(1 << BLOCK_BITS, dtype=bool)
    for batch in batches:
        for one, two in zip(batch["once"], batch["twice"], strict=True):
            cells = np.frombuffer(one.as_buffer(), np.uint32)
            twice[cells[once[cells]]] = True
            once[cells] = True
            twice[np.frombuffer(two.as_buffer(), np.uint32)] = True
    yield pa.record_batch({"block": [group[0].as_py()], "bits": [np.packbits(twice, bitorder="little").tobytes()]})


def build_sketch(texts: DataFrame, length: int, size: int, most_bits: int) -> _Sketch:
    """Merged sketch of all windows.  Its size follows ``size`` (bytes of
    text) up to ``2 * 2**most_bits`` bits; beyond that more windows pass on
    to exact grouping, with the same results."""
    bits = min(max(BLOCK_BITS, (size // 9).bit_length()), most_bits)
    merged = (
        texts.select("text")
        .mapInArrow(_partition_sketch(length, bits), "block long, once binary, twice binary")
        .groupBy("block")
        .applyInArrow(_merge_blocks, "block long, bits binary")
    )
    repeated = np.zeros(2 << bits >> 3, np.uint8)
    width = (1 << BLOCK_BITS) >> 3
    for row in merged.toLocalIterator():
        repeated[row["block"] * width : (row["block"] + 1) * width] = np.frombuffer(row["bits"], np.uint8)
    return _Sketch(bits, repeated)


def _flagged(data: np.ndarray, at: np.ndarray, length: int, sketch: _Sketch) -> tuple[Words, np.ndarray, np.ndarray]:
    words = split_words(data[at[0] : at[-1]], at - at[0])
    found = _windows(words, length)
    maybe = sketch.maybe_repeated(found.anchor)
    return words, found.start[maybe], found.row[maybe]


def _first_of_each(hashes: np.ndarray, check: np.ndarray, doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Positions of the earliest record of each distinct window."""
    order = np.lexsort((start, doc, check, hashes))
    h, c = hashes[order], check[order]
    return order[np.r_[True, (h[1:] != h[:-1]) | (c[1:] != c[:-1])]] if len(order) else order


def drop_repeated_passages(
    docs: DataFrame, length: int = 20, id_column: str = "doc_id", text_column: str = "text", most_bits: int = 29
) -> DataFrame:
    """Drop every word covered by a window of ``length`` words that also starts
    earlier: in a row with a smaller id, or earlier in the same text.

    Words are runs of characters other than ASCII white space.  Returns the
    id, ``text`` (kept words joined by one space), ``n_words`` and
    ``n_removed``; other columns are not carried.  A null text has no words.
    Texts shorter than a window stay whole.  A null id orders after all
    others.  Ids should be unique: rows that share an id count as one text,
    so exact repeats of a row all get the same result.
    """
    spark = docs.sparkSession
    texts = docs.select(key(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    sketch = spark.sparkContext.broadcast(build_sketch(texts, length, size, most_bits))
    groups = scratch_partitions(spark, size, GROUP_BYTES)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Packer(WINDOW)
        for batch in batches:
            ids = batch["id"].to_numpy()
            data, offsets = text_buffers(batch["text"])
            for a, b in row_slices(offsets, SLICE_BYTES):
                words, start, row = _flagged(data, offsets[a : b + 1], length, sketch.value)
                if not len(start):
                    continue
                h = sequence_hashes(words.hashes, length)[start]
                c = sequence_hashes(words.hashes, length, 1)[start].astype(np.uint32)
                doc, place = ids[a + row], start - words.offsets[row]
                first = _first_of_each(h, c, doc, place)
                yield from out.add(h[first] % np.uint64(groups), h[first], c[first], doc[first], place[first])
        yield from out.rest()

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h, c, doc, start = unpack(batches, WINDOW)
        first = _first_of_each(h, c, doc, start)
        yield from Packer(FIRST, 0).add(doc[first] % groups, doc[first], start[first])

    def rebuild(left: pa.Table, right: pa.Table) -> pa.Table:
        doc, start = unpack([right], FIRST)
        order = np.lexsort((start, doc))
        doc, start = doc[order], start[order]
        parts = [_kept(batch, doc, start, length, sketch.value) for batch in left.to_batches()]
        return pa.Table.from_batches(parts) if parts else _KEPT.empty_table()

    firsts = (
        texts.mapInArrow(emit, Packer.schema(WINDOW)).groupBy("bucket").applyInArrow(group, Packer.schema(FIRST))
    )
    kept = (
        texts.withColumn("bucket", F.pmod("id", F.lit(groups)))
        .groupBy("bucket")
        .cogroup(firsts.groupBy("bucket"))
        .applyInArrow(rebuild, "id long, text string, n_words long, n_removed long")
    )
    return kept.select(id_or_null("id").alias(id_column), "text", "n_words", "n_removed")


_KEPT = pa.schema([("id", pa.int64()), ("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])


def _kept(batch: pa.RecordBatch, doc: np.ndarray, start: np.ndarray, length: int, sketch: _Sketch) -> pa.RecordBatch:
    """The batch without the words of its repeated windows; ``doc`` and
    ``start`` list, in order, the windows that are the first of their kind."""
    ids = batch["id"].to_numpy()
    data, offsets = text_buffers(batch["text"])
    texts, totals, removed = [], [], []
    for a, b in row_slices(offsets, SLICE_BYTES):
        at = offsets[a : b + 1]
        words, begin, row = _flagged(data, at, length, sketch)
        place = begin - words.offsets[row]
        repeats = np.ones(len(begin), dtype=bool)
        for r in np.unique(row):
            lo, hi = np.searchsorted(doc, [ids[a + r], ids[a + r] + 1]) if ids[a + r] < np.iinfo(np.int64).max else (
                np.searchsorted(doc, ids[a + r]), len(doc))
            mine = slice(*np.searchsorted(row, [r, r + 1]))
            repeats[mine] = ~np.isin(place[mine], start[lo:hi], assume_unique=True)
        begin = begin[repeats]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, begin, 1)
        np.add.at(cover, begin + length, -1)
        keep = np.cumsum(cover[:-1]) == 0
        kept_before = np.r_[0, np.cumsum(keep)]
        totals.append(np.diff(words.offsets))
        removed.append(totals[-1] - np.diff(kept_before[words.offsets]))
        texts.append(join_ranges(data[at[0] : at[-1]], words.starts[keep], words.ends[keep], kept_before[words.offsets], 0x20))
    text = pa.concat_arrays(texts) if texts else pa.array([], pa.string())
    none = [np.zeros(0, np.int64)]
    return pa.record_batch([batch["id"], text, np.concatenate(totals or none), np.concatenate(removed or none)], schema=_KEPT)


def passage_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without its repeated 20-word passages, as a digest of the kept text."""
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
