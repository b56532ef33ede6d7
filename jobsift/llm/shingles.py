"""Groups of near-copies: a size-aware Jaccard join on word shingles.

Two texts link when the Jaccard similarity of their sets of word shingles
reaches a threshold.  Small and large sets are joined differently:

* light: a pair of small sets must share a subset of known size, so small sets
  enumerate their subsets of that size, and equal subsets prove a link;
* heavy: pairs with a large set are found on inverted lists.  Under a common
  order of all shingles, rare ones first, linked sets share one of their first
  few shingles, so only those are listed.  Pairs found are checked exactly.

The boundary is the size at which both ways together cost least.  Frequencies
for the order come from a counting sketch over all texts; they only steer the
cost, never the result.

Groups of copies can be very large, so lists are not expanded into all pairs.
Copies of one set are held by one text; then just enough pairs are checked to
hold each list together, and only members that are still in different groups
afterwards are compared with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.buckets import Packer, unpack
from jobsift.llm.shared import Forest, connected_components, id_or_null, key, scratch_partitions, stage, table
from jobsift.llm.words import mix, row_slices, sequence_hashes, split_words, text_buffers

SLICE_BYTES = 4 << 20
CELL_BITS = 20
BLOCKS = 16
MOST_SMALL = 10
LIST_COST = 8  # of listing and checking a shingle, against one enumerated subset
POSTINGS_EACH = 1 << 20
MOST_SENT = 2_000_000
SHARE = 64  # pairs with one text that are judged together

POSTING = {"hash": "uint64", "doc": "int64", "size": "int32", "rest": "int32", "tag": "int16"}
MEMBER = {"hash": "uint64", "doc": "int64", "size": "int32", "rest": "int32", "part": "int64"}
PAIR = {"a": "int64", "b": "int64"}


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity of at least ``percent`` on shingles of ``words`` words."""

    words: int = 5
    percent: int = 75

    def overlap(self, n: int, m: int) -> int:
        """Least intersection of linked sets of sizes n and m."""
        return -(-self.percent * (n + m) // (100 + self.percent))

    def linked(self, shared: int, n: int, m: int) -> bool:
        return 100 * shared >= self.percent * (n + m - shared)

    def listed(self, n: int) -> int:
        """Shingles of a set of size n that go on inverted lists."""
        return n - -(-self.percent * n // 100) + 1

    def partners(self, n: int, most: int) -> list[int]:
        """Sizes up to ``most`` that can link with size n."""
        return [m for m in range(1, most + 1) if self.overlap(n, m) <= min(n, m)]


def _sets(batch: pa.RecordBatch, rule: Similarity) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted distinct shingle hashes of every text."""
    data, offsets = text_buffers(batch["text"])
    for a, b in row_slices(offsets, SLICE_BYTES):
        at = offsets[a : b + 1]
        words = split_words(data[at[0] : at[-1]], at - at[0], lower=True)
        grams = sequence_hashes(words.hashes, rule.words)
        for row in range(a, b):
            first, end = words.offsets[row - a], words.offsets[row - a + 1]
            if end - first >= rule.words:
                found = np.sort(grams[first : end - rule.words + 1])
                yield row, found[np.r_[True, found[1:] != found[:-1]]]
            elif end > first:
                yield row, sequence_hashes(words.hashes[first:end], int(end - first))
            else:
                yield row, grams[:0]


def _cell(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)


def _profile(rule: Similarity) -> Callable:
    """A row for each text (size and digest of its set), and rows of the
    partition's shingle counts (block, cells, counts)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << CELL_BITS, np.int64)
        for batch in batches:
            n = len(batch)
            size, one, two = np.zeros(n, np.int64), np.zeros(n, np.uint64), np.zeros(n, np.uint64)
            held = []
            for row, found in _sets(batch, rule):
                size[row], one[row], two[row] = len(found), found.sum(), mix(found).sum()
                held.append(_cell(found))
            if held:
                counts += np.bincount(np.concatenate(held), minlength=len(counts))
            yield pa.record_batch(
                [batch["id"], pa.array(size), pa.array(one.view(np.int64)), pa.array(two.view(np.int64)),
                 pa.nulls(n, pa.int64()), pa.nulls(n, pa.binary()), pa.nulls(n, pa.binary())], schema=_PROFILE)
        width = len(counts) // BLOCKS
        for block in range(BLOCKS):
            part = counts[block * width : (block + 1) * width]
            cells = np.flatnonzero(part)
            if len(cells):
                yield pa.record_batch(
                    [*[pa.nulls(1, pa.int64())] * 4, pa.array([block]), pa.array([cells.astype(np.uint32).tobytes()], pa.binary()),
                     pa.array([part[cells].astype(np.uint64).tobytes()], pa.binary())], schema=_PROFILE)

    return run


_PROFILE = pa.schema([*[(c, pa.int64()) for c in ("id", "size", "one", "two", "block")], ("cells", pa.binary()), ("counts", pa.binary())])


def _merge_counts(group: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((1 << CELL_BITS) // BLOCKS, np.uint64)
    for batch in batches:
        for cells, counts in zip(batch["cells"], batch["counts"], strict=True):
            total[np.frombuffer(cells.as_buffer(), np.uint32)] += np.frombuffer(counts.as_buffer(), np.uint64)
    yield pa.record_batch({"block": [group[0].as_py()], "counts": [total.tobytes()]})


def small_boundary(sizes: dict[int, int], rule: Similarity) -> int:
    """Largest size to enumerate subsets for, so that the total cost is least.

    ``sizes`` maps set sizes to how many sets have them.
    """

    def cost(most: int) -> int:
        total = 0
        for n, count in sizes.items():
            if n <= most:
                total += count * sum(comb(n, rule.overlap(n, m)) for m in rule.partners(n, most))
            if n > most or _meets_large(n, most, rule):
                total += count * LIST_COST * rule.listed(n)
        return total

    return min(range(MOST_SMALL + 1), key=cost)


def _meets_large(n: int, most: int, rule: Similarity) -> bool:
    return rule.overlap(n, most + 1) <= min(n, most + 1)


def _postings(rule: Similarity, most: int, order, groups: int) -> Callable:
    """Listed shingles (tag 0) and enumerated subsets (tag 1 or more) by bucket."""

    def subsets(found: np.ndarray) -> Iterator[tuple[int, int]]:
        values, n = mix(found).tolist(), len(found)
        for m in rule.partners(n, most):
            low, high = min(n, m), max(n, m)
            for chosen in combinations(values, rule.overlap(n, m)):
                yield sum(chosen) + 0x9E3779B97F4A7C15 * (low << 8 | high) & (1 << 64) - 1, low << 8 | high

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, out = order.value, Packer(POSTING)
        for batch in batches:
            ids, held, seen = batch["id"].to_numpy(), [], {}
            for row, found in _sets(batch, rule):
                n = len(found)
                if not n or seen.setdefault((n, int(found.sum())), row) != row:
                    continue
                if n <= most:
                    keys = np.array(list(subsets(found)), np.uint64).reshape(-1, 2)
                    held.append((row, n, mix(keys[:, 0]), np.zeros(len(keys)), keys[:, 1].astype(np.int16)))
                if n > most or _meets_large(n, most, rule):
                    rank = (counts[_cell(found)] << np.uint64(36)) | (mix(found) >> np.uint64(28))
                    take = rule.listed(n)
                    first = np.sort(np.argpartition(rank, take - 1)[:take])
                    first = first[np.argsort(rank[first], kind="stable")]
                    held.append((row, n, found[first], n - np.arange(take), np.zeros(take, np.int16)))
            if held:
                lengths = [len(h[2]) for h in held]
                hashes = np.concatenate([h[2] for h in held])
                doc = np.repeat(ids[[h[0] for h in held]], lengths)
                size = np.repeat([h[1] for h in held], lengths)
                yield from out.add(hashes % np.uint64(groups), hashes, doc, size, *(np.concatenate([h[i] for h in held]) for i in (3, 4)))
        yield from out.rest()

    return run


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of each run of equal neighbours."""
    if not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    begin = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    return begin, np.r_[begin[1:], len(values)]


def _read_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of lists with two texts or more (hash, doc, size, rest), and
    links proved by equal subsets (a, b).  ``rest`` is how many shingles of the
    set do not come before the list's own in the common order."""
    h, doc, size, rest, tag = unpack(batches, POSTING)
    order = np.lexsort((doc, h, tag))
    h, doc, size, rest, tag = (x[order] for x in (h, doc, size, rest, tag))
    split = int(np.searchsorted(tag, 1))
    begin, end = _runs(h[:split])
    shared = np.repeat(end - begin > 1, end - begin)
    n = int(shared.sum())
    none = pa.nulls(n, pa.int64())
    yield pa.record_batch([pa.array(h[:split][shared].view(np.int64)), pa.array(doc[:split][shared]),
                           pa.array(size[:split][shared].astype(np.int64)), pa.array(rest[:split][shared].astype(np.int64)), none, none],
                          schema=_LISTED)
    a, b = [], []
    for i, j in zip(*(x + split for x in _runs(h[split:])), strict=True):
        if j - i < 2:
            continue
        low = int(tag[i]) >> 8
        small, large = doc[i:j][size[i:j] == low], doc[i:j][size[i:j] != low]
        if int(tag[i]) & 255 == low:
            large = small
        if len(small) and len(large):
            a += [np.full(len(large), small[0]), np.full(len(small), large[0])]
            b += [large, small]
    if a:
        a, b = np.concatenate(a), np.concatenate(b)
        a, b = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)])[:, a != b], axis=1)
        none = pa.nulls(len(a), pa.int64())
        yield pa.record_batch([none, none, none, none, pa.array(a), pa.array(b)], schema=_LISTED)


_LISTED = pa.schema([(c, pa.int64()) for c in ("hash", "doc", "size", "rest", "a", "b")])


def _candidate_pairs(lists: DataFrame, rule: Similarity, groups: int, rest: bool) -> DataFrame:
    """Distinct pairs of list members that may link.

    Without ``rest``: as many members with the first of their list as it takes
    to hold the lists of a bucket together.  With it: all pairs whose members
    are in different parts (column part)."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = Packer(MEMBER)
        for batch in batches:
            h, *others = (batch[c].to_numpy() for c in MEMBER)
            yield from out.add(h.view(np.uint64) % np.uint64(groups), h.view(np.uint64), *others)
        yield from out.rest()

    def fits(size: np.ndarray, left: np.ndarray, other: np.ndarray, other_left: np.ndarray) -> np.ndarray:
        # in the list of the first shingle that linked sets share, all they share is still to come
        return np.minimum(left, other_left) >= rule.overlap(size, other)

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        h, doc, size, left, part = unpack(batches, MEMBER)
        order = np.lexsort((doc, h))
        h, doc, size, left, part = h[order], doc[order], size[order].astype(np.int64), left[order], part[order]
        begin, end = _runs(h)
        out = Packer(PAIR)
        if not rest:
            first = np.repeat(begin, end - begin)
            take = fits(size[first], left[first], size, left) & (doc[first] != doc)
            a, b = np.unique(np.stack([doc[first][take], doc[take]]), axis=1)
            forest = Forest()
            new = np.fromiter((forest.join(x, y) for x, y in zip(a.tolist(), b.tolist(), strict=True)), bool, len(a))
            a, b = a[new], b[new]
            yield from out.add((a ^ b) % groups, a, b)
        else:
            apart = np.maximum.reduceat(part, begin) != np.minimum.reduceat(part, begin) if len(begin) else np.zeros(0, bool)
            for i, j in zip(begin[apart], end[apart], strict=True):
                for k in range(i, j - 1):
                    take = k + 1 + np.flatnonzero((part[k + 1 : j] != part[k]) & fits(size[k + 1 : j], left[k + 1 : j], size[k], left[k]))
                    yield from out.add((doc[take] ^ doc[k]) % groups, np.full(len(take), doc[k]), doc[take])
        yield from out.rest()

    def distinct(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = unpack(batches, PAIR)
        a, b = np.unique(np.stack([a, b]), axis=1)
        yield pa.record_batch({"a": a, "b": b})

    return (
        lists.select(*MEMBER).mapInArrow(deal, Packer.schema(MEMBER))
        .groupBy("bucket").applyInArrow(pairs, Packer.schema(PAIR))
        .groupBy("bucket").applyInArrow(distinct, "a long, b long")
    )


def _short(found: np.ndarray) -> np.ndarray:
    """The distinct first halves of sorted hashes."""
    half = (found >> np.uint64(32)).astype(np.uint32)
    return half[np.r_[True, half[1:] != half[:-1]]] if len(half) else half


def _shared(x: np.ndarray, y: np.ndarray) -> int:
    both = np.sort(np.concatenate([x, y]), kind="stable")
    return int((both[1:] == both[:-1]).sum())


def judge(x: np.ndarray, n: int, y: np.ndarray, m: int, rule: Similarity) -> bool | None:
    """Whether sets of n and m shingles link, told by the distinct first halves of
    their hashes; None if only whole hashes can tell.

    Halves that two shingles share by chance raise the count, so it can rule a
    link out for certain.  A link is taken as proved if it would hold without
    sixteen times the expected number of such halves, and two more."""
    shared = _shared(x, y)
    if not rule.linked(min(shared + min(n - len(x), m - len(y)), n, m), n, m):
        return False
    return True if rule.linked(shared - 2 - (n * m >> 28), n, m) else None


def _verified(pairs: DataFrame, texts: DataFrame, rule: Similarity, groups: int) -> DataFrame:
    """The pairs whose sets reach the similarity.

    Pairs with the same first text are judged together, in shares if there are
    many.  A set travels once to each share that needs it, as half hashes; the
    few pairs at the very edge are compared again on whole ones."""
    many = pairs.groupBy("a").agg(F.ceil(F.count("*") / SHARE).alias("shares")).where("shares > 1")
    dealt = pairs.join(many, "a", "left").select("a", "b", F.pmod(F.xxhash64("b"), F.coalesce("shares", F.lit(1))).alias("share"))
    roles = dealt.select(F.col("b").alias("id"), "a", "share").unionByName(dealt.select(F.col("a").alias("id"), "a", "share").distinct())
    places = stage(roles.groupBy("id").agg(F.collect_list(F.struct("a", "share")).alias("places")), "wanted")

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch["places"]
            first, inner = places.offsets.to_numpy(), places.values
            a, share = inner.field("a").to_numpy(), inner.field("share").to_numpy()
            for row, found in _sets(batch, rule):
                here = slice(first[row], first[row + 1])
                n = first[row + 1] - first[row]
                yield pa.record_batch({
                    "bucket": (mix(a[here].view(np.uint64)) + share[here].view(np.uint64)) % np.uint64(groups),
                    "a": a[here], "share": share[here], "id": np.repeat(batch["id"][row].as_py(), n),
                    "size": np.repeat(len(found), n), "halves": pa.array([_short(found).tobytes()] * n, pa.binary()),
                }).cast(_SENT)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if len(b)]
        a, share, ids, size = (np.concatenate([b[c].to_numpy() for b in held]) for c in ("a", "share", "id", "size"))
        halves = [np.frombuffer(h.as_buffer(), np.uint32) for b in held for h in b["halves"]]
        order = np.lexsort((ids != a, share, a))
        out = []
        for i, j in zip(*_runs(mix(a[order].view(np.uint64)) + share[order].view(np.uint64)), strict=True):
            members = order[i:j]
            own = ids[members] == a[members]
            for x in members[own]:
                for y in members[~own]:
                    told = judge(halves[x], int(size[x]), halves[y], int(size[y]), rule)
                    if told is not False:
                        out.append((int(ids[x]), int(ids[y]), told is True))
        yield pa.RecordBatch.from_pylist([dict(zip(_JUDGED.names, row, strict=True)) for row in out], _JUDGED)

    judged = stage(
        _wanted(texts, places).mapInArrow(send, "bucket long, a long, share long, id long, size long, halves binary")
        .groupBy("bucket").applyInArrow(compare, "a long, b long, sure boolean"),
        "judged-pairs",
    )
    return judged.where("sure").select("a", "b").unionByName(_compared(judged.where("not sure").select("a", "b"), texts, rule))


_SENT = pa.schema([*[(c, pa.int64()) for c in ("bucket", "a", "share", "id", "size")], ("halves", pa.binary())])
_JUDGED = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("sure", pa.bool_())])


def _compared(pairs: DataFrame, texts: DataFrame, rule: Similarity) -> DataFrame:
    """The pairs that link, by whole hashes of their sets."""
    wanted = stage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "wanted")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [found.tobytes() for _, found in _sets(batch, rule)]
            yield pa.record_batch([batch["id"], pa.array(sets, pa.binary())], names=["id", "shingles"])

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = np.zeros(len(batch), dtype=bool)
            for i, (x, y) in enumerate(zip(batch["x"], batch["y"], strict=True)):
                x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
                keep[i] = rule.linked(_shared(x, y), len(x), len(y))
            yield pa.record_batch([batch["a"], batch["b"]], names=["a", "b"]).filter(pa.array(keep))

    sets = stage(_wanted(texts, wanted).mapInArrow(read, "id long, shingles binary"), "edge-sets")
    right = pairs.join(sets.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
    both = right.join(sets.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a")
    return both.select("a", "b", "x", "y").mapInArrow(check, "a long, b long")


def _wanted(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """The texts with an id among the given rows, and those rows' columns.

    So many ids as are known to fit go to every task; with more of them the
    texts are shuffled."""
    return texts.join(F.broadcast(rows) if rows.count() <= MOST_SENT else rows, "id")


def near_copy_groups(
    docs: DataFrame, rule: Similarity = Similarity(), id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The group of near-copies of every text.

    Words are runs of characters other than ASCII white space, with A-Z as
    a-z.  A text has the distinct shingles of ``rule.words`` words; one with
    fewer words has its whole word sequence as the only shingle; one without
    words (or null) has none and links with nothing.

    Returns a row for each row of ``docs``: id, ``n_shingles`` and
    ``component_id``, the smallest id reachable by links, its own included.
    Rows that share an id are one text in links.  A null id orders after all
    others and is returned as null.
    """
    spark = docs.sparkSession
    texts = docs.select(key(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    profile = stage(texts.mapInArrow(_profile(rule), "id long, size long, one long, two long, block long, cells binary, counts binary"), "shingle-sets")
    sizes = profile.where("block is null").select("id", "size", "one", "two")
    merged = profile.where("block is not null").select("block", "cells", "counts").groupBy("block").applyInArrow(_merge_counts, "block long, counts binary")
    width = (1 << CELL_BITS) // BLOCKS
    counts = np.zeros(1 << CELL_BITS, np.uint64)
    for row in merged.collect():
        counts[row["block"] * width : (row["block"] + 1) * width] = np.frombuffer(row["counts"], np.uint64)
    # ranks of 28 bits leave room for a tie-breaking hash
    counts >>= np.uint64(max(0, int(counts.max()).bit_length() - 28))
    order = spark.sparkContext.broadcast(counts)
    total = sizes.agg(F.sum("size")).first()[0] or 0
    small = sizes.where(F.col("size").between(1, 4 * MOST_SMALL)).groupBy("size").count().collect()
    most = small_boundary({r["size"]: r["count"] for r in small}, rule)
    groups = scratch_partitions(spark, total // 4, POSTINGS_EACH)

    listed = stage(
        texts.mapInArrow(_postings(rule, most, order, groups), Packer.schema(POSTING))
        .groupBy("bucket").applyInArrow(_read_lists, "hash long, doc long, size long, rest long, a long, b long"),
        "shingle-lists",
    )
    lists = listed.where("hash is not null")
    held = sizes.where("size > 0").groupBy("size", "one", "two").agg(F.min("id").alias("b"), F.count("*").alias("n")).where("n > 1")
    copies = sizes.join(held, ["size", "one", "two"]).select(F.col("id").alias("a"), "b").where("a <> b")
    links = listed.where("a is not null").select("a", "b").unionByName(copies)

    first = stage(_candidate_pairs(lists.withColumn("part", F.lit(0).cast("long")), rule, groups, rest=False), "pairs")
    links = stage(links.unionByName(_verified(first, texts, rule, groups)), "links")

    parts = connected_components(links)
    # lists are the larger side by far, and stay where they are if the texts with links are known to fit every task
    nodes = F.broadcast(parts) if parts.count() <= MOST_SENT else parts
    placed = lists.join(nodes, lists["doc"] == nodes["node"], "left").select(
        "hash", "doc", "size", "rest", F.coalesce("component", "doc").alias("part")
    )
    more = stage(_candidate_pairs(placed, rule, groups, rest=True), "pairs")
    if not more.isEmpty():
        more = stage(_verified(more, texts, rule, groups), "links")
        parts = connected_components(parts.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(more))
    return (
        sizes.join(parts, sizes["id"] == parts["node"], "left")
        .select(id_or_null("id").alias(id_column), F.col("size").alias("n_shingles"), F.coalesce("component", "id").alias("component_id"))
        .withColumn("component_id", id_or_null("component_id"))
    )


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-copy group of every document."""
    return near_copy_groups(table(spark, folder, "documents"))
