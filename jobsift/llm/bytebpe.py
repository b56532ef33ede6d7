"""Byte-level BPE encoding and decoding without a regular expression.

Texts are cut into slices (letters, digits, other characters, white space,
contractions) by a small automaton.  Each code point stands for a transition
function on the automaton's states.  Functions compose associatively, and no
state survives three code points, so two doublings of a prefix scan over the
whole batch give the state before every code point, and with it the slice
boundaries.  Each distinct slice has its pairs merged once and is then looked up.

The automaton reproduces the split pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import table
from jobsift.llm.words import range_hashes, row_slices, text_buffers

SLICE_BYTES = 2 << 20
MOST_KNOWN = 400_000

# kinds of code points; QUOTE2 and QUOTE3 begin a contraction of 2 or 3 characters
OTHER, LETTER, DIGIT, SPACE, BLANK, QUOTE2, QUOTE3 = range(7)
# states after a code point: in a run of a kind, after a space, between slices,
# or with one or two contraction characters to come
IN_OTHER, IN_LETTER, IN_DIGIT, AFTER_SPACE, BETWEEN, ONE_LEFT, TWO_LEFT = range(7)


def _step(state: int, kind: int) -> int:
    if state == TWO_LEFT:
        return ONE_LEFT
    if state == ONE_LEFT:
        return BETWEEN
    if kind == SPACE:
        return AFTER_SPACE
    if kind == BLANK:
        return BETWEEN
    if kind in (QUOTE2, QUOTE3) and state not in (IN_OTHER, AFTER_SPACE):
        return ONE_LEFT if kind == QUOTE2 else TWO_LEFT
    return {LETTER: IN_LETTER, DIGIT: IN_DIGIT}.get(kind, IN_OTHER)


def _begins(state: int, kind: int) -> bool:
    """Whether a code point that is not white space begins a slice."""
    if state in (ONE_LEFT, TWO_LEFT, AFTER_SPACE):
        return False
    return state == BETWEEN or state != _step(state, kind)


class _Functions:
    """All transition functions that products of steps can make, as numbers."""

    def __init__(self) -> None:
        steps = [tuple(_step(s, k) for s in range(7)) for k in range(7)]
        # the first code point of a text forgets the state before it
        steps += [(_step(BETWEEN, k),) * 7 for k in range(7)]
        known = list(dict.fromkeys(steps))
        for f in known:
            for g in known[: len(set(steps))]:
                if (h := tuple(g[x] for x in f)) not in known:
                    known.append(h)
        number = {f: i for i, f in enumerate(known)}
        self.of_kind = np.array([number[f] for f in steps], np.uint8)
        self.count = np.uint16(len(known))
        self.after = np.array([number[tuple(g[x] for x in f)] for f in known for g in known], np.uint8)
        self.value = np.array([f[BETWEEN] for f in known], np.uint8)

    def compose(self, first: np.ndarray, then: np.ndarray) -> np.ndarray:
        return self.after.take(first * self.count + then)


_FUNCTIONS = _Functions()
_BEGINS = np.array([_begins(s, k) for s in range(7) for k in range(7)])


@lru_cache(maxsize=1)
def code_point_kinds() -> np.ndarray:
    """Kind of every code point, as the tokenizer library itself classes it."""
    single = {bytes([i]): i for i in range(256)}
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    kinds = np.full(0x110000, OTHER, np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (BLANK, r"\s+")):
        probe = tiktoken.Encoding("probe", pat_str=pattern, mergeable_ranks=single, special_tokens={})
        matched = bytes(probe.encode_ordinary(every)).decode()
        kinds[np.frombuffer(matched.encode("utf-32-le"), np.uint32)] = kind
    kinds[0x20] = SPACE
    return kinds


def slice_starts(data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray) -> np.ndarray:
    """Byte positions at which the slices of consecutive UTF-8 texts begin."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(lead)
    if not n:
        return lead
    points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
    kind = kinds.take(points)
    first = np.zeros(n + 1, dtype=bool)
    first[np.searchsorted(lead, offsets)] = True
    blank = (kind == SPACE) | (kind == BLANK)

    quotes = np.flatnonzero(points[:-1] == 0x27)
    quotes = quotes[~first[quotes + 1]]
    one = points[quotes + 1]
    kind[quotes[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE2
    longer = (quotes + 2 < n)
    quotes, one = quotes[longer], one[longer]
    two = points[quotes + 2]
    pair = np.zeros(len(quotes), dtype=bool)
    for a, b in ("re", "ve", "ll"):
        pair |= (one == ord(a)) & (two == ord(b))
    kind[quotes[pair & ~first[quotes + 2]]] = QUOTE3

    scan = _FUNCTIONS.of_kind.take(kind + np.uint8(7) * first[:-1])
    for width in (1, 2):
        scan[width:] = _FUNCTIONS.compose(scan[:-width], scan[width:])
    before = np.full(n, BETWEEN, np.uint8)
    before[1:] = _FUNCTIONS.value[scan[:-1]]
    before[first[:-1]] = BETWEEN
    begins = _BEGINS.take(before * np.uint8(7) + kind)
    # white space: a run is one slice, but for its last character if text follows
    last_blank = blank.copy()
    last_blank[:-1] &= ~blank[1:] & ~first[1:-1]
    last_blank[-1] = False
    run_start = blank.copy()
    run_start[1:] &= ~blank[:-1] | first[1:-1]
    begins = np.where(blank, run_start | last_blank, begins)
    return lead[begins | first[:-1]]


def read_ranks(lines: bytes) -> list[bytes]:
    """Tokens by rank from the lines of a rank file."""
    ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines.splitlines())}
    return [ranks.get(i, b"") for i in range(max(ranks) + 1)]


class ByteBpe:
    """Encodes and decodes with the tokens of a rank file."""

    def __init__(self, tokens: list[bytes], kinds: np.ndarray):
        self.tokens, self.kinds = tokens, kinds
        # a pattern that takes all of a slice leaves the library only the pair merging
        ranks = {t: i for i, t in enumerate(tokens) if t}
        self.merge = tiktoken.Encoding("merge", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[bytes, list[int]] = {}
        self.sizes = np.array([len(t) for t in tokens], np.int64)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of consecutive texts, and the index at which each text begins."""
        starts = slice_starts(data, offsets, self.kinds)
        ends = np.r_[starts[1:], len(data)][: len(starts)]
        _, first, which = np.unique(range_hashes(data, starts, ends), return_index=True, return_inverse=True)
        raw, known = data.tobytes(), self.known
        pieces = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
        new = {p: self.merge(p.decode()) for p in pieces if p not in known}
        if len(known) + len(new) <= MOST_KNOWN:
            known.update(new)
        found = [known[p] if p in known else new[p] for p in pieces]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter(chain.from_iterable(found), np.int32, int(sizes.sum()))
        counts = sizes[which]
        stops = np.cumsum(counts)
        shift = (np.cumsum(sizes) - sizes)[which] - (stops - counts)
        ids = flat[np.arange(int(counts.sum())) + np.repeat(shift, counts)]
        return ids, np.r_[0, stops][np.searchsorted(starts, offsets)]

    def decode(self, ids: np.ndarray) -> bytes:
        tokens = self.tokens
        return b"".join(map(tokens.__getitem__, ids.tolist()))


def _encode(bpe) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(*bpe.value)
        for batch in batches:
            data, offsets = text_buffers(batch["text"])
            for a, b in row_slices(offsets, SLICE_BYTES):
                at = offsets[a : b + 1]
                ids, begins = coder.encode(data[at[0] : at[-1]], at - at[0])
                ends = np.cumsum(coder.sizes[ids], dtype=np.int64)
                lists = [pa.ListArray.from_arrays(pa.array(begins, pa.int32()), pa.array(v, pa.int32())) for v in (
                    ids, ends - np.repeat(at[:-1] - at[0], np.diff(begins)))]
                yield pa.record_batch([batch["rest"].slice(a, b - a), *lists], names=["rest", "ids", "ends"])

    return run


def _coder(spark: SparkSession, rank_path: str):
    with open(rank_path, "rb") as f:
        return spark.sparkContext.broadcast((read_ranks(f.read()), code_point_kinds()))


def encode_texts(docs: DataFrame, rank_path: str, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` but the text, with ``token_ids`` and, for each
    token, the byte offset in the text at which it ends (``token_ends``).

    ``rank_path`` names a rank file, read where the job starts.  Strings of
    special tokens are ordinary text.  Null and empty texts have no tokens.
    Columns of ``docs`` named like the results are replaced.
    """
    bpe = _coder(docs.sparkSession, rank_path)
    others = [c for c in docs.columns if c not in (text_column, "token_ids", "token_ends")]
    rows = docs.select(F.coalesce(F.col(text_column), F.lit("")).alias("text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))
    out = rows.mapInArrow(_encode(bpe), f"rest {rows.schema['rest'].dataType.simpleString()}, ids array<int>, ends array<int>")
    return out.select(*[F.col(f"rest.`{c}`") for c in others], F.col("ids").alias("token_ids"), F.col("ends").alias("token_ends"))


def decode_texts(encoded: DataFrame, rank_path: str, ids_column: str = "token_ids") -> DataFrame:
    """All columns of ``encoded`` but the ids, with the bytes they stand for in
    ``decoded``.  Null ids decode to no bytes."""
    bpe = _coder(encoded.sparkSession, rank_path)
    others = [c for c in encoded.columns if c not in (ids_column, "decoded")]
    rows = encoded.select(F.col(ids_column).cast("array<int>").alias("ids"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(*bpe.value)
        for batch in batches:
            texts = [coder.decode(i.values.to_numpy()) if i.is_valid else b"" for i in batch["ids"]]
            yield pa.record_batch([batch["rest"], pa.array(texts, pa.binary())], names=["rest", "decoded"])

    out = rows.mapInArrow(run, f"rest {rows.schema['rest'].dataType.simpleString()}, decoded binary")
    return out.select(*[F.col(f"rest.`{c}`") for c in others], "decoded")


def round_trip_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """doc_id, token count, and digests of the ids (decimal, joined by one
    space) and of the bytes decoded from them."""
    bpe = _coder(docs.sparkSession, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = ByteBpe(*bpe.value)
        names = [str(i).encode() for i in range(len(coder.tokens))]
        for part in _encode(bpe)(batches):
            rows = [i.values.to_numpy() for i in part["ids"]]
            yield pa.record_batch({
                "doc_id": part["rest"].field("doc_id"),
                "n_tokens": np.array([len(r) for r in rows], np.int64),
                "ids_sha256": [hashlib.sha256(b" ".join(map(names.__getitem__, r.tolist()))).hexdigest() for r in rows],
                "decoded_sha256": [hashlib.sha256(coder.decode(r)).hexdigest() for r in rows],
            })

    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct("doc_id").alias("rest"))
    return rows.mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded again, as digests."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(table(spark, folder, "documents"), path)
