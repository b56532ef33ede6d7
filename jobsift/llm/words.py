"""Vectorised word hashing of Arrow text columns.

A word is a maximal run of bytes other than space, tab and the line controls
(0x09-0x0D).  Words and word sequences get 64-bit polynomial hashes computed
over whole byte buffers, so no Python object is made per word.  Buffers are
worked through in pieces cut at white space, which bounds the scratch memory
also for very long texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 2 << 20
SPACES = (0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20)

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
_WINDOW_BASES = (0xD6E8FEB86659FD93, 0xA0761D6478BD642F)

IS_WORD = np.ones(256, dtype=bool)
IS_WORD[list(SPACES)] = False


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values (xor-shift and multiply)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[65:91] = _BYTE_VALUES[97:123]
_CHECK_VALUES = mix(_LOWER_VALUES + np.uint64(1))


class _Powers:
    """Powers of an odd base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base & _MASK, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", self.base), ("down", self.inverse)):
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_BYTE_POWERS = _Powers(_BASE)
_WORD_POWERS = [_Powers(b) for b in _WINDOW_BASES]


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows in them;
    null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.buffers()
    kind = np.int64 if wide else np.int32
    if offsets is None or len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


@dataclass
class Words:
    """Words of consecutive texts: hash, byte range and the first word of each text."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray  # word index at which each text begins, and the total


def _pieces(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = IS_WORD) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Begin and end of each piece, with the starts and ends of the words in it."""
    begin, total = 0, len(data)
    while begin < total:
        end = _cut(data, begin, total, inside)
        word = inside[data[begin:end]]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = offsets[np.searchsorted(offsets, begin, "right") : np.searchsorted(offsets, end, "left")] - begin
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        yield begin, end, np.flatnonzero(first), np.flatnonzero(last) + 1
        begin = end


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, inside: np.ndarray = IS_WORD) -> Words:
    """Find and hash the words of every text.  ``lower`` reads A-Z as a-z;
    ``inside`` tells for each byte whether words hold it."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    hashes, starts, ends = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for begin, end, s, e in _pieces(data, offsets, inside):
        up, down = _BYTE_POWERS.get(end - begin + 1)
        sums = np.zeros(end - begin + 1, dtype=np.uint64)
        np.cumsum(values[data[begin:end]] * up[:-1], out=sums[1:])
        hashes.append(mix((sums[e] - sums[s]) * down[s]))
        starts.append(s + begin)
        ends.append(e + begin)
    starts = np.concatenate(starts)
    return Words(np.concatenate(hashes), starts, np.concatenate(ends), np.searchsorted(starts, offsets, "left"))


def range_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of byte ranges of one buffer."""
    up, down = _BYTE_POWERS.get(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_starts_hashed(data: np.ndarray, words: Words, lengths: tuple[int, ...], lower: bool = True) -> list[np.ndarray]:
    """For each length, hashes of the words' first bytes, at most so many."""
    values = _LOWER_VALUES if lower else _BYTE_VALUES
    out = [np.empty(len(words.starts), np.uint64) for _ in lengths]
    most, step = max(lengths), PIECE_BYTES // 8
    for at in range(0, len(words.starts), step):
        part = slice(at, at + step)
        starts, ends = words.starts[part], words.ends[part]
        offset = np.minimum(ends - starts, most)
        gathered = np.zeros((len(starts), most + 1), np.uint64)
        up, _ = _BYTE_POWERS.get(most + 1)
        for i in range(most):
            inside = offset > i
            gathered[inside, i + 1] = values[data[starts[inside] + i]] * up[i]
        np.cumsum(gathered, axis=1, out=gathered)
        for hashes, length in zip(out, lengths, strict=True):
            hashes[part] = mix(gathered[:, length] + np.uint64(length))
    return out


@dataclass
class Lines:
    """Lines of consecutive texts: byte range, range without outer white space,
    its length in code points, two hashes of it with A-Z as a-z, and the first
    line of each text."""

    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    checks: np.ndarray
    offsets: np.ndarray


def split_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Split every text at line feeds and hash the stripped lines; an empty
    text has one empty line."""
    feeds = np.flatnonzero(data == 10)
    rows = np.searchsorted(offsets, feeds, "right") - 1
    order = np.argsort(np.r_[np.arange(len(offsets) - 1), rows], kind="stable")
    starts = np.r_[offsets[:-1], feeds + 1][order]
    begins = np.r_[0, np.cumsum(1 + np.bincount(rows, minlength=len(offsets) - 1))]
    ends = np.empty_like(starts)
    ends[:-1] = starts[1:] - 1
    ends[begins[1:] - 1] = offsets[1:]
    found = [(s + begin, e + begin) for begin, _, s, e in _pieces(data, offsets)]
    s, e = (np.concatenate([np.zeros(0, np.int64), *(f[i] for f in found)]) for i in (0, 1))
    left, right = np.searchsorted(s, starts), np.searchsorted(e, ends, "right")
    filled = right > left
    inner_start, inner_end = starts.copy(), starts.copy()
    inner_start[filled] = s[left[filled]]
    inner_end[filled] = e[right[filled] - 1]
    at = np.stack([inner_start, inner_end])
    points = np.zeros(2 * len(starts), np.int64)
    sums = np.zeros((2, 2 * len(starts)), np.uint64)
    flat = at.ravel()
    order = np.argsort(flat, kind="stable")
    places = flat[order]
    before, carried = 0, np.zeros(2, np.uint64)
    for begin in range(0, len(data) + 1, PIECE_BYTES):
        piece = data[begin : begin + PIECE_BYTES]
        mine = slice(*np.searchsorted(places, [begin, begin + PIECE_BYTES]))
        local = places[mine] - begin
        count = np.r_[0, np.cumsum((piece & 0xC0) != 0x80)]
        points[order[mine]] = before + count[local]
        before += int(count[-1])
        up, _ = _BYTE_POWERS.get(len(piece) + 1)
        lift = np.uint64(pow(_BASE, begin, 1 << 64))
        for i, values in enumerate((_LOWER_VALUES, _CHECK_VALUES)):
            run = np.r_[np.uint64(0), np.cumsum(values[piece] * up[:-1])] * lift + carried[i]
            sums[i, order[mine]] = run[local]
            carried[i] = run[-1]
    n = len(starts)
    _, down = _BYTE_POWERS.get(min(len(data), PIECE_BYTES) + 1)
    sinks = np.array([pow(_BASE, -PIECE_BYTES * i, 1 << 64) for i in range(len(data) // PIECE_BYTES + 1)], np.uint64)
    shift = down[inner_start % PIECE_BYTES] * sinks[inner_start // PIECE_BYTES]
    hashes, checks = (mix((row[n:] - row[:n]) * shift) for row in sums)
    return Lines(starts, ends, points[n:] - points[:n], hashes, checks, begins)


def join_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray, separator: int
) -> pa.Array:
    """Texts made of byte ranges of ``data``, joined by one separator byte.

    ``bounds`` has the first range of each text, and their number.  A range
    that is not the last of its text must be followed by some byte to drop.
    """
    last = np.zeros(len(starts), dtype=bool)
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    out = data.copy()
    out[ends[~last]] = separator
    ends = ends + ~last
    edges = np.zeros(len(data) + 1, np.int8)
    np.add.at(edges, starts, 1)
    np.subtract.at(edges, ends, 1)
    joined = out[np.cumsum(edges[:-1], dtype=np.int8).astype(bool)]
    sizes = np.r_[0, np.cumsum(ends - starts)][bounds]
    return pa.Array.from_buffers(
        pa.string(), len(bounds) - 1, [None, pa.py_buffer(sizes.astype(np.int32)), pa.py_buffer(joined)]
    )


def _cut(data: np.ndarray, begin: int, total: int, inside: np.ndarray = IS_WORD) -> int:
    """The end of the piece that starts at ``begin``: after a separator."""
    end = begin + PIECE_BYTES
    if end >= total:
        return total
    step = 4096
    while end < total:
        gap = np.flatnonzero(~inside[data[end : end + step]])
        if len(gap):
            return end + int(gap[0]) + 1
        end += step
    return total


def sequence_hashes(hashes: np.ndarray, length: int, variant: int = 0) -> np.ndarray:
    """Hash of the ``length`` consecutive words from each word on; the last
    ``length - 1`` words start none."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = _WORD_POWERS[variant].get(len(hashes) + 1)
    sums = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(hashes * up[:-1], out=sums[1:])
    return mix((sums[length:] - sums[:-length]) * down[:n])


def row_slices(offsets: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Ranges of consecutive rows that hold about ``most`` bytes, one row at least."""
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = int(np.searchsorted(offsets, offsets[row] + most, "right")) - 1
        end = min(max(end, row + 1), rows)
        yield row, end
        row = end
