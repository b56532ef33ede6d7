"""A linear-chain conditional random field over word shapes.

Words are seen only by shape (length, kinds of characters, a few signs) and by
whether they hold a cue word or stand where its value does, coded as one
number, so scoring a word is a table lookup and decoding runs over many
sequences at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from jobsift.llm.words import Words

OUTSIDE, BEGIN, INSIDE = range(3)
SHAPE_BITS = 14
NO_WORD = -1  # code of a place between sequences, always outside
PIECE, OVERLAP = 128, 24  # words decoded at once, and further ones on each side
_SIGNS = b"=:\"'_"


def _class_table() -> np.ndarray:
    """Per byte: digit, capital, small letter, one of the signs, other."""
    table = np.zeros((5, 256), np.int32)
    table[0, 48:58] = table[1, 65:91] = table[2, 97:123] = 1
    table[3, list(_SIGNS)] = 1
    table[4] = 1 - table[:4].sum(axis=0)
    return table


_CLASSES = _class_table()


def _holding(data: bytes, words: Words, cues: tuple[bytes, ...]) -> np.ndarray:
    """Whether each word holds one of the cues."""
    found = []
    for cue in cues:
        at = data.find(cue)
        while at >= 0:
            found.append(at)
            at = data.find(cue, at + len(cue))
    out = np.zeros(len(words.starts), bool)
    out[np.searchsorted(words.starts, np.array(found, np.int64), "right") - 1] = True
    return out


def _value_places(data: np.ndarray, words: Words, cue: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words that give a cue word's value (after = or :), and those that go on
    with a value in quotes, up to the closing quote in the same line."""
    n = len(cue)
    marks = np.r_[0, np.cumsum((data == ord("=")) | (data == ord(":")))]
    marked = marks[words.ends] > marks[words.starts]
    open_end = marks[words.ends] > marks[words.ends - 1]
    row = np.searchsorted(words.offsets, np.arange(n), "right")

    def before(flags: np.ndarray, by: int) -> np.ndarray:
        out = np.zeros(n, bool)
        out[by:] = flags[:-by] & (row[by:] == row[:-by])
        return out

    value = (before(open_end & cue, 1) | before(open_end, 1) & before(cue, 2)) | cue & marked & ~open_end
    quotes = np.r_[0, np.cumsum(data == ord('"'))]
    count = quotes[words.ends] - quotes[words.starts]
    begin, quoted = np.flatnonzero(value & (count == 1)), np.flatnonzero(count)
    end = np.r_[quoted, n][np.searchsorted(quoted, begin, "right")]
    begin, end = begin[end < n], end[end < n]
    feeds = np.flatnonzero(data == ord("\n"))
    same = (row[begin] == row[end]) & (np.searchsorted(feeds, words.starts[begin]) == np.searchsorted(feeds, words.starts[end]))
    edges = np.zeros(n + 1, np.int64)
    np.add.at(edges, begin[same] + 1, 1)
    np.subtract.at(edges, end[same] + 1, 1)
    return value, np.cumsum(edges)[:n] > 0


def word_shapes(data: np.ndarray, words: Words, cues: tuple[bytes, ...] = ()) -> np.ndarray:
    """Shape code of every word: one bit for each property.  ``cues`` are in
    lower case and without white space."""
    digits, capitals, small, signs, _ = (
        np.r_[0, np.cumsum(row[data], dtype=np.int64)][np.stack([words.starts, words.ends])] for row in _CLASSES
    )
    digits, capitals, small, signs = (x[1] - x[0] for x in (digits, capitals, small, signs))
    length = words.ends - words.starts
    cue = _holding(data.tobytes().lower(), words, cues)
    bits = (
        digits > 0, digits >= 4, capitals > 0, capitals >= 4, small > 0, small >= 4, signs > 0,
        length >= 8, length >= 14, length >= 24, digits + capitals + small + signs < length,
        cue, *_value_places(data, words, cue),
    )
    return sum(bit.astype(np.int64) << i for i, bit in enumerate(bits))


def _expand(codes: np.ndarray) -> np.ndarray:
    """Properties of shape codes as 0 and 1, with a constant, and their pairs."""
    bits = (codes[..., None] >> np.arange(SHAPE_BITS) & 1).astype(float)
    first, second = np.triu_indices(SHAPE_BITS, 1)
    return np.concatenate([np.ones((*codes.shape, 1)), bits, bits[..., first] * bits[..., second]], axis=-1)


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


@dataclass(frozen=True)
class ShapeField:
    """Scores of labels by shape code, and of a label after another."""

    emit: np.ndarray
    move: np.ndarray

    def decode(self, codes: np.ndarray) -> np.ndarray:
        """Most likely labels of equally long sequences (one for each row)."""
        n, length = codes.shape
        score, back = self.emit[codes[:, 0]] + self.move[OUTSIDE], []
        for t in range(1, length):
            step = score[:, :, None] + self.move
            back.append(step.argmax(axis=1))
            score = step.max(axis=1) + self.emit[codes[:, t]]
        labels = np.empty((n, length), np.int64)
        labels[:, -1] = score.argmax(axis=1)
        for t in range(length - 1, 0, -1):
            labels[:, t - 1] = back[t - 1][np.arange(n), labels[:, t]]
        return labels

    def decode_long(self, codes: np.ndarray) -> np.ndarray:
        """Labels of one long sequence, decoded in overlapping pieces."""
        pieces = -(-len(codes) // PIECE)
        padded = np.full(pieces * PIECE + 2 * OVERLAP, NO_WORD)
        padded[OVERLAP : OVERLAP + len(codes)] = codes
        around = np.arange(pieces)[:, None] * PIECE + np.arange(PIECE + 2 * OVERLAP)
        return self.decode(padded[around])[:, OVERLAP:-OVERLAP].ravel()[: len(codes)]


def train(sequences: list[tuple[np.ndarray, np.ndarray]], ridge: float = 0.01, steps: int = 300) -> ShapeField:
    """Fit the field to labelled sequences (shape codes, labels) by gradient
    ascent on their conditional likelihood."""
    weights = np.zeros((_expand(np.zeros(1, np.int64)).shape[-1], 3))
    move = np.zeros((3, 3))
    never = np.zeros((3, 3))
    never[OUTSIDE, INSIDE] = -1e4  # a span starts with its first word
    inputs = [(_expand(codes), labels) for codes, labels in sequences if len(codes)]
    total = sum(len(labels) for _, labels in inputs)
    for step in range(steps):
        grad, grad_move = -ridge * weights, -ridge * move
        for features, labels in inputs:
            n, emit, moves = len(labels), features @ weights, move + never
            ahead, behind = np.zeros((n, 3)), np.zeros((n, 3))
            ahead[0] = emit[0] + moves[OUTSIDE]
            for t in range(1, n):
                ahead[t] = _log_sum(ahead[t - 1][:, None] + moves, 0) + emit[t]
            for t in range(n - 2, -1, -1):
                behind[t] = _log_sum(moves + emit[t + 1] + behind[t + 1], 1)
            whole = _log_sum(ahead[-1], 0)
            wanted = np.eye(3)[labels]
            grad += features.T @ (wanted - np.exp(ahead + behind - whole)) / total
            before = np.r_[OUTSIDE, labels[:-1]]
            np.add.at(grad_move, (before, labels), 1 / total)
            grad_move[OUTSIDE] -= np.exp(moves[OUTSIDE] + emit[0] + behind[0] - whole) / total
            pairs = ahead[:-1, :, None] + moves + (emit + behind)[1:, None, :] - whole
            grad_move -= np.exp(pairs).sum(axis=0) / total
        rate = 4.0 / (1 + step / 100)
        weights, move = weights + rate * grad, move + rate * grad_move
    emit = _expand(np.arange(1 << SHAPE_BITS)) @ weights
    return ShapeField(np.r_[emit, [[0.0, -1e4, -1e4]]], move + never)  # the last row is for NO_WORD
