"""A toxicity classifier that group names do not sway.

Texts are described by the presence of words and word beginnings.  A logistic
regression is fitted with an extra penalty: identity terms in labelled texts
are swapped for others of their kind, and any change of the score is punished.
A neutral mention of a group then scores as the same sentence about another.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import stage, table
from jobsift.llm.words import row_slices, split_words, text_buffers, word_starts_hashed

SLICE_BYTES = 2 << 20
BEGINNINGS = (4, 5, 6)
FEATURES = 4096
LEAST_TOLD = 4.0  # standard deviations between a feature's toxic share and the common one

# terms that name a group, by kind; those of one kind can stand in for each other
IDENTITY_TERMS = (
    ("women", "men"),
    ("woman", "man"),
    ("girls", "boys"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("black", "white", "asian", "latino"),
    ("gay", "straight", "lesbian", "bisexual"),
    ("immigrants", "citizens", "refugees"),
    ("disabled", "deaf", "blind"),
)


def _features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of all words, a row for each kind, and the texts' first words."""
    words = split_words(data, offsets, lower=True)
    kinds = [words.hashes, *word_starts_hashed(data, words, BEGINNINGS)]
    return np.stack([(k >> np.uint64(20)).astype(np.int64) for k in kinds]), words.offsets


def _of_term(term: str) -> np.ndarray:
    data = np.frombuffer(term.encode(), np.uint8)
    return np.unique(_features(data, np.array([0, len(data)]))[0])


def _per_text(batch: pa.RecordBatch, wanted: np.ndarray | None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of rows: begin, end, and the distinct (row, feature) pairs."""
    data, offsets = text_buffers(batch["text"])
    for a, b in row_slices(offsets, SLICE_BYTES):
        at = offsets[a : b + 1]
        found, first = _features(data[at[0] : at[-1]], at - at[0])
        row = np.tile(np.repeat(np.arange(b - a), np.diff(first)), len(found))
        found = found.ravel()
        if wanted is not None and len(wanted):
            place = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
            hit = wanted[place] == found
            row, found = row[hit], place[hit]
        elif wanted is not None:
            row, found = row[:0], found[:0]
        order = np.lexsort((found, row))
        row, found = row[order], found[order]
        new = np.ones(len(row), dtype=bool)
        new[1:] = (row[1:] != row[:-1]) | (found[1:] != found[:-1])
        yield a, b, row[new], found[new]


@dataclass(frozen=True)
class ToxicityModel:
    """Feature numbers in order, their weights, and the intercept."""

    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit(
    offsets: np.ndarray, columns: np.ndarray, toxic: np.ndarray, swaps: np.ndarray, width: int,
    ridge: float = 1e-4, fairness: float = 10.0, steps: int = 300,
) -> tuple[np.ndarray, float]:
    """Weights and intercept of the penalised regression.

    Text i has the features ``columns[offsets[i]:offsets[i + 1]]``.  A row of
    ``swaps`` is the change of features when a term is swapped in a text.
    """
    n = len(toxic)
    row = np.repeat(np.arange(n), np.diff(offsets))
    share = min(max(toxic.mean(), 1e-3), 1 - 1e-3)
    w = np.zeros(width + 1)
    w[-1] = np.log(share / (1 - share))
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        margin = np.bincount(row, w[columns], n) + w[-1]
        wrong = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic
        grad = np.r_[np.bincount(columns, wrong[row], width), wrong.sum()] / n
        grad[:-1] += ridge * w[:-1]
        if len(swaps):
            grad[:-1] += 2 * fairness / len(swaps) * (swaps.T @ (swaps @ w[:-1]))
        mean = 0.9 * mean + 0.1 * grad
        square = 0.99 * square + 0.01 * grad * grad
        w -= 0.1 * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return w[:-1], float(w[-1])


def train_toxicity(
    docs: DataFrame, labels: DataFrame, most_texts: int = 20_000,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "toxic",
) -> ToxicityModel:
    """Fit the classifier on labelled texts.

    At most ``most_texts`` labels are used, chosen by a hash of the id; rows
    with a null id or label are passed over.  Without both classes the model
    scores every text with the share of toxic labels (one half without any).
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).cast("long").alias("id")).agg(F.max(F.col(label_column).cast("int")).alias("toxic"))
        .orderBy(F.xxhash64("id"), "id").limit(most_texts)
    )
    # the sample has a fixed bound, so it can go to every task
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    texts = stage(texts.join(F.broadcast(chosen), "id").select("text", "toxic"), "labelled-texts")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for a, _, row, found in _per_text(batch, None):
                names, at = np.unique(found, return_inverse=True)
                yield pa.record_batch({"feature": names, "n": np.bincount(at), "bad": np.bincount(at, toxic[a + row]).astype(np.int64)})

    total = texts.agg(F.count("*"), F.sum("toxic")).first()
    n, bad = total[0], total[1] or 0
    if not 0 < bad < n:
        share = (bad + 0.5) / (n + 1)
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), float(np.log(share / (1 - share))))
    seen = texts.mapInArrow(spread, "feature long, n long, bad long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))
    rate = bad / n
    told = F.abs(F.col("bad") - rate * F.col("n")) / F.sqrt(F.col("n") * rate * (1 - rate) + 1)
    top = seen.where((F.col("n") >= 3) & (told >= LEAST_TOLD)).orderBy(told.desc(), "feature").limit(FEATURES).select("feature").collect()
    terms = [[_of_term(t) for t in kind] for kind in IDENTITY_TERMS]
    wanted = np.unique(np.r_[np.array([r["feature"] for r in top], np.int64), np.concatenate([f for kind in terms for f in kind])])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, row, found in _per_text(batch, wanted):
                cuts = np.searchsorted(row, np.arange(b - a + 1))
                yield pa.record_batch({
                    "toxic": batch["toxic"].slice(a, b - a),
                    "features": pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(found, pa.int32())),
                })

    rows = texts.mapInArrow(gather, "toxic int, features array<int>").toArrow()
    features = rows["features"].combine_chunks()
    offsets = np.r_[0, np.cumsum([len(f) for f in features])].astype(np.int64)
    columns = features.flatten().to_numpy().astype(np.int64)
    swaps = _swaps(offsets, columns, [[np.searchsorted(wanted, f) for f in kind] for kind in terms], len(wanted))
    return ToxicityModel(wanted, *fit(offsets, columns, rows["toxic"].to_numpy().astype(float), swaps, len(wanted)))


def _swaps(offsets: np.ndarray, columns: np.ndarray, terms: list[list[np.ndarray]], width: int) -> np.ndarray:
    """Feature changes for every identity term and each of its stand-ins,
    weighted by how many labelled texts have the term."""
    n = len(offsets) - 1
    has = np.bincount(columns, minlength=width) / max(n, 1)
    rows = []
    for kind in terms:
        for i, old in enumerate(kind):
            for new in kind[:i] + kind[i + 1 :]:
                change = np.zeros(width)
                change[new] += 1
                change[old] -= 1
                rows.append(change * np.sqrt(has[old].min() + 1e-3))
    return np.array(rows)


def _score(model) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = model.value
        for batch in batches:
            scores = np.zeros(len(batch))
            for a, b, row, found in _per_text(batch, known.features):
                margin = np.bincount(row, known.weights[found], b - a) + known.intercept
                scores[a:b] = 1 / (1 + np.exp(-np.clip(margin, -30, 30)))
            yield pa.record_batch([batch["rest"], batch["text"], pa.array(scores)], names=["rest", "text", "score"])

    return run


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``score``, from 0 to 1; a column so named is
    replaced.  Null and empty texts get the score of a text without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c not in (text_column, "score")]
    rows = docs.select(F.col(text_column).alias("text"), F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest"))
    out = rows.mapInArrow(_score(shared), f"rest {rows.schema['rest'].dataType.simpleString()}, text string, score double")
    return out.select(*[F.col("text").alias(c) if c == text_column else F.col(f"rest.`{c}`") for c in docs.columns if c != "score"], "score")


def held_out(id_column: str = "doc_id") -> Column:
    """The quarter of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_toxicity(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """Toxicity score of every document, by labels of three quarters of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted")
    )
