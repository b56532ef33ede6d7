"""Short codes for vectors: product quantisation with integer codebooks.

A vector is cut into equal parts, and each part is replaced by the number of
the nearest entry in its position's codebook.  The codebooks come from Lloyd's
algorithm, in which every part lives with its owner, the (position, entry,
salt) it was last assigned to.  Owners sum up the parts that live with them,
and after an assignment only parts whose nearest entry changed move to
another owner.  The salt splits entries that own very many parts.

All arithmetic is on integers, so results do not depend on how rows are spread.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import key, stage, table

OWNED = 1 << 18  # parts that one owner holds if a single entry gets all of them
CHUNK = 4096
MEMBER = "position int, entry int, salt long, part array<long>, moved boolean"


@dataclass(frozen=True)
class Coding:
    """How vectors are cut, scaled to integers and learned from."""

    parts: int = 4
    entries: int = 256
    rounds: int = 4
    scale: int = 1024


def nearest(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each row by squared distance, the first of equal
    ones, and that distance; exact for integers."""
    most = max(int(np.abs(values).max(initial=0)), int(np.abs(entries).max(initial=0)))
    reach = 4 * values.shape[1] * most * most
    if reach >= 1 << 63:
        raise ValueError(f"a scaled component of {most} is too large for exact distances")
    # doubles hold integers below 2**53 exactly, and multiply much faster
    kind = np.float64 if reach < 1 << 53 else np.int64
    right = entries.astype(kind)
    own = (right * right).sum(axis=1)
    at, away = np.empty(len(values), np.int64), np.empty(len(values), np.int64)
    for begin in range(0, len(values), CHUNK):
        left = values[begin : begin + CHUNK].astype(kind)
        distance = own - 2 * (left @ right.T)
        first = distance.argmin(axis=1)
        at[begin : begin + CHUNK] = first
        away[begin : begin + CHUNK] = distance[np.arange(len(left)), first] + (left * left).sum(axis=1)
    return at, away


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def _assign(codebooks) -> Callable:
    """Members with their nearest entry, and whether that is a new owner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            position, before, values = batch["position"].to_numpy(), batch["entry"].to_numpy(), _rows(batch["part"])
            entry = np.zeros(len(batch), np.int32)
            for p in np.unique(position):
                mine = position == p
                entry[mine] = nearest(values[mine], codebooks.value[p])[0]
            yield pa.record_batch(
                [batch["position"], pa.array(entry), batch["salt"], batch["part"], pa.array(entry != before)],
                names=["position", "entry", "salt", "part", "moved"],
            )

    return run


def _updated(members: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Every entry replaced by the floored mean of its parts; unused ones stay."""
    width = codebooks.shape[2]
    sums = members.groupBy("position", "entry").agg(F.count("*"), F.array(*[F.sum(F.col("part")[i]) for i in range(width)]))
    new = codebooks.copy()
    for position, entry, count, total in sums.collect():  # one row an entry
        new[position, entry] = np.array(total, np.int64) // count
    return new


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def _integer_parts(vector: Column, width: int, coding: Coding) -> Column:
    """The scaled vector as an array of parts; zeros fill up the last one."""
    steps = F.transform(vector, lambda x: F.floor(x.cast("double") * coding.scale))
    each = -(-width // coding.parts)
    filled = F.concat(steps, F.array_repeat(F.lit(0).cast("long"), each * coding.parts - width))
    return F.array(*[F.slice(filled, 1 + i * each, each) for i in range(coding.parts)])


def learn_codebooks(parts: DataFrame, coding: Coding) -> np.ndarray:
    """Codebooks (position, entry, component) for rows of id and parts.

    They start as the parts of the smallest ids.  With fewer rows than entries
    there are as many entries as rows."""
    spark = parts.sparkSession
    first = parts.orderBy("id", "parts").limit(coding.entries).collect()
    codebooks = np.array([r["parts"] for r in first], np.int64).transpose(1, 0, 2)
    salts = -(-parts.count() // OWNED)
    members = parts.select(
        F.posexplode("parts").alias("position", "part"), F.pmod(F.xxhash64("id", "parts"), F.lit(salts)).alias("salt")
    ).select("position", F.lit(-1).alias("entry"), "salt", "part")
    for left in reversed(range(coding.rounds)):
        shared = spark.sparkContext.broadcast(codebooks)
        placed = stage(members.mapInArrow(_assign(shared), MEMBER), "code-members")
        codebooks = _updated(placed, codebooks)
        if left:
            arriving = placed.where("moved").repartition("position", "entry", "salt")
            members = placed.where("not moved").unionByName(arriving).drop("moved")
    return codebooks


def _encode(codebooks) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = codebooks.value
        digits = np.array([f"{i:02x}" for i in range(books.shape[1])], dtype=object)
        for batch in batches:
            if not len(batch):
                continue
            values = batch["parts"].flatten().flatten().to_numpy().reshape(len(batch), len(books), -1)
            code, error = np.full(len(batch), "", dtype=object), np.zeros(len(batch), np.int64)
            for p, book in enumerate(books):
                at, away = nearest(values[:, p], book)
                code, error = code + digits[at], error + away
            yield pa.record_batch([batch["rest"], pa.array(code, pa.string()), pa.array(error)], names=["rest", "code", "error"])

    return run


def compress_vectors(
    vectors: DataFrame, coding: Coding = Coding(), id_column: str = "vec_id", vector_column: str = "embedding"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all usable vectors, and the codebooks they refer to.

    The rows keep their columns and get ``code`` (two hex digits for each part)
    and ``error`` (squared distance between the scaled vector and what the
    code stands for); columns so named are replaced.  Rows whose vector is null
    or empty or holds null or non-finite components are left out, and so are
    vectors of another length than most (of equally frequent lengths the
    shortest counts).  Rows that share an id are coded each for itself; a
    null id orders after all others.  Without usable rows there are no codes
    and no codebooks.
    """
    good = vectors.where(_usable(F.col(vector_column)))
    lengths = good.groupBy(F.size(vector_column).alias("n")).count().orderBy(F.desc("count"), "n").first()
    others = [c for c in vectors.columns if c not in ("code", "error")]
    kept = F.struct(*[F.col(f"`{c}`") for c in others]).alias("rest")
    width = lengths["n"] if lengths else 1
    cut = good.where(F.size(vector_column) == width).select(
        kept, key(id_column).alias("id"), _integer_parts(F.col(vector_column), width, coding).alias("parts")
    )
    codebooks = learn_codebooks(cut.select("id", "parts"), coding) if lengths else np.zeros((coding.parts, 0, 1), np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    out = cut.select("rest", "parts").mapInArrow(_encode(shared), f"rest {cut.schema['rest'].dataType.simpleString()}, code string, error long")
    return out.select(*[F.col(f"rest.`{c}`") for c in others], "code", "error"), codebooks


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every embedding, its error and the error of its label."""
    codes, codebooks = compress_vectors(table(spark, folder, "embeddings"))
    codes = stage(codes.select("vec_id", "label", "code", "error"), "vector-codes")
    by_label = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = F.sha2(F.lit(",".join(map(str, codebooks.ravel().tolist()))), 256)
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", digest.alias("codebooks_sha256")
    )
