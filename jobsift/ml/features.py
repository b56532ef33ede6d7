"""Text features for the relevance and AI-integration classifiers.

A text's vector is worked out from its own row, with the vocabulary (at most
``max_features`` terms) sent to every task.  Term counts in long form --
``(document, term, count)`` -- hold several hundred rows for each document, so
:func:`spread` bounds the documents of a task before they are taken apart.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import lru_cache
from typing import Sequence

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, NGram, Normalizer, StopWordsRemover
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from jobsift.functions import lexicons as lx
from jobsift.functions.text import (
    as_text,
    count_terms,
    english_stop_words,
    model_text,
    padded,
    strip_ws,
    text_md5,
    tokens,
)

TRAINING_TEXT_COLUMNS = ("title_for_agent", "description_for_agent")
REQUEST_TEXT_COLUMNS = ("title", "description")

DOCUMENTS_PER_TASK = 1_000


@dataclass(frozen=True)
class VocabularyParams:
    """Document-frequency pruning and size cap of the TF-IDF vocabulary."""

    min_df: int = 2
    max_df: float = 0.9
    max_features: int = 30_000
    stop_words: tuple[str, ...] | None = None

    def stops(self) -> tuple[str, ...]:
        return english_stop_words() if self.stop_words is None else self.stop_words


def training_rows(
    cleaned: DataFrame, labels: Sequence[str] = lx.RELEVANCE_LABELS, under_review: bool = False, extra: Sequence[str] = ()
) -> DataFrame:
    """Cleaned rows usable for training: the stripped clean label is one of
    ``labels`` and no human review is pending (flag null or one of the
    no-review values after lower-casing and stripping), unless rows
    ``under_review`` count as well.  Repeats stay, and so do ``extra`` columns."""
    label = strip_ws(F.col("agent_loop_clean_label"))
    keep = label.isin(list(labels))
    if not under_review and "agent_loop_needs_human_review" in cleaned.columns:
        flag = F.col("agent_loop_needs_human_review")
        keep = keep & (flag.isNull() | F.lower(strip_ws(flag)).isin(list(lx.NO_REVIEW_FLAGS)))
    return cleaned.where(keep).select(
        "job_id",
        "title_for_agent",
        "description_for_agent",
        label.alias("label"),
        F.col("agent_loop_clean_intensity").alias("intensity"),
        *extra,
    )


def with_model_text(df: DataFrame, cols: Sequence[str] = TRAINING_TEXT_COLUMNS) -> DataFrame:
    """Add ``model_text`` (from the columns present, joined with ' | ') and its
    ``text_md5`` key."""
    present = [c for c in cols if c in df.columns]
    text = model_text(present)
    return df.withColumn("model_text", text).withColumn("text_md5", text_md5(F.col("model_text")))


def document_tokens(docs: DataFrame, stop_words: Sequence[str]) -> DataFrame:
    """Add ``_terms``: the unigrams of ``model_text`` (lower-cased word tokens
    minus stop words, in order) followed by its bigrams.

    Stop words are removed by MLlib's ``StopWordsRemover`` (a hash-set lookup
    that keeps order and repeats) and pairs formed by ``NGram``, both in the
    JVM; bigrams therefore span removed stop words.
    """
    raw = docs.withColumn("_raw", tokens(F.col("model_text"), ()))
    kept = StopWordsRemover(inputCol="_raw", outputCol="_tokens", stopWords=list(stop_words), caseSensitive=True)
    pairs = NGram(n=2, inputCol="_tokens", outputCol="_pairs")
    out = pairs.transform(kept.transform(raw))
    return out.withColumn("_terms", F.concat("_tokens", "_pairs")).drop("_raw", "_tokens", "_pairs")


def spread(docs: DataFrame, keys: Sequence[str], count: int) -> DataFrame:
    """``docs``, at most ``count``, by ``keys`` or else evenly in tasks of about
    ``DOCUMENTS_PER_TASK``.  Partitions sized by bytes would hold far more terms
    than fit in memory, as the texts are small until they are taken apart."""
    return docs.repartition(max(1, math.ceil(count / DOCUMENTS_PER_TASK)), *keys)


def document_terms(docs: DataFrame, keys: Sequence[str], stop_words: Sequence[str]) -> DataFrame:
    """``(keys..., term, count)``: occurrences of each unigram and bigram in
    each document.  ``docs`` must be unique on ``keys``; the aggregation
    reuses the partitioning that made them unique."""
    toks = document_tokens(docs.select(*keys, "model_text"), stop_words)
    exploded = toks.select(*keys, F.explode("_terms").alias("term"))
    return exploded.groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("int").alias("count"))


def distinct_documents(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.select(*keys, "model_text").dropDuplicates(list(keys))


def ngram_terms(rows: DataFrame, params: VocabularyParams = VocabularyParams()) -> DataFrame:
    """Term counts per distinct (job_id, model_text) document."""
    docs = spread(distinct_documents(rows, ["job_id", "text_md5"]), ["job_id", "text_md5"], rows.count())
    return document_terms(docs, ["job_id", "text_md5"], params.stops())


def term_statistics(docs: DataFrame, stop_words: Sequence[str], groups: Sequence[str] = ()) -> DataFrame:
    """``(term, groups..., df, total)``: the documents that hold each term and its
    occurrences in them, each row one document.

    Every term is sent twice, once for each occurrence and once for the document,
    so tasks keep sums per term and never a document's own counts.
    """
    toks = document_tokens(docs.select(*groups, "model_text"), stop_words)

    def entries(terms: Column, df: int) -> Column:
        return F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(df).alias("df")))

    each = toks.select(*groups, F.inline(F.concat(entries(F.col("_terms"), 0), entries(F.array_distinct("_terms"), 1))))
    return each.groupBy("term", *groups).agg(F.sum("df").alias("df"), F.count_if(F.col("df") == 0).alias("total"))


def choose_vocabulary(stats: DataFrame, n: int, params: VocabularyParams) -> DataFrame:
    """The vocabulary of ``n`` documents from their :func:`term_statistics`."""
    kept = stats.where((F.col("df") >= params.min_df) & (F.col("df") <= F.lit(params.max_df * n)))
    top = kept.orderBy(F.desc("total"), F.asc("term")).limit(params.max_features)
    return top.select(
        "term",
        F.col("df").cast("long").alias("df"),
        F.col("total").cast("long").alias("total"),
        (F.log(F.lit(1.0 + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"),
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("index"),
    )


def fit_vocabulary(rows: DataFrame, params: VocabularyParams = VocabularyParams()) -> DataFrame:
    """Fit the vocabulary on training rows, each row one document.

    Keeps terms with ``min_df <= df <= max_df * n``, then the
    ``max_features`` with the highest total count (ties by term), with
    ``idf = ln((1 + n) / (1 + df)) + 1`` and ``index`` = position in term
    order.  Columns: term, df, total, idf, index.
    """
    return choose_vocabulary(term_statistics(rows, params.stops()), rows.count(), params)


def tfidf_long(doc_terms: DataFrame, vocabulary: DataFrame, keys: Sequence[str], max_features: int) -> DataFrame:
    """Sublinear, L2-normalised TF-IDF weights in long form:
    ``(keys..., term, index, weight)``; terms outside the vocabulary are
    ignored and a document without vocabulary terms has no rows."""
    # the vocabulary has at most max_features terms, so it can go to every task
    vocab = F.broadcast(vocabulary.select("term", "idf", "index").limit(max_features))
    raw = doc_terms.join(vocab, "term").withColumn(
        "_w", (F.lit(1.0) + F.log(F.col("count").cast("double"))) * F.col("idf")
    )
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy(*keys)))
    return raw.select(*keys, "term", "index", (F.col("_w") / norm).alias("weight"))


@lru_cache(maxsize=32)
def _term_counter(vocabulary: DataFrame) -> tuple[CountVectorizerModel, ElementwiseProduct] | None:
    """The stages that count a vocabulary's terms and multiply by their idf."""
    entries = vocabulary.orderBy("index").select("term", "idf").collect()
    if not entries:
        return None
    return (
        CountVectorizerModel.from_vocabulary([r["term"] for r in entries], inputCol="_terms", outputCol="_counts"),
        ElementwiseProduct(scalingVec=Vectors.dense([r["idf"] for r in entries]), inputCol="_tf", outputCol="_weights"),
    )


def _sparse(size: Column, indices: Column, values: Column) -> Column:
    """A sparse vector from its parts."""
    fields = F.struct(F.lit(0).alias("type"), size.alias("size"), indices.alias("indices"), values.alias("values"))
    # JSON keeps every digit of a double, and Spark reads vectors from it without a Python process
    return F.from_json(F.to_json(F.struct(fields.alias("v"))), StructType().add("v", VectorUDT()))["v"]


def text_vectors(rows: DataFrame, vocabulary: DataFrame, size: int, params: VocabularyParams) -> DataFrame:
    """``rows`` with a ``tfidf`` vector column: sublinear, L2-normalised weights.

    Each row is worked out on its own, without a shuffle.  Terms outside the
    vocabulary are ignored; a text without vocabulary terms gets the zero vector.
    """
    stages = _term_counter(vocabulary)
    if stages is None:
        none = F.array()
        return rows.withColumn("tfidf", _sparse(F.lit(size), none.cast("array<int>"), none.cast("array<double>")))
    counter, by_idf = stages
    counted = counter.transform(document_tokens(rows, params.stops())).withColumn("_c", F.unwrap_udt("_counts"))
    tf = F.transform("_c.values", lambda n: F.lit(1.0) + F.log(n))
    weighted = by_idf.transform(counted.withColumn("_tf", _sparse(F.col("_c.size"), F.col("_c.indices"), tf)))
    return Normalizer(p=2.0, inputCol="_weights", outputCol="tfidf").transform(weighted).select(*rows.columns, "tfidf")


def text_weights(docs: DataFrame, vocabulary: DataFrame, params: VocabularyParams, keys: Sequence[str]) -> DataFrame:
    """The vectors of :func:`text_vectors` in long form: ``(keys..., index, weight)``."""
    vectors = text_vectors(docs, vocabulary, 0, params).select(*keys, F.unwrap_udt("tfidf").alias("_v"))
    pairs = F.arrays_zip(F.col("_v.indices").alias("index"), F.col("_v.values").alias("weight"))
    return vectors.select(*keys, F.inline(pairs))


STRUCTURED_LISTS = (
    lx.AI_ML_TERMS,
    lx.DATA_SCIENCE_TERMS,
    lx.COMPUTATIONAL_BIO_TERMS,
    lx.BIOTECH_DOMAIN_TERMS,
    lx.TOOLS_FRAMEWORK_TERMS,
)


def structured_features(text: Column) -> dict[str, Column]:
    """The six keyword counts of the AI-integration model, as doubles:
    five term-list counts on the padded lower-case text and their total,
    which leaves out the biotech-domain count."""
    view = padded(F.lower(as_text(text)))
    ai, ds, cb, bd, tools = (count_terms(view, terms).cast("double") for terms in STRUCTURED_LISTS)
    names = lx.STRUCTURED_FEATURE_NAMES
    return {
        names[0]: ai,
        names[1]: ds,
        names[2]: cb,
        names[3]: bd,
        names[4]: tools,
        names[5]: ai + ds + cb + tools,
    }


def balanced_weights(rows: DataFrame, label: str = "label") -> DataFrame:
    """Per label present: rows and ``weight = n / (k * rows)``."""
    counts = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    n = rows.select(F.count(F.lit(1)).cast("double")).scalar()
    k = counts.select(F.count(F.lit(1)).cast("double")).scalar()
    return counts.select(F.col(label).alias("label"), "rows", (n / (k * F.col("rows"))).alias("weight"))


def class_weight_map(label_counts: dict[str, int]) -> dict[str, float]:
    """Balanced class weights from per-class row counts (driver side, one
    number per class)."""
    n = sum(label_counts.values())
    k = len(label_counts)
    return {c: n / (k * m) for c, m in label_counts.items()}


def weight_column(label: Column, weights: dict[str, float]) -> Column:
    expr = None
    for cls, w in weights.items():
        expr = F.when(label == cls, F.lit(w)) if expr is None else expr.when(label == cls, F.lit(w))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)
