"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before kept, and its decisions
take effect: the next stage sees only what is left.  ``run`` writes every
stage's result to the shared working folder and reads it back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.bytebpe import encode_texts
from jobsift.llm.lines import drop_repeated_lines
from jobsift.llm.mixing import sample_to_targets
from jobsift.llm.shared import stage, table
from jobsift.llm.shingles import near_copy_groups
from jobsift.llm.toxicity import held_out, score_toxicity, train_toxicity

TOXIC_FROM = 0.3


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity classifier does not reject."""
    model = train_toxicity(docs, table(spark, folder, "labels").where(~held_out()))
    return score_toxicity(docs, model).where(F.col("score") < TOXIC_FROM).select(*docs.columns)


def drop_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines of earlier ones; those that lose all of
    their text go."""
    left = drop_repeated_lines(docs).where((F.length("text") > 0) | (F.col("n_dropped") == 0))
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-copies, the one with the smallest id."""
    copies = near_copy_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """A sample that meets the target shares of sources, languages and topics."""
    return sample_to_targets(docs).where("chosen").select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_lines),
    ("near copies", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of a folder."""
    docs = table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
