"""A quality classifier that reads as a list of rules.

Texts are described by statistics such as the share of capitals or of repeated
words.  Shallow trees are grown on labelled texts, and every path in them is
a rule: a conjunction of limits on statistics.  A logistic regression with a
lasso penalty weighs the rules and drops most of them.  What is left is
compiled into one Spark column expression, so scoring needs no Python.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.llm.shared import stage, table

TREES = 40
DEPTH = 3
BINS = 256  # limits tried per statistic; with few, rare kinds of junk share a bin with clean texts
LASSO = 0.002


def _share(part: Column, whole: Column) -> Column:
    return F.coalesce(F.try_divide(part.cast("double"), whole), F.lit(0.0))


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text by name; shares of nothing are 0."""

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace(text, pattern, ""))

    size = F.length(text)
    words = F.regexp_count(text, F.lit(r"\S++"))
    lines = F.split(text, "\n")
    ink = without(r"\s+")
    return {
        "log_words": F.log1p(words.cast("double")),
        "word_length": _share(ink, words),
        "letters": _share(size - without(r"\p{L}+"), ink),
        "capitals": _share(size - without(r"\p{Lu}+"), ink),
        "digits": _share(size - without(r"\p{N}+"), ink),
        "sentence_marks": _share(size - without(r"[.,;:!?'\"()-]+"), ink),
        "symbols": _share(without(r"[\s\p{L}\p{N}.,;:!?'\"()-]+"), ink),
        # words that are followed by themselves
        "repeated_words": _share(F.regexp_count(text, F.lit(r"(?<!\S)(\S++)\s(?=\1(?!\S))")), words),
        "repeated_lines": 1 - _share(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_length": F.log1p(_share(size, F.size(lines))),
    }


@dataclass(frozen=True)
class Rule:
    """Limits that must all hold: (statistic, whether at most, limit)."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self) -> Column:
        holds = F.lit(True)
        for name, at_most, limit in self.limits:
            holds = holds & (F.col(name) <= limit if at_most else F.col(name) > limit)
        return holds


@dataclass(frozen=True)
class RuleModel:
    """Rules with their weights, and the intercept of the regression."""

    weights: dict[Rule, float]
    intercept: float

    def column(self) -> Column:
        """The score, from the statistics' columns."""
        margin = F.lit(self.intercept)
        for rule, weight in self.weights.items():
            margin = margin + F.when(rule.column(), F.lit(weight)).otherwise(F.lit(0.0))
        return 1 / (1 + F.exp(-margin))


def _paths(node, names: list[str], limits: dict[tuple[str, bool], float]) -> list[Rule]:
    """A rule for every node below this one; a later limit on the same side of
    a statistic is the narrower one and replaces the earlier."""
    if node.subtreeDepth() == 0:
        return []
    name, limit = names[node.split().featureIndex()], node.split().threshold()
    rules = []
    for child, at_most in ((node.leftChild(), True), (node.rightChild(), False)):
        inner = limits | {(name, at_most): limit}
        rules += [Rule(tuple(sorted((*side, value) for side, value in inner.items()))), *_paths(child, names, inner)]
    return rules


def train_quality(
    docs: DataFrame, labels: DataFrame, most_texts: int = 20_000,
    id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
) -> RuleModel:
    """Learn rules and weights from labelled texts.

    At most ``most_texts`` labels are used, chosen by a hash of the id; rows
    with a null id or label are passed over, and of labels that share an id the
    largest counts.  Without both classes the model has no rules and scores
    every text with the share of label 1 (one half without any label).
    """
    chosen = (
        labels.where(F.col(id_column).isNotNull() & F.col(label_column).isNotNull())
        .groupBy(F.col(id_column).cast("long").alias("_id")).agg(F.max(F.col(label_column).cast("double")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id").limit(most_texts)
    )
    texts = docs.select(F.col(id_column).cast("long").alias("_id"), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    statistics = text_statistics(F.col("_text"))
    names = list(statistics)
    # the sample has a fixed bound, so it can go to every task
    rows = stage(
        texts.join(F.broadcast(chosen), "_id").select("_label", *[c.alias(n) for n, c in statistics.items()]), "quality-sample"
    ).coalesce(2)
    total, good = rows.agg(F.count("*"), F.coalesce(F.sum("_label"), F.lit(0.0))).first()
    if not 0 < good < total:
        share = (good + 0.5) / (total + 1)
        return RuleModel({}, _log_odds(share))
    grown = RandomForestClassifier(
        featuresCol="_x", labelCol="_label", numTrees=TREES, maxDepth=DEPTH, maxBins=BINS, featureSubsetStrategy="onethird", seed=17
    ).fit(rows.select("_label", array_to_vector(F.array(*names)).alias("_x")))
    rules = sorted({rule for tree in grown.trees for rule in _paths(tree._call_java("rootNode"), names, {})}, key=lambda r: r.limits)
    if not rules:
        return RuleModel({}, _log_odds(good / total))
    held = F.array(*[rule.column().cast("double") for rule in rules])
    fitted = LogisticRegression(
        featuresCol="_x", labelCol="_label", elasticNetParam=1.0, regParam=LASSO, standardization=False, maxIter=200
    ).fit(stage(rows.select("_label", array_to_vector(held).alias("_x")), "quality-rules").coalesce(2))
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray(), strict=True) if w}
    return RuleModel(weights, float(fitted.intercept))


def _log_odds(share: float) -> float:
    from math import log

    return log(share / (1 - share))


def score_quality(docs: DataFrame, model: RuleModel, text_column: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``score``, from 0 to 1; a column so named is
    replaced.  Null and empty texts get the score of a text whose statistics
    are all 0.  Repeated rows get equal scores."""
    others = [c for c in docs.columns if c != "score"]
    kept = F.struct(*[F.col(f"`{c}`") for c in others]).alias("_row")
    statistics = text_statistics(F.coalesce(F.col(text_column), F.lit("")))
    rows = docs.select(kept, *[c.alias(n) for n, c in statistics.items()])
    return rows.select(*[F.col(f"_row.`{c}`") for c in others], model.column().alias("score"))


def held_out(id_column: str = "doc_id") -> Column:
    """The fifth of the documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_quality(spark: SparkSession, folder: str, limit: float = 0.3) -> DataFrame:
    """Quality score of every document, by labels of four fifths of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    model = train_quality(docs, table(spark, folder, "labels").where(~held_out()))
    return score_quality(docs, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= limit).cast("int").alias("predicted")
    )
