"""Sampling of documents so that a corpus meets target shares.

Token weights are raked: the tokens of each source, language and topic
combination are scaled to one margin after the other until all margins meet
their targets (iterative proportional fitting).  The size of the sample turns
these weights into probabilities to stay.  A combination that has too few
tokens for its weight stays whole, and the others are fitted again around it,
so that a small one doesn't shrink the sample.  Only the table of combinations
is iterated on; documents are read twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsift.llm.shared import stage, table

MARGINS = ("source", "lang", "topic")
SWEEPS = 2  # between two measurements of the fit

# words that tell a topic, looked for in lower case
TOPIC_TERMS = {
    "legal": ("license", "copyright", "warranty", "liability"),
    "technical": ("password", "token", "http", "config"),
    "contact": ("@", "phone", "+1 ("),
}


def topic_of(text: Column, terms: dict[str, tuple[str, ...]] = TOPIC_TERMS) -> Column:
    """The first topic of which the text has a term, or 'general'."""

    def choose(lowered: Column) -> Column:
        found = F
        for name, words in terms.items():
            has = F.lit(False)
            for word in words:
                has = has | lowered.contains(word)
            found = found.when(has, name)
        return found.otherwise("general")

    # one-element array: the text is lower-cased once, not once for each term
    return F.element_at(F.transform(F.array(F.lower(F.coalesce(text, F.lit("")))), choose), 1)


def word_count(text: Column) -> Column:
    """Blanks and line feeds plus one: a cheap estimate of a text's tokens."""
    text = F.coalesce(text, F.lit(""))
    return (F.length(text) - F.length(F.translate(text, " \n", "")) + 1).cast("double")


def tempered_targets(cells: DataFrame, margin: str, power: float) -> DataFrame:
    """Target shares in proportion to the present tokens to a power: below 1
    small groups gain."""
    held = cells.groupBy(margin).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("target"))
    return held.withColumn("target", F.col("target") / F.sum("target").over(Window.partitionBy(F.lit(0))))


def missed_shares(cells: DataFrame, targets: dict[str, DataFrame]) -> dict[str, float]:
    """For each margin the share of the weight that lies with other values than
    its targets ask for.  Targets of values without a cell count as missed."""

    def listed(margin: str, rows: DataFrame, target: Column, weight: Column) -> DataFrame:
        return rows.select(F.lit(margin).alias("margin"), F.col(margin).cast("string").alias("value"), target.alias("target"), weight.alias("weight"))

    none = F.lit(0.0)
    rows = [listed(m, t, F.col("target"), none) for m, t in targets.items()] + [listed(m, cells, none, F.col("weight")) for m in targets]
    values = reduce(DataFrame.unionByName, rows).groupBy("margin", "value").agg(F.sum("target").alias("target"), F.sum("weight").alias("weight"))
    share = F.coalesce(F.try_divide("weight", F.sum("weight").over(Window.partitionBy("margin"))), none)
    gaps = values.select("margin", F.abs(F.col("target") - share).alias("gap")).groupBy("margin").agg(F.sum("gap") / 2)
    return {m: 0.0 for m in targets} | {m: gap for m, gap in gaps.collect()}


def rake(
    cells: DataFrame, targets: dict[str, DataFrame], tolerance: float = 1e-3, most_rounds: int = 50
) -> tuple[DataFrame, dict[str, float]]:
    """Scale ``weight`` of the cells until each margin has its target shares.

    ``targets`` holds for each margin column a table of its values and their
    ``target`` share.  Values without a target get none of the weight.  A cell
    whose weight would exceed ``most`` is held there, and the other cells of
    its margins make up for it.  Returns the cells and the share that each
    margin misses once the fit is within ``tolerance`` or no longer improves.
    """
    columns = cells.columns
    for margin, target in targets.items():
        wanted = target.select(F.col(margin).alias("value"), F.col("target").alias(f"target_{margin}"))
        cells = cells.join(wanted, cells[margin].eqNullSafe(wanted["value"]), "left").drop("value").fillna(0.0, [f"target_{margin}"])
    missed = {}
    for _ in range(most_rounds):
        for _ in range(SWEEPS):
            for margin in targets:
                full, same = F.col("weight") >= F.col("most"), Window.partitionBy(margin)
                cells = cells.withColumns({
                    "held": F.sum(F.when(full, F.col("most")).otherwise(0.0)).over(same),
                    "free": F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(same),
                })
                target, held, free = F.col(f"target_{margin}"), F.col("held"), F.col("free")
                scale = (
                    F.when((target > held) & (free > 0), F.try_divide(target - held, free))
                    .when(target > held, 1.0)  # all cells are held: there is no more
                    .otherwise(F.coalesce(F.try_divide(target, held + free), F.lit(0.0)))
                )
                cells = cells.withColumn("weight", F.col("weight") * scale).drop("held", "free")
        cells = stage(cells, "cells")
        before, missed = missed, missed_shares(cells.withColumn("weight", F.least("weight", "most")), targets)
        if max(missed.values()) <= tolerance or before and all(abs(before[m] - missed[m]) < tolerance / 100 for m in missed):
            break
    return cells.withColumn("weight", F.least("weight", "most")).select(*columns), missed


def fitting_size(cells: DataFrame, slack: float) -> float:
    """Tokens of the largest sample in which cells that stay whole lack at most
    the share ``slack`` of it for their weights."""
    order = Window.partitionBy(F.lit(0)).orderBy(F.desc(F.col("weight") / F.col("tokens"))).rowsBetween(Window.unboundedPreceding, 0)
    sums = cells.select(F.sum("weight").over(order).alias("weight"), F.sum("tokens").over(order).alias("tokens"))
    # the cells with the largest factors lack weight - tokens / size together
    size, total = sums.agg(F.min(F.when(F.col("weight") > slack, F.try_divide("tokens", F.col("weight") - slack))), F.max("tokens")).first()
    return min(size or 1.0, total or 1.0)


def sample_to_targets(
    docs: DataFrame, powers: dict[str, float] | None = None, targets: dict[str, DataFrame] | None = None,
    topic: Column | None = None, seed: int = 11, id_column: str = "doc_id", text_column: str = "text",
    size: float | None = None, slack: float = 0.01, tolerance: float = 1e-3,
) -> DataFrame:
    """Choose documents so that token shares meet targets by source, language and topic.

    ``targets`` gives tables of target shares by margin (columns named like the
    margin, and target); other margins get tempered shares, with the exponents
    in ``powers``.  ``size`` is the number of tokens to keep; without it the
    sample is as large as the targets allow when groups with too few documents
    may lack the share ``slack`` of it.  Given targets that can't be met, because
    they contradict each other or name a value without documents, raise an
    error; tempered shares are met as closely as the rest allows.

    Returns ``docs`` with ``topic``, ``tokens``, ``probability``, ``chosen``
    and, the same in all rows, ``missed_source``, ``missed_lang`` and
    ``missed_topic``: the share of the expected sample by which it misses the
    targets of that margin.  They replace columns so named.  The choice
    hangs on a hash of the id alone, so a rerun makes the same one and rows
    with the same id go together.  Null sources and languages are groups of
    their own; null and empty texts count as one token.
    """
    powers = {"source": 0.9, "lang": 0.9, "topic": 0.9} | (powers or {})
    text = F.col(text_column)
    told = docs.withColumns({"topic": topic_of(text) if topic is None else topic, "tokens": word_count(text)})
    cells = stage(told.groupBy(*MARGINS).agg(F.sum("tokens").alias("tokens")), "cells")
    # given targets are fitted last, so that they win over tempered ones
    order = sorted(MARGINS, key=lambda m: m in (targets or {}))
    wanted = {m: (targets or {}).get(m) or tempered_targets(cells, m, powers[m]) for m in order}
    fitted, missed = rake(cells.withColumns({"weight": F.col("tokens"), "most": F.lit(float("inf"))}), wanted, tolerance)
    unmet = [m for m in targets or {} if missed[m] > tolerance]
    if unmet and fitted.head(1):
        raise ValueError(f"the target shares can't be met together: {', '.join(unmet)}")
    size = size or fitting_size(fitted, slack)
    fitted, missed = rake(fitted.withColumn("most", F.col("tokens") / size), wanted, tolerance)
    rates = fitted.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINS], (F.col("weight") / F.col("most")).alias("cell_probability"))
    same = [told[m].eqNullSafe(rates[f"cell_{m}"]) for m in MARGINS]
    draw = F.pmod(F.xxhash64(F.col(id_column), F.lit(seed)), F.lit(1 << 53)) / float(1 << 53)
    return (
        told.drop("probability", "chosen").join(rates, same[0] & same[1] & same[2], "left")
        .withColumns({"probability": F.col("cell_probability"), "chosen": draw < F.col("cell_probability")})
        .withColumns({f"missed_{m}": F.lit(missed[m]) for m in MARGINS})
        .drop("cell_probability", *[f"cell_{m}" for m in MARGINS])
    )


def mixture_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its topic, its probability to stay, the choice made
    and the shares that the sample misses."""
    found = sample_to_targets(table(spark, folder, "documents"))
    return found.select("doc_id", *MARGINS, "tokens", "probability", "chosen", *[f"missed_{m}" for m in MARGINS])
