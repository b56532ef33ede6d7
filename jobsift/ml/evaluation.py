"""Stratified folds and classification metrics as Spark aggregates.

Metrics are computed from ``(fold, truth, prediction)`` counts, a table of
at most folds x labels x labels rows, joined to the declared label grid so
that empty classes count with F1 0.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsift.operators.ranking import sequence_rows


def class_counts(rows: DataFrame, label: str = "label") -> dict[str, int]:
    """Rows per class, collected to the driver (one number per class)."""
    return {r[0]: int(r[1]) for r in rows.groupBy(label).count().collect()}


def fold_count(counts: dict[str, int], k: int = 5) -> int:
    """``min(k, smallest class size)``; below 2 no cross-validation is made."""
    return min(k, min(counts.values())) if counts else 0


def stratified_folds(
    rows: DataFrame,
    k: int,
    counts: dict[str, int],
    label: str = "label",
    shuffle_keys: Sequence[str] = ("job_id", "text_md5"),
    seed: int = 42,
) -> DataFrame:
    """Add ``fold`` in 1..k so that within each class and overall the fold
    sizes differ by at most one.

    Rows are shuffled by a seeded hash of ``shuffle_keys`` and numbered
    within their class; the numbering continues round-robin across classes
    (classes in name order), which balances the folds overall as well.
    """
    offsets, running = {}, 0
    for cls in sorted(counts):
        offsets[cls] = running
        running += counts[cls]
    offset = None
    for cls, off in offsets.items():
        offset = F.when(F.col(label) == cls, F.lit(off)) if offset is None else offset.when(F.col(label) == cls, F.lit(off))
    shuffled = rows.withColumn("_shuffle", F.xxhash64(F.lit(seed), *[F.col(c) for c in shuffle_keys]))
    ranked = sequence_rows(shuffled, [F.col("_shuffle")], groups=[label], rank_col="_rank")
    return ranked.withColumn(
        "fold", (((F.col("_rank") - 1 + offset.otherwise(F.lit(0))) % k) + 1).cast("int")
    ).drop("_shuffle", "_rank")


def _label_grid(spark: SparkSession, labels: Sequence[str], folds: Sequence) -> DataFrame:
    rows = [(f, i, l) for f in folds for i, l in enumerate(labels)]
    return spark.createDataFrame(rows, "fold STRING, _pos INT, label STRING")


def per_class_stats(oof: DataFrame, truth: str, pred: str, labels: Sequence[str], by_fold: bool) -> DataFrame:
    """tp, predicted and support per (fold, declared label), zero-filled.

    The predictions are worked out once, for their counts; the rest reads those."""
    spark = oof.sparkSession
    fold = F.col("fold").cast("string") if by_fold else F.lit("all")
    pairs = oof.groupBy(fold.alias("fold"), F.col(truth).alias("t"), F.col(pred).alias("p")).agg(F.count(F.lit(1)).alias("n"))
    cells = [tuple(r) for r in pairs.collect()]
    src = spark.createDataFrame(cells, "fold STRING, t STRING, p STRING, n BIGINT")
    as_truth = src.select("fold", F.col("t").alias("label"), F.col("n").alias("s"), F.lit(0).alias("q"),
                          F.when(F.col("t") == F.col("p"), F.col("n")).alias("tp"))
    as_pred = src.select("fold", F.col("p").alias("label"), F.lit(0).alias("s"), F.col("n").alias("q"), F.lit(0).alias("tp"))
    stats = as_truth.unionByName(as_pred).groupBy("fold", "label").agg(
        F.sum("s").alias("support"), F.sum("q").alias("predicted"), F.sum("tp").alias("tp")
    )
    folds = list({cell[0] for cell in cells})
    grid = _label_grid(spark, labels, folds)
    joined = grid.join(stats, ["fold", "label"], "left").fillna(0, ["support", "predicted", "tp"])
    precision = F.coalesce(F.try_divide(F.col("tp"), F.col("predicted")), F.lit(0.0))
    recall = F.coalesce(F.try_divide(F.col("tp"), F.col("support")), F.lit(0.0))
    return joined.withColumns({"precision": precision, "recall": recall}).withColumn(
        "f1",
        F.coalesce(
            F.try_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
            F.lit(0.0),
        ),
    )


def classification_report(oof: DataFrame, labels: Sequence[str], truth: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Precision, recall, F1 and support per declared label, then accuracy,
    macro average (over all declared labels) and weighted average."""
    stats = per_class_stats(oof, truth, pred, labels, by_fold=False)
    per_label = stats.select(
        F.col("label").alias("row"), "precision", "recall", "f1", F.col("support").cast("long").alias("support"), "_pos"
    )
    totals = stats.agg(
        F.sum("support").cast("long").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.try_divide(F.sum(F.col("precision") * F.col("support")), F.sum("support")).alias("wp"),
        F.try_divide(F.sum(F.col("recall") * F.col("support")), F.sum("support")).alias("wr"),
        F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")).alias("wf"),
    )
    acc = F.coalesce(F.try_divide(F.col("tp"), F.col("n")), F.lit(0.0))

    def entry(name, p, r, f, pos):
        return F.struct(
            F.lit(name).alias("row"), p.alias("precision"), r.alias("recall"), f.alias("f1"),
            F.col("n").alias("support"), F.lit(pos).alias("_pos"),
        )

    zero = F.lit(0.0)
    summary = totals.select(
        F.explode(
            F.array(
                entry("accuracy", acc, acc, acc, 100),
                entry("macro avg", F.col("mp"), F.col("mr"), F.col("mf"), 101),
                entry("weighted avg", F.coalesce("wp", zero), F.coalesce("wr", zero), F.coalesce("wf", zero), 102),
            )
        ).alias("r")
    ).select("r.*")
    return per_label.unionByName(summary).orderBy("_pos").drop("_pos")


def confusion_matrix(oof: DataFrame, labels: Sequence[str], truth: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Counts for every (truth, prediction) pair of declared labels, zero-filled."""
    spark = oof.sparkSession
    pairs = [(a, b, i * len(labels) + j) for i, a in enumerate(labels) for j, b in enumerate(labels)]
    grid = spark.createDataFrame(pairs, "truth STRING, prediction STRING, _pos INT")
    counts = oof.groupBy(F.col(truth).alias("truth"), F.col(pred).alias("prediction")).agg(F.count(F.lit(1)).alias("count"))
    return (
        grid.join(counts, ["truth", "prediction"], "left")
        .select("truth", "prediction", F.coalesce("count", F.lit(0)).cast("long").alias("count"), "_pos")
        .orderBy("_pos")
        .drop("_pos")
    )


def fold_metrics(oof: DataFrame, labels: Sequence[str], truth: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Macro and weighted F1 per fold over the declared labels, with the rows
    outside and inside each fold, then a 'mean' row of the plain means."""
    stats = per_class_stats(oof, truth, pred, labels, by_fold=True)
    n = oof.select(F.count(F.lit(1))).scalar()
    per_fold = stats.groupBy("fold").agg(
        F.avg("f1").alias("f1_macro"),
        F.coalesce(F.try_divide(F.sum(F.col("f1") * F.col("support")), F.sum("support")), F.lit(0.0)).alias("f1_weighted"),
        F.sum("support").cast("long").alias("n_test"),
    ).select("fold", "f1_macro", "f1_weighted", (n - F.col("n_test")).cast("long").alias("n_train"), "n_test")
    mean = per_fold.agg(
        F.lit("mean").alias("fold"),
        F.avg("f1_macro").alias("f1_macro"),
        F.avg("f1_weighted").alias("f1_weighted"),
        F.lit(None).cast("long").alias("n_train"),
        F.lit(None).cast("long").alias("n_test"),
    ).where(F.col("f1_macro").isNotNull())
    return per_fold.orderBy(F.col("fold").cast("int")).unionByName(mean)


def gate_errors(oof: DataFrame, reject: str = "Exclude", truth: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """Out-of-scope rows let through by the gate, and rejections that were in scope."""
    t, p = F.col(truth), F.col(pred)
    row = oof.agg(
        F.count_if(t == reject).alias("excluded_rows"),
        F.count_if((t == reject) & (p != reject)).alias("leaked_rows"),
        F.count_if(p == reject).alias("rejected_rows"),
        F.count_if((p == reject) & (t != reject)).alias("wrong_rejections"),
    )
    return row.select(
        "excluded_rows",
        "leaked_rows",
        F.coalesce(F.try_divide(F.col("leaked_rows"), F.col("excluded_rows")), F.lit(0.0)).alias("leak_share"),
        "rejected_rows",
        "wrong_rejections",
        F.coalesce(F.try_divide(F.col("wrong_rejections"), F.col("rejected_rows")), F.lit(0.0)).alias("wrong_reject_share"),
    )
