"""Distributions, top-k lists and cross-tabulations.

Counts are aggregated before anything else happens to them, so every step
after the first ``groupBy`` works on one row per distinct value.  Shares
divide by the subset size through a scalar subquery, which Spark computes
once and inlines; there is no join to a one-row table and no global window.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def value_counts(df: DataFrame, value: str | Column, alias: str, nulls: str = "keep") -> DataFrame:
    """Rows per distinct value, compared exactly.

    ``nulls``: 'keep' (null is one value), 'drop' (left out) or 'empty'
    (counted as '').
    """
    v = _c(value)
    if nulls == "empty":
        v = F.coalesce(v.cast("string"), F.lit(""))
    src = df.select(v.alias(alias))
    if nulls == "drop":
        src = src.where(F.col(alias).isNotNull())
    return src.groupBy(alias).agg(F.count(F.lit(1)).alias("count"))


def distribution(
    df: DataFrame,
    value: str | Column,
    alias: str,
    percent_col: str = "percent",
    nulls: str = "keep",
) -> DataFrame:
    """Count and percent of all rows of ``df`` per distinct value.

    percent = count / rows * 100, with the row count taken as a scalar
    subquery over ``df``.
    """
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    return value_counts(df, value, alias, nulls).withColumn(
        percent_col, F.col("count") / total * F.lit(100.0)
    )


def top_values(
    df: DataFrame,
    value: str | Column,
    alias: str,
    k: int,
    nulls: str = "drop",
    rank_col: str | None = "rank",
) -> DataFrame:
    """The ``k`` most frequent values, ties broken by value ascending (code
    point order, null first), with rank 1..k.

    The sort and limit plan as a single top-k operator over the aggregated
    counts, so only k rows per partition reach the final sort.
    """
    counts = value_counts(df, value, alias, nulls)
    top = counts.orderBy(F.desc("count"), F.asc_nulls_first(alias)).limit(k)
    if rank_col is None:
        return top
    w = Window.orderBy(F.desc("count"), F.asc_nulls_first(alias))
    return top.withColumn(rank_col, F.row_number().over(w))


def crosstab_long(
    df: DataFrame,
    row: str | Column,
    col: str | Column,
    row_alias: str,
    col_alias: str,
    margin_label: str = "All",
) -> DataFrame:
    """Zero-filled cross-tabulation in long form, with margins.

    Cells: every pair of a row value and a column value present in ``df``,
    with the number of rows having both (0 when none).  Margins:
    (row value, 'All') row totals, ('All', column value) column totals and
    ('All', 'All') the row count.

    Pairs are counted once; cells and margins come from those counts.  Without
    rows only ('All', 'All') is returned, with 0.  A data value equal to
    ``margin_label`` would be indistinguishable from a margin; pass another
    label for such data.
    """
    base = df.select(_c(row).cast("string").alias(row_alias), _c(col).cast("string").alias(col_alias))
    counts = base.groupBy(row_alias, col_alias).agg(F.count(F.lit(1)).alias("count"))
    values = counts.select(F.collect_set(F.struct(col_alias))).scalar()
    grid = counts.select(row_alias).distinct().select(row_alias, F.explode(values).alias("_v")).select(row_alias, f"_v.{col_alias}")
    pairs = counts.select(F.col(row_alias).alias("_r"), F.col(col_alias).alias("_c"), "count")
    cells = grid.join(
        pairs, F.col(row_alias).eqNullSafe(F.col("_r")) & F.col(col_alias).eqNullSafe(F.col("_c")), "left"
    ).select(row_alias, col_alias, F.coalesce("count", F.lit(0)).alias("count"))
    every = F.lit(margin_label)
    by_row = counts.groupBy(row_alias).agg(F.sum("count").alias("count")).select(row_alias, every.alias(col_alias), "count")
    by_col = counts.groupBy(col_alias).agg(F.sum("count").alias("count")).select(every.alias(row_alias), col_alias, "count")
    total = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("count")).select(every.alias(row_alias), every.alias(col_alias), "count")
    return cells.unionByName(by_row).unionByName(by_col).unionByName(total)



def subset_shares(
    df: DataFrame,
    subset: Column,
    value: str | Column,
    alias: str,
    percent_col: str,
    nulls: str = "keep",
) -> DataFrame:
    """Distribution within a subset: count and percent of subset rows."""
    return distribution(df.where(subset), value, alias, percent_col, nulls)


def label_summary(
    df: DataFrame,
    label: str,
    role: str,
    labels: Sequence[str],
    core_label: str = "Core",
    top_n: int = 10,
) -> DataFrame:
    """Headline summary: one row per declared label (count and share of all
    rows, 0 when absent), the ``top_n`` roles of the core label with their
    share of core rows, and a total row.

    Columns: item, name, count, percent.
    """
    spark = df.sparkSession
    total = df.select(F.count(F.lit(1)).cast("double")).scalar()
    label_rows = spark.createDataFrame([(i, l) for i, l in enumerate(labels)], "_pos INT, name STRING")
    counts = df.groupBy(F.col(label).alias("name")).agg(F.count(F.lit(1)).alias("count"))
    per_label = (
        label_rows.join(counts, "name", "left")
        .select(
            F.lit("label").alias("item"),
            "name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "_pos",
        )
        .withColumn("percent", F.coalesce(F.try_divide(F.col("count"), total) * F.lit(100.0), F.lit(0.0)))
    )
    core = df.where(F.col(label) == core_label)
    core_total = core.select(F.count(F.lit(1)).cast("double")).scalar()
    roles = (
        top_values(core, role, "name", top_n, nulls="keep", rank_col="_pos")
        .select(
            F.lit("core_role").alias("item"),
            "name",
            "count",
            (F.col("_pos") + F.lit(100)).alias("_pos"),
        )
        .withColumn("percent", F.try_divide(F.col("count"), core_total) * F.lit(100.0))
    )
    total_row = df.agg(F.count(F.lit(1)).alias("count")).select(
        F.lit("total").alias("item"), F.lit("").alias("name"), "count", F.lit(1000).alias("_pos"), F.lit(100.0).alias("percent")
    )
    return per_label.unionByName(roles).unionByName(total_row).orderBy("_pos").drop("_pos")
