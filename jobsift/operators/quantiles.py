"""Exact quantiles per group without gathering a group's values in one task."""

from __future__ import annotations

from typing import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.operators.ranking import sequence_rows


def group_quantiles(df: DataFrame, value: str, groups: Sequence[str], quantiles: Mapping[str, float]) -> DataFrame:
    """One row per group of ``groups`` (null is a value) that has a non-null
    ``value``, with a column per entry of ``quantiles`` (name: share).

    Quantile q lies at position q * (n - 1) of the n ascending values, counted
    from 0, with linear interpolation.  The values are ranked over all tasks
    at once, so a group with most of the rows needs no more memory than others.
    """
    values = df.select(*groups, F.col(value).cast("double").alias("_value")).where("_value IS NOT NULL")
    ranked = sequence_rows(values, ["_value"], groups, "_rank")
    sizes = ranked.groupBy(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]).agg(F.max("_rank").alias("_n"))
    same_group = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)]
    placed = ranked.join(sizes, same_group)

    def at(position):
        return F.max(F.when(F.col("_rank") - 1 == position, F.col("_value")))

    results = []
    for name, share in quantiles.items():
        exact = (F.col("_n") - 1) * F.lit(share)
        low, high = at(F.floor(exact)), at(F.ceil(exact))
        results.append((low + (high - low) * F.max(exact - F.floor(exact))).alias(name))
    return placed.groupBy(*groups).agg(*results)
