"""Join helpers with explicit size checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sized_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap for
    lookup tables.  Beyond the bound the frame is returned unmarked and the
    join falls back to a shuffle join that adaptive execution can still turn
    into a broadcast from measured sizes.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
