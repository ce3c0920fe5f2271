"""Join helpers: broadcasting only tables whose size has been checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for broadcast after checking it holds at most ``max_rows``
    rows; a larger table is returned unmarked and the planner picks a shuffle
    join. The check reads at most ``max_rows + 1`` rows."""
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df
