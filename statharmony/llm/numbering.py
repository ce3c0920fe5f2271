"""Gapless row numbers within groups, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Rows of one group that a task numbers at a time, on average.
ROWS_PER_CHUNK = 10_000


def number_rows(df: DataFrame, groups: list[str], order: list[str], name: str, n_rows: int) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... within each group of ``groups``.

    Rows are dealt into chunks by a hash of ``order`` (columns that tell rows
    apart) and numbered within their chunk; the counts of the chunks before
    are added. So a group with most of the rows is spread over many tasks.
    ``n_rows`` is the number of rows of ``df``.
    """
    n_chunks = max(1, -(-n_rows // ROWS_PER_CHUNK))
    dealt = df.withColumn("__chunk", F.pmod(F.xxhash64(*order), F.lit(n_chunks)))
    keys = [*groups, "__chunk"]
    before = Window.partitionBy(*groups).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
              .select(*keys, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before")))
    inside = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    numbered = dealt.withColumn("__inside", inside).join(starts, keys)
    return numbered.select(*df.columns, (F.col("__before") + F.col("__inside")).alias(name))
