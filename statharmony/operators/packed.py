"""Packed tables: one row per table row of a yearbook, its figures in an array.

In a packed table the columns ``year`` and ``value`` lie together in ``year_cells``.
Texts are the same for all years of a row, so rules and units are looked up once a row,
and a shuffle moves them once. :func:`unrolled` gives the long table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.config import CANONICAL_COLUMNS
from statharmony.operators.joins import bounded_broadcast
from statharmony.session import cut_lineage, saved_table

CELLS = "year_cells"
CELL_COLUMNS = ("year", "value")

#: Packed rows that a task gets to group; each has a figure for every year of its table.
ROWS_PER_TASK = 50_000

#: Numbers of repeated rows that are sent to every task at most (about 50 MB).
MAX_BROADCAST_REPEATS = 1_000_000


def is_packed(df: DataFrame) -> bool:
    return CELLS in df.columns


def figures(df: DataFrame) -> Column:
    """How many rows of the long table a row stands for."""
    return F.size(CELLS) if is_packed(df) else F.lit(1)


def unrolled(df: DataFrame) -> DataFrame:
    """The long table, canonical columns first. A table that is long already stays as it is."""
    if not is_packed(df):
        return df
    long = df.select(*[c for c in df.columns if c != CELLS], F.inline(CELLS))
    canonical = [c for c in CANONICAL_COLUMNS if c in long.columns]
    return long.select(*canonical, *[c for c in df.columns if c not in (CELLS, *canonical)])


def unrolled_together(df: DataFrame, keys: list[str]) -> DataFrame:
    """The long table of a written packed one, rows equal in ``keys`` in one task. The packed
    rows are shuffled for it, so grouping by ``keys`` and the year needs no further shuffle."""
    ids = [k for k in keys if k not in CELL_COLUMNS]
    if not is_packed(df) or not ids:
        return unrolled(df)
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, df.count() // ROWS_PER_TASK)
    return unrolled(df.repartition(tasks, *ids))


def split_repeats(df: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """A packed table in two parts: rows that no other row equals in ``keys``, each of their
    years named once, and all others. Only the others can give rows of the long table that are
    equal in ``keys`` and year, so only they need grouping. Rows are compared by a 64-bit number
    of their keys; one that meets another's number by chance is grouped, too. The parts are written."""
    ids = [k for k in keys if k not in CELL_COLUMNS]
    number = F.xxhash64(F.lit(0), *[x for k in ids for x in (F.col(k).isNull(), F.col(k))]).alias("_number")
    repeated = df.select(number).groupBy("_number").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_number", F.lit(True).alias("_repeated"))
    years = F.transform(CELLS, lambda c: c["year"])
    marked = df.select("*", number).join(bounded_broadcast(cut_lineage(repeated), MAX_BROADCAST_REPEATS), "_number", "left")
    marked = marked.withColumn("_repeated", F.col("_repeated").isNotNull() | (F.size(F.array_distinct(years)) < F.size(years)))
    parts = saved_table(marked.select(*df.columns, "_repeated"), "repeats", partitioned_by="_repeated")
    return parts.filter(~F.col("_repeated")).select(*df.columns), parts.filter("_repeated").select(*df.columns)


def packed(df: DataFrame) -> DataFrame:
    """A long table with rows that differ in year and value alone put together. A packed table stays as it is."""
    if is_packed(df):
        return df
    ids = [c for c in df.columns if c not in CELL_COLUMNS]
    return df.groupBy(*ids).agg(F.collect_list(F.struct(*CELL_COLUMNS)).alias(CELLS))


def with_values(df: DataFrame, column: str, new: Callable[[Column], Column]) -> DataFrame:
    """``df`` with the value ``column`` replaced by ``new`` of it."""
    if not is_packed(df):
        return df.withColumn(column, new(F.col(column)))
    return df.withColumn(CELLS, F.transform(CELLS, lambda c: F.struct(c["year"].alias("year"), new(c["value"]).alias("value"))))
