"""Merging duplicate observations and comparing table versions.

All groupings here are hash aggregations with partial (map-side) aggregation,
so a hot key is pre-aggregated in every task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from statharmony.functions.numbers import exact_sum
from statharmony.operators.packed import CELL_COLUMNS, CELLS, figures, is_packed, split_repeats, unrolled, unrolled_together


def key_columns(df: DataFrame, value_column: str, exclude: tuple[str, ...] = ()) -> list[str]:
    columns = [*[c for c in df.columns if c != CELLS], *CELL_COLUMNS] if is_packed(df) else df.columns
    return [c for c in columns if c != value_column and c not in exclude]


def sum_duplicates(df: DataFrame, value_column: str = "value", exclude: tuple[str, ...] = ()) -> DataFrame:
    """Merge rows equal in every column but ``value`` (NULL equal to NULL),
    summing their values exactly (see ``numbers.exact_sum``); column order is kept. ``exclude`` names columns that
    are dropped before grouping (such as a row number). ``df`` may be packed; then only
    rows that have an equal are grouped."""
    keys, df = key_columns(df, value_column, exclude), df.drop(*exclude)
    if is_packed(df):
        alone, repeated = split_repeats(df, keys)
        return unrolled(alone).unionByName(summed(repeated, keys, value_column))
    return summed(df, keys, value_column)


def summed(df: DataFrame, keys: list[str], value_column: str) -> DataFrame:
    """The long table of ``df`` with one row for each combination of ``keys`` and the sum of its values."""
    df = unrolled_together(df, keys)
    return df.groupBy(*keys).agg(exact_sum(value_column).alias(value_column)).select(*df.columns)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def duplicate_group_rows(df: DataFrame, value_column: str = "value",
                         exclude: tuple[str, ...] = ()) -> DataFrame:
    """Input rows whose group (all columns but value and ``exclude``) has more
    than one row, with ``group_size``. The group sizes are aggregated first and
    joined back, so a very large group is never held by one task; those of a packed
    table are counted where its rows lie together. Empty when there are no key columns."""
    keys = key_columns(df, value_column, exclude)
    if not keys:
        return df.limit(0).withColumn("group_size", F.lit(0).cast("long"))
    if is_packed(df):
        return rows_in_groups(split_repeats(df, keys)[1], keys)
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") > 1)
    return null_safe_join(df, sizes, keys)


def rows_in_groups(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of a packed ``df`` whose group has several, with ``group_size``, counted where they lie together."""
    sized = unrolled_together(df, keys).withColumn("group_size", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return sized.filter(F.col("group_size") > 1)


def changed_cells_aligned(df: DataFrame, pairs: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Rows in which each cell differs between two versions held side by side
    (NULL and a value differ; NULL equals NULL). A row of a packed ``df`` counts for each of its years."""
    counts = df.agg(*[F.coalesce(F.sum(F.when(~a.eqNullSafe(b), figures(df))), F.lit(0)).alias(k) for k, (a, b) in pairs.items()])
    stack = ", ".join(f"'{c}', `{c}`" for c in pairs)
    return counts.selectExpr(f"stack({len(pairs)}, {stack}) as (column, changed)").select(
        "column", F.col("changed").cast("long")
    )


def tables_equal(left: DataFrame, right: DataFrame, ignore: tuple[str, ...] = ("year",)) -> DataFrame:
    """One row: whether both tables have the same column names and, after
    dropping ``ignore``, the same rows with the same multiplicities.

    Each table is read once and reduced to its number of rows and two order-free
    sums of 64-bit row hashes, so no rows are shuffled.
    """
    spark = left.sparkSession
    if sorted(left.columns) != sorted(right.columns):
        return spark.createDataFrame([(False,)], "equal boolean")
    cols = sorted(c for c in left.columns if c not in ignore)
    types = {c: left.schema[c].dataType for c in cols}

    def mark(df: DataFrame) -> DataFrame:
        # adding 0.0 makes -0.0 and 0.0 one value
        same = df.select(*[(F.col(c).cast(t) + F.lit(0.0) if isinstance(t, FractionalType) else F.col(c).cast(t)).alias(c) for c, t in types.items()])
        hashed = [F.xxhash64(F.lit(seed), *[x for c in cols for x in (F.col(c).isNull(), F.col(c))]).cast("decimal(38,0)") for seed in (1, 2)]
        return same.agg(F.struct(F.count(F.lit(1)), *[F.coalesce(F.sum(h), F.lit(0).cast("decimal(38,0)")) for h in hashed]).alias("mark"))

    marks = mark(left).union(mark(right))
    return marks.agg((F.min("mark") == F.max("mark")).alias("equal"))


def layer_differences(before: DataFrame, after: DataFrame, keys: list[str], value_column: str = "value") -> DataFrame:
    """Groups of ``keys`` (NULL equal to NULL) whose rows or total differ between two
    versions of a layer, with both of each. A total is NULL without a value."""
    def side(df: DataFrame, name: str) -> DataFrame:
        value = {s: F.col(value_column) if s == name else F.lit(None).cast("double") for s in ("before", "after")}
        named = [F.col(k) if k in df.columns else F.lit(None).cast("string").alias(k) for k in keys]
        return df.select(*named, F.lit(name).alias("_side"), *[v.alias(f"_{s}") for s, v in value.items()])

    both = side(before, "before").unionByName(side(after, "after")).groupBy(*keys)
    sides = both.agg(*[F.count_if(F.col("_side") == s).alias(f"rows_{s}") for s in ("before", "after")],
                     *[exact_sum(f"_{s}").alias(f"total_{s}") for s in ("before", "after")])
    return sides.filter((F.col("rows_before") != F.col("rows_after")) | ~F.col("total_before").eqNullSafe(F.col("total_after")))
