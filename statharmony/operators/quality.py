"""Data-quality checks over the long table.

Checks report problems and never remove rows. Per-cell checks are one
projection per row (an array of flagged cells, then ``inline``), so they add no
shuffle; only the duplicate check groups rows.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.numbers import PLAIN_DECIMAL_PATTERN
from statharmony.functions.text import is_blank
from statharmony.operators.packed import CELL_COLUMNS, CELLS, is_packed, split_repeats, unrolled, unrolled_together

ROW_IDENTITY = ("document", "variable", "sheet_row", "year")

# Checks that audit_table knows, and how each flags a cell.
AUDIT_CHECKS = ("non_empty", "numeric")


def _col_or_null(df: DataFrame, name: str) -> Column:
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def _identity(df: DataFrame) -> list[Column]:
    return [_col_or_null(df, c).alias(c) if c != "sheet_row" else F.col(c) for c in ROW_IDENTITY]


def _flag_cells(df: DataFrame, flags: dict[str, Column], extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, column) whose flag is true."""
    arr = F.array(*[F.struct(F.lit(k).alias("column"), v.alias("bad")) for k, v in flags.items()])
    return df.select(*_identity(df), *extra, F.inline(F.filter(arr, lambda s: s["bad"]))).drop("bad")


def check_mandatory(df: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One finding per required cell that is NULL or exactly '' (not trimmed).
    Absent columns count as NULL."""
    flags = {}
    for c in cfg.required_columns:
        v = _col_or_null(df, c)
        flags[c] = F.coalesce(v.isNull() | (v == F.lit("")), F.lit(True))
    return _flag_cells(df, flags)


def check_duplicates(df: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Groups of two or more rows equal in every canonical column present,
    value and year included (NULL equal to NULL, exact text). ``df`` may be packed."""
    cols = [c for c in cfg.canonical_columns if c in df.columns or is_packed(df) and c in CELL_COLUMNS]
    rows = split_repeats(df.select(*[c for c in cols if c not in CELL_COLUMNS], CELLS), cols)[1] if is_packed(df) else df
    return unrolled_together(rows, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("count")).filter(F.col("count") > 1)


def year_findings(year: Column, cfg: Config = DEFAULT) -> Column:
    """Array of findings for one year text: 'out_of_range' for single years
    outside [min_year, max_year] or ranges reaching outside it, and
    'start_after_end' for reversed ranges. Other text gives none."""
    single = year.rlike(r"^[0-9]{4}$")
    rng = year.rlike(r"^[0-9]{4}-[0-9]{4}$")
    y = F.when(single, year.cast("int"))
    a = F.when(rng, F.substring(year, 1, 4).cast("int"))
    b = F.when(rng, F.substring(year, 6, 4).cast("int"))
    lo, hi = F.lit(cfg.min_year), F.lit(cfg.max_year)
    out_of_range = F.coalesce(
        (single & ((y < lo) | (y > hi))) | (rng & ((a < lo) | (b > hi))), F.lit(False)
    )
    after = F.coalesce(rng & (a > b), F.lit(False))
    return F.filter(
        F.array(
            F.when(after, F.lit("start_after_end")),
            F.when(out_of_range, F.lit("out_of_range")),
        ),
        lambda f: f.isNotNull(),
    )


def check_years(df: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per distinct year text and finding."""
    years = df.select(F.col(cfg.year_column).alias("year")).distinct()
    return years.select("year", F.explode(year_findings(F.col("year"), cfg)).alias("finding"))


def validate_long(df: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Mandatory, year and duplicate findings per document, as one table.

    ``row_count`` is 1 for a mandatory finding, the number of the document's
    rows with that year for a year finding, and the group size for a duplicate
    group. Rows are never removed from the layer, which may be packed.
    """
    rows, df = df, unrolled(df)
    mand = check_mandatory(df, cfg).select(
        "document",
        F.lit("mandatory").alias("check"),
        "column",
        "year",
        F.lit(1).cast("long").alias("row_count"),
        F.concat(F.lit("required column '"), F.col("column"), F.lit("' is missing")).alias("message"),
    )
    per_year = df.groupBy("document", cfg.year_column).agg(F.count(F.lit(1)).alias("n"))
    years = per_year.select(
        "document", F.col(cfg.year_column).alias("year"), "n",
        F.explode(year_findings(F.col(cfg.year_column), cfg)).alias("finding"),
    ).select(
        "document",
        F.col("finding").alias("check"),
        F.lit("year").alias("column"),
        "year",
        F.col("n").cast("long").alias("row_count"),
        F.concat(F.lit("implausible year label '"), F.col("year"), F.lit("'")).alias("message"),
    )
    dups = check_duplicates(rows, cfg).select(
        "document",
        F.lit("duplicate").alias("check"),
        F.lit(None).cast("string").alias("column"),
        F.col(cfg.year_column).alias("year"),
        F.col("count").cast("long").alias("row_count"),
        F.concat(F.lit("rows repeated "), F.col("count").cast("string"), F.lit(" times")).alias("message"),
    )
    return mand.unionByName(years).unionByName(dups)


def non_empty_flags(df: DataFrame, columns) -> dict[str, Column]:
    return {c: is_blank(_col_or_null(df, c)) for c in columns}


def numeric_flag(df: DataFrame, column: str) -> Column:
    v = _col_or_null(df, column)
    return F.coalesce(v.isNotNull() & ~v.rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))


def audit_non_empty(df: DataFrame, cfg: Config = DEFAULT, columns=None) -> DataFrame:
    """One finding per row and audited column that is NULL or only white space."""
    return _flag_cells(df, non_empty_flags(df, columns or cfg.audited_non_empty))


def audit_numeric(df: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Non-NULL value texts that are not digits, optionally '.' and digits,
    over the whole untrimmed text."""
    return df.filter(numeric_flag(df, cfg.value_column)).select(*_identity(df), F.col(cfg.value_column).alias("value"))


def _audit_flags(df: DataFrame, mapping: dict[str, tuple[str, ...]], cfg: Config) -> list[tuple[str, str, Column]]:
    out = []
    for check, columns in mapping.items():
        if check not in AUDIT_CHECKS:
            warnings.warn(f"unknown audit check '{check}' ignored", stacklevel=3)
            continue
        for c in columns:
            if check == "non_empty":
                out.append((check, c, is_blank(_col_or_null(df, c))))
            else:
                out.append((check, c, numeric_flag(df, c)))
    return out


def default_audit_mapping(cfg: Config = DEFAULT) -> dict[str, tuple[str, ...]]:
    return {"non_empty": cfg.audited_non_empty, "numeric": (cfg.value_column,)}


def audit_table(df: DataFrame, mapping: dict[str, tuple[str, ...]] | None = None,
                cfg: Config = DEFAULT) -> DataFrame:
    """Run a mapping of checks to columns; one row per finding, labelled by
    check. Unknown checks are ignored with a warning."""
    flags = _audit_flags(df, mapping or default_audit_mapping(cfg), cfg)
    arr = F.array(*[
        F.struct(F.lit(c).alias("column"), F.lit(k).alias("check"), v.alias("bad")) for k, c, v in flags
    ])
    return df.select(*_identity(df), F.inline(F.filter(arr, lambda s: s["bad"]))).drop("bad")


def invalid_columns(df: DataFrame, mapping: dict[str, tuple[str, ...]] | None = None,
                    cfg: Config = DEFAULT) -> Column:
    """Per row: the sorted distinct failing column names joined by '; ', NULL if none."""
    flags = _audit_flags(df, mapping or default_audit_mapping(cfg), cfg)
    names = F.array_sort(F.array_distinct(F.filter(
        F.array(*[F.when(v, F.lit(c)) for _, c, v in flags]), lambda n: n.isNotNull()
    )))
    return F.when(F.size(names) > 0, F.array_join(names, "; "))


def invalid_rows(df: DataFrame, mapping=None, cfg: Config = DEFAULT) -> DataFrame:
    """Rows with at least one audit finding, with ``invalid_columns`` marking
    the failing cells. Computed per row, without a join to the findings."""
    marked = df.withColumn("invalid_columns", invalid_columns(df, mapping, cfg))
    return marked.filter(F.col("invalid_columns").isNotNull())
