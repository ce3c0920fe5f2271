"""From decoded sheet rows to the long table of observations.

The cells of the fact table ``sheet_rows`` are not shuffled: repeated deliveries
of a row are found by its key ``(file_path, sheet_name, sheet_row)`` alone, and the
few that go are then left out of the scan (see :func:`without_repeats`). The per-sheet
layout is joined by sheet; Catalyst broadcasts it when its estimated size is
under the broadcast threshold and falls back to a sort-merge join otherwise.
Id cells are normalized once per sheet row, before the year columns are
exploded, so normalization cost does not grow with the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import clean_footnote, is_blank, normalize_text
from statharmony.operators.headers import SHEET_ID_ROLES, with_layout
from statharmony.operators.joins import bounded_broadcast
from statharmony.session import cut_lineage, use_all_cores
from statharmony.sources.tables import PLACE

SHEET_KEY = ("file_path", "sheet_name")
ROW_KEY = ("file_path", "sheet_name", "sheet_row")

# Output of unpivot_years: sheet ids, then the sheet's own id cells, then the year cell.
UNPIVOT_COLUMNS = (
    "file_path",
    "sheet_name",
    "sheet_row",
    "hemisphere",
    "continent",
    "polity",
    "commodity",
    "unit",
    "footnotes",
    "year",
    "value",
)


def first_delivery(df: DataFrame, key: list[str], order: list[str] = ()) -> DataFrame:
    """One row per ``key``: the smallest by ``order`` and then by the other
    columns. Repeated deliveries are usually identical copies; when they are
    not, this keeps the same row on every run (``dropDuplicates`` keeps an
    arbitrary one). An aggregation with partial, map-side combining."""
    others = [c for c in df.columns if c not in key]
    ordered = [*order, *[c for c in others if c not in order]]
    picked = df.groupBy(*key).agg(F.min(F.struct(*ordered)).alias("_first"))
    return picked.select(*[F.col(c) if c in key else F.col(f"_first.{c}").alias(c) for c in df.columns])


# Repeated row keys, and deliveries to leave out, that are sent to every task at most
# (about 100 MB); more of them meet the rows in a shuffle.
MAX_BROADCAST_REPEATS = 2_000_000


def without_repeats(rows: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """One of the ``rows`` for each ``key``, the first by ``order``, in the two steps
    that a table with few repeats needs: row keys are counted as 64-bit
    numbers, then only deliveries of repeated keys are put in order. Both steps
    read the key columns alone. ``rows`` must have the column ``row_place`` of
    ``sources.tables.with_places``, which is dropped; without it,
    :func:`first_delivery` aggregates whole rows."""
    if PLACE not in rows.columns:
        return first_delivery(rows, key, order)
    number = F.xxhash64(*key).alias("_key")
    repeated = rows.select(number).groupBy("_key").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_key")
    delivered = rows.select(number, *key, *order, PLACE).join(bounded_broadcast(cut_lineage(repeated), MAX_BROADCAST_REPEATS), "_key")
    rank = F.row_number().over(Window.partitionBy(*key).orderBy(*order, PLACE))
    gone = cut_lineage(delivered.withColumn("_rank", rank).filter("_rank > 1").select(PLACE))
    return use_all_cores(rows).join(bounded_broadcast(gone, MAX_BROADCAST_REPEATS), PLACE, "left_anti").drop(PLACE)


def readable_sheets(sheets: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Sheets of discovered workbooks that decoded without error, one row per sheet."""
    readable = sheets.filter(F.col("read_error").isNull()).join(workbooks.select("file_path"), "file_path", "left_semi")
    return first_delivery(readable, list(SHEET_KEY), ["sheet_index"])


def sheet_layouts(readable: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Layout of each readable sheet (see ``headers.with_layout``)."""
    return with_layout(readable, cfg)


# Sheet layouts broadcast to every task at most this many (about 100 MB of headers);
# a larger corpus joins rows to layouts with a shuffle on the sheet key instead.
MAX_BROADCAST_SHEETS = 200_000


def join_layouts(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Sheet rows joined to their sheet's layout on ``(file_path, sheet_name)``.

    The layout table has one row per sheet. It is materialized once and
    broadcast when its row count is within MAX_BROADCAST_SHEETS, so the rows
    stream through every task without a shuffle; the rows themselves are
    never the broadcast side, however small their files look. Above the
    bound the planner's shuffle join is used (each sheet is a small key).
    """
    side = bounded_broadcast(cut_lineage(layouts), MAX_BROADCAST_SHEETS)
    return rows.join(side, list(SHEET_KEY), "inner")


def cell_at(pos: Column) -> Column:
    """The cell at a 1-based position; NULL when the position is 0 (absent
    column) or past the stored cells (trailing empty cells are not stored)."""
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def nonblank_row(cfg: Config = DEFAULT) -> Column:
    """A row is kept if any required id cell is non-blank after trimming."""
    checks = [~is_blank(cell_at(F.col(f"pos_{r}"))) for r in cfg.required_columns if r in SHEET_ID_ROLES]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond | c
    return F.coalesce(cond, F.lit(False))


def kept_rows(rows: DataFrame, layouts: DataFrame, cfg: Config = DEFAULT,
              passthrough: tuple[str, ...] = (), repeated: bool = True, keep_own: tuple[str, ...] = ()) -> DataFrame:
    """Non-blank rows of collision-free sheets, one per ``(file, sheet, row)``,
    projected to id cells, ``(year, value)`` pairs, ``passthrough`` layout
    columns and the columns ``keep_own`` of the row itself. If rows may be ``repeated``, the earliest delivery is kept."""
    own = [c for c in keep_own if c not in ROW_KEY]
    keep = [*SHEET_KEY, "year_cols", "header_collision", "year_collision", *passthrough] + [
        f"pos_{r}" for r in SHEET_ID_ROLES
    ]
    arrival = ["received_at"] if "received_at" in rows.columns else []
    place = [PLACE] if PLACE in rows.columns else []
    if repeated:
        others = [c for c in own if c not in arrival]
        rows = without_repeats(rows.select(*ROW_KEY, *arrival, "cells", *others, *place), list(ROW_KEY), arrival)
    laid = (
        join_layouts(rows.select(*ROW_KEY, *own, "cells"), layouts.select(*keep))
        .filter(~F.col("header_collision"))
        .filter(nonblank_row(cfg))
    )
    ids = {r: cell_at(F.col(f"pos_{r}")) for r in SHEET_ID_ROLES}
    years = F.transform(
        F.col("year_cols"),
        lambda s: F.struct(s["year"].alias("year"), F.try_element_at(F.col("cells"), s["pos"]).alias("value")),
    )
    return laid.select(
        *ROW_KEY,
        *[v.alias(k) for k, v in ids.items()],
        years.alias("year_cells"),
        "year_collision",
        *passthrough,
        *own,
    )


def unpivot_years(kept: DataFrame, keep_null: bool = True) -> DataFrame:
    """One row per kept sheet row and year column, id cells repeated.

    Sheets whose cleaned year headers collide give no rows; so do sheets with
    no year column. Cells are taken verbatim, NULL included unless
    ``keep_null`` is false.
    """
    out = (
        kept.filter(~F.col("year_collision"))
        .select(*ROW_KEY, *SHEET_ID_ROLES, F.inline("year_cells"))
    )
    if not keep_null:
        out = out.filter(F.col("value").isNotNull())
    return out.select(*UNPIVOT_COLUMNS)


def drop_null_values(df: DataFrame, value_column: str = "value", enabled: bool = True) -> DataFrame:
    """Drop rows whose value is NULL; blank strings and junk text are kept.
    A no-op when switched off or when the column is absent."""
    if not enabled or value_column not in df.columns:
        return df
    return df.filter(F.col(value_column).isNotNull())


def normalize_keys(df: DataFrame, provenance: DataFrame) -> DataFrame:
    """Normalize id columns of unpivoted rows; commodity comes from the file.

    hemisphere, continent, polity and variable (from the sheet name) pass
    normalize_text; footnotes pass clean_footnote; commodity is the file's
    normalized commodity, replacing any sheet column; unit and value unchanged.
    """
    joined = df.drop("commodity").join(
        provenance.select("file_path", "commodity"), "file_path", "inner"
    )
    return joined.withColumns(
        {
            "hemisphere": normalize_text(F.col("hemisphere")),
            "continent": normalize_text(F.col("continent")),
            "polity": normalize_text(F.col("polity")),
            "variable": normalize_text(F.col("sheet_name")),
            "footnotes": clean_footnote(F.col("footnotes")),
        }
    )


def union_by_name(parts: list[DataFrame], cfg: Config = DEFAULT) -> DataFrame:
    """UNION ALL by column name; a column missing from a part is NULL there.
    Canonical columns come first in canonical order, others after in order of
    first appearance."""
    if not parts:
        raise ValueError("union_by_name needs at least one table")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    canon = [c for c in cfg.canonical_columns if c in out.columns]
    return out.select(*canon, *[c for c in out.columns if c not in canon])
