"""Header repair for decoded sheets.

Headers are data here: every sheet's header row is an array column, and the
repairs below are higher-order array expressions evaluated row by row on the
sheet table, so header work never shuffles and scales with the number of
sheets, not with a driver-side loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import normalize_header, trim_ws

# A cleaned year header: four digits, optionally '-' and four more.
YEAR_PATTERN = r"^[0-9]{4}(-[0-9]{4})?$"

# Roles read from a sheet's own columns on import.
SHEET_ID_ROLES = ("hemisphere", "continent", "polity", "commodity", "unit", "footnotes")


def clean_year_header(c) -> Column:
    """``YYYY.0`` to ``YYYY``; ``YYYY-YY`` to ``YYYY``; ``YYYY-YY/ZZZZ-YY`` to
    ``YYYY-ZZZZ``; other text (``YYYY-YYYY`` included) unchanged, after trimming."""
    t = trim_ws(c)
    t = F.regexp_replace(t, r"^([0-9]{4})\.0$", "$1")
    t = F.regexp_replace(t, r"^([0-9]{4})-[0-9]{2}$", "$1")
    return F.regexp_replace(t, r"^([0-9]{4})-[0-9]{2}/([0-9]{4})-[0-9]{2}$", "$1-$2")


def canonical_names(normalized: Column, cfg: Config = DEFAULT) -> Column:
    """Rename normalized headers to canonical names.

    A header equal to a canonical name is kept. A header equal to an alias
    becomes the alias target only if no header of the sheet already equals the
    target. Other headers stay as normalized.
    """
    def rename(alias: str, target: str, arr: Column) -> Column:
        present = F.array_contains(normalized, target)
        return F.transform(arr, lambda n: F.when((n == alias) & ~present, F.lit(target)).otherwise(n))

    out = normalized
    for alias, target in cfg.header_aliases.items():
        if target in cfg.canonical_columns:
            out = rename(alias, target, out)
    return out


def _nonempty(arr: Column) -> Column:
    return F.filter(arr, lambda n: n.isNotNull() & (n != ""))


def with_layout(sheets: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add the repaired header layout of each sheet.

    Adds ``normalized`` and ``canonical`` header arrays, ``header_collision``
    (two non-empty headers equal after normalization), ``year_cols`` (array of
    ``struct(pos, year)`` for positions whose cleaned header is a year, 1-based),
    ``year_collision`` (two year positions with one cleaned text), and
    ``pos_<role>`` (1-based position of each id role, 0 if absent).
    """
    cleaned = F.transform(F.col("headers"), clean_year_header)
    year_cols = F.filter(
        F.transform(cleaned, lambda y, i: F.struct((i + 1).alias("pos"), y.alias("year"))),
        lambda s: s["year"].rlike(YEAR_PATTERN),
    )
    out = sheets.withColumns(
        {
            "normalized": F.transform(F.col("headers"), normalize_header),
            "year_cols": year_cols,
        }
    )
    nonempty = _nonempty(F.col("normalized"))
    labels = F.transform(F.col("year_cols"), lambda s: s["year"])
    out = out.withColumns(
        {
            "canonical": canonical_names(F.col("normalized"), cfg),
            "header_collision": F.size(F.array_distinct(nonempty)) < F.size(nonempty),
            "year_collision": F.size(F.array_distinct(labels)) < F.size(labels),
        }
    )
    roles = {f"pos_{r}": F.array_position(F.col("canonical"), r).cast("int") for r in SHEET_ID_ROLES}
    return out.withColumns(roles)


def header_positions(sheets: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per sheet and header position: trimmed, normalized, canonical and
    cleaned-year text, with the sheet's collision flags."""
    laid = with_layout(sheets, cfg)
    cleaned = F.transform(F.col("headers"), clean_year_header)
    zipped = F.arrays_zip(
        F.transform(F.col("headers"), trim_ws).alias("header"),
        F.col("normalized").alias("normalized"),
        F.col("canonical").alias("canonical"),
        cleaned.alias("cleaned"),
    )
    return laid.select(
        "file_path",
        "sheet_name",
        "header_collision",
        "year_collision",
        F.posexplode(zipped).alias("pos0", "h"),
    ).select(
        "file_path",
        "sheet_name",
        (F.col("pos0") + 1).cast("int").alias("position"),
        F.col("h.header").alias("header"),
        F.col("h.normalized").alias("normalized"),
        F.col("h.canonical").alias("canonical"),
        F.col("h.cleaned").alias("cleaned"),
        F.coalesce(F.col("h.cleaned").rlike(YEAR_PATTERN), F.lit(False)).alias("is_year"),
        "header_collision",
        "year_collision",
    )


def header_collisions(sheets: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per sheet, each normalized header shared by two or more non-empty
    headers, with the original texts in position order joined by '; '."""
    pos = header_positions(sheets, cfg).filter(F.col("normalized").isNotNull() & (F.col("normalized") != ""))
    grouped = pos.groupBy("file_path", "sheet_name", "normalized").agg(
        F.count(F.lit(1)).alias("count"),
        F.array_sort(F.collect_list(F.struct("position", "header"))).alias("hs"),
    )
    return grouped.filter(F.col("count") > 1).select(
        "file_path",
        "sheet_name",
        "normalized",
        F.array_join(F.transform("hs", lambda s: F.coalesce(s["header"], F.lit(""))), "; ").alias("headers"),
        "count",
    )
