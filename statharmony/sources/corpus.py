"""The workbook corpus: file discovery and file-name metadata.

The corpus arrives as three tables: a folder listing (``workbook_files``), one
row per decoded sheet with its header row (``workbook_sheets``) and one row per
data row with its cell texts (``sheet_rows``). These functions are the scan side
of the import job.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import is_ascii, normalize_text, trim_ws

WORKBOOK_SUFFIX = ".xlsx"


def discover_workbooks(files: DataFrame, warn_if_empty: bool = False) -> DataFrame:
    """Files the import reads: names ending in ``.xlsx`` (case-sensitive).

    Lock files, names starting with ``_`` and empty files are kept here; they
    surface later as read errors. No matching file gives an empty result.
    """
    found = files.filter(F.col("file_name").endswith(WORKBOOK_SUFFIX))
    if warn_if_empty and found.isEmpty():
        warnings.warn("no workbook files found in the corpus listing", stacklevel=2)
    return found


def _yearbook(tokens: Column) -> Column:
    year = F.try_element_at(F.filter(tokens, lambda t: t.rlike("^[0-9]{4}$")), F.lit(1))
    return F.when(F.size(tokens) >= 2, F.concat(F.try_element_at(tokens, F.lit(2)), F.lit("_"), year))


def _commodity(tokens: Column) -> Column:
    n = F.size(tokens)
    last = F.try_element_at(tokens, F.lit(-1))
    last = F.when(last.contains("."), F.regexp_replace(last, r"\.[^.]*$", "")).otherwise(last)
    middle = F.slice(tokens, F.lit(7), F.greatest(n - 7, F.lit(0)))
    return F.when(n >= 7, F.array_join(F.concat(middle, F.array(last)), "_"))


def file_metadata(files: DataFrame) -> DataFrame:
    """Yearbook, commodity and an ASCII flag from each workbook's file name.

    The name is split on ``_`` with the extension still attached. Yearbook is
    token 2, ``_``, and the first token of exactly four digits (NULL with fewer
    than two tokens or no such token). Commodity is tokens 7 onward joined by
    ``_`` with the extension removed (NULL with fewer than seven tokens).
    """
    tokens = F.split(F.col("file_name"), "_")
    return files.select(
        "file_path",
        "file_name",
        _yearbook(tokens).alias("yearbook"),
        _commodity(tokens).alias("commodity"),
        is_ascii(F.col("file_name")).alias("is_ascii"),
    )


def provenance(meta: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per-file provenance for long rows.

    ``document`` is the file name; ``commodity`` the normalize_text of the
    file-name commodity, or the fallback label when that is NULL or blank;
    ``notes`` starts empty. A file without yearbook is skipped by the import.
    """
    raw = F.col("commodity")
    commodity = F.when(raw.isNull() | (trim_ws(raw) == ""), F.lit(cfg.unknown_commodity)).otherwise(
        normalize_text(raw)
    )
    return meta.select(
        "file_path",
        F.col("file_name").alias("document"),
        "yearbook",
        commodity.alias("commodity"),
        F.lit(None).cast("string").alias("notes"),
        F.col("yearbook").isNull().alias("skipped"),
    )
