"""Jobs over the corpus tables: discovery, header repair, reshaping, import.

Each job takes a session and the folder holding the tables and returns a
DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions import numbers as N
from statharmony.functions import text as T
from statharmony.functions import tokens as K
from statharmony.operators import headers as H
from statharmony.operators import reshape as R
from statharmony.plans import imports as I
from statharmony.sources import corpus as C
from statharmony.sources.tables import PLACE, read_sheet_rows, read_table


def _files(spark, d):
    return read_table(spark, d, "workbook_files")


def _sheets(spark, d):
    return read_table(spark, d, "workbook_sheets")


def _rows(spark, d):
    return read_sheet_rows(spark, d)


def _delivered_once(spark, d):
    return R.without_repeats(_rows(spark, d).select(*R.ROW_KEY, "received_at", "cells", PLACE), list(R.ROW_KEY), ["received_at"]).drop("received_at")


# Reference SQL (DuckDB, tables as views): the workbook files the import reads.
DISCOVER_WORKBOOKS_SQL = """
SELECT file_path, file_name
FROM workbook_files
WHERE ends_with(file_name, '.xlsx')
"""

# Reference SQL (DuckDB): yearbook, commodity and ASCII flag from the file name.
FILE_METADATA_SQL = """
WITH t AS (
  SELECT file_path, file_name, string_split(file_name, '_') AS parts
  FROM workbook_files
  WHERE ends_with(file_name, '.xlsx')
)
SELECT
  file_path,
  file_name,
  CASE WHEN len(parts) >= 2 THEN
    parts[2] || '_' || list_filter(parts, lambda x: regexp_full_match(x, '[0-9]{4}'))[1]
  END AS yearbook,
  CASE WHEN len(parts) >= 7 THEN
    array_to_string(list_concat(parts[7:len(parts) - 1],
                                [regexp_replace(parts[len(parts)], '[.][^.]*$', '')]), '_')
  END AS commodity,
  length(file_name) = strlen(file_name) AS is_ascii
FROM t
"""


def discover_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbook files of the corpus that the import reads."""
    return C.discover_workbooks(_files(spark, tables_dir), warn_if_empty=True).select("file_path", "file_name")


def file_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearbook, commodity and ASCII flag of each discovered workbook."""
    return C.file_metadata(C.discover_workbooks(_files(spark, tables_dir)))


def add_provenance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Document, yearbook, fallback commodity and empty notes per discovered file."""
    return C.provenance(C.file_metadata(C.discover_workbooks(_files(spark, tables_dir))))


def normalize_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct non-NULL header text with its normalized form."""
    headers = _sheets(spark, tables_dir).select(F.explode("headers").alias("header"))
    distinct = headers.filter(F.col("header").isNotNull()).distinct()
    return distinct.select("header", T.normalize_header(F.col("header")).alias("normalized"))


def _readable(spark, d):
    return R.first_delivery(_sheets(spark, d).filter(F.col("read_error").isNull()), list(R.SHEET_KEY), ["sheet_index"])


def header_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sheets where two non-empty headers become equal after normalization."""
    return H.header_collisions(_readable(spark, tables_dir))


def canonical_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalized and canonical header per sheet and position."""
    return H.header_positions(_readable(spark, tables_dir)).select(
        "file_path", "sheet_name", "position", "normalized", "canonical"
    )


def clean_year_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned year-like headers per sheet and position, with the sheet's year collision flag."""
    return H.header_positions(_readable(spark, tables_dir)).select(
        "file_path", "sheet_name", "position", "header", "cleaned", "is_year",
        F.col("year_collision").alias("collision"),
    )


def _discovered_layouts(spark, d, cfg: Config = DEFAULT) -> DataFrame:
    workbooks = C.discover_workbooks(_files(spark, d))
    return R.sheet_layouts(R.readable_sheets(_sheets(spark, d), workbooks), cfg)


def read_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept sheet rows as (position, repaired header, verbatim cell) triples."""
    layouts = _discovered_layouts(spark, tables_dir).filter(~F.col("header_collision"))
    laid = (
        R.join_layouts(_delivered_once(spark, tables_dir), layouts.select(*R.SHEET_KEY, "canonical", *[f"pos_{r}" for r in H.SHEET_ID_ROLES]))
        .filter(R.nonblank_row())
    )
    return laid.select(
        *R.ROW_KEY,
        F.posexplode("canonical").alias("pos0", "header"),
        "cells",
    ).select(
        *R.ROW_KEY,
        (F.col("pos0") + 1).cast("int").alias("position"),
        "header",
        F.try_element_at(F.col("cells"), F.col("pos0") + 1).alias("cell"),
    )


def read_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and sheets the import could not use, or used with defects."""
    return I.read_errors(_files(spark, tables_dir), _sheets(spark, tables_dir))


def rejected_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Workbooks and sheets that the import leaves out although they could be
    read, with the reason and the sheet rows lost."""
    return I.rejected_input(_files(spark, tables_dir), _sheets(spark, tables_dir), _rows(spark, tables_dir))


def late_deliveries(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Workbooks with sheet rows that arrived more than ``days`` days after the
    first row of the workbook. A row delivered repeatedly counts once, by its
    first delivery."""
    rows = _rows(spark, tables_dir).groupBy(*R.ROW_KEY).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    books = rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.min("first").alias("first_received_at"),
                                          F.max("last").alias("last_received_at"))
    after = F.col("first_received_at") + F.expr(f"INTERVAL {int(days) * 24} HOURS")
    late = (rows.join(books.select("file_path", "first_received_at"), "file_path").filter(F.col("first") > after)
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("late_rows")))
    return books.join(late, "file_path").select("file_path", "rows", "late_rows", "first_received_at", "last_received_at")


def drop_blank_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of sheet rows where at least one required id cell has text."""
    layouts = R.sheet_layouts(_readable(spark, tables_dir))
    laid = (
        R.join_layouts(_rows(spark, tables_dir).select(*R.ROW_KEY, "cells"),
                       layouts.select(*R.SHEET_KEY, *[f"pos_{r}" for r in H.SHEET_ID_ROLES]))
        .filter(R.nonblank_row())
    )
    return laid.select(*R.ROW_KEY).distinct()


def _kept(spark, d):
    return R.kept_rows(_rows(spark, d), _discovered_layouts(spark, d))


def unpivot_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per kept sheet row and year column, NULL cells included."""
    return R.unpivot_years(_kept(spark, tables_dir))


def drop_null_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted rows whose value is not NULL (blank and junk text kept)."""
    out = R.drop_null_values(R.unpivot_years(_kept(spark, tables_dir)))
    return out.select("file_path", "sheet_name", "sheet_row", "year", "value")


def normalize_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpivoted rows with normalized ids and the file's commodity."""
    meta = C.file_metadata(C.discover_workbooks(_files(spark, tables_dir)))
    prov = meta.select("file_path", T.normalize_text(F.col("commodity")).alias("commodity"))
    out = R.normalize_keys(R.unpivot_years(_kept(spark, tables_dir)), prov)
    return out.select(
        "file_path", "sheet_name", "sheet_row", "year", "hemisphere", "continent", "polity",
        "commodity", "variable", "unit", "footnotes",
    )


def wide_to_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw long table, without findings."""
    return I.load_raw(spark, tables_dir)


def import_raw_layer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import the corpus: write the raw layer, its findings and read errors;
    return the written raw layer."""
    return I.run_import(spark, tables_dir).raw


# Scalar functions applied to the distinct texts of the corpus.

def _distinct_cells(spark, d) -> DataFrame:
    return (
        _rows(spark, d).select(F.explode("cells").alias("text"))
        .filter(F.col("text").isNotNull()).distinct()
    )


def _cells_under(spark, d, role: str) -> DataFrame:
    layouts = R.sheet_layouts(_readable(spark, d)).filter(F.col(f"pos_{role}") > 0)
    rows = R.join_layouts(_rows(spark, d).select(*R.SHEET_KEY, "cells"), layouts.select(*R.SHEET_KEY, f"pos_{role}"))
    cells = rows.select(R.cell_at(F.col(f"pos_{role}")).alias("text"))
    return cells.filter(F.col("text").isNotNull()).distinct()


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """normalize_text of every distinct cell text."""
    return _distinct_cells(spark, tables_dir).select("text", T.normalize_text(F.col("text")).alias("normalized"))


def clean_footnote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """clean_footnote of every distinct footnote cell text."""
    cells = _cells_under(spark, tables_dir, "footnotes")
    return cells.select("text", T.clean_footnote(F.col("text")).alias("cleaned"))


def canonical_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical token list of every distinct footnote cell text."""
    cells = _cells_under(spark, tables_dir, "footnotes")
    return cells.select("text", K.canonical_tokens(F.col("text")).alias("canonical"))


def slugify(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slug of every distinct sheet name, plus NULL and ''."""
    names = _sheets(spark, tables_dir).select(F.col("sheet_name").alias("name")).distinct()
    extra = spark.createDataFrame([(None,), ("",)], "name string")
    names = names.unionByName(extra).distinct()
    return names.select("name", T.slugify(F.col("name")).alias("slug"))


def to_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed number of every distinct cell text under a year header."""
    layouts = R.sheet_layouts(_readable(spark, tables_dir))
    rows = R.join_layouts(_rows(spark, tables_dir).select(*R.SHEET_KEY, "cells"),
                          layouts.select(*R.SHEET_KEY, "year_cols"))
    cells = rows.select(
        F.explode(F.transform("year_cols", lambda s: F.try_element_at(F.col("cells"), s["pos"]))).alias("text")
    ).filter(F.col("text").isNotNull()).distinct()
    return cells.select("text", N.to_number(F.col("text")).alias("number"))


def split_unit_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiplier and base unit of every distinct unit cell text."""
    cells = _cells_under(spark, tables_dir, "unit").withColumnRenamed("text", "unit")
    parts = N.split_unit_prefix(F.col("unit"))
    return cells.select("unit", parts["prefix"].alias("prefix"), parts["base_unit"].alias("base_unit"))


def merge_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Footnotes merged with remarks, per row of sheets having both columns."""
    layouts = R.sheet_layouts(_readable(spark, tables_dir)).withColumn(
        "pos_remarks", F.array_position(F.col("canonical"), "remarks").cast("int")
    ).filter((F.col("pos_footnotes") > 0) & (F.col("pos_remarks") > 0))
    rows = R.join_layouts(_delivered_once(spark, tables_dir), layouts.select(*R.SHEET_KEY, "pos_footnotes", "pos_remarks"))
    merged = K.merge_tokens(R.cell_at(F.col("pos_footnotes")), R.cell_at(F.col("pos_remarks")))
    return rows.select(*R.ROW_KEY, merged.alias("merged"))
