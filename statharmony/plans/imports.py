"""The import job: decoded workbooks to the raw long table, plus findings.

``build_import`` declares the whole job as one plan over the three corpus
tables; ``run_import`` writes the raw layer, the findings and the read errors as
Parquet and hands back the written raw layer, so later stages start from a
materialized table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import clean_footnote, is_ascii, normalize_text
from statharmony.operators import headers as H
from statharmony.operators import quality as Q
from statharmony.operators import reshape as R
from statharmony.operators.joins import bounded_broadcast
from statharmony.operators.packed import CELLS, unrolled
from statharmony.session import cut_lineage, run_folder, saved_table
from statharmony.sources.corpus import discover_workbooks, file_metadata, provenance
from statharmony.sources.tables import read_sheet_rows, read_table

RAW_COLUMNS = (*DEFAULT.canonical_columns, "sheet_row")


@dataclass
class ImportResult:
    raw: DataFrame
    rows: DataFrame  # the raw layer, packed (see ``operators.packed``)
    findings: DataFrame
    read_errors: DataFrame
    rejected: DataFrame


def usable_layouts(files: DataFrame, sheets: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Layouts of the sheets the import turns into rows, with provenance:
    readable sheets of discovered workbooks that have a yearbook."""
    workbooks = discover_workbooks(files)
    prov = (
        provenance(file_metadata(workbooks), cfg)
        .filter(~F.col("skipped"))
        .select("file_path", "document", "yearbook", F.col("commodity").alias("file_commodity"))
    )
    layouts = R.sheet_layouts(R.readable_sheets(sheets, workbooks), cfg)
    return layouts.join(prov, "file_path", "inner").withColumn(
        "variable", normalize_text(F.col("sheet_name"))
    )


def raw_rows(files: DataFrame, sheets: DataFrame, rows: DataFrame, cfg: Config = DEFAULT,
             keep_verbatim: tuple[str, ...] = (), keep: tuple[str, ...] = (),
             repeated: bool = True) -> DataFrame:
    """The raw layer, packed: :func:`rows_of_sheets` for all usable sheets."""
    return rows_of_sheets(usable_layouts(files, sheets, cfg), rows, cfg, keep_verbatim, keep, repeated)


def rows_of_sheets(layouts: DataFrame, rows: DataFrame, cfg: Config = DEFAULT,
                   keep_verbatim: tuple[str, ...] = (), keep: tuple[str, ...] = (),
                   repeated: bool = True) -> DataFrame:
    """One row per kept sheet row of the sheets in ``layouts``, with its year cells that are not NULL.

    Id cells are normalized (footnotes cleaned) once per sheet row; unit, value
    and the cleaned year header are kept as text. ``keep_verbatim`` names id
    columns whose cell text before normalization is kept as ``_verbatim_<name>``,
    ``keep`` columns of the sheet row itself, such as ``file_path`` or ``received_at``. ``repeated``
    tells whether ``rows`` may hold a row twice.
    """
    passthrough = ("document", "yearbook", "file_commodity", "variable")
    kept = R.kept_rows(rows, layouts, cfg, passthrough, repeated, keep)
    cells = F.filter(CELLS, lambda c: c["value"].isNotNull()) if cfg.drop_null_values else F.col(CELLS)
    return kept.filter(~F.col("year_collision")).select(
        normalize_text(F.col("hemisphere")).alias("hemisphere"),
        normalize_text(F.col("continent")).alias("continent"),
        normalize_text(F.col("polity")).alias("polity"),
        F.col("file_commodity").alias("commodity"),
        "variable",
        "unit",
        F.lit(None).cast("string").alias("notes"),
        clean_footnote(F.col("footnotes")).alias("footnotes"),
        "yearbook",
        "document",
        "sheet_row",
        cells.alias(CELLS),
        *[F.col(c).alias(f"_verbatim_{c}") for c in keep_verbatim],
        *keep,
    ).filter(F.size(CELLS) > 0)


def raw_layer(files: DataFrame, sheets: DataFrame, rows: DataFrame, cfg: Config = DEFAULT,
              keep_verbatim: tuple[str, ...] = (), keep: tuple[str, ...] = (),
              repeated: bool = True) -> DataFrame:
    """The raw long table: :func:`raw_rows` with one row per year cell."""
    return unrolled(raw_rows(files, sheets, rows, cfg, keep_verbatim, keep, repeated))


def read_errors(files: DataFrame, sheets: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Files and sheets the import could not use, or used with defects.

    Checks: ``read_failed`` (decoder error), ``header_collision`` (column = the
    shared normalized header), ``missing_required`` (column = the required name
    absent after header repair) and ``non_ascii_sheet``. The run goes on.
    """
    workbooks = discover_workbooks(files).select("file_path", F.col("file_name").alias("document"))
    all_sheets = R.first_delivery(sheets.join(workbooks, "file_path", "inner"), list(R.SHEET_KEY), ["sheet_index"])
    failed = all_sheets.filter(F.col("read_error").isNotNull()).select(
        "document",
        F.col("sheet_name").alias("sheet"),
        F.lit("read_failed").alias("check"),
        F.lit(None).cast("string").alias("column"),
        F.col("read_error").alias("message"),
    )
    readable = all_sheets.filter(F.col("read_error").isNull())
    collisions = H.header_collisions(readable, cfg).join(workbooks, "file_path").select(
        "document",
        F.col("sheet_name").alias("sheet"),
        F.lit("header_collision").alias("check"),
        F.col("normalized").alias("column"),
        F.concat(F.lit("headers "), F.col("headers"), F.lit(" normalize to the same name")).alias("message"),
    )
    laid = H.with_layout(readable, cfg)
    missing = laid.select(
        "document",
        F.col("sheet_name").alias("sheet"),
        F.explode(F.filter(
            F.array(*[F.lit(c) for c in cfg.required_columns]),
            lambda c: ~F.array_contains(F.col("canonical"), c),
        )).alias("column"),
    ).select(
        "document", "sheet", F.lit("missing_required").alias("check"), "column",
        F.concat(F.lit("required column '"), F.col("column"), F.lit("' is absent")).alias("message"),
    )
    non_ascii = all_sheets.filter(~is_ascii(F.col("sheet_name"))).select(
        "document",
        F.col("sheet_name").alias("sheet"),
        F.lit("non_ascii_sheet").alias("check"),
        F.lit(None).cast("string").alias("column"),
        F.lit("sheet name holds non-ASCII characters").alias("message"),
    )
    return failed.unionByName(collisions).unionByName(missing).unionByName(non_ascii)


def rejected_input(files: DataFrame, sheets: DataFrame, rows: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Workbooks and sheets that the import leaves out without a read error.

    ``no_yearbook`` and ``no_sheets`` concern a whole file (``sheet_name`` is
    NULL), ``no_year_column`` and ``year_collision`` a sheet. ``rows_lost`` counts
    each sheet row once, however often it was delivered. Sheets with a decoder
    error or colliding headers are in :func:`read_errors`.
    """
    books = file_metadata(discover_workbooks(files)).select("file_path", "yearbook").distinct()
    listed = R.first_delivery(sheets.join(books.select("file_path"), "file_path", "left_semi"), list(R.SHEET_KEY), ["sheet_index"])
    of_file = lambda df, reason: df.select("file_path", F.lit(None).cast("string").alias("sheet_name"), F.lit(reason).alias("reason"))
    laid = H.with_layout(listed.filter(F.col("read_error").isNull()), cfg).filter(~F.coalesce("header_collision", F.lit(False)))
    n_years = F.coalesce(F.size("year_cols"), F.lit(0))
    reason = F.when(n_years <= 0, "no_year_column").when(F.col("year_collision"), "year_collision")
    found = (of_file(books.filter(F.col("yearbook").isNull()), "no_yearbook")
             .unionByName(of_file(books.join(listed, "file_path", "left_anti"), "no_sheets"))
             .unionByName(laid.select("file_path", "sheet_name", reason.alias("reason")).filter(F.col("reason").isNotNull())))
    # only the rows of files with a finding are counted
    found = cut_lineage(found)
    rows = rows.select(*R.ROW_KEY).join(bounded_broadcast(found.select("file_path").distinct(), R.MAX_BROADCAST_SHEETS), "file_path", "left_semi")
    by_sheet = rows.distinct().groupBy("file_path", "sheet_name").agg(F.count(F.lit(1)).alias("n"))
    counts = by_sheet.unionByName(by_sheet.groupBy("file_path").agg(F.sum("n").alias("n")).withColumn("sheet_name", F.lit(None).cast("string")))
    joined = found.alias("f").join(counts.alias("c"), (F.col("f.file_path") == F.col("c.file_path"))
                                   & F.col("f.sheet_name").eqNullSafe(F.col("c.sheet_name")), "left")
    return joined.select("f.file_path", "f.sheet_name", "reason", F.coalesce("n", F.lit(0).cast("long")).alias("rows_lost"))


def build_import(files: DataFrame, sheets: DataFrame, rows: DataFrame, cfg: Config = DEFAULT) -> ImportResult:
    """The import job as lazy DataFrames."""
    packed = raw_rows(files, sheets, rows, cfg)
    raw = unrolled(packed)
    return ImportResult(raw=raw, rows=packed, findings=Q.validate_long(raw, cfg), read_errors=read_errors(files, sheets, cfg),
                        rejected=rejected_input(files, sheets, rows, cfg))


def corpus(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "workbook_files"), read_table(spark, tables_dir, "workbook_sheets"), read_sheet_rows(spark, tables_dir)


def run_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
               cfg: Config = DEFAULT) -> ImportResult:
    """Run the import and write ``raw``, ``findings``, ``read_errors`` and
    ``rejected_input`` under ``out_dir`` (a new run folder by default); returns the written tables."""
    out_dir = out_dir or run_folder(spark, "import")
    files, sheets, rows = corpus(spark, tables_dir)
    raw_rows(files, sheets, rows, cfg).write.mode("overwrite").parquet(f"{out_dir}/raw")
    packed = spark.read.parquet(f"{out_dir}/raw")
    # Findings read the written raw layer instead of recomputing it from the corpus.
    Q.validate_long(packed, cfg).write.mode("overwrite").parquet(f"{out_dir}/findings")
    read_errors(files, sheets, cfg).write.mode("overwrite").parquet(f"{out_dir}/read_errors")
    rejected_input(files, sheets, rows, cfg).write.mode("overwrite").parquet(f"{out_dir}/rejected_input")
    return ImportResult(
        raw=unrolled(packed),
        rows=packed,
        findings=spark.read.parquet(f"{out_dir}/findings"),
        read_errors=spark.read.parquet(f"{out_dir}/read_errors"),
        rejected=spark.read.parquet(f"{out_dir}/rejected_input"),
    )


def load_raw(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The raw layer as a lazy plan over the corpus tables."""
    return raw_layer(*corpus(spark, tables_dir), cfg=cfg)


def saved_rows(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """The raw layer, packed and written once, for jobs that group it or read it several times."""
    return saved_table(raw_rows(*corpus(spark, tables_dir), cfg=cfg), "raw")
