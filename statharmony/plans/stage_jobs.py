"""Jobs over the rule stages, the layer set, exports, restarts and streaming.

Each job takes a session and the folder holding the tables, runs in a new
run folder under the session's checkpoint folder, and returns a DataFrame.
"""

from __future__ import annotations

from datetime import datetime, timezone
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import normalize_text
from statharmony.operators import aggregate as A
from statharmony.operators import lists as L
from statharmony.operators import ordering as O
from statharmony.operators import reshape as R
from statharmony.operators import units as U
from statharmony.operators.fixpoint import fingerprint
from statharmony.operators.headers import SHEET_ID_ROLES
from statharmony.operators.packed import unrolled
from statharmony.plans import imports as I
from statharmony.plans import pipeline as P
from statharmony.session import lasting_root, run_folder, saved_table
from statharmony.sources import checkpoints, sinks
from statharmony.sources import files as fs
from statharmony.sources.corpus import discover_workbooks
from statharmony.sources.tables import read_sheet_rows, read_table
from statharmony.streaming import import_stream


# The rule stages and the layer set.

def clean_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean layer: the clean rule files applied to the audited raw layer
    until the table is stable, cyclic or the pass cap is reached."""
    return unrolled(P.clean_layer(spark, tables_dir).layer)


def harmonize_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harmonize layer: the harmonize rule files applied to the normalize layer."""
    return P.layers_from_tables(spark, tables_dir).harmonize


def harmonize_layers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the clean, normalize and harmonize layers and write every rule,
    unit and pass report; returns the row count of each layer and report."""
    layers = P.layers_from_tables(spark, tables_dir)
    paths = P.write_reports(layers, layers.out_dir)
    rows = [(name, df.count()) for name, df in layers.as_dict().items()]
    rows += [(name, spark.read.parquet(p).count()) for name, p in paths.items()]
    return spark.createDataFrame(rows, "output string, rows long")


def full_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Import, build all layers, write the harmonize layer, value lists and
    audit tables; one row per output with its path and row count."""
    return P.full_run(spark, tables_dir)


def pass_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per pass of the clean and harmonize stages."""
    return P.pass_log(P.layers_from_tables(spark, tables_dir))


def rule_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matched rows per rewrite rule and pass, for both rule stages."""
    return P.rule_audit(P.layers_from_tables(spark, tables_dir))


def unmatched_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog rules of each stage that never matched a changing group."""
    return P.unmatched_rules(P.layers_from_tables(spark, tables_dir))


def overwrite_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells where several distinct rule candidates competed, for both stages."""
    return P.overwrite_events(P.layers_from_tables(spark, tables_dir))


def overwritten_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each stage's layer that had overwrite events."""
    return P.overwritten_rows(P.layers_from_tables(spark, tables_dir))


def stage_changes_by_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document and stage, the rows with a cell that a rule changed."""
    return P.changes_by_document(P.layers_from_tables(spark, tables_dir))


def detect_cycles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage and pass, the earliest earlier pass whose table was equal."""
    return P.cycle_report(P.layers_from_tables(spark, tables_dir))


def export_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the matched and unmatched rule reports of the three stages and
    the overwritten rows partitioned by stage; returns rows per table and stage."""
    layers = P.layers_from_tables(spark, tables_dir)
    tables = P.audit_tables(layers)
    paths = sinks.export_audit(tables, f"{layers.out_dir}/export/audit")
    # Read back with the known schema: an empty table writes no partition files.
    parts = [
        spark.read.schema(tables[name].schema).parquet(p).groupBy("stage").count()
        .select(F.lit(name).alias("table"), "stage", "count")
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumnRenamed("count", "rows")


def export_value_lists(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Write the value lists of the four layers, once per group of equal
    layers, and return the written table."""
    layers = P.layers_from_tables(spark, tables_dir)
    path = sinks.export_value_lists(layers.as_dict(), list(cfg.listed_columns), f"{layers.out_dir}/export")
    return spark.read.parquet(path).select("column", "layers", "position", "value")


# Exports and layer comparisons over stand-in layers built from the raw layer.

def export_layers(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Write the raw layer (standing in for harmonize) as tab-separated text
    and return its rows in the written order with positions."""
    raw = saved_table(I.load_raw(spark, tables_dir, cfg), "raw")
    layer = raw.select(*[c for c in cfg.canonical_columns if c in raw.columns])
    out_dir = run_folder(spark, "export")
    sinks.export_layers({"harmonize": layer}, ["harmonize"], out_dir, columns=cfg.canonical_columns, cfg=cfg)
    return O.canonical_sort(layer, cfg)


def _stand_in_layers(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    raw = saved_table(I.load_raw(spark, tables_dir), "raw")
    later = raw.withColumn("polity", normalize_text(F.col("polity")))
    return {"raw": raw, "clean": later, "normalize": later, "harmonize": later}


def identical_layers(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Groups of stand-in layers whose value lists are equal, per listed column."""
    layers = _stand_in_layers(spark, tables_dir)
    columns = [c for c in layers["raw"].columns if c not in (cfg.year_column, cfg.value_column)]
    return L.identical_layers(layers, columns, cfg)


def tables_equal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multiset equality of the raw layer with itself, with polity normalized,
    and with its rows and columns in another order."""
    raw = saved_table(I.load_raw(spark, tables_dir), "raw")
    pairs = {
        "raw_vs_raw": raw,
        "raw_vs_polity_normalized": raw.withColumn("polity", normalize_text(F.col("polity"))),
        "raw_vs_reordered": raw.select(*reversed(raw.columns)).sortWithinPartitions(F.desc("sheet_row")),
    }
    parts = [A.tables_equal(raw, other).select(F.lit(name).alias("pair"), "equal") for name, other in pairs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def union_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unpivoted rows split by sheet layout, each part holding only the id
    columns its sheets have, unioned back by column name."""
    files = read_table(spark, tables_dir, "workbook_files")
    sheets = read_table(spark, tables_dir, "workbook_sheets")
    rows = read_sheet_rows(spark, tables_dir)
    layouts = R.sheet_layouts(R.readable_sheets(sheets, discover_workbooks(files)))
    kept = R.kept_rows(rows, layouts)
    long = R.unpivot_years(kept)
    layout = F.concat_ws("-", *[F.when(F.col(f"pos_{r}") > 0, F.lit(r)) for r in SHEET_ID_ROLES], F.lit("sheet"))
    tagged = R.join_layouts(long, layouts.select(*R.SHEET_KEY, layout.alias("layout")))
    # One folder for each layout: a part reads its own rows only.
    tagged = saved_table(tagged, "by-layout", partitioned_by="layout")
    parts = []
    for row in tagged.select("layout").distinct().collect():
        has = row["layout"].split("-")[:-1]
        parts.append(tagged.filter(F.col("layout") == row["layout"]).select("file_path", "sheet_name", "sheet_row", *has, "year", "value"))
    if not parts:
        return long
    out = R.union_by_name(parts)
    return out.select(*[
        F.col(c) if c in out.columns else F.lit(None).cast("string").alias(c) for c in R.UNPIVOT_COLUMNS
    ])


# Restarts and streaming.

def _lasting_folder(spark: SparkSession, tables_dir: str, job: str) -> str:
    """The folder in which a later run of ``job`` over the same tables finds its state."""
    tag = spark.range(1).select(F.sha2(F.lit(tables_dir.rstrip("/")), 256).alias("h")).first()["h"][:16]
    return f"{lasting_root(spark).rstrip('/')}/{job}/{tag}"


def saved_import(spark: SparkSession, tables: tuple[DataFrame, DataFrame, DataFrame], location: str, current: DataFrame,
                 cfg: Config = DEFAULT) -> tuple[str, DataFrame]:
    """The raw layer of the corpus ``tables`` with its ``file_path``, and its saved
    version. Only workbooks whose stamp in ``current`` is new are imported."""
    def import_rows(paths: DataFrame) -> DataFrame:
        return I.raw_layer(*[checkpoints.of_workbooks(t, paths) for t in tables], cfg=cfg, keep=("file_path",))

    return checkpoints.update(spark, location, current, import_rows)


def resume_import(spark: SparkSession, tables_dir: str, location: str | None = None,
                  cfg: Config = DEFAULT) -> DataFrame:
    """The raw layer, reused from the last committed save when the workbook
    listing is unchanged; otherwise the changed workbooks are imported again and
    replace their old rows."""
    files, sheets, rows = I.corpus(spark, tables_dir)
    current = checkpoints.stamps(discover_workbooks(files))
    _, raw = saved_import(spark, (files, sheets, rows), location or _lasting_folder(spark, tables_dir, "resume-import"), current, cfg)
    return raw.drop("file_path")


AS_OF = datetime(2026, 1, 1, tzinfo=timezone.utc)


def refresh(spark: SparkSession, tables: tuple[DataFrame, DataFrame, DataFrame], unit_rules: DataFrame, location: str,
            cfg: Config = DEFAULT) -> DataFrame:
    """The normalize layer of the corpus ``tables``, kept up to date under
    ``location``. Workbooks without new deliveries are not read again; what they
    contributed is saved, and unit rules are applied to it anew when they have
    changed. Without any change the saved layer is returned as it is."""
    files, sheets, rows = tables
    listed = discover_workbooks(files).join(
        rows.groupBy("file_path").agg(F.count(F.lit(1)).alias("delivered"), F.max("received_at").alias("latest")), "file_path", "left")
    current = checkpoints.stamps(listed, (*checkpoints.LISTING_COLUMNS, "delivered", "latest"))
    # The rows are saved packed: one for all years of a table row, as the units need them.
    version, raw = checkpoints.update(spark, f"{location.rstrip('/')}/packed", current, lambda paths: I.raw_rows(
        *[checkpoints.of_workbooks(t, paths) for t in tables], cfg=cfg, keep=("file_path",)))
    rules = U.load_unit_rules(unit_rules, cfg)
    note = f"{version} {rules.agg(fingerprint(rules.columns)).first()[0]}"
    for text, folder in checkpoints.committed_folders(spark, location, "layer-")[:1]:
        if text.split(" ", 1)[1] == note:
            return spark.read.parquet(f"{folder}/rows")
    layer = U.standardize(P.audited_layer(raw.drop("file_path"), cfg), rules, cfg, exclude=("sheet_row",)).layer
    folder = f"{location.rstrip('/')}/layer-{uuid4().hex}"
    layer.write.parquet(f"{folder}/rows")
    checkpoints.commit(spark, folder, note)
    return spark.read.parquet(f"{folder}/rows")


def refresh_layer(spark: SparkSession, tables_dir: str, as_of: datetime = AS_OF, location: str | None = None) -> DataFrame:
    """The normalize layer after two runs: one over what had been delivered before
    ``as_of``, and one that reads again only the workbooks with later deliveries."""
    files, sheets, rows = I.corpus(spark, tables_dir)
    unit_rules = read_table(spark, tables_dir, "unit_rules")
    location = location or run_folder(spark, "refresh-layer")
    refresh(spark, (files, sheets, rows.filter(F.col("received_at") < F.lit(as_of))), unit_rules, location)
    return refresh(spark, (files, sheets, rows), unit_rules, location)


def stream_import(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                  cfg: Config = DEFAULT) -> DataFrame:
    """Run the import stream over the sheet rows until all available rows are
    processed, and return the accumulated raw layer. A later run over the same
    tables goes on where this one ended."""
    out_dir = out_dir or _lasting_folder(spark, tables_dir, "stream-import")
    files = read_table(spark, tables_dir, "workbook_files")
    sheets = read_table(spark, tables_dir, "workbook_sheets")
    rows_path = f"{tables_dir.rstrip('/')}/sheet_rows.parquet"
    if fs.is_dir(spark, rows_path):
        query = import_stream.start(spark, rows_path, files, sheets, out_dir, cfg)
    else:
        # A single file: stream the tables folder, keeping only that file.
        query = import_stream.start(spark, tables_dir, files, sheets, out_dir, cfg, file_glob="sheet_rows*.parquet")
    query.awaitTermination()
    return import_stream.raw_table(spark, out_dir)
