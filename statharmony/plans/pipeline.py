"""The post-import pipeline and the whole run.

``build_layers`` turns the raw layer into the clean, normalize and harmonize
layers: value text is parsed, the clean rule files run to a fixpoint, units
are converted and duplicate observations summed, then the harmonize rule
files run to a fixpoint. Every layer is written to the run folder and read
back, so each stage starts from a materialized table with a short lineage,
and the reports of a stage are computed from the written layer.

``full_run`` adds the import in front and the exports behind.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.numbers import finite_or_null, number_or_null, to_number
from statharmony.functions.tokens import canonical_tokens
from statharmony.operators import fixpoint as FP
from statharmony.operators import preflight as PF
from statharmony.operators import rewrite as W
from statharmony.operators import units as U
from statharmony.operators.packed import figures, is_packed, packed, unrolled, with_values
from statharmony.plans import imports as I
from statharmony.session import run_folder
from statharmony.sources import files, sinks
from statharmony.sources.tables import read_table

LAYER_NAMES = ("raw", "clean", "normalize", "harmonize")
ROW_ID = "sheet_row"


def audited_layer(raw: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The raw layer, long or packed, with value parsed to a double, as the stages read it."""
    if not is_packed(raw):
        return raw.withColumn(cfg.value_column, to_number(F.col(cfg.value_column)))
    # In two steps, since functions on arrays compute a value anew wherever it is named.
    return with_values(with_values(raw, cfg.value_column, number_or_null), cfg.value_column, finite_or_null)


@dataclass
class Layers:
    raw: DataFrame
    clean: DataFrame
    normalize: DataFrame
    harmonize: DataFrame
    clean_stage: FP.StageResult
    standardize: U.StandardizeResult
    harmonize_stage: FP.StageResult
    rules: dict[str, DataFrame] = field(default_factory=dict)
    out_dir: str = ""
    normalize_rows: DataFrame | None = None  # the normalize layer, packed

    def as_dict(self) -> dict[str, DataFrame]:
        return {"raw": self.raw, "clean": self.clean, "normalize": self.normalize, "harmonize": self.harmonize}

    def stages(self) -> dict[str, FP.StageResult]:
        return {"clean": self.clean_stage, "harmonize": self.harmonize_stage}


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_layers(raw: DataFrame, rewrite_rules: DataFrame, unit_rules: DataFrame, out_dir: str,
                 cfg: Config = DEFAULT) -> Layers:
    """The clean, normalize and harmonize layers of a raw layer (long or packed), each
    written under ``out_dir``, packed unless a rule reads or writes a year or a value. The raw layer's row number is kept through the clean
    stage and dropped when duplicates are summed."""
    PF.require_ready_rules(rewrite_rules, unit_rules, ("clean", "standardize", "harmonize"), cfg)
    clean_rules = W.load_rewrite_rules(rewrite_rules, "clean")
    harmonize_rules = W.load_rewrite_rules(rewrite_rules, "harmonize")
    loaded_units = U.load_unit_rules(unit_rules, cfg)

    clean_res = FP.run_stage(audited_layer(raw, cfg), clean_rules, "clean", cfg)
    clean = _materialize(clean_res.layer, f"{out_dir}/clean")
    exclude = (ROW_ID,) if ROW_ID in clean.columns else ()
    std = U.standardize(clean, loaded_units, cfg, exclude=exclude,
                        materialize=lambda d, name: _materialize(d, f"{out_dir}/standardize/{name}"))
    normalize = _materialize(packed(std.rows), f"{out_dir}/normalize")
    harm_res = FP.run_stage(normalize, harmonize_rules, "harmonize", cfg)
    harmonize = _materialize(harm_res.layer, f"{out_dir}/harmonize")
    return Layers(unrolled(raw), unrolled(clean), unrolled(normalize), unrolled(harmonize), clean_res, std, harm_res,
                  {"clean": clean_rules, "harmonize": harmonize_rules, "units": loaded_units}, out_dir, normalize)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def pass_log(layers: Layers) -> DataFrame:
    """One row per pass of each rule stage."""
    return _union([r.pass_log for r in layers.stages().values()]).select(
        "stage", "pass_index", "changed_value_count", "matched_count", "audit_rows",
        "overwrite_event_rows", "repeated_state_pass", "stop_reason",
    )


def rule_audit(layers: Layers) -> DataFrame:
    """Matched rows per rule and pass, for both rule stages."""
    return _union([r.audit for r in layers.stages().values()])


def unmatched_rules(layers: Layers) -> DataFrame:
    """Catalog rules of each stage that never appear in its rule audit."""
    return _union([
        FP.unmatched_rules(W.rule_catalog(layers.rules[st], st), res.audit)
        for st, res in layers.stages().items()
    ])


def overwrite_events(layers: Layers) -> DataFrame:
    """Competing distinct rule candidates per group, pass and distinct row
    state; ``state`` holds the row's values on stage entry of the columns the
    rules touch, and ``affected_rows`` how many rows had that state."""
    parts = []
    for res in layers.stages().values():
        state = F.struct(*[F.col(f"_o_{c}").alias(c) for c in res.state_columns])
        parts.append(res.overwrite_events.select(
            "execution_stage", "rule_file_identifier", "column_source", "column_target", "loop",
            "candidate_count", "unique_candidate_count", "selected_value", "candidate_values",
            "affected_rows", F.to_json(state).alias("state"),
        ))
    return _union(parts)


def overwritten_rows(layers: Layers, cfg: Config = DEFAULT) -> DataFrame:
    """Rows of each stage's own layer that had overwrite events: the number of
    events and the sorted distinct target columns, rule files and stages.

    Events are summarized per distinct entry state first (a small table), then
    joined to the layer rows on their entry values, NULL-safely."""
    parts = []
    for st, res in layers.stages().items():
        keys = res.state_columns
        per_state = res.overwrite_events.groupBy(*[f"_o_{c}" for c in keys]).agg(
            F.count(F.lit(1)).alias("overwrite_events"),
            F.array_join(F.array_sort(F.collect_set("column_target")), cfg.token_joiner).alias("columns"),
            F.array_join(F.array_sort(F.collect_set("rule_file_identifier")), cfg.token_joiner).alias("rule_files"),
            F.array_join(F.array_sort(F.collect_set("execution_stage")), cfg.token_joiner).alias("stages"),
        )
        cond = reduce(lambda a, b: a & b, [F.col(f"_entry_{c}").eqNullSafe(F.col(f"_o_{c}")) for c in keys])
        layer_cols = [c for c in res.layer.columns]
        rows = res.origin_layer.join(per_state, cond, "inner").select(
            F.lit(st).alias("stage"), *layer_cols, "overwrite_events", "columns", "rule_files", "stages"
        )
        parts.append(unrolled(rows))
    return _union(parts)


def changes_by_document(layers: Layers, cfg: Config = DEFAULT) -> DataFrame:
    """Per document and stage: its rows and those with a cell that a rule changed.
    Putting tokens in order and folding in a unit prefix without a rule is no change."""
    parts = []
    for st, res in layers.stages().items():
        cells = [~F.col(c).eqNullSafe(canonical_tokens(F.col(f"_entry_{c}"), cfg) if c in cfg.token_columns else F.col(f"_entry_{c}"))
                 for c in res.state_columns if c in res.origin_layer.columns]
        changed = reduce(lambda a, b: a | b, cells, F.lit(False))
        parts.append(res.origin_layer.select("document", F.lit(st).alias("stage"), changed.alias("changed"), figures(res.origin_layer).alias("n")))
    rule_changed = F.col("_unit_matched") & (~F.col("unit").eqNullSafe(F.col("_unit_raw")) | (F.col("_unit_factor_effective") != 1))
    converted = layers.standardize.conversion.rows
    parts.append(converted.select("document", F.lit("standardize").alias("stage"), rule_changed.alias("changed"), figures(converted).alias("n")))
    return _union(parts).groupBy("document", "stage").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("changed"), F.col("n")).otherwise(0)).alias("changed_rows"))


def cycle_report(layers: Layers) -> DataFrame:
    """Per stage and pass, the earliest earlier pass with an equal table."""
    spark = layers.raw.sparkSession
    history = _union([FP.state_history(st, r.fingerprints, spark) for st, r in layers.stages().items()])
    return FP.detect_cycles(history)


def audit_tables(layers: Layers) -> dict[str, DataFrame]:
    """Matched and unmatched rule reports of the three stages and the
    overwritten rows, each with a ``stage`` column."""
    rule_audit_df = rule_audit(layers).withColumnRenamed("execution_stage", "stage").withColumnRenamed(
        "rule_file_identifier", "rule_file"
    )
    unit_audit = layers.standardize.audit.withColumn("stage", F.lit("standardize"))
    unit_unmatched = layers.standardize.unmatched_rules.withColumn("stage", F.lit("standardize"))
    return {
        "matched_rules": _union([rule_audit_df, unit_audit]),
        "unmatched_rules": _union([unmatched_rules(layers), unit_unmatched]),
        "overwritten_rows": overwritten_rows(layers),
    }


def write_reports(layers: Layers, out_dir: str, leave_out: tuple[str, ...] = ()) -> dict[str, str]:
    """Write the pass log, rule, unit and cycle reports under ``out_dir``, but for those in ``leave_out``."""
    reports = {
        "pass_log": pass_log(layers),
        "rule_audit": rule_audit(layers),
        "overwrite_events": overwrite_events(layers),
        "unit_match_counts": layers.standardize.match_counts,
        "unit_audit": layers.standardize.audit,
        "unmatched_unit_rules": layers.standardize.unmatched_rules,
        "unit_layer_summary": layers.standardize.summary,
        "merged_rows": layers.standardize.merged_rows,
        "cycles": cycle_report(layers),
        "unmatched_rules": unmatched_rules(layers),
        "overwritten_rows": overwritten_rows(layers),
    }
    paths = {}
    for name, df in reports.items():
        if name in leave_out:
            continue
        paths[name] = f"{out_dir}/reports/{name}"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


# Jobs over a folder of tables.

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "rewrite_rules"), read_table(spark, tables_dir, "unit_rules")


def layers_from_tables(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                       cfg: Config = DEFAULT) -> Layers:
    """Import the corpus and build all layers under a new run folder."""
    out_dir = out_dir or run_folder(spark, "layers")
    raw = I.run_import(spark, tables_dir, f"{out_dir}/import", cfg).rows
    return build_layers(raw, *_inputs(spark, tables_dir), out_dir, cfg)


def clean_layer(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> FP.StageResult:
    """The clean stage over the imported raw layer."""
    PF.require_ready_rules(*_inputs(spark, tables_dir), ("clean",), cfg)
    out_dir = run_folder(spark, "clean")
    raw = I.run_import(spark, tables_dir, f"{out_dir}/import", cfg).rows
    rules = W.load_rewrite_rules(read_table(spark, tables_dir, "rewrite_rules"), "clean")
    return FP.run_stage(audited_layer(raw, cfg), rules, "clean", cfg)


def full_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None, export: tuple[str, ...] = ("harmonize",),
             overwrite: bool = False, cfg: Config = DEFAULT) -> DataFrame:
    """Import, build all layers, then write the chosen layers as tab-separated
    text, the value lists and the audit tables. Returns one row per output
    with its path and row count. Without ``overwrite``, an ``out_dir`` that
    exists is an error and nothing is written. With ``cfg.stop_on_faulty_rules``
    the run also ends before its first write if a rule file has faulty rules."""
    if out_dir and not overwrite and files.exists(spark, out_dir):
        raise FileExistsError(f"refusing to overwrite {out_dir}; pass overwrite=True")
    out_dir = out_dir or run_folder(spark, "run")
    PF.require_ready_rules(*_inputs(spark, tables_dir), ("clean", "standardize", "harmonize"), cfg)
    layers = layers_from_tables(spark, tables_dir, out_dir, cfg)
    outputs: list[tuple[str, str]] = []
    written = sinks.export_layers(layers.as_dict(), list(export), f"{out_dir}/export", overwrite,
                                  columns=cfg.canonical_columns, cfg=cfg)
    outputs += [(f"layer:{k}", v) for k, v in written.items()]
    listed = [c for c in cfg.listed_columns]
    outputs.append(("value_lists", sinks.export_value_lists(layers.as_dict(), listed, f"{out_dir}/export",
                                                            overwrite, cfg)))
    tables = audit_tables(layers)
    audit = sinks.export_audit(tables, f"{out_dir}/export/audit", overwrite)
    outputs += [(f"audit:{k}", v) for k, v in audit.items()]
    outputs += [(f"report:{k}", v) for k, v in write_reports(layers, out_dir, leave_out=tuple(tables)).items()]
    counts = []
    for name, path in outputs:
        if name.startswith("layer:"):
            n = spark.read.options(**sinks.TSV_OPTIONS).csv(path).count()
        elif name.startswith("audit:"):
            # An empty partitioned table writes no data files: read with its schema.
            n = spark.read.schema(tables[name.split(":", 1)[1]].schema).parquet(path).count()
        else:
            n = spark.read.parquet(path).count()
        counts.append((name, path, n))
    return spark.createDataFrame(counts, "output string, path string, rows long")

