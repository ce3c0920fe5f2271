"""Whether each rule file may be applied, decided before a run.

The rule tables have a fixed size, so these are small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import blank_to_null
from statharmony.operators import rule_checks as RC
from statharmony.operators import units as U


def rule_faults(rewrite_rules: DataFrame, unit_rules: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row per faulty rule and fault: ``null_column``, ``repeated_key`` (another
    rule of the file has the same columns, value and condition), ``type_<field>`` (no
    number on a numeric column), and the faults of unit rules."""
    staged = rewrite_rules.withColumn("stage", RC.stage_of(F.col("rule_file"))).filter(F.col("stage").isNotNull())
    same_key = Window.partitionBy("rule_file", "column_source", blank_to_null(F.col("value_source_raw")),
                                  "column_target", blank_to_null(F.col("value_target_raw")))
    named = ("stage", "rule_file", "rule_id")
    nulls = staged.filter(F.col("column_source").isNull() | F.col("column_target").isNull()).select(*named, F.lit("null_column").alias("fault"))
    repeated = staged.withColumn("_n", F.count(F.lit(1)).over(same_key)).filter("_n > 1").select(*named, F.lit("repeated_key").alias("fault"))
    types = staged.join(RC.check_rule_types(staged), "rule_id").select(*named, F.concat(F.lit("type_"), "field").alias("fault"))
    loaded = U.load_unit_rules(unit_rules, cfg)
    units = loaded.join(U.check_unit_rules(U.conform_unit_rules(loaded, cfg), cfg=cfg), "rule_id").select(
        F.lit("standardize").alias("stage"), "rule_file", "rule_id", F.col("violation").alias("fault"))
    return nulls.unionByName(repeated).unionByName(types).unionByName(units)


def preflight(rewrite_rules: DataFrame, unit_rules: DataFrame, faults: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Per stage and rule file: its rules, the faulty ones, and whether it is ready."""
    files = rewrite_rules.select(RC.stage_of(F.col("rule_file")).alias("stage"), "rule_file").filter(F.col("stage").isNotNull()).unionByName(
        U.load_unit_rules(unit_rules, cfg).select(F.lit("standardize").alias("stage"), "rule_file"))
    counts = files.groupBy("stage", "rule_file").agg(F.count(F.lit(1)).alias("rules"))
    faulty = faults.groupBy("stage", "rule_file").agg(F.count_distinct("rule_id").alias("faulty_rules"))
    n = F.coalesce("faulty_rules", F.lit(0).cast("long"))
    return counts.join(faulty, ["stage", "rule_file"], "left").select(
        "stage", "rule_file", "rules", n.alias("faulty_rules"), (n == 0).alias("ready"))


def stop_unless_ready(summary: DataFrame, stages: tuple[str, ...] = ("clean", "standardize", "harmonize")) -> None:
    """Raise an error that names the rule files of ``stages`` that are not ready."""
    bad = [r.rule_file for r in summary.filter(F.col("stage").isin(*stages) & ~F.col("ready")).orderBy("rule_file").collect()]
    if bad:
        raise ValueError(f"rule files with faulty rules: {', '.join(bad)}")


def require_ready_rules(rewrite_rules: DataFrame, unit_rules: DataFrame, stages: tuple[str, ...], cfg: Config = DEFAULT) -> None:
    """With ``cfg.stop_on_faulty_rules``, an error before ``stages`` change any row if one of their rule files is not ready."""
    if cfg.stop_on_faulty_rules:
        stop_unless_ready(preflight(rewrite_rules, unit_rules, rule_faults(rewrite_rules, unit_rules, cfg), cfg), stages)
