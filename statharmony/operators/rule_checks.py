"""Checks on the rewrite rule tables before a stage runs.

Each check returns a violations DataFrame; a stage runs only when it is empty.
The rule tables have a fixed size, so these are small aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.numbers import to_number
from statharmony.functions.text import blank_to_null, is_blank
from statharmony.functions.tokens import match_key

STAGES = ("clean", "harmonize")


def stage_of(rule_file) -> F.Column:
    """The stage a rule file belongs to, from its name prefix; NULL for others."""
    out = F.lit(None).cast("string")
    for st in reversed(STAGES):
        out = F.when(rule_file.startswith(f"{st}_"), F.lit(st)).otherwise(out)
    return out


def conform_rules(rules: DataFrame) -> DataFrame:
    """One row per stage rule file: its stage, whether it has a value_source
    column (any row says so) and its row count. Other files are left out."""
    staged = rules.withColumn("stage", stage_of(F.col("rule_file"))).filter(F.col("stage").isNotNull())
    return staged.groupBy("rule_file", "stage").agg(
        F.bool_or("has_value_source").alias("has_value_source"),
        F.count(F.lit(1)).alias("rows"),
    )


def check_rules(rules: DataFrame, dataset_columns: list[str]) -> DataFrame:
    """Violations per rule row: 'null_column' (NULL source or target column),
    'unknown_column' (a named column the dataset lacks) and 'conflict' (a
    key of file, source column, source value, target column and condition,
    blank equal to NULL and exact text, with more than one distinct result)."""
    known = F.array(*[F.lit(c) for c in dataset_columns])
    nulls = rules.filter(F.col("column_source").isNull() | F.col("column_target").isNull()).select(
        "rule_file", "rule_id", F.lit("null_column").alias("violation")
    )

    def unknown(c):
        return F.col(c).isNotNull() & ~F.array_contains(known, F.col(c))

    unknowns = rules.filter(unknown("column_source") | unknown("column_target")).select(
        "rule_file", "rule_id", F.lit("unknown_column").alias("violation")
    )
    key = ["rule_file", "column_source", "_vsr", "column_target", "_vtr"]
    norm = rules.withColumns({
        "_vsr": blank_to_null(F.col("value_source_raw")),
        "_vtr": blank_to_null(F.col("value_target_raw")),
        "_res": F.struct(blank_to_null(F.col("value_source")).alias("vs"), blank_to_null(F.col("value_target")).alias("vt")),
    })
    conflicted = norm.groupBy(*key).agg(F.count_distinct(F.xxhash64("_res.vs", F.col("_res.vs").isNull(),
                                                                     "_res.vt", F.col("_res.vt").isNull())).alias("_k"))
    conflicted = conflicted.filter(F.col("_k") > 1)
    cond = None
    for k in key:
        c = norm[k].eqNullSafe(conflicted[k])
        cond = c if cond is None else cond & c
    conflicts = norm.join(conflicted, cond, "left_semi").select(
        "rule_file", "rule_id", F.lit("conflict").alias("violation")
    )
    return nulls.unionByName(unknowns).unionByName(conflicts)


def check_rule_types(loaded: DataFrame, numeric_columns: tuple[str, ...] = ("value",)) -> DataFrame:
    """Rules whose condition or value_source does not parse as its column's
    type: value_source_raw and value_source against column_source,
    value_target_raw against column_target. Text columns never fail;
    value_target is not checked."""
    checks = [
        ("value_source_raw", "column_source"),
        ("value_target_raw", "column_target"),
        ("value_source", "column_source"),
    ]
    items = [
        F.struct(
            F.lit(field).alias("field"),
            (F.col(col).isin(*numeric_columns) & ~is_blank(F.col(field)) & to_number(F.col(field)).isNull()).alias("bad"),
        )
        for field, col in checks
    ]
    return loaded.select("rule_id", F.inline(F.array(*items))).filter(F.col("bad")).select("rule_id", "field")


def missing_rule_columns(loaded: DataFrame, dataset_columns: list[str], stage: str) -> DataFrame:
    """Distinct non-NULL column names the rules use that the dataset lacks;
    they are added as NULL text before the stage runs."""
    names = loaded.select(F.explode(F.array("column_source", "column_target")).alias("column")).filter(
        F.col("column").isNotNull() & ~F.col("column").isin(*dataset_columns)
    )
    return names.distinct().select(F.lit(stage).alias("stage"), "column")


def rule_value_keys(rules: DataFrame, passes: tuple[int, ...] = (1, 2), cfg: Config = DEFAULT) -> DataFrame:
    """The match key of every distinct rule value with its column, per pass."""
    values = rules.select(F.col("column_source").alias("column"), F.col("value_source_raw").alias("value")).unionByName(
        rules.select(F.col("column_target").alias("column"), F.col("value_target_raw").alias("value"))
    ).distinct()
    out = None
    for p in passes:
        exact = F.col("column").isin(*cfg.exact_key_columns)
        key = match_key(F.col("value"), "", 1, cfg) if p == 1 else F.col("value")
        part = values.select("column", "value", F.lit(p).alias("pass"),
                             (F.when(exact, F.col("value")).otherwise(key) if p == 1 else F.col("value")).alias("key"))
        out = part if out is None else out.unionByName(part)
    return out
