"""Unit conversion against a small rule table.

Rules are matched on normalized keys through broadcast hash joins: the rule
table has a fixed size that is checked before it is broadcast, and the fact
table is never shuffled for the lookup. Lookup order is (commodity, full unit),
(all commodity, full unit), (commodity, base unit), (all commodity, base unit);
the last two fold a numeric unit prefix such as ``1000 head`` into the value.
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.numbers import split_unit_prefix
from statharmony.functions.text import is_blank, normalize_text
from statharmony.operators.aggregate import duplicate_group_rows, key_columns, rows_in_groups, sum_duplicates, summed
from statharmony.operators.joins import bounded_broadcast
from statharmony.operators.packed import figures, is_packed, packed, split_repeats, unrolled, with_values

RULE_FIELDS = ("commodity_key", "unit_source", "unit_target", "unit_factor", "unit_offset")

# Spellings accepted for the rule columns, each with its canonical name.
UNIT_RULE_ALIASES = {
    "commodity": "commodity_key",
    "source_unit": "unit_source",
    "from_unit": "unit_source",
    "target_unit": "unit_target",
    "to_unit": "unit_target",
    "multiplier": "unit_factor",
    "factor": "unit_factor",
    "addend": "unit_offset",
    "offset": "unit_offset",
}


def load_unit_rules(rules: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Rule rows of every sheet except the unit-name list, tagged with file and sheet."""
    rules = conform_unit_columns(rules)
    return rules.filter(F.col("sheet_name") != cfg.master_unit_sheet).select(
        "rule_id", "rule_file", "sheet_name", *RULE_FIELDS
    )


def conform_unit_columns(rules: DataFrame) -> DataFrame:
    """Rename accepted column aliases; two spellings of one column is an error."""
    present = {}
    for c in rules.columns:
        target = UNIT_RULE_ALIASES.get(c, c)
        if target in present:
            raise ValueError(f"unit rule columns '{present[target]}' and '{c}' both name '{target}'")
        present[target] = c
    renames = {c: UNIT_RULE_ALIASES[c] for c in rules.columns if c in UNIT_RULE_ALIASES}
    return rules.withColumnsRenamed(renames) if renames else rules


def conform_unit_rules(loaded: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Loaded rules with normalized match keys for commodity and both units."""
    return loaded.select(
        "rule_id",
        normalize_text(F.col("commodity_key")).alias("commodity_norm"),
        normalize_text(F.col("unit_source")).alias("source_norm"),
        normalize_text(F.col("unit_target")).alias("target_norm"),
        "unit_factor",
        "unit_offset",
    )


def check_unit_rules(conformed: DataFrame, loaded: DataFrame | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Violations: 'null' (a NULL rule field), 'duplicate_key' (shared
    normalized commodity and source unit), 'not_finite' (NaN or infinite
    numbers) and 'chain' (a target that is another rule's source for the same
    commodity; the all-commodity key is exempt). Empty means usable."""
    base = conformed if loaded is None else conformed.join(
        loaded.select("rule_id", *RULE_FIELDS[:3]), "rule_id"
    )
    if loaded is None:
        null_cond = F.lit(False)
        for c in ("commodity_norm", "source_norm", "target_norm", "unit_factor", "unit_offset"):
            null_cond = null_cond | F.col(c).isNull()
    else:
        null_cond = F.lit(False)
        for c in (*RULE_FIELDS[:3], "unit_factor", "unit_offset"):
            null_cond = null_cond | F.col(c).isNull()
    nulls = base.filter(null_cond).select("rule_id", F.lit("null").alias("violation"))
    w = Window.partitionBy("commodity_norm", "source_norm")
    dups = (
        conformed.withColumn("_n", F.count(F.lit(1)).over(w))
        .filter(F.col("_n") > 1)
        .select("rule_id", F.lit("duplicate_key").alias("violation"))
    )

    def not_finite(c):
        return F.isnan(F.col(c)) | (F.abs(F.col(c)) == F.lit(float("inf")))

    bad = conformed.filter(F.coalesce(not_finite("unit_factor") | not_finite("unit_offset"), F.lit(False)))
    nonfinite = bad.select("rule_id", F.lit("not_finite").alias("violation"))
    other = conformed.select(
        F.col("rule_id").alias("_other_id"),
        F.col("commodity_norm").alias("_c"),
        F.col("source_norm").alias("_s"),
    )
    chain_cond = (
        (F.col("commodity_norm") == F.col("_c"))
        & (F.col("target_norm") == F.col("_s"))
        & (F.col("rule_id") != F.col("_other_id"))
    )
    chains = (
        conformed.filter(F.col("commodity_norm") != cfg.all_commodity_key)
        .join(other, chain_cond, "left_semi")
        .select("rule_id", F.lit("chain").alias("violation"))
    )
    return nulls.unionByName(dups).unionByName(nonfinite).unionByName(chains).distinct()


def usable_rules(loaded: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Conformed rules with one rule per normalized key: the first in load
    order (file, sheet, row) wins a duplicated key."""
    conformed = conform_unit_rules(loaded, cfg).join(
        loaded.select("rule_id", "rule_file", "sheet_name", "unit_target",
                      *[c for c in ("rule_row",) if c in loaded.columns]),
        "rule_id",
    )
    order = [F.col("rule_file"), F.col("sheet_name")]
    if "rule_row" in loaded.columns:
        order.append(F.col("rule_row"))
    order.append(F.col("rule_id"))
    w = Window.partitionBy("commodity_norm", "source_norm").orderBy(*order)
    ranked = conformed.filter(
        F.col("commodity_norm").isNotNull() & F.col("source_norm").isNotNull()
    ).withColumn("_rank", F.row_number().over(w))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


@dataclass
class Conversion:
    """A converted layer plus the per-row match details it was built from."""

    rows: DataFrame  # input columns, converted, plus the _unit_* detail columns; packed if the input was
    columns: list[str]  # the layer's own columns

    @property
    def layer(self) -> DataFrame:
        return self.rows.select(*self.columns)


def convert_units(df: DataFrame, rules: DataFrame, cfg: Config = DEFAULT, with_prefix: bool = True,
                  max_rules: int = 1_000_000) -> Conversion:
    """Convert ``value`` to each row's rule target unit.

    ``rules`` are conformed, de-duplicated rules (``usable_rules``). With
    ``with_prefix`` a numeric unit prefix is split off first: full-unit matches
    give ``value * factor + offset``, base-unit matches
    ``(value * prefix) * factor + offset``, and without a rule the prefix is
    still folded in and stripped from the unit. One hop only; NULL values stay
    NULL. A packed ``df`` stays packed and looks its rules up once a row. Detail columns: rule id, applied commodity, raw unit, prefix and
    effective factor.
    """
    unit, commodity = F.col(cfg.unit_column), F.col(cfg.commodity_column)
    lookup = bounded_broadcast(
        rules.select(
            "commodity_norm", "source_norm",
            F.struct("rule_id", "commodity_norm", "unit_target", "unit_factor", "unit_offset").alias("rule"),
        ),
        max_rules,
    )
    parts = split_unit_prefix(unit) if with_prefix else F.struct(F.lit(1.0).alias("prefix"), unit.alias("base_unit"))
    base = df.withColumns(
        {
            "_unit_raw": unit,
            "_c_norm": normalize_text(commodity),
            "_full_norm": normalize_text(unit),
            "_parts": parts,
        }
    ).withColumn("_base_norm", normalize_text(F.col("_parts.base_unit")))
    tries = [("_c_norm", "_full_norm"), ("_all", "_full_norm")]
    if with_prefix:
        tries += [("_c_norm", "_base_norm"), ("_all", "_base_norm")]
    joined = base.withColumn("_all", F.lit(cfg.all_commodity_key))
    for i, (ck, uk) in enumerate(tries):
        side = lookup.select(
            F.col("commodity_norm").alias(f"_k{i}_c"), F.col("source_norm").alias(f"_k{i}_s"),
            F.col("rule").alias(f"_r{i}"),
        )
        joined = joined.join(
            side, (F.col(ck) == F.col(f"_k{i}_c")) & (F.col(uk) == F.col(f"_k{i}_s")), "left"
        ).drop(f"_k{i}_c", f"_k{i}_s")
    full = F.coalesce(F.col("_r0"), F.col("_r1"))
    based = F.coalesce(*[F.col(f"_r{i}") for i in range(2, len(tries))]) if with_prefix else F.lit(None)
    rule = F.coalesce(full, based) if with_prefix else full
    prefix = F.col("_parts.prefix")
    is_full = full.isNotNull()

    def new_value(value: Column) -> Column:
        return (
            F.when(is_full, value * full["unit_factor"] + full["unit_offset"])
            .when(rule.isNotNull(), (value * prefix) * rule["unit_factor"] + rule["unit_offset"])
            .otherwise(value * prefix)
        )

    new_unit = F.when(rule.isNotNull(), rule["unit_target"]).otherwise(F.col("_parts.base_unit"))
    eff = F.when(is_full, full["unit_factor"]).otherwise(rule["unit_factor"] * prefix)
    out = with_values(joined, cfg.value_column, new_value).withColumns(
        {
            "_unit_rule_id": rule["rule_id"],
            "_unit_commodity": F.when(rule.isNotNull(), F.col("_c_norm")),
            "_unit_prefix": prefix,
            "_unit_factor_effective": F.when(rule.isNotNull(), eff),
            "_unit_matched": rule.isNotNull(),
        }
    ).withColumn(cfg.unit_column, new_unit)
    keep = [*df.columns, "_unit_raw", "_unit_rule_id", "_unit_commodity", "_unit_prefix",
            "_unit_factor_effective", "_unit_matched"]
    return Conversion(rows=out.select(*keep), columns=list(df.columns))


def unit_match_counts(conv: Conversion) -> DataFrame:
    """Rows matched per (rule, applied commodity, raw unit, prefix), plus one
    row per raw unit for non-empty units without a rule (rule_id NULL)."""
    rows = conv.rows
    matched = rows.filter(F.col("_unit_matched")).groupBy(
        F.col("_unit_rule_id").alias("rule_id"),
        F.col("_unit_commodity").alias("commodity_norm"),
        F.col("_unit_raw").alias("unit_raw"),
        F.col("_unit_prefix").alias("prefix"),
    ).agg(F.first("_unit_factor_effective").alias("effective_factor"), F.sum(figures(rows)).alias("rows"))
    unmatched = rows.filter(~F.col("_unit_matched") & ~is_blank(F.col("_unit_raw"))).groupBy(
        F.col("_unit_raw").alias("unit_raw")
    ).agg(F.first("_unit_prefix").alias("prefix"), F.sum(figures(rows)).alias("rows")).select(
        F.lit(None).cast("long").alias("rule_id"),
        F.lit(None).cast("string").alias("commodity_norm"),
        "unit_raw", "prefix",
        F.lit(None).cast("double").alias("effective_factor"),
        "rows",
    )
    return matched.unionByName(unmatched)


def unit_audit(loaded: DataFrame, counts: DataFrame) -> DataFrame:
    """Unit rules joined to their match counts; commodity_key shows the
    commodity the rule was applied to. Unmatched rules do not appear."""
    matched = counts.filter(F.col("rule_id").isNotNull())
    return matched.join(loaded, "rule_id", "inner").select(
        "rule_id",
        "rule_file",
        F.col("commodity_norm").alias("commodity_key"),
        "unit_source",
        "unit_target",
        "unit_factor",
        "unit_offset",
        F.col("unit_raw").alias("source_unit_raw"),
        F.col("prefix").alias("detected_prefix"),
        F.col("effective_factor").alias("unit_factor_effective"),
        F.col("rows").alias("affected_rows"),
    )


def unmatched_unit_rules(loaded: DataFrame, counts: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Loaded rules that no row used under any commodity, compared on the
    normalized rule key (a fallback rule is used if any commodity used it)."""
    keyed = loaded.join(conform_unit_rules(loaded, cfg).select("rule_id", "commodity_norm", "source_norm"), "rule_id")
    used = counts.filter(F.col("rule_id").isNotNull()).select("rule_id").distinct().join(
        keyed.select("rule_id", F.col("commodity_norm").alias("_c"), F.col("source_norm").alias("_s")), "rule_id"
    ).select("_c", "_s").distinct()
    cond = F.col("commodity_norm").eqNullSafe(F.col("_c")) & F.col("source_norm").eqNullSafe(F.col("_s"))
    return keyed.join(used, cond, "left_anti").select(
        "rule_id", "rule_file", "commodity_key", "unit_source", "unit_target",
        F.lit(0).cast("long").alias("affected_rows"),
    )


def layer_summary(conv: Conversion, layer: DataFrame, name: str, cfg: Config = DEFAULT) -> DataFrame:
    """One row: rows in and out, collapsed, matched and unmatched rows, and
    'pass' if any row matched a rule, else 'warn'."""
    rows = figures(conv.rows)

    def counted(which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, rows)), F.lit(0))

    stats = conv.rows.agg(
        counted(F.lit(True)).alias("rows_in"),
        counted(F.col("_unit_matched")).alias("matched"),
        counted(~F.col("_unit_matched") & ~is_blank(F.col("_unit_raw"))).alias("unmatched"),
    )
    out = layer.agg(F.count(F.lit(1)).alias("rows_out"))
    both = stats.crossJoin(out)
    return both.select(
        F.lit(name).alias("layer"),
        F.col("rows_in").cast("long"),
        F.col("rows_out").cast("long"),
        (F.col("rows_in") - F.col("rows_out")).cast("long").alias("collapsed"),
        F.col("matched").cast("long"),
        F.col("unmatched").cast("long"),
        F.when(F.col("matched") > 0, F.lit("pass")).otherwise(F.lit("warn")).alias("status"),
    )


@dataclass
class StandardizeResult:
    layer: DataFrame
    rows: DataFrame  # the layer, packed if the input was
    conversion: Conversion
    match_counts: DataFrame
    audit: DataFrame
    unmatched_rules: DataFrame
    summary: DataFrame
    merged_rows: DataFrame


def standardize(df: DataFrame, loaded_rules: DataFrame, cfg: Config = DEFAULT, aggregate: bool = True,
                exclude: tuple[str, ...] = (), layer_name: str = "normalize",
                materialize=None) -> StandardizeResult:
    """Convert units, then merge rows equal apart from value by summing.

    ``exclude`` names row-identity columns (such as ``sheet_row``) that are
    dropped before merging. ``df`` may be packed; the layer is long. ``materialize`` (DataFrame -> DataFrame), when
    given, stores the converted rows and the match counts once, so the layer
    and every unit report read them instead of converting again.
    """
    violations = check_unit_rules(conform_unit_rules(loaded_rules, cfg), cfg=cfg)
    if violations.filter(F.col("violation") != "null").limit(1).count():
        warnings.warn("unit rules have violations; the first rule per key is used", stacklevel=2)
    conv = convert_units(df, usable_rules(loaded_rules, cfg), cfg)
    if materialize is not None:
        conv = Conversion(rows=materialize(conv.rows, "converted"), columns=conv.columns)
    converted = conv.layer
    if aggregate and is_packed(converted):
        keys = key_columns(converted, cfg.value_column, exclude)
        alone, repeated = split_repeats(converted, keys)
        merged_rows, merged = rows_in_groups(repeated, keys), summed(repeated.drop(*exclude), keys, cfg.value_column)
        layer = unrolled(alone.drop(*exclude)).unionByName(merged)
        rows = alone.drop(*exclude).unionByName(packed(merged))
    else:
        merged_rows = duplicate_group_rows(converted, cfg.value_column, exclude)
        layer = sum_duplicates(converted, cfg.value_column, exclude) if aggregate else unrolled(converted.drop(*exclude))
        rows = layer
    counts = unit_match_counts(conv)
    if materialize is not None:
        counts = materialize(counts, "unit_match_counts")
    return StandardizeResult(
        layer=layer,
        rows=rows,
        conversion=conv,
        match_counts=counts,
        audit=unit_audit(loaded_rules, counts),
        unmatched_rules=unmatched_unit_rules(loaded_rules, counts, cfg),
        summary=layer_summary(conv, layer, layer_name, cfg),
        merged_rows=merged_rows,
    )
