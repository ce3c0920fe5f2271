"""Jobs over the rewrite rule tables, and single rule files applied to the raw layer.

The rule table has a fixed size; the raw layer grows with the corpus. Every
job that touches the raw layer applies rules through broadcast lookups of the
(size-checked) rule table, so the fact rows are never shuffled for a rule.

Jobs that apply "one rule file" take the file and column pair as arguments;
the registered defaults pick them from the rule table itself: the first
``clean_`` file in name order, and its first group in run order.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import normalize_text
from statharmony.functions.tokens import split_tokens
from statharmony.operators import preflight as PF
from statharmony.operators import rewrite as W
from statharmony.operators import rule_matches as M
from statharmony.operators import rule_checks as RC
from statharmony.operators.joins import bounded_broadcast
from statharmony.operators.packed import CELL_COLUMNS, CELLS, figures, is_packed, unrolled
from statharmony.plans import imports as I
from statharmony.session import cut_lineage, run_folder
from statharmony.sources.tables import PLACE, read_table, with_places

STAGES = ("clean", "harmonize")
IDENTITY = ("document", "variable", "sheet_row", "year")


def _rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rewrite_rules")


def loaded_rules(spark: SparkSession, tables_dir: str, stage: str) -> DataFrame:
    """The ordered rule table of one stage."""
    return W.load_rewrite_rules(_rules(spark, tables_dir), stage)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# Rule tables on their own.

# Reference SQL (DuckDB): both stages' rule tables, each numbered in run order.
LOAD_REWRITE_RULES_SQL = """
WITH staged AS (
  SELECT *,
    CASE WHEN starts_with(rule_file, 'clean_') THEN 'clean'
         WHEN starts_with(rule_file, 'harmonize_') THEN 'harmonize' END AS stage
  FROM rewrite_rules
)
SELECT
  rule_id,
  rule_file,
  row_number() OVER (PARTITION BY stage ORDER BY rule_file, sheet_name, rule_row, rule_id) AS rule_order,
  column_source, value_source_raw, value_source, column_target, value_target_raw, value_target,
  bool_or(has_value_source) OVER (PARTITION BY rule_file) AS has_value_source
FROM staged
WHERE stage IS NOT NULL
"""

# Reference SQL (DuckDB): one row per stage rule file.
CONFORM_RULES_SQL = """
SELECT
  rule_file,
  CASE WHEN starts_with(rule_file, 'clean_') THEN 'clean' ELSE 'harmonize' END AS stage,
  bool_or(has_value_source) AS has_value_source,
  count(*) AS rows
FROM rewrite_rules
WHERE starts_with(rule_file, 'clean_') OR starts_with(rule_file, 'harmonize_')
GROUP BY rule_file
"""


def load_rewrite_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The clean and the harmonize rule tables, each numbered from 1 in run order."""
    return _union([loaded_rules(spark, tables_dir, st) for st in STAGES])


def conform_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per stage rule file with its stage, value_source flag and row count."""
    return RC.conform_rules(_rules(spark, tables_dir))


def check_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule rows with NULL or unknown column names, and conflicting rule keys,
    against the raw layer's columns."""
    columns = list(I.load_raw(spark, tables_dir).columns)
    return RC.check_rules(_rules(spark, tables_dir), columns)


def check_rule_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule values on the numeric value column that do not parse as numbers."""
    return RC.check_rule_types(load_rewrite_rules(spark, tables_dir))


def ensure_rule_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stage, the columns its rules name that the raw layer lacks."""
    columns = list(I.load_raw(spark, tables_dir).columns)
    return _union([
        RC.missing_rule_columns(loaded_rules(spark, tables_dir, st), columns, st) for st in STAGES
    ])


def rule_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-empty rules of both stages, blanks as NULL."""
    return _union([W.rule_catalog(loaded_rules(spark, tables_dir, st), st) for st in STAGES])


def match_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Match keys of every distinct rule value, for pass 1 and later passes."""
    return RC.rule_value_keys(_rules(spark, tables_dir))


def condition_match(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Every rule target condition paired with every distinct raw-layer value
    of its column, and whether the condition holds there (pass-1 keys)."""
    raw = I.load_raw(spark, tables_dir)
    return condition_pairs(_rules(spark, tables_dir), raw, cfg)


def condition_pairs(rules: DataFrame, layer: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Pairs of (column, condition) from the rules and distinct layer values of
    that column, with ``matched``.

    Keys are computed once per distinct value and once per condition (the
    pass-1 key: normalize_text, or the exact text for exact-key columns).
    The condition side is the fixed-size rule table, broadcast after a size
    check; the layer side is reduced to distinct values per column first, so
    the pairing is an equi-join on the column name against a small table.
    """
    conds = (
        rules.select(F.col("column_target").alias("column"), F.col("value_target_raw").alias("condition"))
        .filter(F.col("column").isin(*layer.columns))
        .distinct()
    )
    columns = sorted(r["column"] for r in conds.select("column").distinct().collect())
    if not columns:
        return layer.sparkSession.createDataFrame(
            [], "column string, condition string, current string, matched boolean"
        )
    exact = F.col("column").isin(*cfg.exact_key_columns)
    token = F.col("column").isin(*cfg.token_columns)

    def key(c):
        return F.when(exact, c).otherwise(normalize_text(c))

    stacked = layer.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("current")) for c in columns
    ]))).distinct()
    values = stacked.withColumn("_cur_key", key(F.col("current"))).withColumn(
        "_tok_keys",
        F.when(token, F.transform(split_tokens(F.col("current"), cfg), lambda t: normalize_text(t))),
    )
    conds = conds.withColumn("_cond_key", key(F.col("condition")))
    pairs = values.join(bounded_broadcast(conds, W.MAX_RULES), "column")
    on_tokens = (
        F.when(F.col("condition").isNull(), F.col("current").isNull())
        .when(F.col("condition") == F.lit(cfg.wildcard), F.lit(True))
        .otherwise(F.coalesce(
            (F.col("_cur_key") == F.col("_cond_key")) | F.array_contains(F.col("_tok_keys"), F.col("_cond_key")),
            F.lit(False),
        ))
    )
    plain = F.col("_cur_key").eqNullSafe(F.col("_cond_key"))
    matched = F.when(token, on_tokens).otherwise(plain)
    return pairs.select("column", "condition", "current", matched.alias("matched"))


# One rule file applied to the raw layer (pass 1).

def _pick_file(plan: list[W.RuleFile], rule_file: str | None, want=None) -> W.RuleFile:
    for rf in plan:
        if (rule_file is None or rf.name == rule_file) and (want is None or want(rf)):
            return rf
    raise ValueError(f"no rule file matches {rule_file or 'the request'}")


def _rule_rows(spark: SparkSession, tables_dir: str, rules: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """The raw layer as rules meet it: packed, so that they are looked up once for all years of
    a table row, but long if they name a year or a value. With a row id ``_sid`` and the
    number ``_n`` of figures."""
    rows = with_places(I.saved_rows(spark, tables_dir, cfg)).withColumnRenamed(PLACE, "_sid")
    if set(W.referenced_columns(rules)) & set(CELL_COLUMNS):
        rows = unrolled(rows).withColumn("_sid", F.struct("_sid", "year"))
    return rows.withColumn("_n", figures(rows).cast("long"))


def _for_each_year(rows: DataFrame, matches: Callable[[DataFrame, tuple[str, ...]], DataFrame]) -> DataFrame:
    """``matches`` of ``rows`` and their key, with one row for each year of a matching row."""
    years = F.transform(CELLS, lambda c: c["year"]) if is_packed(rows) else F.array("year")
    found = matches(rows.withColumn("_years", years), ("_sid", *IDENTITY[:3], "_years"))
    return found.select(*IDENTITY[:3], F.explode("_years").alias("year"), *[c for c in found.columns if c not in ("_sid", "_years", *IDENTITY)])


def conditional_rewrite(spark: SparkSession, tables_dir: str, rule_file: str | None = None,
                        pair: tuple[str, str] | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """One column-pair group of one clean rule file applied to every raw row:
    the source and target values afterwards and the winning rule (NULL when
    no rule matched)."""
    loaded = loaded_rules(spark, tables_dir, "clean")
    rf = _pick_file(W.rule_plan(loaded, cfg), rule_file, lambda f: bool(f.groups))
    group = next(g for g in rf.groups if pair is None or (g.source, g.target) == tuple(pair))
    raw = W.ensure_columns(_rule_rows(spark, tables_dir, loaded, cfg), [group.source, group.target])
    out = unrolled(W.rewrite_group(raw, loaded, group, 1, "_g", cfg))
    return out.select(
        *IDENTITY,
        F.col(group.source).alias("source_value"),
        F.col(group.target).alias("target_value"),
        F.try_element_at(F.col("_g_m"), F.lit(-1)).alias("rule_id"),
    )


def last_rule_wins(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """For each raw row, rule file, source column and plain target column, the value
    of the last matching rule, NULL included. Every pair of columns works alone on
    the raw layer's own values."""
    rules = load_rewrite_rules(spark, tables_dir)
    return _for_each_year(_rule_rows(spark, tables_dir, rules, cfg), lambda rows, key: M.last_candidates(rows, rules, key, cfg))


def concatenate_updates(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """For each raw row and rule file whose notes rules match it, the merged notes:
    the existing tokens, then the values of the matching rules."""
    rules = load_rewrite_rules(spark, tables_dir)
    return _for_each_year(_rule_rows(spark, tables_dir, rules, cfg), lambda rows, key: M.merged_notes(rows, rules, key, cfg))


def rule_preflight(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per rule file of each stage, whether it may be applied. Writes the faulty
    rules with their faults to ``rule_faults`` in a new run folder."""
    rules, units = _rules(spark, tables_dir), read_table(spark, tables_dir, "unit_rules")
    path = f"{run_folder(spark, 'preflight')}/rule_faults"
    PF.rule_faults(rules, units, cfg).write.parquet(path)
    return PF.preflight(rules, units, spark.read.parquet(path), cfg)


def rewrite_tokens(spark: SparkSession, tables_dir: str, cfg: Config = DEFAULT) -> DataFrame:
    """Footnotes of every raw row after the footnote-token rules of all stage
    files, in name order. Conditions on other columns see the raw layer's values."""
    steps = [(loaded, rf) for loaded in (loaded_rules(spark, tables_dir, stage) for stage in STAGES)
             for rf in W.rule_plan(loaded, cfg) if rf.has_token_rules]
    targets = sorted({t for _, rf in steps for t in rf.token_targets} - {cfg.footnote_column})
    rules = load_rewrite_rules(spark, tables_dir)
    raw = W.ensure_columns(_rule_rows(spark, tables_dir, rules, cfg), [*targets, cfg.footnote_column])
    place = [c for c in (*IDENTITY, CELLS) if c in raw.columns]
    df = cut_lineage(raw.select("_sid", "_n", *place, cfg.footnote_column, *[c for c in targets if c not in place]))
    columns = df.columns
    for loaded, rf in sorted(steps, key=lambda s: s[1].name):
        before = [t for t in rf.token_targets if t != cfg.footnote_column]
        kept = df.select(*columns, *[F.col(t).alias(f"_raw_{t}") for t in before])
        out = W.rewrite_tokens(kept, loaded, rf, 1, "_t", "_sid", cfg)
        df = out.select(*[F.col(f"_raw_{c}").alias(c) if c in before else F.col(c) for c in columns])
    return unrolled(df).select(*IDENTITY, cfg.footnote_column)


def token_driven_update(spark: SparkSession, tables_dir: str, rule_file: str | None = None,
                        cfg: Config = DEFAULT) -> DataFrame:
    """Cells of other columns that matched footnote tokens changed, with the
    value before and after, for one rule file."""
    loaded = loaded_rules(spark, tables_dir, "clean")
    rf = _pick_file(W.rule_plan(loaded, cfg), rule_file, lambda f: bool(f.token_targets))
    targets = [t for t in rf.token_targets if t != cfg.footnote_column]
    raw = W.ensure_columns(_rule_rows(spark, tables_dir, loaded, cfg), [*targets, cfg.footnote_column])
    raw = raw.withColumns({f"_before_{t}": F.col(t) for t in targets})
    out = W.rewrite_tokens(raw, loaded, rf, 1, "_t", "_sid", cfg)
    changes = F.array(*[
        F.struct(F.lit(t).alias("column"), F.col(f"_before_{t}").alias("before"), F.col(t).alias("after"))
        for t in targets
    ])
    changed = out.withColumn("_changes", F.filter(changes, lambda c: ~c["before"].eqNullSafe(c["after"]))).filter(F.size("_changes") > 0)
    return unrolled(changed).select(*IDENTITY, F.inline("_changes"))


def apply_rule_file(spark: SparkSession, tables_dir: str, rule_file: str | None = None,
                    cfg: Config = DEFAULT) -> DataFrame:
    """The raw layer after one clean rule file: footnote-token rules, then each
    column-pair group in target-then-source order (pass 1)."""
    loaded = loaded_rules(spark, tables_dir, "clean")
    rf = _pick_file(W.rule_plan(loaded, cfg), rule_file)
    raw = _rule_rows(spark, tables_dir, loaded, cfg)
    cols = sorted({c for g in rf.groups for c in (g.source, g.target)} | set(rf.token_targets)
                  | ({cfg.footnote_column} if rf.has_token_rules else set()))
    df = W.ensure_columns(raw, cols)
    out, _ = W.apply_rule_file(df, loaded, rf, 1, "_sid", cfg)
    keep = [c for c in df.columns if c not in ("_n", "_sid")]
    return unrolled(out.select(*keep))

