"""All matches of many rewrite rules with the rows of one layer.

Every rule is matched on the layer's own values, whatever the other rules do. Source
cells (for footnotes: single tokens) are stacked and meet the rules in one broadcast
join on column and key, so the cost does not grow with the number of rule files, and
only matches are shuffled afterwards.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.text import blank_to_null, is_blank, normalize_text
from statharmony.functions.tokens import condition_holds, match_key, match_key_dynamic, merge_tokens
from statharmony.operators import rewrite as W
from statharmony.operators.joins import bounded_broadcast
from statharmony.session import cut_lineage


def _order(cfg: Config) -> Column:
    """Where a candidate stands among those for its cell: footnote rules without a
    condition come first, then token by token in file order; others by
    value_source_raw, value_target_raw and value_target, NULLs last."""
    token = F.col("column_source") == cfg.footnote_column
    texts = [x for c in ("value_source_raw", "value_target_raw", "value_target")
             for x in (F.when(~token, F.col(c).isNull()), F.when(~token, F.col(c)))]
    return F.struct(*[x.alias(f"o{i}") for i, x in enumerate(
        [F.when(token, F.col("value_target_raw").isNotNull()), F.when(token, F.col("pos")), *texts, F.col("rule_order")])])


def source_matches(layer: DataFrame, loaded: DataFrame, row_key: tuple[str, ...], keep: list[Column],
                   cfg: Config = DEFAULT) -> DataFrame:
    """One row per layer row (for footnotes: per token) and rule whose source value
    has the same key; target conditions are not tested yet. Columns: ``row_key``,
    ``keep``, rule_file, column_source, column_target, cond, value, order."""
    rules = loaded.filter(F.col("column_source").isNotNull() & F.col("column_target").isNotNull())
    sources = sorted(r[0] for r in rules.select("column_source").distinct().collect())

    def cells(c: str) -> Column:
        current = F.col(c).cast("string") if c in layer.columns else F.lit(None).cast("string")
        texts = W.token_array(current, cfg) if c == cfg.footnote_column else F.array(current)
        return F.transform(texts, lambda t, i: F.struct(F.lit(c).alias("_source"), i.alias("pos"), match_key(t, c, 1, cfg).alias("_cell_key")))

    empty = F.array().cast("array<struct<_source:string,pos:int,_cell_key:string>>")
    stacked = layer.select(*row_key, *keep, F.inline(F.concat(empty, *[cells(c) for c in sources])))
    keyed = bounded_broadcast(cut_lineage(rules.withColumn(
        "_rule_key", match_key_dynamic(F.col("value_source_raw"), F.col("column_source"), 1, cfg))), W.MAX_RULES)
    hits = stacked.join(keyed, (F.col("_source") == F.col("column_source")) & F.col("_cell_key").eqNullSafe(F.col("_rule_key")))
    kept = [c for c in stacked.columns if c not in ("_source", "pos", "_cell_key")]
    return hits.select(*kept, "rule_file", "column_source", "column_target", F.col("value_target_raw").alias("cond"),
                       blank_to_null(F.col("value_target")).alias("value"), _order(cfg).alias("order"))


def last_candidates(layer: DataFrame, loaded: DataFrame, row_key: tuple[str, ...], cfg: Config = DEFAULT) -> DataFrame:
    """Per row, rule file, source column and plain target column, the value of the
    last matching rule, NULL included. A target that the layer lacks is NULL.
    ``row_key`` tells the rows apart. Only candidates from footnotes, which may come
    from several tokens of a cell, are shuffled."""
    plain = loaded.filter(~F.col("column_target").isin(*cfg.token_columns))
    targets = sorted(r[0] for r in plain.select("column_target").distinct().collect() if r[0] in layer.columns)
    null = F.lit(None).cast("string")
    keys = F.struct(null.alias("_none"), *[match_key(F.col(t).cast("string"), t, 1, cfg).alias(t) for t in targets])

    def target_key(column: Column) -> Column:
        return F.coalesce(*[F.when(column == t, F.col("_keys")[t]) for t in targets], null)

    from_token = F.col("column_source") == cfg.footnote_column
    layer = layer.withColumn("_keys", keys)
    hits = source_matches(layer, plain.filter(from_token), row_key, [F.col("_keys")], cfg)
    holds = F.col("cond").isNull() | target_key(F.col("column_target")).eqNullSafe(
        match_key_dynamic(F.col("cond"), F.col("column_target"), 1, cfg))
    of_tokens = hits.filter(holds).groupBy(*row_key, "rule_file", "column_source", "column_target").agg(
        F.max(F.struct("order", "value")).alias("_last")).withColumn("value", F.col("_last.value"))
    of_cells = _last_of_cells(layer, plain.filter(~from_token), row_key, target_key, cfg)
    names = {"column_source": "source_column", "column_target": "target_column", "value": "selected_value"}
    columns = [*row_key, "rule_file", *names]
    return of_tokens.select(*columns).unionByName(of_cells.select(*columns)).withColumnsRenamed(names)


def _last_of_cells(layer: DataFrame, rules: DataFrame, row_key: tuple[str, ...],
                   target_key: Callable[[Column], Column], cfg: Config) -> DataFrame:
    """The last candidates of rules that read a whole cell; ``layer`` has the targets' keys in ``_keys``. All rules for a source value
    lie in one array, sorted, so that each cell is looked up once and its row stays where it is."""
    rule = F.struct("rule_file", "column_target", _order(cfg).alias("order"), blank_to_null(F.col("value_target")).alias("value"),
                    match_key_dynamic(F.col("value_target_raw"), F.col("column_target"), 1, cfg).alias("cond_key"))
    lookup = rules.filter(F.col("column_target").isNotNull()).withColumn("pos", F.lit(0)).groupBy(
        "column_source", match_key_dynamic(F.col("value_source_raw"), F.col("column_source"), 1, cfg).alias("_rule_key"),
    ).agg(F.array_sort(F.collect_list(rule)).alias("_rules"))
    lookup = cut_lineage(lookup)
    sources = sorted(r[0] for r in lookup.select("column_source").distinct().collect())
    cells = [F.struct(F.lit(c).alias("_source"), match_key(F.col(c).cast("string") if c in layer.columns else F.lit(None).cast("string"), c, 1, cfg)
                      .alias("_cell_key")) for c in sources]
    stacked = layer.select(*row_key, "_keys", F.inline(F.array(*cells) if cells else F.array().cast("array<struct<_source:string,_cell_key:string>>")))
    found = stacked.join(bounded_broadcast(lookup, W.MAX_RULES),
                         (F.col("_source") == F.col("column_source")) & F.col("_cell_key").eqNullSafe(F.col("_rule_key")))
    found = found.withColumn("_rules", F.filter("_rules", lambda r: target_key(r["column_target"]).eqNullSafe(r["cond_key"])))

    def is_last(r: Column, i: Column) -> Column:
        after = F.get("_rules", i + 1)
        return after.isNull() | (after["rule_file"] != r["rule_file"]) | (after["column_target"] != r["column_target"])

    return found.select(*row_key, "column_source", F.inline(F.filter("_rules", is_last)))


def merged_notes(layer: DataFrame, loaded: DataFrame, row_key: tuple[str, ...], cfg: Config = DEFAULT) -> DataFrame:
    """Per row and rule file with a match, the notes after the file's notes rules.

    The source columns of a file take turns, footnotes first. A turn tests its
    conditions on the notes that the one before left, then merges its non-blank
    values into them."""
    notes = cfg.notes_column
    before = F.col(notes) if notes in layer.columns else F.lit(None).cast("string")
    hits = source_matches(layer, loaded.filter(F.col("column_target") == notes), row_key, [before.alias("_notes")], cfg)
    turn = F.struct((F.col("column_source") != cfg.footnote_column).alias("later"), F.col("column_source").alias("source"))
    per_turn = hits.groupBy(*row_key, "rule_file", turn.alias("turn")).agg(
        F.first("_notes").alias("_notes"), F.array_sort(F.collect_list(F.struct("order", "cond", "value"))).alias("rules"))
    per_file = per_turn.groupBy(*row_key, "rule_file").agg(
        F.first("_notes").alias("_notes"), F.array_sort(F.collect_list(F.struct("turn", "rules"))).alias("turns"))

    def key(c: Column) -> Column:
        return normalize_text(c)

    def after(state: Column, turn: Column) -> Column:
        def holds(r: Column) -> Column:
            return (~turn["turn"]["later"] & r["cond"].isNull()) | condition_holds(state["notes"], r["cond"], key(r["cond"]), True, key, cfg)

        chosen = F.filter(turn["rules"], holds)
        values = F.filter(F.transform(chosen, lambda r: r["value"]), lambda v: ~is_blank(v))
        merged = F.when(F.size(values) > 0, merge_tokens(state["notes"], F.array_join(values, cfg.token_joiner), cfg)).otherwise(state["notes"])
        return F.struct(merged.alias("notes"), (state["matched"] | (F.size(chosen) > 0)).alias("matched"))

    start = F.struct(F.col("_notes").alias("notes"), F.lit(False).alias("matched"))
    done = per_file.withColumn("_end", F.aggregate("turns", start, after))
    return done.filter("_end.matched").select(*row_key, "rule_file", F.col("_end.notes").alias(notes))
