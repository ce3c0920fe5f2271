"""Table-driven rewrite rules.

A rule reads ``column_source: value_source_raw > value_source`` and
``column_target: value_target_raw > value_target``. Rules are grouped by
``(column_source, column_target)``; each group becomes a broadcast hash join
of the data against the group's rules, keyed on the source value's match key,
followed by array expressions that test each candidate's target condition and
pick the result. The data is never shuffled for a group.

Every operator here works on a DataFrame with a row weight column ``_n`` (1 for
plain rows), so the same code runs on raw rows or on distinct tuples with
counts. Per-group bookkeeping (changed cells, matched rule ids, competing
candidates) is carried as columns and aggregated once per pass by the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.numbers import to_number
from statharmony.functions.text import WHITESPACE, blank_to_null, is_blank
from statharmony.functions.tokens import condition_holds, match_key, merge_tokens, split_tokens
from statharmony.operators.joins import bounded_broadcast
from statharmony.operators.rule_checks import check_rule_types

RULE_TEXT = (
    "column_source",
    "value_source_raw",
    "value_source",
    "column_target",
    "value_target_raw",
    "value_target",
)

MAX_RULES = 1_000_000


def load_rewrite_rules(rules: DataFrame, stage: str) -> DataFrame:
    """The rule rows of one stage (files named ``<stage>_*``), numbered by
    ``rule_order`` over file name, sheet name and row, bytewise. Texts are kept
    verbatim; ``has_value_source`` is the file's flag (true if any row says so).
    The rule table has a fixed size, so one ordered window over it is cheap."""
    staged = rules.filter(F.col("rule_file").startswith(f"{stage}_"))
    order = Window.orderBy("rule_file", "sheet_name", "rule_row", "rule_id")
    per_file = Window.partitionBy("rule_file")
    return staged.select(
        "rule_id",
        "rule_file",
        F.row_number().over(order).cast("long").alias("rule_order"),
        *RULE_TEXT,
        F.max(F.col("has_value_source").cast("int")).over(per_file).cast("boolean").alias("has_value_source"),
    )


def rule_catalog(loaded: DataFrame, stage: str) -> DataFrame:
    """Distinct non-empty rules of a stage across its files, blanks as NULL."""
    cleaned = loaded.select("rule_file", *[blank_to_null(F.col(c)).alias(c) for c in RULE_TEXT])
    nonempty = F.lit(False)
    for c in RULE_TEXT:
        nonempty = nonempty | F.col(c).isNotNull()
    return cleaned.filter(nonempty).distinct().select(F.lit(stage).alias("stage"), "rule_file", *RULE_TEXT)


@dataclass(frozen=True)
class Group:
    """One rule group of a file: rules sharing source and target columns."""

    rule_file: str
    source: str
    target: str
    has_value_source: bool


@dataclass(frozen=True)
class RuleFile:
    name: str
    has_value_source: bool
    token_targets: tuple[str, ...]
    has_token_rules: bool
    groups: tuple[Group, ...]


def rule_plan(loaded: DataFrame, cfg: Config = DEFAULT) -> list[RuleFile]:
    """The order in which a stage's rules run: files by name; within a file,
    footnote-token rules first, then groups by target column, then source
    column. Only this small plan (one row per file and group) reaches the
    driver; the rules themselves stay in DataFrames."""
    meta = (
        loaded.filter(F.col("column_source").isNotNull() & F.col("column_target").isNotNull())
        .groupBy("rule_file", "column_source", "column_target")
        .agg(F.max(F.col("has_value_source").cast("int")).alias("hvs"))
        .collect()
    )
    files: dict[str, dict] = {}
    for r in meta:
        f = files.setdefault(r["rule_file"], {"hvs": False, "groups": [], "token_targets": set(), "tokens": False})
        f["hvs"] = f["hvs"] or bool(r["hvs"])
        if r["column_source"] == cfg.footnote_column:
            f["tokens"] = True
            if r["column_target"] != cfg.footnote_column:
                f["token_targets"].add(r["column_target"])
        else:
            f["groups"].append((r["column_target"], r["column_source"]))
    plan = []
    for name in sorted(files, key=lambda s: s.encode()):
        f = files[name]
        groups = tuple(
            Group(name, s, t, f["hvs"]) for t, s in sorted(f["groups"], key=lambda p: (p[0].encode(), p[1].encode()))
        )
        plan.append(RuleFile(name, f["hvs"], tuple(sorted(f["token_targets"])), f["tokens"], groups))
    return plan


def referenced_columns(loaded: DataFrame) -> list[str]:
    """Distinct non-NULL column names the rules read or write."""
    rows = (
        loaded.select(F.explode(F.array("column_source", "column_target")).alias("c"))
        .filter(F.col("c").isNotNull())
        .distinct()
        .collect()
    )
    return sorted(r["c"] for r in rows)


def ensure_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add columns that rules name but the data lacks, as NULL text."""
    missing = {c: F.lit(None).cast("string") for c in columns if c not in df.columns}
    return df.withColumns(missing) if missing else df


def number_rules(loaded: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Rules with their texts for numeric ``columns`` written as Spark writes a double,
    so '12' meets 12.0. Rules whose condition is no number there are left out; a new
    value that is no number is NULL."""
    def number(text: str, column: str) -> Column:
        return F.when(F.col(column).isin(*columns), to_number(F.col(text)).cast("string")).otherwise(F.col(text)).alias(text)

    owner = {"value_source_raw": "column_source", "value_source": "column_source",
             "value_target_raw": "column_target", "value_target": "column_target"}
    return loaded.join(check_rule_types(loaded, columns), "rule_id", "left_anti").select(
        *[number(c, owner[c]) if c in owner else F.col(c) for c in loaded.columns])


def _key(c: Column, column: str, pass_index: int, cfg: Config) -> Column:
    return match_key(c, column, pass_index, cfg)


def _candidate_struct(pass_index: int, target: str, cfg: Config) -> Column:
    """Rule fields in group order: value_source_raw, value_target_raw,
    value_target, each bytewise with NULLs last (NULL flags sort first)."""
    return F.struct(
        F.col("value_source_raw").isNull().alias("o1"),
        F.col("value_source_raw").alias("o2"),
        F.col("value_target_raw").isNull().alias("o3"),
        F.col("value_target_raw").alias("o4"),
        F.col("value_target").isNull().alias("o5"),
        F.col("value_target").alias("o6"),
        F.col("rule_order").alias("o7"),
        F.col("rule_id").alias("rule_id"),
        F.col("value_target_raw").alias("cond"),
        _key(F.col("value_target_raw"), target, pass_index, cfg).alias("cond_key"),
        blank_to_null(F.col("value_source")).alias("vs"),
        blank_to_null(F.col("value_target")).alias("vt"),
    )


def group_lookup(rules: DataFrame, group: Group, pass_index: int, cfg: Config = DEFAULT) -> DataFrame:
    """One row per source key with the group's candidate rules in group order."""
    g = rules.filter(
        (F.col("rule_file") == group.rule_file)
        & (F.col("column_source") == group.source)
        & (F.col("column_target") == group.target)
    )
    keyed = g.select(
        _key(F.col("value_source_raw"), group.source, pass_index, cfg).alias("_src_key"),
        _candidate_struct(pass_index, group.target, cfg).alias("r"),
    )
    return keyed.groupBy("_src_key").agg(F.array_sort(F.collect_list("r")).alias("_cands"))


def _null_text() -> Column:
    return F.lit(None).cast("string")


def rules_fit_broadcast(rules: DataFrame) -> bool:
    """Whether a rule table holds at most MAX_RULES rows, so every lookup built
    from it may be broadcast. Checked once per stage instead of per lookup."""
    return rules.limit(MAX_RULES + 1).count() <= MAX_RULES


def _lookup_side(lookup: DataFrame, broadcast: bool | None) -> DataFrame:
    if broadcast is None:
        return bounded_broadcast(lookup, MAX_RULES)
    return F.broadcast(lookup) if broadcast else lookup


def group_candidates(df: DataFrame, rules: DataFrame, group: Group, pass_index: int, name: str,
                     cfg: Config = DEFAULT, broadcast: bool | None = None) -> DataFrame:
    """Add ``name``: the group's rules that match each row, in group order.

    The row's source key is joined to the group's rules (a broadcast of the
    size-checked rule table, NULL equal to NULL), and each candidate's target
    condition is tested on the row's current target value.
    """
    s, t = group.source, group.target
    lookup = _lookup_side(group_lookup(rules, group, pass_index, cfg), broadcast)
    src_key = _key(F.col(s), s, pass_index, cfg)
    joined = df.join(lookup, src_key.eqNullSafe(F.col("_src_key")), "left")
    cands_type = lookup.schema["_cands"].dataType
    return _filter_candidates(joined, list(df.columns), t, pass_index, name, cands_type, cfg)


def _filter_candidates(joined: DataFrame, columns: list[str], t: str, pass_index: int, name: str,
                       cands_type, cfg: Config) -> DataFrame:
    """Keep the candidates in ``_cands`` whose target condition holds on the
    row's current target value; the result replaces ``_cands`` as ``name``."""
    token_target = t in cfg.token_columns
    cur_t = F.col(t)
    has = F.col("_cands").isNotNull()
    # The target's key (and its tokens' keys) once per row, not once per candidate.
    keys = [F.when(has, _key(cur_t, t, pass_index, cfg)).alias("_cur_key")]
    if token_target:
        keys.append(F.when(has, F.transform(split_tokens(cur_t, cfg), lambda x: _key(x, t, pass_index, cfg)))
                    .alias("_tok_keys"))
    keyed = joined.select(*columns, "_cands", *keys)

    def holds(r):
        if not token_target:
            return F.col("_cur_key").eqNullSafe(r["cond_key"])
        return (
            F.when(r["cond"].isNull(), cur_t.isNull())
            .when(r["cond"] == F.lit(cfg.wildcard), F.lit(True))
            .otherwise(F.coalesce(
                (F.col("_cur_key") == r["cond_key"]) | F.array_contains(F.col("_tok_keys"), r["cond_key"]),
                F.lit(False),
            ))
        )

    cands = F.filter(F.coalesce(F.col("_cands"), F.array().cast(cands_type)), holds)
    return keyed.select(*columns, cands.alias(name))


def competition(values: Column, cfg: Config = DEFAULT) -> Column:
    """The candidates for one cell and the one that won, if they differ; else NULL."""
    unique = F.array_distinct(values)
    return F.when(F.size(unique) > 1, F.struct(
        F.size(values).cast("long").alias("candidate_count"),
        F.size(unique).cast("long").alias("unique_candidate_count"),
        F.try_element_at(values, F.lit(-1)).alias("selected_value"),
        F.array_join(values, cfg.token_joiner, "NA").alias("candidate_values"),
    ))


def rewrite_group(df: DataFrame, rules: DataFrame, group: Group, pass_index: int, tag: str,
                  cfg: Config = DEFAULT, broadcast: bool | None = None) -> DataFrame:
    """Apply one rule group to every row.

    A rule matches when the row's source key equals the rule's (NULL equal to
    NULL) and its target condition holds, both on values from before the
    group. With a ``value_source`` column in the file, the source takes the
    winning rule's value_source (blank writes NULL); then the target is
    written, so it wins when both are one column. Plain targets take the last
    candidate, NULL included; concatenated targets (notes) merge the
    non-blank candidates into the existing tokens, existing first.

    Adds ``<tag>_chg`` (changed cells in the row), ``<tag>_m`` (matched rule
    ids) and ``<tag>_ev`` (competing distinct candidates, or NULL).
    """
    s, t = group.source, group.target
    columns = list(df.columns)
    out = group_candidates(df, rules, group, pass_index, "_c", cfg, broadcast)
    cur_t = F.col(t)
    c = F.col("_c")
    matched = F.size(c) > 0
    last = F.try_element_at(c, F.lit(-1))
    new_s = F.when(matched, last["vs"]).otherwise(F.col(s)) if group.has_value_source else F.col(s)
    if t in cfg.concatenate_columns:
        incoming = F.filter(F.transform(c, lambda r: r["vt"]), lambda v: ~is_blank(v))
        base_t = new_s if s == t else cur_t
        new_t = F.when(F.size(incoming) > 0, merge_tokens(base_t, F.array_join(incoming, cfg.token_joiner), cfg)).otherwise(base_t)
    else:
        new_t = F.when(matched, last["vt"]).otherwise(new_s if s == t else cur_t)
    event = F.when(F.lit(t not in cfg.concatenate_columns), competition(F.transform(c, lambda r: r["vt"]), cfg))
    step = out.select(*columns, new_s.alias("_new_s"), new_t.alias("_new_t"), event.alias(f"{tag}_ev"),
                      F.transform(c, lambda r: r["rule_id"]).alias(f"{tag}_m"))
    changed_t = (~F.col("_new_t").eqNullSafe(F.col(t))).cast("int")
    changed_s = F.lit(0) if s == t else (~F.col("_new_s").eqNullSafe(F.col(s))).cast("int")
    written = {t: F.col("_new_t")} if s == t else {s: F.col("_new_s"), t: F.col("_new_t")}
    return step.select(
        *[written[x].alias(x) if x in written else F.col(x) for x in columns],
        (changed_s + changed_t).alias(f"{tag}_chg"), f"{tag}_m", f"{tag}_ev",
    )


def token_array(c: Column, cfg: Config = DEFAULT) -> Column:
    """Tokens of a footnote cell: split on the delimiter and trimmed. A NULL cell
    and a blank token give a NULL token; '' gives none."""
    return F.when(c.isNull(), F.array(_null_text())).when(c == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.transform(split_tokens(c, cfg), lambda x: F.nullif(x, F.lit("")))
    )


def token_lookup(rules: DataFrame, rule_file: str, pass_index: int, cfg: Config = DEFAULT) -> DataFrame:
    """Footnote-token rules of one file, one row per token key, in file order."""
    g = rules.filter((F.col("rule_file") == rule_file) & (F.col("column_source") == cfg.footnote_column))
    r = F.struct(
        F.col("rule_order").alias("o"),
        F.col("rule_id").alias("rule_id"),
        F.col("column_target").alias("target"),
        F.col("value_target_raw").alias("cond"),
        blank_to_null(F.col("value_source")).alias("vs"),
        blank_to_null(F.col("value_target")).alias("vt"),
        F.col("value_target_raw").isNull().alias("uncond"),
    )
    keyed = g.select(_key(F.col("value_source_raw"), cfg.footnote_column, pass_index, cfg).alias("_tok_key"), r.alias("r"))
    return keyed.groupBy("_tok_key").agg(F.array_sort(F.collect_list("r")).alias("_tcands"))


def rewrite_tokens(df: DataFrame, rules: DataFrame, rule_file: RuleFile, pass_index: int, tag: str,
                   id_column: str = "_sid", cfg: Config = DEFAULT, broadcast: bool | None = None) -> DataFrame:
    """Footnote-token rules of one file, then the updates they drive.

    Each footnote cell is split into trimmed tokens. A token matches a rule on
    its key; when the rule targets another column with a non-NULL condition,
    the condition must hold on that column. A match replaces the token with
    value_source, or removes it when that is blank or the file has no
    value_source column; removal beats replacement, and among replacements the
    first in file order wins. Survivors are joined with '; ' in their order
    (none left gives NULL), in cells without a matching token, too.
    Rules targeting another column update it: candidates run unconditional
    first, then conditional, each by token position and file order; plain
    targets take the last, a blank value_target writing NULL, and concatenated
    targets merge the candidates that are not blank.

    Adds the bookkeeping columns of ``<tag>``, and those of ``<tag>_<target>`` with
    the competing values for each plain target.

    Only tokens that match a rule are aggregated and joined back by
    ``id_column``, so untouched rows are not regrouped.
    """
    fn = cfg.footnote_column
    lookup = _lookup_side(token_lookup(rules, rule_file.name, pass_index, cfg), broadcast)
    targets = list(rule_file.token_targets)
    tokens = df.select(
        id_column, "_n", *[F.col(t) for t in targets if t != fn],
        F.posexplode(token_array(F.col(fn), cfg)).alias("_pos", "_tok"),
    )
    hits = tokens.join(lookup, _key(F.col("_tok"), fn, pass_index, cfg).eqNullSafe(F.col("_tok_key")), "inner")

    def holds(r):
        conds = [F.lit(True)]
        for t in targets:
            if t == fn:
                continue
            ok = condition_holds(F.col(t), r["cond"], _key(r["cond"], t, pass_index, cfg), t in cfg.token_columns,
                                 lambda c, t=t: _key(c, t, pass_index, cfg), cfg)
            conds.append(F.when(r["target"] == F.lit(t), r["uncond"] | ok))
        return F.coalesce(*conds[1:], conds[0]) if len(conds) > 1 else conds[0]

    hits = hits.withColumn("_tc", F.filter(F.col("_tcands"), holds)).filter(F.size("_tc") > 0)
    removes = (lambda r: r["vs"].isNull()) if rule_file.has_value_source else (lambda r: F.lit(True))
    removed = F.exists(F.col("_tc"), removes)
    replacement = F.try_element_at(F.filter(F.col("_tc"), lambda r: ~removes(r)), F.lit(1))["vs"]
    changed_text = removed | ~F.coalesce(replacement == F.col("_tok"), F.lit(False))
    act = F.struct(
        F.col("_pos").alias("pos"),
        removed.alias("removed"),
        replacement.alias("replacement"),
    )
    text_rules = F.when(
        removed, F.transform(F.filter(F.col("_tc"), removes), lambda r: r["rule_id"])
    ).when(changed_text, F.array(F.try_element_at(F.filter(F.col("_tc"), lambda r: ~removes(r)), F.lit(1))["rule_id"]))
    updates = F.transform(
        F.filter(F.col("_tc"), lambda r: r["target"] != F.lit(fn)),
        lambda r: F.struct(
            (~r["uncond"]).alias("u"), F.col("_pos").alias("p"), r["o"].alias("o"),
            r["target"].alias("target"), r["cond"].alias("cond"), r["vt"].alias("vt"), r["rule_id"].alias("rule_id"),
        ),
    )
    per_row = hits.groupBy(id_column).agg(
        F.collect_list(act).alias("_acts"),
        F.flatten(F.collect_list(updates)).alias("_upd"),
        F.flatten(F.collect_list(F.coalesce(text_rules, F.array().cast("array<long>")))).alias(f"{tag}_m"),
    )
    out = df.join(per_row, id_column, "left")
    toks = F.transform(token_array(F.col(fn), cfg), lambda x, i: F.struct(i.alias("pos"), x.alias("tok")))

    def rebuilt_token(x):
        a = F.try_element_at(F.filter(F.col("_acts"), lambda a: a["pos"] == x["pos"]), F.lit(1))
        return F.when(a.isNull(), x["tok"]).when(a["removed"], _null_text()).otherwise(a["replacement"])

    survivors = F.filter(F.transform(toks, rebuilt_token), lambda v: ~is_blank(v))
    new_fn = F.when(F.size(survivors) > 0, F.array_join(survivors, cfg.token_joiner))
    out = out.withColumn("_new_fn", new_fn)
    counted = cfg.count_token_rewrites
    chg = (~F.col("_new_fn").eqNullSafe(F.col(fn))).cast("int") if counted else F.lit(0)
    out = out.withColumn(f"{tag}_chg", chg).withColumn(fn, F.col("_new_fn")).drop("_new_fn", "_acts")
    for t in targets:
        if t == fn:
            continue
        cands = F.array_sort(F.filter(F.coalesce(F.col("_upd"), F.array().cast(out.schema["_upd"].dataType)),
                                      lambda u: u["target"] == F.lit(t)))
        if t in cfg.concatenate_columns:
            existing = split_tokens(F.col(t), cfg)
            keep = F.filter(cands, lambda u: ~is_blank(u["vt"]) & ~(
                (u["cond"] == F.lit(cfg.wildcard)) & F.coalesce(F.array_contains(existing, F.btrim(u["vt"], F.lit(WHITESPACE))), F.lit(False))
            ))
            incoming = F.array_join(F.transform(keep, lambda u: u["vt"]), cfg.token_joiner)
            new_t = F.when(F.size(keep) > 0, merge_tokens(F.col(t), incoming, cfg)).otherwise(F.col(t))
        else:
            new_t = F.when(F.size(cands) > 0, F.try_element_at(cands, F.lit(-1))["vt"]).otherwise(F.col(t))
            out = out.withColumns({f"{tag}_{t}_ev": competition(F.transform(cands, lambda u: u["vt"]), cfg),
                                   f"{tag}_{t}_chg": F.lit(0), f"{tag}_{t}_m": F.array().cast("array<long>")})
        out = out.withColumn("_nt", new_t).withColumn(
            f"{tag}_chg", F.col(f"{tag}_chg") + (~F.col("_nt").eqNullSafe(F.col(t))).cast("int")
        ).withColumn(t, F.col("_nt")).drop("_nt")
    out = out.withColumn(f"{tag}_m", F.coalesce(F.col(f"{tag}_m"), F.array().cast("array<long>")))
    return out.withColumn(f"{tag}_ev", F.lit(None).cast(
        "struct<candidate_count:bigint,unique_candidate_count:bigint,selected_value:string,candidate_values:string>"
    )).drop("_upd")


def apply_rule_file(df: DataFrame, rules: DataFrame, rule_file: RuleFile, pass_index: int,
                    id_column: str = "_sid", cfg: Config = DEFAULT,
                    trigger_columns: tuple[str, ...] | None = None,
                    prefix: str = "_f", broadcast: bool | None = None) -> tuple[DataFrame, list[tuple]]:
    """Footnote-token rules first, then each group in target-then-source
    order. ``trigger_columns`` limits the groups to those whose source column
    is listed. Returns the data and, per step, ``(tag, file, source, target)``
    where the tag prefixes its bookkeeping columns (target None for tokens)."""
    tags = []
    out = df
    if rule_file.has_token_rules and (trigger_columns is None or cfg.footnote_column in trigger_columns):
        tag = f"{prefix}_tok"
        out = rewrite_tokens(out, rules, rule_file, pass_index, tag, id_column, cfg, broadcast)
        tags.append((tag, rule_file.name, cfg.footnote_column, None))
        tags += [(f"{tag}_{t}", rule_file.name, cfg.footnote_column, t) for t in rule_file.token_targets
                 if t not in cfg.token_columns]
    for i, g in enumerate(rule_file.groups):
        if trigger_columns is not None and g.source not in trigger_columns:
            continue
        tag = f"{prefix}_g{i}"
        out = rewrite_group(out, rules, g, pass_index, tag, cfg, broadcast)
        tags.append((tag, rule_file.name, g.source, g.target))
    return out, tags
