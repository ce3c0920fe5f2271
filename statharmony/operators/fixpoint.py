"""Running a stage's rewrite rule files until the table stops changing.

The loop does not iterate over the fact table. It runs on the distinct tuples
of the columns the rules read or write (plus the token columns), each with its
row count ``_n`` and its original values; every pass is checkpointed to the
shared checkpoint folder, and one aggregate per pass returns the change counts
and a fingerprint of the whole state to the driver. From the second pass on, all
passes apply the same rules to exact keys, so a tuple that a pass leaves as it was
stays so for good: later passes read only the tuples that still change, and
count for the settled ones what their last pass counted. At the end the changed
tuples are joined back to the fact table once, NULL-safely.

Stop conditions after pass p, first match wins: multi-pass off
(``single_pass_completed``); no counted change, or the state equals the one
after pass p-1 (``converged_zero_change``); the state equals an earlier one,
the input included (``cycle_detected``, a warning or an error by policy); p is
the cap (``max_passes_reached``).
"""

from __future__ import annotations

import warnings
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from statharmony.config import DEFAULT, Config
from statharmony.functions.tokens import canonical_tokens
from statharmony.operators import rewrite as W
from statharmony.operators.joins import bounded_broadcast
from statharmony.operators.packed import CELL_COLUMNS, figures, unrolled
from statharmony.session import cut_lineage

FINGERPRINT_TYPE = "decimal(38,0)"

# Changed tuples broadcast back to the fact rows at most this many (about 50 MB, which the
# driver holds, too); beyond it the join back shuffles the rows, packed if they came so
# (adaptive execution splits a hot tuple's partition).
MAX_BROADCAST_TUPLES = 100_000


def _all_null(df: DataFrame, column: str):
    if column not in df.columns:
        return F.lit(True)
    return F.count(F.col(column)) == 0


def drop_footnotes_decision(entry: DataFrame, end: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """One row: whether a stage drops the footnotes column, which it does when
    the column is NULL in every row at the end and was absent or NULL in every
    row on entry."""
    col = cfg.footnote_column
    at_end = end.agg(_all_null(end, col).alias("end_empty"))
    on_entry = entry.agg(_all_null(entry, col).alias("entry_empty"))
    return at_end.crossJoin(on_entry).select((F.col("end_empty") & F.col("entry_empty")).alias("drop"))


def _hash_cols(cols: list[str]) -> list[Column]:
    out = []
    for c in cols:
        out += [F.col(c).isNull(), F.col(c)]
    return out


def fingerprint(columns: list[str]) -> Column:
    """Order-free fingerprint of a table: the decimal sum of a 64-bit hash of
    each row (identity and values, with NULL flags so NULL and '' differ)."""
    return F.sum(F.xxhash64(*_hash_cols(columns)).cast(FINGERPRINT_TYPE))


@dataclass
class StageResult:
    layer: DataFrame
    pass_log: DataFrame
    audit: DataFrame
    overwrite_events: DataFrame
    stop_reason: str
    passes: int
    origin_layer: DataFrame  # layer rows with their values on stage entry (``_entry_<col>``)
    state_columns: list[str]
    fingerprints: list  # table fingerprint after each pass; index 0 is the input


def _orig(c: str) -> str:
    return f"_o_{c}"


@dataclass
class Pass:
    """Tuples that a pass read, as it left them. ``_still`` marks those that it did not change for good."""

    index: int
    state: DataFrame
    counted: int
    matched: int
    event_rows: int
    repeated: int | None
    changing: list[int]  # steps that changed a cell of any tuple, settled ones included


def run_passes(state: DataFrame, rules: DataFrame, plan: list[W.RuleFile], state_cols: list[str], max_passes: int, multi_pass: bool,
               small_rules: bool, cfg: Config) -> tuple[list[Pass], list[tuple], list[int], str]:
    """All passes over ``state``, their steps, the table's fingerprints and why the last pass was the last."""
    ident = [_orig(c) for c in state_cols]
    now = F.xxhash64(*_hash_cols(state_cols))
    fps = [int(state.agg(fingerprint(ident + state_cols)).first()[0] or 0)]
    settled: dict[str, int] = {}  # what each further pass counts for the settled tuples
    passes: list[Pass] = []
    for p in range(1, max_passes + 1):
        cur, steps = state.withColumn("_before", now), []
        for fi, rf in enumerate(plan):
            cur, tags = W.apply_rule_file(cur, rules, rf, p, "_sid", cfg, prefix=f"_f{fi}", broadcast=small_rules)
            steps += tags
            # Cut lineage after every file: the tuple table is small, while a plan
            # that grows with every group makes each further step slower to plan.
            cur = cut_lineage(cur)
        cur = cur.withColumn("_still", (F.col("_before") == now) if p > 1 else F.lit(False))
        sums = {"fp": fingerprint(ident + state_cols)}
        for tag, *_ in steps:
            sums[f"{tag}_chg"] = F.sum(F.col("_n") * F.col(f"{tag}_chg"))
            sums[f"{tag}_mc"] = F.sum(F.col("_n") * F.size(f"{tag}_m"))
            sums[f"{tag}_ec"] = F.sum(F.when(F.col(f"{tag}_ev").isNotNull(), F.col("_n")))
        found = {r["_still"]: r for r in cur.groupBy("_still").agg(*[v.alias(k) for k, v in sums.items()]).collect()}
        settled = {k: settled.get(k, 0) + (int(found[True][k] or 0) if True in found else 0) for k in sums}
        stats = {k: settled[k] + (int(found[False][k] or 0) if False in found else 0) for k in sums}
        counted, matched, event_rows = (sum(stats[f"{tag}_{kind}"] for tag, *_ in steps) for kind in ("chg", "mc", "ec"))
        repeated = next((i for i, fp in enumerate(fps) if fp == stats["fp"]), None)
        fps.append(stats["fp"])
        passes.append(Pass(p, cur, counted, matched, event_rows, repeated,
                           [k for k, (tag, _, _, target) in enumerate(steps) if target is None or stats[f"{tag}_chg"] > 0]))
        if not multi_pass:
            return passes, steps, fps, "single_pass_completed"
        if counted == 0 or repeated == p - 1:
            return passes, steps, fps, "converged_zero_change"
        if repeated is not None:
            return passes, steps, fps, "cycle_detected"
        state = cur.filter(~F.col("_still")).select(*ident, *state_cols, "_n", "_sid")
    return passes, steps, fps, "max_passes_reached"


def in_later_passes(rows: DataFrame, of: Pass, last: int) -> DataFrame:
    """``rows`` of a pass with the ``loop`` they count in: settled tuples count in every later pass, too."""
    return rows.withColumn("loop", F.explode(F.sequence(F.lit(of.index), F.when(F.col("_still"), last).otherwise(of.index))))


def matched_rules(passes: list[Pass], steps: list[tuple]) -> DataFrame:
    """Rows that each rule matched in each pass, in steps that changed a cell there."""
    def numbered(step: int, rule_ids: str) -> Column:
        return F.transform(rule_ids, lambda r: F.struct(F.lit(step).alias("step"), r.alias("rule_id")))

    last = passes[-1].index
    parts = []
    for done in passes:
        rules = [numbered(k, f"{tag}_m") for k, (tag, *_) in enumerate(steps)]
        rows = done.state.select("_still", "_n", F.inline(F.flatten(F.array(*rules))))
        rows = rows.groupBy("_still", "step", "rule_id").agg(F.sum("_n").alias("affected_rows"))
        parts.append(in_later_passes(rows, done, last))
    changing = parts[0].sparkSession.createDataFrame([(done.index, k) for done in passes for k in done.changing], "loop int, step int")
    matched = reduce(lambda a, b: a.unionByName(b), parts).join(F.broadcast(changing), ["loop", "step"], "left_semi")
    return matched.groupBy("rule_id", "loop").agg(F.sum("affected_rows").alias("affected_rows"))


def competing_rules(passes: list[Pass], steps: list[tuple], stage: str, ident: list[str]) -> DataFrame:
    """One row for each tuple, pass and cell for which several rules competed."""
    parts = []
    for done in passes:
        cells = F.array(*[F.struct(F.lit(rule_file).alias("rule_file_identifier"), F.lit(source).alias("column_source"),
                                   F.lit(target).alias("column_target"), F.col(f"{tag}_ev").alias("ev"))
                          for tag, rule_file, source, target in steps if target is not None])
        rows = done.state.select("_still", *ident, F.col("_n").alias("affected_rows"), F.inline(F.filter(cells, lambda c: c["ev"].isNotNull())))
        parts.append(in_later_passes(rows, done, passes[-1].index))
    return reduce(lambda a, b: a.unionByName(b), parts).select(
        F.lit(stage).alias("execution_stage"), "rule_file_identifier", "column_source", "column_target", "loop", *ident, "affected_rows", "ev.*")


def run_stage(df: DataFrame, loaded: DataFrame, stage: str, cfg: Config = DEFAULT,
              max_passes: int | None = None, multi_pass: bool | None = None,
              cycle_policy: str | None = None) -> StageResult:
    """Apply a stage's rule files (``load_rewrite_rules`` output) until stable. The layers of
    a packed ``df`` are packed, unless a rule reads or writes a year or a value."""
    spark = df.sparkSession
    max_passes = cfg.max_passes if max_passes is None else max_passes
    multi_pass = cfg.multi_pass if multi_pass is None else multi_pass
    cycle_policy = cfg.cycle_policy if cycle_policy is None else cycle_policy
    # The rule table is small and read by every lookup of every pass: materialize it once.
    loaded = cut_lineage(loaded)
    plan = W.rule_plan(loaded, cfg)
    refs = W.referenced_columns(loaded)
    df = unrolled(df) if set(refs) & set(CELL_COLUMNS) else df
    fn_present_on_entry = cfg.footnote_column in df.columns
    data = W.ensure_columns(df, refs + [c for c in cfg.token_columns])
    state_cols = [c for c in data.columns if c in set(refs) | set(cfg.token_columns)]
    # Rules compare and write text; numeric columns are text inside the loop.
    numbers = {f.name: f.dataType for f in data.schema if f.name in state_cols and isinstance(f.dataType, NumericType)}
    applied = cut_lineage(W.number_rules(loaded, tuple(numbers))) if numbers else loaded
    data = data.withColumns({c: F.col(c).cast("double").cast("string") for c in numbers}) if numbers else data
    tuples = data.groupBy(*state_cols).agg(F.sum(figures(data)).alias("_n"))
    state = tuples.select(
        *[F.col(c).alias(_orig(c)) for c in state_cols], *state_cols, "_n",
    ).withColumn("_sid", F.monotonically_increasing_id())
    ident = [_orig(c) for c in state_cols]
    passes, steps, fps, stop_reason = run_passes(cut_lineage(state), applied, plan, state_cols, max_passes, multi_pass,
                                                 W.rules_fit_broadcast(loaded), cfg)
    last = passes[-1]
    if stop_reason == "cycle_detected":
        if cycle_policy == "abort":
            raise RuntimeError(f"{stage}: the table after pass {last.index} repeats the state after pass {last.repeated}")
        warnings.warn(f"{stage}: cycle detected after pass {last.index}; keeping this state", stacklevel=2)
    if stop_reason == "max_passes_reached":
        warnings.warn(f"{stage}: stopped at the pass cap of {max_passes}", stacklevel=2)
    ended = [done.state.filter("_still") for done in passes[:-1] if done.index > 1] + [last.state]
    state = reduce(lambda a, b: a.unionByName(b), [d.select(*ident, *state_cols) for d in ended])
    final_tokens = {c: canonical_tokens(F.col(c), cfg) for c in cfg.token_columns if c in state_cols}
    state = state.withColumns(final_tokens)
    changed = reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(_orig(c))) for c in state_cols])
    mapping = state.filter(changed).select(
        *ident, *[F.col(c).alias(f"_v_{c}") for c in state_cols], F.lit(True).alias("_hit")
    )
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(_orig(c))) for c in state_cols])
    # The mapping has one row per changed distinct tuple, not per fact row: when
    # it is small enough it is broadcast and the fact table is not shuffled.
    mapping = bounded_broadcast(cut_lineage(mapping), MAX_BROADCAST_TUPLES)
    joined = data.join(mapping, cond, "left").withColumn("_hit", F.coalesce(F.col("_hit"), F.lit(False)))
    ends = {c: F.when(F.col("_hit"), F.col(f"_v_{c}")).otherwise(final_tokens.get(c, F.col(c))) for c in state_cols}
    ends |= {c: ends[c].cast(kind) for c, kind in numbers.items()}
    origin = joined.select(
        *[ends[c].alias(c) if c in ends else F.col(c) for c in data.columns],
        *[F.col(c).alias(f"_entry_{c}") for c in state_cols],
    )
    drop_fn = False
    if cfg.footnote_column in state_cols:
        flags = state.agg(
            (F.count(cfg.footnote_column) == 0).alias("end_empty"),
            (F.count(_orig(cfg.footnote_column)) == 0).alias("entry_empty"),
        ).collect()[0]
        drop_fn = bool(flags["end_empty"]) and (not fn_present_on_entry or bool(flags["entry_empty"]))
    out_cols = [c for c in data.columns if not (drop_fn and c == cfg.footnote_column)]
    layer = origin.select(*out_cols)
    pass_log = spark.createDataFrame(
        [(d.index, d.counted, d.matched, 0, d.event_rows, d.repeated, stop_reason if d is last else None) for d in passes],
        "pass_index int, changed_value_count long, matched_count long, audit_rows long, "
        "overwrite_event_rows long, repeated_state_pass int, stop_reason string",
    ).withColumn("stage", F.lit(stage))
    audit = _rule_audit(spark, matched_rules(passes, steps) if steps else None, loaded, stage)
    pass_log = pass_log.join(
        audit.groupBy(F.col("loop").alias("pass_index")).agg(F.count(F.lit(1)).alias("_ar")), "pass_index", "left"
    ).withColumn("audit_rows", F.coalesce(F.col("_ar"), F.lit(0)).cast("long")).drop("_ar")
    if any(target is not None for *_, target in steps):
        ev = competing_rules(passes, steps, stage, ident)
    else:
        ev_schema = (
            "execution_stage string, rule_file_identifier string, column_source string, column_target string, "
            "loop int, affected_rows long, candidate_count long, unique_candidate_count long, selected_value string, "
            "candidate_values string"
        )
        empty = spark.createDataFrame([], ev_schema)
        ev = empty.crossJoin(state.select(*ident).limit(0)) if ident else empty
    return StageResult(layer, pass_log.orderBy("pass_index"), audit, ev, stop_reason, last.index, origin, state_cols, fps)


def _rule_audit(spark, per_rule: DataFrame | None, loaded: DataFrame, stage: str) -> DataFrame:
    """Matched rows per rule and pass, with the rule's texts."""
    if per_rule is None:
        per_rule = spark.createDataFrame([], "rule_id long, affected_rows long, loop int")
    return per_rule.join(loaded, "rule_id").select(
        F.lit(stage).alias("execution_stage"),
        F.col("rule_file").alias("rule_file_identifier"),
        "rule_id",
        "column_source",
        "value_source_raw",
        F.when(F.col("has_value_source"), W.blank_to_null(F.col("value_source"))).alias("value_source_result"),
        "column_target",
        "value_target_raw",
        W.blank_to_null(F.col("value_target")).alias("value_target_result"),
        F.col("affected_rows").cast("long"),
        F.col("loop").cast("int"),
    )


def unmatched_rules(catalog: DataFrame, audit: DataFrame) -> DataFrame:
    """Catalog rules that never appear in the stage's audit, compared by file
    and four-part key, NULL-safely; affected_rows 0 and loop NULL."""
    keys = ["column_source", "value_source_raw", "column_target", "value_target_raw"]
    used = audit.select(F.col("rule_file_identifier").alias("_f"), *[F.col(k).alias(f"_a_{k}") for k in keys]).distinct()
    cond = F.col("rule_file").eqNullSafe(F.col("_f"))
    for k in keys:
        cond = cond & W.blank_to_null(F.col(k)).eqNullSafe(W.blank_to_null(F.col(f"_a_{k}")))
    return catalog.join(used, cond, "left_anti").select(
        "stage", "rule_file", *W.RULE_TEXT,
        F.lit(0).cast("long").alias("affected_rows"), F.lit(None).cast("int").alias("loop"),
    )


def state_history(stage: str, fingerprints: list, spark) -> DataFrame:
    """The per-pass fingerprints of a stage as a table (pass 0 is the input)."""
    rows = [(stage, i, str(fp)) for i, fp in enumerate(fingerprints)]
    return spark.createDataFrame(rows, "stage string, pass_index int, fingerprint string")


def detect_cycles(history: DataFrame) -> DataFrame:
    """For each pass, the earliest earlier pass of the same stage whose whole
    table had the same fingerprint (NULL when there is none)."""
    earlier = Window.partitionBy("stage", "fingerprint").orderBy("pass_index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return history.withColumn("repeated_state_pass", F.min("pass_index").over(earlier))
