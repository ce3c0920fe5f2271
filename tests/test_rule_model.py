"""One rule group against a small Python model of its semantics, on generated tables."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from statharmony.operators import rewrite as W
from tests.rule_helpers import NO_SOURCE, long_df, rules_df

# Cell texts: NULL, blank, and a few values that differ in case only.
TEXT = st.sampled_from([None, "", "a", "b", "A"])
RULE = st.tuples(TEXT, TEXT, TEXT, TEXT)  # value_source_raw, value_source, value_target_raw, value_target


def blank_to_null(v):
    return None if v is None or v.strip() == "" else v


def order_key(rule, position):
    vsr, _, vtr, vt = rule
    return ((vsr is None, (vsr or "").encode()), (vtr is None, (vtr or "").encode()),
            (vt is None, (vt or "").encode()), position)


def model(rows, rules, has_value_source, same_column):
    """Exact-text keys (a later pass): NULL matches NULL, the last rule in group order wins."""
    ordered = [r for _, r in sorted(((order_key(r, i), r) for i, r in enumerate(rules)), key=lambda x: x[0])]
    out = []
    for s_val, t_val in rows:
        cur_t = s_val if same_column else t_val
        hits = [r for r in ordered if r[0] == s_val and r[2] == cur_t]
        if not hits:
            out.append((s_val, t_val))
            continue
        last = hits[-1]
        new_s = blank_to_null(last[1]) if has_value_source else s_val
        new_t = blank_to_null(last[3])
        out.append((new_t, new_t) if same_column else (new_s, new_t))
    return out


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(TEXT, TEXT), min_size=1, max_size=5),
       rules=st.lists(RULE, min_size=1, max_size=4),
       has_value_source=st.booleans(), same_column=st.booleans())
def test_group_matches_model(spark, rows, rules, has_value_source, same_column):
    target = "commodity" if same_column else "unit"
    file_rules = [("commodity", vsr, vs if has_value_source else NO_SOURCE, target, vtr, vt)
                  for vsr, vs, vtr, vt in rules]
    loaded = rules_df(spark, {"clean_model.csv": file_rules})
    data = [{"commodity": s, "unit": t, "_pos": str(i)} for i, (s, t) in enumerate(rows)]
    df = long_df(spark, data, ["_pos", "commodity", "unit"])
    group = W.rule_plan(loaded)[0].groups[0]
    out = W.rewrite_group(df, loaded, group, 2, "_g", broadcast=True)
    got = [(r["commodity"], r["unit"]) for r in out.orderBy("_pos").collect()]
    expected = model(rows, rules, has_value_source, same_column)
    if same_column:
        expected = [(a, t) for (a, _), (_, t) in zip(expected, rows)]
    assert got == expected


TOKEN = st.sampled_from(["x", "y", "z", " x ", ""])
CELL = st.one_of(st.none(), st.lists(TOKEN, min_size=0, max_size=3).map(";".join))
TOKEN_RULE = st.tuples(st.sampled_from([None, "x", "y", "z"]), st.sampled_from([None, "", "w", "y"]))


def token_model(cells, rules, has_value_source):
    """Footnote-token rules on exact keys: per token, removal beats replacement and
    the first replacement in file order wins; a blank token is a NULL one; every cell is joined again."""
    out = []
    for cell in cells:
        tokens = [None] if cell is None else [] if cell == "" else [t.strip() or None for t in cell.split(";")]
        kept = []
        for tok in tokens:
            matches = [r for r in rules if r[0] == tok]
            if not matches:
                kept.append(tok)
                continue
            removals = [r for r in matches if not has_value_source or blank_to_null(r[1]) is None]
            if not removals:
                kept.append(matches[0][1])
        survivors = [t for t in kept if t is not None]
        out.append("; ".join(survivors) if survivors else None)
    return out


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(cells=st.lists(CELL, min_size=1, max_size=5), rules=st.lists(TOKEN_RULE, min_size=1, max_size=3),
       has_value_source=st.booleans())
def test_token_rules_match_model(spark, cells, rules, has_value_source):
    file_rules = [("footnotes", vsr, vs if has_value_source else NO_SOURCE, "footnotes", None, None)
                  for vsr, vs in rules]
    loaded = rules_df(spark, {"clean_tokens.csv": file_rules})
    rule_file = W.rule_plan(loaded)[0]
    data = [{"footnotes": c, "_pos": str(i)} for i, c in enumerate(cells)]
    df = long_df(spark, data, ["_pos", "footnotes"]).withColumns({"_n": F.lit(1), "_sid": F.col("_pos")})
    out = W.rewrite_tokens(df, loaded, rule_file, 2, "_t", "_sid", broadcast=True)
    got = [r["footnotes"] for r in out.orderBy("_pos").collect()]
    assert got == token_model(cells, rules, has_value_source)
