"""Rewrite rules and the fixpoint loop on small tables built here."""

from __future__ import annotations

import pytest

from statharmony.operators import fixpoint
from statharmony.operators.fixpoint import run_stage
from tests.rule_helpers import NO_SOURCE, long_df, rules_df

COLS = ["continent", "polity", "commodity", "unit", "notes", "footnotes"]


def run(spark, rows, files, **kw):
    df = long_df(spark, rows, COLS)
    res = run_stage(df, rules_df(spark, files), "clean", **kw)
    return res, [r.asDict() for r in res.layer.collect()]


def test_conditional_rewrite_without_value_source(spark):
    res, out = run(spark, [{"commodity": "Wheat", "unit": "kg"}, {"commodity": "Rice", "unit": "kg"}],
                   {"clean_a.csv": [("commodity", "Wheat", NO_SOURCE, "unit", "kg", "kilogram")]})
    units = {r["commodity"]: r["unit"] for r in out}
    assert units == {"Wheat": "kilogram", "Rice": "kg"}


def test_null_matches_null(spark):
    res, out = run(spark, [{"commodity": None, "unit": None}],
                   {"clean_a.xlsx": [("commodity", None, None, "unit", None, "unknown_unit")]})
    assert out[0]["unit"] == "unknown_unit"
    assert res.audit.collect()[0]["affected_rows"] == 1


def test_blank_target_writes_null(spark):
    _, out = run(spark, [{"commodity": "Wheat", "unit": "kg"}],
                 {"clean_a.xlsx": [("commodity", "Wheat", None, "unit", "kg", "")]})
    assert out[0]["unit"] is None


def test_blank_value_source_erases_source(spark):
    _, out = run(spark, [{"continent": "asia", "commodity": "wheat"}],
                 {"clean_a.xlsx": [("continent", "asia", "", "commodity", "wheat", "asia wheat")]})
    assert out[0]["continent"] is None and out[0]["commodity"] == "asia wheat"


def test_target_wins_on_same_column(spark):
    _, out = run(spark, [{"commodity": "Wheat"}],
                 {"clean_a.xlsx": [("commodity", "Wheat", "Wheat source", "commodity", "Wheat", "Wheat target")]})
    assert out[0]["commodity"] == "Wheat target"


def test_token_replace_and_remove(spark):
    _, out = run(spark, [{"footnotes": "first; second; third", "unit": "x"}],
                 {"clean_a.xlsx": [("footnotes", "second", "2nd", "footnotes", None, None)]})
    assert out[0]["footnotes"] == "2nd; first; third"  # canonical token order after the stage
    _, out = run(spark, [{"footnotes": "keep A; remove me; keep B", "unit": "x"}],
                 {"clean_a.xlsx": [("footnotes", "remove me", None, "footnotes", None, None)]})
    assert out[0]["footnotes"] == "keep A; keep B"


def test_token_driven_update(spark):
    _, out = run(spark, [{"footnotes": "update unit", "unit": "kg"}],
                 {"clean_a.xlsx": [("footnotes", "update unit", None, "unit", None, "kilogram")]})
    assert out[0]["unit"] == "kilogram"
    _, out = run(spark, [{"footnotes": "conditional fn", "unit": "tonnes"}],
                 {"clean_a.xlsx": [("footnotes", "conditional fn", None, "unit", "kg", "kilogram")]})
    assert out[0]["unit"] == "tonnes" and out[0]["footnotes"] == "conditional fn"


def test_token_rule_with_a_blank_result_writes_null(spark):
    _, out = run(spark, [{"footnotes": "no unit; kept", "unit": "kg", "notes": "n"}],
                 {"clean_a.xlsx": [("footnotes", "no unit", None, "unit", "kg", " "), ("footnotes", "kept", "kept", "notes", "__ANY__", None)]})
    assert (out[0]["unit"], out[0]["footnotes"], out[0]["notes"]) == (None, "kept", "n")


def test_token_updates_concatenate_notes(spark):
    _, out = run(spark, [{"footnotes": "fn_note_01; fn_note_02", "notes": "existing note", "unit": "x"}],
                 {"clean_a.xlsx": [("footnotes", "fn_note_01", None, "notes", "__ANY__", "note_01"),
                                   ("footnotes", "fn_note_02", None, "notes", "__ANY__", "note_02")]})
    assert out[0]["notes"] == "existing note; note_01; note_02"


def test_wildcard_notes_merge(spark):
    res, out = run(spark, [{"unit": "kg", "notes": "existing note"}],
                   {"clean_a.xlsx": [("unit", "kg", "kilogram", "notes", "__ANY__", "converted from kg")]})
    assert out[0]["unit"] == "kilogram"
    assert out[0]["notes"] == "converted from kg; existing note"


def test_blank_condition_does_not_match_notes(spark):
    res, out = run(spark, [{"unit": "kg", "notes": "existing note"}],
                   {"clean_a.xlsx": [("unit", "kg", "kilogram", "notes", None, "converted from kg")]})
    assert out[0]["unit"] == "kg"
    assert res.passes == 1


def test_chain_needs_two_passes(spark):
    res, out = run(spark, [{"footnotes": "number", "unit": "quintals"}],
                   {"clean_a.xlsx": [("footnotes", "number", "number", "unit", "quintal", "count"),
                                     ("unit", "quintals", "quintal", "unit", "quintals", "quintal")]})
    assert out[0]["unit"] == "count"
    assert res.passes >= 2


def test_cycle_in_one_file(spark):
    res, out = run(spark, [{"unit": "a"}],
                   {"clean_a.xlsx": [("unit", "a", "b", "unit", "a", "b"), ("unit", "b", "a", "unit", "b", "a")]})
    assert res.stop_reason == "cycle_detected"
    with pytest.raises(RuntimeError):
        run(spark, [{"unit": "a"}],
            {"clean_a.xlsx": [("unit", "a", "b", "unit", "a", "b"), ("unit", "b", "a", "unit", "b", "a")]},
            cycle_policy="abort")


def test_two_files_undo_each_other(spark):
    res, out = run(spark, [{"unit": "a"}],
                   {"clean_a.xlsx": [("unit", "a", "b", "unit", "a", "b")],
                    "clean_b.xlsx": [("unit", "b", "a", "unit", "b", "a")]})
    assert out[0]["unit"] == "a" and res.stop_reason == "converged_zero_change"


def test_pass_cap(spark):
    res, out = run(spark, [{"unit": "quintals"}],
                   {"clean_a.xlsx": [("unit", "quintals", "quintal", "unit", "quintals", "quintal"),
                                     ("unit", "quintal", None, "notes", None, "normalize")]},
                   max_passes=1)
    assert out[0]["unit"] == "quintal" and out[0]["notes"] is None
    assert res.stop_reason == "max_passes_reached"


def test_footnote_only_change_stops_after_one_pass(spark):
    res, out = run(spark, [{"footnotes": "oil", "commodity": "olive: oil", "unit": "x"}],
                   {"clean_a.xlsx": [("footnotes", "oil", "oil", "commodity", "olive", "olive"),
                                     ("footnotes", "oil", None, "commodity", "olive: oil", "olive: oil")]})
    assert out[0]["footnotes"] is None and out[0]["commodity"] == "olive: oil"
    assert res.passes == 1


def test_competing_tokens_give_one_event(spark):
    res, out = run(spark, [{"footnotes": "a; b", "unit": "kg"}],
                   {"clean_a.xlsx": [("footnotes", "a", None, "unit", None, "t"), ("footnotes", "b", None, "unit", None, "g")]})
    events = [(r.column_target, r.candidate_values, r.selected_value) for r in res.overwrite_events.filter("loop = 1").collect()]
    assert out[0]["unit"] == "g" and events == [("unit", "t; g", "g")]


def test_rules_on_numbers(spark):
    df = spark.createDataFrame([("kg", 12.0), ("kg", 0.1), ("t", None)], "unit string, value double")
    rules = rules_df(spark, {"clean_a.xlsx": [("value", "12", "12", "unit", "kg", "dozen"), ("value", "n/a", None, "unit", "t", "bad"),
                                              ("unit", "t", "t", "value", None, "7")]})
    layer = run_stage(df, rules, "clean").layer
    assert dict(layer.dtypes)["value"] == "double"
    assert {(r.unit, r.value) for r in layer.collect()} == {("dozen", 12.0), ("kg", 0.1), ("t", 7.0)}


def test_later_passes_read_only_what_still_changes(spark, monkeypatch):
    steps = {"a": "b", "b": "c", "c": "d", "x": "x"}  # one step a pass; x is matched in each pass and never changes
    units = ["a"] * 3 + ["b", "c", "d", "x", "x", "none"]
    read = {}
    apply = fixpoint.W.apply_rule_file

    def counting(df, rules, rule_file, p, *args, **kw):
        read[p] = sorted(r.unit for r in df.select("unit").collect())
        return apply(df, rules, rule_file, p, *args, **kw)

    monkeypatch.setattr(fixpoint.W, "apply_rule_file", counting)
    res, out = run(spark, [{"unit": u} for u in units], {"clean_a.xlsx": [("polity", "none", NO_SOURCE, "continent", None, "other"), *[("unit", a, NO_SOURCE, "unit", a, b) for a, b in steps.items()]]})
    assert sorted(r["unit"] for r in out) == ["d"] * 6 + ["none", "x", "x"]
    assert read == {1: ["a", "b", "c", "d", "none", "x"], 2: ["b", "c", "d", "d", "none", "x"], 3: ["c", "d"], 4: ["d"]}

    matched, changed = {}, []
    for p in range(1, 5):
        now = [steps.get(u, u) for u in units]
        changed.append(sum(a != b for a, b in zip(units, now)))
        if changed[-1]:
            matched |= {(p, u): units.count(u) for u in set(units) & set(steps)}
        units = now
    assert {(r.loop, r.value_source_raw): r.affected_rows for r in res.audit.collect()} == matched
    assert [r.changed_value_count for r in res.pass_log.collect()] == changed


def test_settled_rows_compete_in_every_pass(spark):
    rules = [("unit", "k", NO_SOURCE, "polity", "p", "q"), ("unit", "k", NO_SOURCE, "polity", "p", "p"),
             *[("commodity", a, NO_SOURCE, "commodity", a, b) for a, b in ("ab", "bc")]]
    res, out = run(spark, [{"unit": "k", "polity": "p"}, {"commodity": "a"}], {"clean_a.xlsx": rules})
    assert res.passes == 3 and {r["polity"] for r in out} == {"q", None}
    again, _ = run(spark, [{"unit": "k", "polity": "p"}] * 2 + [{"commodity": "a"}],
                   {"clean_a.xlsx": [("unit", "k", NO_SOURCE, "polity", "p", "a"), ("unit", "k", NO_SOURCE, "polity", "p", "p"), *rules[2:]]})
    events = {(r.loop, r.candidate_values, r.affected_rows) for r in again.overwrite_events.collect()}
    assert events == {(p, "a; p", 2) for p in (1, 2, 3)}
