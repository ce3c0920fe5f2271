"""Series across yearbooks, rule checks before a run, and matches of all rule files, on small made-up tables."""

from __future__ import annotations

import pytest

from statharmony.operators import preflight as PF
from statharmony.operators import rule_matches as M
from statharmony.plans import pipeline as P
from tests.rule_helpers import NO_SOURCE, RULE_SCHEMA, long_df, rules_df

FIGURES = ("polity string, commodity string, variable string, unit string, year string, value double, "
           "yearbook string, document string")


def test_preflight_counts_each_faulty_rule_once(spark):
    texts = [("clean_a", None, "x", None, "unit", None, "y"), ("clean_a", None, "x", None, "unit", "", "y"),
             ("clean_b", "value", "n/a", None, "unit", None, "y"), ("clean_c", "unit", "a", None, "unit", None, "y"), ("other", None, None, None, "unit", None, None)]
    rules = spark.createDataFrame([(i, f, "s", i, *t, True) for i, (f, *t) in enumerate(texts)], RULE_SCHEMA)
    units = spark.createDataFrame([(1, "u", "s", 2, "rice", "kg", "t", 0.001, 0.0), (2, "u", "s", 3, "rice", "t", "Mt", 0.001, 0.0)],
                                  "rule_id long, rule_file string, sheet_name string, rule_row int, commodity_key string, "
                                  "unit_source string, unit_target string, unit_factor double, unit_offset double")
    summary = PF.preflight(rules, units, PF.rule_faults(rules, units))
    assert {tuple(r) for r in summary.collect()} == {("clean", "clean_a", 2, 2, False), ("clean", "clean_b", 1, 1, False),
                                                     ("clean", "clean_c", 1, 0, True), ("standardize", "u", 2, 1, False)}
    with pytest.raises(ValueError, match="clean_a, clean_b"):
        PF.stop_unless_ready(summary, ("clean",))
    PF.stop_unless_ready(summary, ("harmonize",))


def test_last_candidate_wins_even_if_null(spark):
    layer = long_df(spark, [{"id": "1", "commodity": "Wheat", "unit": "kg", "footnotes": "b; a"}, {"id": "2", "commodity": "Rice", "unit": "t"}],
                    ["id", "commodity", "unit", "footnotes"])
    rules = rules_df(spark, {"clean_a": [("commodity", "wheat", None, "unit", "kg", "kilo"), ("commodity", "wheat", None, "unit", "KG", None),
                                         ("commodity", "wheat", None, "code", None, "7"), (None, "wheat", None, "unit", "kg", "no")],
                             "clean_b": [("footnotes", "a", None, "unit", None, "free"), ("footnotes", "b", None, "unit", "kg", "bound"),
                                         ("footnotes", "a", None, "unit", "t", "other")]})
    got = {tuple(r) for r in M.last_candidates(layer, rules, ("id",)).collect()}
    assert got == {("1", "clean_a", "commodity", "unit", "kilo"), ("1", "clean_a", "commodity", "code", "7"),
                   ("1", "clean_b", "footnotes", "unit", "bound")}


def test_rows_stay_in_place_for_rules_on_whole_cells(spark):
    layer = long_df(spark, [{"id": str(k), "unit": "kg" if k % 2 else "t", "polity": None} for k in range(9)], ["id", "unit", "polity"])
    rules = rules_df(spark, {"clean_a": [("unit", "kg", None, "polity", None, "x"), ("unit", "KG", None, "polity", None, "y")]})
    found = M.last_candidates(layer, rules, ("id",))
    # only footnote tokens are grouped; "KG" comes before "kg"
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate") <= 1
    assert {tuple(r) for r in found.collect()} == {(str(k), "clean_a", "unit", "polity", "x") for k in (1, 3, 5, 7)}


def test_notes_merge_turn_by_turn(spark):
    layer = long_df(spark, [{"id": "1", "unit": "kg", "notes": "existing note", "footnotes": "f"}, {"id": "2", "unit": "kg"}, {"id": "3", "unit": "t"}],
                    ["id", "unit", "notes", "footnotes"])
    rules = rules_df(spark, {"clean_a": [("unit", "kg", NO_SOURCE, "notes", "__ANY__", "converted from kg")],
                             "clean_b": [("footnotes", "f", None, "notes", None, "seen"), ("unit", "kg", None, "notes", "seen", "after f"),
                                         ("unit", "kg", None, "notes", None, "")]})
    got = {tuple(r) for r in M.merged_notes(layer, rules, ("id",)).select("id", "rule_file", "notes").collect()}
    assert got == {("1", "clean_a", "existing note; converted from kg"), ("2", "clean_a", "converted from kg"),
                   ("1", "clean_b", "existing note; seen; after f"), ("2", "clean_b", None)}


def test_full_run_refuses_before_the_first_write(spark, tmp_path):
    kept = tmp_path / "kept.txt"
    kept.write_text("earlier run")
    with pytest.raises(FileExistsError):
        P.full_run(spark, "no tables are read", out_dir=str(tmp_path))
    assert [f.name for f in tmp_path.iterdir()] == ["kept.txt"]
