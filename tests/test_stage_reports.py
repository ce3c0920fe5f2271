"""Reports of the rule and unit stages: which rules were used, which were not, and what they did."""

from __future__ import annotations

from statharmony.operators import fixpoint, units
from statharmony.operators import rewrite as W
from tests.rule_helpers import long_df, rules_df
from tests.test_units_and_lists import RULES


def test_unit_reports(spark):
    rules = [(1, "u.xlsx", "s", 2, "wheat", "kg", "g", 1000.0, 0.0), (2, "u.xlsx", "s", 3, "rice", "lb", "kg", 0.45, 0.0)]
    loaded = units.load_unit_rules(spark.createDataFrame(rules, RULES))
    rows = [("wheat", "kg", 2.0), ("wheat", "kg", 3.0), ("rice", "box", 1.0), ("rice", None, 1.0)]
    result = units.standardize(spark.createDataFrame(rows, "commodity string, unit string, value double"), loaded)
    assert {tuple(r) for r in result.layer.collect()} == {("wheat", "g", 5000.0), ("rice", "box", 1.0), ("rice", None, 1.0)}
    assert [tuple(r) for r in result.summary.collect()] == [("normalize", 4, 3, 1, 2, 1, "pass")]
    used = result.audit.select("rule_id", "commodity_key", "source_unit_raw", "detected_prefix", "unit_factor_effective", "affected_rows")
    assert [tuple(r) for r in used.collect()] == [(1, "wheat", "kg", 1.0, 1000.0, 2)]
    assert [(r.rule_id, r.affected_rows) for r in result.unmatched_rules.collect()] == [(2, 0)]
    assert sorted(r.value for r in result.merged_rows.collect()) == [2000.0, 3000.0]


def test_catalog_and_unused_rules(spark):
    used, unused = ("commodity", "Wheat", None, "unit", "kg", "g"), ("commodity", "Rye", "", "unit", "kg", "t")
    rules = rules_df(spark, {"clean_a.xlsx": [used, unused, unused, (None, "", None, None, " ", None)], "clean_b.xlsx": [unused]})
    catalog = W.rule_catalog(rules, "clean")
    blank_as_null = (*unused[:2], None, *unused[3:])
    assert {tuple(r) for r in catalog.collect()} == {
        ("clean", "clean_a.xlsx", *used), ("clean", "clean_a.xlsx", *blank_as_null), ("clean", "clean_b.xlsx", *blank_as_null)}
    assert catalog.count() == 3
    result = fixpoint.run_stage(long_df(spark, [{"commodity": "Wheat", "unit": "kg"}], ["commodity", "unit"]), rules.filter("column_source is not null"), "clean")
    left = fixpoint.unmatched_rules(catalog, result.audit).select("rule_file", "value_source_raw", "affected_rows", "loop")
    assert sorted(tuple(r) for r in left.collect()) == [("clean_a.xlsx", "Rye", 0, None), ("clean_b.xlsx", "Rye", 0, None)]
