"""Unit conversion, duplicate sums, value lists, layer grouping and checks on small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statharmony.operators import aggregate as A
from statharmony.operators import quality as Q
from statharmony.operators import units as U

RULES = ("rule_id long, rule_file string, sheet_name string, rule_row int, commodity_key string, "
         "unit_source string, unit_target string, unit_factor double, unit_offset double")


def convert(spark, rows, rules, with_prefix=True):
    df = spark.createDataFrame(rows, "commodity string, unit string, value double")
    loaded = U.load_unit_rules(spark.createDataFrame(
        [(i + 1, "units.xlsx", "rules", i + 2, *r) for i, r in enumerate(rules)], RULES))
    conv = U.convert_units(df, U.usable_rules(loaded), with_prefix=with_prefix)
    return conv, sorted((r.commodity, r.unit, round(r.value, 6) if r.value is not None else None)
                        for r in conv.layer.collect())


def test_commodity_rule(spark):
    conv, got = convert(spark, [("Wheat", "kg", 2.0), ("Rice", "kg", 3.0)], [("wheat", "kg", "g", 1000.0, 0.0)])
    assert got == [("Rice", "kg", 3.0), ("Wheat", "g", 2000.0)]
    counts = {r.rule_id: r.rows for r in U.unit_match_counts(conv).collect()}
    assert counts == {1: 1, None: 1}


def test_offset(spark):
    _, got = convert(spark, [("temp_sensor", "celsius", 100.0)], [("temp_sensor", "celsius", "fahrenheit", 1.8, 32.0)])
    assert got == [("temp_sensor", "fahrenheit", 212.0)]


def test_fallback_rule(spark):
    _, got = convert(spark, [("Corn", "kg", 3.0)], [("All Commodity", "kg", "g", 1000.0, 0.0)])
    assert got == [("Corn", "g", 3000.0)]


def test_prefixed_units(spark):
    _, got = convert(spark, [("chicken", "1000 egg", 2.0), ("duck", "1000 egg", 3.0)],
                     [("chicken", "1000 egg", "tonne", 0.0539, 0.0), ("all commodity", "egg", "tonne", 0.00005, 0.0)])
    assert got == [("chicken", "tonne", 0.1078), ("duck", "tonne", 0.15)]


def test_full_prefixed_fallback(spark):
    _, got = convert(spark, [("duck", "1000 egg", 3.0)], [("all commodity", "1000 egg", "tonne", 0.0539, 0.0)])
    assert got == [("duck", "tonne", 0.1617)]


def test_prefix_folded_without_rule(spark):
    _, got = convert(spark, [("goat", "1,000 head", 4.0)], [("all commodity", "kg", "g", 1000.0, 0.0)])
    assert got == [("goat", "head", 4000.0)]


def test_unit_rule_chain_is_a_violation(spark):
    loaded = U.load_unit_rules(spark.createDataFrame(
        [(1, "u.xlsx", "r", 2, "wheat", "kg", "g", 1000.0, 0.0), (2, "u.xlsx", "r", 3, "wheat", "g", "mg", 1000.0, 0.0),
         (3, "u.xlsx", "r", 4, "all commodity", "kg", "g", 1000.0, 0.0),
         (4, "u.xlsx", "r", 5, "all commodity", "g", "mg", 1000.0, 0.0)], RULES))
    bad = {(r.rule_id, r.violation) for r in U.check_unit_rules(U.conform_unit_rules(loaded)).collect()}
    assert bad == {(1, "chain")}


@pytest.mark.parametrize("values,expected", [([10.0, 20.0], 30.0), ([10.0, None], 10.0), ([None, None], None)])
def test_sum_duplicates(spark, values, expected):
    df = spark.createDataFrame([("k", v) for v in values], "key string, value double")
    assert A.sum_duplicates(df).collect()[0].value == expected


def test_duplicate_group_rows(spark):
    df = spark.createDataFrame([("a", None, 1.0), ("a", None, 2.0), ("b", "x", 3.0)], "k string, n string, value double")
    got = sorted(r.value for r in A.duplicate_group_rows(df).collect())
    assert got == [1.0, 2.0]


def test_tables_equal(spark):
    a = spark.createDataFrame([("x", "2020", 1.0), ("x", "2021", 1.0)], "p string, year string, value double")
    assert A.tables_equal(a, a.select("value", "year", "p")).first().equal
    assert not A.tables_equal(a, a.limit(1)).first().equal


def test_check_years(spark):
    df = spark.createDataFrame([(y,) for y in ["1900", "2019-2022", "", None, "1800", "9999", "1800-1850", "2025-2020"]],
                               "year string")
    got = {(r.year, r.finding) for r in Q.check_years(df).collect()}
    assert got == {("1800", "out_of_range"), ("9999", "out_of_range"), ("1800-1850", "out_of_range"),
                   ("2025-2020", "start_after_end")}


def test_check_duplicates_needs_equal_rows(spark):
    cols = "continent string, polity string, unit string, value string, document string"
    df = spark.createDataFrame([("asia", "a", "kg", "1", "d"), ("asia", "a", "kg", "1", "d"),
                                ("asia", "b", "kg", "1", "d"), ("asia", "a", "t", "1", "d")], cols)
    got = Q.check_duplicates(df).collect()
    assert len(got) == 1 and got[0]["count"] == 2 and got[0].polity == "a"


def test_check_mandatory_counts_absent_and_empty(spark):
    df = spark.createDataFrame([("d", "v", 2, "2020", "", "x", None)],
                               "document string, variable string, sheet_row long, year string, continent string, "
                               "polity string, unit string")
    got = {r.column for r in Q.check_mandatory(df).collect()}
    assert got == {"continent", "unit", "footnotes"}


def test_audit_numeric(spark):
    df = spark.createDataFrame([("d", "v", i, "2020", v) for i, v in enumerate(["12", "1.5", "-5", "1.5e+03", "", " 87 ", None])],
                               "document string, variable string, sheet_row long, year string, value string")
    got = sorted(r.value for r in Q.audit_numeric(df).collect())
    assert got == ["", " 87 ", "-5", "1.5e+03"]


@pytest.mark.parametrize("values", [[4.2e-11], [1.23456789e-05], [4.2e-11, 1.23456789e-05]])
def test_small_values_are_summed_without_rounding(spark, values):
    df = spark.createDataFrame([("k", v) for v in values], "key string, value double")
    assert A.sum_duplicates(df).first().value == pytest.approx(sum(values), rel=1e-12, abs=0)


def test_sum_of_many_values(spark):
    df = spark.range(1000).select(F.lit("k").alias("k"), (F.col("id") * 0.1).alias("value"))
    total = A.sum_duplicates(df).first().value
    assert total == pytest.approx(49950.0)


def test_sum_of_huge_values_does_not_overflow(spark):
    df = spark.createDataFrame([("k", 1e40), ("k", 2.5), ("k", None)], "key string, value double")
    assert A.sum_duplicates(df).first().value == pytest.approx(1e40)
