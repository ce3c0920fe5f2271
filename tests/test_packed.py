"""Packed tables give the same rows as long ones, and shuffle fewer."""

import pytest
from pyspark.sql import functions as F
from rule_helpers import rules_df

from statharmony.operators import aggregate, fixpoint, packed, quality, units

LONG = "polity string, commodity string, unit string, year string, value double, notes string, footnotes string, document string, sheet_row long"


@pytest.fixture()
def long(spark):
    rows = [("France", "wheat", unit, str(1950 + y), None if y == 3 else float(r * y), None, note, "a.xlsx", r)
            for r, (unit, note) in enumerate([("1000 kg", "x; y"), ("1000 kg", "x; y"), ("kg", None), ("t", "b; a")]) for y in range(5)]
    return spark.createDataFrame(rows, LONG)


def rows_of(df):
    return sorted(df.select(*sorted(df.columns)).collect(), key=str)


def test_unrolled_gives_the_long_table_back(long):
    assert rows_of(packed.unrolled(packed.packed(long))) == rows_of(long)


def test_groups_of_a_packed_table(spark, long, tmp_path):
    packed.packed(long).write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    for group in (aggregate.sum_duplicates, aggregate.duplicate_group_rows):
        got = group(table, exclude=("sheet_row",))
        assert rows_of(got) == rows_of(group(long, exclude=("sheet_row",))) != []
    assert rows_of(quality.validate_long(table)) == rows_of(quality.validate_long(long))
    plan = aggregate.sum_duplicates(table, exclude=("sheet_row",))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.index("Generate") < plan.index("Exchange")  # the shuffle lies below the unrolling


@pytest.mark.parametrize("most", [0, fixpoint.MAX_BROADCAST_TUPLES])
def test_rules_on_a_packed_table(spark, long, monkeypatch, most):
    monkeypatch.setattr(fixpoint, "MAX_BROADCAST_TUPLES", most)
    rules = rules_df(spark, {"clean_1": [("unit", "kg", "kg", "unit", "kg", "kilogram"), ("footnotes", "x", None, "polity", None, "Gaul")]})
    of_long, of_packed = (fixpoint.run_stage(df, rules, "clean") for df in (long, packed.packed(long)))
    assert packed.is_packed(of_packed.layer) and rows_of(packed.unrolled(of_packed.layer)) == rows_of(of_long.layer)
    assert rows_of(of_packed.audit) == rows_of(of_long.audit) and rows_of(of_packed.pass_log) == rows_of(of_long.pass_log)


def test_rules_on_years_unroll_the_table(spark, long):
    rules = rules_df(spark, {"clean_1": [("year", "1951", "1951", "unit", "kg", "pound")]})
    got = fixpoint.run_stage(packed.packed(long), rules, "clean").layer
    assert [r.year for r in got.filter(F.col("unit") == "pound").collect()] == ["1951"]


def test_units_of_a_packed_table(spark, long):
    loaded = spark.createDataFrame([(1, "f", "s", "wheat", "kg", "t", 0.001, 0.0)],
                                   "rule_id long, rule_file string, sheet_name string, commodity_key string, unit_source string, unit_target string, unit_factor double, unit_offset double")
    of_long, of_packed = (units.standardize(df, loaded, exclude=("sheet_row",)) for df in (long, packed.packed(long)))
    for part in ("layer", "match_counts", "summary", "merged_rows"):
        assert rows_of(getattr(of_packed, part)) == rows_of(getattr(of_long, part))


def test_only_repeated_rows_are_grouped(spark, long):
    twice = long.filter("unit = 't' and year = '1951'").withColumn("value", F.lit(7.0))
    table = packed.packed(long.unionByName(twice))
    alone, repeated = packed.split_repeats(table, aggregate.key_columns(table, "value", ("sheet_row",)))
    assert [r.unit for r in alone.collect()] == ["kg"]
    assert sorted(r.unit for r in repeated.collect()) == ["1000 kg", "1000 kg", "t"]  # a row that names a year twice is grouped, too
