"""Supply tables, change lists, sources of figures and rule worklists: hand-made rows and laws over the given tables."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from statharmony.operators import aggregate, vocabulary

SERIES = "polity string, commodity string, variable string, unit string"


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


def test_unknown_texts_with_the_nearest_known_one(spark):
    rule = "rule_file string, column_source string, value_source_raw string, value_source string, column_target string, value_target_raw string, value_target string"
    rules = spark.createDataFrame([("clean_a.xlsx", "polity", "Nórvania", None, "unit", "__ANY__", "tonne"), ("other.xlsx", "polity", "ignored", None, "polity", None, None),
                                   ("harmonize_b.xlsx", "footnotes", "estimate", "", "polity", "norvana", "x")], rule)
    units = spark.createDataFrame([("1000 kg", "t")], "unit_source string, unit_target string")
    raw = spark.createDataFrame([("d1", None, "NORVANIA", "wheat", "10 kgs", "Estimate; guess; guess"), ("d1", "", "norvanja", "wheat", "kg", None),
                                 ("d2", None, "Norvanja", None, "t", "guess;"), ("d2", None, "ignored", None, None, "")],
                                "document string, continent string, polity string, commodity string, unit string, footnotes string")
    got = vocabulary.rule_gaps(raw, vocabulary.known_texts(rules, units))
    assert {tuple(r) for r in got.collect()} == {
        ("polity", "norvanja", 2, 2, "norvana", 1), ("polity", "ignored", 1, 1, "norvana", 6), ("commodity", "wheat", 2, 1, None, None),
        ("unit", "kgs", 1, 1, "kg", 1), ("footnotes", "guess", 2, 2, "estimate", 8)}


def test_texts_of_a_packed_row_count_for_all_its_years(spark):
    known = spark.createDataFrame([("polity", "norvana"), ("unit", "kg")], "column string, text string")
    years = "year_cells array<struct<year: string, value: string>>"
    raw = spark.createDataFrame([("d1", None, "Norvanja", None, "kg", None, [("1950", "1"), ("1951", "2"), ("1952", "3")]), ("d2", None, "norvanja", None, "t", None, [("1950", "1")])],
                                f"document string, continent string, polity string, commodity string, unit string, footnotes string, {years}")
    got = vocabulary.rule_gaps(raw, known)
    assert {tuple(r) for r in got.collect()} == {("polity", "norvanja", 4, 2, "norvana", 1), ("unit", "t", 1, 1, "kg", 2)}


def test_changed_cells_of_a_packed_row_count_for_all_its_years(spark):
    years = "year_cells array<struct<year: string, value: string>>"
    rows = spark.createDataFrame([("A", "a", [("1950", "1"), ("1951", "2")]), ("b", "b", [("1950", "1")]), (None, "c", [("1950", "1")])], f"old string, new string, {years}")
    pairs = {"polity": (F.col("old"), F.col("new")), "unit": (F.col("new"), F.col("new"))}
    assert {tuple(r) for r in aggregate.changed_cells_aligned(rows, pairs).collect()} == {("polity", 3), ("unit", 0)}


def best_partners(tables):
    """Brute force: every table with the first of the others that share most figures."""
    found = set()
    for name, figures in tables.items():
        shared = max((len(figures & other), [-ord(c) for c in "".join(n)], n) for n, other in tables.items() if n != name)
        if shared[0]:
            found.add((*name, *shared[2], len(figures), shared[0], shared[0] / len(figures)))
    return found


def test_rows_and_totals_that_differ(spark):
    schema = "polity string, unit string, value double"
    old = spark.createDataFrame([("a", "t", 0.1), ("a", "t", 0.2), ("a", "t", 0.3), ("b", None, 5.0), ("c", "t", None), ("d", "t", 1.0)], schema)
    new = spark.createDataFrame([("a", "t", 0.3), ("a", "t", 0.2), ("a", "t", 0.1), ("b", None, 6.0), ("c", "t", None), ("e", "t", 1.0)], schema)
    got = {tuple(r) for r in aggregate.layer_differences(old, new, ["polity", "unit", "notes"]).collect()}
    assert got == {("b", None, None, 1, 1, 5.0, 6.0), ("d", "t", None, 1, 0, 1.0, None), ("e", "t", None, 0, 1, None, 1.0)}
