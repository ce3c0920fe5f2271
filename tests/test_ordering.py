"""Positions and exports in canonical order."""

from __future__ import annotations

import random

import pytest

from statharmony.operators import aggregate


@pytest.fixture
def several_tasks(spark):
    """Small tables are sorted by several tasks, too."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_tables_are_equal_as_multisets(spark):
    table = lambda rows: spark.createDataFrame(rows, "a string, v double, year string")
    first = table([("x", 0.0, "1"), ("x", 0.0, "2"), (None, None, "1"), ("", 1.5, "1")])
    equal = lambda other: aggregate.tables_equal(first, other).first()["equal"]
    assert equal(table([("", 1.5, "9"), (None, None, None), ("x", -0.0, "1"), ("x", 0.0, "1")]).select("year", "v", "a"))
    assert not equal(table([("", 1.5, "1"), (None, None, "1"), ("x", 0.0, "1")]))
    assert not equal(table([("x", 0.0, "1"), ("x", 0.0, "2"), ("", None, "1"), (None, 1.5, "1")]))
    assert not equal(first.withColumnRenamed("a", "b"))
    assert aggregate.tables_equal(first.limit(0), first.limit(0)).first()["equal"] and not equal(first.limit(0))
