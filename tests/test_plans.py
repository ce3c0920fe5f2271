"""Plan shapes: rule and unit lookups are broadcast, no Python runs per row,
and results do not depend on how the input is partitioned."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.sql import functions as F

from statharmony.operators import aggregate as A
from statharmony.operators import rewrite as W
from statharmony.operators import units as U
from statharmony.plans import imports
from statharmony.plans import pipeline as P
from statharmony.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_text(df) -> str:
    """The physical plan as ``explain`` prints it."""
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_rule_group_broadcasts_rules_and_keeps_rows_in_place(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    raw = imports.load_raw(spark, d)
    loaded = W.load_rewrite_rules(read_table(spark, d, "rewrite_rules"), "clean")
    rf = W.rule_plan(loaded)[0]
    out = W.rewrite_group(raw, loaded, rf.groups[0], 1, "_g", broadcast=True)
    plan = plan_text(out)
    assert "BroadcastHashJoin" in plan
    assert "BroadcastExchange" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_unit_conversion_broadcasts_rules(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    raw = P.audited_layer(imports.load_raw(spark, d))
    rules = U.usable_rules(U.load_unit_rules(read_table(spark, d, "unit_rules")))
    plan = plan_text(U.convert_units(raw, rules).layer)
    assert plan.count("BroadcastHashJoin") >= 4
    assert not any(node in plan for node in PYTHON_NODES)


def test_import_plan_runs_no_python(spark, tables_root):
    plan = plan_text(imports.load_raw(spark, os.path.join(tables_root, "sf0.001")))
    assert not any(node in plan for node in PYTHON_NODES)


def test_sums_do_not_depend_on_partitioning(spark, tables_root):
    d = os.path.join(tables_root, "sf0.001")
    raw = P.audited_layer(imports.load_raw(spark, d)).drop("sheet_row")
    one = A.sum_duplicates(raw.repartition(1))
    many = A.sum_duplicates(raw.repartition(13, "polity"))
    cols = [c for c in one.columns]
    diff = one.select(*cols, F.lit(1).alias("_s")).unionByName(many.select(*cols, F.lit(-1).alias("_s")))
    assert diff.groupBy(*cols).agg(F.sum("_s").alias("d")).filter("d != 0").isEmpty()
