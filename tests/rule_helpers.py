"""Building small rule tables and long tables inside tests."""

from __future__ import annotations

from statharmony.operators import rewrite as W

RULE_SCHEMA = (
    "rule_id long, rule_file string, sheet_name string, rule_row int, column_source string, "
    "value_source_raw string, value_source string, column_target string, value_target_raw string, "
    "value_target string, has_value_source boolean"
)

NO_SOURCE = object()


def rules_df(spark, files: dict[str, list[tuple]], stage: str = "clean"):
    """``files`` maps a file name to rules ``(cs, vsr, vs, ct, vtr, vt)``; a
    ``vs`` of NO_SOURCE marks a file without a value_source column."""
    rows, rid = [], 1
    for name, rules in files.items():
        has_vs = not any(r[2] is NO_SOURCE for r in rules)
        for i, (cs, vsr, vs, ct, vtr, vt) in enumerate(rules):
            rows.append((rid, name, "Sheet1", i + 2, cs, vsr, None if vs is NO_SOURCE else vs,
                         ct, vtr, vt, has_vs))
            rid += 1
    return W.load_rewrite_rules(spark.createDataFrame(rows, RULE_SCHEMA), stage)


def long_df(spark, rows: list[dict], columns: list[str]):
    schema = ", ".join(f"{c} string" for c in columns)
    return spark.createDataFrame([tuple(r.get(c) for c in columns) for r in rows], schema)
