"""Jobs compared with their reference SQL, run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from statharmony.plans import corpus_jobs, layer_jobs, rule_jobs

CASES = [
    ("discover_workbooks", corpus_jobs.discover_workbooks, corpus_jobs.DISCOVER_WORKBOOKS_SQL),
    ("file_metadata", corpus_jobs.file_metadata, corpus_jobs.FILE_METADATA_SQL),
    ("load_unit_rules", layer_jobs.load_unit_rules, layer_jobs.LOAD_UNIT_RULES_SQL),
    ("load_rewrite_rules", rule_jobs.load_rewrite_rules, rule_jobs.LOAD_REWRITE_RULES_SQL),
    ("conform_rules", rule_jobs.conform_rules, rule_jobs.CONFORM_RULES_SQL),
]
TABLES = ("workbook_files", "workbook_sheets", "sheet_rows", "rewrite_rules", "unit_rules")


def normalized(rows):
    def cell(v):
        if isinstance(v, float) and math.isnan(v):
            return "NaN"
        return v
    return sorted((tuple(cell(v) for v in r) for r in rows), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, tables_root, folder, name, job, sql):
    tables_dir = os.path.join(tables_root, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    expected = con.execute(sql).fetchall()
    got = job(spark, tables_dir)
    columns = [d[0] for d in con.execute(sql).description]
    assert got.columns == columns
    assert normalized(tuple(r) for r in got.collect()) == normalized(expected)
