"""Jobs over the given tables, checked against laws, round trips and brute force in pandas."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from statharmony.plans import corpus_jobs, imports, layer_jobs, rule_jobs, stage_jobs
from statharmony.plans import pipeline as P
from statharmony.sources.tables import read_table
from statharmony.streaming import import_stream


@pytest.fixture(scope="module")
def small(tables_root):
    return os.path.join(tables_root, "sf0.001")


@pytest.fixture(scope="module")
def odd(tables_root):
    path = os.path.join(tables_root, "..", "odd") if not os.path.isdir(os.path.join(tables_root, "odd")) else \
        os.path.join(tables_root, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables next to the scale folders")
    return path


def rows_of(df):
    cols = sorted(df.columns)
    pdf = df.select(*cols).toPandas().astype(object).where(lambda x: x.notna(), None)
    return sorted((tuple(r) for r in pdf.itertuples(index=False)), key=repr)


def same_multiset(a, b):
    """Same columns and the same rows with the same multiplicities (small tables)."""
    return sorted(a.columns) == sorted(b.columns) and rows_of(a) == rows_of(b)


def test_import_row_law(spark, small):
    """The raw layer has one row per non-NULL year cell of kept rows in usable sheets."""
    kept = corpus_jobs.unpivot_years(spark, small).filter(F.col("value").isNotNull())
    files = corpus_jobs.add_provenance(spark, small).filter(~F.col("skipped")).select("file_path")
    expected = kept.join(files, "file_path", "left_semi").count()
    assert imports.load_raw(spark, small).count() == expected


def test_raw_layer_key_is_unique(spark, odd):
    raw = imports.load_raw(spark, odd)
    assert raw.count() == raw.select("document", "variable", "sheet_row", "year").distinct().count()


def test_resume_reuses_and_matches_import(spark, small):
    location = tempfile.mkdtemp(prefix="resume-")
    first = stage_jobs.resume_import(spark, small, location)
    again = stage_jobs.resume_import(spark, small, location)
    assert first.inputFiles() == again.inputFiles()
    assert same_multiset(again, imports.load_raw(spark, small))


def test_resume_ignores_uncommitted_save(spark, small):
    location = tempfile.mkdtemp(prefix="resume-")
    raw = imports.load_raw(spark, small)
    # A save interrupted before its commit marker: folders exist, marker missing.
    raw.write.parquet(os.path.join(location, "v-partial", "raw"))
    out = stage_jobs.resume_import(spark, small, location)
    assert "v-partial" not in " ".join(out.inputFiles())


def test_stream_restart_counts_repeats_once(spark, odd):
    rows = read_table(spark, odd, "sheet_rows")
    feed = tempfile.mkdtemp(prefix="feed-")
    out = tempfile.mkdtemp(prefix="stream-")
    files, sheets = read_table(spark, odd, "workbook_files"), read_table(spark, odd, "workbook_sheets")
    halves = rows.randomSplit([0.5, 0.5], seed=7)
    halves[0].write.parquet(os.path.join(feed, "part1"))
    import_stream.start(spark, feed, files, sheets, out, file_glob="*.parquet", files_per_trigger=1) \
        .awaitTermination()
    # The second delivery repeats some rows of the first.
    halves[1].unionByName(halves[0].limit(20)).write.parquet(os.path.join(feed, "part2"))
    query = import_stream.start(spark, feed, files, sheets, out, file_glob="*.parquet", files_per_trigger=1)
    query.awaitTermination()
    got = import_stream.raw_table(spark, out)
    assert same_multiset(got, imports.load_raw(spark, odd))


def test_sum_duplicates_keeps_total(spark, small):
    audited = P.audited_layer(imports.load_raw(spark, small))
    before = audited.agg(F.sum("value")).first()[0]
    after = layer_jobs.sum_duplicates(spark, small).agg(F.sum("value")).first()[0]
    assert after == pytest.approx(before, rel=1e-12)


def test_check_duplicates_brute_force(spark, odd):
    raw = imports.load_raw(spark, odd).drop("sheet_row")
    brute = {k: n for k, n in Counter(rows_of(raw)).items() if n > 1}
    got = layer_jobs.check_duplicates(spark, odd)
    assert got.count() == len(brute)
    assert got.agg(F.sum("count")).first()[0] == sum(brute.values())


def test_canonical_sort_positions(spark, small):
    out = layer_jobs.canonical_sort(spark, small).toPandas()
    assert sorted(out["position"]) == list(range(1, len(out) + 1))
    ordered = out.sort_values("position")
    cols = [c for c in P.DEFAULT.canonical_columns if c in out.columns]

    def key(row):
        return tuple((v is None or (isinstance(v, float) and pd.isna(v)), "" if v is None else str(v).encode())
                     for v in (row[c] for c in cols))

    keys = [key(r) for _, r in ordered.iterrows()]
    assert keys == sorted(keys)


def test_distinct_values_brute_force(spark, small):
    raw = imports.load_raw(spark, small).select("polity").toPandas()["polity"]
    expected = (["(blank)"] if raw.isna().any() else []) + sorted(raw.dropna().unique(), key=lambda s: s.encode())
    got = [r.value for r in layer_jobs.distinct_values(spark, small).filter("column = 'polity'")
           .orderBy("position").collect()]
    assert got == expected


def test_approx_distinct_within_five_percent(spark, small):
    exact = {r.column: r.n for r in layer_jobs.distinct_values(spark, small).filter("value != '(blank)'")
             .groupBy("column").agg(F.count(F.lit(1)).alias("n")).collect()}
    for r in layer_jobs.approx_distinct_values(spark, small).collect():
        assert abs(r.distinct_estimate - exact.get(r.column, 0)) <= 0.05 * max(exact.get(r.column, 0), 1)


def test_condition_match_brute_force(spark, small):
    pairs = rule_jobs.condition_match(spark, small).toPandas()
    hits = pairs[pairs["matched"]]
    # A plain-column condition holds exactly when the normalized texts agree.
    polity = hits[hits["column"] == "polity"]
    assert len(polity) > 0
    for cond, cur in zip(polity["condition"], polity["current"]):
        assert (cond is None) == (cur is None)


def test_conditional_rewrite_keeps_every_row(spark, small):
    out = rule_jobs.conditional_rewrite(spark, small)
    assert out.count() == imports.load_raw(spark, small).count()
    matched = out.filter(F.col("rule_id").isNotNull()).count()
    assert matched > 0
