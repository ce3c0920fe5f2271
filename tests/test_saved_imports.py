"""Repeated deliveries, saved workbooks, exact sums: work that must not depend on how rows arrive."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from statharmony.functions.numbers import exact_sum
from statharmony.operators import reshape
from statharmony.plans import imports, layer_jobs, pipeline, stage_jobs
from statharmony.sources.tables import read_sheet_rows, with_places
from statharmony.streaming import import_stream
from tests.rule_helpers import rules_df

DAY = datetime(2026, 1, 1)
HEADERS = ["continent", "polity", "unit", "footnotes", "1950", "1951"]


def book(n):
    return f"/books/r_fao_crops_1_1955_{n}_wheat.xlsx"


def write_corpus(spark, folder, sizes, rows):
    """A made-up corpus: ``sizes`` of workbooks by number, ``rows`` (workbook, sheet row, two figures, day)."""
    files = [(book(n), book(n).rsplit("/", 1)[1], size, DAY, DAY) for n, size in sizes.items()]
    spark.createDataFrame(files, "file_path string, file_name string, size_bytes long, modified_at timestamp, ingested_at timestamp") \
        .write.parquet(f"{folder}/workbook_files.parquet")
    spark.createDataFrame([(book(n), "Production", 0, HEADERS, None) for n in sizes],
                          "file_path string, sheet_name string, sheet_index int, headers array<string>, read_error string") \
        .write.parquet(f"{folder}/workbook_sheets.parquet")
    cells = [(book(n), "Production", k, ["europe", "norvania", "kg", None, *figures], DAY + timedelta(days=day)) for n, k, figures, day in rows]
    spark.createDataFrame(cells, "file_path string, sheet_name string, sheet_row long, cells array<string>, received_at timestamp") \
        .repartition(2).write.parquet(f"{folder}/sheet_rows.parquet")
    spark.createDataFrame([(1, "u.xlsx", "rules", 2, "all commodity", "kg", "tonne", 0.001, 0.0)],
                          "rule_id long, rule_file string, sheet_name string, rule_row int, commodity_key string, unit_source string, "
                          "unit_target string, unit_factor double, unit_offset double").write.parquet(f"{folder}/unit_rules.parquet")
    return str(folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr)


@pytest.mark.parametrize("most", [0, reshape.MAX_BROADCAST_REPEATS])
def test_first_of_repeated_deliveries_stays(spark, tmp_path, monkeypatch, most):
    monkeypatch.setattr(reshape, "MAX_BROADCAST_REPEATS", most)
    rows = [(k % 50 if k % 3 else 7, "s" if k % 5 else None, k, [str(k)]) for k in range(400)]
    spark.createDataFrame(rows, "file long, sheet string, at long, cells array<string>").repartition(3).write.parquet(f"{tmp_path}/t")
    table = with_places(spark.read.parquet(f"{tmp_path}/t"))
    first = {}
    for r in rows:
        first.setdefault(r[:2], r)
    once = reshape.without_repeats(table, ["file", "sheet"], ["at"])
    assert sorted_rows(once) == sorted_rows(spark.createDataFrame(list(first.values()), once.schema))
    assert sorted_rows(once) == sorted_rows(reshape.without_repeats(table.drop("row_place"), ["file", "sheet"], ["at"]))
    assert reshape.without_repeats(table.limit(0), ["file", "sheet"], ["at"]).collect() == []


def test_cells_are_not_sorted_or_shuffled_for_repeats(spark, tmp_path):
    folder = write_corpus(spark, tmp_path / "c", {1: 5}, [(1, k, ("1", "2"), 0) for k in range(2, 40)] * 2)
    kept = reshape.kept_rows(read_sheet_rows(spark, folder), imports.usable_layouts(*imports.corpus(spark, folder)[:2]))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert kept.count() == 38 and "Aggregate" not in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("as_of", [DAY - timedelta(days=1), DAY + timedelta(days=5), DAY + timedelta(days=99)])
def test_refreshed_layer_equals_one_built_at_once(spark, tmp_path, as_of):
    rows = [(n, k, (str(k), None), 10 * (k % 2)) for n in (1, 2, 3) for k in range(2, 2 + n)] + [(3, 9, ("0.1", "0.2"), 20)]
    folder = write_corpus(spark, tmp_path / "c", {1: 5, 2: 5, 3: 5}, rows)
    location = str(tmp_path / "saved")
    layer = stage_jobs.refresh_layer(spark, folder, as_of, location)
    assert sorted_rows(layer) == sorted_rows(layer_jobs.standardize_layer(spark, folder))
    tables, rules = imports.corpus(spark, folder), spark.read.parquet(f"{folder}/unit_rules.parquet")
    again = stage_jobs.refresh(spark, tables, rules, location)
    assert again.inputFiles() == layer.inputFiles()
    changed = stage_jobs.refresh(spark, tables, rules.withColumn("unit_factor", F.lit(2.0)), location)
    assert changed.agg(F.sum("value")).first()[0] == pytest.approx(2000 * layer.agg(F.sum("value")).first()[0])


def test_refresh_saves_one_row_for_all_years_of_a_table_row(spark, tmp_path):
    folder = write_corpus(spark, tmp_path / "c", {1: 5}, [(1, k, ("1", "2"), 0) for k in range(2, 7)])
    layer = stage_jobs.refresh_layer(spark, folder, DAY + timedelta(days=1), str(tmp_path / "saved"))
    assert spark.read.parquet(f"{tmp_path}/saved/packed/v-*/raw").count() == 5 and layer.count() == 2


def test_sums_do_not_depend_on_the_order(spark):
    draw = random.Random(1)
    values = [draw.choice([1, -1]) * draw.random() * 10.0 ** draw.randint(-12, 15) for _ in range(3000)]
    rows = spark.createDataFrame([(k % 3, v) for k, v in enumerate(values)], "g int, v double")
    sums = [dict(rows.orderBy(F.rand(seed)).repartition(seed).groupBy("g").agg(exact_sum("v")).collect()) for seed in (1, 3, 7)]
    assert sums[0] == sums[1] == sums[2]
    assert all(sums[0][g] == pytest.approx(math.fsum(values[g::3]), rel=1e-15) for g in range(3))
    odd = [(0, None), (1, 1e-300), (2, 0.1), (2, 0.2), (2, None), (3, 1e300), (3, 1.0), (4, float("inf")), (4, 1.0), (5, -0.5), (5, 0.5)]
    got = dict(spark.createDataFrame(odd, "g int, v double").groupBy("g").agg(exact_sum("v")).collect())
    assert got == {0: None, 1: 1e-300, 2: pytest.approx(0.3, rel=1e-15), 3: 1e300, 4: float("inf"), 5: 0.0}


def test_stream_keeps_the_keys_of_earlier_batches(spark, tmp_path, monkeypatch):
    batches = []
    process = import_stream.process_batch
    monkeypatch.setattr(import_stream, "process_batch", lambda df, k, *args: (batches.append(df.count()), process(df, k, *args)))
    rows = [(1, k, (str(k), None), 0) for k in range(2, 22)]
    folder = write_corpus(spark, tmp_path / "c", {1: 5}, rows)
    files, sheets, delivered = imports.corpus(spark, folder)
    feed, out = str(tmp_path / "feed"), str(tmp_path / "out")
    delivered = delivered.drop("row_place")
    for k, part in enumerate([delivered.filter("sheet_row < 12"), delivered.filter("sheet_row < 13"), delivered.filter("sheet_row > 5")]):
        part.coalesce(1).write.parquet(f"{feed}/{k}")
        import_stream.start(spark, feed, files, sheets, out).awaitTermination()
    assert [n for n in batches if n] == [10, 1, 9]
    assert sorted_rows(import_stream.raw_table(spark, out)) == sorted_rows(imports.raw_layer(files, sheets, delivered))


def test_stream_works_out_sheet_layouts_once(spark, tmp_path, monkeypatch):
    calls = []
    usable = imports.usable_layouts
    monkeypatch.setattr(imports, "usable_layouts", lambda *args: (calls.append(1), usable(*args))[1])
    folder = write_corpus(spark, tmp_path / "c", {1: 5}, [(1, k, (str(k), None), 0) for k in range(2, 12)])
    files, sheets, delivered = imports.corpus(spark, folder)
    delivered.drop("row_place").repartition(3).write.parquet(f"{tmp_path}/feed")
    import_stream.start(spark, f"{tmp_path}/feed", files, sheets, f"{tmp_path}/out").awaitTermination()
    assert len(calls) == 1 and import_stream.raw_table(spark, f"{tmp_path}/out").count() == 10


def test_import_writes_what_it_leaves_out(spark, tmp_path):
    folder = write_corpus(spark, tmp_path / "c", {1: 5}, [(1, 2, ("1", "2"), 0)])
    files = spark.read.parquet(f"{folder}/workbook_files.parquet")
    files.unionByName(files.withColumns({"file_path": F.lit("/books/plain.xlsx"), "file_name": F.lit("plain.xlsx")})).write.parquet(f"{tmp_path}/d/workbook_files.parquet")
    for name in ("workbook_sheets", "sheet_rows"):
        spark.read.parquet(f"{folder}/{name}.parquet").write.parquet(f"{tmp_path}/d/{name}.parquet")
    imports.run_import(spark, f"{tmp_path}/d", f"{tmp_path}/out")
    assert {tuple(r) for r in spark.read.parquet(f"{tmp_path}/out/rejected_input").collect()} == {
        ("/books/plain.xlsx", None, "no_yearbook", 0), ("/books/plain.xlsx", None, "no_sheets", 0)}


def test_stages_stop_before_faulty_rules(spark, tmp_path):
    rules = rules_df(spark, {"clean_a.xlsx": [(None, "x", None, "unit", None, "y")]}, "clean")
    units = spark.createDataFrame([(1, "u.xlsx", "rules", 2, "all commodity", "kg", "tonne", 0.001, 0.0)],
                                  "rule_id long, rule_file string, sheet_name string, rule_row int, commodity_key string, unit_source string, "
                                  "unit_target string, unit_factor double, unit_offset double")
    with pytest.raises(ValueError, match="clean_a.xlsx"):
        pipeline.build_layers(None, rules, units, str(tmp_path / "out"), pipeline.DEFAULT.with_(stop_on_faulty_rules=True))
    assert not (tmp_path / "out").exists()
