"""Reports of rejected input and late rows, and clauses of header, audit and footnote repair, on small made-up tables."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from statharmony.functions.text import normalize_text
from statharmony.operators import headers as H
from statharmony.operators import quality as Q
from statharmony.plans import corpus_jobs

START = datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    names = ["r_s_t_v_1990_1_rice.xlsx", "broken.xlsx", "r_s_t_v_1991_1_tea.xlsx"]
    spark.createDataFrame([(n, n, 1, START, START) for n in names],
                          "file_path string, file_name string, size_bytes long, modified_at timestamp, ingested_at timestamp"
                          ).write.parquet(f"{folder}/workbook_files.parquet")
    sheets = [(names[0], "good", 0, ["Polity", "2019"], None), (names[0], "collides", 1, ["Polity", "2020", "2020-21"], None),
              (names[0], "yearless", 2, ["Polity", "v1.0"], None), (names[0], "unread", 3, None, "cannot decode"),
              (names[1], "good", 0, ["Polity", "2019"], None)]
    spark.createDataFrame(sheets, "file_path string, sheet_name string, sheet_index int, headers array<string>, read_error string"
                          ).write.parquet(f"{folder}/workbook_sheets.parquet")
    days = [(names[0], "collides", 2, 0), (names[0], "collides", 2, 0), (names[0], "collides", 3, 30), (names[0], "good", 2, 31),
            (names[1], "good", 2, 5)]
    spark.createDataFrame([(f, s, r, ["x", "1"], START + timedelta(days=d)) for f, s, r, d in days],
                          "file_path string, sheet_name string, sheet_row long, cells array<string>, received_at timestamp"
                          ).write.parquet(f"{folder}/sheet_rows.parquet")
    return folder


def test_rejected_input(spark, tables):
    got = {tuple(r) for r in corpus_jobs.rejected_input(spark, tables).collect()}
    first = "r_s_t_v_1990_1_rice.xlsx"
    assert got == {("broken.xlsx", None, "no_yearbook", 1), ("r_s_t_v_1991_1_tea.xlsx", None, "no_sheets", 0),
                   (first, "collides", "year_collision", 2), (first, "yearless", "no_year_column", 0)}


def test_late_deliveries_start_after_the_last_allowed_day(spark, tables):
    rows = corpus_jobs.late_deliveries(spark, tables).collect()
    assert [(r.file_path, r.rows, r.late_rows) for r in rows] == [("r_s_t_v_1990_1_rice.xlsx", 3, 1)]


def test_only_years_lose_a_decimal_zero(spark):
    df = spark.createDataFrame([("2019.0",), ("v1.0",), ("2019-2020.0",)], "h string")
    assert [r[0] for r in df.select(H.clean_year_header(F.col("h"))).collect()] == ["2019", "v1.0", "2019-2020.0"]


def test_a_number_with_a_line_break_fails_the_audit(spark):
    df = spark.createDataFrame([("d", "v", 1, "2020", "12\n"), ("d", "v", 2, "2020", "12")],
                               "document string, variable string, sheet_row long, year string, value string")
    assert [r.sheet_row for r in Q.audit_numeric(df).collect()] == [1]


def test_marks_behind_digits_are_dropped(spark):
    assert spark.createDataFrame([("1́a",)], "t string").select(normalize_text(F.col("t"))).first()[0] == "1a"
