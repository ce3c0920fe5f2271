"""Every step of the import, with the rows it has to return for one small made-up workbook."""

from __future__ import annotations

from datetime import datetime

import pytest

from statharmony.plans import corpus_jobs, layer_jobs, stage_jobs

BOOK = "r_s_t_v_1990_1_rice.xlsx"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder, day = str(tmp_path_factory.mktemp("tables")), datetime(2024, 1, 1)
    spark.createDataFrame([(BOOK, BOOK, 1, day, day)], "file_path string, file_name string, size_bytes long, modified_at timestamp, ingested_at timestamp"
                          ).write.parquet(f"{folder}/workbook_files.parquet")
    sheets = [("Área", 0, ["Continent", "Country", "Unit", "1950", "1951", "Footnotes"], None), ("Trade", 1, ["Polity", "Unit", "1950"], None),
              ("twice", 2, ["Polity", "POLITY", "1950"], None), ("unread", 3, None, "cannot decode")]
    spark.createDataFrame([(BOOK, *s) for s in sheets], "file_path string, sheet_name string, sheet_index int, headers array<string>, read_error string"
                          ).write.parquet(f"{folder}/workbook_sheets.parquet")
    rows = [("Área", 2, ["Europe", "Norvána", "t", "10", "12", " est.; guess "]), ("Área", 3, [None, "", "t", "x", None, None]), ("Área", 4, [None, " ", None, "5", None, ""]),
            ("Trade", 2, ["Norvana", "t", "7"]), ("Trade", 3, ["Osta", None, "8,5"]), ("Trade", 3, ["Osta", None, "8,5"])]
    spark.createDataFrame([(BOOK, *r, day) for r in rows], "file_path string, sheet_name string, sheet_row long, cells array<string>, received_at timestamp"
                          ).write.parquet(f"{folder}/sheet_rows.parquet")
    return folder


def found(job, spark, tables, *columns):
    """Sorted rows of a job's ``columns``, repeats included."""
    return sorted((tuple(r) for r in job(spark, tables).select(*columns).collect()), key=repr)


def rows(*expected):
    return sorted(expected, key=repr)


def test_read_errors(spark, tables):
    assert found(corpus_jobs.read_errors, spark, tables, "sheet", "check", "column") == rows(
        ("unread", "read_failed", None), ("twice", "header_collision", "polity"), ("Área", "non_ascii_sheet", None),
        ("Trade", "missing_required", "continent"), ("Trade", "missing_required", "footnotes"),
        *[("twice", "missing_required", c) for c in ("continent", "unit", "footnotes")])


def test_cells_are_read_under_their_repaired_headers(spark, tables):
    got = found(corpus_jobs.read_workbooks, spark, tables, *corpus_jobs.read_workbooks(spark, tables).columns[1:])
    assert {r for r in got if r[:2] == ("Área", 2)} == {
        ("Área", 2, k + 1, header, cell) for k, (header, cell) in enumerate(
            [("continent", "Europe"), ("polity", "Norvána"), ("unit", "t"), ("1950", "10"), ("1951", "12"), ("footnotes", " est.; guess ")])}
    assert len([r for r in got if r[:2] == ("Trade", 3)]) == 3


def test_rows_without_any_key_go(spark, tables):
    assert found(corpus_jobs.drop_blank_rows, spark, tables, "sheet_name", "sheet_row") == rows(("Área", 2), ("Área", 3), ("Trade", 2), ("Trade", 3))


def test_only_null_values_are_dropped(spark, tables):
    cells = rows(("Área", 2, "1950", "10"), ("Área", 2, "1951", "12"), ("Área", 3, "1950", "x"), ("Trade", 2, "1950", "7"), ("Trade", 3, "1950", "8,5"))
    columns = ("sheet_name", "sheet_row", "year", "value")
    assert found(corpus_jobs.drop_null_values, spark, tables, *columns) == cells
    assert found(corpus_jobs.unpivot_years, spark, tables, *columns) == rows(*cells, ("Área", 3, "1951", None))


def test_keys_are_normalized_and_the_file_names_the_commodity(spark, tables):
    got = found(corpus_jobs.normalize_keys, spark, tables, "sheet_row", "year", "continent", "polity", "commodity", "variable", "unit", "footnotes")
    assert got == rows((2, "1950", "europe", "norvana", "rice", "area", "t", "est.; guess"), (2, "1951", "europe", "norvana", "rice", "area", "t", "est.; guess"),
                       (3, "1950", None, "", "rice", "area", "t", None), (3, "1951", None, "", "rice", "area", "t", None),
                       (2, "1950", None, "norvana", "rice", "trade", "t", None), (3, "1950", None, "osta", "rice", "trade", None, None))


def test_sheets_of_different_columns_are_united_by_name(spark, tables):
    columns = ("sheet_name", "sheet_row", "continent", "polity", "unit", "footnotes", "year", "value")
    united = found(stage_jobs.union_tables, spark, tables, *columns)
    assert united == found(corpus_jobs.unpivot_years, spark, tables, *columns) and ("Trade", 2, None, "Norvana", "t", None, "1950", "7") in united


def test_findings_of_the_raw_layer(spark, tables):
    empty = [("trade", 2, "continent"), ("trade", 3, "continent"), ("trade", 3, "unit"), ("area", 3, "continent"), ("area", 3, "polity")]
    assert found(layer_jobs.audit_non_empty, spark, tables, "variable", "sheet_row", "column") == rows(*empty)
    assert found(layer_jobs.audit_table, spark, tables, "variable", "sheet_row", "column", "check") == rows(
        *[(*e, "non_empty") for e in empty], ("trade", 3, "value", "numeric"), ("area", 3, "value", "numeric"))
    assert found(layer_jobs.invalid_rows, spark, tables, "variable", "sheet_row", "invalid_columns") == rows(
        ("trade", 2, "continent"), ("trade", 3, "continent; unit; value"), ("area", 3, "continent; polity; value"))
    mandatory = [*[c for _, _, c in empty], "footnotes", "footnotes", "footnotes"]
    assert found(layer_jobs.validate_long, spark, tables, "check", "column", "year") == rows(*[("mandatory", c, "1950") for c in mandatory])


def test_changed_cells_and_kept_annotations(spark, tables):
    assert found(layer_jobs.changed_cells, spark, tables, "column", "changed") == rows(("continent", 2), ("polity", 4))
    assert found(layer_jobs.drop_empty_annotations, spark, tables, "drop") == [(False,)]
