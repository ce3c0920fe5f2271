"""Column functions on small inputs: text, numbers, tokens, headers and file names."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from statharmony.functions import numbers as N
from statharmony.functions import text as T
from statharmony.functions import tokens as K
from statharmony.operators import headers as H
from statharmony.sources import corpus as C


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_text(spark):
    got = one_col(spark, ["a-b_c!d", "test@#$123", None, "Ærøland", "Straßburgia", "  Côte-Nouvelle ", "Москва"],
                  T.normalize_text)
    assert got == ["a b c d", "test 123", None, "aeroland", "strassburgia", "cote nouvelle", ""]


def test_normalize_text_is_idempotent(spark):
    values = ["N. America", "St. Avel", "Östrelia", "ﬁsh ½", "a  b"]
    once = one_col(spark, values, T.normalize_text)
    assert one_col(spark, once, T.normalize_text) == once


def test_clean_footnote_keeps_punctuation_and_inner_spaces(spark):
    got = one_col(spark, [" Borders: 1937;  Source (A) ", "x@y", None], T.clean_footnote)
    assert got == ["borders: 1937;  source (a)", "x y", None]


def test_slugify(spark):
    assert one_col(spark, ["food balance sheet", "", None], T.slugify) == ["food_balance_sheet", "unknown", "unknown"]


def test_to_number(spark):
    got = one_col(spark, [" 2.5 ", "", "abc", "-5", "1.5e+03", "1,234", "12 345", "NaN", "..", "1d", "inf"],
                  N.to_number)
    assert got == [2.5, None, None, -5.0, 1500.0, None, None, None, None, None, None]


def test_split_unit_prefix(spark):
    df = spark.createDataFrame([("1,000 head",), ("1.000 t",), ("1,5 kg",), ("kg",), (None,), ("1000_egg",)], "u string")
    got = [(r.p, r.b) for r in df.select(N.split_unit_prefix(F.col("u")).alias("s")).select("s.prefix", "s.base_unit")
           .toDF("p", "b").collect()]
    assert got == [(1000.0, "head"), (1.0, "1.000 t"), (15.0, "kg"), (1.0, "kg"), (1.0, None), (1000.0, "egg")]


def test_canonical_tokens(spark):
    got = one_col(spark, ["zeta; alpha; alpha", " ; ", None, "b;a;B"], K.canonical_tokens)
    assert got == ["alpha; zeta", None, None, "B; a; b"]


def test_merge_tokens(spark):
    df = spark.createDataFrame(
        [("converted from kg", "existing note"), (None, "x"), ("a; b", "b; c"), ("  ", "keep")], "i string, e string"
    )
    got = [r[0] for r in df.select(K.merge_tokens(F.col("i"), F.col("e"))).collect()]
    assert got == ["converted from kg; existing note", "x", "a; b; c", "keep"]


def test_condition_on_token_column(spark):
    df = spark.createDataFrame(
        [("borders: 1937; source a", "borders: 1937"), (None, None), ("x", None), (None, "__ANY__"), ("a; b", "c")],
        "cur string, cond string",
    )

    def key(c):
        return K.match_key(c, "footnotes", 1)

    holds = K.condition_holds(F.col("cur"), F.col("cond"), key(F.col("cond")), True, key)
    assert [r[0] for r in df.select(holds).collect()] == [True, True, False, True, False]


def test_wildcard_is_literal_on_plain_columns(spark):
    df = spark.createDataFrame([("kg", "__ANY__"), ("KG", "kg"), (None, None)], "cur string, cond string")

    def key(c):
        return K.match_key(c, "unit", 1)

    holds = K.condition_holds(F.col("cur"), F.col("cond"), key(F.col("cond")), False, key)
    assert [r[0] for r in df.select(holds).collect()] == [False, True, True]


def test_match_key_exact_after_first_pass(spark):
    df = spark.createDataFrame([("Côte  Nouvelle",)], "v string")
    row = df.select(K.match_key(F.col("v"), "polity", 1).alias("p1"), K.match_key(F.col("v"), "polity", 2).alias("p2"),
                    K.match_key(F.col("v"), "year", 1).alias("y1")).first()
    assert (row.p1, row.p2, row.y1) == ("cote nouvelle", "Côte  Nouvelle", "Côte  Nouvelle")


def test_normalize_header(spark):
    got = one_col(spark, [" Country Name ", "Year / Period", "A-B (old)", "Value%"], T.normalize_header)
    assert got == ["country_name", "year/period", "a-b_old", "value"]


@pytest.mark.parametrize("header,cleaned", [
    ("2019-20", "2019"), ("2020.0", "2020"), ("1934-35/1938-39", "1934-1938"), ("1934-1938", "1934-1938"),
    ("Remarks", "Remarks"),
])
def test_clean_year_header(spark, header, cleaned):
    assert one_col(spark, [header], H.clean_year_header) == [cleaned]


def test_file_metadata(spark):
    files = spark.createDataFrame(
        [("/c/r_iia_crops_trade_1909_134_file.xlsx", "r_iia_crops_trade_1909_134_file.xlsx"),
         ("/c/a_b_c_d_e_f_rice_grain.xlsx", "a_b_c_d_e_f_rice_grain.xlsx"),
         ("/c/short.xlsx", "short.xlsx")],
        "file_path string, file_name string",
    )
    got = {r.file_name: (r.yearbook, r.commodity, r.is_ascii) for r in C.file_metadata(files).collect()}
    assert got["r_iia_crops_trade_1909_134_file.xlsx"] == ("iia_1909", "file", True)
    assert got["a_b_c_d_e_f_rice_grain.xlsx"][1] == "rice_grain"
    assert got["short.xlsx"] == (None, None, True)
