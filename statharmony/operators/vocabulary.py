"""Texts of the data that no rule knows yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.config import DEFAULT, Config
from statharmony.functions.numbers import split_unit_prefix
from statharmony.functions.text import normalize_text
from statharmony.operators.packed import figures

#: Columns whose texts rules rewrite.
RULED = ("continent", "polity", "commodity", "unit", "footnotes")


def compared(column: str, text: Column) -> Column:
    """A text of ``column`` as it is compared: normalized, units without their multiplier."""
    return normalize_text(split_unit_prefix(text)["base_unit"] if column == "unit" else text)


def known_texts(rewrite_rules: DataFrame, unit_rules: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """``column`` and ``text`` of everything that a rule of the clean or harmonize stage, or a unit rule, mentions."""
    rules = rewrite_rules.filter(F.col("rule_file").rlike("^(clean|harmonize)_"))
    named = [rules.select(F.col(f"column_{side}").alias("column"), F.col(value).alias("text"))
             for side in ("source", "target") for value in (f"value_{side}_raw", f"value_{side}")]
    named += [unit_rules.select(F.lit("unit").alias("column"), F.col(c).alias("text")) for c in ("unit_source", "unit_target")]
    texts = named[0]
    for n in named[1:]:
        texts = texts.union(n)
    text = F.when(F.col("column") == "unit", compared("unit", F.col("text"))).otherwise(compared("", F.col("text")))
    texts = texts.filter(F.col("column").isin(*RULED) & (F.col("text") != cfg.wildcard))
    return texts.select("column", text.alias("text")).filter("text <> ''").distinct()


def rule_gaps(raw: DataFrame, known: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Texts of the ``raw`` layer that are not ``known``: how many rows and documents
    hold them, and the nearest known text of their column by single-character edits,
    the first of equally near ones. Each different text is compared once; the rules,
    which are small, are sent to where the texts are. ``raw`` may be packed; then a text is read once for all years of a row."""
    def texts(column: str) -> Column:
        cells = F.split(column, ";") if column in cfg.token_columns else F.array(column)
        found = F.array_distinct(F.transform(cells, lambda t: compared(column, t)))
        return F.transform(found, lambda t: F.struct(F.lit(column).alias("column"), t.alias("text")))

    held = raw.select("document", figures(raw).alias("n"), F.inline(F.flatten(F.array(*[F.coalesce(texts(c), F.array().cast("array<struct<column:string,text:string>>")) for c in RULED]))))
    # one row for each text and document before documents are counted
    by_document = held.filter("text <> ''").groupBy("column", "text", "document").agg(F.sum("n").alias("n"))
    counted = by_document.groupBy("column", "text").agg(F.sum("n").alias("rows"), F.count("document").alias("documents"))
    unknown = counted.join(known, ["column", "text"], "left_anti")
    lists = known.groupBy("column").agg(F.collect_list("text").alias("known"))
    near = F.array_min(F.transform("known", lambda k: F.struct(F.levenshtein("text", k).alias("distance"), k.alias("nearest"))))
    return (unknown.join(F.broadcast(lists), "column", "left").withColumn("near", near)
            .select("column", "text", "rows", "documents", "near.nearest", "near.distance"))
