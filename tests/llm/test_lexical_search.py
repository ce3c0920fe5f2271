"""Ranked search against scoring every document for every item."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from statharmony.llm import lexical_search


def split(text):
    return re.findall("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, k):
    counted = [(d, Counter(split(t))) for d, t in docs]
    counted = [(d, c) for d, c in counted if c]
    n_docs, n_words = len(counted), sum(c.total() for _, c in counted)
    out = []
    for item, text in items:
        found = []
        for doc, c in counted:
            score = 0
            for word in split(text):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * sum(word in other for _, other in counted) + 1)))
                score += weight * (10**9 * c[word] // (1000 * c[word] + 8 * (25 + 75 * c.total() * n_docs // n_words))) if c[word] else 0
            if score:
                found.append((-score, doc is None, doc, score))
        out += [(item, r + 1, doc, score) for r, (_, _, doc, score) in enumerate(sorted(found)[:k])]
    return out


def made_texts(n, seed):
    """Texts of invented words, the first being in most of them."""
    draw = random.Random(seed)
    return [" ".join(f"w{min(int(draw.paretovariate(0.6)), 60)}" for _ in range(draw.choice([1, 5, 30, 300]))) for _ in range(n)]


@pytest.mark.parametrize("postings", [1, 2_000_000])
def test_ranking_equals_scoring_everything(spark, monkeypatch, postings):
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    texts = made_texts(120, 1)
    docs = [*enumerate(texts), *[(k + 200, texts[k % 3]) for k in range(30)], (500, None), (501, ""), (502, " .,"), (503, "W1 É été É"), (504, "x" * 5000)]
    items = [(f"i{k}", t) for k, t in enumerate(made_texts(15, 2))] + [("null", None), ("none", "nowhere"), ("é", "É w1 w1 été!"), ("w", "w59 w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3).withColumns({"terms": F.lit(1), "score": F.lit("x")})
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id string, text string").withColumn("rank", F.lit(0)), 7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_ranking(docs, items, 7))


def test_large_sets_of_items_are_searched_for_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "ITEMS_AT_ONCE", 300)
    docs, items = list(enumerate(made_texts(40, 3))), list(enumerate(made_texts(12, 4)))
    found = lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items * 2, "item_id long, text string"), 3)
    assert sorted(tuple(r) for r in found.collect()) == sorted(plain_ranking(docs, items, 3))


def test_empty_tables_and_repeated_documents(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b"), (2, "c")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "A"), (None, "b")], "item_id string, text string")
    found = sorted((r["rank"], r.doc_id) for r in lexical_search.search(docs, items).collect())
    assert found == [(1, 1), (2, 1), (3, None)]
    assert lexical_search.search(docs.limit(0), items).collect() == [] == lexical_search.search(docs, items.limit(0)).collect()
