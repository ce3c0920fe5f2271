"""What each stage of the corpus pipeline keeps, on small made-up documents with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from statharmony.llm import queries

CLASHING = {"row": "r", "simhash": "s", "n_words": "n", "site": "h", "parts": "p", "score": "x", "spans": "y", "doc": "z"}
SCHEMA = "doc_id long, text string, lang string, n_chars long"


def prose(seed, n=40):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefghij", k=5)) for _ in range(n))


def documents(spark, rows):
    docs = spark.createDataFrame([(k, t, "en", None if t is None else len(t)) for k, t in rows], SCHEMA)
    return docs.withColumns({name: F.lit(value) for name, value in CLASHING.items()})


def kept(result, docs):
    assert result.columns == docs.columns
    rows = result.collect()
    assert all(r[name] == value for r in rows for name, value in CLASHING.items())
    return rows


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Labels for the documents below 400 and two benchmark items."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([("a", prose(1000, 12)), ("b", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_toxic_documents_go(spark, folder):
    # "zzbad" stands for a toxic word
    texts = [(k, prose(k % 50) + (" zzbad zzbad" if k % 4 == 0 else "")) for k in range(440)]
    rows = [*texts, (439, texts[439][1]), (500, None), (501, ""), (None, prose(3)), (502, "zzbad " * 20_000)]
    docs = documents(spark, rows)
    got = Counter(r.doc_id for r in kept(corpus_pipeline.without_toxic(spark, docs, folder), docs))
    assert got == Counter([k for k, t in rows if "zzbad" not in (t or "")])
    none = docs.limit(0)
    assert kept(corpus_pipeline.without_toxic(spark, none, folder), none) == []


def test_one_of_each_group_stays(spark, folder):
    long = prose(5, 3000)
    rows = [(1, prose(1)), (2, prose(2)), (3, prose(1)), (3, prose(1)), (None, prose(2)), (4, None), (5, ""), (6, " "), (7, long), (8, long + " more"), (None, prose(9))]
    docs = documents(spark, rows)
    got = kept(corpus_pipeline.one_of_each(spark, docs, folder), docs)
    assert sorted((r.doc_id is None, r.doc_id, r.text) for r in got) == [(False, 1, prose(1)), (False, 2, prose(2)), (False, 4, None), (False, 7, long), (True, None, prose(9))]
    none = docs.limit(0)
    assert kept(corpus_pipeline.one_of_each(spark, none, folder), none) == []


def test_benchmark_passages_are_cut_out(spark, folder):
    item = prose(1000, 12)
    rows = [(1, f"Before. {item.upper()}! After."), (1, f"Before. {item.upper()}! After."), (2, prose(2)), (3, None), (4, ""), (5, prose(6, 9000) + " " + item)]
    docs = documents(spark, rows)
    got = kept(corpus_pipeline.without_benchmark(spark, docs, folder), docs)
    assert Counter((r.doc_id, r.text, r.n_chars) for r in got) == Counter(
        [(1, "Before. ! After.", 16)] * 2 + [(2, prose(2), len(prose(2))), (3, None, None), (4, "", 0), (5, prose(6, 9000) + " ", len(prose(6, 9000)) + 1)])


def test_sequences_hold_every_document(spark, folder):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer

    from statharmony.llm.batches import tokenizer_file

    rows = [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (4, prose(4, 2000))]
    got = corpus_pipeline.packed(spark, documents(spark, rows), folder).collect()
    library = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    ids = Counter(i for _, t in rows for i in [*library.encode(t or "", add_special_tokens=False).ids, 2])
    found = [np.frombuffer(r.ids, "<u4").tolist() for r in got]
    assert Counter(i for f in found for i in f) == ids and max(map(len, found)) <= queries.SEQUENCE_LENGTH
    assert all(len(f) == sum(r.lengths) for f, r in zip(found, got))
    assert corpus_pipeline.packed(spark, documents(spark, rows).limit(0), folder).collect() == []
