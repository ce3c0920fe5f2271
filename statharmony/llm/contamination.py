"""Passages of benchmark items inside training documents.

A phrase is ``window`` consecutive words of an item; a shorter item is one phrase.
Each task builds full-text indexes of the documents it holds and looks up all
phrases in them, so every place of every phrase is found without a join.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import add_columns, slices
from statharmony.llm.fm_index import FIRST_WORD, GAP, PhraseIndex

#: Letters, digits and everything beyond ASCII make up words; the rest parts them. A-Z count as a-z.
TO_WORDS = bytes(b if b > 0x7F or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else b + 32 if 0x41 <= b <= 0x5A else 0x20
                 for b in range(256))
WORD = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Characters of text in one index, and bytes of items that are sent to the tasks at a time.
INDEX_CHARS = 8 << 20
ITEMS_AT_ONCE = 2 << 20

SPANS = T.ArrayType(T.StructType([T.StructField("first_word", T.IntegerType()), T.StructField("n_words", T.IntegerType())]))
FIELDS = [T.StructField("n_words", T.LongType()), T.StructField("spans", SPANS),
          T.StructField("item_ids", T.ArrayType(T.StringType()))]


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TO_WORDS).split()


@dataclass
class Phrases:
    """Distinct phrases as word numbers, and the items that hold each."""

    numbers: dict[bytes, int]
    rows: np.ndarray
    lengths: np.ndarray
    items: list[set[str]]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window: int) -> Phrases:
        numbers: dict[bytes, int] = {}
        found: dict[tuple[int, ...], set[str]] = {}
        for item_id, text in items:
            numbered = [numbers.setdefault(w, len(numbers) + FIRST_WORD) for w in words(text)]
            for k in range(max(1, len(numbered) - window + 1) if numbered else 0):
                found.setdefault(tuple(numbered[k:k + window]), set()).update([item_id] if item_id is not None else [])
        rows = np.zeros((len(found), window), np.int64)
        for k, phrase in enumerate(found):
            rows[k, :len(phrase)] = phrase
        return cls(numbers, rows, np.array([len(p) for p in found], np.int64), list(found.values()))


def known_runs(text: np.ndarray, shortest: int) -> np.ndarray:
    """Places of words that can be part of a phrase: those in runs of at least
    ``shortest`` words that occur in phrases."""
    known = np.concatenate(([0], (text >= FIRST_WORD).astype(np.int8), [0]))
    change = np.flatnonzero(np.diff(known))
    starts, ends = change[::2], change[1::2]
    long_enough = ends - starts >= shortest
    marks = np.zeros(len(text) + 1, np.int8)
    marks[starts[long_enough]] += 1
    marks[ends[long_enough]] -= 1
    return np.cumsum(marks[:-1], dtype=np.int8).astype(bool)


def find_phrases(texts: list[str | None], phrases: Phrases) -> tuple[np.ndarray, np.ndarray, list[set[str]]]:
    """Words of each text, a mark for every word of all texts (and one behind
    each text) that a phrase covers, and the items found in each text."""
    number, parts = phrases.numbers.get, []
    for text in texts:
        split = words(text)
        parts.append(np.fromiter(map(number, split, repeat(GAP)), np.int64, len(split)))
        parts.append(np.array([GAP]))
    sizes = np.array([len(p) for p in parts[::2]], np.int64)
    text = np.concatenate(parts)
    ends = np.cumsum(sizes + 1)
    items: list[set[str]] = [set() for _ in texts]
    covered = np.zeros(len(text) + 1, np.int64)
    places = np.flatnonzero(known_runs(text, int(phrases.lengths.min()))) if len(phrases.rows) else np.zeros(0, np.int64)
    if len(places):
        # runs keep one gap between them
        apart = np.concatenate(([0], np.cumsum(np.diff(places) > 1)))
        indexed = np.full(len(places) + int(apart[-1]), GAP, np.int64)
        indexed[np.arange(len(places)) + apart] = text[places]
        original = np.zeros(len(indexed), np.int64)
        original[np.arange(len(places)) + apart] = places
        index = PhraseIndex(indexed, len(phrases.numbers) + FIRST_WORD)
        low, high = index.search(phrases.rows, phrases.lengths)
        times = high - low
        phrase = np.repeat(np.arange(len(times)), times)
        rows = np.arange(len(phrase)) - np.repeat(np.cumsum(times) - times, times) + low[phrase]
        start = original[index.locate(rows)]
        np.add.at(covered, start, 1)
        np.add.at(covered, start + phrases.lengths[phrase], -1)
        found = np.unique(np.stack((np.searchsorted(ends, start, side="right"), phrase)), axis=1)
        for text_number, k in found.T.tolist():
            items[text_number] |= phrases.items[k]
    return sizes, np.cumsum(covered[:-1]) > 0, items


def add_passages(docs: DataFrame, benchmark: DataFrame, window: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``spans`` (words that benchmark phrases cover,
    as merged runs) and ``item_ids`` (items with a phrase in the text, sorted).

    A NULL or empty text has no words; an item without words has no phrases; the
    passages of an item whose id is NULL are found, but no item is named. A large
    benchmark goes to the tasks in several parts.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_parts = size // ITEMS_AT_ONCE + 1
    part_of = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts))
    made = docs
    for k in range(n_parts):
        made = _add_part(made, Phrases.of([tuple(r) for r in items.filter(part_of == k).collect()], window), text, k > 0)
    return made


def _add_part(docs: DataFrame, phrases: Phrases, text: str, further: bool) -> DataFrame:
    source = F.struct(F.col(text).alias("text"), *(["spans", "item_ids"] if further else []))

    def compute(rows: pa.Array) -> list[pa.Array]:
        texts = rows.field("text").to_pylist()
        earlier = list(zip(rows.field("spans").to_pylist(), rows.field("item_ids").to_pylist())) if further else []
        counts, spans, ids = [], [], []
        for start, end in slices(texts, INDEX_CHARS):
            sizes, covered, items = find_phrases(texts[start:end], phrases)
            first = np.cumsum(sizes + 1) - sizes - 1
            for k, (before, n) in enumerate(zip(first, sizes)):
                mark, named = covered[before:before + n], items[k]
                if earlier:
                    mark = mark.copy()
                    for s in earlier[start + k][0]:
                        mark[s["first_word"]:s["first_word"] + s["n_words"]] = True
                    named = named.union(earlier[start + k][1])
                change = np.flatnonzero(np.diff(np.concatenate(([0], mark.astype(np.int8), [0])))) if mark.any() else mark[:0]
                spans.append([{"first_word": int(a), "n_words": int(b - a)} for a, b in zip(change[::2], change[1::2])])
                ids.append(sorted(named))
            counts += sizes.tolist()
        return [pa.array(counts, pa.int64()), pa.array(spans, pa.list_(pa.struct([("first_word", pa.int32()), ("n_words", pa.int32())]))),
                pa.array(ids, pa.list_(pa.string()))]

    return add_columns(docs.withColumn("__searched", source), "__searched", FIELDS, compute)


def without_passages(text: str, spans: list[dict]) -> str:
    """``text`` without the covered words and what stands between them."""
    places = [m.span() for m in WORD.finditer(text)]
    kept, last = [], 0
    for span in spans:
        kept.append(text[last:places[span["first_word"]][0]])
        last = places[span["first_word"] + span["n_words"] - 1][1]
    return "".join([*kept, text[last:]])


def remove_passages(docs: DataFrame, text: str = "text") -> DataFrame:
    """Cut the ``spans`` of :func:`add_passages` out of the texts. Texts without
    a span stay as they are and do not leave the JVM."""
    found = F.when(F.size("spans") > 0, F.struct(F.col(text).alias("text"), "spans"))

    def compute(rows: pa.Array) -> list[pa.Array]:
        return [pa.array([r and without_passages(r["text"], r["spans"]) for r in rows.to_pylist()], pa.string())]

    cut = add_columns(docs.withColumn("__found", found), "__found", [T.StructField("__cut", T.StringType())], compute)
    return cut.withColumn(text, F.coalesce("__cut", text)).select(docs.columns)
