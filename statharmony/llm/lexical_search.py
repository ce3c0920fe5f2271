"""Ranked search: the best documents for each of many texts, by the words they share.

Documents become postings of the words that the searched items have. Each task
inverts the postings it holds and goes through an item's words from the rarest to
the most frequent, adding up one score for each document. Once the words that are
left could not lift a new document to the k-th best score, no new one is taken up;
those found so far are scored to the end. So frequent words are looked up for a few
documents only, and every returned score is exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import add_columns, slices, written
from statharmony.llm.contamination import words

#: Bytes of items that are searched for at a time, and postings that a task inverts at a time.
ITEMS_AT_ONCE, POSTINGS = 2 << 20, 2_000_000
#: A text of average length counts 100; so many hundredths of that follow its length.
LENGTH_SHARE = 75
#: Repeats of a word add ever less: of t, 1000 * t / (1000 * t + SATURATION * length) counts.
SATURATION = 8


@dataclass
class Items:
    """The searched items: their ids, and the numbers and repeats of their words."""

    ids: pa.Array
    numbers: dict[bytes, int]
    words: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, rows: pa.Table) -> Items:
        ids, texts = rows.column(0).combine_chunks(), {}
        for k, (item_id, text) in enumerate(zip(ids.to_pylist(), rows.column(1).to_pylist())):
            texts.setdefault(item_id, (k, Counter()))[1].update(words(text))
        numbers: dict[bytes, int] = {}
        counted = [(np.array([numbers.setdefault(w, len(numbers)) for w in c], np.int64), np.array(list(c.values()), np.int64)) for _, c in texts.values()]
        return cls(ids.take(pa.array([k for k, _ in texts.values()], pa.int64())), numbers, counted)


@dataclass
class Statistics:
    """What scores need of the whole collection: documents with a word, their words, and a weight for each word."""

    n_docs: int
    n_words: int
    weights: np.ndarray


class Postings:
    """Inverted postings of some documents, with what each adds to a score."""

    def __init__(self, doc_ids: pa.Array, n_words: np.ndarray, sizes: np.ndarray, term: np.ndarray, times: np.ndarray, known: Statistics):
        self.doc_ids, self.n_docs = doc_ids, len(doc_ids)
        self.order = pc.rank(doc_ids, "ascending", null_placement="at_end", tiebreaker="first").to_numpy()
        # plain integers, since the product may need more than 64 bits
        length = 100 - LENGTH_SHARE + (n_words.astype(object) * (LENGTH_SHARE * known.n_docs) // max(1, known.n_words)).astype(np.int64)
        doc = np.repeat(np.arange(self.n_docs), sizes)
        by_term = np.argsort(term, kind="stable")
        self.doc, term, times = doc[by_term], term[by_term], times[by_term]
        self.gain = known.weights[term] * ((10**9 * times) // (1000 * times + SATURATION * length[self.doc]))
        self.start = np.searchsorted(term, np.arange(len(known.weights) + 1))
        self.most = np.zeros(len(known.weights), np.int64)
        held = np.flatnonzero(np.diff(self.start))
        if len(held):
            self.most[held] = np.maximum.reduceat(self.gain, self.start[held])

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents for ``terms`` (rarest first) and their scores;
        those below ``least`` may be missing."""
        total = np.zeros(self.n_docs, np.int64)
        left = np.cumsum((self.most[terms] * repeats)[::-1])[::-1]
        at = 0
        while at < len(terms) and left[at] >= least:
            a, b = self.start[terms[at]], self.start[terms[at] + 1]
            if b > a:
                total[self.doc[a:b]] += repeats[at] * self.gain[a:b]
                if self.n_docs >= k:
                    least = max(least, int(np.partition(total, self.n_docs - k)[self.n_docs - k]))
            at += 1
        docs = np.flatnonzero(total)
        if at < len(terms):
            docs = docs[total[docs] + left[at] >= least]
            for term, times in zip(terms[at:].tolist(), repeats[at:].tolist()):
                a, b = self.start[term], self.start[term + 1]
                if b > a:
                    place = np.minimum(np.searchsorted(self.doc[a:b], docs), b - a - 1) + a
                    total[docs] += np.where(self.doc[place] == docs, times * self.gain[place], 0)
        docs = docs[np.lexsort((self.order[docs], -total[docs]))[:k]]
        return docs, total[docs]


def find_postings(docs: DataFrame, items: Items, text: str) -> DataFrame:
    """``docs`` with ``n_words``, and the ``terms`` (words of ``items``, by number) and ``times`` of each text."""
    shared = docs.sparkSession.sparkContext.broadcast(items)
    ints = T.ArrayType(T.IntegerType())
    fields = [T.StructField("n_words", T.LongType()), T.StructField("terms", ints), T.StructField("times", ints)]

    def find(texts: pa.Array) -> list[pa.Array]:
        number, texts = shared.value.numbers, texts.to_pylist()
        width = max(1, len(number))
        sizes, kinds, terms, times = [], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for a, b in slices(texts):
            split = [words(t) for t in texts[a:b]]
            own = np.array([len(w) for w in split], np.int64)
            term = np.fromiter(map(number.get, chain.from_iterable(split), repeat(-1)), np.int64, int(own.sum()))
            pair, n = np.unique((np.repeat(np.arange(b - a), own) * width + term)[term >= 0], return_counts=True)
            sizes.append(own)
            kinds.append(np.bincount(pair // width, minlength=b - a))
            terms.append(pair % width)
            times.append(n)
        offsets = pa.array(np.concatenate(([0], np.cumsum(np.concatenate(kinds)))), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(x), pa.int32())) for x in (terms, times)]
        return [pa.array(np.concatenate([np.zeros(0, np.int64), *sizes])), *lists]

    return add_columns(docs, text, fields, find)


def measure(postings: DataFrame, n_terms: int) -> tuple[Statistics, np.ndarray]:
    """Statistics of the collection, and how many documents hold each term."""
    n_docs, n_words = postings.filter("n_words > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    held = np.zeros(n_terms, np.int64)
    for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()]
    return Statistics(n_docs, n_words, np.array(weights, np.int64)), held


def rank(postings: DataFrame, items: Items, k: int, item_type: T.DataType) -> DataFrame:
    """``item_id``, ``doc_id`` and ``score``: at least the ``k`` best documents of each item."""
    known, held = measure(postings, len(items.numbers))
    rarest_first = [np.argsort(held[terms], kind="stable") for terms, _ in items.words]
    shared = postings.sparkSession.sparkContext.broadcast((items, known, rarest_first))

    def search(parts: list[pa.RecordBatch], least: list[np.ndarray]) -> pa.RecordBatch:
        items, known, rarest_first = shared.value
        rows = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: rows.column(name).combine_chunks()
        terms, times = column("terms"), column("times")
        inverted = Postings(column("doc_id"), column("n_words").to_numpy(), pc.list_value_length(terms).to_numpy(),
                            terms.flatten().to_numpy().astype(np.int64), times.flatten().to_numpy().astype(np.int64), known)
        found = []
        for j, ((terms, repeats), order) in enumerate(zip(items.words, rarest_first)):
            docs, scores = inverted.best(terms[order], repeats[order], k, int(least[j][0]))
            least[j] = np.sort(np.concatenate((least[j], scores)))[-k:]
            found.append((np.full(len(docs), j), docs, scores))
        item, docs, scores = map(np.concatenate, zip(*found))
        return pa.RecordBatch.from_arrays([items.ids.take(pa.array(item)), inverted.doc_ids.take(pa.array(docs)), pa.array(scores)], names=["item_id", "doc_id", "score"])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the k best scores that this task has seen of each item
        least = [np.zeros(k, np.int64) for _ in shared.value[0].words]
        waiting, size = [], 0
        for part in parts:
            if part.num_rows and least:
                waiting.append(part)
                size += len(part.column("terms").flatten())
                if size >= POSTINGS:
                    yield search(waiting, least)
                    waiting, size = [], 0
        if waiting:
            yield search(waiting, least)

    schema = T.StructType([T.StructField("item_id", item_type), postings.schema["doc_id"], T.StructField("score", T.LongType())])
    return postings.filter(F.size("terms") > 0).select("doc_id", "n_words", "terms", "times").mapInArrow(run, schema)


def search(docs: DataFrame, items: DataFrame, k: int = 10, text: str = "text") -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the ``k`` best of
    ``docs`` (doc_id, text) for each of ``items`` (item_id, text), by whole texts.

    Only documents with a score above 0 are ranked, equal scores by ascending
    ``doc_id``, NULL last. NULL and empty texts find nothing and are not found.
    Rows of ``items`` with the same id are one item with the words of all their
    different texts. Repeated documents are ranked one by one. Items beyond
    ``ITEMS_AT_ONCE`` are searched for in several passes over ``docs``.
    """
    wanted = items.select("item_id", F.col("text").cast("string")).distinct()
    n_parts = (wanted.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // ITEMS_AT_ONCE + 1
    first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = None
    for part in range(n_parts):
        own = Items.of(wanted.filter(F.pmod(F.xxhash64("item_id"), F.lit(n_parts)) == part).toArrow())
        postings = written(find_postings(docs.select("doc_id", text), own, text), "postings")
        best = rank(postings, own, k, items.schema["item_id"].dataType)
        best = best.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
        ranked = best if ranked is None else ranked.unionByName(best)
    return ranked
