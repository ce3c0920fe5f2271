"""Toxicity scores from two Kneser-Ney language models, one for each class.

In each class, a word counts by the number of different words that it follows,
so a line that a few texts repeat weighs little. What the discount takes from
these counts goes to the counts of both classes together: a word that is rare in
a class is about as likely in either. A text's evidence is the difference of the
two log-likelihoods for each word, over the whole text and in its most telling
passage; a logistic curve fitted on labelled texts that the models have not seen
turns it into a score. Then those texts are counted, too. Words are scored one by
one: a toxic expression made of ordinary words is not recognized.

A word whose count exceeds the discount in neither class has no evidence. All
other words are in the model, which grows with the corpus: it is a sorted file
that each executor gets once and maps into memory.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import add_columns, bound_batches, slices, small_parts, written

#: Words of the model that pass through the driver at a time.
WORDS_AT_A_TIME = 4_000_000
#: Words whose pairs a task merges before it gives them on.
MERGED_WORDS = 500_000
#: What each count gives to the shared ones. A word seen behind one or two others keeps nothing.
DISCOUNT = 2.0
#: Words in the passage that counts besides the whole text.
PASSAGE = 2
#: Of the training texts, one in so many fits the curve; the curve sees at most CURVE_ROWS of them.
CURVE_SHARE = 5
CURVE_ROWS = 50_000
#: Letters and everything beyond ASCII make up words. A-Z count as a-z.
TO_WORDS = bytes(b if b > 0x7F or 0x61 <= b <= 0x7A or b == 0x27 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
#: Stands before the first word of a text.
START = 1
MIX = np.uint64(0x9E3779B97F4A7C15)
#: Folders of evidence files. New executors may ask for them as long as the driver runs; they go when it ends.
FOLDERS: list[tempfile.TemporaryDirectory] = []


class WordNumbers(dict):
    """64-bit numbers of words, remembered for the words a task meets."""

    def __missing__(self, word: bytes) -> int:
        number = xxhash.xxh64_intdigest(word)
        if len(self) < 150_000:
            self[word] = number
        return number


NUMBERS = WordNumbers()


def numbered_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of all words and of the words before them, and how many each text has."""
    split = [(t or "").encode().translate(TO_WORDS).split() for t in texts]
    sizes = np.array([len(w) for w in split], np.int64)
    word = np.fromiter(map(NUMBERS.__getitem__, chain.from_iterable(split)), np.uint64, int(sizes.sum()))
    before = np.concatenate(([START], word[:-1])).astype(np.uint64)
    ends = np.cumsum(sizes)
    before[(ends - sizes)[sizes > 0]] = START
    return word, before, sizes


def count_pairs(labelled: DataFrame, text: str, toxic: str) -> DataFrame:
    """``word`` numbers with each different word ``before`` them and the sum of
    the ``classes`` that have the pair: 1 toxic, 2 ordinary, and 4 and 8 for the
    same in texts that fit the curve. Tasks merge what they hold before the exchange."""
    bound_batches(labelled.sparkSession)

    def merged(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        word, before, label = map(np.concatenate, zip(*held))
        found = []
        for class_ in (1, 2, 4, 8):
            own = np.flatnonzero(label == class_)
            _, first = np.unique(before[own] * MIX ^ word[own], return_index=True)
            found.append((word[own[first]].view(np.int64), before[own[first]].view(np.int64), np.full(len(first), class_, np.int8)))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["word", "before", "classes"])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in small_parts(parts):
            word, before, sizes = numbered_words(part.column(0).to_pylist())
            held.append((word, before, np.repeat(part.column(1).to_numpy(), sizes)))
            size += len(word)
            if size >= MERGED_WORDS:
                made, held, size = merged(held), [], 0
                yield made
                del made
                pa.default_memory_pool().release_unused()
        if held:
            yield merged(held)

    class_ = F.when(F.col(toxic) > 0, 1).otherwise(2) * F.when(fits_curve(text), 4).otherwise(1)
    counted = labelled.select(F.col(text), class_.cast("byte")).mapInArrow(count, "word long, before long, classes byte")
    return counted.groupBy("word", "before").agg(F.bit_or("classes").alias("classes"))


def fits_curve(text: str) -> Column:
    return F.pmod(F.xxhash64(text), F.lit(CURVE_SHARE)) == 0


class Evidence:
    """Log-likelihood ratios (toxic to ordinary) of words, in two files sorted by
    the words' 64-bit numbers. Spark copies them to every executor."""

    def __init__(self, name: str):
        self.name, self.mapped = name, None

    def __getstate__(self) -> dict:
        return {"name": self.name, "mapped": None}

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        if self.mapped is None:
            paths = [(SparkFiles.get(f"{self.name}.{part}"), kind) for part, kind in (("words", np.int64), ("ratios", np.float32))]
            self.mapped = tuple(np.memmap(p, kind, "r").view(np.ndarray) if os.path.getsize(p) else np.zeros(0, kind) for p, kind in paths)
        return self.mapped

    def of(self, texts: list[str | None]) -> np.ndarray:
        """Evidence for each word in the whole text and in its most telling passage."""
        word, _, sizes = numbered_words(texts)
        ratio = np.zeros(len(word))
        words, ratios = self.tables()
        if len(words):
            word = word.view(np.int64)
            place = np.minimum(np.searchsorted(words, word), len(words) - 1)
            ratio = np.where(words[place] == word, ratios[place], 0.0).astype(float)
        sums = np.concatenate(([0.0], np.cumsum(ratio)))
        out = np.zeros((len(texts), 2))
        for k, (end, n) in enumerate(zip(np.cumsum(sizes).tolist(), sizes.tolist())):
            if n:
                own = sums[end - n:end + 1]
                width = min(n, PASSAGE)
                out[k] = (own[-1] - own[0]) / n, (own[width:] - own[:-width]).max() / PASSAGE
        return out


def count_words(pairs: DataFrame) -> DataFrame:
    """For each word, the different words that it follows: in toxic texts, in
    ordinary ones and in both together; ``t1``, ``t0`` and ``t`` without the
    texts that fit the curve, ``all1``, ``all0`` and ``all`` with them."""
    within = lambda classes: F.sum((F.col("classes").bitwiseAND(classes) > 0).cast("long"))
    counts = {"t1": 1, "t0": 2, "t": 3, "all1": 5, "all0": 10, "all": 15}
    return written(pairs.groupBy("word").agg(*[within(c).alias(name) for name, c in counts.items()]), "word-counts")


def learn(words: DataFrame, toxic: str, ordinary: str, both: str) -> Evidence:
    """Both models from three counts of :func:`count_words`."""
    spare = lambda c: F.sum(F.least(F.col(c), F.lit(DISCOUNT)))
    known = (F.col(toxic) > DISCOUNT) | (F.col(ordinary) > DISCOUNT)
    totals = words.agg(F.sum(toxic), F.sum(ordinary), F.sum(both), spare(toxic), spare(ordinary), F.count_if(known)).first()
    t1, t0, t = [max(1, x or 0) for x in totals[:3]]
    shared = F.col(both) / t

    def likelihood(count: str, size: int, spared: float | None):
        """The discounted share of a count, and the shared one for what is left."""
        return F.greatest(F.col(count) - DISCOUNT, F.lit(0.0)) / size + (spared or size) / size * shared

    ratios = words.filter(known).select("word", F.log(likelihood(toxic, t1, totals[3]) / likelihood(ordinary, t0, totals[4])).cast("float").alias("ratio"))
    return save_evidence(ratios, totals[5])


def save_evidence(ratios: DataFrame, n_words: int) -> Evidence:
    """The files of ``ratios`` (word, ratio). The numbers of words are spread
    evenly, so equal ranges of them hold about equally many words."""
    name, n_parts = f"evidence-{uuid4().hex}", n_words // WORDS_AT_A_TIME + 1
    folder = tempfile.TemporaryDirectory(prefix="evidence-")
    FOLDERS.append(folder)
    paths = [os.path.join(folder.name, f"{name}.{part}") for part in ("words", "ratios")]
    edges = [-(1 << 63) + (k << 64) // n_parts for k in range(n_parts)] + [(1 << 63) - 1]
    with open(paths[0], "wb") as words, open(paths[1], "wb") as values:
        for low, high in zip(edges, edges[1:]):
            got = ratios.filter(F.col("word").between(low, high - (high != edges[-1]))).toArrow()
            word = got.column("word").to_numpy()
            order = np.argsort(word)
            words.write(word[order].astype(np.int64).tobytes())
            values.write(got.column("ratio").to_numpy()[order].astype(np.float32).tobytes())
    for path in paths:
        ratios.sparkSession.sparkContext.addFile(path)
    return Evidence(name)


def fit_curve(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression with a small ridge: weights of both values and the offset."""
    x = np.column_stack((evidence, np.ones(len(evidence))))
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-2, 1e-2, 1e-4])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    evidence: Evidence
    weights: np.ndarray

    def scores(self, texts: list[str | None]) -> np.ndarray:
        made = [self.evidence.of(texts[a:b]) for a, b in slices(texts, 4 << 20)]
        x = np.concatenate([np.zeros((0, 2)), *made])
        return 1 / (1 + np.exp(-np.clip(x @ self.weights[:2] + self.weights[2], -30, 30)))


def train(labelled: DataFrame, text: str = "text", toxic: str = "toxic") -> ToxicityModel:
    """Models and curve from ``labelled`` texts (1 toxic, 0 ordinary, NULL left
    out). Without texts of both classes every score is the share of toxic ones."""
    rows = labelled.filter(F.col(toxic).isNotNull()).select(text, toxic)
    words = count_words(count_pairs(rows, text, toxic))
    unseen = learn(words, "t1", "t0", "t")
    sample = add_evidence(rows.filter(fits_curve(text)), unseen, text).select("evidence", toxic).limit(CURVE_ROWS).toArrow()
    x = np.array(sample.column("evidence").to_pylist(), float).reshape(-1, 2)
    return ToxicityModel(learn(words, "all1", "all0", "all"), fit_curve(x, sample.column(toxic).to_numpy().astype(float)))


def add_evidence(docs: DataFrame, evidence: Evidence, text: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(evidence)

    def compute(texts: pa.Array) -> list[pa.Array]:
        rows = texts.to_pylist()
        made = [x for a, b in slices(rows, 4 << 20) for x in shared.value.of(rows[a:b]).tolist()]
        return [pa.array(made, pa.list_(pa.float64()))]

    return add_columns(docs, text, [T.StructField("evidence", T.ArrayType(T.DoubleType()))], compute)


def add_scores(docs: DataFrame, model: ToxicityModel, text: str = "text", name: str = "score") -> DataFrame:
    """``docs`` with the toxicity of each whole text, from 0 to 1. NULL and
    empty texts have no evidence and get the score of a text without any."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(shared.value.scores(texts.to_pylist()), pa.float64())]

    return add_columns(docs, text, [T.StructField(name, T.DoubleType())], compute)
