"""Language of texts, word first: known words by their frequency in each language,
unseen words by the longest known runs of their letters.

A word that some labelled text has speaks by its share of each language's words.
Any other word is read letter by letter: at each letter counts the longest run of
up to four letters ending there that the vocabulary knows, down to the letter alone.

The vocabulary grows with the corpus. Its frequent part, whose size is bounded,
goes to every task and settles most words where the text is; the rare words of a
text meet the rest of the vocabulary in a join. Where the line is drawn changes no result.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import add_columns, bound_batches, slices, small_parts, written

#: Han and kana are written without spaces, so each of their signs is a word.
WORDS = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}]|[\p{L}--[\p{Han}\p{Hiragana}\p{Katakana}]][\p{L}\p{M}--[\p{Han}\p{Hiragana}\p{Katakana}]]*", regex.V1)
LONGEST_RUN = 4
#: Entries and bytes of a table that every task holds.
FREQUENT, TABLE_BYTES = 500_000, 32 << 20
#: Different words that a task counts before it gives them on.
COUNTED = 1_000_000
UNKNOWN = "und"


def words(text: str | None) -> list[str]:
    return WORDS.findall((text or "").lower())


def runs(word: str) -> Iterator[str]:
    """All runs of up to ``LONGEST_RUN`` signs of a word between two spaces, without the spaces alone."""
    marked = f" {word} "
    return (marked[k:k + n] for n in range(1, LONGEST_RUN + 1) for k in range(len(marked) - n + 1) if n > 1 or marked[k] != " ")


@dataclass
class Frequencies:
    """Logarithms of the shares that entries have in each language, for the frequent entries."""

    totals: np.ndarray
    entries: list[str]
    counts: np.ndarray

    def __post_init__(self):
        self.place: dict[str, int] | None = None

    def logs(self, counts: np.ndarray) -> np.ndarray:
        """An entry that a language lacks counts there as if all texts together had it once more."""
        return np.log(counts / np.maximum(self.totals, 1) + 1 / max(1.0, self.totals.sum()))

    def look_up(self, entries: list[str]) -> np.ndarray:
        """Rows of ``known`` for ``entries``; -1 for those that are not frequent."""
        if self.place is None:
            self.place = {e: k for k, e in enumerate(self.entries)}
            self.known = self.logs(self.counts).astype(np.float32)
        return np.fromiter(map(self.place.get, entries, repeat(-1)), np.int64, len(entries))


@dataclass
class LanguageModel:
    languages: list[str]
    frequent: Frequencies
    runs: Frequencies
    #: ``word`` and ``counts`` of the words that are not frequent.
    rare: DataFrame | None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "rare": None}

    def of_unseen(self, word: str) -> np.ndarray:
        """Evidence of a word that no labelled text has: the mean over its letters."""
        marked = f" {word} "
        known = self.runs.look_up([marked[max(0, end - n):end] for end in range(2, len(marked) + 1) for n in range(LONGEST_RUN, 0, -1)])
        known = known.reshape(-1, LONGEST_RUN)
        longest = known[np.arange(len(known)), (known >= 0).argmax(axis=1)]
        return self.runs.known[longest[longest >= 0]].mean(axis=0) if (longest >= 0).any() else np.zeros(len(self.languages))


def count_by_language(rows: DataFrame, n_languages: int, entries: Callable[[str, int], Iterable[str]]) -> DataFrame:
    """``entry`` and its ``counts`` in each language, for what ``entries`` finds in the
    first column of ``rows``, the second being the number of the language."""
    bound_batches(rows.sparkSession)

    def counted(held: dict[int, Counter]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(chain.from_iterable(held.values()), pa.string()),
                                           pa.array(np.repeat(np.array(list(held), np.int32), [len(c) for c in held.values()])),
                                           pa.array(chain.from_iterable(c.values() for c in held.values()), pa.int64())], names=["entry", "language", "n"])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, Counter] = {}
        for part in small_parts(parts):
            for text, language in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                held.setdefault(language, Counter()).update(entries(text))
            if sum(map(len, held.values())) >= COUNTED:
                yield counted(held)
                held = {}
        if held:
            yield counted(held)

    found = rows.mapInArrow(count, "entry string, language int, n long")
    sums = [F.coalesce(F.sum(F.when(F.col("language") == k, F.col("n"))), F.lit(0)) for k in range(n_languages)]
    return written(found.groupBy("entry").agg(F.array(*sums).alias("counts")), "frequencies")


def split_frequent(counted: DataFrame, n_languages: int, most: int) -> tuple[Frequencies, DataFrame]:
    """The most frequent entries, at most ``most`` and as many as ``TABLE_BYTES`` hold, and the rest."""
    most = min(most, TABLE_BYTES // (4 * max(1, n_languages)))
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, b: a + b)
    # by powers of two: 64 rows at most
    sizes = counted.groupBy(F.floor(F.log2(total)).alias("power")).agg(F.count(F.lit(1)).alias("n"), *[F.sum(F.col("counts")[k]) for k in range(n_languages)])
    sizes = sorted(sizes.collect(), reverse=True)
    least = 64
    for power, n, *_ in sizes:
        most -= n
        if most < 0:
            break
        least = power
    frequent = counted.filter(total >= F.lit(2.0 ** least)).toArrow()
    counts = np.array(frequent.column("counts").to_pylist(), float).reshape(-1, n_languages)
    totals = np.array([r[2:] for r in sizes], float).reshape(-1, n_languages).sum(axis=0)
    return Frequencies(totals, frequent.column("entry").to_pylist(), counts.astype(np.float32)), counted.filter(total < F.lit(2.0 ** least))


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", frequent: int = FREQUENT) -> LanguageModel:
    """A model of all words in ``labelled`` texts; rows without a text or language are left out.
    The names of the languages and ``frequent`` words pass through the driver."""
    rows = labelled.filter(F.col(text).isNotNull() & F.col(lang).isNotNull())
    languages = [r[0] for r in rows.groupBy(lang).count().orderBy(F.desc("count"), lang).collect()]
    n = len(languages)
    if not n:
        return LanguageModel([], None, None, None)
    numbers = labelled.sparkSession.createDataFrame(list(zip(languages, range(n))), f"{lang} {rows.schema[lang].dataType.simpleString()}, __number int")
    numbered = rows.select(text, lang).join(F.broadcast(numbers), lang).select(text, "__number")
    vocabulary = count_by_language(numbered, n, words)
    known, rare = split_frequent(vocabulary, n, frequent)
    # each word of a language counts once, so that unseen words are read by what rare ones are made of
    spoken = vocabulary.select("entry", F.posexplode("counts").alias("language", "n")).filter("n > 0").select("entry", "language")
    return LanguageModel(languages, known, split_frequent(count_by_language(spoken, n, runs), n, FREQUENT)[0], rare)


def add_language(docs: DataFrame, model: LanguageModel, text: str = "text", name: str = "lang_pred", score: str = "score") -> DataFrame:
    """``docs`` without ``text``, with the likeliest language of each whole text and
    the model's ``score`` for it, from 0 to 1.

    NULL texts and texts without a letter are ``und`` with score 0, and so are
    all texts if nothing was learned. Equal evidence goes to the language with more labelled
    texts. Repeated rows stay apart. Give only narrow columns beside the text.
    """
    n = len(model.languages)
    kept = [c for c in docs.columns if c not in (text, name, score)]
    rows = docs.select(F.struct(F.lit(0).alias("__"), *kept).alias("row"), text)
    if not n:
        return rows.select(*[F.col("row")[c].alias(c) for c in kept], F.lit(UNKNOWN).alias(name), F.lit(0.0).alias(score))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    left = T.ArrayType(T.StructType().add("entry", T.StringType()).add("n", T.LongType()))
    fields = [T.StructField("found", T.LongType()), T.StructField("evidence", T.ArrayType(T.DoubleType())), T.StructField("left", left)]

    def read(texts: pa.Array) -> list[pa.Array]:
        table, texts = shared.value.frequent, texts.to_pylist()
        found, evidence, rest = [], [], []
        for a, b in slices(texts):
            split = [words(t) for t in texts[a:b]]
            sizes = np.array([len(w) for w in split], np.int64)
            place = table.look_up(list(chain.from_iterable(split)))
            text_of, known = np.repeat(np.arange(b - a), sizes), place >= 0
            evidence.append(np.stack([np.bincount(text_of[known], table.known[place[known], k], b - a) for k in range(n)], axis=1))
            ends = np.cumsum(sizes)
            for own, end in zip(split, ends.tolist()):
                unknown = np.flatnonzero(~known[end - len(own):end]).tolist()
                rest.append([{"entry": w, "n": k} for w, k in Counter([own[j] for j in unknown]).items()])
            found += sizes.tolist()
        evidence = np.concatenate([np.zeros((0, n)), *evidence])
        return [pa.array(found, pa.int64()), pa.array(evidence.tolist(), pa.list_(pa.float64())),
                pa.array(rest, pa.list_(pa.struct([("entry", pa.string()), ("n", pa.int64())])))]

    def judge(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = shared.value
        for part in parts:
            entries, times = part.column("entry").to_pylist(), part.column("n").to_numpy()
            known = part.column("counts").is_valid().to_numpy(zero_copy_only=False)
            evidence = np.zeros((len(entries), n))
            counts = np.array(part.column("counts").drop_null().to_pylist(), float).reshape(-1, n)
            evidence[known] = table.frequent.logs(counts)
            unseen = {}
            for k in np.flatnonzero(~known).tolist():
                if entries[k] not in unseen:
                    unseen[entries[k]] = table.of_unseen(entries[k])
                evidence[k] = unseen[entries[k]]
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array((evidence * times[:, None]).tolist(), pa.list_(pa.float64()))], names=["id", "evidence"])

    first = written(add_columns(rows.withColumn("id", F.monotonically_increasing_id()), text, fields, read), "words-found")
    pairs = first.select("id", F.explode("left").alias("w")).select("id", "w.*").join(model.rare, "entry", "left")
    settled = pairs.mapInArrow(judge, "id long, evidence array<double>")
    none = F.lit(None)
    both = (first.select("id", "row", "found", "evidence")
            .unionByName(settled.select("id", none.cast(first.schema["row"].dataType).alias("row"), none.cast("long").alias("found"), "evidence")))
    summed = both.groupBy("id").agg(F.first("row", ignorenulls=True).alias("row"), F.max("found").alias("found"),
                                    F.array(*[F.sum(F.col("evidence")[k]) for k in range(n)]).alias("evidence"))
    best = F.array_max("evidence")
    likely = F.get(F.array(*[F.lit(v) for v in model.languages]), (F.array_position("evidence", best) - 1).cast("int"))
    certain = 1 / F.aggregate("evidence", F.lit(0.0), lambda total, e: total + F.exp(e - best))
    return summed.select(*[F.col("row")[c].alias(c) for c in kept], F.when(F.col("found") > 0, likely).otherwise(UNKNOWN).alias(name),
                         F.when(F.col("found") > 0, certain).otherwise(0.0).alias(score))
