"""Language of texts against the same scores computed in plain Python."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pytest

from statharmony.llm import language_id

LABELLED = [("the cat and the dog", "en"), ("the house", "en"), ("Der Hund und die Katze", "de"), ("das Haus, der Hund", "de"), ("el perro y la casa", "es"),
            (None, "en"), ("nothing", None), ("", "es"), ("12 34", "de")]
TEXTS = [None, "", " 12 ² .", "the dog", "THE\nHUND der", "catz doghouse", "ñandú", "casas", "Ω", "x" * 4000, "the " * 3000 + "Hund", "der Hund", "der Hund"]


def plain_scores(text):
    """Logarithm of each language's likelihood, and its sum of labelled words."""
    split = lambda t: re.findall(r"[^\W\d_]+", (t or "").lower())
    known, pieces = defaultdict(Counter), defaultdict(Counter)
    for t, lang in LABELLED:
        if t is not None and lang:
            known[lang].update(split(t))
    for lang, found in known.items():
        for w in found:
            pieces[lang].update(p for n in range(1, 5) for k in range(len(w) + 3 - n) if (p := f" {w} "[k:k + n]) != " ")

    def log(table, entry):
        whole = sum(c.total() for c in table.values())
        return {lang: math.log(c[entry] / c.total() + 1 / whole) for lang, c in table.items()}

    scores = dict.fromkeys(known, 0.0)
    for w in split(text):
        if any(w in c for c in known.values()):
            parts = [log(known, w)]
        else:
            ending = [[p for n in (4, 3, 2, 1) if any((p := f" {w} "[max(0, e - n):e]) in c for c in pieces.values())][:1] for e in range(2, len(w) + 3)]
            parts = [log(pieces, p[0]) for p in ending if p]
        for lang in scores:
            scores[lang] += sum(p[lang] for p in parts) / max(1, len(parts))
    return scores


@pytest.mark.parametrize("frequent", [0, 6, 1000])
def test_scores_equal_the_plain_ones_wherever_words_are_looked_up(spark, frequent):
    model = language_id.train(spark.createDataFrame(LABELLED, "text string, lang string"), frequent=frequent)
    docs = spark.createDataFrame([(k, t, "kept", 1, 2) for k, t in enumerate(TEXTS)], "id int, text string, row string, found int, entry int")
    got = {r.id: r for r in language_id.add_language(docs, model).collect()}
    assert len(got) == len(TEXTS) and all((r["row"], r.found, r.entry) == ("kept", 1, 2) for r in got.values())
    for k, text in enumerate(TEXTS):
        if not re.search(r"[^\W\d_²]", text or ""):
            assert (got[k].lang_pred, got[k].score) == ("und", 0.0)
            continue
        scores = plain_scores(text)
        best = max(scores.values())
        assert scores[got[k].lang_pred] == pytest.approx(best, abs=1e-3)
        assert got[k].score == pytest.approx(1 / sum(math.exp(s - best) for s in scores.values()), abs=1e-3)


def test_nothing_learned_and_nothing_to_read(spark):
    texts = spark.createDataFrame([("a text", None)], "text string, lang string")
    nothing = language_id.train(texts)
    assert [tuple(r) for r in language_id.add_language(texts, nothing).collect()] == [(None, "und", 0.0)]
    model = language_id.train(spark.createDataFrame(LABELLED, "text string, lang string"))
    assert language_id.add_language(texts.limit(0), model).collect() == []


def test_signs_without_spaces_are_words():
    assert language_id.words("漢字とKanji cafés") == ["漢", "字", "と", "kanji", "cafés"]
