"""Token ids of whole texts by a byte-pair vocabulary of the tokenizers library.

Such a vocabulary never joins a word with the space behind it, so the ids of a
text are those of its words in a row. Each task encodes a word once, with the
library, and joins remembered ids for the rest. Texts in which white space or
special strings make the place of a word matter go to the library as a whole.
"""

from __future__ import annotations

import json
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

#: Remembered words of a task; more are encoded again when met.
CACHE_ENTRIES = 350_000
LONGEST_CACHED = 64
#: A mark behind a word made of letters is a token of its own.
MARKS = ",.;:!?"
#: White space other than plain spaces and line breaks.
RARE_SPACE = "[\t\x0b\x0c\r\x1c-\x1f\x85\xa0  -     　]"
#: Where spaces count: white space at the start, or side by side.
SPACE_RUNS = "^[ \n]|[ \n][ \n]"
#: Letters that every step of the library treats one by one.
PLAIN_LETTERS = [chr(c) for c in range(0x100) if chr(c).isalpha()]


class TextEncoder:
    """Encodes texts as unsigned 32-bit ids, without added tokens."""

    def __init__(self, tokenizer_file: str):
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        with open(tokenizer_file, encoding="utf-8") as f:
            rules = json.load(f)
        #: Whether the ids of a word depend on the space before it.
        self.spaced = rules["model"].get("end_of_word_suffix") is None
        special = [re.escape(t["content"]) for t in rules["added_tokens"]]
        self.whole = "|".join([RARE_SPACE, *special, *([SPACE_RUNS] if self.spaced else [])])
        self.known: dict[str, bytes] = {} if self.spaced else {"": b""}
        self.marks = dict(zip(MARKS, self.library(list(MARKS))))
        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = str.maketrans({c: as_bytes.pre_tokenize_str(c)[0][0] for c in PLAIN_LETTERS})
        self.space = as_bytes.pre_tokenize_str(" ")[0][0] if self.spaced else ""

    def library(self, texts: list[str]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of words. Where spaces count, a word stands for itself behind a
        space, and one that begins with a line break for just that. Words of
        plain letters go straight to the library's byte-pair model."""
        known, marks, tokenize = self.known, self.marks, self.tokenizer.model.tokenize
        made: list[bytes | None] = []
        others: dict[str, int] = {}
        for word in words:
            mark = marks.get(word[-1:])
            stem = word[:-1] if mark else word
            if not stem.isalpha() or max(stem) > "\xff":
                made.append(known.get(word))
                if made[-1] is None:
                    others[word] = len(made) - 1
                continue
            stem = stem if self.spaced else stem.lower()
            ids = known.get(stem)
            if ids is None:
                ids = np.array([t.id for t in tokenize(self.space + stem.translate(self.letters))], "<u4").tobytes()
                if len(known) < CACHE_ENTRIES and len(stem) <= LONGEST_CACHED:
                    known[stem] = ids
            made.append(ids + mark if mark else ids)
        spaced = [w if w[:1] == "\n" else " " + w for w in others] if self.spaced else list(others)
        for (word, place), ids in zip(others.items(), self.library(spaced)):
            made[place] = ids
            if len(known) < CACHE_ENTRIES and len(word) <= LONGEST_CACHED:
                known[word] = ids
        return made

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, ``end_id`` behind each text, and where each text
        starts (one more entry for the end). NULL texts count as empty."""
        texts = pc.fill_null(texts, "")
        whole = pc.match_substring_regex(texts, self.whole).to_numpy(zero_copy_only=False)
        if whole.any():
            ids, starts = self._encode(texts.filter(pa.array(~whole)), end_id)
            end = np.array([end_id], "<u4").tobytes()
            apart = iter([ids[a:b].tobytes() for a, b in zip(starts, starts[1:])])
            other = iter(self.library(texts.filter(pa.array(whole)).to_pylist()))
            parts = [next(other) + end if w else next(apart) for w in whole]
            return np.frombuffer(b"".join(parts), "<u4"), np.cumsum([0, *[len(p) // 4 for p in parts]])
        return self._encode(texts, end_id)

    def _encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        if not len(texts):
            return np.zeros(0, "<u4"), np.zeros(1, np.int64)
        if self.spaced:  # a line break goes before each text, so the first word, too, follows something
            lists = pc.split_pattern(pc.binary_join_element_wise("\n", pc.replace_substring(texts, "\n", " \n"), ""), " ")
        else:
            lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        encoded = self.encode_words(words.dictionary.to_pylist())
        of_word = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *[len(x) // 4 for x in encoded]]), pa.int32()),
                                           pa.array(np.frombuffer(b"".join(encoded), "<u4")))
        taken = of_word.take(words.indices)
        ids = taken.flatten().to_numpy()
        word_starts = taken.offsets.to_numpy().astype(np.int64) - taken.offsets[0].as_py()
        list_starts = lists.offsets.to_numpy()
        starts = word_starts[list_starts - list_starts[0]]
        if self.spaced:  # take the line breaks out again
            ids = np.delete(ids, starts[:-1])
            starts = starts - np.arange(len(starts))
        return np.insert(ids, starts[1:], end_id), starts + np.arange(len(starts))


ENCODERS: dict[str, TextEncoder] = {}


def encoder(tokenizer_file: str) -> TextEncoder:
    """The task's encoder, kept for the tasks that follow in the same worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    os.environ["RAYON_NUM_THREADS"] = "1"
    if tokenizer_file not in ENCODERS:
        ENCODERS[tokenizer_file] = TextEncoder(tokenizer_file)
    return ENCODERS[tokenizer_file]
