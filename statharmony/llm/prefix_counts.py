"""Exact token counts at every prefix of a text.

A byte-pair encoding is valid exactly when each pair of neighbouring tokens is
valid, so the encoding of a prefix is the encoding of a shorter prefix plus one
token. The dynamic program below walks a piece of text once and keeps, for each
prefix, its last token and its number of tokens. No vocabulary entry crosses
from a word into the space behind it, so a text is the concatenation of short
pieces whose results are remembered.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from sentencepiece import sentencepiece_model_pb2

from statharmony.llm.batches import add_columns, slices

SPACE = "▁"
#: Runs of spaces with the word behind them, or a line break with its word.
PIECES = re.compile(r" +[^ \n]*|\n[^ \n]*")
#: Remembered pieces and pairs of a task; more are computed again when met.
CACHE_ENTRIES = 500_000
#: The last token of a prefix that ends in a character without a vocabulary entry.
BYTES = -1
#: Marks a beginning of vocabulary entries that is none itself.
OPEN = -2


class PrefixCounter:
    """Counts of one SentencePiece BPE model (identity normalization)."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        as_is = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto())
        as_is.normalizer_spec.add_dummy_prefix = False
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=as_is.SerializeToString())
        size = model.get_piece_size()
        special = (model.is_byte, model.is_control, model.is_unknown, model.is_unused)
        self.piece = [model.id_to_piece(i) for i in range(size)]
        self.ids = {p: i for i, p in enumerate(self.piece) if not any(is_a(i) for is_a in special)}
        #: Each beginning of an entry, with the entry's id where it is one itself.
        self.beginnings = {p[:k]: OPEN for p in self.ids for k in range(1, len(p))} | self.ids
        self.valid: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def neighbours(self, left: int, right: int) -> bool:
        """Whether an encoding can hold ``right`` directly behind ``left``."""
        key = left << 32 | right
        found = self.valid.get(key)
        if found is None:
            found = self.plain.encode(self.piece[left] + self.piece[right]) == [left, right]
            if len(self.valid) < CACHE_ENTRIES:
                self.valid[key] = found
        return found

    def steps(self, piece: str) -> bytes:
        """Change of the token count at each character, as signed bytes. A
        piece has a space before it unless it begins with a line break."""
        found = self.known.get(piece)
        if found is not None:
            return found
        text = piece if piece[:1] == "\n" else SPACE + piece.replace(" ", SPACE)
        size, beginnings, valid = len(text), self.beginnings, self.valid
        last, counts = [None] * (size + 1), [0] * (size + 1)
        last[0] = BYTES
        for start in range(size):
            left, count = last[start], counts[start] + 1
            for end in range(start + 1, size + 1):
                token = beginnings.get(text[start:end])
                if token is None:
                    break
                if token >= 0 and last[end] is None:
                    fits = left == BYTES or valid.get(left << 32 | token)
                    if fits or fits is None and self.neighbours(left, token):
                        last[end], counts[end] = token, count
            if last[start + 1] is None:  # no token ends here, so the character is written as its bytes
                last[start + 1], counts[start + 1] = BYTES, counts[start] + len(text[start].encode())
        made = bytes([(b - a) & 255 for a, b in zip(counts, counts[1:])])
        if len(self.known) < CACHE_ENTRIES and len(piece) <= 64:
            self.known[piece] = made
        return made

    def prefix_steps(self, text: str) -> bytes:
        """One signed byte for each code point of ``text``; the first k of them
        add up to the number of tokens of its first k code points."""
        if not text:
            return b""
        text = " " + text.replace(SPACE, " ")
        if "  " in text:
            made = b"".join([self.steps(p.removeprefix(" ")) for p in PIECES.findall(text)])
        else:
            known, steps = self.known.get, self.steps
            made = b"".join([known(p) or steps(p) for p in text.replace("\n", " \n").split(" ")[1:]])
        first = np.frombuffer(made, np.int8, 2).sum(dtype=np.int8)
        return first.tobytes() + made[2:]


COUNTERS: dict[str, PrefixCounter] = {}


def counter(model_file: str) -> PrefixCounter:
    """The task's counter, kept for the tasks that follow in the same worker."""
    if model_file not in COUNTERS:
        COUNTERS[model_file] = PrefixCounter(model_file)
    return COUNTERS[model_file]


def tokens_at(prefix_steps: bytes, n_chars: int) -> int:
    """Number of tokens of the first ``n_chars`` code points."""
    return int(np.frombuffer(prefix_steps, np.int8)[:n_chars].sum(dtype=np.int64))


def longest_prefix(prefix_steps: bytes, budget: int) -> int:
    """Code points of the longest prefix that takes at most ``budget`` tokens."""
    counts = np.frombuffer(prefix_steps, np.int8).cumsum(dtype=np.int64)
    fits = np.flatnonzero(counts <= budget)
    return int(fits[-1]) + 1 if len(fits) else 0


def add_prefix_counts(docs: DataFrame, model_file: str, budget: int, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens`` (of the whole text), ``fitting_chars`` (code
    points of the longest prefix within ``budget`` tokens) and ``prefix_steps``
    (see :func:`tokens_at`). A NULL text counts as an empty one: no tokens."""
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("fitting_chars", T.LongType()),
              T.StructField("prefix_steps", T.BinaryType())]

    def compute(texts: pa.Array) -> list[pa.Array]:
        count = counter(model_file).prefix_steps
        steps, totals, fitting = [], [], []
        for i in range(len(texts)):
            made = count(texts[i].as_py() or "")
            n = int(np.frombuffer(made, np.int8).sum(dtype=np.int64))
            steps.append(made)
            totals.append(n)
            # at most a few tokens go when a character is added, so only texts near the budget are searched
            fitting.append(len(made) if n <= budget else longest_prefix(made, budget))
        return [pa.array(totals, pa.int64()), pa.array(fitting, pa.int64()), pa.array(steps, pa.binary())]

    return add_columns(docs, text, fields, compute)
