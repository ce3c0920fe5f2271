"""Near-copies by SimHash fingerprints, compared bit plane by bit plane.

Fingerprints within the radius agree in at least two of ``radius + 2`` blocks of
bits, so only rows that share two blocks are compared. A task stores the bits of
64 fingerprints vertically, one machine word for each bit position, and counts
the differing bits of all 64 at once with carry-save counters. A block of 64 is
given up as soon as all of them are beyond the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import add_columns, written
from statharmony.llm.components import components, local_components

SEED = 42
BITS = 64
#: Fingerprints of one bucket that are compared in one piece; larger buckets are compared piece by piece.
PIECE = 1024
ALL = np.uint64(0xFFFF_FFFF_FFFF_FFFF)
#: Shingles of one text whose bits are added up at a time.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, n_words: int) -> int:
    """A bit is set if it is set in over half of the hashes of all shingles of
    ``n_words`` words, repeats included. Zero for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: A-Z and the ASCII white space only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - n_words + 1)
    places = list(zip(starts[:n].tolist(), ends[min(n_words, len(words)) - 1:].tolist()))
    votes = np.zeros(BITS, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, n, SHINGLES_AT_ONCE):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in places[k:k + SHINGLES_AT_ONCE]], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * votes > n, bitorder="little").tobytes(), "little")


def add_fingerprint(docs: DataFrame, n_words: int, text: str = "text", name: str = "simhash") -> DataFrame:
    """``docs`` with the fingerprint of each whole text, as a signed 64-bit number."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        made = np.array([fingerprint(t.as_py(), n_words) for t in texts], np.uint64)
        return [pa.array(made.view(np.int64))]

    return add_columns(docs, text, [T.StructField(name, T.LongType())], compute)


def as_hex(simhash: Column) -> Column:
    return F.lower(F.lpad(F.hex(simhash), 16, "0"))


def close_pairs(values: np.ndarray, group: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs (i > j) of the sorted ``group`` numbers whose 64-bit
    ``values`` differ in at most ``radius`` bits."""
    first = np.concatenate(([0], np.flatnonzero(np.diff(group)) + 1, [len(group)]))
    sizes = np.diff(first)
    place = np.arange(len(group)) - np.repeat(first[:-1], sizes)
    lane = (place % BITS).astype(np.uint64)
    blocks = -(-sizes // BITS)
    block_of = np.repeat(np.concatenate(([0], np.cumsum(blocks)[:-1])), sizes) + place // BITS
    block_start = np.concatenate(([0], np.flatnonzero(np.diff(block_of)) + 1))
    one = np.uint64(1)
    valid = np.bitwise_or.reduceat(one << lane, block_start)
    planes = [np.bitwise_or.reduceat((values >> np.uint64(b) & one) << lane, block_start) for b in range(BITS)]
    # each row against the blocks of its group up to its own
    n_blocks = place // BITS + 1
    row = np.repeat(np.arange(len(group)), n_blocks)
    block = block_of[row] - (np.arange(len(row)) - np.repeat(np.cumsum(n_blocks) - n_blocks, n_blocks))
    # counters start so that the difference after the last allowed one overflows them
    width = int(radius + 1).bit_length()
    offset = (1 << width) - 1 - radius
    counters = [np.full(len(row), ALL if offset >> k & 1 else 0, np.uint64) for k in range(width)]
    beyond = ~valid[block]
    for b in range(BITS):
        carry = planes[b][block] ^ (np.uint64(0) - (values[row] >> np.uint64(b) & one))
        for k in range(width):
            counters[k], carry = counters[k] ^ carry, counters[k] & carry
        beyond |= carry
        if b % 8 == 7:
            open_ = beyond != ALL
            if not open_.all():
                row, block, beyond = row[open_], block[open_], beyond[open_]
                counters = [c[open_] for c in counters]
            if not len(row):
                break
    near = np.unpackbits((~beyond).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    which, lanes = np.nonzero(near)
    left, right = row[which], block_start[block[which]] + lanes
    return left[right < left], right[right < left]


def whole_groups(parts: Iterator[pa.RecordBatch], n_keys: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group numbers and values of sorted rows; no group is cut between batches."""
    rest: list[np.ndarray] | None = None
    for part in parts:
        columns = [c.to_numpy() for c in part.columns]
        if rest is not None:
            columns = [np.concatenate(x) for x in zip(rest, columns)]
        new = np.any([np.diff(k) != 0 for k in columns[:n_keys]], axis=0) if len(columns[0]) > 1 else np.zeros(0, bool)
        group = np.concatenate(([0], np.cumsum(new)))
        whole = group < group[-1]
        rest = [c[~whole] for c in columns]
        if whole.any():
            yield group[whole], columns[n_keys][whole]
    if rest is not None and len(rest[0]):
        yield np.zeros(len(rest[0]), np.int64), rest[n_keys]


def links_within(simhashes: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) that connect all ``simhash`` values within ``radius`` bits
    of each other: in every piece compared, each value with the smallest it
    reaches there. The values must be distinct."""
    n_blocks = radius + 2
    edges = [round(BITS * k / n_blocks) for k in range(n_blocks + 1)]
    block = [F.shiftrightunsigned("simhash", a).bitwiseAND((1 << b - a) - 1) for a, b in zip(edges, edges[1:])]
    keys = [F.xxhash64(F.lit(n), block[i], block[j]) for n, (i, j) in enumerate(combinations(range(n_blocks), 2))]
    keyed = simhashes.select("simhash", F.explode(F.array(*keys)).alias("bucket"))
    crowded = (keyed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") > PIECE)
               .select("bucket", F.ceil(F.col("n") / PIECE).cast("int").alias("pieces")))
    pieces = F.coalesce("pieces", F.lit(1))
    other = F.explode(F.sequence(F.lit(0), pieces - 1))
    dealt = (keyed.join(crowded, "bucket", "left")
             .select("simhash", "bucket", F.pmod(F.xxhash64("simhash"), pieces).cast("int").alias("piece"), other.alias("other"))
             .select("bucket", F.least("piece", "other").alias("x"), F.greatest("piece", "other").alias("y"), "simhash"))

    def compare(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, signed in whole_groups(parts, 3):
            crowd = np.bincount(group)[group] > 1
            values = signed[crowd].view(np.uint64)
            if not len(values):
                continue
            left, right = close_pairs(values, group[crowd], radius)
            lowest = signed[crowd][local_components(len(values), left, right)]
            linked = lowest != signed[crowd]
            yield pa.RecordBatch.from_arrays([pa.array(signed[crowd][linked]), pa.array(lowest[linked])], names=["a", "b"])

    buckets = dealt.repartition("bucket", "x", "y").sortWithinPartitions("bucket", "x", "y")
    return buckets.mapInArrow(compare, "a long, b long").distinct()


def near_copies(fingerprinted: DataFrame, radius: int, doc_id: str = "doc_id") -> DataFrame:
    """``simhash`` and ``component_id`` for each distinct value: the smallest
    ``doc_id`` among all documents that links of at most ``radius`` differing
    bits reach. ``fingerprinted`` should be a written table; it is read twice."""
    values = fingerprinted.groupBy("simhash").agg(F.min(doc_id).alias("lowest"))
    reached = components(links_within(values.select("simhash"), radius))
    group = F.coalesce("component", "simhash").alias("group")
    grouped = values.join(reached, values["simhash"] == reached["node"], "left").select("simhash", "lowest", group)
    lowest = grouped.groupBy("group").agg(F.min("lowest").alias("component_id"))
    return grouped.join(lowest, "group").select("simhash", "component_id")
