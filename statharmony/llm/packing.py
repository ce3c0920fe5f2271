"""Token sequences of a fixed length, packed from whole documents.

Only documents longer than a sequence are cut. How many pieces of each length
there are is all that the packing depends on, so the search for the best filling
sees one number per length; its plan is then applied to the pieces by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from statharmony.llm.batches import bound_batches, small_parts, written
from statharmony.llm.bin_completion import Packing, pack
from statharmony.llm.numbering import number_rows
from statharmony.llm.token_ids import encoder

PIECES = "doc_id long, piece int, start long, length int, ids_crc32 long, ids binary"
#: Intermediate tables keep ids in two bytes where all ids of the vocabulary fit.
TWO_BYTES = 1 << 16


def id_bytes(tokenizer_file: str, end_id: int) -> int:
    """Bytes that an id takes in intermediate tables."""
    return 2 if max(end_id + 1, encoder(tokenizer_file).tokenizer.get_vocab_size()) <= TWO_BYTES else 4


def widened(ids: str, width: int) -> Column:
    """Little-endian ids of ``width`` bytes as unsigned 32-bit numbers."""
    return F.col(ids) if width == 4 else F.unhex(F.regexp_replace(F.hex(ids), "(.{4})", "$10000"))


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, text: str = "text") -> DataFrame:
    """Ids of every document with ``end_id`` behind it in pieces of ``capacity``
    ids: the checksum of little-endian unsigned 32-bit numbers, and the ids in
    :func:`id_bytes` each. The first piece of a long document takes what is left
    over. A NULL text has the end id alone."""
    width = id_bytes(tokenizer_file, end_id)

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(parts):
            ids, ends = encoder(tokenizer_file).encode(part.column(0), end_id)
            data, short, rows = ids.tobytes(), ids.astype(f"<u{width}").tobytes(), []
            for doc_id, first, behind in zip(part.column(1).to_pylist(), ends.tolist(), ends[1:].tolist()):
                n = behind - first
                starts = [0, *range(n % capacity or capacity, n, capacity)]
                rows += [(doc_id, k, a, b - a, crc32(data[4 * (first + a):4 * (first + b)]), short[width * (first + a):width * (first + b)])
                         for k, (a, b) in enumerate(zip(starts, [*starts[1:], n]))]
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])

    bound_batches(docs.sparkSession)
    return docs.select(F.col(text), F.col("doc_id").cast("long")).mapInArrow(cut, PIECES)


def places(packing: Packing) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, number of the first piece,
    number behind the last, sequence of the first, offset in its sequence)."""
    rows, taken, sequence = [], {}, 0
    for filling, times in packing:
        offset = 0
        for length in filling:
            first = taken.get(length, 0)
            taken[length] = first + times
            rows.append((length, first, first + times, sequence, offset))
            offset += length
        sequence += times
    return rows


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, text: str = "text") -> DataFrame:
    """One row for each piece of a document: ``doc_id``, ``piece``, ``start``
    (ids of the document before it), ``length``, ``ids``, their ``ids_crc32``,
    ``sequence_id`` and ``offset`` (its place there; a sequence has no gaps). No piece is dropped."""
    placed = place_pieces(docs, tokenizer_file, end_id, capacity, text)
    return placed.withColumn("ids", widened("ids", id_bytes(tokenizer_file, end_id)))


def pack_sequences(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, text: str = "text") -> DataFrame:
    """The :func:`sequences` of all ``docs``."""
    made = sequences(place_pieces(docs, tokenizer_file, end_id, capacity, text))
    return made.withColumn("ids", widened("ids", id_bytes(tokenizer_file, end_id)))


def place_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, text: str) -> DataFrame:
    spark = docs.sparkSession
    pieces = written(cut_into_pieces(docs, tokenizer_file, end_id, capacity, text), "pieces")
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # at most one row for each length
        counts[length] = n
    plan = spark.createDataFrame(places(pack(counts, capacity)), "length int, first long, behind long, sequence long, offset long")
    numbered = number_rows(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "number", int(counts.sum()))
    # the plan has a few rows for each length, whatever the number of documents
    here = (F.col("number") >= F.col("first")) & (F.col("number") < F.col("behind"))
    placed = numbered.join(F.broadcast(plan.withColumnRenamed("length", "of_length")), (F.col("length") == F.col("of_length")) & here)
    return placed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "ids",
                         (F.col("sequence") + F.col("number") - F.col("first")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence: its documents in order, and its ids."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "length", "ids"))).alias("parts"))
    return parts.select("sequence_id", F.col("parts.doc_id").alias("doc_ids"), F.col("parts.length").alias("lengths"),
                        F.aggregate("parts", F.lit(b""), lambda made, p: F.concat(made, p["ids"])).alias("ids"))
