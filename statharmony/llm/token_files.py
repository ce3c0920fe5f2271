"""Token ids in ORC files: ordered by document, with row indexes and Bloom filters.

Ids lie in integer columns, so ORC's run-length encoding packs them to the bits
they need. Every stripe can be read alone, and a search for single documents
skips stripes and row groups by their statistics and Bloom filters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.llm.batches import bound_batches, small_parts
from statharmony.llm.token_ids import encoder

SCHEMA = "doc_id long, part int, part_start long, ids array<int>"
ORC_OPTIONS = {
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "compression": "zstd",
}


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Write the ids of every whole text, ``end_id`` behind each document, in
    ascending ``doc_id`` order (NULL ids first; equal ids by text).

    Files follow each other in name order. ``part_start`` is the number of ids
    of earlier documents in the same file. A NULL text has the end id alone.
    """
    bound_batches(docs.sparkSession)
    rows = (docs.select("text", F.col("doc_id").cast("long"))
            .repartitionByRange(F.col("doc_id").asc())
            .sortWithinPartitions("doc_id", "text")
            .withColumn("part", F.spark_partition_id()))

    def encode(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        written = 0
        for part in small_parts(parts):
            ids, ends = encoder(tokenizer_file).encode(part.column("text"), end_id)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids.view("<i4")))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("part"), pa.array(written + ends[:-1], pa.int64()), lists],
                names=["doc_id", "part", "part_start", "ids"])
            written += int(ends[-1])

    rows.mapInArrow(encode, SCHEMA).write.options(**ORC_OPTIONS).orc(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The written documents with ``start``, the ids of all documents before."""
    docs = spark.read.schema(SCHEMA).orc(folder)
    sizes = docs.groupBy("part").agg(F.sum(F.size("ids")).alias("n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # one row for each written file, so this table is small at any size of the corpus
    starts = sizes.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return (docs.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "ids"))


def find_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """Ids of single documents; stripes that cannot hold them are not read."""
    return spark.read.schema(SCHEMA).orc(folder).filter(F.col("doc_id").isin(doc_ids)).select("doc_id", "ids")


def add_checksum(tokens: DataFrame) -> DataFrame:
    """``tokens`` with ``ids_crc32`` in place of ``ids``: the unsigned CRC-32 of
    the ids as little-endian unsigned 32-bit integers, and ``n_tokens``."""
    import zlib

    kept = [c for c in tokens.columns if c != "ids"]
    rows = tokens.select(*kept, "ids")
    schema = T.StructType([*rows.schema.fields[:-1], T.StructField("n_tokens", T.LongType()),
                           T.StructField("ids_crc32", T.LongType())])

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            lists = part.column("ids")
            ends = lists.offsets.to_numpy()
            data = memoryview(lists.values.to_numpy(zero_copy_only=False).astype("<i4").tobytes())
            crcs = [zlib.crc32(data[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*part.columns[:-1], pa.array(np.diff(ends), pa.int64()), pa.array(crcs, pa.int64())],
                names=schema.names)

    return rows.mapInArrow(digest, schema)
