"""Helpers for operators that run over Arrow batches inside Spark tasks."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from statharmony.session import run_folder

#: Characters of text that a task holds as word lists at one time.
SLICE_CHARS = 1 << 20
BATCH_ROWS, TEXTS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch", 1000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def slices(texts: list[str | None], max_chars: int = SLICE_CHARS) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` that hold about ``max_chars`` characters each, so
    that a task's memory does not grow with the batch; one text is never cut."""
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or "")
        if size >= max_chars:
            yield start, i + 1
            start, size = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def bound_batches(spark: SparkSession) -> None:
    """Send rows to Python in batches of a bounded number of rows: a batch of
    whole texts is large, and the JVM and Python each hold it."""
    if int(spark.conf.get(BATCH_ROWS)) > TEXTS_PER_BATCH:
        spark.conf.set(BATCH_ROWS, str(TEXTS_PER_BATCH))


def small_parts(parts: Iterator[pa.RecordBatch], max_bytes: int = 2 * SLICE_CHARS) -> Iterator[pa.RecordBatch]:
    """``parts`` cut so that the texts of their first column have about
    ``max_bytes`` each; what a task makes of them stays small, too."""
    for part in parts:
        if pa.types.is_string(part.column(0).type) or pa.types.is_large_string(part.column(0).type):
            sizes = pc.fill_null(pc.binary_length(part.column(0)), 0).to_numpy().cumsum(dtype=np.int64)
            cuts = np.flatnonzero(np.diff(sizes // max_bytes)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), part.num_rows]):
                yield part.slice(start, end - start)
        else:
            yield part


def add_columns(df: DataFrame, column: str, fields: list[T.StructField],
                compute: Callable[[pa.Array], list[pa.Array]]) -> DataFrame:
    """``df`` with one result column for each of ``fields``, computed from
    ``column`` batch by batch. Rows keep their other columns, repeated rows
    stay apart, and a result replaces an input column of the same name."""
    bound_batches(df.sparkSession)
    names = {f.name for f in fields}
    kept = [c for c in df.columns if c not in names]
    source = "__source"
    rows = df.select(F.col(column).alias(source), *[c for c in kept if not c.startswith("__")])
    schema = T.StructType([*[f for f in rows.schema.fields if f.name != source], *fields])

    def run(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in small_parts(parts):
            if part.num_rows:
                made = compute(part.column(0))
                yield pa.RecordBatch.from_arrays([*part.columns[1:], *made], names=schema.names)

    return rows.mapInArrow(run, schema)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the cluster's shared checkpoint folder:
    later plans start there, and a lost executor costs no earlier work."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    from statharmony.sources.tables import read_table

    return read_table(spark, tables_dir, name)
