"""Importing sheet rows as they arrive, with Structured Streaming.

Sheet rows are read as a file stream; the sheet and file tables are static. The
keys ``(file_path, sheet_name, sheet_row)`` of all rows so far are the stream's
state, kept on disk and looked up by key, so a repeated delivery counts once and a
batch costs no more than its own rows, however many came before. Late rows need no
watermark, since no key is ever dropped.

Each micro-batch becomes raw-layer rows by the plan of the batch import and goes
to a folder named by the batch id, replacing it if the batch runs again: after a
stop, Spark repeats the last unfinished batch with the same input and the state
from before it, so no row is lost or doubled. The rows of a workbook may come in any
order; the layer is the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from statharmony.config import DEFAULT, Config
from statharmony.operators.packed import unrolled
from statharmony.operators.reshape import ROW_KEY
from statharmony.plans import imports as I
from statharmony.session import saved_table

BATCH = "batch_id"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def process_batch(new_rows: DataFrame, batch_id: int, layouts: DataFrame, table_path: str, cfg: Config = DEFAULT) -> None:
    """Append one micro-batch of sheet rows, none of them repeated, to the raw-layer table.
    ``layouts`` are those of all usable sheets."""
    raw = unrolled(I.rows_of_sheets(layouts, new_rows, cfg, repeated=False))
    raw.write.mode("overwrite").parquet(f"{table_path}/{BATCH}={batch_id}")


def start(spark: SparkSession, rows_dir: str, workbook_files: DataFrame, workbook_sheets: DataFrame,
          out_dir: str, cfg: Config = DEFAULT, file_glob: str | None = None, files_per_trigger: int = 1):
    """Start the import stream over the sheet-row Parquet files under the
    folder ``rows_dir`` (those matching ``file_glob``, if given), oldest first; the
    raw layer accumulates under ``out_dir/raw``. Processes what is available
    and stops; run it again (same ``out_dir``) to pick up new files."""
    options = {"recursiveFileLookup": "true", **({"pathGlobFilter": file_glob} if file_glob else {})}
    schema = spark.read.options(**options).parquet(rows_dir).schema
    stream = (
        spark.readStream.schema(schema).options(**options)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(rows_dir)
        .dropDuplicates(list(ROW_KEY))
    )
    # The sheets stay the same for all batches, so their layouts are worked out once.
    layouts = saved_table(I.usable_layouts(workbook_files, workbook_sheets, cfg), "layouts")
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        return (
            stream.writeStream
            .foreachBatch(lambda df, bid: process_batch(df, bid, layouts, f"{out_dir}/raw", cfg))
            .option("checkpointLocation", f"{out_dir}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
    finally:
        spark.conf.set(STATE_STORE, before)


def raw_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The raw layer accumulated so far."""
    return spark.read.parquet(f"{out_dir}/raw").drop(BATCH)
