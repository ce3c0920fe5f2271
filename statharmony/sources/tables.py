"""Reading the corpus and rule tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORPUS_TABLES = ("workbook_files", "workbook_sheets", "sheet_rows")
#: Column that tells stored rows apart, repeated ones included.
PLACE = "row_place"
RULE_TABLES = ("rewrite_rules", "unit_rules")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def with_places(table: DataFrame) -> DataFrame:
    """A table just read from Parquet files, with a number for each stored row:
    a hash of its file and its position there, the same in every scan."""
    return table.withColumn(PLACE, F.xxhash64("_metadata.file_path", "_metadata.row_index"))


def read_sheet_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The delivered sheet rows, told apart by ``row_place``."""
    return with_places(read_table(spark, tables_dir, "sheet_rows"))
