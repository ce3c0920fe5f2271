"""Session helpers: the shared work folder and lineage cuts.

Jobs that persist intermediate tables or cut lineage write under the folder the
cluster names in ``spark.checkpoint.dir`` (read from the session). Only a local
session without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh temporary folder only
    for a local session that has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="statharmony-"))
    return sc.getCheckpointDir()


def lasting_root(spark: SparkSession) -> str:
    """The configured checkpoint folder itself, which a later session finds
    again; Spark keeps a new sub-folder of it for each session."""
    return spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder so later plans start
    from it; survives the loss of an executor, unlike a local checkpoint."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def saved_table(df: DataFrame, name: str, partitioned_by: str | None = None) -> DataFrame:
    """``df`` written once as Parquet in a new run folder, for plans that read it several times."""
    path = run_folder(df.sparkSession, name)
    writer = df.write.partitionBy(partitioned_by) if partitioned_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def use_all_cores(df: DataFrame) -> DataFrame:
    """``df`` dealt out to as many tasks as run at a time, if a scan of a few
    small files gives it fewer. Larger tables are read in more parts and stay as they are."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
