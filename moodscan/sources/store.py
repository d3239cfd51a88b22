"""Stored tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

Jobs that keep state (lexicons, tag models, merged tables, stream sinks and checkpoints) write under a fresh run
folder inside that shared folder, so that every executor and a restarted driver see the same files.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session configuration.

    A single-machine session (``local`` master) without one gets a new folder of its own, since every task
    runs on that machine; on a cluster the setting is required.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base and spark.sparkContext.master.startswith("local"):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="moodscan-"))
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder (e.g. on HDFS or object storage) "
            "that all executors can read and write"
        )
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder path for one run of job ``label``."""
    return f"{shared_dir(spark)}/moodscan/{label}-{uuid.uuid4().hex}"


def files_version(spark: SparkSession, path: str) -> str:
    """A text that changes whenever a file below ``path`` is added, removed or replaced (contents are not read)."""
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
    )
    count, total = files.agg(F.count("file"), F.sum("file")).first()
    return f"{path}:{count}:{total}"


def save(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a parquet table and return a DataFrame reading it back (lineage is cut here)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)
