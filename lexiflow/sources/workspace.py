"""Shared folders for job outputs, and the state of input files.

Jobs write their tables below the folder the cluster names in
``spark.checkpoint.dir``: every executor can reach it, so it survives the loss
of any one machine.  Each run takes a fresh, uniquely named sub-folder, so a
job never overwrites or removes anything it did not create.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when it is unset: a machine-local folder would not survive the loss
    of an executor on a cluster.
    """
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(conf)
        return conf.rstrip("/")
    active = spark.sparkContext.getCheckpointDir()
    if active:
        return active.rstrip("/")
    raise ValueError("spark.checkpoint.dir is not set: point it at a folder every executor can reach")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/lexiflow/{job}/{uuid.uuid4().hex}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def input_state(spark: SparkSession, *paths: str) -> int:
    """A number that changes whenever a file below ``paths`` is added, removed or rewritten.

    It hashes the files' paths, sizes and modification times; no content is read.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    return files.agg(F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).first()[0] or 0
