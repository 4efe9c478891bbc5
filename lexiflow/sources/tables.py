"""Readers for the Parquet tables a data folder holds (``<folder>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lexiflow.sources import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read one table with its declared schema (never inferred).

    Column pruning and filters written later in a plan reach the Parquet scan,
    so callers select only what they use.
    """
    declared = schema if schema is not None else schemas.TABLES[name]
    return spark.read.schema(declared).parquet(table_path(data_dir, name))


def read_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "songs")


def read_source_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_tokens")


def read_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lexicon")


def read_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stop_words")


def read_custom_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "custom_words")


def read_cover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cover_files")
