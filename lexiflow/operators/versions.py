"""Latest version of each keyed record among many deliveries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_versions(deliveries: DataFrame, key: str = "doc_id", order: str = "added_at") -> DataFrame:
    """One row per ``key``: the delivered row with the greatest ``order``.

    Rows equal in key and order are copies, so any of them may win.  The
    aggregate runs map-side first, so a key delivered many times ships one
    partial row per input partition.  Meant for narrow columns; see
    :func:`latest_rows` for rows that carry text.
    """
    payload = [c for c in deliveries.columns if c != key]
    out = deliveries.groupBy(key).agg(F.max_by(F.struct(*payload), F.col(order)).alias("_latest"))
    return out.select(F.col(key), *[F.col(f"_latest.{c}").alias(c) for c in payload])


def place_in_files() -> Column:
    """Where a row read from files stands: unlike its values, no other row shares it."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def latest_rows(deliveries: DataFrame, key: str = "doc_id", order: str = "added_at") -> DataFrame:
    """The same for a table read from files: whole rows, found by their place in the files.

    Only key, order and place are aggregated.  The winners then form the hash
    table that the deliveries are matched with, so no text is sorted.
    """
    placed = deliveries.select(*deliveries.columns, place_in_files().alias("_place"))
    winners = placed.groupBy(key).agg(F.max_by("_place", order).alias("_place"))
    return placed.join(winners.select("_place").hint("shuffle_hash"), "_place", "left_semi").select(*deliveries.columns)
