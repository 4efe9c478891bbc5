"""The cleaned, bucketed song corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions import buckets, text
from lexiflow.sources.schemas import CORPUS_COLUMNS


def prepare_corpus(songs: DataFrame, first_year: int = buckets.FIRST_YEAR,
                   last_year: int = buckets.LAST_YEAR, keep_text: bool = False) -> DataFrame:
    """Cleaned lyrics plus decade, chart level and charted flag, one projection.

    ``songs`` holds the song columns (``text`` among them); pass the current
    versions to get one row per song.  ``keep_text`` also keeps the delivered
    ``text``, for token jobs that find words in it directly (the cleaned
    lyrics are then pruned from their plans).
    """
    return songs.select(
        "doc_id", "text",
        text.clean_text("text").alias("lyrics"),
        "song", "year", "album", "peak", "us_pop", "us_rnb", "added_at",
        buckets.decade("year", first_year, last_year).alias("decade"),
        buckets.chart_level("peak").alias("chart_level"),
        buckets.charted("peak").alias("charted"),
    ).select(*CORPUS_COLUMNS, *(["text"] if keep_text else []))


def resolve_missing(df: DataFrame, col: str = "decade", label: str | None = "NONE",
                    alias: str = "release") -> DataFrame:
    """Relabel a missing ``col`` as ``label``, or with ``label=None`` drop those rows."""
    if label is None:
        return df.where(F.col(col).isNotNull()).withColumn(alias, F.col(col))
    return df.withColumn(alias, buckets.release_label(col, label))
