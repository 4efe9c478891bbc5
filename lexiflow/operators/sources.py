"""Word totals of a tokenised multi-source corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def source_genre_counts(tokens: DataFrame) -> DataFrame:
    """Word occurrences per (source, genre); every row counts."""
    return tokens.groupBy("source", "genre").agg(F.count("*").alias("n"))


def source_word_totals(tokens: DataFrame) -> DataFrame:
    """Occurrences per source over all its genres, shown on each of its genre rows.

    The window runs over the (source, genre) counts, not over the tokens.
    """
    per_source = Window.partitionBy("source")
    return (source_genre_counts(tokens)
            .select("source", "genre", F.sum("n").over(per_source).alias("word_count")))
