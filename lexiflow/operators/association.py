"""Words typical of a source, and words that share songs, ranked by log-likelihood ratio."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.operators._joins import sized_broadcast


def _term(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's share of the log-likelihood ratio; an empty cell adds nothing."""
    return F.when(observed > 0, observed * F.ln(observed * total / (row * column))).otherwise(0.0)


def _strongest(scored: DataFrame, group: str, score: str, name: str, n: int) -> DataFrame:
    """The ``n`` best rows per group; each partition ships only its own best."""
    order = Window.partitionBy(group).orderBy(F.desc(score), F.asc(name))
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def source_keywords(tokens: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` words that most set each source apart from all others.

    A word qualifies when its share of the source exceeds its share of the
    rest.  NULL and empty words don't count.  Everything after the first
    aggregation runs on one row per source and word.
    """
    tokens = tokens.where(F.col("word") != "").select("source", "word")
    sources = tokens.groupBy("source").agg(F.count("*").cast("double").alias("c"))
    total = F.lit(float(sources.agg(F.sum("c")).first()[0] or 0))
    a, b, c = F.col("a"), F.col("b"), F.col("c")
    counts = (tokens.groupBy("source", "word").agg(F.count("*").cast("double").alias("a"))
              .withColumn("b", F.sum("a").over(Window.partitionBy("word")) - a)
              .join(sized_broadcast(sources), "source").where((c < total) & (a * (total - c) > b * c)))
    scored = counts.withColumn("keyness", 2 * (_term(a, c, a + b, total) + _term(b, total - c, a + b, total)))
    return _strongest(scored, "source", "keyness", "word", n).select("source", "word", a.cast("long").alias("occurrences"), "keyness", "rank")


def song_totals(tokens: DataFrame, words: list[str]) -> DataFrame:
    """One row: the number of songs, then how many of them hold each of ``words``.

    Only a flag per word travels with each song, not the song's words.
    """
    flags = [f"has_{i}" for i in range(len(words))]
    songs = tokens.groupBy("doc_id").agg(*(F.bool_or(F.col("word") == word).alias(flag) for flag, word in zip(flags, words)))
    return songs.agg(F.count("*").alias("songs"), *(F.count_if(flag).alias(flag) for flag in flags))


def word_companions(tokens: DataFrame, words: Iterable[str], n: int = 10) -> DataFrame:
    """The ``n`` words most strongly tied to each of ``words`` by appearing in the same songs.

    A word counts once per song (``doc_id``).  Songs meet the chosen words
    through a flag per chosen word, so no pairs of other words arise.
    """
    chosen = list(dict.fromkeys(words))
    total, *sizes = song_totals(tokens, chosen).first()
    held = tokens.groupBy("doc_id").agg(F.collect_set("word").alias("held"))
    has = [F.array_contains("held", word) for word in chosen]
    # Every word's songs, and how many of them each chosen word shares.
    shared = (held.select(F.explode("held").alias("companion"), F.array(*has).alias("has")).groupBy("companion")
              .agg(F.count("*").cast("double").alias("y"), F.array(*(
                  F.struct(F.lit(word).alias("word"), F.lit(float(size)).alias("x"), F.count_if(F.col("has")[i]).cast("double").alias("both"))
                  for i, (word, size) in enumerate(zip(chosen, sizes)))).alias("cells")))
    x, y, both, songs = F.col("x"), F.col("y"), F.col("both"), F.lit(float(total))
    cells = shared.select("companion", "y", F.inline("cells")).where((F.col("companion") != F.col("word")) & (both * songs > x * y))
    scored = cells.withColumn("strength", 2 * (_term(both, x, y, songs) + _term(x - both, x, songs - y, songs)
                                               + _term(y - both, songs - x, y, songs)
                                               + _term(songs - x - y + both, songs - x, songs - y, songs)))
    return _strongest(scored, "word", "strength", "companion", n).select("word", "companion", both.cast("long").alias("songs"), "strength", "rank")
