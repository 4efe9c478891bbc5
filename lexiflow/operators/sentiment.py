"""Sentiment tagging and polarity.

Each kept occurrence joins every lexicon entry of its word: an unmatched word
vanishes, a word with two labels counts twice.  The lexicon is a small lookup
broadcast to the token scan, so tagging adds no shuffle; the counts that
follow aggregate map-side before their one shuffle on the group key.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.operators._joins import sized_broadcast
from lexiflow.operators.lexicon import POLARITY_LABELS, select_lexicons


def tag_sentiment(tokens: DataFrame, lexicon: DataFrame, lexicons=None,
                  columns: list[str] | None = None) -> DataFrame:
    """Inner join of occurrences to lexicon entries on the exact word.

    ``columns`` limits the token columns carried along (all when None).
    """
    entries = select_lexicons(lexicon, lexicons).select("word", "sentiment", "lexicon")
    left = tokens if columns is None else tokens.select(*dict.fromkeys(["word", *columns]))
    return left.join(sized_broadcast(entries), "word", "inner")


def polarity(tagged: DataFrame, by: list[str]) -> DataFrame:
    """Positive and negative matches per group, net polarity and percent positive.

    Both counts are always present (0 when a label never occurs); groups with
    no match are absent.
    """
    pos, neg = F.col("positive"), F.col("negative")
    return (tagged.groupBy(*by)
            .agg(F.count_if(F.col("sentiment") == "negative").alias("negative"),
                 F.count_if(F.col("sentiment") == "positive").alias("positive"))
            .select(*by, "negative", "positive",
                    (pos - neg).alias("polarity"),
                    (F.try_divide(pos, pos + neg) * F.lit(100.0)).alias("percent_positive")))


def polarity_by_chart_level(tagged: DataFrame) -> DataFrame:
    return polarity(tagged, ["chart_level"])


def polarity_by_year(tagged: DataFrame) -> DataFrame:
    """Polarity per release year (NULL year its own group) with the sign class."""
    return polarity(tagged, ["year"]).withColumn("non_negative", F.col("polarity") >= 0)


def sentiment_counts(tagged: DataFrame, by=("chart_level",)) -> DataFrame:
    """Long-form matches per label and group; no zero rows."""
    return tagged.groupBy("sentiment", *by).agg(F.count("*").alias("n"))


def emotion_tokens(tokens: DataFrame, lexicon: DataFrame, emotion_lexicon: str = "nrc",
                   columns: list[str] | None = None) -> DataFrame:
    """Occurrences tagged with the emotions of ``emotion_lexicon`` (polarity labels left out).

    An entry without a label gives rows with a NULL ``sentiment``.
    """
    entries = (select_lexicons(lexicon, emotion_lexicon)
               .where(F.col("sentiment").isNull() | ~F.col("sentiment").isin(list(POLARITY_LABELS))))
    return tag_sentiment(tokens, entries, None, columns)


def emotion_counts(emotions: DataFrame) -> DataFrame:
    """Occurrences per emotion with ``level``, the 1-based rank from rarest (ties by name).

    The ranking window runs over one row per emotion label, a handful of rows.
    """
    counts = emotions.where(F.col("sentiment").isNotNull()).groupBy("sentiment").agg(F.count("*").alias("n"))
    rank = Window.orderBy(F.col("n").asc(), F.col("sentiment").asc_nulls_first())
    return counts.withColumn("level", F.row_number().over(rank))


def mood_by_decade(emotions: DataFrame) -> DataFrame:
    """Emotion occurrences per decade; rows without a decade are left out, those without a label have a row of their own."""
    return (emotions.where(F.col("decade").isNotNull())
            .groupBy("sentiment", "decade").agg(F.count("*").alias("n")))


#: Words that turn the label of a match, and how many words before it they may stand.
NEGATIONS = ("not", "no", "never", "without")
NEGATION_REACH = 3


def with_negation(df: DataFrame, words: Column, keep: list[str]) -> DataFrame:
    """One row per element of ``words``: ``keep`` columns, ``word`` and ``negated``.

    Each word stands beside those before it in shifted copies of the array, so
    word order is seen without sorting or shuffling any rows.
    """
    names = [f"before_{i}" for i in range(1, NEGATION_REACH + 1)]
    size = F.size("_words")
    shifted = [F.slice(F.concat(F.array_repeat(F.lit("").cast("string"), i), "_words"), F.lit(1), size).alias(name)
               for i, name in enumerate(names, 1)]
    rows = df.select(*keep, words.alias("_words")).where(size > 0).select(*keep, F.col("_words").alias("word"), *shifted)
    rows = rows.select(*keep, F.inline(F.arrays_zip("word", *names)))
    return rows.select(*keep, "word", reduce(or_, (F.col(name).isin(*NEGATIONS) for name in names)).alias("negated"))


def negated_polarity(tagged: DataFrame, by: list[str]) -> DataFrame:
    """:func:`polarity` of matches with a ``negated`` flag, which count for the opposite label, and their number."""
    labelled = tagged.where(F.col("sentiment").isin("positive", "negative"))
    turned = F.when(F.col("negated"), F.when(F.col("sentiment") == "positive", "negative").otherwise("positive")).otherwise(F.col("sentiment"))
    pos, neg = F.col("positive"), F.col("negative")
    return (labelled.select(*by, turned.alias("label"), "negated").groupBy(*by)
            .agg(F.count_if(F.col("label") == "negative").alias("negative"), F.count_if(F.col("label") == "positive").alias("positive"),
                 F.count_if("negated").alias("negated"))
            .select(*by, "negative", "positive", "negated", (pos - neg).alias("polarity"), (pos / (pos + neg) * 100.0).alias("percent_positive")))


def polarity_quantiles(tagged: DataFrame, song: str = "doc_id", by: str = "decade", missing: str = "NONE") -> DataFrame:
    """Spread of the songs' percent positive within each group of ``by``.

    Quartiles are values of songs, never interpolated.  The aggregate holds
    each distinct value once with its count and merges across tasks, so a
    group of any size fits.
    """
    matches = tagged.groupBy(song, by).agg(F.count_if(F.col("sentiment") == "positive").alias("positive"),
                                           F.count_if(F.col("sentiment") == "negative").alias("negative"))
    both = F.col("positive") + F.col("negative")
    values = matches.where(both > 0).select(F.coalesce(by, F.lit(missing)).alias(by), (F.col("positive") / both * 100.0).alias("value"))
    quartiles = [F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY value)").alias(name)
                 for share, name in ((0.25, "lower_quartile"), (0.5, "median"), (0.75, "upper_quartile"))]
    return values.groupBy(by).agg(F.count("*").alias("songs"), F.min("value").alias("lowest"), *quartiles, F.max("value").alias("highest"))
