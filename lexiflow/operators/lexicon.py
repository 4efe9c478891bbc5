"""Sentiment lexicons: normalising, sizing and profiling.

A lexicon table has ``word, sentiment, lexicon, score``; a word may carry
several labels in one lexicon, so entries are never merged on the word alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators._joins import sized_broadcast

#: Lexicons left out of polarity work (a finance lexicon).
EXCLUDED_LEXICONS = ("loughran",)

#: The lexicon whose entries carry a numeric score instead of a label.
SCORED_LEXICON = "AFINN"

#: The two polarity labels.
POLARITY_LABELS = ("positive", "negative")

#: The eight emotions of the emotion lexicon.
EMOTIONS = ("anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust")

#: Label columns of a lexicon profile, in output order.
PROFILE_LABELS = POLARITY_LABELS + EMOTIONS


def normalize_lexicon(lexicon: DataFrame, exclude=EXCLUDED_LEXICONS,
                      scored: str = SCORED_LEXICON) -> DataFrame:
    """Drop ``exclude`` lexicons and turn scores into labels.

    For the ``scored`` lexicon a score >= 0 is 'positive', < 0 'negative' and a
    NULL score gives a NULL label; other lexicons keep their own label.
    """
    score_label = F.when(F.col("score") >= 0, F.lit("positive")).when(F.col("score") < 0, F.lit("negative"))
    out = lexicon.where(~F.col("lexicon").isin(list(exclude))) if exclude else lexicon
    return out.select(
        "word",
        F.when(F.col("lexicon") == scored, score_label).otherwise(F.col("sentiment")).alias("sentiment"),
        "lexicon",
        "score",
    )


def lexicon_sizes(lexicon: DataFrame) -> DataFrame:
    """Distinct words per lexicon: ``lexicon, word_in_lexicon``."""
    return lexicon.groupBy("lexicon").agg(F.count_distinct("word").alias("word_in_lexicon"))


def with_lexicon_size(lexicon: DataFrame) -> DataFrame:
    """Every entry with its lexicon's distinct word count; ``score`` dropped."""
    return (lexicon.join(sized_broadcast(lexicon_sizes(lexicon)), "lexicon")
            .select("word", "sentiment", "lexicon", "word_in_lexicon"))


def lexicon_profile(sized: DataFrame, labels=PROFILE_LABELS) -> DataFrame:
    """Per lexicon, its size and the distinct words of each label, one column per label.

    A label a lexicon lacks is NULL, not 0; labels outside ``labels`` and NULL
    labels only count toward ``word_in_lexicon``.
    """
    return (sized.groupBy("lexicon", "word_in_lexicon")
            .pivot("sentiment", list(labels))
            .agg(F.count_distinct("word"))
            .select("lexicon", "word_in_lexicon", *[F.col(f"`{lab}`").cast("bigint").alias(lab) for lab in labels]))


def lexicon_lookup(sized: DataFrame, words=("happy", "ecstatic")) -> DataFrame:
    """All entries of the given words (exact match), sorted by word."""
    return (sized.where(F.col("word").isin(list(words)))
            .select("word", "sentiment", "lexicon", "word_in_lexicon")
            .orderBy("word", "lexicon", "sentiment"))


def select_lexicons(lexicon: DataFrame, lexicons=None) -> DataFrame:
    """Entries of the named lexicons (all when ``lexicons`` is None)."""
    if lexicons is None:
        return lexicon
    if isinstance(lexicons, str):
        lexicons = [lexicons]
    return lexicon.where(F.col("lexicon").isin(list(lexicons)))
