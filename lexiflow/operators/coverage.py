"""How much of the corpus vocabulary each lexicon knows, and word-form lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.operators._joins import sized_broadcast
from lexiflow.operators.lexicon import lexicon_sizes


#: Precision of the corpus-wide sketches (log2 of the HLL register count): one
#: vocabulary-sized set per lexicon, so a finer sketch than per-title counts.
COVERAGE_LG_K = 14


def _lexicon_words(lexicon: DataFrame) -> DataFrame:
    return lexicon.select("word", "lexicon").distinct()


def lexicon_match_counts(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Distinct corpus words with an entry in each lexicon; lexicons with no match are absent.

    Occurrences meet the broadcast lexicon in the scan, so only matched
    (lexicon, word) pairs are shuffled for the distinct count.
    """
    matched = tokens.select("word").join(sized_broadcast(_lexicon_words(lexicon)), "word")
    return matched.groupBy("lexicon").agg(F.count_distinct("word").alias("word_count"))


def _coverage(words_in_lyrics, matches: DataFrame, lexicon: DataFrame) -> DataFrame:
    every = Window.partitionBy()  # one row per matched lexicon: a handful of rows
    return (matches.join(sized_broadcast(lexicon_sizes(lexicon)), "lexicon")
            .select("lexicon",
                    words_in_lyrics.alias("words_in_lyrics"),
                    "word_in_lexicon",
                    F.col("word_count").alias("lex_match_words"))
            .withColumn("total_match_words", F.sum("lex_match_words").over(every))
            .withColumn("match_ratio", F.try_divide(F.col("lex_match_words"), F.col("words_in_lyrics"))))


def lexicon_coverage(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Share of the corpus vocabulary each lexicon covers, with sizes and the match total.

    The distinct vocabulary is computed once (map-side distinct, one
    shuffle); its size is a scalar subquery over it and the matches join it
    to the broadcast lexicon, so Spark reuses the one exchange for both.  A
    word shared by two lexicons counts once in each toward ``total_match_words``.
    """
    vocabulary = tokens.select("word").distinct()
    size = vocabulary.select(F.count("*")).scalar()
    matches = (vocabulary.join(sized_broadcast(_lexicon_words(lexicon)), "word")
               .groupBy("lexicon").agg(F.count("*").alias("word_count")))
    return _coverage(size, matches, lexicon)


def approximate_lexicon_coverage(tokens: DataFrame, lexicon: DataFrame, lg_k: int = COVERAGE_LG_K) -> DataFrame:
    """As :func:`lexicon_coverage` with HLL sketch estimates of the distinct counts.

    Sketches merge map-side, so neither the vocabulary nor the matches are
    shuffled word by word; ``word_in_lexicon`` stays exact.
    """
    vocabulary = tokens.select(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k))).scalar()
    matched = tokens.select("word").join(sized_broadcast(_lexicon_words(lexicon)), "word")
    matches = matched.groupBy("lexicon").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("word_count"))
    return _coverage(vocabulary, matches, lexicon)


def word_forms(tokens: DataFrame, pattern: str = "sex") -> DataFrame:
    """Counts of the words containing a regex match, most frequent first."""
    return (tokens.where(F.col("word").rlike(pattern))
            .groupBy(F.col("word").alias("myword")).agg(F.count("*").alias("n"))
            .orderBy(F.desc("n"), F.asc("myword")))


def word_form_coverage(forms: DataFrame, sized_lexicon: DataFrame) -> DataFrame:
    """Each word form with its lexicon entries (NULLs when it has none) and its count."""
    entries = sized_lexicon.select("word", "sentiment", "lexicon", "word_in_lexicon")
    return (forms.join(sized_broadcast(entries), forms["myword"] == entries["word"], "left")
            .select(forms["myword"].alias("word"), "sentiment", "lexicon", "word_in_lexicon",
                    forms["n"].alias("instance")))
