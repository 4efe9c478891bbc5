"""Jobs over the lexicons and the tidy token table: tagging, polarity, emotions, coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.functions import buckets
from lexiflow.functions.text import text_words
from lexiflow.operators import coverage, lexicon as lex_ops, relations, sentiment, success, tokens
from lexiflow.plans.songs import current_songs, lyric_token_table, shared_token_table
from lexiflow.sources import tables, workspace

#: The polarity lexicon used for chart and year polarity.
POLARITY_LEXICON = "bing"


def normalized_lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex_ops.normalize_lexicon(tables.read_lexicon(spark, data_dir))


def bing_matches(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Kept occurrences joined to every polarity-lexicon entry of their word."""
    return sentiment.tag_sentiment(shared_token_table(spark, data_dir), tables.read_lexicon(spark, data_dir),
                                   POLARITY_LEXICON, columns)


def emotion_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.emotion_tokens(shared_token_table(spark, data_dir), tables.read_lexicon(spark, data_dir),
                                    columns=["doc_id", "pos", "decade", "chart_level"])


# -- lexicon jobs -------------------------------------------------------------

def lexicon_normalization(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_lexicon(spark, data_dir)


def lexicon_size(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex_ops.with_lexicon_size(normalized_lexicon(spark, data_dir))


def lexicon_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return lex_ops.lexicon_profile(lexicon_size(spark, data_dir))


def lexicon_lookup(spark: SparkSession, data_dir: str, words=("happy", "ecstatic")) -> DataFrame:
    return lex_ops.lexicon_lookup(lexicon_size(spark, data_dir), words)


def lexicon_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.lexicon_match_counts(shared_token_table(spark, data_dir), normalized_lexicon(spark, data_dir))


def lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.lexicon_coverage(shared_token_table(spark, data_dir), normalized_lexicon(spark, data_dir))


def approximate_lexicon_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage.approximate_lexicon_coverage(shared_token_table(spark, data_dir),
                                                 normalized_lexicon(spark, data_dir))


def word_forms(spark: SparkSession, data_dir: str, pattern: str = "sex") -> DataFrame:
    return coverage.word_forms(lyric_token_table(spark, data_dir), pattern)


def word_form_coverage(spark: SparkSession, data_dir: str, pattern: str = "sex") -> DataFrame:
    return coverage.word_form_coverage(word_forms(spark, data_dir, pattern), lexicon_size(spark, data_dir))


# -- tagging and polarity -----------------------------------------------------

def sentiment_tagging(spark: SparkSession, data_dir: str, lexicons=None) -> DataFrame:
    """Each kept occurrence with every normalised entry of its word in ``lexicons`` (all by default)."""
    tagged = sentiment.tag_sentiment(shared_token_table(spark, data_dir), normalized_lexicon(spark, data_dir),
                                     lexicons, ["doc_id", "pos"])
    return tagged.select("doc_id", "pos", "word", "sentiment", "lexicon")


def chart_level_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How positive the lyrics are at each chart level (the flagship job)."""
    return sentiment.polarity_by_chart_level(bing_matches(spark, data_dir, ["chart_level"]))


def negated_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Polarity at each chart level when negated words count for the opposite label."""
    songs = current_songs(spark, data_dir).where(F.col("text").isNotNull()).select("text", buckets.chart_level("peak").alias("chart_level"))
    words = sentiment.with_negation(songs, F.transform(text_words("text"), F.lower), ["chart_level"])
    unwanted = tokens.unwanted_words(tables.read_stop_words(spark, data_dir), tables.read_custom_words(spark, data_dir))
    kept = tokens.drop_short_words(words).join(unwanted, "word", "left_anti")
    tagged = sentiment.tag_sentiment(kept, tables.read_lexicon(spark, data_dir), POLARITY_LEXICON)
    return sentiment.negated_polarity(tagged, ["chart_level"])


def polarity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How widely the songs of each decade differ in how positive their lyrics are."""
    return sentiment.polarity_quantiles(bing_matches(spark, data_dir, ["doc_id", "decade"]))


def chart_success_factors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """How strongly each trait of the lyrics goes with reaching the charts.  The songs' traits are written as ``traits``."""
    out = out_dir or workspace.run_folder(spark, "chart_success_factors")
    workspace.write_table(success.song_traits(shared_token_table(spark, data_dir), tables.read_lexicon(spark, data_dir)), f"{out}/traits")
    return success.success_factors(spark.read.parquet(f"{out}/traits"))


def year_polarity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.polarity_by_year(bing_matches(spark, data_dir, ["year"]))


def sentiment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.sentiment_counts(bing_matches(spark, data_dir, ["chart_level"]))


def emotion_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return emotion_token_table(spark, data_dir).select("doc_id", "pos", "word", "sentiment", "decade", "chart_level")


def emotion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.emotion_counts(emotion_token_table(spark, data_dir).select("sentiment"))


def mood_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.mood_by_decade(emotion_token_table(spark, data_dir).select("sentiment", "decade"))


def mood_decade_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.relation_nodes(mood_by_decade(spark, data_dir), "sentiment", "decade", "n")
