"""Vocabulary size per song group, exact and approximate, and song counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.buckets import CHARTED_LABELS, release_label

#: Precision of the approximate distinct counts (log2 of the HLL register count).
HLL_LG_K = 12


def _with_release(tokens: DataFrame, missing: str) -> DataFrame:
    """Group keys, the word, and the charted label as a bit flag (bit i for label i)."""
    flag = F.lit(0)
    for i, label in enumerate(CHARTED_LABELS):
        flag = F.when(F.col("charted") == label, F.lit(1 << i)).otherwise(flag)
    return tokens.select("song", release_label("decade", missing).alias("Release"), "word",
                         flag.alias("_flags"))


def _charted_rows(groups: DataFrame) -> DataFrame:
    """One row per charted label whose flag the group carries."""
    labels = F.array(*[F.when((F.col("_flags").bitwiseAND(1 << i)) != 0, F.lit(label))
                       for i, label in enumerate(CHARTED_LABELS)])
    rows = groups.select("song", "Release", F.explode(labels).alias("Charted"), "word_count")
    return rows.where(F.col("Charted").isNotNull())


def lexical_diversity(tokens: DataFrame, missing: str = "NONE") -> DataFrame:
    """Distinct words per (title, release decade) with each charted value of the group.

    Songs sharing a title and decade pool their words; if their charted
    status differs, both rows show the pooled count.  The count runs as two
    hash aggregations - first on (group, word), then on the group, each
    combining map-side - so a very common title never lands whole in one
    task.  The charted labels ride along as OR-ed bit flags
    (:data:`~lexiflow.functions.buckets.CHARTED_LABELS`), which keeps both
    steps fixed-width.
    """
    words = (_with_release(tokens, missing).groupBy("song", "Release", "word")
             .agg(F.bit_or("_flags").alias("_flags")))
    groups = (words.groupBy("song", "Release")
              .agg(F.count("*").alias("word_count"), F.bit_or("_flags").alias("_flags")))
    return _charted_rows(groups)


def approximate_lexical_diversity(tokens: DataFrame, missing: str = "NONE",
                                  lg_k: int = HLL_LG_K) -> DataFrame:
    """As :func:`lexical_diversity`, with mergeable HLL sketches instead of exact sets.

    Sketches combine map-side, so each group ships one sketch per partition
    and the tokens are shuffled once, never by word; small groups stay in
    the sketch's exact list mode.
    """
    groups = (_with_release(tokens, missing).groupBy("song", "Release")
              .agg(F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).alias("word_count"),
                   F.bit_or("_flags").alias("_flags")))
    return _charted_rows(groups)


def diversity_summary(diversity: DataFrame) -> DataFrame:
    """Number of title groups and mean distinct-word count per release decade and charted status."""
    return (diversity.groupBy("Release", "Charted")
            .agg(F.count("*").alias("n_songs"), F.avg("word_count").alias("mean_word_count")))


def decade_chart_counts(corpus: DataFrame) -> DataFrame:
    """Songs per (decade, charted); songs without a decade are dropped."""
    return (corpus.where(F.col("decade").isNotNull())
            .groupBy("decade", "charted").agg(F.count("*").alias("n")))
