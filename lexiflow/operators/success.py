"""Which traits of a song's lyrics go with reaching the charts.

Traits are sums over a song's words, so one aggregate by song gives them all.
The model sees twelve numbers a song, never the words.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.buckets import CHARTED_LABELS
from lexiflow.operators._joins import sized_broadcast

#: Labels counted as traits, by the lexicon they come from.
TRAIT_LABELS = {
    "bing": ("positive", "negative"),
    "nrc": ("anger", "anticipation", "disgust", "fear", "joy", "sadness", "surprise", "trust"),
}
TRAITS = ("words", "diversity", *(label for labels in TRAIT_LABELS.values() for label in labels))

#: Weight of the sum of squared coefficients beside the mean log loss.
PENALTY = 0.005

#: Words whose songs one task sums up.
WORDS_A_TASK = 1_000_000


def song_traits(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row per song: ``doc_id``, ``charted`` (boolean) and the ``TRAITS``.

    ``words`` is the logarithm of the song's number of words, ``diversity`` the
    share of distinct ones, and each label's trait its matches per word.  Songs
    are dealt to tasks whole: to tell distinct words, a task keeps all of its own.
    """
    labels = [(name, label) for name, group in TRAIT_LABELS.items() for label in group]
    matches = lexicon.groupBy("word").agg(*[F.count_if((F.col("lexicon") == name) & (F.col("sentiment") == label)).alias(label) for name, label in labels])
    n = F.count("*")
    tokens = tokens.select("doc_id", "charted", "word")
    tokens = tokens.repartition(1 + tokens.count() // WORDS_A_TASK, "doc_id")
    return (tokens.join(sized_broadcast(matches), "word", "left").groupBy("doc_id")
            .agg(F.bool_or(F.col("charted") == CHARTED_LABELS[0]).alias("charted"),
                 F.ln(n).alias("words"), (F.count_distinct("word") / n).alias("diversity"),
                 *[(F.coalesce(F.sum(label), F.lit(0)) / n).alias(label) for _, label in labels]))


def success_factors(traits: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Per trait its ``mean``, its ``deviation`` and the ``odds_ratio`` of charting when it rises by one deviation.

    The ratios come from one logistic model of all traits together.  They are
    NULL where all songs or no songs charted; without songs all values are NULL.
    A trait that never varies has the ratio 1.
    """
    figures = traits.agg(F.count_if("charted").alias("hits"), F.count("*").alias("songs"),
                         *[f(t).alias(f"{name}_{t}") for t in TRAITS for name, f in
                           (("mean", F.avg), ("deviation", F.stddev_pop), ("least", F.min), ("most", F.max))]).first()
    constant = {t: figures[f"least_{t}"] == figures[f"most_{t}"] for t in TRAITS}
    deviation = {t: 0.0 if constant[t] and figures["songs"] else figures[f"deviation_{t}"] for t in TRAITS}
    ratios = dict.fromkeys(TRAITS)
    if 0 < figures["hits"] < figures["songs"]:
        scaled = traits.select(F.col("charted").cast("double").alias("label"),
                               *[(F.lit(0.0) if constant[t] else (F.col(t) - figures[f"mean_{t}"]) / deviation[t]).alias(t) for t in TRAITS])
        vectors = VectorAssembler(inputCols=list(TRAITS), outputCol="features").transform(scaled).select("label", "features")
        # The fit halves its penalty on squares.
        model = LogisticRegression(regParam=2 * penalty, standardization=False, maxIter=500, tol=1e-12).fit(vectors)
        ratios = dict(zip(TRAITS, model.coefficients.toArray().tolist()))
    rows = [(t, figures[f"mean_{t}"], deviation[t], ratios[t]) for t in TRAITS]
    found = traits.sparkSession.createDataFrame(rows, "trait string, mean double, deviation double, coefficient double")
    return found.select("trait", "mean", "deviation", F.exp("coefficient").alias("odds_ratio"))
