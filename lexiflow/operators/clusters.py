"""k-means clustering of documents on raw term-count vectors, and fit statistics.

Centres and sums of squares are computed from the assignments with
distributed aggregates over the non-zero cells: a term absent from a
document contributes 0, so nothing is densified.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CLUSTERS = 3
SEED = 1234
MAX_ITER = 10


def fit_kmeans(vectors: DataFrame, k: int = CLUSTERS, seed: int = SEED, max_iter: int = MAX_ITER) -> KMeansModel:
    """Euclidean k-means, one start (k-means|| initialisation), unscaled counts."""
    return KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="features",
                  distanceMeasure="euclidean").fit(vectors)


def document_clusters(model: KMeansModel, vectors: DataFrame, document: str | None = None) -> DataFrame:
    """``document, cluster`` with clusters numbered from 1."""
    out = model.transform(vectors).select("document", (F.col("prediction") + 1).cast("int").alias("cluster"))
    return out if document is None else out.where(F.col("document") == document)


def _sizes(clusters: DataFrame) -> DataFrame:
    return clusters.groupBy("cluster").agg(F.count("*").alias("size"))


def cluster_centers(cells: DataFrame, clusters: DataFrame, vocab: DataFrame, k: int = CLUSTERS) -> DataFrame:
    """``cluster, term, weight``: mean count of every vocabulary term in every used cluster.

    Each term is paired with the k cluster numbers by a generator, then
    matched to the used clusters (at most k rows, broadcast) and to the
    per-cluster term sums; missing sums are zeros.
    """
    sums = (cells.join(clusters, "document")
            .groupBy("cluster", "term").agg(F.sum("n").alias("_s")))
    grid = (vocab.select("term", F.explode(F.sequence(F.lit(1), F.lit(k))).alias("cluster"))
            .join(F.broadcast(_sizes(clusters)), "cluster"))
    return (grid.join(sums, ["cluster", "term"], "left")
            .select("cluster", "term",
                    (F.coalesce(F.col("_s"), F.lit(0)).cast("double") / F.col("size")).alias("weight")))


def kmeans_summary(cells: DataFrame, clusters: DataFrame) -> DataFrame:
    """Size, within-cluster and total sums of squares of a k-means partition.

    For a cluster c of size m, ``withinss = sum(n^2) - sum_t S_t^2 / m`` with
    S_t the term's summed count in c; ``totss`` is the same over all
    documents, and ``betweenss = totss - tot_withinss``.
    """
    joined = cells.join(clusters, "document").select("cluster", "term_index", F.col("n").cast("double").alias("n"))
    squares = joined.groupBy("cluster").agg(F.sum(F.col("n") * F.col("n")).alias("_sq"))
    term_sums = joined.groupBy("cluster", "term_index").agg(F.sum("n").alias("_s"))
    centre_sq = term_sums.groupBy("cluster").agg(F.sum(F.col("_s") * F.col("_s")).alias("_ss"))
    per = (_sizes(clusters).join(squares, "cluster", "left").join(centre_sq, "cluster", "left")
           .select("cluster", "size",
                   (F.coalesce("_sq", F.lit(0.0)) - F.coalesce("_ss", F.lit(0.0)) / F.col("size")).alias("withinss")))
    all_sq = cells.select(F.sum(F.col("n").cast("double") * F.col("n").cast("double"))).scalar()
    overall = cells.groupBy("term_index").agg(F.sum(F.col("n").cast("double")).alias("_s"))
    all_centre = overall.select(F.sum(F.col("_s") * F.col("_s"))).scalar()
    n_docs = clusters.select(F.count("*").cast("double")).scalar()
    every = Window.partitionBy()  # one row per cluster: at most k rows
    return (per.withColumn("tot_withinss", F.sum("withinss").over(every))
            .withColumn("totss", F.coalesce(all_sq, F.lit(0.0)) - F.coalesce(all_centre, F.lit(0.0)) / n_docs)
            .select("cluster", F.col("size").cast("bigint").alias("size"), "withinss", "tot_withinss",
                    (F.col("totss") - F.col("tot_withinss")).alias("betweenss"), "totss"))
