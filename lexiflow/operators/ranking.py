"""Top-k tables of fitted models, as the charts of topics and clusters use them.

Every top-k is a ``row_number`` filter: Spark plans it as a per-partition
group limit ahead of the shuffle, so a topic or cluster holding a third of
all rows ships only its best candidates from each partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.functions.labels import topic_label


def _top(df: DataFrame, group: str, order: list, n: int, name: str = "_rank") -> DataFrame:
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= n)


def top_terms_per_topic(beta: DataFrame, n: int = 10) -> DataFrame:
    """The n highest betas per topic, ``row`` 1 the weakest kept; topics labelled."""
    kept = _top(beta, "topic", [F.desc("beta"), F.asc("term")], n)
    ascending = Window.partitionBy("topic").orderBy(F.asc("beta"), F.asc("term"))
    return kept.select(topic_label("topic").alias("topic"), "term", "beta",
                       F.row_number().over(ascending).alias("row"))


def rank_documents_per_topic(gamma: DataFrame, n: int = 5) -> DataFrame:
    """The n highest gammas per topic, ``row`` 1 the strongest; integer topics."""
    return (_top(gamma, "topic", [F.desc("gamma"), F.asc("document")], n, "row")
            .select("document", "topic", "gamma", F.col("row").cast("int")))


def top_documents_per_topic(ranked: DataFrame) -> DataFrame:
    """Ranked documents renumbered from the weakest kept; topics labelled."""
    ascending = Window.partitionBy("topic").orderBy(F.asc("gamma"), F.asc("document"))
    return ranked.select("document", topic_label("topic").alias("topic"), "gamma",
                         F.row_number().over(ascending).alias("row"))


def top_terms_per_cluster(centers: DataFrame, n: int = 8) -> DataFrame:
    """The n heaviest centre terms per cluster, ``row`` 1 the heaviest; zero weights eligible."""
    return (_top(centers, "cluster", [F.desc("weight"), F.asc("term")], n, "row")
            .select(topic_label("cluster").alias("topic"), "term", F.col("row").cast("int")))


def cluster_label_columns(k: int) -> list[str]:
    return [f"Topic {i}" for i in range(1, k + 1)]


def cluster_terms_wide(top: DataFrame, k: int) -> DataFrame:
    """One row per rank ``id`` and one column per cluster label holding that rank's term."""
    labels = cluster_label_columns(k)
    wide = top.groupBy(F.col("row").alias("id")).pivot("topic", labels).agg(F.first("term"))
    return wide.select("id", *[F.col(f"`{lab}`") for lab in labels])


def cluster_terms_long(wide: DataFrame) -> DataFrame:
    """Back to one row per (id, cluster label), NULL cells kept."""
    labels = [c for c in wide.columns if c != "id"]
    return wide.unpivot(["id"], [F.col(f"`{lab}`") for lab in labels], "topic", "term").select(
        F.col("id").cast("int"), "topic", "term")
