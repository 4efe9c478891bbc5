"""Nodes of a weighted two-sided relation (the sectors of a chord diagram)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def relation_nodes(edges: DataFrame, left: str, right: str, weight: str) -> DataFrame:
    """One row per distinct ``left`` value (side 'from') and ``right`` value (side 'to').

    ``total`` sums the weights of the node's edges.
    """
    def side(name, col):
        return (edges.groupBy(F.col(col).cast("string").alias("node"))
                .agg(F.sum(weight).alias("total"))
                .select(F.lit(name).alias("side"), "node", "total"))
    return side("from", left).unionByName(side("to", right))
