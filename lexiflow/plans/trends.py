"""Yearly polarity trends: straight line, local quadratic smooth, and the report job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.operators import sentiment, trends
from lexiflow.plans.sentiment import POLARITY_LEXICON, year_polarity
from lexiflow.plans.songs import shared_token_table
from lexiflow.sources import tables, workspace

SPAN = 0.75
GRID_POINTS = 80


def linear_from_yearly(yearly: DataFrame) -> DataFrame:
    return trends.linear_trend(yearly.select("year", "polarity"), "year", "polarity")


def loess_from_yearly(yearly: DataFrame, span: float = SPAN, points: int = GRID_POINTS) -> DataFrame:
    """One curve per polarity sign, as the yearly chart colours its bars."""
    return trends.loess_trend(yearly.select("year", "polarity", "non_negative"), "year", "polarity",
                              ["non_negative"], span, points)


def linear_polarity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return linear_from_yearly(year_polarity(spark, data_dir))


def loess_polarity_trend(spark: SparkSession, data_dir: str, span: float = SPAN,
                         points: int = GRID_POINTS) -> DataFrame:
    return loess_from_yearly(year_polarity(spark, data_dir), span, points)


def polarity_trend_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Read the written token table, then write yearly polarity and both trend tables.

    Each trend reads the written yearly table, so the token work runs once.
    Returns the yearly polarity table.
    """
    out = out_dir or workspace.run_folder(spark, "polarity_trend_report")
    tokens = shared_token_table(spark, data_dir).select("word", "year")
    tagged = sentiment.tag_sentiment(tokens, tables.read_lexicon(spark, data_dir), POLARITY_LEXICON, ["year"])
    workspace.write_table(sentiment.polarity_by_year(tagged).coalesce(1), f"{out}/year_polarity")
    yearly = spark.read.parquet(f"{out}/year_polarity")
    workspace.write_table(linear_from_yearly(yearly).coalesce(1), f"{out}/linear_trend")
    workspace.write_table(loess_from_yearly(yearly).coalesce(1), f"{out}/loess_trend")
    return yearly
