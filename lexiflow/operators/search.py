"""Full-text search over songs with an inverted index."""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.functions.text import clean_text, extract_words
from lexiflow.operators._joins import sized_broadcast
from lexiflow.sources.workspace import write_table

#: How fast repeats of a word stop counting, and how much a song's length matters.
SATURATION = 1.2
LENGTH_SHARE = 0.75

#: Songs whose words a task counts at a time, and rows of the index in one file.
SONGS_AT_ONCE = 1_000
POSTINGS_A_FILE = 2_000_000


def _count_words(batches):
    """How often each song (``doc_id, words``) has each of its words.  No song needs to meet another for it."""
    for batch in batches:
        for start in range(0, batch.num_rows, SONGS_AT_ONCE):
            ids, words = batch.slice(start, SONGS_AT_ONCE).columns
            held = pa.table([pc.list_parent_indices(words), pc.list_flatten(words)], ["song", "word"])
            counts = held.group_by(["song", "word"]).aggregate([([], "count_all")])
            song = counts["song"].combine_chunks()
            columns = [ids.take(song), pc.list_value_length(words).take(song), counts["word"].combine_chunks(), counts["count_all"].combine_chunks()]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "length", "word", "times"])


def write_index(songs: DataFrame, folder: str) -> None:
    """Write the search index of ``songs`` (``doc_id, song, words``, one row per song) below ``folder``.

    ``postings`` says how often each word occurs in each song.  Its files hold
    ranges of words, so a search opens only those of its own words, and the
    songs of a very frequent word are spread over several files.  ``songs`` has
    lengths and titles, ``totals`` one row for all songs.
    """
    songs = songs.where(F.size("words") > 0)
    write_table(songs.select("doc_id", "song", F.size("words").alias("length")), f"{folder}/songs")
    lengths = songs.sparkSession.read.parquet(f"{folder}/songs")
    write_table(lengths.agg(F.count("*").alias("songs"), F.avg("length").alias("mean")), f"{folder}/totals")
    write_table(songs.select("doc_id", "words").mapInArrow(_count_words, "doc_id long, length int, word string, times long"), f"{folder}/counts")
    counts = songs.sparkSession.read.parquet(f"{folder}/counts")
    order = ["word", "doc_id"]
    files = 1 + counts.count() // POSTINGS_A_FILE
    write_table(counts.repartitionByRange(files, *order).sortWithinPartitions(*order), f"{folder}/postings")


def search(spark: SparkSession, folder: str, queries: Iterable[str], n: int = 10) -> DataFrame:
    """The ``n`` best songs for each query by BM25: ``query, rank, doc_id, song, score``.

    Queries are cleaned and split like lyrics.  Each task keeps only its ``n``
    best songs per query before they are ranked together.
    """
    asked = spark.createDataFrame([(q,) for q in dict.fromkeys(queries)], "query string")
    asked = asked.select("query", F.explode(F.array_distinct(extract_words(clean_text("query")))).alias("word"))
    words = sorted({row["word"] for row in asked.collect()})  # those of the queries only
    totals = spark.read.parquet(f"{folder}/totals").first()
    found = spark.read.parquet(f"{folder}/postings").where(F.col("word").isin(words))
    held = found.groupBy("word").agg(F.count("*").alias("held"))
    rarity = F.ln(1 + (totals["songs"] - F.col("held") + 0.5) / (F.col("held") + 0.5))
    weight = (rarity * (SATURATION + 1) * F.col("times")
              / (F.col("times") + SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(totals["mean"]))))
    scores = (found.join(F.broadcast(asked.join(held, "word")), "word")  # one row per query word
              .groupBy("query", "doc_id").agg(F.sum(weight).alias("score")))
    # Scores that agree to nine digits tie.
    order = Window.partitionBy("query").orderBy(F.desc(F.format_string("%.8e", "score").cast("double")), "doc_id")
    best = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
    titles = spark.read.parquet(f"{folder}/songs").select("doc_id", "song")
    return titles.join(sized_broadcast(best), "doc_id").select("query", "rank", "doc_id", "song", "score")
