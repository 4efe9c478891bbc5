"""Song tables kept current from deliveries, in batches or as a stream.

Every batch writes only its own rows: the latest version of each of its songs,
with the times it saw, their tokens and their match counts.  Reading keeps, per
song, the rows of the batch that holds its greatest ``added_at``.  So a batch
costs in proportion to its songs, late and repeated deliveries change nothing,
and the order of batches doesn't matter.

A batch counts once its mark is written, which happens last.  If it stops before
that, the stream delivers it again and it writes a new attempt; the unfinished
one is never read.  :meth:`SongStore.compact` copies the current rows to a new
store, without those that later versions replaced.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.operators import corpus as corpus_ops
from lexiflow.operators import diversity, sentiment, tokens as token_ops
from lexiflow.operators.versions import latest_versions, place_in_files
from lexiflow.functions import buckets
from lexiflow.sources import schemas
from lexiflow.sources.workspace import write_table

KEY = "doc_id"

#: Columns of each stored table; every table also has its batch attempt as partition column.
STORED = {
    "songs": "doc_id BIGINT, text STRING, song STRING, year INT, album STRING, peak INT, us_pop STRING, "
             "us_rnb STRING, added_at TIMESTAMP, times ARRAY<TIMESTAMP>",
    "tokens": "doc_id BIGINT, pos INT, word STRING, song STRING, year INT, album STRING, peak INT, "
              "us_pop STRING, us_rnb STRING, decade STRING, chart_level STRING, charted STRING",
    "chart_polarity": "doc_id BIGINT, chart_level STRING, matches BIGINT, negative BIGINT, positive BIGINT",
    "emotion_counts": "doc_id BIGINT, sentiment STRING, n BIGINT",
    "finished": "songs BIGINT",
}

#: Derived tables a store can maintain besides the current versions.
DERIVED = ("tokens", "chart_polarity", "emotion_counts", "decade_chart_counts")


#: Column that says where a delivery stands in the files it was read from.
PLACE = "_place"


def latest_with_times(batch: DataFrame) -> DataFrame:
    """The latest version of each song in ``batch``, with ``times``: all times at which it was delivered.

    Deliveries that know their place in the files are picked by it, so that no
    text has to be held for sorting.
    """
    batch = batch.select(*schemas.SONG_COLUMNS, *({PLACE} & set(batch.columns)))
    times = F.collect_set("added_at").alias("times")
    if PLACE in batch.columns:
        winners = batch.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(F.max_by(PLACE, "added_at").alias(PLACE), times)
        found = batch.join(winners.select(PLACE, "times").hint("shuffle_hash"), PLACE)
    else:
        found = latest_versions(batch).join(batch.groupBy(KEY).agg(times), KEY)
    return found.select(*schemas.SONG_COLUMNS, "times")


class SongStore:
    """Latest song versions and the tables derived from them, below one folder."""

    def __init__(self, spark: SparkSession, root: str, maintain=(), stop_words: DataFrame | None = None,
                 custom_words: DataFrame | None = None, lexicon: DataFrame | None = None,
                 polarity_lexicon: str = "bing", emotion_lexicon: str = "nrc"):
        unknown = set(maintain) - set(DERIVED)
        if unknown:
            raise ValueError(f"unknown derived tables: {sorted(unknown)}")
        if set(maintain) & {"tokens", "chart_polarity", "emotion_counts"} and (stop_words is None or custom_words is None):
            raise ValueError("token tables need stop_words and custom_words")
        if set(maintain) & {"chart_polarity", "emotion_counts"} and lexicon is None:
            raise ValueError("match tables need a lexicon")
        self.spark, self.root, self.maintain = spark, root.rstrip("/"), tuple(maintain)
        self.stop_words, self.custom_words, self.lexicon = stop_words, custom_words, lexicon
        self.polarity_lexicon, self.emotion_lexicon = polarity_lexicon, emotion_lexicon

    def _stored(self, name: str) -> DataFrame:
        """All rows of a stored table, those of unfinished batches included."""
        schema = f"{STORED[name]}, attempt STRING"
        try:
            return self.spark.read.schema(schema).parquet(f"{self.root}/{name}")
        except AnalysisException:
            return self.spark.createDataFrame([], schema)

    def _winners(self) -> DataFrame:
        """Per song, the finished attempt that holds its latest version, and how many versions were seen."""
        seen = (self._stored("songs").select(KEY, "added_at", "attempt", F.explode("times").alias("time"))
                .join(self._stored("finished").select("attempt"), "attempt", "left_semi"))
        return (seen.groupBy(KEY).agg(F.max(F.struct("added_at", "attempt")).alias("latest"), F.count_distinct("time").alias("versions"))
                .select(KEY, F.col("latest.attempt").alias("attempt"), "versions"))

    def _live(self, name: str) -> DataFrame:
        return self._stored(name).join(self._winners().drop("versions"), [KEY, "attempt"], "left_semi").drop("attempt")

    def current(self) -> DataFrame:
        return self._stored("songs").join(self._winners(), [KEY, "attempt"]).select(*schemas.SONG_COLUMNS, "versions")

    def tokens(self) -> DataFrame:
        return self._live("tokens")

    def chart_polarity(self) -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("negative", "positive")]
        return _polarity_from_totals(self._live("chart_polarity").groupBy("chart_level").agg(*sums))

    def emotion_counts(self) -> DataFrame:
        return _emotions_from_totals(self._live("emotion_counts").groupBy("sentiment").agg(F.sum("n").alias("n")))

    def decade_chart_counts(self) -> DataFrame:
        return diversity.decade_chart_counts(self._live("songs").select(
            buckets.decade("year").alias("decade"), buckets.charted("peak").alias("charted")))

    def _write(self, name: str, attempt: str, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{name}/attempt={attempt}"
        write_table(df, path)
        return self.spark.read.schema(STORED[name]).parquet(path)

    def apply(self, batch: DataFrame) -> None:
        """Merge one batch of deliveries."""
        attempt = uuid.uuid4().hex
        songs = self._write("songs", attempt, latest_with_times(batch))
        if {"tokens", "chart_polarity", "emotion_counts"} & set(self.maintain):
            tokens = self._write("tokens", attempt, token_ops.kept_tokens(
                corpus_ops.prepare_corpus(songs, keep_text=True), self.stop_words, self.custom_words, text_col="text", cleaned=False))
            if "chart_polarity" in self.maintain:
                entries = self.lexicon.where(F.col("lexicon") == self.polarity_lexicon)
                self._write("chart_polarity", attempt, sentiment.tag_sentiment(tokens, entries, columns=[KEY, "chart_level"])
                            .groupBy(KEY, "chart_level").agg(F.count("*").alias("matches"),
                                                             F.count_if(F.col("sentiment") == "negative").alias("negative"),
                                                             F.count_if(F.col("sentiment") == "positive").alias("positive")))
            if "emotion_counts" in self.maintain:
                entries = self.lexicon.where((F.col("lexicon") == self.emotion_lexicon) & F.col("sentiment").isNotNull())
                self._write("emotion_counts", attempt, sentiment.emotion_tokens(tokens, entries, self.emotion_lexicon, columns=[KEY])
                            .groupBy(KEY, "sentiment").agg(F.count("*").alias("n")))
        self._write("finished", attempt, songs.agg(F.count("*").alias("songs")))

    def compact(self, root: str) -> SongStore:
        """Copy the current rows to a new store below ``root``, which then takes over."""
        new = SongStore(self.spark, root, self.maintain, self.stop_words, self.custom_words, self.lexicon,
                        self.polarity_lexicon, self.emotion_lexicon)
        attempt = uuid.uuid4().hex
        times = self._stored("songs").join(self._stored("finished").select("attempt"), "attempt", "left_semi").select(
            KEY, F.explode("times").alias("time")).groupBy(KEY).agg(F.collect_set("time").alias("times"))
        songs = new._write("songs", attempt, self._live("songs").drop("times").join(times, KEY).select(*schemas.SONG_COLUMNS, "times"))
        for name in set(self.maintain) & {"tokens", "chart_polarity", "emotion_counts"} | ({"tokens"} if set(self.maintain) & {"chart_polarity", "emotion_counts"} else set()):
            new._write(name, attempt, self._live(name))
        new._write("finished", attempt, songs.agg(F.count("*").alias("songs")))
        return new


def _polarity_from_totals(totals: DataFrame) -> DataFrame:
    pos, neg = F.col("positive"), F.col("negative")
    return totals.select("chart_level", "negative", "positive", (pos - neg).alias("polarity"),
                         (F.try_divide(pos, pos + neg) * F.lit(100.0)).alias("percent_positive"))


def _emotions_from_totals(totals: DataFrame) -> DataFrame:
    rank = Window.orderBy(F.col("n").asc(), F.col("sentiment").asc_nulls_first())
    return totals.select("sentiment", "n").withColumn("level", F.row_number().over(rank))


# -- streams --------------------------------------------------------------------

def song_deliveries(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                    glob: str | None = None) -> DataFrame:
    """Song deliveries read as a stream of Parquet files, oldest file first.

    ``path`` may be a folder of files or one file; a single file is addressed
    through a one-alternative glob, which the file stream source accepts.  Each
    row carries its place in the files.
    """
    parent, _, name = path.rstrip("/").rpartition("/")
    if name and not any(ch in name for ch in "{}[]*?"):
        path = f"{parent}/{{{name}}}"
    reader = spark.readStream.schema(schemas.SONGS).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(path).select("*", place_in_files().alias(PLACE))


def run_song_stream(store: SongStore, deliveries: DataFrame, checkpoint_dir: str | None = None,
                    available_now: bool = True, processing_time: str | None = None):
    """Merge each micro-batch of ``deliveries`` into ``store``.

    With ``available_now`` the query processes everything present and stops
    (the call waits for it); otherwise it keeps running on
    ``processing_time`` triggers and the started query is returned.  The
    checkpoint folder defaults to one inside the store, so a restart resumes.
    """
    checkpoint = checkpoint_dir or f"{store.root}/_stream_checkpoint"

    def merge(batch: DataFrame, batch_id: int) -> None:
        store.apply(batch)

    writer = deliveries.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time or "1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
