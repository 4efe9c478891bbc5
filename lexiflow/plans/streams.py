"""Streaming jobs: song deliveries read as a stream keep keyed tables current.

Each job reads ``<data_dir>/songs.parquet`` as a file stream, merges every
micro-batch into a :class:`~lexiflow.streaming.songs.SongStore` below a new run
folder (checkpointed there, so a restart resumes), and returns the
maintained table once everything present has arrived.  A rerun with the same
``store_dir`` merges only files that are new; without one it starts afresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.sources import tables, workspace
from lexiflow.streaming.songs import SongStore, run_song_stream, song_deliveries


def _run(spark: SparkSession, data_dir: str, job: str, maintain=(), store_dir: str | None = None,
         max_files_per_trigger: int | None = None) -> SongStore:
    lookups = {}
    if set(maintain) & {"tokens", "chart_polarity", "emotion_counts"}:
        lookups = {"stop_words": tables.read_stop_words(spark, data_dir),
                   "custom_words": tables.read_custom_words(spark, data_dir)}
    if set(maintain) & {"chart_polarity", "emotion_counts"}:
        lookups["lexicon"] = tables.read_lexicon(spark, data_dir)
    store = SongStore(spark, store_dir or workspace.run_folder(spark, job), maintain, **lookups)
    run_song_stream(store, song_deliveries(spark, tables.table_path(data_dir, "songs"), max_files_per_trigger))
    return store


def streaming_current_songs(spark: SparkSession, data_dir: str, store_dir: str | None = None,
    max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, data_dir, "streaming_current_songs", (), store_dir, max_files_per_trigger).current()


def streaming_kept_tokens(spark: SparkSession, data_dir: str, store_dir: str | None = None,
    max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, data_dir, "streaming_kept_tokens", ("tokens",), store_dir, max_files_per_trigger).tokens()


def streaming_chart_polarity(spark: SparkSession, data_dir: str, store_dir: str | None = None,
    max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, data_dir, "streaming_chart_polarity", ("chart_polarity",), store_dir, max_files_per_trigger).chart_polarity()


def streaming_emotion_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None,
    max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, data_dir, "streaming_emotion_counts", ("emotion_counts",), store_dir, max_files_per_trigger).emotion_counts()


def streaming_decade_chart_counts(spark: SparkSession, data_dir: str, store_dir: str | None = None,
    max_files_per_trigger: int | None = None) -> DataFrame:
    return _run(spark, data_dir, "streaming_decade_chart_counts", ("decade_chart_counts",),
                store_dir, max_files_per_trigger).decade_chart_counts()
