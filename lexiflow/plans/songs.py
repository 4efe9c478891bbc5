"""Jobs over the song deliveries: current versions, cleaning, tokens and song counts.

Every job takes the folder holding the tables (``<data_dir>/<name>.parquet``)
and reads them with declared schemas.  Jobs that promise a written table
write it below the shared folder named by ``spark.checkpoint.dir`` and
return the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexiflow.functions import buckets, text
from lexiflow.operators import corpus as corpus_ops
from lexiflow.operators import association, diversity, relations, tokens as token_ops
from lexiflow.operators.versions import latest_rows, latest_versions
from lexiflow.sources import csv, schemas, tables, workspace


# -- shared building blocks -------------------------------------------------

#: Folders of written tables by (name, application, data folder, state of the input files).
_SHARED: dict = {}


def shared_output(spark: SparkSession, data_dir: str, name: str, inputs: list[str], write) -> str:
    """The folder that ``write(folder)`` filled, once per application and state of its ``inputs``.

    The written copy outlives any executor.  Rows delivered later change the
    input files, so the next job writes its tables afresh.
    """
    state = workspace.input_state(spark, *(tables.table_path(data_dir, table) for table in inputs))
    key = (name, spark.sparkContext.applicationId, data_dir, state)
    if key not in _SHARED:
        write(folder := workspace.run_folder(spark, name))
        _SHARED[key] = folder
    return _SHARED[key]


def _shared(spark: SparkSession, data_dir: str, name: str, inputs: list[str], build, schema) -> DataFrame:
    """The table ``build()`` gives, written as a shared output and read back."""
    folder = shared_output(spark, data_dir, name, inputs, lambda out: workspace.write_table(build(), f"{out}/{name}"))
    return spark.read.schema(schema).parquet(f"{folder}/{name}")


def current_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest delivered version of each song (all nine song columns).

    The winning rows are found on their ids and times alone.  The merge runs
    once per state of the deliveries; every token job reads the written table.
    """
    return _shared(spark, data_dir, "current_songs", ["songs"],
                   lambda: latest_rows(tables.read_songs(spark, data_dir)), schemas.SONGS)


def song_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and peak of the current songs; no other column is read, and nothing is written."""
    return latest_versions(tables.read_songs(spark, data_dir).select("doc_id", "added_at", "year", "peak"))


def corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned, bucketed corpus: one current row per song."""
    return corpus_ops.prepare_corpus(current_songs(spark, data_dir))


def token_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with the delivered text kept, for jobs that only need its words."""
    return corpus_ops.prepare_corpus(current_songs(spark, data_dir), keep_text=True)


def lyric_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unfiltered word occurrences of the current songs: ``doc_id, pos, word``."""
    return token_ops.tokenize(token_corpus(spark, data_dir).select("doc_id", "text"), "text",
                              cleaned=False)


def kept_token_table(spark: SparkSession, data_dir: str, attributes: list[str] | None = None) -> DataFrame:
    """The tidy token table as a plan over the written current songs (not itself written)."""
    return token_ops.kept_tokens(token_corpus(spark, data_dir),
                                 tables.read_stop_words(spark, data_dir),
                                 tables.read_custom_words(spark, data_dir),
                                 attributes=attributes, text_col="text", cleaned=False)


def shared_token_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tidy token table, written once per application and data folder, then read.

    Every job over kept tokens reads this table, so the songs are cleaned
    and tokenised once however many jobs follow, and each job scans only the
    token columns it uses.
    """
    return _shared(spark, data_dir, "kept_tokens", ["songs", "stop_words", "custom_words"], lambda: kept_token_table(spark, data_dir),
                   schemas.KEPT_TOKENS)


# -- corpus jobs ------------------------------------------------------------

def raw_lyrics_import(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Import stored CSV exports of raw lyrics as song deliveries.

    Writes ``imported`` (every record with its file and place) and ``songs``
    (the same rows as deliveries, ready for :func:`corpus_preparation`) and
    returns the first.
    """
    out = out_dir or workspace.run_folder(spark, "raw_lyrics_import")
    workspace.write_table(csv.export_records(tables.read_table(spark, data_dir, "raw_lyrics_csv")), f"{out}/imported")
    imported = spark.read.parquet(f"{out}/imported")
    workspace.write_table(imported.select(*schemas.SONG_COLUMNS), f"{out}/songs.parquet")
    return imported


def corpus_preparation(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and bucket the current songs; write them as a Parquet table and a CSV folder.

    Returns the written table.  ``out_dir`` defaults to a new run folder.
    """
    out = out_dir or workspace.run_folder(spark, "corpus_preparation")
    workspace.write_table(corpus(spark, data_dir), f"{out}/corpus")
    written = spark.read.schema(schemas.CORPUS).parquet(f"{out}/corpus")
    csv.write_corpus_csv(written, f"{out}/corpus_csv")
    return written


def corpus_csv_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned corpus as a CSV folder and return it read back with the corpus schema."""
    out = out_dir or workspace.run_folder(spark, "corpus_csv_export")
    csv.write_corpus_csv(corpus(spark, data_dir), f"{out}/corpus_csv")
    return csv.read_corpus_csv(spark, f"{out}/corpus_csv")


def lyrics_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned lyrics of every delivered row (copies kept)."""
    songs = tables.read_songs(spark, data_dir)
    return songs.select("doc_id", "added_at", text.clean_text("text").alias("lyrics"))


def contraction_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyrics of every delivered row with contractions spelled out, nothing else changed."""
    songs = tables.read_songs(spark, data_dir)
    return songs.select("doc_id", "added_at", text.expand_contractions("text").alias("expanded"))


def special_char_stripping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lyrics of every delivered row with non-alphanumeric characters turned into spaces."""
    songs = tables.read_songs(spark, data_dir)
    return songs.select("doc_id", "added_at", text.strip_special_chars("text").alias("stripped"))


def release_decade(spark: SparkSession, data_dir: str, first: int = buckets.FIRST_YEAR,
                   last: int = buckets.LAST_YEAR) -> DataFrame:
    current = song_attributes(spark, data_dir)
    return current.select("doc_id", "year", buckets.decade("year", first, last).alias("decade"))


def chart_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    current = song_attributes(spark, data_dir)
    return current.select("doc_id", "peak", buckets.chart_level("peak").alias("chart_level"),
                          buckets.charted("peak").alias("charted"))


def missing_decade_policy(spark: SparkSession, data_dir: str, label: str | None = "NONE") -> DataFrame:
    """Current songs with a missing decade relabelled (``label``) or dropped (``label=None``)."""
    current = song_attributes(spark, data_dir).select("doc_id", buckets.decade("year").alias("decade"))
    return corpus_ops.resolve_missing(current, "decade", label, "release").select("doc_id", "release")


# -- token jobs -------------------------------------------------------------

def lyric_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return lyric_token_table(spark, data_dir)


def short_word_removal(spark: SparkSession, data_dir: str, min_len: int = token_ops.MIN_WORD_LENGTH) -> DataFrame:
    return token_ops.drop_short_words(lyric_token_table(spark, data_dir), min_len)


def stop_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_ops.remove_stop_words(lyric_token_table(spark, data_dir),
                                       tables.read_stop_words(spark, data_dir)).select("doc_id", "pos", "word")


def listed_word_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_ops.drop_listed_words(lyric_token_table(spark, data_dir),
                                       tables.read_custom_words(spark, data_dir)).select("doc_id", "pos", "word")


def kept_tokens(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build the tidy token table, write it for reuse, and return the written table.

    Without ``out_dir`` this is the application's shared token table
    (:func:`shared_token_table`), which the sentiment jobs read.
    """
    if out_dir is None:
        return shared_token_table(spark, data_dir)
    workspace.write_table(kept_token_table(spark, data_dir), f"{out_dir}/kept_tokens")
    return spark.read.schema(schemas.KEPT_TOKENS).parquet(f"{out_dir}/kept_tokens")


# -- song counts --------------------------------------------------------------

def decade_chart_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    current = song_attributes(spark, data_dir)
    return diversity.decade_chart_counts(current.select(buckets.decade("year").alias("decade"), buckets.charted("peak").alias("charted")))


def decade_chart_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.relation_nodes(decade_chart_counts(spark, data_dir), "decade", "charted", "n")


def lexical_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return diversity.lexical_diversity(shared_token_table(spark, data_dir))


def approximate_lexical_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return diversity.approximate_lexical_diversity(shared_token_table(spark, data_dir))


def word_companions(spark: SparkSession, data_dir: str, words=("happy", "ecstatic"), n: int = 10) -> DataFrame:
    """The kept words most strongly tied to each of ``words`` by appearing in the same songs."""
    return association.word_companions(shared_token_table(spark, data_dir).select("doc_id", "word"), words, n)


def diversity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return diversity.diversity_summary(lexical_diversity(spark, data_dir))


def current_song_versions(spark: SparkSession, data_dir: str, store_dir: str | None = None) -> DataFrame:
    """Upsert the delivered songs into a keyed table of latest versions and return it.

    ``store_dir`` names the keyed table's folder; applying the same
    deliveries again, or in other batches and orders, leaves it unchanged.
    """
    from lexiflow.streaming.songs import SongStore

    store = SongStore(spark, store_dir or workspace.run_folder(spark, "current_song_versions"))
    store.apply(tables.read_songs(spark, data_dir))
    return store.current()

