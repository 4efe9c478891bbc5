"""Keyed song tables: batch upserts and streams end equal to the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lexiflow.plans import sentiment, songs as song_jobs
from lexiflow.sources import schemas, tables
from lexiflow.operators.versions import place_in_files
from lexiflow.streaming.songs import PLACE, SongStore, latest_with_times, run_song_stream, song_deliveries
from tests import fixtures
from tests.rowcompare import differences

T1 = dt.datetime(2026, 2, 1)
T2 = dt.datetime(2026, 3, 1)


def _deliveries(spark):
    """Made-up deliveries: originals, an exact copy, a correction and a late older row."""
    base = fixtures.songs(spark)
    copy = base.where(F.col("doc_id") == 1)
    fix = fixtures.songs(spark, [(2, "Sad sad rain", "Beta", 1980, 50)], added_at=T2)
    late = fixtures.songs(spark, [(3, "Happy love", "1999", 1989, 5)], added_at=dt.datetime(2025, 12, 1))
    other = fixtures.songs(spark, [(11, "Dark storm cry", "Eta", 2001, 7)], added_at=T1)
    return [base, copy, fix, late, other]


def _rows(df, cols):
    return [tuple(r[c] for c in cols) for r in df.collect()]


def test_upsert_idempotent_and_order_free(spark, scratch):
    batches = _deliveries(spark)
    a = SongStore(spark, f"{scratch}/a")
    for b in batches:
        a.apply(b)
    a.apply(batches[2])  # the same batch again
    b_store = SongStore(spark, f"{scratch}/b")
    for b in reversed(batches):
        b_store.apply(b)
    cols = schemas.SONG_COLUMNS + ["versions"]
    assert not differences(_rows(a.current(), cols), _rows(b_store.current(), cols))
    current = {r["doc_id"]: r for r in a.current().collect()}
    assert len(current) == 11
    assert current[2]["text"] == "Sad sad rain" and current[2]["versions"] == 2
    assert current[3]["text"].startswith("Sexy") and current[3]["versions"] == 2
    assert current[1]["versions"] == 1


def _deliver(folder, batch):
    """Add one batch as a new file in the watched folder."""
    batch.coalesce(1).write.mode("append").parquet(folder)


def test_stream_restart_matches_batch(spark, scratch):
    batches = _deliveries(spark)
    incoming = f"{scratch}/incoming"
    for b in batches[:2]:
        _deliver(incoming, b)
    lookups = dict(stop_words=fixtures.stop_words(spark), custom_words=fixtures.custom_words(spark),
                   lexicon=fixtures.lexicon(spark))
    maintain = ("tokens", "chart_polarity", "emotion_counts", "decade_chart_counts")
    store = SongStore(spark, f"{scratch}/store", maintain, **lookups)
    run_song_stream(store, song_deliveries(spark, incoming, max_files_per_trigger=1))
    # Stopped; more deliveries arrive; a new store object resumes from the checkpoint.
    for b in batches[2:]:
        _deliver(incoming, b)
    store = SongStore(spark, f"{scratch}/store", maintain, **lookups)
    run_song_stream(store, song_deliveries(spark, incoming, max_files_per_trigger=1))
    assert store._stored("finished").count() == 5
    # A batch that stopped before its mark was written leaves no trace in any table.
    unfinished = SongStore(spark, store.root, maintain, **lookups)
    unfinished._write("songs", "stopped", batches[0].withColumn("times", F.array("added_at"))
                      .withColumn("added_at", F.lit(dt.datetime(2027, 1, 1))))
    compacted = store.compact(f"{scratch}/compacted")

    all_rows = batches[0]
    for b in batches[1:]:
        all_rows = all_rows.unionByName(b)
    folder = fixtures.write_tables(spark, f"{scratch}/tables", songs=all_rows,
                                   stop_words=lookups["stop_words"], custom_words=lookups["custom_words"],
                                   lexicon=lookups["lexicon"])
    checks = [
        (store.current(), song_jobs.current_song_versions(spark, folder, f"{scratch}/batch")),
        (store.tokens(), song_jobs.kept_token_table(spark, folder)),
        (store.chart_polarity(), sentiment.chart_level_polarity(spark, folder)),
        (store.emotion_counts(), sentiment.emotion_counts(spark, folder)),
        (store.decade_chart_counts(), song_jobs.decade_chart_counts(spark, folder)),
    ]
    checks += [(compacted.tokens(), checks[1][1]), (compacted.current(), checks[0][1]), (compacted.emotion_counts(), checks[3][1])]
    for got, expected in checks:
        cols = expected.columns
        assert not differences(_rows(got, cols), _rows(expected, cols)), cols


def test_streamed_versions_are_picked_without_their_text(spark, scratch):
    """Sorting or grouping texts would take as much memory as a task's share of them."""
    for batch in _deliveries(spark):
        _deliver(scratch + "/songs", batch)
    found = latest_with_times(spark.read.parquet(scratch + "/songs").select("*", place_in_files().alias(PLACE)))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "text#" in line and ("Aggregate" in line or "Sort" in line)]
    rows = {r["doc_id"]: r for r in found.collect()}
    assert len(rows) == 11 and found.count() == 11
    assert rows[2]["text"] == "Sad sad rain" and len(rows[2]["times"]) == 2
    assert PLACE in song_deliveries(spark, scratch + "/songs").columns


def test_stream_job_on_tables(spark, data_root):
    from lexiflow.plans import streams
    folder = f"{data_root}/sf0.001"
    got = streams.streaming_decade_chart_counts(spark, folder)
    expected = song_jobs.decade_chart_counts(spark, folder)
    cols = ["decade", "charted", "n"]
    assert not differences(_rows(got, cols), _rows(expected, cols))
    assert tables.read_songs(spark, folder).count() > 0


def test_unknown_derived_table(spark, scratch):
    with pytest.raises(ValueError):
        SongStore(spark, scratch, maintain=("nope",))


def test_equal_batches_write_equally_many_rows(spark, scratch):
    lookups = dict(stop_words=fixtures.stop_words(spark), custom_words=fixtures.custom_words(spark))
    store = SongStore(spark, f"{scratch}/store", ("tokens",), **lookups)
    for number in range(3):
        store.apply(fixtures.songs(spark).withColumn("doc_id", F.col("doc_id") + 100 * number))
    written = [r["count"] for r in store._stored("tokens").groupBy("attempt").count().collect()]
    assert len(written) == 3 and len(set(written)) == 1


def test_jobs_see_rows_delivered_later(spark, scratch):
    folder = fixtures.write_tables(spark, f"{scratch}/tables", songs=fixtures.songs(spark),
                                   stop_words=fixtures.stop_words(spark), custom_words=fixtures.custom_words(spark))
    before = song_jobs.release_decade(spark, folder).count(), song_jobs.kept_tokens(spark, folder).count()
    new = fixtures.songs(spark, [(77, "Golden harbour lights", "Nu", 1999, 3)], added_at=T2)
    new.write.mode("append").parquet(f"{folder}/songs.parquet")
    assert song_jobs.release_decade(spark, folder).count() == before[0] + 1
    assert song_jobs.kept_tokens(spark, folder).count() > before[1]


def test_narrow_jobs_do_not_read_text(spark, data_root):
    for job in (song_jobs.release_decade, song_jobs.chart_buckets, song_jobs.missing_decade_policy,
                song_jobs.decade_chart_counts, song_jobs.decade_chart_nodes):
        plan = job(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
        assert "text" not in plan.replace("InMemory", ""), job.__name__
