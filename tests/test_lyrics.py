"""Word networks, shared phrases, changes over time and search, on hand-worked and random small songs."""

import random
from collections import defaultdict

import numpy as np
import pytest

from lexiflow.operators import changes, search, sentiment, word_network
from pyspark.sql import functions as F


def _songs(spark, lyrics):
    rows = [(i, f"Song {i}", text.split()) for i, text in enumerate(lyrics)]
    return spark.createDataFrame(rows, "doc_id long, song string, words array<string>")


def _phrases_by_search(lyrics, least):
    """Every phrase with its songs and places, then those that lose songs with any further word."""
    found = defaultdict(lambda: [set(), 0])
    for i, text in enumerate(lyrics):
        words = text.split()
        for a in range(len(words)):
            for b in range(a + 1, len(words) + 1):
                phrase = found[tuple(words[a:b])]
                phrase[0].add(i)
                phrase[1] += 1
    longer = defaultdict(int)
    for words, (songs, _) in found.items():
        for part in (words[1:], words[:-1]):
            longer[part] = max(longer[part], len(songs))
    return {(" ".join(w), len(w), len(songs), n) for w, (songs, n) in found.items()
            if len(w) >= least and len(songs) > 1 and longer[w] < len(songs)}


def _held(spark, lyrics, years=None):
    rows = [(i, years[i] if years else None, w) for i, text in enumerate(lyrics) for w in set(text.split())]
    return spark.createDataFrame(rows, "doc_id long, year int, word string")


@pytest.mark.parametrize("cells, pairs", [(4_000_000, 100_000_000), (20, 100_000_000), (20, 10)])
def test_correlated_words_equal_all_pairs(spark, monkeypatch, cells, pairs):
    """With one table for all words, with words split among tables, and with songs split as well."""
    monkeypatch.setattr(word_network, "TABLE_CELLS", cells)
    monkeypatch.setattr(word_network, "PAIRS_A_TASK", pairs)
    rng = random.Random(7)
    lyrics = [" ".join(rng.sample("abcdefghij", rng.randrange(1, 8))) + (" k l" if rng.random() < 0.3 else "") + " all" for _ in range(60)]
    has = {w: np.array([w in text.split() for text in lyrics]) for w in "abcdefghijkl"}
    expected = {(a, b): np.corrcoef(has[a], has[b])[0, 1] for a in has for b in has if a < b and min(has[a].sum(), has[b].sum()) >= 5}
    found = {(r.word_a, r.word_b): r.correlation for r in word_network.correlated_words(_held(spark, lyrics), 5, 0.05).collect()}
    assert found == pytest.approx({pair: c for pair, c in expected.items() if c >= 0.05})
    assert found["k", "l"] == pytest.approx(1)


def test_words_are_sent_once_per_group(spark):
    """What is shuffled grows with the words of the songs, not with copies of whole songs for every table."""
    songs = spark.createDataFrame([([i, *range(i + 1, 100, 7)],) for i in range(60)], "words array<int>")
    groups = 5
    dealt = songs.mapInArrow(word_network._deal(20, groups, 1), "part long, words_a binary, words_b binary")
    sent = dealt.agg(F.sum(F.octet_length("words_a") + F.octet_length("words_b"))).first()[0]
    assert sent == 4 * groups * songs.agg(F.sum(F.size("words"))).first()[0]


def test_links_are_not_shuffled_to_be_weighted(spark):
    """There can be far more links than words, so only sums per word may travel."""
    pairs = spark.range(100).selectExpr("concat('a', id % 9) word_a", "concat('b', id) word_b", "0.5D correlation")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = word_network.weighted_links(pairs)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_central_words_solve_the_pagerank_equations(spark, scratch):
    pairs = [("a", "b", 0.9), ("b", "c", 0.2), ("c", "d", 0.5), ("b", "d", 0.11), ("x", "y", 0.3)]
    links = word_network.weighted_links(spark.createDataFrame(pairs, "word_a string, word_b string, correlation double"))
    links.write.parquet(f"{scratch}/links")
    found = {r.word: r for r in word_network.central_words(spark.read.parquet(f"{scratch}/links"), scratch).collect()}
    names = sorted(found)
    weights = np.zeros((6, 6))
    for a, b, w in pairs:
        weights[names.index(a), names.index(b)] = weights[names.index(b), names.index(a)] = w
    exact = np.linalg.solve(np.eye(6) - 0.85 * weights / weights.sum(0), np.full(6, 0.15 / 6))
    assert [found[n].centrality for n in names] == pytest.approx(exact, rel=1e-6)
    assert sum(r.links for r in found.values()) == 2 * len(pairs)
    nothing = word_network.central_words(spark.read.parquet(f"{scratch}/links").where("false"), f"{scratch}/none")
    assert nothing.collect() == []


def test_a_planted_break_is_found(spark):
    years = [1980 + i // 10 for i in range(100)]
    lyrics = ["old steady" if y < 1984 else "new steady" for y in years]
    found = {r.word: r for r in changes.word_trend_breaks(_held(spark, lyrics, years)).collect()}
    assert (found["old"].year, found["old"].share_before, found["old"].share_from) == (1984, 1.0, 0.0)
    assert (found["new"].year, found["new"].songs) == (1984, 60)
    # A word of every song never changes; the first possible break is given.
    assert (found["steady"].year, found["steady"].strength) == (1981, 0.0)
    assert changes.word_trend_breaks(_held(spark, ["a b"], [1990])).collect() == []


def test_index_files_hold_few_rows_however_many_songs(spark, scratch, monkeypatch):
    """A task sorts one file's rows, so their number must not grow with the songs."""
    monkeypatch.setattr(search, "POSTINGS_A_FILE", 100)
    lyrics = [f"the w{i % 5} w{i % 5} w{i} the" for i in range(1000)]
    search.write_index(_songs(spark, lyrics), scratch)
    postings = spark.read.parquet(f"{scratch}/postings")
    files = postings.groupBy(F.input_file_name()).count()
    assert files.agg(F.max("count")).first()[0] <= 400
    expected = {(i, w, text.split().count(w)) for i, text in enumerate(lyrics) for w in text.split()}
    assert {(r.doc_id, r.word, r.times) for r in postings.collect()} == expected and postings.count() == len(expected)
    assert {r.length for r in postings.select("length").distinct().collect()} == {5}


def test_search_ranks_ties_by_id_and_ignores_word_order(spark, scratch):
    lyrics = ["blue moon rising", "moon moon moon", "blue moon rising", "nothing else", ""]
    search.write_index(_songs(spark, lyrics), scratch)
    found = {(r.query, r.rank): (r.doc_id, r.score) for r in search.search(spark, scratch, ["Blue moon", "moon blue blue", "absent"], 2).collect()}
    assert found["Blue moon", 1][0] == 0 and found["Blue moon", 2][0] == 2
    for rank in (1, 2):
        assert found["Blue moon", rank] == pytest.approx(found["moon blue blue", rank])
    assert len(found) == 4


@pytest.mark.parametrize("text, negative", [
    ("not happy", 1), ("never really that happy", 1), ("not in the city and happy", 0), ("no never happy", 1), ("happy not", 0)])
def test_negation_reaches_three_words(spark, text, negative):
    words = sentiment.with_negation(_songs(spark, [text]), F.col("words"), ["doc_id"]).where("word = 'happy'").withColumn("sentiment", F.lit("positive"))
    row = sentiment.negated_polarity(words, ["doc_id"]).first()
    assert (row.negative, row.positive, row.negated) == (negative, 1 - negative, negative)


def test_emotions_without_a_label_have_rows_of_their_own(spark):
    rows = spark.createDataFrame([(None, "1980s"), ("joy", "1980s"), (None, None), (None, "1980s")], "sentiment string, decade string")
    assert {tuple(r) for r in sentiment.mood_by_decade(rows).collect()} == {(None, "1980s", 2), ("joy", "1980s", 1)}
