"""The sentiment pipeline on hand-made songs with known answers."""

import pytest

from lexiflow.plans import sentiment, songs, trends
from tests import fixtures
from tests.rowcompare import differences


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("songs"))
    return fixtures.write_tables(
        spark, root, songs=fixtures.songs(spark), stop_words=fixtures.stop_words(spark),
        custom_words=fixtures.custom_words(spark), lexicon=fixtures.lexicon(spark))


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_token_counts(spark, folder):
    assert songs.lyric_tokens(spark, folder).count() == 63
    kept = songs.kept_tokens(spark, folder)
    assert kept.count() == 33
    assert kept.select("word").distinct().count() == 21
    by_doc = {}
    for r in kept.orderBy("doc_id", "pos").collect():
        by_doc.setdefault(r["doc_id"], []).append(r["word"])
    assert {k: " ".join(v) for k, v in by_doc.items()} == fixtures.KEPT_WORDS


def test_token_positions_rebuild_text(spark, folder):
    corpus = {r["doc_id"]: r["lyrics"] for r in songs.corpus(spark, folder).collect()}
    words = {}
    for r in songs.lyric_tokens(spark, folder).orderBy("doc_id", "pos").collect():
        words.setdefault(r["doc_id"], []).append(r["word"])
    for doc, ws in words.items():
        assert " ".join(ws) == " ".join(corpus[doc].split())


def test_buckets(spark, folder):
    rows = {r["doc_id"]: (r["decade"], r["chart_level"], r["charted"]) for r in songs.corpus(spark, folder).collect()}
    assert rows[1] == ("1970s", "Top 10", "Charted")
    assert rows[3] == ("1980s", "Top 100", "Charted")
    assert rows[5] == ("1990s", "Uncharted", "Uncharted")
    assert rows[6] == (None, "Uncharted", "Uncharted")
    assert rows[7] == (None, "Uncharted", "Uncharted")
    assert rows[9] == ("2010s", "Top 100", "Charted")


def test_lexical_diversity(spark, folder):
    got = _rows(songs.lexical_diversity(spark, folder), "song", "Release", "Charted", "word_count")
    assert got == sorted([
        ("Alpha", "1970s", "Charted", 3), ("Beta", "1980s", "Charted", 5), ("1999", "1980s", "Charted", 5),
        ("Gamma", "1990s", "Charted", 6), ("Gamma", "1990s", "Uncharted", 6), ("Delta", "NONE", "Uncharted", 3),
        ("Epsilon", "NONE", "Uncharted", 4), ("Zeta", "2010s", "Uncharted", 2),
    ])


def test_diversity_summary(spark, folder):
    got = _rows(songs.diversity_summary(spark, folder), "Release", "Charted", "n_songs", "mean_word_count")
    assert got == sorted([("1970s", "Charted", 1, 3.0), ("1980s", "Charted", 2, 5.0), ("1990s", "Charted", 1, 6.0),
                          ("1990s", "Uncharted", 1, 6.0), ("NONE", "Uncharted", 2, 3.5), ("2010s", "Uncharted", 1, 2.0)])


def test_word_removal(spark, folder):
    def words(job, doc_id):
        return " ".join(r["word"] for r in job(spark, folder).where(f"doc_id = {doc_id}").orderBy("pos").collect())

    assert words(songs.stop_word_removal, 1) == "i cry i cry happy happy love"
    assert words(songs.short_word_removal, 1) == "will not cry can not cry happy happy love"
    # The list holds " tin " with spaces, which is not the word.
    assert words(songs.listed_word_removal, 3) == "sexy caf sexy tin radio 1999"


def test_missing_decades_are_relabelled_or_dropped(spark, folder):
    relabelled = dict(_rows(songs.missing_decade_policy(spark, folder), "doc_id", "release"))
    dropped = dict(_rows(songs.missing_decade_policy(spark, folder, label=None), "doc_id", "release"))
    assert (relabelled[6], relabelled[7], len(relabelled)) == ("NONE", "NONE", 10)
    assert dropped == {k: v for k, v in relabelled.items() if k not in (6, 7)}


def test_lexicon_labels(spark, folder):
    rows = _rows(sentiment.lexicon_normalization(spark, folder).where("word IN ('happy', 'rain', 'sad', 'lost')"), "word", "lexicon", "sentiment")
    assert rows == [("happy", "AFINN", "positive"), ("happy", "bing", "positive"), ("happy", "nrc", "joy"), ("happy", "nrc", "positive"),
                    ("happy", "nrc", "trust"), ("lost", "bing", "negative"), ("rain", "AFINN", "positive"),
                    ("sad", "AFINN", "negative"), ("sad", "bing", "negative")]


def test_decade_chart_counts(spark, folder):
    got = _rows(songs.decade_chart_counts(spark, folder), "decade", "charted", "n")
    assert got == sorted([("1970s", "Charted", 1), ("1980s", "Charted", 2), ("1990s", "Charted", 1),
                          ("2010s", "Charted", 1), ("1990s", "Uncharted", 1), ("2000s", "Uncharted", 1),
                          ("2010s", "Uncharted", 1)])
    nodes = _rows(songs.decade_chart_nodes(spark, folder), "side", "node", "total")
    assert sum(t for s, _, t in nodes if s == "from") == sum(t for s, _, t in nodes if s == "to") == 8


def test_lexicon_tables(spark, folder):
    sizes = {r["lexicon"]: r["word_in_lexicon"] for r in sentiment.lexicon_size(spark, folder).collect()}
    assert sizes == {"AFINN": 3, "bing": 10, "nrc": 5}
    profile = {r["lexicon"]: r.asDict() for r in sentiment.lexicon_profile(spark, folder).collect()}
    assert (profile["AFINN"]["negative"], profile["AFINN"]["positive"], profile["AFINN"]["joy"]) == (1, 2, None)
    assert (profile["bing"]["negative"], profile["bing"]["positive"]) == (5, 5)
    nrc = profile["nrc"]
    assert (nrc["anger"], nrc["joy"], nrc["negative"], nrc["positive"], nrc["sadness"], nrc["trust"]) == (1, 2, 1, 2, 2, 1)
    assert nrc["fear"] is None
    lookup = _rows(sentiment.lexicon_lookup(spark, folder), "word")
    assert lookup == [("ecstatic",)] + [("happy",)] * 5


def test_lexicon_coverage(spark, folder):
    matches = {r["lexicon"]: r["word_count"] for r in sentiment.lexicon_match_counts(spark, folder).collect()}
    assert matches == {"AFINN": 3, "bing": 10, "nrc": 4}
    rows = {r["lexicon"]: r for r in sentiment.lexicon_coverage(spark, folder).collect()}
    for lex, n in matches.items():
        assert rows[lex]["words_in_lyrics"] == 21
        assert rows[lex]["total_match_words"] == 17
        assert rows[lex]["match_ratio"] == pytest.approx(n / 21)


def test_tagging_fan_out(spark, folder):
    counts = {r["lexicon"]: r["count"] for r in
              sentiment.sentiment_tagging(spark, folder).groupBy("lexicon").count().collect()}
    assert counts == {"AFINN": 5, "bing": 22, "nrc": 26}


def test_word_forms(spark, folder):
    assert _rows(sentiment.word_forms(spark, folder), "myword", "n") == [("sexy", 2), ("unisex", 1)]
    cover = _rows(sentiment.word_form_coverage(spark, folder), "word", "sentiment", "lexicon", "instance")
    assert cover == [("sexy", "positive", "bing", 2), ("unisex", None, None, 1)]


def test_emotions(spark, folder):
    assert _rows(sentiment.emotion_counts(spark, folder), "sentiment", "n", "level") == \
        [("joy", 7, 3), ("sadness", 6, 2), ("trust", 3, 1)]
    assert _rows(sentiment.mood_by_decade(spark, folder), "sentiment", "decade", "n") == sorted([
        ("joy", "1970s", 3), ("joy", "1990s", 2), ("joy", "2010s", 1), ("sadness", "1970s", 2),
        ("sadness", "1980s", 1), ("sadness", "1990s", 2), ("trust", "1970s", 2)])


def test_chart_polarity(spark, folder):
    got = {r["chart_level"]: r for r in sentiment.chart_level_polarity(spark, folder).collect()}
    assert (got["Top 10"]["negative"], got["Top 10"]["positive"], got["Top 10"]["polarity"]) == (4, 3, -1)
    assert got["Top 10"]["percent_positive"] == pytest.approx(42.857143, abs=1e-6)
    assert (got["Top 100"]["negative"], got["Top 100"]["positive"]) == (1, 5)
    assert got["Top 100"]["percent_positive"] == pytest.approx(83.333333, abs=1e-6)
    assert (got["Uncharted"]["negative"], got["Uncharted"]["positive"]) == (5, 4)
    long = sentiment.sentiment_counts(spark, folder).groupBy("chart_level").sum("n").collect()
    assert {r[0]: r[1] for r in long} == {k: v["negative"] + v["positive"] for k, v in got.items()}


def test_year_polarity(spark, folder):
    got = {r["year"]: (r["negative"], r["positive"], r["polarity"], r["non_negative"])
           for r in sentiment.year_polarity(spark, folder).collect()}
    assert got == {1979: (2, 3, 1, True), 1980: (2, 0, -2, False), 1989: (0, 2, 2, True),
                   1990: (2, 1, -1, False), 1999: (1, 3, 2, True), 2010: (1, 1, 0, True),
                   2016: (0, 2, 2, True), None: (2, 0, -2, False)}


def test_trend_report_writes_its_tables(spark, folder, scratch):
    report = trends.polarity_trend_report(spark, folder, f"{scratch}/report")
    assert report.count() == sentiment.year_polarity(spark, folder).count()
    for name, job in (("linear_trend", trends.linear_polarity_trend), ("loess_trend", trends.loess_polarity_trend)):
        written, expected = spark.read.parquet(f"{scratch}/report/{name}"), job(spark, folder)
        assert written.columns == expected.columns and expected.count() > 0
        assert not differences(*([tuple(r) for r in df.collect()] for df in (written, expected)))


def test_token_table_written_once_and_equal_to_lazy_build(spark, folder):
    first = songs.shared_token_table(spark, folder)
    again = songs.shared_token_table(spark, folder)
    assert first.inputFiles() == again.inputFiles()
    cols = first.columns
    lazy = songs.kept_token_table(spark, folder).select(*cols)
    assert _rows(first, *cols) == _rows(lazy, *cols)
    assert sentiment.chart_level_polarity(spark, folder).count() >= 1
    assert songs.shared_token_table(spark, folder).inputFiles() == first.inputFiles()
