"""The sketch-based jobs against their exact counterparts: same groups, counts within the sketch error."""

import pytest

from lexiflow.plans import sentiment, songs

FOLDERS = ("sf0.01", "odd")


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_lexical_diversity(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    key = ("song", "Release", "Charted")
    exact = {tuple(r[c] for c in key): r["word_count"] for r in songs.lexical_diversity(spark, path).collect()}
    approx = {tuple(r[c] for c in key): r["word_count"]
              for r in songs.approximate_lexical_diversity(spark, path).collect()}
    assert approx.keys() == exact.keys()
    # lg_k = 12: relative standard error about 1.6%; allow four of them.  Up to 100 words counts are exact.
    for k, n in exact.items():
        assert abs(approx[k] - n) <= (0 if n <= 100 else 0.065 * n), (k, approx[k], n)
    assert sum(abs(approx[k] - n) <= 0.05 * n for k, n in exact.items()) >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approximate_lexicon_coverage(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    exact = {r["lexicon"]: r for r in sentiment.lexicon_coverage(spark, path).collect()}
    approx = {r["lexicon"]: r for r in sentiment.approximate_lexicon_coverage(spark, path).collect()}
    assert approx.keys() == exact.keys()
    # lg_k = 14: relative standard error about 0.8%; allow four of them.
    for lex, e in exact.items():
        a = approx[lex]
        assert a["word_in_lexicon"] == e["word_in_lexicon"]
        for col in ("words_in_lyrics", "lex_match_words"):
            assert abs(a[col] - e[col]) <= max(1.0, 0.033 * e[col]), (lex, col, a[col], e[col])
        assert a["match_ratio"] == pytest.approx(a["lex_match_words"] / a["words_in_lyrics"])
    assert sum(a["lex_match_words"] for a in approx.values()) == next(iter(approx.values()))["total_match_words"]
