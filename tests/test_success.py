"""Traits of songs and their weight for reaching the charts."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lexiflow.operators import success

LEXICON = [("glad", "positive", "bing", None), ("glad", "joy", "nrc", None), ("glad", "positive", "nrc", None), ("grim", "negative", "bing", None),
           ("grim", "fear", "nrc", None), ("grim", "sadness", "nrc", None), ("grim", "negative", "loughran", None)]


def _traits(spark, songs):
    tokens = [(i, "Charted" if hit else "Uncharted", word) for i, (hit, words) in enumerate(songs) for word in words.split()]
    return success.song_traits(spark.createDataFrame(tokens, "doc_id long, charted string, word string"),
                               spark.createDataFrame(LEXICON, "word string, sentiment string, lexicon string, score int"))


def test_traits_of_a_song(spark):
    row, = _traits(spark, [(True, "glad glad grim road")]).collect()
    expected = dict.fromkeys(success.TRAITS, 0.0) | {"words": math.log(4), "diversity": 0.75, "positive": 0.5, "joy": 0.5, "negative": 0.25,
                                                     "fear": 0.25, "sadness": 0.25}
    assert row["charted"] and {t: row[t] for t in success.TRAITS} == pytest.approx(expected)


def test_more_words_make_more_tasks_not_larger_ones(spark, scratch, monkeypatch):
    """A task keeps the distinct words of all its songs."""
    monkeypatch.setattr(success, "WORDS_A_TASK", 100)
    _traits(spark, [(i % 3 == 0, f"w{i} glad road w{i}") for i in range(500)]).write.parquet(f"{scratch}/traits")
    traits = spark.read.parquet(f"{scratch}/traits")
    largest = traits.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0]
    assert traits.count() == 500 and largest < 100
    assert {r.diversity for r in traits.collect()} == {0.75}


def _weights(x, y, penalty):
    """The same model by Newton's method."""
    x = np.c_[x, np.ones(len(x))]
    squares = np.diag([2 * penalty] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) / len(x) + squares, x.T @ (p - y) / len(x) + squares @ w)
    return w[:-1]


def test_odds_ratios_equal_a_dense_solution(spark):
    rng = random.Random(5)
    songs = [(rng.random() < 0.3 + 0.1 * (i % 5), " ".join(rng.choices(["glad", "grim", "road", "rain"], [1 + i % 5, 2, 3, 1], k=rng.randrange(1, 30)))) for i in range(150)]
    traits = _traits(spark, songs)
    rows = traits.collect()
    x = np.array([[r[t] for t in success.TRAITS] for r in rows])
    mean, deviation = x.mean(0), x.std(0)
    varies = x.min(0) < x.max(0)
    scaled = np.where(varies, (x - mean) / np.where(varies, deviation, 1), 0)
    ratios = np.exp(_weights(scaled, np.array([r["charted"] for r in rows], float), success.PENALTY))
    found = {r["trait"]: r for r in success.success_factors(traits).collect()}
    assert list(found) == list(success.TRAITS)
    for i, trait in enumerate(success.TRAITS):
        assert tuple(found[trait])[1:] == pytest.approx((mean[i], deviation[i] if varies[i] else 0.0, ratios[i]), rel=1e-5, abs=1e-12)


def test_no_ratio_without_both_outcomes(spark):
    assert all(r["odds_ratio"] is None and r["mean"] is not None for r in success.success_factors(_traits(spark, [(True, "glad"), (True, "grim rain")])).collect())
    assert all(tuple(r)[1:] == (None, None, None) for r in success.success_factors(_traits(spark, [(True, "rain")]).where("false")).collect())
