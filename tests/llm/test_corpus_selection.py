"""Importance resampling, source differences and repeated passages against brute force on small tables.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from lexiflow.llm import importance, repeated_passages, source_divergence

WORD = re.compile(importance.WORD_PATTERN)


def _lower(text):
    return (text or "").encode().lower().decode()


def _expected_draw(docs, target, longest, percent, least_words, buckets=10_000):
    def features(text):
        words = WORD.findall(_lower(text))
        return words, [crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, longest + 1) for i in range(len(words) - n + 1)]

    found = [(i, *features(text)) for i, text in docs]
    source = Counter(b for _, _, f in found for b in f)
    wanted = Counter(b for text in target for b in features(text)[1])
    s, t = sum(source.values()), sum(wanted.values())
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s + buckets) / ((source[b] + 1) * (t + buckets)))) for b in source}
    rows, long_enough = {}, []
    for i, words, f in found:
        weight = sum(gain[b] for b in f) // len(f) if f else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = [len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
        if len(words) >= least_words:
            long_enough.append(i)
    long_enough.sort(key=lambda i: (-rows[i][2], i))
    for place, i in enumerate(long_enough[: percent * len(long_enough) // 100]):
        rows[i][3] = place + 1
    return rows


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_plain_arithmetic(spark, scratch, longest):
    rng = random.Random(1)
    words = ["Red", "blue", "ÉTÉ", "42", "x1", "green", "中文"]
    docs = [(i, rng.choice([" ", ", ", "\n"]).join(rng.choices(words, k=rng.randrange(0, 12)))) for i in range(60)]
    docs += [(100, None), (101, ""), (102, "... !"), (103, docs[5][1]), (104, "blue " * 30_000)]
    target = ["blue green", None, "x1 x1 blue"]
    found = importance.resample(spark.createDataFrame([(i, t, 7) for i, t in docs], "doc_id long, text string, rank int"),
                                spark.createDataFrame([(t,) for t in target], "text string"), scratch, 40, 3, longest)
    assert {r[0]: list(r[1:]) for r in found.collect()} == _expected_draw(docs, target, longest, 40, 3)


def test_resampling_of_nothing(spark, scratch):
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert importance.resample(nothing, nothing, scratch).collect() == []


def _expected_audit(docs, least, top):
    texts = [tuple(x or "" for x in row) for row in docs]
    rows = set()
    for lang in {lang for _, lang, _ in texts}:
        own = [(source, source_divergence.TERM.findall(_lower(text))) for text, other, source in texts if other == lang]
        found = Counter(term for _, terms in own for term in set(terms))
        kept = [term for term, n in found.items() if n >= least]
        counts = {source: Counter() for source, _ in own}
        for source, terms in own:
            counts[source].update(terms)

        def shares(n):
            total = sum(n[t] for t in kept)
            return {t: 1 + 10**9 * (n[t] + 5) // (total + 5 * len(kept)) for t in kept}

        everywhere, by_source = shares(sum(counts.values(), Counter())), {source: shares(n) for source, n in counts.items()}
        for source, p in by_source.items():
            parts = {"pair": [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in by_source.items() if other != source],
                     "term": [(p[t] - everywhere[t], t) for t in kept if counts[source][t] and p[t] > everywhere[t]]}
            for part, values in parts.items():
                values.sort(key=lambda x: (-x[0], x[1].encode()))
                rows |= {(lang, source, part, item, value, i + 1) for i, (value, item) in enumerate(values) if part == "pair" or i < top}
    return rows


def test_source_differences_equal_dense_sums(spark, scratch):
    rng = random.Random(2)
    docs = [(" ".join(rng.choices("a b c d e É Zz f9g".split(), range(8, 0, -1), k=rng.randrange(9))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]))
            for _ in range(120)]
    docs += [docs[0]] * 5 + [(docs[0][0], docs[0][1], "s9"), (None, "en", "s1"), ("rare words only", "xx", "s1"), (None, "xx", "s2")]
    found = source_divergence.audit_sources(spark.createDataFrame(docs, "text string, lang string, source string"), scratch, 4, 3)
    assert {tuple(r) for r in found.collect()} == _expected_audit(docs, 4, 3)


def test_source_differences_of_nothing(spark, scratch):
    assert source_divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string"), scratch).collect() == []


def test_suffix_arrays_are_in_order():
    rng = np.random.default_rng(3)
    for _ in range(300):
        text = np.r_[rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0].astype(np.uint16)
        assert repeated_passages.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def _expected_removal(docs):
    first, rows = {}, []
    texts = [(i, (text or "").encode()) for i, text in docs]
    for i, text in texts:
        for p in range(len(text) - 49):
            first[text[p : p + 50]] = min(i, first.get(text[p : p + 50], i))
    for i, text in texts:
        gone = np.zeros(len(text) + 1, bool)
        for p in range(len(text) - 49):
            if first[text[p : p + 50]] < i:
                gone[p : p + 50] = True
        spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[0])
        rows.append((i, len(text), int(gone.sum()), spans, bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(rows)


@pytest.mark.parametrize("block_bytes, crowded", [(4_000_000, 8), (2_000, 8), (2_000, 1), (4_000_000, 1)])
def test_repeated_passages_equal_a_search_of_every_string(spark, monkeypatch, block_bytes, crowded):
    monkeypatch.setattr(repeated_passages, "BLOCK_BYTES", block_bytes)
    rng = random.Random(4)
    letters = lambda n: "".join(rng.choices("abcdé ", k=n))
    shared = [letters(n) for n in (30, 44, 49, 60, 300)]
    docs = [(i, "".join(letters(rng.randrange(60)) + rng.choice(shared) for _ in range(rng.randrange(5)))) for i in range(80, 0, -1)]
    docs += [(200, docs[3][1]), (200, docs[3][1]), (201, None), (202, ""), (203, "a" * 300), (204, "a" * 70), (205, shared[4][:50] * 2)]
    rows = spark.createDataFrame([(i, text, "x") for i, text in docs], "doc_id long, text string, block string")
    found = repeated_passages.remove_repeated(rows, crowded=crowded).collect()
    assert sorted((*r[:4], bytes(r[4])) for r in found) == _expected_removal(docs)


def test_nothing_repeats_in_an_empty_table(spark):
    assert repeated_passages.remove_repeated(spark.createDataFrame([], "doc_id long, text string")).collect() == []
