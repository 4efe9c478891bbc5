"""Coherence of topics against counts of documents by hand."""

import math
from itertools import combinations

import pytest

from lexiflow.operators import topics


def test_coherence_follows_from_shared_documents(spark):
    documents = {"d1": "abc", "d2": "ab", "d3": "a", "d4": "cd", "d5": "bd"}
    beta = [(2, 1, "a", 0.5), (2, 1, "c", 0.2), (2, 1, "b", 0.2), (2, 1, "d", 0.1), (2, 2, "d", 0.9), (2, 2, "a", 0.1), (3, 1, "c", 1.0)]
    cells = spark.createDataFrame([(d, t, 1) for d, terms in documents.items() for t in terms], "document string, term string, n long")
    found = topics.topic_coherence(spark.createDataFrame(beta, "topics int, topic int, term string, beta double"), cells, 3).collect()
    holds = lambda *terms: sum(set(terms) <= set(d) for d in documents.values())
    for (k, topic), terms in {(2, 1): "abc", (2, 2): "da", (3, 1): "c"}.items():
        row, = [r for r in found if (r["topics"], r["topic"]) == (k, topic)]
        ratios = [math.log((holds(a, b) + 1) / holds(a)) for a, b in combinations(terms, 2)]
        assert row["terms"] == list(terms)
        assert row["coherence"] == (pytest.approx(sum(ratios) / len(ratios)) if ratios else None)
