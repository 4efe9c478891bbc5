"""Variational fit of LDA topics in passes over packed documents.

The weights start and move as in MLlib's online optimizer, but every pass takes
each document once.  Documents are packed into blocks of arrays, and the topic
mixtures of a block are found together.  Plain steps towards a mixture shrink by
a fixed rate, so each is extrapolated from the last three (Anderson 1965), which
takes several times fewer steps to the same tolerance.

Sums are taken over whole multiples of a small unit, which doubles add exactly.  So a
fit doesn't depend on how documents are split or on the order in which tasks end.
"""

from __future__ import annotations

from math import ceil, log2

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells that are worked on together, few enough for a processor's cache.
BLOCK_CELLS = 60_000

#: A mixture is found when a step changes its weights by less than this on average.
TOLERANCE = 1e-3

#: Steps are extrapolated this many times at most; plain ones, which always converge, follow.
EXTRAPOLATED = 100


def _digamma(x: np.ndarray) -> np.ndarray:
    """The digamma function of positive numbers: its asymptotic series at x + 6."""
    u = x * (x + 5)
    shift = (2 * x + 5) * (1 / u + 1 / (u + 4) + 1 / (u + 6))  # 1/x + 1/(x+1) + ... + 1/(x+5)
    x = x + 6
    i = 1 / (x * x)
    return np.log(x) - 0.5 / x - i * (1 / 12 - i * (1 / 120 - i * (1 / 252 - i * (1 / 240 - i / 132)))) - shift


def expected(weights: np.ndarray, axis: int) -> np.ndarray:
    """exp(E[log p]) of Dirichlet distributions whose weights lie along ``axis``."""
    return np.exp(_digamma(weights) - _digamma(weights.sum(axis, keepdims=True)))


def _pack(batches):
    """Blocks of whole documents of similar size: the bytes of their terms, counts and numbers of terms."""
    for batch in batches:
        order = np.argsort(-batch.column(0).value_lengths().to_numpy(), kind="stable")
        batch = batch.take(pa.array(order))
        sizes = batch.column(0).value_lengths().to_numpy()
        terms, counts = (batch.column(i).flatten().to_numpy() for i in (0, 1))
        ends = np.cumsum(sizes)
        rows, a = [], 0
        while a < len(sizes):
            b = min(a + max(BLOCK_CELLS // int(sizes[a]), 1), len(sizes))
            cells = slice(ends[a] - sizes[a], ends[b - 1])
            rows.append((terms[cells].tobytes(), counts[cells].tobytes(), sizes[a:b].astype(np.int32).tobytes()))
            a = b
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.binary()) for c in list(zip(*rows)) or [()] * 3], ["terms", "counts", "sizes"])


def packed_documents(vectors: DataFrame) -> RDD:
    """The documents that have terms, as blocks ``(terms, counts, sizes)`` dealt evenly to the tasks."""
    stored = vectors.select(F.unwrap_udt("features").alias("v")).select(
        F.coalesce("v.indices", F.sequence(F.lit(0), F.size("v.values") - 1)).alias("terms"), F.col("v.values").alias("counts"))
    blocks = stored.where(F.size("terms") > 0).mapInArrow(_pack, "terms binary, counts binary, sizes binary")
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tasks = cores * ceil(vectors.rdd.getNumPartitions() / cores)  # no core idles while the last tasks of a pass run
    return blocks.repartition(tasks).rdd.map(
        lambda r: (np.frombuffer(r[0], np.int32), np.frombuffer(r[1], np.float64), np.frombuffer(r[2], np.int32)))


def _columns(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the cells when each document fills a column from the top, and which of them are filled."""
    rows = np.arange(sizes.max())[:, None]
    filled = rows < sizes
    return np.where(filled, np.cumsum(sizes) - sizes + rows, 0), filled


def _further(new: np.ndarray, change: np.ndarray, before: list) -> np.ndarray:
    """Where each document's steps lead, were the last three on a plane: ``before`` holds two earlier pairs of ``new, change``."""
    (to_one, one), (to_two, two) = ((new - n, change - c) for n, c in before)
    a, b, c = (one * one).sum(0) + 1e-300, (one * two).sum(0), (two * two).sum(0)
    p, q = (one * change).sum(0), (two * change).sum(0)
    det = a * c - b * b
    plane = det > 1e-10 * a * c
    det = np.where(plane, det, 1)
    return new - np.where(plane, (p * c - q * b) / det, p / a) * to_one - np.where(plane, (a * q - b * p) / det, 0) * to_two


def mixtures(beta: np.ndarray, counts: np.ndarray, sizes: np.ndarray, doc_prior: float) -> np.ndarray:
    """Topic weights of each document (topics x documents), given ``beta``, the topics' expected shares of each cell's term.

    Documents are laid side by side as columns, which suits sizes that are alike.
    """
    documents = len(sizes)
    sizes = np.pad(sizes, (0, int(documents == 1)))  # a single column would be summed in another order
    places, filled = _columns(sizes)
    beta, counts = np.maximum(beta, 1e-100).take(places, 1, mode="clip"), counts.take(places, mode="clip") * filled
    share = np.empty_like(counts)
    gamma = np.repeat(doc_prior + counts.sum(0)[None] / len(beta), len(beta), 0)
    found, ids, left = np.empty_like(gamma), np.arange(len(sizes)), np.ones(len(sizes), bool)
    before, steps = [], 0
    while left.any():
        theta = np.exp(_digamma(gamma))
        np.einsum("kd,kld->ld", theta, beta, out=share)
        np.divide(counts, share, out=share)
        new = doc_prior + theta * np.einsum("ld,kld->kd", share, beta)
        change = new - gamma
        found[:, ids[left]] = new[:, left]
        left &= np.abs(change).mean(0) >= TOLERANCE
        further = _further(new, change, before or [(new, change)] * 2)
        steps += 1
        gamma = np.where((further >= doc_prior).all(0) & (steps <= EXTRAPOLATED), further, new)
        before = [(new, change), (before or [(new, change)])[0]]
        if 2 < 2 * left.sum() < len(left):
            kept = np.flatnonzero(left)
            beta, counts, gamma, ids, left = (x.take(kept, -1, mode="clip") for x in (beta, counts, gamma, ids, left))
            before = [(n.take(kept, -1), c.take(kept, -1)) for n, c in before]
            share = np.empty_like(counts)
    return found[:, :documents]


def _term_counts(topics, doc_prior: float, unit: float):
    """Per task: how many occurrences of each term belong to each topic, in multiples of ``unit``."""
    def run(blocks):
        np.empty(31 << 17)  # once 31 MB were freed, glibc keeps freed memory for the next arrays, which spares page faults
        weights = topics.value.view(float)  # numpy adds fast only between arrays of its own float type, not an unpickled one
        found = np.zeros_like(weights)
        for terms, counts, sizes in blocks:
            terms = terms.astype(np.intp)
            beta = weights.take(terms, 1, mode="clip")
            cells = np.repeat(expected(mixtures(beta, counts, sizes, doc_prior), 0), sizes, axis=1)
            cells *= beta
            cells *= counts / unit / (cells.sum(0) + 1e-100)
            for sums, own in zip(found, np.rint(cells, out=cells)):
                np.add.at(sums, terms, own)
        yield found

    return run


def fit_topics(vectors: DataFrame, weights: np.ndarray, doc_prior: float, term_prior: float, passes: int,
               offset: float, decay: float) -> np.ndarray:
    """Term weights of each topic (topics x terms) after ``passes`` over all documents, from the given ones on.

    Pass ``i`` moves the weights by ``(offset + i) ** -decay`` of the way to what the documents say.
    """
    context = vectors.sparkSession.sparkContext
    blocks = packed_documents(vectors).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = blocks.map(lambda block: float(block[1].sum())).sum()
        unit = 2.0 ** (ceil(log2(total + 1)) - 52)
        for i in range(1, passes + 1):
            topics = context.broadcast(expected(weights, 1))
            found = blocks.mapPartitions(_term_counts(topics, doc_prior, unit)).treeReduce(np.add) * unit
            topics.destroy()
            rate = (offset + i) ** -decay
            weights = (1 - rate) * weights + rate * (found + term_prior)
    finally:
        blocks.unpersist()
    return weights
