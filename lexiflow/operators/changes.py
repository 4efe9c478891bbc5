"""Years in which the use of words changes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Cells of the table of words and years worked on at a time.
_CELLS = 2_000_000


def _ratio(observed: np.ndarray, row: np.ndarray, column: np.ndarray, total: float) -> np.ndarray:
    """One cell's share of the log-likelihood ratio; an empty cell adds nothing."""
    filled = observed > 0
    expected = np.where(filled, row * column / total, 1.0)
    return observed * np.log(np.where(filled, observed, 1.0) / expected)


def word_trend_breaks(held: DataFrame) -> DataFrame:
    """For each word, the year from which on the share of songs with it differs most from before.

    ``held`` has one row per song and distinct word (``doc_id, year, word``);
    songs without a year don't count.  Each word's songs are counted per year,
    and running sums over the years give both sides of every possible break.
    Only one row per distinct year reaches the driver.  With fewer than two
    years there is no break, and no row.
    """
    held = held.where(F.col("year").isNotNull())
    by_year = held.select("doc_id", "year").distinct().groupBy("year").agg(F.count("*").alias("n")).orderBy("year").collect()
    years, songs = np.array([r["year"] for r in by_year], np.int64), np.array([r["n"] for r in by_year], np.float64)
    total = songs.sum()
    earlier = np.cumsum(songs)[:-1]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows if len(years) > 1 else 0, rows := max(1, _CELLS // len(years))):
                part = batch.slice(start, rows)
                used = part.column(1)
                year, n = (c.to_numpy() for c in used.flatten().flatten())
                counts = np.zeros((part.num_rows, len(years)))
                counts[np.repeat(np.arange(part.num_rows), np.diff(used.offsets.to_numpy())), np.searchsorted(years, year)] = n
                before, word = np.cumsum(counts, 1)[:, :-1], counts.sum(1)[:, None]
                after, later = word - before, total - earlier
                strength = 2 * (_ratio(before, earlier, word, total) + _ratio(earlier - before, earlier, total - word, total)
                                + _ratio(after, later, word, total) + _ratio(later - after, later, total - word, total))
                # Strengths that agree to nine digits tie, and the earliest year wins.
                best = np.argmax(strength >= strength.max(1, keepdims=True) * (1 - 1e-9), 1)
                at = np.arange(part.num_rows), best
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(years[best + 1].astype(np.int32)), pa.array(word[:, 0].astype(np.int64)),
                     pa.array(before[at] / earlier[best]), pa.array(after[at] / later[best]), pa.array(strength[at])],
                    ["word", "year", "songs", "share_before", "share_from", "strength"])

    counts = held.groupBy("word", "year").agg(F.count("*").alias("n"))
    used = counts.groupBy("word").agg(F.collect_list(F.struct("year", "n")).alias("used"))
    return used.mapInArrow(run, "word string, year int, songs long, share_before double, share_from double, strength double")
