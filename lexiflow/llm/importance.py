"""Documents drawn so that they resemble a target corpus, by importance resampling.

A ``tokenizers`` regex Split, which needs no training, turns each ASCII-lowered
text into words with offsets.  Windows over the offset pairs give runs of one or
more words, and each run's CRC-32 picks a bucket.  A bucket's gain says how much
more frequent it is in the target than in the documents; a document's weight is
the mean gain of its runs.  Adding Gumbel noise that depends on the id alone and
keeping the highest scores draws documents without replacement in proportion to
their weights, the same ones in every run.

Each text is split once: its buckets are stored as 16-bit numbers, and counting,
weighing and ranking read those.  Only the counts per bucket reach the driver.

Defined results: null texts and texts without words have no runs and weight 0.
Documents with too few words are scored but never drawn.  Repeated rows each
count, and a null id draws its noise as an empty one.  Without target texts, or
without documents, the counts are 0 and nothing fails.  Only the id and the text
column are read, so other columns can't clash.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from lexiflow.llm.byte_bpe import slices, split_long
from lexiflow.operators._joins import sized_broadcast
from lexiflow.sources.workspace import write_table

#: Words: runs of digits, a-z and anything beyond ASCII.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Buckets of the histograms; 16-bit numbers name them, so at most 65,536.
BUCKETS = 10_000

#: Runs whose bucket a worker remembers before it starts afresh.
_REMEMBERED = 1_000_000


class _Buckets(dict):
    """The bucket of each run of words seen so far."""

    def __init__(self, buckets: int):
        super().__init__()
        self.buckets = buckets

    def __missing__(self, run: str) -> int:
        self[run] = bucket = crc32(run.encode()) % self.buckets
        return bucket


def split_words(text: str, splitter: pre_tokenizers.Split) -> list[str]:
    """The words of ``text``, with only A-Z lower-cased.  Long texts are split at spaces first."""
    lowered = text.encode().lower().decode()  # lower() on bytes leaves other letters alone
    return [word for piece in split_long(lowered) for word, _ in splitter.pre_tokenize_str(piece)]


def runs_of(words: list[str], longest: int) -> Iterator[str]:
    """Every run of 1 to ``longest`` consecutive words, joined by one space."""
    if longest == 1:
        yield from words
        return
    line = " ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words], dtype=np.int64) - 1
    starts = np.r_[0, ends[:-1] + 1] if len(words) else ends
    for length in range(1, min(longest, len(words)) + 1):
        yield from (line[a:b] for a, b in zip(starts.tolist(), ends[length - 1:].tolist()))


def bucket_runs(docs: DataFrame, id_column: str | None, text_column: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """``id, n_words, runs``: the bucket of every run of words, as little-endian 16-bit numbers."""
    def run(batches):
        splitter = pre_tokenizers.Split(Regex(WORD_PATTERN), "removed", invert=True)
        bucket_of = _Buckets(buckets)
        for batch in slices(batches):
            counts, found = [], []
            for text in batch.column(1).to_pylist():
                words = split_words(text or "", splitter)
                counts.append(len(words))
                found.append(np.array([bucket_of[r] for r in runs_of(words, longest)], "<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.binary())], ["id", "n_words", "runs"])
            if len(bucket_of) > _REMEMBERED:
                bucket_of.clear()

    rows = docs.select((F.col(id_column) if id_column else F.lit(0)).alias("id"), F.col(text_column).cast("string").alias("text"))
    return rows.mapInArrow(run, f"id {dict(rows.dtypes)['id']}, n_words long, runs binary")


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All buckets of a batch in one array, and how many each row has."""
    runs = column.to_pylist()
    return np.frombuffer(b"".join(runs), "<u2"), np.array([len(r) // 2 for r in runs], np.int64)


def histogram(bucketed: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many runs fall into each bucket; one row per bucket reaches the driver."""
    def run(batches):
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            counts += np.bincount(_numbers(batch.column(0))[0], minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(counts)], ["bucket", "n"])

    rows = bucketed.select("runs").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in rows:
        counts[row["bucket"]] = row["n"]
    return counts


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares in the target and the source, rounded down."""
    buckets = float(len(source))
    ratio = (target + 1.0) * (source.sum() + buckets) / ((source + 1.0) * (target.sum() + buckets))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _weigh(bucketed: DataFrame, gain: np.ndarray) -> DataFrame:
    """``id, n_words, n_features, weight``: the mean gain of each document's runs, rounded down."""
    def run(batches):
        for batch in batches:
            numbers, sizes = _numbers(batch.column(2))
            ends = np.cumsum(sizes)
            sums = np.r_[0, np.cumsum(gain[numbers])]
            weight = (sums[ends] - sums[ends - sizes]) // np.maximum(sizes, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(sizes), pa.array(weight)], ["id", "n_words", "n_features", "weight"])

    return bucketed.mapInArrow(run, f"id {dict(bucketed.dtypes)['id']}, n_words long, n_features long, weight long")


def gumbel_noise(id_column: str, seed: str) -> Column:
    """Thousandths of a Gumbel-distributed number that depends on the seed and the id alone, rounded down."""
    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(named, 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / float(1 << 32)))).cast("long")


def resample(docs: DataFrame, target: DataFrame, folder: str, percent: int = 10, least_words: int = 20, longest: int = 1,
             buckets: int = BUCKETS, seed: str = "2024", id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every document against the ``target`` texts and draw ``percent`` of those with enough words.

    Columns: the id, ``n_features``, ``weight``, ``score`` and ``rank``, which is
    null unless the document is drawn.  Tables are written below ``folder``.
    """
    spark = docs.sparkSession
    write_table(bucket_runs(docs, id_column, text_column, longest, buckets), f"{folder}/runs")
    bucketed = spark.read.parquet(f"{folder}/runs")
    gain = gains(histogram(bucketed, buckets), histogram(bucket_runs(target, None, text_column, longest, buckets), buckets))
    draws = bucketed.where(F.col("n_words") >= least_words).count() * percent // 100
    scored = _weigh(bucketed, gain).withColumns({"score": F.col("weight") + gumbel_noise("id", seed), "short": F.col("n_words") < least_words})
    # Ranges of the order go to one file each, so a row's rank is its place in its file after all earlier files.
    order = ["short", F.desc("score"), "id"]
    write_table(scored.drop("n_words").repartitionByRange(*order).sortWithinPartitions(*order), f"{folder}/ordered")
    rows = spark.read.parquet(f"{folder}/ordered").select(
        "*", F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1).cast("long").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    place = F.col("earlier") + F.col("row") + 1
    return rows.join(sized_broadcast(files), "file").select(
        F.col("id").alias(id_column), "n_features", "weight", "score", F.when(~F.col("short") & (place <= draws), place).alias("rank"))
