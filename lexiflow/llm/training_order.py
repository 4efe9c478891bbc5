"""Token sequences written in training order, as shards of a fixed number of sequences.

Every document has a number, its row in the files counted through, and a keyed
Feistel network with cycle-walking permutes these numbers.  The result is the
document's slot in the training order: each slot from 0 up is used once, without
a sort or a random draw to store.  Shard n holds slots n * stride up to the next
multiple, in order, so a reader that stops at a slot resumes there
(:func:`read_from`) and the same key gives the same order again.

Defined results: a null text has no tokens but keeps its slot.  Repeated rows
have a slot each.  An empty table gives no shards.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.llm.byte_bpe import encode, load_encoding, slices
from lexiflow.operators._joins import sized_broadcast

SHARD_SEQUENCES = 4096
_STEPS = 6


def permute(numbers: np.ndarray, size: int, key: bytes) -> np.ndarray:
    """Each of ``numbers`` (0 .. size - 1) at its place in a keyed permutation of that range."""
    half = np.uint64(max(1, (max(1, size - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = np.frombuffer(hashlib.blake2b(key, digest_size=8 * _STEPS).digest(), np.uint64)
    out = np.asarray(numbers, np.uint64).copy()
    walking = np.ones(len(out), bool)
    while walking.any():
        value = out[walking]
        left, right = value >> half, value & mask
        for k in keys:
            mixed = (right ^ k) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        out[walking] = (left << half) | right
        walking[walking] = out[walking] >= size
    return out.astype(np.int64)


def _slot(size: int, key: bytes, number: Column) -> Column:
    @F.pandas_udf("long")
    def slots(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), size, key))

    return slots(number)


def write_in_order(spark: SparkSession, path: str, tokenizer_path: str, folder: str, key: bytes,
                   shard_sequences: int = SHARD_SEQUENCES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise the documents stored at ``path`` and write them to ``folder`` in training order.

    Columns: the id, ``slot``, ``n_tokens``, ``tokens`` (unsigned 32-bit
    little-endian numbers) and the partition column ``shard``.
    """
    docs = spark.read.parquet(path)
    kind = dict(docs.dtypes)[id_column]
    rows = docs.select(id_column, text_column, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = rows.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    size = files.agg(F.sum("n")).first()[0] or 0
    slot = _slot(size, key, F.col("earlier") + F.col("row"))
    # One task per shard.  The few rows about files are broadcast, so the texts are shuffled once.
    shards = max(1, -(-size // shard_sequences))
    placed = (rows.join(sized_broadcast(files), "file").select(id_column, text_column, slot.alias("slot"))
              .withColumn("shard", F.floor(F.col("slot") / shard_sequences))
              .repartitionById(shards, F.col("shard").cast("int")).sortWithinPartitions("slot"))

    def run(batches):
        encoding = load_encoding(tokenizer_path)
        for batch in slices(batches):
            tokens = [encode(text, encoding).astype("<u4") for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(t) for t in tokens], pa.int64()),
                 pa.array([t.tobytes() for t in tokens], pa.binary()), batch.column(3)],
                [id_column, "slot", "n_tokens", "tokens", "shard"])

    sequences = placed.mapInArrow(run, f"`{id_column}` {kind}, slot long, n_tokens long, tokens binary, shard long")
    sequences.write.mode("errorifexists").partitionBy("shard").option("compression", "zstd").parquet(folder)
    return spark.read.schema(sequences.schema).parquet(folder)


def read_from(sequences: DataFrame, slot: int, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """The sequences from ``slot`` on; earlier shards are not opened."""
    return sequences.where((F.col("shard") >= slot // shard_sequences) & (F.col("slot") >= slot))
