"""Exact duplicates through an extendible-hash index kept on shared files.

Texts are equal when they are identical after lower-casing A-Z.  The index
holds one entry per distinct text, addressed by a hash of the text:

1. Every reduce task owns a share of the hash keys.  It chains the texts whose
   keys collide and compares their bytes, so a collision never merges two
   texts.  Copies collapse before the shuffle: a text held by a third of all
   rows ships one row per input partition.
2. The directory starts with one bucket and doubles: a bucket splits on its
   next key bit while it holds more than ``bucket_rows`` entries.
3. Entries are written bucket by bucket, in key order, to shared files beside
   the directory.
4. A lookup hashes a text, finds its bucket in the directory and its key in the
   bucket, and tells the texts chained there apart by their digests.  Few rows
   read only the buckets they point to, and later jobs can open the index again.

Defined results: a null text counts as empty, and all empty texts are copies of
each other.  A null id loses against any other id.  Of rows repeated whole, one
stays.  An empty table gives an empty index and result.  Other columns of the
input are ignored, or carried along by :func:`drop_copies`.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexiflow.operators._joins import sized_broadcast
from lexiflow.sources.workspace import write_table

KEY_BITS = 64

#: Buckets up to which a lookup names those it reads.
NAMED_BUCKETS = 1000

_ENTRY = "key long, chain int, digest string, keep_id {kind}, group_size long, bucket long"


@dataclass
class TextIndex:
    """``entries`` (one row per distinct text) lie in buckets; ``directory`` names the bucket of each slot.

    Keys have ``key_bits`` bits, and a slot is a key without its last ``shift`` bits.
    """
    entries: DataFrame
    directory: DataFrame
    key_bits: int
    shift: int


def fold_case(text) -> Column:
    """``text`` with A-Z in lower case and every other character as it is; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    ascii_only = F.octet_length(text) == F.char_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def build_text_index(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text",
                     bucket_rows: int = 100_000, key_bits: int = KEY_BITS) -> TextIndex:
    """Write the index of ``docs`` below ``folder`` and return it.

    Columns of its entries: ``bucket``, ``key``, ``chain`` (place among the texts of one key,
    from 1), ``digest`` (SHA-256 of the folded text), ``keep_id`` (largest id
    holding the text) and ``group_size``.  ``key_bits`` below 64 makes keys
    collide more often, which only lengthens the chains.
    """
    spark = docs.sparkSession
    text = fold_case(F.col(text_column))
    distinct = (docs.select(F.col(id_column).alias("id"), text.alias("text"))
                .withColumn("key", _key(F.col("text"), key_bits))
                .groupBy("key", "text").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
                .select("key", F.sha2("text", 256).alias("digest"), "keep_id", "group_size"))
    write_table(distinct, f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_rows))) + 2
    shift = max(0, key_bits - depth)
    addressed = entries.withColumn("slot", F.shiftrightunsigned("key", shift))
    grown = grow_directory(addressed, depth, bucket_rows).select("slot", "bucket", F.lit(key_bits).alias("key_bits"), F.lit(shift).alias("shift"))
    write_table(grown, f"{folder}/directory")
    chained = (addressed.join(sized_broadcast(spark.read.parquet(f"{folder}/directory")), "slot")
               .withColumn("chain", F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest"))))
    write_table(chained.select("bucket", "key", "chain", "digest", "keep_id", "group_size")
                .repartition("bucket").sortWithinPartitions("bucket", "key", "chain"), f"{folder}/buckets", ["bucket"])
    return open_text_index(spark, folder, dict(entries.dtypes)["keep_id"])


def open_text_index(spark: SparkSession, folder: str, id_type: str = "long") -> TextIndex:
    """The index that an earlier job wrote below ``folder``, for documents whose ids are of ``id_type``."""
    directory = spark.read.parquet(f"{folder}/directory")
    bits = directory.first() or {"key_bits": KEY_BITS, "shift": 0}
    entries = spark.read.schema(_ENTRY.format(kind=id_type)).parquet(f"{folder}/buckets")
    return TextIndex(entries, directory.select("slot", "bucket"), bits["key_bits"], bits["shift"])


def _key(folded: Column, key_bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(folded), KEY_BITS - key_bits)


def _addressed(docs: DataFrame, index: TextIndex, text_column: str) -> DataFrame:
    """``docs`` with the place of each text in the index: ``_bucket`` (null for a slot without texts), ``_key`` and ``_digest``."""
    text = fold_case(F.col(text_column))
    directory = index.directory.select(F.col("slot").alias("_slot"), F.col("bucket").alias("_bucket"))
    return (docs.withColumns({"_key": _key(text, index.key_bits), "_digest": F.sha2(text, 256)})
            .withColumn("_slot", F.shiftrightunsigned("_key", index.shift))
            .join(sized_broadcast(directory), "_slot", "left").drop("_slot"))


def _entries_for(rows: DataFrame, count: int, index: TextIndex) -> DataFrame:
    """The index entries that ``count`` addressed rows may need.  Fewer rows than buckets can't touch all buckets, so theirs are named."""
    buckets = index.directory.select("bucket").distinct().count()
    if count < min(buckets, NAMED_BUCKETS):
        wanted = [r[0] for r in rows.where("_bucket IS NOT NULL").select("_bucket").distinct().collect()]
        return index.entries.where(F.col("bucket").isin(wanted))
    return index.entries


def grow_directory(addressed: DataFrame, depth: int, bucket_rows: int) -> DataFrame:
    """One row per directory slot in use: ``slot``, ``bucket`` (its first slot) and the bucket's ``local_depth``.

    Slots are the first ``depth`` bits of the key.  A bucket of local depth d
    covers the slots that share their first d bits; the shallowest bucket that
    holds at most ``bucket_rows`` entries is the one where splitting stops.
    """
    slots = addressed.groupBy("slot").agg(F.count(F.lit(1)).alias("rows"))
    shift = F.lit(depth) - F.col("local_depth")
    prefixes = (slots.withColumn("local_depth", F.explode(F.sequence(F.lit(0), F.lit(depth))))
                .withColumn("bucket", F.expr(f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)")))
    held = prefixes.groupBy("local_depth", "bucket").agg(F.sum("rows").alias("held"))
    fits = prefixes.join(held, ["local_depth", "bucket"]).where((F.col("held") <= bucket_rows) | (shift == 0))
    return (fits.groupBy("slot").agg(F.min(F.struct("local_depth", "bucket")).alias("b"))
            .select("slot", "b.bucket", "b.local_depth"))


def find_copies(docs: DataFrame, index: TextIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Look every row of ``docs`` up: ``id, keep_id, group_size, kept, text_sha256``, one row per input row.

    A text that the index doesn't hold has ``group_size`` 0 and null in ``keep_id`` and ``kept``.
    Rows repeated whole are told apart before the lookup, so the join with the
    entries comes last and a text held by a third of all rows can be split.
    """
    rows = _addressed(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")), index, "text").drop("text")
    entries = _entries_for(rows, docs.count(), index).select(
        F.col("bucket").alias("_bucket"), F.col("key").alias("_key"), F.col("digest").alias("_digest"), "keep_id", "group_size")
    rows = rows.withColumn("repeat", F.row_number().over(Window.partitionBy("id", "_digest").orderBy("id")))
    return (rows.join(entries, ["_bucket", "_key", "_digest"], "left")
            .select(F.col("id").alias(id_column), "keep_id", F.coalesce("group_size", F.lit(0).cast("long")).alias("group_size"),
                    F.when(F.col("group_size").isNotNull(), F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("repeat") == 1)).alias("kept"),
                    F.col("_digest").alias("text_sha256")))


def drop_copies(docs: DataFrame, index: TextIndex, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows of ``docs``, from which the index was built, that stay, with all their columns.

    Rows meet their index entry by address and id together, so a large group of
    copies spreads over all tasks.
    """
    winners = index.entries.select("bucket", "key", "digest", F.col("keep_id").alias("_keep"))
    rows = _addressed(docs, index, text_column)
    kept = rows.join(winners, (rows["_bucket"] == winners["bucket"]) & (rows["_key"] == winners["key"]) & (rows["_digest"] == winners["digest"])
                     & rows[id_column].eqNullSafe(winners["_keep"]), "left_semi")
    first = Window.partitionBy("_digest", id_column).orderBy(id_column)
    return kept.withColumn("_repeat", F.row_number().over(first)).where(F.col("_repeat") == 1).select(docs.columns)
