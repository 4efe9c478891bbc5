"""End-to-end jobs of the language-model operators: ``(spark, data_dir) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import (byte_bpe, exact_dedup, importance, language_codes, packing, repeated_passages, shingle_join, source_divergence,
                          surrogates, tag_paths, training_order)
from lexiflow.sources.tables import table_path
from lexiflow.sources.workspace import run_folder


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one the variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are exact copies of each other, and which one of each group stays."""
    docs = _documents(spark, data_dir)
    return exact_dedup.find_copies(docs, exact_dedup.build_text_index(docs, run_folder(spark, "text_index")))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of near duplicates that each document belongs to."""
    return shingle_join.near_duplicates(_documents(spark, data_dir), run_folder(spark, "near_copies"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = _documents(spark, data_dir).select("doc_id", "text")
    tokens = byte_bpe.encode_texts(docs, ranks).select("doc_id", "ids")
    return byte_bpe.decode_ids(tokens, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in the fewest 2048-token sequences found."""
    pieces = packing.cut_documents(_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"),
                                   run_folder(spark, "token_pieces"))
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = spark.read.parquet(table_path(data_dir, "pages"))
    return tag_paths.extract_text(pages).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of all documents never takes part in fitting."""
    docs = _documents(spark, data_dir)
    held = language_codes.held_out()
    model = language_codes.fit(docs.where(~held))
    texts = docs.select("doc_id", held.alias("held_out"), "text")
    return language_codes.identify(texts, model).drop("text")


def private_data_surrogates(spark: SparkSession, data_dir: str, key: bytes = b"surrogates") -> DataFrame:
    """Every document with its personal data and secrets replaced.  Pass a secret ``key`` for texts that leave the house."""
    return surrogates.replace_entities(_documents(spark, data_dir).select("doc_id", "text"), key)


def training_order_shards(spark: SparkSession, data_dir: str, key: bytes = b"epoch 0") -> DataFrame:
    """Write all documents as token shards in a keyed training order; one row per document says where it lies."""
    sequences = training_order.write_in_order(
        spark, table_path(data_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"), run_folder(spark, "training_order"), key)
    return sequences.select("doc_id", "slot", "shard", "n_tokens", F.crc32("tokens").alias("tokens_crc32"))


def drawn_towards_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth of the documents drawn by it."""
    target = spark.read.parquet(table_path(data_dir, "benchmark"))
    return importance.resample(_documents(spark, data_dir), target, run_folder(spark, "importance"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ from each other, and the terms typical of each."""
    return source_divergence.audit_sources(_documents(spark, data_dir), run_folder(spark, "source_divergence"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document once the passages that an earlier one holds are gone."""
    return repeated_passages.remove_repeated(_documents(spark, data_dir)).withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
