"""From raw documents to packed training sequences.

Each stage takes the session, the documents its predecessor kept and the data
folder, and returns a table; every stage but the last returns the columns of the
documents.  ``run`` writes each stage's result to the folder that
``spark.checkpoint.dir`` names and reads it back, so a lost executor never
repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.llm import exact_dedup, language_codes, packing, shingle_join, surrogates
from lexiflow.llm.jobs import tokenizer_file
from lexiflow.operators._joins import sized_broadcast
from lexiflow.sources.tables import table_path
from lexiflow.sources.workspace import run_folder, write_table

#: Key of the surrogates.  Pass a secret one for texts that leave the house.
SURROGATE_KEY = b"surrogates"


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without text or without a letter, and fill in languages that are missing.

    Where no document has a language to learn from, all get ``und``.
    """
    found = language_codes.identify(docs.where(F.col("text").rlike(r"\p{L}")), language_codes.fit(docs))
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_copies(docs, exact_dedup.build_text_index(docs, run_folder(spark, "text_index")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each class of near duplicates.  Rows repeated whole are left to the stage for exact copies."""
    rows = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    found = shingle_join.near_duplicates(rows, run_folder(spark, "near_copies"), id_column="_row")
    dropped = found.where(F.col("_row") != F.col("component_id")).select("_row").distinct()
    write_table(dropped, folder := run_folder(spark, "near_copies_dropped"))
    return rows.join(sized_broadcast(spark.read.parquet(folder)), "_row", "left_anti").select(docs.columns)


def replace_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and secrets."""
    return surrogates.replace_entities(docs, SURROGATE_KEY).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and give each piece its place in a training sequence."""
    return packing.pack_pieces(packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), run_folder(spark, "token_pieces")))


STAGES = [
    ("languages", identify_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("private data", replace_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = run_folder(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        write_table(stage(spark, docs, sf_dir), f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
