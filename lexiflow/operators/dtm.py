"""Document-term counts and matrices of a tokenised corpus.

Counts are raw term frequencies: no weighting and no pruning.  The
vocabulary is ordered by total occurrences (descending, ties by term) and
numbered consecutively without a single-partition sort: a distributed range
sort, then per-partition offsets.
"""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lexiflow.operators._joins import sized_broadcast


def clean_source_tokens(tokens: DataFrame) -> DataFrame:
    """Drop rows without a document or with a NULL or empty word; words stay as stored."""
    return tokens.where(F.col("document").isNotNull() & F.col("word").isNotNull() & (F.col("word") != ""))


def doc_term_counts(tokens: DataFrame) -> DataFrame:
    """``document, word, n``: occurrences of each word in each document."""
    return tokens.groupBy("document", "word").agg(F.count("*").alias("n"))


def consecutive_index(df: DataFrame, order: list, name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in ``order``, without gaps.

    The sort is range-partitioned across the cluster; each row's position is
    its partition's offset (a running sum over one count per partition) plus
    its place inside the partition.  The sorted rows are checkpointed to the
    shared checkpoint folder so that both uses see the same placement.
    """
    ranked = (df.orderBy(*order)
              .select("*", F.spark_partition_id().alias("_p"), F.monotonically_increasing_id().alias("_m"))
              .checkpoint(eager=True))
    before = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    starts = (ranked.groupBy("_p").agg(F.count("*").alias("_c"))
              .select("_p", F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_o")))
    local = F.col("_m") - F.shiftleft(F.col("_p").cast("long"), 33)
    return (ranked.join(F.broadcast(starts), "_p")
            .select(*df.columns, (F.col("_o") + local).cast("int").alias(name)))


def vocabulary(counts: DataFrame) -> DataFrame:
    """``term_index, term, total``: every distinct word, most frequent first."""
    totals = counts.groupBy(F.col("word").alias("term")).agg(F.sum("n").alias("total"))
    indexed = consecutive_index(totals, [F.desc("total"), F.asc("term")], "term_index")
    return indexed.select("term_index", "term", "total")


def dtm_cells(counts: DataFrame, vocab: DataFrame) -> DataFrame:
    """Non-zero matrix cells: ``document, term_index, term, n``."""
    terms = sized_broadcast(vocab.select(F.col("term").alias("word"), "term_index", "term"))
    return counts.join(terms, "word").select("document", "term_index", "term", "n")


#: Schema of a written vector table: the vector column read back as MLlib's vector type.
VECTORS_SCHEMA = T.StructType([T.StructField("document", T.StringType()),
                               T.StructField("features", VectorUDT())])


def vector_cells(cells: DataFrame, vocab_size: int) -> DataFrame:
    """``document, features``: each document's sparse count vector, in its stored form.

    MLlib stores a vector as ``struct<type, size, indices, values>`` (type 0
    is sparse).  Each document gathers one ``(term_index, n)`` pair per
    distinct term - never one entry per occurrence - so a document's list is
    bounded by the vocabulary, however long the document.  Write the result
    and read it back with :data:`VECTORS_SCHEMA` (:func:`read_vectors`) to get
    vectors MLlib can fit.
    """
    pairs = (cells.groupBy("document")
             .agg(F.array_sort(F.collect_list(F.struct("term_index", F.col("n").cast("double").alias("n"))))
                  .alias("_pairs")))
    vector = F.struct(F.lit(0).cast("tinyint").alias("type"), F.lit(vocab_size).cast("int").alias("size"),
                      F.col("_pairs.term_index").cast("array<int>").alias("indices"),
                      F.col("_pairs.n").alias("values"))
    return pairs.select("document", vector.alias("features"))


def read_vectors(spark, path: str) -> DataFrame:
    """A written vector table with ``features`` typed as MLlib vectors."""
    return spark.read.schema(VECTORS_SCHEMA).parquet(path)


def dtm_summary(counts: DataFrame) -> DataFrame:
    """Documents, terms, non-sparse and sparse cells, sparsity and the longest term."""
    agg = counts.agg(
        F.count_distinct("document").alias("documents"),
        F.count_distinct("word").alias("terms"),
        F.count("*").alias("non_sparse"),
        F.max(F.length("word")).alias("max_term_length"),
    )
    cells = F.col("documents") * F.col("terms")
    return agg.select(
        "documents", "terms", "non_sparse",
        (cells - F.col("non_sparse")).alias("sparse"),
        F.try_divide((cells - F.col("non_sparse")).cast("double"), cells.cast("double")).alias("sparsity"),
        F.col("max_term_length").cast("int").alias("max_term_length"),
    )


def largest_cell(counts: DataFrame):
    """The (document, word) of the greatest count, ties by document then word."""
    row = counts.orderBy(F.desc("n"), F.asc("document"), F.asc("word")).select("document", "word").first()
    return (None, None) if row is None else (row["document"], row["word"])


def dtm_slice(counts: DataFrame, documents=None, terms=None) -> DataFrame:
    """Requested cells, zeros included: one row per pair of ``documents`` x ``terms``.

    Both lists are caller parameters (deduplicated); by default the single
    largest cell.  Counts are filtered to the requested keys before the join.
    """
    spark = counts.sparkSession
    if documents is None or terms is None:
        doc, term = largest_cell(counts)
        documents = [doc] if documents is None else documents
        terms = [term] if terms is None else terms
    documents = [d for d in dict.fromkeys(documents) if d is not None]
    terms = [t for t in dict.fromkeys(terms) if t is not None]
    wanted = spark.createDataFrame([(d, t) for d in documents for t in terms], "document string, word string")
    found = counts.where(F.col("document").isin(documents) & F.col("word").isin(terms))
    return (wanted.join(found, ["document", "word"], "left")
            .select("document", "word", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))
