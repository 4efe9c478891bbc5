"""LDA topic models over document-term count vectors, and their tidy tables.

``beta`` is P(term | topic) and ``gamma`` P(topic | document); topics are
numbered from 1.  Model state - k x vocabulary weights - lives on the driver as
MLlib keeps it; documents and their topic mixtures stay distributed.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import LDA, LDAModel, LocalLDAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lexiflow.functions.labels import topic_label
from lexiflow.operators._joins import sized_broadcast
from lexiflow.operators.topic_fit import fit_topics
from lexiflow.sources.workspace import run_folder, write_table

TOPICS = 3
SEED = 1234
TERM_PRIOR = 0.1


def fit_lda(vectors: DataFrame, k: int = TOPICS, seed: int = SEED, doc_prior: float | None = None,
            term_prior: float = TERM_PRIOR, max_iter: int = 50, subsampling_rate: float = 1.0) -> LDAModel:
    """Fit LDA with the online variational method.

    ``doc_prior`` defaults to 50 / k.  A fixed seed gives the same model on every
    run.  Passes over all documents are made by :func:`~lexiflow.operators.topic_fit.fit_topics`
    from MLlib's random start; passes over samples are left to MLlib's optimizer.
    """
    alpha = 50.0 / k if doc_prior is None else doc_prior
    whole = subsampling_rate == 1.0
    lda = LDA(k=k, seed=seed, optimizer="online", maxIter=0 if whole else max_iter, featuresCol="features",
              docConcentration=[alpha], topicConcentration=term_prior,
              optimizeDocConcentration=False, subsamplingRate=subsampling_rate,
              topicDistributionCol="topicDistribution")
    model = lda.fit(vectors)
    if not whole:
        return model
    weights = fit_topics(vectors, model.topicsMatrix().toArray().T, alpha, term_prior, max_iter, lda.getLearningOffset(), lda.getLearningDecay())
    return _with_weights(model.copy({model.maxIter: max_iter}), weights, run_folder(vectors.sparkSession, "lda_fit"))


def _with_weights(model: LDAModel, weights: np.ndarray, folder: str) -> LocalLDAModel:
    """``model`` with other term weights (topics x terms).  MLlib takes them from a saved model only, so one is written below ``folder``."""
    spark = SparkSession.active()
    model.write().save(f"{folder}/start")
    data = spark.read.parquet(f"{folder}/start/data")
    row = data.first().asDict() | {"topicsMatrix": DenseMatrix(weights.shape[1], weights.shape[0], weights.ravel())}
    write_table(spark.createDataFrame([tuple(row[c] for c in data.columns)], data.schema).coalesce(1), f"{folder}/fitted/data")
    spark.read.text(f"{folder}/start/metadata").coalesce(1).write.text(f"{folder}/fitted/metadata")
    return LocalLDAModel.load(f"{folder}/fitted")


def topic_terms(model: LDAModel, vocab: DataFrame) -> DataFrame:
    """``topic, term, beta`` for every topic and vocabulary term (beta sums to 1 per topic)."""
    described = model.describeTopics(model.vocabSize())
    cells = described.select((F.col("topic") + 1).cast("int").alias("topic"),
                             F.explode(F.arrays_zip("termIndices", "termWeights")).alias("z"))
    cells = cells.select("topic", F.col("z.termIndices").alias("term_index"), F.col("z.termWeights").alias("beta"))
    return cells.join(vocab.select("term_index", "term"), "term_index").select("topic", "term", "beta")


def document_topics(model: LDAModel, vectors: DataFrame) -> DataFrame:
    """``document, topic, gamma`` for every document and topic (gamma sums to 1 per document)."""
    mixed = model.transform(vectors).select("document", vector_to_array("topicDistribution").alias("_g"))
    return mixed.select("document", F.posexplode("_g").alias("_t", "gamma")).select(
        "document", (F.col("_t") + 1).cast("int").alias("topic"), "gamma")


def term_lookup(beta: DataFrame, term: str = "rough") -> DataFrame:
    return beta.where(F.col("term") == term).select("topic", "term", "beta")


def document_lookup(gamma: DataFrame, document: str | None = None) -> DataFrame:
    return gamma if document is None else gamma.where(F.col("document") == document)


def attach_topics(gamma: DataFrame, tokens: DataFrame) -> DataFrame:
    """Topic mixtures joined to each document's source, weighted by its token count.

    Tokens are counted per (document, source) before the join, so the join
    carries one row per document and topic instead of one per token.
    """
    weights = tokens.groupBy("document", "source").agg(F.count("*").alias("n_tokens"))
    return (gamma.join(weights, "document")
            .select("document", "source", "topic", "gamma", "n_tokens"))


def source_topic_affinity(joined: DataFrame) -> DataFrame:
    """Token-weighted mean gamma per (source, topic); topics labelled 'Topic n'."""
    return (joined.groupBy("source", "topic")
            .agg((F.sum(F.col("gamma") * F.col("n_tokens")) / F.sum("n_tokens")).alias("mean"))
            .select("source", topic_label("topic").alias("topic"), "mean"))


def labelled_topics(gamma: DataFrame) -> DataFrame:
    """Each document-topic row with its display label."""
    return gamma.select("document", "topic", topic_label("topic").alias("label"))


def topic_coherence(beta: DataFrame, cells: DataFrame, n: int = 10) -> DataFrame:
    """How often the ``n`` strongest terms of each topic share documents: ``topics, topic, terms, coherence``.

    ``beta`` holds one or more models, told apart by ``topics``.  ``coherence`` is
    the mean, over pairs of terms, of the logarithm of (documents with both + 1) /
    (documents with the stronger one); NULL for a topic with a single term.  Each
    document is reduced to one number that says which terms it holds, and equal
    numbers are counted before any pairs are formed.
    """
    model = ["topics", "topic"]
    strongest = Window.partitionBy(*model).orderBy(F.desc("beta"), F.asc("term"))
    top = beta.withColumn("rank", F.row_number().over(strongest) - 1).where(F.col("rank") < n).select(*model, "term", "rank")
    held = (cells.select("document", "term").join(sized_broadcast(top), "term").groupBy(*model, "document")
            .agg(F.sum(F.pow(F.lit(2.0), "rank").cast("long")).alias("held")).groupBy(*model, "held").agg(F.count("*").alias("documents")))
    pairs = top.select(*model, F.col("rank").alias("a")).join(top.select(*model, F.col("rank").alias("b")), model).where("a < b")
    first, second = F.getbit("held", F.col("a")) == 1, F.getbit("held", F.col("b")) == 1
    shares = (pairs.join(held, model).groupBy(*model, "a", "b")
              .agg(F.sum(F.when(first, F.col("documents"))).alias("first"), F.sum(F.when(first & second, F.col("documents")).otherwise(0)).alias("both"))
              .groupBy(*model).agg(F.avg(F.ln((F.col("both") + 1) / F.col("first"))).alias("coherence")))
    terms = top.groupBy(*model).agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "term"))), lambda x: x["term"]).alias("terms"))
    return terms.join(shares, model, "left").select(*model, "terms", "coherence")
