"""Jobs over the tokenised multi-source corpus: counts, document-term matrix, LDA, k-means.

The document-term matrix is built once per run and written, with its
vocabulary, below the shared folder; both model fits read the written matrix,
so their input partitions - and with a fixed seed their results - repeat.
Fitted models and their tables are written too.  Within one Spark
application a run is reused by later jobs over the same folder and settings,
so every table of one fit describes the same model.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.clustering import KMeansModel, LocalLDAModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexiflow.operators import association, clusters, dtm, ranking, relations, sources, topics
from lexiflow.sources import tables, workspace

#: Cells of the matrix that share a partition of the written vectors.  The count
#: depends on the matrix alone, so a refit sees the same split.
PARTITION_CELLS = 1_000_000


def kept_source_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    return dtm.clean_source_tokens(tables.read_source_tokens(spark, data_dir))


def doc_term_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return dtm.doc_term_counts(kept_source_tokens(spark, data_dir))


# -- matrix ---------------------------------------------------------------------

@dataclass
class MatrixRun:
    folder: str
    cells: str
    vocabulary: str
    vectors: str

    def read(self, spark: SparkSession, what: str) -> DataFrame:
        if what == "vectors":
            return dtm.read_vectors(spark, self.vectors)
        return spark.read.parquet(getattr(self, what))


_MATRICES: dict = {}
_LDA_RUNS: dict = {}
_KMEANS_RUNS: dict = {}


def _app_key(spark: SparkSession, data_dir: str, *parts):
    """What a run depends on: the application, the state of the token files and the settings."""
    state = workspace.input_state(spark, tables.table_path(data_dir, "source_tokens"))
    return (spark.sparkContext.applicationId, data_dir, state, *parts)


def build_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> MatrixRun:
    """Count, index and write the document-term matrix: cells, vocabulary, vectors."""
    key = _app_key(spark, data_dir)
    if out_dir is None and key in _MATRICES:
        return _MATRICES[key]
    out = out_dir or workspace.run_folder(spark, "document_term_matrix")
    run = MatrixRun(out, f"{out}/cells", f"{out}/vocabulary", f"{out}/vectors")
    workspace.write_table(doc_term_count_table(spark, data_dir), f"{out}/counts")
    counts = spark.read.parquet(f"{out}/counts")
    vocab = dtm.vocabulary(counts)
    workspace.write_table(vocab.select("term_index", "term", "total"), run.vocabulary)
    vocab = spark.read.parquet(run.vocabulary)
    workspace.write_table(dtm.dtm_cells(counts, vocab), run.cells)
    cells = spark.read.parquet(run.cells)
    vectors = (dtm.vector_cells(cells.select("document", "term_index", "n"), vocab.count())
               .repartition(1 + cells.count() // PARTITION_CELLS, "document").sortWithinPartitions("document"))
    workspace.write_table(vectors, run.vectors)
    _MATRICES[key] = run
    return run


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return doc_term_count_table(spark, data_dir)


def document_term_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-zero cells ``document, term_index, term, n`` of the written matrix."""
    return build_matrix(spark, data_dir).read(spark, "cells")


def dtm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return dtm.dtm_summary(doc_term_count_table(spark, data_dir))


def dtm_slice(spark: SparkSession, data_dir: str, documents=None, terms=None) -> DataFrame:
    return dtm.dtm_slice(doc_term_count_table(spark, data_dir), documents, terms)


def source_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.source_genre_counts(tables.read_source_tokens(spark, data_dir).select("source", "genre"))


def source_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sources.source_word_totals(tables.read_source_tokens(spark, data_dir).select("source", "genre"))


def source_keywords(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The words most typical of each source compared with all other sources."""
    return association.source_keywords(tables.read_source_tokens(spark, data_dir), n)


# -- LDA ------------------------------------------------------------------------

@dataclass
class TopicRun:
    matrix: MatrixRun
    model: str
    beta: str
    gamma: str

    def read(self, spark: SparkSession, what: str) -> DataFrame:
        return spark.read.parquet(getattr(self, what))

    def load_model(self) -> LocalLDAModel:
        return LocalLDAModel.load(self.model)


def fit_topic_model(spark: SparkSession, data_dir: str, k: int = topics.TOPICS, seed: int = topics.SEED,
                    out_dir: str | None = None) -> TopicRun:
    """Fit LDA on the written matrix; save the model and write beta and gamma tables."""
    key = _app_key(spark, data_dir, k, seed)
    if out_dir is None and key in _LDA_RUNS:
        return _LDA_RUNS[key]
    matrix = build_matrix(spark, data_dir)
    out = out_dir or workspace.run_folder(spark, "lda")
    run = TopicRun(matrix, f"{out}/model", f"{out}/beta", f"{out}/gamma")
    # Every optimizer pass reads all vectors: keep them in executor memory (or
    # local disk) for the fit; a lost block is re-read from the written matrix.
    vectors = matrix.read(spark, "vectors").persist()
    try:
        model = topics.fit_lda(vectors, k=k, seed=seed)
        model.write().save(run.model)
        workspace.write_table(topics.topic_terms(model, matrix.read(spark, "vocabulary")), run.beta)
        workspace.write_table(topics.document_topics(model, vectors), run.gamma)
    finally:
        vectors.unpersist()
    _LDA_RUNS[key] = run
    return run


def lda_topic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return fit_topic_model(spark, data_dir).read(spark, "beta")


def lda_document_topics(spark: SparkSession, data_dir: str, document: str | None = None) -> DataFrame:
    return topics.document_lookup(fit_topic_model(spark, data_dir).read(spark, "gamma"), document)


def lda_term_lookup(spark: SparkSession, data_dir: str, term: str = "rough") -> DataFrame:
    return topics.term_lookup(lda_topic_terms(spark, data_dir), term)


def topic_count_comparison(spark: SparkSession, data_dir: str, counts=(2, 3, 5, 10)) -> DataFrame:
    """The top terms and the coherence of every topic in models of several sizes.

    Each model is saved by its fit, so the one chosen can be used at once.
    """
    runs = {k: fit_topic_model(spark, data_dir, k) for k in counts}
    beta = reduce(DataFrame.unionByName, (run.read(spark, "beta").withColumn("topics", F.lit(k)) for k, run in runs.items()))
    return topics.topic_coherence(beta, document_term_matrix(spark, data_dir))


def topic_document_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.attach_topics(lda_document_topics(spark, data_dir),
                                kept_source_tokens(spark, data_dir).select("document", "source"))


def source_topic_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.source_topic_affinity(topic_document_join(spark, data_dir))


def source_topic_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return relations.relation_nodes(source_topic_affinity(spark, data_dir), "source", "topic", "mean")


def top_terms_per_topic(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return ranking.top_terms_per_topic(lda_topic_terms(spark, data_dir), n)


def rank_documents_per_topic(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ranking.rank_documents_per_topic(lda_document_topics(spark, data_dir), n)


def top_documents_per_topic(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return ranking.top_documents_per_topic(rank_documents_per_topic(spark, data_dir, n))


def topic_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return topics.labelled_topics(lda_document_topics(spark, data_dir))


# -- k-means ----------------------------------------------------------------------

@dataclass
class ClusterRun:
    matrix: MatrixRun
    k: int
    model: str
    assignments: str

    def read(self, spark: SparkSession, what: str) -> DataFrame:
        return spark.read.parquet(getattr(self, what))

    def load_model(self) -> KMeansModel:
        return KMeansModel.load(self.model)


def fit_cluster_model(spark: SparkSession, data_dir: str, k: int = clusters.CLUSTERS,
                      seed: int = clusters.SEED, out_dir: str | None = None) -> ClusterRun:
    """Fit k-means on the written matrix; save the model and write the assignments."""
    key = _app_key(spark, data_dir, k, seed)
    if out_dir is None and key in _KMEANS_RUNS:
        return _KMEANS_RUNS[key]
    matrix = build_matrix(spark, data_dir)
    out = out_dir or workspace.run_folder(spark, "kmeans")
    run = ClusterRun(matrix, k, f"{out}/model", f"{out}/assignments")
    vectors = matrix.read(spark, "vectors").persist()
    try:
        model = clusters.fit_kmeans(vectors, k=k, seed=seed)
        model.write().save(run.model)
        workspace.write_table(clusters.document_clusters(model, vectors), run.assignments)
    finally:
        vectors.unpersist()
    _KMEANS_RUNS[key] = run
    return run


def kmeans_document_clusters(spark: SparkSession, data_dir: str, document: str | None = None) -> DataFrame:
    out = fit_cluster_model(spark, data_dir).read(spark, "assignments")
    return out if document is None else out.where(F.col("document") == document)


def kmeans_cluster_centers(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_cluster_model(spark, data_dir)
    return clusters.cluster_centers(run.matrix.read(spark, "cells"), run.read(spark, "assignments"),
                                    run.matrix.read(spark, "vocabulary"), run.k)


def kmeans_fit_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    run = fit_cluster_model(spark, data_dir)
    return clusters.kmeans_summary(run.matrix.read(spark, "cells"), run.read(spark, "assignments"))


def top_terms_per_cluster(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return ranking.top_terms_per_cluster(kmeans_cluster_centers(spark, data_dir), n)


def cluster_terms_wide(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return ranking.cluster_terms_wide(top_terms_per_cluster(spark, data_dir, n), fit_cluster_model(spark, data_dir).k)


def cluster_terms_long(spark: SparkSession, data_dir: str, n: int = 8) -> DataFrame:
    return ranking.cluster_terms_long(cluster_terms_wide(spark, data_dir, n))


# -- both models ------------------------------------------------------------------

def topic_study_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit topics and clusters on one matrix, write their tables, and count how both group each source's documents.

    Models, document topics and assignments are written by the fits; the top
    terms, top documents, affinities and the report go to ``out_dir``.
    """
    out = out_dir or workspace.run_folder(spark, "topic_study_report")
    gamma, assigned = lda_document_topics(spark, data_dir), kmeans_document_clusters(spark, data_dir)
    written = {"document_topics": gamma, "document_clusters": assigned,
               "top_terms_per_topic": top_terms_per_topic(spark, data_dir), "top_terms_per_cluster": top_terms_per_cluster(spark, data_dir),
               "top_documents_per_topic": top_documents_per_topic(spark, data_dir),
               "source_topic_affinity": source_topic_affinity(spark, data_dir)}
    for name, table in written.items():
        workspace.write_table(table, f"{out}/{name}")
    leading = gamma.groupBy("document").agg(F.max_by("topic", F.struct("gamma", -F.col("topic"))).alias("topic"))
    documents = kept_source_tokens(spark, data_dir).groupBy("source", "document").agg(F.count("*").alias("n"))
    report = (documents.join(leading, "document").join(assigned, "document").groupBy("source", "topic", "cluster")
              .agg(F.count("*").alias("documents"), F.sum("n").alias("n_tokens")))
    workspace.write_table(report, f"{out}/report")
    return spark.read.parquet(f"{out}/report")
