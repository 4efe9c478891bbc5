"""Document-term matrix, k-means and the post-model tables on hand-made inputs."""

import tempfile

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from lexiflow.operators import clusters, dtm, ranking, sources, topic_fit, topics
from lexiflow.plans import topics as topic_jobs
from lexiflow.sources import schemas
from tests import fixtures


@pytest.fixture(scope="module")
def tokens(spark):
    return fixtures.source_tokens(spark)


@pytest.fixture(scope="module")
def matrix(spark, tokens):
    counts = dtm.doc_term_counts(dtm.clean_source_tokens(tokens))
    vocab = dtm.vocabulary(counts).persist()
    cells = dtm.dtm_cells(counts, vocab).persist()
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/vectors"
    dtm.vector_cells(cells, vocab.count()).coalesce(1).write.parquet(path)
    vectors = dtm.read_vectors(spark, path).persist()
    return counts, vocab, cells, vectors


def test_source_counts(tokens):
    totals = {(r["source"], r["genre"]): r["word_count"] for r in sources.source_word_totals(tokens).collect()}
    assert totals == {("singer", "pop"): 8, ("singer", "funk"): 8, ("glaciers", "science"): 10,
                      ("manual", "tech"): 10}
    counts = {(r["source"], r["genre"]): r["n"] for r in sources.source_genre_counts(tokens).collect()}
    assert counts[("singer", "pop")] == 6 and counts[("singer", "funk")] == 2


def test_summary_and_slice(matrix):
    counts = matrix[0]
    s = dtm.dtm_summary(counts).first()
    assert (s["documents"], s["terms"], s["non_sparse"], s["sparse"], s["max_term_length"]) == (6, 6, 12, 24, 5)
    assert s["sparsity"] == pytest.approx(2 / 3)
    cells = {(r["document"], r["word"]): r["n"] for r in dtm.dtm_slice(counts, ["1999"], ["party", "ice"]).collect()}
    assert cells == {("1999", "party"): 4, ("1999", "ice"): 0}
    top = dtm.dtm_slice(counts).collect()
    assert [(r["document"], r["word"], r["n"]) for r in top] == [("1999", "party", 4)]


def test_vocabulary_order_and_vectors(matrix):
    counts, vocab, cells, vectors = matrix
    order = [(r["term_index"], r["term"], r["total"]) for r in vocab.orderBy("term_index").collect()]
    assert [i for i, _, _ in order] == list(range(6))
    totals = [t for _, _, t in order]
    assert totals == sorted(totals, reverse=True)
    assert order[0][1] == "ice"  # 6 occurrences, ties broken by term
    back = {}
    for r in vectors.collect():
        v = r["features"]
        for i, x in zip(v.indices, v.values):
            back[(r["document"], int(i))] = int(x)
    assert back == {(r["document"], r["term_index"]): r["n"] for r in cells.collect()}


def test_kmeans_recovers_sources(spark, matrix):
    counts, vocab, cells, vectors = matrix
    model = clusters.fit_kmeans(vectors)
    assign = clusters.document_clusters(model, vectors).persist()
    groups = {}
    for r in assign.collect():
        groups.setdefault(r["cluster"], set()).add(r["document"])
    assert sorted(map(sorted, groups.values())) == [["1999", "d2"], ["d3", "d4"], ["d5", "d6"]]
    summary = clusters.kmeans_summary(cells, assign).collect()
    assert sorted(r["withinss"] for r in summary) == pytest.approx([0, 2, 5])
    for r in summary:
        assert (r["tot_withinss"], r["totss"], r["betweenss"]) == pytest.approx((7, 53, 46))
    centers = clusters.cluster_centers(cells, assign, vocab)
    assert centers.count() == 3 * 6
    top = ranking.top_terms_per_cluster(centers, 2)
    terms = {}
    for r in top.orderBy("topic", "row").collect():
        terms.setdefault(r["topic"], []).append(r["term"])
    assert sorted(terms.values()) == [["ice", "rough"], ["model", "data"], ["party", "dance"]]
    wide = ranking.cluster_terms_wide(top, 3)
    assert wide.columns == ["id", "Topic 1", "Topic 2", "Topic 3"]
    long = ranking.cluster_terms_long(wide)
    assert sorted((r["id"], r["topic"], r["term"]) for r in long.collect()) == \
        sorted((r["row"], r["topic"], r["term"]) for r in top.collect())


def test_centers_are_cluster_means(spark, matrix):
    counts, vocab, cells, vectors = matrix
    model = clusters.fit_kmeans(vectors)
    assign = clusters.document_clusters(model, vectors)
    got = {(r["cluster"], r["term"]): r["weight"] for r in clusters.cluster_centers(cells, assign, vocab).collect()}
    members = {}
    for r in assign.collect():
        members.setdefault(r["cluster"], []).append(r["document"])
    n = {(r["document"], r["term"]): r["n"] for r in cells.collect()}
    for (c, t), w in got.items():
        assert w == pytest.approx(sum(n.get((d, t), 0) for d in members[c]) / len(members[c]))


def test_post_model_tables(spark, tokens):
    gamma = spark.createDataFrame([("1999", 1, 0.9), ("1999", 2, 0.1), ("d2", 1, 0.5), ("d2", 2, 0.5)],
                                  "document string, topic int, gamma double")
    joined = topics.attach_topics(gamma, dtm.clean_source_tokens(tokens))
    aff = {(r["source"], r["topic"]): r["mean"] for r in topics.source_topic_affinity(joined).collect()}
    assert aff == pytest.approx({("singer", "Topic 1"): 0.8, ("singer", "Topic 2"): 0.2})
    ranked = ranking.rank_documents_per_topic(gamma, 5).where(F.col("topic") == 1)
    assert [(r["document"], r["row"]) for r in ranked.orderBy("row").collect()] == [("1999", 1), ("d2", 2)]
    renumbered = ranking.top_documents_per_topic(ranking.rank_documents_per_topic(gamma, 5))
    rows = {(r["topic"], r["document"]): r["row"] for r in renumbered.collect()}
    assert rows[("Topic 1", "1999")] == 2 and rows[("Topic 1", "d2")] == 1
    beta = spark.createDataFrame([(1, "party", 0.5), (1, "dance", 0.2), (1, "ice", 0.2), (1, "rough", 0.1)],
                                 "topic int, term string, beta double")
    top = ranking.top_terms_per_topic(beta, 2).orderBy("row").collect()
    assert [(r["topic"], r["term"], r["row"]) for r in top] == [("Topic 1", "dance", 1), ("Topic 1", "party", 2)]


def test_lda_laws_and_repeat(spark, data_root):
    folder = f"{data_root}/sf0.001"
    run = topic_jobs.fit_topic_model(spark, folder, out_dir=f"{topic_jobs.workspace.run_folder(spark, 't')}")
    beta = run.read(spark, "beta")
    vocab_size = run.matrix.read(spark, "vocabulary").count()
    sums = beta.groupBy("topic").agg(F.sum("beta").alias("s"), F.count("*").alias("n"), F.min("beta").alias("m"))
    for r in sums.collect():
        assert r["s"] == pytest.approx(1.0, abs=1e-6) and r["n"] == vocab_size and r["m"] >= 0
    gamma = run.read(spark, "gamma")
    for r in gamma.groupBy("document").agg(F.sum("gamma").alias("s")).collect():
        assert r["s"] == pytest.approx(1.0, abs=1e-6)
    again = topic_jobs.fit_topic_model(spark, folder, out_dir=f"{topic_jobs.workspace.run_folder(spark, 't')}")
    a = sorted((r["topic"], r["term"], round(r["beta"], 12)) for r in beta.collect())
    b = sorted((r["topic"], r["term"], round(r["beta"], 12)) for r in again.read(spark, "beta").collect())
    assert a == b


def test_topics_do_not_depend_on_how_documents_are_split(spark):
    rng = np.random.default_rng(5)
    rows = [(f"d{i}", Vectors.sparse(40, {int(t): float(n) for t, n in zip(rng.permutation(40)[:9], rng.integers(1, 30, 9))})) for i in range(60)]
    rows += [("empty", Vectors.sparse(40, {})), ("dense", Vectors.dense(range(40)))]
    vectors = spark.createDataFrame(rows, dtm.VECTORS_SCHEMA)
    one, many = (topics.fit_lda(vectors.repartition(n, "document"), max_iter=5).topicsMatrix().toArray() for n in (1, 5))
    assert one.shape == (40, 3) and one == pytest.approx(many, rel=1e-9)


def test_passes_keep_every_core_busy(spark):
    vectors = spark.createDataFrame([(f"d{i}", Vectors.sparse(9, {i % 9: 2.0, (i + 1) % 9: 1.0})) for i in range(40)], dtm.VECTORS_SCHEMA)
    cores = spark.sparkContext.defaultParallelism
    blocks = topic_fit.packed_documents(vectors.repartition(cores + 1, "document"))
    assert blocks.getNumPartitions() == 2 * cores
    assert sum(len(sizes) for _, _, sizes in blocks.collect()) == 40


def test_mixtures_do_not_depend_on_neighbours():
    rng = np.random.default_rng(11)
    sizes = np.array([300, 280, 90, 7, 1])
    beta, counts = rng.gamma(0.5, 1e-3, (3, sizes.sum())), rng.integers(1, 9, sizes.sum()).astype(float)
    together = topic_fit.mixtures(beta, counts, sizes, 50 / 3)
    for i, end in enumerate(np.cumsum(sizes)):
        own = slice(end - sizes[i], end)
        assert (topic_fit.mixtures(beta[:, own], counts[own], sizes[i : i + 1], 50 / 3)[:, 0] == together[:, i]).all()


def test_mixtures_equal_plain_steps():
    assert topic_fit._digamma(np.array([0.1, 1.0, 20.0])) == pytest.approx([-10.4237549404, -0.5772156649, 2.9705239922])
    rng = np.random.default_rng(7)
    sizes = np.array([1, 30, 4, 200, 12])
    beta, counts = rng.gamma(0.5, 1e-3, (4, sizes.sum())), rng.integers(1, 20, sizes.sum()).astype(float)
    found = topic_fit.mixtures(beta, counts, sizes, 12.5)
    for i, end in enumerate(np.cumsum(sizes)):
        b, n, gamma = beta[:, end - sizes[i] : end], counts[end - sizes[i] : end], np.full(4, 1.0)
        for _ in range(3000):
            theta = topic_fit.expected(gamma, 0)
            gamma = 12.5 + theta * (b @ (n / (theta @ b)))
        assert found[:, i] == pytest.approx(gamma, abs=0.05)


def test_topics_tell_groups_of_documents_apart(spark, scratch):
    # Made-up documents: each source keeps to words of its own.
    words = {"sailor": ["harbour", "anchor", "tide", "mast"], "baker": ["flour", "oven", "yeast", "crust"],
             "miner": ["shaft", "ore", "lamp", "seam"]}
    rows = [(source, "made up", f"{source} {d}", word) for source, own in words.items() for d in range(8) for word in own
            for _ in range(60 + d)]
    tokens = spark.createDataFrame(rows, schemas.SOURCE_TOKENS)
    folder = fixtures.write_tables(spark, scratch, source_tokens=tokens)
    leading = {}
    for r in topic_jobs.lda_document_topics(spark, folder).groupBy("document").agg(F.max_by("topic", "gamma").alias("topic")).collect():
        leading.setdefault(r["document"].split()[0], set()).add(r["topic"])
    assert sorted(map(sorted, leading.values())) == [[1], [2], [3]]
    for source, own in words.items():
        found = topic_jobs.lda_term_lookup(spark, folder, own[0]).collect()
        assert len(found) == 3 and {max(found, key=lambda r: r["beta"])["topic"]} == leading[source]
    nodes = {(r["side"], r["node"]): r["total"] for r in topic_jobs.source_topic_nodes(spark, folder).collect()}
    assert {node for side, node in nodes if side == "to"} == {"Topic 1", "Topic 2", "Topic 3"}
    assert {node: total for (side, node), total in nodes.items() if side == "from"} == pytest.approx(dict.fromkeys(words, 1.0))


def test_kmeans_assignments_are_nearest(spark, data_root):
    folder = f"{data_root}/sf0.001"
    run = topic_jobs.fit_cluster_model(spark, folder, out_dir=topic_jobs.workspace.run_folder(spark, "k"))
    model = run.load_model()
    centres = model.clusterCenters()
    vectors = {r["document"]: r["features"] for r in run.matrix.read(spark, "vectors").collect()}
    for r in run.read(spark, "assignments").collect():
        v = vectors[r["document"]].toArray()
        dists = [float(((v - c) ** 2).sum()) for c in centres]
        assert dists[r["cluster"] - 1] == pytest.approx(min(dists))


def test_topic_study_counts_every_document_once_per_source(spark, data_root, scratch):
    folder = f"{data_root}/sf0.001"
    report = topic_jobs.topic_study_report(spark, folder, scratch + "/study")
    got = {r["source"]: (r["d"], r["n"]) for r in report.groupBy("source").agg(F.sum("documents").alias("d"), F.sum("n_tokens").alias("n")).collect()}
    kept = topic_jobs.kept_source_tokens(spark, folder).groupBy("source").agg(F.countDistinct("document").alias("d"), F.count("*").alias("n"))
    assert got == {r["source"]: (r["d"], r["n"]) for r in kept.collect()}
    assert spark.read.parquet(scratch + "/study/top_terms_per_cluster").count() > 0
