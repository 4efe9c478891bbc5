import random

import pytest
from pyspark.sql import functions as F

from lexiflow.llm import exact_dedup, shingle_join, weighted_sampling

# Texts made up for these tests, with case variants, odd characters, repeats and gaps.
TEXTS = ["Same Text", "same text", "SAME TEXT", "Éclair", "éclair", None, "", "x" * 100_000, "X" * 100_000, "other", "same text"]


@pytest.fixture()
def docs(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)] + [(10, "same text", "clash"), (None, "nobody", "clash")]
    return spark.createDataFrame(rows, "doc_id long, text string, keep_id string").repartition(3)


@pytest.mark.parametrize("key_bits", [64, 1])
def test_exact_copies(spark, scratch, docs, key_bits):
    # With one key bit nearly all texts collide, and the chains keep them apart.
    index = exact_dedup.build_text_index(docs, f"{scratch}/index", bucket_rows=2, key_bits=key_bits)
    found = exact_dedup.find_copies(docs, index).collect()
    assert len(found) == docs.count()
    kept = sorted((r.doc_id is None, r.doc_id, r.group_size) for r in found if r.kept)
    assert kept == [(False, 3, 1), (False, 4, 1), (False, 6, 2), (False, 8, 2), (False, 9, 1), (False, 10, 5), (True, None, 1)]
    assert all(r.keep_id == 10 for r in found if r.doc_id in (0, 1, 2))
    left = exact_dedup.drop_copies(docs, index)
    assert left.columns == docs.columns and left.count() == len(kept)


def test_index_of_nothing(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert exact_dedup.find_copies(docs, exact_dedup.build_text_index(docs, f"{scratch}/index")).count() == 0


def test_later_rows_read_only_their_buckets(spark, scratch):
    docs = spark.range(400).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"))
    exact_dedup.build_text_index(docs, f"{scratch}/index", bucket_rows=10)
    index = exact_dedup.open_text_index(spark, f"{scratch}/index")
    assert index.directory.select("bucket").distinct().count() > 20
    later = spark.createDataFrame([(900, "TEXT 7"), (901, "text 8"), (902, "a new text")], "doc_id long, text string")
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_dedup.find_copies(later, index).collect()}
    assert found == {900: (7, 1, False), 901: (8, 1, False), 902: (None, 0, None)}
    read = exact_dedup._entries_for(exact_dedup._addressed(later, index, "text"), 3, index)
    assert len(read.select(F.input_file_name()).distinct().collect()) <= 3


def shingles(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set()


def brute_force(rows):
    sets, root = {i: shingles(t) for i, t in rows}, {i: i for i, _ in rows}
    links = [(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0]
    for _ in rows:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in sets}


@pytest.mark.parametrize("bucket_bytes", [shingle_join.BUCKET_BYTES, 700])
def test_near_copies_match_brute_force(spark, scratch, monkeypatch, bucket_bytes):
    monkeypatch.setattr(shingle_join, "BUCKET_BYTES", bucket_bytes)
    rng = random.Random(11)
    rows, passage = [], [f"passage{i}" for i in range(12)]
    for family in range(12):
        base = [f"w{rng.randrange(900)}" for _ in range(rng.choice([6, 9, 12, 40, 150]))]
        for _ in range(7):
            words = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20 + 1)):
                words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
            rows.append(" ".join(words + (passage if family % 2 else [])))
    rows += [None, "", " \n ", "one two", "One  two", "a b c d e"]
    rows = list(enumerate(rows))
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/near")
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found.collect()} == brute_force(rows)


def test_near_copies_of_nothing(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert shingle_join.near_duplicates(docs, f"{scratch}/near").count() == 0


def test_light_limit_follows_cost():
    assert shingle_join.light_limit({}) == 0
    assert shingle_join.light_limit({5: (10, 1_000_000)}) >= 5


def test_fingerprints_estimate_similarity(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    first = [rng.choice(words) for _ in range(200)]
    second = first[:120] + [rng.choice(words) for _ in range(80)]
    count = lambda t, w: t.count(w)
    expected = sum(min(count(first, w), count(second, w)) for w in words) / sum(max(count(first, w), count(second, w)) for w in words)
    rows = [(0, " ".join(first)), (1, " ".join(second)), (2, " ".join(reversed(first))), (3, None), (4, ""), (5, "unlike")]
    prints = weighted_sampling.fingerprints(spark.createDataFrame(rows, "id long, text string"), ["id"], samples=512)
    pairs = prints.alias("a").join(prints.alias("b"), F.col("a.id") < F.col("b.id"))
    near = {(r[0], r[1]): r[2] for r in pairs.select("a.id", "b.id", weighted_sampling.likeness(F.col("a.samples"), F.col("b.samples"))).collect()}
    assert abs(near[0, 1] - expected) < 0.1
    assert near[0, 2] == 1 and near[3, 4] == 1
    assert near[0, 3] == 0 and near[0, 5] == 0


def test_copies_are_counted_in_many_groups(spark, scratch, monkeypatch):
    monkeypatch.setattr(shingle_join, "BUCKET_BYTES", 1000)
    docs = spark.range(400).select("id", F.lit("one text that all of these rows have in common").alias("text"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = shingle_join._count_sets(docs, f"{scratch}/sets", "long").where("n IS NOT NULL")
        sizes = [r["count"] for r in rows.groupBy(F.input_file_name()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert sum(sizes) == 400 and max(sizes) < 200


@pytest.mark.parametrize("pages", [60, 120])
def test_template_pages_are_not_compared_with_each_other(spark, scratch, pages):
    # Made-up pages that share 60 words of a template and hold 10 to 18 words of their own, so no two of them link.
    template = [f"template{i}" for i in range(60)]
    rows = [(p, " ".join(template + [f"own{p}-{i}" for i in range(10 + p % 9)])) for p in range(pages)]
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), f"{scratch}/near").collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i for i, _ in rows}
    postings = spark.read.parquet(f"{scratch}/near/postings")
    sets = postings.select("set", F.col("set").alias("class")).distinct()
    assert postings.count() > pages
    assert shingle_join._open_members(postings, sets).count() == 0
