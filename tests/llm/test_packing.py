import random
import time

from pyspark.sql import functions as F

from lexiflow.llm import packing
from lexiflow.llm.jobs import tokenizer_file


def fewest(sizes, capacity):
    """The least number of bins, by trying every bin for every piece."""
    best = len(sizes)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(sizes):
            best = len(bins)
            return
        for b in range(len(bins)):
            if bins[b] + sizes[i] <= capacity:
                place(i + 1, [*bins[:b], bins[b] + sizes[i], *bins[b + 1:]])
        place(i + 1, [*bins, sizes[i]])

    place(0, [])
    return best


def counts_of(sizes):
    return {s: sizes.count(s) for s in set(sizes)}


def check_plan(plan, counts, capacity):
    used = {}
    for filling, times in plan:
        assert sum(filling) <= capacity and times > 0
        for size in filling:
            used[size] = used.get(size, 0) + times
    assert used == counts


def test_plans_are_optimal_on_small_cases():
    rng = random.Random(3)
    for _ in range(60):
        sizes = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = packing.plan_sequences(counts_of(sizes), 20)
        check_plan(plan, counts_of(sizes), 20)
        assert packing.sequences(plan) == fewest(sizes, 20), sizes


def test_search_beats_best_fit():
    # Best fit takes 6 + 4 first and needs three sequences.
    counts = {6: 1, 4: 1, 3: 2, 2: 2}
    assert packing.sequences(packing.plan_sequences(counts, 10)) == 2


def test_many_lengths_stay_quick():
    rng = random.Random(5)
    counts = {size: rng.randint(1, 300) for size in range(1, 2049)}
    start = time.time()
    plan = packing.plan_sequences(counts)
    assert time.time() - start < 20
    check_plan(plan, counts, 2048)
    total = sum(size * n for size, n in counts.items())
    assert packing.sequences(plan) <= 1.01 * total / 2048 + 1


def test_pieces_cover_documents_and_fill_sequences(spark, scratch):
    rows = [(1, "word " * 50), (2, None), (3, ""), (3, ""), (4, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("length", F.lit("clash"))
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/pieces", capacity=16)
    packed = packing.pack_pieces(pieces, capacity=16).collect()
    assert sum(p.length for p in packed if p.doc_id == 1) == 52
    assert [p.length for p in packed if p.doc_id in (2, 3)] == [1, 1, 1]
    assert all(p.length == 16 for p in packed if p.piece > 0)
    for sequence in {p.sequence_id for p in packed}:
        at = 0
        for p in sorted((p for p in packed if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 16


def test_no_documents(spark, scratch):
    docs = spark.createDataFrame([], "doc_id long, text string")
    pieces = packing.cut_documents(docs, tokenizer_file("byte_bpe_50k.json"), f"{scratch}/pieces")
    assert packing.pack_pieces(pieces).count() == 0
