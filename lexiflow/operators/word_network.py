"""Words that tend to share songs, and how central each is among them."""

from __future__ import annotations

from math import ceil, log, sqrt

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.operators._joins import BROADCAST_MAX_ROWS, sized_broadcast
from lexiflow.operators._pairs import meetings
from lexiflow.operators.dtm import consecutive_index
from lexiflow.sources.workspace import write_table

#: Words in fewer songs are left out: chance decides their correlation.
MIN_SONGS = 20
MIN_CORRELATION = 0.1

#: Pairs of different words that one task keeps counts of, and word pairs met in songs that it counts.
TABLE_CELLS = 16_000_000
PAIRS_A_TASK = 2_000_000_000

#: Songs whose words travel together.
SONGS_A_ROW = 10_000

#: Rounds of the centrality computed between two written tables.
ROUNDS_A_TABLE = 6


def _deal(side: int, groups: int, slices: int):
    """Send the words of many songs at once to each table that counts them.

    Word ``id`` is number ``id // groups`` of group ``id % groups``, and each
    two groups share a table.  A word travels as song * side + number.
    """
    def run(batches):
        part = TaskContext.get().partitionId() % slices * groups * groups
        for batch in batches:
            for start in range(0, batch.num_rows, SONGS_A_ROW):
                words = batch.column(0).slice(start, SONGS_A_ROW)
                ids = words.flatten().to_numpy().astype(np.int64)
                song = np.repeat(np.arange(len(words)), np.diff(words.offsets.to_numpy()))
                # Sorted by group, then song, then number.
                held = np.sort((ids % groups * len(words) + song) * side + ids // groups)
                cuts = np.searchsorted(held, np.arange(groups + 1) * len(words) * side)
                packed = [(held[cuts[i] : cuts[i + 1]] - i * len(words) * side).astype(np.uint32).tobytes() for i in range(groups)]
                for a in range(groups):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(part + a * groups + np.arange(a, groups)), pa.array([packed[a]] * (groups - a), pa.binary()),
                         pa.array([b"", *packed[a + 1 :]], pa.binary())], ["part", "words_a", "words_b"])

    return run


def _count_together(songs: float, least: float, side: int, groups: int, complete: bool):
    """Count the songs that the words of two groups, or of one, share in a dense table.

    If a task sees all songs (``complete``), it knows how many hold each word,
    and only correlated pairs leave it.
    """
    def counted(part, table, held_a, held_b):
        group_a, group_b = divmod(part % (groups * groups), groups)
        for start in range(0, side, rows := 1 + 1_000_000 // side):
            a, b = np.nonzero(table[start : start + rows])
            both, a = table[start + a, b].astype(np.int64), start + a
            if complete:
                x, y = held_a[a].astype(float), (held_a if group_a == group_b else held_b)[b].astype(float)
                kept = songs * both - x * y >= least * (1 - 1e-9) * np.sqrt(x * (songs - x) * y * (songs - y))
                a, b, both = a[kept], b[kept], both[kept]
            yield pa.RecordBatch.from_arrays([pa.array(a * groups + group_a), pa.array(b * groups + group_b), pa.array(both)], ["a", "b", "both"])

    def add(packed_a, packed_b, same, table, held_a, held_b):
        song_a, a = np.divmod(np.frombuffer(packed_a, np.uint32), np.uint32(side))
        song_b, b = (song_a, a) if same else np.divmod(np.frombuffer(packed_b, np.uint32), np.uint32(side))
        held_a += np.bincount(a, minlength=side)
        held_b += np.bincount(b, minlength=side)
        first = np.arange(1, len(a) + 1) if same else np.searchsorted(song_b, song_a)
        cells, a = table.reshape(-1), a.astype(np.int64) * side
        for left, right in meetings(first, np.searchsorted(song_b, song_a, "right") - first):
            np.add.at(cells, a[left] + b[right], np.int32(1))

    def run(batches):
        now = None
        for batch in batches:
            for part, packed_a, packed_b in zip(*(column.to_pylist() for column in batch.columns)):
                if part != now:
                    if now is not None:
                        yield from counted(now, table, held_a, held_b)
                    now, table = part, np.zeros((side, side), np.int32)
                    held_a, held_b = np.zeros(side, np.int64), np.zeros(side, np.int64)
                add(packed_a, packed_b, part // groups % groups == part % groups, table, held_a, held_b)
        if now is not None:
            yield from counted(now, table, held_a, held_b)

    return run


def correlated_words(held: DataFrame, min_songs: int = MIN_SONGS, min_correlation: float = MIN_CORRELATION) -> DataFrame:
    """All pairs of words whose occurrence in songs is correlated by at least ``min_correlation``.

    ``held`` has one row per song and distinct word (``doc_id, word``).  Words
    are split into groups, and each task counts the pairs between two groups.
    It gets only the words of these groups, so a word is sent once per group
    and no pair is shuffled.  A word of every song has no correlation.
    """
    if min_correlation <= 0:
        raise ValueError("min_correlation must be above 0: words that never meet are not compared")
    songs = float(held.select("doc_id").distinct().count())
    often = held.groupBy("word").agg(F.count("*").alias("n")).where((F.col("n") >= min_songs) & (F.col("n") < songs))
    words = consecutive_index(often, ["n", "word"], "id")
    known = held.join(sized_broadcast(words), "word").select("doc_id", "id")
    size = words.count()
    groups = max(1, ceil(size / sqrt(TABLE_CELLS)))
    side = max(1, ceil(size / groups))
    # The work lies in the pairs, so they decide into how many slices the songs are split.
    pairs = known.groupBy("doc_id").count().agg(F.sum(F.col("count").cast("double") ** 2 / 2)).first()[0] or 0
    slices = 1 + int(pairs // (groups * (groups + 1) // 2 * PAIRS_A_TASK))
    by_song = known.groupBy("doc_id").agg(F.collect_list("id").alias("words")).select("words")
    dealt = by_song.mapInArrow(_deal(side, groups, slices), "part long, words_a binary, words_b binary")
    dealt = dealt.repartition(groups * (groups + 1) // 2 * slices, "part").sortWithinPartitions("part")
    together = dealt.mapInArrow(_count_together(songs, min_correlation, side, groups, slices == 1), "a long, b long, both long")
    # A task that sees all songs has counted its pairs in full.
    together = together.withColumnRenamed("both", "songs") if slices == 1 else together.groupBy("a", "b").agg(F.sum("both").alias("songs"))
    for end in ("a", "b"):
        word = words.select(F.col("id").alias(end), F.col("word").alias(f"word_{end}"), F.col("n").cast("double").alias(f"n_{end}"))
        together = together.join(sized_broadcast(word), end)
    x, y, total = F.col("n_a"), F.col("n_b"), F.lit(songs)
    correlation = (total * F.col("songs") - x * y) / F.sqrt(x * (total - x) * y * (total - y))
    return together.select(F.least("word_a", "word_b").alias("word_a"), F.greatest("word_a", "word_b").alias("word_b"),
                           "songs", correlation.alias("correlation")).where(F.col("correlation") >= min_correlation)


def weighted_links(pairs: DataFrame) -> DataFrame:
    """``word, neighbour, weight, share``: each pair in both directions, with the link's share of all the neighbour's weight.

    There may be a thousand times as many links as words, so the words' totals
    travel to the links.
    """
    ends = F.array(F.struct(F.col("word_a").alias("word"), F.col("word_b").alias("neighbour")),
                   F.struct(F.col("word_b").alias("word"), F.col("word_a").alias("neighbour")))
    links = pairs.select(F.inline(ends), F.col("correlation").alias("weight"))
    total = links.groupBy(F.col("word").alias("neighbour")).agg(F.sum("weight").alias("total"))
    return links.join(sized_broadcast(total), "neighbour").select("word", "neighbour", "weight", (F.col("weight") / F.col("total")).alias("share"))


def central_words(links: DataFrame, folder: str, damping: float = 0.85, tolerance: float = 1e-6) -> DataFrame:
    """``word, links, centrality``: the PageRank of each linked word.

    Since links count in both directions, Chebyshev's recurrence reaches the
    solution in about a third of the rounds that repeated averaging needs, and
    their number follows from the tolerance in advance.  Scores are written to
    ``folder`` every few rounds, so a lost executor repeats little.
    """
    spark = links.sparkSession
    write_table(links.groupBy("word").agg(F.count("*").alias("links"), F.sum("weight").alias("weight")), f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    size, least, most = words.agg(F.count("*"), F.min("weight"), F.max("weight")).first()
    if not size:
        return words.select("word", "links", F.lit(0.0).alias("centrality"))
    gain = damping / (1 + sqrt(1 - damping * damping))
    rounds = ceil(log(tolerance / (2 * size * sqrt(most / least))) / log(gain))
    # A link of no weight from each word to itself brings its own scores along, so a round is one join and one sum.
    own = words.select("word", F.col("word").alias("neighbour"), F.lit(0.0).alias("share"))
    steps = links.select("word", "neighbour", "share").unionByName(own)
    scores = words.select("word", F.lit(1.0 / size).alias("now"), F.lit(0.0).alias("before"))
    step = 1.0
    for number in range(1, rounds + 1):
        given = scores.withColumnRenamed("word", "neighbour")
        given = F.broadcast(given) if size <= BROADCAST_MAX_ROWS else given  # else the links are shuffled in each round
        itself = F.col("word") == F.col("neighbour")
        before = F.max(F.when(itself, F.col("before")))
        moved = F.lit(step) * (damping * F.sum(F.col("now") * F.col("share")) + (1 - damping) / size - before) + before
        scores = steps.join(given, "neighbour").groupBy("word").agg(moved.alias("next"), F.max(F.when(itself, F.col("now"))).alias("before"))
        scores = scores.withColumnRenamed("next", "now")
        step = 1 / (1 - damping * damping / 2) if number == 1 else 1 / (1 - damping * damping * step / 4)
        if number % ROUNDS_A_TABLE == 0 or number == rounds:
            write_table(scores, f"{folder}/scores-{number}")
            scores = spark.read.parquet(f"{folder}/scores-{number}")
    return words.join(scores, "word").select("word", "links", F.col("now").alias("centrality"))
