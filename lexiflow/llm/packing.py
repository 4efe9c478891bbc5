"""Packing documents into fixed-length training sequences by bin completion.

Only the lengths decide a packing, and there are at most ``capacity`` of them.
So the search runs on the count of pieces per length, however many documents
there are, and its plan says how often each filling is used.  Pieces find their
place through their rank among the pieces of equal length, which needs no sort
and brings no document to the driver.

The search takes the longest piece left and enumerates fillings of the room
beside it that no other filling dominates.  Branches whose waste reaches that of
the best plan known are pruned; best-fit plans are the first incumbents.  The
search stops at the lower bound or after ``steps`` steps; every piece is placed
either way.

Defined results: a null text has no tokens but its end token.  Repeated rows are
packed as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.byte_bpe import encode, load_encoding, slices
from lexiflow.sources.workspace import write_table

CAPACITY = 2048
SEARCH_STEPS = 50_000

#: One filling of a sequence (lengths, longest first) and how many sequences use it.
Plan = list[tuple[tuple[int, ...], int]]


def cut_documents(docs: DataFrame, tokenizer_path: str, folder: str, capacity: int = CAPACITY, end_id: int = 0,
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokenise every document, cut the long ones, and write the pieces to ``folder``.

    A document longer than ``capacity`` tokens, its end token included, is cut
    into pieces of ``capacity``; the first one takes the remainder.  Columns:
    the id, ``piece``, ``start``, ``length``, ``ids`` (unsigned 32-bit
    little-endian numbers), and ``shard`` and ``place``, which number the pieces
    of equal length within each written file.
    """
    kind = dict(docs.dtypes)[id_column]

    def run(batches):
        encoding, shard = load_encoding(tokenizer_path), TaskContext.get().partitionId()
        places = np.zeros(capacity + 1, np.int64)
        for batch in slices(batches):
            out = []
            for key, text in zip(batch.column(0), batch.column(1).to_pylist()):
                ids = np.append(encode(text, encoding), np.uint32(end_id)).astype("<u4")
                first = len(ids) % capacity or capacity
                bounds = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(bounds, bounds[1:])):
                    out.append((key.as_py(), piece, a, b - a, ids[a:b].tobytes(), shard, int(places[b - a])))
                    places[b - a] += 1
            kinds = [batch.schema.field(0).type, pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]
            names = [id_column, "piece", "start", "length", "ids", "shard", "place"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    pieces = docs.select(id_column, text_column).mapInArrow(
        run, f"`{id_column}` {kind}, piece int, start long, length long, ids binary, shard int, place long")
    write_table(pieces, folder)
    return docs.sparkSession.read.parquet(folder)


def _use(counts: dict[int, int], filling: tuple[int, ...]) -> int:
    """Take ``filling`` out of ``counts`` as often as it fits; each use-up ends at least one length."""
    need = {size: filling.count(size) for size in set(filling)}
    times = min(counts[size] // n for size, n in need.items())
    for size, n in need.items():
        counts[size] -= n * times
        if not counts[size]:
            del counts[size]
    return times


def best_fit_plan(counts: dict[int, int], capacity: int) -> Plan:
    """Fill each sequence from its longest piece on with the longest piece that still fits."""
    counts, plan, sizes = dict(counts), [], sorted(counts)
    while sizes:
        filling, room, at = [sizes[-1]], capacity - sizes[-1], len(sizes)
        while room and (at := bisect_right(sizes, room, 0, at)):
            size = sizes[at - 1]
            free = min(room // size, counts[size] - filling.count(size))
            filling += [size] * free
            room -= size * free
            at -= 1
        plan.append((tuple(filling), _use(counts, tuple(filling))))
        for size in set(filling) - counts.keys():
            del sizes[bisect_left(sizes, size)]
    return plan


def sequences(plan: Plan) -> int:
    return sum(times for _, times in plan)


class _Steps:
    """Counts down the work a search may still do."""

    def __init__(self, left: int):
        self.left = left

    def take(self) -> bool:
        self.left -= 1
        return self.left >= 0


def _exact(counts: dict[int, int], order: list[int], room: int, start: int, steps: _Steps) -> Iterator[tuple[int, ...]]:
    """Choices of pieces that sum to ``room``, longest first."""
    if room == 0:
        yield ()
        return
    for i in range(start, len(order)):
        size = order[i]
        if size > room or not counts[size]:
            continue
        if not steps.take():
            return
        counts[size] -= 1
        for rest in _exact(counts, order, room - size, i, steps):
            counts[size] += 1
            yield (size, *rest)
            counts[size] -= 1
        counts[size] += 1


def undominated_fillings(counts: dict[int, int], capacity: int, waste: int, steps: _Steps) -> Iterator[tuple[int, tuple[int, ...]]]:
    """Fillings around the longest piece that waste at most ``waste``, least waste first, as (waste, filling).

    A filling is dominated when one of its pieces, or nothing, can give way to
    a longer piece left over that fits as well.
    """
    counts = dict(counts)
    order = sorted(counts, reverse=True)
    longest = order[0]
    counts[longest] -= 1
    for wasted in range(min(waste, capacity - longest) + 1):
        for rest in _exact(counts, order, capacity - longest - wasted, 0, steps):
            left = {s for s in order if counts[s] > rest.count(s)} if wasted else ()
            if not any(size <= wasted or any(a < size <= a + wasted for a in rest) for size in left):
                yield wasted, (longest, *rest)


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> Plan:
    """The fewest sequences found for ``counts`` (pieces per length), by branch and bound."""
    best = best_fit_plan(counts, capacity)
    total = sum(size * n for size, n in counts.items())
    least, budget = -(-total // capacity), _Steps(steps)
    # Each open branch: what is left, the plan so far, its waste, and the fillings still to try.
    stack = [(dict(counts), [], 0, None)]
    while stack and sequences(best) > least and budget.left > 0:
        left, plan, wasted, fillings = stack.pop()
        spare = (sequences(best) - 1) * capacity - total - wasted
        if spare < 0:
            continue
        if fillings is None:
            budget.left -= len(left)
            incumbent = plan + best_fit_plan(left, capacity)
            if sequences(incumbent) < sequences(best):
                best = incumbent
            if not left:
                continue
            fillings = undominated_fillings(left, capacity, spare, budget)
        found = next(fillings, None)
        if found is None:
            continue
        stack.append((left, plan, wasted, fillings))
        rest = dict(left)
        times = _use(rest, found[1])
        stack.append((rest, [*plan, (found[1], times)], wasted + found[0] * times, None))
    return best


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, steps: int = SEARCH_STEPS) -> DataFrame:
    """``pieces`` (from :func:`cut_documents`) with ``sequence_id`` and ``offset``, their place in a sequence.

    The driver sees one count per length, at most ``capacity`` rows.
    """
    spark = pieces.sparkSession
    shards = pieces.groupBy("length", "shard").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in shards.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    slots, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in plan_sequences(counts, capacity, steps):
        offset = 0
        for size in filling:
            slots.append((size, taken[size], taken[size] + times, sequence, offset))
            taken[size] += times
            offset += size
        sequence += times
    slots = spark.createDataFrame(slots, "length long, first long, until long, sequence long, offset long")
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("length", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    rank = F.col("earlier") + F.col("place")
    # A plan has at most one filling per length, so the slots are few whatever the input.
    return (pieces.join(shards, ["length", "shard"]).withColumn("rank", rank)
            .join(F.broadcast(slots), "length").where((F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("until")))
            .withColumn("sequence_id", F.col("sequence") + F.col("rank") - F.col("first"))
            .drop("shard", "place", "earlier", "rank", "first", "until", "sequence"))
