"""Near-duplicate documents by a size-aware heavy-light join on word shingles.

A document's set holds its distinct shingles of five words.  Two documents link
when the Jaccard similarity of their sets is at least 0.75, and a class is what
links connect.  Nothing is approximated: filters only drop what cannot link.

1. **Filter.**  A set links only if at least three quarters of its shingles
   occur in another set.  Shingles travel packed, by hash range, and tasks count
   which occur twice.  A shingle common within a batch of documents ships once.
2. **Light sets**, up to a size chosen by cost, enumerate their subsets of the
   size any partner must share.  **Heavy sets** enter the inverted lists of
   their rarest shingles, as many as a partner cannot avoid.
3. **Links.**  Members of a list are compared with one pivot each, so a group of
   thousands of near copies needs about one comparison per member.  Only pairs
   that share a list and are still in different classes are compared after that.

Words are runs of anything but ASCII white space, with A-Z in lower case.  A text
of one to four words has one shingle, the whole sequence.  Defined results: null
and blank texts have no shingle and are linked with nothing.  Equal sets always
link, repeated rows included.  Shingles and sets are told apart by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from itertools import chain, combinations, count
from math import comb
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexiflow.llm.byte_bpe import slices
from lexiflow.operators._joins import sized_broadcast
from lexiflow.sources.workspace import write_table

WORDS = 5
#: Least similarity, in per cent.
PERCENT = 75

#: Text bytes whose shingles one task counts at a time, and shingles a batch gathers before it ships them.
BUCKET_BYTES = 10_000_000
BATCH_SHINGLES = 400_000

#: Text bytes whose documents' counts one task adds up.
COUNT_BYTES = 64_000_000

#: Largest set that may count as light.
MAX_LIGHT = 12

_ODD = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def _rolled(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words."""
    runs = max(0, len(hashes) - width + 1)
    rolled = np.full(runs, width, np.uint64)
    for i in range(width):
        rolled *= _ODD
        rolled += hashes[i : runs + i]
    return _mix(rolled)


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The sorted shingle hashes of each text."""
    words = [(text or "").encode("utf-8", "replace").lower().split() for text in texts]
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, chain.from_iterable(words)), np.uint64, sum(map(len, words)))
    shingles, sets, at = _rolled(hashes, WORDS), [], 0
    for n in map(len, words):
        own = shingles[at : at + n - WORDS + 1] if n >= WORDS else _rolled(hashes[at : at + n], n)[: min(n, 1)]
        own = np.sort(own)
        new = np.ones(len(own), bool)
        np.not_equal(own[1:], own[:-1], out=new[1:])
        sets.append(own[new])
        at += n
    return sets


def _runs(values: np.ndarray) -> list[slice]:
    """The runs of equal neighbours in ``values``."""
    cuts = np.flatnonzero(np.r_[True, values[1:] != values[:-1], True]) if len(values) else np.zeros(1, np.int64)
    return [slice(a, b) for a, b in zip(cuts.tolist(), cuts[1:].tolist())]


def _set_id(items: np.ndarray) -> int:
    return int.from_bytes(hashlib.blake2b(items.tobytes(), digest_size=8).digest(), "little", signed=True) if len(items) else 0


_COUNTED = "bucket int, id {kind}, set long, n int, sets binary, owners binary, items binary, repeated binary"


def _ship(sets: dict[int, np.ndarray], buckets: int):
    """Rows for the counting tasks: shingles seen once in this batch with their owners, and those seen more often.

    Each task owns a range of the hashes, so one sort serves both to find repeats and to deal the shingles out.
    """
    ids = np.array(list(sets), np.int64)
    items = np.concatenate(list(sets.values()))
    owners = np.repeat(np.arange(len(ids), dtype=np.uint32), [len(s) for s in sets.values()])
    order = np.argsort(items)
    items, owners = items[order], owners[order]
    new = np.r_[True, items[1:] != items[:-1]]
    once = new & np.r_[new[1:], True]
    own = np.bincount(owners[~once], minlength=len(ids))
    yield {"bucket": int(ids[0] % buckets), "sets": ids.tobytes(), "owners": own.astype(np.uint32).tobytes()}
    for which, single in ((once, True), (new & ~once, False)):
        chosen, holders = items[which], owners[which]
        ranges = ((chosen >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        short = chosen.astype(np.uint32)  # the lower half; the range tells the rest
        for part in _runs(ranges):
            row = {"bucket": int(ranges[part.start]), ("items" if single else "repeated"): short[part].tobytes()}
            if single:
                used = np.zeros(len(ids), bool)
                used[holders[part]] = True
                index = (np.cumsum(used) - 1)[holders[part]]
                row |= {"sets": ids[used].tobytes(), "owners": index.astype(np.uint16 if used.sum() < 1 << 16 else np.uint32).tobytes()}
            yield row


_SHARED = "id {kind}, set long, n int, part int, sets binary, counts binary"


def _count_shared(parts: int):
    """For one range of shingle hashes: the documents' rows as they are, and packed counts of shared shingles per set.

    Sets are dealt into ``parts``, and a range has one row for each part at most.
    """
    def run(rows: pa.Table) -> pa.Table:
        documents = rows.filter(pc.is_valid(rows["n"])).select(["id", "set", "n"])
        shipped = rows.filter(pc.is_null(rows["n"])).select(["sets", "owners", "items", "repeated"]).to_pylist()
        found_sets, found_counts, items, sets = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [], []
        for row in shipped:
            if row["items"] is not None:
                items.append(np.frombuffer(row["items"], np.uint32))
                owners = np.frombuffer(row["owners"], np.uint16 if 2 * len(row["owners"]) == len(row["items"]) else np.uint32)
                sets.append(np.frombuffer(row["sets"], np.int64)[owners])
            elif row["repeated"] is not None:
                items.append(np.frombuffer(row["repeated"], np.uint32))
                sets.append(np.zeros(len(items[-1]), np.int64))  # 0: more than one set
            else:
                found_sets.append(np.frombuffer(row["sets"], np.int64))
                found_counts.append(np.frombuffer(row["owners"], np.uint32).astype(np.int64))
        if items:
            items, sets = np.concatenate(items), np.concatenate(sets)
            order = np.argsort(items)
            items, sets = items[order], sets[order]
            starts = np.flatnonzero(np.r_[True, items[1:] != items[:-1]])
            sizes = np.diff(np.r_[starts, len(items)])
            differs = (sets != np.repeat(sets[starts], sizes)) | (sets == 0)
            shared = np.repeat(np.logical_or.reduceat(differs, starts), sizes) & (sets != 0)
            ids, counts = np.unique(sets[shared], return_counts=True)
            found_sets.append(ids)
            found_counts.append(counts)
        ids, counts = np.concatenate(found_sets), np.concatenate(found_counts).astype(np.uint32)
        part_of = ids % parts
        order = np.argsort(part_of, kind="stable")
        ids, counts, part_of = ids[order], counts[order], part_of[order]
        packed = [(int(part_of[p.start]), ids[p].tobytes(), counts[p].tobytes()) for p in _runs(part_of)]
        columns = [pa.array(c, t) for c, t in zip(list(zip(*packed)) or [()] * 3, (pa.int32(), pa.binary(), pa.binary()))]
        kinds = documents.schema
        return pa.concat_tables([
            pa.table([*documents.columns, *(pa.nulls(len(documents), c.type) for c in columns)], [*kinds.names, "part", "sets", "counts"]),
            pa.table([*(pa.nulls(len(packed), t) for t in kinds.types), *columns], [*kinds.names, "part", "sets", "counts"])])

    return run


def _add_counts(rows: pa.Table) -> pa.Table:
    """Each set of one part with its shared shingles in all ranges."""
    sets = np.concatenate([np.frombuffer(s, np.int64) for s in rows["sets"].to_pylist()])
    counts = np.concatenate([np.frombuffer(c, np.uint32) for c in rows["counts"].to_pylist()])
    sets, which = np.unique(sets, return_inverse=True)
    return pa.table([sets, np.bincount(which, counts, len(sets)).astype(np.int64)], ["set", "shared"])


def _count_sets(docs: DataFrame, folder: str, kind: str) -> DataFrame:
    """Write and read back one row per document (id, set, n) and packed counts of shared shingles (part, sets, counts)."""
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    buckets = 1 + size // BUCKET_BYTES

    def run(batches):
        id_type = None
        waiting: dict[int, np.ndarray] = {}

        def rows(found):
            columns = {"bucket": pa.int32(), "id": id_type, "set": pa.int64(), "n": pa.int32(), "sets": pa.binary(),
                       "owners": pa.binary(), "items": pa.binary(), "repeated": pa.binary()}
            return pa.RecordBatch.from_arrays([pa.array([r.get(c) for r in found], t) for c, t in columns.items()], list(columns))

        for batch in slices(batches):
            id_type = batch.schema.field(0).type
            sets = shingle_sets(batch.column(1).to_pylist())
            ids = [_set_id(s) for s in sets]
            # Spread by id, since copies share a set and may be a large part of all rows.
            yield rows([{"bucket": crc32(str(i).encode()) % buckets, "id": i, "set": s, "n": len(items)}
                        for i, s, items in zip(batch.column(0).to_pylist(), ids, sets)])
            waiting.update((s, items) for s, items in zip(ids, sets) if len(items))
            if sum(map(len, waiting.values())) >= BATCH_SHINGLES:
                yield rows(list(_ship(waiting, buckets)))
                waiting = {}
        if waiting:
            yield rows(list(_ship(waiting, buckets)))

    counted = (docs.select("id", "text").mapInArrow(run, _COUNTED.format(kind=kind))
               .groupBy("bucket").applyInArrow(_count_shared(1 + size // COUNT_BYTES), _SHARED.format(kind=kind)))
    write_table(counted, folder)
    return docs.sparkSession.read.parquet(folder)


def _enough(shared: Column, n: Column) -> Column:
    return 100 * shared >= PERCENT * n


def _fetch_sets(docs: DataFrame, wanted: DataFrame, folder: str) -> DataFrame:
    """Write and read back the shingles of the wanted sets: ``set, n, items``."""
    def run(batches):
        for batch in slices(batches):
            sets = shingle_sets(batch.column(1).to_pylist())
            same = [i for i, (s, items) in enumerate(zip(batch.column(0).to_pylist(), sets)) if s == _set_id(items)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(same, pa.int64())), pa.array([len(sets[i]) for i in same], pa.int32()),
                 pa.array([sets[i].view(np.int64) for i in same], pa.list_(pa.int64()))], ["set", "n", "items"])

    rows = docs.join(sized_broadcast(wanted), "id").select("set", "text")
    write_table(rows.mapInArrow(run, "set long, n int, items array<long>").dropDuplicates(["set"]), folder)
    return docs.sparkSession.read.parquet(folder)


def _subset_sizes(n: int) -> list[tuple[int, int]]:
    """For every size m >= n of a partner: m and the shingles both must share at least."""
    return [(m, -(-PERCENT * m // 100)) for m in range(n, 100 * n // PERCENT + 1)]


def _subset_keys(sets: DataFrame) -> DataFrame:
    """Light sets under a key for each of their subsets that a partner may share."""
    def run(batches):
        for batch in slices(batches):
            keys, owners = [], []
            for owner, items in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist()):
                items = _mix(np.array(items, np.int64).view(np.uint64) * _ODD)
                for m, size in _subset_sizes(len(items)):
                    chosen = np.array(list(combinations(range(len(items)), size)))
                    found = _mix(items[chosen].sum(1, dtype=np.uint64) + np.uint64(m) * _ODD).view(np.int64)
                    keys.append(found)
                    owners += [owner] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([*keys, np.zeros(0, np.int64)])), pa.array(owners, pa.int64())], ["key", "set"])

    return sets.mapInArrow(run, "key long, set long").join(sets.select("set", "n"), "set")


def _rare_lists(sets: DataFrame) -> DataFrame:
    """Every set in the inverted lists of its rarest shingles: ``key, set, n, place, df, central``.

    ``place`` counts the set's shingles from the rarest on, from 1, and ``central`` is the mean ``df`` of the set's shingles: the text that a group
    of near copies derives from shares most with the others.

    A partner misses at most a quarter of the set, so it shares one of any
    quarter plus one.  Shingles of one set only come first and need no list.
    """
    items = sets.select("set", "n", F.explode("items").alias("key"))
    often = items.groupBy("key").agg(F.count(F.lit(1)).alias("df")).where("df > 1")
    shared = items.join(often, "key").groupBy("set", "n").agg(F.collect_list(F.struct("df", "key")).alias("shared"))

    def rarest(batches):
        for batch in slices(batches):
            columns = [[] for _ in range(6)]
            ends = np.r_[0, np.cumsum(pc.list_value_length(batch.column(2)).to_numpy())]
            dfs, keys = (x.to_numpy() for x in batch.column(2).flatten().flatten())
            for owner, n, a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), ends, ends[1:]):
                length = b - a + PERCENT * -n // 100 + 1
                if length > 0:
                    first = a + np.lexsort((keys[a:b], dfs[a:b]))[:length]
                    place = np.arange(length) + 1 + n - (b - a)
                    for column, values in zip(columns, (keys[first], np.full(length, owner), np.full(length, n), place,
                                                        dfs[first], np.full(length, dfs[a:b].sum() / n))):
                        column.append(values)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64())
            arrays = [pa.array(np.concatenate([np.zeros(0, kind.to_pandas_dtype()), *c]), kind) for c, kind in zip(columns, kinds)]
            yield pa.RecordBatch.from_arrays(arrays, ["key", "set", "n", "place", "df", "central"])

    return shared.mapInArrow(rarest, "key long, set long, n int, place int, df long, central double")


def light_limit(by_size: dict[int, tuple[int, int]]) -> int:
    """The size up to which enumerating subsets costs less than scanning lists.

    ``by_size`` has, per set size, the number of sets and of list entries they
    would be compared with.  Sets near the limit pay for both ways.
    """
    def cost(limit: int) -> int:
        subsets = sum(sets * sum(comb(n, c) for _, c in _subset_sizes(n)) for n, (sets, _) in by_size.items() if n <= limit)
        return subsets + sum(entries for n, (_, entries) in by_size.items() if 100 * n >= PERCENT * (limit + 1))

    return min(range(MAX_LIGHT + 1), key=cost)


def _postings(sets: DataFrame, folder: str) -> DataFrame:
    """Write and read back where sets meet: two sets that link share at least one ``key``."""
    write_table(_rare_lists(sets), f"{folder}/lists")
    lists = sets.sparkSession.read.parquet(f"{folder}/lists")
    small = lists.where(F.col("n") <= 2 * MAX_LIGHT).groupBy("n").agg(F.countDistinct("set").alias("sets"), F.sum(F.col("df") - 1).alias("entries"))
    limit = light_limit({r["n"]: (r["sets"], r["entries"]) for r in small.collect()})
    heavy = lists.where(100 * F.col("n") >= PERCENT * (limit + 1)).drop("df")
    light = _subset_keys(sets.where(F.col("n") <= limit)).withColumns({"place": F.lit(1), "central": F.lit(0.0)})
    write_table(heavy.unionByName(light), f"{folder}/postings")
    return sets.sparkSession.read.parquet(f"{folder}/postings")


def _stored(df: DataFrame, folder: str) -> DataFrame:
    """``df`` written to a new folder and read back: computed once, and safe when an executor is lost."""
    write_table(df, folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest node that each node of ``edges`` (a, b) is connected with: ``node, root``."""
    both = edges.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("e")).select("e.*")
    both = _stored(both.distinct(), f"{folder}/edges")
    roots = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select("node", F.least("node", "b").alias("root"))
    for step in count():
        near = both.join(roots.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        closer = roots.join(near, "node").select("node", "root", F.least("root", "near").alias("closer"))
        # Follow the new root one step further, which halves long chains.
        beyond = roots.select(F.col("node").alias("closer"), F.col("root").alias("beyond"))
        moved = _stored(closer.join(beyond, "closer").select(
            "node", F.least("closer", "beyond").alias("root"), (F.least("closer", "beyond") < F.col("root")).alias("moved")), f"{folder}/roots-{step}")
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough."""
    left = sets.select(F.col("set").alias("a"), F.col("items").alias("left"))
    right = sets.select(F.col("set").alias("b"), F.col("items").alias("right"))
    both = pairs.join(left, "a").join(right, "b").withColumn("i", F.size(F.array_intersect("left", "right")))
    return both.where(_enough(F.col("i"), F.size("left") + F.size("right") - F.col("i"))).select("a", "b")


def _needed(n: Column, m: Column) -> Column:
    """Shingles that linked sets of sizes n and m share besides the first they share: each must have places left for them."""
    return F.ceil((n + m) * PERCENT / (100 + PERCENT)) - 1


def _open_members(postings: DataFrame, classes: DataFrame) -> DataFrame:
    """The members of lists that may still link two classes, with their class.

    A member leaves a list if not even the smallest set there could link with it.
    Pages made from one template share lists, but hold too much text of their own
    to link, so none of them is ever compared with all the others.
    """
    members = postings.join(classes, "set")
    lists = (members.groupBy("key").agg(F.min("class").alias("low"), F.max("class").alias("high"), F.min("n").alias("smallest"))
             .where("low < high").select("key", "smallest"))
    return members.join(lists, "key").where(F.col("place") + _needed(F.col("n"), F.col("smallest")) <= F.col("n")).drop("smallest")


def _classes(postings: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """The class of each set that links with another: ``set, class``."""
    classes = sets.select("set", F.col("set").alias("class"))
    similar_size = 100 * F.least("n", "m") >= PERCENT * F.greatest("n", "m")
    for number, pivot in enumerate((F.max(F.struct("central", "set"))["set"], F.min(F.struct("n", "set"))["set"], None)):
        members = _open_members(postings, classes)
        if pivot is not None:
            pivots = members.groupBy("key").agg(pivot.alias("b"))
            pivots = pivots.join(classes.select(F.col("set").alias("b"), F.col("class").alias("other")), "b")
            pivots = pivots.join(sets.select(F.col("set").alias("b"), F.col("n").alias("m")), "b")
            met = members.join(pivots, "key").where(F.col("class") != F.col("other"))
        else:
            # What is left: pairs across classes.  The largest class of a list is only compared with the others.
            largest = (members.groupBy("key", "class").agg(F.count(F.lit(1)).alias("n")).groupBy("key")
                       .agg(F.max(F.struct("n", "class")).alias("l")).select("key", F.col("l.class").alias("largest")))
            others = members.join(largest, "key").where(F.col("class") != F.col("largest"))
            partners = members.select("key", F.col("set").alias("b"), F.col("class").alias("other"), F.col("n").alias("m"),
                                      F.col("place").alias("beside"))
            needed = _needed(F.col("n"), F.col("m"))
            met = others.join(partners, "key").where((F.col("class") != F.col("other"))
                                                     & ((F.col("other") == F.col("largest")) | (F.col("set") < F.col("b")))
                                                     & (F.col("place") + needed <= F.col("n")) & (F.col("beside") + needed <= F.col("m")))
        pairs = met.where(similar_size).select(F.least("set", "b").alias("a"), F.greatest("set", "b").alias("b")).distinct()
        links = _linked(pairs, sets)
        ends = (links.join(classes.select(F.col("set").alias("a"), F.col("class").alias("x")), "a")
                .join(classes.select(F.col("set").alias("b"), F.col("class").alias("y")), "b"))
        roots = connected(ends.select(F.col("x").alias("a"), F.col("y").alias("b")), f"{folder}/{number}")
        classes = _stored(classes.join(roots.withColumnRenamed("node", "class"), "class", "left")
                          .select("set", F.coalesce("root", "class").alias("class")), f"{folder}/{number}/classes")
    return classes


def near_duplicates(docs: DataFrame, folder: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles`` and ``component_id``, the smallest id its links lead to.

    Intermediate tables are written below ``folder``, which all executors must reach.
    """
    kind = dict(docs.dtypes)[id_column]
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    counted = _count_sets(docs, f"{folder}/counted", kind)
    documents = counted.where("n IS NOT NULL").select("id", "set", "n")
    shared = counted.where("n IS NULL").groupBy("part").applyInArrow(_add_counts, "set long, shared long")
    distinct = documents.where("n > 0").groupBy("set").agg(F.min("id").alias("id"), F.max("n").alias("n"))
    wanted = distinct.join(shared, "set").where(_enough(F.col("shared"), F.col("n"))).select("set", "id")
    sets = _fetch_sets(docs, wanted, f"{folder}/sets")
    classes = _classes(_postings(sets, folder), sets, f"{folder}/classes")
    found = documents.join(classes, "set", "left").withColumn("class", F.coalesce("class", "set"))
    smallest = found.where("n > 0").groupBy("class").agg(F.min("id").alias("smallest"))
    return found.join(smallest, "class", "left").select(
        F.col("id").alias(id_column), F.col("n").cast("long").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("smallest")).otherwise(F.col("id")).alias("component_id"))
