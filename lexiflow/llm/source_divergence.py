"""How much the sources of each language differ in their vocabulary.

Identical texts of a language are collapsed first, with the number of copies per
source, so each text is split into terms once and its counts are multiplied.  A
language keeps the terms found in enough of its documents.  Every source, and
the language as a whole, then gives each kept term a smoothed probability in
billionths, in whole numbers throughout.

Two sources differ by the sum of their differences over all kept terms.  The sum
is evaluated sparsely: a term that a source lacks has that source's fixed
default, so only terms that both sources hold are compared one by one, and the
rest follows from how often each probability occurs in a source.

Defined results: null text, language and source count as empty strings.  Repeated
rows each count.  Sources without any kept term still take part, and a language
without kept terms has differences of 0.  An empty table gives no rows.  Only the
three named columns are read.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexiflow.llm.byte_bpe import slices, split_long
from lexiflow.operators._joins import sized_broadcast
from lexiflow.operators._pairs import meetings
from lexiflow.sources.workspace import write_table

#: Terms: runs of letters, which A-Z, a-z and anything beyond ASCII count as.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")

#: Documents of a language that a term must be found in, and the count every term starts with.
LEAST_DOCUMENTS = 30
SMOOTHING = 5
_SCALE = 1_000_000_000

#: Counts, and sums of pairs of sources, that a task gathers before it hands them on.
_GATHERED = 500_000
_PAIRS = 1_000_000


def collapse_copies(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """One row per language and distinct text: ``lang, text, held``, where ``held`` has the copies in each source.

    Copies are told by their SHA-256.  Each task hands on one copy of a text and
    one count per source, so a text that fills a third of the table doesn't meet
    in one task, and texts are shuffled once.
    """
    rows = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (text, "text"), (source, "source"))))
    rows = rows.withColumn("digest", F.unhex(F.sha2("text", 256)))
    copies = rows.groupBy("lang", "digest", "source").agg(F.count(F.lit(1)).alias("n"))
    held = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "n")).alias("held"))
    texts = rows.groupBy("lang", "digest").agg(F.any_value("text").alias("text"))
    return texts.join(held, ["lang", "digest"]).select("lang", "text", "held")


def count_terms(texts: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences, and documents with the term, copies included.  Terms may have several rows."""
    def rows(found):
        keys = [(lang, source, term, n, docs) for (lang, source), terms in found.items() for term, (n, docs) in terms.items()]
        columns = zip(*keys) if keys else [()] * 5
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, [pa.string()] * 3 + [pa.int64()] * 2)], ["lang", "source", "term", "n", "docs"])

    def run(batches):
        found, size = defaultdict(dict), 0
        for batch in slices(batches):
            for lang, text, held in zip(*(column.to_pylist() for column in batch.columns)):
                terms = Counter()
                for piece in split_long(text):
                    terms.update(TERM.findall(piece.encode().lower().decode()))
                for copies in held:
                    counts, times = found[lang, copies["source"]], copies["n"]
                    size -= len(counts)
                    for term, n in terms.items():
                        known = counts.get(term)
                        if known is None:
                            counts[term] = [n * times, times]
                        else:
                            known[0] += n * times
                            known[1] += times
                    size += len(counts)
                if size >= _GATHERED:
                    yield rows(found)
                    found, size = defaultdict(dict), 0
        yield rows(found)

    return texts.mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _probability(n: Column, total: Column, terms: Column) -> Column:
    """Billionths, exactly: decimals hold products beyond 64 bits."""
    wide = "decimal(38,0)"
    share = F.call_function("div", ((n + SMOOTHING).cast(wide) * F.lit(_SCALE).cast("decimal(10,0)")).cast(wide), (total + SMOOTHING * terms).cast(wide))
    return F.when(total + terms > 0, 1 + share).otherwise(0).cast("long")


def _shared_terms(entries: DataFrame) -> DataFrame:
    """``a, b, both``: over the terms both groups hold, how their true difference departs from those taken with defaults."""
    def run(batches):
        sums: dict[tuple[int, int], int] = {}

        def rows():
            keys = np.array(list(sums), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(list(sums.values()), pa.int64())], ["a", "b", "both"])

        for batch in slices(batches, 4096):
            held = batch.column(0)
            group, p, rest = (c.to_numpy() for c in held.flatten().flatten())
            sizes = np.diff(held.offsets.to_numpy())
            # Each entry meets those of its term, as many at a time as memory allows.
            for left, right in meetings(np.repeat(np.cumsum(sizes) - sizes, sizes), np.repeat(sizes, sizes)):
                left, right = (x[group[left] != group[right]] for x in (left, right))
                value = abs(p[left] - p[right]) - abs(p[left] - rest[right]) - abs(p[right] - rest[left]) + abs(rest[left] - rest[right])
                order = np.lexsort((group[right], group[left]))
                a, b, value = group[left][order], group[right][order], value[order]
                if len(a):
                    new = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
                    for key, total in zip(zip(a[new].tolist(), b[new].tolist()), np.add.reduceat(value, new).tolist()):
                        sums[key] = sums.get(key, 0) + total
                if len(sums) > _PAIRS:
                    yield rows()
                    sums.clear()
        yield rows()

    held = entries.groupBy("lang", "term").agg(F.collect_list(F.struct("group", "p", "rest")).alias("held")).where(F.size("held") > 1)
    return held.select("held").mapInArrow(run, "a long, b long, both long").groupBy("a", "b").agg(F.sum("both").alias("both"))


def _pairs(groups: DataFrame, entries: DataFrame) -> DataFrame:
    """The difference of every two sources of a language: ``lang, source, item, value``."""
    others = groups.select("lang", F.col("group").alias("other"), F.col("source").alias("item"), F.col("rest").alias("other_rest"), F.col("held").alias("other_held"))
    levels = entries.groupBy("lang", "group", "p").agg(F.count(F.lit(1)).alias("n"))
    # What a source's own terms add against the default of each other one.
    alone = (levels.join(sized_broadcast(others.select("lang", "other", "other_rest")), "lang").where("group != other")
             .groupBy("group", "other").agg(F.sum(F.col("n") * F.abs(F.col("p") - F.col("other_rest"))).alias("alone")))
    pairs = groups.join(sized_broadcast(others), "lang").where("group != other")
    for sums, a, b, name in ((_shared_terms(entries), "a", "b", "both"), (alone, "group", "other", "left"), (alone, "other", "group", "right")):
        sums = sums.select(F.col(a).alias("group"), F.col(b).alias("other"), F.col(sums.columns[2]).alias(name))
        pairs = pairs.join(sums, ["group", "other"], "left")
    neither = (F.col("terms") - F.col("held") - F.col("other_held")) * F.abs(F.col("rest") - F.col("other_rest"))
    return pairs.select("lang", "source", "item", (neither + sum(F.coalesce(F.col(c), F.lit(0)) for c in ("both", "left", "right"))).alias("value"))


def audit_sources(docs: DataFrame, folder: str, least_documents: int = LEAST_DOCUMENTS, top: int = 50,
                  text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    Part ``pair`` has the source's difference from each other source of its
    language, part ``term`` the ``top`` terms it uses more than the language
    does.  The greatest value has rank 1.  Tables are written below ``folder``.
    """
    def stored(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return docs.sparkSession.read.parquet(f"{folder}/{name}")

    counted = count_terms(collapse_copies(docs, text, lang, source)).groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    terms = stored(counted.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("all"), F.collect_list(F.struct("source", "n")).alias("sources"))
                   .where(F.col("docs") >= least_documents).drop("docs"), "terms")
    entries = terms.select("lang", "term", "all", F.inline("sources"))

    empty = F.lit("")
    groups = docs.select(F.coalesce(F.col(lang).cast("string"), empty).alias("lang"), F.coalesce(F.col(source).cast("string"), empty).alias("source")).distinct()
    sizes = entries.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("held"))
    languages = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("all").alias("lang_total"))
    zero = F.lit(0).cast("long")
    groups = groups.join(sizes, ["lang", "source"], "left").join(languages, "lang", "left").na.fill(0, ["total", "held", "terms", "lang_total"])
    groups = stored(groups.withColumns({"group": F.monotonically_increasing_id(), "rest": _probability(zero, F.col("total"), F.col("terms"))}), "groups")

    known = entries.join(sized_broadcast(groups), ["lang", "source"])
    entries = stored(known.select("lang", "source", "term", "group", "rest", _probability(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
                                  _probability(F.col("all"), F.col("lang_total"), F.col("terms")).alias("q")), "entries")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    rank = F.row_number().over(order).alias("rank")
    typical = entries.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"))
    pairs = _pairs(groups, entries).select("lang", "source", F.lit("pair").alias("part"), "item", "value")
    return pairs.select("*", rank).unionByName(typical.select("*", rank).where(F.col("rank") <= top))
