"""Passages that an earlier document holds already, removed with suffix arrays.

A byte goes if a string of ``WINDOW`` bytes covers it that also starts in a
document with a smaller id.  No task can hold all suffixes, so equal strings are
brought together first:

1. **Pieces.**  The least hash of the short runs inside a window is its key, so
   equal windows have equal keys wherever they stand.  Neighbouring windows with
   one key form a piece.  Documents travel in blocks, and each block asks which
   of its keys other blocks hold too.  Pieces with other keys can't repeat.
2. **Suffix arrays.**  The remaining pieces of a range of keys form a shard.  Its
   suffix array is built by induced sorting (:func:`suffix_array`), and common
   prefixes in text order tell which neighbours in it begin with the same window.
   Each such group knows the smallest id that holds it.
3. **Removal.**  Each block hears which windows an earlier document holds, and
   cuts the bytes they cover.

Keys and pieces travel as packed rows, one per block and range at most, and never
more than there are keys.  A passage found in a third of all documents is one
piece per block.  Where it ends, though, each document goes on differently, and
all these pieces have one key.  Such crowded keys are divided: their windows
travel one by one, each to a range of its own choice, so no task gets them all.

Defined results: null texts are empty.  Texts shorter than a window stay whole.
Rows with the same id don't remove anything from each other, and a null id comes
after all others.  Only the id and the text column are read.  An empty table
gives no rows.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Length of a string that counts as repeated, and of the runs whose least hash is a window's key.
WINDOW = 50
_RUN = 24

#: Text bytes of a block, and windows hashed at a time.
BLOCK_BYTES = 4_000_000
_AT_ONCE = 1 << 18

#: A key with more different pieces than this in any block is divided.
CROWDED = 32

_ODD = 0x9E3779B97F4A7C15
_LAST = (1 << 63) - 1


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _keys(text: np.ndarray) -> np.ndarray:
    """The key of every window of ``text``: the least hash of the runs inside it."""
    power = lambda n: np.uint64(pow(_ODD, n, 1 << 64))
    hashes, by_width = text.astype(np.uint64) + np.uint64(1), {}
    for width in (1, 2, 4, 8):
        hashes = hashes[:-width] * power(width) + hashes[width:]
        by_width[2 * width] = hashes
    runs = by_width[16][: len(text) - _RUN + 1] * power(8) + by_width[8][16:]
    least = _mix(runs)
    for width in (1, 2, 4, 8):
        least = np.minimum(least[:-width], least[width:])
    rest = WINDOW - _RUN + 1 - 16
    return _mix(np.minimum(least[:-rest], least[rest:]))  # least values crowd near 0; ranges of keys must hold equal shares


def _cut_pieces(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and key of every piece; ``ends`` are the documents' ends."""
    crossing = np.zeros(len(text) + 1, np.int32)  # windows that would reach into the next document
    begins = np.r_[0, ends[:-1]]
    np.add.at(crossing, np.maximum(begins, ends - WINDOW + 1), 1)
    np.add.at(crossing, ends, -1)
    whole = np.cumsum(crossing[:-1], dtype=np.int32) == 0
    found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64))]
    for start in range(0, len(text) - WINDOW + 1, _AT_ONCE):
        keys = _keys(text[start : start + _AT_ONCE + WINDOW - 1])
        own = whole[start : start + len(keys)]
        new = np.flatnonzero(np.r_[True, (keys[1:] != keys[:-1]) | (own[1:] != own[:-1])])
        count = np.diff(np.r_[new, len(keys)])
        used = own[new]
        found.append((new[used] + start, count[used], keys[new[used]]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _pack(bits: np.ndarray) -> bytes:
    return np.packbits(bits).tobytes()


def _unpack(packed: bytes, count: int | None = None) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=count).astype(bool)


#: Answers to a block: which of its keys in a range others hold, which are divided, which windows an earlier id holds.
_ANSWER = "range long, block long, shared binary, divided binary, earlier binary"


class _Block:
    """The documents of one block, in order of their ids, and their pieces."""

    def __init__(self, rows: pa.Table, ranges: int):
        self.rows = rows.sort_by("order")
        texts = [t or b"" for t in self.rows["text"].to_pylist()]
        self.text = b"".join(texts)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.order = self.rows["order"].to_numpy()
        self.starts, self.counts, keys = _cut_pieces(np.frombuffer(self.text, np.uint8), self.ends)
        self.owners = np.searchsorted(self.ends, self.starts, "right")
        self.keys, first, self.key_of = np.unique(keys, return_index=True, return_inverse=True)
        last = np.zeros(len(self.keys), np.int64)
        last[self.key_of] = np.arange(len(keys))  # the last piece of each key wins
        self.several = self.owners[first] != self.owners[last]
        self.range_of = ((self.keys >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)

    def by_range(self):
        """Each range with a share of the block's keys, as slices of the sorted keys."""
        cuts = np.flatnonzero(np.r_[True, self.range_of[1:] != self.range_of[:-1], True]) if len(self.keys) else [0]
        return [(int(self.range_of[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:])]

    def crowded(self, limit: int) -> np.ndarray:
        """Which keys have more than ``limit`` different pieces here."""
        times = np.bincount(self.key_of, minlength=len(self.keys))
        chosen = np.flatnonzero(times[self.key_of] > limit)
        held: dict[int, set[bytes]] = {}
        for key, start, count in zip(*(x[chosen].tolist() for x in (self.key_of, self.starts, self.counts))):
            held.setdefault(key, set()).add(self.text[start : start + count + WINDOW - 1])
        found = np.zeros(len(self.keys), bool)
        found[[key for key, pieces in held.items() if len(pieces) > limit]] = True
        return found

    def repeated_pieces(self, answers: dict[int, tuple[bytes, bytes]], ranges: int):
        """What may repeat: distinct pieces by range, with the first document of each; where they stand; and what is settled.

        Windows of divided keys are pieces of their own, in ranges from ``ranges``
        on.  Settled are the windows of pieces that an earlier document of the
        block has whole.  The order is the same whenever a block is read, so
        answers need no names.
        """
        shared, divided = self.several.copy(), np.zeros(len(self.keys), bool)
        for number, part in self.by_range():
            elsewhere, divided[part] = (_unpack(bits, part.stop - part.start) for bits in answers[number])
            shared[part] |= elsewhere
        pieces: dict[int, dict[bytes, int]] = {}
        firsts: dict[bytes, int] = {}
        places, settled = [], []
        chosen = np.flatnonzero(shared[self.key_of])
        keys = self.key_of[chosen]
        for start, count, owner, number, divide in zip(*(x[chosen].tolist() for x in (self.starts, self.counts, self.owners)),
                                                       self.range_of[keys].tolist(), divided[keys].tolist()):
            piece = self.text[start : start + count + WINDOW - 1]
            if self.order[owner] > self.order[firsts.setdefault(piece, owner)]:
                settled.append((start, count))
                continue
            parts = [(number, piece, start, count)]
            if divide:
                windows = [piece[i : i + WINDOW] for i in range(count)]
                parts = [(ranges + (crc32(w) * ranges >> 32), w, start + i, 1) for i, w in enumerate(windows)]
            for home, part, at, n in parts:
                pieces.setdefault(home, {}).setdefault(part, owner)
                places.append((home, part, at, n, owner))
        return pieces, places, settled


def _ask(ranges: int, limit: int):
    """For each block: which keys it holds, and which of them are crowded, range by range."""
    def run(rows: pa.Table) -> pa.Table:
        block, number = _Block(rows, ranges), rows["block"][0].as_py()
        crowded = block.crowded(limit)
        found = [(r, number, (block.keys[part] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes(), _pack(crowded[part])) for r, part in block.by_range()]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, kinds)], ["range", "block", "keys", "crowded"])

    return run


def _answer(rows: pa.Table) -> pa.Table:
    """For one range: which of each block's keys another block holds too, and which are crowded anywhere.  Chance matches only cost time."""
    parts = [np.frombuffer(k, np.uint32) for k in rows["keys"].to_pylist()]
    _, same, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    divided = np.zeros(len(times), bool)
    divided[same[np.concatenate([_unpack(c, len(p)) for c, p in zip(rows["crowded"].to_pylist(), parts)])]] = True
    cuts = np.cumsum([len(p) for p in parts])[:-1]
    answers = [pa.array([_pack(s) for s in np.split(bits[same], cuts)], pa.binary()) for bits in (times > 1, divided)]
    return pa.table([rows["range"], rows["block"], *answers, pa.nulls(len(rows), pa.binary())], ["range", "block", "shared", "divided", "earlier"])


def _send(ranges: int):
    """For each block: its pieces that may repeat, each once, with the smallest id that holds it there."""
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        found = []
        if len(rows):
            block = _Block(rows, ranges)
            pieces, _, _ = block.repeated_pieces({a["range"]: (a["shared"], a["divided"]) for a in answers.to_pylist()}, ranges)
            found = [(r, rows["block"][0].as_py(), list(held), [int(block.order[o]) for o in held.values()]) for r, held in pieces.items()]
        kinds = (pa.int64(), pa.int64(), pa.list_(pa.binary()), pa.list_(pa.int64()))
        return pa.table([pa.array(c, t) for c, t in zip(list(zip(*found)) or [()] * 4, kinds)], ["range", "block", "pieces", "ids"])

    return run


def _induce(text: np.ndarray, smaller: np.ndarray, leftmost: np.ndarray) -> np.ndarray:
    """All suffixes in order, induced from the leftmost-smaller ones in the order given.

    Larger suffixes follow from those already placed before them, smaller ones
    then from those behind them.  All suffixes with one first letter are placed
    at a time.
    """
    letters = int(text.max()) + 1
    cuts = np.searchsorted(text[leftmost], np.arange(letters + 1))
    seeds = [leftmost[a:b] for a, b in zip(cuts, cuts[1:])]

    def sweep(order, kind, others):
        waiting: list[list[np.ndarray]] = [[] for _ in range(letters)]
        placed = [np.zeros(0, np.int32)] * letters
        for letter in order:
            waves = [np.concatenate(waiting[letter])] if waiting[letter] else []
            while waves and len(waves[-1]):
                before = waves[-1] - 1
                before = before[before >= 0]
                waves.append(before[(text[before] == letter) & (smaller[before] == kind)])
            placed[letter] = np.concatenate(waves) if waves else placed[letter]
            before = np.concatenate([placed[letter], others[letter]]) - 1
            before = before[before >= 0]
            before = before[(smaller[before] == kind) & (text[before] != letter)]
            first = text[before]
            by_letter = np.argsort(first, kind="stable")
            first, before = first[by_letter], before[by_letter]
            new = np.flatnonzero(np.r_[True, first[1:] != first[:-1], True]) if len(first) else [0]
            for a, b in zip(new, new[1:]):
                waiting[first[a]].append(before[a:b])
        return placed

    larger = sweep(range(letters), False, seeds)
    behind = sweep(range(letters - 1, -1, -1), True, [x[::-1] for x in larger])
    behind[0] = np.array([len(text) - 1], np.int32)  # the end mark precedes all
    return np.concatenate([x for a, b in zip(larger, behind) for x in (a, b[::-1])])


def _refine(rank: np.ndarray, tied: np.ndarray, step: int) -> None:
    """Order the ``tied`` places of a string of names by the names ``step`` further on, then recursively by twice that."""
    if not len(tied):
        return
    following = np.append(rank, np.full(step, -1))[tied + step]
    pairs = rank[tied] * (len(rank) + 1) + following + 1
    order = np.argsort(pairs)
    tied, pairs = tied[order], pairs[order]
    at, old = np.arange(len(tied)), rank[tied]
    begins = np.r_[True, pairs[1:] != pairs[:-1]]
    group = np.maximum.accumulate(np.where(np.r_[True, old[1:] != old[:-1]], at, 0))
    rank[tied] = old + np.maximum.accumulate(np.where(begins, at, 0)) - group
    _refine(rank, tied[~(begins & np.r_[begins[1:], True])], 2 * step)


def _order_names(names: np.ndarray) -> np.ndarray:
    """The order of the suffixes of a string of names.  A place whose name is the only one of its kind is settled at once."""
    counts = np.bincount(names)
    rank = (np.cumsum(counts) - counts)[names]
    _refine(rank, np.flatnonzero(counts[names] > 1), 1)
    order = np.empty(len(names), np.int64)
    order[rank] = np.arange(len(names))
    return order


def suffix_array(text: np.ndarray) -> np.ndarray:
    """The starts of all suffixes of ``text`` in order, by induced sorting.  ``text`` ends with its only 0.

    A suffix is smaller if it precedes the one after it, and leftmost if the one
    before it isn't.  The strings between leftmost smaller suffixes are sorted
    and named, their names sorted recursively, and the rest is induced.
    """
    runs = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
    # 32-bit positions: a shard is far below 2 GB.
    rising = np.r_[text[runs[1:]] > text[runs[:-1]], True]
    smaller = np.repeat(rising, np.diff(np.r_[runs, len(text)]))
    leftmost = np.flatnonzero(smaller & np.r_[False, ~smaller[:-1]]).astype(np.int32)
    if len(leftmost) < 2:
        return _induce(text, smaller, leftmost)
    rough = _induce(text, smaller, leftmost[np.argsort(text[leftmost], kind="stable")])
    number = np.full(len(text), -1, np.int32)
    number[leftmost] = np.arange(len(leftmost))
    sorted_strings = number[rough]
    sorted_strings = sorted_strings[sorted_strings >= 0]
    del rough, number
    upto = np.r_[leftmost[1:], leftmost[-1:]]
    a, b = sorted_strings[:-1], sorted_strings[1:]
    length = upto - leftmost
    differs = length[a] != length[b]
    open_pairs, offset = np.flatnonzero(~differs), 0
    while len(open_pairs):  # compare neighbours letter by letter, up to the next leftmost suffix
        left, right = a[open_pairs], b[open_pairs]
        unequal = text[leftmost[left] + offset] != text[leftmost[right] + offset]
        differs[open_pairs[unequal]] = True
        open_pairs = open_pairs[~unequal & (offset < length[left])]
        offset += 1
    names = np.zeros(len(leftmost), np.int64)
    names[sorted_strings] = np.r_[0, np.cumsum(differs)]
    return _induce(text, smaller, leftmost[_order_names(names)])


def _first_holders(pieces: dict[bytes, int]) -> np.ndarray:
    """For every window of the distinct ``pieces``, in order, the smallest id of a piece that holds it."""
    sizes = np.array([len(p) for p in pieces], np.int64)
    raw = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8)
    begins = np.cumsum(sizes + 1) - sizes - 1
    text = raw.astype(np.uint16) + np.uint16(2)
    text[begins + sizes] = 1
    text = np.r_[text, np.uint16(0)]
    counts = sizes - WINDOW + 1
    windows = (np.repeat(begins - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())).astype(np.int32)
    ids = np.full(len(text), _LAST)
    ids[windows] = np.repeat(np.array(list(pieces.values()), np.int64), counts)
    valid = np.zeros(len(text), bool)
    valid[windows] = True

    order = suffix_array(text)
    order = order[valid[order]]
    # Common prefixes, in text order: eight bytes at a time, as far as a window reaches.
    eight = np.lib.stride_tricks.sliding_window_view(np.r_[raw, np.zeros(8, np.uint8)], 8)
    words = np.ascontiguousarray(eight).view(np.uint64)[:, 0]
    previous = np.full(len(text), -1, np.int32)
    previous[order[1:]] = order[:-1]
    at = windows[previous[windows] >= 0]
    for offset in (*range(0, WINDOW - 8, 8), WINDOW - 8):
        at = at[words[at + offset] == words[previous[at] + offset]]
    same = np.zeros(len(text), bool)
    same[at] = True
    starts = np.flatnonzero(~same[order])
    first = np.empty(len(text), np.int64)
    first[order] = np.repeat(np.minimum.reduceat(ids[order], starts), np.diff(np.r_[starts, len(order)]))
    return first[windows]


def _find_earlier(ranges: int):
    """For one range: which windows of each block's pieces a smaller id holds."""
    def run(rows: pa.Table) -> pa.Table:
        distinct: dict[bytes, int] = {}
        sent = list(zip(rows["pieces"].to_pylist(), rows["ids"].to_pylist()))
        for pieces, ids in sent:
            for piece, i in zip(pieces, ids):
                if i < distinct.get(piece, _LAST + 1):
                    distinct[piece] = i
        if rows["range"][0].as_py() >= ranges:  # single windows: those of one block only repeat nowhere else
            holders = Counter(piece for pieces, _ in sent for piece in pieces)
            distinct = {piece: i for piece, i in distinct.items() if holders[piece] > 1}
        # The last entry stands for the pieces left out: one window that no other document holds.
        first = np.append(_first_holders(distinct) if distinct else np.zeros(0, np.int64), _LAST)
        counts = np.array([*(len(p) - WINDOW + 1 for p in distinct), 1])
        starts, number = np.cumsum(counts) - counts, dict(zip(distinct, range(len(distinct))))

        def held_earlier(pieces: list[bytes], ids: list[int]) -> bytes:
            asked = np.array([number.get(p, len(distinct)) for p in pieces])
            sizes = counts[asked]
            windows = np.repeat(starts[asked] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            return _pack(first[windows] < np.repeat(np.array(ids, np.int64), sizes))

        earlier = [held_earlier(*one) for one in sent]
        nothing = pa.nulls(len(rows), pa.binary())
        return pa.table([rows["range"], rows["block"], nothing, nothing, pa.array(earlier, pa.binary())], ["range", "block", "shared", "divided", "earlier"])

    return run


def _remove(ranges: int, id_column: str):
    """For each block: its documents without the windows that an earlier document holds."""
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(rows, ranges)
        known = answers.to_pylist()
        pieces, places, settled = block.repeated_pieces({a["range"]: (a["shared"], a["divided"]) for a in known if a["shared"] is not None}, ranges)
        bits = {a["range"]: _unpack(a["earlier"]) for a in known if a["earlier"] is not None}
        at = {r: dict(zip(held, np.cumsum([0, *(len(p) - WINDOW + 1 for p in held)]).tolist())) for r, held in pieces.items()}
        repeated = np.zeros(len(block.text), bool)
        for start, count in settled:
            repeated[start : start + count] = True
        for number, piece, start, count, owner in places:
            if block.order[owner] > block.order[pieces[number][piece]]:
                repeated[start : start + count] = True
            else:
                repeated[start : start + count] = bits[number][at[number][piece] : at[number][piece] + count]
        covering = np.cumsum(repeated, dtype=np.int32)
        covering[WINDOW:] -= covering[:-WINDOW].copy()
        gone = covering > 0
        text, sizes, removed, spans, kept = np.frombuffer(block.text, np.uint8), [], [], [], []
        for start, end in zip(np.r_[0, block.ends[:-1]], block.ends):
            own = gone[start:end]
            sizes.append(end - start)
            removed.append(np.count_nonzero(own))
            spans.append(np.count_nonzero(own[1:] & ~own[:-1]) + int(end > start and own[0]))
            kept.append(text[start:end][~own].tobytes() if removed[-1] else text[start:end].tobytes())
        return pa.table([block.rows["id"], *(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                        [id_column, "n_bytes", "n_removed", "n_spans", "kept"])

    return run


def remove_repeated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", crowded: int = CROWDED) -> DataFrame:
    """Every document without the passages an earlier one holds: the id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept``.

    ``kept`` has the remaining bytes, which may cut a character in two.  Ids are
    whole numbers.  The texts are shuffled once and read three times from there.
    ``crowded`` decides only how the work is dealt out, not what is removed.
    """
    size = docs.agg(F.sum(F.octet_length(F.col(text_column)).cast("long"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    ranges = 2 * blocks  # their suffix arrays fit into a core's cache
    place = F.coalesce(F.col(id_column).cast("long"), F.lit(_LAST))
    rows = docs.select(F.col(id_column).alias("id"), place.alias("order"), F.col(text_column).cast("string").cast("binary").alias("text"),
                       F.pmod(F.xxhash64(id_column), F.lit(blocks)).alias("block")).repartition(blocks, "block")
    asked = rows.groupBy("block").applyInArrow(_ask(ranges, crowded), "range long, block long, keys binary, crowded binary")
    answers = asked.groupBy("range").applyInArrow(_answer, _ANSWER)
    sent = rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(_send(ranges), "range long, block long, pieces array<binary>, ids array<long>")
    earlier = sent.groupBy("range").applyInArrow(_find_earlier(ranges), _ANSWER)
    kind = dict(docs.dtypes)[id_column]
    return rows.groupBy("block").cogroup(answers.unionByName(earlier).groupBy("block")).applyInArrow(
        _remove(ranges, id_column), f"`{id_column}` {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
