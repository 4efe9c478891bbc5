"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

Long texts are split at safe boundaries first: before a space or line break
that follows a letter, digit or underscore.  The split pattern always ends a
match there, so the pieces' ids, joined, equal the ids of the whole text while
no call works on more than one piece.  Decoding joins the tokens' raw bytes and
never passes through text, so ids that cut a character in two decode as well.

Defined results: null and empty texts give no ids and no bytes; strings that
look like special tokens are ordinary text.  An existing column with the name
of an added one is replaced; other columns are carried along.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: How texts are split before merging, as published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters a piece of a long text has at least.
PIECE_CHARS = 1 << 16

#: Rows handled at a time inside a task.
SLICE_ROWS = 256

_SAFE = re.compile(r"(?<=\w)(?=[ \n])")


def _byte_of_character() -> dict[str, int]:
    """The printable character that byte-level vocabularies in JSON write for each byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _ranks_in_json(path: str) -> dict[bytes, int]:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    special = {t["content"] for t in spec["added_tokens"]}
    del spec["model"]["merges"]  # the largest part, and the ranks already tell them
    byte = _byte_of_character()
    return {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}


def _ranks_in_lines(path: str) -> dict[bytes, int]:
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


@lru_cache(maxsize=4)
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a ``.tiktoken`` rank file, or of a byte-level BPE ``.json`` whose ids follow its merges.

    Loaded once per Python process from a path every executor can open.
    """
    ranks = _ranks_in_json(path) if path.endswith(".json") else _ranks_in_lines(path)
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@lru_cache(maxsize=4)
def token_bytes(path: str) -> pa.Array:
    """The raw bytes of every id, in order of the ids; null where an id is not used."""
    encoding = load_encoding(path)
    used = {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}
    return pa.array([used.get(i) for i in range(encoding.n_vocab)], pa.binary())


def split_long(text: str, piece_chars: int = PIECE_CHARS) -> Iterator[str]:
    """``text`` in pieces of at least ``piece_chars`` characters, cut at safe boundaries only."""
    start = 0
    while len(text) - start > piece_chars:
        cut = _SAFE.search(text, start + piece_chars)
        if cut is None:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode(text: str | None, encoding: tiktoken.Encoding, piece_chars: int = PIECE_CHARS) -> np.ndarray:
    """The ids of one text as an array of unsigned 32-bit numbers."""
    if not text:
        return np.zeros(0, np.uint32)
    ids = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in split_long(text, piece_chars)]
    return np.concatenate(ids).astype(np.uint32, copy=False)


def slices(batches, rows: int = SLICE_ROWS):
    """Arrow batches cut into runs of at most ``rows`` rows, so that outputs stay small.

    Memory of finished batches goes back to the system, since workers outlive their tasks.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def with_column(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    names = [n for n in batch.schema.names if n != name]
    return pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), values], [*names, name])


def _schema(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode_texts(docs: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "ids") -> DataFrame:
    """``docs`` with the ids of each whole text as an ``array<int>`` column."""
    def run(batches):
        encoding = load_encoding(ranks_path)
        for batch in slices(batches):
            ids = [encode(text, encoding) for text in batch.column(text_column).to_pylist()]
            offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            flat = np.concatenate(ids).astype(np.int32)
            yield with_column(batch, ids_column, pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)))

    return docs.mapInArrow(run, _schema(docs, ids_column, T.ArrayType(T.IntegerType())))


def decode_ids(tokens: DataFrame, ranks_path: str, ids_column: str = "ids", bytes_column: str = "decoded") -> DataFrame:
    """``tokens`` with the raw bytes of each id list as a ``binary`` column (null ids: empty)."""
    def run(batches):
        tokens = token_bytes(ranks_path)
        for batch in slices(batches):
            ids = batch.column(ids_column)
            found = tokens.take(ids.flatten())
            if found.null_count:
                raise KeyError("an id is not in the vocabulary")
            ends = np.cumsum(pc.fill_null(pc.list_value_length(ids), 0).to_numpy(), dtype=np.int32)
            texts = pa.ListArray.from_arrays(pa.array(np.r_[np.int32(0), ends]), found)
            yield with_column(batch, bytes_column, pc.binary_join(texts, b""))

    return tokens.mapInArrow(run, _schema(tokens, bytes_column, T.BinaryType()))
