"""Language identification with error-correcting output codes.

Every language has a codeword.  One binary classifier per bit, built from byte
n-gram counts, predicts that bit for a text.  Decoding sums each language's
loss over the bits, weighted by how well a bit tells its two sides apart, and
takes the language of least loss.  A text whose two best languages lie closer
than ``margin`` is flagged as ambiguous.

Defined results: a null text, or one without a letter, is ``und`` with score 0,
and so is every text when nothing was labelled.  With one labelled language,
every text with a letter gets it.  Very long texts are scored whole, in blocks.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.byte_bpe import slices, with_column

UNKNOWN = "und"
FEATURES = 1 << 16
ORDERS = (3, 4)
BLOCK_BYTES = 1 << 18
RANDOM_BITS = 48

#: n-grams up to which more text makes a prediction surer.
EVIDENCE = 64

#: ASCII letters in lower case, other ASCII characters as spaces, all other bytes as they are.
_LETTERS = bytes(ord(chr(b).lower()) if chr(b).isalpha() and b < 128 else b if b >= 128 else 32 for b in range(256))


def features(text: str):
    """Hashed byte n-grams of a text, block by block; runs of non-letters are skipped."""
    data = b" " + text.encode("utf-8", "replace").translate(_LETTERS) + b" "
    for start in range(0, max(1, len(data) - 2), BLOCK_BYTES):
        b = np.frombuffer(data, np.uint8, min(BLOCK_BYTES + 3, len(data) - start), start).astype(np.uint32)
        for n in ORDERS:
            if len(b) >= n:
                code = b[: len(b) - n + 1].copy()
                for i in range(1, n):
                    code = (code << np.uint32(8)) | b[i : len(b) - n + 1 + i]
                blank = (b[: len(code)] == 32) & (b[1 : len(code) + 1] == 32)
                yield ((code[~blank] * np.uint32(2654435761 + 2 * n)) >> np.uint32(16)).astype(np.int64)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language: every way to split few languages in two, random splits for many."""
    if languages <= 5:
        bits = [(1, *rest) for rest in product((1, -1), repeat=languages - 1)][1:]
        return np.array(bits, np.float32).reshape(-1, languages).T
    rng = np.random.default_rng(languages)
    tries = [np.where(rng.random((languages, RANDOM_BITS)) < 0.5, -1, 1).astype(np.float32) for _ in range(50)]
    apart = lambda c: -np.max((c @ c.T)[~np.eye(languages, dtype=bool)])
    return max((c for c in tries if (abs(c.sum(0)) < languages).all()), key=apart)


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weights: np.ndarray

    def predict(self, text: str | None, margin: float) -> tuple[str, float, bool]:
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        if len(self.languages) == 1:
            return self.languages[0], 1.0, False
        total, n = np.zeros(self.weights.shape[1]), 0
        for f in features(text):
            total += self.weights[f].sum(0, dtype=np.float64)
            n += len(f)
        evidence = total / max(1, n) * min(n, EVIDENCE)
        loss = np.logaddexp(0, -self.codes * evidence) @ self.bit_weights
        likely = np.exp(loss.min() - loss)
        likely /= likely.sum()
        best, second = np.argsort(loss, kind="stable")[:2]
        return self.languages[best], float(likely[best]), bool(loss[second] - loss[best] < margin)


def fit(labelled: DataFrame, sample_rows: int = 20_000, text_column: str = "text", label_column: str = "lang") -> LanguageModel:
    """Fit on about ``sample_rows`` labelled rows at most per language, chosen by a hash of their text.

    The driver gets n-gram counts, at most ``FEATURES`` per language.
    """
    rows = labelled.where(F.col(label_column).isNotNull() & F.col(text_column).isNotNull()).select(
        F.col(label_column).alias("label"), F.col(text_column).alias("text"))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((0, 0)), np.zeros((FEATURES, 0)), np.zeros(0))
    share = F.create_map(*(F.lit(x) for label, n in sizes.items() for x in (label, min(1.0, sample_rows / n))))
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000)

    def count(batches):
        counts: dict[str, np.ndarray] = {}
        for batch in slices(batches):
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = counts.setdefault(label, np.zeros(FEATURES, np.int64))
                for f in features(text):
                    own += np.bincount(f, minlength=FEATURES)
        for label, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([label] * len(at)), pa.array(at), pa.array(own[at])], ["label", "feature", "n"])

    found = (chosen.mapInArrow(count, "label string, feature long, n long")
             .groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas())
    profile = np.full((len(languages), FEATURES), 0.1)
    profile[found["label"].map(languages.index).to_numpy(np.int64), found["feature"].to_numpy(np.int64)] += found["n"].to_numpy(np.float64)
    profile /= profile.sum(1, keepdims=True)
    codes = codewords(len(languages))
    side = lambda sign: np.stack([profile[codes[:, b] == sign].mean(0) for b in range(codes.shape[1])], 1) if codes.size else np.zeros((FEATURES, 0))
    weights = np.log(side(1)) - np.log(side(-1))
    apart = np.clip((codes * (profile @ weights)).min(0), 0.01, None) if codes.size else np.zeros(0)
    return LanguageModel(languages, codes, weights.astype(np.float32), apart / apart.sum() if apart.size else apart)


def identify(docs: DataFrame, model: LanguageModel, text_column: str = "text", margin: float = 0.2) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1) and ``ambiguous``; only the text is looked at."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    added = {"lang_pred": T.StringType(), "score": T.DoubleType(), "ambiguous": T.BooleanType()}
    schema = T.StructType([f for f in docs.schema.fields if f.name not in added] + [T.StructField(*x) for x in added.items()])

    def run(batches):
        for batch in slices(batches):
            found = [shared.value.predict(text, margin) for text in batch.column(text_column).to_pylist()]
            for i, (name, kind) in enumerate(zip(added, (pa.string(), pa.float64(), pa.bool_()))):
                batch = with_column(batch, name, pa.array([x[i] for x in found], kind))
            yield batch

    return docs.mapInArrow(run, schema)


def held_out(id_column: str = "doc_id") -> Column:
    """True for the third of all documents that fitting leaves out."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 3 == 1, F.lit(False))
