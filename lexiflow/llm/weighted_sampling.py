"""Document fingerprints by consistent weighted sampling.

A document is a set of words weighted by how often they occur.  For each sample
and word, a hash of both draws two Gamma(2, 1) values r and c and a uniform b.
With weight w, the word's level is t = floor(ln w / r + b) and its rank
ln c - r (t - b + 1).  The word and level of least rank are the sample.  Two
documents agree on a sample with a probability equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Everything runs as column expressions.  The gamma values come from a grid of
quantiles, so that a word costs no logarithms per sample.

Defined results: null, empty and blank texts share one fingerprint, unlike that of
any text with words.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES = 64
#: Samples drawn at a time; divides the number of samples.
BLOCK = 8

#: Quantiles per exponential; their sums in pairs make up the gamma values.
_GRID = 128
_LOW_32 = (1 << 32) - 1


def _gamma_values(texts: DataFrame) -> DataFrame:
    exponential = lambda i: -F.log((i + 0.5) / _GRID)
    return texts.sparkSession.range(0, _GRID * _GRID, 1, 1).agg(F.sort_array(F.collect_list(
        exponential(F.floor(F.col("id") / _GRID)) + exponential(F.col("id") % _GRID))).alias("gamma"))


def fingerprints(texts: DataFrame, keys: list[str], text_column: str = "text", samples: int = SAMPLES) -> DataFrame:
    """``keys`` and ``samples`` (one 32-bit number per sample) for each row of ``texts``.

    ``keys`` must tell rows apart.  Texts that are already partitioned by one of
    them are not shuffled again.
    """
    values = _gamma_values(texts)
    gamma, log_gamma = values.scalar(), values.select(F.transform("gamma", lambda g: F.log(g))).scalar()
    words = F.split(F.coalesce(text_column, F.lit("")), r"\s+")
    words = F.when(F.array_contains(words, ""), F.filter(words, lambda w: w != "")).otherwise(words)
    weighted = (texts.select(*keys, F.explode_outer(words).alias("word"))
                .select(*keys, F.xxhash64("word").alias("term"))
                .groupBy(*keys, "term").agg(F.log(F.count(F.lit(1)).cast("double")).alias("log_weight")))

    def sample(i: int) -> Column:
        h = F.xxhash64("term", F.col("block") * BLOCK + i)
        r = F.get(gamma, h.bitwiseAND(_GRID * _GRID - 1).cast("int"))
        log_c = F.get(log_gamma, F.shiftrightunsigned(h, 14).bitwiseAND(_GRID * _GRID - 1).cast("int"))
        b = F.shiftrightunsigned(h, 28) / float(1 << 36)
        level = F.floor(F.col("log_weight") / r + b)
        rank = log_c - r * (level - b + 1)
        # The rank in the upper bits, so that the least number belongs to the least rank.
        return F.min(F.shiftleft(((rank + 1000) * (1 << 20)).cast("long"), 32).bitwiseOR(
            F.shiftrightunsigned(h, 32).bitwiseXOR(level).bitwiseAND(_LOW_32)))

    # All samples in one aggregate would make a method too long for the JIT compiler; blocks of a few keep it short.
    blocks = weighted.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(samples // BLOCK - 1))))
    least = blocks.groupBy(*keys, "block").agg(*(sample(i).alias(f"s{i}") for i in range(BLOCK)))
    own = F.struct("block", F.array(*(F.col(f"s{i}").bitwiseAND(_LOW_32) for i in range(BLOCK))).alias("s"))
    return least.groupBy(*keys).agg(F.sort_array(F.collect_list(own)).alias("blocks")).select(
        *keys, F.flatten("blocks.s").alias("samples"))


def likeness(a, b) -> Column:
    """The share of samples on which two fingerprints agree: an estimate of the documents' similarity."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("double"))
    return F.aggregate(same, F.lit(0.0), lambda total, x: total + x) / F.size(a)


def as_text(samples) -> Column:
    """A fingerprint as hexadecimal digits, eight per sample."""
    return F.lower(F.array_join(F.transform(samples, lambda s: F.lpad(F.hex(s), 8, "0")), ""))
