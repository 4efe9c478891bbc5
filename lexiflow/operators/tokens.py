"""Word-occurrence tables: tokenising and filtering.

A token table has one row per word occurrence (a bag: multiplicity counts),
with ``pos`` the 0-based position of the word in its text before filtering.
Word lists are joined as broadcast lookups, so filtering never shuffles the
tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexiflow.functions.text import extract_words, text_words
from lexiflow.operators._joins import sized_broadcast
from lexiflow.sources.schemas import TOKEN_ATTRIBUTES

MIN_WORD_LENGTH = 3


def tokenize(df: DataFrame, text_col: str = "lyrics", keep: list[str] | None = None,
             cleaned: bool = True) -> DataFrame:
    """One row per word of ``text_col``: ``keep`` columns, ``pos``, ``word``.

    With ``cleaned`` the column holds cleaned lyrics; otherwise it holds the
    delivered text, and the words (and positions) are those its cleaned form
    would give, found without writing the cleaned text out.  NULL or empty
    text yields no rows; numbers stay words.
    """
    keep = ["doc_id"] if keep is None else keep
    if cleaned:
        return df.select(*keep, F.posexplode(extract_words(text_col)).alias("pos", "word"))
    found = df.select(*keep, F.posexplode(text_words(text_col)).alias("pos", "_word"))
    return found.select(*keep, "pos", F.lower("_word").alias("word"))


def _word_list(words: DataFrame, col: str = "word") -> DataFrame:
    """The listed words, NULLs dropped.  Repeats stay: an anti join ignores them,
    and deduplicating a small list would cost a shuffle."""
    return words.select(F.col(col).alias("word")).where(F.col("word").isNotNull())


def drop_listed_words(tokens: DataFrame, words: DataFrame, col: str = "word") -> DataFrame:
    """Drop occurrences whose word equals a listed word exactly (no trimming)."""
    return tokens.join(sized_broadcast(_word_list(words, col)), "word", "left_anti")


def remove_stop_words(tokens: DataFrame, stop_words: DataFrame) -> DataFrame:
    """Drop occurrences of any word on any stop list; repeats in the lists change nothing."""
    return drop_listed_words(tokens, stop_words)


def drop_short_words(tokens: DataFrame, min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """Keep words of at least ``min_len`` characters."""
    return tokens.where(F.length("word") >= min_len)


def unwanted_words(stop_words: DataFrame, custom_words: DataFrame) -> DataFrame:
    """Both word lists as one lookup, marked for broadcast when its size allows."""
    return sized_broadcast(_word_list(stop_words).unionByName(_word_list(custom_words)))


def song_words(corpus: DataFrame, unwanted: DataFrame, keep: list[str], text_col: str = "text",
               min_len: int = MIN_WORD_LENGTH) -> DataFrame:
    """The distinct kept words of each song: ``keep`` columns and ``word``.

    Repeats go before the words become rows, so no shuffle is needed.
    """
    words = F.array_distinct(F.transform(text_words(text_col), F.lower))
    return drop_short_words(corpus.select(*keep, F.explode(words).alias("word")), min_len).join(unwanted, "word", "left_anti").select(*keep, "word")


def kept_tokens(corpus: DataFrame, stop_words: DataFrame, custom_words: DataFrame,
                min_len: int = MIN_WORD_LENGTH, attributes: list[str] | None = None,
                text_col: str = "lyrics", cleaned: bool = True,
                unwanted: DataFrame | None = None) -> DataFrame:
    """The tidy token table: stop words, custom words and short words removed.

    Both word lists go into one broadcast anti join, in the same stage as
    tokenising: no shuffle of the token rows.  ``text_col`` and ``cleaned``
    are as in :func:`tokenize`; ``unwanted`` passes a lookup already built by
    :func:`unwanted_words`, for callers that tokenise many batches.
    """
    attributes = TOKEN_ATTRIBUTES if attributes is None else attributes
    tokens = drop_short_words(tokenize(corpus, text_col, ["doc_id"] + attributes, cleaned), min_len)
    lookup = unwanted if unwanted is not None else unwanted_words(stop_words, custom_words)
    kept = tokens.join(lookup, "word", "left_anti")
    return kept.select("doc_id", "pos", "word", *attributes)
