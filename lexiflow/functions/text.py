"""Lyrics cleaning.

Cleaning is three steps in a fixed order: spell out contractions, turn every
character that is not an ASCII letter or digit into a space, then lower-case.
It is ASCII-only by design: a non-ASCII letter splits a word (``café`` becomes
``caf``), and only the straight apostrophe (U+0027) marks a contraction.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiflow.functions._col import as_col

#: Contraction replacements, applied in this order, case-sensitive, to every
#: occurrence and without word boundaries ("won't" must precede "n't").
CONTRACTIONS = (
    ("won't", "will not"),
    ("can't", "can not"),
    ("n't", " not"),
    ("'ll", " will"),
    ("'re", " are"),
    ("'ve", " have"),
    ("'m", " am"),
    ("'d", " would"),
    ("'s", ""),
)

#: A character that cleaning replaces by one space (Java regex, per code point).
SPECIAL_CHAR = "[^a-zA-Z0-9]"

#: A word of cleaned text: a maximal run of lower-case ASCII letters and digits.
WORD_PATTERN = "[a-z0-9]+"

#: A word of uncleaned text, before lower-casing: a maximal run of ASCII letters and digits.
RAW_WORD_PATTERN = "[A-Za-z0-9]+"


def expand_contractions(text) -> Column:
    """Apply the ordered :data:`CONTRACTIONS` replacements; NULL stays NULL."""
    out = as_col(text)
    for old, new in CONTRACTIONS:
        out = F.replace(out, F.lit(old), F.lit(new))
    return out


def strip_special_chars(text) -> Column:
    """Replace each code point outside A-Z, a-z, 0-9 by one space; runs are kept."""
    return F.regexp_replace(as_col(text), SPECIAL_CHAR, " ")


def clean_text(text) -> Column:
    """Contractions, then special characters, then lower case."""
    return F.lower(strip_special_chars(expand_contractions(text)))


def extract_words(cleaned) -> Column:
    """The words of cleaned text as an array (empty for empty text, NULL for NULL)."""
    return F.regexp_extract_all(as_col(cleaned), F.lit(WORD_PATTERN), 0)


def text_words(text) -> Column:
    """The words cleaning would leave in raw ``text``, in order, not yet lower-cased.

    Cleaning turns every character other than an ASCII letter or digit into a
    space, so the words of the cleaned text are exactly the runs of ASCII
    letters and digits in the contraction-expanded text.  Finding them there
    and lower-casing each word skips two rewrites of the whole text.
    """
    return F.regexp_extract_all(expand_contractions(text), F.lit(RAW_WORD_PATTERN), 0)
