"""Column -> Column expressions.  All are built-in Spark SQL functions, so they
run inside whole-stage code generation with no Python on the executors."""

from lexiflow.functions.buckets import chart_level, charted, decade, release_label
from lexiflow.functions.text import (
    CONTRACTIONS,
    RAW_WORD_PATTERN,
    WORD_PATTERN,
    clean_text,
    expand_contractions,
    extract_words,
    strip_special_chars,
    text_words,
)

__all__ = [
    "CONTRACTIONS", "RAW_WORD_PATTERN", "WORD_PATTERN", "chart_level", "charted", "clean_text", "decade",
    "expand_contractions", "extract_words", "release_label",
    "strip_special_chars", "text_words",
]
