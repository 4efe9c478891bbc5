"""Declared schemas of the tables the jobs read and write.

Reading with a declared schema keeps a job's types stable however the files
were produced, and lets Spark skip schema inference over large inputs.
"""

from pyspark.sql import types as T


def _fields(*spec):
    return T.StructType([T.StructField(name, dtype, nullable) for name, dtype, nullable in spec])


#: Delivered song versions: one row per delivery, later rows may correct earlier ones.
SONGS = _fields(
    ("doc_id", T.LongType(), False),
    ("text", T.StringType(), True),
    ("song", T.StringType(), True),
    ("year", T.IntegerType(), True),
    ("album", T.StringType(), True),
    ("peak", T.IntegerType(), True),
    ("us_pop", T.StringType(), True),
    ("us_rnb", T.StringType(), True),
    ("added_at", T.TimestampType(), False),
)

SONG_COLUMNS = [f.name for f in SONGS.fields]

#: An already tokenised corpus of many sources: one row per word occurrence.
SOURCE_TOKENS = _fields(
    ("source", T.StringType(), False),
    ("genre", T.StringType(), False),
    ("document", T.StringType(), True),
    ("word", T.StringType(), True),
)

#: Sentiment lexicons: a word may carry several labels within one lexicon.
LEXICON = _fields(
    ("word", T.StringType(), False),
    ("sentiment", T.StringType(), True),
    ("lexicon", T.StringType(), False),
    ("score", T.IntegerType(), True),
)

#: Stop lists, several lists in one table.
STOP_WORDS = _fields(
    ("word", T.StringType(), False),
    ("lexicon", T.StringType(), False),
)

#: Corpus-specific words to drop, matched exactly.
CUSTOM_WORDS = _fields(("word", T.StringType(), False))

#: Listing of album-cover image files, as Spark's binaryFile source returns it.
COVER_FILES = _fields(
    ("path", T.StringType(), False),
    ("modification_time", T.TimestampType(), False),
    ("length", T.LongType(), False),
    ("content", T.BinaryType(), False),
)

#: The cleaned, bucketed corpus: one current row per song.
CORPUS = _fields(
    ("doc_id", T.LongType(), False),
    ("lyrics", T.StringType(), True),
    ("song", T.StringType(), True),
    ("year", T.IntegerType(), True),
    ("album", T.StringType(), True),
    ("peak", T.IntegerType(), True),
    ("us_pop", T.StringType(), True),
    ("us_rnb", T.StringType(), True),
    ("added_at", T.TimestampType(), False),
    ("decade", T.StringType(), True),
    ("chart_level", T.StringType(), False),
    ("charted", T.StringType(), False),
)

CORPUS_COLUMNS = [f.name for f in CORPUS.fields]

#: Song attributes carried on every kept token.
TOKEN_ATTRIBUTES = ["song", "year", "album", "peak", "us_pop", "us_rnb", "decade", "chart_level", "charted"]

#: The written tidy token table.
KEPT_TOKENS = ("doc_id BIGINT, pos INT, word STRING, song STRING, year INT, album STRING, peak INT, "
               "us_pop STRING, us_rnb STRING, decade STRING, chart_level STRING, charted STRING")

#: Raw lyrics exports, one stored CSV file per row.
RAW_LYRICS_CSV = _fields(
    ("file_name", T.StringType(), False),
    ("exported_at", T.TimestampType(), False),
    ("content", T.StringType(), False),
)

TABLES = {
    "raw_lyrics_csv": RAW_LYRICS_CSV,
    "songs": SONGS,
    "source_tokens": SOURCE_TOKENS,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
    "custom_words": CUSTOM_WORDS,
    "cover_files": COVER_FILES,
}
