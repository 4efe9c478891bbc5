"""Small hand-made tables with known answers.

All rows are invented for the tests: lyrics, titles, lexicon entries and
token tables are made up to exercise each rule (contractions, curly
apostrophes, non-ASCII letters, NULL and empty text, bucket edges, pooled
titles, words with several labels).
"""

import datetime as dt

from lexiflow.sources import schemas

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)

# doc_id, text, song, year, peak
SONG_ROWS = [
    (1, "I won't cry, I can't cry. Happy happy love!", "Alpha", 1979, 1),
    (2, "Won't you dance?\nC'mon baby, it's a rough, dark night", "Beta", 1980, 10),
    (3, "Sexy café, sexy tin radio [Chorus] 3121 1999", "1999", 1989, 11),
    (4, "We're ecstatic; they've lost, she'd love \"gold\"", "Gamma", 1999, 100),
    (5, "Dark love, dark rain", "Gamma", 1990, 101),
    (6, "I'm sad, you'll cry, DON'T go", "Delta", None, None),
    (7, "Unisex gold isn’t happy", "Epsilon", 2016, 0),
    (8, "", "Blank", 2000, None),
    (9, None, "Missing", 2015, 50),
    (10, "Love ain't rough", "Zeta", 2010, None),
]

KEPT_WORDS = {
    1: "cry cry happy happy love",
    2: "dance amon rough dark night",
    3: "sexy caf sexy tin radio 1999",
    4: "ecstatic lost love gold",
    5: "dark love dark rain",
    6: "sad cry don",
    7: "unisex gold isn happy",
    10: "love rough",
}

STOP_WORDS = ["will", "not", "not", "can", "you", "are", "they", "have", "she", "would"]
CUSTOM_WORDS = ["baby", "chorus", "3121", " tin "]

LEXICON_ROWS = (
    [(w, "positive", "bing", None) for w in ("happy", "love", "ecstatic", "sexy", "gold")]
    + [(w, "negative", "bing", None) for w in ("cry", "rough", "dark", "lost", "sad")]
    + [("happy", s, "nrc", None) for s in ("joy", "positive", "trust")]
    + [("love", s, "nrc", None) for s in ("joy", "positive")]
    + [("cry", s, "nrc", None) for s in ("negative", "sadness")]
    + [("dark", "sadness", "nrc", None), ("storm", "anger", "nrc", None)]
    + [("happy", None, "AFINN", 3), ("rain", None, "AFINN", 0), ("sad", None, "AFINN", -2)]
    + [("lost", "negative", "loughran", None)]
)

# source, genre, document, word, repeats
SOURCE_TOKEN_ROWS = [
    ("singer", "pop", "1999", "party", 4), ("singer", "pop", "1999", "dance", 2),
    ("singer", "funk", "d2", "party", 1), ("singer", "funk", "d2", "dance", 1),
    ("glaciers", "science", "d3", "ice", 3), ("glaciers", "science", "d3", "rough", 1),
    ("glaciers", "science", "d4", "ice", 3), ("glaciers", "science", "d4", "rough", 3),
    ("manual", "tech", "d5", "model", 3), ("manual", "tech", "d5", "data", 2),
    ("manual", "tech", "d6", "model", 3), ("manual", "tech", "d6", "data", 2),
]


def songs(spark, rows=SONG_ROWS, added_at=T0):
    data = [(d, t, s, y, "Album", p, "NA", " 5", added_at) for d, t, s, y, p in rows]
    return spark.createDataFrame(data, schemas.SONGS)


def stop_words(spark):
    return spark.createDataFrame([(w, f"list{i % 2}") for i, w in enumerate(STOP_WORDS)], schemas.STOP_WORDS)


def custom_words(spark):
    return spark.createDataFrame([(w,) for w in CUSTOM_WORDS], schemas.CUSTOM_WORDS)


def lexicon(spark):
    return spark.createDataFrame(LEXICON_ROWS, schemas.LEXICON)


def source_tokens(spark):
    rows = [(s, g, d, w) for s, g, d, w, k in SOURCE_TOKEN_ROWS for _ in range(k)]
    return spark.createDataFrame(rows, schemas.SOURCE_TOKENS)


def write_tables(spark, folder, **tables):
    """Write DataFrames as ``<folder>/<name>.parquet`` so the jobs can read them."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
