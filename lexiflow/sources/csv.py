"""CSV exchange of the cleaned corpus and of tokenised tables.

Writing produces a folder of part files (one per partition, written in
parallel) with a header row.  Fields holding commas, quotes or line breaks are
quoted with doubled inner quotes, and NULL is written as ``NA``.  Reading uses
a declared schema and a multi-line parser, so quoted line breaks survive the
round trip; the string ``NA`` reads back as NULL.
"""

from __future__ import annotations

import csv
import io
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.sources import schemas

#: Microsecond timestamps with an explicit UTC offset, so a round trip is exact.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "NA",
    "timestampFormat": TIMESTAMP_FORMAT,
    # Spark trims values on write by default; lyrics keep their edge spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_corpus_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as a CSV folder with a header row and ``NA`` for NULL."""
    (df.write.mode(mode)
       .options(**_COMMON, quoteAll="false", emptyValue='""', lineSep="\n")
       .csv(path))


def read_corpus_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.CORPUS) -> DataFrame:
    """Read a corpus CSV folder with a declared schema (quoted newlines kept)."""
    return (spark.read.schema(schema)
            .options(**_COMMON, multiLine="true", mode="FAILFAST", emptyValue="")
            .csv(path))


def read_token_csv(spark: SparkSession, path: str, schema: T.StructType = schemas.SOURCE_TOKENS,
                   line_breaks: bool = True) -> DataFrame:
    """Read a tokenised CSV table; every value stays as written, but for ``NA``, which is NULL.

    Without ``line_breaks`` inside fields, large files are split among tasks.
    """
    return (spark.read.schema(schema)
            .options(**_COMMON, multiLine=str(line_breaks).lower(), mode="FAILFAST", emptyValue="")
            .csv(path))


def syntactic_name(name: str) -> str:
    """A header made usable as a column name the way lyrics exports are usually read.

    Each character other than a letter, digit, dot or underscore becomes a
    dot (``US R&B`` -> ``US.R.B``); a name that is empty or starts with a
    digit, dot-digit or underscore gets an ``X`` in front.
    """
    out = re.sub(r"[^A-Za-z0-9._]", ".", name)
    if out == "" or re.match(r"^(\d|\.\d|_)", out):
        out = "X" + out
    return out


def read_raw_lyrics_csv(spark: SparkSession, path: str) -> DataFrame:
    """A raw lyrics export: header row, quoted line breaks and doubled quotes, ``NA`` as missing.

    Every value is read as a string - no schema inference pass over the
    files - and the headers are made syntactic (:func:`syntactic_name`).
    :func:`select_corpus` casts the columns it keeps.  Quoted line breaks need
    the multi-line parser, so each file is read by one task; large exports
    should arrive as many files.
    """
    raw = (spark.read.options(header="true", multiLine="true", quote='"', escape='"', nullValue="NA",
                              mode="FAILFAST")
           .csv(path))
    renamed = raw.toDF(*[syntactic_name(c) for c in raw.columns])
    return renamed.select("*", F.col("_metadata.file_modification_time").alias("_loaded_at"))


#: Raw export column -> song table column, for the columns the corpus keeps.
RAW_LYRICS_COLUMNS = {
    "text": "text",
    "song": "song",
    "year": "year",
    "album": "album",
    "peak": "peak",
    "US.Pop": "us_pop",
    "US.R.B": "us_rnb",
}


def select_corpus(raw: DataFrame, mapping: dict[str, str] | None = None) -> DataFrame:
    """Raw export rows as song deliveries: the kept columns renamed and typed, one row each.

    Every row is kept as its own song: ``doc_id`` hashes
    the row's file and place, so loads of other files never share one (write
    the result before reusing it), and ``added_at`` is the modification time of the file the row
    came from.  A ``year`` or ``peak`` that is not a whole number reads as NULL.
    """
    mapping = RAW_LYRICS_COLUMNS if mapping is None else mapping
    cols = {target: F.col(f"`{source}`") for source, target in mapping.items()}
    types = {f.name: f.dataType for f in schemas.SONGS.fields}
    return raw.select(
        F.xxhash64(F.input_file_name(), F.col("_loaded_at"), F.monotonically_increasing_id()).alias("doc_id"),
        *[F.expr(f"try_cast(`{source}` AS {types[target].simpleString()})").alias(target)
          if types[target] != T.StringType() else cols[target].alias(target)
          for source, target in mapping.items()],
        F.col("_loaded_at").alias("added_at"),
    ).select(*schemas.SONG_COLUMNS)


#: Header of a stored export -> song table column.
EXPORT_COLUMNS = {"text": "text", "song": "song", "year": "year", "album": "album", "peak": "peak", "US Pop": "us_pop", "US R&B": "us_rnb"}


def _parse_export(content: str | None) -> list[tuple[str | None, ...]]:
    """The records of one CSV file: the columns of ``EXPORT_COLUMNS``, found by name.

    ``NA``, columns the file lacks and fields missing at the end of a short record are None.
    """
    csv.field_size_limit(2**31 - 1)
    header, *records = [*csv.reader(io.StringIO(content or "", newline=""))] or [[]]
    places = [header.index(name) if name in header else None for name in EXPORT_COLUMNS]
    return [tuple(None if at is None or at >= len(record) or record[at] == "NA" else record[at] for at in places) for record in records if record]


def export_records(files: DataFrame) -> DataFrame:
    """Stored CSV exports (``file_name, exported_at, content``) as song deliveries, one row per record.

    ``record`` counts a file's records from 1.  ``doc_id`` hashes file name and
    record, so importing a file again gives the same ids.
    """
    parse = F.udf(_parse_export, T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in EXPORT_COLUMNS.values()])), useArrow=False)
    rows = files.select("file_name", "exported_at", F.posexplode(parse("content")).alias("place", "r"))
    record = (F.col("place") + 1).cast("long")
    typed = {f.name: f.dataType.simpleString() for f in schemas.SONGS.fields}
    return rows.select("file_name", record.alias("record"), F.xxhash64("file_name", record).alias("doc_id"),
                       *(F.col(f"r.{name}").try_cast(typed[name]).alias(name) for name in EXPORT_COLUMNS.values()),
                       F.col("exported_at").alias("added_at"))
