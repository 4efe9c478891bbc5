"""Chat records of differing layouts, turned into one marked-up text with a loss mask.

Each record's nested field paths are hashed, and the hash selects a declarative
mapping that says where its turns are.  The template marks turns with control
strings; where a text holds such a string itself, or one of other common
templates, a backslash breaks it up, and :func:`read_turns` undoes that.

Defined results: a null role or text counts as empty.  A record of unknown
layout keeps its row, with null turns and null text.  A conversation without
turns gives an empty text.  Repeated turns are kept, in a fixed order.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>\n"

#: Openings of control strings, of this template and of others a trainer may know.
CONTROLS = ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

TURNS_TYPE = "array<struct<role:string,text:string>>"


@dataclass(frozen=True)
class Layout:
    """Where a record keeps its turns: a list of messages, or single fields with a fixed role each."""

    messages: str | None = None
    role: str = "role"
    text: str = "content"
    renamed: tuple[tuple[str, str], ...] = ()
    fields: tuple[tuple[str, str], ...] = ()

    def shape(self) -> str:
        """The layout's nested field paths, written as :func:`shape_of` writes a record's."""
        if self.messages:
            return f"OBJECT<{self.messages}: ARRAY<OBJECT<{', '.join(sorted((self.role, self.text)))}>>>"
        return f"OBJECT<{', '.join(sorted(field for _, field in self.fields))}>"

    def turns(self, record: Column) -> Column:
        if self.messages:
            found = F.variant_get(record, f"$.{self.messages}", f"array<struct<{self.role}:string,{self.text}:string>>")
            names = dict(self.renamed)

            def turn(m):
                role = m[self.role]
                for old, new in names.items():
                    role = F.when(m[self.role] == old, F.lit(new)).otherwise(role)
                return _turn(role, m[self.text])

            return F.transform(found, turn)
        return F.array(*(_turn(F.lit(role), F.variant_get(record, f"$.{field}", "string")) for role, field in self.fields))


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


LAYOUTS = (
    Layout(messages="messages"),
    Layout(messages="messages", text="text"),
    Layout(messages="conversations", role="from", text="value",
           renamed=(("human", "user"), ("gpt", "assistant"))),
    Layout(fields=(("user", "prompt"), ("assistant", "completion"))),
    Layout(fields=(("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("system", "system"), ("user", "prompt"), ("assistant", "response"))),
    Layout(fields=(("user", "instruction"), ("assistant", "output"))),
    Layout(fields=(("system", "instruction"), ("user", "input"), ("assistant", "output"))),
    Layout(fields=(("user", "question"), ("assistant", "answer"))),
)


def shape_of(record: Column) -> Column:
    """The nested field paths of a variant record, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": [A-Z][A-Z_]*(\(\d+, ?\d+\))?(?=[,>])", "")


def canonical_turns(record: Column, layouts: tuple[Layout, ...] = LAYOUTS) -> Column:
    """The turns of a variant record, through the mapping that its schema fingerprint selects."""
    fingerprint = F.xxhash64(shape_of(record))
    found = F.lit(None).cast(TURNS_TYPE)
    for layout in reversed(layouts):
        found = F.when(fingerprint == F.xxhash64(F.lit(layout.shape())), layout.turns(record)).otherwise(found)
    return found


def _broken(control: str) -> str:
    return f"{control[0]}\\{control[1:]}"


def escape(text: Column) -> Column:
    """``text`` without any control string; :func:`unescape` gives it back.

    Backslashes are doubled first, so a single one inside a control string can
    only come from here.
    """
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROLS:
        text = F.replace(text, F.lit(control), F.lit(_broken(control)))
    return text


def unescape(text: Column) -> Column:
    for control in CONTROLS:
        text = F.replace(text, F.lit(_broken(control)), F.lit(control))
    return F.replace(text, F.lit("\\\\"), F.lit("\\"))


def format_records(records: DataFrame, record_column: str = "record", trained_role: str = "assistant") -> DataFrame:
    """``records`` with ``formatted`` and ``loss_spans`` in place of the variant column.

    ``loss_spans`` lists start (from 0) and length, in code points, of each text
    of ``trained_role`` inside ``formatted``.
    """
    escaped = F.transform(canonical_turns(F.col(record_column)), lambda t: F.struct(
        F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
        escape(t["text"]).alias("text"), (t["role"] == trained_role).alias("trained")))
    size = lambda c: F.char_length(c).cast("long")
    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast("array<struct<start:bigint,length:bigint>>").alias("spans"))
    spans = F.aggregate("_turns", start, lambda a, t: F.struct(
        (a["at"] + size(t["head"]) + size(t["text"]) + len(END)).alias("at"),
        F.when(t["trained"], F.concat(a["spans"], F.array(F.struct(
            (a["at"] + size(t["head"])).alias("start"), size(t["text"]).alias("length"))))).otherwise(a["spans"]).alias("spans")),
        lambda a: a["spans"])
    joined = F.array_join(F.transform("_turns", lambda t: F.concat(t["head"], t["text"], F.lit(END))), "")
    return (records.withColumn("_turns", escaped).withColumn("formatted", joined).withColumn("loss_spans", spans)
            .drop("_turns", record_column))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text, as they were before formatting."""
    marked = F.filter(F.split(formatted, re.escape(END)), lambda t: t != "")

    def turn(t):
        parts = F.split(t, re.escape(TEXT))
        return F.struct(unescape(F.substr(parts[0], F.lit(len(TURN) + 1))).alias("role"), unescape(parts[1]).alias("text"))

    return F.transform(marked, turn)


def loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int"))))


def records_of_rows(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One variant record per conversation of a table with a row per turn (``turn, role, text``)."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turns = F.transform(F.sort_array(F.collect_list(turn)), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    return rows.groupBy(id_column).agg(turns.alias("turns")).select(
        id_column, F.to_variant_object(F.struct(F.col("turns").alias("messages"))).alias("record"))


def conversation_digests(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Format every conversation and report what can be read back from the formatted text."""
    turns, loss = F.col("turns"), F.col("loss")
    lines = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (format_records(records_of_rows(rows, id_column))
            .withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("loss", F.array_join(loss_texts(F.col("formatted"), F.col("loss_spans")), ""))
            .select(id_column, F.size(turns).cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                    F.char_length(loss).cast("long").alias("loss_chars"), F.sha2(loss, 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))
