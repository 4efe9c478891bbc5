"""Personal data and secrets, replaced by keyed surrogates of the same kind and look.

Each entity is read as a number in mixed radix: every digit, letter or IP octet
is one place, and its alternatives (digits, vowels of the same script and case,
octets of as many digits) give the radix.  A keyed permutation of these numbers
yields the surrogate.  So the format stays, the same entity gets the same
surrogate in every document, and two entities of one format never share one.
Each part of a person's name is permuted on its own, so "Mr John Smith", "Mr
Smith" and a later "Smith" stay one person.  Titles and the last letter of names,
which mark gender, stay as they are;
the check digit of a card number follows its other digits.

:func:`colliding_surrogates` checks, over all documents, that no surrogate
stands for two entities.

A secret is whatever is assigned to a name like ``password`` or ``api_key``: all
between the quotes, or all up to the next space.  An ordinary word may be a
password too, so it is replaced as well.

Defined results: a null text stays null, and a text without entities stays as
it is.  An entity written in other letter case or other separators gets the same
surrogate in that writing.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lexiflow.llm.byte_bpe import slices, with_column

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_NAME = r"[^\W\d_a-zß-öø-ÿа-яά-ώ][^\W\d_]+(?:-[^\W\d_]+)?"#: Small words within names, which stay as they are.
_PARTICLE = "von|van|der|den|zu|de|del|della|di|da|dos|la|le|bin|al"
#: Words that may begin a sentence or title right after a name.
_NO_NAME = ("The|And|But|Or|He|She|It|They|We|You|His|Her|Their|This|That|These|Those|In|On|At|To|For|From|Of|By|With|As|If|When|Who|Is|Was|Has|Had|"
            "Der|Die|Das|Und|Er|Sie|Es|Wir|Ist|War|Hat|El|La|Los|Las|Le|Les|Il|Elle|Et|Mr|Mrs|Ms|Miss|Dr|Prof|Herr|Frau")
_WORD = re.compile(r"[^\W\d_]+")
_CAPITALISED = re.compile(r"(?<![^\W\d_])" + _NAME.partition("+")[0] + "+")

#: What a secret is called, alone or as a part of a longer name: ``client_secret``, ``DB_PASSWORD``, ``apiKeyOld``.
_SECRET_NAME = (r"(?=[AKPSTakpst])(?i:(?:passwd|password|(?:(?<![^\W_])|(?-i:(?<=[a-z\d])(?=[A-Z])))(?:api[_-]?key|access[_-]?key|auth|key|pwd|secret|token))"
                r"(?:[_-][^\W_]+|(?-i:[A-Z][a-z\d]+)){0,8}+(?![^\W_]))")

#: Kinds of entities in the order they are tried; the named group is what gets replaced.
PATTERNS = {
    "secret": rf"""{_SECRET_NAME}\\?["'`]?\s*(?::\s*\w+\s+=\s|:=|=>|==?|:(?!:))\s*"""
              r"""(?:(?P<quote>\\?["'`])(?=(?:(?!(?P=quote))(?:\\.|[^\n]))++(?P=quote))|["'`](?!["'`]))?"""
              r"""(?P<secret>(?(quote)(?:(?!(?P=quote))(?:\\.|[^\n]))++|(?!["'`])\S*[^\s"'`,;.:)\]}>]))""",
    "secret_id": r"(?<![A-Za-z0-9])(?P<secret_id>(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{30,}|sk-[A-Za-z0-9_-]{20,}|(?=[0-9]*[a-fA-F])(?=[a-fA-F]*[0-9])[0-9a-fA-F]{32,128})(?![A-Za-z0-9])",
    "email": r"(?<![\w.%+-])(?P<email>[\w.%+-]+@[^\W_](?:[\w-]*[^\W_])?(?:\.[^\W_](?:[\w-]*[^\W_])?)+)",
    "ip": rf"(?<![\d.])(?P<ip>(?:{_OCTET}\.){{3}}{_OCTET})(?!\d|\.\d)",
    "iban": r"(?<![A-Za-z0-9])(?P<iban>[A-Z]{2}\d{2} ?(?:[A-Z]{4} ?)?\d{4}(?: ?\d{4}){1,6}(?: ?\d{1,3})?)(?![A-Za-z0-9])",
    "card": r"(?<!\d)(?P<card>\d{13,19}|\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{1,7})(?!\d)",
    "ssn": r"(?<![\d-])(?P<ssn>\d{3}-\d{2}-\d{4})(?![\d-])",
    "phone": r"(?<![\w+])(?P<phone>\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){1,5}|\(\d{2,4}\) ?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})(?!\d)",
    "person": rf"\b(?:(?:Mrs|Mr|Ms|Miss|Dr|Prof|Herr|Frau|Señora|Señor|Sra|Sr|Monsieur|Madame|Mme|Г-жа|Г-н|Κύριος|Κυρία)\.? )++"
              rf"(?P<person>(?:[^\W\d_]\. )*{_NAME}(?: (?:[^\W\d_]\. )*(?:(?:{_PARTICLE}) )*(?!(?:{_NO_NAME})\b){_NAME}){{0,3}})",
}
_ENTITY = re.compile("|".join(PATTERNS.values()))
_WORTH_A_LOOK = re.compile(r"[@\d]|(?=[AKPSTakpst])(?i:key|auth|passwd|password|pwd|secret|token)[\w-]{0,80}+[\\\"'`]*\s*[:=]|\b(?:M(?:r|s|iss|me|adame|onsieur)|Dr|Prof|Herr|Frau|Se?ñ?o?ra?|Г-|Κυρ|Κύρ)")

#: Letters that may stand in for each other: vowels and consonants of each script, in lower case.
_LOWER = ("aeiou", "bcdfghjklmnpqrstvwxyz", "àáâãäåèéêëìíîïòóôõöùúûü", "çñý", "αεηιουω", "βγδζθκλμνξπρστφχψ",
          "άέήίόύώ", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ")
_GROUPS = {c: group for group in _LOWER for c in group}
#: First and last character of scripts without letter case.
_RANGES = (("א", "ת"), ("ء", "ي"), ("अ", "ह"), ("ぁ", "ん"), ("ァ", "ヶ"), ("一", "龥"), ("가", "힣"))
_OCTETS = {n: [str(i) for i in range(256) if len(str(i)) == n] for n in (1, 2, 3)}


def find_entities(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of every entity in ``text``, in order.

    Persons are found by their titles, and then wherever a part of their names stands alone.
    """
    if not _WORTH_A_LOOK.search(text):
        return
    found = [(kind := next(k for k in PATTERNS if m[k]), *m.span(kind)) for m in _ENTITY.finditer(text)]
    names = {part.lower() for kind, a, b in found if kind == "person" for part in _WORD.findall(text[a:b]) if len(part) > 1 and not part.islower()}
    at = 0
    for entity in [*found, ("", len(text), len(text))]:
        if names:
            for m in _CAPITALISED.finditer(text, at, entity[1]):
                word = m[0].lower()
                # The plural or genitive of a name ends in s.
                if word in names or word[-1] == "s" and word[:-1] in names:
                    yield "person", m.start(), m.end() - (word not in names)
        if entity[0]:
            yield entity
        at = entity[2]


def _permute(value: int, size: int, key: bytes, forward: bool) -> int:
    """A keyed permutation of 0 .. size - 1: a Feistel network, walked on until it lands below ``size``."""
    a = math.isqrt(size - 1) + 1

    def draw(step: int, half: int) -> int:
        return int.from_bytes(hashlib.blake2b(b"%d,%d,%d" % (size, step, half), key=key, digest_size=32).digest())

    while True:
        left, right = divmod(value, a)
        for step in range(6) if forward else reversed(range(6)):
            if forward:
                left, right = right, (left + draw(step, right)) % a
            else:
                left, right = (right - draw(step, left)) % a, left
        value = left * a + right
        if value < size:
            return value


def _cycle(value: int, size: int, key: bytes) -> int:
    """The next value in a keyed cycle through 0 .. size - 1, so no value maps to itself."""
    return _permute((_permute(value, size, key, True) + 1) % size, size, key, False) if size > 1 else value


def _choices(char: str, secret: bool) -> Sequence[str]:
    """The characters that may stand in for ``char``; only itself when it belongs to the format."""
    if char in "0123456789":
        return "0123456789"
    if secret and (group := next((g for g in ("abcdef", "ghijklmnopqrstuvwxyz", "!#$%&*?@^") if char in g), None)):
        return group
    if char in _GROUPS:
        return _GROUPS[char]
    return next(([chr(i) for i in range(ord(a), ord(b) + 1)] for a, b in _RANGES if a <= char <= b), char)


def _shuffle(places: list[str], choices: list[Sequence[str]], key: bytes) -> str:
    """Read ``places`` as a number, move it along the keyed cycle, and write it out again; long ones in pieces that the cycle can mix."""
    out, start = [], 0
    while start < len(places):
        value, size, end = 0, 1, start
        while end < len(places) and size < 1 << 480:
            value, size = value * len(choices[end]) + choices[end].index(places[end]), size * len(choices[end])
            end += 1
        value, piece = _cycle(value, size, key), []
        for options in reversed(choices[start:end]):
            value, at = divmod(value, len(options))
            piece.append(options[at])
        out += reversed(piece)
        start = end
    return "".join(out)


def _luhn(digits: str) -> int:
    doubled = (int(d) * (2 if i % 2 == 0 else 1) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def _fixed(kind: str, entity: str) -> set[int]:
    """Places that stay: top-level domain, country codes, and the last letter of a name."""
    if kind == "email":
        return set(range(entity.rindex("."), len(entity)))
    if kind == "phone":
        return set(range(len(found[0]))) if (found := re.match(r"\+\d{1,3}(?=[ .(-])|\+\d", entity)) else set()
    if kind == "iban":
        return {0, 1}
    if kind == "person":
        return {len(entity) - 1} if len(entity) > 1 else set()
    return set()


def surrogate(kind: str, entity: str, key: bytes) -> str:
    """The replacement for ``entity``, of the same length, script, letter case and separators."""
    if kind == "person" and not entity.isalpha():
        return _WORD.sub(lambda m: m[0] if m[0].islower() else surrogate(kind, m[0], key), entity)
    family = kind.partition("_")[0]
    key = hashlib.blake2b(family.encode(), key=hashlib.blake2b(key).digest(), digest_size=32).digest()
    if kind == "ip":
        places = re.split(r"(\.)", entity)
        return _shuffle(places, [_OCTETS[len(p)] if p != "." else ["."] for p in places], key)
    places = [c.lower() if len(c.lower()) == 1 else c for c in entity]
    fixed = _fixed(kind, entity)
    if kind == "card":
        fixed.add(len(entity) - 1)
    new = _shuffle(places, [[c] if i in fixed else _choices(c, family == "secret") for i, c in enumerate(places)], key)
    if kind == "card":
        digits = [re.sub(r"\D", "", x[:-1]) for x in (entity, new)]
        new = new[:-1] + str((int(entity[-1]) - _luhn(digits[0]) + _luhn(digits[1])) % 10)
    return "".join(n.upper() if c.isupper() and len(n.upper()) == 1 else n for c, n in zip(entity, new))


def replace_entities(docs: DataFrame, key: bytes, text_column: str = "text", entities_column: str = "entities") -> DataFrame:
    """``docs`` with surrogates in the text and a list of what was replaced: kind, start and length in the new text.

    Surrogates are as long as what they replace, so positions hold for both texts.
    """
    kind = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                     T.StructField("length", T.IntegerType())]))
    arrow = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("length", pa.int32())]))
    schema = T.StructType([f for f in docs.schema.fields if f.name not in (text_column, entities_column)]
                          + [T.StructField(text_column, T.StringType()), T.StructField(entities_column, kind)])

    def run(batches):
        for batch in slices(batches):
            texts, found = [], []
            for text in batch.column(text_column).to_pylist():
                spans, parts, at = list(find_entities(text or "")), [], 0
                for name, a, b in spans:
                    parts += (text[at:a], surrogate(name, text[a:b], key))
                    at = b
                texts.append("".join([*parts, text[at:]]) if spans else text)
                found.append([{"kind": name, "start": a, "length": b - a} for name, a, b in spans])
            yield with_column(with_column(batch, text_column, pa.array(texts, pa.string())), entities_column, pa.array(found, arrow))

    return docs.mapInArrow(run, schema)


def colliding_surrogates(docs: DataFrame, replaced: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Surrogates that stand for more than one entity, compared without letter case and separators; none are expected.

    Ids must be unique.  Entities are counted before the shuffle, so one that fills a third of the table is harmless.
    """
    part = lambda text: F.lower(F.regexp_replace(F.substr(text, F.col("e.start") + 1, F.col("e.length")), r"[ ().-]", ""))
    pairs = (replaced.select(id_column, F.col(text_column).alias("new"), F.explode("entities").alias("e"))
             .join(docs.select(id_column, F.col(text_column).alias("old")), id_column)
             .select("e.kind", part(F.col("old")).alias("entity"), part(F.col("new")).alias("surrogate")).distinct())
    return pairs.groupBy("kind", "surrogate").agg(F.count(F.lit(1)).alias("entities")).where("entities > 1")
