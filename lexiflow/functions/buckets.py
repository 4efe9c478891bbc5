"""Release-decade and chart buckets of a song."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexiflow.functions._col import as_col

#: The two charted labels, in the order their flags are numbered.
CHARTED_LABELS = ("Charted", "Uncharted")

#: The studied release years: songs outside get no decade.
FIRST_YEAR = 1978
LAST_YEAR = 2015


def decade(year, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> Column:
    """'1970s'-style label for a year in [first, last]; NULL otherwise or for NULL."""
    y = as_col(year)
    label = F.concat((y - F.pmod(y, F.lit(10))).cast("string"), F.lit("s"))
    return F.when(y.between(first, last), label)


def chart_level(peak) -> Column:
    """'Top 10' for peaks 1-10, 'Top 100' for 11-100, else (NULL included) 'Uncharted'."""
    p = as_col(peak)
    return (F.when(p.between(1, 10), F.lit("Top 10"))
             .when(p.between(11, 100), F.lit("Top 100"))
             .otherwise(F.lit("Uncharted")))


def charted(peak) -> Column:
    """'Charted' for peaks 1-100, else (NULL included) 'Uncharted'."""
    p = as_col(peak)
    return F.when(p.between(1, 100), F.lit(CHARTED_LABELS[0])).otherwise(F.lit(CHARTED_LABELS[1]))


def release_label(decade_col, label: str | None = "NONE") -> Column:
    """The decade, or ``label`` where it is missing (with ``label=None`` it stays NULL)."""
    d = as_col(decade_col)
    return d if label is None else F.coalesce(d, F.lit(label))
