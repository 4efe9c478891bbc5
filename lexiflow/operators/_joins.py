"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest row count a lookup side may have to be broadcast to every executor.
#: Word lists and lexicons hold thousands of rows; beyond this the join is left
#: to Spark's shuffle join (with adaptive skew handling).
BROADCAST_MAX_ROWS = 1_000_000


def sized_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is a small job over the lookup side only; a larger side is
    returned unmarked so the optimizer plans a shuffle join instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
