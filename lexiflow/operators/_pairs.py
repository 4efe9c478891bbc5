"""Pairs of entries that meet in a common list, built a bounded number at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Pairs held at a time inside a task.
PAIRS_AT_ONCE = 2_000_000


def meetings(first: np.ndarray, count: np.ndarray, at_once: int = PAIRS_AT_ONCE) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index arrays ``left, right``: each entry i with the ``count[i]`` entries from ``first[i]`` on."""
    upto = np.cumsum(count)
    start = 0
    while start < len(count):
        done = upto[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(upto, done + at_once, "right")))
        n = count[start:stop]
        left = np.repeat(np.arange(start, stop), n)
        yield left, np.arange(len(left)) + np.repeat(first[start:stop] - (np.cumsum(n) - n), n)
        start = stop
