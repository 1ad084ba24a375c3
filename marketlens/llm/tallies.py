"""Counts over the whole corpus that tasks can look up: the most frequent keys at hand, the others by a join.

Keys are 64-bit integers. A table of counts grows with the corpus; what is sent
to every task is its most frequent part, of a fixed number of rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
from pyspark.sql import DataFrame, functions as F

#: Keys that a task holds before it hands on their counts.
HELD = 1_000_000


def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys of all parts and the sums of their counts."""
    keys, counts = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, np.int64)
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def tallied(parts: Iterable[np.ndarray], held: int = HELD) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct keys and their counts over all ``parts``; a key comes again where more than ``held`` were waiting."""
    waiting: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for keys in parts:
        waiting.append(np.unique(keys, return_counts=True))
        size += len(waiting[-1][0])
        if len(waiting) > 30 or size > held:
            waiting = [merged(waiting)]
            size = len(waiting[0][0])
            if size > held // 2:
                yield waiting.pop()
                size = 0
    if waiting:
        yield merged(waiting)


class Lookup:
    """Values of the keys at hand, found for whole arrays of keys at once."""

    def __init__(self, keys: np.ndarray, **values: np.ndarray):
        order = np.argsort(keys)
        self.keys = keys[order]
        self.values = {name: value[order] for name, value in values.items()}

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each key is in the values, and whether it is there at all."""
        if not len(self.keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return at, self.keys[at] == keys


def most_frequent(counts: DataFrame, limit: int) -> dict[str, np.ndarray]:
    """The ``limit`` rows of the largest ``n`` (ties: smallest ``key``) as arrays, largest first."""
    rows = counts.orderBy(F.desc("n"), "key").limit(limit).toArrow()
    return {name: rows[name].to_numpy() for name in rows.column_names}
