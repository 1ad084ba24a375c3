"""Texts in Arrow batches: slices of bounded size, and words located and hashed with NumPy.

A slice holds whole texts only, as one array of UTF-8 bytes with offsets, so
one NumPy pass serves thousands of short texts or one very long text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; a single longer text makes a slice of its own.
SLICE_BYTES = 250_000


#: The tool that this Python worker keeps, by how it was made.
_kept: dict[tuple, object] = {}


def worker_tool(make: Callable, *args):
    """``make(*args)``, a tool such as a tokenizer that serves all tasks of an operator in this Python worker with what it remembers.

    A worker keeps one tool at most, and none once it works on ``slices`` for another operator.
    """
    key = (make, *args)
    if key not in _kept:
        _kept.clear()
        _kept[key] = make(*args)
    return _kept[key]


def slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES, tool: object = None) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices with about ``limit`` bytes of ``column``.

    A Python worker lives on after its task, so what the batches took goes back to the system at their end.
    So does what an earlier task kept, unless it is the ``tool`` of this one.
    """
    if all(other is not tool for other in _kept.values()):
        _kept.clear()
    for batch in batches:
        sizes = np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), np.int64)
        group = (np.cumsum(sizes) - 1) // limit
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]]) if len(group) else []
        for a, b in zip(starts, [*starts[1:], len(group)]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and the n + 1 offsets of the texts in it; null counts as empty."""
    if column.null_count:
        column = pc.fill_null(column, "")
    column = column.cast(pa.large_string())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None and at[-1] > at[0] else np.zeros(0, np.uint8)
    return data, at - at[0]


#: Byte classes: white space between words, and each byte with A-Z lowered.
SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
LOWER = np.where((np.arange(256) >= 65) & (np.arange(256) <= 90), np.arange(256) + 32, np.arange(256)).astype(np.uint8)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values; different values stay different."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value for each byte.
BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15 | 1


@lru_cache(4)
def powers(n: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """``base ** i`` and its inverse modulo 2 ** 64 for i below ``n``."""
    def of(b: int) -> np.ndarray:
        out = np.full(n, b, np.uint64)
        out[:1] = 1
        return np.multiply.accumulate(out)

    return of(base), of(pow(base, -1, 1 << 64))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span ``values[start:end]`` by one running sum over all of them."""
    up, down = powers(1 << max(10, int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of the texts of a slice: byte spans, hashes, and for each text its first word."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray  # n + 1 values: text i has the words first[i] to first[i + 1]

    @property
    def text(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words(column: pa.Array) -> Words:
    """Runs of anything but ASCII white space in each text, hashed with A-Z in lower case."""
    data, offsets = text_bytes(column)
    space = SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.r_[True, space], np.r_[space, True]
    starts = np.flatnonzero((before[:-1] | edge[:-1]) & ~space)
    ends = np.flatnonzero((after[1:] | edge[1:]) & ~space) + 1
    return Words(starts, ends, span_hashes(BYTE_VALUES[LOWER[data]], starts, ends), np.searchsorted(starts, offsets))


def run_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash for every ``n`` consecutive words, by the place of the first."""
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    starts = np.arange(len(hashes) - n + 1)
    return span_hashes(hashes, starts, starts + n)


def shingle_spans(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``n`` words in each text, or the whole text where it has fewer: starts, ends, text numbers."""
    text = found.text
    starts = np.arange(len(text))
    last = found.first[1:][text]
    whole = (found.first[:-1][text] == starts) & (last - starts < n)
    keep = (starts + n <= last) | whole
    return starts[keep], np.minimum(starts + n, last)[keep], text[keep]
