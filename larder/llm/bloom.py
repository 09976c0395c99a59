"""Blocked Bloom filters of a fixed size, built by Spark tasks and merged by block range.

Each 64-bit word of the filter is a block of its own: a hash picks one word
and four bits in it. A pair of filters tells values that occur from values
that may occur more than once. The size is set by the caller and does not
grow with the data; a fuller filter only lets more values through.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

FILTER_WORDS = 1 << 19  # 4 MB
_RANGE = 1 << 13  # words that are merged together

Hashes = Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]]


def _places(hashes: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    at = (hashes >> np.uint64(24)) % np.uint64(words)
    masks = np.zeros(len(hashes), np.uint64)
    for shift in (0, 6, 12, 18):
        masks |= np.uint64(1) << ((hashes >> np.uint64(shift)) & np.uint64(63))
    return at.astype(np.int64), masks


def may_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may have been added; never false for one that was."""
    at, masks = _places(hashes, len(words))
    return (words[at] & masks) == masks


class RepeatFilter:
    """Filters of the hashes added at least once and, possibly, at least twice."""

    def __init__(self, words: int):
        self.once = np.zeros(words, np.uint64)
        self.twice = np.zeros(words, np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        values, counts = np.unique(hashes, return_counts=True)
        again = (counts > 1) | may_contain(self.once, values)
        for words, chosen in ((self.twice, values[again]), (self.once, values)):
            np.bitwise_or.at(words, *_places(chosen, len(words)))

    def merge(self, at: np.ndarray, once: np.ndarray, twice: np.ndarray) -> None:
        """Add another filter's words ``at`` these places."""
        self.twice[at] |= twice | (self.once[at] & once)
        self.once[at] |= once


def build_filters(df: DataFrame, hashes: Hashes, words: int = FILTER_WORDS) -> RepeatFilter:
    """The filters of all hashes that ``hashes`` yields for the rows of ``df``.

    Each task fills filters of its own and passes on their non-zero words;
    those are merged by range of words, so no task sees more than its ranges.
    The driver receives the finished filters, whose size is fixed.
    """

    def rows(start: int, part: RepeatFilter) -> pa.RecordBatch:
        at = np.flatnonzero(part.once).astype(np.uint16)
        values = [at.tobytes(), part.once[at].tobytes(), part.twice[at].tobytes()]
        return pa.RecordBatch.from_arrays(
            [pa.array([start], pa.int32()), *(pa.array([v], pa.binary()) for v in values)],
            names=["start", "at", "once", "twice"],
        )

    def fill(batches):
        own = RepeatFilter(words)
        for values in hashes(batches):
            own.add(values)
        for start in range(0, words, _RANGE):
            part = RepeatFilter(0)
            part.once, part.twice = own.once[start : start + _RANGE], own.twice[start : start + _RANGE]
            if part.once.any():
                yield rows(start, part)

    def merge(batches):
        merged: dict[int, RepeatFilter] = {}
        for batch in batches:
            for row in batch.to_pylist():
                part = merged.setdefault(row["start"], RepeatFilter(_RANGE))
                part.merge(
                    np.frombuffer(row["at"], np.uint16),
                    np.frombuffer(row["once"], np.uint64),
                    np.frombuffer(row["twice"], np.uint64),
                )
        for start, part in merged.items():
            yield rows(start, part)

    schema = "start int, at binary, once binary, twice binary"
    parts = df.mapInArrow(fill, schema).repartition("start").mapInArrow(merge, schema)
    whole = RepeatFilter(words)
    for row in parts.collect():  # at most words / _RANGE rows
        at = np.frombuffer(row["at"], np.uint16).astype(np.int64) + row["start"]
        whole.merge(at, np.frombuffer(row["once"], np.uint64), np.frombuffer(row["twice"], np.uint64))
    return whole
