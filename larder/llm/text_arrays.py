"""Text columns as flat arrays: bytes, words, lines and their hashes.

Functions that run inside tasks get Arrow batches. The helpers here read a
batch's text column as one byte array with row offsets and find words, lines
and 64-bit hashes with whole-array operations, so no Python code runs per
character or per word. Batches are cut into slices of a few megabytes first,
which bounds the memory of the derived arrays; a single longer text makes a
slice of its own.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20

# ASCII white space: space and \t \n \v \f \r.
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LINE_FEED = 0x0A

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    values *= np.uint64(0xD6E8FEB86659FD93)
    values ^= values >> np.uint64(32)
    return values


EXACT_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER)) | np.uint64(1)
_CODES = EXACT_CODES.copy()
_CODES[ord("A") : ord("Z") + 1] = _CODES[ord("a") : ord("z") + 1]
_powers: dict[int, np.ndarray] = {}


def _power_series(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        series = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        series[0] = 1
        known = np.cumprod(series, dtype=np.uint64)
        if n <= 4 * SLICE_BYTES:
            _powers[base] = known
    return known[:n]


def release_memory() -> None:
    """Give memory that is free again back to the system.

    Workers live on from task to task and share their executor's memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches' rows in order, in slices of at most ``limit`` text bytes or one row."""
    for batch in batches:
        offsets = utf8(batch.column(column))[1]
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop
        del batch, offsets
        release_memory()


def utf8(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's UTF-8 bytes and row offsets; null counts as empty."""
    if array.null_count:
        array = pc.fill_null(array, "")
    array = array.cast(pa.large_binary())
    _, offsets, data = array.buffers()
    if not len(array):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[array.offset : array.offset + len(array) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_spans(
    data: np.ndarray, offsets: np.ndarray, inside: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words as byte spans: starts, ends, and each row's first word.

    A word is a longest run of bytes for which the 256-entry table ``inside``
    is true. The third array has one more entry than there are rows.
    """
    flags = inside[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], flags[:-1])) if len(flags) else flags
    after = np.concatenate((flags[1:], [False])) if len(flags) else flags
    starts = np.flatnonzero(flags & (edge[:-1] | ~before))
    ends = np.flatnonzero(flags & (edge[1:] | ~after)) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def span_hashes(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray, codes: np.ndarray = _CODES
) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes.

    A-Z are taken as a-z, except with ``EXACT_CODES``.
    """
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(codes[data] * _power_series(_MULTIPLIER, len(data)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_series(_INVERSE, len(data) + 1)[starts])


def line_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines (split at line feeds) as byte spans: starts, ends, and each row's first line.

    Every row has at least one line; an empty text is one empty line.
    """
    feeds = np.flatnonzero(data == LINE_FEED)
    starts = np.sort(np.concatenate((feeds + 1, offsets[:-1])), kind="stable")
    ends = np.sort(np.concatenate((feeds, offsets[1:])), kind="stable")
    first = np.searchsorted(feeds, offsets) + np.arange(len(offsets))
    return starts, ends, first


def strip_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at both ends; a blank span becomes empty."""
    solid = np.flatnonzero(~SPACE[data])
    first, last = np.searchsorted(solid, starts), np.searchsorted(solid, ends) - 1
    blank = first > last
    if len(solid):
        new_starts = solid[np.minimum(first, len(solid) - 1)]
        new_ends = solid[np.maximum(last, 0)] + 1
        return np.where(blank, starts, new_starts), np.where(blank, starts, new_ends)
    return starts, starts.copy()


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[i] .. starts[i] + counts[i] - 1`` for every i, one after the other."""
    before = np.cumsum(counts) - counts
    return np.repeat(starts - before, counts) + np.arange(int(counts.sum()))


def windows(
    words: np.ndarray, first: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``size`` consecutive words, and each row's first window.

    A row of fewer words, but not none, has one window of all its words.
    """
    counts = np.diff(first)
    per_row = np.where(counts >= size, counts - size + 1, counts > 0)
    bounds = np.concatenate(([0], np.cumsum(per_row)))
    out = np.zeros(int(bounds[-1]), np.uint64)
    weights = _power_series(_MULTIPLIER, size + 2)[1:]
    whole = counts >= size
    starts = ranges(first[:-1][whole], per_row[whole])
    total = np.full(len(starts), size, np.uint64)
    for i in range(size):
        total += words[starts + i] * weights[i]
    out[ranges(bounds[:-1][whole], per_row[whole])] = mix(total)
    for row in np.flatnonzero((counts > 0) & ~whole):
        own = words[first[row] : first[row + 1]]
        short = np.uint64(len(own)) + (own * weights[: len(own)]).sum(dtype=np.uint64)
        out[bounds[row]] = mix(np.array([short]))[0]
    return out, bounds
