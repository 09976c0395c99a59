"""Encodings of words, remembered from batch to batch within a worker process."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.text_arrays import utf8

# The most bytes that a remembered word may have.
_WORD_BYTES = 40
# New words are encoded together up to this many characters (or one longer word).
_GROUP_CHARACTERS = 1 << 16


class WordMemory:
    """Encodes texts word by word, each different word once.

    ``encode`` turns an array of different words into lists of ids. A worker
    process meets most words again and again, so the lists are kept up to a
    fixed number of words; others are encoded anew in each batch.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.LargeListArray], most_words: int = 750_000):
        self._encode = encode
        self._most_words = most_words
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.large_list(pa.int32()))

    def _lookup(self, words: pa.Array) -> pa.LargeListArray:
        at = pc.index_in(words, self._words)
        new = words.filter(pc.is_null(at))
        parts = []
        if len(new):
            groups = np.cumsum(pc.utf8_length(new).to_numpy()) // _GROUP_CHARACTERS
            cuts = np.flatnonzero(np.diff(groups, prepend=-1))
            parts = [self._encode(new[a:b]) for a, b in zip(cuts, [*cuts[1:], len(new)], strict=True)]
        ids = pa.concat_arrays([self._ids, *parts])
        place = pc.fill_null(at, -1).to_numpy().copy()
        place[place < 0] = len(self._words) + np.arange(len(new))
        if len(self._words) + len(new) <= self._most_words:
            short = pc.less_equal(pc.binary_length(new), _WORD_BYTES)
            kept = pa.concat_arrays([pa.array(np.ones(len(self._words), bool)), short])
            self._words = pa.concat_arrays([self._words, new.filter(short)])
            self._ids = ids.filter(kept)
        return ids.take(pa.array(place))

    def encode_texts(self, texts: pa.Array, cuts: np.ndarray) -> pa.ListArray:
        """Ids of each text. ``cuts`` marks the bytes where a word begins, one mark more than bytes."""
        data, offsets = utf8(texts)
        cuts = cuts.copy()
        cuts[offsets] = True
        bounds = np.flatnonzero(cuts)
        words = pa.LargeStringArray.from_buffers(
            len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))
        ).dictionary_encode()
        encoded = self._lookup(words.dictionary).take(words.indices)
        ends = encoded.offsets.to_numpy()
        return pa.ListArray.from_arrays(
            pa.array(ends[np.searchsorted(bounds, offsets)].astype(np.int32)), encoded.values
        )
