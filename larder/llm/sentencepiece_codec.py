"""SentencePiece encoding and decoding with a suffix array over each batch.

The model is a byte-pair vocabulary: its own encoder merges the best-ranked
adjacent pair until none is left. The same result is found here for a whole
batch of text at once:

* No piece reaches past a space or a line feed inside a text, so the batch is
  cut into words there and every different word is encoded once.
* The different words are concatenated, and the positions of that text are
  sorted by what follows them (a suffix array, as deep as the longest piece).
* Every piece is looked up by binary search, which gives the range of all its
  occurrences: the edges from where it starts to where it ends.
* The edges are taken in order of their end and relaxed. An edge is right if
  its piece may stand after the piece that ends where it starts, that is if
  merging would never have joined something across the border between them.
  Exactly one edge into each position is right.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from larder.llm.text_arrays import ranges, release_memory, text_slices, utf8
from larder.llm.word_memory import WordMemory

SPACE_MARK = "▁"
_NORMAL, _BYTE = 1, 6
_SLICE_BYTES = 1 << 20
_REMEMBERED_WORDS = 250_000
_DECODE_ROWS = 1000


@dataclass
class PieceTable:
    """A byte-pair vocabulary as arrays; plain data, so it can be broadcast."""

    texts: list[str]  # of each id
    normal: np.ndarray  # ids of ordinary pieces
    rank: np.ndarray  # of each id; merging prefers a lower rank
    left: np.ndarray  # the two pieces merged last to make each piece, or -1
    right: np.ndarray
    pair_keys: np.ndarray  # left * size + right of every pair that merges, sorted
    pair_ranks: np.ndarray
    byte_ids: np.ndarray  # ids of the 256 byte pieces

    def __post_init__(self) -> None:
        self.by_text = {self.texts[i]: int(i) for i in self.normal}
        self._maybe = np.zeros(1 << 22, bool)
        self._maybe[self._slot(self.pair_keys)] = True

    @staticmethod
    def _slot(keys: np.ndarray) -> np.ndarray:
        return (keys * 0x9E3779B1 >> 9) & ((1 << 22) - 1)

    def merge_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of joining two adjacent pieces; the largest integer if they don't join."""
        keys = left * len(self.texts) + right
        out = np.full(len(keys), np.iinfo(np.int64).max)
        some = np.flatnonzero(self._maybe[self._slot(keys)])
        at = np.minimum(np.searchsorted(self.pair_keys, keys[some]), len(self.pair_keys) - 1)
        same = self.pair_keys[at] == keys[some]
        out[some[same]] = self.pair_ranks[at[same]]
        return out

    def may_follow(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether merging leaves these two pieces apart where they stand side by side.

        Both pieces are taken apart again, latest merge first. Whatever touched
        at the border at some time must not have had a better merge than the
        one that ended that time. Of equal merges the one further left is first.
        """
        ok = np.ones(len(left), bool)
        at = np.arange(len(left))
        a, b = left.copy(), right.copy()
        until = np.full(len(left), np.iinfo(np.int64).max)
        tie = np.zeros(len(left), bool)  # an equal merge at the border would have come first
        while len(at):
            joined = self.merge_rank(a, b)
            bad = (joined < until) | (tie & (joined == until))
            ok[at[bad]] = False
            rank_a = np.where(self.left[a] >= 0, self.rank[a], -1)
            rank_b = np.where(self.left[b] >= 0, self.rank[b], -1)
            go = ~bad & ((rank_a >= 0) | (rank_b >= 0))
            at, a, b, rank_a, rank_b = at[go], a[go], b[go], rank_a[go], rank_b[go]
            undo_b = rank_b >= rank_a
            until, tie = np.where(undo_b, rank_b, rank_a), undo_b
            a, b = np.where(undo_b, a, self.right[a]), np.where(undo_b, self.left[b], b)
        return ok


def _merged(word: str, by_text: dict[str, int], rank: np.ndarray) -> list[str]:
    """Byte-pair merging of one short text, step by step."""
    parts = list(word)
    while True:
        joins = [
            (rank[by_text[a + b]], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))
            if a + b in by_text
        ]
        if not joins:
            return parts
        _, i = min(joins)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def load_pieces(model_file: str) -> PieceTable:
    """Read a SentencePiece model of byte-pair type with byte fallback.

    The text must reach the pieces unchanged but for spaces, which is what
    models with the identity normaliser do; others are refused.
    """
    from sentencepiece import sentencepiece_model_pb2 as model_pb2

    model = model_pb2.ModelProto()
    with open(model_file, "rb") as file:
        model.ParseFromString(file.read())
    rules, trainer = model.normalizer_spec, model.trainer_spec
    plain = rules.add_dummy_prefix and rules.escape_whitespaces and not rules.remove_extra_whitespaces
    if trainer.model_type != trainer.BPE or not trainer.byte_fallback or not plain or rules.precompiled_charsmap:
        raise ValueError("only byte-pair models with byte fallback and unchanged text are supported")
    texts = [piece.piece for piece in model.pieces]
    kinds = np.array([piece.type for piece in model.pieces])
    scores = np.array([piece.score for piece in model.pieces])
    normal = np.flatnonzero(kinds == _NORMAL)
    for i in normal:
        if "\n" in texts[i] or SPACE_MARK in texts[i].lstrip(SPACE_MARK):
            raise ValueError(f"piece {texts[i]!r} reaches past a space or a line feed")
    # Merging compares scores only, so equal scores share a rank.
    rank = np.unique(-scores, return_inverse=True)[1].astype(np.int64)
    by_text = {texts[i]: int(i) for i in normal}
    left, right = np.full(len(texts), -1), np.full(len(texts), -1)
    pairs = {}
    reachable = []
    for text, i in by_text.items():
        for cut in range(1, len(text)):
            a, b = by_text.get(text[:cut]), by_text.get(text[cut:])
            if a is not None and b is not None:
                pairs[a * len(texts) + b] = rank[i]
        if len(text) > 1:
            without = {k: v for k, v in ((t, by_text.get(t)) for t in _inner(text)) if v is not None}
            halves = _merged(text, without, rank)
            if len(halves) != 2:
                continue  # merging never makes this piece
            left[i], right[i] = by_text[halves[0]], by_text[halves[1]]
        reachable.append(i)
    keys = np.array(sorted(pairs), np.int64)
    return PieceTable(
        texts,
        np.array(reachable),
        rank,
        left,
        right,
        keys,
        np.array([pairs[k] for k in keys.tolist()], np.int64),
        np.flatnonzero(kinds == _BYTE),
    )


def _inner(text: str) -> set[str]:
    """All shorter parts of a text."""
    return {text[i:j] for i in range(len(text)) for j in range(i + 1, len(text) + 1) if j - i < len(text)}


class Encoder:
    """Encodes batches of text; keeps the piece table's arrays for the search."""

    def __init__(self, table: PieceTable):
        self.table = table
        pieces = [table.texts[i] for i in table.normal]
        self.depth = max(map(len, pieces))
        letters = sorted({c for piece in pieces for c in piece})
        # Characters are numbered from 1 in the order of the pieces' alphabet; 0 is any other.
        self.letter = np.zeros(0x110000, np.uint16)
        self.letter[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.single = np.full(len(letters) + 1, -1)
        for i in table.normal:
            if len(table.texts[i]) == 1:
                self.single[self.letter[ord(table.texts[i])]] = i
        self.sizes = np.array([len(piece) for piece in pieces])
        codes = np.zeros((len(pieces), self.depth), np.uint16)
        for row, piece in enumerate(pieces):
            codes[row, : len(piece)] = self.letter[[ord(c) for c in piece]]
        after = codes.copy()  # the end of the range: everything that begins with the piece is below
        after[np.arange(self.depth) >= self.sizes[:, None]] = 0xFFFF
        self.low, self.high = self._keys(codes), self._keys(after)
        self._memory = WordMemory(self.encode_words, _REMEMBERED_WORDS)

    def _keys(self, codes: np.ndarray) -> np.ndarray:
        """Rows of character numbers as byte strings that sort in the same order."""
        return np.ascontiguousarray(codes.astype(">u2")).view(f"S{2 * self.depth}").ravel()

    def _edges(self, text: np.ndarray, word_end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every occurrence of a longer piece within a word."""
        padded = np.concatenate((text, np.zeros(self.depth, np.uint16)))
        seen = np.lib.stride_tricks.sliding_window_view(padded, self.depth)[: len(text)]
        suffixes = self._keys(seen)
        order = np.argsort(suffixes, kind="stable")
        ordered = suffixes[order]
        long = np.flatnonzero(self.sizes > 1)
        first = np.searchsorted(ordered, self.low[long], "left")
        counts = np.searchsorted(ordered, self.high[long], "right") - first
        starts = order[ranges(first, counts)]
        ends = starts + np.repeat(self.sizes[long], counts)
        ids = np.repeat(self.table.normal[long], counts)
        inside = ends <= word_end[starts]
        return starts[inside], ends[inside], ids[inside]

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Ids of each word; a word is text without a space or line feed but at its start."""
        data = "".join(words.to_pylist()).replace(" ", SPACE_MARK)
        points = np.frombuffer(data.encode("utf-32-le"), np.uint32)
        text = self.letter[points]
        sizes = pc.utf8_length(words).to_numpy().astype(np.int64)
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        word_end = np.repeat(bounds[1:], sizes)
        offset = np.arange(len(text)) - np.repeat(bounds[:-1], sizes)

        # Position p stands for "the text up to and with character p".
        last = self.single[text]
        unknown = last < 0
        origin = np.arange(len(text)) - 1
        starts, ends, ids = self._edges(text, word_end)
        # By end within the word, so that all words advance together.
        reach = offset[ends - 1]
        if reach.max(initial=0) < 1 << 16:
            reach = reach.astype(np.uint16)  # sorts much faster
        order = np.argsort(reach, kind="stable")
        starts, ends, ids = starts[order], ends[order] - 1, ids[order]
        steps = np.searchsorted(reach[order], np.arange(int(reach.max(initial=0)) + 2))
        for low, high in zip(steps[:-1], steps[1:], strict=True):
            if low == high:
                continue
            start, end, piece = starts[low:high], ends[low:high], ids[low:high]
            right = offset[start] == 0
            before = start[~right] - 1
            free = unknown[before]
            free[~free] = self.table.may_follow(last[before[~free]], piece[~right][~free])
            right[~right] = free
            last[end[right]], origin[end[right]] = piece[right], start[right] - 1

        # Walk back from every word's end.
        at, word = bounds[1:] - 1, np.arange(len(words))
        at, word = at[sizes > 0], word[sizes > 0]
        found_at, found_word = [], []
        while len(at):
            found_at.append(at)
            found_word.append(word)
            at, floor = origin[at], bounds[word]
            at, word = at[at >= floor], word[at >= floor]
        places = np.concatenate(found_at) if found_at else np.zeros(0, np.int64)
        owner = np.concatenate(found_word) if found_word else np.zeros(0, np.int64)
        order = np.argsort(places, kind="stable")
        places, owner = places[order], owner[order]
        tokens = last[places].astype(np.int32)

        lengths = np.ones(len(tokens), np.int64)
        odd = np.flatnonzero(unknown[places] & (tokens < 0))
        if len(odd):
            raw = [chr(p).encode("utf-8") for p in points[places[odd]]]
            lengths[odd] = [len(r) for r in raw]
            tokens = np.repeat(tokens, lengths)
            tokens[tokens < 0] = self.table.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
        per_word = np.bincount(owner, lengths, len(words)).astype(np.int64)
        offsets = np.concatenate(([0], np.cumsum(per_word)))
        return pa.LargeListArray.from_arrays(pa.array(offsets), pa.array(tokens, pa.int32()))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Lists of ids, one per text; null and empty texts have none."""
        marked = pc.fill_null(texts, "").cast(pa.large_string())
        if pc.any(pc.match_substring(marked, SPACE_MARK)).as_py():
            marked = pc.replace_substring(marked, SPACE_MARK, " ")
        # A text begins like a word after a space.
        empty = pc.equal(pc.binary_length(marked), 0)
        nothing, space = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
        marked = pc.if_else(empty, marked, pc.binary_join_element_wise(space, marked, nothing))
        data, _ = utf8(marked)
        blank, feed = data == 0x20, data == 0x0A
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (blank[1:] & ~blank[:-1]) | feed[1:] | feed[:-1]
        return self._memory.encode_texts(marked, cut)


_encoders: dict[str, Encoder] = {}


def _encoder(key: str, shared: Broadcast) -> Encoder:
    """The worker process's encoder for one job, so that its memory of words outlives a task."""
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = Encoder(shared.value)
    return _encoders[key]


def decode(table: PieceTable, ids: pa.Array) -> pa.Array:
    """The texts that lists of ids stand for; ids of control pieces stand for nothing."""
    parts = [b""] * len(table.texts)
    for i in table.by_text.values():
        parts[i] = table.texts[i].replace(SPACE_MARK, " ").encode("utf-8")
    for value, i in enumerate(table.byte_ids):
        parts[i] = bytes([value])
    flat = pa.array(parts, pa.large_binary()).take(ids.flatten())
    ends = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(ids), 0))))
    lists = pa.LargeListArray.from_arrays(pa.array(ends), flat)
    joined = pc.binary_join(lists, pa.scalar(b"", pa.large_binary()))
    data, offsets = utf8(joined)
    # The space put before every text goes again.
    starts = offsets[:-1] + ((np.diff(offsets) > 0) & (np.append(data, 0)[offsets[:-1]] == 0x20))
    raw = data.tobytes()
    return pa.array(
        [raw[a:b].decode("utf-8", "replace") for a, b in zip(starts, offsets[1:], strict=True)], pa.string()
    )


def encode_documents(docs: DataFrame, model_file: str, ids: str = "token_ids") -> DataFrame:
    """Add each document's SentencePiece ids (column ``text``) as the array ``ids``.

    The ids are those of the model's own encoder, without control pieces.
    Null and empty texts get an empty array. Rows stay as they are; a column
    already named ``ids`` is replaced. ``model_file`` is read where this runs,
    not by the tasks.
    """
    kept = docs.drop(ids)
    shared = docs.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    schema = StructType([*kept.schema.fields, StructField(ids, ArrayType(IntegerType()))])
    names = schema.names
    key = uuid.uuid4().hex

    def encode(batches):
        for part in text_slices(batches, limit=_SLICE_BYTES):
            found = _encoder(key, shared).encode(part.column("text"))
            yield pa.RecordBatch.from_arrays([*part.columns, found], names=names)
            del found
            release_memory()

    return kept.mapInArrow(encode, schema)


def decode_documents(
    encoded: DataFrame, model_file: str, ids: str = "token_ids", text: str = "text"
) -> DataFrame:
    """Add the text that each array ``ids`` stands for as ``text``, replacing such a column.

    Decoding gives an encoded text back exactly, except that the character
    U+2581, with which the model marks spaces, comes back as a space. A null
    array gives an empty text.
    """
    kept = encoded.drop(text)
    shared = encoded.sparkSession.sparkContext.broadcast(load_pieces(model_file))
    schema = StructType([*kept.schema.fields, StructField(text, StringType())])
    names = schema.names

    def turn_back(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _DECODE_ROWS):
                part = batch.slice(start, _DECODE_ROWS)
                found = decode(shared.value, part.column(ids))
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=names)

    return kept.mapInArrow(turn_back, schema)
