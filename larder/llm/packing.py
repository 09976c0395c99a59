"""Fixed-length training rows of token ids, packed from whole documents.

Documents are tokenised and packed in the task that reads them. Texts longer
than a row are cut into row-sized segments, and nothing is lost: the parts say
which document they come from and where they start. Segments are then placed
longest first, each into the open row with the least room that still holds it
(best-fit decreasing). A segment tree over the possible amounts of room finds
that row in logarithmic time.
"""

from __future__ import annotations

import base64
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame

from larder.llm.text_arrays import SPACE, text_slices, utf8
from larder.llm.word_memory import WordMemory

ROW_TOKENS = 2048
# Segments of about this many tokens are packed together.
_GROUP_TOKENS = 4 << 20
_SLICE_BYTES = 16 << 20

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space outside ASCII, as the split pattern understands it.
_WIDE_SPACE = "[\u0085   -     　]"


def read_ranks(path: str) -> dict[bytes, int]:
    """A byte-pair vocabulary file: one base64 token and its id per line."""
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(i) for token, i in map(bytes.split, file)}


class TextTokenizer:
    """Token ids of whole batches; white space begins a word, and words are encoded once each."""

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        self._encoding = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, i in ranks.items():
            self._sizes[i] = len(token)
        self._memory = WordMemory(self._encode_words)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = utf8(words)
        blank = SPACE[data]
        # A word with white space only in front stays apart from its neighbours, so all
        # such words are encoded as one text; the others one by one.
        solid = np.diff(np.concatenate(([0], np.cumsum(~blank)))[offsets]) > 0
        regular = solid & np.append(blank, False)[offsets[:-1]]
        joined = "".join(words.filter(pa.array(regular)).to_pylist())
        flat = np.array(self._encoding.encode_ordinary(joined), np.int32)
        ends = np.cumsum(np.diff(offsets)[regular])
        counts = np.zeros(len(words), np.int64)
        counts[regular] = np.diff(np.searchsorted(np.cumsum(self._sizes[flat]), ends) + 1, prepend=0)
        others = [self._encoding.encode_ordinary(w) for w in words.filter(pa.array(~regular)).to_pylist()]
        counts[~regular] = [len(ids) for ids in others]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        ids = np.zeros(bounds[-1], np.int32)
        ids[np.repeat(regular, counts)] = flat
        ids[np.repeat(~regular, counts)] = [i for own in others for i in own]
        return pa.LargeListArray.from_arrays(pa.array(bounds), pa.array(ids))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Ids of each text; null and empty texts have none."""
        texts = pc.fill_null(texts, "").cast(pa.large_string())
        wide = pc.match_substring_regex(texts, _WIDE_SPACE)
        if pc.any(wide).as_py():
            whole = [self._encoding.encode_ordinary(t) if w else None for t, w in zip(texts.to_pylist(), wide.to_pylist(), strict=True)]
            plain = self._encode_plain(pc.if_else(wide, "", texts))
            return pc.if_else(wide, pa.array(whole, plain.type), plain)
        return self._encode_plain(texts)

    def _encode_plain(self, texts: pa.Array) -> pa.ListArray:
        blank = SPACE[utf8(texts)[0]]
        cuts = np.zeros(len(blank) + 1, bool)
        cuts[1:-1] = blank[1:] & ~blank[:-1]
        return self._memory.encode_texts(texts, cuts)


class RoomTree:
    """Open rows by the room they have left; finds the least room that is enough."""

    def __init__(self, most: int):
        self._leaves = 1 << most.bit_length()
        self._counts = [0] * (2 * self._leaves)
        self._rows: dict[int, list[int]] = {}

    def _change(self, room: int, by: int) -> None:
        node = room + self._leaves
        while node:
            self._counts[node] += by
            node >>= 1

    def add(self, row: int, room: int) -> None:
        self._rows.setdefault(room, []).append(row)
        self._change(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return the row with the least room of at least ``need``, and that room."""
        node = need + self._leaves
        if not self._counts[node]:
            # Up to the first subtree on the right that has a row, then down to its left end.
            while node > 1 and (node & 1 or not self._counts[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._counts[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._change(room, -1)
        return self._rows[room].pop(), room


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of at most ``length``: which sizes go into each, by best-fit decreasing."""
    tree, rows = RoomTree(length), []
    for i in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[i])
        found = tree.take(size) if size < length else None
        if found is None:
            rows.append([i])
            left, row = length - size, len(rows) - 1
        else:
            row, room = found
            rows[row].append(i)
            left = room - size
        if left:
            tree.add(row, left)
    return rows


def position_ids(resets: list[int], length: int) -> np.ndarray:
    """Every token's position within its segment, from where positions start again."""
    at = np.arange(length)
    starts = np.asarray(resets)
    return at - starts[np.searchsorted(starts, at, "right") - 1]


_tokenizers: dict[str, TextTokenizer] = {}


def _tokenizer(key: str, ranks: Broadcast) -> TextTokenizer:
    """The worker process's tokenizer for one job."""
    if key not in _tokenizers:
        _tokenizers.clear()
        _tokenizers[key] = TextTokenizer(ranks.value)
    return _tokenizers[key]


def pack_documents(
    docs: DataFrame, ranks_file: str, row_tokens: int = ROW_TOKENS, padding: int | None = None
) -> DataFrame:
    """Token rows of ``row_tokens`` ids each, packed from documents (``doc_id``, ``text``).

    Returns one row per packed row: ``token_ids`` (little-endian unsigned
    integers, 2 bytes each if the vocabulary and ``padding`` fit, else 4),
    ``n_tokens`` without padding, ``segment_ends`` (cumulative segment lengths,
    from 0), ``position_resets`` (where positions start again from 0, padding
    included), and for each segment ``doc_ids`` and ``doc_starts``, the place of
    its first token in the document. Padding defaults to the first id after the
    vocabulary. Null and empty texts have no tokens and appear in no row; ids
    may repeat or be null. Other columns are not read. Row contents depend on
    how the input is split into tasks, but no token is lost or repeated.
    """
    vocabulary = read_ranks(ranks_file)
    fill = max(vocabulary.values()) + 1 if padding is None else padding
    width = np.dtype("<u2" if max(fill, *vocabulary.values()) < 1 << 16 else "<u4")
    ranks = docs.sparkSession.sparkContext.broadcast(vocabulary)
    key = uuid.uuid4().hex
    names = ["token_ids", "n_tokens", "segment_ends", "position_resets", "doc_ids", "doc_starts"]

    def pack(held: list[tuple[pa.Array, pa.ListArray]]) -> pa.RecordBatch:
        ids = np.concatenate([tokens.values.to_numpy().astype(width) for _, tokens in held])
        owners = pa.concat_arrays([own for own, _ in held])
        counts = np.concatenate([np.diff(tokens.offsets.to_numpy()) for _, tokens in held])
        per_doc = -(-counts // row_tokens)
        doc = np.repeat(np.arange(len(counts)), per_doc)
        part = np.arange(len(doc)) - np.repeat(np.cumsum(per_doc) - per_doc, per_doc)
        starts = part * row_tokens
        sizes = np.minimum(counts[doc] - starts, row_tokens)
        firsts = (np.cumsum(counts) - counts)[doc] + starts
        rows = best_fit(sizes, row_tokens)
        matrix = np.full((len(rows), row_tokens), fill, width)
        ends, resets = [], []
        for row, segments in enumerate(rows):
            at = [0]
            for i in segments:
                matrix[row, at[-1] : at[-1] + sizes[i]] = ids[firsts[i] : firsts[i] + sizes[i]]
                at.append(at[-1] + int(sizes[i]))
            ends.append(at)
            resets.append(at if at[-1] < row_tokens else at[:-1])
        order = np.concatenate([np.array(s, np.int64) for s in rows])
        bounds = pa.array(np.cumsum([0, *map(len, rows)]), pa.int32())
        return pa.RecordBatch.from_arrays(
            [
                pa.array([row.tobytes() for row in matrix], pa.binary()),
                pa.array([at[-1] for at in ends], pa.int32()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.array(resets, pa.list_(pa.int32())),
                pa.ListArray.from_arrays(bounds, owners.take(pa.array(doc[order]))),
                pa.ListArray.from_arrays(bounds, pa.array(starts[order], pa.int32())),
            ],
            names=names,
        )

    def run(batches):
        held, waiting = [], 0
        for slice_ in text_slices(batches, limit=_SLICE_BYTES):
            tokens = _tokenizer(key, ranks).encode(slice_.column("text"))
            held.append((slice_.column("doc_id"), tokens))
            waiting += len(tokens.values)
            if waiting >= _GROUP_TOKENS:
                yield pack(held)
                held, waiting = [], 0
        if waiting:
            yield pack(held)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run,
        "token_ids binary, n_tokens int, segment_ends array<int>, position_resets array<int>, "
        f"doc_ids array<{id_type}>, doc_starts array<int>",
    )
