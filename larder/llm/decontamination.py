"""Passages of benchmark items in documents, found by a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words, and a document
is hit wherever a whole window occurs. To contain a window a document must
contain all its words, so it is enough to look for one of them, the prefix:
the word that is rarest over all documents. Where a document has that word,
its place in the window says where the window would start; positions that
would leave the document are dropped, and the rest are compared word by word.

The rarest words and their windows form an index that is broadcast. Large
benchmarks are taken in blocks of at most ``block_bytes`` of text (or one
item), each a pass over the documents, so the index stays bounded.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from larder.llm.text_arrays import ranges, span_hashes, text_slices, utf8, word_spans
from larder.sources.workspace import RunTables

WINDOW_WORDS = 13

# Letters, digits and everything outside ASCII.
_WORD = np.zeros(256, bool)
_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def _words(array: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (A-Z as a-z) and each text's first word."""
    data, offsets = utf8(array)
    starts, ends, first = word_spans(data, offsets, _WORD)
    return span_hashes(data, starts, ends), first


@dataclass
class WindowIndex:
    """Different windows as padded rows of word hashes, looked up by their rarest word."""

    words: np.ndarray  # windows x WINDOW_WORDS, zero after a shorter window's end
    sizes: np.ndarray
    items: list[list[str]]  # ids of the items that have each window
    tokens: np.ndarray  # each window's rarest word, sorted; the next three go with it
    token_windows: np.ndarray
    token_places: np.ndarray

    def find(self, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, first word within the row, and window of every occurrence."""
        maybe = self._maybe[(words & np.uint64(0xFFFF)).astype(np.int64)]
        places = np.flatnonzero(maybe)
        low = np.searchsorted(self.tokens, words[places], "left")
        counts = np.searchsorted(self.tokens, words[places], "right") - low
        entry = ranges(low, counts)
        window = self.token_windows[entry]
        place = np.repeat(places, counts)
        row = np.searchsorted(first, place, "right") - 1
        start = place - self.token_places[entry]
        inside = (start >= first[row]) & (start + self.sizes[window] <= first[row + 1])
        row, start, window = row[inside], start[inside], window[inside]
        for i in range(self.words.shape[1]):
            longer = self.sizes[window] > i
            same = ~longer
            same[longer] = words[start[longer] + i] == self.words[window[longer], i]
            row, start, window = row[same], start[same], window[same]
        return row, start - first[row], window

    def __post_init__(self) -> None:
        self._maybe = np.zeros(1 << 16, bool)
        self._maybe[(self.tokens & np.uint64(0xFFFF)).astype(np.int64)] = True


def _cut_windows(items: list[Row], size: int) -> tuple[np.ndarray, np.ndarray, list[list[str]]]:
    """Different windows of the items, their sizes, and which items have them."""
    words, first = _words(pa.array([item["text"] for item in items], pa.string()))
    counts = np.diff(first)
    per_item = np.where(counts >= size, counts - size + 1, counts > 0)
    starts = ranges(first[:-1], per_item)
    owner = np.repeat(np.arange(len(items)), per_item)
    sizes = np.minimum(counts[owner], size)
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    table = padded[starts[:, None] + np.arange(size)]
    table[np.arange(size) >= sizes[:, None]] = 0
    table, inverse = np.unique(table, axis=0, return_inverse=True)
    owners: list[set[str]] = [set() for _ in table]
    for window, item in zip(inverse.ravel(), owner, strict=True):
        if items[item]["item_id"] is not None:
            owners[window].add(items[item]["item_id"])
    return table, (table != 0).sum(axis=1), [sorted(ids) for ids in owners]


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the (sorted, bounded) vocabulary occurs in all documents."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        known = shared.value
        maybe = np.zeros(1 << 20, bool)
        maybe[(known & np.uint64(0xFFFFF)).astype(np.int64)] = True
        totals = np.zeros(len(known), np.int64)
        for part in text_slices(batches):
            words, _ = _words(part.column("text"))
            words = words[maybe[(words & np.uint64(0xFFFFF)).astype(np.int64)]]
            at = np.minimum(np.searchsorted(known, words), len(known) - 1)
            totals += np.bincount(at[known[at] == words], minlength=len(known))
        some = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(totals[some])], names=["at", "n"])

    rows = docs.select("text").mapInArrow(count, "at bigint, n bigint")
    counts = np.zeros(len(vocabulary), np.int64)
    for row in rows.groupBy("at").agg(F.sum("n").alias("n")).collect():
        counts[row["at"]] = row["n"]
    return counts


def index_windows(docs: DataFrame, items: list[Row], size: int = WINDOW_WORDS) -> WindowIndex | None:
    """Index the windows of ``items`` by their rarest word in ``docs``; None without words."""
    table, sizes, owners = _cut_windows(items, size)
    if not len(table):
        return None
    vocabulary = np.unique(table[table != 0])
    counts = _word_counts(docs, vocabulary)
    rarity = np.where(table != 0, counts[np.minimum(np.searchsorted(vocabulary, table), len(vocabulary) - 1)], np.iinfo(np.int64).max)
    place = np.argmin(rarity, axis=1)
    tokens = table[np.arange(len(table)), place]
    order = np.argsort(tokens, kind="stable")
    return WindowIndex(table, sizes, owners, tokens[order], order, place[order])


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW_WORDS,
    min_percent: int = 5,
    block_bytes: int = 16 << 20,
) -> DataFrame:
    """How much of each document (``doc_id``, ``text``) comes from benchmark items.

    ``items`` has ``item_id`` and ``text``. Words are runs of letters, digits
    and characters outside ASCII, with A-Z lower-cased. An item of fewer than
    ``window`` words, but not none, is one window. Returns one row per input
    row: ``doc_id, text_hash, n_words, n_hit`` (words inside some window),
    ``items`` (sorted ids, as strings, of the items found) and
    ``contaminated`` (some word is hit, and at least ``min_percent`` of all). Null
    and empty texts have no words and are clean; items without words or an
    empty benchmark find nothing. Items that repeat an id are listed once; an
    item without an id is found but not listed.
    """
    spark = docs.sparkSession
    tables = RunTables(spark, "contamination")
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    named = items.filter("text IS NOT NULL").select(F.col("item_id").cast("string"), "text")
    total = named.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = max(1, math.ceil(total / block_bytes))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, text_hash bigint, n_words bigint, "
        "spans array<struct<start: bigint, stop: bigint>>, items array<string>"
    )
    found = None
    for block in range(blocks):
        own = named.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(index_windows(docs, own, window))

        def probe(batches, index=index):
            for part in text_slices(batches):
                words, first = _words(part.column("text"))
                spans: list[list[dict]] = [[] for _ in range(part.num_rows)]
                ids: list[set[str]] = [set() for _ in range(part.num_rows)]
                if index.value is not None:
                    for row, start, at in zip(*index.value.find(words, first), strict=True):
                        spans[row].append({"start": start, "stop": start + index.value.sizes[at]})
                        ids[row].update(index.value.items[at])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        part.column("text_hash"),
                        pa.array(np.diff(first)),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))),
                        pa.array([sorted(i) for i in ids], pa.list_(pa.string())),
                    ],
                    names=["doc_id", "text_hash", "n_words", "spans", "items"],
                )

        hits = tables.save(texts.mapInArrow(probe, schema).withColumn("block", F.lit(block)))
        found = hits if found is None else found.unionByName(hits)

    # Rows that repeat as a whole are judged together and listed as often as they occur.
    together = found.groupBy("doc_id", "text_hash", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"),
        F.count_if(F.col("block") == 0).alias("rows"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("bigint").alias("to"), F.lit(0).cast("bigint").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["to"], span["stop"]).alias("to"),
            (done["n"] + F.greatest(span["stop"] - F.greatest(done["to"], span["start"]), F.lit(0))).alias("n"),
        ),
        lambda done: done["n"],
    )
    judged = together.select("doc_id", "text_hash", "n_words", covered.alias("n_hit"), "items", "rows")
    share = F.col("n_hit") * 100 >= F.col("n_words") * min_percent
    return judged.select(
        "doc_id",
        "text_hash",
        "n_words",
        "n_hit",
        "items",
        ((F.col("n_hit") > 0) & share).alias("contaminated"),
        F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that :func:`find_contamination` does not call contaminated, unchanged."""
    found = RunTables(docs.sparkSession, "contaminated").save(
        find_contamination(docs, items).filter("contaminated").select("doc_id", "text_hash").distinct()
    )
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    return docs.join(found, same, "left_anti")
