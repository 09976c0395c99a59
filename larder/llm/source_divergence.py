"""How far the vocabularies of a corpus's sources lie apart, language by language.

A source's share of a term is smoothed and put on an integer grid, so all sums
are exact. The distance of two sources is a sum over all terms, but most terms
occur in few sources. So the sum is first taken as if no source had any term and
then corrected, for each term that one source has and for each that both have.

The last kind would need every pair of sources for every term. Instead, the
terms' rows (their sources in a fixed order, each with its share) go into
frequent-pattern trees: equal rows are one row with a multiplicity, and rows that
begin alike share a path. A node and one of its ancestors then give one
correction for all terms below the node. Rows are dealt to tasks in sorted order
and each batch of them makes a tree of its own; a path that lies in two trees is
merely counted in two parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.llm.text_arrays import ranges, text_slices, utf8, word_spans
from larder.sources.workspace import RunTables

MIN_DOCUMENTS = 10
TOP_TERMS = 10
_SCALE = 1_000_000_000
_SLICE_BYTES = 8 << 20

# Terms are runs of ASCII letters and of all characters beyond ASCII.
_LETTERS = np.zeros(256, bool)
_LETTERS[0x80:] = True
_LOWER = np.arange(256, dtype=np.uint8)
for _letter in range(ord("A"), ord("Z") + 1):
    _LETTERS[[_letter, _letter + 32]] = True
    _LOWER[_letter] = _letter + 32

_COUNTS = "lang int, term string, docs bigint, places array<int>, counts array<bigint>"


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The different keys, sorted, and the exact sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(keys) else v for v in values)


def _count_rows(
    lang: pa.Array, term: pa.Array, docs: np.ndarray, row: np.ndarray, places: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Rows with a list of places and counts each; ``row`` says to which one an entry belongs."""
    bounds = pa.array(np.searchsorted(row, np.arange(len(docs) + 1)).astype(np.int32))
    lists = [
        pa.ListArray.from_arrays(bounds, pa.array(values, kind))
        for values, kind in ((places, pa.int32()), (counts, pa.int64()))
    ]
    return pa.RecordBatch.from_arrays(
        [lang, term, pa.array(docs, pa.int64()), *lists], names=["lang", "term", "docs", "places", "counts"]
    )


def _counted(part: pa.RecordBatch, n_places: int) -> pa.RecordBatch:
    """For each language and term of some documents, how many have it and how often each source does."""
    data, offsets = utf8(part.column("text"))
    starts, ends, first = word_spans(data, offsets, _LETTERS)
    bounds = np.concatenate(([0], np.cumsum(ends - starts)))
    letters = _LOWER[data[_LETTERS[data]]]
    terms = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(bounds), pa.py_buffer(letters)
    ).dictionary_encode()
    size = max(len(terms.dictionary), 1)
    row = np.repeat(np.arange(part.num_rows), np.diff(first))
    ones = np.ones(len(row), np.int64)
    in_text, times = _summed(row * size + terms.indices.to_numpy(), ones)
    lang, place = (part.column(c).to_numpy()[in_text // size].astype(np.int64) for c in ("lang", "place"))
    found, docs, times = _summed((lang * size + in_text % size) * n_places + place, ones[: len(in_text)], times)
    keys, docs = _summed(found // n_places, docs)
    return _count_rows(
        pa.array(keys // size, pa.int32()),
        terms.dictionary.take(pa.array(keys % size)).cast(pa.string()),
        docs,
        np.searchsorted(keys, found // n_places),
        found % n_places,
        times,
    )


def _merged(batch: pa.RecordBatch, n_places: int) -> pa.RecordBatch:
    """Sorted rows of counts with the rows of each language and term added up."""
    lang, term = batch.column("lang"), batch.column("term")
    new = np.ones(batch.num_rows, bool)
    same = pc.and_(pc.equal(lang[1:], lang[:-1]), pc.equal(term[1:], term[:-1]))
    new[1:] = ~same.to_numpy(zero_copy_only=False)
    group = np.cumsum(new) - 1
    entry = np.repeat(group, batch.column("places").value_lengths().to_numpy())
    found, counts = _summed(
        entry * n_places + batch.column("places").flatten().to_numpy(), batch.column("counts").flatten().to_numpy()
    )
    at = np.flatnonzero(new)
    docs = np.add.reduceat(batch.column("docs").to_numpy(), at)
    return _count_rows(
        lang.take(pa.array(at)), term.take(pa.array(at)), docs, found // n_places, found % n_places, counts
    )


def _term_counts(docs: DataFrame, n_places: int, min_documents: int) -> DataFrame:
    """The terms of each language that enough documents have, with the places of the sources that
    have them and how often they do. ``docs`` has ``lang`` and ``place`` as numbers, and ``text``."""

    def count(batches):
        for part in text_slices(batches, limit=_SLICE_BYTES):
            yield _counted(part, n_places)

    def merge(batches):
        last = None  # the next batch may have more of it
        for batch in batches:
            if last is not None:
                batch = pa.concat_batches([last, batch])
            if batch.num_rows:
                batch = _merged(batch, n_places)
                last = batch.slice(batch.num_rows - 1)
                yield kept(batch.slice(0, batch.num_rows - 1))
        if last is not None:
            yield kept(last)

    def kept(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.filter(pc.greater_equal(batch.column("docs"), min_documents))

    # Tasks have added up their own counts, so even a word of all documents comes in few rows.
    counts = docs.mapInArrow(count, _COUNTS).repartition("lang", "term")
    return counts.sortWithinPartitions("lang", "term").mapInArrow(merge, _COUNTS)


def _share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term that occurs ``count`` times, in billionths, plus 1."""

    def whole(kind: str) -> Column:
        parts = [((count + 2).cast(kind) * F.lit(_SCALE).cast(kind)), (total + 2 * terms).cast(kind)]
        return 1 + F.call_function("div", *parts)

    # Decimals are exact for any count, but much slower.
    return F.when(count < 9_000_000_000, whole("bigint")).otherwise(whole("decimal(19, 0)"))


def _distance(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def _tree(nodes: pa.ListArray, lang: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, ...]:
    """The frequent-pattern tree of sorted rows.

    Returns for every node where its item lies among the flat items, the number
    of its parent (-1 for none), and how many terms lie below it.
    """
    sizes = nodes.value_lengths().to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    place, p = (nodes.flatten().field(i).to_numpy().astype(np.int64) for i in range(2))
    item = p << 32 | place
    # How many items each row shares with the row before.
    common = np.minimum(sizes[1:], sizes[:-1])
    same = item[ranges(starts[1:], common)] == item[ranges(starts[:-1], common)]
    depth = ranges(np.zeros(len(common), np.int64), common)
    shared = np.zeros(len(sizes), np.int64)
    if len(common):
        ends = np.where(same, np.repeat(common, common), depth)
        shared[1:] = np.where(lang[1:] == lang[:-1], np.minimum.reduceat(ends, np.cumsum(common) - common), 0)
    path: list[int] = []
    numbers: list[int] = []  # each item's node
    count = 0
    for kept, size in zip(shared.tolist(), sizes.tolist(), strict=True):
        path[kept:] = range(count, count + size - kept)
        count += size - kept
        numbers += path
    number = np.array(numbers)
    at, parent, below = np.zeros(count, np.int64), np.full(count, -1), np.zeros(count, np.int64)
    at[number] = np.arange(len(number))
    np.add.at(below, number, np.repeat(times, sizes))
    inner = np.ones(len(number), bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    parent[number[inner]] = number[inner - 1]
    return at, parent, below


def _both_have(patterns: DataFrame, n_places: int) -> DataFrame:
    """``lang, a, b, value``: corrections for the terms that both sources have, from the trees."""

    def far(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    def corrections(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        nodes, lang = batch.column("nodes"), batch.column("lang").to_numpy()
        at, parent, below = _tree(nodes, lang, batch.column("n").to_numpy())
        place, p, absent = (nodes.flatten().field(i).to_numpy().astype(np.int64)[at] for i in range(3))
        lang = np.repeat(lang, nodes.value_lengths().to_numpy())[at].astype(np.int64)
        node = np.flatnonzero(parent >= 0)
        upper = parent[node]
        while len(node):  # every node with its parent, then with the parent's parent, and so on
            value = far(p[upper], p[node]) - far(p[upper], absent[node])
            value += far(absent[upper], absent[node]) - far(absent[upper], p[node])
            pairs, value = _summed((lang[node] * n_places + place[upper]) * n_places + place[node], value * below[node])
            columns = [pa.array(c, pa.int32()) for c in (pairs // n_places**2, pairs // n_places % n_places, pairs % n_places)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(value)], names=["lang", "a", "b", "value"])
            higher = parent[upper] >= 0
            node, upper = node[higher], parent[upper[higher]]

    ordered = patterns.repartitionByRange("lang", "nodes").sortWithinPartitions("lang", "nodes")
    return ordered.mapInArrow(
        lambda batches: (part for batch in batches if batch.num_rows for part in corrections(batch)),
        "lang int, a int, b int, value bigint",
    )


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """How each source's words differ from other sources' and from its language's.

    ``docs`` has ``text``, ``lang`` and ``source``; null counts as empty in all
    three. Terms are runs of letters (ASCII letters, A-Z lower-cased, and all
    characters beyond ASCII). A language keeps the terms that at least
    ``min_documents`` of its documents have. With ``p`` and ``q`` a term's
    smoothed shares in billionths, its distance is ``(p - q)^2 / (p + q)``,
    rounded down.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` ranks all
    other sources of the language by their distance, summed over all kept terms.
    Part ``term`` has the ``top_terms`` terms that the source uses most in
    excess of its language. Equal values are ranked by item. Sources without kept
    terms are compared like others, so all pairs of sources appear; with no kept
    term in the language their values are 0. Repeated rows count each; an empty
    table gives no rows. Other columns are not read.
    """
    tables = RunTables(docs.sparkSession, "source-divergence")
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    # The result has a row for every two sources of a language, so a row for each source is small.
    size = Window.partitionBy("name").orderBy(F.desc("n"), "source")
    groups = tables.save(
        docs.groupBy(F.col("lang").alias("name"), "source")
        .agg(F.count("*").alias("n"))
        .withColumn("place", F.row_number().over(size) - 1)
        .withColumn("lang", F.dense_rank().over(Window.orderBy("name")) - 1)
        .drop("n")
    )
    n_places = (groups.agg(F.max("place")).first()[0] or 0) + 1
    numbered = docs.withColumnRenamed("lang", "name").join(F.broadcast(groups), ["name", "source"])
    terms = tables.save(_term_counts(numbered.select("lang", "place", "text"), n_places, min_documents))

    used = terms.select("lang", F.explode(F.arrays_zip("places", "counts")).alias("s"))
    totals = used.groupBy("lang", F.col("s.places").alias("place")).agg(F.sum("s.counts").alias("total"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"))
    groups = tables.save(
        groups.join(totals, ["lang", "place"], "left")
        .join(sizes, "lang", "left")
        .fillna(0, ["total", "terms"])
        .withColumn("absent", F.when(F.col("terms") > 0, _share(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1))
    )
    by_place = F.array_sort(F.collect_list(F.struct("place", "total", "absent")))
    langs = groups.groupBy("lang", "terms").agg(by_place.alias("sources"), F.sum("total").alias("lang_total"))
    node = F.transform(
        F.arrays_zip("places", "counts"),
        lambda s: F.struct(
            s["places"].alias("place"),
            _share(s["counts"], F.get("sources", s["places"])["total"], F.col("terms")).alias("p"),
            F.get("sources", s["places"])["absent"].alias("absent"),
        ),
    )
    lang_count = F.aggregate("counts", F.lit(0).cast("bigint"), lambda total, n: total + n)
    shares = tables.save(
        terms.join(F.broadcast(langs), "lang").select(
            "lang", "term", _share(lang_count, F.col("lang_total"), F.col("terms")).alias("q"), node.alias("nodes")
        )
    )

    best = Window.partitionBy("name", "source").orderBy(F.desc("value"), "item")
    names = F.broadcast(groups.select("lang", "place", "name", "source"))
    excess = (
        shares.select("lang", F.col("term").alias("item"), "q", F.explode("nodes").alias("s"))
        .filter("s.p > q")
        .select("lang", "s.place", "item", F.expr(_distance("s.p", "q")).alias("value"))
        .join(names, ["lang", "place"])
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= top_terms)
    )

    both = _both_have(tables.save(shares.groupBy("lang", "nodes").agg(F.count("*").alias("n"))), n_places)
    other = F.broadcast(
        groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"), F.col("absent").alias("b_absent"))
    )
    one = (
        shares.select("lang", F.explode("nodes").alias("s"))
        .groupBy("lang", "s.place", "s.absent", "s.p")
        .agg(F.count("*").alias("n"))
        .join(other, "lang")
        .filter("place != b")
        .withColumn("value", F.expr(f"n * ({_distance('p', 'b_absent')} - {_distance('absent', 'b_absent')})"))
        .select("lang", F.least("place", "b").alias("a"), F.greatest("place", "b").alias("b"), "value")
    )
    corrections = both.unionByName(one).groupBy("lang", "a", "b").agg(F.sum("value").alias("correction"))
    pairs = (
        groups.join(other, "lang")
        .filter("place != b")
        .withColumns({"a": F.least("place", "b"), "b": F.greatest("place", "b")})
        .join(corrections, ["lang", "a", "b"], "left")
        .withColumn("value", F.expr(f"terms * {_distance('absent', 'b_absent')} + coalesce(correction, 0)"))
        .withColumn("rank", F.row_number().over(best))
    )
    parts = [
        part.select(F.col("name").alias("lang"), "source", F.lit(label).alias("part"), "item", "value", "rank")
        for label, part in (("pair", pairs), ("term", excess))
    ]
    return parts[0].unionByName(parts[1])
