"""Near duplicates by word shingles, SetSketch registers and exact confirmation.

1. Every document becomes a set of hashed word shingles and a sketch of it. A
   register of the sketch is the smallest of many exponentially distributed
   hashes, kept only to the power of a base close to 1 (truncated), so equal
   registers are as likely as the sets are similar. Documents with equal sets
   form one class and go on as one.
2. Bands of registers are hashed; classes that share a band are candidates.
   In each band group one class leads: the one with most partners overall,
   which is the original of many copies rather than one of them. Every class is
   compared with one leader on the full sets, so a group of any size costs one
   comparison per member and not all pairs. If most members of a large group
   share what its leader lacks, the leader is itself a changed copy; the group then
   gets its most typical member as leader and is compared once more.
3. That comparison also tells which members of different components can still
   be linked. Two sets with the same leader share no more than what both share
   with it and what both have besides; so either they have a shingle in common
   that the leader lacks, which a join on those few shingles finds, or the part
   that each shares with the leader must be enough alone. Members of one band
   group with different leaders are candidates too.
4. The similarity of these candidates is estimated jointly from both sketches
   by maximum likelihood; those near the threshold or above it are confirmed on
   the full sets.
5. Confirmed links are joined into components.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.bloom import FILTER_WORDS, build_filters, may_contain
from larder.llm.components import connected_components
from larder.llm.exact_dedup import keep_once
from larder.llm.text_arrays import SPACE, mix, span_hashes, text_slices, utf8, windows, word_spans
from larder.sources.workspace import RunTables

SHINGLE_WORDS = 5
MIN_PERCENT = 75
REGISTERS = 128
BAND_REGISTERS = 4
_BASE = 1.001
_RATE = 20.0
_TOP = (1 << 16) - 1
# Estimates of similarity vary by about 0.04; pairs this far below the threshold can't be links.
_MARGIN = 0.19
# Smaller groups have few pairs, whoever leads them.
_LARGE_GROUP = 16

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(array: pa.Array, size: int) -> list[np.ndarray]:
    """Each text's sorted different shingles as 64-bit hashes."""
    data, offsets = utf8(array)
    starts, ends, first = word_spans(data, offsets, ~SPACE)
    hashes, bounds = windows(span_hashes(data, starts, ends), first, size)
    return [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def set_digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """SetSketch registers of non-empty sets, one row each; the larger the smaller the minimum."""
    if not sets:
        return np.zeros((0, REGISTERS), np.uint16)
    values = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    smallest = np.stack([np.minimum.reduceat(values * seed, starts) for seed in _SEEDS], axis=1)
    exponential = -np.log1p(-(smallest.astype(np.float64) + 0.5) / 2.0**64) / _RATE
    levels = np.floor(1 - np.log(exponential) / np.log(_BASE))
    return np.clip(levels, 0, _TOP).astype(np.uint16)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray, left_size: np.ndarray, right_size: np.ndarray
) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity from two sketches and the sets' sizes."""
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    u = left_size / (left_size + right_size)
    v = 1 - u

    def chance(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 1e-12, 1) * (_BASE - 1) / _BASE) / np.log(_BASE)

    def likelihood(j: np.ndarray) -> np.ndarray:
        more, less = chance(u - v * j), chance(v - u * j)
        return above * np.log(more) + below * np.log(less) + equal * np.log(np.maximum(1 - more - less, 1e-12))

    low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
    for _ in range(30):  # the likelihood has one peak
        third = (high - low) / 3
        rising = likelihood(low + third) < likelihood(high - third)
        low, high = np.where(rising, low + third, low), np.where(rising, high, high - third)
    return (low + high) / 2


def _text_sha() -> Column:
    return F.sha2(F.col("text"), 256)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, text_sha256, n_shingles, digest, registers``; the last two are null for an empty set."""

    def rows(batches):
        for part in text_slices(batches):
            sets = shingle_sets(part.column("text"), size)
            registers = iter(sketch([s for s in sets if len(s)]))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("text_sha256"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([set_digest(s) if len(s) else None for s in sets], pa.binary()),
                    pa.array([next(registers).tobytes() if len(s) else None for s in sets], pa.binary()),
                ],
                names=["doc_id", "text_sha256", "n_shingles", "digest", "registers"],
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text", _text_sha().alias("text_sha256")).mapInArrow(
        rows, f"doc_id {id_type}, text_sha256 string, n_shingles bigint, digest binary, registers binary"
    )


def _likely(pairs: DataFrame, classes: DataFrame, min_percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose sketches don't rule out a link, with digests and ``similarity``."""

    def side(name: str) -> DataFrame:
        columns = {"node": name, "digest": f"{name}_digest", "registers": f"{name}_registers", "n": f"{name}_size"}
        return classes.select(*(F.col(old).alias(new) for old, new in columns.items()))

    def estimate(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            left, right = (
                np.frombuffer(utf8(batch.column(c))[0], np.uint16).reshape(-1, REGISTERS)
                for c in ("a_registers", "b_registers")
            )
            sizes = (batch.column(c).to_numpy().astype(np.float64) for c in ("a_size", "b_size"))
            found = pa.array(estimate_similarity(left, right, *sizes))
            kept = [batch.column(c) for c in ("a", "b", "a_digest", "b_digest")]
            yield pa.RecordBatch.from_arrays([*kept, found], names=["a", "b", "a_digest", "b_digest", "similarity"])

    # A set can't be similar to one much smaller, whatever they share.
    sizes = F.least("a_size", "b_size") * 100 >= F.greatest("a_size", "b_size") * min_percent
    return (
        pairs.join(side("b"), "b")
        .join(side("a"), "a")
        .filter(sizes)
        .mapInArrow(estimate, "a bigint, b bigint, a_digest binary, b_digest binary, similarity double")
        .filter(F.col("similarity") >= min_percent / 100 - _MARGIN)
    )


def _digest_hashes(array: pa.Array) -> np.ndarray:
    return np.frombuffer(utf8(array)[0], np.uint64)[::2]


def _compared(docs: DataFrame, pairs: DataFrame, size: int) -> DataFrame:
    """Pairs with their sets' sizes, what they share, and what ``b`` has besides.

    A Bloom filter of the pairs' digests lets only the documents concerned
    leave the scan.
    """

    def digests(batches):
        for batch in batches:
            for side in ("a_digest", "b_digest"):
                yield _digest_hashes(batch.column(side))

    wanted = docs.sparkSession.sparkContext.broadcast(build_filters(pairs, digests, FILTER_WORDS).once)

    def sets(batches):
        for part in text_slices(batches):
            found = [s for s in shingle_sets(part.column("text"), size) if len(s)]
            names = pa.array([set_digest(s) for s in found], pa.binary())
            chosen = np.flatnonzero(may_contain(wanted.value, _digest_hashes(names)))
            values = pa.array([found[i].view(np.int64) for i in chosen], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(chosen)), values], names=["digest", "shingles"])

    full = (
        docs.select("text")
        .mapInArrow(sets, "digest binary, shingles array<bigint>")
        .groupBy("digest")
        .agg(F.first("shingles").alias("shingles"))
    )
    left = full.select(F.col("digest").alias("a_digest"), F.col("shingles").alias("a_set"))
    right = full.select(F.col("digest").alias("b_digest"), F.col("shingles").alias("b_set"))
    return (
        pairs.join(right, "b_digest")
        .join(left, "a_digest")
        .select(
            "a",
            "b",
            F.size("a_set").alias("a_size"),
            F.size("b_set").alias("b_size"),
            F.array_except("b_set", "a_set").alias("besides"),
        )
        .withColumn("shared", F.col("b_size") - F.size("besides"))
    )


def _better_leaders(compared: DataFrame) -> DataFrame:
    """``a, b, former`` for the large groups whose leader lacks what most members share.

    ``a`` is the group's new leader, the member that has most of what is usual and
    least besides; ``b`` is every other member and the ``former`` leader.
    """
    sizes = compared.groupBy("a").agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") >= _LARGE_GROUP)
    besides = compared.join(sizes, "a").select("a", "b", "members", F.explode("besides").alias("shingle"))
    usual = (
        besides.groupBy("a", "shingle")
        .agg(F.count(F.lit(1)).alias("n"), F.first("members").alias("members"))
        .filter("2 * n > members")
        .select("a", "shingle")
    )
    has = besides.join(usual, ["a", "shingle"]).groupBy("a", "b").agg(F.count(F.lit(1)).alias("usual"))
    typical = F.col("shared") - F.size("besides") + 2 * F.col("usual")
    leaders = (
        compared.join(has, ["a", "b"])
        .groupBy("a")
        .agg(F.max(F.struct(typical.alias("typical"), (-F.col("b")).alias("node"))).alias("best"))
        .select(F.col("a").alias("former"), (-F.col("best.node")).alias("a"))
    )
    members = compared.select(F.col("a").alias("former"), "b").join(leaders, "former").filter("a != b")
    return members.select("a", "b", "former").unionByName(leaders.select("a", F.col("former").alias("b"), "former"))


def _linked(min_percent: int) -> Column:
    union = F.col("a_size") + F.col("b_size") - F.col("shared")
    return F.col("shared") * 100 >= union * min_percent


def _open_pairs(
    compared: DataFrame, grouped: DataFrame, found: DataFrame, min_percent: int, tables: RunTables
) -> DataFrame:
    """Pairs ``a, b`` of different components that may be linked although no leader joins them."""
    component = found.select(F.col("node").alias("b"), "component")
    led = compared.join(component, "b", "left").select(
        F.col("a").alias("leader"),
        F.col("b").alias("node"),
        F.coalesce("component", "b").alias("component"),
        F.col("b_size").alias("size"),
        "shared",
        "besides",
    )
    main = found.select(F.col("node").alias("leader"), F.col("component").alias("main"))
    apart = led.join(main, "leader", "left").filter("component != coalesce(main, leader)").drop("main")

    def other(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.select(*keys, *(F.col(c).alias(f"other_{c}") for c in rows.columns if c not in keys))

    # A link needs this many common shingles besides. In an order that all members of a
    # leader share, the first of them is then no further back than this in either set;
    # with the rarest ahead, few others have it. What one member alone has can't be common.
    needed = F.greatest(F.ceil(F.col("size") * min_percent / 100) - F.col("shared"), F.lit(1))
    first = F.greatest(F.size("others_have") - needed + 1, F.lit(0)).cast("int")
    with_besides = led.join(apart.select("leader").distinct(), "leader", "left_semi").select(
        "leader", "node", F.explode("besides").alias("shingle")
    )
    spread = with_besides.groupBy("leader", "shingle").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    ordered = (
        with_besides.join(spread, ["leader", "shingle"])
        .groupBy("node")
        .agg(F.array_sort(F.collect_list(F.struct("members", "shingle"))).alias("others_have"))
    )
    rarest = tables.save(
        ordered.join(led.drop("besides"), "node")
        .select("*", F.posexplode(F.slice("others_have", F.lit(1), first)).alias("at", "entry"))
        .withColumn("after", F.size("others_have") - F.col("at") - 1)
        .select("leader", "node", "component", "size", "shared", "entry.shingle", "after")
    )

    def enough(most: Column) -> Column:
        """Whether two sets that have ``most`` in common can be linked."""
        return most * (100 + min_percent) >= (F.col("size") + F.col("other_size")) * min_percent

    differ = "component != other_component"
    with_leader = F.least("shared", "other_shared")
    # At the first shingle that two sets share besides, only those after it can be common too.
    without = F.least("after", "other_after") + 1
    common = (
        rarest.join(apart.select("node"), "node", "left_semi")
        .join(other(rarest, "leader", "shingle"), ["leader", "shingle"])
        .filter(enough(with_leader + without))
    )
    parts = apart.drop("besides").join(other(led.drop("besides"), "leader"), "leader").filter(
        enough(with_leader)
    )

    # A class without a leader leads itself.
    placed = (
        grouped.select("key", "node")
        .join(led.select("node", "leader", "component"), "node", "left")
        .join(found.withColumnRenamed("component", "own"), "node", "left")
        .select(
            "key",
            "node",
            F.coalesce("leader", "node").alias("leader"),
            F.coalesce("component", "own", "node").alias("component"),
        )
    )
    mixed = placed.groupBy("key").agg(
        F.min("leader").alias("low"), F.max("leader").alias("high")
    ).filter("low != high")
    placed = placed.join(mixed.select("key"), "key")
    across = placed.join(other(placed, "key"), "key").filter(
        "node < other_node AND leader != other_leader AND leader != other_node AND node != other_leader"
    )
    pairs = [rows.filter(differ).select("node", "other_node") for rows in (common, parts, across)]
    return (
        pairs[0]
        .unionByName(pairs[1])
        .unionByName(pairs[2])
        .select(F.least("node", "other_node").alias("a"), F.greatest("node", "other_node").alias("b"))
        .distinct()
    )


def _judged(docs: DataFrame, shingle_words: int, min_percent: int) -> DataFrame:
    """What :func:`find_near_copies` returns, and each row's ``text_sha256``."""
    tables = RunTables(docs.sparkSession, "near-copies")
    sketches = tables.save(_sketches(docs, shingle_words))
    members = sketches.filter("digest IS NOT NULL")
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_sha256")
    classes = tables.save(
        members.groupBy("digest")
        .agg(F.min(order).alias("first"), F.first("registers").alias("registers"), F.first("n_shingles").alias("n"))
        .withColumn("node", F.monotonically_increasing_id())
    )

    width = BAND_REGISTERS * 2
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(REGISTERS // BAND_REGISTERS - 1)),
        lambda i: F.xxhash64(i, F.substring(F.col("registers"), i * width + 1, F.lit(width))),
    )
    bands = classes.select("node", F.explode(keys).alias("key"))
    shared = tables.save(bands.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    grouped = tables.save(bands.join(shared, "key"))
    partners = grouped.groupBy("node").agg(F.sum("n").alias("partners"))
    leads = grouped.join(partners, "node").groupBy("key").agg(
        F.max(F.struct("partners", (-F.col("node")).alias("node"))).alias("lead")
    )
    chosen = (
        grouped.join(tables.save(leads), "key")
        .groupBy("node")
        .agg(F.max("lead").alias("lead"))
        .select((-F.col("lead.node")).alias("a"), F.col("node").alias("b"))
        .filter("a != b")
    )

    def compare(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            digests = classes.select(F.col("node").alias(side), F.col("digest").alias(f"{side}_digest"))
            pairs = pairs.join(digests, side)
        return tables.save(_compared(docs, tables.save(pairs), shingle_words))

    compared = compare(chosen)
    links = compared.filter(_linked(min_percent)).select("a", "b")
    better = tables.save(_better_leaders(compared))
    if not better.isEmpty():
        again = compare(better.select("a", "b"))
        links = links.unionByName(again.filter(_linked(min_percent)).select("a", "b")).distinct()
        # Everyone has one leader: a former one joins its group only if it had none.
        unled = better.filter("b = former").join(compared.select("b"), "b", "left_anti")
        led = better.filter("b != former").select("a", "b").unionByName(unled.select("a", "b"))
        compared = tables.save(
            compared.join(better.select(F.col("former").alias("a")).distinct(), "a", "left_anti").unionByName(
                again.join(led, ["a", "b"], "left_semi")
            )
        )
    found = connected_components(links, tables)
    rest = tables.save(_likely(_open_pairs(compared, grouped, found, min_percent, tables), classes, min_percent))
    if not rest.isEmpty():
        more = tables.save(
            _compared(docs, rest, shingle_words).filter(_linked(min_percent)).select("a", "b")
        )
        if not more.isEmpty():
            found = connected_components(links.unionByName(more), tables)

    named = classes.join(found, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")
    )
    firsts = named.groupBy("component").agg(F.min("first").alias("first"))
    groups = tables.save(named.drop("first").join(firsts, "component").select("digest", "first"))
    is_first = F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_sha256") == F.col("first.text_sha256"))
    return sketches.join(groups, "digest", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        (F.col("first").isNull() | is_first).alias("kept"),
        "text_sha256",
    )


def find_near_copies(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT
) -> DataFrame:
    """Groups of similar documents (``doc_id``, ``text``): one row per input row.

    Returns ``doc_id, n_shingles, component_id, kept``. Words are separated by
    white space, with A-Z lower-cased; a text's set holds its different
    shingles of ``shingle_words`` words, or all its words as one if there are
    fewer. Documents whose sets share at least ``min_percent`` percent of their
    union are linked; a group is all that can be reached over links, named by
    its smallest ``doc_id``, and the document of that name is kept. Null, empty
    and blank texts have no shingles and form no groups. Rows that repeat an
    id count as one document if their texts are equal; of different texts in a
    group that share its name, one is kept. Null ids never name a group that
    has others. Columns other than the two are not read.
    """
    return _judged(docs, shingle_words, min_percent).drop("text_sha256")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of :func:`find_near_copies`, and all without a group.

    All columns stay. Rows are told apart by id and text, so an id that is null
    or repeated takes no other document with it.
    """
    tables = RunTables(docs.sparkSession, "near-copies-dropped")
    judged = _judged(docs, SHINGLE_WORDS, MIN_PERCENT).filter("n_shingles > 0")
    return keep_once(docs, judged.select("doc_id", "text_sha256", "kept"), _text_sha(), tables)
