"""Exact duplicates by deterministic naming of text blocks.

A text is cut into blocks of a fixed size, and every different block gets an
integer name. Adjacent names are then paired, every different pair gets a
name of its own, and so on, until one name is left for the whole text. Equal
texts end with equal names, and different texts never share one.

A name is a 64-bit bucket number plus a rank: the different blocks that fall
into one bucket are sorted, and the rank is a block's place among them. Names
therefore depend only on the texts, not on partitions or on the run, and a
retried task gives the same ones. Finding the buckets that hold more than one
block is an aggregation that merges equal blocks before its shuffle, so a
block that a third of all documents share costs one row per task. As long as
no bucket holds two (nearly always), all ranks are 0 and no join is needed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.sources.workspace import RunTables

BLOCK_BYTES = 1024
_IDENTITY = ["levels", "name"]
_FILTER_WORDS = 1 << 20


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def single_spaced(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    spaced = F.coalesce(text, F.lit(""))
    for character in "\t\n\x0b\x0c\r":
        spaced = F.replace(spaced, F.lit(character), F.lit(" "))
    # Plain replacement is much faster than a pattern, which only some texts need.
    return _once(
        spaced,
        lambda t: F.when(F.contains(t, F.lit("  ")), F.regexp_replace(t, "  +", " ")).otherwise(t),
    )


def _blocks(data: Column, size: int) -> Column:
    last = F.greatest(F.ceil(F.octet_length(data) / size).cast("int"), F.lit(1)) - 1
    return F.transform(
        F.sequence(F.lit(0), last), lambda i: F.substring(data, i * F.lit(size) + 1, F.lit(size))
    )


def _bucket(part: Column, bits: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(part), 64 - bits)


def _named(rows: DataFrame, bits: int) -> DataFrame:
    """Replace the array ``parts`` by ``names``, one name for each different part."""
    # There is always a part; the outer form spares Spark a check that computes them twice.
    parts = rows.select(F.explode_outer("parts").alias("part")).select(
        _bucket(F.col("part"), bits).alias("bucket"), "part"
    )
    crowded = (
        parts.groupBy("bucket")
        .agg(F.min("part").alias("low"), F.max("part").alias("high"))
        .filter("low != high")
        .select("bucket")
    )
    if crowded.isEmpty():
        names = F.transform(
            "parts", lambda p: F.struct(_bucket(p, bits).alias("bucket"), F.lit(0).alias("rank"))
        )
        return rows.withColumn("names", names).drop("parts")

    ranks = (
        parts.join(crowded, "bucket", "left_semi")
        .distinct()
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("bucket").orderBy("part")) - 1
        )
    )
    others = [c for c in rows.columns if c not in ("parts", "row")]
    placed = rows.select(
        "row", F.struct(*others).alias("others"), F.posexplode("parts").alias("at", "part")
    ).withColumn("bucket", _bucket(F.col("part"), bits))
    name = F.struct("bucket", F.coalesce("rank", F.lit(0)).alias("rank"))
    return (
        placed.join(ranks, ["bucket", "part"], "left")
        .groupBy("row")
        .agg(
            F.first("others").alias("others"),
            F.sort_array(F.collect_list(F.struct("at", name.alias("name")))).alias("named"),
        )
        .select("row", "others.*", F.col("named.name").alias("names"))
    )


def name_texts(
    docs: DataFrame, tables: RunTables, block_bytes: int = BLOCK_BYTES, bucket_bits: int = 64
) -> DataFrame:
    """One row per row of ``docs``: ``row, doc_id, text_sha256, levels, name``.

    Two rows have the same ``(levels, name)`` exactly when their texts are
    equal after :func:`single_spaced`. ``row`` numbers the rows, so that rows
    repeated as a whole stay apart.
    """
    data = F.encode(single_spaced(F.col("text")), "UTF-8")
    made = _once(
        data,
        lambda d: F.struct(F.sha2(d, 256).alias("sha256"), _blocks(d, block_bytes).alias("parts")),
    )
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", made.alias("made"))
    parts = rows.select(
        "row", "doc_id", F.col("made.sha256").alias("text_sha256"), F.lit(0).alias("levels"), "made.parts"
    )
    named = tables.save(_named(parts, bucket_bits))
    longest = named.agg(F.max(F.size("names"))).first()[0] or 1
    whole = named.filter(F.size("names") == 1)
    for level in range(1, (longest - 1).bit_length() + 1):
        pairs = F.transform(
            F.sequence(F.lit(0), F.expr("(size(names) - 1) div 2").cast("int")),
            lambda i: F.struct(
                F.get("names", i * 2).alias("left"), F.get("names", i * 2 + 1).alias("right")
            ),
        )
        longer = named.filter(F.size("names") > 1)
        paired = longer.withColumns({"parts": pairs, "levels": F.lit(level)}).drop("names")
        named = tables.save(_named(paired, bucket_bits))
        whole = whole.unionByName(named.filter(F.size("names") == 1))
    return whole.withColumn("name", F.get("names", F.lit(0))).drop("names")


def find_copies(
    docs: DataFrame, block_bytes: int = BLOCK_BYTES, bucket_bits: int = 64
) -> DataFrame:
    """Exact copies among documents (``doc_id``, ``text``): one row per input row.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are
    equal when they are identical with every run of white space taken as one
    space; null counts as empty. The row with the smallest ``doc_id`` of a
    group stays (null ids come last); of rows that repeat that id, one stays.
    An empty table gives an empty result. Other columns are not read.
    """
    tables = RunTables(docs.sparkSession, "exact-copies")
    named = name_texts(docs, tables, block_bytes, bucket_bits)
    order = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    groups = tables.save(
        named.groupBy(*_IDENTITY).agg(
            F.min(order).alias("first"), F.count(F.lit(1)).alias("group_size")
        )
    )
    return named.join(groups, _IDENTITY).select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "text_sha256",
    )


def _split_by_id(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose id may be among ``ids``, and those whose id is not.

    The ids fill a blocked Bloom filter of one 64-bit word per row, with at most
    ``_FILTER_WORDS`` rows, so it can be broadcast however many ids there are.
    """
    words = min(max(ids.count() // 4, 1), _FILTER_WORDS)
    hashed = F.xxhash64("doc_id")
    bits = F.lit(0).cast("bigint")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    at = F.pmod(F.shiftrightunsigned(hashed, 24), F.lit(words))
    known = F.broadcast(ids.groupBy(at.alias("at")).agg(F.bit_or(bits).alias("word"))).alias("known")
    marked = docs.select(F.struct("*").alias("row"), at.alias("at"), bits.alias("bits")).join(known, "at", "left")
    held = F.coalesce(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"), F.lit(False))
    return marked.filter(held).select("row.*"), marked.filter(~held).select("row.*")


def keep_once(docs: DataFrame, judged: DataFrame, sha: Column, tables: RunTables) -> DataFrame:
    """The rows of ``docs`` without those that ``judged`` rejects.

    ``judged`` has a row ``doc_id, text_sha256, kept`` for each row that may go;
    ``sha`` computes the same hash from a row of ``docs``. Of judged rows that
    share an id and a text one stays if any is kept. Only rows whose id is among
    the rejected ones are hashed and joined; the others stay where they are.
    """
    fate = judged.groupBy("doc_id", "text_sha256").agg(
        F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")
    )
    fate = tables.save(fate.filter(~F.col("kept") | (F.col("n") > 1)))
    suspected, others = _split_by_id(docs, fate.select("doc_id"))

    def matching(of: DataFrame) -> Column:
        return F.col("d.doc_id").eqNullSafe(of["doc_id"]) & (sha == of["text_sha256"])

    kept = others.unionByName(suspected.alias("d").join(fate, matching(fate), "left_anti"))
    repeated = fate.filter("kept")
    if repeated.isEmpty():
        return kept
    once = suspected.alias("d").join(repeated, matching(repeated), "left_semi")
    number = F.row_number().over(Window.partitionBy("doc_id", sha).orderBy("doc_id"))
    once = once.withColumn("__copy", number).filter("__copy = 1").drop("__copy")
    return kept.unionByName(once)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without exact copies, with all their columns.

    Of equal texts the row with the smallest ``doc_id`` stays, as in
    :func:`find_copies`. Ids are taken to identify documents: rows that share
    an id and a text count as one document delivered more than once.
    """
    tables = RunTables(docs.sparkSession, "drop-copies")
    copies = tables.save(find_copies(docs).select("doc_id", "kept", "text_sha256"))
    return keep_once(docs, copies, F.sha2(single_spaced(F.col("text")), 256), tables)
