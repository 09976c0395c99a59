"""URL filtering by a list of host and path rules.

A rule names a host and the start of a path. The listed addresses fill a
blocked Bloom filter: one row per block, each a 64-bit word, at most
``blocks`` rows however long the list is, so the filter can be broadcast. Each
different page address is split into the rule addresses that would cover it;
those that the filter lets through go to an exact join with the list, which
removes the false positives. Everything is built from DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILTER_BLOCKS = 1 << 16


def _host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    pattern = r"^(?s:.*?)://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 1)
    path = F.regexp_extract(F.coalesce(url, F.lit("")), pattern, 2)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def _block_and_bits(host: Column, path: Column, blocks: int) -> tuple[Column, Column]:
    """The block that an address belongs to and its four bits there."""
    hashed = F.xxhash64(host, path)
    bits = F.lit(0).cast("bigint")
    for shift in (0, 6, 12, 18):
        place = F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), place))
    return F.pmod(F.shiftrightunsigned(hashed, 24), F.lit(blocks)), bits


def _covering(rules: DataFrame) -> Column:
    """All rule addresses that could cover ``(host, path)``, as an array of structs.

    Only host endings with as many labels as some rule has, and path starts
    as long as some rule's, can be in the list.
    """
    sizes = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"),
        F.array_sort(F.collect_set(F.length("path"))).alias("lengths"),
    ).first()
    labels = F.split("host", r"\.")
    first = F.greatest(F.size(labels) - F.lit(sizes["labels"] or 0), F.lit(0))
    hosts = F.transform(
        F.sequence(first, F.size(labels) - 1),
        lambda i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."),
    )
    lengths = F.filter(
        F.array(*map(F.lit, sizes["lengths"])).cast("array<int>"), lambda n: n <= F.length("path")
    )
    paths = F.transform(lengths, lambda n: F.substring(F.col("path"), F.lit(1), n))
    return F.flatten(
        F.transform(
            hosts, lambda h: F.transform(paths, lambda p: F.struct(h.alias("host"), p.alias("path")))
        )
    )


def judge_urls(pages: DataFrame, rules: DataFrame, blocks: int = FILTER_BLOCKS) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages`` (column ``url``).

    ``rules`` has ``host``, ``path`` and ``verdict`` (``allow`` or ``block``).
    A rule fits its host and all subdomains when the URL's path starts with
    the rule's path. The rule with the longest host and path together wins,
    then the one with the longer host; of rules with the same address
    ``block`` wins. A URL without a rule is not listed and is allowed, as is
    one that is null or has no ``://``. Rows that repeat are all judged, and
    columns of ``pages`` with one of the four names are replaced. Rules with a
    null host or path fit nothing.
    """
    listed = (
        rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull())
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
    )
    block, bits = _block_and_bits(F.col("host"), F.col("path"), blocks)
    words = listed.groupBy(block.alias("block")).agg(F.bit_or(bits).alias("word"))

    host, path = _host_and_path(F.col("url"))
    judged = pages.drop("host", "path", "rule", "verdict").withColumns({"host": host, "path": path})
    addresses = judged.select("host", "path").distinct()
    candidates = addresses.select(
        "host", "path", F.explode(_covering(listed)).alias("listed")
    ).select("host", "path", F.col("listed.host").alias("on"), F.col("listed.path").alias("start"))
    block, bits = _block_and_bits(F.col("on"), F.col("start"), blocks)
    possible = (
        candidates.withColumns({"block": block, "bits": bits})
        .join(F.broadcast(words), "block")
        .filter(F.col("word").bitwiseAND(F.col("bits")) == F.col("bits"))
    )
    exact = possible.join(
        listed.select(F.col("host").alias("on"), F.col("path").alias("start"), "verdict"),
        ["on", "start"],
    )
    longest = F.struct(
        (F.length("on") + F.length("start")).alias("size"),
        F.length("on").alias("host_size"),
        F.concat("on", "start").alias("rule"),
        "verdict",
    )
    verdicts = exact.groupBy("host", "path").agg(F.max(longest).alias("best"))
    return (
        judged.join(verdicts, ["host", "path"], "left")
        .withColumns(
            {"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit("allow"))}
        )
        .select(*judged.columns, "rule", "verdict")
    )
