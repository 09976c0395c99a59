"""Removal of lines that many documents repeat, such as menus and notices.

Two Bloom filters are built over all lines: one of the hashes seen in a
document and one of those seen again in another. Only lines that the second
filter lets through are suspected; their full text is shuffled, counted per
document and confirmed exactly. Documents without a suspected line never
leave the task that reads them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.bloom import FILTER_WORDS, build_filters, may_contain
from larder.llm.text_arrays import line_spans, mix, span_hashes, strip_spans, text_slices, utf8
from larder.sources.workspace import RunTables

_MOST_FILTER_WORDS = 1 << 22
_WHITE = " \t\n\v\f\r"


def line_key(line: str) -> str:
    """What makes two lines the same: the stripped line with A-Z lower-cased."""
    return line.strip(_WHITE).encode("utf-8").lower().decode("utf-8")


def _long_lines(array: pa.Array, min_length: int):
    """Bytes, key spans, hashes and rows of all lines whose key is long enough."""
    data, offsets = utf8(array)
    starts, ends, first = line_spans(data, offsets)
    row = np.repeat(np.arange(len(array)), np.diff(first))
    starts, ends = strip_spans(data, starts, ends)
    characters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    long = np.flatnonzero(characters[ends] - characters[starts] >= min_length)
    starts, ends, row = starts[long], ends[long], row[long]
    return data, starts, ends, span_hashes(data, starts, ends), row, np.diff(first)


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_length: int = 20, filter_words: int | None = None
) -> DataFrame:
    """Documents (``doc_id``, ``text``) without the lines that others repeat.

    Lines whose key (see :func:`line_key`) has at least ``min_length`` code
    points and is found in at least ``min_docs`` documents are removed, except
    from the document with the largest ``doc_id`` holding it, which keeps all
    its copies. Returns ``doc_id, n_lines, n_dropped, text`` with one row per
    input row, ``n_lines`` as before the removal. A null or empty text is one
    empty line. Rows count as documents even if their ids repeat; all rows with
    the largest id keep the line, and null ids come before all others.

    The filters have ``filter_words`` 64-bit words, by default one for every five
    lines but at most 32 MB each, since every worker holds them. With more lines
    than that allows for, more of them are confirmed exactly.
    """
    spark = docs.sparkSession
    texts = docs.select("doc_id", "text")
    if filter_words is None:
        feeds = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n"), F.lit("")))
        n_lines = texts.agg(F.count("*") + F.coalesce(F.sum(feeds), F.lit(0))).first()[0]
        filter_words = min(max(n_lines // 5, FILTER_WORDS), _MOST_FILTER_WORDS)

    def hashes(batches):
        for part in text_slices(batches):
            _, _, _, found, row, _ = _long_lines(part.column("text"), min_length)
            # A line repeated within one document counts once.
            yield found[np.unique(mix(found + row.astype(np.uint64)), return_index=True)[1]]

    repeated = spark.sparkContext.broadcast(
        build_filters(texts.select("text"), hashes, filter_words).twice
    )

    def probe(batches):
        for part in text_slices(batches):
            data, starts, ends, found, row, n_lines = _long_lines(part.column("text"), min_length)
            suspects: list[dict[str, None] | None] = [None] * part.num_rows
            for i in np.flatnonzero(may_contain(repeated.value, found)):
                key = data[starts[i] : ends[i]].tobytes().lower().decode("utf-8")
                if suspects[row[i]] is None:
                    suspects[row[i]] = {}
                suspects[row[i]][key] = None
            keys = pa.array([None if s is None else list(s) for s in suspects], pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text"), pa.array(n_lines, pa.int64()), keys],
                names=["doc_id", "text", "n_lines", "suspects"],
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    probed = texts.mapInArrow(
        probe, f"doc_id {id_type}, text string, n_lines bigint, suspects array<string>"
    )
    tables = RunTables(spark, "repeated-lines")
    suspected = tables.save(
        probed.filter("suspects IS NOT NULL").withColumn("row", F.monotonically_increasing_id())
    )
    lines = suspected.select("row", "doc_id", F.explode("suspects").alias("key"))
    confirmed = tables.save(
        lines.groupBy("key")
        .agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("last"))
        .filter(F.col("n") >= min_docs)
        .select("key", "last")
    )
    dropped = (
        lines.join(confirmed, "key")
        .filter(~F.col("doc_id").eqNullSafe(F.col("last")))
        .groupBy("row")
        .agg(F.collect_list("key").alias("dropped"))
    )

    def remove(batches):
        for part in text_slices(batches):
            kept, counts = [], []
            for text, keys in zip(part.column("text"), part.column("dropped"), strict=True):
                lines, gone = text.as_py().split("\n"), set(keys.as_py() or ())
                left = [line for line in lines if line_key(line) not in gone] if gone else lines
                kept.append("\n".join(left))
                counts.append(len(lines) - len(left))
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    part.column("n_lines"),
                    pa.array(counts, pa.int64()),
                    pa.array(kept, pa.string()),
                ],
                names=["doc_id", "n_lines", "n_dropped", "text"],
            )

    schema = f"doc_id {id_type}, n_lines bigint, n_dropped bigint, text string"
    cleaned = (
        suspected.join(dropped, "row", "left")
        .select("doc_id", "text", "n_lines", "dropped")
        .mapInArrow(remove, schema)
    )
    untouched = probed.filter("suspects IS NULL").select(
        "doc_id", "n_lines", F.lit(0).cast("bigint").alias("n_dropped"), F.coalesce("text", F.lit("")).alias("text")
    )
    return untouched.unionByName(cleaned)
