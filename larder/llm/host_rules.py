"""Text-quality rules judged for whole hosts as well as for single documents.

Each document is counted once (words, symbols, repeated lines and passages) and
held against a list of rules. Failures are added up by host. A host of few
documents says little, so its failure rate is drawn towards the rate of all:
the rates of the hosts themselves give a beta prior (by their mean and
variance), and the shrunk rate is the mean after seeing the host's documents. A
host that fails too often by any rule loses all its documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text_arrays import (
    EXACT_CODES,
    SPACE,
    line_spans,
    mix,
    span_hashes,
    text_slices,
    utf8,
    word_spans,
)
from larder.sources.workspace import RunTables

MAX_HOST_FAILURES = 0.5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# What a document fails by itself, and what only tells about its host.
BASE_RULES = {
    "few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 10 * n_words",
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_WINDOW = 3
# A host's documents are joined with its verdict in this many parts.
_PARTS = 16


def _per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many flags are set between each two bounds."""
    sums = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _repeats(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs again in its row, and whether it occurred earlier there."""
    _, first, group, counts = np.unique(
        mix(hashes + mix(rows.astype(np.uint64) + np.uint64(1))),
        return_index=True,
        return_inverse=True,
        return_counts=True,
    )
    return counts[group] > 1, first[group] != np.arange(len(hashes))


def text_counts(texts: pa.Array) -> list[np.ndarray]:
    """The figures named in ``COUNTS`` for each text."""
    data, offsets = utf8(texts)
    starts, ends, first = word_spans(data, offsets, ~SPACE)
    n_words = np.diff(first)
    rows = np.repeat(np.arange(len(texts)), n_words)

    words = span_hashes(data, starts, ends, EXACT_CODES)
    windows = np.flatnonzero(rows[: 1 - _WINDOW] == rows[_WINDOW - 1 :]) if len(rows) >= _WINDOW else rows[:0]
    hashes = np.zeros(len(windows), np.uint64)
    for i in range(_WINDOW):
        hashes = mix(hashes + words[windows + i])
    repeated = windows[_repeats(rows[windows], hashes)[0]]
    covered = np.zeros(len(rows), bool)
    for i in range(_WINDOW):
        covered[repeated + i] = True

    line_starts, line_ends, first_line = line_spans(data, offsets)
    solid = np.concatenate(([0], np.cumsum(~SPACE[data], dtype=np.int64)))
    filled = solid[line_ends] > solid[line_starts]
    line_rows = np.repeat(np.arange(len(texts)), np.diff(first_line))
    again = np.zeros(len(filled), bool)
    lines = span_hashes(data, line_starts[filled], line_ends[filled], EXACT_CODES)
    again[filled] = _repeats(line_rows[filled], lines)[1]
    return [
        n_words,
        _per_row(~SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        _per_row(_SYMBOLS[data], offsets),
        _per_row(filled, first_line),
        _per_row(again, first_line),
        _per_row(covered, first),
    ]


def _counted(docs: DataFrame, host: Column) -> DataFrame:
    """``doc_id, host`` and the counts of every document."""

    def rows(batches):
        for part in text_slices(batches):
            counts = [pa.array(c, pa.int64()) for c in text_counts(part.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("host"), *counts], names=["doc_id", "host", *COUNTS]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, host string, " + ", ".join(f"{name} bigint" for name in COUNTS)
    return docs.select("doc_id", host.cast("string").alias("host"), "text").mapInArrow(rows, schema)


def shrunk_rates(hosts: DataFrame, rules: list[str]) -> DataFrame:
    """Replace each rule's failure count by the host's failure rate under the beta prior.

    ``hosts`` has a row per host with its number of documents ``n`` and its
    failures by rule. If hosts differ no more than chance explains, each gets
    the rate of all documents.
    """
    totals = hosts.agg(
        F.count("*").alias("hosts"), F.sum("n").alias("n"), *(F.sum(rule).alias(rule) for rule in rules)
    ).first()
    means = {rule: totals[rule] / totals["n"] if totals["n"] else 0.0 for rule in rules}
    spreads = hosts.agg(
        *(F.sum(F.col("n") * F.pow(F.col(rule) / F.col("n") - means[rule], 2)).alias(rule) for rule in rules)
    ).first()

    def rate(rule: str) -> Column:
        mean, chance = means[rule], means[rule] * (1 - means[rule])
        if not chance or totals["hosts"] < 2:
            return F.lit(mean)
        # The hosts' variance beyond that of drawing n documents each.
        between = (spreads[rule] - chance * (totals["hosts"] - 1)) / totals["n"]
        if between <= 0:
            return F.lit(mean)
        weight = max(chance / between - 1, 0.0)
        return (F.col(rule) + mean * weight) / (F.col("n") + weight)

    return hosts.select("host", "n", *(rate(rule).alias(rule) for rule in rules))


def judge_by_host(docs: DataFrame, host: Column, max_failures: float = MAX_HOST_FAILURES) -> DataFrame:
    """Quality counts and verdict of every document (``doc_id``, ``text``); ``host`` names its host.

    Returns ``doc_id``, the counts, ``base_failed`` (the document breaks a rule
    of its own) and ``kept``, which is false for those and for all documents of
    a host whose shrunk failure rate by any rule is above ``max_failures``.
    Words are separated by ASCII white space; a repeated word lies in a passage
    of three words that the text has more than once, the first time included.

    Null and empty texts have no words and fail. Documents without a host (null)
    are judged by themselves. Repeated rows count, and are returned, each; an
    empty table gives an empty result. Columns not named here are not read.
    """
    tables = RunTables(docs.sparkSession, "host-rules")
    counted = tables.save(_counted(docs, host))
    failures = [F.sum(F.expr(rule).cast("bigint")).alias(name) for name, rule in HOST_RULES.items()]
    hosts = tables.save(
        counted.filter("host IS NOT NULL").groupBy("host").agg(F.count("*").alias("n"), *failures)
    )
    worst = F.greatest(*HOST_RULES)
    rejected = shrunk_rates(hosts, list(HOST_RULES)).filter(worst > max_failures).select("host")
    # One host may have a third of all documents, so it is joined in parts.
    in_parts = rejected.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))))
    failed = F.expr(" OR ".join(f"({rule})" for rule in BASE_RULES.values()))
    return (
        counted.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int"))
        .join(in_parts.withColumn("host_failed", F.lit(True)), ["host", "part"], "left")
        .select(
            "doc_id", *COUNTS, failed.alias("base_failed"), (~failed & F.col("host_failed").isNull()).alias("kept")
        )
    )
