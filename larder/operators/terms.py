"""Many ingredient terms matched against recipe text in one pass.

Matching every recipe against every term one by one costs
``recipes x terms`` substring tests and, written as a join, is a nested-loop
join over all pairs. Instead the distinct terms are compiled into one
Aho-Corasick automaton that finds every term occurring in a text in a single
scan of that text, so the cost grows with the text, not with the number of
terms, and only real matches are produced.

The automaton is built once per Python worker from a broadcast list of
terms. The term list is bounded before it is broadcast: beyond
``max_terms_per_pass`` distinct terms or ``MAX_TERM_CHARS_PER_PASS``
characters the list is split by hash into chunks and each chunk is one more
pass over the recipes, so no term list of unbounded size is ever sent to the
driver or the executors.

Each task also pre-aggregates its matches to ``(term, payload, n)`` before
the shuffle, so a term that matches a third of all recipes costs one row per
task and payload value, not one row per recipe.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from larder.sources.workspace import RunTables

MAX_TERMS_PER_PASS = 50_000
# Bound on the characters of one pass's terms, which sizes the broadcast and
# each worker's automaton (tens of bytes per character).
MAX_TERM_CHARS_PER_PASS = 2_000_000

# The per-batch matcher below runs in executor Python workers. Shipping this
# module's functions by value means executors need pandas and pyahocorasick
# but not this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _automaton(broadcast):
    """Build (or reuse) this worker's automaton for a broadcast term list.

    A Python worker keeps one object per broadcast, so the automaton is
    cached on it and built once per worker, not once per batch.
    """
    cached = getattr(broadcast, "_automaton", None)
    if cached is None:
        import ahocorasick

        terms = broadcast.value
        automaton = ahocorasick.Automaton()
        for index, term in enumerate(terms):
            if term:
                automaton.add_word(term, index)
        has_words = len(automaton) > 0
        if has_words:
            automaton.make_automaton()
        empty = [i for i, t in enumerate(terms) if t == ""]
        cached = (automaton if has_words else None, empty)
        broadcast._automaton = cached
    return cached


def _match_batches(
    search_ids: Sequence[int], broadcasts, text_cols: Sequence[str], payload: Sequence[str]
):
    """Per batch: for each search, find its terms in its text column and count."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        machines = [_automaton(b) for b in broadcasts]
        for batch in batches:
            # Payload values are compared by their number, which keeps NULLs equal.
            groups = batch.groupby(list(payload), dropna=False, sort=False) if payload else None
            numbers = groups.ngroup().tolist() if payload else [0] * len(batch)
            counts: Counter[tuple[int, int, int]] = Counter()
            for search, (text_col, (automaton, empty)) in enumerate(
                zip(text_cols, machines, strict=True)
            ):
                for number, text in zip(numbers, batch[text_col].tolist(), strict=True):
                    if text is None:
                        continue
                    found = set(empty)
                    if automaton is not None:
                        found.update(value for _, value in automaton.iter(text))
                    counts.update((search, index, number) for index in found)
            if not counts:
                continue
            first_rows: dict[int, int] = {}
            for row, number in enumerate(numbers):
                first_rows.setdefault(number, row)
            keys = list(counts)
            matched = batch.iloc[[first_rows[n] for _, _, n in keys]][list(payload)].reset_index(drop=True)
            matched.insert(0, "search", [search_ids[search] for search, _, _ in keys])
            matched.insert(1, "term", [broadcasts[search].value[i] for search, i, _ in keys])
            matched["n"] = list(counts.values())
            yield matched

    return run


def _split(sized: DataFrame, max_terms: int) -> list[DataFrame]:
    """Hash parts of ``sized`` within both bounds; a single term always fits."""
    n_terms, n_chars = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("_chars"), F.lit(0))).first()
    if n_terms == 0:
        return []
    fits = (F.col("n") == 1) | (
        (F.col("n") <= max_terms) & (F.col("chars") <= MAX_TERM_CHARS_PER_PASS)
    )
    parts = max(-(-n_terms // max_terms), min(n_terms, -(-n_chars // MAX_TERM_CHARS_PER_PASS)))
    while True:
        numbered = sized.withColumn("_part", F.pmod(F.xxhash64("term"), F.lit(parts)))
        sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("n"), F.sum("_chars").alias("chars"))
        if parts == 1 or sizes.filter(~fits).isEmpty():
            return [numbered.filter(F.col("_part") == part) for part in range(parts)]
        parts *= 2


def _term_chunks(terms: DataFrame, max_terms_per_pass: int) -> list[DataFrame]:
    """Distinct non-NULL terms in parts of bounded count and total length, not yet collected.

    A term longer than the bound makes a part of its own.
    """
    sized = (
        terms.select("term")
        .filter(F.col("term").isNotNull())
        .distinct()
        .withColumn("_chars", F.length("term"))
    )
    long = F.col("_chars") > MAX_TERM_CHARS_PER_PASS
    return _split(sized.filter(~long), max_terms_per_pass) + _split(sized.filter(long), 1)


def match_searches(
    texts: DataFrame,
    searches: Sequence[tuple[str, DataFrame]],
    payload: Sequence[str] = (),
    max_terms_per_pass: int = MAX_TERMS_PER_PASS,
) -> DataFrame:
    """Run several term searches over the same rows in one pass per term chunk.

    ``searches`` lists ``(text column, terms)`` pairs; ``terms`` has a string
    column ``term``. Matching is literal and case-sensitive: lower-case both
    sides beforehand for a case-insensitive search. An empty term matches
    every non-NULL text; NULL texts and NULL terms match nothing. Returns
    ``(search, term, *payload, n)``, ``search`` being the index in
    ``searches``, with one row per combination that occurs.

    One chunk of each search is collected and broadcast at a time. With more
    than one pass, each pass's counts are stored before the next chunk is read.
    """
    spark = texts.sparkSession
    payload = list(payload)
    schema = StructType(
        [StructField("search", IntegerType(), False), StructField("term", StringType(), False)]
        + [texts.schema[p] for p in payload]
        + [StructField("n", LongType(), False)]
    )
    chunks = [_term_chunks(terms, max_terms_per_pass) for _, terms in searches]
    # Searches without terms are left out, so their text never reaches Python.
    active = [i for i, own in enumerate(chunks) if own]
    if not active:
        return spark.createDataFrame([], schema)
    text_cols = [searches[i][0] for i in active]
    source = texts.select(*dict.fromkeys(text_cols), *payload)
    n_passes = max(len(chunks[i]) for i in active)
    stored = RunTables(spark, "term-matches") if n_passes > 1 else None
    union = None
    for p in range(n_passes):
        broadcasts = [
            spark.sparkContext.broadcast(
                [row.term for row in chunks[i][p].select("term").collect()] if p < len(chunks[i]) else []
            )
            for i in active
        ]
        counts = source.mapInPandas(_match_batches(active, broadcasts, text_cols, payload), schema)
        if stored is not None:
            counts = stored.save(counts.groupBy("search", "term", *payload).agg(F.sum("n").alias("n")))
            for shared in broadcasts:
                shared.destroy()
        union = counts if union is None else union.unionByName(counts)
    return union.groupBy("search", "term", *payload).agg(F.sum("n").alias("n"))


def match_terms(
    texts: DataFrame,
    terms: DataFrame,
    text_col: str,
    payload: Sequence[str] = (),
    max_terms_per_pass: int = MAX_TERMS_PER_PASS,
) -> DataFrame:
    """Count, per term and payload value, the rows whose ``text_col`` contains the term.

    Returns ``(term, *payload, n)``; see :func:`match_searches`.
    """
    matched = match_searches(texts, [(text_col, terms)], payload, max_terms_per_pass)
    return matched.drop("search")
