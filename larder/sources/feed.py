"""The raw JSON Lines feed: one row per landed line.

A line is identified by ``(file_name, line_no)``; a file delivered twice
stores exact copies of its rows. Because copies are identical, every per-line
step (parsing, filtering, projecting) gives identical results for them, so
the jobs here parse and narrow each line first and only then keep one row
per key. The dedup shuffle then carries parsed fields or a few flags instead
of the raw line text, and a hot file still spreads over many tasks because
its line numbers differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.json_lines import blank_line, parse_object
from larder.sources.tables import RECIPE_FIELDS

LINE_KEY = ("file_name", "line_no")


def distinct_lines(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no), for rows whose other columns are fixed-width."""
    return feed.dropDuplicates(list(LINE_KEY))


def distinct_copies(rows: DataFrame) -> DataFrame:
    """One row per (file_name, line_no) when rows of a key are exact copies.

    Copies of a line, and anything computed from a line alone, are equal in
    every column, so a whole-row ``distinct`` keeps exactly one per key. It
    plans as a hash aggregate; ``dropDuplicates`` on the key would need
    ``first()`` over text columns and fall back to a sort-based aggregate.
    Repartitioning on the key first makes the one shuffle hash only the key
    (that partitioning already satisfies the aggregate), not the long text.
    """
    return rows.repartition(*LINE_KEY).distinct()


def parse_lines(
    lines: DataFrame, line_col: str = "line", fields: Sequence[str] = RECIPE_FIELDS
) -> DataFrame:
    """Parse non-blank lines into recipe fields (by default all nine).

    Adds ``malformed`` (not exactly one JSON object) and the string
    ``fields``, which are all NULL for a malformed line. Blank lines are
    dropped. Other columns of ``lines`` pass through. No dedup: see
    :func:`json_scan`. Whether a line is well formed does not depend on
    ``fields`` (the whole line is always checked); asking only for the fields
    a job uses saves copying the others, such as long descriptions, out of
    every line.
    """
    line = F.col(line_col)
    well_formed, record = parse_object(line, fields)
    parsed = lines.filter(~blank_line(line)).withColumn("_record", record)
    return parsed.select(
        *lines.columns,
        F.col("_record").isNull().alias("malformed"),
        *[F.col("_record")[name].alias(name) for name in fields],
    )


def json_scan(feed: DataFrame) -> DataFrame:
    """Recipe rows parsed from the feed with the fixed nine-field schema, one per line."""
    parsed = parse_lines(feed.select(*LINE_KEY, "line"))
    return distinct_copies(parsed.select(*LINE_KEY, "malformed", *RECIPE_FIELDS))


def quarantine(feed: DataFrame) -> DataFrame:
    """Lines that are not blank and not one JSON object, as stored, one per key.

    Malformed lines are picked out before the dedup, so only they are shuffled.
    """
    line = F.col("line")
    well_formed, _ = parse_object(line, ("name",))
    bad = feed.filter(~blank_line(line) & ~well_formed)
    return distinct_copies(bad.select(*LINE_KEY, "arrived_at", "line"))
