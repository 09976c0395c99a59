"""The difficulty report over recipe pages as they stand now, kept as a stream.

State holds the current version of every page: which line it came from and its total
minutes. A newer version replaces the old one, and its total with it; an older one, or
a line delivered again, changes nothing. After each batch the pages in state are
counted anew per total, of which there are few, so a replayed batch gives the same
result. That count reads one short row per page, however few pages a batch changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from larder.functions.difficulty import difficulty
from larder.functions.text import contains_ignoring_case
from larder.operators.recipes import DEFAULT_TERM, with_duration_minutes, with_total_time
from larder.plans.terms import grouped_report
from larder.sources.feed import parse_lines
from larder.sources.tables import table_stream_path
from larder.sources.workspace import run_dir
from larder.streaming.feed import read_feed_stream, read_output, start_batches

COUNTS_SCHEMA = "total INT, n BIGINT"
# Totals are never negative; these stand for a match without a total and for no match.
_NO_TOTAL, _NO_MATCH = -1, -2
_VERSION = ["arrived", "file_name", "line_no"]


def _versions(feed: DataFrame, term: str) -> DataFrame:
    """``page, arrived, file_name, line_no, total`` of each recipe; a recipe without a URL is its own page."""
    recipes = parse_lines(feed, fields=("url", "ingredients", "cookTime", "prepTime")).filter("NOT malformed")
    has_page = F.coalesce(F.col("url") != "", F.lit(False))
    matches = F.coalesce(contains_ignoring_case(F.col("ingredients"), term), F.lit(False))
    return with_total_time(with_duration_minutes(recipes)).select(
        F.when(has_page, F.concat(F.lit("url "), "url"))
        .otherwise(F.concat(F.lit("line "), "line_no", F.lit(" "), "file_name"))
        .alias("page"),
        F.unix_micros("arrived_at").alias("arrived"),
        "file_name",
        "line_no",
        F.when(matches, F.coalesce("total_time", F.lit(_NO_TOTAL))).otherwise(_NO_MATCH).alias("total"),
    )


def start_pages_report(
    feed: DataFrame,
    checkpoint: str,
    output: str,
    term: str = DEFAULT_TERM,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the stream; :func:`read_pages_report` gives the report after its newest batch."""
    newest = F.max(F.struct(*_VERSION, "total")).alias("newest")
    current = _versions(feed, term).groupBy("page").agg(newest).select("newest.total")

    def count(pages: DataFrame, batch_id: int) -> DataFrame:
        return pages.filter(F.col("total") != _NO_MATCH).groupBy("total").agg(F.count("*").alias("n"))

    return start_batches(current, "complete", checkpoint, output, count, available_now, processing_time)


def read_pages_report(spark: SparkSession, output: str) -> DataFrame:
    """``difficulty, avg_total_cooking_time`` over the pages as of the stream's newest batch."""
    counts = read_output(spark, output, COUNTS_SCHEMA)
    totals = counts.select(F.when(F.col("total") != _NO_TOTAL, F.col("total")).alias("total_time"), "n")
    return grouped_report(totals.withColumn("difficulty", difficulty(F.col("total_time"))), [])


def current_pages_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the stream over the stored feed until it is caught up; return the report."""
    folder = run_dir(spark, "stream-pages")
    feed = read_feed_stream(spark, table_stream_path(warehouse, "recipe_lines"))
    start_pages_report(feed, f"{folder}/checkpoint", f"{folder}/counts").awaitTermination()
    return read_pages_report(spark, f"{folder}/counts")
