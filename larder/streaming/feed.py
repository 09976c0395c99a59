"""Continuous reports over the JSON Lines feed with Structured Streaming.

The feed arrives as Parquet files of ``(file_name, line_no, arrived_at,
line)`` rows in a landing folder. Each job:

* reads the folder as a file stream (new files are picked up per trigger);
* counts every line once: ``dropDuplicates`` on ``(file_name, line_no)``
  keeps the keys already seen in the state store, so a file delivered twice,
  in the same or a later trigger, adds nothing the second time;
* keeps a small running aggregate in state (one row per difficulty, or per
  arrival day), written in complete mode;
* writes each trigger's full result with ``foreachBatch`` to a folder named
  for the batch, so replaying a batch after a failure is idempotent, and a
  reader gets the newest complete result even while the next is written;
* records progress in a checkpoint folder, so a stopped job resumes from the
  last committed batch without losing or recounting lines.

There is no event-time watermark: rows are not stored in arrival order and
late rows must still count, so the seen-keys state is kept for the life of
the stream. It is kept by RocksDB, on disk rather than in executor memory. The
aggregate state itself stays a handful of rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from larder.functions.difficulty import DEFAULT_THRESHOLDS, Thresholds, exact_sum, rounded_mean
from larder.functions.dates import utc_date
from larder.functions.json_lines import blank_line, json_string_field, parse_object
from larder.functions.text import contains_ignoring_case
from larder.operators.recipes import DEFAULT_TERM, classify
from larder.sources.feed import LINE_KEY, parse_lines
from larder.sources.tables import FEED_SCHEMA, REPORT_FIELDS, table_stream_path
from larder.sources.workspace import run_dir

REPORT_SCHEMA = "difficulty STRING, avg_total_cooking_time DECIMAL(38,2)"
QUALITY_SCHEMA = (
    "arrival_date DATE, n_lines BIGINT, n_blank BIGINT, n_malformed BIGINT, n_beef BIGINT"
)


def read_feed_stream(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
    max_bytes_per_trigger: int = 100 << 30,
) -> DataFrame:
    """The landing folder (and, with ``recursive``, its subfolders) as a stream of feed rows.

    A backlog is read in batches of at most ``max_bytes_per_trigger`` or, if it
    is given, ``max_files_per_trigger``, so a stop loses one batch's work.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    return reader.parquet(folder)


def report_state(
    feed: DataFrame, term: str = DEFAULT_TERM, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Running exact sum and count of total minutes per difficulty.

    Lines are parsed, matched and reduced to ``(key, difficulty, total)``
    before the dedup, so the seen-keys state holds only matching lines and
    the shuffle carries no text.
    """
    recipes = parse_lines(feed, fields=REPORT_FIELDS)
    matched = recipes.filter(contains_ignoring_case(F.col("ingredients"), term))
    return (
        classify(matched, thresholds)
        .select(*LINE_KEY, "difficulty", "total_time")
        .dropDuplicates(list(LINE_KEY))
        .groupBy("difficulty")
        .agg(exact_sum(F.col("total_time")).alias("sum_total"), F.count("total_time").alias("n_total"))
    )


def quality_state(feed: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """Running line, blank, malformed and matching counts per UTC arrival day.

    Each line is reduced to its key, day and three flags before the dedup. A
    line counts as matching only when its ingredients value is a JSON string
    containing the term; that type check (a VARIANT parse) runs only for
    lines whose ingredients text already contains the term.
    """
    line = F.col("line")
    well_formed, record = parse_object(line, ("ingredients",))
    blank = blank_line(line)
    text_match = contains_ignoring_case(record["ingredients"], term)
    matches = F.when(text_match, json_string_field(line, "ingredients"))
    return (
        feed.select(
            *LINE_KEY,
            utc_date("arrived_at").alias("arrival_date"),
            blank.alias("blank"),
            (~blank & ~well_formed).alias("malformed"),
            (~blank & well_formed & matches).alias("beef"),
        )
        .dropDuplicates(list(LINE_KEY))
        .groupBy("arrival_date")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(F.col("blank")).alias("n_blank"),
            F.count_if(F.col("malformed")).alias("n_malformed"),
            F.count_if(F.col("beef")).alias("n_beef"),
        )
    )


_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start_batches(
    rows: DataFrame,
    mode: str,
    checkpoint: str,
    output: str,
    finish: Callable[[DataFrame, int], DataFrame],
    available_now: bool,
    processing_time: str | None,
) -> StreamingQuery:
    """Start a stream that writes ``finish(rows, batch number)`` of each batch to a folder of its own."""

    def write(batch: DataFrame, batch_id: int) -> None:
        # One small file; repartition leaves the state's tasks in parallel.
        target = f"{output}/batch={batch_id:012d}"
        finish(batch, batch_id).repartition(1).write.mode("overwrite").parquet(target)

    writer = rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(write)
    return _start(rows.sparkSession, writer, available_now, processing_time)


def _start(
    spark: SparkSession, writer: DataStreamWriter, available_now: bool, processing_time: str | None
) -> StreamingQuery:
    """Start the query with RocksDB state; a query keeps the store that it was started with."""
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time or "1 minute")
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.set(_STATE_STORE, before)


def _report_rows(state: DataFrame, batch_id: int) -> DataFrame:
    return state.select(
        "difficulty",
        rounded_mean(F.col("sum_total"), F.col("n_total")).alias("avg_total_cooking_time"),
    )


def start_report(
    feed: DataFrame,
    checkpoint: str,
    output: str,
    term: str = DEFAULT_TERM,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the difficulty report stream; the current report is kept at ``output``."""
    state = report_state(feed, term, thresholds)
    return start_batches(state, "complete", checkpoint, output, _report_rows, available_now, processing_time)


def start_quality(
    feed: DataFrame,
    checkpoint: str,
    output: str,
    term: str = DEFAULT_TERM,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the per-day feed quality stream; the current counts are kept at ``output``."""
    state = quality_state(feed, term)
    return start_batches(
        state, "complete", checkpoint, output, lambda rows, _: rows, available_now, processing_time
    )


def read_output(spark: SparkSession, output: str, schema: str) -> DataFrame:
    """The stream's newest complete result; empty until its first batch has been written."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{output}/batch=*/_SUCCESS")
    store = done.getFileSystem(spark._jsc.hadoopConfiguration())
    found = sorted(status.getPath().getParent().toString() for status in store.globStatus(done) or [])
    return spark.read.schema(schema).parquet(found[-1]) if found else spark.createDataFrame([], schema)


def streaming_beef_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the report stream over the stored feed until it is caught up; return the report."""
    folder = run_dir(spark, "stream-report")
    feed = read_feed_stream(spark, table_stream_path(warehouse, "recipe_lines"))
    start_report(feed, f"{folder}/checkpoint", f"{folder}/report").awaitTermination()
    return read_output(spark, f"{folder}/report", REPORT_SCHEMA)


def streaming_feed_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """Run the quality stream over the stored feed until it is caught up; return the counts."""
    folder = run_dir(spark, "stream-quality")
    feed = read_feed_stream(spark, table_stream_path(warehouse, "recipe_lines"))
    start_quality(feed, f"{folder}/checkpoint", f"{folder}/quality").awaitTermination()
    return read_output(spark, f"{folder}/quality", QUALITY_SCHEMA)
