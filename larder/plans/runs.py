"""The reports of submitted job runs, each over the feed as it stood at submission.

All runs are answered by one pass over the feed. A line is counted for the first
submission time at or after its arrival; running sums over those times then give
what each run saw, so no line is read or joined once per run.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from larder.functions.difficulty import difficulty
from larder.functions.text import lower_text
from larder.operators.settings import settings_parameters, validate_settings
from larder.operators.terms import match_searches
from larder.plans.job import REPORT_COLUMNS, REPORT_SCHEMA
from larder.plans.terms import grouped_report, recipe_totals
from larder.sources.feed import LINE_KEY, distinct_copies, parse_lines
from larder.sources.files import read_csv_typed, write_csv
from larder.sources.tables import REPORT_FIELDS, read_feed, read_table
from larder.sources.workspace import RunTables, run_dir


def _valid_runs(settings: DataFrame) -> DataFrame:
    """One row per valid settings document; ``submitted`` is its time in microseconds."""
    return settings_parameters(validate_settings(settings)).select(
        "settings_id",
        F.unix_micros("submitted_at").alias("submitted"),
        "load_path",
        F.when(F.col("clean"), lower_text("term")).otherwise(F.col("term")).alias("pattern"),
        "clean",
        "easy",
        "medium",
        "hard",
    )


def reports_as_submitted(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """The difficulty report of every run: ``settings_id, difficulty, avg_total_cooking_time``.

    A run reads the lines that had arrived by its submission. Submission times
    are read to the driver; every run has an output folder of its own, so there
    are few.
    """
    times = [row.submitted for row in runs.select("submitted").distinct().orderBy("submitted").collect()]
    if not times:
        return feed.sparkSession.createDataFrame([], f"settings_id bigint, {REPORT_SCHEMA}")
    arrived = F.unix_micros("arrived_at")
    seen = F.array_min(F.filter(F.lit(times), lambda time: time >= arrived))
    lines = feed.filter(F.col("arrived_at") <= F.timestamp_micros(F.lit(times[-1])))
    recipes = distinct_copies(
        parse_lines(lines.withColumn("seen", seen), fields=REPORT_FIELDS).select(*LINE_KEY, "seen", *REPORT_FIELDS)
    )
    searches = [
        (text, runs.filter(F.col("clean") == clean).select(F.col("pattern").alias("term")))
        for clean, text in ((True, "text_lower"), (False, "text_raw"))
    ]
    found = match_searches(recipe_totals(recipes, "seen"), searches, ["total_time", "seen"]).select(
        (F.col("search") == 0).alias("clean"), F.col("term").alias("pattern"), "total_time", "seen", "n"
    )
    by_time = Window.partitionBy("clean", "pattern", "total_time").orderBy("seen")
    so_far = found.withColumns({"n": F.sum("n").over(by_time), "until": F.lead("seen").over(by_time)})
    # Of each total's running sums a run takes the last one before its submission.
    as_seen = so_far.join(runs, ["clean", "pattern"]).filter(
        "seen <= submitted AND (until IS NULL OR submitted < until)"
    )
    level = difficulty(F.col("total_time"), F.col("easy"), F.col("medium"), F.col("hard"))
    return grouped_report(as_seen.withColumn("difficulty", level), ["settings_id"])


def _folder(root: str, load_path: str) -> str:
    return f"{root}/path={hashlib.sha256(load_path.encode()).hexdigest()}"


def write_submitted_reports(feed: DataFrame, settings: DataFrame, root: str) -> DataFrame:
    """Write every run's report as CSV under ``root`` and return all that is there then.

    Each ``load_path`` has a folder named by its hash. Runs take effect in order of
    submission, then id, and replace what an earlier one wrote at the same path; so
    only the last run of each path is written, with a header alone if nothing
    matched. Invalid settings write nothing. A rerun gives the same folders.
    Returns ``load_path, settings_id, difficulty, avg_total_cooking_time``.
    """
    spark = feed.sparkSession
    tables = RunTables(spark, "submitted-runs")
    runs = tables.save(_valid_runs(settings))
    last = runs.groupBy("load_path").agg(F.max(F.struct("submitted", "settings_id")).alias("last"))
    last = [(row.load_path, row.last.settings_id) for row in last.collect()]
    columns = f"load_path string, settings_id bigint, {REPORT_SCHEMA}"
    if not last:
        return spark.createDataFrame([], columns)
    reports = tables.save(reports_as_submitted(feed, runs))
    for load_path, settings_id in last:
        own = reports.filter(F.col("settings_id") == settings_id).select(*REPORT_COLUMNS)
        write_csv(own, _folder(root, load_path), single_file=True)
    paths = spark.createDataFrame(
        [(_folder("", load_path).removeprefix("/path="), load_path, run) for load_path, run in last],
        "path string, load_path string, settings_id bigint",
    )
    written = read_csv_typed(spark, root, f"{REPORT_SCHEMA}, path string")
    return written.join(paths, "path").select("load_path", "settings_id", *REPORT_COLUMNS)


def submitted_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """What the stored settings documents' runs left at their load paths:
    ``load_path, settings_id, difficulty, avg_total_cooking_time``."""
    settings = read_table(spark, warehouse, "job_settings")
    return write_submitted_reports(read_feed(spark, warehouse), settings, run_dir(spark, "submitted-reports"))
