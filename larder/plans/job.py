"""The settings-driven job: JSON Lines recipe files in, CSV report out.

Steps, as one Spark plan per run:

1. check the settings document (on the driver, before any input is read);
2. register the requested SQL functions (unknown names are rejected first);
3. read the files with the fixed nine-field schema, no inference, parsing
   only the three fields the report uses;
4. lower-case ingredients when ``clean`` is set;
5. keep recipes containing the term, convert durations, classify;
6. average per difficulty, exact and rounded half up;
7. write the report as CSV with a header to ``load_path``, replacing any
   earlier output (header only when nothing matches).

A rerun with the same settings and input writes the same report, so a job
that stopped part way is simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.config import JobSettings, parse_settings
from larder.functions.durations import register_functions
from larder.functions.text import contains_ignoring_case, contains_term
from larder.operators.aggregates import difficulty_report
from larder.operators.recipes import classify, normalize_ingredients
from larder.plans.reports import DIFFICULTY_REPORT_SQL, beef_recipes_classified
from larder.sources.files import read_csv_text, read_csv_typed, read_json_lines, write_csv
from larder.sources.tables import REPORT_FIELDS
from larder.sources.workspace import run_dir

REPORT_COLUMNS = ("difficulty", "avg_total_cooking_time")
REPORT_SCHEMA = "difficulty STRING, avg_total_cooking_time DECIMAL(38,2)"


def _locations(spark: SparkSession, path: str) -> list[str]:
    """The full paths that ``path`` stands for, with their file system, patterns expanded."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    found = store.globStatus(hadoop_path) or []
    return [store.makeQualified(hadoop_path).toString(), *(status.getPath().toString() for status in found)]


def _check_paths(spark: SparkSession, settings: JobSettings) -> None:
    for target in _locations(spark, settings.load_path):
        for source in _locations(spark, settings.uri):
            inner, outer = sorted((source.rstrip("/") + "/", target.rstrip("/") + "/"), key=len, reverse=True)
            if inner.startswith(outer):
                raise ValueError("load_path must not overlap the input uri: output replaces its folder")


def transform(spark: SparkSession, recipes: DataFrame, settings: JobSettings) -> DataFrame:
    """Normalise, filter, classify and aggregate loaded recipes per the settings."""
    register_functions(spark, settings.functions)
    if settings.clean:
        # Lower-casing is part of the job; the search gives the same rows on
        # the text as stored, and Catalyst drops the lower-cased column when
        # nothing after the filter reads it.
        matched = recipes.filter(
            contains_ignoring_case(F.col("ingredients"), settings.term)
        ).transform(normalize_ingredients)
    else:
        matched = recipes.filter(contains_term(F.col("ingredients"), F.lit(settings.term)))
    return difficulty_report(classify(matched, settings.thresholds))


def run_job(spark: SparkSession, settings: JobSettings | str) -> str:
    """Run the job end to end and return the folder the CSV report was written to."""
    if isinstance(settings, str):
        settings = parse_settings(settings)
    _check_paths(spark, settings)
    recipes = read_json_lines(spark, settings.uri, fields=REPORT_FIELDS)
    write_csv(transform(spark, recipes, settings), settings.load_path, single_file=True)
    return settings.load_path


def read_report(spark: SparkSession, path: str) -> DataFrame:
    """A written report, typed as the job produced it."""
    return read_csv_typed(spark, path, REPORT_SCHEMA)


def beef_report_csv(spark: SparkSession, warehouse: str) -> DataFrame:
    """Write the stored recipes' beef report as CSV and read its data lines back as text."""
    report = difficulty_report(beef_recipes_classified(spark, warehouse))
    target = run_dir(spark, "report-csv")
    write_csv(report, target, single_file=True)
    return read_csv_text(spark, target, REPORT_COLUMNS)


# The report's data lines as the CSV holds them, stated in SQL (DuckDB dialect).
REPORT_CSV_TEXT_SQL = f"""
SELECT difficulty, CAST(avg_total_cooking_time AS VARCHAR) AS avg_total_cooking_time
FROM ({DIFFICULTY_REPORT_SQL}) r
"""
