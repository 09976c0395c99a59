"""Jobs over the raw JSON Lines feed (``recipe_lines``)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from larder.functions import json_types
from larder.functions.dates import utc_date
from larder.functions.difficulty import exact_sum, rounded_mean
from larder.functions.durations import duration_form
from larder.functions.json_lines import blank_line, parse_object
from larder.functions.text import contains_ignoring_case
from larder.operators.recipes import classify
from larder.sources.feed import LINE_KEY, distinct_copies, distinct_lines, json_scan, parse_lines
from larder.sources.shipping import ship_library
from larder.sources.tables import RECIPE_FIELDS, REPORT_FIELDS, read_feed
from larder.sources.workspace import run_dir


def parsed_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every distinct non-blank feed line as a recipe row with a malformed flag."""
    return json_scan(read_feed(spark, warehouse))


LOADED_FEED_SCHEMA = StructType(
    [
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("arrived_at", TimestampType()),
        StructField("line", StringType()),
        *[StructField(name, StringType()) for name in RECIPE_FIELDS],
        StructField("status", StringType()),
    ]
)


def load_feed(feed: DataFrame, target: str) -> str:
    """Parse the feed once and write loaded recipes and quarantined lines apart.

    One job: the parsed lines are written partitioned by ``status``, so the
    well-formed recipes land under ``status=loaded`` and the malformed lines,
    with file, line number, arrival time and text, under
    ``status=quarantined``. Returns ``target``; read the parts back with
    :func:`read_loaded` and :func:`read_quarantine`.
    """
    parsed = parse_lines(feed)
    out = parsed.select(
        "file_name",
        "line_no",
        "arrived_at",
        F.when(F.col("malformed"), F.col("line")).alias("line"),
        *RECIPE_FIELDS,
        F.when(F.col("malformed"), F.lit("quarantined")).otherwise(F.lit("loaded")).alias(
            "status"
        ),
    )
    distinct_copies(out).write.mode("overwrite").partitionBy("status").parquet(target)
    return target


def _read_status(spark: SparkSession, target: str, status: str) -> DataFrame:
    # An explicit schema keeps the read valid when a partition is empty.
    return spark.read.schema(LOADED_FEED_SCHEMA).parquet(target).filter(
        F.col("status") == status
    )


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """Recipes from well-formed lines, as written by :func:`load_feed`."""
    return _read_status(spark, target, "loaded").select("file_name", "line_no", *RECIPE_FIELDS)


def read_quarantine(spark: SparkSession, target: str) -> DataFrame:
    """Malformed lines, as written by :func:`load_feed`."""
    return _read_status(spark, target, "quarantined").select(
        "file_name", "line_no", "arrived_at", "line"
    )


def quarantined_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Split the feed into loaded recipes and quarantine; return the quarantine.

    The result reads the written tables; once it is no longer needed,
    :func:`larder.sources.workspace.remove_run_folders` removes them.
    """
    target = load_feed(read_feed(spark, warehouse), run_dir(spark, "feed-load"))
    return read_quarantine(spark, target)


def repeated_deliveries(spark: SparkSession, warehouse: str) -> DataFrame:
    """Files with some line stored in more than one row."""
    per_line = read_feed(spark, warehouse).groupBy(*LINE_KEY).agg(F.count(F.lit(1)).alias("n"))
    per_file = per_line.groupBy("file_name").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("n") > 1).alias("n_repeated"),
    )
    return per_file.filter(F.col("n_repeated") > 0)


def _path_date(file_name: str) -> Column:
    """The date in ``landing/<yyyy-mm-dd>/...``, NULL if there is none."""
    return F.try_to_date(F.get(F.split(file_name, "/"), F.lit(1)), "yyyy-MM-dd")


def late_files(spark: SparkSession, warehouse: str) -> DataFrame:
    """Files that arrived on a later UTC day than the date in their path.

    ``landing/<yyyy-mm-dd>/...``: the path date is the second path segment.
    """
    lines = distinct_lines(read_feed(spark, warehouse).select(*LINE_KEY, "arrived_at"))
    files = lines.groupBy("file_name").agg(
        F.min("arrived_at").alias("arrived_at"), F.count(F.lit(1)).alias("n_lines")
    )
    dated = files.select(
        "file_name",
        _path_date("file_name").alias("path_date"),
        utc_date("arrived_at").alias("arrival_date"),
        "n_lines",
    )
    return dated.filter(F.col("arrival_date") > F.col("path_date")).select(
        "file_name",
        "path_date",
        "arrival_date",
        F.datediff("arrival_date", "path_date").alias("days_late"),
        "n_lines",
    )


def infer_schema(lines: DataFrame) -> DataFrame:
    """``field, type`` of every top-level field in the well-formed lines (column ``line``).

    Each task merges the types of its lines and passes on one row per field;
    see :mod:`larder.functions.json_types` for the rules. ``_corrupt_record`` is
    added when some non-blank line is malformed, as a permissive read would.
    Repeated lines cannot change a schema, so no dedup is needed.
    """
    line = F.col("line")
    well_formed, _ = parse_object(line, ("name",))
    checked = lines.filter(~blank_line(line)).select(line, well_formed.alias("ok"))
    fields = (
        checked.filter("ok")
        .select("line")
        .mapInPandas(json_types.fields_of_lines, "field string, type string")
        .groupBy("field")
        .applyInPandas(json_types.merge_field, "field string, type string")
    )
    corrupt = checked.filter(~F.col("ok")).limit(1).select(
        F.lit("_corrupt_record").alias("field"), F.lit("string").alias("type")
    )
    return fields.filter(F.col("field") != "_corrupt_record").unionByName(corrupt)


def inferred_feed_schema(spark: SparkSession, warehouse: str) -> DataFrame:
    """Schema inferred from the stored feed's well-formed lines; see :func:`infer_schema`."""
    ship_library(spark)
    return infer_schema(read_feed(spark, warehouse).select("line"))


def feed_load_summary(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per landed file: distinct lines, and how many were blank, malformed or loaded.

    Each line is reduced to its key and fixed-width flags before the dedup,
    so the shuffle carries no text and the dedup is a hash aggregate; the
    per-file totals are then combined per task before a second, small shuffle.
    """
    feed = read_feed(spark, warehouse)
    line = F.col("line")
    well_formed, _ = parse_object(line, ("name",))
    blank = blank_line(line)
    flags = distinct_lines(
        feed.select(
            *LINE_KEY,
            "arrived_at",
            blank.alias("blank"),
            (~blank & ~well_formed).alias("malformed"),
        )
    )
    return flags.groupBy("file_name").agg(
        utc_date(F.min("arrived_at")).alias("arrival_date"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if("blank").alias("n_blank"),
        F.count_if("malformed").alias("n_malformed"),
        F.count_if(~F.col("blank") & ~F.col("malformed")).alias("n_loaded"),
    )


def beef_report_by_arrival_day(spark: SparkSession, warehouse: str) -> DataFrame:
    """The beef difficulty report per UTC arrival day of the feed, with group sizes.

    Lines are parsed, matched and reduced to (key, day, level, total) before
    the dedup; the report is then one aggregate per day and level.
    """
    recipes = parse_lines(read_feed(spark, warehouse), fields=REPORT_FIELDS)
    matched = recipes.filter(contains_ignoring_case(F.col("ingredients"), "beef"))
    narrow = classify(matched).select(
        *LINE_KEY, utc_date("arrived_at").alias("arrival_date"), "difficulty", "total_time"
    )
    totals = distinct_copies(narrow).groupBy("arrival_date", "difficulty").agg(
        F.count(F.lit(1)).alias("n_recipes"),
        exact_sum(F.col("total_time")).alias("sum_total"),
        F.count("total_time").alias("n_total"),
    )
    return totals.select(
        "arrival_date",
        "difficulty",
        "n_recipes",
        rounded_mean(F.col("sum_total"), F.col("n_total")).alias("avg_total_cooking_time"),
    )


def duration_format_mix(spark: SparkSession, warehouse: str) -> DataFrame:
    """How durations were written per UTC arrival day of the feed, as shares of all durations.

    Returns ``arrival_date, n_durations, pt_share, ct_share, hour_share,
    minute_share, hour_minute_share, other_share``. Each line is reduced to one
    form per duration before the dedup, so no text is shuffled.
    """
    feed = read_feed(spark, warehouse)
    _, record = parse_object(F.col("line"), ("cookTime", "prepTime"))
    forms = feed.select(*LINE_KEY, "arrived_at", record.alias("record")).select(
        *LINE_KEY,
        utc_date("arrived_at").alias("arrival_date"),
        *(duration_form(F.col("record")[name]).alias(name) for name in ("cookTime", "prepTime")),
    )
    durations = distinct_lines(forms).select(
        "arrival_date", F.explode(F.array("cookTime", "prepTime")).alias("form")
    )
    n = F.count("form")

    def share(pattern: str) -> Column:
        return F.try_divide(F.count_if(F.col("form").rlike(pattern)).cast("double"), n)

    return durations.groupBy("arrival_date").agg(
        n.alias("n_durations"),
        share("^PT").alias("pt_share"),
        share("^CT").alias("ct_share"),
        share("H$").alias("hour_share"),
        share("T M$").alias("minute_share"),
        share("HM$").alias("hour_minute_share"),
        share("^$").alias("other_share"),
    )


def find_delivery_gaps(feed: DataFrame) -> DataFrame:
    """Stretches of more than 24 hours without an arrival, and what became of their dates.

    Returns ``gap_start, gap_end, n_late_files, n_missing_dates``. A silent date is a
    UTC date between those of both ends. ``n_late_files`` counts files dated on one
    that still had lines arriving after the gap; silent dates without such a file
    are missing. Arrivals are first reduced to the first and last of each date, since
    no gap lies within a date, so only as many rows as dates are put in order.
    """
    date = utc_date("arrived_at")
    days = feed.groupBy(date.alias("date")).agg(F.min("arrived_at").alias("first"), F.max("arrived_at").alias("last"))
    following = Window.orderBy("date")
    gaps = days.select(
        F.col("last").alias("gap_start"),
        F.lead("first").over(following).alias("gap_end"),
        F.sequence(F.date_add("date", 1), F.lead("date").over(following)).alias("dates"),
    ).filter(F.unix_micros("gap_end") - F.unix_micros("gap_start") > 24 * 3600 * 1_000_000)
    # The last of the dates is that of the gap's end.
    silent = gaps.select(
        "gap_start", "gap_end", F.explode_outer(F.slice("dates", F.lit(1), F.size("dates") - 1)).alias("path_date")
    )
    files = feed.groupBy("file_name").agg(F.max("arrived_at").alias("last")).withColumn("path_date", _path_date("file_name"))
    late = silent.join(files, "path_date").filter(F.col("last") >= F.col("gap_end"))
    per_date = late.groupBy("path_date").agg(F.count("*").alias("n"))
    return (
        silent.join(per_date, "path_date", "left")
        .groupBy("gap_start", "gap_end")
        .agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("n_late_files"),
            F.count_if(F.col("path_date").isNotNull() & F.col("n").isNull()).alias("n_missing_dates"),
        )
    )


def delivery_gaps(spark: SparkSession, warehouse: str) -> DataFrame:
    """Gaps of the stored feed; see :func:`find_delivery_gaps`."""
    return find_delivery_gaps(read_feed(spark, warehouse))


def field_type_periods(feed: DataFrame) -> DataFrame:
    """``field, first_date, last_date, type, n_days``: when the feed's fields had which type.

    A field's type on a UTC arrival day is that of the day's well-formed lines, by the
    rules of :func:`infer_schema`. Days on which a field is absent or only null don't
    count for it; a period is a longest run of its other days with one type. Each task
    passes on one row per field and day.
    """
    well_formed, _ = parse_object(F.col("line"), ("name",))
    lines = feed.filter(~blank_line(F.col("line")) & well_formed).select(utc_date("arrived_at").alias("day"), "line")
    schema = "day date, field string, type string"
    types = (
        lines.mapInPandas(json_types.fields_of_days, schema)
        .groupBy("day", "field")
        .agg(F.collect_set("type").alias("types"))
        .mapInPandas(json_types.merge_types, schema)
    )
    by_day = Window.partitionBy("field").orderBy("day")
    changed = F.coalesce(F.col("type") != F.lag("type").over(by_day), F.lit(True))
    periods = types.withColumn("changed", changed.cast("int")).withColumn("period", F.sum("changed").over(by_day))
    return periods.groupBy("field", "period", "type").agg(
        F.min("day").alias("first_date"), F.max("day").alias("last_date"), F.count("*").alias("n_days")
    ).select("field", "first_date", "last_date", "type", "n_days")


def schema_history(spark: SparkSession, warehouse: str) -> DataFrame:
    """Type changes of the stored feed's fields; see :func:`field_type_periods`."""
    ship_library(spark)
    return field_type_periods(read_feed(spark, warehouse))


# The same results stated in SQL (DuckDB dialect), tables as views under their names.

REPEATED_DELIVERIES_SQL = """
WITH per_line AS (
  SELECT file_name, line_no, count(*) AS n FROM recipe_lines GROUP BY file_name, line_no
)
SELECT file_name, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_lines,
       count(*) FILTER (WHERE n > 1) AS n_repeated
FROM per_line
GROUP BY file_name
HAVING count(*) FILTER (WHERE n > 1) > 0
"""

LATE_FILES_SQL = """
WITH files AS (
  SELECT file_name, min(arrived_at) AS arrived_at, count(DISTINCT line_no) AS n_lines
  FROM recipe_lines GROUP BY file_name
), dated AS (
  SELECT file_name,
         CAST(try_strptime(split_part(file_name, '/', 2), '%Y-%m-%d') AS DATE) AS path_date,
         CAST(timezone('UTC', arrived_at) AS DATE) AS arrival_date,
         n_lines
  FROM files
)
SELECT file_name, path_date, arrival_date,
       CAST(date_diff('day', path_date, arrival_date) AS INTEGER) AS days_late, n_lines
FROM dated WHERE arrival_date > path_date
"""
