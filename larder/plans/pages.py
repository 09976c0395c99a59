"""A stored table of current recipe pages, brought up to date as feed files land.

The table is a folder of numbered versions. A version holds the current recipes
and the list of files loaded so far. The list is written last, and a version
counts only once the list is complete: readers see the old table or the new one,
and an update that stopped part way is simply run again. Older versions stay
until whoever keeps the table removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators.pages import CURRENT_COLUMNS, current_versions, landed_recipes
from larder.sources.feed import LINE_KEY
from larder.sources.tables import FEED_SCHEMA, RECIPE_SCHEMA, read_feed
from larder.sources.workspace import run_dir

_FIELDS = {field.name: field for schema in (RECIPE_SCHEMA, FEED_SCHEMA) for field in schema}
_CURRENT = ", ".join(f"{name} {_FIELDS[name].dataType.simpleString()}" for name in CURRENT_COLUMNS)
_FILES = "file_name string, n_lines bigint"


def newest_version(spark: SparkSession, table: str) -> int:
    """The number of the table's newest complete version, 0 if there is none."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/version=*/files/_SUCCESS")
    store = done.getFileSystem(spark._jsc.hadoopConfiguration())
    names = (status.getPath().getParent().getParent().getName() for status in store.globStatus(done) or [])
    return max((int(name.removeprefix("version=")) for name in names), default=0)


def _part(table: str, version: int, part: str) -> str:
    return f"{table}/version={version:012d}/{part}"


def _read_part(spark: SparkSession, table: str, version: int, part: str, schema: str) -> DataFrame:
    if not version:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(_part(table, version, part))


def read_current_recipes(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the table; empty before the first update."""
    return _read_part(spark, table, newest_version(spark, table), "recipes", _CURRENT)


def update_current_recipes(feed: DataFrame, table: str) -> int:
    """Bring the stored table up to date with the feed; returns its version.

    ``feed`` may hold all files or only new ones. Files that were loaded before
    with as many lines are not read again; without others, nothing is written.
    Files may come in any order: a late file changes only pages that have no newer
    version. One update runs at a time.
    """
    spark = feed.sparkSession
    version = newest_version(spark, table)
    loaded = _read_part(spark, table, version, "files", _FILES)
    landed = feed.select(*LINE_KEY).distinct().groupBy("file_name").agg(F.count("*").alias("n_lines"))
    new = landed.join(loaded, ["file_name", "n_lines"], "left_anti")
    if version and new.isEmpty():
        return version
    fresh = landed_recipes(feed.join(new.select("file_name"), "file_name", "left_semi"))
    recipes = current_versions(fresh.unionByName(_read_part(spark, table, version, "recipes", _CURRENT)))
    recipes.write.mode("overwrite").parquet(_part(table, version + 1, "recipes"))
    files = loaded.unionByName(landed).groupBy("file_name").agg(F.max("n_lines").alias("n_lines"))
    files.write.mode("overwrite").parquet(_part(table, version + 1, "files"))
    return version + 1


def current_recipes(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored feed's current recipes, from a table built with the files of the feed's
    first half and then brought up to date with the rest."""
    table = run_dir(spark, "current-recipes")
    feed = read_feed(spark, warehouse)
    arrived = F.unix_micros("arrived_at")
    halfway = feed.agg(((F.min(arrived) + F.max(arrived)) / 2).cast("bigint")).first()[0]
    if halfway is not None:
        update_current_recipes(feed.filter(F.col("arrived_at") <= F.timestamp_micros(F.lit(halfway))), table)
    update_current_recipes(feed, table)
    return read_current_recipes(spark, table)
