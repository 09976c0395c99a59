"""Stored tables and their schemas.

A *warehouse* is a folder holding one Parquet dataset per table, named
``<table>.parquet``. Reads are plain ``spark.read.parquet`` so Catalyst prunes
columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The nine text fields of a recipe record, in the order the source sends them.
RECIPE_FIELDS = (
    "name",
    "ingredients",
    "url",
    "image",
    "cookTime",
    "recipeYield",
    "datePublished",
    "prepTime",
    "description",
)

# The fields the difficulty report reads; jobs that only report parse these.
REPORT_FIELDS = ("ingredients", "cookTime", "prepTime")

RECIPE_SCHEMA = StructType(
    [StructField("recipe_id", LongType(), False)]
    + [StructField(name, StringType(), True) for name in RECIPE_FIELDS]
)

FEED_SCHEMA = StructType(
    [
        StructField("file_name", StringType(), True),
        StructField("line_no", LongType(), True),
        StructField("arrived_at", TimestampType(), True),
        StructField("line", StringType(), True),
    ]
)


def table_path(warehouse: str, table: str) -> str:
    """Path of one table of the warehouse, whether stored as a file or a folder."""
    return f"{warehouse.rstrip('/')}/{table}.parquet"


def table_stream_path(warehouse: str, table: str) -> str:
    """A path for ``readStream`` naming one table of the warehouse.

    The table name is written as a one-alternative glob, ``{name.parquet}``:
    a file stream needs a folder or a glob, and the glob covers both a table
    stored as one file and one stored as a folder of part files.
    """
    return f"{warehouse.rstrip('/')}/{{{table}.parquet}}"


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Read one stored table of the warehouse."""
    return spark.read.parquet(table_path(warehouse, table))


def read_recipes(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored ``recipes`` table."""
    return read_table(spark, warehouse, "recipes")


def read_feed(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored feed, ``recipe_lines``: one row per landed line."""
    return read_table(spark, warehouse, "recipe_lines")
