"""File sources and sinks: JSON Lines recipe files in, CSV reports out."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from larder.sources.feed import parse_lines
from larder.sources.tables import RECIPE_FIELDS


def read_json_lines(
    spark: SparkSession, path: str, fields: Sequence[str] = RECIPE_FIELDS
) -> DataFrame:
    """Recipes from JSON Lines files under ``path``, with the fixed nine-field schema.

    No schema is inferred. Files are read as text split on line feeds (a
    CR before the line feed is JSON white space), so every line is checked
    by the strict object parser: blank lines give no row, a line that is not
    exactly one JSON object gives a row with all nine fields NULL. Files in
    subfolders are read too, whatever the folder names look like. ``fields``
    narrows the output to the recipe fields a job reads.
    """
    lines = (
        spark.read.option("lineSep", "\n")
        .option("recursiveFileLookup", "true")
        .text(path)
        .withColumnRenamed("value", "line")
    )
    return parse_lines(lines, fields=fields).select(*fields)


def read_json_records(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """JSON Lines under ``path`` with Spark's own permissive reader.

    With ``schema`` nothing is inferred; without it Spark infers one with an
    extra pass over the files (malformed lines then show in
    ``_corrupt_record``). Unlike :func:`read_json_lines`, text after the first
    value on a line is ignored, as Spark's reader does.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write ``df`` as CSV with a header, replacing whatever ``path`` held.

    ``single_file`` coalesces to one task first; use it only for small,
    bounded results such as a report, where it also guarantees a header-only
    file when there are no rows. NULL is written as an empty field.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").option("header", True).csv(path)


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Data lines of a CSV folder with a header, every field as text, empty as NULL."""
    schema = ", ".join(f"`{c}` STRING" for c in columns)
    return spark.read.option("header", True).schema(schema).csv(path)


def read_csv_typed(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Data lines of a CSV folder with a header, read with the given DDL schema."""
    return spark.read.option("header", True).schema(schema).csv(path)


def write_lines_by_file(lines: DataFrame, path: str) -> None:
    """Write (file_name, line_no, line) rows as JSON Lines text, one folder per file_name.

    Lines land under ``file_name=<escaped name>/`` in line_no order. Range
    partitioning on (file_name, line_no) keeps each file's lines in order
    while splitting a very large file into several consecutive part files,
    so no single task has to write a whole hot file.
    """
    (
        lines.repartitionByRange("file_name", "line_no")
        .sortWithinPartitions("file_name", "line_no")
        .select("file_name", F.col("line"))
        .write.mode("overwrite")
        .partitionBy("file_name")
        .option("lineSep", "\n")
        .text(path)
    )
