"""Row-level recipe transforms.

Each function takes and returns a DataFrame and keeps every column it does
not add or replace, so they chain with ``DataFrame.transform``. Together they
form one projection/filter stage: Catalyst collapses the projections and
prunes the scan to the columns actually used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.difficulty import DEFAULT_THRESHOLDS, Thresholds, difficulty_for
from larder.functions.durations import with_minutes
from larder.functions.text import contains_ignoring_case, contains_term, lower_text

DEFAULT_TERM = "beef"


def normalize_ingredients(df: DataFrame, column: str = "ingredients") -> DataFrame:
    """Lower-case the ingredients text in place; nothing is trimmed."""
    return df.withColumn(column, lower_text(column))


def filter_ingredient(
    df: DataFrame, term: str = DEFAULT_TERM, column: str = "ingredients", clean: bool = True
) -> DataFrame:
    """Keep rows whose ingredients contain ``term`` as a literal substring.

    With ``clean`` the text and the term are both lower-cased first (the
    text only for the test; the column itself is returned unchanged). NULL
    text never matches.
    """
    if clean:
        return df.filter(contains_ignoring_case(F.col(column), term))
    return df.filter(contains_term(F.col(column), F.lit(term)))


def with_duration_minutes(
    df: DataFrame, cook: str = "cookTime", prep: str = "prepTime"
) -> DataFrame:
    """Add ``cookTime_in_Min`` and ``prepTime_in_Min`` (nullable INT)."""
    return with_minutes(df, {f"{cook}_in_Min": cook, f"{prep}_in_Min": prep})


def with_total_time(df: DataFrame) -> DataFrame:
    """Add ``total_time``: cook plus preparation minutes, NULL on NULL or overflow."""
    return df.withColumn(
        "total_time",
        F.try_add(F.col("cookTime_in_Min"), F.col("prepTime_in_Min")).cast("int"),
    )


def with_difficulty(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Add ``difficulty`` from ``total_time``; an unknown total stays NULL."""
    return df.withColumn("difficulty", difficulty_for(F.col("total_time"), thresholds))


def classify(df: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Minutes, total time and difficulty for every row."""
    return df.transform(with_duration_minutes).transform(with_total_time).transform(
        with_difficulty, thresholds
    )


def recipe_detail(
    recipes: DataFrame, term: str = DEFAULT_TERM, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Per-recipe view behind the report: matching recipes with their times."""
    return (
        recipes.transform(filter_ingredient, term)
        .transform(classify, thresholds)
        .select(
            "recipe_id", "name", "cookTime_in_Min", "prepTime_in_Min", "total_time", "difficulty"
        )
    )


def row_count(recipes: DataFrame, term: str = DEFAULT_TERM) -> DataFrame:
    """One row: all recipe rows and those matching ``term``, in one scan."""
    matches = contains_ignoring_case(F.col("ingredients"), term)
    return recipes.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(matches).alias("n_matching"),
    )
