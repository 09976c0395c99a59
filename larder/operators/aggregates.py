"""Aggregates over classified recipes.

Every aggregate groups by a low-cardinality key (difficulty, total minutes,
duration text). Spark plans a partial hash aggregate before the shuffle, so
a key that holds a third of all rows is combined inside each task and only
one partial row per key and task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.difficulty import exact_sum, rounded_mean
from larder.functions.durations import with_minutes

# Accuracy of the approximate aggregates: percentile_approx keeps the rank
# error below 1/QUANTILE_ACCURACY of the group; the distinct-count sketch
# keeps 2^DISTINCT_LG_K buckets, a relative standard error of about
# 0.8% at 14 (compact exact lists while a group is small).
QUANTILE_ACCURACY = 10_000
DISTINCT_LG_K = 14


def avg_time_by_difficulty(classified: DataFrame) -> DataFrame:
    """Unrounded mean total minutes per difficulty (DOUBLE), NULL group kept.

    The sum is exact (DECIMAL) and divided once, so the mean is the double
    nearest the true mean even when a double running sum would lose digits
    (past 2^53 minutes in one group). NULL when the group has no total.
    """
    totals = difficulty_totals(classified)
    mean = F.col("sum_total").cast("double") / F.col("n_total")
    return totals.select("difficulty", F.when(F.col("n_total") > 0, mean).alias("avg_total_time"))


def difficulty_totals(classified: DataFrame, *keys: str) -> DataFrame:
    """Exact sum and count of non-NULL totals per ``keys`` + difficulty."""
    return classified.groupBy(*keys, "difficulty").agg(
        exact_sum(F.col("total_time")).alias("sum_total"),
        F.count("total_time").alias("n_total"),
    )


def report_from_totals(totals: DataFrame, *keys: str) -> DataFrame:
    """Turn exact sums and counts into the rounded report column."""
    return totals.select(
        *keys,
        "difficulty",
        rounded_mean(F.col("sum_total"), F.col("n_total")).alias("avg_total_cooking_time"),
    )


def difficulty_report(classified: DataFrame) -> DataFrame:
    """Mean total minutes per difficulty, exact and rounded half up to 2 places.

    One row per difficulty present, the NULL level included; DECIMAL(38,2).
    """
    return report_from_totals(difficulty_totals(classified))


def difficulty_counts(classified: DataFrame) -> DataFrame:
    """Number of rows per difficulty, the NULL level included: ``difficulty, n_recipes``."""
    return classified.groupBy("difficulty").agg(F.count(F.lit(1)).alias("n_recipes"))


def total_time_histogram(classified: DataFrame) -> DataFrame:
    """Number of rows per total minutes, NULL as one row: ``total_time, n_recipes``."""
    return classified.groupBy("total_time").agg(F.count(F.lit(1)).alias("n_recipes"))


def approx_total_time_quantiles(classified: DataFrame) -> DataFrame:
    """Exact group size and approximate median and 90th percentile per difficulty."""
    quantiles = F.percentile_approx("total_time", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        classified.groupBy("difficulty")
        .agg(F.count(F.lit(1)).alias("n"), quantiles.alias("_q"))
        .select(
            "difficulty",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
        )
    )


def approx_distinct_urls(classified: DataFrame) -> DataFrame:
    """Estimated distinct non-NULL URLs per difficulty (0 when there are none).

    Uses Apache DataSketches HLL sketches, which merge partially per task.
    Spark's ``approx_count_distinct`` at a comparable 1% accuracy carries a
    fixed-size buffer of about 13 KB per group that made every map task cost
    about 0.1 s more; these sketches stay compact until a group is large.
    """
    sketch = F.hll_sketch_agg("url", DISTINCT_LG_K)
    return classified.groupBy("difficulty").agg(F.hll_sketch_estimate(sketch).alias("n_urls"))


DURATION_COLUMNS = ("cookTime", "prepTime")


def duration_quality_summary(recipes: DataFrame) -> DataFrame:
    """NULL, unparseable and valid counts for each duration column.

    One scan computes all six counts; the two output rows come from a stack
    of that single aggregate row, so there is no second pass.
    """
    counts = []
    recipes = with_minutes(recipes, {f"_{name}_minutes": name for name in DURATION_COLUMNS})
    for name in DURATION_COLUMNS:
        text = F.col(name)
        minutes = F.col(f"_{name}_minutes")
        counts += [
            F.count_if(text.isNull()).alias(f"{name}_null"),
            F.count_if(text.isNotNull() & minutes.isNull()).alias(f"{name}_invalid"),
            F.count_if(minutes.isNotNull()).alias(f"{name}_valid"),
        ]
    stacked = ", ".join(
        f"'{n}', `{n}_null`, `{n}_invalid`, `{n}_valid`" for n in DURATION_COLUMNS
    )
    return recipes.agg(*counts).select(
        F.expr(
            f"stack({len(DURATION_COLUMNS)}, {stacked}) "
            "AS (column_name, n_null, n_invalid, n_valid)"
        )
    )


def duration_parse_failures(recipes: DataFrame) -> DataFrame:
    """Each distinct unparseable duration text with its cook and prep counts.

    The two columns are unpivoted with ``stack`` (no self-join), invalid texts
    kept, and counted per text with a partial aggregate before the shuffle.
    """
    pairs = recipes.select(
        F.expr("stack(2, 'cook', cookTime, 'prep', prepTime) AS (role, duration_text)")
    )
    invalid = with_minutes(pairs, {"_minutes": "duration_text"}).filter(
        F.col("duration_text").isNotNull() & F.col("_minutes").isNull()
    )
    return invalid.groupBy("duration_text").agg(
        F.count_if(F.col("role") == "cook").alias("n_cook"),
        F.count_if(F.col("role") == "prep").alias("n_prep"),
    )
