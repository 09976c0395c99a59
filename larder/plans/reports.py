"""Reports over the stored ``recipes`` table, for the default search (beef,
thresholds 30 / 60 / 60).

All of them are one scan of ``recipes`` pruned to the columns used, a
filter and projection in one generated-code stage, and (for the aggregates)
a partial aggregate, one shuffle of at most a few rows per task, and a final
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.durations import register_functions
from larder.operators import aggregates
from larder.operators.recipes import (
    classify,
    filter_ingredient,
    normalize_ingredients,
    recipe_detail,
    row_count,
    with_duration_minutes,
)
from larder.sources.tables import RECIPE_FIELDS, RECIPE_SCHEMA, read_recipes


def beef_recipes_classified(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored recipes mentioning beef, with minutes, total time and difficulty (30 / 60 / 60)."""
    return read_recipes(spark, warehouse).transform(filter_ingredient).transform(classify)


def beef_difficulty_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Average total cooking time per difficulty over beef recipes (DECIMAL(38,2))."""
    return aggregates.difficulty_report(beef_recipes_classified(spark, warehouse))


def beef_avg_time_by_difficulty(spark: SparkSession, warehouse: str) -> DataFrame:
    """Unrounded mean total minutes per difficulty: ``difficulty, avg_total_time`` (DOUBLE)."""
    return aggregates.avg_time_by_difficulty(beef_recipes_classified(spark, warehouse))


def beef_difficulty_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Beef recipes per difficulty, unknown totals included: ``difficulty, n_recipes``."""
    return aggregates.difficulty_counts(beef_recipes_classified(spark, warehouse))


def beef_total_time_histogram(spark: SparkSession, warehouse: str) -> DataFrame:
    """Beef recipes per total minutes, to choose thresholds: ``total_time, n_recipes``."""
    return aggregates.total_time_histogram(beef_recipes_classified(spark, warehouse))


def beef_total_time_quantiles(spark: SparkSession, warehouse: str) -> DataFrame:
    """Group size and approximate median and 90th percentile of total minutes per difficulty:
    ``difficulty, n, p50, p90``."""
    return aggregates.approx_total_time_quantiles(beef_recipes_classified(spark, warehouse))


def beef_distinct_urls(spark: SparkSession, warehouse: str) -> DataFrame:
    """Approximate distinct recipe pages per difficulty: ``difficulty, n_urls``."""
    return aggregates.approx_distinct_urls(beef_recipes_classified(spark, warehouse))


def beef_recipe_detail(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per-recipe view behind the report: ``recipe_id, name, cookTime_in_Min,
    prepTime_in_Min, total_time, difficulty`` for each beef recipe."""
    return recipe_detail(read_recipes(spark, warehouse))


def sample_per_difficulty(recipes: DataFrame, size: int = 100) -> DataFrame:
    """Up to ``size`` of the classified recipes of each difficulty, unknown included.

    Those whose hashed ``recipe_id`` is smallest are drawn: the same recipes give the
    same sample in any order, and other difficulties don't change it. Each task passes
    on at most ``size`` recipes per difficulty.
    """
    drawn = F.sha2(F.col("recipe_id").cast("string").cast("binary"), 256)
    order = Window.partitionBy("difficulty").orderBy(drawn, "recipe_id")
    return recipes.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= size).drop("place")


def beef_difficulty_sample(spark: SparkSession, warehouse: str) -> DataFrame:
    """A repeatable sample of 100 beef recipes per difficulty, texts as stored, to check labels by eye."""
    return sample_per_difficulty(
        beef_recipes_classified(spark, warehouse).select(
            "recipe_id", "name", "ingredients", "cookTime", "prepTime", "total_time", "difficulty"
        )
    )


def beef_recipes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Matching recipes, all ten columns, ingredients lower-cased."""
    recipes = read_recipes(spark, warehouse)
    return recipes.transform(filter_ingredient).transform(normalize_ingredients).select(
        *RECIPE_SCHEMA.fieldNames()
    )


def recipes_lower_cased(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every stored recipe, all ten columns, with ingredients lower-cased."""
    return read_recipes(spark, warehouse).transform(normalize_ingredients).select(
        *RECIPE_SCHEMA.fieldNames()
    )


def recipe_minutes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Minutes of both durations of every stored recipe: ``recipe_id, cookTime_in_Min, prepTime_in_Min``."""
    return read_recipes(spark, warehouse).transform(with_duration_minutes).select(
        "recipe_id", "cookTime_in_Min", "prepTime_in_Min"
    )


def recipe_difficulty(spark: SparkSession, warehouse: str) -> DataFrame:
    """Total minutes and difficulty of every stored recipe: ``recipe_id, total_time, difficulty``."""
    return read_recipes(spark, warehouse).transform(classify).select(
        "recipe_id", "total_time", "difficulty"
    )


def beef_row_count(spark: SparkSession, warehouse: str) -> DataFrame:
    """One row: all stored recipes and those mentioning beef, ``n_rows, n_matching``."""
    return row_count(read_recipes(spark, warehouse))


def recipe_minutes_sql(spark: SparkSession, warehouse: str) -> DataFrame:
    """The duration conversion called from SQL through ``tominutes``."""
    register_functions(spark, ["tominutes"])
    return spark.sql(
        "SELECT recipe_id, tominutes(cookTime) AS cook_minutes, "
        "tominutes(prepTime) AS prep_minutes FROM {recipes}",
        recipes=read_recipes(spark, warehouse),
    )


def duration_quality(spark: SparkSession, warehouse: str) -> DataFrame:
    """NULL, unparseable and valid counts per duration column:
    ``column_name, n_null, n_invalid, n_valid``."""
    return aggregates.duration_quality_summary(read_recipes(spark, warehouse))


def duration_failures(spark: SparkSession, warehouse: str) -> DataFrame:
    """Each distinct unparseable duration text with its counts: ``duration_text, n_cook, n_prep``."""
    return aggregates.duration_parse_failures(read_recipes(spark, warehouse))


def repeated_recipes(spark: SparkSession, warehouse: str) -> DataFrame:
    """Recipes equal in all nine fields to one with a lower id: ``recipe_id, first_recipe_id``.

    Recipes are compared by a SHA-256 digest of their fields, each with its
    length in front and NULL apart from empty, so only digests are shuffled.
    """
    fields = [
        F.coalesce(F.concat(F.length(name).cast("string"), F.lit(":"), name), F.lit("-"))
        for name in RECIPE_FIELDS
    ]
    keyed = read_recipes(spark, warehouse).select(
        "recipe_id", F.sha2(F.concat(*fields), 256).alias("digest")
    )
    first = keyed.groupBy("digest").agg(
        F.min("recipe_id").alias("first_recipe_id"), F.count(F.lit(1)).alias("n")
    )
    return (
        keyed.join(first.filter("n > 1"), "digest")
        .filter("recipe_id != first_recipe_id")
        .select("recipe_id", "first_recipe_id")
    )


# ---------------------------------------------------------------------------
# The same results stated in SQL (DuckDB dialect), tables as views under their names.
#
# DuckDB's lower() maps one code point at a time. Full (ICU root) mapping
# differs in two places: İ becomes i + U+0307, and a capital sigma that ends a
# word becomes final sigma. full_lower_sql adds both: the sigma rule is
# Unicode's Final_Sigma condition (a cased letter before, no cased letter
# after, skipping case-ignorable characters). Neither difference can create or
# remove the text 'beef', so plain lower() suffices for the beef match.

_CASED = r"\p{Lu}\p{Ll}\p{Lt}"
_CASE_IGNORABLE = r"\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}''.:\x{B7}\x{2019}"


def full_lower_sql(arg: str) -> str:
    """DuckDB expression giving the full (ICU root) lower-case mapping of ``arg``."""
    final_sigma = (
        f"([{_CASED}][{_CASE_IGNORABLE}]*)σ"
        f"([{_CASE_IGNORABLE}]*(?:[^{_CASED}{_CASE_IGNORABLE}]|$))"
    )
    return (
        f"regexp_replace(lower(replace({arg}, 'İ', 'i' || chr(775))), "
        f"'{final_sigma}', '\\1ς\\2', 'g')"
    )


# Exact mean of total_time rounded half up to 2 places, as an aggregate.
ROUNDED_MEAN_SQL = """CASE WHEN count(total_time) > 0 THEN
  CAST(CAST((200 * sum(CAST(total_time AS HUGEINT)) + count(total_time))
            // (2 * count(total_time)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2))
END"""


def _minutes_sql(arg: str) -> str:
    pattern = r"'^(PT|CT)([0-9]+H([0-9]+M)?|[0-9]+M)\n?\z'"
    hours = rf"regexp_extract({arg}, '^(?:PT|CT)([0-9]+)H', 1)"
    minutes = rf"regexp_extract({arg}, '([0-9]+)M\n?\z', 1)"
    # More than 12 significant digits is far beyond the INT range; fewer
    # cannot overflow BIGINT when multiplied by 60.
    part = (
        "(CASE WHEN {p} = '' THEN 0 WHEN length(ltrim({p}, '0')) > 12 THEN NULL "
        "ELSE CAST({p} AS BIGINT) END)"
    )
    value = f"60 * {part.format(p=hours)} + {part.format(p=minutes)}"
    return (
        f"(CASE WHEN regexp_matches({arg}, {pattern}) "
        f"THEN CASE WHEN {value} <= 2147483647 THEN CAST({value} AS INTEGER) END END)"
    )


MINUTES_PER_RECIPE_SQL = f"""
SELECT recipe_id, {_minutes_sql('cookTime')} AS cookTime_in_Min,
       {_minutes_sql('prepTime')} AS prepTime_in_Min
FROM recipes
"""

CLASSIFIED_RECIPES_SQL = f"""
WITH minutes AS ({MINUTES_PER_RECIPE_SQL}),
totals AS (
  SELECT r.*, m.cookTime_in_Min, m.prepTime_in_Min,
         CASE WHEN CAST(m.cookTime_in_Min AS BIGINT) + m.prepTime_in_Min <= 2147483647
              THEN CAST(m.cookTime_in_Min + CAST(m.prepTime_in_Min AS BIGINT) AS INTEGER) END
           AS total_time
  FROM recipes r JOIN minutes m USING (recipe_id)
)
SELECT *, CASE WHEN total_time < 30 THEN 'easy'
               WHEN total_time BETWEEN 30 AND 60 THEN 'medium'
               WHEN total_time > 60 THEN 'hard' END AS difficulty
FROM totals
"""

BEEF_CLASSIFIED_SQL = f"""
SELECT * FROM ({CLASSIFIED_RECIPES_SQL}) c WHERE contains(lower(ingredients), 'beef')
"""

DIFFICULTY_REPORT_SQL = f"""
SELECT difficulty, {ROUNDED_MEAN_SQL} AS avg_total_cooking_time
FROM ({BEEF_CLASSIFIED_SQL}) b
GROUP BY difficulty
"""

AVG_TIME_BY_DIFFICULTY_SQL = f"""
SELECT difficulty, avg(total_time)::DOUBLE AS avg_total_time
FROM ({BEEF_CLASSIFIED_SQL}) b GROUP BY difficulty
"""

DIFFICULTY_COUNTS_SQL = f"""
SELECT difficulty, count(*) AS n_recipes FROM ({BEEF_CLASSIFIED_SQL}) b GROUP BY difficulty
"""

TOTAL_TIME_HISTOGRAM_SQL = f"""
SELECT total_time, count(*) AS n_recipes FROM ({BEEF_CLASSIFIED_SQL}) b GROUP BY total_time
"""

RECIPE_DETAIL_SQL = f"""
SELECT recipe_id, name, cookTime_in_Min, prepTime_in_Min, total_time, difficulty
FROM ({BEEF_CLASSIFIED_SQL}) b
"""

RECIPE_DIFFICULTY_SQL = f"""
SELECT recipe_id, total_time, difficulty FROM ({CLASSIFIED_RECIPES_SQL}) c
"""

RECIPE_MINUTES_SQL_FUNCTION_SQL = f"""
SELECT recipe_id, cookTime_in_Min AS cook_minutes, prepTime_in_Min AS prep_minutes
FROM ({MINUTES_PER_RECIPE_SQL}) m
"""

ROW_COUNT_SQL = """
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE contains(lower(ingredients), 'beef')) AS n_matching
FROM recipes
"""

DURATION_QUALITY_SQL = f"""
WITH m AS (
  SELECT r.cookTime, r.prepTime, x.cookTime_in_Min, x.prepTime_in_Min
  FROM recipes r JOIN ({MINUTES_PER_RECIPE_SQL}) x USING (recipe_id)
)
SELECT 'cookTime' AS column_name,
       count(*) FILTER (WHERE cookTime IS NULL) AS n_null,
       count(*) FILTER (WHERE cookTime IS NOT NULL AND cookTime_in_Min IS NULL) AS n_invalid,
       count(cookTime_in_Min) AS n_valid
FROM m
UNION ALL
SELECT 'prepTime',
       count(*) FILTER (WHERE prepTime IS NULL),
       count(*) FILTER (WHERE prepTime IS NOT NULL AND prepTime_in_Min IS NULL),
       count(prepTime_in_Min)
FROM m
"""

DURATION_FAILURES_SQL = f"""
WITH texts AS (
  SELECT 'cook' AS role, cookTime AS duration_text, {_minutes_sql('cookTime')} AS minutes
  FROM recipes
  UNION ALL
  SELECT 'prep', prepTime, {_minutes_sql('prepTime')} FROM recipes
)
SELECT duration_text,
       count(*) FILTER (WHERE role = 'cook') AS n_cook,
       count(*) FILTER (WHERE role = 'prep') AS n_prep
FROM texts
WHERE duration_text IS NOT NULL AND minutes IS NULL
GROUP BY duration_text
"""

_RECIPE_COLUMNS = (
    "recipe_id, name, {ingredients} AS ingredients, url, image, cookTime, recipeYield, "
    "datePublished, prepTime, description"
)

REPEATED_RECIPES_SQL = """
SELECT recipe_id, first_recipe_id FROM (
  SELECT recipe_id, min(recipe_id) OVER (
    PARTITION BY name, ingredients, url, image, cookTime, recipeYield, datePublished, prepTime, description
  ) AS first_recipe_id FROM recipes
) r WHERE recipe_id <> first_recipe_id
"""

NORMALIZED_RECIPES_SQL = f"""
SELECT {_RECIPE_COLUMNS.format(ingredients=full_lower_sql('ingredients'))} FROM recipes
"""

BEEF_RECIPES_SQL = f"""
SELECT * FROM ({NORMALIZED_RECIPES_SQL}) n WHERE contains(ingredients, 'beef')
"""
