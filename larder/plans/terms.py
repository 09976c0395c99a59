"""Reports for many search terms and many settings documents in one job.

Both reduce the recipes once to ``(term, total_time, n)`` with the
Aho-Corasick matcher of :mod:`larder.operators.terms`, then attach the small
term or settings tables and classify per row. The per-term histogram is
bounded by terms x distinct totals, so everything after the match is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.difficulty import difficulty, rounded_mean
from larder.functions.text import lower_text
from larder.operators.recipes import with_duration_minutes, with_total_time
from larder.operators.settings import settings_parameters, validate_settings
from larder.operators.terms import match_searches, match_terms
from larder.plans.reports import CLASSIFIED_RECIPES_SQL, ROUNDED_MEAN_SQL, full_lower_sql
from larder.sources.tables import read_recipes, read_table


def recipe_totals(recipes: DataFrame, *others: str) -> DataFrame:
    """Recipes with ``total_time``, raw and lower-cased ingredients and ``others``.

    Only the text columns a search reads are projected, so Catalyst drops
    the other one before any text reaches Python.
    """
    return (
        recipes.transform(with_duration_minutes)
        .transform(with_total_time)
        .select(
            F.col("ingredients").alias("text_raw"),
            lower_text("ingredients").alias("text_lower"),
            "total_time",
            *others,
        )
    )


def grouped_report(hist: DataFrame, keys: list[str], counted: bool = False) -> DataFrame:
    """From rows (keys, difficulty, total_time, n) to the rounded report, with ``n_recipes`` if asked."""
    weighted = F.col("total_time").cast("decimal(38,0)") * F.col("n")
    totals = hist.groupBy(*keys, "difficulty").agg(
        F.sum("n").alias("n_recipes"),
        F.sum(weighted).alias("sum_total"),
        F.sum(F.when(F.col("total_time").isNotNull(), F.col("n")).otherwise(0)).alias("n_total"),
    )
    return totals.select(
        *keys,
        "difficulty",
        *(["n_recipes"] if counted else []),
        rounded_mean(F.col("sum_total"), F.col("n_total")).alias("avg_total_cooking_time"),
    )


def term_counts(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """Number of recipes whose lower-cased ingredients contain each lower-cased term."""
    keyed = terms.select("term_id", "term", lower_text("term").alias("pattern"))
    texts = recipes.select(lower_text("ingredients").alias("text_lower"))
    matched = match_terms(texts, keyed.select(F.col("pattern").alias("term")), "text_lower")
    counts = matched.select(F.col("term").alias("pattern"), F.col("n"))
    return keyed.join(counts, "pattern", "left").select(
        "term_id", "term", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_recipes")
    )


def term_report(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """Difficulty report (thresholds 30 / 60 / 60) for every non-NULL term."""
    keyed = terms.filter(F.col("term").isNotNull()).select(
        "term_id", "term", lower_text("term").alias("pattern")
    )
    totals = recipe_totals(recipes)
    hist = match_terms(
        totals, keyed.select(F.col("pattern").alias("term")), "text_lower", ["total_time"]
    ).withColumnRenamed("term", "pattern")
    joined = keyed.join(hist, "pattern").withColumn(
        "difficulty", difficulty(F.col("total_time"))
    )
    return grouped_report(joined, ["term_id", "term"])


def term_report_by_clean_flag(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """The difficulty report of every non-NULL term, ignoring case (``clean``) and as stored."""
    keyed = terms.filter(F.col("term").isNotNull()).select(
        "term_id", "term", F.explode(F.array(F.lit(True), F.lit(False))).alias("clean")
    )
    pattern = F.when(F.col("clean"), lower_text("term")).otherwise(F.col("term"))
    keyed = keyed.withColumn("pattern", pattern)
    searches = [
        (text, keyed.filter(F.col("clean") == clean).select(F.col("pattern").alias("term")))
        for clean, text in ((True, "text_lower"), (False, "text_raw"))
    ]
    hist = match_searches(recipe_totals(recipes), searches, ["total_time"]).select(
        (F.col("search") == 0).alias("clean"), F.col("term").alias("pattern"), "total_time", "n"
    )
    joined = keyed.join(hist, ["clean", "pattern"]).withColumn(
        "difficulty", difficulty(F.col("total_time"))
    )
    return grouped_report(joined, ["term_id", "term", "clean"], counted=True)


def settings_report(recipes: DataFrame, settings: DataFrame) -> DataFrame:
    """Difficulty report for each valid settings document, each run on its own terms.

    With ``clean`` the lower-cased term is searched in lower-cased
    ingredients, otherwise both are compared as stored.
    """
    params = settings_parameters(validate_settings(settings)).select(
        "settings_id",
        F.when(F.col("clean"), lower_text("term")).otherwise(F.col("term")).alias("pattern"),
        "clean",
        "easy",
        "medium",
        "hard",
    )
    searches = [
        (text_col, params.filter(F.col("clean") == clean).select(F.col("pattern").alias("term")))
        for clean, text_col in ((True, "text_lower"), (False, "text_raw"))
    ]
    hist = match_searches(recipe_totals(recipes), searches, ["total_time"]).select(
        (F.col("search") == 0).alias("clean"), F.col("term").alias("pattern"), "total_time", "n"
    )
    joined = params.join(hist, ["clean", "pattern"]).withColumn(
        "difficulty", difficulty(F.col("total_time"), F.col("easy"), F.col("medium"), F.col("hard"))
    )
    return grouped_report(joined, ["settings_id"])


def matched_lines(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """The ingredient lines that each term was found in, and how many recipes have them.

    Lines are lower-cased, like terms, and end at line feeds; a carriage return
    before one is left out. Recipes share most of their lines, so each different
    line is searched once, with the number of recipes that have it.
    """
    keyed = terms.filter(F.col("term").isNotNull()).select(
        "term_id", "term", lower_text("term").alias("pattern")
    )
    pieces = F.transform(F.split("ingredients", "\n"), lambda line: lower_text(F.regexp_replace(line, r"\r\z", "")))
    lines = (
        recipes.select(F.explode(F.array_distinct(pieces)).alias("ingredient_line"))
        .groupBy("ingredient_line")
        .agg(F.count("*").alias("n_recipes"))
        .withColumn("text", F.col("ingredient_line"))
    )
    found = match_terms(lines, keyed.select(F.col("pattern").alias("term")), "text", ["ingredient_line", "n_recipes"])
    return keyed.join(found.withColumnRenamed("term", "pattern"), "pattern").select(
        "term_id", "term", "ingredient_line", "n_recipes"
    )


def matched_ingredient_lines(spark: SparkSession, warehouse: str) -> DataFrame:
    """Lines that the stored search terms were found in: ``term_id, term, ingredient_line, n_recipes``."""
    return matched_lines(read_recipes(spark, warehouse), read_table(spark, warehouse, "search_terms"))


def ingredient_term_counts(spark: SparkSession, warehouse: str) -> DataFrame:
    """Stored recipes matching each search term: ``term_id, term, n_recipes``."""
    return term_counts(read_recipes(spark, warehouse), read_table(spark, warehouse, "search_terms"))


def ingredient_term_report(spark: SparkSession, warehouse: str) -> DataFrame:
    """Difficulty report for every non-NULL search term:
    ``term_id, term, difficulty, avg_total_cooking_time``."""
    return term_report(read_recipes(spark, warehouse), read_table(spark, warehouse, "search_terms"))


def ingredient_term_report_by_clean_flag(spark: SparkSession, warehouse: str) -> DataFrame:
    """Per term, with and without case: ``term_id, term, clean, difficulty, n_recipes,
    avg_total_cooking_time``, to see which searches depend on the clean setting."""
    return term_report_by_clean_flag(
        read_recipes(spark, warehouse), read_table(spark, warehouse, "search_terms")
    )


# The same results stated in SQL (DuckDB dialect), tables as views under their names.

TERM_COUNTS_SQL = f"""
WITH r AS (SELECT {full_lower_sql('ingredients')} AS text FROM recipes),
t AS (SELECT term_id, term, {full_lower_sql('term')} AS pattern FROM search_terms)
SELECT t.term_id, t.term, count(r.text) AS n_recipes
FROM t LEFT JOIN r ON t.pattern IS NOT NULL AND contains(r.text, t.pattern)
GROUP BY t.term_id, t.term
"""

MATCHED_LINES_SQL = f"""
WITH pieces AS (
  SELECT recipe_id, unnest(string_split(ingredients, chr(10))) AS piece FROM recipes WHERE ingredients IS NOT NULL
),
cut AS (SELECT recipe_id, CASE WHEN piece LIKE '%' || chr(13) THEN piece[:-2] ELSE piece END AS line FROM pieces),
lines AS (
  SELECT {full_lower_sql('line')} AS ingredient_line, count(DISTINCT recipe_id) AS n_recipes FROM cut GROUP BY 1
),
t AS (SELECT term_id, term, {full_lower_sql('term')} AS pattern FROM search_terms WHERE term IS NOT NULL)
SELECT term_id, term, ingredient_line, n_recipes FROM t JOIN lines ON contains(ingredient_line, pattern)
"""

TERM_REPORT_SQL = f"""
WITH r AS (
  SELECT {full_lower_sql('ingredients')} AS text, total_time, difficulty
  FROM ({CLASSIFIED_RECIPES_SQL}) c
),
t AS (
  SELECT term_id, term, {full_lower_sql('term')} AS pattern
  FROM search_terms WHERE term IS NOT NULL
)
SELECT t.term_id, t.term, r.difficulty, {ROUNDED_MEAN_SQL} AS avg_total_cooking_time
FROM t JOIN r ON contains(r.text, t.pattern)
GROUP BY t.term_id, t.term, r.difficulty
"""
