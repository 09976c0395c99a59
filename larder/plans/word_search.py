"""Recipe searches by word: the most relevant recipes, and recipes despite misspelt words.

Words are the longest runs of letters and combining marks in lower-cased text.
Only words that matter to some term are joined, so no text is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.functions.text import words
from larder.sources.tables import read_recipes, read_table
from larder.sources.workspace import RunTables

# Relevance (BM25): how fast repeated words stop counting, and how much long recipes lose.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75
# About so many found words are counted and scored by one task, which bounds its memory.
_TASK_ROWS = 250_000

# Misspelt words are looked up by what is left of their first letters after some are
# taken out. Two words within a distance of two share such a rest, however long they are.
_BEGINNING = 7


def _asked_words(terms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``term_id, asked`` (a term's different words, sorted), and each different list with its words."""
    asked = terms.select("term_id", F.array_sort(F.array_distinct(words(F.col("term")))).alias("asked"))
    asked = asked.filter(F.size("asked") > 0)
    return asked, asked.select("asked").distinct().select("asked", F.explode("asked").alias("word"))


def rank_recipes(recipes: DataFrame, terms: DataFrame, best: int = 10) -> DataFrame:
    """``term_id, rank, recipe_id, score``: each term's ``best`` recipes by BM25 relevance.

    A recipe's words are those of its name, ingredients and description. Equal scores
    (to 6 decimals) go by the lower ``recipe_id``. Terms without words or without a
    recipe that has one of them give no rows. Recipe ids are unique.
    """
    stored = RunTables(recipes.sparkSession, "ranked-search")
    asked, asked_words = _asked_words(terms)
    # Stored, the words have a known size, by which Spark can tell that they are few.
    asked_words = stored.save(asked_words)
    own = words(F.concat_ws(" ", "name", "ingredients", "description"))
    texts = recipes.select("recipe_id", own.alias("words")).withColumn("length", F.size("words"))
    # The empty word stands for the recipe itself, so one pass also counts recipes and lengths.
    wanted = asked_words.select("word").union(recipes.sparkSession.range(1).select(F.lit(""))).distinct()
    found = stored.save(
        texts.select("recipe_id", "length", F.explode(F.array_append("words", F.lit(""))).alias("word")).join(
            wanted, "word", "left_semi"
        )
    )
    parts = 1 + found.count() // _TASK_ROWS
    counts = stored.save(
        found.repartition(parts, "recipe_id").groupBy("recipe_id", "length", "word").agg(F.count("*").alias("f"))
    )
    n_recipes, mean_length = counts.filter("word = ''").agg(F.count("*"), F.avg("length")).first()
    having = counts.groupBy("word").agg(F.count("*").alias("d"))
    rarity = F.log(1 + (F.lit(n_recipes) - F.col("d") + 0.5) / (F.col("d") + 0.5))
    weights = stored.save(asked_words.join(having, "word").select("asked", "word", rarity.alias("rarity")))
    long = (1 - LENGTH_WEIGHT) + LENGTH_WEIGHT * F.col("length") / F.lit(mean_length)
    part = F.col("rarity") * (SATURATION + 1) * F.col("f") / (F.col("f") + SATURATION * long)
    # Decimals add up to the same sum in any order.
    by_recipe = counts.filter("word != ''").repartition(parts, "recipe_id")
    scores = by_recipe.join(weights, "word").groupBy("asked", "recipe_id").agg(
        F.round(F.sum(part.cast("decimal(18,15)")).cast("double"), 6).alias("score")
    )
    order = Window.partitionBy("asked").orderBy(F.desc("score"), "recipe_id")
    top = scores.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= best)
    return asked.join(top, "asked").select("term_id", "rank", "recipe_id", "score")


def _without_one(text: Column) -> Column:
    """The text with each of its characters taken out in turn."""
    return F.transform(
        F.sequence(F.lit(1), F.length(text)),
        lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))),
    )


def _rests(word: Column) -> Column:
    """What is left of a word's beginning after up to two characters are taken out."""
    beginning = F.substring(word, 1, _BEGINNING)
    one = _without_one(beginning)
    two = F.flatten(F.transform(F.filter(one, lambda rest: rest != ""), _without_one))
    return F.array_distinct(F.concat(F.array(beginning), one, two))


def allowed_edits(word: Column) -> Column:
    """How many characters of a word may be wrong: short words less than long ones."""
    return F.when(F.length(word) <= 2, 0).when(F.length(word) <= 5, 1).otherwise(2)


def similar_words(wanted: DataFrame, known: DataFrame) -> DataFrame:
    """``word, found, edits``: the known words within each wanted word's allowed distance.

    Both tables have a column ``word`` of different words. Only words that share a
    rest are compared, so the work doesn't grow with the number of pairs.
    """
    left = wanted.select("word", F.explode(_rests(F.col("word"))).alias("rest"))
    right = known.select(F.col("word").alias("found"), F.explode(_rests(F.col("word"))).alias("rest"))
    near = F.abs(F.length("word") - F.length("found")) <= allowed_edits(F.col("word"))
    pairs = right.join(left, "rest").filter(near).select("word", "found").distinct()
    edits = pairs.withColumn("edits", F.levenshtein("word", "found", 2))
    return edits.filter(F.col("edits").between(0, allowed_edits(F.col("word"))))


def search_misspelt(recipes: DataFrame, terms: DataFrame) -> DataFrame:
    """``term_id, recipe_id, edits``: recipes whose ingredients have all words of a term, or nearly.

    ``edits`` adds up the smallest distance of each different word of the term to a
    word of the recipe. Terms without words give no rows. Recipe ids are unique.
    """
    asked, asked_words = _asked_words(terms)
    has = recipes.select("recipe_id", F.explode(F.array_distinct(words(F.col("ingredients")))).alias("found"))
    known = has.select(F.col("found").alias("word")).distinct()
    similar = RunTables(recipes.sparkSession, "misspelt-search").save(
        similar_words(asked_words.select("word").distinct(), known)
    )
    closest = has.join(similar, "found").groupBy("word", "recipe_id").agg(F.min("edits").alias("edits"))
    matched = (
        closest.join(asked_words, "word")
        .groupBy("asked", "recipe_id")
        .agg(F.count("*").alias("n"), F.sum("edits").cast("int").alias("edits"))
        .filter(F.col("n") == F.size("asked"))
    )
    return asked.join(matched, "asked").select("term_id", "recipe_id", "edits")


def ranked_recipe_search(spark: SparkSession, warehouse: str) -> DataFrame:
    """The ten most relevant stored recipes for each stored search term."""
    return rank_recipes(read_recipes(spark, warehouse), read_table(spark, warehouse, "search_terms"))


def misspelt_ingredient_search(spark: SparkSession, warehouse: str) -> DataFrame:
    """The stored recipes for each stored search term, despite misspelt words."""
    return search_misspelt(read_recipes(spark, warehouse), read_table(spark, warehouse, "search_terms"))
