"""A stored search index over recipe ingredients.

Ingredients are cut into tokens, before every space and line feed. Recipes share
most of their tokens, so there are few different ones. The index has four tables:

* ``texts``: the lower-cased ingredients of every recipe,
* ``uses``: every token of every recipe, with its place in the recipe,
* ``grams``: for every three neighbouring characters the tokens that have them
  (a token's last two and last one count too, and every token has the empty gram),
* ``vocabulary``: the different grams with their number of tokens.

``uses`` and ``grams`` are split by a hash of their key. A search picks each term's
rarest gram and reads only the parts that hold it, then only the parts with the
tokens it names, and confirms the term in the tokens themselves. A term with spaces
or line feeds is searched token by token; its tokens must follow each other.

A term whose tokens are used at least as often as there are recipes, such as a single
letter, would find the same recipes many times over, and a task would hold them all to
drop the repeats. Such terms are looked up together in one pass over the texts instead,
which finds each recipe once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.text import lower_text
from larder.sources.tables import read_recipes, read_table
from larder.sources.workspace import RunTables, run_dir

GRAM = 3
_TOKEN_STARTS = r"(?=[ \n])"

# Given on reading, since an index of no recipes has no files to take them from.
_TEXTS = "recipe_id bigint, text string"
_USES = "token_id bigint, token string, place int, recipe_id bigint, part int"
_GRAMS = "gram string, token_part int, token_id bigint, n_uses bigint, part int"


def _grams(text: Column, shortest: int) -> Column:
    """The different grams of a text; those at its end may be as short as ``shortest``."""
    last = F.length(text) - (shortest - 1)
    places = F.when(last > 0, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.array_distinct(F.transform(places, lambda i: F.substring(text, i, F.lit(GRAM))))


def _store(table: DataFrame, path: str) -> None:
    """Write a table in folders by ``part``; a part that is much larger than others is split."""
    table.hint("rebalance", "part").sortWithinPartitions(*table.columns).write.partitionBy("part").parquet(path)


def build_ingredient_index(recipes: DataFrame, folder: str, parts: int = 64) -> None:
    """Write the index of ``recipes`` (``recipe_id``, ``ingredients``) to a new folder.

    Recipe ids are unique. More ``parts`` make a search for a rare term read less;
    a part should hold at least some megabytes.
    """
    spark = recipes.sparkSession
    texts = recipes.select("recipe_id", lower_text("ingredients").alias("text")).filter("text IS NOT NULL")
    texts.write.parquet(f"{folder}/texts")

    split = F.posexplode(F.split("text", _TOKEN_STARTS)).alias("place", "token")
    token_id = F.xxhash64("token")
    part = F.pmod(token_id, F.lit(parts)).cast("int")
    uses = spark.read.schema(_TEXTS).parquet(f"{folder}/texts").select("recipe_id", split)
    _store(uses.select(part.alias("part"), token_id.alias("token_id"), "token", "place", "recipe_id"), f"{folder}/uses")

    stored = spark.read.schema(_USES).parquet(f"{folder}/uses")
    tokens = stored.groupBy("token_id", "token", F.col("part").alias("token_part")).agg(F.count("*").alias("n_uses"))
    gram = F.explode(F.array_append(_grams(F.col("token"), 1), F.lit(""))).alias("gram")
    grams = tokens.select(gram, "token_part", "token_id", "n_uses")
    _store(grams.select(F.pmod(F.xxhash64("gram"), F.lit(parts)).cast("int").alias("part"), "*"), f"{folder}/grams")
    counts = spark.read.schema(_GRAMS).parquet(f"{folder}/grams").groupBy("gram", "part").agg(F.count("*").alias("n_tokens"))
    counts.write.parquet(f"{folder}/vocabulary")


def _read_parts(spark: SparkSession, path: str, schema: str, wanted: DataFrame, part: str) -> DataFrame:
    """Only those parts of a table that ``wanted`` names; there are no more numbers than parts."""
    numbers = [row[0] for row in wanted.select(part).distinct().collect()]
    return spark.read.schema(schema).parquet(path).filter(F.col("part").isin(numbers)).drop("part")


def _grams_to_read(pieces: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """``piece, gram, part``: every token with the piece has at least one of its grams.

    That is the rarest gram of a piece, and for a piece of one or two characters
    every gram that begins with it. Pieces with a gram that no token has are left out.
    """
    piece = F.col("piece")
    short = F.length(piece).between(1, GRAM - 1)
    own = F.when(piece == "", F.array(F.lit(""))).otherwise(_grams(piece, GRAM))
    rarest = (
        pieces.filter(~short)
        .select("piece", F.explode(own).alias("gram"))
        .join(vocabulary, "gram", "left")
        .groupBy("piece")
        .agg(F.min_by(F.struct("gram", "part"), F.coalesce("n_tokens", F.lit(0))).alias("rarest"))
        .select("piece", "rarest.*")
        .filter(F.col("part").isNotNull())
    )
    beginnings = F.array_distinct(F.array(*(F.substring("gram", 1, n) for n in range(1, GRAM))))
    begun = vocabulary.select(F.explode(beginnings).alias("piece"), "gram", "part")
    return rarest.unionByName(begun.join(pieces.filter(short), "piece"))


def _known_patterns(pieces: DataFrame, candidates: DataFrame, n_texts: int) -> DataFrame:
    """``pattern, frequent``: the patterns that have candidates for every piece.

    A pattern is frequent if its candidates are used at least once per text on average.
    """
    sizes = candidates.groupBy("piece").agg(F.sum("n_uses").alias("n_uses"))
    found = pieces.join(sizes, "piece").groupBy("pattern", "n_pieces")
    known = found.agg(F.count("*").alias("n_known"), F.sum("n_uses").alias("n_uses")).filter("n_known = n_pieces")
    return known.select("pattern", (F.col("n_uses") >= n_texts).alias("frequent"))


def search_ingredients(terms: DataFrame, folder: str) -> DataFrame:
    """``term_id, recipe_id`` of every recipe whose ingredients contain a term, from the stored index.

    Case doesn't matter and every character stands for itself. An empty term is in
    all ingredients that aren't NULL; a NULL term is in none. Equal terms are
    searched once, and each of them gets its rows.
    """
    spark = terms.sparkSession
    stored = RunTables(spark, "ingredient-search")
    asked = terms.filter(F.col("term").isNotNull()).select("term_id", lower_text("term").alias("pattern"))
    split = F.split("pattern", _TOKEN_STARTS)
    pieces = asked.select("pattern").distinct().select(
        "pattern", F.size(split).alias("n_pieces"), F.posexplode(split).alias("piece_no", "piece")
    )
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    grams = stored.save(_grams_to_read(pieces.select("piece").distinct(), vocabulary))
    postings = _read_parts(spark, f"{folder}/grams", _GRAMS, grams, "part")
    candidates = stored.save(
        postings.join(grams.drop("part"), "gram")
        .groupBy("piece", "token_id", "token_part")
        .agg(F.max("n_uses").alias("n_uses"))
    )
    texts = spark.read.schema(_TEXTS).parquet(f"{folder}/texts")
    patterns = stored.save(_known_patterns(pieces, candidates, texts.count()))
    frequent = patterns.filter("frequent").select("pattern")
    pieces = pieces.join(patterns.filter("NOT frequent"), "pattern", "left_semi")
    candidates = candidates.join(pieces, "piece", "left_semi").drop("n_uses")
    uses = _read_parts(spark, f"{folder}/uses", _USES, candidates, "token_part")

    token, piece, number = F.col("token"), F.col("piece"), F.col("piece_no")
    within = uses.join(candidates.drop("token_part"), "token_id")
    whole = within.filter(token.contains(piece)).join(pieces.filter("n_pieces = 1"), "piece")
    fits = (
        F.when(number == 0, token.endswith(piece))
        .when(number == F.col("n_pieces") - 1, token.startswith(piece))
        .otherwise(token == piece)
    )
    following = (
        within.join(pieces.filter("n_pieces > 1"), "piece")
        .filter(fits)
        .groupBy("pattern", "n_pieces", "recipe_id", F.col("place") - number)
        .agg(F.count("*").alias("n"))
        .filter("n = n_pieces")
    )
    found = whole.select("pattern", "recipe_id").union(following.select("pattern", "recipe_id")).distinct()
    if not frequent.isEmpty():
        found = found.union(texts.join(frequent, F.col("text").contains(F.col("pattern"))).select("pattern", "recipe_id"))
    return asked.join(found, "pattern").select("term_id", "recipe_id")


def ingredient_search(spark: SparkSession, warehouse: str) -> DataFrame:
    """Index the stored recipes and answer all stored search terms from the index."""
    folder = run_dir(spark, "ingredient-index")
    build_ingredient_index(read_recipes(spark, warehouse), folder)
    return search_ingredients(read_table(spark, warehouse, "search_terms"), folder)
