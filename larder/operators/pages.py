"""Recipe pages: of every page crawled many times, the version that counts now.

A page is a URL that is neither NULL nor empty, compared exactly. Its current
version is the recipe that arrived last; of recipes that arrived together the
one with the greatest file name, then the greatest line number. A recipe without
a URL belongs to no page and always counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.sources.feed import LINE_KEY, parse_lines
from larder.sources.tables import RECIPE_FIELDS

VERSION = ("arrived_at", *LINE_KEY)
CURRENT_COLUMNS = (*LINE_KEY, "arrived_at", *RECIPE_FIELDS)


def landed_recipes(feed: DataFrame) -> DataFrame:
    """The recipes of well-formed feed lines with the line that each came from."""
    return parse_lines(feed).filter(~F.col("malformed")).select(*CURRENT_COLUMNS)


def current_versions(recipes: DataFrame) -> DataFrame:
    """The current version of every page, and every recipe without a page once.

    The result is the same for any order of rows and however often a row repeats,
    so current versions and new recipes can be merged by passing both. Each task
    keeps one version of a page before the shuffle, so a page that a third of all
    rows belong to costs one row per task.
    """
    has_page = F.coalesce(F.col("url") != "", F.lit(False))
    newest = F.max(F.struct(*VERSION, *RECIPE_FIELDS)).alias("newest")
    return (
        recipes.groupBy(
            F.when(has_page, F.col("url")).alias("page"), F.when(~has_page, F.struct(*LINE_KEY)).alias("line")
        )
        .agg(newest)
        .select(*(F.col("newest")[name].alias(name) for name in CURRENT_COLUMNS))
    )
