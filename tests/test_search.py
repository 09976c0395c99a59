"""Ingredient searches against plain Python over made-up and stored recipes."""

import math
import os
import re
from collections import Counter

import duckdb
import pytest
import regex

from larder.plans import search_index, word_search

# Made-up recipes and terms: short terms, line feeds, wildcards, misspellings, repeats, nulls.
RECIPES = [
    (1, "Soup", "1 Beef stock\nsalt\nand pepper", None),
    (2, None, "salt\n\nand\nbeef\n", "beef beef"),
    (3, "Beef", None, None),
    (4, "x", "", "y"),
    (5, "Pie", "Tomatos\nCRÈME fraiche\n100% b.ef", "onion"),
    (6, "Pie", "Tomatos\nCRÈME fraiche\n100% b.ef", "onion"),
    (7, "Long", "a" * 300 + "b\nonoin and tomatoe", "onion"),
    (8, "Same", "salt\nsalt\nsalt and", None),
]
TERMS = [
    "beef", "BEEF", "b", "ee", "", " ", "\n", "salt\nand", "salt\nsalt", "t\n\nand\nb", "\n\n", "%", "b_ef", "b.ef",
    "crème", "tomatoes", "onion", "onion tomato", "zz", "zzzz", None, "a" * 300 + "c", "a" * 200, "salt salt beef", "be",
]


@pytest.fixture(scope="module", params=["made", "sf0.01", "odd"])
def tables(request, spark, data_dir):
    if request.param == "made":
        schema = "recipe_id bigint, name string, ingredients string, description string"
        terms = spark.createDataFrame(list(enumerate(TERMS)), "term_id bigint, term string")
        return spark.createDataFrame(RECIPES, schema), terms, RECIPES, list(enumerate(TERMS))
    folder = f"{data_dir}/{request.param}"
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} absent")
    recipes, terms = f"{folder}/recipes.parquet", f"{folder}/search_terms.parquet"
    rows = duckdb.sql(f"SELECT recipe_id, name, ingredients, description FROM '{recipes}'").fetchall()
    asked = duckdb.sql(f"SELECT term_id, term FROM '{terms}'").fetchall()
    return spark.read.parquet(recipes), spark.read.parquet(terms), rows, asked


def words(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def test_index_finds_what_a_full_scan_finds(tables, scratch):
    recipes, terms, rows, asked = tables
    search_index.build_ingredient_index(recipes, f"{scratch}/index", parts=8)
    got = Counter(tuple(row) for row in search_index.search_ingredients(terms, f"{scratch}/index").collect())
    lowered = [(i, text.lower()) for i, _, text, _ in rows if text is not None]
    assert got == Counter((t, i) for t, term in asked if term is not None for i, text in lowered if term.lower() in text)


def test_index_of_no_recipes(spark, scratch):
    search_index.build_ingredient_index(spark.createDataFrame([], "recipe_id bigint, ingredients string"), f"{scratch}/i")
    terms = spark.createDataFrame([(1, "beef"), (2, "")], "term_id bigint, term string")
    assert search_index.search_ingredients(terms, f"{scratch}/i").collect() == []


def test_rare_term_reads_few_parts(spark, scratch):
    rows = [(i, f"{i} cups of number {i * i}") for i in range(300)]
    search_index.build_ingredient_index(spark.createDataFrame(rows, "recipe_id bigint, ingredients string"), f"{scratch}/i")
    found = search_index.search_ingredients(spark.createDataFrame([(1, "89401")], "term_id int, term string"), f"{scratch}/i")
    assert [tuple(row) for row in found.collect()] == [(1, 299)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    filters = re.findall(r"PartitionFilters: \[([^\]]*)\]", plan)
    read = [len(re.findall(r"\d+", re.sub(r"#\d+", "", text))) for text in filters if "part#" in text]
    assert read and max(read) <= 5


def test_only_frequent_terms_read_the_texts(spark, scratch):
    rows = [(i, f"{i} cups of salt and Salt") for i in range(50)] + [(50, None), (51, "")]
    search_index.build_ingredient_index(spark.createDataFrame(rows, "recipe_id bigint, ingredients string"), f"{scratch}/i")

    def search(*terms):
        asked = spark.createDataFrame(list(enumerate(terms)), "term_id int, term string")
        found = search_index.search_ingredients(asked, f"{scratch}/i")
        read = {table for table in ("texts", "uses") for file in found.inputFiles() if f"/i/{table}/" in file}
        return sorted(tuple(row) for row in found.collect()), read

    every = range(50)
    frequent = [(t, i) for t in range(4) for i in every] + [(4, i) for i in every] + [(4, 51)]
    assert search(" ", "A", "salt ", "a", "", None, "salt  ") == (frequent, {"texts"})
    assert search("49", "salt pepper") == ([(0, 49)], {"uses"})
    assert search("of", "7 cups", "49") == (
        [(0, i) for i in every] + [(1, i) for i in every if i % 10 == 7] + [(2, 49)], {"texts", "uses"}
    )


def test_ranking_by_relevance(tables):
    recipes, terms, rows, asked = tables
    texts = {i: Counter(words(" ".join(t for t in fields if t is not None))) for i, *fields in rows}
    mean = sum(map(Counter.total, texts.values())) / len(texts)
    having = Counter(word for own in texts.values() for word in own)
    expected = {}
    for term_id, term in asked:
        scores = []
        for i, own in texts.items():
            parts = [
                math.log(1 + (len(texts) - having[w] + 0.5) / (having[w] + 0.5))
                * 2.2 * own[w] / (own[w] + 0.3 + 0.9 * own.total() / mean)
                for w in sorted(set(words(term))) if w in own
            ]
            if parts:
                scores.append((-round(sum(parts), 6), i))
        expected |= {(term_id, rank): (i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    got = {(r.term_id, r["rank"]): (r.recipe_id, r.score) for r in word_search.rank_recipes(recipes, terms).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v[0] for k, v in expected.items()} and got
    assert all(abs(got[k][1] - expected[k][1]) < 2e-6 for k in got)


def test_a_word_of_every_recipe_is_ranked_in_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(word_search, "_TASK_ROWS", 100)
    schema = "recipe_id bigint, name string, ingredients string, description string"
    recipes = spark.createDataFrame([(i, "salt", "salt " * (i % 7), None) for i in range(400)], schema)
    terms = spark.createDataFrame([(1, "Salt"), (2, "salt pepper")], "term_id bigint, term string")
    ranked = word_search.rank_recipes(recipes, terms)
    best = [(t, k + 1, 6 + 7 * k) for t in (1, 2) for k in range(10)]
    assert sorted((r.term_id, r["rank"], r.recipe_id) for r in ranked.collect()) == best
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    dealt = re.findall(r"hashpartitioning\(recipe_id#\d+L?, (\d+)\)", plan)
    assert dealt and min(map(int, dealt)) > 10 and "hashpartitioning(word#" not in plan


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_misspelt_words_are_found(tables):
    recipes, terms, rows, asked = tables
    has = {i: set(words(text)) for i, _, text, _ in rows}
    near = {}
    for word in {w for _, term in asked for w in words(term)}:
        limit = 0 if len(word) <= 2 else 1 if len(word) <= 5 else 2
        for other in set().union(*has.values()):
            if abs(len(word) - len(other)) <= limit and distance(word, other) <= limit:
                near.setdefault(word, {})[other] = distance(word, other)
    expected = Counter()
    for term_id, term in asked:
        wanted = set(words(term))
        for i, own in has.items():
            best = [min((near.get(w, {}).get(o, 9) for o in own), default=9) for w in wanted]
            if best and max(best) < 9:
                expected[term_id, i, sum(best)] += 1
    got = Counter(tuple(row) for row in word_search.search_misspelt(recipes, terms).collect())
    assert got == expected and got
