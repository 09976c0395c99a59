"""Row-level transforms and the report aggregates on small built inputs."""

from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.difficulty import Thresholds
from larder.operators import aggregates
from larder.operators.recipes import (
    classify,
    filter_ingredient,
    normalize_ingredients,
    recipe_detail,
    row_count,
)
from larder.sources.tables import RECIPE_SCHEMA


def recipes(spark, rows):
    """Rows of (recipe_id, ingredients, cookTime, prepTime); other fields filled."""
    full = [
        (rid, f"Recipe {rid}", ing, f"https://r.example/{rid}", None, cook, "4", "2026-01-01", prep, "")
        for rid, ing, cook, prep in rows
    ]
    return spark.createDataFrame(full, RECIPE_SCHEMA)


def test_normalize_full_unicode_mapping(spark):
    df = recipes(
        spark,
        [
            (1, "İrmik\nΣΑΛΤΣΑ ΟΣ", "PT1M", "PT1M"),
            (2, "ＢＥＥＦ  Beef ", "PT1M", "PT1M"),
            (3, None, "PT1M", "PT1M"),
            (4, "", "PT1M", "PT1M"),
        ],
    )
    got = {r.recipe_id: r.ingredients for r in normalize_ingredients(df).collect()}
    assert got[1] == "i̇rmik\nσαλτσα ος"
    assert got[2] == "ｂｅｅｆ  beef "
    assert got[3] is None and got[4] == ""
    twice = normalize_ingredients(normalize_ingredients(df))
    assert {r.recipe_id: r.ingredients for r in twice.collect()} == got


def test_filter_is_literal_and_case_insensitive(spark):
    df = recipes(
        spark,
        [
            (1, "500 g BEEF", "PT1M", "PT1M"),
            (2, "3 beefsteak tomatoes", "PT1M", "PT1M"),
            (3, "b-e-e-f substitute", "PT1M", "PT1M"),
            (4, "ｂｅｅｆ", "PT1M", "PT1M"),
            (5, "bee f", "PT1M", "PT1M"),
            (6, "", "PT1M", "PT1M"),
            (7, None, "PT1M", "PT1M"),
            (8, "béef", "PT1M", "PT1M"),
        ],
    )
    assert sorted(r.recipe_id for r in filter_ingredient(df).collect()) == [1, 2]
    wild = recipes(spark, [(1, "50% fat", "PT1M", "PT1M"), (2, "500 fat", "PT1M", "PT1M"), (3, "a.b", "PT1M", "PT1M"), (4, "axb", "PT1M", "PT1M")])
    assert [r.recipe_id for r in filter_ingredient(wild, "%").collect()] == [1]
    assert [r.recipe_id for r in filter_ingredient(wild, "_").collect()] == []
    assert [r.recipe_id for r in filter_ingredient(wild, ".").collect()] == [3]
    assert sorted(r.recipe_id for r in filter_ingredient(wild, "").collect()) == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "thresholds, totals, expected",
    [
        (Thresholds(30, 60, 60), [0, 29, 30, 60, 61, None], ["easy", "easy", "medium", "medium", "hard", None]),
        (Thresholds(20, 40, 90), [19, 20, 40, 41, 90, 91], ["easy", "medium", "medium", None, None, "hard"]),
        (Thresholds(30, 60, 45), [46, 60, 61], ["medium", "medium", "hard"]),
    ],
)
def test_difficulty_thresholds(spark, thresholds, totals, expected):
    rows = [
        (i, "beef", None if t is None else f"PT{t}M", "PT0M") for i, t in enumerate(totals)
    ]
    got = classify(recipes(spark, rows), thresholds).orderBy("recipe_id").collect()
    assert [r.total_time for r in got] == totals
    assert [r.difficulty for r in got] == expected


def test_unparseable_time_is_not_zero(spark):
    got = classify(recipes(spark, [(1, "beef", "PT10M", "TEST")])).first()
    assert got.cookTime_in_Min == 10 and got.prepTime_in_Min is None
    assert got.total_time is None and got.difficulty is None


def test_total_overflow_is_null(spark):
    got = classify(recipes(spark, [(1, "beef", "PT2147483647M", "PT1M")])).first()
    assert got.total_time is None


def test_positive_fixture_report(spark):
    # Five made-up recipes: four mention beef in some case, one only b-e-e-f.
    df = recipes(
        spark,
        [
            (1, "Beef mince\nBeef stock", "PT6M", "PT15M"),
            (2, "beef", "PT10M", "PT6M"),
            (3, "beef", "PT15M", "PT5M"),
            (4, "b-e-e-f", "PT15M", "PT5M"),
            (5, "beef", "PT45M", "PT2H"),
        ],
    )
    detail = {r.recipe_id: (r.total_time, r.difficulty) for r in recipe_detail(df).collect()}
    assert detail == {1: (21, "easy"), 2: (16, "easy"), 3: (20, "easy"), 5: (165, "hard")}
    report = normalize_ingredients(df).transform(filter_ingredient).transform(classify)
    got = {r.difficulty: r.avg_total_cooking_time for r in aggregates.difficulty_report(report).collect()}
    assert got == {"easy": Decimal("19.00"), "hard": Decimal("165.00")}
    assert row_count(df).first().asDict() == {"n_rows": 5, "n_matching": 4}


def test_negative_fixture_gives_null_group(spark):
    df = recipes(spark, [(1, "beef", "PT", "TEST")])
    got = aggregates.difficulty_report(classify(filter_ingredient(df))).collect()
    assert [tuple(r) for r in got] == [(None, None)]


def test_no_match_gives_no_rows(spark):
    df = recipes(spark, [(1, "tofu", "PT5M", "PT5M")])
    assert aggregates.difficulty_report(classify(filter_ingredient(df))).count() == 0


def test_gap_average_in_null_group(spark):
    rows = [(1, "beef", "PT41M", "PT0M"), (2, "beef", "PT90M", "PT0M"), (3, "beef", "PT", "PT0M")]
    classified = classify(recipes(spark, rows), Thresholds(20, 40, 90))
    got = {r.difficulty: r.avg_total_cooking_time for r in aggregates.difficulty_report(classified).collect()}
    assert got == {None: Decimal("65.50")}


def test_rounding_is_exact_half_up(spark):
    rows = [(i, "beef", "PT1M", "PT0M") for i in range(199)] + [(199, "beef", "PT2M", "PT0M")]
    got = aggregates.difficulty_report(classify(recipes(spark, rows))).first()
    assert got.avg_total_cooking_time == Decimal("1.01")
    # 1/8 = 0.125 rounds up; 2/3 = 0.666.. rounds to 0.67; 1.005 exactly rounds up.
    for totals, expected in (([0] * 7 + [1], "0.13"), ([0, 1, 1], "0.67"), ([1] * 199 + [2], "1.01")):
        rows = [(i, "beef", f"PT{t}M", "PT0M") for i, t in enumerate(totals)]
        got = aggregates.difficulty_report(classify(recipes(spark, rows))).first()
        assert got.avg_total_cooking_time == Decimal(expected)
    rows = [(i, "beef", "PT1M", "PT0M") for i in range(200)] + [(200, "beef", "PT2M", "PT0M")]
    got = aggregates.difficulty_report(classify(recipes(spark, rows))).first()
    assert got.avg_total_cooking_time == Decimal("1.00")  # 202/201 = 1.00497...


def test_duplicates_all_count(spark):
    rows = [(1, "beef", "PT10M", "PT0M"), (2, "beef", "PT10M", "PT0M"), (3, "beef", "PT40M", "PT0M")]
    counts = {r.difficulty: r.n_recipes for r in aggregates.difficulty_counts(classify(recipes(spark, rows))).collect()}
    assert counts == {"easy": 2, "medium": 1}


def test_report_independent_of_partitioning(spark):
    rows = [(i, "beef" if i % 3 else "tofu", f"PT{i % 97}M", f"PT{i % 13}M") for i in range(500)]
    df = recipes(spark, rows)
    one = aggregates.difficulty_report(classify(filter_ingredient(df.coalesce(1)))).collect()
    many = aggregates.difficulty_report(classify(filter_ingredient(df.repartition(7)))).collect()
    assert sorted(one, key=str) == sorted(many, key=str)


def test_duration_quality_and_failures(spark):
    rows = [(1, "x", "PT5M", None), (2, "x", "TEST", ""), (3, "x", None, "pt5m"), (4, "x", "TEST", "PT1H")]
    df = recipes(spark, rows)
    summary = {r.column_name: (r.n_null, r.n_invalid, r.n_valid) for r in aggregates.duration_quality_summary(df).collect()}
    assert summary == {"cookTime": (1, 2, 1), "prepTime": (1, 2, 1)}
    failures = {r.duration_text: (r.n_cook, r.n_prep) for r in aggregates.duration_parse_failures(df).collect()}
    assert failures == {"TEST": (2, 0), "": (0, 1), "pt5m": (0, 1)}


def test_quantiles_and_distinct_urls(spark):
    rows = [(i, "beef", f"PT{i}M", "PT0M") for i in range(1, 101)]
    classified = classify(recipes(spark, rows))
    q = {r.difficulty: (r.n, r.p50, r.p90) for r in aggregates.approx_total_time_quantiles(classified).collect()}
    n, p50, p90 = q["hard"]
    assert n == 40 and abs(p50 - 80) <= 1 and abs(p90 - 96) <= 1
    urls = {r.difficulty: r.n_urls for r in aggregates.approx_distinct_urls(classified).collect()}
    assert urls == {"easy": 29, "medium": 31, "hard": 40}
    nulls = recipes(spark, [(1, "beef", "PT1M", "PT1M")]).withColumn("url", F.lit(None).cast("string"))
    assert aggregates.approx_distinct_urls(classify(nulls)).first().n_urls == 0


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(0, 2**31 - 1), st.integers(0, 200)), min_size=1, max_size=40))
def test_rounded_mean_is_exact(spark, totals):
    from decimal import ROUND_HALF_UP

    df = spark.createDataFrame([(t,) for t in totals], "total_time int").withColumn(
        "difficulty", F.lit("x")
    )
    got = aggregates.difficulty_report(df).first().avg_total_cooking_time
    known = [t for t in totals if t is not None]
    expected = (
        None
        if not known
        else (Decimal(sum(known)) / len(known)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    )
    assert got == expected


_TRICKY = "abefIiKkİKΣσßẞ .*+?()[]{}|^$\\\n%_🔥"


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.text(alphabet=_TRICKY, max_size=12)), min_size=1, max_size=25),
    st.text(alphabet=_TRICKY, max_size=4),
)
def test_case_insensitive_search_equals_lower_and_contains(spark, texts, term):
    from larder.functions.text import contains_ignoring_case

    # Made-up texts with letters whose case mapping is unusual.
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(
        contains_ignoring_case(F.col("t"), term).alias("fast"),
        F.lower("t").contains(F.lower(F.lit(term))).alias("slow"),
    ).collect()
    assert [r.fast for r in got] == [r.slow for r in got]


def test_beef_search_avoids_lower_casing_the_text(spark):
    from larder.functions.text import contains_ignoring_case

    df = spark.createDataFrame([("Beef",)], "t string")
    assert "lower" not in str(contains_ignoring_case(F.col("t"), "BEEF"))
    assert "lower" in str(contains_ignoring_case(F.col("t"), "pickled beef"))
    assert "lower" in str(contains_ignoring_case(F.col("t"), "crème"))
    assert df.filter(contains_ignoring_case(F.col("t"), "BEEF")).count() == 1
