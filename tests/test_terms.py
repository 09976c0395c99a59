"""Many-term matching checked against a brute-force substring search."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.operators.terms import match_terms
from larder.plans.terms import settings_report, term_counts, term_report
from larder.sources.tables import RECIPE_SCHEMA

# Made-up ingredient texts and search terms with awkward characters.
TEXTS = [
    "500 g Beef\n1 Onion",
    "Salt\r\n2 cups BEEF stock",
    "3 beefsteak tomatoes",
    "b-e-e-f substitute",
    "1 whole Chicken, 50% fat",
    "",
    None,
    "İrmik and ΣΑΛΤΣΑ ΟΣ",
    "a.b_c\\d 'q'",
    "ground beef, beef again, beef",
    "Fresh Salmon 🔥 (spicy)",
]
TERMS = [
    (1, "beef"), (2, "BEEF"), (3, "beef"), (4, ""), (5, None), (6, "%"), (7, "_"),
    (8, "."), (9, "\\"), (10, "'"), (11, " "), (12, "i̇rmik"), (13, "σαλτσα"),
    (14, "salt\r\n2"), (15, "tofu"), (16, "b-e-e-f"), (17, "ground beef"), (18, "ｂｅｅｆ"),
    (19, "🔥"),
]


def recipes(spark):
    rows = [
        (i, f"r{i}", t, None, None, f"PT{i * 7}M", None, None, "PT0M", None)
        for i, t in enumerate(TEXTS)
    ]
    return spark.createDataFrame(rows, RECIPE_SCHEMA)


def test_match_terms_brute_force(spark):
    texts = spark.createDataFrame([(t, i % 3) for i, t in enumerate(TEXTS * 3)], "text string, k int")
    terms = spark.createDataFrame([(t,) for _, t in TERMS], "term string")
    got = {(r.term, r.k): r.n for r in match_terms(texts, terms, "text", ["k"], max_terms_per_pass=4).collect()}
    expected = {}
    for i, text in enumerate(TEXTS * 3):
        if text is None:
            continue
        for term in {t for _, t in TERMS if t is not None}:
            if term in text:
                expected[(term, i % 3)] = expected.get((term, i % 3), 0) + 1
    assert got == expected


def test_term_counts(spark):
    terms = spark.createDataFrame(TERMS, "term_id bigint, term string")
    got = {r.term_id: r.n_recipes for r in term_counts(recipes(spark), terms).collect()}
    lowered = [r[0] for r in spark.createDataFrame([(t,) for t in TEXTS], "t string").select(F.lower("t")).collect()]
    term_lower = {r[0]: r[1] for r in terms.select("term_id", F.lower("term")).collect()}
    expected = {
        tid: 0 if term_lower[tid] is None else sum(1 for t in lowered if t is not None and term_lower[tid] in t)
        for tid, _ in TERMS
    }
    assert got == expected
    assert got[12] == 1 and got[13] == 1 and got[4] == 10 and got[5] == 0 and got[18] == 0
    assert got[19] == 1


def test_term_report(spark):
    terms = spark.createDataFrame([(1, "beef"), (2, "BEEF"), (3, "tofu"), (4, None)], "term_id bigint, term string")
    got = {(r.term_id, r.difficulty): r.avg_total_cooking_time for r in term_report(recipes(spark), terms).collect()}
    # beef rows: 0 (0 min), 1 (7), 2 (14), 9 (63)
    expected = {(1, "easy"): Decimal("7.00"), (1, "hard"): Decimal("63.00")}
    expected.update({(2, d): v for (_, d), v in expected.items()})
    assert got == expected


def test_settings_report_clean_and_case_sensitive(spark):
    docs = [
        (1, '{"extract": {"uri": "a", "clean": true}, "transform": {"ingredient": "Beef"}, "load": {"load_path": "b"}}'),
        (2, '{"extract": {"uri": "a", "clean": "False"}, "transform": {"ingredient": "Beef"}, "load": {"load_path": "b"}}'),
        (3, '{"extract": {"uri": "a"}, "transform": {"ingredient": "beef", "easy_threshold": 5, "medium_threshold": 10, "hard_threshold": 20}, "load": {"load_path": "b"}}'),
        (4, '{"extract": {"uri": "a"}, "transform": {"ingredient": 7}, "load": {"load_path": "b"}}'),
    ]
    settings = spark.createDataFrame(docs, "settings_id bigint, settings_json string")
    got = {(r.settings_id, r.difficulty): r.avg_total_cooking_time for r in settings_report(recipes(spark), settings).collect()}
    assert got == {
        (1, "easy"): Decimal("7.00"),
        (1, "hard"): Decimal("63.00"),
        (2, "easy"): Decimal("0.00"),
        (3, "easy"): Decimal("0.00"),
        (3, "medium"): Decimal("7.00"),
        (3, None): Decimal("14.00"),
        (3, "hard"): Decimal("63.00"),
    }


def test_character_bound_splits_chunks(spark, monkeypatch):
    import larder.operators.terms as terms_module

    monkeypatch.setattr(terms_module, "MAX_TERM_CHARS_PER_PASS", 12)
    texts = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    terms = spark.createDataFrame([(t,) for _, t in TERMS], "term string")
    assert len(terms_module._term_chunks(terms, 1000)) > 1
    got = {r.term: r.n for r in match_terms(texts, terms, "text").collect()}
    expected = {}
    for text in TEXTS:
        for term in {t for _, t in TERMS if t is not None}:
            if text is not None and term in text:
                expected[term] = expected.get(term, 0) + 1
    assert got == expected


def test_search_without_terms_keeps_indices(spark):
    from larder.operators.terms import match_searches

    texts = spark.createDataFrame([("beef stew", "Beef Stew")], "lower string, raw string")
    none = spark.createDataFrame([(None,)], "term string")
    some = spark.createDataFrame([("Beef",)], "term string")
    got = [tuple(r) for r in match_searches(texts, [("lower", none), ("raw", some)]).collect()]
    assert got == [(1, "Beef", 1)]


@settings(max_examples=15, deadline=None)
@given(
    st.lists(st.one_of(st.none(), st.text(alphabet="abé ΣσİiK🔥\n%_", max_size=15)), min_size=1, max_size=20),
    st.lists(st.text(alphabet="abé ΣσİiK🔥\n%_", max_size=4), min_size=1, max_size=8),
    st.integers(1, 5),
)
def test_matcher_against_brute_force_on_random_text(spark, texts, terms, per_pass):
    # Made-up texts and terms over a small alphabet, so that terms often occur.
    texts_df = spark.createDataFrame([(t, i % 2) for i, t in enumerate(texts)], "text string, k int")
    terms_df = spark.createDataFrame([(t,) for t in terms], "term string")
    got = {(r.term, r.k): r.n for r in match_terms(texts_df, terms_df, "text", ["k"], per_pass).collect()}
    expected = {}
    for i, text in enumerate(texts):
        if text is None:
            continue
        for term in set(terms):
            if term in text:
                expected[(term, i % 2)] = expected.get((term, i % 2), 0) + 1
    assert got == expected


def test_term_longer_than_the_bound_is_matched(spark, monkeypatch):
    import larder.operators.terms as terms_module

    monkeypatch.setattr(terms_module, "MAX_TERM_CHARS_PER_PASS", 5)
    texts = spark.createDataFrame([("abcdefgh beef",), ("beef",)], "text string")
    terms = spark.createDataFrame([("abcdefgh",), ("beef",), ("fgh beef",)], "term string")
    got = {r.term: r.n for r in match_terms(texts, terms, "text").collect()}
    assert got == {"abcdefgh": 1, "beef": 2, "fgh beef": 1}


def test_report_by_clean_flag(spark):
    from larder.plans.terms import term_report_by_clean_flag

    terms = spark.createDataFrame([(1, "Beef"), (2, None)], "term_id bigint, term string")
    rows = term_report_by_clean_flag(recipes(spark), terms).collect()
    per_flag = {flag: sum(r.n_recipes for r in rows if r.clean == flag) for flag in (True, False)}
    texts = [r.ingredients for r in recipes(spark).collect() if r.ingredients is not None]
    assert per_flag == {
        True: sum("beef" in t.lower() for t in texts),
        False: sum("Beef" in t for t in texts),
    }
