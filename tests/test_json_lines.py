"""Strict one-object-per-line JSON parsing of the feed."""

import json
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.json_lines import parse_object
from larder.plans.feed import load_feed, read_loaded, read_quarantine
from larder.sources.feed import json_scan, quarantine
from larder.sources.tables import FEED_SCHEMA, RECIPE_FIELDS

# Made-up recipe lines for the tests, many deliberately malformed.
GOOD = '{"name": "Stew", "ingredients": "1 kg Beef", "cookTime": "PT1H", "prepTime": "PT5M"}'
LINES = [
    # (line, malformed); None means blank (no row)
    (GOOD, False),
    ("  " + GOOD + " \t", False),
    (GOOD + "\r", False),
    ('{"recipeYield": 9, "extra": {"a": [1, 2]}, "name": null}', False),
    ('{"name": "caf\\u00e9 \\"x\\""}', False),
    ("{}", False),
    ("", None),
    ("   ", None),
    ("\t", None),
    ('{"name": "x"', True),
    ('{"name": "x",}', True),
    ("{name: \"x\"}", True),
    ("{'name': 'x'}", True),
    ('{"name": "a\tb"}', True),
    ("<html><body>recipe</body></html>", True),
    ("name,ingredients,url", True),
    (GOOD + " " + GOOD, True),
    (GOOD + "," + GOOD, True),
    (GOOD + "}", True),
    (GOOD + "]", True),
    (GOOD + ', "name": "y"', True),
    (GOOD + " // note", True),
    ('{"n": NaN}', True),
    ('{"n": 01}', True),
    ("[" + GOOD + "]", True),
    ('"just text"', True),
    ("42", True),
    ("null", True),
    (" " + GOOD, True),
]


def feed_rows(lines, file_name="landing/2026-01-01/recipes-00000001.jsonl"):
    at = datetime(2026, 1, 1, 8, 0, 0)
    return [(file_name, i + 1, at, line) for i, (line, _) in enumerate(lines)]


def expected_fields(line):
    doc = json.loads(line)
    return tuple(
        None if doc.get(f) is None else doc[f] if isinstance(doc[f], str) else json.dumps(doc[f])
        for f in RECIPE_FIELDS
    )


def test_scan_flags_and_fields(spark):
    feed = spark.createDataFrame(feed_rows(LINES), FEED_SCHEMA)
    got = {r.line_no: r for r in json_scan(feed).collect()}
    for i, (line, malformed) in enumerate(LINES, start=1):
        if malformed is None:
            assert i not in got, line
            continue
        row = got[i]
        assert row.malformed == malformed, line
        fields = tuple(row[f] for f in RECIPE_FIELDS)
        if malformed:
            assert fields == (None,) * 9
        else:
            assert fields == expected_fields(line), line


def test_repeated_rows_count_once(spark):
    rows = feed_rows([(GOOD, False), ("bad", True)])
    feed = spark.createDataFrame(rows + rows + rows[:1], FEED_SCHEMA)
    assert json_scan(feed).count() == 2
    assert quarantine(feed).count() == 1


def test_split_writes_quarantine_apart(spark, scratch):
    feed = spark.createDataFrame(feed_rows(LINES), FEED_SCHEMA)
    target = load_feed(feed, scratch + "/loaded")
    bad = {r.line_no: r.line for r in read_quarantine(spark, target).collect()}
    assert bad == {i: line for i, (line, m) in enumerate(LINES, start=1) if m}
    loaded = {r.line_no for r in read_loaded(spark, target).collect()}
    assert loaded == {i for i, (_, m) in enumerate(LINES, start=1) if m is False}


def test_split_with_nothing_malformed(spark, scratch):
    feed = spark.createDataFrame(feed_rows([(GOOD, False)]), FEED_SCHEMA)
    target = load_feed(feed, scratch + "/loaded")
    assert read_quarantine(spark, target).count() == 0
    assert read_loaded(spark, target).count() == 1


@pytest.mark.parametrize("line", [GOOD, "{}", '{"a": {"b": [1, {"c": null}]}}'])
def test_wrappers_accept_valid_objects(spark, line):
    feed = spark.createDataFrame(feed_rows([(line, False)]), FEED_SCHEMA)
    assert json_scan(feed).first().malformed is False


def test_schema_inference_rules(spark, scratch):
    from larder.plans.feed import infer_schema

    lines = [
        '{"a": 1, "b": 1.5, "c": {"z": 1, "y": [1, "x"]}, "d": null, "e": [], "f": true, "g": "s"}',
        '{"a": 2, "b": 2, "c": {"z": "q"}, "d": null, "e": [{"q": 1}], "f": 1, "g": {"x": 1}, "i": 1e2}',
        "   ",
        '{"a": 3} trailing',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    got = {r.field: r.type for r in infer_schema(df).collect()}
    assert got == {
        "a": "bigint",
        "b": "double",
        "c": "struct<y:array<string>,z:string>",
        "d": "string",
        "e": "array<struct<q:bigint>>",
        "f": "string",
        "g": "string",
        "i": "double",
        "_corrupt_record": "string",
    }


def test_schema_inference_without_well_formed_lines(spark, scratch):
    from larder.plans.feed import infer_schema

    df = spark.createDataFrame([("not json",), ("",)], "line string")
    got = [tuple(r) for r in infer_schema(df).collect()]
    assert got == [("_corrupt_record", "string")]
    empty = spark.createDataFrame([], "line string")
    assert infer_schema(empty).count() == 0


def _strict_object(text):
    """Python's verdict: exactly one JSON object, strict strings, no NaN."""

    def reject(name):
        raise ValueError(name)

    try:
        return isinstance(json.loads(text, parse_constant=reject), dict)
    except ValueError:
        return False


_json_values = st.recursive(
    st.none() | st.booleans() | st.integers(-10**6, 10**6) | st.text(max_size=8),
    lambda inner: st.lists(inner, max_size=3) | st.dictionaries(st.text(max_size=5), inner, max_size=3),
    max_leaves=8,
)


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.dictionaries(st.text(max_size=6), _json_values, max_size=4),
            st.sampled_from(["", " ", "\t", "\r"]),
            st.sampled_from(["none", "append", "drop", "double"]),
            st.sampled_from(["", "}", "]", ",", ' {"a": 1}', ", \"k\": 2", "x", "{}"]),
            st.integers(0, 200),
        ),
        min_size=1,
        max_size=25,
    )
)
def test_strict_check_agrees_with_python(spark, cases):
    # Made-up documents, some deliberately damaged.
    texts = []
    for doc, pad, mutation, junk, pos in cases:
        text = pad + json.dumps(doc, ensure_ascii=False) + pad
        if mutation == "append":
            text = text + junk
        elif mutation == "drop" and text:
            i = pos % len(text)
            text = text[:i] + text[i + 1 :]
        elif mutation == "double" and text:
            i = pos % len(text)
            text = text[:i] + text[i] + text[i:]
        texts.append(text)
    df = spark.createDataFrame([(t,) for t in texts], "line string")
    well_formed, _ = parse_object(F.col("line"), ("a",))
    got = [r.ok for r in df.select(F.coalesce(well_formed, F.lit(False)).alias("ok")).collect()]
    assert got == [_strict_object(t) for t in texts]


def scanned(spark, line):
    feed = spark.createDataFrame([("f", 1, line)], "file_name string, line_no bigint, line string")
    return json_scan(feed).first()


@pytest.mark.parametrize("number", ["1.50", "1e2", "-0", "12345678901234567890123", "7"])
def test_numbers_keep_their_text(spark, number):
    # Made-up line with a number where text is usual, and digits inside other values.
    row = scanned(spark, '{"name": "4: 1.50 \\" 2.0", "recipeYield": %s, "url": {"a": [1, 2.50]}}' % number)
    assert row.recipeYield == number
    assert row.name == '4: 1.50 " 2.0'


def test_schema_keeps_exact_names_and_odd_types(spark):
    from larder.plans.feed import infer_schema

    lines = [
        '{"name": 1, "Name": 1.0, "e": {}, "l": [{}], "big": 123456789012345678901234567890}',
        '{"name": 2, "e": {}, "twice": 1, "twice": "x", "l": [{"b": null, "a": true}]}',
    ]
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert {r.field: r.type for r in infer_schema(df).collect()} == {
        "name": "bigint",
        "Name": "double",
        "e": "struct<>",
        "l": "array<struct<a:boolean,b:string>>",
        "big": "bigint",
        "twice": "string",
    }
