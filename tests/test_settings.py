"""Settings checks: the Spark table validator and the job's driver-side parser agree."""

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.config import SettingsError, parse_settings
from larder.operators.settings import settings_parameters, validate_settings

BASE = {
    "extract": {"uri": "in/recipes", "clean": True},
    "transform": {
        "udfs_required": ["tominutes"],
        "ingredient": "beef",
        "easy_threshold": 30,
        "medium_threshold": 60,
        "hard_threshold": 60,
    },
    "load": {"load_path": "out/report"},
}


def doc(**changes):
    d = json.loads(json.dumps(BASE))
    for path, value in changes.items():
        section, key = path.split("__")
        if value is ...:
            d[section].pop(key, None)
        else:
            d[section][key] = value
    return json.dumps(d)


# Made-up settings documents, many deliberately invalid, with the expected code.
CASES = [
    (json.dumps(BASE), None),
    ("  " + json.dumps(BASE) + "\n", None),
    (doc(extract__clean="True"), None),
    (doc(extract__clean=False), None),
    (doc(extract__clean=...), None),
    (doc(transform__udfs_required=[]), None),
    (doc(transform__easy_threshold=-5), None),
    (doc(transform__easy_threshold=2147483647), None),
    (json.dumps({**BASE, "notes": {"owner": "team"}}), None),
    ("", "not_json"),
    ("[]", "not_json"),
    (json.dumps(BASE)[:-5], "not_json"),
    (json.dumps(BASE) + " {}", "not_json"),
    ('{"extract": {"uri": "a", "uri": "b"}, "transform": {}, "load": {"load_path": "x"}}', "duplicate_key"),
    (json.dumps(BASE)[:-1] + ', "notes": {"a": 1, "a": 2}}', "duplicate_key"),
    ('{"extract": {"uri": "a"}, "load": {"load_path": "x"}}', "missing_section"),
    ('{"extract": {"uri": "a"}, "transform": [], "load": {"load_path": "x"}}', "missing_section"),
    (doc(extract__uri=""), "missing_key"),
    (doc(extract__uri=5), "missing_key"),
    (doc(load__load_path=...), "missing_key"),
    (doc(transform__ingredient=7), "bad_ingredient"),
    (doc(transform__ingredient=None), "bad_ingredient"),
    (doc(transform__easy_threshold="30"), "bad_threshold"),
    (doc(transform__easy_threshold=30.5), "bad_threshold"),
    (doc(transform__easy_threshold=30.0), "bad_threshold"),
    (doc(transform__hard_threshold=True), "bad_threshold"),
    (doc(transform__hard_threshold=3000000000), "bad_threshold"),
    (json.dumps(BASE).replace('"medium_threshold": 60', '"medium_threshold": 1e2'), "bad_threshold"),
    (doc(transform__udfs_required="tominutes"), "bad_function"),
    (doc(transform__udfs_required=["tominutes", "tohours"]), "bad_function"),
    (doc(transform__udfs_required=[None]), "bad_function"),
    (doc(extract__clean="yes"), "bad_clean"),
    (doc(extract__clean=1), "bad_clean"),
    (doc(extract__clean="true"), "bad_clean"),
]


def python_code(text):
    try:
        parse_settings(text)
        return None
    except SettingsError as err:
        return err.code


@pytest.mark.parametrize("text, expected", CASES)
def test_driver_side_parser(text, expected):
    assert python_code(text) == expected


def test_spark_validator_matches_cases(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "settings_id bigint, settings_json string")
    got = {r.settings_id: (r.valid, r.error) for r in validate_settings(df).collect()}
    assert got == {i: (e is None, e) for i, (_, e) in enumerate(CASES)}


def test_validators_agree_on_stored_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/job_settings.parquet")
    got = {r.settings_id: r.error for r in validate_settings(table).collect()}
    expected = {r.settings_id: python_code(r.settings_json) for r in table.collect()}
    assert got == expected


def test_parameters_fill_defaults(spark):
    texts = [
        json.dumps(BASE),
        '{"extract": {"uri": "a", "clean": "False"}, "transform": {"ingredient": "Pork"}, "load": {"load_path": "b"}}',
        '{"extract": {"uri": "a"}, "transform": {}, "load": {"load_path": "b"}}',
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "settings_id bigint, settings_json string")
    got = {
        r.settings_id: (r.term, r.clean, r.easy, r.medium, r.hard)
        for r in settings_parameters(validate_settings(df)).collect()
    }
    assert got == {0: ("beef", True, 30, 60, 60), 1: ("Pork", False, 30, 60, 60), 2: ("beef", True, 30, 60, 60)}
    parsed = parse_settings(texts[1])
    assert (parsed.term, parsed.clean, parsed.thresholds.easy) == ("Pork", False, 30)


_ANY = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(2**33), 2**33),
    st.floats(allow_nan=False, allow_infinity=False, width=32),
    st.sampled_from(["", "beef", "True", "False", "tominutes", "30", "in/x"]),
    st.lists(st.sampled_from(["tominutes", "tohours", 1, None]), max_size=3),
    st.dictionaries(st.sampled_from(["a", "b"]), st.integers(0, 3), max_size=2),
)
_KEYS = {
    "extract": ["uri", "clean"],
    "transform": ["udfs_required", "ingredient", "easy_threshold", "medium_threshold", "hard_threshold"],
    "load": ["load_path"],
}


@st.composite
def _documents(draw):
    """Made-up settings text: random values, missing keys, sometimes a repeated key."""
    parts = []
    for section, keys in _KEYS.items():
        if draw(st.integers(0, 9)) == 0:
            continue
        members = [f"{json.dumps(k)}: {json.dumps(draw(_ANY))}" for k in keys if draw(st.booleans())]
        if members and draw(st.integers(0, 7)) == 0:
            members.append(members[0])
        parts.append(f"{json.dumps(section)}: {{{', '.join(members)}}}")
    return "{" + ", ".join(parts) + "}"


@settings(max_examples=10, deadline=None)
@given(st.lists(_documents(), min_size=1, max_size=30))
def test_validators_agree_on_generated_documents(spark, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "settings_id bigint, settings_json string")
    got = {r.settings_id: r.error for r in validate_settings(df).collect()}
    assert got == {i: python_code(t) for i, t in enumerate(texts)}
