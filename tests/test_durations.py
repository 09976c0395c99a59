"""Duration text to minutes: the accepted grammar and its rejects."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from larder.functions.durations import duration_minutes, register_functions

# Made-up duration texts with the minutes they must give (None: invalid).
CASES = [
    ("PT15M", 15),
    ("PT90M", 90),
    ("PT0M", 0),
    ("PT2H", 120),
    ("PT1H30M", 90),
    ("PT1H00M", 60),
    ("CT1H5M", 65),
    ("CT20M", 20),
    ("PT05M", 5),
    ("PT1H05M", 65),
    ("PT15M\n", 15),
    ("PT35791394H7M", 2147483647),
    ("PT35791394H8M", None),
    ("PT2147483648M", None),
    ("PT99999999999999999999999H", None),
    ("PT000000000000000000000000000000000000000007M", 7),
    ("PT15M\r", None),
    ("PT15M\r\n", None),
    ("PT15M\n\n", None),
    ("PT", None),
    ("", None),
    ("TEST", None),
    ("pt5m", None),
    (" PT5M", None),
    ("PT5M ", None),
    ("PT5M1H", None),
    ("PT-5M", None),
    ("PT30S", None),
    ("PT1H30M15S", None),
    ("P1D", None),
    ("PT1.5H", None),
    ("PTM", None),
    ("PTH", None),
    ("PT1HM", None),
    ("PTH5M", None),
    ("PT1HH5M", None),
    ("PT５M", None),
    ("PT٥M", None),
    ("\nPT5M", None),
    (None, None),
]


def test_duration_cases(spark):
    df = spark.createDataFrame(CASES, "text string, expected int")
    got = df.select("text", "expected", duration_minutes("text").alias("minutes")).collect()
    wrong = [(r.text, r.expected, r.minutes) for r in got if r.expected != r.minutes]
    assert wrong == []


def test_sql_function_agrees_with_column_expression(spark):
    register_functions(spark, ["tominutes"])
    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    df.createOrReplaceTempView("durations")
    got = spark.sql(
        "SELECT text, tominutes(text) AS via_sql FROM durations"
    ).withColumn("via_col", duration_minutes("text"))
    assert got.filter(~F.col("via_sql").eqNullSafe(F.col("via_col"))).count() == 0


def test_sql_function_plan_has_no_python(spark):
    register_functions(spark, ["tominutes"])
    spark.createDataFrame([("PT5M",)], "text string").createOrReplaceTempView("d1")
    plan = spark.sql("SELECT tominutes(text) FROM d1")._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan
    assert "regexp_extract" in plan


def test_unknown_functions_rejected_together_before_registering(spark):
    spark.sql("DROP TEMPORARY FUNCTION IF EXISTS tominutes")
    with pytest.raises(ValueError) as err:
        register_functions(spark, ["tominutes", "tohours", "tosecs"])
    assert "tohours" in str(err.value) and "tosecs" in str(err.value)
    assert not spark.catalog.functionExists("tominutes")


@settings(max_examples=40, deadline=None)
@given(
    st.sampled_from(["PT", "CT"]),
    st.one_of(st.none(), st.integers(0, 10_000)),
    st.one_of(st.none(), st.integers(0, 100_000)),
)
def test_formatted_hours_and_minutes(spark, prefix, hours, minutes):
    if hours is None and minutes is None:
        text, expected = prefix, None
    else:
        text = prefix + (f"{hours}H" if hours is not None else "") + (
            f"{minutes}M" if minutes is not None else ""
        )
        expected = 60 * (hours or 0) + (minutes or 0)
    got = spark.createDataFrame([(text,)], "t string").select(duration_minutes("t")).first()[0]
    assert got == expected


@settings(max_examples=30, deadline=None)
@given(st.text(max_size=30))
def test_arbitrary_text_never_fails(spark, text):
    spark.createDataFrame([(text,)], "t string").select(duration_minutes("t")).collect()


def test_staged_columns_agree_with_expression(spark):
    from larder.functions.durations import with_minutes

    df = spark.createDataFrame([(c[0],) for c in CASES], "text string")
    got = with_minutes(df, {"staged": "text"}).withColumn("single", duration_minutes("text"))
    assert got.columns == ["text", "staged", "single"]
    assert got.filter(~F.col("staged").eqNullSafe(F.col("single"))).count() == 0


_GRAMMAR = re.compile(r"(?:PT|CT)(?:([0-9]+)H(?:([0-9]+)M)?|([0-9]+)M)\n?")


def _python_minutes(text):
    m = _GRAMMAR.fullmatch(text)
    if not m:
        return None
    value = 60 * int(m.group(1) or 0) + int(m.group(2) or m.group(3) or 0)
    return value if value <= 2**31 - 1 else None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="PTCHMS0123456789\n\r -５", max_size=12), min_size=1, max_size=40))
def test_matches_python_regex_on_random_text(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(duration_minutes("t")).collect()]
    assert got == [_python_minutes(t) for t in texts]
