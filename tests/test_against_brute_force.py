"""Feed, settings and term jobs over the stored tables, against plain Python.

Each expected result is computed row by row in Python from the same Parquet
files: strict ``json.loads`` for line validity, a regular expression for
durations, substring tests for terms. The sf0.01 tables are used, and the
small ``odd`` copy (nulls, repeats) too when it sits beside them.
"""

import collections
import json
import os
import re
from decimal import ROUND_HALF_UP, Decimal

import duckdb
import pytest
from pyspark.sql import functions as F

from larder.config import SettingsError, parse_settings
from larder.plans import feed, pages, runs, settings
from larder.streaming import feed as feed_stream

RECIPE_FIELDS = ("name", "ingredients", "url", "image", "cookTime", "recipeYield",
                 "datePublished", "prepTime", "description")
DURATION = re.compile(r"(?:PT|CT)(?:([0-9]+)H(?:([0-9]+)M)?|([0-9]+)M)\n?")
INT_MAX = 2**31 - 1


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def warehouse(request, data_dir):
    path = f"{data_dir}/{request.param}"
    if not os.path.isdir(path):
        pytest.skip(f"{path} absent")
    return path


def minutes(text):
    m = DURATION.fullmatch(text) if isinstance(text, str) else None
    if not m:
        return None
    value = 60 * int(m.group(1) or 0) + int(m.group(2) or m.group(3) or 0)
    return value if value <= INT_MAX else None


def level(total, easy=30, medium=60, hard=60):
    if total is None:
        return None
    if total < easy:
        return "easy"
    if total <= medium:
        return "medium"
    return "hard" if total > hard else None


def rounded(pairs):
    groups = collections.defaultdict(lambda: [0, 0])
    for key, total in pairs:
        g = groups[key]
        if total is not None:
            g[0] += total
            g[1] += 1
    return {
        k: None if n == 0 else (Decimal(s) / n).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for k, (s, n) in groups.items()
    }


def _no_constants(name):
    raise ValueError(name)


def parse(line):
    """(blank, malformed, fields) for one feed line, by strict json.loads."""
    if line.strip(" \t\n\r\f\v") == "":
        return True, False, None
    try:
        doc = json.loads(line, parse_constant=_no_constants)
    except ValueError:
        return False, True, None
    if not isinstance(doc, dict):
        return False, True, None
    fields = tuple(
        None if doc.get(f) is None else doc[f] if isinstance(doc[f], str)
        else json.dumps(doc[f], separators=(",", ":"))
        for f in RECIPE_FIELDS
    )
    return False, False, fields


@pytest.fixture(scope="module")
def lines(warehouse):
    return duckdb.connect().execute(
        "SELECT DISTINCT file_name, line_no, line, "
        "CAST(timezone('UTC', arrived_at) AS DATE) AS day, arrived_at "
        f"FROM '{warehouse}/recipe_lines.parquet'"
    ).fetchall()


def test_json_scan(spark, warehouse, lines):
    expected = {}
    for fn, no, line, _, _ in lines:
        blank, bad, fields = parse(line)
        if not blank:
            expected[(fn, no)] = (bad,) + (fields or (None,) * 9)
    got = {(r[0], r[1]): tuple(r[2:]) for r in feed.parsed_feed(spark, warehouse).collect()}
    assert got == expected


def test_quarantine(spark, warehouse, lines):
    expected = {(fn, no): line for fn, no, line, _, _ in lines if parse(line)[1]}
    got = {(r.file_name, r.line_no): r.line for r in feed.quarantined_lines(spark, warehouse).collect()}
    assert got == expected


def lower(text):
    # Python's full lower-casing differs from ICU's only on rare letters,
    # none of which can make or break the text 'beef'.
    return text.lower()


def test_feed_quality_by_day(spark, warehouse, lines):
    expected = collections.defaultdict(lambda: [0, 0, 0, 0])
    for _, _, line, day, _ in lines:
        blank, bad, fields = parse(line)
        row = expected[day]
        row[0] += 1
        row[1] += blank
        row[2] += bad
        if fields and isinstance(json.loads(line).get("ingredients"), str) and "beef" in lower(fields[1]):
            row[3] += 1
    got = {r.arrival_date: list(r)[1:] for r in feed_stream.streaming_feed_quality(spark, warehouse).collect()}
    assert got == dict(expected)


def test_streaming_report(spark, warehouse, lines):
    pairs = []
    for _, _, line, _, _ in lines:
        _, _, fields = parse(line)
        if not fields or fields[1] is None or "beef" not in lower(fields[1]):
            continue
        cook, prep = minutes(fields[4]), minutes(fields[7])
        total = None if cook is None or prep is None or cook + prep > INT_MAX else cook + prep
        pairs.append((level(total), total))
    got = {r[0]: r[1] for r in feed_stream.streaming_beef_report(spark, warehouse).collect()}
    assert got == rounded(pairs)


def test_settings_and_per_settings_report(spark, warehouse):
    con = duckdb.connect()
    docs = con.execute(f"SELECT settings_id, settings_json FROM '{warehouse}/job_settings.parquet'").fetchall()
    recipes = con.execute(
        f"SELECT recipe_id, ingredients, cookTime, prepTime FROM '{warehouse}/recipes.parquet'"
    ).fetchall()
    lowered = dict(
        (r.recipe_id, r.l)
        for r in spark.read.parquet(f"{warehouse}/recipes.parquet").selectExpr("recipe_id", "lower(ingredients) AS l").collect()
    )
    totals = {}
    for rid, _, cook, prep in recipes:
        c, p = minutes(cook), minutes(prep)
        totals[rid] = None if c is None or p is None or c + p > INT_MAX else c + p
    validity, pairs = {}, []
    for sid, text in docs:
        try:
            s = parse_settings(text)
        except SettingsError as err:
            validity[sid] = (False, err.code)
            continue
        validity[sid] = (True, None)
        th = s.thresholds
        term = spark.createDataFrame([(s.term,)], "t string").selectExpr("lower(t)").first()[0] if s.clean else s.term
        for rid, ing, _, _ in recipes:
            text_ = lowered[rid] if s.clean else ing
            if text_ is not None and term in text_:
                pairs.append(((sid, level(totals[rid], th.easy, th.medium, th.hard)), totals[rid]))
    got = {r.settings_id: (r.valid, r.error) for r in settings.settings_validation(spark, warehouse).collect()}
    assert got == validity
    report = {(r.settings_id, r.difficulty): r.avg_total_cooking_time for r in settings.report_per_settings(spark, warehouse).collect()}
    assert report == rounded(pairs)


def test_schema_inference(spark, warehouse, lines):
    kinds = collections.defaultdict(set)
    any_bad = False
    for _, _, line, _, _ in lines:
        blank, bad, _ = parse(line)
        any_bad |= bad
        if blank or bad:
            continue
        for key, value in json.loads(line).items():
            kinds[key].add(type(value).__name__)
    got = {r.field: r.type for r in feed.inferred_feed_schema(spark, warehouse).collect()}
    assert ("_corrupt_record" in got) == any_bad
    for key, seen in kinds.items():
        seen = seen - {"NoneType"}
        if seen == {"str"} or not seen or len(seen) > 1 and seen != {"int", "float"}:
            assert got[key] == "string", key
        elif seen == {"int"}:
            assert got[key] == "bigint", key
        elif seen <= {"int", "float"}:
            assert got[key] == "double", key
        elif seen == {"dict"}:
            assert got[key].startswith("struct<"), key
        elif seen == {"list"}:
            assert got[key].startswith("array<"), key
    assert set(got) - {"_corrupt_record"} == set(kinds)


def test_feed_load_summary(spark, warehouse, lines):
    expected = collections.defaultdict(lambda: [None, 0, 0, 0, 0])
    for fn, _, line, day, _ in lines:
        blank, bad, _ = parse(line)
        row = expected[fn]
        row[0] = day if row[0] is None else min(row[0], day)
        row[1] += 1
        row[2] += blank
        row[3] += bad
        row[4] += not blank and not bad
    got = {r.file_name: list(r)[1:] for r in feed.feed_load_summary(spark, warehouse).collect()}
    assert got == dict(expected)


def test_report_by_arrival_day(spark, warehouse, lines):
    pairs, sizes = [], collections.Counter()
    for _, _, line, day, _ in lines:
        _, _, fields = parse(line)
        if not fields or fields[1] is None or "beef" not in lower(fields[1]):
            continue
        cook, prep = minutes(fields[4]), minutes(fields[7])
        total = None if cook is None or prep is None or cook + prep > INT_MAX else cook + prep
        pairs.append(((day, level(total)), total))
        sizes[(day, level(total))] += 1
    means = rounded(pairs)
    got = {
        (r.arrival_date, r.difficulty): (r.n_recipes, r.avg_total_cooking_time)
        for r in feed.beef_report_by_arrival_day(spark, warehouse).collect()
    }
    assert got == {k: (sizes[k], means[k]) for k in means}


def _beef_groups(spark, warehouse):
    """(difficulty -> list of (total, url)) for beef recipes, computed in Python."""
    rows = duckdb.connect().execute(
        f"SELECT ingredients, cookTime, prepTime, url FROM '{warehouse}/recipes.parquet'"
    ).fetchall()
    groups = collections.defaultdict(list)
    for ing, cook, prep, url in rows:
        if ing is None or "beef" not in lower(ing):
            continue
        c, p = minutes(cook), minutes(prep)
        total = None if c is None or p is None or c + p > INT_MAX else c + p
        groups[level(total)].append((total, url))
    return groups


def test_approx_distinct_urls_within_tolerance(spark, warehouse):
    from larder.plans import reports

    groups = _beef_groups(spark, warehouse)
    got = {r.difficulty: r.n_urls for r in reports.beef_distinct_urls(spark, warehouse).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        exact = len({url for _, url in members if url is not None})
        assert abs(got[key] - exact) <= 0.05 * exact, (key, got[key], exact)


def test_approx_quantiles_within_tolerance(spark, warehouse):
    import math

    from larder.plans import reports

    groups = _beef_groups(spark, warehouse)
    got = {r.difficulty: r for r in reports.beef_total_time_quantiles(spark, warehouse).collect()}
    assert set(got) == set(groups)
    for key, members in groups.items():
        totals = sorted(t for t, _ in members if t is not None)
        row = got[key]
        assert row.n == len(members)
        if not totals:
            assert row.p50 is None and row.p90 is None
            continue
        m = len(totals)
        for q, value in ((0.5, row.p50), (0.9, row.p90)):
            ranks = [i + 1 for i, t in enumerate(totals) if t == value]
            target = math.ceil(q * m)
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * m, (key, q, value)


@pytest.fixture(scope="module")
def landed(warehouse):
    """Each line's (arrival in microseconds, file_name, line_no) and text, once."""
    return duckdb.connect().execute(
        f"SELECT DISTINCT epoch_us(arrived_at), file_name, line_no, line FROM '{warehouse}/recipe_lines.parquet'"
    ).fetchall()


def test_current_recipes(spark, warehouse, landed):
    expected = {}
    for arrived, name, number, line in landed:
        fields = parse(line)[2]
        if fields:
            key = fields[2] or (name, number)
            expected[key] = max(expected.get(key, ((0, "", 0), None)), ((arrived, name, number), fields), key=lambda v: v[0])
    rows = pages.current_recipes(spark, warehouse).withColumn("arrived_at", F.unix_micros("arrived_at"))
    got = sorted(((r.arrived_at, r.file_name, r.line_no), tuple(r)[3:]) for r in rows.collect())
    assert [version for version, _ in got] == sorted(version for version, _ in expected.values())
    assert dict(got) == dict(expected.values())


def test_submitted_runs(spark, warehouse, landed):
    docs = duckdb.connect().execute(
        f"SELECT epoch_us(submitted_at), settings_id, settings_json FROM '{warehouse}/job_settings.parquet'"
    ).fetchall()
    recipes = [(arrived, parse(line)[2]) for arrived, _, _, line in landed]
    recipes = [(arrived, fields) for arrived, fields in recipes if fields and fields[1] is not None]
    texts = spark.createDataFrame(sorted({f[1] for _, f in recipes}), "string")
    lowered = dict(map(tuple, texts.select("value", F.lower("value")).collect()))
    written = {}
    for submitted, run, text in sorted(docs):
        try:
            chosen = parse_settings(text)
        except SettingsError:
            continue
        term = spark.range(1).select(F.lower(F.lit(chosen.term))).first()[0] if chosen.clean else chosen.term
        bounds, pairs = chosen.thresholds, []
        for arrived, fields in recipes:
            if arrived <= submitted and term in (lowered[fields[1]] if chosen.clean else fields[1]):
                cook, prep = minutes(fields[4]), minutes(fields[7])
                total = None if cook is None or prep is None or cook + prep > INT_MAX else cook + prep
                pairs.append((level(total, bounds.easy, bounds.medium, bounds.hard), total))
        written[chosen.load_path] = run, rounded(pairs)
    expected = {(path, run, name): mean for path, (run, report) in written.items() for name, mean in report.items()}
    got = runs.submitted_runs(spark, warehouse).collect()
    assert {tuple(r)[:3]: r.avg_total_cooking_time for r in got} == expected and len(got) == len(expected)


def test_duration_format_mix(spark, warehouse, lines):
    days = collections.defaultdict(collections.Counter)
    for _, _, line, day, _ in lines:
        fields = parse(line)[2]
        for text in (fields[4], fields[7]) if fields else ():
            if text is None:
                continue
            days[day]["n_durations"] += 1
            valid = DURATION.fullmatch(text)
            if not valid:
                days[day]["other_share"] += 1
                continue
            days[day][f"{text[:2].lower()}_share"] += 1
            form = "minute" if valid[3] else "hour_minute" if valid[2] else "hour"
            days[day][f"{form}_share"] += 1
    got = {r.arrival_date: r.asDict() for r in feed.duration_format_mix(spark, warehouse).collect()}
    assert set(got) == set(days)
    for day, row in got.items():
        n = days[day]["n_durations"]
        assert row["n_durations"] == n
        for name, share in row.items():
            if name.endswith("_share"):
                assert share == pytest.approx(days[day][name] / n), (day, name)
