"""Delivery gaps, field types over time and samples, against plain Python."""

import hashlib
import json
import os
import random
from collections import Counter
from datetime import date, datetime, timedelta, timezone
from itertools import groupby

import duckdb
import pytest
from pyspark.sql import functions as F

from larder.plans import feed, reports

SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


def made_feed():
    """A made-up feed: long silences, files that arrive after them, and fields that change type."""
    rng = random.Random(3)
    start = datetime(2026, 1, 1, tzinfo=timezone.utc)
    rows = []
    for i in range(60):
        arrived = start + timedelta(hours=24 * rng.choice([0, 1, 2, 6, 7, 7.5, 12, 13, 20]))
        dated = (start + timedelta(days=rng.randrange(22))).date() if i % 9 else "undated"
        early = arrived < start + timedelta(days=7)
        value = rng.choice([None, 1, 2] if early else [None, "x", 1.5, [None], {"b": 1, "a": None}])
        for n, line in enumerate([json.dumps({"v": value, "w": None, "n": 1 if early else 2.5}), "", "{broken"]):
            rows += [(f"landing/{dated}/{i}", n, arrived, line)] * rng.choice([1, 2])
    return rows


@pytest.fixture(scope="module", params=["made", "sf0.01", "odd"])
def landed(request, spark, data_dir):
    if request.param == "made":
        rows = made_feed()
        return spark.createDataFrame(rows, SCHEMA).repartition(5), rows
    path = f"{data_dir}/{request.param}/recipe_lines.parquet"
    if not os.path.exists(path):
        pytest.skip(f"{path} absent")
    micros = duckdb.sql(f"SELECT file_name, line_no, epoch_us(arrived_at), line FROM '{path}'").fetchall()
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    return spark.read.parquet(path), [(f, n, epoch + timedelta(microseconds=t), x) for f, n, t, x in micros]


def dated(name):
    try:
        return date.fromisoformat(name.split("/")[1])
    except (IndexError, ValueError):
        return None


def test_delivery_gaps(landed):
    table, rows = landed
    arrivals = sorted({row[2] for row in rows})
    newest = {}
    for name, _, arrived, _ in rows:
        newest[name] = max(arrived, newest.get(name, arrived))
    expected = set()
    for a, b in zip(arrivals, arrivals[1:], strict=False):
        if b - a > timedelta(hours=24):
            silent = {a.date() + timedelta(days=i) for i in range(1, (b.date() - a.date()).days)}
            late = [dated(name) for name, last in newest.items() if dated(name) in silent and last >= b]
            expected.add((a.timestamp(), b.timestamp(), len(late), len(silent - set(late))))
    got = feed.find_delivery_gaps(table)
    seconds = [(F.unix_micros(name) / 1e6).alias(name) for name in ("gap_start", "gap_end")]
    found = [tuple(row) for row in got.select(*seconds, "n_late_files", "n_missing_dates").collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_field_types_over_time(spark, landed):
    table, rows = landed
    days = {}
    for row in {row[2].date() for row in rows}:
        own = [(line,) for _, _, arrived, line in rows if arrived.date() == row]
        seen = set()
        for (line,) in own:
            try:
                parsed = json.loads(line, strict=False)
            except (TypeError, ValueError):
                continue
            seen |= {name for name, value in parsed.items() if value is not None} if isinstance(parsed, dict) else set()
        days[row] = own, seen
    # The types of a day are those that schema inference gives for its lines alone.
    some = sorted(days)[:: max(1, len(days) // 6)]
    got = [tuple(row) for row in feed.field_type_periods(table).collect()]
    for day in some:
        own, seen = days[day]
        types = {r.field: r.type for r in feed.infer_schema(spark.createDataFrame(own, "line string")).collect()}
        for name in seen & set(types):
            assert [kind for field, a, b, kind, _ in got if field == name and a <= day <= b] == [types[name]]
    for _, periods in groupby(sorted(got), key=lambda row: row[0]):
        periods = list(periods)
        for one, two in zip(periods, periods[1:], strict=False):
            assert one[2] < two[1] and one[3] != two[3]
    counts = Counter(name for _, seen in days.values() for name in seen)
    totals = Counter()
    for field, *_, n in got:
        totals[field] += n
    assert totals == counts


def test_sample_per_difficulty(spark):
    levels = ["easy", "hard", None]
    rows = [(i, levels[i % 7 % 3]) for i in range(500)] + [(1000, "medium")]
    got = reports.sample_per_difficulty(spark.createDataFrame(rows, "recipe_id bigint, difficulty string").repartition(7), 20)
    expected = set()
    for level in [*levels, "medium"]:
        own = sorted((hashlib.sha256(str(i).encode()).hexdigest(), i) for i, of in rows if of == level)
        expected |= {(i, level) for _, i in own[:20]}
    assert {tuple(row) for row in got.collect()} == expected and got.count() == 61
