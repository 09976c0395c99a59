"""Streaming report and feed quality: restarts, repeated deliveries, late rows."""

import collections
import glob
import os
import shutil
from datetime import datetime, timedelta
from decimal import Decimal

from larder.sources.tables import FEED_SCHEMA
from larder.streaming.feed import (
    QUALITY_SCHEMA,
    REPORT_SCHEMA,
    read_feed_stream,
    read_output,
    start_quality,
    start_report,
    streaming_beef_report,
)

DAY1 = datetime(2026, 3, 1, 10, 0, 0)
DAY2 = DAY1 + timedelta(days=1)
DAY0 = DAY1 - timedelta(days=3)


def line(ingredients, cook, prep):
    return (
        '{"name": "r", "ingredients": "%s", "cookTime": "%s", "prepTime": "%s"}'
        % (ingredients, cook, prep)
    )


# Made-up feed rows; one line is deliberately broken JSON.
BATCH_1 = [
    ("landing/2026-03-01/a.jsonl", 1, DAY1, line("Beef", "PT10M", "PT5M")),
    ("landing/2026-03-01/a.jsonl", 2, DAY1, line("tofu", "PT10M", "PT5M")),
    ("landing/2026-03-01/a.jsonl", 3, DAY1, "   "),
]
BATCH_2 = [
    # The same file delivered again, plus a new day and a late file.
    *BATCH_1,
    ("landing/2026-03-02/b.jsonl", 1, DAY2, line("ground beef", "PT1H", "PT30M")),
    ("landing/2026-03-02/b.jsonl", 2, DAY2, "{broken"),
    ("landing/2026-02-26/c.jsonl", 1, DAY0, line("BEEF", "PT40M", "PT0M")),
    ("landing/2026-02-26/c.jsonl", 2, DAY0, line("beef", "PT", "PT0M")),
]


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def run_report(spark, land_dir, base):
    feed = read_feed_stream(spark, land_dir, max_files_per_trigger=1)
    start_report(feed, f"{base}/ck", f"{base}/out").awaitTermination()
    return {r.difficulty: r.avg_total_cooking_time for r in read_output(spark, f"{base}/out", REPORT_SCHEMA).collect()}


def test_report_resumes_without_recounting(spark, scratch):
    land_dir = f"{scratch}/landing"
    land(spark, land_dir, "part1", BATCH_1)
    first = run_report(spark, land_dir, scratch)
    assert first == {"easy": Decimal("15.00")}
    # Stopped; more files land, one repeating the first delivery; restart.
    land(spark, land_dir, "part2", BATCH_2)
    second = run_report(spark, land_dir, scratch)
    assert second == {"easy": Decimal("15.00"), "medium": Decimal("40.00"), "hard": Decimal("90.00"), None: None}
    # A restart with nothing new leaves the report as it is.
    assert run_report(spark, land_dir, scratch) == second


def test_quality_counts_each_line_once(spark, scratch):
    land_dir = f"{scratch}/landing"
    land(spark, land_dir, "part1", BATCH_1)
    land(spark, land_dir, "part2", BATCH_2)
    feed = read_feed_stream(spark, land_dir, max_files_per_trigger=1)
    start_quality(feed, f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    got = {r.arrival_date: tuple(r)[1:] for r in read_output(spark, f"{scratch}/out", QUALITY_SCHEMA).collect()}
    expected = collections.OrderedDict(
        [(DAY1.date(), (3, 1, 0, 1)), (DAY2.date(), (2, 0, 1, 1)), (DAY0.date(), (2, 0, 0, 2))]
    )
    assert got == dict(expected)


def test_stored_feed_as_file_or_folder(spark, scratch):
    rows = BATCH_1 + BATCH_2
    as_file = f"{scratch}/file_layout"
    spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.parquet(f"{scratch}/tmp_one")
    os.makedirs(as_file)
    part = glob.glob(f"{scratch}/tmp_one/part-*.parquet")[0]
    shutil.copy(part, f"{as_file}/recipe_lines.parquet")
    as_folder = f"{scratch}/folder_layout"
    spark.createDataFrame(rows, FEED_SCHEMA).repartition(3).write.parquet(f"{as_folder}/recipe_lines.parquet")
    expected = {"easy": Decimal("15.00"), "medium": Decimal("40.00"), "hard": Decimal("90.00"), None: None}
    for warehouse in (as_file, as_folder):
        got = {r.difficulty: r.avg_total_cooking_time for r in streaming_beef_report(spark, warehouse).collect()}
        assert got == expected


def test_empty_landing_folder_gives_empty_report(spark, scratch):
    land_dir = f"{scratch}/landing"
    os.makedirs(land_dir)
    assert run_report(spark, land_dir, scratch) == {}


def test_quality_counts_only_string_ingredients(spark, scratch):
    land_dir = f"{scratch}/landing"
    rows = [
        ("landing/2026-03-01/x.jsonl", 1, DAY1, '{"ingredients": "Beef"}'),
        ("landing/2026-03-01/x.jsonl", 2, DAY1, '{"ingredients": {"main": "beef"}}'),
        ("landing/2026-03-01/x.jsonl", 3, DAY1, '{"ingredients": ["beef"]}'),
        ("landing/2026-03-01/x.jsonl", 4, DAY1, '{"ingredients": "x", "ingredients": "beef"}'),
    ]
    land(spark, land_dir, "part1", rows)
    feed = read_feed_stream(spark, land_dir)
    start_quality(feed, f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    got = [tuple(r)[1:] for r in read_output(spark, f"{scratch}/out", QUALITY_SCHEMA).collect()]
    assert got == [(4, 0, 0, 2)]


def test_reader_sees_the_last_complete_report(spark, scratch):
    land(spark, f"{scratch}/landing", "1", BATCH_1)
    assert run_report(spark, f"{scratch}/landing", scratch) == {"easy": Decimal("15.00")}
    # A later batch that is still being written has no success marker yet.
    os.makedirs(f"{scratch}/out/batch=000000000099")
    got = [tuple(r) for r in read_output(spark, f"{scratch}/out", REPORT_SCHEMA).collect()]
    assert got == [("easy", Decimal("15.00"))]


def test_repeated_key_elsewhere_does_not_make_an_object_text(spark, scratch):
    # Made-up line: ingredients is an object, and another key is repeated.
    rows = [("f/2026-03-01/a", 1, DAY1, '{"ingredients": {"m": "beef"}, "x": 1, "x": 2}')]
    land(spark, f"{scratch}/landing", "1", rows)
    feed = read_feed_stream(spark, f"{scratch}/landing")
    start_quality(feed, f"{scratch}/ck", f"{scratch}/out").awaitTermination()
    assert read_output(spark, f"{scratch}/out", QUALITY_SCHEMA).first().n_beef == 0
