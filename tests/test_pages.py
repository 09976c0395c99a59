"""The stored table of current recipes under any order of files, reloads and a stop."""

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from larder.operators.aggregates import difficulty_report
from larder.operators.pages import current_versions, landed_recipes
from larder.operators.recipes import classify
from larder.plans import pages
from larder.streaming.feed import read_feed_stream
from larder.streaming.pages import current_pages_report, read_pages_report, start_pages_report

START = datetime(2026, 1, 1)
SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, line string"


@pytest.fixture()
def files():
    # Made-up feed files: few pages, equal arrival times, lines without a page and malformed ones.
    rng = random.Random(4)
    made = []
    for i in range(12):
        arrived = START + timedelta(hours=rng.randrange(6))
        lines = [json.dumps({"url": rng.choice(["a", "b", "A", "", None]), "name": f"{i}.{k}"}) for k in range(5)]
        made.append([(f"f{i:02d}", k + 1, arrived, line) for k, line in enumerate([*lines, "", "{broken", "[]"])])
    return made


def content(spark, table):
    rows = pages.read_current_recipes(spark, table).select("url", "name", "file_name", "line_no")
    return rows.orderBy("file_name", "line_no").collect()


def test_any_order_and_reloads_give_the_same_table(spark, files, scratch):
    def frame(some):
        return spark.createDataFrame([row for rows in some for row in rows], SCHEMA)

    pages.update_current_recipes(frame(files), f"{scratch}/whole")
    expected = content(spark, f"{scratch}/whole")
    newest = {}
    for _, name, number, line in sorted((r[2], r[0], r[1], r[3]) for rows in files for r in rows):
        if line.startswith('{"'):
            recipe = json.loads(line)
            newest[recipe["url"] or (name, number)] = recipe["url"], recipe["name"], name, number
    assert [tuple(row) for row in expected] == sorted(newest.values(), key=lambda row: (row[2], row[3]))

    random.Random(9).shuffle(files)
    table = f"{scratch}/parts"
    assert content(spark, table) == []
    for i in range(0, 12, 4):
        pages.update_current_recipes(frame(files[i : i + 4] + files[:1]), table)
    assert content(spark, table) == expected
    version = pages.newest_version(spark, table)
    assert pages.update_current_recipes(frame(files), table) == version == 3


def test_a_stopped_update_is_not_seen_and_can_run_again(spark, files, scratch, monkeypatch):
    first, rest = (spark.createDataFrame([r for rows in part for r in rows], SCHEMA) for part in (files[:6], files[6:]))
    pages.update_current_recipes(first, scratch)
    before = content(spark, scratch)
    part = pages._part

    def stop_at_files(table, version, name):
        if (version, name) == (2, "files"):
            raise KeyboardInterrupt
        return part(table, version, name)

    with monkeypatch.context() as patch:
        patch.setattr(pages, "_part", stop_at_files)
        with pytest.raises(KeyboardInterrupt):
            pages.update_current_recipes(rest, scratch)
    assert content(spark, scratch) == before
    pages.update_current_recipes(rest, scratch)
    pages.update_current_recipes(first.unionByName(rest), f"{scratch}/whole")
    assert content(spark, scratch) == content(spark, f"{scratch}/whole")


def batch_report(feed):
    recipes = current_versions(landed_recipes(feed))
    return {tuple(r) for r in difficulty_report(classify(recipes.filter(F.lower("ingredients").contains("beef")))).collect()}


def test_streamed_report_is_right_after_every_batch(spark, scratch):
    # Made-up versions of a few pages: some lose their beef, some have no time, some arrive late or twice.
    rng = random.Random(8)

    def line():
        recipe = {"url": rng.choice(["a", "b", "c", "d", None]), "ingredients": rng.choice(["Beef", "beef stock", "egg"])}
        times = ["PT5M", "PT20M", "PT1H", "soon"]
        return json.dumps(recipe | {"cookTime": rng.choice(times), "prepTime": rng.choice(times)})

    landed = []
    for batch in range(5):
        rows = [(f"f{batch}", k, START + timedelta(hours=rng.randrange(9)), line()) for k in range(6)]
        if batch == 3:
            rows = landed[:6] + rows[:1]
        landed += rows
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/landing")
        stream = read_feed_stream(spark, f"{scratch}/landing", max_files_per_trigger=1)
        start_pages_report(stream, f"{scratch}/checkpoint", f"{scratch}/counts").awaitTermination()
        got = {tuple(r) for r in read_pages_report(spark, f"{scratch}/counts").collect()}
        assert got == batch_report(spark.createDataFrame(landed, SCHEMA))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_streamed_report_of_stored_feed(spark, data_dir, folder):
    feed = spark.read.parquet(f"{data_dir}/{folder}/recipe_lines.parquet")
    got = {tuple(r) for r in current_pages_report(spark, f"{data_dir}/{folder}").collect()}
    assert got == batch_report(feed) and got


def test_streamed_pages_are_not_handled_one_by_one_in_python(spark, scratch, capsys):
    # Made-up pages, half of them with a newer version in the same batch.
    def line(page, minutes):
        return json.dumps({"url": page, "ingredients": "beef", "cookTime": f"PT{minutes}M", "prepTime": "PT1M"})

    rows = [(f"f{k}", i, START + timedelta(hours=k), line(f"u{i}", 5 + 40 * k)) for k in range(2) for i in range(0, 200, k + 1)]
    feed = spark.createDataFrame(rows, SCHEMA)
    feed.write.parquet(f"{scratch}/landing")
    query = start_pages_report(read_feed_stream(spark, f"{scratch}/landing"), f"{scratch}/checkpoint", f"{scratch}/counts")
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan and "Python" not in plan
    assert {tuple(r) for r in read_pages_report(spark, f"{scratch}/counts").collect()} == batch_report(feed)
