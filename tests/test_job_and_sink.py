"""CSV sink and the settings-driven job, through real files."""

import json
import os
from decimal import Decimal

import pytest

from larder.config import SettingsError
from larder.plans.job import read_report, run_job
from larder.sources.files import read_csv_text, write_csv


def settings(uri, out, **transform):
    body = {"udfs_required": ["tominutes"], "ingredient": "beef"}
    body.update(transform)
    return json.dumps({"extract": {"uri": uri, "clean": True}, "transform": body, "load": {"load_path": out}})


def write_lines(folder, name, lines):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(lines))


# Made-up JSON Lines recipes, including deliberately broken lines.
RECIPES = [
    '{"name": "A", "ingredients": "Beef", "cookTime": "PT6M", "prepTime": "PT15M"}\n',
    '{"name": "B", "ingredients": "beef", "cookTime": "PT10M", "prepTime": "PT6M"}\r\n',
    "\n",
    '{"name": "C", "ingredients": "BEEF", "cookTime": "PT45M", "prepTime": "PT2H"}\n',
    '{"name": "D", "ingredients": "b-e-e-f", "cookTime": "PT1M", "prepTime": "PT1M"}\n',
    '{"name": "E", "ingredients": "beef", "cookTime": "PT", "prepTime": "TEST"}\n',
    '{"name": "F", "ingredients": "beef", "cookTime": "PT1M"} {"x": 1}\n',
    "not json at all\n",
]


def test_csv_sink_overwrites_and_writes_header(spark, scratch):
    target = os.path.join(scratch, "report")
    first = spark.createDataFrame([("easy", Decimal("19.00")), (None, None)], "difficulty string, avg_total_cooking_time decimal(38,2)")
    write_csv(first, target, single_file=True)
    second = spark.createDataFrame([("hard", Decimal("165.00"))], first.schema)
    write_csv(second, target, single_file=True)
    rows = read_csv_text(spark, target, ["difficulty", "avg_total_cooking_time"]).collect()
    assert [tuple(r) for r in rows] == [("hard", "165.00")]
    write_csv(first, target, single_file=True)
    rows = {tuple(r) for r in read_csv_text(spark, target, ["difficulty", "avg_total_cooking_time"]).collect()}
    assert rows == {("easy", "19.00"), (None, None)}
    empty = spark.createDataFrame([], first.schema)
    write_csv(empty, target, single_file=True)
    parts = [f for f in os.listdir(target) if f.startswith("part-")]
    assert len(parts) == 1
    with open(os.path.join(target, parts[0]), encoding="utf-8") as fh:
        assert fh.read() == "difficulty,avg_total_cooking_time\n"


def test_job_end_to_end(spark, scratch):
    src = os.path.join(scratch, "in")
    write_lines(os.path.join(src, "2026-01-01"), "a.jsonl", RECIPES[:4])
    write_lines(os.path.join(src, "2026-01-02", "late"), "b.jsonl", RECIPES[4:])
    out = os.path.join(scratch, "out")
    run_job(spark, settings(src, out))
    got = {r.difficulty: r.avg_total_cooking_time for r in read_report(spark, out).collect()}
    assert got == {"easy": Decimal("18.50"), "hard": Decimal("165.00"), None: None}
    # A rerun (for example after a stop) writes the same report.
    run_job(spark, settings(src, out))
    again = {r.difficulty: r.avg_total_cooking_time for r in read_report(spark, out).collect()}
    assert again == got


def test_job_header_only_when_nothing_matches(spark, scratch):
    src = os.path.join(scratch, "in")
    write_lines(src, "a.jsonl", RECIPES[:2])
    out = os.path.join(scratch, "out")
    run_job(spark, settings(src, out, ingredient="tofu"))
    assert read_report(spark, out).count() == 0
    parts = [f for f in os.listdir(out) if f.startswith("part-")]
    with open(os.path.join(out, parts[0]), encoding="utf-8") as fh:
        assert fh.read() == "difficulty,avg_total_cooking_time\n"


def test_job_case_sensitive_without_clean(spark, scratch):
    src = os.path.join(scratch, "in")
    write_lines(src, "a.jsonl", RECIPES[:4])
    out = os.path.join(scratch, "out")
    text = json.dumps({"extract": {"uri": src, "clean": "False"}, "transform": {"ingredient": "Beef"}, "load": {"load_path": out}})
    run_job(spark, text)
    got = {r.difficulty: r.avg_total_cooking_time for r in read_report(spark, out).collect()}
    assert got == {"easy": Decimal("21.00")}


@pytest.mark.parametrize(
    "text, code",
    [
        ('{"extract": {"uri": "x"}, "transform": {"ingredient": "a", "ingredient": 30}, "load": {"load_path": "y"}}', "duplicate_key"),
        ('{"extract": {"uri": "x"}, "transform": {"ingredient": 30}, "load": {"load_path": "y"}}', "bad_ingredient"),
        ('{"extract": {"uri": "x"}, "load": {"load_path": "y"}}', "missing_section"),
        ('{"extract": {"uri": "x"}, "transform": {"udfs_required": ["nope"]}, "load": {"load_path": "y"}}', "bad_function"),
    ],
)
def test_bad_settings_fail_before_any_read(spark, text, code):
    # The input path does not exist: a read would fail differently.
    with pytest.raises(SettingsError) as err:
        run_job(spark, text.replace('"x"', '"/nonexistent/input"'))
    assert err.value.code == code


def test_output_may_not_replace_input(spark, scratch):
    with pytest.raises(ValueError):
        run_job(spark, settings(scratch, scratch))


def test_command_line(spark, scratch, capsys):
    from larder.cli import main

    src = os.path.join(scratch, "in")
    write_lines(src, "a.jsonl", RECIPES[:4])
    out = os.path.join(scratch, "out")
    settings_file = os.path.join(scratch, "etl_config.json")
    with open(settings_file, "w", encoding="utf-8") as fh:
        fh.write(settings(src, out))
    assert main([settings_file], spark=spark) == 0
    assert read_report(spark, out).count() == 2
    bad = os.path.join(scratch, "bad_config.json")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write('{"extract": {"uri": "x"}}')
    assert main([bad], spark=spark) == 2
    assert "missing_section" in capsys.readouterr().err


def test_plain_json_reader_infers_or_takes_schema(spark, scratch):
    from larder.sources.files import read_json_records

    src = os.path.join(scratch, "in")
    write_lines(src, "a.jsonl", RECIPES[:2])
    inferred = read_json_records(spark, src)
    assert set(inferred.columns) == {"name", "ingredients", "cookTime", "prepTime"}
    fixed = read_json_records(spark, src, "name STRING, ingredients STRING")
    assert [r.name for r in fixed.orderBy("name").collect()] == ["A", "B"]


def test_overlapping_paths_are_refused_before_anything_is_written(spark, scratch, monkeypatch):
    source = os.path.join(scratch, "data", "in")
    os.makedirs(source)
    with open(os.path.join(source, "a.jsonl"), "w") as out:
        out.write("{}")
    monkeypatch.chdir(scratch)
    settings = {"extract": {"clean": True}, "transform": {"ingredient": "beef"}}
    for uri, target in [
        (f"file://{source}", source),
        (f"{scratch}/data/*/a.jsonl", source),
        (source, f"file:{scratch}/data"),
    ]:
        document = settings | {"extract": {"uri": uri, "clean": True}, "load": {"load_path": target}}
        with pytest.raises(ValueError, match="overlap"):
            run_job(spark, json.dumps(document))
        assert os.listdir(source) == ["a.jsonl"]


def test_run_folders_can_be_removed(spark):
    from larder.sources.workspace import RunTables, remove_run_folders, run_dir

    folder = run_dir(spark, "removable")
    spark.range(3).write.parquet(folder)
    tables = RunTables(spark, "removable")
    stored = tables.save(spark.range(2))
    assert stored.count() == 2
    remove_run_folders(spark)
    assert not os.path.exists(folder.removeprefix("file:"))
