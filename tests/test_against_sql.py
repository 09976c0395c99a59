"""Each report with a SQL statement of its result is compared with DuckDB at sf0.01."""

from datetime import datetime

import duckdb
import pytest

from larder.plans import feed, job, reports, terms

SF = "sf0.01"

CASES = [
    (reports.beef_difficulty_report, reports.DIFFICULTY_REPORT_SQL),
    (reports.beef_avg_time_by_difficulty, reports.AVG_TIME_BY_DIFFICULTY_SQL),
    (reports.beef_difficulty_counts, reports.DIFFICULTY_COUNTS_SQL),
    (reports.beef_total_time_histogram, reports.TOTAL_TIME_HISTOGRAM_SQL),
    (reports.beef_recipe_detail, reports.RECIPE_DETAIL_SQL),
    (reports.recipe_minutes, reports.MINUTES_PER_RECIPE_SQL),
    (reports.recipe_difficulty, reports.RECIPE_DIFFICULTY_SQL),
    (reports.beef_row_count, reports.ROW_COUNT_SQL),
    (reports.recipe_minutes_sql, reports.RECIPE_MINUTES_SQL_FUNCTION_SQL),
    (reports.duration_quality, reports.DURATION_QUALITY_SQL),
    (reports.duration_failures, reports.DURATION_FAILURES_SQL),
    (reports.recipes_lower_cased, reports.NORMALIZED_RECIPES_SQL),
    (reports.beef_recipes, reports.BEEF_RECIPES_SQL),
    (reports.repeated_recipes, reports.REPEATED_RECIPES_SQL),
    (feed.repeated_deliveries, feed.REPEATED_DELIVERIES_SQL),
    (feed.late_files, feed.LATE_FILES_SQL),
    (job.beef_report_csv, job.REPORT_CSV_TEXT_SQL),
    (terms.ingredient_term_counts, terms.TERM_COUNTS_SQL),
    (terms.ingredient_term_report, terms.TERM_REPORT_SQL),
    (terms.matched_ingredient_lines, terms.MATCHED_LINES_SQL),
]


def normalise(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime) and value.tzinfo is not None:
        return value.replace(tzinfo=None)
    return value


def sort_key(row):
    return tuple((v is None, str(v)) for v in row)


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    for table in ("recipes", "recipe_lines", "job_settings", "search_terms"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{SF}/{table}.parquet'")
    return con


@pytest.mark.parametrize("job, sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, duck, job, sql):
    df = job(spark, f"{data_dir}/{SF}")
    got = sorted((tuple(normalise(v) for v in r) for r in df.collect()), key=sort_key)
    result = duck.execute(sql)
    expected = sorted((tuple(normalise(v) for v in r) for r in result.fetchall()), key=sort_key)
    assert df.columns == [d[0] for d in result.description]
    assert got == expected


@pytest.fixture()
def other_session_settings(spark):
    keys = ("spark.sql.session.timeZone", "spark.sql.ansi.enabled")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    yield
    for k, v in saved.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job, sql",
    [
        (reports.beef_difficulty_report, reports.DIFFICULTY_REPORT_SQL),
        (reports.recipe_minutes, reports.MINUTES_PER_RECIPE_SQL),
        (feed.late_files, feed.LATE_FILES_SQL),
    ],
    ids=["report", "minutes", "late_files"],
)
def test_results_do_not_depend_on_session_zone_or_ansi(spark, data_dir, duck, other_session_settings, job, sql):
    test_matches_sql(spark, data_dir, duck, job, sql)
