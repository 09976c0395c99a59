"""Jobs over the submitted settings documents (``job_settings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators.settings import validate_settings
from larder.plans.terms import settings_report
from larder.sources.tables import read_recipes, read_table


def settings_validation(spark: SparkSession, warehouse: str) -> DataFrame:
    """First failing check of every stored settings document: ``settings_id, valid, error``."""
    return validate_settings(read_table(spark, warehouse, "job_settings")).select(
        "settings_id", "valid", "error"
    )


def report_per_settings(spark: SparkSession, warehouse: str) -> DataFrame:
    """Difficulty report for every valid settings document, each with its own term,
    clean flag and thresholds: ``settings_id, difficulty, avg_total_cooking_time``."""
    return settings_report(read_recipes(spark, warehouse), read_table(spark, warehouse, "job_settings"))
