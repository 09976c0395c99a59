"""Validation of submitted job settings documents, as a Spark job.

A settings document is a JSON object with sections ``extract`` (``uri``,
``clean``), ``transform`` (``udfs_required``, ``ingredient``,
``easy_threshold``, ``medium_threshold``, ``hard_threshold``) and ``load``
(``load_path``). Each document gets the first failing check, in this order:

``not_json``        not exactly one JSON object
``duplicate_key``   some object, at any depth, repeats a key
``missing_section`` extract, transform or load absent or not an object
``missing_key``     extract.uri or load.load_path absent, not a string, or empty
``bad_ingredient``  transform.ingredient present but not a string (null included)
``bad_threshold``   a threshold present but not a JSON integer in the INT range
``bad_function``    udfs_required present but not an array of "tominutes"
``bad_clean``       extract.clean present but not true, false, "True" or "False"

The checks use Spark's VARIANT type: ``try_parse_json`` rejects repeated
keys at any depth, and ``schema_of_variant`` tells integers (BIGINT) from
decimals, doubles, strings, booleans and JSON null (VOID) without any
Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.json_lines import parse_object

ERROR_CODES = (
    "not_json",
    "duplicate_key",
    "missing_section",
    "missing_key",
    "bad_ingredient",
    "bad_threshold",
    "bad_function",
    "bad_clean",
)
SECTIONS = ("extract", "transform", "load")
THRESHOLD_KEYS = ("easy_threshold", "medium_threshold", "hard_threshold")
DEFAULT_TERM = "beef"


def _get(doc: Column, path: str) -> Column:
    return F.call_function("variant_get", doc, F.lit(path))


def _kind(value: Column) -> Column:
    return F.call_function("schema_of_variant", value)


def _is(value: Column, kind: str) -> Column:
    return F.coalesce(_kind(value) == kind, F.lit(False))


def _present(value: Column) -> Column:
    return value.isNotNull()


def _as(value: Column, type_name: str) -> Column:
    return F.call_function("try_variant_get", value, F.lit("$"), F.lit(type_name))


def settings_checks(text: Column) -> dict[str, Column]:
    """One boolean column per error code: True when that check fails."""
    well_formed, _ = parse_object(text, SECTIONS)
    doc = F.call_function("try_parse_json", text)
    sections_ok = F.lit(True)
    for section in SECTIONS:
        sections_ok = sections_ok & F.coalesce(
            _kind(_get(doc, f"$.{section}")).startswith("OBJECT"), F.lit(False)
        )
    uri, load_path = _get(doc, "$.extract.uri"), _get(doc, "$.load.load_path")
    keys_ok = (
        _is(uri, "STRING")
        & (F.coalesce(_as(uri, "string"), F.lit("")) != "")
        & _is(load_path, "STRING")
        & (F.coalesce(_as(load_path, "string"), F.lit("")) != "")
    )
    ingredient = _get(doc, "$.transform.ingredient")
    thresholds_bad = F.lit(False)
    for key in THRESHOLD_KEYS:
        value = _get(doc, f"$.transform.{key}")
        integral = _is(value, "BIGINT") & _as(value, "int").isNotNull()
        thresholds_bad = thresholds_bad | (_present(value) & ~integral)
    functions = _get(doc, "$.transform.udfs_required")
    all_known = F.forall(_as(functions, "array<string>"), lambda name: name == F.lit("tominutes"))
    functions_ok = F.coalesce(_kind(functions).startswith("ARRAY"), F.lit(False)) & F.coalesce(
        all_known, F.lit(False)
    )
    clean = _get(doc, "$.extract.clean")
    clean_ok = _is(clean, "BOOLEAN") | (
        _is(clean, "STRING") & F.coalesce(_as(clean, "string").isin("True", "False"), F.lit(False))
    )
    return {
        "not_json": ~well_formed,
        "duplicate_key": doc.isNull(),
        "missing_section": ~sections_ok,
        "missing_key": ~keys_ok,
        "bad_ingredient": _present(ingredient) & ~_is(ingredient, "STRING"),
        "bad_threshold": thresholds_bad,
        "bad_function": _present(functions) & ~functions_ok,
        "bad_clean": _present(clean) & ~clean_ok,
    }


def validate_settings(settings: DataFrame, text_col: str = "settings_json") -> DataFrame:
    """Add ``valid`` and ``error`` (first failing code, NULL when valid)."""
    spark = settings.sparkSession
    if spark.conf.get("spark.sql.variant.allowDuplicateKeys", "false").lower() == "true":
        raise RuntimeError(
            "settings validation needs spark.sql.variant.allowDuplicateKeys=false "
            "to detect repeated keys"
        )
    checks = settings_checks(F.col(text_col))
    error = None
    for code in reversed(ERROR_CODES):
        error = F.when(checks[code], F.lit(code)) if error is None else F.when(
            checks[code], F.lit(code)
        ).otherwise(error)
    return settings.withColumn("error", error).withColumn("valid", F.col("error").isNull())


def settings_parameters(validated: DataFrame, text_col: str = "settings_json") -> DataFrame:
    """Search term, clean flag, load path and thresholds of each valid document, defaults filled.

    Adds ``term`` (default beef), ``clean`` (default true; "True"/"False"
    accepted), ``load_path`` and ``easy``, ``medium``, ``hard`` (30 / 60 / 60).
    """
    doc = F.call_function("try_parse_json", F.col(text_col))
    clean = _get(doc, "$.extract.clean")
    clean_flag = (
        F.when(clean.isNull(), F.lit(True))
        .when(_is(clean, "BOOLEAN"), _as(clean, "boolean"))
        .otherwise(_as(clean, "string") == "True")
    )
    thresholds = {
        short: F.coalesce(_as(_get(doc, f"$.transform.{key}"), "int"), F.lit(default))
        for short, key, default in (
            ("easy", "easy_threshold", 30),
            ("medium", "medium_threshold", 60),
            ("hard", "hard_threshold", 60),
        )
    }
    return validated.filter("valid").select(
        *validated.columns,
        F.coalesce(_as(_get(doc, "$.transform.ingredient"), "string"), F.lit(DEFAULT_TERM)).alias(
            "term"
        ),
        clean_flag.alias("clean"),
        _as(_get(doc, "$.load.load_path"), "string").alias("load_path"),
        *[col.alias(name) for name, col in thresholds.items()],
    )
