"""Duration text to whole minutes.

A duration is valid only in the form ``PT`` or ``CT``, then ``<h>H``,
``<h>H<m>M`` or ``<m>M`` (ASCII digits), then at most one line feed and
nothing else. Matching is case-sensitive. The value is ``60 * h + m``; text
that is invalid, NULL or worth more than 2147483647 minutes gives NULL.

The arithmetic from the two captured digit groups to minutes is written once
as SQL text, shared by the DataFrame path and the SQL function ``tominutes``.
Both compile to native ``regexp_extract``/``try_*`` expressions inside
whole-stage code generation; no Python runs per row.

For bulk use, :func:`with_minutes` first projects the two captured groups as
columns and only then does the arithmetic. Catalyst keeps that projection
(it will not copy a non-trivial expression into several places), so the
regular expression runs twice per value instead of once per use; on
millions of rows that is about twice as fast as the single nested expression
of :func:`duration_minutes`.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Group 1 holds the hours digits, group 2 the minutes digits. The lookahead
# requires a digit right after the prefix, so a match always fills at least
# one group and an empty pair means "no match". \z is the true end of text:
# Java's $ would also accept a final carriage return.
DURATION_PATTERN = r"^(?:PT|CT)(?=[0-9])(?:([0-9]+)H)?(?:([0-9]+)M)?\n?\z"

_PART = "regexp_extract({arg}, r'" + DURATION_PATTERN + "', {group})"
_NUMBER = "CASE WHEN {part} = '' THEN 0 ELSE try_cast({part} AS BIGINT) END"


def minutes_from_parts_sql(hours: str, minutes: str) -> str:
    """SQL expression: minutes from the captured hour and minute digit texts.

    Both empty means the text did not match (NULL); an empty part counts as
    0; digits past BIGINT or a value past INT give NULL.
    """
    value = (
        f"try_add(try_multiply({_NUMBER.format(part=hours)}, 60), "
        f"{_NUMBER.format(part=minutes)})"
    )
    return (
        f"CASE WHEN {hours} = '' AND {minutes} = '' THEN CAST(NULL AS INT) "
        f"ELSE try_cast({value} AS INT) END"
    )


def duration_minutes_sql(arg: str) -> str:
    """SQL expression converting the string expression ``arg`` to minutes (INT)."""
    return minutes_from_parts_sql(_PART.format(arg=arg, group=1), _PART.format(arg=arg, group=2))


def duration_form(text: Column) -> Column:
    """A duration text's form: prefix, then ``H``, `` M`` or ``HM``; empty if not valid, NULL for NULL."""
    prefix = F.substring(text, 1, 2)
    hours = F.regexp_extract(text, DURATION_PATTERN, 1) != ""
    minutes = F.regexp_extract(text, DURATION_PATTERN, 2) != ""
    return (
        F.when(hours & minutes, F.concat(prefix, F.lit("HM")))
        .when(hours, F.concat(prefix, F.lit("H")))
        .when(minutes, F.concat(prefix, F.lit(" M")))
        .when(text.isNotNull(), F.lit(""))
    )


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def duration_minutes(column: str) -> Column:
    """Minutes for the duration text held in column ``column`` (nullable INT).

    One self-contained expression; prefer :func:`with_minutes` over many rows.
    """
    return F.expr(duration_minutes_sql(_quote(column)))


def with_minutes(df: DataFrame, targets: dict[str, str]) -> DataFrame:
    """Add one minutes column per ``{output column: duration text column}``.

    The captured digit groups are projected first, under temporary names,
    and dropped again once the minutes are computed.
    """
    parts = {}
    for out, source in targets.items():
        for group, suffix in ((1, "h"), (2, "m")):
            parts[f"__{out}_{suffix}"] = F.regexp_extract(F.col(source), DURATION_PATTERN, group)
    staged = df.withColumns(parts)
    minutes = {
        out: F.expr(minutes_from_parts_sql(_quote(f"__{out}_h"), _quote(f"__{out}_m")))
        for out in targets
    }
    return staged.withColumns(minutes).drop(*parts)


# Functions that register_functions can add to a session's SQL catalog.
AVAILABLE_FUNCTIONS = ("tominutes",)


def register_functions(spark: SparkSession, names: Iterable[str] = ("tominutes",)) -> None:
    """Register the requested SQL functions as session-scoped SQL functions.

    Unknown names are all reported together in one ValueError, before anything
    is registered. ``tominutes(text)`` is a SQL function whose body is the
    native expression above, so Catalyst inlines it into the caller's plan.
    """
    names = list(names)
    unknown = [n for n in names if n not in AVAILABLE_FUNCTIONS]
    if unknown:
        raise ValueError("unknown SQL functions requested: " + ", ".join(map(str, unknown)))
    if "tominutes" in names:
        spark.sql(
            "CREATE OR REPLACE TEMPORARY FUNCTION tominutes(s STRING) RETURNS INT RETURN "
            + duration_minutes_sql("s")
        )
