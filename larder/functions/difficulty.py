"""Difficulty labels and the exactly rounded mean used by the reports."""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


@dataclass(frozen=True)
class Thresholds:
    """Difficulty bounds in minutes.

    easy: total < easy. medium: easy <= total <= medium. hard: total > hard.
    The first matching rule wins and there is no fallback, so with
    hard > medium the totals in (medium, hard] get no label (NULL), and with
    hard < medium the overlap is medium.
    """

    easy: int = 30
    medium: int = 60
    hard: int = 60


DEFAULT_THRESHOLDS = Thresholds()


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def difficulty(total: Column, easy=30, medium=60, hard=60) -> Column:
    """'easy', 'medium', 'hard' or NULL for a total-minutes column.

    The bounds may be Python ints or columns (one set of bounds per row).
    """
    easy, medium, hard = _as_col(easy), _as_col(medium), _as_col(hard)
    return (
        F.when(total < easy, F.lit("easy"))
        .when((total >= easy) & (total <= medium), F.lit("medium"))
        .when(total > hard, F.lit("hard"))
    )


def difficulty_for(total: Column, thresholds: Thresholds = DEFAULT_THRESHOLDS) -> Column:
    """Difficulty label of ``total`` under a :class:`Thresholds` value."""
    return difficulty(total, thresholds.easy, thresholds.medium, thresholds.hard)


def exact_sum(value: Column) -> Column:
    """Sum of an integer column that cannot overflow (DECIMAL(38,0) accumulator)."""
    return F.sum(value.cast(DecimalType(38, 0)))


def rounded_mean(total_sum: Column, count: Column, scale: int = 2) -> Column:
    """Exact mean ``total_sum / count`` rounded half up (away from zero).

    Decimal division in Spark rounds the quotient to a limited scale, and a
    later cast would round a second time. Here the rounding is done once, in
    integers: ``(2 * 10^scale * |sum| + count) div (2 * count)`` units of
    ``10^-scale`` (``div`` is exact and truncates; the operands are not
    negative, so it is a floor). NULL when count is 0.
    """
    unit = 10 ** scale
    numerator = F.abs(total_sum) * F.lit(2 * unit) + count
    units = F.call_function("div", numerator, count * F.lit(2))
    signed = F.when(total_sum < 0, -units).otherwise(units)
    step = F.lit(Decimal(1).scaleb(-scale))
    value = (signed.cast(DecimalType(38, 0)) * step).cast(DecimalType(38, scale))
    return F.when(count > 0, value)
