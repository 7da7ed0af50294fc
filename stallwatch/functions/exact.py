"""Exact decimal arithmetic with a single half-up rounding step.

Tiers are based on rounded metrics, and doubles misround ties (23/160 is 14.375%, which a double rounds to 14.37).
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    lit,
    shiftright,
    try_divide,
    when,
)
from pyspark.sql.types import DecimalType

MONEY = DecimalType(12, 2)
MONEY_TOTAL = DecimalType(18, 2)
WHOLE_MONEY = DecimalType(18, 0)
SCORE = DecimalType(3, 2)
RATE = DecimalType(5, 4)
PERCENT = DecimalType(5, 2)
DAYS = DecimalType(8, 1)

# Dividing two values of this type keeps 20 decimal places; wider operands would make Spark fall back to 6.
_OPERAND = DecimalType(18, 2)


def safe_divide(numerator: Column, denominator: Column, dtype: DecimalType) -> Column:
    """Return ``numerator / denominator`` as ``dtype``, or null if the denominator is 0."""
    return try_divide(numerator.cast(_OPERAND), denominator.cast(_OPERAND)).cast(dtype)


def percent(part: Column, total: Column, dtype: DecimalType = PERCENT) -> Column:
    """Return ``100 * part / total`` as ``dtype``, or null if the total is 0."""
    return (
        safe_divide(part, total, DecimalType(dtype.precision, dtype.scale + 2)) * 100
    ).cast(dtype)


def coalesce_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Aggregate function: return the sum of ``amount``, or 0 if there are no non-null values."""
    return coalesce_zero(F.sum(amount)).cast(MONEY_TOTAL)


def rate(count: Column, total: Column) -> Column:
    """Return ``count / total`` to four decimal places, or null if the total is 0."""
    return _divide_integers(count * 10**RATE.scale, total, RATE)


def mean_score(score_total: Column, score_count: Column) -> Column:
    """Return the mean to two decimal places, or null without scores. Scores must have at most two decimal places."""
    return _divide_integers(
        (score_total * 10**SCORE.scale).cast("bigint"), score_count, SCORE
    )


def mean_stars(stars: Column) -> Column:
    """Aggregate function: return the :func:`mean_score` of integer star ratings."""
    return mean_score(F.sum(stars), F.count(stars))


def _divide_integers(
    scaled_numerator: Column, denominator: Column, dtype: DecimalType
) -> Column:
    """Divide using integer arithmetic, much cheaper than :func:`safe_divide` at order or seller-day grain."""
    doubled_quotient = call_function("div", scaled_numerator * 2, denominator)
    rounded = shiftright(doubled_quotient + 1, 1).cast("int")
    return when(denominator > 0, rounded * Decimal(1).scaleb(-dtype.scale)).cast(dtype)
