"""Exact fixed-scale arithmetic on Spark columns.

Report figures are fixed-scale decimals rounded half away from zero.  Doubles
and Spark's decimal ``avg`` both round intermediate results, which moves
values that sit near a rounding tie.  These helpers keep an exact integer
numerator and denominator, divide once with integer arithmetic and round once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def half_away_ratio(num: Column, den: Column, scale: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places.

    Both inputs must hold whole numbers.  The result is ``decimal(38, scale)``,
    or NULL when either input is NULL or ``den`` is zero.  The quotient is
    ``floor((2|num| * 10^scale + |den|) / (2|den|))`` computed exactly with
    decimal remainders, then given the sign of ``num / den``.
    """
    if not 0 <= scale <= 6:
        raise ValueError("scale must be between 0 and 6")
    unit = 10**scale
    s = num.cast(_WIDE)
    n = den.cast(_WIDE)
    a = F.abs(s) * F.lit(2 * unit) + F.abs(n)
    b = F.nullif(F.abs(n) * F.lit(2), F.lit(0))
    q = ((a - a % b) / b).cast(_WIDE)
    signed = F.when((s < 0) != (n < 0), -q).otherwise(q)
    return (signed / F.lit(unit)).cast(f"decimal(38,{scale})")


def exact_mean(value: Column, scale: int) -> Column:
    """Aggregate: mean of the non-NULL values of a whole-number column.

    The sum and count are exact; the division is done once by
    :func:`half_away_ratio`.  NULL when the group has no non-NULL value.
    """
    return half_away_ratio(exact_sum(value), F.count(value), scale)


def exact_sum(value: Column) -> Column:
    """Aggregate: sum of a whole-number column as a decimal, which no total of longs overflows."""
    return F.sum(value.cast("decimal(20,0)"))


def scaled_units(value: Column, scale: int) -> Column:
    """A ``decimal(38, scale)`` value as the whole number ``value * 10^scale``."""
    return (value * F.lit(10**scale)).cast(_WIDE)


def percent_change(current: Column, previous: Column, scale: int = 4, places: int = 2) -> Column:
    """``(current - previous) / previous * 100`` for two ``scale``-place decimals.

    Rounded half away from zero to ``places`` decimals; NULL when either value
    is NULL or ``previous`` is zero.
    """
    m = scaled_units(current, scale)
    p = scaled_units(previous, scale)
    return half_away_ratio((m - p) * F.lit(100), p, places)


def percent_text(value: Column) -> Column:
    """A decimal or whole number written with its scale and a ``%`` sign.

    NULL stays NULL (``concat`` of NULL is NULL).
    """
    return F.concat(value.cast("string"), F.lit("%"))


def share_percent(part: Column, whole: Column) -> Column:
    """Aggregate-friendly whole-number percentage ``100 * part / whole``.

    Rounded half away from zero, as ``bigint``; NULL when ``whole`` is zero.
    """
    return half_away_ratio(part * F.lit(100), whole, 0).cast("bigint")


def money(value: Column) -> Column:
    """A fixed-scale amount as the double a report table carries."""
    return value.cast("double")
