"""Correcting amounts that were typed in the wrong unit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.functions.exact import half_away_ratio


def in_expected_unit(value: Column, expected: Column) -> Column:
    """``value``, a whole number, shifted by the power of ten that brings it closest to ``expected``.

    Only positive values below a tenth of a positive ``expected`` or above ten
    times it are shifted, and then rounded half away from zero.  All others stay
    as they are, as do those whose shifted value no long can hold.
    """
    amount = value.cast("double")
    mistyped = (amount > 0) & (expected > 0) & ((amount * 10 < expected) | (amount > expected * 10))
    shift = F.round(F.log10(F.try_divide(expected, amount)))

    def power(places: Column) -> Column:
        return F.pow(F.lit(10.0), F.greatest(places, F.lit(0.0))).cast("decimal(20,0)")

    shifted = half_away_ratio(value.cast("decimal(20,0)") * power(shift), power(-shift), 0)
    return F.when(mistyped, F.coalesce(shifted.try_cast("bigint"), value)).otherwise(value)
