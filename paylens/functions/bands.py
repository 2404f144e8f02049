"""Bands: labels over closed value ranges, with no fallback label.

A value between two bands, below the first band or NULL gets a NULL label, so
such rows form one group of their own.  ``Bucketizer`` or ``width_bucket``
would close those gaps, which is why bands are built with ``when`` chains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Band:
    """A closed range ``[low, high]``; ``high=None`` leaves it open above."""

    low: float
    high: float | None
    label: str
    code: int | None = None


# Five-year age bands of the pay report, then an open band from 60.
AGE_BANDS: tuple[Band, ...] = (
    Band(20, 24, "20-24"),
    Band(25, 29, "25-29"),
    Band(30, 34, "30-34"),
    Band(35, 39, "35-39"),
    Band(40, 44, "40-44"),
    Band(45, 49, "45-49"),
    Band(50, 54, "50-54"),
    Band(55, 59, "55-59"),
    Band(60, None, "60+"),
)

# Experience bands of the pay report: labels contain spaces, the first band
# is a year wider, and each band's code is its upper year (33 for the open band).
EXPERIENCE_BANDS: tuple[Band, ...] = (
    Band(0, 3, "0 - 3", 3),
    Band(4, 6, "4 - 6", 6),
    Band(7, 9, "7 - 9", 9),
    Band(10, 12, "10 - 12", 12),
    Band(13, 15, "13 - 15", 15),
    Band(16, 18, "16 - 18", 18),
    Band(19, 21, "19 - 21", 21),
    Band(22, 24, "22 - 24", 24),
    Band(25, 27, "25 - 27", 27),
    Band(28, 30, "28 - 30", 30),
    Band(31, None, "31+", 33),
)


def _member(value: Column, band: Band) -> Column:
    cond = value >= F.lit(band.low)
    if band.high is not None:
        cond = cond & (value <= F.lit(band.high))
    return cond


def band_label(value: Column, bands: Sequence[Band]) -> Column:
    """The label of the first band holding ``value``, else NULL."""
    expr = None
    for band in bands:
        cond = _member(value, band)
        expr = F.when(cond, F.lit(band.label)) if expr is None else expr.when(cond, F.lit(band.label))
    return expr


def band_code(value: Column, bands: Sequence[Band]) -> Column:
    """The integer code of the first band holding ``value``, else NULL."""
    expr = None
    for band in bands:
        if band.code is None:
            raise ValueError(f"band {band.label!r} has no code")
        cond = _member(value, band)
        code = F.lit(band.code).cast("bigint")
        expr = F.when(cond, code) if expr is None else expr.when(cond, code)
    return expr


def in_spec_bands(values: DataFrame, specs: DataFrame) -> DataFrame:
    """Rows of ``values`` (band_set, value, ...) with each band of their set that holds the value.

    Bands may overlap, and a value then gets a row for each; one in no band
    gets a row with a NULL ``label`` and ``ordinal``.  Count values before, so
    that only distinct ones are compared.  ``specs`` is a small table of
    definitions: each task gets all of it as one array.
    """
    bands = specs.agg(F.collect_list(F.struct("band_set", "low", "high", "label", "ordinal"))).scalar()

    def holds(band: Column) -> Column:
        inside = (F.col("value") >= band["low"]) & (band["high"].isNull() | (F.col("value") <= band["high"]))
        return (band["band_set"] == F.col("band_set")) & inside

    found = values.withColumn("_bands", bands).withColumn("_band", F.explode_outer(F.filter("_bands", holds)))
    return found.select(*values.columns, "_band.label", "_band.ordinal")
