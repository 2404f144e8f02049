"""Grouped means and profiles.

All means are exact (:func:`paylens.functions.exact.exact_mean`).  Every
aggregate here is decomposable, so Spark combines rows map-side before the
shuffle and a key holding a large share of the rows costs no more than any
other key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.bands import Band, band_label
from paylens.functions.exact import exact_mean, exact_sum, half_away_ratio

KeyLike = str | Column


def group_mean(
    df: DataFrame,
    keys: Sequence[KeyLike],
    value: str = "salary",
    scale: int = 2,
    out: str = "avg_sal",
    count_as: str | None = None,
) -> DataFrame:
    """Exact mean of ``value`` per group, rounded half away to ``scale`` places.

    ``count_as`` adds the group's number of rows, repeated rows counted.
    """
    aggs = [exact_mean(F.col(value), scale).alias(out)]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    return df.groupBy(*keys).agg(*aggs)


def binned_mean(
    df: DataFrame,
    col: str,
    bands: Sequence[Band],
    value: str = "salary",
    keys: Sequence[KeyLike] = (),
    scale: int = 2,
    label: str = "age_groups",
    count_as: str | None = None,
) -> DataFrame:
    """Exact mean of ``value`` per band of ``col`` (and optional extra keys).

    Rows in no band share one group with a NULL label.
    """
    return group_mean(
        df,
        [*keys, band_label(F.col(col), bands).alias(label)],
        value=value,
        scale=scale,
        count_as=count_as,
    )


def group_profile(df: DataFrame, group: str, category: str, value: str = "salary") -> DataFrame:
    """Per group: records, salaried, mean (2 dp), min, max and distinct categories.

    The distinct count is taken in two steps, per ``(group, category)`` and then
    per group, so each shuffle moves pre-combined rows only.
    """
    v = F.col(value)
    cells = df.groupBy(group, category).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(v).alias("salaried"),
        exact_sum(v).alias("total"),
        F.min(v).alias("min_v"),
        F.max(v).alias("max_v"),
    )
    return cells.groupBy(group).agg(
        F.sum("records").alias("records"),
        F.sum("salaried").alias("salaried"),
        half_away_ratio(F.sum("total"), F.sum("salaried"), 2).alias("avg_sal"),
        F.min("min_v").alias("min_salary"),
        F.max("max_v").alias("max_salary"),
        F.count(F.col(category)).alias("genders"),
    )
