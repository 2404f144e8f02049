"""Pay gaps between two categories (by default men and women) within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.exact import exact_sum, half_away_ratio

KeyLike = str


def category_cells(df: DataFrame, keys: Sequence, category: str, value: str = "salary") -> DataFrame:
    """Sum, count of ``value`` and row count per group and category."""
    v = F.col(value)
    return df.groupBy(*keys, category).agg(
        exact_sum(v).alias("total"),
        F.count(v).alias("salaried"),
        F.count(F.lit(1)).alias("records"),
    )


def mixed_group_means(
    df: DataFrame,
    group: str,
    category: str,
    value: str = "salary",
    min_categories: int = 2,
    scale: int = 2,
    out: str = "average_salary",
) -> DataFrame:
    """Mean per ``(group, category)`` for groups with at least ``min_categories``
    distinct non-NULL categories.  A NULL group never qualifies; a NULL
    category of a qualifying group is kept as its own row.

    One aggregation per ``(group, category)``; the qualifying test is a window
    over those pre-aggregated cells, never over raw rows.
    """
    cells = category_cells(df, [group], category, value)
    w = Window.partitionBy(group)
    return (
        cells.withColumn("n_categories", F.count(F.col(category)).over(w))
        .where(F.col(group).isNotNull() & (F.col("n_categories") >= min_categories))
        .select(
            half_away_ratio(F.col("total"), F.col("salaried"), scale).alias(out),
            F.col(category),
            F.col(group),
        )
    )


def mixed_groups(df: DataFrame, group: str, category: str, min_categories: int = 2) -> DataFrame:
    """Groups with at least ``min_categories`` distinct non-NULL categories, with sizes."""
    cells = df.groupBy(group, category).agg(F.count(F.lit(1)).alias("records"))
    return (
        cells.groupBy(group)
        .agg(F.count(F.col(category)).alias("genders"), F.sum("records").alias("records"))
        .where(F.col(group).isNotNull() & (F.col("genders") >= min_categories))
    )


def group_gap(
    df: DataFrame,
    keys: Sequence[str],
    category: str = "gender",
    a: str = "Male",
    b: str = "Female",
    value: str = "salary",
    scale: int = 4,
) -> DataFrame:
    """Means of categories ``a`` and ``b`` per group, their gap and the higher one.

    Columns: the keys, ``n_categories`` (distinct non-NULL categories),
    ``a_n``/``b_n`` (salaried rows), ``a_avg``/``b_avg`` (exact means at
    ``scale`` places), ``salary_disparity`` (absolute difference, NULL if
    either mean is NULL) and ``higher_salary_gender`` (``a``, ``b`` or
    ``'Equal'``, which also covers a missing mean).
    """
    return gap_from_cells(category_cells(df, keys, category, value), keys, category, a, b, scale)


def gap_from_cells(
    cells: DataFrame,
    keys: Sequence[str],
    category: str = "gender",
    a: str = "Male",
    b: str = "Female",
    scale: int = 4,
) -> DataFrame:
    """:func:`group_gap` from per-(group, category) ``total`` and ``salaried`` columns."""
    cat = F.col(category)
    per = cells.groupBy(*keys).agg(
        F.count(cat).alias("n_categories"),
        F.sum(F.when(cat == F.lit(a), F.col("total"))).alias("a_total"),
        F.sum(F.when(cat == F.lit(a), F.col("salaried"))).alias("a_n"),
        F.sum(F.when(cat == F.lit(b), F.col("total"))).alias("b_total"),
        F.sum(F.when(cat == F.lit(b), F.col("salaried"))).alias("b_n"),
    )
    a_avg = half_away_ratio(F.col("a_total"), F.col("a_n"), scale)
    b_avg = half_away_ratio(F.col("b_total"), F.col("b_n"), scale)
    return (
        per.withColumn("a_avg", a_avg)
        .withColumn("b_avg", b_avg)
        .withColumn("salary_disparity", F.abs(F.col("a_avg") - F.col("b_avg")))
        .withColumn(
            "higher_salary_gender",
            F.when(F.col("a_avg") > F.col("b_avg"), F.lit(a))
            .when(F.col("b_avg") > F.col("a_avg"), F.lit(b))
            .otherwise(F.lit("Equal")),
        )
        .withColumn("a_n", F.coalesce(F.col("a_n"), F.lit(0)).cast("bigint"))
        .withColumn("b_n", F.coalesce(F.col("b_n"), F.lit(0)).cast("bigint"))
    )


def gap_tally(gaps: DataFrame, winner: str = "higher_salary_gender") -> DataFrame:
    """Number of groups per outcome of a gap comparison."""
    return gaps.groupBy(winner).agg(F.count(F.lit(1)).alias("cnt"))
