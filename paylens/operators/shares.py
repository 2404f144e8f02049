"""Category shares within groups and the groups a category dominates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.functions.exact import exact_mean, half_away_ratio, scaled_units, share_percent


def category_share(
    df: DataFrame,
    group: str,
    category: str = "gender",
    labels: tuple[str, str] = ("Male", "Female"),
    min_count: int = 6,
    value: str = "salary",
) -> DataFrame:
    """Whole-number shares of two category labels per eligible group.

    Eligible: non-NULL groups with at least ``min_count`` rows.  A share divides
    by the rows with a known (non-NULL) category, other labels included, so the
    two need not sum to 100; NULL when no category is known.  Also returns
    ``job_count`` and the group's exact mean ``avg_salary`` (2 dp) from the same
    single aggregation.
    """
    cat = F.col(category)
    a, b = labels
    agg = df.groupBy(group).agg(
        F.count(F.lit(1)).alias("job_count"),
        F.count(cat).alias("known"),
        F.count_if(cat == F.lit(a)).alias("n_a"),
        F.count_if(cat == F.lit(b)).alias("n_b"),
        exact_mean(F.col(value), 2).alias("avg_salary"),
    )
    return agg.where(F.col(group).isNotNull() & (F.col("job_count") >= min_count)).select(
        group,
        share_percent(F.col("n_a"), F.col("known")).alias("pct_a"),
        share_percent(F.col("n_b"), F.col("known")).alias("pct_b"),
        "job_count",
        "avg_salary",
    )


def top_by_share(shares: DataFrame, group: str, by: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the highest share ``by``; NULL last, ties by group name."""
    return shares.orderBy(F.col(by).desc_nulls_last(), F.col(group).asc_nulls_first()).limit(k)


def mean_of_means(groups: DataFrame, mean_col: str = "avg_salary", scale_in: int = 2, scale_out: int = 6) -> DataFrame:
    """Unweighted mean of per-group fixed-scale means; one row, NULL if none."""
    m = F.col(mean_col)
    return groups.agg(
        half_away_ratio(F.sum(scaled_units(m, scale_in)), F.count(m) * F.lit(10**scale_in), scale_out).alias("mean")
    )
