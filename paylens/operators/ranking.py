"""Ranking groups by mean pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paylens.functions.exact import exact_mean


def group_means_with_size(df: DataFrame, group: str | list, value: str = "salary", scale: int = 2) -> DataFrame:
    """Exact mean (``avg_sal``) and row count (``records``) per group."""
    keys = group if isinstance(group, list) else [group]
    return df.groupBy(*keys).agg(
        exact_mean(F.col(value), scale).alias("avg_sal"),
        F.count(F.lit(1)).alias("records"),
        F.count(F.col(value)).alias("salaried"),
    )


def rank_groups(
    df: DataFrame,
    group: str,
    value: str = "salary",
    k: int = 10,
    min_count: int | None = None,
    ascending: bool = False,
) -> DataFrame:
    """Top (or bottom) ``k`` groups by rounded exact mean.

    With ``min_count`` only non-NULL groups with that many rows qualify.  A NULL
    mean ranks last when descending and first when ascending; ties are broken
    by the group name, NULL first.  Spark plans this as a distributed top-k
    (``TakeOrderedAndProject``), so no full sort happens.
    """
    agg = group_means_with_size(df, group, value)
    if min_count is not None:
        agg = agg.where(F.col(group).isNotNull() & (F.col("records") >= min_count))
    order = F.col("avg_sal").asc_nulls_first() if ascending else F.col("avg_sal").desc_nulls_last()
    return agg.orderBy(order, F.col(group).asc_nulls_first()).limit(k).select("avg_sal", group)


def top_k_per_group(
    df: DataFrame,
    partition: str,
    item: str,
    value: str = "salary",
    k: int = 10,
    min_count: int = 5,
) -> DataFrame:
    """Top ``k`` items by rounded mean within each partition value, with rank 1..k.

    ``row_number`` filtered to ``<= k`` lets Spark apply a per-partition group
    limit before the window's shuffle.
    """
    agg = group_means_with_size(df, [partition, item], value).where(
        F.col(item).isNotNull() & (F.col("records") >= min_count)
    )
    w = Window.partitionBy(partition).orderBy(F.col("avg_sal").desc_nulls_last(), F.col(item).asc_nulls_first())
    return agg.withColumn("title_rank", F.row_number().over(w)).where(F.col("title_rank") <= k)


def value_ranks(items: DataFrame, value: str) -> DataFrame:
    """For each row, how many rows have a strictly higher and strictly lower ``value``.

    Distributed: rows are counted per distinct value, values are grouped into
    whole-unit buckets, bucket totals get their running offsets from a window
    over the buckets (bounded by the value range, not by the row count), and
    each bucket then ranks its own values.  Adds ``n_higher``, ``n_lower`` and
    ``n_total``; rows with a NULL value get NULL counts.
    """
    v = F.col(value)
    per_value = items.where(v.isNotNull()).groupBy(v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    per_value = per_value.withColumn("_bucket", F.floor(F.col("_v")))
    buckets = per_value.groupBy("_bucket").agg(F.sum("_c").alias("_bc"))
    whole = Window.orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    total = Window.partitionBy()
    buckets = buckets.withColumn("_above", F.coalesce(F.sum("_bc").over(whole), F.lit(0))).withColumn(
        "_total", F.sum("_bc").over(total)
    )
    inner = Window.partitionBy("_bucket").orderBy(F.col("_v").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (
        per_value.join(buckets, "_bucket")
        .withColumn("_in_bucket_above", F.coalesce(F.sum("_c").over(inner), F.lit(0)))
        .select(
            F.col("_v"),
            (F.col("_above") + F.col("_in_bucket_above")).alias("n_higher"),
            (F.col("_total") - F.col("_above") - F.col("_in_bucket_above") - F.col("_c")).alias("n_lower"),
            F.col("_total").alias("n_total"),
        )
    )
    return items.join(ranked, v.eqNullSafe(F.col("_v")), "left").drop("_v")
