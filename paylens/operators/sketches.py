"""Quantiles for any span of months from one stored sketch per month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Rank errors of such a sketch stay near 0.2 %; it takes some 40 KB however many values it has seen.
SKETCH_SIZE = 1600


def store_month_sketches(df: DataFrame, month: Column, value: str, path: str, run: int = 0) -> None:
    """Add a sketch of ``value`` per month to the table at ``path``.

    To renew some months, pass only their rows and a higher ``run``: for each
    month, :func:`span_quantiles` reads the sketch with the highest one.
    """
    months = df.where(F.col(value).isNotNull()).groupBy(month.alias("month"))
    sketches = months.agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_bigint(F.col(value), F.lit(SKETCH_SIZE)).alias("sketch"))
    sketches.withColumn("run", F.lit(run)).write.mode("append").parquet(path)


def span_quantiles(spark: SparkSession, path: str, quantiles: dict[str, float]) -> DataFrame:
    """For each pair of stored months, the number of values and their approximate quantiles from one to the other.

    Returns ``first_month``, ``last_month``, ``n`` and a column per quantile.
    Each first month merges the sketches that follow it one by one, so a span
    costs one merge however long it is.
    """
    latest = F.max_by(F.struct("n", "sketch"), "run").alias("of")
    months = spark.read.schema("month date, n long, sketch binary, run int").parquet(path).groupBy("month").agg(latest).select("month", "of.*")
    present = months.agg(F.collect_list("month")).scalar()
    starts = months.withColumn("first_month", F.explode(present)).where("first_month <= month")
    upto = Window.partitionBy("first_month").orderBy("month")
    spans = starts.select(
        "first_month", F.col("month").alias("last_month"), F.sum("n").over(upto).alias("n"), F.kll_merge_agg_bigint("sketch").over(upto).alias("merged")
    )
    return spans.select("first_month", "last_month", "n", *(F.kll_sketch_get_quantile_bigint("merged", F.lit(q)).alias(name) for name, q in quantiles.items()))
