"""Spans of time without deliveries, reported while export files land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.streaming.exports import utc_date
from paylens.streaming.sources import export_line_stream, run_until_caught_up


def delivery_day_stream(spark: SparkSession, folder: str, root: str, file_glob: str | None = None, max_files: int | None = None) -> None:
    """Add the first and last export time of each UTC day among the lines that landed since the last run.

    Two exports of one day are never more than 24 hours apart, so these are all
    that longer gaps depend on, however many files there are.  A batch replayed
    after a restart adds the same times once more, which changes no minimum or
    maximum.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        at = F.col("exported_at")
        days = batch.where(at.isNotNull()).groupBy(utc_date(at).alias("day")).agg(F.min(at).alias("first"), F.max(at).alias("last"))
        days.coalesce(1).write.mode("append").parquet(f"{root}/days")

    query = (
        export_line_stream(spark, folder, file_glob, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def delivery_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Neighbouring export times more than 24 hours apart, as known now: gap_start, gap_end, hours.

    A file that lands late counts at its export time, and so shortens, splits or
    closes a gap reported before.  The window goes over one row per day.
    """
    stored = spark.read.schema("day date, first timestamp, last timestamp").parquet(f"{root}/days")
    days = stored.groupBy("day").agg(F.min("first").alias("gap_end"), F.max("last").alias("last"))
    gaps = days.withColumn("gap_start", F.lag("last").over(Window.orderBy("day")))
    hours = (F.unix_micros("gap_end") - F.unix_micros("gap_start")) / F.lit(3_600_000_000.0)
    return gaps.select("gap_start", "gap_end", hours.alias("hours")).where("hours > 24")
