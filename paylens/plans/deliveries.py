"""What delivered export files do to the reports: how they differ from each other, and what late ones change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.exact import exact_sum, half_away_ratio, money
from paylens.operators.drift import value_drift
from paylens.plans.curves import delivered_by_month
from paylens.plans.ingest import export_lines
from paylens.schema import PAY_COLUMNS, TEXT_COLUMNS
from paylens.session import ensure_checkpoint_dir
from paylens.sources import exports
from paylens.sources.tables import spread
from paylens.streaming.exports import utc_date


def export_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file and column, how far its values lie from those of all other files.

    A file in another currency or unit, or about other people, stands out by a
    drift near 1 in some column.  Files without an accepted line give no row.
    """
    lines = exports.classify_lines(spread(export_lines(spark, folder))).where("accepted")
    return value_drift(lines, "export_file", [c for c in PAY_COLUMNS if c not in TEXT_COLUMNS], TEXT_COLUMNS)


def monthly_pay_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Per export month, its number of records and mean pay as known at the end of each month since.

    Lines count from the month in which their file was received.  ``revision``
    is what the mean changed by within that month.
    """
    ensure_checkpoint_dir(spark)
    received = F.trunc(utc_date(F.col("received_at")), "month").alias("received_month")
    salary = F.col("salary")
    months = delivered_by_month(spark, folder).groupBy("export_month", received).agg(
        F.count(F.lit(1)).alias("records"), F.count(salary).alias("salaried"), exact_sum(salary).alias("pay")
    )
    # A row for each pair of months, stored because the calendar is made from them too.
    months = months.checkpoint()
    months = months.withColumn("latest", months.agg(F.max("received_month")).scalar()).where("export_month <= latest")
    calendar = months.select("export_month", "latest").distinct().select(
        "export_month", F.explode(F.sequence("export_month", "latest", F.expr("INTERVAL 1 MONTH"))).alias("as_of_month"), F.lit(0).alias("records"), F.lit(0).alias("salaried"), F.lit(0).alias("pay")
    )
    arrived = months.select("export_month", F.greatest("export_month", "received_month").alias("as_of_month"), "records", "salaried", "pay")
    changes = arrived.unionByName(calendar).groupBy("export_month", "as_of_month").agg(*(F.sum(c).alias(c) for c in ("records", "salaried", "pay")))
    since = Window.partitionBy("export_month").orderBy("as_of_month")
    known = changes.select("export_month", "as_of_month", *(F.sum(c).over(since).alias(c) for c in ("records", "salaried", "pay")))
    known = known.withColumn("mean", half_away_ratio(F.col("pay"), F.col("salaried"), 2))
    return known.select("export_month", "as_of_month", "records", money(F.col("mean")).alias("avg_sal"), money(F.col("mean") - F.lag("mean").over(since)).alias("revision"))
