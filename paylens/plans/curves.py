"""Reports on the shape of pay: its spread, its course over experience and months, and quantiles of any span."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.operators.cleaning import clean_records
from paylens.operators.curves import mean_shifts, never_falling
from paylens.operators.inequality import lorenz_curve
from paylens.operators.sketches import span_quantiles, store_month_sketches
from paylens.plans.common import CLEANED_CTE, cleaned
from paylens.plans.ingest import export_lines
from paylens.session import new_run_dir
from paylens.sources import exports
from paylens.streaming.exports import utc_date


def delivered_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """The accepted and cleaned lines of all deliveries, with the first day of their UTC month of export."""
    lines = exports.classify_lines(export_lines(spark, folder)).where("accepted")
    return clean_records(lines).withColumn("export_month", F.trunc(utc_date(F.col("exported_at")), "month"))


def pay_lorenz_curve(spark: SparkSession, folder: str) -> DataFrame:
    """The share of all pay that each tenth of the records earns, lowest paid first, and the Gini coefficient.

    Records without a salary, or with a negative one, don't count.
    """
    curve = lorenz_curve(cleaned(spark, folder), "salary")
    return curve.select(F.col("part").alias("decile"), F.col("share").alias("pay_share"), "cumulative_share", "gini")


PAY_LORENZ_CURVE_SQL = f"""
WITH {CLEANED_CTE},
s AS (SELECT salary::HUGEINT AS x, row_number() OVER (ORDER BY salary) AS i, count(*) OVER () AS n, sum(salary) OVER () AS t
      FROM cleaned WHERE salary >= 0),
d AS (SELECT CAST(range AS INTEGER) AS k FROM range(1, 11)),
p AS (SELECT k, sum(x * greatest(0, least(10 * i, k * n) - greatest(10 * (i - 1), (k - 1) * n))) AS pay, max(t) AS t
      FROM d, s GROUP BY k),
g AS (SELECT CAST(sum(x * (2 * i - n - 1)) AS DOUBLE) / nullif(CAST(max(n) AS DOUBLE) * CAST(max(t) AS DOUBLE), 0) AS gini FROM s)
SELECT d.k AS decile, CAST(pay AS DOUBLE) / nullif(10 * t, 0) AS pay_share,
       CAST(sum(pay) OVER (ORDER BY d.k) AS DOUBLE) / nullif(10 * t, 0) AS cumulative_share, gini
FROM d LEFT JOIN p ON p.k = d.k, g
"""


def monotone_experience_pay(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and years of experience: mean salary, and the best-fitting pay scale that never falls with experience."""
    found = never_falling(cleaned(spark, folder).where("years_of_experience >= 0"), "job_title", "years_of_experience", "salary")
    return found.withColumnsRenamed({"mean": "avg_sal", "fitted": "fitted_sal"})


def pay_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Months from which a title's mean pay in the delivered records is lastingly higher or lower than before."""
    found = mean_shifts(delivered_by_month(spark, folder), "job_title", F.col("export_month"), "salary")
    return found.withColumnsRenamed({"step": "change_month", "before": "avg_before", "after": "avg_after"})


def monthly_pay_sketches(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate pay quartiles for every span of export months, from one stored sketch per month."""
    path = new_run_dir(spark, "month_sketches")
    store_month_sketches(delivered_by_month(spark, folder), F.col("export_month"), "salary", path)
    return span_quantiles(spark, path, {"p25": 0.25, "p50": 0.5, "p75": 0.75}).withColumnRenamed("n", "salaried")
