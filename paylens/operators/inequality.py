"""How unequally a value is spread over rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.session import ensure_checkpoint_dir


def totals_before(df: DataFrame, by: str, totals: dict[str, Column]) -> DataFrame:
    """Add, for each row, the sum of each of ``totals`` over all rows with a smaller ``by``.

    ``by`` has no repeated values.  Rows are dealt into ranges of ``by``; one sum
    per range, a few thousand at most, tells where each range starts, so the
    running sums never pass through a single task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    placed = df.repartitionByRange(by).withColumn("_range", F.spark_partition_id()).checkpoint()
    sums = placed.groupBy("_range").agg(*(F.sum(value).alias(f"_{name}") for name, value in totals.items()))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select("_range", *(F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}") for name in totals))
    within = Window.partitionBy("_range").orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    found = {name: F.col(f"_{name}") + F.coalesce(F.sum(value).over(within), F.lit(0)) for name, value in totals.items()}
    return placed.join(starts, "_range").withColumns(found).drop("_range", *(f"_{name}" for name in totals))


def lorenz_curve(df: DataFrame, value: str, parts: int = 10) -> DataFrame:
    """The share of the total that each of ``parts`` equal parts of the rows holds, lowest values first.

    Rows with a NULL or negative ``value``, a whole number, don't count.  A part
    has exactly one ``parts``-th of the rows; a row on a border is divided.
    Returns ``part`` (from 1), ``share``, ``cumulative_share`` and ``gini``, the
    same on every row: half the mean difference between two rows, relative to
    the mean.  The three are NULL if the total is 0.
    """
    counts = df.where(F.col(value) >= 0).groupBy(F.col(value).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    placed = totals_before(counts, "v", {"before": F.col("c")})
    pay = F.col("v").cast("decimal(20,0)")
    n, total = placed.agg(F.sum("c")).scalar(), placed.agg(F.nullif(F.sum(pay * F.col("c")), F.lit(0))).scalar()
    # Borders are compared in units of one row's parts-th, so all numbers stay whole.
    rows = placed.select("v", "c", "before", n.alias("n"), (F.col("before") * parts).alias("start"), ((F.col("before") + F.col("c")) * parts).alias("end"))
    reached = rows.withColumn("part", F.explode(F.sequence(F.expr("start div n"), F.expr("(end - 1) div n"))))
    inside = F.least("end", (F.col("part") + 1) * F.col("n")) - F.greatest("start", F.col("part") * F.col("n"))
    cells = reached.groupBy("part").agg(F.sum(pay * inside).alias("pay"))
    difference = F.sum(F.col("v").cast("double") * F.col("c") * (2 * F.col("before") + F.col("c") - F.col("n")) / F.col("n"))
    result = df.sparkSession.range(parts).select(F.col("id").alias("part")).join(cells, "part", "left")
    result = result.withColumns({"total": total.cast("double"), "difference": rows.agg(difference).scalar()})
    upto = F.sum("pay").over(Window.orderBy("part"))
    return result.select(
        (F.col("part") + 1).cast("int").alias("part"),
        (F.col("pay").cast("double") / parts / F.col("total")).alias("share"),
        (upto.cast("double") / parts / F.col("total")).alias("cumulative_share"),
        (F.col("difference") / F.col("total")).alias("gini"),
    )
