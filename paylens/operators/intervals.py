"""Predicted salaries with ranges that hold the true one as often as asked."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.models import CATEGORICAL, fit_cells, predicted_salary, salary_cells, salary_features, title_pay, usual_numbers
from paylens.schema import PAY_COLUMNS
from paylens.session import ensure_checkpoint_dir
from paylens.sources.tables import spread

# Of 100 distinct salaried records: how many teach the model, and how many set the ranges' width.
FIT, CALIBRATE = 50, 25
PARTS = ["fit"] * FIT + ["calibrate"] * CALIBRATE + ["test"] * (100 - FIT - CALIBRATE)
# Misses are ranked to within one in so many.
ACCURACY = 100_000


def prediction_intervals(df: DataFrame, coverage: float = 0.9) -> DataFrame:
    """Every record with its ``part``, a ``predicted`` salary and the range from ``low`` to ``high``.

    Split conformal prediction: a regression learns from one part of the
    salaried records; the distances between prediction and salary in a second
    part tell how wide a range must be to hold ``coverage`` of them.  That holds
    for new records too, whatever the model is worth, because neither part has
    seen them; the third part, ``test``, is there to check it.

    A digest of a record's values decides its part, so equal records share one;
    records without a salary have none.  Without any record to learn from, all
    salaried ones are ``fit``.  With too few to calibrate by, the range is
    unbounded.  The three figures are NULL only if no record has a salary.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = [F.col(c) + F.lit(0.0) if c == "years_of_experience" else F.col(c) for c in PAY_COLUMNS]
    draw = F.pmod(F.xxhash64(*values, *(F.isnull(c) for c in PAY_COLUMNS)), F.lit(100))
    part = F.get(F.array(*map(F.lit, PARTS)), draw.cast("int"))
    rows = spread(df).select(*PAY_COLUMNS, F.when(F.col("salary").isNotNull(), part).alias("part"))

    # The model takes no empty label.
    labels = {name: F.coalesce(F.nullif(F.col(name), F.lit("")), F.lit("unknown")) for name in CATEGORICAL}
    filled = rows.select(*(F.col(name).alias(f"_{name}") for name in CATEGORICAL), "*").withColumns(labels)
    cells = salary_cells(filled.where("part = 'fit'")).checkpoint()
    divided = not cells.isEmpty()
    if not divided:
        filled = filled.withColumn("part", F.when(F.col("part").isNotNull(), "fit"))
        cells = salary_cells(filled).checkpoint()
        if cells.isEmpty():
            return rows.select("*", *(F.lit(None).cast("double").alias(name) for name in ("predicted", "low", "high")))
    usual = usual_numbers(cells)
    usual["years_sq"] = usual["years_of_experience"] ** 2
    pay, mean = title_pay(cells)
    pay = pay.checkpoint()
    model = fit_cells(salary_features(cells, usual, pay, mean), mean)

    def scored(wanted: DataFrame) -> DataFrame:
        given = [F.col(f"_{c}").alias(c) if c in CATEGORICAL else F.col(c) for c in rows.columns]
        return salary_features(wanted, usual, pay, mean).select(*given, predicted_salary(model).alias("predicted"))

    width = math.inf
    if divided:
        miss = F.abs(F.col("salary") - F.col("predicted"))
        missed = scored(filled.where("part = 'calibrate'"))
        n, found = missed.agg(F.count(miss), F.percentile_approx(miss, coverage, ACCURACY)).first()
        rank = math.ceil((n + 1) * coverage)
        # The rank is up to two above that share of n, which only tells among few records.
        if 0 < rank <= n:
            width = found if n > 10 * ACCURACY else missed.agg(F.percentile_approx(miss, rank / n, ACCURACY)).first()[0]
    return scored(filled).select("*", (F.col("predicted") - width).alias("low"), (F.col("predicted") + width).alias("high"))
