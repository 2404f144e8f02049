"""Group means that can be published without telling whether any one row is among the data."""

from __future__ import annotations

import math
import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _whole_noise(scale: float) -> Column:
    """Whole numbers with a two-sided geometric distribution, which hides a change of ``scale`` with epsilon 1.

    The seed comes from the system's secure source; it is fixed in the plan, so
    reading the result again, or redoing a lost task, draws the same values.
    """
    def one() -> Column:
        return F.floor(F.log(1 - F.rand(secrets.randbits(62))) * -scale)

    return one() - one()


def private_means(df: DataFrame, group: str, value: str, low: int, high: int, epsilon: float = 1.0, delta: float = 1e-6) -> DataFrame:
    """Per released ``group``: about how many rows it has, and about the mean of ``value`` limited to ``low``..``high``.

    The whole result is (``epsilon``, ``delta``)-differentially private for
    adding or removing one row.  A row counts in one group only.  Half of the
    budget hides the groups' sizes, half their totals, measured from the middle
    of the range so that one row weighs less.  A group is released if its
    noisy size passes a threshold that one of a single row passes with a
    probability of at most ``delta``.  Exact figures don't leave the plan.

    Rows with a NULL ``group`` or ``value`` don't count.  Returns the group,
    ``records`` and ``mean``.
    """
    middle, share = (low + high) // 2, epsilon / 2
    reach = max(high - middle, middle - low)
    limited = F.least(F.greatest(F.col(value), F.lit(low)), F.lit(high)) - middle
    sums = df.where(F.col(group).isNotNull() & F.col(value).isNotNull()).groupBy(group).agg(F.count(F.lit(1)).alias("n"), F.sum(limited).alias("total"))
    noisy = sums.select(group, (F.col("n") + _whole_noise(1 / share)).alias("records"), (F.col("total") + _whole_noise(reach / share)).alias("total"))
    threshold = 1 + math.ceil(math.log(1 / delta) / share)
    mean = F.least(F.greatest(F.col("total") / F.col("records") + middle, F.lit(float(low))), F.lit(float(high)))
    return noisy.where(F.col("records") > threshold).select(group, "records", mean.alias("mean"))
