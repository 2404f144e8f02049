"""Exact and approximate quantiles of pay per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    quantiles: Sequence[tuple[str, float]],
    copies: str | None = None,
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per group.

    The q-quantile of n sorted values x[0..n-1] is taken at position q*(n-1):
    x[i] + (q*(n-1) - i) * (x[i+1] - x[i]) with i its whole part.

    Values are first counted per ``(group, value)``, so a group's window holds
    one row per distinct value rather than one per record; running counts then
    locate the two values around each position.  Adds ``salaried`` (n).  A
    group whose values are all NULL is kept, with n = 0 and NULL quantiles.
    ``copies`` names a column that tells how many records a row stands for.
    """
    key_cols = [k if isinstance(k, Column) else F.col(k) for k in keys]
    counted = df.groupBy(*key_cols, F.col(value).alias("_x")).agg((F.sum(copies) if copies else F.count(F.lit(1))).alias("_c"))
    names = [c for c in counted.columns if c not in ("_x", "_c")]
    w_run = (
        Window.partitionBy(*names)
        .orderBy(F.col("_x").asc_nulls_last())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    w_all = Window.partitionBy(*names)
    valued = F.when(F.col("_x").isNotNull(), F.col("_c")).otherwise(F.lit(0))
    located = counted.withColumn("_upto", F.sum(valued).over(w_run)).withColumn("_n", F.sum(valued).over(w_all))
    located = located.withColumn("_from", F.col("_upto") - valued)
    def holds(ix: Column) -> Column:
        return (F.col("_from") <= ix) & (ix < F.col("_upto"))

    aggs = [F.first("_n").alias("salaried")]
    for name, q in quantiles:
        pos = F.lit(q) * (F.col("_n") - 1)
        lo_ix = F.floor(pos)
        hi_ix = F.least(lo_ix + 1, F.col("_n") - 1)
        frac = pos - lo_ix
        aggs += [
            F.max(F.when(holds(lo_ix), F.col("_x"))).alias(f"_{name}_lo"),
            F.max(F.when(holds(hi_ix), F.col("_x"))).alias(f"_{name}_hi"),
            F.max(F.when(holds(lo_ix), frac)).alias(f"_{name}_f"),
        ]
    out = located.groupBy(*names).agg(*aggs)
    cols = [F.col(n) for n in names] + [F.col("salaried")]
    for name, _ in quantiles:
        lo = F.col(f"_{name}_lo").cast("double")
        hi = F.col(f"_{name}_hi").cast("double")
        cols.append((lo + F.col(f"_{name}_f") * (hi - lo)).alias(name))
    return out.select(*cols)


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str | Column],
    value: str,
    quantiles: Sequence[tuple[str, float]],
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate quantiles per group with a mergeable sketch.

    ``percentile_approx`` returns actual values of the group with rank error at
    most n / ``accuracy``; sketches merge map-side, so no group is gathered.
    """
    v = F.col(value)
    probs = F.array(*[F.lit(q) for _, q in quantiles])
    agg = df.where(v.isNotNull()).groupBy(*keys).agg(
        F.count(v).alias("salaried"), F.percentile_approx(v, probs, accuracy).alias("_qs")
    )
    names = [c for c in agg.columns if c not in ("salaried", "_qs")]
    return agg.select(*names, "salaried", *[F.col("_qs")[i].alias(n) for i, (n, _) in enumerate(quantiles)])
