"""Fitting a title's pay over time or experience, from sums per step that Spark has already formed."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.exact import exact_sum


def rising_fit(sums: list[int], counts: list[int]) -> list[tuple[int, int]]:
    """The least-squares fit that never falls, as a (sum, count) for each step whose quotient is the fitted value.

    Pools neighbouring steps while a later one has the lower mean; sums are
    whole numbers, so means are compared exactly.
    """
    pools: list[list[int]] = []
    for total, count in zip(sums, counts):
        pools.append([total, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] > pools[-1][0] * pools[-2][1]:
            total, count, steps = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + count, pools[-1][2] + steps]
    return [(total, count) for total, count, steps in pools for _ in range(steps)]


def _rising(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        steps = [(row, step) for row, found in enumerate(batch.column(1).to_pylist()) for step in zip(found, rising_fit([int(x["total"]) for x in found], [x["n"] for x in found]))]
        columns = [
            batch.column(0).take(pa.array([row for row, _ in steps], pa.int64())),
            pa.array([x["step"] for _, (x, _) in steps], pa.float64()),
            pa.array([x["n"] for _, (x, _) in steps], pa.int64()),
            pa.array([int(x["total"]) / x["n"] for _, (x, _) in steps], pa.float64()),
            pa.array([total / count for _, (_, (total, count)) in steps], pa.float64()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["group", "step", "n", "mean", "fitted"])


def never_falling(df: DataFrame, group: str, step: str, value: str) -> DataFrame:
    """Per ``group`` and ``step``: ``records``, the mean of ``value`` and the best fit that never falls as ``step`` rises.

    ``value`` holds whole numbers.  Rows with a NULL ``value`` or ``step``, or a
    ``step`` that isn't a number, don't count; a NULL group is one of its own.
    Spark sums up the rows of each step; a task then fits one group after the
    other, so a group must have no more distinct steps than fit in memory.
    """
    used = df.where(F.col(value).isNotNull() & F.col(step).isNotNull() & ~F.isnan(step))
    steps = used.groupBy(F.col(group).alias("group"), F.col(step).cast("double").alias("step"))
    steps = steps.agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col(value)).alias("total"))
    groups = steps.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("step", "n", "total"))).alias("steps"))
    fitted = groups.mapInArrow(_rising, "group string, step double, n long, mean double, fitted double")
    return fitted.toDF(group, step, "records", "mean", "fitted")


def cheapest_cuts(counts: list[int], sums: list[int], squares: list[int], penalty: float = 3.0) -> list[int]:
    """Where to cut a sequence of steps so that means stay constant between cuts; steps are numbered from 0.

    A cutting costs the squared distances from each stretch's mean, plus
    ``penalty * variance * ln(n)`` per cut.  Of equally cheap ones, the one with
    the fewest and then the earliest cuts is taken; fractions keep ties exact.
    """
    n, total, square = ([0] for _ in range(3))
    for upto, values in ((n, counts), (total, sums), (square, squares)):
        for x in values:
            upto.append(upto[-1] + x)

    def spread(i: int, j: int) -> Fraction:
        return square[j] - square[i] - Fraction((total[j] - total[i]) ** 2, n[j] - n[i])

    per_cut = Fraction(penalty) * spread(0, len(counts)) / n[-1] * Fraction(math.log(n[-1]))
    best: list[tuple[Fraction, int, tuple[int, ...]]] = [(-per_cut, -1, ())]
    for end in range(1, len(counts) + 1):
        best.append(min((best[i][0] + per_cut + spread(i, end), best[i][1] + 1, best[i][2] + ((i,) if i else ())) for i in range(end)))
    return list(best[-1][2])


def _shifts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, steps in enumerate(batch.column(1).to_pylist()):
            counts, sums = [x["n"] for x in steps], [int(x["total"]) for x in steps]
            squares = [(int(x["high"]) << 64) + (int(x["cross"]) << 33) + int(x["low"]) for x in steps]
            cuts = cheapest_cuts(counts, sums, squares)
            borders = [0, *cuts, len(steps)]
            means = [sum(sums[i:j]) / sum(counts[i:j]) for i, j in zip(borders, borders[1:])]
            found += [(row, steps[cut]["step"], *around) for cut, around in zip(cuts, zip(means, means[1:]))]
        rows, step, before, after = zip(*found) if found else ((), (), (), ())
        columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(step, pa.date32()), pa.array(before, pa.float64()), pa.array(after, pa.float64())]
        yield pa.RecordBatch.from_arrays(columns, names=["group", "step", "before", "after"])


def mean_shifts(df: DataFrame, group: str, step: Column, value: str) -> DataFrame:
    """Per ``group``: the dates at which the mean of ``value`` shifts for good, with the means around them.

    ``step`` is a date shared by many rows, such as their month; ``value`` holds
    whole numbers, of which NULLs don't count.  Returns the group, ``step``,
    ``before`` and ``after``; groups without a shift give no row.
    """
    # A value is high * 2**32 + low, so sums of squares stay within decimals whatever its size.
    high = F.shiftright(value, 32).cast("decimal(20,0)")
    low = F.col(value).bitwiseAND(F.lit(0xFFFFFFFF)).cast("decimal(20,0)")
    steps = df.where(F.col(value).isNotNull()).groupBy(F.col(group).alias("group"), step.alias("step")).agg(
        F.count(F.lit(1)).alias("n"),
        exact_sum(F.col(value)).alias("total"),
        F.sum(high * high).alias("high"),
        F.sum(high * low).alias("cross"),
        F.sum(low * low).alias("low"),
    )
    groups = steps.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("step", "n", "total", "high", "cross", "low"))).alias("steps"))
    return groups.mapInArrow(_shifts, "group string, step date, before double, after double").withColumnRenamed("group", group)
