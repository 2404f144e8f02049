"""Comparing and releasing records by the group of people who share their attributes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paylens.operators.quantiles import exact_quantiles
from paylens.session import ensure_checkpoint_dir

# Rows of a table that every task of a join may hold: with a few short columns, an estimated 200 MB an executor.
MOST_SENT = 1_000_000


def lookup(df: DataFrame, table: DataFrame, keys: Sequence[str], nulls_match: bool = True) -> DataFrame:
    """``df`` with the other columns of ``table``, which has one row per ``keys``; NULL where there is none."""
    table = table.withColumnsRenamed({k: f"_{k}" for k in keys})
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) if nulls_match else F.col(k) == F.col(f"_{k}") for k in keys]
    return df.join(table, reduce(and_, same), "left").drop(*[f"_{k}" for k in keys])


def lookup_counted(df: DataFrame, table: DataFrame, keys: Sequence[str], nulls_match: bool = True, most: int = MOST_SENT) -> DataFrame:
    """As :func:`lookup`, for many rows and a stored ``table`` whose ``records`` tell how many rows have each key.

    A table of up to ``most`` rows goes to every task, so the rows of ``df`` stay
    where they are.  Of a larger one, only keys with at least one in ``most``
    records do, which can't be more than ``most`` either; the rows of all rarer
    keys are shuffled, and none of these fills a task.
    """
    size, total = table.agg(F.count(F.lit(1)), F.sum("records")).first()
    if size <= most:
        return lookup(df, F.broadcast(table), keys, nulls_match)
    common = F.col("records") * most >= total
    sent = F.broadcast(table.where(common).withColumnsRenamed({k: f"_{k}" for k in keys}))
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) if nulls_match else F.col(k) == F.col(f"_{k}") for k in keys])
    found = df.join(sent, same).drop(*[f"_{k}" for k in keys])
    return found.unionByName(lookup(df.join(sent, same, "left_anti"), table.where(~common), keys, nulls_match))


def peer_medians(df: DataFrame, value: str, peer_lists: Sequence[Sequence[str]], size: int) -> DataFrame:
    """Every row with the median of its peers: ``peer_columns``, ``peers`` and ``peer_median``.

    Peers share the columns of the first list that gives at least ``size`` rows
    with a value; lists in which the row has a NULL are skipped.  The first list
    must hold the columns of all others.  Rows are counted once per combination
    of the first list and value; all medians come from these counts.  Only groups
    of at least ``size`` are looked up, list by list, so the many rare
    combinations of a large table are never joined with its rows.
    """
    ensure_checkpoint_dir(df.sparkSession)
    counted = df.where(F.col(value).isNotNull()).groupBy(*peer_lists[0], value).agg(F.count(F.lit(1)).alias("records")).checkpoint()
    found = df
    for i, keys in enumerate(peer_lists):
        medians = exact_quantiles(counted, keys, value, [(f"_median{i}", 0.5)], copies="records").withColumnRenamed("salaried", "records")
        large = medians.where(F.col("records") >= size).withColumn(f"_peers{i}", F.col("records"))
        found = lookup_counted(found, large.checkpoint(), keys, nulls_match=False).drop("records")
    order = range(len(peer_lists))
    return found.select(
        *df.columns,
        F.coalesce(*[F.when(F.col(f"_peers{i}").isNotNull(), F.lit(len(peer_lists[i]))) for i in order]).alias("peer_columns"),
        F.coalesce(*[F.col(f"_peers{i}") for i in order]).cast("bigint").alias("peers"),
        F.coalesce(*[F.col(f"_median{i}") for i in order]).alias("peer_median"),
    )


def release_shared(df: DataFrame, profile: Sequence[str], hide: Sequence[str], size: int, mark: str = "*") -> DataFrame:
    """Rows whose ``profile`` at least ``size`` rows share, hiding columns of the others step by step.

    Each step replaces one more column of ``hide`` by ``mark`` in all rows not
    yet released and releases those that are now ``size`` or more alike; the
    rest is withheld.  Rows of one profile always go together, so the steps run
    over the counts of rare profiles, each on the sums of the step before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rare = df.groupBy(*profile).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < size).checkpoint()
    left, steps, keys = rare, rare.drop("n"), list(profile)
    for i, column in enumerate(hide, 1):
        keys.remove(column)
        groups = left.groupBy(*keys).agg(F.sum("n").alias("n"))
        released = groups.where(F.col("n") >= size).select(*keys, F.lit(i).alias(f"step{i}"))
        steps = lookup(steps, released, keys)
        left = groups.where(F.col("n") < size)
    withheld = len(hide) + 1
    first = F.coalesce(*[F.col(f"step{i}") for i in range(1, withheld)], F.lit(withheld))
    found = lookup(df, steps.select(*profile, first.alias("_hidden")), profile)
    found = found.withColumn("_hidden", F.coalesce("_hidden", F.lit(0))).where(F.col("_hidden") < withheld)
    masks = {c: F.when(F.col("_hidden") >= i, F.lit(mark)).otherwise(F.col(c)) for i, c in enumerate(hide, 1)}
    return found.withColumns(masks).drop("_hidden")
