"""How far the values of one source lie from those of all others."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paylens.operators.inequality import totals_before
from paylens.session import ensure_checkpoint_dir


def _whole(number: str) -> Column:
    return F.col(number).cast("decimal(19,0)")


def value_drift(df: DataFrame, source: str, numbers: Sequence[str], texts: Sequence[str]) -> DataFrame:
    """Per ``source`` and column: ``filled`` values and their ``drift`` from those of all other sources.

    Drift runs from 0 to 1.  For ``numbers`` it is the largest difference
    between the two shares of values up to a number (Kolmogorov-Smirnov), for
    ``texts`` half the summed difference of the shares of each value (total
    variation).  It is NULL if either side has no value; NULLs don't count.

    Lines are counted by source and value first.  A source is then compared at
    its own values only: the others' share grows between these, so the largest
    difference lies at or just before one, and values that it lacks add up to
    what its own leave over.
    """
    ensure_checkpoint_dir(df.sparkSession)

    def entry(name: str) -> Column:
        value, text = F.col(name), name in texts
        # Whole numbers beyond a double's precision are told apart by the second field.
        parts = (F.lit(0.0), F.lit(0), value) if text else (value.cast("double"), value.cast("long"), F.lit(""))
        place = F.struct(F.lit(name).alias("of"), *(part.alias(field) for part, field in zip(parts, ("number", "whole", "text"))))
        return F.struct(F.lit(name).alias("column_name"), F.lit(text).alias("is_text"), F.when(value.isNotNull(), place).alias("place"))

    entries = df.select(source, F.inline(F.array(*map(entry, [*numbers, *texts]))))
    cells = entries.groupBy(source, "column_name", "is_text", "place").agg(F.count("place").alias("n")).checkpoint()

    values = cells.where("place IS NOT NULL").groupBy("place").agg(F.sum("n").alias("all_n"))
    placed = totals_before(values, "place", {"before": F.col("all_n")})
    columns = placed.groupBy(F.col("place.of").alias("column_name")).agg(F.sum("all_n").alias("all"), F.min("before").alias("start"))

    own = Window.partitionBy(source, "column_name")
    upto = own.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    met = cells.join(placed, "place", "left").join(columns, "column_name", "left")
    met = met.withColumns({"size": F.sum("n").over(own), "upto": F.sum("n").over(upto), "all_upto": F.expr("before - start + all_n")})
    size, everything = _whole("size"), _whole("all")

    def apart(part: Column, of_all: Column) -> Column:
        """Difference of the shares of the source and of the others, times the sizes of both."""
        return F.abs(part * everything - of_all * size)

    steps = F.greatest(apart(_whole("upto"), _whole("all_upto")), apart(_whole("upto") - _whole("n"), _whole("all_upto") - _whole("all_n")))
    sums = met.groupBy(source, "column_name", "is_text", "size", "all").agg(
        F.max(steps).alias("largest"), F.sum(apart(_whole("n"), _whole("all_n"))).alias("summed"), F.sum("all_n").alias("shared")
    )
    halved = (F.col("summed") + size * (everything - _whole("shared"))).cast("double") / 2
    distance = F.when(F.col("is_text"), halved).otherwise(F.col("largest").cast("double"))
    return sums.select(source, "column_name", F.col("size").alias("filled"), F.try_divide(distance, (size * (everything - size)).cast("double")).alias("drift"))
