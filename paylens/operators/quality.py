"""Data-quality reports: column profiles, repeated records and label variants."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.text import canonical_label, is_blank_text


def column_profile(
    spark: SparkSession, df: DataFrame, columns: Sequence[str], text_columns: Sequence[str]
) -> DataFrame:
    """Per column: rows, NULLs, blank texts (NULL for numbers) and distinct non-NULL values.

    The columns are stacked into (column, value) pairs and counted per
    distinct pair, which combines map-side, then summed per column.  Whole
    numbers are compared as such, others as doubles.
    """
    whole = lambda c: isinstance(df.schema[c].dataType, T.IntegralType)
    entries = []
    for c in columns:
        text = c in text_columns
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                (F.col(c).cast("string") if text else F.lit(None).cast("string")).alias("s"),
                (F.col(c) if whole(c) else F.lit(None)).cast("bigint").alias("n"),
                (F.lit(None) if text or whole(c) else F.col(c)).cast("double").alias("d"),
            )
        )
    pairs = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    values = pairs.groupBy("column_name", "s", "n", "d").agg(F.count(F.lit(1)).alias("c"))
    missing = F.col("s").isNull() & F.col("n").isNull() & F.col("d").isNull()
    per_column = values.groupBy("column_name").agg(
        F.sum("c").alias("rows"),
        F.sum(F.when(missing, F.col("c"))).alias("nulls"),
        F.sum(F.when(is_blank_text(F.col("s")), F.col("c"))).alias("blanks"),
        F.count_if(~missing).alias("distinct_values"),
    )
    spec = spark.createDataFrame(
        [(c, c in text_columns) for c in columns],
        T.StructType([T.StructField("column_name", T.StringType()), T.StructField("is_text", T.BooleanType())]),
    )
    total = df.agg(F.count(F.lit(1))).scalar()
    return F.broadcast(spec).join(per_column, "column_name", "left").select(
        "column_name",
        F.coalesce(F.col("rows"), total).cast("bigint").alias("rows"),
        F.coalesce(F.col("nulls"), F.lit(0)).cast("bigint").alias("nulls"),
        F.when(F.col("is_text"), F.coalesce(F.col("blanks"), F.lit(0))).cast("bigint").alias("blanks"),
        F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint").alias("distinct_values"),
    )


def repeated_records(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct records occurring at least twice, with their number of copies.

    Grouping treats NULL as equal to NULL, as record identity requires.
    """
    return df.groupBy(*columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raw labels that share a canonical form (trimmed, lower-cased) with another.

    Labels are counted per (column, value) first; the variant test is a
    window over those counts grouped by canonical form.
    """
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("variant")) for c in columns])).alias("e")
    ).select("e.*")
    counts = stacked.where(F.col("variant").isNotNull()).groupBy("column_name", "variant").agg(
        F.count(F.lit(1)).alias("records")
    )
    counts = counts.withColumn("canonical", canonical_label(F.col("variant")))
    w = Window.partitionBy("column_name", "canonical")
    return (
        counts.withColumn("_n", F.count(F.lit(1)).over(w))
        .where(F.col("_n") >= 2)
        .select("column_name", "canonical", "variant", F.col("records").cast("bigint"))
    )
