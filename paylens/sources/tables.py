"""Reading pay tables from Parquet."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from paylens.schema import PAY_RECORD_SCHEMA


def read_table(spark: SparkSession, path: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table, or only some of its columns (pruned at the scan)."""
    df = spark.read.parquet(path)
    return df.select(*columns) if columns else df


def read_pay_records(spark: SparkSession, path: str) -> DataFrame:
    """Read pay records with their declared schema (never inferred)."""
    return spark.read.schema(PAY_RECORD_SCHEMA).parquet(path)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` inside a folder of Parquet tables."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread rows over at least as many partitions as there are cores.

    For CPU-heavy stages (parsing, model fitting) over inputs that arrive in
    fewer partitions than cores, such as one small file.  Large inputs already
    have many more partitions than cores and pass through untouched, so no
    shuffle is added at scale.  Apply it to a scan, not to a plan with
    shuffles: counting partitions of such a plan makes adaptive execution run
    its earlier stages.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target)
    return df
