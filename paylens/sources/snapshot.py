"""The cleaned snapshot that analyses read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paylens.schema import PAY_RECORD_SCHEMA


def write_snapshot(df: DataFrame, path: str) -> str:
    """Store cleaned records as Parquet at a new location; refuses to overwrite."""
    df.write.mode("errorifexists").parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored snapshot with the pay-record schema."""
    return spark.read.schema(PAY_RECORD_SCHEMA).parquet(path)
