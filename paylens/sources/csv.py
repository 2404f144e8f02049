"""Headered CSV files of pay records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from paylens.operators.cleaning import normalized_names
from paylens.schema import PAY_COLUMNS, PAY_RECORD_SCHEMA, TEXT_COLUMNS

# RFC 4180 style: fields quoted with '"', a quote inside written as '""'.
CSV_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "encoding": "UTF-8", "multiLine": "true"}


def read_pay_csv(spark: SparkSession, path: str) -> DataFrame:
    """Load headered pay-record CSV with the explicit schema.

    The six names of the first header, normalised, must be the pay-record
    columns in order, and every other file must have the same header, or the
    load fails.  Fields may hold line breaks, so one task reads a whole file:
    deliver large loads as several files.  Data are parsed with the declared schema in
    FAILFAST mode, so a malformed number fails the load instead of turning
    into NULL.  Blank text fields come back as ``''``, as an import keeps them.
    """
    headers = spark.read.options(**CSV_OPTIONS).csv(path).columns
    names = normalized_names(headers)
    if tuple(names) != PAY_COLUMNS:
        raise ValueError(f"unexpected CSV header {headers!r}")
    df = (
        spark.read.options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .option("enforceSchema", "false")
        .schema(StructType([StructField(h, f.dataType) for h, f in zip(headers, PAY_RECORD_SCHEMA)]))
        .csv(path)
        .toDF(*PAY_COLUMNS)
    )
    return df.na.fill("", list(TEXT_COLUMNS))
