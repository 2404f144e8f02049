"""Streaming sources and the idempotent per-batch sink."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from paylens.schema import EXPORT_LINE_SCHEMA, PAY_RECORD_SCHEMA


def _file_stream(spark: SparkSession, schema, folder: str, file_glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def export_line_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Export lines landing as Parquet files in ``folder`` or its sub-folders, oldest file first.

    The file source takes files in modification-time order, which is the
    order in which deliveries land (``received_at``); a file is read whole
    within one micro-batch.
    """
    return _file_stream(spark, EXPORT_LINE_SCHEMA, folder, file_glob, max_files)


def pay_record_stream(
    spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Pay records landing as Parquet files in ``folder``."""
    return _file_stream(spark, PAY_RECORD_SCHEMA, folder, file_glob, max_files)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``table``, never replacing earlier output.

    Rows go to a fresh folder ``batch=<id>/attempt=<a>``; once written, a
    marker in ``_commits`` records the attempt.  A batch replayed after a
    restart writes a second attempt with the same rows, and readers take one
    committed attempt per batch (:func:`read_batches`), so output is neither
    repeated nor lost and nothing is deleted.
    """
    attempt = "a" + uuid.uuid4().hex
    df.write.parquet(f"{table}/batch={batch_id}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame([(1,)], "written int")
    marker.write.parquet(f"{table}/_commits/batch={batch_id}/attempt={attempt}")


def read_batches(spark: SparkSession, table: str) -> DataFrame:
    """The rows of ``table``: one committed attempt of every batch, with column ``batch``.

    Batches before the latest base marker (see :func:`write_base`) are
    summarised by the base batch and skipped.
    """
    commits = spark.read.parquet(f"{table}/_commits").groupBy("batch").agg(F.max("attempt").alias("attempt"))
    rows = spark.read.parquet(table)
    try:
        base = spark.read.parquet(f"{table}/_base").agg(F.max("batch")).scalar()
        commits = commits.where(F.col("batch") >= base)
        rows = rows.where(F.col("batch") >= base)
    except AnalysisException:
        pass
    return rows.join(F.broadcast(commits), ["batch", "attempt"], "left_semi").drop("attempt")


def write_base(df: DataFrame, table: str, batch_id: int) -> None:
    """Store ``df`` as the final attempt of batch ``batch_id`` and mark it as the base.

    Used to compact a table whose batches a reader folds together (such as
    a changelog): the folded rows replace batch ``batch_id`` and readers skip
    every earlier batch.  Run it while the stream is stopped.
    """
    attempt = "z" + uuid.uuid4().hex
    df.write.parquet(f"{table}/batch={batch_id}/attempt={attempt}")
    marker = df.sparkSession.createDataFrame([(1,)], "written int")
    marker.write.parquet(f"{table}/_commits/batch={batch_id}/attempt={attempt}")
    marker.write.parquet(f"{table}/_base/batch={batch_id}/at={uuid.uuid4().hex}")


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to process everything present, then check it."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
