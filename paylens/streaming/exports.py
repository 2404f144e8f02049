"""Streaming ingest of export lines: records, cleaned snapshot, label counts and daily volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.csvline import parse_pay_line
from paylens.sources import exports
from paylens.sources.tables import spread
from paylens.streaming.sources import export_line_stream, read_batches, run_until_caught_up, write_batch


def ingest_stream(
    spark: SparkSession,
    folder: str,
    root: str,
    clean: bool = False,
    file_glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Ingest every export file that has landed in ``folder`` and stop.

    Lines are parsed once and appended to ``root/lines``, partitioned by
    ``status``: accepted records (cleaned when ``clean``, with blank-education
    records set aside as ``dropped``) and rejected lines, the quarantine.
    Progress lives in ``root/_checkpoint``: calling this again takes only files
    that landed since.  The file sink lists the files of finished batches, so
    readers see each line once, also after a failure.
    """
    lines = exports.classify_lines(export_line_stream(spark, folder, file_glob, max_files))
    query = (
        exports.status_rows(lines, clean=clean)
        .writeStream.format("parquet")
        .partitionBy("status")
        .option("path", f"{root}/lines")
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def _appended(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(exports.STORED_LINES).parquet(f"{root}/lines").drop("run")


def stream_records(spark: SparkSession, root: str) -> DataFrame:
    """All records an ingest stream has appended."""
    return exports.records_of(_appended(spark, root))


def stream_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All lines an ingest stream has quarantined."""
    return exports.quarantine_of(_appended(spark, root))


def label_count_stream(
    spark: SparkSession, folder: str, root: str, file_glob: str | None = None, max_files: int | None = None
) -> None:
    """Count raw education labels of accepted lines per micro-batch into ``root/partials``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = exports.accepted_records(exports.classify_lines(spread(batch)))
        partial = records.groupBy("education_level").agg(F.count(F.col("education_level")).alias("cnt"))
        write_batch(partial, f"{root}/partials", batch_id)

    query = (
        export_line_stream(spark, folder, file_glob, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def label_counts(spark: SparkSession, root: str) -> DataFrame:
    """Current label counts: the per-batch counts summed."""
    return (
        read_batches(spark, f"{root}/partials")
        .groupBy("education_level")
        .agg(F.sum("cnt").cast("bigint").alias("cnt"))
    )


def utc_date(ts: F.Column) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def daily_volume_stream(
    spark: SparkSession, folder: str, root: str, file_glob: str | None = None, max_files: int | None = None
) -> None:
    """Per batch, accepted and rejected lines of each export day and file, and whether it is late.

    Files are told apart by name, so one whose lines land in several Parquet
    files or batches counts once.  A file is late when it landed more than 24
    hours after export.  No watermark is used, so a late file is added to its
    own export day however late it lands.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        accepted, _, _ = parse_pay_line(F.col("line"))
        data = F.col("line_no") > 1
        late = F.col("received_at") > F.col("exported_at") + F.expr("INTERVAL 24 HOURS")
        partial = batch.groupBy(utc_date(F.col("exported_at")).alias("export_day"), "export_file").agg(
            F.count_if(data & accepted).alias("accepted"), F.count_if(data & ~accepted).alias("rejected"), F.max(late).alias("late")
        )
        write_batch(partial, f"{root}/partials", batch_id)

    query = (
        export_line_stream(spark, folder, file_glob, max_files)
        .writeStream.foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def daily_volume(spark: SparkSession, root: str) -> DataFrame:
    """Current daily volume: the per-batch counts summed per file, then per export day."""
    files = read_batches(spark, f"{root}/partials").groupBy("export_day", "export_file").agg(
        F.sum("accepted").alias("accepted"), F.sum("rejected").alias("rejected"), F.max("late").alias("late")
    )
    return files.groupBy("export_day").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("accepted").cast("bigint").alias("accepted"),
        F.sum("rejected").cast("bigint").alias("rejected"),
        F.count_if("late").alias("late_files"),
    )
