"""Reports kept current while pay records stream in.

Each job is a stateful streaming aggregation: Spark keeps one running row
per key in its state store and, in update mode, emits the keys a batch
changed.  Those rows are appended to a changelog, one partition per batch
id; the current report takes the latest row of each key and applies the
report's final step (rounding, gap, growth or top ten) to that small table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.exact import exact_sum
from paylens.functions.bands import AGE_BANDS, EXPERIENCE_BANDS, band_code, band_label
from paylens.operators.cleaning import clean_records
from paylens.streaming.sources import pay_record_stream, read_batches, run_until_caught_up, write_base, write_batch


def running_totals(
    spark: SparkSession,
    folder: str,
    root: str,
    keys: Sequence[Column],
    file_glob: str | None = None,
    max_files: int | None = None,
) -> None:
    """Keep records, salaried and salary total per key over cleaned streaming records."""
    rows = clean_records(pay_record_stream(spark, folder, file_glob, max_files))
    totals = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.col("salary")).alias("salaried"),
        exact_sum(F.col("salary")).alias("total"),
    )
    query = (
        totals.writeStream.outputMode("update")
        .foreachBatch(lambda batch, batch_id: write_batch(batch, f"{root}/changelog", batch_id))
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    run_until_caught_up(query)


def current_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The latest running totals of each key from the changelog."""
    log = read_batches(spark, f"{root}/changelog")
    latest = F.max_by(F.struct("records", "salaried", "total"), F.col("batch")).alias("t")
    return log.groupBy(*keys).agg(latest).select(*keys, "t.records", "t.salaried", "t.total")


def age_band_key() -> Column:
    return band_label(F.col("age"), AGE_BANDS).alias("age_groups")


def experience_code_key() -> Column:
    return band_code(F.col("years_of_experience"), EXPERIENCE_BANDS).alias("max_years")


def compact_totals(spark: SparkSession, root: str, keys: Sequence[str]) -> None:
    """Fold the changelog into one row per key, so reads stop growing with batches.

    The latest totals become the base of the changelog at its last batch;
    later batches of the same stream append after it.  Run while the stream
    is stopped.
    """
    log = read_batches(spark, f"{root}/changelog")
    last = log.agg(F.max("batch")).first()[0]
    if last is None:
        return
    write_base(current_totals(spark, root, keys), f"{root}/changelog", int(last))
