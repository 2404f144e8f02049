"""Streaming reports: each runs its stream over every file that has landed in
the table folder, then returns the report's current state.

Export lines stream from ``pay_export_lines.parquet`` and pay records from
``pay_records.parquet`` in the given folder, be it a file or a folder of part
files; further files landing there are taken by the next run of the same
checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.bands import AGE_BANDS
from paylens.functions.exact import half_away_ratio, money
from paylens.operators.gaps import gap_from_cells
from paylens.operators.progression import growth_from_totals
from paylens.plans import reports
from paylens.plans.common import CLEANED_CTE, sql_band, sql_mean
from paylens.session import new_run_dir
from paylens.streaming import aggregates as agg
from paylens.streaming import exports as sx
from paylens.streaming import gaps

EXPORT_FILES = "pay_export_lines"
RECORD_FILES = "pay_records"


def table_files(folder: str, name: str) -> str:
    """What a stream of a table reads: its one file, or all part files of its folder.

    Streams take a single file only by a pattern; this one fits that name alone.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def stream_ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines ingested as a restartable stream; the records it appended."""
    root = new_run_dir(spark, "stream_ingest_exports")
    sx.ingest_stream(spark, table_files(folder, EXPORT_FILES), root)
    return sx.stream_records(spark, root)


def stream_clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Export lines ingested and cleaned as a restartable stream; the snapshot rows it appended."""
    root = new_run_dir(spark, "stream_clean_snapshot")
    sx.ingest_stream(spark, table_files(folder, EXPORT_FILES), root, clean=True)
    return sx.stream_records(spark, root)


def stream_education_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of raw education labels of accepted export lines."""
    root = new_run_dir(spark, "stream_education_label_audit")
    sx.label_count_stream(spark, table_files(folder, EXPORT_FILES), root)
    return sx.label_counts(spark, root)


def stream_daily_export_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Files, accepted and rejected lines and late files per export day."""
    root = new_run_dir(spark, "stream_daily_export_volume")
    sx.daily_volume_stream(spark, table_files(folder, EXPORT_FILES), root)
    return sx.daily_volume(spark, root)


def stream_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of more than 24 hours without an export, as files land and late ones fill them."""
    root = new_run_dir(spark, "stream_delivery_gaps")
    gaps.delivery_day_stream(spark, table_files(folder, EXPORT_FILES), root)
    return gaps.delivery_gaps(spark, root)


def _totals(spark: SparkSession, folder: str, job: str, keys, names) -> DataFrame:
    root = new_run_dir(spark, job)
    agg.running_totals(spark, table_files(folder, RECORD_FILES), root, keys)
    return agg.current_totals(spark, root, names)


def stream_salary_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and size per age band, kept current over streaming records."""
    t = _totals(spark, folder, "stream_salary_by_age_band", [agg.age_band_key()], ["age_groups"])
    return t.select(
        "age_groups",
        F.col("records").cast("bigint"),
        money(half_away_ratio(F.col("total"), F.col("salaried"), 2)).alias("avg_sal"),
    )


def stream_title_means(spark: SparkSession, folder: str) -> DataFrame:
    """Size and mean salary per title, kept current over streaming records."""
    t = _totals(spark, folder, "stream_title_means", [F.col("job_title")], ["job_title"])
    return t.select(
        "job_title",
        F.col("records").cast("bigint"),
        F.col("salaried").cast("bigint"),
        money(half_away_ratio(F.col("total"), F.col("salaried"), 2)).alias("avg_sal"),
    )


def stream_gender_gap_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Per-title male-female gap over streaming records, for titles with exactly two genders."""
    cells = _totals(
        spark, folder, "stream_gender_gap_by_title", [F.col("job_title"), F.col("gender")], ["job_title", "gender"]
    )
    gaps = gap_from_cells(cells, ["job_title"]).where(F.col("n_categories") == 2)
    return gaps.select("job_title", money(F.col("salary_disparity")).alias("salary_disparity"), "higher_salary_gender")


def stream_experience_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Experience-band means and band-to-band growth over streaming records."""
    t = _totals(spark, folder, "stream_experience_growth", [agg.experience_code_key()], ["max_years"])
    out = growth_from_totals(t)
    return out.select("max_years", money(F.col("avg_sal")).alias("avg_sal"), "pct_change_from_previous")


def stream_top_titles_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-paid titles with at least five records, over streaming records."""
    t = _totals(spark, folder, "stream_top_titles_min_count", [F.col("job_title")], ["job_title"])
    ranked = (
        t.where(F.col("job_title").isNotNull() & (F.col("records") >= 5))
        .withColumn("avg_sal", half_away_ratio(F.col("total"), F.col("salaried"), 2))
        .orderBy(F.col("avg_sal").desc_nulls_last(), F.col("job_title").asc_nulls_first())
        .limit(10)
    )
    return ranked.select(money(F.col("avg_sal")).alias("avg_sal"), "job_title")


STREAM_SALARY_BY_AGE_BAND_SQL = f"""
WITH {CLEANED_CTE}
SELECT {sql_band("age", AGE_BANDS)} AS age_groups, count(*) AS records, {sql_mean("salary", 2)} AS avg_sal
FROM cleaned GROUP BY age_groups
"""

STREAM_TITLE_MEANS_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, count(*) AS records, count(salary) AS salaried, {sql_mean("salary", 2)} AS avg_sal
FROM cleaned GROUP BY job_title
"""

STREAM_GENDER_GAP_BY_TITLE_SQL = reports.GENDER_GAP_BY_TITLE_SQL
STREAM_EXPERIENCE_GROWTH_SQL = reports.EXPERIENCE_GROWTH_SQL
STREAM_TOP_TITLES_MIN_COUNT_SQL = reports.TOP_TITLES_MIN_COUNT_SQL

STREAM_DELIVERY_GAPS_SQL = """
WITH t AS (SELECT exported_at AS gap_end, lag(exported_at) OVER (ORDER BY exported_at) AS gap_start
           FROM (SELECT DISTINCT exported_at FROM pay_export_lines))
SELECT gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS hours
FROM t WHERE epoch_us(gap_end) - epoch_us(gap_start) > 86400000000
"""
