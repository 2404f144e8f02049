"""Loading, cleaning and checking pay records: export ingest, quarantine and
delivery audit, header normalisation, cleaning steps, the stored snapshot and
data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.exact import exact_mean, money
from paylens.operators.cleaning import clean_records, drop_blank, strip_suffix_token, value_counts
from paylens.operators.keys import minimal_keys
from paylens.operators.quality import column_profile, label_variants, repeated_records
from paylens.plans.common import CLEANED_CTE, cleaned, raw_records
from paylens.schema import PAY_COLUMNS, TEXT_COLUMNS
from paylens.session import new_run_dir
from paylens.sources import exports
from paylens.sources.snapshot import read_snapshot, write_snapshot
from paylens.sources.tables import read_table, table_path
from paylens.streaming.exports import utc_date


def export_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, table_path(folder, "pay_export_lines"))


def normalize_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Each export file's six headers mapped to snake-case column names."""
    return exports.header_fields(export_lines(spark, folder))


NORMALIZE_COLUMNS_SQL = """
WITH h AS (
    SELECT export_file, regexp_replace(line, '\\r$', '') AS header FROM pay_export_lines WHERE line_no = 1
), f AS (
    SELECT export_file, unnest(generate_series(1, len(string_split(header, ',')))) AS position,
           unnest(string_split(header, ',')) AS raw_header
    FROM h
)
SELECT export_file, CAST(position AS INTEGER) AS position, raw_header,
       replace(lower(regexp_replace(raw_header, '^(﻿|ï»¿)', '')), ' ', '_') AS column_name
FROM f
"""


def education_label_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per raw education label before cleaning; the NULL label counts 0."""
    out = value_counts(raw_records(spark, folder), "education_level")
    return out.select("education_level", F.col("cnt").cast("bigint"))


EDUCATION_LABEL_AUDIT_SQL = """
SELECT education_level, count(education_level) AS cnt FROM pay_records GROUP BY education_level
"""


def drop_blank_education(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records without those whose education label is exactly ''."""
    return drop_blank(raw_records(spark, folder), "education_level")


DROP_BLANK_EDUCATION_SQL = """
SELECT * FROM pay_records WHERE education_level IS DISTINCT FROM ''
"""


def standardize_education(spark: SparkSession, folder: str) -> DataFrame:
    """The raw records with ' Degree' removed from labels that end with it."""
    return strip_suffix_token(raw_records(spark, folder), "education_level", " Degree")


STANDARDIZE_EDUCATION_SQL = """
SELECT age, gender,
       CASE WHEN suffix(education_level, ' Degree') THEN replace(education_level, ' Degree', '')
            ELSE education_level END AS education_level,
       job_title, years_of_experience, salary
FROM pay_records
"""


def write_clean_snapshot(spark: SparkSession, folder: str) -> str:
    """Clean the raw records and store them at a new location; returns its path."""
    path = new_run_dir(spark, "clean_snapshot")
    return write_snapshot(clean_records(raw_records(spark, folder)), path)


def clean_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records, stored as a new snapshot table and read back."""
    return read_snapshot(spark, write_clean_snapshot(spark, folder))


CLEAN_SNAPSHOT_SQL = f"""
WITH {CLEANED_CTE}
SELECT * FROM cleaned
"""


def snapshot_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The four columns a later analysis needs, read from a stored snapshot."""
    path = write_clean_snapshot(spark, folder)
    return read_table(spark, path, ["job_title", "education_level", "years_of_experience", "salary"])


SNAPSHOT_SCAN_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, education_level, years_of_experience, salary FROM cleaned
"""


def data_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw column: rows, NULLs, blank texts and distinct values."""
    return column_profile(spark, raw_records(spark, folder), PAY_COLUMNS, TEXT_COLUMNS)


def _profile_sql(col: str, text: bool) -> str:
    blanks = f"count(*) FILTER (WHERE regexp_matches({col}, '^\\s*$'))" if text else "CAST(NULL AS BIGINT)"
    return (
        f"SELECT '{col}' AS column_name, count(*) AS rows, count(*) - count({col}) AS nulls, "
        f"{blanks} AS blanks, count(DISTINCT {col}) AS distinct_values FROM pay_records"
    )


DATA_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(_profile_sql(c, c in TEXT_COLUMNS) for c in PAY_COLUMNS)


def duplicate_record_report(spark: SparkSession, folder: str) -> DataFrame:
    """Raw records that occur more than once, with their number of copies."""
    out = repeated_records(raw_records(spark, folder), PAY_COLUMNS)
    return out.withColumn("copies", F.col("copies").cast("bigint"))


DUPLICATE_RECORD_REPORT_SQL = f"""
SELECT {", ".join(PAY_COLUMNS)}, count(*) AS copies FROM pay_records GROUP BY ALL HAVING count(*) >= 2
"""


def label_variant_report(spark: SparkSession, folder: str) -> DataFrame:
    """Gender, education and title labels differing only in case or outer spaces."""
    return label_variants(cleaned(spark, folder), TEXT_COLUMNS)


def _variant_sql(col: str) -> str:
    return (
        f"SELECT '{col}' AS column_name, lower(regexp_replace({col}, '^\\s+|\\s+$', '', 'g')) AS canonical, "
        f"{col} AS variant, count(*) AS records FROM cleaned WHERE {col} IS NOT NULL GROUP BY {col}"
    )


LABEL_VARIANT_REPORT_SQL = f"""
WITH {CLEANED_CTE},
v AS ({" UNION ALL ".join(_variant_sql(c) for c in TEXT_COLUMNS)})
SELECT column_name, canonical, variant, records FROM v
QUALIFY count(*) OVER (PARTITION BY column_name, canonical) >= 2
"""


def _ingest(spark: SparkSession, folder: str) -> DataFrame:
    root = exports.ingest_exports(spark, export_lines(spark, folder), new_run_dir(spark, "ingest_exports"))
    return exports.read_committed(spark, root)


def ingest_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every export line into typed records, write them and read back the committed table."""
    return exports.records_of(_ingest(spark, folder))


def export_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The export lines the ingest rejects, as written to the quarantine table."""
    return exports.quarantine_of(_ingest(spark, folder)).select(*exports.QUARANTINE_COLUMNS)


def export_delivery_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: size, header form, accepted and rejected lines, and delay."""
    return exports.delivery_audit(export_lines(spark, folder))


def export_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Data lines that repeat the line before them in the same export file.

    A self-join on (file, line number) with the next line: the key is unique
    per line, so the join spreads evenly however large one file is.
    """
    lines = export_lines(spark, folder).select("line_id", "export_file", "line_no", "line")
    before = lines.select(
        F.col("export_file").alias("_file"), (F.col("line_no") + 1).alias("_next"), F.col("line").alias("_prev")
    ).where(F.col("_next") > 2)
    cond = (
        (lines["export_file"] == before["_file"])
        & (lines["line_no"] == before["_next"])
        & (lines["line"] == before["_prev"])
    )
    return lines.join(before, cond, "left_semi")


EXPORT_DUPLICATE_LINES_SQL = """
SELECT b.line_id, b.export_file, b.line_no, b.line
FROM pay_export_lines a JOIN pay_export_lines b
  ON b.export_file = a.export_file AND b.line_no = a.line_no + 1 AND b.line = a.line
WHERE a.line_no >= 2
"""


def unexpected_export_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files whose header is missing or names other columns, to check before their values are used."""
    return exports.unexpected_headers(export_lines(spark, folder))


def title_gap_trend_by_export_month(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and export month, the male-female gap of mean pay in the delivered records, and its change.

    Months without salaried records of both genders are left out.
    """
    lines = exports.classify_lines(export_lines(spark, folder)).where("accepted")
    month = F.trunc(utc_date(F.col("exported_at")), "month").alias("export_month")
    pay = lambda gender: F.when(F.col("gender") == gender, F.col("salary"))
    months = clean_records(lines).groupBy("job_title", month).agg(
        F.count(pay("Male")).alias("male_n"), F.count(pay("Female")).alias("female_n"), exact_mean(pay("Male"), 4).alias("m"), exact_mean(pay("Female"), 4).alias("f")
    )
    months = months.where("male_n > 0 AND female_n > 0").withColumn("gap", F.abs(F.col("m") - F.col("f")))
    before = F.lag("gap").over(Window.partitionBy("job_title").orderBy("export_month"))
    higher = F.when(F.col("m") > F.col("f"), "Male").when(F.col("f") > F.col("m"), "Female").otherwise("Equal")
    return months.select(
        "job_title", "export_month", "male_n", "female_n", money(F.col("gap")).alias("salary_disparity"), higher.alias("higher_salary_gender"), money(F.col("gap") - before).alias("change_from_previous")
    )


def minimal_record_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Per table, the smallest column sets that identify a record, and how many rows repeat another one."""
    found = []
    for name in ("pay_records", "pay_export_lines", "cohort_specs", "band_specs"):
        rows, records, keys = minimal_keys(read_table(spark, table_path(folder, name)))
        found += [(name, ",".join(key), len(key), rows - records) for key in keys]
    return spark.createDataFrame(found, "table_name string, key_columns string, key_size int, repeated_rows long")
