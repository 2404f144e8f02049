"""Shared inputs of the report queries and pieces of their reference SQL."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from paylens.operators.cleaning import clean_records
from paylens.sources.snapshot import read_snapshot
from paylens.sources.tables import read_pay_records, read_table, table_path

# Path of the stored snapshot that analyses read instead of cleaning the raw records.
_SNAPSHOT: ContextVar[str | None] = ContextVar("snapshot", default=None)


@contextmanager
def from_snapshot(path: str) -> Iterator[None]:
    """Within this context, :func:`cleaned` reads the stored snapshot at ``path``."""
    token = _SNAPSHOT.set(path)
    try:
        yield
    finally:
        _SNAPSHOT.reset(token)


def raw_records(spark: SparkSession, folder: str) -> DataFrame:
    """The pay records as imported, before cleaning."""
    return read_pay_records(spark, table_path(folder, "pay_records"))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records every analysis reads.

    Cleaning is one filter and one projection, fused into the scan's codegen
    stage, so analyses clean on the fly; :func:`paylens.plans.ingest.clean_snapshot`
    stores the same rows, and jobs with many analyses read those inside
    :func:`from_snapshot`.
    """
    stored = _SNAPSHOT.get()
    if stored:
        return read_snapshot(spark, stored)
    return clean_records(raw_records(spark, folder))


def spec_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, table_path(folder, name))


# DuckDB: the cleaned records as a CTE over the view pay_records.
CLEANED_CTE = """cleaned AS (
    SELECT age, gender,
           CASE WHEN suffix(education_level, ' Degree')
                THEN replace(education_level, ' Degree', '')
                ELSE education_level END AS education_level,
           job_title, years_of_experience, salary
    FROM pay_records
    WHERE education_level IS DISTINCT FROM ''
)"""


def sql_round(num: str, den: str, places: int) -> str:
    """DuckDB: ``num / den`` rounded half away from zero, exactly, as DOUBLE."""
    unit = 10**places
    return (
        f"(CAST(sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * ((2 * abs(({num})::HUGEINT) * {unit} + abs(({den})::HUGEINT))"
        f" // (2 * nullif(abs(({den})::HUGEINT), 0))) AS DOUBLE) / {unit})"
    )


def sql_round_int(num: str, den: str, places: int) -> str:
    """DuckDB: the same rounding, as the whole number ``round(num/den) * 10^places``."""
    unit = 10**places
    return (
        f"(sign(({num})::HUGEINT) * sign(({den})::HUGEINT) * ((2 * abs(({num})::HUGEINT) * {unit} + abs(({den})::HUGEINT))"
        f" // (2 * nullif(abs(({den})::HUGEINT), 0))))"
    )


def sql_mean(col: str, places: int) -> str:
    return sql_round(f"sum({col})", f"count({col})", places)


def sql_mean_int(col: str, places: int) -> str:
    return sql_round_int(f"sum({col})", f"count({col})", places)


def sql_band(col: str, bands) -> str:
    """DuckDB CASE expression giving a band label, NULL outside every band."""
    parts = []
    for b in bands:
        cond = f"{col} >= {b.low}" + (f" AND {col} <= {b.high}" if b.high is not None else "")
        parts.append(f"WHEN {cond} THEN '{b.label}'")
    return "CASE " + " ".join(parts) + " END"


def sql_band_code(col: str, bands) -> str:
    parts = []
    for b in bands:
        cond = f"{col} >= {b.low}" + (f" AND {col} <= {b.high}" if b.high is not None else "")
        parts.append(f"WHEN {cond} THEN {b.code}")
    return "CAST(CASE " + " ".join(parts) + " END AS BIGINT)"
