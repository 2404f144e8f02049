"""Cleaning: header normalisation, label audit, blank removal and label standardisation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.text import header_to_name


def normalized_names(headers: Sequence[str]) -> list[str]:
    """Clean names for a list of export headers; fails if two collide."""
    names = [header_to_name(h) for h in headers]
    seen: dict[str, str] = {}
    for raw, name in zip(headers, names):
        if name in seen:
            raise ValueError(f"headers {seen[name]!r} and {raw!r} both map to {name!r}")
        seen[name] = raw
    return names


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake case, dropping a leading byte-order mark."""
    return df.toDF(*normalized_names(df.columns))


def value_counts(df: DataFrame, col: str, alias: str = "cnt") -> DataFrame:
    """Rows per distinct value of ``col``; NULL forms a row that counts 0.

    ``count(col)`` rather than ``count(*)``: only non-NULL values are counted.
    """
    return df.groupBy(col).agg(F.count(F.col(col)).alias(alias))


def drop_blank(df: DataFrame, col: str) -> DataFrame:
    """Remove rows whose ``col`` is exactly the empty string; NULL and ``' '`` stay."""
    return df.where(~F.col(col).eqNullSafe(F.lit("")))


def without_suffix_token(c: Column, token: str) -> Column:
    """``c`` with every occurrence of ``token`` removed when it ends with ``token``."""
    return F.when(c.endswith(F.lit(token)), F.replace(c, F.lit(token), F.lit(""))).otherwise(c)


def strip_suffix_token(df: DataFrame, col: str, token: str) -> DataFrame:
    """In values that end with ``token``, remove every occurrence of it."""
    return df.withColumn(col, without_suffix_token(F.col(col), token))


def clean_records(df: DataFrame) -> DataFrame:
    """The cleaned pay records: blank education labels dropped, ' Degree' stripped.

    Nothing is de-duplicated, trimmed or case-folded, and NULLs stay.
    """
    return strip_suffix_token(drop_blank(df, "education_level"), "education_level", " Degree")
