"""Parsing one CSV line into six typed pay-record fields, on the JVM.

A field is either quoted, ``"..."`` with ``""`` standing for one quote and
commas allowed inside, or unquoted with neither commas nor quotes.  Lines
without any quote, nearly all of them, are split on commas; lines with a
quote are matched against one regular expression whose possessive
quantifiers follow the CSV grammar without backtracking.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paylens.schema import PAY_COLUMNS

N_FIELDS = len(PAY_COLUMNS)
_FIELD = r'("(?:[^"]|"")*+"|[^,"]*+)'
LINE_PATTERN = "^" + ",".join([_FIELD] * N_FIELDS) + r"\z"
_INT = r"^-?[0-9]+\z"
_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"
_DIGITS = r"^[0-9]+\z"


def drop_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, r'(?s)^"(.*)"\z', "$1")
    return F.when(field.startswith(F.lit('"')), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def split_fields(line: Column) -> tuple[Column, list[Column]]:
    """``(well_formed, fields)``: whether the line has exactly six CSV fields,
    and the six unquoted field texts (meaningful only when well formed)."""
    quoted = F.instr(line, '"') > 0
    parts = F.split(line, ",", -1)
    well_formed = F.when(quoted, F.regexp_like(line, F.lit(LINE_PATTERN))).otherwise(F.size(parts) == N_FIELDS)
    fields = [
        F.when(quoted, _unquote(F.regexp_extract(line, LINE_PATTERN, i + 1))).otherwise(F.get(parts, i))
        for i in range(N_FIELDS)
    ]
    return well_formed, fields


def _number(text: Column, pattern: str, kind: str) -> tuple[Column, Column]:
    value = text.try_cast(kind)
    ok = (text == F.lit("")) | (F.regexp_like(text, F.lit(pattern)) & value.isNotNull())
    if kind == "double":
        ok = ok & ((text == F.lit("")) | (F.abs(value) < F.lit(float("inf"))))
    return ok, F.when(text != F.lit(""), value)


def parse_pay_line(line: Column) -> tuple[Column, Column, dict[str, Column]]:
    """Parse one data line: ``(accepted, reason, typed fields by column name)``.

    Blank numbers give NULL, blank text gives ``''``; text is kept exactly.
    ``reason`` names the first rule a rejected line breaks, else NULL.
    """
    body = drop_one_cr(line)
    well_formed, f = split_fields(body)
    age_ok, age = _number(f[0], _INT, "int")
    years_ok, years = _number(f[4], _DECIMAL, "double")
    salary_ok, salary = _number(f[5], _DIGITS, "bigint")
    reason = (
        F.when(~well_formed, F.lit("field count"))
        .when(~age_ok, F.lit("age"))
        .when(~years_ok, F.lit("years_of_experience"))
        .when(~salary_ok, F.lit("salary"))
    )
    values = {
        "age": age,
        "gender": f[1],
        "education_level": f[2],
        "job_title": f[3],
        "years_of_experience": years,
        "salary": salary,
    }
    return reason.isNull(), reason, values
