"""Month and band comparisons, checked against plain-Python versions with exact fractions."""

from __future__ import annotations

import math
import os
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import duckdb
import pytest

from paylens.functions.bands import EXPERIENCE_BANDS
from paylens.plans import breakdowns, comparisons, ingest
from tests import export_reference
from tests.conftest import data_root
from tests.oracle import rows_equal, spark_rows
from tests.test_bruteforce import cleaned_rows


def experience(years, attribute="label"):
    for b in EXPERIENCE_BANDS:
        if years is not None and years >= b.low and (b.high is None or years <= b.high):
            return getattr(b, attribute)
    return None


def rounded(value: Fraction, places: int) -> Fraction:
    unit = 10**places
    return Fraction(math.floor(abs(value) * unit + Fraction(1, 2)), unit) * (-1 if value < 0 else 1)


def delivered(folder: str):
    """(month, gender, title, years, salary) of each accepted and cleaned export line with a salary."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(folder, "pay_export_lines.parquet")
    for no, line, year, month in con.execute(
        f"SELECT line_no, line, year(exported_at), month(exported_at) FROM read_parquet('{path}')"
    ).fetchall():
        if no > 1:
            ok, values = export_reference.parse(line)
            if ok and values[2] != "" and values[5] is not None:
                yield date(year, month, 1), values[1], values[3], values[4], values[5]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_pay_index_matches_exact_fractions(spark, which):
    folder = os.path.join(data_root(), which)
    months = defaultdict(lambda: defaultdict(list))
    for month, _, title, years, salary in delivered(folder):
        months[month][title, experience(years)].append(salary)
    want, index, before = [], Fraction(100), None
    for month, jobs in sorted(months.items()):
        if before is not None:
            both = jobs.keys() & before.keys()
            base = sum(sum(before[j]) for j in both)
            now = sum(len(before[j]) * Fraction(sum(jobs[j]), len(jobs[j])) for j in both)
            index = index * now / base if index is not None and base else None
        pay = [s for v in jobs.values() for s in v]
        want.append((month, len(pay), float(rounded(Fraction(sum(pay), len(pay)), 2)), None if index is None else float(index)))
        before = jobs
    assert len(want) > 1
    assert rows_equal(spark_rows(comparisons.constant_mix_pay_index(spark, folder)), want) is None


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_title_gap_trend_matches_exact_fractions(spark, request, which):
    folder = request.getfixturevalue(which)
    pay = defaultdict(lambda: {"Male": [], "Female": []})
    for month, gender, title, _, salary in delivered(folder):
        if gender in ("Male", "Female"):
            pay[title, month][gender].append(salary)
    want, last = [], {}
    for (title, month), by in sorted(pay.items()):
        if by["Male"] and by["Female"]:
            m, f = (rounded(Fraction(sum(by[g]), len(by[g])), 4) for g in ("Male", "Female"))
            gap = abs(m - f)
            change = float(gap - last[title]) if title in last else None
            higher = "Male" if m > f else "Female" if f > m else "Equal"
            want.append((title, month, len(by["Male"]), len(by["Female"]), float(gap), higher, change))
            last[title] = gap
    assert want
    assert rows_equal(spark_rows(ingest.title_gap_trend_by_export_month(spark, folder)), want) is None


def test_band_mobility_matches_plain_counting(spark, sf_small):
    path = os.path.join(sf_small, "band_specs.parquet")
    bands = duckdb.sql(f"SELECT ordinal, low, high FROM read_parquet('{path}') WHERE band_set = 'salary'").fetchall()
    cells = defaultdict(Counter)
    for _, _, _, title, years, salary in cleaned_rows(sf_small):
        code = experience(years, "code")
        held = [o for o, low, high in bands if salary is not None and salary >= low and (high is None or salary <= high)]
        if code is not None and held:
            cells[title, code][min(held)] += 1
    want, typical = [], {}
    for (title, code), counts in sorted(cells.items(), key=lambda c: (c[0][0] or "", c[0][0] is None, c[0][1])):
        n, before = sum(counts.values()), typical.get(title)
        share = None if before is None else sum(c for o, c in counts.items() if o > before) / n
        want.append((title, code, n, before, share))
        typical[title] = min(o for o in counts if 2 * sum(c for p, c in counts.items() if p <= o) >= n)
    assert rows_equal(spark_rows(breakdowns.salary_band_mobility(spark, sf_small)), want) is None
