"""Queries without exact SQL, checked against plain-Python or numpy versions."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from paylens.operators.models import fit_salary_model
from paylens.plans import ingest, statistics
from tests import export_reference
from tests.oracle import rows_equal, spark_rows


def cleaned_rows(folder: str):
    sql = f"""
        SELECT age, gender,
               CASE WHEN suffix(education_level, ' Degree') THEN replace(education_level, ' Degree', '')
                    ELSE education_level END, job_title, years_of_experience, salary
        FROM read_parquet('{os.path.join(folder, "pay_records.parquet")}')
        WHERE education_level IS DISTINCT FROM ''"""
    return duckdb.sql(sql).fetchall()


def salaries_by_title(folder: str):
    by = defaultdict(list)
    for r in cleaned_rows(folder):
        if r[5] is not None:
            by[r[3]].append(r[5])
    return by


def trim(values, k=3):
    kept, rounds = list(values), 0
    while True:
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        nxt = [x for x in kept if abs(x - m) <= k * s]
        if len(nxt) == len(kept):
            return kept, rounds
        kept, rounds = nxt, rounds + 1


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_trimmed_means_match_plain_iteration(spark, request, which):
    folder = request.getfixturevalue(which)
    got = {r["job_title"]: r for r in statistics.salary_trimmed_mean_by_title(spark, folder).collect()}
    by = salaries_by_title(folder)
    assert set(got) == set(by)
    for title, values in by.items():
        kept, rounds = trim(values)
        r = got[title]
        assert (r["kept"], r["removed"], r["rounds"]) == (len(kept), len(values) - len(kept), rounds), title
        assert math.isclose(r["trimmed_mean"], sum(kept) / len(kept), rel_tol=1e-12)


def test_approx_quartiles_are_within_rank_error(spark, sf_small):
    by = salaries_by_title(sf_small)
    got = statistics.approx_salary_quantiles_by_title(spark, sf_small).collect()
    assert {r["job_title"] for r in got} == set(by)
    for r in got:
        xs = sorted(by[r["job_title"]])
        n = len(xs)
        assert r["salaried"] == n
        for name, q in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            target = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(xs) if x == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= 0.01 * n + 1e-9, (r["job_title"], name)


def test_approx_median_by_age_band_is_within_rank_error(spark, sf_small):
    got = statistics.approx_median_salary_by_age_band(spark, sf_small).collect()
    by = defaultdict(list)
    for age, *_, sal in cleaned_rows(sf_small):
        if sal is None:
            continue
        label = None
        if age is not None:
            if age >= 60:
                label = "60+"
            elif age >= 20:
                lo = 20 + 5 * ((age - 20) // 5)
                label = f"{lo}-{lo + 4}"
        by[label].append(sal)
    assert {r["age_groups"] for r in got} == set(by)
    for r in got:
        xs = sorted(by[r["age_groups"]])
        n = len(xs)
        positions = [i + 1 for i, x in enumerate(xs) if x == r["median_salary"]]
        assert positions and min(abs(p - math.ceil(n / 2)) for p in positions) <= 0.01 * n + 1e-9


def test_approx_distinct_titles_within_five_percent(spark, odd):
    exact = len({r[3] for r in cleaned_rows(odd) if r[3] is not None})
    est = statistics.approx_distinct_titles(spark, odd).collect()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters(spark, odd):
    rows = cleaned_rows(odd)
    n = len(rows)
    counts = Counter(r[3] for r in rows if r[3] is not None)
    got = {r["job_title"]: r["est_records"] for r in statistics.approx_title_heavy_hitters(spark, odd).collect()}
    assert {t for t, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[t] >= 0.009 * n and abs(c - counts[t]) <= 0.001 * n for t, c in got.items())


def _lines(folder):
    path = os.path.join(folder, "pay_export_lines.parquet")
    return duckdb.sql(f"SELECT line_id, export_file, line_no, line FROM read_parquet('{path}')").fetchall()


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_ingest_matches_plain_parser(spark, request, which):
    folder = request.getfixturevalue(which)
    records, rejected = export_reference.classify(_lines(folder))
    assert rows_equal(spark_rows(ingest.ingest_exports(spark, folder)), records) is None
    assert rows_equal(spark_rows(ingest.export_quarantine(spark, folder)), rejected) is None


def test_delivery_audit_adds_up(spark, odd):
    records, _ = export_reference.classify(_lines(odd))
    per_file = Counter(r[0] for r in records)
    lines = spark.read.parquet(f"{odd}/pay_export_lines.parquet").where("line_no = 1")
    heads = {r["export_file"]: (r["line"], r["exported_at"], r["received_at"]) for r in lines.collect()}
    for r in ingest.export_delivery_audit(spark, odd).collect():
        assert r["accepted"] == per_file[r["export_file"]]
        assert r["accepted"] + r["rejected"] == r["lines"] - 1
        first, exported, received = heads[r["export_file"]]
        form = "latin1_bom" if first.startswith("ï»¿") else "bom" if first.startswith("\ufeff") else "plain"
        assert r["header_form"] == form
        assert abs(r["delay_hours"] - (received - exported).total_seconds() / 3600) < 1e-9


def test_parser_edge_lines():
    parse = export_reference.parse
    assert parse('30,Male,PhD,"Lead, ""Ops""",5,100\r')[1] == (30, "Male", "PhD", 'Lead, "Ops"', 5.0, 100)
    assert parse("30,Male,PhD,Lead,,")[1] == (30, "Male", "PhD", "Lead", None, None)
    for bad in ("", "30,Male,PhD,Lead,5", "n/a,Male,PhD,Lead,5,1", "34.5,M,P,L,5,1", '30,M,P,L,5,"$85,000"'):
        assert parse(bad)[0] is False


def test_edge_lines_in_spark(spark):
    from paylens.sources.exports import classify_lines, unexpected_headers

    # Invented lines for the test: quoting, blank fields, malformed numbers and a trailing CR.
    lines = [
        (1, "f", 1, "ï»¿Age,Gender,Education Level,Job Title,Years of Experience,Salary"),
        (2, "f", 2, '30,Male,PhD,"Lead, ""Ops""",5,100\r'),
        (3, "f", 3, "30,Male,PhD,Lead,,"),
        (4, "f", 4, ""),
        (5, "f", 5, "30,Male,PhD,Lead,5"),
        (6, "f", 6, "thirty,Male,PhD,Lead,5,1"),
        (7, "f", 7, '30,M,P,L,5,"$85,000"'),
        (8, "f", 8, "99999999999,M,P,L,5,1"),
        (9, "f", 9, "30,M,P,L,5,1\r\r"),
        (10, "g", 1, "Age,Sex,Education Level,Job Title,Years of Experience,Salary"),
        (11, "g", 2, "30,Male,PhD,Lead,5,100"),
    ]
    df = spark.createDataFrame(lines, "line_id long, export_file string, line_no int, line string").selectExpr(
        "*", "timestamp'2025-01-01 00:00:00' AS exported_at", "timestamp'2025-01-01 01:00:00' AS received_at"
    )
    got = {r["line_id"]: r for r in classify_lines(df).collect()}
    assert [i for i in sorted(got) if got[i]["accepted"]] == [2, 3, 11]
    assert got[2]["job_title"] == 'Lead, "Ops"' and got[2]["salary"] == 100
    assert got[3]["years_of_experience"] is None and got[3]["salary"] is None
    assert got[11]["accepted"]
    assert [tuple(r) for r in unexpected_headers(df).collect()] == [("g", lines[9][3], 1)]


def band(y):
    """Experience band of a number of years, as its lower bound; None outside every band."""
    if y is None:
        return None
    edges = [(0, 3), (4, 6), (7, 9), (10, 12), (13, 15), (16, 18), (19, 21), (22, 24), (25, 27), (28, 30)]
    for lo, hi in edges:
        if lo <= y <= hi:
            return lo
    return 31 if y >= 31 else None


def test_salary_model_tells_thousands_of_titles_apart(spark):
    rng = random.Random(3)
    levels = [rng.randint(40, 160) * 1000 for _ in range(3000)]
    rows = [(30 + i % 20, "Male", "PhD", f"title {t}", i % 9, levels[t] + rng.randint(-500, 500)) for t in range(3000) for i in range(8)]
    table = spark.createDataFrame(rows, "age int, gender string, education_level string, job_title string, years_of_experience int, salary int")
    assert fit_salary_model(table)[1]["r2"] > 0.9


def test_outliers_match_plain_trimming(spark, odd):
    by = salaries_by_title(odd)
    want = Counter()
    for title, values in by.items():
        kept, _ = trim(values)
        m = sum(kept) / len(kept)
        s = math.sqrt(sum((x - m) ** 2 for x in kept) / len(kept))
        for x in values:
            if abs(x - m) > 3 * s + 1e-9 * max(1.0, s):
                want[(title, x)] += 1
    got = Counter((r["job_title"], r["salary"]) for r in statistics.pay_outlier_records(spark, odd).collect())
    assert got == want
