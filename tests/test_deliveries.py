"""Drift between deliveries, revisions by late files, repaired units and gap hotspots, against plain-Python versions."""

from __future__ import annotations

import itertools
import math
import os
import random
import statistics
from collections import Counter, defaultdict
from datetime import date
from fractions import Fraction

import duckdb
import pytest
from pyspark.sql import functions as F

from paylens.operators.drift import value_drift
from paylens.operators.repairs import in_expected_unit
from paylens.operators.segments import broadest, gap_segments
from paylens.plans import comparisons, deliveries
from paylens.schema import PAY_COLUMNS
from tests import export_reference
from tests.oracle import rows_equal, spark_rows
from tests.test_comparisons import rounded

FOLDERS = ["sf_small", "odd"]


def accepted_lines(folder: str):
    """(file, exported, received, values) of each accepted line."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    path = os.path.join(folder, "pay_export_lines.parquet")
    for file, exported, received, line in con.execute(f"SELECT export_file, exported_at, received_at, line FROM read_parquet('{path}') WHERE line_no > 1").fetchall():
        ok, values = export_reference.parse(line)
        if ok:
            yield file, exported, received, values


def plain_drift(own: list, others: list, text: bool) -> float | None:
    """Compare the shares at every value of either side."""
    if not own or not others:
        return None
    a, b = Counter(own), Counter(others)
    x = y = Fraction(0)
    largest = total = Fraction(0)
    for value in sorted(a.keys() | b.keys()):
        share, other = Fraction(a[value], len(own)), Fraction(b[value], len(others))
        x, y = x + share, y + other
        largest, total = max(largest, abs(x - y)), total + abs(share - other)
    return float(total / 2 if text else largest)


def plain_drifts(rows: list[tuple], names: list[str], texts: list[str]) -> list[tuple]:
    """``rows``: (source, values)."""
    found = []
    for source in {row[0] for row in rows}:
        for i, name in enumerate(names):
            own = [v[i] for s, v in rows if s == source and v[i] is not None]
            others = [v[i] for s, v in rows if s != source and v[i] is not None]
            found.append((source, name, len(own), plain_drift(own, others, name in texts)))
    return found


@pytest.mark.parametrize("which", FOLDERS)
def test_value_drift_matches_comparing_all_values(spark, request, which):
    folder = request.getfixturevalue(which)
    rows = [(file, values) for file, _, _, values in accepted_lines(folder)]
    want = plain_drifts(rows, list(PAY_COLUMNS), ["gender", "education_level", "job_title"])
    assert rows_equal(spark_rows(deliveries.export_value_drift(spark, folder)), want) is None


@pytest.mark.parametrize("sources", [0, 1, 2, 7])
def test_drift_of_small_sources(spark, sources):
    rng = random.Random(sources)
    # Large numbers that a double can't tell apart, empty text, NULLs and a source without any value.
    numbers, texts = [None, -5, 0, 3, 2**60, 2**60 + 1], [None, "", "a", "A", "a "]
    rows = [(f"s{rng.randrange(sources)}", (rng.choice(numbers), rng.choice(texts))) for _ in range(60 * min(sources, 1))]
    rows += [("empty", (None, None))] * (sources > 2)
    df = spark.createDataFrame([(s, *v) for s, v in rows], "source string, n long, t string")
    want = plain_drifts(rows, ["n", "t"], ["t"])
    assert rows_equal(spark_rows(value_drift(df, "source", ["n"], ["t"])), want) is None
    doubled = spark_rows(value_drift(df.union(df), "source", ["n"], ["t"]))
    assert rows_equal(doubled, [(s, c, 2 * n, d) for s, c, n, d in want]) is None


def month_of(moment) -> date:
    return date(moment.year, moment.month, 1)


def plain_revisions(lines: list[tuple]) -> list[tuple]:
    """``lines``: (export month, month of receipt, salary)."""
    latest = max(received for _, received, _ in lines)
    found = []
    for month in sorted({m for m, _, _ in lines}):
        as_of, before = month, None
        while as_of <= latest:
            known = [s for m, received, s in lines if m == month and received <= as_of]
            pay = [s for s in known if s is not None]
            mean = rounded(Fraction(sum(pay), len(pay)), 2) if pay else None
            change = float(mean - before) if mean is not None and before is not None else None
            found.append((month, as_of, len(known), None if mean is None else float(mean), change))
            before, as_of = mean, date(as_of.year + as_of.month // 12, as_of.month % 12 + 1, 1)
    return found


@pytest.mark.parametrize("which", FOLDERS)
def test_revisions_match_counting_again_for_every_month(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = [(month_of(exported), month_of(received), v[5]) for _, exported, received, v in accepted_lines(folder) if v[2] != ""]
    assert rows_equal(spark_rows(deliveries.monthly_pay_revisions(spark, folder)), plain_revisions(lines)) is None


def test_revisions_of_late_files(spark, tmp_path):
    # Made-up deliveries: one on time, two late ones (over a year's end), a month known only later, no salary at first.
    files = [("a", "2024-11-30 23:59:59", "2024-12-01 00:00:00", "100"), ("b", "2024-11-02 00:00:00", "2025-02-10 00:00:00", "201"), ("c", "2024-12-31 00:00:00", "2024-12-31 01:00:00", ""), ("d", "2024-12-01 00:00:00", "2025-01-01 00:00:00", "7")]
    rows = [(i, name, 2, exported, received, f"30,Male,PhD,Clerk,3,{pay}") for i, (name, exported, received, pay) in enumerate(files)]
    lines = spark.createDataFrame(rows, "line_id long, export_file string, line_no int, exported_at string, received_at string, line string")
    lines = lines.withColumns({c: F.col(c).cast("timestamp") for c in ("exported_at", "received_at")})
    lines.write.parquet(str(tmp_path / "pay_export_lines.parquet"))
    nov, dec, jan, feb = date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1), date(2025, 2, 1)
    want = [(nov, nov, 0, None, None), (nov, dec, 1, 100.0, None), (nov, jan, 1, 100.0, 0.0), (nov, feb, 2, 150.5, 50.5), (dec, dec, 1, None, None), (dec, jan, 2, 7.0, None), (dec, feb, 2, 7.0, 0.0)]
    assert rows_equal(spark_rows(deliveries.monthly_pay_revisions(spark, str(tmp_path))), want) is None


def test_salaries_return_to_the_expected_unit(spark):
    # Typed in thousands or cents, at the borders of a tenth and of ten times, halves to round, and values never shifted.
    cases = [(85, 90000.0, 85000), (8500000, 90000.0, 85000), (9000, 90000.0, 9000), (8999, 90000.0, 89990), (900000, 90000.0, 900000), (900001, 90000.0, 90000), (125, 1.5, 1), (1245, 12.0, 12), (1250, 12.5, 13)]
    cases += [(0, 90000.0, 0), (-5, 90000.0, -5), (5, 0.0, 5), (5, -1.0, 5), (5, None, 5), (None, 5.0, None), (1, 9e18, 10**19), (4 * 10**17, 9e18, 4 * 10**18)]
    df = spark.createDataFrame([(v, e) for v, e, _ in cases], "value long, expected double")
    found = [r[0] for r in df.select(in_expected_unit(F.col("value"), F.col("expected"))).collect()]
    assert found == [want if want is None or want < 2**63 else value for value, _, want in cases]


def test_repairs_are_logged_beside_the_records(spark, odd, tmp_path, monkeypatch):
    monkeypatch.setattr(comparisons, "new_run_dir", lambda *_: str(tmp_path / "run"))
    stored = comparisons.repaired_snapshot(spark, odd)
    changed = stored.where("salary != recorded_salary")
    log = spark.read.parquet(str(tmp_path / "run" / "changes"))
    assert log.columns == stored.columns and log.count() > 0
    assert log.exceptAll(changed).count() == changed.exceptAll(log).count() == 0


def plain_hotspots(people: list[tuple]) -> list[tuple]:
    """``people``: values, man, salary.  Tries every segment, then drops those below a broader one."""
    groups = defaultdict(lambda: ([], []))
    for values, man, salary in people:
        for fixed in itertools.product((False, True), repeat=len(values)):
            if all(v is not None for v, f in zip(values, fixed) if f):
                groups[tuple(v if f else None for v, f in zip(values, fixed))][not man].append(salary)
    hot = {}
    for key, (men, women) in groups.items():
        if min(len(men), len(women)) >= 5:
            m, f = Fraction(sum(men), len(men)), Fraction(sum(women), len(women))
            error = math.sqrt(statistics.variance(men) / len(men) + statistics.variance(women) / len(women))
            if abs(m - f) * 10 >= max(m, f) and float(abs(m - f)) > 4 * error:
                hot[key] = (len(men), len(women), float(m), float(f), m > f)
    below = lambda key, b: key != b and all(y is None or x == y for x, y in zip(key, b))
    return [(*key, *found) for key, found in hot.items() if not any(below(key, b) and other[4] == found[4] for b, other in hot.items())]


@pytest.mark.parametrize("seed", range(4))
def test_hotspots_match_trying_every_segment(spark, seed):
    rng = random.Random(seed)
    people = []
    for _ in range(600 if seed else 0):
        values, man = tuple(rng.choice([None, "", "x", "y"]) for _ in range(3)), rng.random() < 0.5
        # Made-up pay: one gender earns less in some groups, the other in groups within them.
        pay = 1000 - 100 * (values[0] == "x" and man) + 300 * (values[:2] == ("x", "y") and man) + 250 * (values[2] == "" and not man)
        people.append((values, man, pay + rng.choice([0, 0, seed * 20])))
    df = spark.createDataFrame([(*v, man, pay) for v, man, pay in people], "a string, b string, c string, man boolean, salary long")
    found = spark_rows(broadest(gap_segments(df, ["a", "b", "c"]), ["a", "b", "c"], "women_less"))
    want = plain_hotspots(people)
    assert bool(want) == bool(seed)
    assert rows_equal(found, want) is None


def test_promotion_steps_of_made_up_titles(spark, tmp_path):
    rows = [("Junior Clerk", 1.0, 100), ("Junior Clerk", 1.0, 300), ("Clerk", 2.0, 400), ("Clerk", 5.0, 10), ("Senior Clerk", 8.0, 900), ("junior Clerk", 1.0, 5), ("Junior ", None, 0), ("", None, 3), ("Senior Junior Clerk", 1.0, 7), ("Junior", 1.0, 8), (None, 1.0, 9), ("Clerk", 1.0, None)]
    records = [(30, "Male", "PhD", *row) for row in rows]
    schema = "age int, gender string, education_level string, job_title string, years_of_experience double, salary long"
    spark.createDataFrame(records, schema).write.parquet(str(tmp_path / "pay_records.parquet"))
    want = [("Clerk", "to_regular", 2, 2, 2.0), ("Clerk", "to_senior", 2, 1, None), ("", "to_regular", 1, 1, None)]
    assert rows_equal(spark_rows(comparisons.promotion_pay_steps(spark, str(tmp_path))), want) is None
