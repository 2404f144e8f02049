"""Prediction ranges, private means, record keys and delivery gaps: laws, plain versions and small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
from datetime import datetime, timedelta

import duckdb
import pytest
from pyspark.sql import functions as F

from paylens.operators.intervals import prediction_intervals
from paylens.operators.keys import minimal_keys
from paylens.operators.models import adjusted_gap
from paylens.operators.privacy import private_means
from paylens.plans import ingest, streams
from paylens.schema import EXPORT_LINE_SCHEMA, PAY_RECORD_SCHEMA
from paylens.streaming import gaps


@pytest.mark.parametrize("salaries", [[], [None, None], [50_000], [50_000, None], list(range(10_000, 10_040))])
def test_ranges_of_tiny_tables_with_empty_columns(spark, salaries):
    df = spark.createDataFrame([(None, None, None, None, None, x) for x in salaries], PAY_RECORD_SCHEMA)
    rows = prediction_intervals(df).collect()
    assert len(rows) == len(salaries)
    for r in rows:
        assert (r["low"] is None) if not any(salaries) else r["low"] <= r["predicted"] <= r["high"]


def test_adjusted_gap_takes_any_salary(spark):
    rows = [("Female", 3 * 10**18)] * 4 + [("Male", 10**18), ("Male", 2 * 10**18), ("Female", 1)]
    out = adjusted_gap(spark.createDataFrame(rows, "gender string, salary long"), [F.lit("one cell")]).first()
    assert out["adjusted_gap"] == out["raw_gap"] == pytest.approx(0.9e18) and out["std_error"] > 0


def test_private_means_are_close_and_hide_small_groups(spark):
    sizes = {f"large {i}": 100 + 30 * i for i in range(40)} | {f"small {i}": 1 + i % 4 for i in range(400)}
    rows = [(name, (i * 7919) % 400_000 - 20_000) for name, n in sizes.items() for i in range(n)] + [(None, 5), ("large 0", None)] * 500
    means = private_means(spark.createDataFrame(rows, "title string, pay long"), "title", "pay", 0, 300_000)
    found = {r["title"]: r for r in means.collect()}
    assert found.keys() == {name for name in sizes if name.startswith("large")}
    for name, row in found.items():
        pay = [min(max(x, 0), 300_000) for title, x in rows if title == name and x is not None]
        assert abs(row["records"] - len(pay)) <= 50 and abs(row["mean"] - sum(pay) / len(pay)) <= 8_000_000 / len(pay)
    again = private_means(spark.createDataFrame(rows, "title string, pay long"), "title", "pay", 0, 300_000)
    assert {r["title"]: r["records"] for r in again.collect()} != {name: r["records"] for name, r in found.items()}
    assert [tuple(r) for r in means.collect()] == [tuple(found[r["title"]]) for r in means.collect()]


def plain_keys(rows: list[tuple], names: list[str]) -> set[tuple]:
    distinct, keys = set(rows), []
    for size in range(1, len(names) + 1):
        for columns in itertools.combinations(range(len(names)), size):
            if distinct and not any(set(key) <= set(columns) for key in keys) and len({tuple(r[i] for i in columns) for r in distinct}) == len(distinct):
                keys.append(columns)
    return {tuple(names[i] for i in key) for key in keys}


def test_minimal_keys_match_all_column_sets(spark):
    rng = random.Random(6)
    for values in (2, 3, 12, 60):
        rows = [tuple(rng.choice([None, *range(values)]) for _ in range(4)) for _ in range(50)] * 2
        found = minimal_keys(spark.createDataFrame(rows, "a int, b int, c int, d int"))
        assert found[:2] == (100, len(set(rows))) and set(found[2]) == plain_keys(rows, ["a", "b", "c", "d"])
    assert minimal_keys(spark.createDataFrame([], "a int, b int")) == (0, 0, [])


@pytest.mark.parametrize("which", ["sf_small", "odd"])
def test_record_keys_of_the_tables(spark, request, which):
    folder, want = request.getfixturevalue(which), set()
    for name in ("pay_records", "pay_export_lines", "cohort_specs", "band_specs"):
        table = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
        rows = table.fetchall()
        want |= {(name, ",".join(key), len(key), len(rows) - len(set(rows))) for key in plain_keys(rows, table.columns)}
    assert set(map(tuple, ingest.minimal_record_keys(spark, folder).collect())) == want


def _land(spark, folder: str, name: str, times: list[datetime]) -> None:
    lines = [(i, f"{name}.csv", 1, at, at, "Age") for i, at in enumerate(times)]
    spark.createDataFrame(lines, EXPORT_LINE_SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def test_late_files_close_reported_gaps(spark, tmp_path):
    start = datetime(2025, 3, 1, 23, 30)
    landing, root = str(tmp_path / "landing"), str(tmp_path / "stream")

    def known():
        gaps.delivery_day_stream(spark, landing, root)
        return sorted((r["gap_start"], r["gap_end"], r["hours"]) for r in gaps.delivery_gaps(spark, root).collect())

    _land(spark, landing, "first", [start, start + timedelta(hours=24), start + timedelta(days=6)])
    first, last = start + timedelta(hours=24), start + timedelta(days=6)
    assert known() == [(first, last, 120.0)]
    assert known() == [(first, last, 120.0)]
    middle = start + timedelta(days=3)
    _land(spark, landing, "late", [middle])
    assert known() == [(first, middle, 48.0), (middle, last, 72.0)]
    _land(spark, landing, "later", [first + timedelta(days=i, seconds=-1) for i in range(1, 6)])
    assert known() == []


def test_streams_read_folders_of_parts_and_no_siblings(spark, sf_small, tmp_path):
    lines = spark.read.parquet(f"{sf_small}/pay_export_lines.parquet")
    lines.repartition(3).write.parquet(str(tmp_path / "pay_export_lines.parquet"))
    lines.withColumn("exported_at", F.col("exported_at") + F.expr("INTERVAL 500 DAYS")).write.parquet(str(tmp_path / "pay_export_lines.parquet_old"))
    rows = lambda folder: sorted(map(tuple, streams.stream_delivery_gaps(spark, str(folder)).collect()))
    assert rows(tmp_path) == rows(sf_small)
