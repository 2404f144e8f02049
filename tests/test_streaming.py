"""Streaming jobs: same final result as the batch queries, and restarts neither repeat nor lose rows."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from paylens.plans import ingest, reports, streams
from paylens.plans.common import raw_records
from paylens.streaming import aggregates, exports as sx
from paylens.streaming.sources import read_batches, write_batch
from paylens.functions.exact import half_away_ratio
from tests.oracle import rows_equal, spark_rows


def _land(df, folder, name):
    """Write one landing file (a folder of Parquet parts) into the landing folder."""
    df.coalesce(1).write.parquet(os.path.join(folder, name))
    path = os.path.join(folder, name)
    return [os.path.join(path, p) for p in os.listdir(path) if p.endswith(".parquet")]


def test_stream_ingest_equals_batch_ingest(spark, odd):
    got = spark_rows(streams.stream_ingest_exports(spark, odd))
    assert rows_equal(got, spark_rows(ingest.ingest_exports(spark, odd))) is None


def test_stream_reports_equal_batch_reports(spark, sf_small):
    age = streams.stream_salary_by_age_band(spark, sf_small).select("avg_sal", "age_groups")
    assert rows_equal(spark_rows(age), spark_rows(reports.salary_by_age_band(spark, sf_small))) is None
    gap = streams.stream_gender_gap_by_title(spark, sf_small)
    assert rows_equal(spark_rows(gap), spark_rows(reports.gender_gap_by_title(spark, sf_small))) is None
    growth = streams.stream_experience_growth(spark, sf_small)
    assert rows_equal(spark_rows(growth), spark_rows(reports.experience_growth(spark, sf_small))) is None
    top = streams.stream_top_titles_min_count(spark, sf_small)
    assert rows_equal(spark_rows(top), spark_rows(reports.top_titles_min_count(spark, sf_small)), ordered=True) is None


def test_ingest_restart_takes_only_new_files(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "pay_export_lines.parquet"))
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    first = lines.where(F.col("line_no") <= 500)
    second = lines.where(F.col("line_no") > 500)
    # Every landing file must hold a file's header for the header check; the
    # second delivery repeats line 1 of each file as its header.
    header = lines.where(F.col("line_no") == 1)
    _land(first, landing, "d1")
    sx.ingest_stream(spark, landing, root)
    after_first = sx.stream_records(spark, root).count()
    sx.ingest_stream(spark, landing, root)
    assert sx.stream_records(spark, root).count() == after_first
    _land(second.unionByName(header.withColumn("line_id", F.col("line_id") + 10**9)), landing, "d2")
    sx.ingest_stream(spark, landing, root)
    got = spark_rows(sx.stream_records(spark, root).select("export_file", "line_no"))
    want = spark_rows(ingest.ingest_exports(spark, sf_small).select("export_file", "line_no"))
    assert rows_equal(got, want) is None


def test_running_totals_survive_restart(spark, sf_small):
    rows = raw_records(spark, sf_small)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    keys = [aggregates.age_band_key()]
    _land(rows.where(F.col("age") < 40), landing, "a")
    aggregates.running_totals(spark, landing, root, keys)
    _land(rows.where((F.col("age") >= 40) | F.col("age").isNull()), landing, "b")
    aggregates.running_totals(spark, landing, root, keys)
    t = aggregates.current_totals(spark, root, ["age_groups"])
    got = t.select(half_away_ratio(F.col("total"), F.col("salaried"), 2).cast("double"), "age_groups")
    assert rows_equal(spark_rows(got), spark_rows(reports.salary_by_age_band(spark, sf_small))) is None


def test_daily_volume_and_label_audit(spark, sf_small):
    vol = streams.stream_daily_export_volume(spark, sf_small).collect()
    audit = ingest.export_delivery_audit(spark, sf_small).collect()
    assert sum(r["files"] for r in vol) == len(audit)
    assert sum(r["accepted"] for r in vol) == sum(r["accepted"] for r in audit)
    assert sum(r["rejected"] for r in vol) == sum(r["rejected"] for r in audit)
    assert sum(r["late_files"] for r in vol) == sum(1 for r in audit if r["delay_hours"] > 24)
    labels = {r["education_level"]: r["cnt"] for r in streams.stream_education_label_audit(spark, sf_small).collect()}
    records = ingest.ingest_exports(spark, sf_small).groupBy("education_level").count().collect()
    assert labels == {r[0]: r[1] for r in records}


def test_export_day_is_the_utc_date(spark):
    df = spark.createDataFrame([(1,)], "x int").selectExpr(
        "timestamp_seconds(1735689599) AS a", "timestamp_seconds(1735689600) AS b"
    )
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        row = df.select(sx.utc_date(F.col("a")).alias("a"), sx.utc_date(F.col("b")).alias("b")).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert (str(row["a"]), str(row["b"])) == ("2024-12-31", "2025-01-01")


def test_many_small_batches_give_the_same_totals(spark, sf_small):
    rows = raw_records(spark, sf_small)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    for i, cond in enumerate(["age < 30", "age >= 30 AND age < 45", "age >= 45 OR age IS NULL"]):
        _land(rows.where(cond), landing, f"part{i}")
    aggregates.running_totals(spark, landing, root, [F.col("job_title")], max_files=1)
    assert read_batches(spark, f"{root}/changelog").select("batch").distinct().count() == 3
    t = aggregates.current_totals(spark, root, ["job_title"])
    got = t.select(half_away_ratio(F.col("total"), F.col("salaried"), 2).cast("double"), "job_title")
    assert rows_equal(spark_rows(got), spark_rows(reports.salary_by_title(spark, sf_small))) is None


def test_replayed_batch_is_read_once(spark):
    root = tempfile.mkdtemp(prefix="batches-")
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    write_batch(rows, f"{root}/t", 0)
    write_batch(rows, f"{root}/t", 0)
    write_batch(rows.limit(1), f"{root}/t", 1)
    # A batch whose write finished but whose marker was never written stays unseen.
    rows.write.parquet(f"{root}/t/batch=2/attempt=alost")
    got = sorted(tuple(r) for r in read_batches(spark, f"{root}/t").select("batch", "k").collect())
    assert got == [(0, 1), (0, 2), (1, 1)]


def test_clean_stream_restart_matches_batch_cleaning(spark, sf_small):
    from paylens.operators.cleaning import clean_records

    lines = spark.read.parquet(os.path.join(sf_small, "pay_export_lines.parquet"))
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    header = lines.where(F.col("line_no") == 1)
    _land(lines.where(F.col("line_no") <= 600), landing, "d1")
    sx.ingest_stream(spark, landing, root, clean=True)
    _land(lines.where(F.col("line_no") > 600).unionByName(header.withColumn("line_id", F.col("line_id") + 10**9)), landing, "d2")
    sx.ingest_stream(spark, landing, root, clean=True)
    got = spark_rows(sx.stream_records(spark, root))
    want = spark_rows(clean_records(ingest.ingest_exports(spark, sf_small)))
    assert rows_equal(got, want) is None
    rejected = sx.stream_quarantine(spark, root).count()
    assert rejected == ingest.export_quarantine(spark, sf_small).count()


def test_compacted_changelog_gives_the_same_totals(spark, sf_small):
    rows = raw_records(spark, sf_small)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    keys = [F.col("job_title")]
    _land(rows.where("age < 35"), landing, "a")
    _land(rows.where("age >= 35 AND age < 45"), landing, "b")
    aggregates.running_totals(spark, landing, root, keys, max_files=1)
    aggregates.compact_totals(spark, root, ["job_title"])
    assert read_batches(spark, f"{root}/changelog").select("batch").distinct().count() == 1
    _land(rows.where("age >= 45 OR age IS NULL"), landing, "c")
    aggregates.running_totals(spark, landing, root, keys, max_files=1)
    t = aggregates.current_totals(spark, root, ["job_title"])
    got = t.select(half_away_ratio(F.col("total"), F.col("salaried"), 2).cast("double"), "job_title")
    assert rows_equal(spark_rows(got), spark_rows(reports.salary_by_title(spark, sf_small))) is None


def test_ingest_of_an_empty_landing_file_gives_no_rows(spark, sf_small):
    landing, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    lines = spark.read.parquet(os.path.join(sf_small, "pay_export_lines.parquet"))
    lines.limit(0).write.parquet(f"{landing}/none")
    sx.ingest_stream(spark, landing, root)
    assert sx.stream_records(spark, root).count() == 0
    assert sx.stream_quarantine(spark, root).count() == 0
