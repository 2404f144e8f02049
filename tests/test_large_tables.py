"""Reports over many records: rows stay where they are, and results equal those of the plain way."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paylens.operators import intervals, keys
from paylens.operators.intervals import prediction_intervals
from paylens.operators.models import fit_salary_model, predicted_salary
from paylens.operators.peers import lookup, lookup_counted, peer_medians
from paylens.plans.comparisons import one_spelling, pay_position_among_peers
from paylens.schema import PAY_RECORD_SCHEMA


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def records(spark):
    rng = random.Random(5)
    titles = ["Clerk"] * 20 + ["Cook"] * 10 + [f"Rare {i}" for i in range(30)] + [None]
    rows = [
        (rng.choice([None, 25, 40]), rng.choice(["Male", "Female", None]), rng.choice(["PhD", "Master's"]), rng.choice(titles), rng.choice([None, 1.0, 7.0]), rng.choice([None, 1, *range(50_000, 60_000, 500)]))
        for _ in range(3000)
    ]
    return spark.createDataFrame(rows, PAY_RECORD_SCHEMA).coalesce(8).checkpoint()


@pytest.mark.parametrize("nulls_match", [True, False])
def test_common_keys_are_sent_and_rare_ones_shuffled(records, nulls_match):
    table = records.groupBy("job_title").count().selectExpr("job_title", "count AS records", "count * 2 AS twice").where("job_title IS NULL OR job_title != 'Rare 3'").checkpoint()
    plain = Counter(map(tuple, lookup(records, table, ["job_title"], nulls_match).collect()))
    for most in (100_000, 10, 1):
        assert Counter(map(tuple, lookup_counted(records, table, ["job_title"], nulls_match, most).collect())) == plain


def test_salary_model_scores_records_in_place(records):
    model, metrics, prepared = fit_salary_model(records)
    plan = plan_of(prepared)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    both = model.transform(prepared).withColumn("own", predicted_salary(model)).select("prediction", "own").collect()
    assert len(both) == 3000 and all(row["own"] == pytest.approx(row["prediction"]) for row in both)
    assert metrics["rmse"] >= metrics["mae"] > 0


def test_ranges_are_added_in_place(records):
    plan = plan_of(prediction_intervals(records))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_many_titles_are_sent_in_one_pass(spark):
    many = spark.range(120_000).selectExpr("'Title ' || id AS job_title", "1L AS records", "id AS pay").checkpoint()
    found = lookup_counted(many.select("job_title"), many, ["job_title"])
    assert "Union" not in plan_of(found) and found.agg(F.sum("pay")).first()[0] == 120_000 * 119_999 // 2


def test_ranges_over_many_records_need_no_second_ranking(records, monkeypatch):
    exact = prediction_intervals(records).selectExpr("high - low").first()[0]
    monkeypatch.setattr(intervals, "ACCURACY", 50)
    found = prediction_intervals(records)
    assert found.selectExpr("high - low").first()[0] == pytest.approx(exact, rel=0.1)
    inside, n = found.where("part = 'test'").agg(F.count_if(F.expr("salary BETWEEN low AND high")), F.count("*")).first()
    assert abs(inside / n - 0.9) < 0.01 + 2 / n**0.5 + 1 / 50


def test_combinations_without_peers_are_not_looked_up(spark):
    rows = spark.range(1_100_000).selectExpr("IF(id < 10, 'Clerk', 'Title ' || id) AS job_title", "id % 3 AS band", "id AS salary").checkpoint()
    found = peer_medians(rows, "salary", [["job_title", "band"], ["job_title"]], 5)
    assert "Union" not in plan_of(found)
    assert [tuple(row)[3:] for row in found.where("peers > 0").collect()] == [(1, 10, 4.5)] * 10


def test_peer_medians_are_added_in_place(records):
    plan = plan_of(peer_medians(records, "salary", [["job_title", "education_level"], ["job_title"]], 5))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_labels_are_harmonized_in_place(records):
    mixed = records.withColumn("gender", F.when(F.col("age") == 25, F.upper("gender")).otherwise(F.col("gender")))
    found = one_spelling(mixed)
    plan = plan_of(found)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert {row["gender"] for row in found.select("gender").distinct().collect()} == {"Male", "Female", None}


def test_keys_that_few_rows_suggest_are_checked_on_all(spark, monkeypatch):
    monkeypatch.setattr(keys, "FIRST_ROWS", 20)
    rows = [(i, i // 2, i % 2, i % 7) for i in range(1000)] + [(5, 2, 1, 5)]
    assert keys.minimal_keys(spark.createDataFrame(rows, "a int, b int, c int, d int")) == (1001, 1000, [("a",), ("b", "c"), ("b", "d")])


def test_records_are_compared_with_peers_in_place(spark, sf_small):
    plan = plan_of(pay_position_among_peers(spark, sf_small))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
