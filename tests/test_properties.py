"""Properties that hold whatever the data: partitioning, totals, and plans that stay on the JVM."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from paylens.plans import breakdowns, reports, statistics
from paylens.plans.common import raw_records
from tests.oracle import rows_equal, spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    folder = tempfile.mkdtemp(prefix="repartitioned-")
    raw_records(spark, sf_small).repartition(13).write.parquet(os.path.join(folder, "pay_records.parquet"))
    for q in (reports.salary_by_title, reports.gender_gap_by_title, statistics.salary_median_by_title):
        assert rows_equal(spark_rows(q(spark, folder)), spark_rows(q(spark, sf_small))) is None


def test_tally_counts_sum_to_gap_rows(spark, odd):
    total = sum(r["cnt"] for r in reports.gender_gap_tally(spark, odd).collect())
    assert total == reports.gender_gap_by_title(spark, odd).count()


def test_detail_means_give_dominated_salary(spark, odd):
    detail = reports.dominated_title_detail(spark, odd).where(F.col("dominated_by") == "Male")
    means = [r["avg_salary"] for r in detail.collect() if r["avg_salary"] is not None]
    expected = reports.male_dominated_salary(spark, odd).collect()[0][0]
    assert abs(sum(means) / len(means) - expected) < 1e-6


def test_restricting_by_title_agrees(spark, odd):
    all_titles = breakdowns.salary_by_title_and_education(spark, odd).where(F.col("job_title") == "Data Scientist")
    got = spark_rows(all_titles.select("job_title", "education_level", "avg_sal"))
    assert rows_equal(got, spark_rows(reports.title_salary_by_education(spark, odd))) is None


def test_no_python_in_report_plans(spark, sf_small):
    for q in (reports.salary_by_age_band, reports.experience_growth, breakdowns.title_pay_rank, statistics.salary_median_by_title):
        plan = _plan(q(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_filters_and_columns_reach_the_scan(spark, sf_small):
    plan = _plan(reports.title_salary_by_education(spark, sf_small))
    pushed = plan[plan.index("PushedFilters: ["):]
    assert "EqualTo(job_title,Data Scientist)" in pushed.split("]")[0] + "]" or "EqualTo(job_title,Data Scientist)" in pushed
    assert "ReadSchema: struct<education_level:string,job_title:string,salary:bigint>" in plan


def test_one_scan_for_all_cohorts(spark, sf_small):
    plan = _plan(reports.progression_bachelors(spark, sf_small))
    assert plan.count("FileScan parquet") == 1
