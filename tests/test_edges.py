"""Small hand-built tables covering rounding, bands, NULLs and the report's deliberate definitions."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from paylens.functions.bands import AGE_BANDS, EXPERIENCE_BANDS, band_label
from paylens.functions.exact import half_away_ratio
from paylens.operators.aggregates import group_mean
from paylens.operators.cleaning import drop_blank, normalized_names, strip_suffix_token, value_counts
from paylens.operators.gaps import group_gap, mixed_group_means
from paylens.operators.progression import Cohort, bin_growth, cohort_means
from paylens.operators.ranking import rank_groups
from paylens.operators.shares import category_share, mean_of_means, top_by_share
from paylens.plans.reports import report_cohorts
from paylens.schema import PAY_RECORD_SCHEMA

SCHEMA = "title string, gender string, edu string, years double, salary long, age int"


def records(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_half_away_rounding_is_exact(spark):
    df = spark.createDataFrame([(201, 200), (1, 201), (-5, 2), (5, 2), (1, 0), (None, 3)], "s long, n long")
    got = [r[0] for r in df.select(half_away_ratio(F.col("s"), F.col("n"), 2)).collect()]
    assert got == [Decimal("1.01"), Decimal("0.00"), Decimal("-2.50"), Decimal("2.50"), None, None]
    whole = [r[0] for r in spark.createDataFrame([(575, 10), (-575, 10)], "s long, n long").select(
        half_away_ratio(F.col("s"), F.col("n"), 0)).collect()]
    assert whole == [Decimal("58"), Decimal("-58")]


def test_mean_of_200_rows_summing_to_201(spark):
    rows = [("t", "Male", "PhD", 1.0, 2 if i == 0 else 1, 30) for i in range(200)]
    rows += [("u", "Male", "PhD", 1.0, 1 if i == 0 else 0, 30) for i in range(201)]
    out = {r["title"]: r["avg_sal"] for r in group_mean(records(spark, rows), ["title"]).collect()}
    assert out == {"t": Decimal("1.01"), "u": Decimal("0.00")}


def test_age_bands_leave_gaps(spark):
    df = spark.createDataFrame([(19,), (20,), (24,), (25,), (60,), (None,)], "age int")
    got = [r[0] for r in df.select(band_label(F.col("age"), AGE_BANDS)).collect()]
    assert got == [None, "20-24", "20-24", "25-29", "60+", None]


def test_experience_bands_leave_gaps(spark):
    df = spark.createDataFrame([(-1.0,), (0.0,), (3.0,), (3.5,), (4.0,), (31.0,)], "y double")
    got = [r[0] for r in df.select(band_label(F.col("y"), EXPERIENCE_BANDS)).collect()]
    assert got == [None, "0 - 3", "0 - 3", None, "4 - 6", "31+"]


def test_growth_skips_missing_bands_and_zero_previous(spark):
    rows = [("t", "Male", "PhD", y, s, 30) for y, s in [(1.0, 100), (8.0, 150), (11.0, 0), (14.0, 10)]]
    out = bin_growth(records(spark, rows), "years", EXPERIENCE_BANDS).orderBy("max_years").collect()
    assert [r["max_years"] for r in out] == [3, 9, 12, 15]
    assert [r["pct_change_from_previous"] for r in out] == [None, "50.00%", "-100.00%", None]


def test_three_gender_title_is_mixed_but_has_no_gap(spark):
    rows = [("t", g, "PhD", 1.0, 10, 30) for g in ("Male", "Female", "Other")]
    df = records(spark, rows)
    assert mixed_group_means(df, "title", "gender").count() == 3
    assert group_gap(df, ["title"]).where(F.col("n_categories") == 2).count() == 0


def test_gap_with_other_is_null_and_equal(spark):
    rows = [("A", "Male", "PhD", 1.0, 10, 30), ("A", "Other", "PhD", 1.0, 20, 30)]
    rows += [("B", "Male", "PhD", 1.0, 10, 30), ("B", "Female", "PhD", 1.0, 10, 30)]
    out = {r["title"]: (r["salary_disparity"], r["higher_salary_gender"]) for r in group_gap(records(spark, rows), ["title"]).collect()}
    assert out == {"A": (None, "Equal"), "B": (Decimal("0E-4"), "Equal")}


def test_min_count_is_inclusive_for_ranking_and_exclusive_for_shares(spark):
    rows = [(f"T{n}", "Male", "PhD", 1.0, 100 * n, 30) for n in (4, 5, 6) for _ in range(n)]
    df = records(spark, rows)
    ranked = {r["title"] for r in rank_groups(df, "title", min_count=5).collect()}
    shares = {r["title"] for r in category_share(df, "title").collect()}
    assert ranked == {"T5", "T6"} and shares == {"T6"}


def test_shares_divide_by_known_genders(spark):
    genders = ["Male"] * 5 + ["Female"] * 2 + ["Other", None]
    df = records(spark, [("t", g, "PhD", 1.0, 1, 30) for g in genders])
    row = category_share(df, "title").collect()[0]
    assert (row["pct_a"], row["pct_b"]) == (63, 25)
    unknown = records(spark, [("u", None, "PhD", 1.0, 1, 30)] * 6)
    row = category_share(unknown, "title").collect()[0]
    assert (row["pct_a"], row["pct_b"]) == (None, None)


def test_shares_round_half_away(spark):
    df = records(spark, [("t", "Male", "PhD", 1.0, 1, 30)] * 23 + [("t", "Female", "PhD", 1.0, 1, 30)] * 17)
    row = category_share(df, "title").collect()[0]
    assert (row["pct_a"], row["pct_b"]) == (58, 43)


def test_top_ten_breaks_ties_by_title(spark):
    rows = [(f"T{i:02d}", "Male", "PhD", 1.0, 100, 30) for i in range(1, 12) for _ in range(6)]
    df = records(spark, rows)
    assert [r["title"] for r in rank_groups(df, "title").collect()] == [f"T{i:02d}" for i in range(1, 11)]
    top = top_by_share(category_share(df, "title"), "title", "pct_a").collect()
    assert [r["title"] for r in top] == [f"T{i:02d}" for i in range(1, 11)]


def test_mean_of_title_means_weights_titles_equally(spark):
    rows = [("A", "Male", "PhD", 1.0, 100, 30)] * 6 + [("B", "Male", "PhD", 1.0, 100, 30)] * 6
    rows += [("B", "Female", "PhD", 1.0, 300, 30)] * 6
    shares = category_share(records(spark, rows), "title")
    assert mean_of_means(top_by_share(shares, "title", "pct_a")).collect()[0][0] == Decimal("150.000000")


def test_mean_of_no_titles_is_one_null_row(spark):
    empty = records(spark, [])
    assert mean_of_means(top_by_share(category_share(empty, "title"), "title", "pct_a")).collect()[0][0] is None


def test_cohorts_overlap_and_keep_empty_ones(spark):
    rows = [("Software Engineer", "Male", "Bachelor's", y, s, 30) for y, s in [(0.0, 10), (5.0, 20), (10.0, 40), (18.0, 80)]]
    df = records(spark, rows).withColumnsRenamed({"title": "job_title", "edu": "education_level", "years": "years_of_experience"})
    out = cohort_means(spark, df, report_cohorts("Bachelor's")).orderBy("cohort_ix").collect()
    assert [r["avg_sal"] for r in out] == [Decimal("15.0000"), Decimal("30.0000"), Decimal("40.0000"), None]
    empty = df.limit(0)
    assert [r["avg_sal"] for r in cohort_means(spark, empty, report_cohorts("PhD")).collect()] == [None] * 4


def test_cohort_means_equal_their_union_form(spark):
    rows = [("Software Engineer", "Male", "PhD", float(y), 1000 + y, 30) for y in range(0, 21)]
    df = records(spark, rows).withColumnsRenamed({"title": "job_title", "edu": "education_level", "years": "years_of_experience"})
    cohorts = [Cohort("a", "Software Engineer", "PhD", 0, 5), Cohort("b", "Software Engineer", "PhD", 5, 10)]
    one_scan = [r["avg_sal"] for r in cohort_means(spark, df, cohorts).orderBy("cohort_ix").collect()]
    union = None
    for c in cohorts:
        part = df.where(c.predicate("job_title", "education_level", "years_of_experience")).agg(
            half_away_ratio(F.sum("salary"), F.count("salary"), 4).alias("m")
        )
        union = part if union is None else union.unionByName(part)
    assert one_scan == [r["m"] for r in union.collect()]


def test_cleaning_steps(spark):
    df = spark.createDataFrame([("",), (" ",), (None,), ("A Degree B Degree",), ("A Degree B",), ("a degree",)], "e string")
    kept = [r[0] for r in drop_blank(df, "e").collect()]
    assert kept == [" ", None, "A Degree B Degree", "A Degree B", "a degree"]
    fixed = [r[0] for r in strip_suffix_token(df, "e", " Degree").collect()]
    assert fixed[3:] == ["A B", "A Degree B", "a degree"]


def test_label_counts_give_null_zero(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,)], "e string")
    assert {r[0]: r[1] for r in value_counts(df, "e").collect()} == {"x": 2, None: 0}


def test_header_names():
    assert normalized_names(["Age", "Gender"]) == ["age", "gender"]
    assert normalized_names(["﻿Age"]) == ["age"]
    assert normalized_names(["ï»¿Age", "Years of Experience"]) == ["age", "years_of_experience"]
    with pytest.raises(ValueError):
        normalized_names(["Age", "age"])


def test_schema_field_order():
    assert [f.name for f in PAY_RECORD_SCHEMA.fields] == [
        "age", "gender", "education_level", "job_title", "years_of_experience", "salary"
    ]


def test_overlapping_bands_each_hold_a_value(spark):
    from paylens.functions.bands import in_spec_bands

    specs = spark.createDataFrame(
        [("s", 1, 0.0, None, "a"), ("s", 2, 4.0, 6.0, "b"), ("t", 1, 0.0, 9.0, "c")], "band_set string, ordinal int, low double, high double, label string"
    )
    values = spark.createDataFrame([("s", 5.0), ("s", 1.0), ("s", -1.0), ("s", None)], "band_set string, value double")
    got = sorted((r["value"] is None, r["value"], r["label"]) for r in in_spec_bands(values, specs).collect() if r["value"] is not None)
    assert got == [(False, -1.0, None), (False, 1.0, "a"), (False, 5.0, "a"), (False, 5.0, "b")]


def test_exact_quantiles_keep_groups_without_values(spark):
    from paylens.operators.quantiles import exact_quantiles

    df = spark.createDataFrame(
        [("a", 1), ("a", 2), ("a", 3), ("a", 10), ("b", None), ("b", None), (None, 5)], "g string, x long"
    )
    got = {r["g"]: (r["salaried"], r["p50"], r["p25"]) for r in exact_quantiles(df, ["g"], "x", [("p25", 0.25), ("p50", 0.5)]).collect()}
    assert got == {"a": (4, 2.5, 1.75), "b": (0, None, None), None: (1, 5.0, 5.0)}


def test_value_ranks_count_strictly_higher_and_lower(spark):
    from paylens.operators.ranking import value_ranks

    values = [Decimal("100.00"), Decimal("100.00"), Decimal("99.50"), Decimal("100.99"), Decimal("101.00"), Decimal("7.25"), None]
    df = spark.createDataFrame([(f"t{i}", v) for i, v in enumerate(values)], "t string, v decimal(38,2)")
    got = {r["t"]: (r["n_higher"], r["n_lower"], r["n_total"]) for r in value_ranks(df, "v").collect()}
    present = [v for v in values if v is not None]
    for i, v in enumerate(values):
        if v is None:
            assert got[f"t{i}"] == (None, None, None)
        else:
            want = (sum(x > v for x in present), sum(x < v for x in present), len(present))
            assert got[f"t{i}"] == want, (v, got[f"t{i}"], want)
