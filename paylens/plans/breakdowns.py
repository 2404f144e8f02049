"""Breakdowns of pay by two dimensions, shares, rankings, spec-driven bands
and cohorts, growth within groups, and per-title profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.bands import AGE_BANDS, EXPERIENCE_BANDS, band_code, band_label, in_spec_bands
from paylens.functions.exact import exact_sum, half_away_ratio, money, share_percent
from paylens.functions.text import canonical_label
from paylens.operators.aggregates import group_mean, group_profile
from paylens.operators.gaps import group_gap
from paylens.operators.progression import bin_growth, cohort_means_from_specs
from paylens.operators.ranking import group_means_with_size, top_k_per_group, value_ranks
from paylens.plans.common import (
    CLEANED_CTE,
    cleaned,
    spec_table,
    sql_band,
    sql_mean,
    sql_round,
    sql_round_int,
)
from paylens.plans.reports import growth_sql

_AGE_SQL = sql_band("age", AGE_BANDS)
_EXP_SQL = sql_band("years_of_experience", EXPERIENCE_BANDS)


def _two_way(spark: SparkSession, folder: str, first, second: str, scale: int = 2) -> DataFrame:
    out = group_mean(cleaned(spark, folder), [first, second], scale=scale, count_as="records")
    return out


def salary_by_age_band_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and size per age band and gender."""
    out = _two_way(spark, folder, band_label(F.col("age"), AGE_BANDS).alias("age_groups"), "gender")
    return out.select("age_groups", "gender", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal"))


SALARY_BY_AGE_BAND_AND_GENDER_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_AGE_SQL} AS age_groups, gender, count(*) AS records, {sql_mean("salary", 2)} AS avg_sal
FROM cleaned GROUP BY age_groups, gender
"""


def salary_by_experience_band_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and size per experience band and gender."""
    out = _two_way(spark, folder, band_label(F.col("years_of_experience"), EXPERIENCE_BANDS).alias("age_groups"), "gender")
    return out.select("age_groups", "gender", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal"))


SALARY_BY_EXPERIENCE_BAND_AND_GENDER_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_EXP_SQL} AS age_groups, gender, count(*) AS records, {sql_mean("salary", 2)} AS avg_sal
FROM cleaned GROUP BY age_groups, gender
"""


def salary_by_education_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary and size per education level and gender."""
    out = _two_way(spark, folder, "education_level", "gender")
    return out.select(
        "education_level", "gender", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal")
    )


SALARY_BY_EDUCATION_AND_GENDER_SQL = f"""
WITH {CLEANED_CTE}
SELECT education_level, gender, count(*) AS records, {sql_mean("salary", 2)} AS avg_sal
FROM cleaned GROUP BY education_level, gender
"""


def salary_by_title_and_education(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary (4 dp) and size per job title and education level."""
    out = _two_way(spark, folder, "job_title", "education_level", scale=4)
    return out.select(
        "job_title", "education_level", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal")
    )


SALARY_BY_TITLE_AND_EDUCATION_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, education_level, count(*) AS records, {sql_mean("salary", 4)} AS avg_sal
FROM cleaned GROUP BY job_title, education_level
"""


def salary_by_title_and_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary (4 dp) and size per job title and experience band."""
    out = group_mean(
        cleaned(spark, folder),
        ["job_title", band_label(F.col("years_of_experience"), EXPERIENCE_BANDS).alias("age_groups")],
        scale=4,
        count_as="records",
    )
    return out.select("job_title", "age_groups", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal"))


SALARY_BY_TITLE_AND_EXPERIENCE_BAND_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, {_EXP_SQL} AS age_groups, count(*) AS records, {sql_mean("salary", 4)} AS avg_sal
FROM cleaned GROUP BY job_title, age_groups
"""


def _gap_select(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(
        *keys,
        money(F.col("a_avg")).alias("male_avg"),
        money(F.col("b_avg")).alias("female_avg"),
        money(F.col("salary_disparity")).alias("salary_disparity"),
        "higher_salary_gender",
    )


def gender_gap_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female 4 dp means, their gap and the higher-paid gender per education level."""
    return _gap_select(group_gap(cleaned(spark, folder), ["education_level"]), ["education_level"])


def gender_gap_by_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female 4 dp means, their gap and the higher-paid gender per experience band."""
    rows = cleaned(spark, folder).withColumn("age_groups", band_label(F.col("years_of_experience"), EXPERIENCE_BANDS))
    return _gap_select(group_gap(rows, ["age_groups"]), ["age_groups"])


def gender_gap_by_title_and_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    """Gender gap within each title and experience band having both men and women with pay."""
    rows = cleaned(spark, folder).withColumn("age_groups", band_label(F.col("years_of_experience"), EXPERIENCE_BANDS))
    gaps = group_gap(rows, ["job_title", "age_groups"]).where((F.col("a_n") > 0) & (F.col("b_n") > 0))
    return gaps.select(
        "job_title",
        "age_groups",
        F.col("a_n").alias("male_n"),
        F.col("b_n").alias("female_n"),
        money(F.col("a_avg")).alias("male_avg"),
        money(F.col("b_avg")).alias("female_avg"),
        money(F.col("salary_disparity")).alias("salary_disparity"),
        "higher_salary_gender",
    )


def _gap_sql(key_exprs: str, group_by: str, having: str = "") -> str:
    m = sql_round("sum(salary) FILTER (WHERE gender = 'Male')", "count(salary) FILTER (WHERE gender = 'Male')", 4)
    f = sql_round("sum(salary) FILTER (WHERE gender = 'Female')", "count(salary) FILTER (WHERE gender = 'Female')", 4)
    return f"""
WITH {CLEANED_CTE},
g AS (SELECT {key_exprs},
             count(salary) FILTER (WHERE gender = 'Male') AS male_n,
             count(salary) FILTER (WHERE gender = 'Female') AS female_n,
             {m} AS male_avg, {f} AS female_avg
      FROM cleaned GROUP BY {group_by} {having})
"""


GENDER_GAP_BY_EDUCATION_SQL = (
    _gap_sql("education_level", "education_level")
    + """SELECT education_level, male_avg, female_avg, abs(male_avg - female_avg) AS salary_disparity,
       CASE WHEN male_avg > female_avg THEN 'Male' WHEN female_avg > male_avg THEN 'Female' ELSE 'Equal' END
FROM g"""
)

GENDER_GAP_BY_EXPERIENCE_BAND_SQL = (
    _gap_sql(f"{_EXP_SQL} AS age_groups", "age_groups")
    + """SELECT age_groups, male_avg, female_avg, abs(male_avg - female_avg) AS salary_disparity,
       CASE WHEN male_avg > female_avg THEN 'Male' WHEN female_avg > male_avg THEN 'Female' ELSE 'Equal' END
FROM g"""
)

GENDER_GAP_BY_TITLE_AND_EXPERIENCE_BAND_SQL = (
    _gap_sql(f"job_title, {_EXP_SQL} AS age_groups", "job_title, age_groups")
    + """SELECT job_title, age_groups, male_n, female_n, male_avg, female_avg, abs(male_avg - female_avg),
       CASE WHEN male_avg > female_avg THEN 'Male' WHEN female_avg > male_avg THEN 'Female' ELSE 'Equal' END
FROM g WHERE male_n > 0 AND female_n > 0"""
)


def education_share_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each education level within each title with more than five records.

    Counted per (title, level) first; the title totals are window sums over
    those counts, never over the records.
    """
    cells = cleaned(spark, folder).groupBy("job_title", "education_level").agg(F.count(F.lit(1)).alias("records"))
    w = Window.partitionBy("job_title")
    return (
        cells.withColumn("title_records", F.sum("records").over(w))
        .withColumn("known", F.sum(F.when(F.col("education_level").isNotNull(), F.col("records"))).over(w))
        .where(F.col("job_title").isNotNull() & (F.col("title_records") > 5) & F.col("education_level").isNotNull())
        .select(
            "job_title",
            "education_level",
            F.col("records").cast("bigint"),
            share_percent(F.col("records"), F.col("known")).alias("pct"),
        )
    )


EDUCATION_SHARE_BY_TITLE_SQL = f"""
WITH {CLEANED_CTE},
c AS (SELECT job_title, education_level, count(*) AS records FROM cleaned GROUP BY ALL),
t AS (SELECT *, sum(records) OVER (PARTITION BY job_title) AS title_records,
             sum(CASE WHEN education_level IS NOT NULL THEN records END) OVER (PARTITION BY job_title) AS known
      FROM c)
SELECT job_title, education_level, records, {sql_round_int("100 * records", "known", 0)}::BIGINT AS pct
FROM t WHERE job_title IS NOT NULL AND title_records > 5 AND education_level IS NOT NULL
"""


def gender_share_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female whole-number share of records per age band."""
    g = F.col("gender")
    out = (
        cleaned(spark, folder)
        .groupBy(band_label(F.col("age"), AGE_BANDS).alias("age_groups"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count(g).alias("known"),
            F.count_if(g == F.lit("Male")).alias("n_m"),
            F.count_if(g == F.lit("Female")).alias("n_f"),
        )
    )
    return out.select(
        "age_groups",
        F.col("records").cast("bigint"),
        share_percent(F.col("n_m"), F.col("known")).alias("pct_male"),
        share_percent(F.col("n_f"), F.col("known")).alias("pct_female"),
    )


GENDER_SHARE_BY_AGE_BAND_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_AGE_SQL} AS age_groups, count(*) AS records,
       {sql_round_int("100 * count(*) FILTER (WHERE gender = 'Male')", "count(gender)", 0)}::BIGINT AS pct_male,
       {sql_round_int("100 * count(*) FILTER (WHERE gender = 'Female')", "count(gender)", 0)}::BIGINT AS pct_female
FROM cleaned GROUP BY age_groups
"""


def title_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per title: size, salaried, mean, min, max and genders."""
    out = group_profile(cleaned(spark, folder), "job_title", "gender")
    return out.select(
        "job_title",
        F.col("records").cast("bigint"),
        F.col("salaried").cast("bigint"),
        money(F.col("avg_sal")).alias("avg_sal"),
        F.col("min_salary").cast("bigint"),
        F.col("max_salary").cast("bigint"),
        F.col("genders").cast("bigint"),
    )


TITLE_SUMMARY_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, count(*) AS records, count(salary) AS salaried, {sql_mean("salary", 2)} AS avg_sal,
       min(salary) AS min_salary, max(salary) AS max_salary, count(DISTINCT gender) AS genders
FROM cleaned GROUP BY job_title
"""


def salary_by_title_case_insensitive(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per title, titles differing only in case or outer spaces merged."""
    rows = cleaned(spark, folder).withColumn("job_title", canonical_label(F.col("job_title")))
    out = group_mean(rows, ["job_title"], count_as="records")
    return out.select("job_title", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal"))


SALARY_BY_TITLE_CASE_INSENSITIVE_SQL = f"""
WITH {CLEANED_CTE}
SELECT lower(regexp_replace(job_title, '^\\s+|\\s+$', '', 'g')) AS title, count(*) AS records,
       {sql_mean("salary", 2)} AS avg_sal
FROM cleaned GROUP BY title
"""


def top_titles_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-paid titles (at least five records) within each education level."""
    out = top_k_per_group(cleaned(spark, folder), "education_level", "job_title")
    return out.select(
        "education_level", F.col("title_rank").cast("int"), "job_title", money(F.col("avg_sal")).alias("avg_sal")
    )


TOP_TITLES_BY_EDUCATION_SQL = f"""
WITH {CLEANED_CTE},
t AS (SELECT education_level, job_title, {sql_mean("salary", 2)} AS avg_sal FROM cleaned
      WHERE job_title IS NOT NULL GROUP BY education_level, job_title HAVING count(*) >= 5),
r AS (SELECT *, row_number() OVER (PARTITION BY education_level ORDER BY avg_sal DESC NULLS LAST, job_title ASC) AS rk FROM t)
SELECT education_level, CAST(rk AS INTEGER) AS title_rank, job_title, avg_sal FROM r WHERE rk <= 10
"""


def title_pay_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Rank of every title with at least five records by rounded mean, with its percentile."""
    titles = group_means_with_size(cleaned(spark, folder), "job_title").where(
        F.col("job_title").isNotNull() & (F.col("records") >= 5) & (F.col("salaried") > 0)
    )
    ranked = value_ranks(titles.select("job_title", "avg_sal"), "avg_sal")
    pct = F.when(
        F.col("n_total") > 1, F.lit(100.0) * F.col("n_lower").cast("double") / (F.col("n_total") - 1).cast("double")
    ).otherwise(F.lit(0.0))
    return ranked.select(
        "job_title",
        money(F.col("avg_sal")).alias("avg_sal"),
        (F.col("n_higher") + 1).cast("bigint").alias("pay_rank"),
        pct.alias("pct_below"),
    )


TITLE_PAY_RANK_SQL = f"""
WITH {CLEANED_CTE},
t AS (SELECT job_title, {sql_mean("salary", 2)} AS avg_sal FROM cleaned
      WHERE job_title IS NOT NULL GROUP BY job_title HAVING count(*) >= 5 AND count(salary) > 0)
SELECT job_title, avg_sal, rank() OVER (ORDER BY avg_sal DESC) AS pay_rank,
       CASE WHEN count(*) OVER () > 1
            THEN CAST(100 AS DOUBLE) * (rank() OVER (ORDER BY avg_sal ASC) - 1) / CAST(count(*) OVER () - 1 AS DOUBLE)
            ELSE 0.0 END AS pct_below
FROM t
"""


def experience_growth_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Experience-band means and growth, separately within each education level."""
    out = bin_growth(cleaned(spark, folder), "years_of_experience", EXPERIENCE_BANDS, keys=["education_level"])
    return out.select("education_level", "max_years", money(F.col("avg_sal")).alias("avg_sal"), "pct_change_from_previous")


def experience_growth_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Experience-band means and growth, separately within each job title."""
    out = bin_growth(cleaned(spark, folder), "years_of_experience", EXPERIENCE_BANDS, keys=["job_title"])
    return out.select("job_title", "max_years", money(F.col("avg_sal")).alias("avg_sal"), "pct_change_from_previous")


EXPERIENCE_GROWTH_BY_EDUCATION_SQL = growth_sql(["education_level"])
EXPERIENCE_GROWTH_BY_TITLE_SQL = growth_sql(["job_title"])


def cohort_means_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Size and 4 dp mean salary of every cohort listed in the cohort table."""
    specs = spec_table(spark, folder, "cohort_specs")
    out = cohort_means_from_specs(cleaned(spark, folder), specs)
    return out.select(
        "cohort_set", "ordinal", "cohort_label", F.col("records").cast("bigint"), money(F.col("avg_sal")).alias("avg_sal")
    )


COHORT_MEANS_BY_SPEC_SQL = f"""
WITH {CLEANED_CTE}
SELECT c.cohort_set, c.ordinal, c.cohort_label, count(r.job_title) AS records, {sql_mean("r.salary", 4)} AS avg_sal
FROM cohort_specs c LEFT JOIN cleaned r
  ON r.job_title = c.job_title AND r.education_level = c.education_level
 AND r.years_of_experience BETWEEN c.min_years AND c.max_years
GROUP BY c.cohort_id, c.cohort_set, c.ordinal, c.cohort_label
"""

# Which record column each band set of the band table bins.
BAND_SET_COLUMNS = {"age": "age", "experience": "years_of_experience", "salary": "salary"}


def band_summary_by_spec(spark: SparkSession, folder: str) -> DataFrame:
    """Record count and 2 dp mean salary per band of every band set in the band table.

    Records are counted per set and value first, then joined with the bands.
    Overlapping bands each count the record, as membership asks; sets without
    bands give no rows.
    """
    specs = spec_table(spark, folder, "band_specs")
    entries = [F.struct(F.lit(name).alias("band_set"), F.col(col).cast("double").alias("value")) for name, col in BAND_SET_COLUMNS.items()]
    values = (
        cleaned(spark, folder)
        .select(F.explode(F.array(*entries)).alias("_v"), "salary")
        .groupBy("_v.band_set", "_v.value")
        .agg(F.count(F.lit(1)).alias("n"), F.count("salary").alias("salaried"), exact_sum(F.col("salary")).alias("total"))
        .join(specs.select("band_set").distinct(), "band_set", "left_semi")
    )
    out = in_spec_bands(values, specs).groupBy("band_set", "label").agg(
        F.sum("n").cast("bigint").alias("records"), money(half_away_ratio(F.sum("total"), F.sum("salaried"), 2)).alias("avg_sal")
    )
    return out.select("band_set", "label", "records", "avg_sal")


BAND_SUMMARY_BY_SPEC_SQL = f"""
WITH {CLEANED_CTE},
v AS (SELECT 'age' AS band_set, CAST(age AS DOUBLE) AS v, salary FROM cleaned
      UNION ALL SELECT 'experience', years_of_experience, salary FROM cleaned
      UNION ALL SELECT 'salary', CAST(salary AS DOUBLE), salary FROM cleaned)
SELECT v.band_set, b.label, count(*) AS records, {sql_mean("v.salary", 2)} AS avg_sal
FROM v LEFT JOIN band_specs b
  ON b.band_set = v.band_set AND v.v >= b.low AND (b.high IS NULL OR v.v <= b.high)
WHERE v.band_set IN (SELECT band_set FROM band_specs)
GROUP BY v.band_set, b.label
"""


def salary_histogram_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Records per salary band and gender, with the share of that gender's records.

    A record counts in every band holding its salary, or once with a NULL
    label; the share divides by the gender's number of records.
    """
    counts = cleaned(spark, folder).groupBy("gender", F.col("salary").cast("double").alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = counts.withColumn("of", F.sum("n").over(Window.partitionBy("gender"))).withColumn("band_set", F.lit("salary"))
    cells = in_spec_bands(counts, spec_table(spark, folder, "band_specs")).groupBy("label", "gender")
    return cells.agg(F.sum("n").cast("bigint").alias("records"), (F.sum("n").cast("double") / F.max("of").cast("double")).alias("share"))


SALARY_HISTOGRAM_BY_GENDER_SQL = f"""
WITH {CLEANED_CTE},
c AS (SELECT b.label, r.gender, count(*) AS records
      FROM cleaned r LEFT JOIN (SELECT * FROM band_specs WHERE band_set = 'salary') b
        ON r.salary >= b.low AND (b.high IS NULL OR r.salary <= b.high)
      GROUP BY b.label, r.gender),
t AS (SELECT gender, count(*) AS n FROM cleaned GROUP BY gender)
SELECT c.label, c.gender, c.records, CAST(c.records AS DOUBLE) / CAST(t.n AS DOUBLE) AS share
FROM c JOIN t ON c.gender IS NOT DISTINCT FROM t.gender
"""


def salary_band_mobility(spark: SparkSession, folder: str) -> DataFrame:
    """Per title and experience band, the share of records in a higher salary band than was typical one band before.

    The typical salary band of an experience band is the lowest one that at
    least half of its records reach or stay below.  Bands per title are few, so
    each title's counts are compared as an array without a join.
    """
    keys = ["job_title", "max_years"]
    values = (
        cleaned(spark, folder)
        .select("job_title", band_code(F.col("years_of_experience"), EXPERIENCE_BANDS).alias("max_years"), F.col("salary").cast("double").alias("value"))
        .where("max_years IS NOT NULL AND value IS NOT NULL")
        .groupBy(*keys, "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("band_set", F.lit("salary"))
    )
    banded = in_spec_bands(values, spec_table(spark, folder, "band_specs")).where("ordinal IS NOT NULL")
    banded = banded.groupBy(*keys, "value").agg(F.min("ordinal").alias("ordinal"), F.max("n").alias("n"))
    cells = banded.groupBy(*keys, "ordinal").agg(F.sum("n").alias("n"))
    band = Window.partitionBy(*keys)
    upto, total = F.sum("n").over(band.orderBy("ordinal")), F.sum("n").over(band)
    typical = F.min(F.when(2 * F.col("upto") >= F.col("total"), F.col("ordinal")))
    bands = cells.withColumns({"upto": upto, "total": total}).groupBy(*keys).agg(
        F.sum("n").alias("records"), typical.alias("typical"), F.collect_list(F.struct("ordinal", "n")).alias("cells")
    )
    bands = bands.withColumn("previous_band", F.lag("typical").over(Window.partitionBy("job_title").orderBy("max_years")))
    up = F.aggregate("cells", F.lit(0).cast("bigint"), lambda s, c: s + F.when(c["ordinal"] > F.col("previous_band"), c["n"]).otherwise(0))
    share = F.when(F.col("previous_band").isNotNull(), up.cast("double") / F.col("records").cast("double"))
    return bands.select(*keys, F.col("records").cast("bigint"), F.col("previous_band").cast("int"), share.alias("share_up"))
