"""The pay report: mean pay by age, gender, education, experience and title,
gender gaps and shares, best- and worst-paid titles, and progression cohorts.

Every query reads the cleaned records.  Money leaves as DOUBLE after exact
fixed-scale rounding; counts and whole-number shares leave as BIGINT.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.bands import AGE_BANDS, EXPERIENCE_BANDS
from paylens.functions.exact import money, percent_text
from paylens.operators.aggregates import binned_mean, group_mean
from paylens.operators.gaps import gap_tally, group_gap, mixed_group_means, mixed_groups
from paylens.operators.progression import Cohort, bin_growth, cohort_means
from paylens.operators.ranking import rank_groups
from paylens.operators.shares import category_share, mean_of_means, top_by_share
from paylens.plans.common import (
    CLEANED_CTE,
    cleaned,
    sql_band,
    sql_band_code,
    sql_mean,
    sql_mean_int,
    sql_round,
    sql_round_int,
)

_AGE_SQL = sql_band("age", AGE_BANDS)
_EXP_SQL = sql_band("years_of_experience", EXPERIENCE_BANDS)
_EXP_CODE_SQL = sql_band_code("years_of_experience", EXPERIENCE_BANDS)
_MEAN2 = sql_mean("salary", 2)
_MEAN4 = sql_mean("salary", 4)


def salary_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per five-year age band (under 20 and NULL ages together as NULL)."""
    out = binned_mean(cleaned(spark, folder), "age", AGE_BANDS)
    return out.select(money(F.col("avg_sal")).alias("avg_sal"), "age_groups").orderBy(
        F.col("avg_sal").desc_nulls_last()
    )


SALARY_BY_AGE_BAND_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS avg_sal, {_AGE_SQL} AS age_groups
FROM cleaned GROUP BY age_groups ORDER BY avg_sal DESC NULLS LAST
"""


def salary_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per gender value, compared exactly."""
    out = group_mean(cleaned(spark, folder), ["gender"])
    return out.select(money(F.col("avg_sal")).alias("avg_sal"), "gender")


SALARY_BY_GENDER_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS avg_sal, gender FROM cleaned GROUP BY gender
"""


def salary_by_title_and_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per title and gender, for titles held by at least two genders."""
    out = mixed_group_means(cleaned(spark, folder), "job_title", "gender")
    return out.select(money(F.col("average_salary")).alias("average_salary"), "gender", "job_title").orderBy(
        F.col("job_title").asc_nulls_first(), F.col("gender").desc_nulls_last()
    )


SALARY_BY_TITLE_AND_GENDER_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS average_salary, gender, job_title
FROM cleaned
WHERE job_title IN (SELECT job_title FROM cleaned GROUP BY job_title HAVING count(DISTINCT gender) >= 2)
GROUP BY job_title, gender
ORDER BY job_title ASC NULLS FIRST, gender DESC NULLS LAST
"""


def titles_with_mixed_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Titles held by at least two genders, with their size and number of genders."""
    out = mixed_groups(cleaned(spark, folder), "job_title", "gender")
    return out.select("job_title", F.col("genders").cast("bigint"), F.col("records").cast("bigint"))


TITLES_WITH_MIXED_GENDERS_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, count(DISTINCT gender) AS genders, count(*) AS records
FROM cleaned WHERE job_title IS NOT NULL
GROUP BY job_title HAVING count(DISTINCT gender) >= 2
"""


def _title_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return group_gap(cleaned(spark, folder), ["job_title"]).where(F.col("n_categories") == 2)


def gender_gap_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Male-female gap of 4 dp means per title with exactly two genders.

    A title with Other and only one of Male and Female also has two genders;
    its gap is NULL and it is labelled 'Equal', by the report's definition.
    """
    return (
        _title_gaps(spark, folder)
        .select("job_title", money(F.col("salary_disparity")).alias("salary_disparity"), "higher_salary_gender")
        .orderBy(F.col("salary_disparity").desc_nulls_last())
    )


_GAP_CTE = f"""{CLEANED_CTE},
g AS (
    SELECT job_title,
           {sql_round("sum(salary) FILTER (WHERE gender = 'Male')", "count(salary) FILTER (WHERE gender = 'Male')", 4)} AS m,
           {sql_round("sum(salary) FILTER (WHERE gender = 'Female')", "count(salary) FILTER (WHERE gender = 'Female')", 4)} AS f
    FROM cleaned GROUP BY job_title HAVING count(DISTINCT gender) = 2
)"""

GENDER_GAP_BY_TITLE_SQL = f"""
WITH {_GAP_CTE}
SELECT job_title, abs(m - f) AS salary_disparity,
       CASE WHEN m > f THEN 'Male' WHEN f > m THEN 'Female' ELSE 'Equal' END AS higher_salary_gender
FROM g ORDER BY salary_disparity DESC NULLS LAST
"""


def gender_gap_tally(spark: SparkSession, folder: str) -> DataFrame:
    """Number of two-gender titles in which men, women or neither are paid more."""
    out = gap_tally(_title_gaps(spark, folder))
    return out.select("higher_salary_gender", F.col("cnt").cast("bigint")).orderBy(F.col("cnt").desc())


GENDER_GAP_TALLY_SQL = f"""
WITH {_GAP_CTE}
SELECT CASE WHEN m > f THEN 'Male' WHEN f > m THEN 'Female' ELSE 'Equal' END AS higher_salary_gender,
       count(*) AS cnt
FROM g GROUP BY 1 ORDER BY cnt DESC
"""


def salary_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per cleaned education level, lowest first."""
    out = group_mean(cleaned(spark, folder), ["education_level"])
    return out.select(money(F.col("avg_sal")).alias("avg_sal"), "education_level").orderBy(
        F.col("avg_sal").asc_nulls_first()
    )


SALARY_BY_EDUCATION_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS avg_sal, education_level FROM cleaned
GROUP BY education_level ORDER BY avg_sal ASC NULLS FIRST
"""


def salary_by_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per experience band; gaps, negatives and NULL together as NULL."""
    out = binned_mean(cleaned(spark, folder), "years_of_experience", EXPERIENCE_BANDS)
    return out.select(money(F.col("avg_sal")).alias("avg_sal"), "age_groups").orderBy(
        F.col("avg_sal").desc_nulls_last()
    )


SALARY_BY_EXPERIENCE_BAND_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS avg_sal, {_EXP_SQL} AS age_groups
FROM cleaned GROUP BY age_groups ORDER BY avg_sal DESC NULLS LAST
"""


def experience_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Mean per experience band and its percent change from the previous band present."""
    out = bin_growth(cleaned(spark, folder), "years_of_experience", EXPERIENCE_BANDS)
    return out.select(
        "max_years", money(F.col("avg_sal")).alias("avg_sal"), "pct_change_from_previous"
    ).orderBy(F.col("max_years").asc_nulls_first())


def growth_sql(keys: list[str]) -> str:
    """DuckDB: band means and growth within each key group (none for the whole table)."""
    k = ", ".join(keys)
    kc = (k + ", ") if keys else ""
    part = f"PARTITION BY {k} " if keys else ""
    return f"""
WITH {CLEANED_CTE},
b AS (SELECT {kc}{_EXP_CODE_SQL} AS max_years, sum(salary) AS s, count(salary) AS n
      FROM cleaned GROUP BY {kc}max_years),
m AS (SELECT {kc}max_years, {sql_round('s', 'n', 2)} AS avg_sal, {sql_round_int('s', 'n', 4)} AS m4 FROM b),
l AS (SELECT *, lag(m4) OVER ({part}ORDER BY max_years ASC NULLS FIRST) AS p4 FROM m)
SELECT {kc}max_years, avg_sal,
       printf('%.2f', {sql_round('(m4 - p4) * 100', 'p4', 2)}) || '%' AS pct_change_from_previous
FROM l ORDER BY {kc}max_years ASC NULLS FIRST
"""


EXPERIENCE_GROWTH_SQL = growth_sql([])


def salary_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per job title, compared exactly."""
    out = group_mean(cleaned(spark, folder), ["job_title"])
    return out.select(money(F.col("avg_sal")).alias("avg_sal"), "job_title").orderBy(
        F.col("avg_sal").desc_nulls_last()
    )


SALARY_BY_TITLE_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS avg_sal, job_title FROM cleaned GROUP BY job_title ORDER BY avg_sal DESC NULLS LAST
"""


def _ranked(spark: SparkSession, folder: str, **kw) -> DataFrame:
    out = rank_groups(cleaned(spark, folder), "job_title", **kw)
    return out.select(money(F.col("avg_sal")).alias("avg_sal"), "job_title")


def top_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-paid titles by rounded mean, whatever their size."""
    return _ranked(spark, folder)


def top_titles_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-paid titles with at least five records."""
    return _ranked(spark, folder, min_count=5)


def bottom_titles_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """The ten worst-paid titles with at least five records."""
    return _ranked(spark, folder, min_count=5, ascending=True)


def _rank_sql(where: str, order: str) -> str:
    return f"""
WITH {CLEANED_CTE}
SELECT {_MEAN2} AS avg_sal, job_title FROM cleaned {where}
GROUP BY job_title {"HAVING count(*) >= 5" if where else ""}
ORDER BY avg_sal {order}, job_title ASC NULLS FIRST LIMIT 10
"""


TOP_TITLES_SQL = _rank_sql("", "DESC NULLS LAST")
TOP_TITLES_MIN_COUNT_SQL = _rank_sql("WHERE job_title IS NOT NULL", "DESC NULLS LAST")
BOTTOM_TITLES_MIN_COUNT_SQL = _rank_sql("WHERE job_title IS NOT NULL", "ASC NULLS FIRST")


def _shares(spark: SparkSession, folder: str) -> DataFrame:
    return category_share(cleaned(spark, folder), "job_title").withColumnsRenamed(
        {"pct_a": "pct_male", "pct_b": "pct_female"}
    )


def gender_share_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Male and female share as text such as '63%' per title with more than five records."""
    return _shares(spark, folder).select(
        "job_title", percent_text(F.col("pct_male")).alias("pct_male"), percent_text(F.col("pct_female")).alias("pct_female")
    )


_SHARE_CTE = f"""{CLEANED_CTE},
t AS (
    SELECT job_title, count(*) AS job_count,
           {sql_round_int("100 * count(*) FILTER (WHERE gender = 'Male')", "count(gender)", 0)} AS pct_male,
           {sql_round_int("100 * count(*) FILTER (WHERE gender = 'Female')", "count(gender)", 0)} AS pct_female,
           {sql_mean_int("salary", 2)} AS avg100
    FROM cleaned WHERE job_title IS NOT NULL GROUP BY job_title HAVING count(*) > 5
)"""

GENDER_SHARE_BY_TITLE_SQL = f"""
WITH {_SHARE_CTE}
SELECT job_title, CAST(pct_male AS VARCHAR) || '%' AS pct_male, CAST(pct_female AS VARCHAR) || '%' AS pct_female FROM t
"""


def _dominated(spark: SparkSession, folder: str, by: str) -> DataFrame:
    return top_by_share(_shares(spark, folder), "job_title", by)


def male_dominated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten titles with more than five records and the highest male share."""
    return _dominated(spark, folder, "pct_male").select("job_title", "pct_male", "pct_female", "job_count")


def female_dominated_titles(spark: SparkSession, folder: str) -> DataFrame:
    """The ten titles with more than five records and the highest female share."""
    return _dominated(spark, folder, "pct_female").select("job_title", "pct_male", "pct_female", "job_count")


def _dominated_sql(by: str) -> str:
    return f"SELECT * FROM t ORDER BY {by} DESC NULLS LAST, job_title ASC LIMIT 10"


MALE_DOMINATED_TITLES_SQL = f"""
WITH {_SHARE_CTE}
SELECT job_title, pct_male::BIGINT AS pct_male, pct_female::BIGINT AS pct_female, job_count
FROM ({_dominated_sql("pct_male")}) ORDER BY pct_male DESC NULLS LAST, job_title
"""

FEMALE_DOMINATED_TITLES_SQL = f"""
WITH {_SHARE_CTE}
SELECT job_title, pct_male::BIGINT AS pct_male, pct_female::BIGINT AS pct_female, job_count
FROM ({_dominated_sql("pct_female")}) ORDER BY pct_female DESC NULLS LAST, job_title
"""


def male_dominated_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the 2 dp mean salaries of the ten most male-dominated titles, 6 dp."""
    out = mean_of_means(_dominated(spark, folder, "pct_male"))
    return out.select(money(F.col("mean")).alias("male_avg_salary"))


def female_dominated_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean of the 2 dp mean salaries of the ten most female-dominated titles, 6 dp."""
    out = mean_of_means(_dominated(spark, folder, "pct_female"))
    return out.select(money(F.col("mean")).alias("female_avg_salary"))


MALE_DOMINATED_SALARY_SQL = f"""
WITH {_SHARE_CTE}
SELECT {sql_round("sum(avg100)", "count(avg100) * 100", 6)} AS male_avg_salary FROM ({_dominated_sql("pct_male")})
"""

FEMALE_DOMINATED_SALARY_SQL = f"""
WITH {_SHARE_CTE}
SELECT {sql_round("sum(avg100)", "count(avg100) * 100", 6)} AS female_avg_salary FROM ({_dominated_sql("pct_female")})
"""


def dominated_title_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Both top-ten lists with shares, sizes and 2 dp mean salaries.

    Both lists come from one aggregation; Spark reuses its shuffle for the
    second list, and no join back to the records is needed because the
    aggregation already carries each title's mean.
    """
    cols = ["job_title", "pct_male", "pct_female", "job_count", money(F.col("avg_salary")).alias("avg_salary")]
    male = _dominated(spark, folder, "pct_male").select(F.lit("Male").alias("dominated_by"), *cols)
    female = _dominated(spark, folder, "pct_female").select(F.lit("Female").alias("dominated_by"), *cols)
    return male.unionByName(female)


DOMINATED_TITLE_DETAIL_SQL = f"""
WITH {_SHARE_CTE}
SELECT 'Male' AS dominated_by, job_title, pct_male::BIGINT AS pct_male, pct_female::BIGINT AS pct_female,
       job_count, CAST(avg100 AS DOUBLE) / 100 AS avg_salary FROM ({_dominated_sql("pct_male")})
UNION ALL
SELECT 'Female', job_title, pct_male::BIGINT, pct_female::BIGINT, job_count, CAST(avg100 AS DOUBLE) / 100
FROM ({_dominated_sql("pct_female")})
"""

DATA_SCIENTIST = "Data Scientist"
SOFTWARE_ENGINEER = "Software Engineer"


def title_salary_by_education(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary (4 dp) per education level within the Data Scientist title."""
    rows = cleaned(spark, folder).where(F.col("job_title") == F.lit(DATA_SCIENTIST))
    out = group_mean(rows, ["job_title", "education_level"], scale=4)
    return out.select("job_title", "education_level", money(F.col("avg_sal")).alias("avg_sal")).orderBy(
        F.col("avg_sal").desc_nulls_last()
    )


TITLE_SALARY_BY_EDUCATION_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, education_level, {_MEAN4} AS avg_sal FROM cleaned
WHERE job_title = 'Data Scientist' GROUP BY job_title, education_level ORDER BY avg_sal DESC NULLS LAST
"""


def title_salary_by_experience(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary (4 dp) per experience band within the Data Scientist title."""
    rows = cleaned(spark, folder).where(F.col("job_title") == F.lit(DATA_SCIENTIST))
    out = binned_mean(rows, "years_of_experience", EXPERIENCE_BANDS, keys=["job_title"], scale=4)
    return out.select("job_title", money(F.col("avg_sal")).alias("avg_sal"), "age_groups").orderBy(
        F.col("avg_sal").desc_nulls_last()
    )


TITLE_SALARY_BY_EXPERIENCE_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, {_MEAN4} AS avg_sal, {_EXP_SQL} AS age_groups FROM cleaned
WHERE job_title = 'Data Scientist' GROUP BY job_title, age_groups ORDER BY avg_sal DESC NULLS LAST
"""

# Career ranges of the progression report.  By its definition the fourth
# cohort selects Data Scientists, not Software Engineers.
PROGRESSION_RANGES = (("0-5", 0, 5), ("5-10", 5, 10), ("10-15", 10, 15), ("15-20", 15, 20))


def report_cohorts(education: str) -> list[Cohort]:
    """The four cohorts of the progression report for one education level."""
    titles = (SOFTWARE_ENGINEER, SOFTWARE_ENGINEER, SOFTWARE_ENGINEER, DATA_SCIENTIST)
    return [Cohort(label, t, education, lo, hi) for (label, lo, hi), t in zip(PROGRESSION_RANGES, titles)]


def _progression(spark: SparkSession, folder: str, education: str) -> DataFrame:
    out = cohort_means(spark, cleaned(spark, folder), report_cohorts(education))
    return out.orderBy("cohort_ix").select(F.col("label").alias("age_group"), money(F.col("avg_sal")).alias("avg_sal"))


def progression_bachelors(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary of Bachelor's holders over the report's four cohorts."""
    return _progression(spark, folder, "Bachelor's")


def progression_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary of Master's holders over the report's four cohorts."""
    return _progression(spark, folder, "Master's")


def progression_phd(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary of PhD holders over the report's four cohorts."""
    return _progression(spark, folder, "PhD")


def _sql_quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


def cohort_sql(cohorts: list[Cohort], with_edu: bool = False, with_records: bool = False) -> str:
    """DuckDB: cohort sizes and 4 dp means through a left join from the cohort list."""
    values = ", ".join(
        f"({i}, {_sql_quote(c.label)}, {_sql_quote(c.job_title)}, {_sql_quote(c.education_level)}, {c.min_years}, {c.max_years})"
        for i, c in enumerate(cohorts)
    )
    sel = ["c.edu AS education_level"] if with_edu else []
    sel.append("c.label AS age_group")
    if with_records:
        sel.append("count(r.job_title) AS records")
    sel.append(sql_mean("r.salary", 4) + " AS avg_sal")
    return f"""
WITH {CLEANED_CTE},
c(ix, label, title, edu, lo, hi) AS (VALUES {values})
SELECT {", ".join(sel)}
FROM c LEFT JOIN cleaned r
  ON r.job_title = c.title AND r.education_level = c.edu AND r.years_of_experience BETWEEN c.lo AND c.hi
GROUP BY c.ix, c.label, c.edu ORDER BY c.ix
"""


PROGRESSION_BACHELORS_SQL = cohort_sql(report_cohorts("Bachelor's"))
PROGRESSION_MASTERS_SQL = cohort_sql(report_cohorts("Master's"))
PROGRESSION_PHD_SQL = cohort_sql(report_cohorts("PhD"))


def software_engineer_cohorts() -> list[Cohort]:
    """Software Engineers of three education levels over the four career ranges."""
    return [
        Cohort(label, SOFTWARE_ENGINEER, edu, lo, hi)
        for edu in ("Bachelor's", "Master's", "PhD")
        for label, lo, hi in PROGRESSION_RANGES
    ]


def progression_software_engineer(spark: SparkSession, folder: str) -> DataFrame:
    """Software Engineer pay over 0-5 ... 15-20 years for Bachelor's, Master's and PhD."""
    out = cohort_means(spark, cleaned(spark, folder), software_engineer_cohorts())
    return out.orderBy("cohort_ix").select(
        "education_level",
        F.col("label").alias("age_group"),
        F.col("records").cast("bigint"),
        money(F.col("avg_sal")).alias("avg_sal"),
    )


PROGRESSION_SOFTWARE_ENGINEER_SQL = cohort_sql(software_engineer_cohorts(), with_edu=True, with_records=True)
