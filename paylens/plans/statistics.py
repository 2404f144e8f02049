"""Distribution statistics of pay: medians, quartiles, sketches, correlation,
least-squares slopes and trimmed means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.functions.bands import AGE_BANDS, EXPERIENCE_BANDS, band_label
from paylens.operators.quantiles import approx_quantiles, exact_quantiles
from paylens.operators.stats import least_squares, outliers, pearson, trimmed_means
from paylens.plans.common import CLEANED_CTE, cleaned, sql_band

_EXP_SQL = sql_band("years_of_experience", EXPERIENCE_BANDS)
QUARTILES = (("p25", 0.25), ("p50", 0.5), ("p75", 0.75))


def salary_median_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Exact median salary per job title (mean of the middle two for even counts)."""
    out = exact_quantiles(cleaned(spark, folder), ["job_title"], "salary", [("median_salary", 0.5)])
    return out.select("job_title", F.col("salaried").cast("bigint"), "median_salary")


SALARY_MEDIAN_BY_TITLE_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, count(salary) AS salaried, CAST(quantile_cont(salary, 0.5) AS DOUBLE) AS median_salary
FROM cleaned GROUP BY job_title
"""


def salary_median_by_experience_band(spark: SparkSession, folder: str) -> DataFrame:
    """Exact interpolated quartiles of salary per experience band."""
    band = band_label(F.col("years_of_experience"), EXPERIENCE_BANDS).alias("age_groups")
    out = exact_quantiles(cleaned(spark, folder), [band], "salary", QUARTILES)
    return out.select("age_groups", F.col("salaried").cast("bigint"), "p25", "p50", "p75")


SALARY_MEDIAN_BY_EXPERIENCE_BAND_SQL = f"""
WITH {CLEANED_CTE}
SELECT {_EXP_SQL} AS age_groups, count(salary) AS salaried,
       CAST(quantile_cont(salary, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont(salary, 0.5) AS DOUBLE) AS p50,
       CAST(quantile_cont(salary, 0.75) AS DOUBLE) AS p75
FROM cleaned GROUP BY age_groups
"""


def approx_salary_quantiles_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate salary quartiles per title from a mergeable sketch (rank error <= n/10000)."""
    out = approx_quantiles(cleaned(spark, folder), ["job_title"], "salary", QUARTILES)
    return out.select("job_title", F.col("salaried").cast("bigint"), "p25", "p50", "p75")


def approx_median_salary_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median salary per age band from a mergeable sketch."""
    band = band_label(F.col("age"), AGE_BANDS).alias("age_groups")
    out = approx_quantiles(cleaned(spark, folder), [band], "salary", [("median_salary", 0.5)])
    return out.select("age_groups", F.col("salaried").cast("bigint"), "median_salary")


def approx_distinct_titles(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of distinct titles."""
    return cleaned(spark, folder).agg(
        F.approx_count_distinct(F.col("job_title"), 0.01).cast("bigint").alias("distinct_titles")
    )


def approx_title_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Titles holding at least 1% of all records, with their counts.

    Counts are exact: a count per title combines map-side, so it costs the
    same as a sketch and has no error.  The total is a scalar subquery.
    """
    rows = cleaned(spark, folder)
    total = rows.agg(F.count(F.lit(1))).scalar()
    counts = rows.groupBy("job_title").agg(F.count(F.lit(1)).alias("est_records"))
    return counts.where(F.col("job_title").isNotNull() & (F.col("est_records") * 100 >= total)).select(
        "job_title", F.col("est_records").cast("bigint")
    )


def salary_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlation of salary with age and with years of experience."""
    rows = cleaned(spark, folder)
    both_age = F.col("age").isNotNull() & F.col("salary").isNotNull()
    both_years = F.col("years_of_experience").isNotNull() & F.col("salary").isNotNull()
    return rows.agg(
        F.count_if(both_age).cast("bigint").alias("n_age"),
        pearson("age", "salary").alias("r_age"),
        F.count_if(both_years).cast("bigint").alias("n_years"),
        pearson("years_of_experience", "salary").alias("r_years"),
    )


def _corr_sql(x: str) -> str:
    cond = f"{x} IS NOT NULL AND salary IS NOT NULL"
    return (
        f"CASE WHEN count(*) FILTER (WHERE {cond}) >= 2"
        f" AND min({x}) FILTER (WHERE {cond}) < max({x}) FILTER (WHERE {cond})"
        f" AND min(salary) FILTER (WHERE {cond}) < max(salary) FILTER (WHERE {cond})"
        f" THEN corr(salary, {x}) FILTER (WHERE {cond}) END"
    )


SALARY_CORRELATIONS_SQL = f"""
WITH {CLEANED_CTE}
SELECT count(*) FILTER (WHERE age IS NOT NULL AND salary IS NOT NULL) AS n_age, {_corr_sql("age")} AS r_age,
       count(*) FILTER (WHERE years_of_experience IS NOT NULL AND salary IS NOT NULL) AS n_years,
       {_corr_sql("years_of_experience")} AS r_years
FROM cleaned
"""


def salary_experience_slope_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares line of salary on years of experience and r, per title."""
    out = least_squares(cleaned(spark, folder), ["job_title"], "years_of_experience", "salary")
    return out.select("job_title", F.col("n").cast("bigint"), "slope", "intercept", "r")


SALARY_EXPERIENCE_SLOPE_BY_TITLE_SQL = f"""
WITH {CLEANED_CTE}
SELECT job_title, count(*) AS n, regr_slope(salary, years_of_experience) AS slope,
       regr_intercept(salary, years_of_experience) AS intercept,
       CASE WHEN min(salary) < max(salary) THEN corr(salary, years_of_experience) END AS r
FROM cleaned WHERE years_of_experience IS NOT NULL AND salary IS NOT NULL
GROUP BY job_title HAVING count(*) >= 5 AND min(years_of_experience) < max(years_of_experience)
"""


def salary_trimmed_mean_by_title(spark: SparkSession, folder: str) -> DataFrame:
    """Mean salary per title after iterative three-sigma trimming of outliers."""
    return trimmed_means(cleaned(spark, folder), "job_title", "salary").select(
        "job_title", "kept", "removed", "rounds", "trimmed_mean"
    )


def pay_outlier_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose salary lies more than three standard deviations from their
    title's trimmed mean, such as yearly pay typed in thousands, to correct
    before reporting."""
    return outliers(cleaned(spark, folder), "job_title", "salary").select(
        "age", "gender", "education_level", "job_title", "years_of_experience", "salary", "trimmed_mean", "sigmas"
    )
