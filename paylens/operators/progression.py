"""Pay progression: growth across bands and means of experience cohorts."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paylens.functions.bands import Band, band_code
from paylens.functions.exact import exact_sum, half_away_ratio, percent_change, percent_text


def bin_growth(
    df: DataFrame,
    col: str,
    bands: Sequence[Band],
    value: str = "salary",
    keys: Sequence[str] = (),
    code: str = "max_years",
) -> DataFrame:
    """Mean per band code and its percent change from the previous band present.

    ``avg_sal`` is the exact mean at 2 dp.  The change compares the 4 dp means
    of this band and the previous band present in the same key group, the NULL
    band first; it is text such as ``'-1.31%'`` and NULL on a group's first
    row or when the previous mean is NULL or zero.  The window runs over the
    aggregated bands (at most one row per band and key), never over records.
    """
    v = F.col(value)
    agg = df.groupBy(*keys, band_code(F.col(col), bands).alias(code)).agg(
        exact_sum(v).alias("total"), F.count(v).alias("salaried")
    )
    return growth_from_totals(agg, keys, code)


def growth_from_totals(agg: DataFrame, keys: Sequence[str] = (), code: str = "max_years") -> DataFrame:
    """:func:`bin_growth` from per-band ``total`` and ``salaried`` columns."""
    m4 = half_away_ratio(F.col("total"), F.col("salaried"), 4)
    w = Window.partitionBy(*keys).orderBy(F.col(code).asc_nulls_first())
    return agg.select(
        *keys,
        F.col(code),
        half_away_ratio(F.col("total"), F.col("salaried"), 2).alias("avg_sal"),
        m4.alias("_m4"),
    ).select(
        *keys,
        F.col(code),
        F.col("avg_sal"),
        percent_text(percent_change(F.col("_m4"), F.lag("_m4").over(w))).alias("pct_change_from_previous"),
    )


@dataclass(frozen=True)
class Cohort:
    """Records of one job title and education level within a closed range of years."""

    label: str
    job_title: str
    education_level: str
    min_years: float
    max_years: float

    def predicate(self, title: str, education: str, years: str) -> Column:
        return (
            (F.col(title) == F.lit(self.job_title))
            & (F.col(education) == F.lit(self.education_level))
            & F.col(years).between(F.lit(self.min_years), F.lit(self.max_years))
        )


def cohort_means(
    spark: SparkSession,
    df: DataFrame,
    cohorts: Sequence[Cohort],
    value: str = "salary",
    scale: int = 4,
    title: str = "job_title",
    education: str = "education_level",
    years: str = "years_of_experience",
) -> DataFrame:
    """Size and exact mean of each cohort, in one scan, empty cohorts included.

    A record may belong to several cohorts (ranges may share an end point), so
    each member record is exploded into one row per cohort, kept where it
    matches, then aggregated per id.  The disjunction of all cohort predicates is applied
    first, so Parquet row groups holding no member are skipped.  The cohort
    list, whose size is known here, is broadcast to keep empty cohorts.
    """
    preds = [c.predicate(title, education, years) for c in cohorts]
    any_member = preds[0]
    for p in preds[1:]:
        any_member = any_member | p
    ids = F.array(*[F.when(p, F.lit(i)) for i, p in enumerate(preds)])
    v = F.col(value)
    agg = (
        df.where(any_member)
        .select(F.explode(ids).alias("cohort_ix"), v)
        .where(F.col("cohort_ix").isNotNull())
        .groupBy("cohort_ix")
        .agg(F.count(F.lit(1)).alias("records"), exact_sum(v).alias("total"), F.count(v).alias("salaried"))
    )
    spec_schema = T.StructType(
        [
            T.StructField("cohort_ix", T.IntegerType(), False),
            T.StructField("label", T.StringType(), False),
            T.StructField("job_title", T.StringType(), False),
            T.StructField("education_level", T.StringType(), False),
        ]
    )
    specs = spark.createDataFrame(
        [(i, c.label, c.job_title, c.education_level) for i, c in enumerate(cohorts)], spec_schema
    )
    return (
        F.broadcast(specs)
        .join(agg, "cohort_ix", "left")
        .select(
            "cohort_ix",
            "label",
            "job_title",
            "education_level",
            F.coalesce(F.col("records"), F.lit(0)).alias("records"),
            half_away_ratio(F.col("total"), F.col("salaried"), scale).alias("avg_sal"),
        )
    )


def cohort_means_from_specs(
    df: DataFrame,
    specs: DataFrame,
    value: str = "salary",
    scale: int = 4,
    title: str = "job_title",
    education: str = "education_level",
    years: str = "years_of_experience",
) -> DataFrame:
    """Size and exact mean of every cohort listed in a cohort table.

    Records join the table on title and education with a range condition on
    years (a hash join on the equality keys, the range as a join filter), then
    aggregate per cohort id; a second join from the table keeps empty cohorts.
    """
    s = specs.select("cohort_id", "job_title", "education_level", "min_years", "max_years")
    members = df.select(title, education, years, value).join(
        s,
        (df[title] == s["job_title"])
        & (df[education] == s["education_level"])
        & (df[years] >= s["min_years"])
        & (df[years] <= s["max_years"]),
        "inner",
    )
    v = members[value]
    agg = members.groupBy("cohort_id").agg(
        F.count(F.lit(1)).alias("records"), exact_sum(v).alias("total"), F.count(v).alias("salaried")
    )
    return specs.join(agg, "cohort_id", "left").select(
        specs["*"],
        F.coalesce(F.col("records"), F.lit(0)).alias("records"),
        half_away_ratio(F.col("total"), F.col("salaried"), scale).alias("avg_sal"),
    )
