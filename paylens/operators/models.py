"""Pay models: a salary regression scored on every record, and the gender pay
gap adjusted for title, education and experience."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paylens.functions.exact import exact_sum
from paylens.operators.peers import lookup_counted
from paylens.schema import PAY_COLUMNS
from paylens.session import ensure_checkpoint_dir
from paylens.sources.tables import spread

CATEGORICAL = ("gender", "education_level")
NUMERIC = ("age", "years_of_experience")
FEATURES = ("age_f", "years_of_experience_f", "years_sq_f", "title_pay")
# A title's mean pay counts as if so many more of its records had the overall mean.
PRIOR_RECORDS = 5


def salary_pipeline(reg_param: float = 0.01) -> Pipeline:
    """One-hot encoding and a ridge-regularised linear regression over :func:`salary_cells`.

    NULL categories get their own level (``handleInvalid='keep'``) and NULL
    numbers the training mean, so every record can be scored.  A title counts by
    its mean pay (``title_pay``), so the number of titles doesn't change the
    model's size and Spark solves the normal equations from one distributed
    aggregation.
    """
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(
        inputCols=[f"{c}_ix" for c in CATEGORICAL], outputCols=[f"{c}_oh" for c in CATEGORICAL], handleInvalid="keep"
    )
    assembler = VectorAssembler(inputCols=[*FEATURES, *(f"{c}_oh" for c in CATEGORICAL)], outputCol="features")
    model = LinearRegression(
        featuresCol="features", labelCol="label", weightCol="n", regParam=reg_param, elasticNetParam=0.0, solver="auto", maxIter=100
    )
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _number(name: str) -> Column:
    return F.nanvl(F.col(name).cast("double"), F.lit(None))


def salary_cells(records: DataFrame) -> DataFrame:
    """Salaried records summed up by all values that a prediction depends on: number ``n``, mean pay ``label`` and its ``variance``.

    A weighted regression over these gives the same line as one over the
    records, which are far more where ages, years and titles are shared.
    """
    pay = F.col("salary").cast("double")
    return records.where(pay.isNotNull()).groupBy("job_title", *CATEGORICAL, *NUMERIC).agg(F.count(pay).alias("n"), F.avg(pay).alias("label"), F.var_pop(pay).alias("variance"))


def fit_cells(cells: DataFrame, mean: float) -> PipelineModel:
    """The regression over :func:`salary_cells` with their features; ``mean`` is the mean pay of all their records.

    Spark takes the penalty relative to the labels' deviation, which is smaller
    among means than among records, so it is lowered by as much.
    """
    between = F.sum(F.col("n") * (F.col("label") - mean) ** 2)
    share = cells.agg(F.sqrt(F.try_divide(between, between + F.sum(F.col("n") * F.col("variance"))))).first()[0]
    return salary_pipeline(0.01 * (share or 1.0)).fit(cells)


def usual_numbers(cells: DataFrame) -> dict[str, float]:
    """Means over the records of ``cells``, which stand in for missing numbers; 0 for a column without any."""
    years = _number("years_of_experience")
    numbers = {"age": _number("age"), "years_of_experience": years, "years_sq": years * years}
    means = [F.try_divide(F.sum(x * F.col("n")), F.sum(F.when(x.isNotNull(), F.col("n")))).alias(name) for name, x in numbers.items()]
    return {name: mean or 0.0 for name, mean in cells.agg(*means).first().asDict().items()}


def salary_features(df: DataFrame, usual: dict[str, float], pay: DataFrame, mean: float) -> DataFrame:
    """``df`` with the numbers that the regression takes; gaps are filled from ``usual``, and with ``mean`` for titles not in ``pay``."""
    years = _number("years_of_experience")
    return lookup_counted(df, pay, ["job_title"]).withColumns(
        {
            "age_f": F.coalesce(_number("age"), F.lit(usual["age"])),
            "years_of_experience_f": F.coalesce(years, F.lit(usual["years_of_experience"])),
            "years_sq_f": F.coalesce(years * years, F.lit(usual["years_sq"])),
            "title_pay": F.coalesce("title_pay", F.lit(mean)),
        }
    ).drop("records")


def title_pay(cells: DataFrame) -> tuple[DataFrame, float]:
    """Mean pay of each title, drawn towards the overall mean if it has few records, and that mean."""
    n, total = F.sum("n"), F.sum(F.col("n") * F.col("label"))
    mean = cells.agg(total / n).first()[0]
    pay = (total + F.lit(PRIOR_RECORDS * mean)) / (n + PRIOR_RECORDS)
    return cells.groupBy("job_title").agg(n.alias("records"), pay.alias("title_pay")), mean


def fit_salary_model(
    df: DataFrame, test_fraction: float = 0.2
) -> tuple[PipelineModel, dict[str, float], DataFrame]:
    """Fit on records with a salary, holding out ``test_fraction`` of them.

    The records are read three times and never stored or sorted: to sum up those
    that the model learns from (:func:`salary_cells`), to measure its error on
    the others, and to score all.  A hash of a record's values decides whether
    it is held out, so the split doesn't depend on how the records are
    partitioned and copies stay on one side.

    Returns the model, held-out metrics (``rmse``, ``r2``, ``mae``) and the
    prepared records to score.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df = spread(df)
    held_out = F.pmod(F.xxhash64(*PAY_COLUMNS), F.lit(10_000)) / 10_000 < F.lit(test_fraction)
    cells = salary_cells(df.where(~held_out)).checkpoint()
    usual = usual_numbers(cells)
    pay, mean = title_pay(cells)
    pay = pay.checkpoint()
    model = fit_cells(salary_features(cells, usual, pay, mean), mean)

    salary = F.col("salary").cast("double")
    miss = salary - F.col("predicted_salary")
    test = score_records(model, salary_features(df.where(held_out & salary.isNotNull()), usual, pay, mean), ["salary"])
    errors = test.agg(
        F.sqrt(F.avg(miss * miss)).alias("rmse"), (1 - F.try_divide(F.avg(miss * miss), F.var_pop(salary))).alias("r2"), F.avg(F.abs(miss)).alias("mae")
    ).first()
    metrics = {name: math.nan if error is None else error for name, error in errors.asDict().items()}
    return model, metrics, salary_features(df, usual, pay, mean)


def predicted_salary(model: PipelineModel) -> Column:
    """What the fitted regression predicts from :func:`salary_features`, as a sum of columns.

    It equals the pipeline's own prediction, without building vectors for every record.
    """
    line = model.stages[-1]
    weights = [float(w) for w in line.coefficients]
    total = F.lit(line.intercept)
    for name in FEATURES:
        total = total + F.col(name) * F.lit(weights.pop(0))
    for name, indexer in zip(CATEGORICAL, model.stages):
        known = [F.lit(x) for label in indexer.labels for x in (label, weights.pop(0))]
        other = F.lit(weights.pop(0))
        total = total + (F.coalesce(F.try_element_at(F.create_map(*known), F.col(name)), other) if known else other)
    return total


def score_records(model: PipelineModel, prepared: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Every prepared record with its predicted salary."""
    return prepared.select(*keep, predicted_salary(model).alias("predicted_salary"))


def _d(x: Column) -> Column:
    return x.cast("double")


def adjusted_gap(
    df: DataFrame,
    cells: Sequence[Column | str],
    category: str = "gender",
    a: str = "Male",
    b: str = "Female",
    value: str = "salary",
    z: float = 1.959963984540054,
    by: Sequence[str] = (),
) -> DataFrame:
    """Gap ``b - a`` in pay within cells (fixed effects), with a normal confidence interval.

    The fixed-effects least-squares estimate of the coefficient on the ``b``
    indicator equals sum(S_fy) / sum(S_ff), the within-cell co-moments of the
    indicator and pay summed over cells.  Each cell's moments come from one
    aggregation whose sums are exact whole numbers, but for the variance, so the whole estimate is two
    aggregations with no join.  The standard error assumes equal residual
    variance; degrees of freedom are records - cells - 1.  One row, or one
    row per value of the ``by`` keys, each estimated within its own cells.
    """
    cat = F.col(category)
    rows = df.where(cat.isin(a, b) & F.col(value).isNotNull())
    is_b = cat == F.lit(b)
    y = F.col(value)
    wide = "decimal(38,0)"
    per_cell = rows.groupBy(*by, *cells).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_b).alias("sf"),
        exact_sum(y).alias("sy"),
        exact_sum(F.when(is_b, y).otherwise(F.lit(0))).alias("sfy"),
        F.var_pop(_d(y)).alias("vy"),
    )
    n, sf, sy, sfy = (F.col(c).cast(wide) for c in ("n", "sf", "sy", "sfy"))
    moments = per_cell.select(
        *by,
        n,
        sf,
        sy,
        sfy,
        (_d(n * sf - sf * sf) / _d(n)).alias("cff"),
        (_d(n * sfy - sf * sy) / _d(n)).alias("cfy"),
        (_d(n) * F.col("vy")).alias("cyy"),
    )
    tot = moments.groupBy(*by).agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("cells"),
        F.sum("sf").alias("n_b"),
        F.sum("sy").alias("sum_y"),
        F.sum("sfy").alias("sum_fy"),
        F.sum("cff").alias("cff"),
        F.sum("cfy").alias("cfy"),
        F.sum("cyy").alias("cyy"),
        F.count_if(F.col("cff") > 0).alias("mixed_cells"),
    )
    beta = F.try_divide(F.col("cfy"), F.col("cff"))
    dof = F.col("records") - F.col("cells") - 1
    rss = F.greatest(F.col("cyy") - beta * F.col("cfy"), F.lit(0.0))
    se = F.when((dof > 0) & (F.col("cff") > 0), F.sqrt(rss / _d(dof) / F.col("cff")))
    n_a = F.col("records") - F.col("n_b")
    raw = F.try_divide(_d(F.col("sum_fy")), _d(F.col("n_b"))) - F.try_divide(
        _d(F.col("sum_y") - F.col("sum_fy")), _d(n_a)
    )
    return tot.select(
        *by,
        F.col("records").cast("bigint").alias("records"),
        F.col("cells").cast("bigint").alias("cells"),
        F.col("mixed_cells").cast("bigint").alias("mixed_cells"),
        raw.alias("raw_gap"),
        beta.alias("adjusted_gap"),
        se.alias("std_error"),
        (beta - F.lit(z) * se).alias("ci_low"),
        (beta + F.lit(z) * se).alias("ci_high"),
    )

