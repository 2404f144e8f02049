"""Comparisons between people who hold like jobs: pay beside the peers' median,
the gender gap split by cause, pay development at a constant mix of jobs, and
the label clean-up and anonymous release that such comparisons need."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.bands import AGE_BANDS, EXPERIENCE_BANDS, band_label
from paylens.functions.exact import exact_sum, half_away_ratio, money
from paylens.functions.text import ANY_WHITE_SPACE
from paylens.operators.cleaning import clean_records
from paylens.operators.peers import MOST_SENT, lookup, lookup_counted, peer_medians, release_shared
from paylens.operators.repairs import in_expected_unit
from paylens.operators.segments import broadest, gap_segments
from paylens.plans.common import CLEANED_CTE, cleaned, raw_records, sql_band, table_path
from paylens.schema import PAY_COLUMNS, TEXT_COLUMNS
from paylens.session import ensure_checkpoint_dir, new_run_dir
from paylens.sources.exports import classify_lines
from paylens.sources.snapshot import read_snapshot, write_snapshot
from paylens.sources.tables import read_table, spread
from paylens.streaming.exports import utc_date

_AGE_SQL = sql_band("age", AGE_BANDS)
_EXP_SQL = sql_band("years_of_experience", EXPERIENCE_BANDS)


def _experience_band() -> Column:
    return band_label(F.col("years_of_experience"), EXPERIENCE_BANDS).alias("experience_band")


def _beside_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned record with its peers' number and median salary.

    Peers share title, education and experience band; where fewer than five
    have a salary, title and experience band; else the title.
    """
    lists = [["job_title", "education_level", "experience_band"], ["job_title", "experience_band"], ["job_title"]]
    return peer_medians(cleaned(spark, folder).select("*", _experience_band()), "salary", lists, 5)


def pay_position_among_peers(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned record with the median salary of its peers and its own salary as a ratio of it."""
    found = _beside_peers(spark, folder)
    ratio = F.try_divide(F.col("salary").cast("double"), F.col("peer_median"))
    return found.select(*PAY_COLUMNS, "peer_columns", "peers", "peer_median", ratio.alias("pay_ratio"))


PAY_POSITION_AMONG_PEERS_SQL = f"""
WITH {CLEANED_CTE},
r AS (SELECT *, {_EXP_SQL} AS band FROM cleaned),
a AS (SELECT job_title, education_level, band, count(salary) AS n, median(salary) AS m FROM r GROUP BY ALL HAVING n >= 5),
b AS (SELECT job_title, band, count(salary) AS n, median(salary) AS m FROM r GROUP BY ALL HAVING n >= 5),
c AS (SELECT job_title, count(salary) AS n, median(salary) AS m FROM r GROUP BY ALL HAVING n >= 5)
SELECT r.age, r.gender, r.education_level, r.job_title, r.years_of_experience, r.salary,
       CASE WHEN a.n > 0 THEN 3 WHEN b.n > 0 THEN 2 WHEN c.n > 0 THEN 1 END AS peer_columns,
       coalesce(a.n, b.n, c.n) AS peers, coalesce(a.m, b.m, c.m) AS peer_median,
       r.salary / nullif(coalesce(a.m, b.m, c.m), 0) AS pay_ratio
FROM r
LEFT JOIN a ON a.job_title = r.job_title AND a.education_level = r.education_level AND a.band = r.band
LEFT JOIN b ON b.job_title = r.job_title AND b.band = r.band
LEFT JOIN c ON c.job_title = r.job_title
"""


def gender_gap_decomposition(spark: SparkSession, folder: str) -> DataFrame:
    """The male-minus-female pay gap, split into unequal pay in equal jobs and different jobs.

    A job is a title, education and experience band.  ``equal_jobs`` compares
    women with the men of their own job, ``job_mix`` prices the different
    spread over jobs that both hold, and the last two parts stem from jobs that
    only men or only women hold.
    """
    salary, gender = F.col("salary"), F.col("gender")
    people = cleaned(spark, folder).where(salary.isNotNull() & gender.isin("Male", "Female"))
    men, women = gender == "Male", gender == "Female"
    jobs = people.groupBy("job_title", "education_level", _experience_band()).agg(
        F.count_if(men).alias("men"), exact_sum(F.when(men, salary)).alias("men_pay"),
        F.count_if(women).alias("women"), exact_sum(F.when(women, salary)).alias("women_pay"),
    )
    shared = (F.col("men") > 0) & (F.col("women") > 0)

    def mean(total: Column, number: Column) -> Column:
        return F.try_divide(F.sum(total).cast("double"), F.sum(number).cast("double"))

    def in_shared(value: Column) -> Column:
        return F.when(shared, value)

    as_men = F.col("women") * F.col("men_pay").cast("double") / F.col("men")
    means = jobs.agg(
        mean(F.col("men_pay"), F.col("men")).alias("m"),
        mean(F.col("women_pay"), F.col("women")).alias("f"),
        mean(in_shared(F.col("men_pay")), in_shared(F.col("men"))).alias("ms"),
        mean(in_shared(F.col("women_pay")), in_shared(F.col("women"))).alias("fs"),
        mean(in_shared(as_men), in_shared(F.col("women"))).alias("c"),
    )
    parts = {"total": "m - f", "equal_jobs": "c - fs", "job_mix": "ms - c", "men_only_jobs": "m - ms", "women_only_jobs": "fs - f"}
    rows = [F.struct(F.lit(k).alias("component"), F.round(F.expr(v), 4).alias("amount")) for k, v in parts.items()]
    return means.select(F.inline(F.array(*rows)))


GENDER_GAP_DECOMPOSITION_SQL = f"""
WITH {CLEANED_CTE},
p AS (SELECT gender, salary, job_title, education_level, {_EXP_SQL} AS band FROM cleaned
      WHERE salary IS NOT NULL AND gender IN ('Male', 'Female')),
q AS (SELECT *, avg(salary) FILTER (WHERE gender = 'Male') OVER job AS male_mean,
             count(DISTINCT gender) OVER job = 2 AS shared
      FROM p WINDOW job AS (PARTITION BY job_title, education_level, band)),
s AS (SELECT avg(salary) FILTER (WHERE gender = 'Male') AS m, avg(salary) FILTER (WHERE gender = 'Female') AS f,
             avg(salary) FILTER (WHERE gender = 'Male' AND shared) AS ms,
             avg(salary) FILTER (WHERE gender = 'Female' AND shared) AS fs,
             avg(male_mean) FILTER (WHERE gender = 'Female' AND shared) AS c FROM q)
SELECT 'total' AS component, round(m - f, 4) AS amount FROM s
UNION ALL SELECT 'equal_jobs', round(c - fs, 4) FROM s
UNION ALL SELECT 'job_mix', round(ms - c, 4) FROM s
UNION ALL SELECT 'men_only_jobs', round(m - ms, 4) FROM s
UNION ALL SELECT 'women_only_jobs', round(fs - f, 4) FROM s
"""


def constant_mix_pay_index(spark: SparkSession, folder: str) -> DataFrame:
    """Per export month, an index of pay that changes of titles and experience in the deliveries don't move.

    Each month is compared with the one before over the jobs (title and
    experience band) found in both, weighted by the earlier month's records;
    the first month is 100.  The index ends (NULL) where two months share no job.
    """
    ensure_checkpoint_dir(spark)
    lines = classify_lines(spread(read_table(spark, table_path(folder, "pay_export_lines")))).where("accepted AND salary IS NOT NULL")
    month = F.trunc(utc_date(F.col("exported_at")), "month").alias("export_month")
    job = ["job_title", "experience_band"]
    cells = clean_records(lines).groupBy(month, "job_title", _experience_band())
    cells = cells.agg(F.count(F.lit(1)).alias("n"), exact_sum(F.col("salary")).alias("pay")).checkpoint()
    # One row per month from here on, so an unpartitioned window stays small.
    in_time = Window.orderBy("export_month")
    months = cells.groupBy("export_month").agg(F.sum("n").alias("records"), F.sum("pay").alias("pay"))
    months = months.withColumn("previous", F.lag("export_month").over(in_time))
    before = cells.select(F.col("export_month").alias("previous"), *job, F.col("n").alias("n0"), F.col("pay").alias("pay0"))
    both = lookup(cells.join(months.select("export_month", "previous"), "export_month"), before, ["previous", *job], nulls_match=True)
    repriced = F.sum(F.col("n0") * F.col("pay").cast("double") / F.col("n"))
    change = both.where("n0 IS NOT NULL").groupBy("export_month").agg(F.try_divide(repriced, F.sum("pay0").cast("double")).alias("change"))
    factor = F.when(F.col("previous").isNull(), F.lit(1.0)).otherwise(F.col("change"))
    steps = months.join(change, "export_month", "left").withColumn("factors", F.collect_list(F.struct(factor.alias("by"))).over(in_time))
    index = F.aggregate("factors", F.lit(100.0), lambda total, step: total * step["by"])
    mean = half_away_ratio(F.col("pay"), F.col("records"), 2)
    return steps.select("export_month", F.col("records").cast("bigint"), money(mean).alias("avg_sal"), index.alias("pay_index"))


def _trimmed(records: DataFrame) -> DataFrame:
    """Cleaned records whose labels have no outer white space, before and after cleaning."""
    bare = {c: F.trim(F.col(c), F.lit(ANY_WHITE_SPACE)) for c in TEXT_COLUMNS}
    return clean_records(records.withColumns(bare)).withColumn("education_level", bare["education_level"])


def one_spelling(raw: DataFrame) -> DataFrame:
    """The cleaned records with one spelling per gender, education level and title.

    Outer white space goes; values that differ only in letter case take their
    most frequent spelling, or the first by code points on a tie.  The rarer
    spellings of a column are few and go to every task, so records stay where
    they are instead of meeting by gender or education level.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    records = _trimmed(raw)
    # Combinations of labels are counted first: they are far fewer than records.
    combinations = _trimmed(raw.groupBy(*TEXT_COLUMNS).agg(F.count(F.lit(1)).alias("n")))
    labels = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("label")) for c in TEXT_COLUMNS]))
    counts = combinations.select("n", labels).where("label IS NOT NULL").groupBy("column", "label").agg(F.sum("n").alias("records"))
    best = F.min(F.struct(-F.col("records"), F.col("label"))).over(Window.partitionBy("column", F.lower("label")))["label"]
    spellings = counts.select("column", "label", "records", best.alias("_best")).checkpoint()
    for c in TEXT_COLUMNS:
        known = spellings.where(F.col("column") == c).select(F.col("label").alias(c), "records", "_best")
        rarer = known.where(F.col(c) != F.col("_best"))
        # Too many of them are looked up among all labels, of which the common ones still go to every task.
        table = rarer if rarer.count() <= MOST_SENT else known
        records = lookup_counted(records, table, [c], nulls_match=False).withColumn(c, F.coalesce("_best", c)).drop("_best", "records")
    return records.select(*PAY_COLUMNS)


def harmonized_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records with one spelling per gender, education level and title, stored as a new table."""
    records = one_spelling(raw_records(spark, folder))
    return read_snapshot(spark, write_snapshot(records, new_run_dir(spark, "harmonized_snapshot")))


_SPACE_SQL = " || ".join(f"chr({ord(c)})" for c in ANY_WHITE_SPACE)


def _one_spelling(col: str) -> str:
    return (
        f"CASE WHEN {col} IS NOT NULL THEN (SELECT label FROM best b WHERE b.col = '{col}' AND b.folded = lower(h.{col})) END AS {col}"
    )


HARMONIZED_SNAPSHOT_SQL = f"""
WITH t AS (SELECT age, trim(gender, {_SPACE_SQL}) AS gender, trim(education_level, {_SPACE_SQL}) AS education_level,
                  trim(job_title, {_SPACE_SQL}) AS job_title, years_of_experience, salary FROM pay_records),
h AS (SELECT age, gender,
             trim(CASE WHEN suffix(education_level, ' Degree') THEN replace(education_level, ' Degree', '')
                       ELSE education_level END, {_SPACE_SQL}) AS education_level,
             job_title, years_of_experience, salary
      FROM t WHERE education_level IS DISTINCT FROM ''),
v AS ({" UNION ALL ".join(f"SELECT '{c}' AS col, {c} AS label, count(*) AS n FROM h WHERE {c} IS NOT NULL GROUP BY {c}" for c in TEXT_COLUMNS)}),
best AS (SELECT col, lower(label) AS folded, label FROM v
         QUALIFY row_number() OVER (PARTITION BY col, lower(label) ORDER BY n DESC, label) = 1)
SELECT age, {_one_spelling("gender")}, {_one_spelling("education_level")}, {_one_spelling("job_title")},
       years_of_experience, salary FROM h
"""


def anonymized_pay_release(spark: SparkSession, folder: str) -> DataFrame:
    """Salaries with personal attributes that at least five released records share, stored as a new table.

    Rare combinations lose title, age band, education and experience band, in
    this order, until five are alike; records that stay rare are withheld.
    """
    profile = ["age_band", "gender", "education_level", "job_title", "experience_band"]
    age = band_label(F.col("age"), AGE_BANDS).alias("age_band")
    people = cleaned(spark, folder).select(age, "gender", "education_level", "job_title", _experience_band(), "salary")
    path = new_run_dir(spark, "anonymized_pay_release")
    released = release_shared(people, profile, ["job_title", "age_band", "education_level", "experience_band"], 5)
    released.select(*profile, "salary").write.parquet(path)
    return read_table(spark, path)


def _release_round(number: int, hidden: str) -> str:
    return f"""
r{number} AS (SELECT *, count(*) OVER (PARTITION BY age_band, gender, education_level, job_title, experience_band) AS n{number}
       FROM (SELECT * REPLACE ('*' AS {hidden}) FROM r{number - 1} WHERE n{number - 1} < 5))"""


_RELEASED = "SELECT age_band, gender, education_level, job_title, experience_band, salary FROM r{0} WHERE n{0} >= 5"

ANONYMIZED_PAY_RELEASE_SQL = f"""
WITH {CLEANED_CTE},
p AS (SELECT {_AGE_SQL} AS age_band, gender, education_level, job_title, {_EXP_SQL} AS experience_band, salary FROM cleaned),
r1 AS (SELECT *, count(*) OVER (PARTITION BY age_band, gender, education_level, job_title, experience_band) AS n1 FROM p),
{",".join(_release_round(i, c) for i, c in enumerate(["job_title", "age_band", "education_level", "experience_band"], 2))}
{" UNION ALL ".join(_RELEASED.format(i) for i in range(1, 6))}
"""


def repaired_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned records with salaries in the unit of their peers' median, stored as a table.

    Salaries less than a tenth of the median or more than ten times it were
    mistyped, for example in thousands, and are shifted by a power of ten.
    ``recorded_salary`` keeps the salary before.  The changed records are stored
    beside the table as a log, in ``changes``; the raw records aren't touched.
    """
    root = new_run_dir(spark, "repaired_snapshot")
    salary = F.col("salary")
    repaired = _beside_peers(spark, folder).withColumn("recorded_salary", salary).withColumn("salary", in_expected_unit(salary, F.col("peer_median")))
    repaired = repaired.select(*PAY_COLUMNS, "recorded_salary")
    repaired.write.parquet(f"{root}/records")
    stored = spark.read.schema(repaired.schema).parquet(f"{root}/records")
    stored.where("salary != recorded_salary").write.parquet(f"{root}/changes")
    return stored


REPAIRED_SNAPSHOT_SQL = f"""
WITH p AS ({PAY_POSITION_AMONG_PEERS_SQL}),
k AS (SELECT *, CASE WHEN salary > 0 AND peer_median > 0 AND (salary * 10.0 < peer_median OR salary > peer_median * 10)
                     THEN CAST(round(log10(peer_median / salary)) AS INTEGER) ELSE 0 END AS shift FROM p)
SELECT age, gender, education_level, job_title, years_of_experience,
       CASE WHEN shift > 0 THEN salary * CAST(pow(10, shift) AS BIGINT)
            WHEN shift < 0 THEN CAST(round(salary / pow(10, -shift)) AS BIGINT) ELSE salary END AS salary,
       salary AS recorded_salary
FROM k
"""


def pay_gap_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """The broadest groups of records in which men's and women's mean pay differ clearly.

    Groups share any mix of education, title, age band and experience band; a
    NULL stands for any value.  A group is left out if a broader one already
    shows the same gender paid less.
    """
    dims = ["education_level", "job_title", "age_band", "experience_band"]
    people = cleaned(spark, folder).where(F.col("salary").isNotNull() & F.col("gender").isin("Male", "Female")).select(
        "education_level", "job_title", band_label(F.col("age"), AGE_BANDS).alias("age_band"), _experience_band(), (F.col("gender") == "Male").alias("man"), "salary"
    )
    return broadest(gap_segments(people, dims), dims, "women_less").drop("women_less")


PAY_GAP_HOTSPOTS_SQL = f"""
WITH {CLEANED_CTE},
p AS (SELECT education_level AS e, job_title AS t, {_AGE_SQL} AS a, {_EXP_SQL} AS x, gender = 'Male' AS man, salary AS s
      FROM cleaned WHERE salary IS NOT NULL AND gender IN ('Male', 'Female')),
g AS (SELECT e, t, a, x, grouping(e) AS any_e, grouping(t) AS any_t, grouping(a) AS any_a, grouping(x) AS any_x,
             count(*) FILTER (man) AS mn, count(*) FILTER (NOT man) AS fn,
             sum(s) FILTER (man) AS ms, sum(s) FILTER (NOT man) AS fs,
             avg(s) FILTER (man) AS m, avg(s) FILTER (NOT man) AS f,
             var_samp(s) FILTER (man) AS mv, var_samp(s) FILTER (NOT man) AS fv
      FROM p GROUP BY CUBE (e, t, a, x)),
h AS (SELECT *, any_e + any_t + any_a + any_x AS free FROM g
      WHERE (any_e = 1 OR e IS NOT NULL) AND (any_t = 1 OR t IS NOT NULL)
        AND (any_a = 1 OR a IS NOT NULL) AND (any_x = 1 OR x IS NOT NULL) AND mn >= 5 AND fn >= 5
        AND 10 * abs(ms * fn - fs * mn) >= greatest(ms * fn, fs * mn) AND abs(m - f) > 4 * sqrt(mv / mn + fv / fn))
SELECT e AS education_level, t AS job_title, a AS age_band, x AS experience_band,
       mn AS male_n, fn AS female_n, m AS male_avg, f AS female_avg
FROM h WHERE NOT EXISTS (
    SELECT 1 FROM h b WHERE b.free > h.free AND (b.m > b.f) = (h.m > h.f) AND (b.e IS NULL OR b.e = h.e)
       AND (b.t IS NULL OR b.t = h.t) AND (b.a IS NULL OR b.a = h.a) AND (b.x IS NULL OR b.x = h.x))
"""


def promotion_pay_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Per role, what the step from junior to regular and from regular to senior pays at equal experience.

    ``pay_ratio`` is what the lower level would earn at the upper one's mean pay
    of each experience band, relative to what it earns, over the bands that both
    levels have.
    """
    title, salary = F.col("job_title"), F.col("salary")
    levels = {"junior": title.startswith("Junior "), "senior": title.startswith("Senior ")}
    levels["regular"] = ~levels["junior"] & ~levels["senior"]
    role = F.when(levels["regular"], title).otherwise(F.substring(title, F.lit(8), F.length(title))).alias("role")
    bands = cleaned(spark, folder).where(title.isNotNull() & salary.isNotNull()).groupBy(role, _experience_band()).agg(
        *(F.count_if(of).alias(f"{level}_n") for level, of in levels.items()), *(exact_sum(F.when(of, salary)).alias(f"{level}_pay") for level, of in levels.items())
    )

    def step(name: str, lower: str, upper: str) -> Column:
        parts = {"lower_n": f"{lower}_n", "lower_pay": f"{lower}_pay", "upper_n": f"{upper}_n", "upper_pay": f"{upper}_pay"}
        return F.struct(F.lit(name).alias("step"), *(F.col(c).alias(part) for part, c in parts.items()))

    steps = bands.select("role", F.inline(F.array(step("to_regular", "junior", "regular"), step("to_senior", "regular", "senior"))))
    both = (F.col("lower_n") > 0) & (F.col("upper_n") > 0)
    raised = F.col("lower_n") * F.try_divide(F.col("upper_pay").cast("double"), F.col("upper_n"))
    ratio = F.try_divide(F.sum(F.when(both, raised)), F.sum(F.when(both, F.col("lower_pay"))).cast("double"))
    found = steps.groupBy("role", "step").agg(F.sum("lower_n").alias("lower_n"), F.sum("upper_n").alias("upper_n"), ratio.alias("pay_ratio"))
    return found.where("lower_n > 0 AND upper_n > 0")


PROMOTION_PAY_STEPS_SQL = f"""
WITH {CLEANED_CTE},
r AS (SELECT CASE WHEN starts_with(job_title, 'Junior ') THEN 1 WHEN starts_with(job_title, 'Senior ') THEN 3 ELSE 2 END AS level,
             regexp_replace(job_title, '^(Junior|Senior) ', '') AS role, coalesce({_EXP_SQL}, '') AS band, salary
      FROM cleaned WHERE job_title IS NOT NULL AND salary IS NOT NULL),
b AS (SELECT role, level, band, count(*) AS n, avg(salary) AS mean FROM r GROUP BY ALL),
t AS (SELECT role, level, count(*) AS n FROM r GROUP BY ALL),
s AS (SELECT l.role, l.level, sum(l.n * u.mean) / nullif(sum(l.n * l.mean), 0) AS pay_ratio
      FROM b l JOIN b u ON u.role = l.role AND u.band = l.band AND u.level = l.level + 1 GROUP BY ALL)
SELECT l.role, CASE l.level WHEN 1 THEN 'to_regular' ELSE 'to_senior' END AS step, l.n AS lower_n, u.n AS upper_n, pay_ratio
FROM t l JOIN t u ON u.role = l.role AND u.level = l.level + 1 LEFT JOIN s ON s.role = l.role AND s.level = l.level
"""
