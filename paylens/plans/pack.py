"""One run that cleans the records and writes every report table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.plans import breakdowns, ingest, reports, statistics
from paylens.plans.common import from_snapshot
from paylens.session import new_run_dir

# Report tables the pack writes, by table name.
PACK = {
    "salary_by_age_band": reports.salary_by_age_band,
    "salary_by_gender": reports.salary_by_gender,
    "salary_by_title_and_gender": reports.salary_by_title_and_gender,
    "gender_gap_by_title": reports.gender_gap_by_title,
    "gender_gap_tally": reports.gender_gap_tally,
    "salary_by_education": reports.salary_by_education,
    "salary_by_experience_band": reports.salary_by_experience_band,
    "experience_growth": reports.experience_growth,
    "salary_by_title": reports.salary_by_title,
    "top_titles": reports.top_titles,
    "top_titles_min_count": reports.top_titles_min_count,
    "bottom_titles_min_count": reports.bottom_titles_min_count,
    "gender_share_by_title": reports.gender_share_by_title,
    "male_dominated_titles": reports.male_dominated_titles,
    "female_dominated_titles": reports.female_dominated_titles,
    "male_dominated_salary": reports.male_dominated_salary,
    "female_dominated_salary": reports.female_dominated_salary,
    "dominated_title_detail": reports.dominated_title_detail,
    "title_salary_by_education": reports.title_salary_by_education,
    "title_salary_by_experience": reports.title_salary_by_experience,
    "progression_bachelors": reports.progression_bachelors,
    "progression_masters": reports.progression_masters,
    "progression_phd": reports.progression_phd,
    "progression_software_engineer": reports.progression_software_engineer,
    "title_summary": breakdowns.title_summary,
    "cohort_means_by_spec": breakdowns.cohort_means_by_spec,
    "band_summary_by_spec": breakdowns.band_summary_by_spec,
    "salary_median_by_title": statistics.salary_median_by_title,
    "education_label_audit": ingest.education_label_audit,
    "data_quality_profile": ingest.data_quality_profile,
}


def report_pack(spark: SparkSession, folder: str) -> DataFrame:
    """Write the cleaned snapshot and every report table below a new run folder.

    Reports on cleaned records read the snapshot.  Returns one row per table
    written: its name, path and row count, counted from the stored table.
    """
    root = new_run_dir(spark, "report_pack")
    snapshot = ingest.write_clean_snapshot(spark, folder)
    written = [("clean_snapshot", snapshot)]
    for name, query in PACK.items():
        path = f"{root}/{name}"
        with from_snapshot(snapshot):
            query(spark, folder).write.parquet(path)
        written.append((name, path))
    counts = [
        spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.lit(path).alias("path"), F.col("rows").cast("bigint")
        )
        for name, path in written
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
