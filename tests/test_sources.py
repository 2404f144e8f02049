"""CSV loading and header normalisation of export files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paylens.sources.csv import read_pay_csv
from paylens.sources.exports import header_fields


def test_csv_keeps_text_exactly_and_blanks_as_empty(spark, tmp_path):
    # An invented export: a Latin-1-decoded byte-order mark, quoted commas and quotes, blank fields.
    text = (
        "ï»¿Age,Gender,Education Level,Job Title,Years of Experience,Salary\n"
        '30,Female ,Bachelor\'s Degree,"Lead, ""Ops"" Désk",5,100\n'
        "41,,,,,\n"
        '29,Male,"",Analyst,3.5,90000\n'
    )
    path = tmp_path / "export.csv"
    path.write_text(text, encoding="utf-8")
    rows = read_pay_csv(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [
        (30, "Female ", "Bachelor's Degree", 'Lead, "Ops" Désk', 5.0, 100),
        (41, "", "", "", None, None),
        (29, "Male", "", "Analyst", 3.5, 90000),
    ]


def test_csv_with_unexpected_header_is_refused(spark, tmp_path):
    path = tmp_path / "other.csv"
    path.write_text("Age,Sex,Education Level,Job Title,Years of Experience,Salary\n30,Male,PhD,Lead,5,100\n")
    with pytest.raises(ValueError):
        read_pay_csv(spark, str(path))


def test_header_fields_map_each_position(spark):
    lines = spark.createDataFrame(
        [("a", 1, "﻿Age,Gender,Education Level,Job Title,Years of Experience,Salary\r"), ("a", 2, "1,2,3,4,5,6")],
        "export_file string, line_no int, line string",
    )
    got = [(r["position"], r["raw_header"], r["column_name"]) for r in header_fields(lines).orderBy("position").collect()]
    assert got[0] == (1, "﻿Age", "age") and got[-1] == (6, "Salary", "salary")
    assert [g[2] for g in got] == ["age", "gender", "education_level", "job_title", "years_of_experience", "salary"]


def test_header_fields_fail_on_clashing_names(spark):
    lines = spark.createDataFrame([("a", 1, "Age,age,Job Title")], "export_file string, line_no int, line string")
    with pytest.raises(Exception, match="duplicate column name"):
        header_fields(lines).select(F.col("column_name")).collect()


def test_csv_keeps_line_breaks_and_checks_every_header(spark, tmp_path):
    head = "Age,Gender,Education Level,Job Title,Years of Experience,Salary\n"
    (tmp_path / "a.csv").write_text(head + '30,Male,PhD,"Lead\nOps",5,100\n')
    assert read_pay_csv(spark, str(tmp_path)).collect()[0]["job_title"] == "Lead\nOps"
    # Gender and education change places in the second file.
    (tmp_path / "b.csv").write_text("Age,Education Level,Gender,Job Title,Years of Experience,Salary\n30,PhD,Male,Lead,5,100\n")
    with pytest.raises(Exception):
        read_pay_csv(spark, str(tmp_path)).collect()


def test_a_partly_written_manifest_adds_no_record_twice(spark, odd, tmp_path):
    from paylens.sources import exports

    lines = spark.read.parquet(f"{odd}/pay_export_lines.parquet")
    root = exports.ingest_exports(spark, lines, str(tmp_path / "whole"))
    want = exports.read_committed(spark, root).count()
    root = str(tmp_path / "torn")
    exports.status_rows(exports.classify_lines(lines)).write.partitionBy("status").parquet(f"{root}/lines/run=died")
    some = lines.select("export_file").distinct().orderBy("export_file").limit(3)
    some.withColumn("ingested_at", F.current_timestamp()).write.parquet(f"{root}/manifest/run=died")
    exports.ingest_exports(spark, lines, root)
    assert exports.read_committed(spark, root).count() == want
    empty = exports.ingest_exports(spark, lines.limit(0), str(tmp_path / "empty"))
    assert exports.read_committed(spark, empty).count() == 0
