"""The batch ingest takes each export file once, also across reruns and failed runs."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from paylens.sources import exports


def test_rerun_ingests_nothing_twice(spark, sf_small):
    lines = spark.read.parquet(os.path.join(sf_small, "pay_export_lines.parquet"))
    root = tempfile.mkdtemp(prefix="ingest-")
    exports.ingest_exports(spark, lines, root)
    first = exports.records_of(exports.read_committed(spark, root)).count()
    exports.ingest_exports(spark, lines, root)
    assert exports.records_of(exports.read_committed(spark, root)).count() == first


def test_uncommitted_run_is_invisible_and_retried(spark, odd):
    lines = spark.read.parquet(os.path.join(odd, "pay_export_lines.parquet"))
    files = [r[0] for r in lines.select("export_file").distinct().orderBy("export_file").collect()]
    root = tempfile.mkdtemp(prefix="ingest-")
    exports.ingest_exports(spark, lines.where(F.col("export_file") == files[0]), root)
    # A run that wrote its lines but died before its manifest entry.
    rest = lines.where(F.col("export_file") != files[0])
    exports.status_rows(exports.classify_lines(rest)).write.partitionBy("status").parquet(f"{root}/lines/run=dead")
    committed = exports.read_committed(spark, root)
    assert {r[0] for r in exports.records_of(committed).select("export_file").distinct().collect()} == {files[0]}
    exports.ingest_exports(spark, lines, root)
    got = exports.records_of(exports.read_committed(spark, root))
    want = exports.accepted_records(exports.classify_lines(lines))
    assert got.count() == want.count()
    assert got.select("export_file", "line_no").distinct().count() == want.count()
