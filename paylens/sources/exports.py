"""Ingesting delivered CSV export lines into pay records.

Each export file arrives as rows of (line_id, export_file, line_no,
exported_at, received_at, line).  Line 1 of a file is its header; every
other line becomes one pay record or one quarantined line.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paylens.functions.csvline import drop_one_cr, parse_pay_line, split_fields
from paylens.functions.text import BOM, LATIN1_BOM, header_name_col
from paylens.operators.cleaning import without_suffix_token
from paylens.schema import EXPORT_HEADERS, PAY_COLUMNS
from paylens.sources.tables import spread

RECORD_COLUMNS = ("export_file", "line_no", *PAY_COLUMNS)
QUARANTINE_COLUMNS = ("line_id", "export_file", "line_no", "line")
# Stored tables are read with their schemas: a run without lines leaves no file to infer one from.
MANIFEST = "export_file string, ingested_at timestamp, run string"
STORED_LINES = (
    "line_id long, export_file string, line_no int, line string, reason string, age int, gender string, "
    "education_level string, job_title string, years_of_experience double, salary long, run string, status string"
)


def header_fields(lines: DataFrame) -> DataFrame:
    """One row per export file and header position: the raw header and its column name.

    Fails the job if two headers of one file map to the same name.
    """
    headers = lines.where(F.col("line_no") == 1).select(
        "export_file", F.posexplode(F.split(drop_one_cr(F.col("line")), ",", -1)).alias("pos", "raw_header")
    )
    named = headers.select(
        "export_file",
        (F.col("pos") + 1).cast("int").alias("position"),
        "raw_header",
        header_name_col(F.col("raw_header")).alias("column_name"),
    )
    clash = F.count(F.lit(1)).over(Window.partitionBy("export_file", "column_name")) > 1
    message = F.concat(F.lit("duplicate column name in header of "), F.col("export_file"))
    return named.withColumn(
        "column_name", F.when(clash, F.raise_error(message).cast("string")).otherwise(F.col("column_name"))
    )


def unexpected_headers(lines: DataFrame) -> DataFrame:
    """Export files whose line 1 is missing or names other columns than the six of a pay record, in order.

    Lines are read by position whatever the header says, so these files may
    hold values in the wrong columns.  The first name may carry a real or a
    Latin-1-decoded byte-order mark.  One row per file and distinct unexpected
    header, NULL where there is none, with the file's number of other lines.
    """
    body = F.regexp_replace(drop_one_cr(F.col("line")), f"^(?:{BOM}|{LATIN1_BOM})", "")
    well_formed, fields = split_fields(body)
    expected = well_formed & (F.array(*fields) == F.array(*[F.lit(h) for h in EXPORT_HEADERS]))
    is_header = F.col("line_no") == 1
    per_file = lines.groupBy("export_file").agg(
        F.collect_set(F.when(is_header & ~F.coalesce(expected, F.lit(False)), F.col("line"))).alias("_other"),
        F.count_if(is_header).alias("_headers"),
        F.count_if(~is_header).alias("data_lines"),
    )
    shown = F.when(F.col("_headers") == 0, F.array(F.lit(None).cast("string"))).otherwise(F.col("_other"))
    return per_file.select("export_file", F.explode(shown).alias("header"), "data_lines")


def header_form(line: F.Column) -> F.Column:
    """'latin1_bom', 'bom' or 'plain': how a header line starts."""
    return (
        F.when(line.startswith(F.lit(LATIN1_BOM)), F.lit("latin1_bom"))
        .when(line.startswith(F.lit(BOM)), F.lit("bom"))
        .otherwise(F.lit("plain"))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every non-header line with ``accepted``, ``reason`` and its parsed fields.

    Each line is judged by itself, so batches and streams agree however the
    lines of a file are split; :func:`unexpected_headers` lists files to check.
    """
    accepted, reason, values = parse_pay_line(F.col("line"))
    return lines.where(F.col("line_no") > 1).select(
        "line_id",
        "export_file",
        "line_no",
        "exported_at",
        "received_at",
        "line",
        reason.alias("reason"),
        *[v.alias(k) for k, v in values.items()],
    ).withColumn("accepted", F.col("reason").isNull())


def accepted_records(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("accepted")).select(*RECORD_COLUMNS)


def status_rows(classified: DataFrame, clean: bool = False) -> DataFrame:
    """Classified lines in one layout for both outcomes, tagged by ``status``.

    Accepted rows keep their parsed values and drop the raw text; rejected
    rows keep the raw text and reason and drop the values.  Writing this once,
    partitioned by ``status``, parses every line once and yields the records
    table (``status=accepted``) and the quarantine table (``status=rejected``).
    With ``clean``, accepted records are cleaned in the same projection:
    blank-education records get ``status=dropped`` and ' Degree' is stripped.
    Everything is one projection, so no filter copies the parse expressions.
    """
    acc = F.col("accepted")
    edu = F.col("education_level")
    status = F.when(acc, F.lit("accepted")).otherwise(F.lit("rejected"))
    values = {c: F.col(c) for c in PAY_COLUMNS}
    if clean:
        status = F.when(~acc, F.lit("rejected")).when(edu.eqNullSafe(F.lit("")), F.lit("dropped")).otherwise(F.lit("accepted"))
        values["education_level"] = without_suffix_token(edu, " Degree")
    return classified.select(
        status.alias("status"),
        "line_id",
        "export_file",
        "line_no",
        F.when(~acc, F.col("line")).alias("line"),
        "reason",
        *[F.when(acc, v).alias(c) for c, v in values.items()],
    )


def records_of(status_table: DataFrame) -> DataFrame:
    """The accepted records of a status-partitioned table."""
    return status_table.where(F.col("status") == F.lit("accepted")).select(*RECORD_COLUMNS)


def quarantine_of(status_table: DataFrame) -> DataFrame:
    """The rejected lines of a status-partitioned table."""
    return status_table.where(F.col("status") == F.lit("rejected")).select(*QUARANTINE_COLUMNS, "reason")


def delivery_audit(lines: DataFrame) -> DataFrame:
    """Per export file: lines, header form, accepted and rejected lines, times and delay.

    One aggregation per file: the header's form is taken from line 1 inside the
    same aggregate, so no join is needed.
    """
    accepted, _, _ = parse_pay_line(F.col("line"))
    is_header = F.col("line_no") == 1
    per_file = spread(lines).groupBy("export_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max(F.when(is_header, header_form(F.col("line")))).alias("header_form"),
        F.count_if(~is_header & accepted).alias("accepted"),
        F.count_if(~is_header).alias("_data_lines"),
        F.min("exported_at").alias("exported_at"),
        F.min("received_at").alias("received_at"),
    )
    delay = (F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("exported_at"))).cast("double") / F.lit(3.6e9)
    return per_file.select(
        "export_file",
        F.col("lines").cast("bigint"),
        "header_form",
        F.col("accepted").cast("bigint"),
        (F.col("_data_lines") - F.col("accepted")).cast("bigint").alias("rejected"),
        "exported_at",
        "received_at",
        delay.alias("delay_hours"),
    )


def ingest_exports(spark: SparkSession, lines: DataFrame, root: str) -> str:
    """Write the records and the quarantine of every export file not yet ingested.

    Layout below ``root``: ``lines/run=<id>/status=accepted`` (the records),
    ``lines/run=<id>/status=rejected`` (the quarantine), both from one parse
    and one write, and the commit log ``manifest/run=<id>`` listing the files
    a run ingested.  The manifest is written last, so a run that dies
    part-way leaves output no reader sees, and its files are taken again by
    the next run.  Files already in the manifest are skipped, so each file is
    ingested once.  Returns ``root``.
    """
    run = uuid.uuid4().hex
    manifest = f"{root}/manifest"
    done = committed_files(spark, manifest)
    spread_lines = spread(lines)
    todo = spread_lines if done is None else spread_lines.join(done, "export_file", "left_anti")
    status_rows(classify_lines(todo)).write.partitionBy("status").parquet(f"{root}/lines/run={run}")
    todo.select("export_file").distinct().withColumn("ingested_at", F.current_timestamp()).write.parquet(
        f"{manifest}/run={run}"
    )
    return root


def committed_files(spark: SparkSession, manifest: str) -> DataFrame | None:
    """Files recorded in the manifest, or None before the first run."""
    try:
        return spark.read.schema(MANIFEST).parquet(manifest).select("export_file")
    except AnalysisException:
        return None


def read_committed(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the files that the manifest lists, each from the run that committed it.

    A run that died while writing its manifest may have listed some of its
    files; the others are taken from the run that ingested them later.
    """
    committed = spark.read.schema(MANIFEST).parquet(f"{root}/manifest").select("run", "export_file").distinct()
    lines = spark.read.schema(STORED_LINES).parquet(f"{root}/lines")
    return lines.join(committed, ["run", "export_file"], "left_semi").drop("run")
