"""Schemas of the pay-record tables."""

from pyspark.sql import types as T

# Clean column names of a pay record, in export order.
PAY_COLUMNS = (
    "age",
    "gender",
    "education_level",
    "job_title",
    "years_of_experience",
    "salary",
)

# Header names as an HR export writes them, in the same order.
EXPORT_HEADERS = (
    "Age",
    "Gender",
    "Education Level",
    "Job Title",
    "Years of Experience",
    "Salary",
)

PAY_RECORD_SCHEMA = T.StructType(
    [
        T.StructField("age", T.IntegerType(), True),
        T.StructField("gender", T.StringType(), True),
        T.StructField("education_level", T.StringType(), True),
        T.StructField("job_title", T.StringType(), True),
        T.StructField("years_of_experience", T.DoubleType(), True),
        T.StructField("salary", T.LongType(), True),
    ]
)

EXPORT_LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("export_file", T.StringType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("exported_at", T.TimestampType(), True),
        T.StructField("received_at", T.TimestampType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

TEXT_COLUMNS = ("gender", "education_level", "job_title")
