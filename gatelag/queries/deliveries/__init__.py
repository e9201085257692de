"""Queries over delivered CSV files, stored in a table with one row per line."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.deliveries import audit_files
from gatelag.plans.clean import clean_lines, ingest_lines
from gatelag.queries.inputs import create_project, table


def ingest_flight_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each data line into the 32 source columns, or flag it as malformed.

    Fields are mapped using each file's header and remain strings. Valid lines are written to a
    table, and malformed lines are quarantined with their raw text.
    """
    target = create_project(spark, "ingest").table("ingested")
    return ingest_lines(table(spark, data_dir, "flight_lines"), target).drop(
        "line_text"
    )


def audit_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file against the source schema and count its valid and malformed lines.

    Run this before loading to reject a delivery rather than fill missing columns with nulls. Files
    with no records are included.
    """
    return audit_files(table(spark, data_dir, "flight_lines"))


def clean_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and combine all files into one CSV dataset, even if their headers differ.

    Outlier bounds are shared across files. `file_name` and `line_no` trace each row back to its
    source.
    """
    return clean_lines(
        table(spark, data_dir, "flight_lines"), create_project(spark, "clean-files")
    )
