"""Cleaning jobs for record tables and raw CSV files."""

import json
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from gatelag.operators import deliveries
from gatelag.operators.cleaning import (
    KEEP_ALL,
    DropSwitches,
    lowercase_column_names,
    rejected,
)
from gatelag.operators.frames import repartition_if_small
from gatelag.operators.outliers import fit_bounds
from gatelag.operators.quality import plan_audited_cleaning
from gatelag.plans.layout import Layout
from gatelag.session import run_concurrently
from gatelag.sources import storage
from gatelag.sources.csv_files import read_lines
from gatelag.sources.flight_tables import read_records
from gatelag.sources.tables import write_table

log = logging.getLogger(__name__)


def run_cleaning(
    spark: SparkSession,
    source: str,
    target: str,
    report: str,
    drop: DropSwitches = KEEP_ALL,
    file_format: str = "parquet",
    source_format: str = "parquet",
) -> DataFrame:
    """Clean the raw or already cleaned records at `source`, and return the written table."""
    records = read_records(spark, source, source_format)
    storage.require_no_overlap(spark, source, target, report)
    return clean_and_report(records, target, report, drop, file_format)


def clean_and_report(
    records: DataFrame,
    target: str,
    report: str,
    drop: DropSwitches = KEEP_ALL,
    file_format: str = "parquet",
    **extra_counters: int,
) -> DataFrame:
    """Fit the outlier bounds on all records, then write the cleaned table and its JSON report.

    The first pass reads only the six measure columns. The second cleans and writes the records,
    collecting the report's counters with an `Observation`. They are collected in the write's result
    stage, where Spark counts a retried task only once.
    """
    records = lowercase_column_names(records).drop("loaded_at")
    bounds = fit_bounds(records)
    plan = plan_audited_cleaning(repartition_if_small(records), bounds, drop)
    observation = Observation()
    observed = plan.records.observe(observation, expr(plan.report_json))
    cleaned = write_table(plan.cleaned(observed), target, file_format)
    report_data = (
        json.loads(observation.get["report"])
        | extra_counters
        | {"winsor_bounds": bounds}
    )
    storage.write_json(records.sparkSession, report, report_data)
    log.info("Kept %(output_rows)d of %(input_rows)d records", report_data)
    return cleaned


def run_cleaning_report(
    spark: SparkSession, source: str, report: str, drop: DropSwitches = KEEP_ALL
) -> None:
    """Write the same report as `run_cleaning`, without the cost of writing the cleaned table."""
    records = lowercase_column_names(read_records(spark, source))
    storage.require_no_overlap(spark, source, report)
    bounds, counters = run_concurrently(
        spark,
        lambda: fit_bounds(records),
        lambda: plan_audited_cleaning(
            repartition_if_small(records), drop=drop
        ).report(),
    )
    storage.write_json(spark, report, counters | {"winsor_bounds": bounds})


def run_quarantine(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Write rejected records with their raw values and rejection reason, for correction."""
    records = read_records(spark, source)
    storage.require_no_overlap(spark, source, target)
    return write_table(rejected(repartition_if_small(records)), target)


def run_file_cleaning(
    spark: SparkSession,
    source: str,
    layout: Layout,
    drop: DropSwitches = KEEP_ALL,
    file_format: str = "csv",
) -> DataFrame:
    """Clean the CSV files at `source` into a single table and return it."""
    storage.require_exists(spark, source, "folder of CSV files")
    storage.require_no_overlap(
        spark, source, layout.table(""), layout.report("cleaning")
    )
    return clean_lines(read_lines(spark, source), layout, drop, file_format)


def ingest_lines(lines: DataFrame, target: str) -> DataFrame:
    """Parse raw CSV lines and write them partitioned by status, in one pass.

    Under `target`, the `status=ok` partition holds the parsed records. `status=malformed` is the
    quarantine, and the only partition that keeps each line's original text.
    """
    if lines.isEmpty():
        raise ValueError("There are no delivered lines to read")
    parsed = deliveries.parse_lines(lines)
    malformed_text = expr(f"if(status = '{deliveries.MALFORMED}', line_text, NULL)")
    return write_table(
        parsed.withColumn("line_text", malformed_text), target, partition="status"
    )


def clean_lines(
    lines: DataFrame,
    layout: Layout,
    drop: DropSwitches = KEEP_ALL,
    file_format: str = "csv",
) -> DataFrame:
    """Ingest raw CSV lines, then clean the records of all files with shared outlier bounds."""
    ingested = ingest_lines(lines, layout.table("ingested"))
    return clean_and_report(
        deliveries.filter_valid_records(ingested),
        layout.table("cleaned"),
        layout.report("cleaning"),
        drop,
        file_format,
        malformed_lines=deliveries.malformed_lines(ingested).count(),
    )
