"""Queries that clean raw flight records and report on data quality."""

import datetime

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import network, quality
from gatelag.operators.cleaning import DropSwitches
from gatelag.plans import increments
from gatelag.plans.clean import run_cleaning, run_cleaning_report, run_quarantine
from gatelag.queries.inputs import create_project, table, table_path, load_valid_records
from gatelag.schema import MEASURES
from gatelag.sources.reports import (
    ROW_COUNTERS,
    flatten_cleaning_report,
    read_cleaning_report,
)

# Records loaded before this date form the initial load; the rest are loaded incrementally.
INCREMENTAL_START_DATE = datetime.date(2023, 1, 1)


def clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast and clean raw flights, adding minutes of day, event times and clipped measures.

    This is the base table for downstream stages. It has one row per valid record, including
    redelivered duplicates, and is written along with a JSON report.
    """
    layout = create_project(spark, "clean")
    source = table_path(data_dir, "flights_raw")
    return run_cleaning(
        spark, source, layout.table("cleaned"), layout.report("cleaning")
    )


def reclean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current rules to an older, partially cleaned extract, fitting its own bounds.

    The output has the same columns as `clean_flights`, so old and new data can be combined.
    """
    layout = create_project(spark, "reclean")
    source = table_path(data_dir, "flights_extract")
    return run_cleaning(
        spark, source, layout.table("cleaned"), layout.report("cleaning")
    )


def clean_operated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write cleaned flights without cancellations or diversions, and return one row of counters.

    Modelling only needs these flights. The `dropped_*` counters sum the flags over all input
    records, so a record can contribute to more than one counter.
    """
    layout = create_project(spark, "clean-operated")
    source = table_path(data_dir, "flights_raw")
    options = DropSwitches(cancelled=True, diverted=True)
    run_cleaning(
        spark, source, layout.table("cleaned"), layout.report("cleaning"), options
    )
    report = read_cleaning_report(spark, layout.report("cleaning"))
    return report.select(*ROW_COUNTERS).drop("cancelled_rows", "diverted_rows")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning report for the raw records: row counts, missing values and bounds.

    Each row has a `section`, `name` and `value`. A run reconciles when the input count minus both
    removed-row counts equals the output count.
    """
    return _build_report_rows(spark, table_path(data_dir, "flights_raw"))


def reclean_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning report for the partially cleaned extract, showing remaining issues."""
    return _build_report_rows(spark, table_path(data_dir, "flights_extract"))


def missing_value_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values of each raw column that end up null after casting, by cause.

    Each value is counted once, under the first matching cause or as usable. This tells the data
    provider whether to fix missing values, formatting or invalid times.
    """
    return quality.missing_value_causes(table(spark, data_dir, "flights_raw"))


def rejected_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected records and return the columns needed to correct them.

    Values remain raw strings. Each input record appears either here or in `clean_flights`.
    """
    target = create_project(spark, "rejected").table("rejected")
    return run_quarantine(spark, table_path(data_dir, "flights_raw"), target).select(
        "record_id",
        "reason",
        *network.FLIGHT_KEY,
        "crs_dep_time",
        "crs_arr_time",
        "dep_time",
        "arr_time",
        "cancelled",
        "diverted",
    )


def monthly_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise cleaning outcomes and late-arriving records by load month.

    A sudden change shows when a feed degraded. A record is late if it is loaded more than 30 days
    after its flight.
    """
    return quality.monthly_load_quality(table(spark, data_dir, "flights_raw"))


def append_new_loads(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Append an incremental load using the base table's bounds and return the clipped measures.

    Refitting the bounds would change rows that were already published. Records loaded before
    `cutoff` form the base table, and `appended` flags the rest.
    """
    base_df, incremental_df = _split_loads(spark, data_dir, cutoff)
    target = create_project(spark, "append").table("cleaned")
    increments.write_base(base_df, target)
    return increments.append_load(incremental_df, target).select(
        "record_id", "appended", "fl_date", *(f"{name}_clean" for name in MEASURES)
    )


def merge_restated_flights(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = INCREMENTAL_START_DATE
) -> DataFrame:
    """Upsert an incremental load into the base table and return each flight's latest outcome.

    Unlike `clean_flights`, this deduplicates by flight key: date, airline code, flight number and
    airports. The latest loaded record replaces the whole row; `versions` counts records per key.
    """
    base_df, incremental_df = _split_loads(spark, data_dir, cutoff)
    target = create_project(spark, "merge").table("flights")
    increments.merge_load(base_df, target)
    return increments.merge_load(incremental_df, target).select(
        "record_id",
        "loaded_at",
        *network.FLIGHT_KEY,
        "dep_delay",
        "arr_delay",
        "cancelled",
        "diverted",
        "versions",
    )


def airport_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport's canonical city and state, and its number of spelling variants.

    The most frequent spelling across departures and arrivals is used, so reports can label
    airports consistently.
    """
    return network.airport_directory(load_valid_records(spark, data_dir))


def schedule_block_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the block time derived from local times with the published duration, per route.

    Both are model features. A route's typical gap is its time-zone offset; flights that deviate
    from it should be investigated.
    """
    return network.compute_block_time_gaps(table(spark, data_dir, "flight_history"))


def _build_report_rows(spark: SparkSession, source: str) -> DataFrame:
    report_path = create_project(spark, "cleaning-report").report("cleaning")
    run_cleaning_report(spark, source, report_path)
    return flatten_cleaning_report(read_cleaning_report(spark, report_path))


def _split_loads(
    spark: SparkSession, data_dir: str, cutoff: datetime.date
) -> tuple[DataFrame, DataFrame]:
    raw_df = table(spark, data_dir, "flights_raw")
    before_cutoff = f"loaded_at < TIMESTAMP_NTZ '{cutoff}'"
    return raw_df.filter(before_cutoff), raw_df.filter(f"NOT {before_cutoff}")
