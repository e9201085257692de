"""Schemas and DataFrame readers for the JSON reports."""

from collections.abc import Iterable
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from gatelag.functions.sql import literal, rows
from gatelag.operators.frames import (
    block_filter_pushdown,
    repartition_if_small,
    with_columns,
)
from gatelag.operators.metrics import AVERAGES, METRIC_NAMES, SUMMARY_METRICS
from gatelag.schema import DELAY_CLASSES, build_ddl
from gatelag.session import apply_default_settings
from gatelag.sources import storage

ROW_COUNTERS = (
    "input_rows",
    "output_rows",
    "invalid_sched_block_rows_removed",
    "invalid_actual_block_rows_removed",
    "cancelled_rows",
    "diverted_rows",
    "dropped_cancelled_rows",
    "dropped_diverted_rows",
)

CLEANING_REPORT_SCHEMA = (
    f"{build_ddl(ROW_COUNTERS, 'bigint')}, "
    "missing_before map<string, bigint>, missing_after map<string, bigint>, "
    "winsor_bounds map<string, struct<lower double, upper double>>"
)

_CLASS_ENTRY_SCHEMA = (
    "struct<precision double, recall double, `f1-score` double, support double>"
)
_MODEL_ENTRY_SCHEMA = (
    f"struct<{build_ddl(SUMMARY_METRICS, 'double')}, confusion_matrix array<array<bigint>>, "
    f"classification_report struct<{', '.join(f'`{k}` {_CLASS_ENTRY_SCHEMA}' for k in DELAY_CLASSES)}>>"
)
TRAINING_REPORT_SCHEMA = f"struct<dataset_shape array<bigint>, metrics_summary map<string, {_MODEL_ENTRY_SCHEMA}>>"


def read_cleaning_report(spark: SparkSession, location: str) -> DataFrame:
    """Read a cleaning report as a single nested row."""
    storage.require_exists(spark, location, "cleaning report")
    reader = spark.read.schema(CLEANING_REPORT_SCHEMA)
    return reader.json(location, multiLine=True, mode="FAILFAST")


def flatten_cleaning_report(report_df: DataFrame) -> DataFrame:
    """Flatten a nested cleaning report into rows of `section`, `name` and `value`."""
    sections = {
        "rows": f"map({', '.join(f'{literal(name)}, {name}' for name in ROW_COUNTERS)})",
        "missing_before": "missing_before",
        "missing_after": "missing_after",
        "winsor_lower": "transform_values(winsor_bounds, (name, bounds) -> bounds.lower)",
        "winsor_upper": "transform_values(winsor_bounds, (name, bounds) -> bounds.upper)",
    }
    section_rows = (
        {"section": literal(name), "entries": f"cast({entries} AS map<string, double>)"}
        for name, entries in sections.items()
    )
    sections_df = report_df.selectExpr(rows(section_rows))
    return sections_df.selectExpr("section", "explode(entries) AS (name, value)")


def metrics_summary(metric_rows: Iterable[Row]) -> dict[str, dict[str, Any]]:
    """Build a training report's `metrics_summary` from one row of metrics per model."""
    return {row.model_key: _build_model_entry(row) for row in metric_rows}


def read_training_reports(spark: SparkSession, location: str) -> DataFrame:
    """Read training reports from a file, directory or glob, using each file path as `run_id`."""
    storage.require_exists(spark, location, "training report")
    files_df = spark.read.text(location, wholetext=True)
    return parse_training_reports(
        files_df.selectExpr("_metadata.file_path AS run_id", "value AS report_json")
    )


def parse_training_reports(raw_df: DataFrame) -> DataFrame:
    """Return `run_id` and `report`, which is null unless `report_json` is exactly one JSON object.

    Values of the wrong type become null without affecting other fields. Spark's JSON parsers ignore
    trailing content after the first value, so the text is parsed as the first element of an array
    whose second element must equal the text's hash.

    For duplicate keys, the last value is used. Spark reads that setting at execution time, so it
    remains set on the session.
    """
    apply_default_settings(
        raw_df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    )
    checksum = "xxhash64(report_json)"
    parsed_df = with_columns(
        repartition_if_small(raw_df),
        items=f"try_parse_json(concat('[', report_json, ',', {checksum}, ']'))",
    )
    is_valid = f"try_variant_get(items, '$[1]', 'bigint') = {checksum}"
    report = f"try_variant_get(items, '$[0]', {literal(TRAINING_REPORT_SCHEMA)})"
    return block_filter_pushdown(
        parsed_df.selectExpr("run_id", f"if({is_valid}, {report}, NULL) AS report")
    )


def _build_model_entry(row: Row) -> dict[str, Any]:
    report: dict[str, Any] = {}
    for label, support in enumerate(row.class_support):
        scores = {
            name: row[f"class_{metric}"][label] for metric, name in METRIC_NAMES.items()
        }
        report[str(label)] = scores | {"support": support}
    report["accuracy"] = row.accuracy
    for average in AVERAGES:
        scores = {
            name: row[f"{metric}_{average}"] for metric, name in METRIC_NAMES.items()
        }
        report[f"{average} avg"] = scores | {"support": row.scored_rows}
    return {
        **{metric: row[metric] for metric in SUMMARY_METRICS},
        "classification_report": report,
        "confusion_matrix": row.confusion_matrix,
    }
