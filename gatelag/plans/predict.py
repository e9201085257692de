"""Batch inference jobs that score held-out or scheduled flights with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import predictions
from gatelag.operators.frames import repartition_if_small
from gatelag.sources import storage
from gatelag.sources.flight_tables import read_model_ready
from gatelag.sources.models import load_model
from gatelag.sources.tables import read_table, write_table_with_count, write_table


def run_dashboard_predictions(
    spark: SparkSession,
    source: str,
    model_path: str,
    target: str,
    report: str,
    file_format: str = "parquet",
    source_format: str = "parquet",
) -> DataFrame:
    """Score the test split of the model-ready table, and write the predictions and a report."""
    for input_path in (source, model_path):
        storage.require_no_overlap(spark, input_path, target, report)
    table = read_model_ready(spark, source, source_format)
    saved = load_model(spark, model_path)
    scored = predictions.build_dashboard_table(
        saved.model, repartition_if_small(saved.split.test(table))
    )
    published, row_count = write_table_with_count(scored, target, file_format)
    report_data = {
        "input_data": source,
        "model_path": model_path,
        "output_table": target,
        "row_count": row_count,
        "column_count": len(scored.columns),
        "columns": scored.columns,
    }
    storage.write_json(spark, report, report_data)
    return published


def run_forecast(
    spark: SparkSession, source: str, model_path: str, target: str
) -> DataFrame:
    """Predict the delay class of every flight in the schedule table, and write the result."""
    schedule = read_table(spark, source, "schedule")
    storage.require_no_overlap(spark, source, target)
    model = load_model(spark, model_path).model
    return write_table(
        predictions.forecast(model, repartition_if_small(schedule)), target
    )
