"""Streaming queries that process all available input and return the contents of their sink."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.frames import repartition_if_small
from gatelag.operators.outliers import fit_bounds
from gatelag.queries.inputs import (
    create_project,
    get_or_train_forest,
    table,
    table_path,
)
from gatelag.schema import PREDICTION_SCHEMA, RAW_SCHEMA, SCHEDULE_SCHEMA
from gatelag.sources.reports import flatten_cleaning_report, read_cleaning_report
from gatelag.sources.workspace import checkpoint
from gatelag.streaming import flights, models
from gatelag.streaming.connectors import Sink, read_stream


def stream_clean_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append flight records as they arrive, using precomputed outlier bounds.

    Fixed bounds make cleaning stateless, so the output matches `clean_flights` regardless of
    micro-batch boundaries.
    """
    sink = _create_table_sink(spark, "cleaned")
    raw_stream = _read_raw_stream(spark, data_dir)
    history_df = table(spark, data_dir, "flights_raw")
    flights.start_cleaning(
        raw_stream, sink, lambda: fit_bounds(history_df)
    ).awaitTermination()
    return spark.read.parquet(sink.target)


def stream_clean_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean delivered CSV files incrementally as they arrive.

    Each file is processed in full in the first micro-batch that contains its name. Outlier bounds
    are precomputed over all files, so the final output matches `clean_flight_files`.
    """
    layout = create_project(spark, "stream")
    lines = table(spark, data_dir, "flight_lines")
    file_names = read_stream(
        spark, table_path(data_dir, "flight_lines"), "file_name string"
    ).distinct()
    flights.start_file_cleaning(
        file_names,
        lambda batch_df: lines.join(checkpoint(batch_df), "file_name", "left_semi"),
        Sink(layout.table("cleaned"), layout.checkpoint("files")),
        layout.table("quarantine"),
        lambda: lines,
    ).awaitTermination()
    return spark.read.parquet(layout.table("cleaned")).drop("batch")


def stream_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table incrementally from a stream of raw records.

    This keeps training data current without a batch rebuild. The final output matches
    `raw_to_model_ready`.
    """
    sink = _create_table_sink(spark, "model_ready")
    flights.start_model_ready(
        _read_raw_stream(spark, data_dir), sink
    ).awaitTermination()
    return spark.read.parquet(sink.target)


def stream_cleaning_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of the cleaning report's counters as records arrive.

    Totals are written after each micro-batch, so feed issues surface before the next batch report.
    """
    layout = create_project(spark, "stream")
    sink = Sink(layout.report("cleaning"), layout.checkpoint("totals"))
    flights.start_cleaning_totals(
        _read_raw_stream(spark, data_dir), sink
    ).awaitTermination()
    report_df = flatten_cleaning_report(read_cleaning_report(spark, sink.target))
    return report_df.selectExpr("section", "name", "bigint(value) AS total")


def stream_daily_delay_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily flight outcomes per airport, updating them when late records arrive.

    Records are grouped by flight date, no matter how late they arrive. There is one row per day
    and origin.
    """
    sink = _create_table_sink(spark, "daily_delay_mix")
    flights.start_daily_delay_mix(
        _read_raw_stream(spark, data_dir), sink
    ).awaitTermination()
    return (
        spark.read.schema(flights.DAILY_MIX_SCHEMA)
        .parquet(sink.target)
        .drop("flight_year")
    )


def stream_score_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a stream of scheduled flights with the saved random forest and append the results.

    The model is pinned when the stream first starts, so predictions match `score_upcoming_flights`.
    """
    _, model_path = get_or_train_forest(spark, data_dir)
    sink = _create_table_sink(spark, "forecast")
    schedule_stream = _read_table_stream(
        spark, data_dir, "upcoming_flights", SCHEDULE_SCHEMA
    )
    models.start_forecast(schedule_stream, sink, model_path).awaitTermination()
    return spark.read.parquet(sink.target)


def stream_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each model's accuracy and F1 per flight month as predictions arrive.

    Declining metrics indicate a stale model. Redelivered predictions are deduplicated.
    """
    sink = _create_table_sink(spark, "monthly_metrics")
    scored_stream = read_stream(
        spark, table_path(data_dir, "scored_flights"), PREDICTION_SCHEMA
    )
    models.start_monthly_metrics(scored_stream, sink).awaitTermination()
    return (
        spark.read.schema(models.MONTHLY_METRICS_SCHEMA)
        .parquet(sink.target)
        .drop("flight_year")
    )


def _create_table_sink(spark: SparkSession, name: str) -> Sink:
    layout = create_project(spark, "stream")
    return Sink(layout.table(name), layout.checkpoint(name))


def _read_raw_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_table_stream(spark, data_dir, "flights_raw", RAW_SCHEMA)


def _read_table_stream(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    path = table_path(data_dir, name)
    stream_df = read_stream(spark, path, schema)
    return repartition_if_small(
        stream_df, sized_like=spark.read.schema(schema).parquet(path)
    )
