"""Streaming queries for model scoring and performance monitoring."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from gatelag.operators.metrics import evaluate, filter_valid_predictions
from gatelag.operators.predictions import forecast
from gatelag.session import default_settings
from gatelag.sources.models import has_model, load_model, save_model
from gatelag.streaming.connectors import Sink

MONTHLY_METRICS_SCHEMA = (
    "model_key string, flight_month date, scored_rows bigint, correct bigint, accuracy double, "
    "f1_macro double, f1_weighted double"
)

# Keep state on local disk and upload only the changelog to the checkpoint after each micro-batch.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_forecast(
    schedule_df: DataFrame, sink: Sink, model_location: str
) -> StreamingQuery:
    """Append a forecast for each scheduled flight.

    The model artifacts needed for scoring are copied into the checkpoint on first start, so
    retraining does not change the predictions of a restarted query.
    """
    spark = schedule_df.sparkSession
    pinned_path = sink.pinned("model")
    if has_model(spark, pinned_path):
        saved_model = load_model(spark, pinned_path)
    else:
        saved_model = load_model(spark, model_location)
        save_model(spark, saved_model.for_scoring(), pinned_path)
    return sink.append(forecast(saved_model.model, schedule_df))


def start_monthly_metrics(predictions: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert metrics per model and flight month, deduplicating redelivered predictions.

    Duplicates can arrive arbitrarily late, so the state keeps one small key per prediction on disk.
    """
    valid_df = filter_valid_predictions(predictions).filter("fl_date IS NOT NULL")
    projected_df = valid_df.selectExpr(
        "flight_id",
        "model_key",
        "trunc(fl_date, 'month') AS flight_month",
        "actual_class",
        "predicted_class",
    )
    deduped_df = _deduplicate_within_batches(projected_df).dropDuplicates(
        ["flight_id", "model_key"]
    )
    keys = ["model_key", "flight_month"]
    columns = StructType.fromDDL(MONTHLY_METRICS_SCHEMA).names
    metrics_df = evaluate(deduped_df, keys).selectExpr(
        *columns, "year(flight_month) AS flight_year"
    )
    with default_settings(predictions.sparkSession, _ROCKSDB_STATE_CONFIG):
        return sink.upsert(metrics_df, keys, "flight_year")


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Unlike the batch version, streaming `dropDuplicates` does no partial aggregation before the
    shuffle, so many retries of one row would all reach the same task and cause skew.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
