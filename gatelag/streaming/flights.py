"""Streaming queries over raw flight records.

Records can arrive years late and must still be included, so these queries have no watermark.
"""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gatelag.functions.flight import outcome_counts
from gatelag.operators.cleaning import clean
from gatelag.operators.delays import daily_airport_summary
from gatelag.operators.deliveries import (
    filter_valid_records,
    malformed_lines,
    parse_lines,
)
from gatelag.operators.features import model_ready
from gatelag.operators.frames import with_columns
from gatelag.operators.outliers import Bounds, fit_bounds
from gatelag.operators.quality import plan_audited_cleaning
from gatelag.schema import build_ddl
from gatelag.sources import storage
from gatelag.sources.csv_files import number_lines, read_lines, with_blocks
from gatelag.sources.tables import write_table
from gatelag.streaming.connectors import Sink, read_stream

DAILY_MIX_SCHEMA = (
    f"fl_date date, origin string, {build_ddl(tuple(outcome_counts()), 'bigint')}"
)


def start_cleaning(
    records: DataFrame, sink: Sink, fit: Callable[[], Bounds]
) -> StreamingQuery:
    """Append cleaned flights. `fit` computes outlier bounds on first start; restarts reuse them."""
    bounds = _load_or_fit_bounds(records.sparkSession, sink, fit)
    return sink.append(clean(records.drop("loaded_at"), bounds))


def start_folder_cleaning(
    spark: SparkSession,
    source: str,
    sink: Sink,
    quarantine_dir: str,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Clean CSV files arriving in a directory, with outlier bounds fitted on the initial files."""
    storage.require_no_overlap(
        spark, source, sink.target, sink.checkpoint, quarantine_dir
    )
    return start_file_cleaning(
        with_blocks(
            read_stream(spark, source, "value string", files_per_batch, "text")
        ),
        lambda batch_df: number_lines(batch_df, storage.join(sink.staging, "lines")),
        sink,
        quarantine_dir,
        lambda: read_lines(spark, source),
    )


def start_file_cleaning(
    stream_df: DataFrame,
    extract_lines: Callable[[DataFrame], DataFrame],
    sink: Sink,
    quarantine_dir: str,
    read_initial_lines: Callable[[], DataFrame],
) -> StreamingQuery:
    """Append cleaned records from incoming files and quarantine malformed lines.

    `extract_lines` returns the numbered lines of the complete files in a batch of `stream_df`.
    Outlier bounds are fitted on `read_initial_lines()` on first start. Each micro-batch overwrites
    its own `batch` partition in both tables, so replays after a restart are idempotent.
    """

    def fit() -> Bounds:
        return fit_bounds(filter_valid_records(parse_lines(read_initial_lines())))

    bounds = _load_or_fit_bounds(stream_df.sparkSession, sink, fit)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = write_table(
            parse_lines(extract_lines(batch_df)), storage.join(sink.staging, "parsed")
        )
        partition = f"batch={batch_id}"
        write_table(malformed_lines(parsed_df), storage.join(quarantine_dir, partition))
        write_table(
            clean(filter_valid_records(parsed_df), bounds),
            storage.join(sink.target, partition),
        )

    return sink.each_batch(stream_df, "append", write_batch)


def start_model_ready(records: DataFrame, sink: Sink) -> StreamingQuery:
    """Append the complete flights, with their features and target, to the training table."""
    return sink.append(model_ready(clean(records)))


def start_cleaning_totals(records: DataFrame, sink: Sink) -> StreamingQuery:
    """Keep a JSON cleaning report up to date. The state is a single row of running counters."""
    plan = plan_audited_cleaning(records)

    def write_report(totals_df: DataFrame, _batch_id: int) -> None:
        for (report,) in totals_df.collect():
            storage.write_json(totals_df.sparkSession, sink.target, json.loads(report))

    return sink.each_batch(
        plan.records.selectExpr(plan.report_json), "complete", write_report
    )


def start_daily_delay_mix(records: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert daily outcome counts per airport. The state is one row per airport and day."""
    daily_df = with_columns(
        daily_airport_summary(clean(records)), flight_year="year(fl_date)"
    )
    return sink.upsert(daily_df, ["fl_date", "origin"], "flight_year")


def _load_or_fit_bounds(
    spark: SparkSession, sink: Sink, fit: Callable[[], Bounds]
) -> Bounds:
    bounds = storage.read_json(spark, sink.pinned("bounds.json"))
    if bounds is None:
        bounds = fit()
        storage.write_json(spark, sink.pinned("bounds.json"), bounds)
    return bounds
