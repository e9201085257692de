"""Test that streaming output matches batch output after a restart replays a micro-batch."""

import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatelag.cli import main
from gatelag.operators.cleaning import clean
from gatelag.operators.delays import daily_airport_summary
from gatelag.operators.deliveries import filter_valid_records, parse_lines
from gatelag.operators.features import model_ready
from gatelag.operators.predictions import forecast
from gatelag.operators.quality import plan_audited_cleaning
from gatelag.queries import plain_sql
from gatelag.schema import PREDICTION_SCHEMA, RAW_SCHEMA
from gatelag.sources.csv_files import read_lines
from gatelag.streaming import flights, models
from gatelag.streaming.connectors import Sink, read_stream
from tests import made_up
from tests.comparing import assert_tables_equal, run_sql


@pytest.fixture
def interrupted(spark, tmp_path):
    """Stream a table as three files, simulating a failure before the second batch is committed.

    The third file has an old modification time, as if it had been copied from an archive.
    """

    def run_with_restart(table, schema, start_query, before_restart=lambda: None):
        input_dir = tmp_path / "inbox"
        sink = Sink(str(tmp_path / "out"), str(tmp_path / "checkpoint"))

        def ingest(*parts):
            for part in parts:
                made_up.write(table[part::3], input_dir / f"{part}.parquet")
            for archived_file in input_dir.glob("2.parquet"):
                os.utime(archived_file, (1e9, 1e9))
            stream_df = read_stream(spark, str(input_dir), schema, files_per_batch=1)
            start_query(stream_df, sink).awaitTermination()

        ingest(0, 1)
        for commit_file in (tmp_path / "checkpoint" / "progress" / "commits").glob(
            "*1*"
        ):
            commit_file.unlink()
        before_restart()
        ingest(2)
        return spark.read.schema(schema).parquet(str(input_dir)), sink.target

    return run_with_restart


@pytest.fixture(scope="module")
def records():
    return made_up.make_raw_table(made_up.make_edge_case_records())


def test_cleaning_reuses_initial_bounds_after_restart(spark, interrupted, records):
    initial_bounds, refit_bounds = (
        {"dep_delay": {"lower": 0.0, "upper": upper}} for upper in (30.0, 1.0)
    )
    bounds_iter = iter([initial_bounds, refit_bounds])

    def start_query(stream_df, sink):
        return flights.start_cleaning(stream_df, sink, lambda: next(bounds_iter))

    input_df, target = interrupted(records, RAW_SCHEMA, start_query)
    assert_tables_equal(
        spark.read.parquet(target), clean(input_df.drop("loaded_at"), initial_bounds)
    )


def test_csv_stream_matches_batch_output(spark, tmp_path):
    input_dir, output_dir, checkpoint_dir, quarantine_dir = (
        tmp_path / name for name in ("in", "out", "progress", "aside")
    )
    input_dir.mkdir()

    def ingest(**files):
        for name, text in files.items():
            (input_dir / f"{name}.csv").write_text(text)
        main(
            [
                "stream-files",
                *map(str, (input_dir, output_dir, checkpoint_dir, quarantine_dir)),
                "--files-per-batch",
                "1",
            ]
        )

    # The files, including the malformed line, are synthetic test data.
    ingest(
        a="ORIGIN,dep_delay\nAAA,1\n\nBBB\nAAA,1\n",
        b='dep_delay,dest\n3,CCC\n"cut\n3\n',
    )
    for commit_file in (checkpoint_dir / "progress" / "commits").glob("*1*"):
        commit_file.unlink()
    ingest(c="dep_delay\n500\n", d="origin\n")

    valid_df = filter_valid_records(parse_lines(read_lines(spark, str(input_dir))))
    expected = clean(valid_df, {"dep_delay": {"lower": -5.0, "upper": 9.0}}).toArrow()
    assert len(expected) == 6
    assert_tables_equal(spark.read.parquet(str(output_dir)).drop("batch"), expected)
    (rejected,) = spark.read.parquet(str(quarantine_dir)).collect()
    assert (rejected.file_name[-5:], rejected.line_no, rejected.line_text) == (
        "b.csv",
        3,
        '"cut',
    )


def test_training_table_contains_each_flight_exactly_once(spark, interrupted, records):
    input_df, target = interrupted(records, RAW_SCHEMA, flights.start_model_ready)
    assert_tables_equal(spark.read.parquet(target), model_ready(clean(input_df)))


def test_cleaning_totals_count_replayed_batch_once(interrupted, records):
    input_df, target = interrupted(records, RAW_SCHEMA, flights.start_cleaning_totals)
    with open(target, encoding="utf-8") as report_file:
        assert json.load(report_file) == plan_audited_cleaning(input_df).report()


def test_late_records_update_daily_summary(spark, interrupted, records):
    input_df, target = interrupted(records, RAW_SCHEMA, flights.start_daily_delay_mix)
    assert_tables_equal(
        spark.read.parquet(target).drop("flight_year"),
        daily_airport_summary(clean(input_df)),
    )


def test_monthly_metrics_deduplicate_predictions(spark, interrupted, sample_data):
    scored = pq.read_table(sample_data / "sf0.001" / "scored_flights.parquet")
    with_duplicates = pa.concat_tables([scored, scored[::2], scored[::5]])
    _, target = interrupted(
        with_duplicates, PREDICTION_SCHEMA, models.start_monthly_metrics
    )
    expected = run_sql(
        plain_sql.load_statement("stream_model_metrics"), sample_data / "sf0.001"
    )
    assert_tables_equal(spark.read.parquet(target).drop("flight_year"), expected)
