"""Tests for row-level cleaning rules, dataset-level invariants and the cleaning job."""

import json
from datetime import datetime

import pytest

from gatelag.operators.cleaning import DropSwitches, clean, rejected
from gatelag.operators.outliers import fit_bounds
from gatelag.plans.clean import run_cleaning
from gatelag.schema import SOURCE_COLUMNS
from tests import made_up
from tests.comparing import assert_tables_equal
from tests.made_up import make_raw_df

BOUNDS = {"dep_delay": {"lower": -10.0, "upper": 30.0}}


def cleaned(spark, columns, *overrides):
    cleaned_df = clean(make_raw_df(spark, *overrides), BOUNDS).orderBy("record_id")
    return [tuple(row) for row in cleaned_df.select(columns.split()).collect()]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory):
    table = made_up.make_raw_table(made_up.make_edge_case_records())
    return made_up.write(table, tmp_path_factory.mktemp("raw") / "records.parquet")


def test_only_arrivals_roll_over_midnight(spark):
    overnight = {
        "crs_dep_time": "2300",
        "crs_arr_time": "30",
        "dep_time": "15",
        "arr_time": "140",
    }
    assert cleaned(
        spark, "crs_arr_dt sched_block_mins dep_dt actual_block_mins", overnight
    ) == [(datetime(2021, 3, 5, 0, 30), 90, datetime(2021, 3, 4, 0, 15), 85)]


def test_inapplicable_outcome_columns_are_null(spark):
    columns = "dep_delay dep_delay_clean arr_time_min delay_due_nas cancellation_code"
    statuses = (
        {},
        {"cancelled": "1"},
        {"diverted": "1"},
        {"cancelled": "2", "diverted": "1"},
    )
    overrides = (
        status | {"dep_delay": "99", "cancellation_code": "B"} for status in statuses
    )
    assert cleaned(spark, columns, *overrides) == [
        (99, 30, 655, 0, None),
        (None, None, None, None, "B"),
        (99, 30, None, None, None),
        (99, 30, 655, None, "B"),
    ]


def test_city_and_state_split_at_first_comma(spark):
    cities = ("o'hare/FORT worth , tx", "nocomma", "x,y,z", ",", "N/A")
    overrides = ({"origin_city": city} for city in cities)
    assert cleaned(spark, "origin_city_name origin_state", *overrides) == [
        ("O'Hare/Fort Worth", "TX"),
        ("Nocomma", None),
        ("X", "Y,Z"),
        ("", ""),
        (None, None),
    ]


def test_zero_block_times_are_rejected_with_scheduled_checked_first(spark):
    raw_df = make_raw_df(
        spark,
        {"crs_arr_time": " 900", "arr_time": "905"},
        {"crs_arr_time": "900", "cancelled": "1"},
        {"arr_time": "905"},
        {"arr_time": "905", "diverted": "2"},
        {"crs_arr_time": "900", "fl_date": "soon"},
    )
    assert sorted(
        rejected(raw_df).select("record_id", "reason", "crs_arr_time").collect()
    ) == [
        (0, "sched_block", " 900"),
        (1, "sched_block", "900"),
        (2, "actual_block", "1100"),
    ]
    assert sorted(
        row.record_id for row in clean(raw_df).select("record_id").collect()
    ) == [3, 4]


@pytest.mark.parametrize(
    ("drop", "kept"),
    [
        (DropSwitches(), [0, 1, 2]),
        (DropSwitches(cancelled=True), [0, 2]),
        (DropSwitches(diverted=True), [0, 1]),
    ],
)
def test_drop_options_apply_independently(spark, drop, kept):
    raw_df = make_raw_df(spark, {}, {"cancelled": "2"}, {"diverted": "1"})
    assert (
        sorted(row[0] for row in clean(raw_df, drop=drop).select("record_id").collect())
        == kept
    )


def test_outlier_bounds_are_three_iqrs_beyond_quartiles(spark):
    overrides = ({"dep_delay": n, "taxi_in": n, "air_time": "NA"} for n in "1234")
    bounds = fit_bounds(make_raw_df(spark, *overrides))
    assert bounds["dep_delay"] == {"lower": -2.75, "upper": 7.75}
    assert bounds["taxi_in"] == {"lower": 0, "upper": 7.75}
    assert bounds["taxi_out"] == {"lower": 10, "upper": 10}
    assert "air_time" not in bounds


def test_column_names_are_case_insensitive(spark):
    raw_df = make_raw_df(spark, {}, {"dep_delay": "99"})
    uppercase_df = raw_df.toDF(*map(str.upper, raw_df.columns))
    assert_tables_equal(
        clean(uppercase_df, fit_bounds(uppercase_df)), clean(raw_df, fit_bounds(raw_df))
    )


def test_any_single_column_can_be_cleaned(spark):
    raw_df = make_raw_df(spark, {})
    for column in SOURCE_COLUMNS:
        assert len(clean(raw_df.select("record_id", column), BOUNDS).collect()) == 1


def test_rules_with_missing_input_columns_are_skipped(spark):
    raw_df = make_raw_df(spark, {"crs_arr_time": "900"}).drop(
        "diverted", "crs_dep_time"
    )
    (row,) = clean(raw_df).collect()
    assert row.delay_due_carrier is None
    assert row.crs_arr_time_min == 540
    assert "crs_arr_dt" not in row and "sched_block_mins" not in row


def test_recleaning_recomputes_derived_columns(spark):
    raw_df = make_raw_df(
        spark, {"dep_delay": "99"}, {"cancelled": "1"}, {"arr_time": "2400"}
    )
    cleaned_df = clean(raw_df, BOUNDS)
    stale_df = spark.createDataFrame(
        cleaned_df.withColumn("dep_delay_clean", cleaned_df.distance).toArrow()
    )
    assert_tables_equal(
        clean(stale_df.toDF(*map(str.upper, stale_df.columns)), BOUNDS), cleaned_df
    )


def test_cleaning_avoids_shuffles_and_prunes_unused_columns(spark, awkward, capsys):
    clean(spark.read.parquet(awkward), BOUNDS).select("origin").explain("formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert "taxi_out" not in plan and "origin_city" not in plan


def test_rerun_overwrites_output_and_report_counts_reconcile(spark, awkward, tmp_path):
    output_path = tmp_path / "cleaned"
    report_path = tmp_path / "report.json"
    made_up.write(
        made_up.make_raw_table([made_up.record(1)]),
        output_path / "part-of-a-stopped-run.parquet",
    )
    output_df = run_cleaning(spark, awkward, str(output_path), str(report_path))
    counts = json.loads(report_path.read_text())
    removed_count = sum(
        counts[f"invalid_{kind}_block_rows_removed"] for kind in ("sched", "actual")
    )
    assert removed_count > 0
    assert (
        output_df.count()
        == counts["output_rows"]
        == counts["input_rows"] - removed_count
    )


def test_missing_input_raises_and_writes_nothing(spark, tmp_path):
    paths = (str(tmp_path / name) for name in ("absent", "cleaned", "report.json"))
    with pytest.raises(FileNotFoundError, match="flight records is missing"):
        run_cleaning(spark, *paths)
    assert not any(tmp_path.iterdir())


def test_overlapping_input_and_output_paths_are_rejected(spark, awkward, tmp_path):
    with pytest.raises(ValueError, match="overlaps"):
        run_cleaning(spark, awkward, f"file:{awkward}/", str(tmp_path / "report.json"))
