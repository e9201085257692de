"""Test queries on small synthetic tables against hand-calculated results."""

import json
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gatelag.operators.cleaning import clean
from gatelag.operators.outliers import fit_bounds
from gatelag.queries import discover_queries
from tests.made_up import flight, make_raw_df, record, write

MARCH, APRIL = date(2021, 3, 1), date(2021, 4, 1)


@pytest.fixture
def ask(spark, sample_data, tmp_path):
    """Run a query on the given tables and return sorted rows, with doubles rounded to 4 places."""

    def run_query(query_name, *columns, **tables):
        for name, rows in tables.items():
            schema = pq.read_schema(sample_data / "sf0.001" / f"{name}.parquet")
            write(pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet")
        result = (
            discover_queries()[query_name](spark, str(tmp_path))
            .select(*columns or "*")
            .collect()
        )
        rows = [
            tuple(round(v, 4) if isinstance(v, float) else v for v in row)
            for row in result
        ]
        return sorted(
            rows, key=lambda row: [(value is not None, value) for value in row]
        )

    return run_query


def flights(*overrides):
    return [flight(i, **fields) for i, fields in enumerate(overrides)]


def records(*overrides):
    return [record(i, **fields) for i, fields in enumerate(overrides)]


def named(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


MODEL_METRICS = {
    "random_forest": {
        "accuracy": 0.7,
        "f1_macro": 0.4,
        "confusion_matrix": [[1, 2, 3], [4, 5, 6], [7, 8, 9]],
        "classification_report": {
            "0": {"precision": 0.9, "recall": 0.8, "f1-score": 0.85, "support": 6.0},
            "2": {"recall": 0.1, "support": 24},
            "macro avg": {"support": 45},
        },
    },
    "logistic_regression": {
        "f1_macro": 0.4,
        "f1_weighted": 0.5,
        "confusion_matrix": [[1, 2], [3, 4]],
        "classification_report": {
            "0": {"recall": 0.5, "support": 6},
            "2": {"support": 25},
        },
    },
    "a_trial": {"f1_macro": None},
    "b_trial": {"f1_macro": 0.1},
}
REPORTS = named(
    "run_id report_json",
    (1, json.dumps({"dataset_shape": [45, 26], "metrics_summary": MODEL_METRICS})),
    (2, '{"metrics_summary": {"cut'),
    (3, None),
)
SCORES = named(
    "run_id kind feature repeat_no score",
    *[(1, "permutation", "week_of_year", 1, 0.1)] * 2,
    (1, "permutation", "week_of_year", 2, 0.2),
    (1, "permutation", "ORIGIN", 1, 0.15),
    (1, "permutation", "ORIGIN", 2, None),
    (1, "permutation", "DEST", 1, -0.3),
    (1, "impurity", "num__year", 1, 0.9),
    (2, "impurity", "num__week_of_year", 1, 0.5),
    *[(2, "impurity", "cat__season_Fall", 1, 0.5)] * 2,
    (2, "impurity", "cat__AIRLINE_A", 1, 0.2),
    (2, "impurity", "num__day", 2, 0.8),
)


def test_overview_breaks_ties_by_name_and_handles_malformed_reports(ask):
    assert ask(
        "dashboard_overview", training_reports=REPORTS, feature_scores=SCORES
    ) == [
        (
            1,
            True,
            4,
            "logistic_regression",
            "Logistic Regression",
            None,
            0.4,
            0.5,
            "ORIGIN",
        ),
        (2, False, 0, None, None, None, None, None, "cat__season_Fall"),
        (3, False, 0, None, None, None, None, None, None),
    ]


def test_duplicate_json_key_uses_last_value(ask):
    report_json = (
        '{"a": 1, "a": 2, "metrics_summary": {"m": {"f1_macro": 0.1, "f1_macro": 0.2}}}'
    )
    reports = named("run_id report_json", (1, report_json))
    assert ask("report_model_summary", "f1_macro", training_reports=reports) == [(0.2,)]


def test_models_rank_by_descending_f1_with_nulls_last(ask):
    columns = ("f1_rank", "model_name", "accuracy", "dataset_rows")
    assert ask("report_model_summary", *columns, training_reports=REPORTS) == [
        (1, "Logistic Regression", None, 45),
        (2, "Random Forest", 0.7, 45),
        (3, "b_trial", None, 45),
        (4, "a_trial", None, 45),
    ]
    melted = ask("report_metrics_long", "model_key", "metric", "score")
    assert len(melted) == 12
    assert [row[1:] for row in melted[-3:]] == [
        ("Accuracy", 0.7),
        ("Macro F1", 0.4),
        ("Weighted F1", None),
    ]


def test_per_class_views_include_only_reported_metrics(ask):
    columns = (
        "model_name",
        "class_label",
        "precision_score",
        "recall_score",
        "f1_score",
        "support",
    )
    assert ask("report_per_class_metrics", *columns, training_reports=REPORTS) == [
        ("Logistic Regression", "<=15 min", None, 0.5, None, 6),
        ("Logistic Regression", ">60 min", None, None, None, 25),
        ("Random Forest", "<=15 min", 0.9, 0.8, 0.85, 6),
        ("Random Forest", ">60 min", None, 0.1, None, 24),
    ]
    assert ask("report_class_support") == [(1, 0, 6, 2), (1, 2, 24, 1), (1, 2, 25, 1)]
    assert ask("report_class_pivot") == [
        (1, "f1-score", 0, None, 0.85),
        (1, "precision", 0, None, 0.9),
        (1, "recall", 0, 0.5, 0.8),
        (1, "recall", 2, None, 0.1),
    ]
    assert ask("report_confusion_table") == [
        (1, "random_forest", 0, "<=15 min", 1, 2, 3),
        (1, "random_forest", 1, "16-60 min", 4, 5, 6),
        (1, "random_forest", 2, ">60 min", 7, 8, 9),
    ]


def test_importances_deduplicate_rows_and_break_ties_by_name(ask):
    assert ask("permutation_importance_summary", feature_scores=SCORES) == [
        (1, "DEST", "Destination Airport", 1, -0.3, 0, 3),
        (1, "ORIGIN", "Origin Airport", 1, 0.15, 0, 1),
        (1, "week_of_year", "Week Of Year", 2, 0.15, 0.05, 2),
    ]
    assert ask("top_impurity_features") == [
        (1, 1, "num__year", "Year", 0.9),
        (2, 1, "cat__season_Fall", "Season: Fall", 0.5),
        (2, 2, "num__week_of_year", "week of Year", 0.5),
        (2, 3, "cat__AIRLINE_A", "AIRLINE A", 0.2),
    ]
    assert ask(
        "importance_chart", "run_id", "importance_rank", "kind", "clean_feature"
    ) == [
        (1, 1, "permutation", "Origin Airport"),
        (1, 2, "permutation", "Week Of Year"),
        (1, 3, "permutation", "Destination Airport"),
        (2, 1, "impurity", "Season: Fall"),
        (2, 2, "impurity", "week of Year"),
        (2, 3, "impurity", "AIRLINE A"),
    ]


def test_importance_rankings_are_limited_to_top_n(ask):
    scores = [SCORES[-2] | {"feature": str(n), "score": n} for n in range(30)]
    assert ask("top_impurity_features", "importance", feature_scores=scores) == [
        *zip(range(10, 30))
    ]
    assert ask("importance_chart", "importance") == [*zip(range(15, 30))]


def test_delay_mix_at_departure_bucket_and_class_boundaries(ask):
    departures = zip(
        "459 500 859 859 2100 900".split(), "15 15.1 60 61 -3 x".split(), strict=True
    )
    raw = records(*named("crs_dep_time dep_delay", *departures), {"cancelled": "1"})
    assert ask("delay_mix_by_departure_bucket", flights_raw=raw) == [
        ("Early Morning", 1, "16-60 min", 2, 0.6667),
        ("Early Morning", 2, ">60 min", 1, 0.3333),
        ("Night", 0, "<=15 min", 2, 1),
    ]


def test_delay_mix_by_feature_groups_null_dates_separately(ask):
    history = flights(
        {"fl_date": date(2021, 3, 6), "dep_delay": 61.0, "distance": 499.9},
        {"fl_date": None, "distance": 500.0},
        {"dep_delay": 16.0, "distance": 1500.0},
    )
    mix = {
        row[:2]: row[2:] for row in ask("delay_mix_by_feature", flight_history=history)
    }
    assert mix["season", None] == mix["distance_band", "Medium Haul"] == (1, 1, 0, 0, 0)
    assert mix["season", "Spring"] == mix["year", "2021"] == (2, 0, 1, 1, 1)
    assert mix["is_weekend", "0"] == (2, 1, 1, 0, 0.5)
    assert (
        mix["day_of_week", "5"] == mix["distance_band", "Short Haul"] == (1, 0, 0, 1, 1)
    )
    assert sum(row[0] for row in mix.values()) == 30


def test_delays_are_binned_by_upper_edge_before_and_after_clipping(ask):
    raw = records(
        *({"dep_delay": delay} for delay in ("-99", "0", "0.5", "15", "9999"))
    )
    bins = ask("departure_delay_distribution", flights_raw=raw)
    assert len(bins) == 27
    assert [row for row in bins if row[1] or row[2]] == [
        (-30, 1, 1, 0.2),
        (0, 1, 1, 0.4),
        (15, 2, 2, 0.8),
        (60, 0, 1, 0.8),
        (360, 1, 0, 1),
    ]


def test_airline_monthly_performance_counts_each_flight_under_one_outcome(ask):
    history = flights(
        {"dep_delay": 15.0, "delay_due_nas": 30.0, "delay_due_weather": None},
        {"dep_delay": 60.0, "arr_delay": None, "delay_due_carrier": 10.0},
        {"dep_delay": None},
        {"cancelled": 2, "diverted": 1, "dep_delay": 99.0, "delay_due_nas": 99.0},
        {"diverted": 1, "fl_date": APRIL},
        {"airline": None},
        {"airline": "Birch", "fl_date": None},
    )
    assert ask("airline_monthly_performance", flight_history=history) == [
        ("Alder Air", MARCH, 4, 1, 0, 1, 1, 0, 37.5, -5),
        ("Alder Air", APRIL, 1, 0, 1, 0, 0, 0, None, None),
    ]
    assert ask("delay_cause_minutes")[:6] == [
        ("Alder Air", "carrier", 10, 1, 0.25),
        ("Alder Air", "late_aircraft", 0, 0, 0),
        ("Alder Air", "nas", 30, 1, 0.75),
        ("Alder Air", "security", 0, 0, 0),
        ("Alder Air", "weather", 0, 0, 0),
        ("Birch", "carrier", 0, 0, None),
    ]


def test_routes_rank_by_severe_delays_and_then_by_destination(ask):
    legs = [
        ("CCC", 15.0),
        ("CCC", 60.0),
        ("BBB", 0.0),
        ("bbb", 60.5),
        ("DDD", None),
        (None, 99.0),
    ]
    history = flights(
        *named("dest dep_delay", *legs), {"diverted": 1, "dep_delay": 99.0}
    )
    assert ask("route_delay_summary", flight_history=history) == [
        ("AAA", "BBB", "AAA_BBB", 1, 0, 0, 0, 2),
        ("AAA", "CCC", "AAA_CCC", 2, 0.5, 0, 37.5, 3),
        ("AAA", "bbb", "AAA_bbb", 1, 1, 1, 60.5, 1),
    ]


def test_cancellations_count_only_codes_of_cancelled_flights(ask):
    codes = [("1", " A "), ("2", "A"), ("1", "a"), ("1", "NA"), ("0", "B")]
    raw = records(
        *named("cancelled cancellation_code", *codes), {"fl_date": "2021-04-01"}
    )
    assert ask("cancellations_by_cause", flights_raw=raw) == [
        (MARCH, None, 1, 0.25, 0.2),
        (MARCH, "A", 2, 0.5, 0.4),
        (MARCH, "a", 1, 0.25, 0.2),
    ]


def test_airport_directory_uses_most_frequent_spelling_and_breaks_ties_alphabetically(
    ask,
):
    routes = [
        ("zed, xa", "BBB", "Brook"),
        ("ZED ,XA", "BBB", "Brook, XC"),
        ("Ashby, XA", "BBB", "Brook, XB"),
        (None, "BBB", "Cove, XA"),
        (None, "CCC", None),
    ]
    raw = records(*named("origin_city dest dest_city", *routes))
    assert ask("airport_directory", flights_raw=raw) == [
        ("AAA", "Zed", "XA", 5, 0, 2),
        ("BBB", "Brook", "XB", 0, 4, 4),
        ("CCC", None, None, 0, 1, 0),
    ]


def test_block_gap_mode_breaks_ties_by_smallest_value(ask):
    block_times = (60.0, 120.0, 120.0, 180.0, 180.0, 1500.0, None)
    history = flights(
        *({"sched_block_mins": mins, "cancelled": 1} for mins in block_times)
    )
    gaps = ask("schedule_block_gaps", flight_history=history)
    assert gaps == [("AAA", "BBB", 6, 0, 4, -60, 1380)]


def test_load_quality_counts_records_as_late_after_thirty_days(ask):
    raw = records(
        {"cancelled": "2"},
        {
            "loaded": "2021-04-03 23:59",
            "crs_arr_time": "900",
            "arr_time": "905",
            "diverted": "1",
        },
        {"loaded": "2021-04-04", "arr_time": "905"},
        {"loaded": "2021-04-30", "fl_date": None},
    )
    assert ask("monthly_load_quality", flights_raw=raw) == [
        (MARCH, 1, 1, 0, 0, 2, 0, 0, 1),
        (APRIL, 3, 1, 1, 1, 0, 1, 1, 2),
    ]


def test_missing_value_is_attributed_to_first_matching_cause(ask):
    values = (None, "NA", "", " NA", "15d", "15d", "15d", "1275", "2400")
    raw = records(
        *(dict.fromkeys(("wheels_on", "taxi_in", "origin"), value) for value in values)
    )
    causes = {row[0]: row[1:] for row in ask("missing_value_causes", flights_raw=raw)}
    assert causes["wheels_on"] == (1, 2, 1, 3, 1, 1)
    assert causes["taxi_in"] == (1, 2, 1, 3, 0, 2)
    assert causes["origin"] == (1, 2, 1, 0, 0, 5)
    assert len(causes) == 32 and {sum(counts) for counts in causes.values()} == {9}


def test_funnel_and_schema_profile_account_for_every_flight(ask):
    history = flights(
        {"cancelled": 1, "diverted": 1, "dep_delay": None},
        {"dep_delay": None, "airline": None},
        {"distance": None},
        *({"airline_code": code} for code in ("", "a1", "A1", "A1", None)),
    )
    steps = ask("model_ready_funnel", flight_history=history)
    assert len(steps) == 12 and [row for row in steps if row[2]] == [
        (1, "cancelled", 1, 7),
        (3, "no_dep_delay", 1, 6),
        (10, "no_distance", 1, 5),
        (12, "kept", 5, 5),
    ]
    profile = {row[0]: row[1:] for row in ask("feature_schema_profile")}
    assert len(profile) == 26 and profile["airline_code"] == ("categorical", 5, 1, 3)
    assert (profile["day"], profile["delay_class_3"]) == (
        ("numeric", 5, 0, 1),
        ("target", 5, 0, 1),
    )


def test_reclean_report_counts_nan_as_missing(ask):
    delays = (0.0, 4.0, float("nan"), None)
    extract = [
        flight(0, record_id=i, dep_delay=delay) for i, delay in enumerate(delays)
    ]
    extract[3] |= {"crs_dep_time": 2400.0, "crs_arr_time": 0.0}
    report = {row[:2]: row[2] for row in ask("reclean_report", flights_extract=extract)}
    assert (report["rows", "input_rows"], report["rows", "output_rows"]) == (4, 3)
    sections = ("missing_before", "missing_after", "winsor_lower", "winsor_upper")
    assert [report[section, "dep_delay"] for section in sections] == [2, 1, -5, 9]


def test_sampled_bounds_are_exact_when_sample_includes_all_values(ask):
    values = ("1", " 2", "3", "5", "1e999", "NA")
    raw = records(
        *({"dep_delay": value, "taxi_in": value, "air_time": None} for value in values)
    )
    bounds = {row[0]: row[1:] for row in ask("winsor_bounds_sampled", flights_raw=raw)}
    assert bounds["dep_delay"] == (4, 4, 1.75, 3.5, -3.5, 8.75)
    assert bounds["taxi_in"] == (4, 4, 1.75, 3.5, 0, 8.75)
    assert "air_time" not in bounds


def test_approximate_and_permutation_queries_use_only_eligible_flights(ask):
    legs = [("AB"[n // 100], f"D{n % 7}", float(n), None) for n in range(101)]
    history = flights(
        *named("origin dest dep_delay dest_state", *legs), {"cancelled": 1}
    )
    assert ask("origin_delay_quantiles_approx", flight_history=history) == [
        ("A", 100, 24, 49, 74, 89, 98),
        ("B", 1, 100, 100, 100, 100, 100),
    ]
    counts = {row[0]: row[1:] for row in ask("feature_cardinality_approx")}
    assert (counts["dest"], counts["route"], counts["dest_state"]) == (
        (101, 7),
        (101, 8),
        (0, 0),
    )
    permuted = ask("permute_feature_column", "repeat_no", "donor_id", "shuffled_origin")
    assert permuted == [
        (repeat, n, legs[n][0]) for repeat in (1, 2, 3) for n in range(101)
    ]


def test_drift_report_for_numeric_and_categorical_features(ask):
    columns = "distance airline_code dest_state"
    baseline = [
        (100.0, "a", None),
        (200.0, "a", None),
        (300.0, "b", None),
        (400.0, None, None),
    ]
    current = [
        (50.0, "a", "X"),
        (250.0, "A", "X"),
        (400.0, "b", "X"),
        (900.0, "b", "X"),
        (None,) * 3,
    ]
    history = flights(*named(columns, *baseline * 2))
    schedule = flights(*named(columns, *current))
    rows = ask(
        "feature_drift_report", flight_history=history, upcoming_flights=schedule
    )
    drift = {row[0]: row[1:] for row in rows}
    assert len(drift) == 25 and drift["year"] == ("numeric", 0, 0, 0, 0)
    assert drift["distance"] == ("numeric", 0, 0.2, 0.25, 0.5)
    assert drift["airline_code"] == ("categorical", 0.25, 0.2, 0.4167, 0.25)
    assert drift["dest_state"] == ("categorical", 1, 0.2, None, None)
    without_schedule = ask("feature_drift_report", upcoming_flights=[])
    assert [row[3:] for row in without_schedule] == [(None, None, None)] * 25


def test_threshold_analysis_half_weights_auc_ties_and_breaks_f1_ties_by_highest_threshold(
    ask,
):
    predictions = [
        (0, 0.9, 0.1),
        (1, 0.6, None),
        (0, 0.5, None),
        (1, 0.5, None),
        (3, 1.0, 0.0),
    ]
    scored = flights(*named("actual_class prob_class_0 prob_class_2", *predictions))
    scored = [row | {"model_key": "m"} for row in scored]
    assert ask("class_threshold_analysis", scored_flights=scored) == [
        ("m", 0, 4, 2, 0.625, 0.75, 0.9, 1, 0.5, 0.6667),
        ("m", 2, 1, 0, None, None, None, None, None, None),
    ]


def test_cleaning_skips_rules_with_missing_input_columns(spark):
    columns = """record_id fl_date airline origin origin_city dest crs_dep_time dep_time arr_time
        dep_delay cancelled delay_due_carrier""".split()
    overrides = [
        {"dep_time": "2350", "arr_time": "20"},
        {"arr_time": "905"},
        {"cancelled": "1"},
    ]
    raw_df = make_raw_df(spark, *overrides).select(columns)
    overnight, cancelled = sorted(clean(raw_df, fit_bounds(raw_df)).collect())
    assert len(overnight) == 21 and overnight.delay_due_carrier is None
    assert (overnight.arr_dt, overnight.actual_block_mins) == (
        datetime(2021, 3, 5, 0, 20),
        30,
    )
    assert (overnight.origin_state, overnight.dep_delay_clean) == ("XA", 5)
    assert (cancelled.record_id, cancelled.crs_dep_time_min, cancelled.dep_dt) == (
        2,
        540,
        None,
    )


def test_cleaning_preserves_derived_columns_it_cannot_recompute(spark):
    input_rows = named(
        "crs_dep_time crs_dep_time_min dep_time_min sched_block_mins cancelled",
        ("900", "1", "545.0", "120.5", "0"),
        ("900", "1", "545", "NaN", "1"),
    )
    cleaned_df = clean(spark.createDataFrame(pa.Table.from_pylist(input_rows)))
    actual = cleaned_df.select(
        "crs_dep_time_min", "dep_time_min", "sched_block_mins"
    ).collect()
    assert actual == [(540, 545, 120.5), (540, None, None)]
