"""Tests for the physical plan properties that let queries scale to large tables."""

import re

import pytest

from gatelag.operators import frames, outliers
from gatelag.queries import discover_queries
from gatelag.session import default_settings

# Disable automatic broadcast joins to simulate large tables.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

AGGREGATE_QUERIES = """
    airline_monthly_performance airport_directory audit_flight_files balanced_class_weights
    cancellations_by_cause compare_models confidence_histogram delay_cause_minutes
    delay_mix_by_departure_bucket delay_mix_by_feature feature_cardinality_approx
    feature_schema_profile importance_chart metrics_by_origin missing_value_causes
    model_ready_funnel monthly_load_quality most_confident_examples numeric_feature_stats
    origin_delay_quantiles_approx route_delay_summary schedule_block_gaps top_impurity_features
    unseen_categories winsor_bounds
""".split()

ROW_WISE_QUERIES = """
    label_predictions report_class_pivot report_confusion_table report_metrics_long
    report_model_summary report_per_class_metrics stratified_split upcoming_flight_features
""".split()


@pytest.fixture
def plan_of(spark, sample_data, capsys):
    def explain_query(name, mode="simple"):
        with default_settings(spark, NO_BROADCAST_CONF):
            discover_queries()[name](spark, str(sample_data / "sf0.001")).explain(mode)
        return capsys.readouterr().out

    return explain_query


@pytest.mark.parametrize("name", AGGREGATE_QUERIES)
def test_rows_are_reduced_before_first_shuffle(name, plan_of):
    operators = " ".join(re.findall(r"[+:]- (\w+)", plan_of(name)))
    assert not re.search("Python|Cartesian|NestedLoop", operators)
    *segments_above_scans, _ = operators.split("FileScan")
    assert segments_above_scans
    for segment in segments_above_scans:
        assert re.search("Aggregate|WindowGroupLimit", segment.rsplit("Exchange", 1)[1])


@pytest.mark.parametrize("name", ROW_WISE_QUERIES)
def test_row_wise_queries_do_not_shuffle(name, plan_of):
    assert not re.search("Exchange|Python", plan_of(name))


@pytest.mark.parametrize(
    ("size", "dealt_out"), [(2**10, False), (2**20, True), (2**40, False)]
)
def test_only_mid_sized_input_is_repartitioned(size, dealt_out, plan_of, monkeypatch):
    monkeypatch.setattr(frames, "estimated_bytes", lambda _: size)
    assert ("Exchange" in plan_of("report_metrics_long")) == dealt_out


def test_sampled_bounds_do_not_compute_value_counts(plan_of, monkeypatch):
    monkeypatch.delattr(outliers, "value_counts")
    assert plan_of("winsor_bounds_sampled").count("Exchange") == 1


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of("balanced_class_weights", "formatted")
    assert "EqualTo(cancelled,0)" in plan and "IsNotNull(dep_delay)" in plan
    assert "fl_date" not in plan
