"""Tests for model training and scoring queries, using default settings on the sample tables."""

import numpy as np
import pytest

from gatelag.functions.text import NA_MARKERS
from gatelag.operators.features import FEATURES, model_ready
from gatelag.operators.metrics import SUMMARY_METRICS
from gatelag.queries import deliveries, features, learning
from gatelag.schema import PROBABILITY_COLUMNS, TARGET
from tests import by_hand
from tests.comparing import assert_tables_equal


@pytest.fixture(scope="module")
def run(spark, sample_data):
    return lambda query: query(spark, str(sample_data / "sf0.01"))


@pytest.fixture(scope="module")
def sides(run):
    pdf = run(features.build_model_ready).toPandas()
    return dict(
        list(pdf.merge(run(features.stratified_split).toPandas()).groupby("split_name"))
    )


def assert_metrics_match_reference(predictions, metrics):
    assert by_hand.confusion_matrix(predictions).tolist() == metrics.confusion_matrix
    actual = {name: metrics[name] for name in SUMMARY_METRICS}
    assert actual == pytest.approx(by_hand.scores(predictions))


def test_logistic_coefficients_converge(run):
    terms = run(learning.fit_logistic_coefficients).collect()
    by_hand.assert_logistic_optimum(terms, run(features.build_model_ready).toPandas())


def test_four_class_model_beats_majority_baseline(run):
    class_metrics = (
        run(learning.train_four_class_model).orderBy("delay_class_4").collect()
    )
    class_counts = np.bincount(
        run(features.four_class_route_dataset).toPandas()["delay_class_4"]
    )
    support = [round(n / 5) for n in class_counts]
    assert [row.support for row in class_metrics] == support
    assert [sum(row.predicted_counts) for row in class_metrics] == support
    assert np.mean(
        [row.f1_score for row in class_metrics]
    ) > by_hand.majority_baseline_f1(support)


def test_full_pipeline_row_counts_reconcile(run):
    (summary,) = run(learning.run_all_stages).collect()
    class_counts = np.bincount(run(features.raw_to_model_ready).toPandas()[TARGET])
    assert (
        summary.input_rows
        > summary.cleaned_rows
        > summary.model_ready_rows
        == class_counts.sum()
    )
    assert (
        summary.scored_rows
        == summary.test_rows
        == sum(round(n / 5) for n in class_counts)
    )
    assert min(
        summary.logistic_f1_macro, summary.forest_f1_macro
    ) > by_hand.majority_baseline_f1(class_counts)


def test_csv_pipeline_preserves_rows_and_scores_only_stratified_test_split(run):
    actual = run(learning.run_csv_stages).toArrow()
    cleaned_df = run(deliveries.clean_flight_files).replace(list(NA_MARKERS), None)
    assert_tables_equal(actual.select([*FEATURES, TARGET]), model_ready(cleaned_df))
    pdf = actual.to_pandas()
    test = pdf[pdf["split_name"] == "test"]
    train = pdf[pdf["split_name"] == "train"]
    assert list(np.bincount(test[TARGET])) == [
        round(n / 5) for n in np.bincount(pdf[TARGET])
    ]
    probabilities = test[list(PROBABILITY_COLUMNS)].to_numpy()
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)
    assert (test["predicted_class"] == probabilities.argmax(axis=1)).all()
    assert train[["predicted_class", *PROBABILITY_COLUMNS]].isna().all(axis=None)
