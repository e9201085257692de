"""Test the classifiers on synthetic flights against NumPy references and MLlib scoring."""

import pickle
import threading
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import arrow_udf

from gatelag.operators import classifiers, encoding, tree_growing
from gatelag.operators.classifiers import TrainingSet, logistic_coefficients
from gatelag.operators.encoding import VECTOR_COLUMN
from gatelag.operators.features import model_ready
from gatelag.operators.logistic import LogisticSettings
from gatelag.operators.predictions import (
    build_explorer_view,
    build_dashboard_table,
    forecast,
)
from gatelag.operators.sampling import fit_split, with_permuted_columns
from gatelag.plans import stages
from gatelag.schema import PROBABILITY_COLUMNS, TARGET
from gatelag.streaming.models import start_forecast
from tests import by_hand, made_up


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    path = made_up.write(
        made_up.history(1_500), tmp_path_factory.mktemp("models") / "history"
    )
    return model_ready(spark.read.parquet(path))


@pytest.fixture(scope="module")
def split(table):
    return fit_split(table, "flight_id", TARGET)


@pytest.fixture(scope="module")
def training(table, split):
    return TrainingSet.prepare(split.train(table))


@pytest.fixture(scope="module")
def logistic(training):
    return training.fit(LogisticSettings())


@pytest.fixture(params=["forest", "logistic"])
def model(request):
    return request.getfixturevalue(request.param)


def collect_probabilities(scored_df):
    return (
        scored_df.orderBy("flight_id")
        .select(*PROBABILITY_COLUMNS)
        .toPandas()
        .to_numpy()
    )


def test_encoder_is_fitted_on_train_rows_only(table, split, training):
    encoded = (
        training.encoder.encode(table)
        .orderBy("flight_id")
        .select(VECTOR_COLUMN)
        .collect()
    )
    expected = by_hand.encode(
        table.orderBy("flight_id").toPandas(), split.train(table).toPandas()
    )
    assert training.encoder.terms == list(expected)
    vectors = np.array([vector.toArray() for (vector,) in encoded])
    np.testing.assert_allclose(
        vectors, np.column_stack(list(expected.values())), atol=1e-9
    )


def test_logistic_coefficients_minimize_loss(table, split, training):
    terms = logistic_coefficients(training, LogisticSettings()).collect()
    by_hand.assert_logistic_optimum(terms, split.train(table).toPandas())


def test_imputation_does_not_collect_vocabulary(table, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_CATEGORIES", 1)
    imputed = encoding.impute(table, table).toPandas()
    assert imputed.notna().all(axis=None) and imputed["filled_count"].any()


def test_training_requires_at_least_two_classes(table):
    with pytest.raises(ValueError, match="two classes"):
        TrainingSet.prepare(table.where(f"{TARGET} = 0"))


@pytest.mark.parametrize(("weight", "passes"), [(0.75, 1), (0.1, 7)])
def test_child_nodes_reuse_parent_histograms_only_when_exact(
    monkeypatch, weight, passes
):
    rng = np.random.default_rng(0)
    original_tally = tree_growing._TreeBuilder._tally
    full_scans = []

    def tally_spy(builder, rows, indices, *keys):
        full_scans.append(isinstance(indices, slice))
        return original_tally(builder, rows, indices, *keys)

    monkeypatch.setattr(tree_growing._TreeBuilder, "_tally", tally_spy)
    bins = rng.integers(4, size=(900, 2))
    one_hot_indices = rng.integers(2, 6, size=(1, 900))
    labels = rng.integers(3, size=900)
    sample_counts = np.ones(900)
    thresholds = np.tile([0.5, 1.5, 2.5, np.inf], (2, 1))
    builder = tree_growing._TreeBuilder(
        tree_growing.TreeLimits(6, 5, 2, 4), thresholds, 6, 3
    )
    rows = tree_growing._Rows(
        bins, one_hot_indices, labels, weight * sample_counts, sample_counts
    )
    levels = list(builder.levels(rows, rng))
    assert (len(levels), sum(full_scans)) == (7, passes)
    for (*_, gain, parents), (*_, children) in zip(levels, levels[1:], strict=False):
        np.testing.assert_allclose(children[::2] + children[1::2], parents[gain > 0])


def test_logistic_fit_encodes_each_row_once(spark, training):
    settings = LogisticSettings(max_iterations=2)
    row_counter = spark.sparkContext.accumulator(0)

    @arrow_udf("double")
    def count_rows(weights: pa.Array) -> pa.Array:
        row_counter.add(len(weights))
        return weights

    examples = training.examples(settings)
    df = examples.rows.withColumn("weight", count_rows("weight"))
    settings.fit(replace(examples, rows=df))
    assert row_counter.value == training.row_count and not df.is_cached
