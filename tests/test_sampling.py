"""Tests that splits, samples and permutations are exactly sized, unbiased and deterministic."""

from collections import Counter

import numpy as np
import pytest

from gatelag.operators import outliers, sampling
from gatelag.operators.frames import with_columns
from tests.comparing import assert_tables_equal


@pytest.fixture(scope="module")
def rows(spark):
    """Return a DataFrame with imbalanced classes of 2, 3, 600 and 5,398 rows."""
    label = (
        "CASE WHEN id < 2 THEN 3 WHEN id < 5 THEN 2 WHEN id % 10 = 0 THEN 1 ELSE 0 END"
    )
    return spark.range(6_003).selectExpr(
        "id", f"{label} AS label", "nullif(id % 5, 0) AS value"
    )


def test_split_holds_out_twenty_percent_of_each_class(rows):
    split = sampling.fit_split(rows, "id", "label")
    test_rows = split.test(rows).collect()
    assert Counter(row.label for row in test_rows) == {0: 1_080, 1: 120, 2: 1}
    train_ids = {row.id for row in split.train(rows).collect()}
    assert train_ids == set(range(6_003)) - {row.id for row in test_rows}
    counts_by_quartile = Counter(row.id * 4 // 6_003 for row in test_rows)
    assert all(0.15 < count / 1_500 < 0.25 for count in counts_by_quartile.values())


def test_split_depends_on_seed_not_row_order(rows):
    split = sampling.fit_split(rows, "id", "label")
    assert sampling.fit_split(rows.repartition(7, "value"), "id", "label") == split
    reseeded_split = sampling.fit_split(rows, "id", "label", seed=1)
    assert reseeded_split.test(split.test(rows)).count() < 400


def test_columns_are_randomly_permuted_across_all_rows(rows):
    def permute(df):
        paired_df = sampling.with_permuted_columns(df, "id", ["value"], repeats=3)
        return paired_df.selectExpr(
            "repeat_no", "id", "donor.id AS giver", "donor.value AS gift"
        )

    permuted_df = permute(rows)
    actual = sorted(permuted_df.collect())
    assert all(row.gift == (row.giver % 5 or None) for row in actual)
    ids = np.arange(6_003)
    donor_ids = np.array([row.giver for row in actual]).reshape(3, -1)
    for permutation, previous in zip(
        donor_ids, np.roll(donor_ids, 1, axis=0), strict=True
    ):
        assert (np.sort(permutation) == ids).all()
        assert abs(np.corrcoef(ids, permutation)[0, 1]) < 0.07
        assert (permutation == ids).mean() < 0.01 and (
            permutation == previous
        ).mean() < 0.01
    assert_tables_equal(permute(rows.repartition(3, "value")), permuted_df)


def test_single_row_permutation_is_identity(spark):
    (row,) = sampling.with_permuted_columns(
        spark.range(1), "id", [], repeats=1
    ).collect()
    assert row.donor.id == row.id


@pytest.fixture(scope="module")
def measures(spark):
    """Return delays that increase with the ID, to expose sampling bias toward early rows."""
    return spark.range(60_000).selectExpr(
        "id AS record_id",
        "if(id % 6 = 0, 'NA', string(id / 10)) AS dep_delay",
        "if(id % 100 = 0, string(id % 37), NULL) AS taxi_in",
        "'15d' AS air_time",
    )


def test_sampled_bounds_use_values_with_smallest_sampling_keys(measures):
    bounds = {
        row[0]: row
        for row in outliers.compute_sampled_bounds(measures, "record_id").collect()
    }
    assert bounds.keys() == {"dep_delay", "taxi_in"}
    delay_bounds = bounds["dep_delay"]
    assert (delay_bounds.n, delay_bounds.sample_size) == (50_000, 33_333)
    assert [delay_bounds.q1, delay_bounds.q3] == pytest.approx(
        [1_500, 4_500], abs=0.015 * 6_000
    )

    keyed_df = with_columns(
        measures, draw=sampling.draw("bounds", outliers.SAMPLE_SEED, "record_id")
    )
    sample = sorted(
        keyed_df.filter("dep_delay != 'NA'").select("draw", "dep_delay").collect()
    )[:33_333]
    quartiles = np.quantile([float(text) for _, text in sample], [0.25, 0.75])
    assert [delay_bounds.q1, delay_bounds.q3] == pytest.approx(quartiles)


def test_sampled_bounds_are_exact_when_all_values_fit_in_sample(measures):
    sparse_df = measures.select("record_id", "taxi_in")
    bounds_df = outliers.compute_sampled_bounds(sparse_df, "record_id")
    assert_tables_equal(
        bounds_df.drop("sample_size"), outliers.compute_bounds_table(sparse_df)
    )


def test_sampled_bounds_are_empty_without_numeric_values(measures):
    assert outliers.compute_sampled_bounds(
        measures.select("record_id", "air_time"), "record_id"
    ).isEmpty()
