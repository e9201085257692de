"""Compare operators that avoid materializing large groups with naive reference implementations."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last, expr

from gatelag.operators import frames, ranking
from gatelag.operators.delays import PERCENTILES, approximate_percentiles
from gatelag.operators.features import estimate_cardinality
from gatelag.operators.quantiles import compute_exact_quantiles
from tests.comparing import assert_tables_equal


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(5)
    groups = {
        "hot": rng.normal(0, 50, 4_000),
        "repeated": rng.integers(-2, 3, 500),
        "crowded": 1_000 + rng.random(300) * 1e-6,
        "wide": [-1e300, -1e-300, -0.0, 0.0, 5e-324, 1e300],
        "single": [7],
        None: [1, 2, 3, 4],
    }
    counts = [
        (key, float(x), int(rng.integers(1, 4))) for key in groups for x in groups[key]
    ]
    df = frames.create_small_frame(
        spark, [*counts, ("hot", None, 9)], "key string, value double, weight bigint"
    )
    probabilities = {"low": 0.0, "q1": 0.25, "odd": 0.613, "high": 1.0}
    actual = {
        row.key: row
        for row in compute_exact_quantiles(df, ["key"], probabilities).collect()
    }
    assert actual.keys() == groups.keys()
    for key, row in actual.items():
        values = [
            x
            for group_key, x, weight in counts
            if group_key == key
            for _ in range(weight)
        ]
        assert row.n == len(values)
        assert row[2:] == pytest.approx(
            np.quantile(values, list(probabilities.values())), rel=1e-12
        )


@pytest.fixture(scope="module")
def lopsided(spark):
    return spark.range(5_000).selectExpr(
        "id",
        "if(id % 2 = 0, 0, nullif(id % 7, 3)) AS key",
        "nullif(hash(id) % 40, 0) AS score",
    )


def test_number_rows_matches_window_row_number(spark, lopsided):
    order_by = [desc_nulls_last("score"), "id"]
    row_number = (
        F.row_number().over(Window.partitionBy("key").orderBy(*order_by)).cast("bigint")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        numbered_df = ranking.number_rows(lopsided, ["key"], order_by, "place")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert_tables_equal(numbered_df, lopsided.withColumn("place", row_number))


def test_top_distinct_rows_ignores_duplicates(lopsided):
    order_by = [desc("score"), "id"]
    duplicated_df = lopsided.withColumn(
        "copy", expr("explode(sequence(0, id % 9))")
    ).drop("copy")
    assert_tables_equal(
        ranking.get_top_distinct_rows(
            duplicated_df.repartition(5), ["key"], order_by, 4, "place"
        ),
        ranking.get_top_rows(lopsided, ["key"], order_by, 4, "place"),
    )


@pytest.mark.parametrize("salt_by", [None, "id"])
def test_join_lookup_above_broadcast_threshold_matches_left_join(
    spark, lopsided, monkeypatch, salt_by
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 2)
    lookup_df = spark.range(5).selectExpr("id AS key", "concat('no. ', id) AS name")
    joined_df = frames.join_lookup(lopsided, lookup_df, "key", salt_by)
    assert_tables_equal(joined_df, lopsided.join(lookup_df, "key", "left"))


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(frames.collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="More than 3 things"):
        frames.collect_bounded(spark.range(4), 3, "things")


def test_approximate_percentile_rank_error_is_within_half_a_percent(spark):
    rng = np.random.default_rng(6)
    origins = [
        *rng.choice(["AAA", "aaa", "BBB"], 60_000, p=[0.9, 0.099, 0.001]),
        "CCC",
        None,
    ]
    delays = rng.exponential(30, len(origins)).tolist()
    delays_by_origin = defaultdict(list)
    for origin, delay in zip(origins, delays, strict=True):
        delays_by_origin[origin].append(delay)
    flights_df = spark.createDataFrame(
        pa.table({"origin": origins, "dep_delay": delays})
    )
    operated_df = flights_df.repartition(16).selectExpr(
        "*", "0 AS cancelled", "0 AS diverted"
    )
    actual = approximate_percentiles(operated_df).collect()
    assert {row.origin for row in actual} == delays_by_origin.keys() - {None}
    for row in actual:
        sorted_delays = sorted(delays_by_origin[row.origin])
        assert row.flights == len(sorted_delays)
        for percentile in PERCENTILES:
            rank = sorted_delays.index(row[f"p{percentile}"]) + 1
            assert abs(rank - percentile / 100 * row.flights) <= 0.005 * row.flights + 1


def test_cardinality_estimates_are_within_five_percent(spark):
    df = spark.range(200_000).selectExpr(
        "string(id div 2) AS many",
        "elt(int(id % 4) + 1, 'a', 'A', '', NULL) AS few",
        "date(NULL) AS none",
    )
    actual = {
        row.feature: row[1:] for row in estimate_cardinality(df, df.columns).collect()
    }
    assert actual == {
        "many": (200_000, pytest.approx(100_000, rel=0.05)),
        "few": (150_000, 3),
        "none": (0, 0),
    }
