"""Tests for prefix sums, group aggregates, skewed joins, connected components and batch helpers."""

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa

from gatelag.llm.blocks import rebatch_by_size, bytes_of, split_words, find_word_starts
from gatelag.llm.components import connected_components, contract_edges
from gatelag.llm.shuffles import join_skewed, with_group_aggregates, with_prefix_sums
from gatelag.llm.spans import merge_spans
from gatelag.operators.frames import create_small_frame
from gatelag.session import default_settings
from tests.llm import brute_force
from tests.llm.made_up import LARGE_INPUT_CONFIG


def test_prefix_sums_carry_across_partitions(spark):
    df = spark.range(200_000).selectExpr("id", "sha2(string(id), 256) AS padding")
    sums_df = with_prefix_sums(df, ["id"], before="id % 7", place="1")
    actual = (
        sums_df.selectExpr("*", "spark_partition_id() AS task").toArrow().sort_by("id")
    )
    assert len(actual["task"].unique()) > 1
    assert actual["place"] == actual["id"]
    assert actual["before"].to_pylist() == [
        0,
        *accumulate(i % 7 for i in range(199_999)),
    ]


def test_group_aggregates_match_window_functions(spark):
    df = spark.range(600).selectExpr("id", "if(id % 3 = 0, -1, id div 5) AS key")
    actual = with_group_aggregates(df, "key", "id", low=("min", "id"), n=("sum", "1"))
    window = "OVER (PARTITION BY key)"
    expected = df.selectExpr("key", "id", f"min(id) {window}", f"count(*) {window}")
    assert sorted(actual.collect()) == sorted(expected.collect())


def test_skewed_join_matches_regular_join_and_splits_hot_key(spark):
    skewed_df = spark.range(0, 6000, 1, 8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id"
    )
    lookup_df = spark.range(3000).selectExpr("id AS key", "-id AS value")
    with default_settings(spark, LARGE_INPUT_CONFIG):
        joined_df = join_skewed(skewed_df, lookup_df, ["key"], "left")
        actual = joined_df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert Counter(row[:3] for row in actual) == Counter(
        skewed_df.join(lookup_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in actual).values()) < 2000


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 80)
    chain = nodes[:24]
    star = nodes[24:70]
    ring = nodes[70:]
    edges = [
        *zip(chain, chain[1:]),
        *zip(star[:1] * len(star), star),
        *zip(ring, ring[1:] + ring),
    ]
    roots = brute_force.find_connected_components(nodes, edges)
    expected = sorted((node, root) for node, root in roots.items() if node != root)
    actual = connected_components(
        create_small_frame(spark, edges * 2, "node bigint, other bigint")
    )
    assert sorted(actual.collect()) == expected
    assert list(map(tuple, contract_edges(np.array(edges)))) == expected


def test_rebatching_keeps_rows_intact_and_in_order():
    texts = ["a" * size for size in (10, 500, 0, 30, 30, 30, 30)] + [None]
    batches = [
        pa.record_batch({"text": texts[:4]}),
        pa.record_batch({"text": texts[4:]}),
    ]
    actual = [batch["text"].to_pylist() for batch in rebatch_by_size(batches, size=100)]
    assert actual == [texts[:2], texts[2:5], texts[5:]]


def test_word_splitting_respects_row_boundaries():
    texts = pa.array(["skipped", "a b", "c", None, " \n", "\td  é"])[1:]
    words, row_indices = split_words(texts)
    assert (words.to_pylist(), row_indices.tolist()) == (list("abcdé"), [0, 0, 1, 4, 4])
    assert find_word_starts(*bytes_of(texts)).tolist() == [0, 2, 3, 7, 10]


def test_adjacent_spans_merge_only_within_a_row():
    spans = np.array([(1, 0, 4), (0, 5, 9), (0, 0, 5), (0, 1, 2), (0, 10, 12)]).T
    assert np.array(merge_spans(*spans)).T.tolist() == [
        [0, 0, 9],
        [0, 10, 12],
        [1, 0, 4],
    ]
