"""Tests for SimHash fingerprinting and near-duplicate detection."""

import random
from collections import Counter

import numpy as np
import pytest

from gatelag.llm import vantage_trees
from gatelag.llm.simhash import (
    SimHashSettings,
    find_similar_pairs,
    drop_near_duplicates,
    find_near_duplicates,
)
from gatelag.operators.frames import create_small_frame
from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)

ROWS = [
    *make_edge_case_rows(),
    *(
        (i, f"{generate_text(i % 10, 400)} {generate_text(i, i // 10)}")
        for i in range(120)
    ),
    *((i, "One TWO  three") for i in range(200, 260)),
    (260, "one two\nthree"),
]


@pytest.fixture(scope="module")
def expected():
    """Return each row's ID, its fingerprint and the first row of its connected component."""
    sorted_rows = sorted(
        (row[:2] for row in ROWS), key=lambda row: brute_force.nulls_last_key(row[0])
    )
    fingerprints = [brute_force.simhash(text) for _, text in sorted_rows]
    roots = brute_force.find_connected_components(
        fingerprints, brute_force.find_hamming_pairs(fingerprints, 4)
    )
    first_rows = {}
    assert len(set(roots.values())) < len(roots) - 30
    hashed_rows = zip(sorted_rows, fingerprints, strict=True)
    return [
        (row[0], fp, first_rows.setdefault(roots[fp], row)) for row, fp in hashed_rows
    ]


def make_clustered_fingerprints(count):
    rng = random.Random(count)
    fingerprints = [rng.getrandbits(64) for _ in range(count // 3)]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
        fingerprints.append(
            rng.choice(fingerprints[-200:] + fingerprints[:1] * 40) ^ flip_mask
        )
    return np.unique(np.array(fingerprints, np.uint64))


def test_fingerprints_and_components_match_brute_force(spark, expected):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in actual
    ) == (Counter((doc_id, fp, first_row[0]) for doc_id, fp, first_row in expected))


def test_deduplication_keeps_first_row_per_component(spark, expected):
    df = documents(spark, ROWS)
    assert count_id_text_pairs(drop_near_duplicates(df), df) == Counter(
        {first_row for *_, first_row in expected}
    )


def test_every_pair_is_found_once_across_shards(spark):
    fingerprints = make_clustered_fingerprints(2500).view(np.int64).tolist()
    df = create_small_frame(spark, zip(fingerprints * 2), "fingerprint bigint")
    actual = find_similar_pairs(df, SimHashSettings(shard_size=200)).collect()
    expected = brute_force.find_hamming_pairs(fingerprints, 4)
    assert sorted(tuple(sorted(pair)) for pair in actual) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 1, 4, 9])
def test_pruned_search_matches_brute_force(radius):
    fingerprints = make_clustered_fingerprints(1500)
    actual = np.sort(
        np.concatenate(list(vantage_trees.find_pairs_within(fingerprints, radius)))
    )
    expected = brute_force.find_hamming_pairs(fingerprints.tolist(), radius)
    assert sorted(map(tuple, actual.tolist())) == sorted(expected)


def test_pruning_skips_most_comparisons(monkeypatch):
    original_compare = vantage_trees._compare
    comparison_counts = []

    def compare_spy(points, queries, radius):
        comparison_counts.append(len(points) * len(queries))
        return original_compare(points, queries, radius)

    monkeypatch.setattr(vantage_trees, "_compare", compare_spy)
    fingerprints = np.random.default_rng(0).integers(0, 2**64, 40_000, np.uint64)
    list(vantage_trees.find_pairs_within(fingerprints, 4))
    assert sum(comparison_counts) < 0.25 * len(fingerprints) ** 2 / 2
