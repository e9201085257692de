"""Tests for source mixing by weighted fair queueing."""

from collections import Counter

import pytest

from gatelag.llm.mixing import MixSettings, mix_documents, plan_mix
from tests.llm.brute_force import words
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)

# Sorted by code point with nulls last, these sources get weights 3, 1, 2 and 3.
SOURCES = ["Z"] * 20 + ["a"] * 300 + ["é"] * 180 + [None] * 100
ROWS = [
    (i, generate_text(i, 5 + 10 * (i % 2)), source) for i, source in enumerate(SOURCES)
]
SETTINGS = MixSettings(weights=(3, 1, 2), budget_share=1.2, max_epochs=2)


@pytest.fixture(scope="module")
def plan(spark):
    return sorted(plan_mix(documents(spark, ROWS), SETTINGS).collect())


def test_redistributes_budget_of_exhausted_sources_by_weight(plan):
    targets = {"Z": 400, "a": 1600, "é": 3200, None: 2000}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert all(row.source_size == 10 * SOURCES.count(row.source) for row in plan)
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        assert sum(row.taken for row in source_rows) == pytest.approx(target, abs=15)
        copy_counts = {row.taken / row.size for row in source_rows}
        assert copy_counts in ({0, 1}, {1, 2}, {2})


def test_every_prefix_preserves_source_proportions(plan):
    schedule = sorted((position, row) for row in plan for position in row.positions)
    assert [position for position, _ in schedule] == list(range(len(schedule)))
    cumulative_sizes = Counter()
    for _, row in schedule:
        cumulative_sizes[row.source] += row.size
        assert abs(cumulative_sizes["é"] / 2 - cumulative_sizes["a"]) <= 15
    sampled_ids = [row.doc_id for _, row in schedule if row.source == "a"]
    assert sampled_ids != sorted(sampled_ids)


def test_mix_matches_plan_regardless_of_partitioning(spark, plan):
    mixed_df = mix_documents(documents(spark, ROWS[::-1]).repartition(5), SETTINGS)
    assert sorted(mixed_df.select("doc_id", "mix_position").collect()) == [
        (row.doc_id, position) for row in plan for position in row.positions
    ]


def test_mixes_edge_case_rows_with_named_weights(spark):
    input_df = documents(spark, [*make_edge_case_rows(), (1, "left out", "unnamed")])
    settings = MixSettings(
        {"web": 1, None: 0.5, "absent": 9}, budget_share=5, max_epochs=2
    )
    non_blank_rows = [row[:2] for row in make_edge_case_rows() if words(row[1])]
    assert count_id_text_pairs(
        mix_documents(input_df, settings, None), input_df
    ) == Counter(non_blank_rows * 2)


@pytest.mark.parametrize(
    "wrong", [((), 1, 1), ((1, -1), 1, 1), ((1,), -1, 1), ((1,), 1, 0)]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match="A mix needs"):
        MixSettings(*wrong)
