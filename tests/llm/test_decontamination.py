"""Tests for detecting and removing benchmark contamination."""

from collections import Counter

import numpy as np
import pytest

from gatelag.llm import decontamination
from gatelag.llm.decontamination import decontaminate, find_contamination
from gatelag.operators.frames import create_small_frame
from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)

QUESTION_WORDS = generate_text(1, 30).split()
# Synthetic benchmark items.
BENCHMARK_ITEMS = [
    (10, " ".join(QUESTION_WORDS)),
    (9, " ".join(QUESTION_WORDS[15:]) + " and then some"),
    (9, " ".join(QUESTION_WORDS[15:]) + " and then some"),
    (2, "Short, odd ITEM!"),
    (3, "x9"),
    (4, "?!"),
    (5, None),
    (None, "nameless item"),
]
ROWS = [
    *make_edge_case_rows(),
    (
        1,
        f"{generate_text(2, 20)} {', '.join(QUESTION_WORDS).title()}. {generate_text(3, 20)}",
    ),
    (2, " ".join(QUESTION_WORDS[:9])),
    (3, " ".join(QUESTION_WORDS[9:14])),
    (4, " ".join(QUESTION_WORDS[2:12]) + " gap " + "_".join(QUESTION_WORDS[3:13])),
    (5, "a short\nodd-item, short odd, X9 x9é x99 x9"),
    (6, "one nameless item"),
    (None, "x9"),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return create_small_frame(spark, items, "item_id bigint, text string")


def assert_matches_brute_force(report_df, items=BENCHMARK_ITEMS):
    actual = Counter((*row[:3], tuple(row.item_ids)) for row in report_df.collect())
    assert actual == Counter(
        (row[0], *brute_force.contamination(row[1], items)) for row in ROWS
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 220])
def test_matches_brute_force_in_single_or_multiple_passes(spark, broadcast_bytes):
    report_df = find_contamination(
        documents(spark, ROWS), benchmark(spark), 10, broadcast_bytes
    )
    assert_matches_brute_force(report_df)


def test_hash_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "_HASH_BASE", np.uint64(0))
    assert_matches_brute_force(
        find_contamination(documents(spark, ROWS), benchmark(spark))
    )


def test_empty_benchmark_matches_nothing(spark):
    assert_matches_brute_force(
        find_contamination(documents(spark, ROWS), benchmark(spark, [])), []
    )


def test_drops_contaminated_documents_without_shuffle(spark):
    input_df = documents(spark, ROWS)
    result_df = decontaminate(input_df, benchmark(spark))
    expected = (
        row[:2]
        for row in ROWS
        if not brute_force.contamination(row[1], BENCHMARK_ITEMS)[1]
    )
    assert count_id_text_pairs(result_df, input_df) == Counter(expected)
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_spans_mode_removes_only_contaminated_spans(spark):
    input_df = documents(
        spark, [(1, "É, Short\nodd item; rest X9"), (2, None), (3, " as  is ")]
    )
    result_df = decontaminate(input_df, benchmark(spark), "spans")
    assert count_id_text_pairs(result_df, input_df) == Counter(
        [(1, "É, ; rest "), (2, None), (3, " as  is ")]
    )
