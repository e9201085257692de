"""Tests for substring deduplication and the underlying suffix merge sort."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gatelag.llm.blocks import bytes_of
from gatelag.llm.suffix_dedup import (
    SubstringDedupSettings,
    remove_duplicate_substrings,
    find_repeats,
)
from gatelag.llm.suffix_runs import (
    Suffixes,
    as_strings,
    front_encode,
    merge_runs,
    sort_run,
)
from gatelag.llm.suffix_windows import Anchoring
from tests.llm import brute_force
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)

PASSAGE = generate_text(1, 80).replace("é", "e")
ROWS = [
    *make_edge_case_rows(),
    *(
        (i, generate_text(i, 30) + PASSAGE[i % 50 : 300 + i] + generate_text(-i, 9))
        for i in range(10, 150)
    ),
    (5, PASSAGE),
    *((200 + size, f"#{size}#{PASSAGE[7 : 7 + size]}#") for size in (99, 100, 101)),
    (400, PASSAGE[:60]),
    (401, PASSAGE[60:120]),
    (402, "a" * 100),
    (403, "b" * 101),
    (404, "\0" * 3000),
    (405, "xyz " * 500),
    (9500, generate_text(9011, 40_000)[60_000:70_000]),
]


def build_suffixes(texts, anchoring):
    ids = np.arange(len(texts))
    parts = list(anchoring.suffixes(*bytes_of(pa.array(texts)), ids, ids))
    return Suffixes.joined(parts)


@pytest.mark.parametrize(
    "chosen",
    [
        SubstringDedupSettings(),
        SubstringDedupSettings(min_bytes=30, run_suffixes=2500, fan_in=3),
    ],
    ids=["one level", "several levels"],
)
def test_removed_bytes_match_brute_force(spark, chosen):
    expected = brute_force.repeats(ROWS, chosen.min_bytes)
    actual = find_repeats(documents(spark, ROWS), chosen).collect()
    assert Counter(
        (*row[:2], tuple(map(tuple, row.spans)), bytes(row.kept)) for row in actual
    ) == (
        Counter(
            (row[0], len((row[1] or "").encode()), *expected[row[:2]]) for row in ROWS
        )
    )


def test_deduplication_respects_utf8_character_boundaries(spark):
    df = documents(spark, [(1, f"{PASSAGE}é"), (2, f"new {PASSAGE}è!"), (3, None)])
    expected = [(1, f"{PASSAGE}é"), (2, "new !"), (3, None)]
    assert count_id_text_pairs(remove_duplicate_substrings(df), df) == Counter(expected)


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab\0", min_size=12, max_size=60), min_size=1, max_size=7),
    st.integers(2, 12),
    st.integers(1, 9),
)
def test_merged_runs_are_sorted_and_yield_all_repeats(texts, length, count):
    anchoring = Anchoring(length).avoiding(
        np.frombuffer(b"a" * (length // 2), np.uint8)
    )
    suffixes = build_suffixes(texts, anchoring)
    indices = np.arange(len(suffixes))
    encoded_runs = [
        front_encode(sort_run(suffixes.take(indices[i::count]))[0])
        for i in indices[:count]
    ]
    merged_run, lcp = merge_runs(encoded_runs, length, anchoring.reach)
    expected_run, expected_lcp = sort_run(suffixes)
    assert np.array_equal(merged_run.ahead, expected_run.ahead) and np.array_equal(
        lcp, expected_lcp
    )

    expected = brute_force.repeats(list(enumerate(texts)), length)
    assert anchoring.find_repeats(merged_run, lcp)[0].tolist() == [
        (i, i, *span) for i, text in enumerate(texts) for span in expected[i, text][0]
    ]


def test_avoiding_common_seeds_reduces_skew_at_shared_passage_boundaries():
    rng = random.Random(0)
    texts = [
        rng.randbytes(60).hex() + PASSAGE + rng.randbytes(60).hex() for _ in range(300)
    ]
    seeds = "".join(PASSAGE[i : i + 24] for i in range(len(PASSAGE) - 23)).encode()

    def get_max_emitted_group_size(anchoring):
        run, lcp = sort_run(build_suffixes(texts, anchoring))
        emitted_seeds = run.ahead[anchoring.find_repeats(run, lcp)[1], :24]
        return max(Counter(as_strings(emitted_seeds)).values())

    assert get_max_emitted_group_size(Anchoring(100)) > 200
    assert (
        get_max_emitted_group_size(
            Anchoring(100).avoiding(np.frombuffer(seeds, np.uint8))
        )
        < 40
    )


def test_texts_with_null_ids_stay_distinct_despite_32_bit_hash_collisions(spark):
    texts_df = spark.range(400_000).selectExpr(
        "repeat(sha2(string(id), 256), 1 + id % 2 * 3) AS text"
    )
    hash_counts_df = texts_df.selectExpr(
        "text", "count(*) OVER (PARTITION BY hash(binary(text))) AS n"
    )
    colliding_rows = [
        (None, row.text) for row in hash_counts_df.filter("n > 1").collect()
    ]
    actual = find_repeats(documents(spark, colliding_rows)).collect()
    assert {(row.n_bytes, len(row.kept)) for row in actual} == {(64, 64), (256, 64)}
