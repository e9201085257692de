"""Tests for exact deduplication and its extendible hash index."""

import hashlib
import json
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest

from gatelag.llm.exact_dedup import (
    Directory,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.brute_force import nulls_last_key
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)

ROWS = [
    *make_edge_case_rows(),
    *((i, generate_text(i % 450, 12)) for i in range(600)),
    *((i, "the same text" + " " * (1 + i % 3) + "again") for i in range(1000, 1400)),
    *enumerate(["a b", "a\t\r\n b", "a\x0cb", " a b", "a b ", "A b", "a b"], 2000),
]


def group_duplicates(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in sorted(rows, key=lambda row: nulls_last_key(row[0])):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append((doc_id, text))
    return groups


@pytest.mark.parametrize("key_bits", [63, 3])
def test_duplicate_groups_are_exact_despite_key_collisions(spark, tmp_path, key_bits):
    actual = find_exact_duplicates(
        documents(spark, ROWS), str(tmp_path), 20_000, key_bits
    ).collect()
    assert Counter(row[:5] for row in actual) == Counter(
        (
            doc_id,
            group[0][0],
            len(group),
            i == 0,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, group in group_duplicates(ROWS).items()
        for i, (doc_id, _) in enumerate(group)
    )

    directory = json.loads((tmp_path / "directory.json").read_text())
    entries = pq.read_table(
        tmp_path / "buckets", columns=["key", "bucket", "page"]
    ).to_pylist()
    shift = key_bits - directory["depth"]
    assert all(
        directory["slots"][entry["key"] >> shift] == entry["bucket"]
        for entry in entries
    )
    assert (
        max(Counter((entry["bucket"], entry["page"]) for entry in entries).values())
        < 200
    )
    assert key_bits == 3 or directory["depth"] >= 3


def test_directory_doubles_and_splits_only_overflowing_buckets():
    directory = Directory.grown_for(np.array([6, 6, 1, 1, 2, 2, 2, 2]), capacity=10)
    assert directory.depth == 3
    slot_buckets = [directory.buckets[bucket] for bucket in directory.slots]
    assert slot_buckets == [
        (0, 3),
        (1, 3),
        (1, 2),
        (1, 2),
        (1, 1),
        (1, 1),
        (1, 1),
        (1, 1),
    ]


def test_keeps_one_unchanged_row_per_duplicate_group(spark):
    input_df = documents(spark, ROWS)
    assert count_id_text_pairs(drop_exact_duplicates(input_df), input_df) == Counter(
        g[0] for g in group_duplicates(ROWS).values()
    )
