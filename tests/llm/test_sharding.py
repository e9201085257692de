"""Tests for k-d tree sharding."""

import zlib
from collections import Counter, defaultdict

import pytest

from gatelag.llm.sharding import (
    ShardSettings,
    assign_shards,
    shard_documents,
    write_shards,
)
from tests.llm.made_up import (
    make_edge_case_rows,
    count_id_text_pairs,
    documents,
    generate_text,
)


def group_by_shard(rows):
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard] == list(range(len(shard)))
        for shard in shards.values()
    )
    return shards


def test_balances_skewed_input_without_splitting_small_groups(spark):
    rows = [
        (i, generate_text(i // 2, 5 + i // 2 % 20), f"s{i % 7}") for i in range(4000)
    ]
    rows += [(i, generate_text(0, 15), "s0") for i in range(4000, 6000)]
    assignments = assign_shards(
        documents(spark, rows), ShardSettings(shards=7)
    ).collect()
    assert sorted(row[:3] for row in assignments) == [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()))
        for doc_id, text, _ in rows
    ]
    sizes = {
        shard_id: sum(row.size for row in shard)
        for shard_id, shard in group_by_shard(assignments).items()
    }
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 4 * max(
        row.size for row in assignments
    )
    shard_by_doc_id = {row.doc_id: row.shard for row in assignments}
    assert all(shard_by_doc_id[i] == shard_by_doc_id[i + 1] for i in range(0, 4000, 2))


def test_splits_widest_dimension_until_leaves_reach_target_bytes(spark):
    grid_df = spark.range(400).selectExpr(
        "id AS doc_id",
        "lpad(id, 4, '0') AS text",
        "id % 20 AS score",
        "date_add(DATE'2020-01-01', int(id div 20)) AS `crawl day`",
    )
    settings = ShardSettings(target_bytes=2000, dimensions=("score", "crawl day"))
    shards = group_by_shard(assign_shards(grid_df, settings).collect())
    quadrants = [
        Counter((row.doc_id % 20 // 10, row.doc_id // 200) for row in shards[i])
        for i in range(4)
    ]
    assert quadrants == [{(0, 0): 100}, {(0, 1): 100}, {(1, 0): 100}, {(1, 1): 100}]


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    input_df = documents(spark, make_edge_case_rows())
    non_finite_expr = "double(CASE doc_id % 3 WHEN 0 THEN 'NaN' WHEN 1 THEN '-inf' ELSE '1' END) AS shard"
    settings = ShardSettings(
        shards=3, dimensions=("lang", "source", "n_chars", "shard")
    )
    sharded_df = shard_documents(input_df.selectExpr("*", non_finite_expr), settings)
    assert "Python" not in sharded_df._jdf.queryExecution().executedPlan().toString()
    stored_df = write_shards(sharded_df, str(tmp_path / "shards"))
    assert group_by_shard(stored_df.collect()).keys() <= {0, 1, 2}
    assert count_id_text_pairs(stored_df.drop("shard", "slot"), input_df) == Counter(
        r[:2] for r in make_edge_case_rows()
    )


@pytest.mark.parametrize(
    "wrong", [{"shards": 0}, {"target_bytes": 0}, {"dimensions": ()}]
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match="Sharding needs"):
        ShardSettings(**wrong)
