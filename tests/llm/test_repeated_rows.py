"""Data skew tests where duplicates of one row, including its id, make up a third of the table."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from gatelag.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from gatelag.llm.mixing import MixSettings, mix_documents
from gatelag.llm.quality import Resampler
from gatelag.llm.sharding import ShardSettings, shard_documents
from gatelag.llm.simhash import find_near_duplicates
from gatelag.llm.suffix_dedup import find_repeats
from gatelag.llm.token_files import write_token_files
from gatelag.session import default_settings
from tests.llm.made_up import (
    LARGE_INPUT_CONFIG,
    count_id_text_pairs,
    documents,
    generate_text,
)
from tests.llm.test_token_files import get_tokenizer_path

DUPLICATE_COUNT = 800
HOT_KEY_ROW = (None, generate_text(7777, 30))
ROWS = [
    *((i, generate_text(i, 30)) for i in range(2 * DUPLICATE_COUNT - 1)),
    (0, generate_text(0, 30)),
    *[HOT_KEY_ROW] * DUPLICATE_COUNT,
]


@pytest.fixture(scope="module")
def given(spark):
    with default_settings(spark, LARGE_INPUT_CONFIG):
        yield documents(spark, ROWS).repartition(16)


def max_rows_per_task(df):
    rows = df.selectExpr("*", "spark_partition_id() AS task").collect()
    assert len(rows) == len(ROWS)
    return max(Counter(row.task for row in rows).values())


def test_index_spreads_hot_key_across_pages(given, tmp_path):
    hot_key_df = (
        find_exact_duplicates(given, str(tmp_path))
        .filter("doc_id IS NULL")
        .select("group_size", "kept")
    )
    assert Counter(hot_key_df.collect()) == {
        (DUPLICATE_COUNT, True): 1,
        (DUPLICATE_COUNT, False): DUPLICATE_COUNT - 1,
    }
    assert (
        max(pq.read_metadata(page).num_rows for page in tmp_path.rglob("*.parquet"))
        < DUPLICATE_COUNT / 2
    )


def test_hot_key_is_partially_deduplicated_before_shuffle(given):
    deduped_df = drop_exact_duplicates(given)
    assert count_id_text_pairs(deduped_df, given) == Counter(set(ROWS))
    assert (
        "row_number(), 1, Partial"
        in deduped_df._jdf.queryExecution().executedPlan().toString()
    )


def test_near_dedup_spreads_hot_key_across_tasks(given):
    assert max_rows_per_task(find_near_duplicates(given)) < DUPLICATE_COUNT


def test_resampling_spreads_hot_key_across_tasks(given):
    assert (
        max_rows_per_task(Resampler.fit(given, given).draw(given, 0.5))
        < DUPLICATE_COUNT
    )


def test_substring_dedup_spreads_hot_key_across_tasks(given):
    assert max_rows_per_task(find_repeats(given)) < DUPLICATE_COUNT


def test_tokenization_spreads_hot_key_across_tasks(given, tmp_path):
    files = write_token_files(given, str(tmp_path), get_tokenizer_path(), 0).collect()
    assert sum(file.documents for file in files) == len(ROWS)
    assert max(file.documents for file in files) < DUPLICATE_COUNT


def test_mix_samples_hot_key_proportionally(given):
    mixed = mix_documents(given, MixSettings(weights=(1,), budget_share=0.5)).collect()
    assert sorted(row.mix_position for row in mixed) == list(range(len(ROWS) // 2))
    assert Counter(row[:2] for row in mixed) <= Counter(ROWS)
    assert sum(row[:2] == HOT_KEY_ROW for row in mixed) == pytest.approx(
        DUPLICATE_COUNT / 2, rel=0.15
    )


def test_shards_are_balanced_despite_hot_key(given):
    sharded = shard_documents(given, ShardSettings(shards=6)).collect()
    assert Counter(row[:2] for row in sharded) == Counter(ROWS)
    counts = Counter(row.shard for row in sharded)
    assert list(counts.values()) == pytest.approx([len(ROWS) / 6] * 6, rel=0.15)
    expected_slots = [
        (shard, slot) for shard in range(6) for slot in range(counts[shard])
    ]
    assert sorted((row.shard, row.slot) for row in sharded) == expected_slots
