"""Queries that run the corpus operators with production settings on a data directory.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality)
and `benchmark` (item_id, text) as `<name>.parquet`. Each query reports on every document, with
digests in place of long values. See the operator docstrings for edge case handling.
"""

import os

from pyspark.sql import DataFrame, SparkSession

from gatelag.llm.decontamination import find_contamination
from gatelag.llm.exact_dedup import find_exact_duplicates
from gatelag.llm.language_model import LanguageModel
from gatelag.llm.mixing import MixSettings, plan_mix
from gatelag.llm.quality import Resampler, build_target_from_labels
from gatelag.llm.sharding import ShardSettings, assign_shards
from gatelag.llm.simhash import SimHashSettings, find_near_duplicates
from gatelag.llm.suffix_dedup import SubstringDedupSettings, find_repeats
from gatelag.llm.token_files import read_documents, write_token_files
from gatelag.operators.frames import repartition_if_small
from gatelag.queries.inputs import table
from gatelag.sources.workspace import create_unique_location

NEAR_DEDUP_SETTINGS = SimHashSettings(shingle_words=4, max_distance=4)
BENCHMARK_WINDOW_WORDS = 10
SHARD_SETTINGS = ShardSettings(shards=40)
SUBSTRING_DEDUP_SETTINGS = SubstringDedupSettings(min_bytes=100)
MIX_SETTINGS = MixSettings(weights=(3, 1, 2), budget_share=1.5, max_epochs=2)
TOKENIZER_FILE, END_ID = "byte_bpe_50k.json", 0

_HOLDOUT_CONDITION = "crc32(binary(string(doc_id))) % 7 <=> 2"

EXACT_DUPLICATES_SQL = r"""
WITH normalised AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS text
    FROM documents
)
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    doc_id = min(doc_id) OVER equal AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW equal AS (PARTITION BY text)
"""

BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM benchmark
    UNION ALL SELECT false, doc_id, text FROM documents
), split AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts
), item_windows AS (
    SELECT id AS item_id, least(len(words), 10) AS width, unnest([
        array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))
    ]) AS phrase
    FROM split WHERE is_item AND len(words) > 0
), document_windows AS (
    SELECT id AS doc_id, unnest(range(1, len(words) - width + 2)) AS start, unnest([
        array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
    ]) AS phrase
    FROM split, (SELECT DISTINCT width FROM item_windows) WHERE NOT is_item
), hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + width)) AS word
    FROM document_windows JOIN item_windows USING (phrase)
), hits AS (
    SELECT doc_id, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
        string_agg(DISTINCT item, ',' ORDER BY item) AS items
    FROM hit_words GROUP BY doc_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    hits.doc_id IS NOT NULL AS contaminated
FROM split LEFT JOIN hits ON id = hits.doc_id WHERE NOT is_item
"""


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates after whitespace normalisation and flag the documents to keep."""
    return find_exact_duplicates(_load_documents(spark, data_dir)).drop("row_key")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clusters = find_near_duplicates(
        _load_documents(spark, data_dir), NEAR_DEDUP_SETTINGS
    )
    hex_fingerprint = "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint"
    return clusters.selectExpr("doc_id", hex_fingerprint, "component_id")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    documents = _load_documents(spark, data_dir)
    benchmark = table(spark, data_dir, "benchmark")
    return find_contamination(documents, benchmark, BENCHMARK_WINDOW_WORDS).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def quality_draw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to the positively labelled ones and flag those sampled.

    The sampling fraction equals the positive rate among labelled documents.
    """
    documents = _load_documents(spark, data_dir)
    target, positive_rate = build_target_from_labels(
        documents, table(spark, data_dir, "labels")
    )
    return Resampler.fit(documents, target).draw(documents, positive_rate)


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 40 size-balanced shards clustered by metadata.

    `grown_shard` is null because a size-balanced layout gives no guarantees when a shard is added.
    """
    return assign_shards(
        table(spark, data_dir, "documents"), SHARD_SETTINGS
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document duplicates earlier text, with a digest of the remainder."""
    return find_repeats(
        _load_documents(spark, data_dir), SUBSTRING_DEDUP_SETTINGS
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.stop - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a weighted mix of 1.5 epochs."""
    return plan_mix(_load_documents(spark, data_dir), MIX_SETTINGS).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "taken",
        "source",
        "size(positions) AS copies",
    )


def language_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 6/7 of the corpus."""
    documents = _load_documents(spark, data_dir)
    model = LanguageModel.fit(documents.filter(f"NOT ({_HOLDOUT_CONDITION})"))
    return model.score(documents).selectExpr(
        "doc_id",
        f"{_HOLDOUT_CONDITION} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.token_count}L AS train_tokens",
        "base_score",
        "score",
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and summarise each document.

    The tokenizer is loaded from `tokenizer_dir`, falling back to the `TOKENIZER_DIR` env variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    location = create_unique_location(spark, "token-files")
    write_token_files(
        table(spark, data_dir, "documents"), location, tokenizer_path, END_ID
    )
    return read_documents(spark, location).selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(table(spark, data_dir, "documents"))
