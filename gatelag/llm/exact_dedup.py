"""Exact deduplication using an extendible hash index on shared storage (Fagin et al., 1979).

A directory maps the leading bits of a text's hash key to a bucket, doubling as needed when an
overfull bucket splits. Each bucket covers a key range and is stored as one file. The task that
reads it chains texts by key and compares their bytes, so hash collisions never affect the result.

Splitting cannot separate duplicates of the same text. A hot key that would fill much of a bucket is
salted across overflow pages instead, and only each page's distinct texts are compared across pages.
"""

import hashlib
import math
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from gatelag.llm.blocks import Batches, lengths_to_offsets
from gatelag.llm.documents import TEXT, select_by_row_key, row_key
from gatelag.llm.shuffles import array_literal, get_shuffle_partitions
from gatelag.operators.frames import aggregate, join_lookup, with_columns
from gatelag.sources import storage
from gatelag.sources.workspace import checkpoint, create_unique_location

BUCKET_BYTES = 64 << 20

# Collapse whitespace. The pattern skips single spaces, by far the most common case and a no-op.
_NORMALIZED_TEXT = rf"regexp_replace({TEXT}, r'[ \t-\r]{{2,}}|[\t-\r]', ' ')"
# Per-entry memory overhead in a task, excluding the text.
_ENTRY_BYTES = 128
_ENTRIES_PER_READ = 256

_MATCH_SCHEMA = pa.schema(
    {
        "head": pa.int64(),
        "keep_id": pa.int64(),
        "group_size": pa.int64(),
        "text_sha256": pa.string(),
        "content": pa.binary(),
    }
)
_RESOLVED_SCHEMA = (
    "row_key struct<doc_id: bigint, content: bigint>, key bigint, entry bigint, overflow boolean, "
    "head bigint, keep_id bigint, group_size bigint, text_sha256 string, content binary"
)


@dataclass
class Directory:
    """Extendible hash directory.

    `slots` maps each `depth`-bit prefix to a bucket. Each bucket is a (prefix, local depth) pair.
    """

    depth: int = 0
    slots: list[int] = field(default_factory=lambda: [0])
    buckets: list[tuple[int, int]] = field(default_factory=lambda: [(0, 0)])

    @classmethod
    def grown_for(cls, prefix_bytes: np.ndarray, capacity: int) -> "Directory":
        """Build a directory, splitting buckets until they fit `capacity` or reach maximum depth.

        `prefix_bytes` holds the total bytes for each prefix at the maximum depth.
        """
        directory = cls()
        offsets = lengths_to_offsets(prefix_bytes)
        max_depth = len(prefix_bytes).bit_length() - 1
        pending = [0]
        while pending:
            prefix, depth = directory.buckets[bucket := pending.pop()]
            size = (
                offsets[(prefix + 1) << (max_depth - depth)]
                - offsets[prefix << (max_depth - depth)]
            )
            if size > capacity and depth < max_depth:
                pending += [bucket, directory.split(bucket)]
        return directory

    def split(self, bucket: int) -> int:
        """Move the upper half of a bucket's key range to a new bucket and return its index."""
        prefix, depth = self.buckets[bucket]
        if depth == self.depth:
            self.slots = [bucket_id for bucket_id in self.slots for _ in range(2)]
            self.depth += 1
        upper_prefix = 2 * prefix + 1
        sibling = len(self.buckets)
        num_slots = 1 << (self.depth - depth - 1)
        self.buckets[bucket] = (2 * prefix, depth + 1)
        self.buckets.append((upper_prefix, depth + 1))
        self.slots[upper_prefix * num_slots : (upper_prefix + 1) * num_slots] = [
            sibling
        ] * num_slots
        return sibling


def find_exact_duplicates(
    documents: DataFrame,
    location: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 63,
) -> DataFrame:
    """Group texts that are identical after collapsing each ASCII whitespace run to one space.

    Returns one row per document: `doc_id`, the group's smallest id as `keep_id`, `group_size`,
    `kept`, the normalized text's `text_sha256`, and `row_key`. The index is written to a new folder
    at `location`, or in the shared workspace by default. Reducing `key_bits` only lengthens the
    collision chains.

    Null texts are treated as empty, and null ids sort last. Duplicate rows are each counted, and
    exactly one row per group is kept. Empty input yields no rows. Other columns are not read.
    """
    spark = documents.sparkSession
    location = location or create_unique_location(spark, "hash-index")
    build_index(documents, location, bucket_bytes, key_bits)
    pages = spark.read.format("binaryFile").load(storage.join(location, "buckets"))
    resolved = checkpoint(
        pages.select("content").mapInArrow(_resolve_pages, _RESOLVED_SCHEMA)
    )

    overflow = resolved.filter("overflow")
    representatives = overflow.filter("entry = head").selectExpr(
        "row_key",
        "key",
        "entry",
        "false AS overflow",
        "group_size AS copies",
        "content",
    )
    merged = representatives.groupBy("key").applyInArrow(
        _resolve_entries, _RESOLVED_SCHEMA
    )
    members = overflow.selectExpr("row_key", "entry", "head AS page_head")
    merged = merged.drop("row_key").withColumnRenamed("entry", "page_head")
    resolved_overflow = members.join(merged, "page_head")
    output_cols = [
        "row_key.doc_id",
        "keep_id",
        "group_size",
        "entry = head AS kept",
        "text_sha256",
        "row_key",
    ]
    return (
        resolved.filter("NOT overflow")
        .selectExpr(output_cols)
        .union(resolved_overflow.selectExpr(output_cols))
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by `find_exact_duplicates`, with all columns and original texts."""
    return select_by_row_key(documents, find_exact_duplicates(documents).filter("kept"))


def build_index(
    documents: DataFrame,
    location: str,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 63,
) -> Directory:
    """Write `directory.json` and one file per page, `buckets/bucket=B/page=P`, to a new folder.

    Page 0 is the bucket itself, and the others are its overflow. A page holds about `bucket_bytes`
    at most, or less if that would leave tasks without one.
    """
    spark = documents.sparkSession
    num_partitions = get_shuffle_partitions(spark)
    entries = with_columns(
        with_columns(
            documents.select("doc_id", "text"), doc_id="bigint(doc_id)"
        ).selectExpr(row_key(), f"CAST({_NORMALIZED_TEXT} AS BINARY) AS content"),
        key=f"shiftrightunsigned(xxhash64(content), {64 - key_bits})",
    )
    key_sizes = checkpoint(
        aggregate(entries, ["key"], load=f"sum(length(content) + {_ENTRY_BYTES}L)")
    )
    total_bytes = aggregate(key_sizes, load="coalesce(sum(load), 1)").first().load
    capacity = min(bucket_bytes, math.ceil(total_bytes / num_partitions))
    is_hot_key = f"load > {capacity // 4}"

    prefix_bits = min(key_bits, (total_bytes // capacity).bit_length() + 2)
    directory = Directory.grown_for(
        _sum_bytes_by_prefix(
            key_sizes.filter(f"NOT {is_hot_key}"), key_bits, prefix_bits
        ),
        capacity,
    )
    bucket_expr = (
        f"{array_literal(directory.slots)}[int(key >> {key_bits - directory.depth})]"
    )
    overflow = with_columns(
        key_sizes.filter(is_hot_key), pages=f"ceil(load / {capacity})"
    ).selectExpr(
        "key",
        "pages",
        f"sum(pages) OVER (PARTITION BY {bucket_expr} ORDER BY key) AS last_page",
    )
    # Include the partition id in the salt, since nothing else distinguishes duplicate rows.
    salted = with_columns(entries, salt="bigint(hash(row_key)) + spark_partition_id()")
    bucketed = with_columns(
        join_lookup(salted, overflow, "key", salt_by="salt"),
        bucket=bucket_expr,
        page="coalesce(last_page - pmod(salt, pages), 0)",
    )
    repartitioned = bucketed.repartitionById(
        num_partitions, expr(f"int((bucket + page) % {num_partitions})")
    )
    index_entries = with_columns(
        repartitioned.drop("salt", "pages", "last_page"),
        entry="monotonically_increasing_id()",
        overflow="page > 0",
        copies="1L",
    )
    buckets_path = storage.join(location, "buckets")
    index_entries.write.parquet(
        buckets_path, partitionBy=["bucket", "page"], compression="zstd"
    )
    metadata = {"key_bits": key_bits, **asdict(directory)}
    storage.write_json(spark, storage.join(location, "directory.json"), metadata)
    return directory


def _sum_bytes_by_prefix(
    key_sizes: DataFrame, key_bits: int, prefix_bits: int
) -> np.ndarray:
    """Sum bytes by key prefix. Only a few values per bucket are collected to the driver."""
    prefixed = with_columns(key_sizes, prefix=f"key >> {key_bits - prefix_bits}")
    sums = aggregate(prefixed, ["prefix"], load="sum(load)").toArrow()
    prefix_bytes = np.zeros(1 << prefix_bits, np.int64)
    prefix_bytes[sums["prefix"].to_numpy()] = sums["load"].to_numpy()
    return prefix_bytes


@dataclass
class _ChainEntry:
    """A distinct text in a key's collision chain.

    `first` is the smallest sort key among its entries, ordered by document id with nulls last.
    """

    content: bytes
    digest: str
    first: tuple[bool, int | None, int]
    copies: int = 0


def _resolve_pages(files: Batches) -> Batches:
    for batch in files:
        for page in batch["content"]:
            reader = pq.ParquetFile(pa.BufferReader(page.as_buffer()))
            yield from _resolve_entries(
                reader.iter_batches(_ENTRIES_PER_READ, use_threads=False)
            )


def _resolve_entries(entries: Batches) -> Batches:
    """Group the entries of one page or key by content, keeping only distinct texts in memory."""
    chains: dict[int, list[_ChainEntry]] = defaultdict(list)
    indexed_batches = [
        (
            batch.select(["row_key", "key", "entry", "overflow"]),
            list(_insert_entries(batch, chains)),
        )
        for batch in entries
    ]
    for batch, groups in indexed_batches:
        matches = []
        rows = zip(
            batch["entry"].to_pylist(),
            batch["overflow"].to_pylist(),
            groups,
            strict=True,
        )
        for entry_id, is_overflow, group in rows:
            _, keep_id, head_id = group.first
            content_to_merge = (
                group.content if is_overflow and entry_id == head_id else None
            )
            matches.append(
                (head_id, keep_id, group.copies, group.digest, content_to_merge)
            )
        match_columns = pa.array(matches, pa.struct(_MATCH_SCHEMA)).flatten()
        yield pa.record_batch(
            [*batch.columns, *match_columns],
            [*batch.column_names, *_MATCH_SCHEMA.names],
        )


def _insert_entries(
    batch: pa.RecordBatch, chains: dict[int, list[_ChainEntry]]
) -> Iterable[_ChainEntry]:
    doc_ids = batch["row_key"].field("doc_id")
    columns = [doc_ids, *batch.select(["key", "entry", "copies", "content"]).columns]
    for doc_id, key, entry_id, copies, content in zip(
        *(column.to_pylist() for column in columns)
    ):
        sort_key = (doc_id is None, doc_id, entry_id)
        group = next((group for group in chains[key] if group.content == content), None)
        if group is None:
            chains[key].append(
                group := _ChainEntry(
                    content, hashlib.sha256(content).hexdigest(), sort_key
                )
            )
        group.first = min(group.first, sort_key)
        group.copies += copies
        yield group
