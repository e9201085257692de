"""Near-duplicate detection with SimHash fingerprints (Charikar, 2002) and vantage-point trees.

The top levels of a single tree partition the distinct fingerprints into shards. Fingerprints near a
boundary are replicated to the neighbouring shards, and each task searches its shard with the lower
levels of the tree. The search finds every matching pair. Its cost is superlinear, roughly O(n^1.6)
for n distinct fingerprints, because distances between unrelated fingerprints vary little.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr
from xxhash import xxh64_intdigest

from gatelag.llm.blocks import Batches
from gatelag.llm.components import connected_components, contract_edges
from gatelag.llm.documents import TEXT_BYTES, select_by_row_key, row_key
from gatelag.llm.shuffles import (
    broadcast_model,
    get_shuffle_partitions,
    with_group_aggregates,
)
from gatelag.llm.vantage_trees import (
    fit_shards,
    find_pairs_between,
    find_pairs_within,
    route,
)
from gatelag.operators.frames import aggregate, with_columns
from gatelag.sources.workspace import checkpoint

_HASH_SEED = 42
_SHINGLES_PER_STEP = 1 << 15
# Fingerprints sampled per shard to fit shard boundaries. Does not affect which pairs are found.
_SAMPLE_PER_SHARD = 64
_MAX_BUFFERED_EDGES = 1 << 20

Pairs = Iterator[np.ndarray]


@dataclass(frozen=True)
class SimHashSettings:
    """Near-duplicate detection settings.

    Fingerprints match if their Hamming distance is at most `max_distance`. Each task holds roughly
    `shard_size` fingerprints.
    """

    shingle_words: int = 4
    max_distance: int = 4
    shard_size: int = 1_000_000


def find_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Cluster documents into connected components of matching fingerprints.

    Returns one row per document: `doc_id`, `fingerprint` (a signed integer), `component_id` (the
    cluster's smallest id), `root` (the cluster's smallest fingerprint) and `row_key`.

    Null or blank texts have fingerprint 0 and are matched normally. Duplicate rows are preserved.
    `component_id` is null only if every id in the cluster is null. Empty input returns no rows.
    Other columns are not read.
    """
    num_salts = get_shuffle_partitions(documents.sparkSession)
    texts = documents.selectExpr(row_key(), f"{TEXT_BYTES} AS text")
    fingerprints = checkpoint(
        texts.select(
            "row_key",
            fingerprint(col("text"), settings.shingle_words).alias("fingerprint"),
            expr(f"pmod(xxhash64(monotonically_increasing_id()), {num_salts}) AS salt"),
        )
    )
    roots = connected_components(
        checkpoint(_search_shards(fingerprints, settings, _contract_pairs))
    )

    # Keep duplicate fingerprints salted so that no join sends them all to a single task.
    salted_groups = aggregate(
        fingerprints, ["fingerprint", "salt"], first_id="min(row_key.doc_id)"
    )
    with_roots = salted_groups.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = with_columns(with_roots, root="coalesce(root, fingerprint)")
    components = with_group_aggregates(
        with_roots, "root", "fingerprint, salt", component_id=("min", "first_id")
    )
    joined = fingerprints.join(components, ["fingerprint", "salt"])
    return joined.select(
        "row_key.doc_id", "fingerprint", "component_id", "root", "row_key"
    )


def drop_near_duplicates(
    documents: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one full row per `find_near_duplicates` cluster, choosing the smallest id."""
    representatives = find_near_duplicates(documents, settings).filter(
        "doc_id <=> component_id"
    )
    return select_by_row_key(
        documents, aggregate(representatives, ["root"], row_key="min(row_key)")
    )


def find_similar_pairs(
    df: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each matching pair of distinct `fingerprint` values once, as `node` and `other`."""
    return _search_shards(df, settings, iter)


def fingerprint(content: Column, shingle_words: int) -> Column:
    """Compute the SimHash of UTF-8 bytes: the bits set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased and words are split on ASCII whitespace. A text with fewer than
    `shingle_words` words is treated as a single shingle.
    """

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    return simhash(content)


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, i, None) for i in range(min(shingle_words, len(words))))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_STEP].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def _search_shards(
    df: DataFrame, settings: SimHashSettings, postprocess: Callable[[Pairs], Pairs]
) -> DataFrame:
    """Find the matching pairs in each shard and apply `postprocess` to them."""
    spark = df.sparkSession
    radius = settings.max_distance
    points = checkpoint(df.select("fingerprint").distinct())
    num_points = points.count()
    # Replication grows with the shard count, so use only as many as memory and parallelism require.
    num_shards = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_points / settings.shard_size),
    )
    sample_size = _SAMPLE_PER_SHARD * num_shards
    sample = points.sample(
        min(1.0, sample_size / max(1, num_points)), _HASH_SEED
    ).limit(2 * sample_size)
    tree = broadcast_model(
        spark, fit_shards(_get_fingerprints(sample.toArrow()), range(num_shards))
    )

    def route_to_shards(batches: Batches) -> Batches:
        for batch in batches:
            initial_replica_mask = np.zeros(len(batch), bool)
            for shard, shard_points, is_replica in route(
                tree.value, _get_fingerprints(batch), initial_replica_mask, radius
            ):
                columns = [
                    np.full(len(shard_points), shard, np.int32),
                    is_replica,
                    shard_points.view(np.int64),
                ]
                yield pa.record_batch(columns, ["shard", "guest", "fingerprint"])

    def search_partition(batches: Batches) -> Batches:
        for pairs in postprocess(filter(len, _find_shard_pairs(batches, settings))):
            yield pa.record_batch(list(pairs.view(np.int64).T), ["node", "other"])

    routed = points.mapInArrow(
        route_to_shards, "shard int, guest boolean, fingerprint bigint"
    )
    partitioned = routed.repartitionById(num_shards, "shard").sortWithinPartitions(
        "guest"
    )
    return partitioned.mapInArrow(search_partition, "node bigint, other bigint")


def _find_shard_pairs(batches: Batches, settings: SimHashSettings) -> Pairs:
    """Yield the matching pairs in one shard.

    The shard's own points must arrive first and are kept in memory. Replicas from other shards
    (`guest` rows) are streamed in chunks.
    """
    empty = np.empty(0, np.uint64)
    local_points, replicas = [empty], [empty]

    def find_replica_pairs() -> Pairs:
        return find_pairs_between(
            *map(np.concatenate, (local_points, replicas)), settings.max_distance
        )

    for batch in batches:
        is_replica = batch["guest"].to_numpy(zero_copy_only=False)
        local_points.append(_get_fingerprints(batch)[~is_replica])
        replicas.append(_get_fingerprints(batch)[is_replica])
        if sum(map(len, replicas)) >= settings.shard_size:
            yield from find_replica_pairs()
            replicas = [empty]
    yield from find_replica_pairs()
    yield from find_pairs_within(np.concatenate(local_points), settings.max_distance)


def _contract_pairs(found: Pairs) -> Pairs:
    """Contract edges while preserving connectivity, to avoid quadratic output on dense clusters."""
    edge_buffer = [np.empty((0, 2), np.uint64)]
    num_new_edges = 0
    for pairs in found:
        edge_buffer.append(pairs)
        num_new_edges += len(pairs)
        if num_new_edges > _MAX_BUFFERED_EDGES:
            edge_buffer = [contract_edges(np.concatenate(edge_buffer))]
            num_new_edges = 0
    yield contract_edges(np.concatenate(edge_buffer).view(np.int64))


def _get_fingerprints(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)
