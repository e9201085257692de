"""Shuffle integer columns as compressed chunks to avoid Spark's per-row overhead."""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from gatelag.llm.blocks import bytes_of, lengths_to_offsets, bytes_to_texts
from gatelag.llm.shuffles import get_shuffle_partitions, materialize

BUCKET_CHUNK_SCHEMA = "bucket bigint, piece binary"

# Target bucket size. A task holds one bucket in memory at a time.
_ENTRIES_PER_BUCKET = 1 << 20
_MOST_WAVES, _LEAST_WAVE_ENTRIES = 3, 1 << 23
# Values in [0, _WIDE) take three bytes. Others are marked with this sentinel and stored as int64.
_WIDE = (1 << 24) - 1


def choose_num_buckets(spark: SparkSession, entries: int) -> int:
    """Return the bucket count needed for `entries`, with at least one per shuffle partition."""
    return max(get_shuffle_partitions(spark), -(-entries // _ENTRIES_PER_BUCKET))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map 64-bit hashes to bucket ids. Scaling the upper 32 bits is much cheaper than a modulo."""
    return ((hashes.view(np.uint64) >> 32) * num_buckets >> 32).view(np.int64)


def materialize_in_passes(
    part: Callable[[int, int], DataFrame], entries: int, label: str
) -> DataFrame:
    """Materialize `part(pass_index, num_passes)` for each pass and union the results.

    Each pass frees its shuffle disk space before the next one starts.
    """
    num_passes = max(1, min(_MOST_WAVES, entries // _LEAST_WAVE_ENTRIES))
    pass_dfs = (
        materialize(part(i, num_passes), f"{label}-{i}") for i in range(num_passes)
    )
    return reduce(DataFrame.unionByName, pass_dfs)


def pack_columns(columns: Sequence[np.ndarray]) -> bytes:
    """Pack equal-length integer columns into one chunk, using byte planes to compress better."""
    values = np.asarray(columns, np.int64).ravel()
    codes = np.minimum(values.view(np.uint64), _WIDE).astype("<u4")
    planes = codes.view(np.uint8).reshape(-1, 4).T[:3]
    compressor = zstandard.ZstdCompressor(1).compressobj()
    packed = [len(values).to_bytes(8)]
    for section in (*planes, values[codes == _WIDE]):
        packed += [
            compressor.compress(section.tobytes()),
            compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*packed, compressor.flush()])


def iter_unpacked_columns(
    chunks: pa.Array | pa.ChunkedArray, width: int
) -> Iterator[np.ndarray]:
    """Decompress each chunk and yield its `width` columns."""
    decompressor = zstandard.ZstdDecompressor()
    for chunk in (chunk.as_py() for chunk in chunks):
        num_values = int.from_bytes(chunk[:8])
        payload = decompressor.decompressobj().decompress(chunk[8:])
        low, middle, high = np.frombuffer(payload, np.uint8, 3 * num_values).reshape(
            3, num_values
        )
        values = (
            high.astype(np.int32) << 16 | middle.astype(np.int32) << 8 | low
        ).astype(np.int64)
        values[values == _WIDE] = np.frombuffer(payload[3 * num_values :], np.int64)
        yield values.reshape(width, -1)


def unpack_columns(chunks: pa.ChunkedArray, width: int) -> np.ndarray:
    """Decompress all chunks and concatenate them into `width` columns."""
    return np.hstack(
        [np.empty((width, 0), np.int64), *iter_unpacked_columns(chunks, width)]
    )


def argsort_by_bucket(bucket_ids: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort entries by bucket, as `partition_by_bucket` does."""
    return np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )


def partition_by_bucket(
    bucket_ids: np.ndarray, columns: Sequence[np.ndarray]
) -> pa.RecordBatch:
    """Partition the columns into one `BUCKET_CHUNK_SCHEMA` row per non-empty bucket."""
    order = argsort_by_bucket(bucket_ids)
    sizes = np.bincount(bucket_ids)
    sorted_columns = np.stack([column[order] for column in columns])
    offsets = lengths_to_offsets(sizes)
    nonempty_buckets = np.flatnonzero(sizes)
    chunks = [
        pack_columns(sorted_columns[:, offsets[bucket] : offsets[bucket + 1]])
        for bucket in nonempty_buckets
    ]
    return pa.record_batch(
        {"bucket": nonempty_buckets, "piece": pa.array(chunks, pa.binary())}
    )


def partition_keys_by_bucket(
    keys: np.ndarray, num_buckets: int, values: np.ndarray | None = None
) -> pa.RecordBatch:
    """Partition hashed `keys` into one row per non-empty `bucket`.

    Keys are stored raw because hashes do not compress. Optional `values` are packed into `piece`.
    """
    bucket_ids = assign_buckets(keys, num_buckets)
    order = argsort_by_bucket(bucket_ids)
    sizes = np.bincount(bucket_ids)
    nonempty_buckets = np.flatnonzero(sizes)
    offsets = lengths_to_offsets(sizes[nonempty_buckets])
    columns = {
        "bucket": nonempty_buckets,
        "keys": bytes_to_texts(keys[order], 8 * offsets).view(pa.binary()),
    }
    if values is not None:
        value_groups = np.split(values[order], offsets)[1:-1]
        columns["piece"] = pa.array(
            [pack_columns([group]) for group in value_groups], pa.binary()
        )
    return pa.record_batch(columns)


def unpack_keys(bucketed: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys and per-row offsets of `partition_keys_by_bucket` output."""
    data, offsets = bytes_of(bucketed["keys"].combine_chunks())
    return data.view(np.int64), offsets // 8
