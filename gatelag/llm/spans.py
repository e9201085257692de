"""Utilities for text spans, represented as half-open ranges of UTF-8 byte offsets."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

from gatelag.llm.blocks import (
    bytes_of,
    build_list_array,
    lengths_to_offsets,
    bytes_to_texts,
)

SPANS_TYPE = "array<struct<start: int, stop: int>>"

Spans = tuple[np.ndarray, np.ndarray, np.ndarray]


def merge_spans(rows: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> Spans:
    """Merge overlapping or adjacent spans in each row. The result is sorted by row and start."""
    row_prefix = rows.astype(np.int64) << 32
    start_keys = np.sort(row_prefix | starts)
    stop_keys = np.sort(row_prefix | stops)
    is_boundary = np.ones(len(start_keys) + 1, bool)
    is_boundary[1:-1] = start_keys[1:] > stop_keys[:-1]
    start_keys = start_keys[is_boundary[:-1]]
    stop_keys = stop_keys[is_boundary[1:]]
    return start_keys >> 32, start_keys.astype(np.int32), stop_keys.astype(np.int32)


def to_span_lists(spans: Spans, row_count: int) -> pa.ListArray:
    """Convert sorted spans to an Arrow list array of `SPANS_TYPE`."""
    rows, starts, stops = spans
    return build_list_array(
        pa.StructArray.from_arrays([starts, stops], ["start", "stop"]), rows, row_count
    )


def from_span_lists(lists: pa.ListArray) -> Spans:
    """Flatten the output of `to_span_lists` back into spans. Null lists are treated as empty."""
    starts, stops = (field.to_numpy() for field in lists.flatten().flatten())
    return (
        np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0)),
        starts,
        stops,
    )


def remove_spans(content: Column, spans: Column) -> Column:
    """Return `content` with all bytes covered by `spans` removed."""
    return arrow_udf(_remove_span_bytes, BinaryType())(content, spans)


def _remove_span_bytes(contents: pa.Array, lists: pa.Array) -> pa.Array:
    data, offsets = bytes_of(contents)
    rows, starts, stops = merge_spans(*from_span_lists(lists))
    boundaries = (np.column_stack([starts, stops]) + offsets[rows, None]).ravel()
    segment_lengths = np.diff(boundaries, prepend=0, append=len(data))
    keep_mask = np.repeat(np.arange(len(segment_lengths)) % 2 == 0, segment_lengths)
    removed_lengths = np.bincount(rows, stops - starts, len(contents)).astype(np.int64)
    return bytes_to_texts(
        data[keep_mask], offsets - lengths_to_offsets(removed_lengths)
    ).view(pa.binary())
