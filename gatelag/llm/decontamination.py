"""Detect and remove benchmark contamination in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Tasks hash and look up every
window in their documents, then verify each match word by word. Documents are never shuffled.

ASCII letters are lowercased. A word is a run of ASCII letters, digits and non-ASCII characters.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when

from gatelag.llm.blocks import (
    rebatch_by_size,
    bytes_of,
    build_list_array,
    lengths_to_offsets,
    split_words,
    bytes_to_texts,
    find_word_starts,
)
from gatelag.llm.shuffles import broadcast_model, materialize, with_prefix_sums
from gatelag.llm.spans import (
    SPANS_TYPE,
    from_span_lists,
    merge_spans,
    to_span_lists,
    remove_spans,
)
from gatelag.operators.frames import aggregate, with_columns
from gatelag.sources.workspace import checkpoint

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast; memory use is about ten times this. Larger benchmarks are
# split into chunks, with one pass per chunk.
BROADCAST_TEXT_BYTES = 16 << 20

_NORMALIZATION_TABLE = bytes(
    byte if byte >= 128 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_HITS_TYPE = f"struct<n_words: bigint, n_hit: bigint, spans: {SPANS_TYPE}, item_ids: array<string>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Report each document's n-gram overlap with a benchmark (`item_id`, `text`).

    An item shorter than `window_words` words forms a single window. Returns `doc_id`, `n_words`,
    the matched word count `n_hit`, the matched byte `spans`, and `item_ids` as sorted strings.

    Null texts and items without words have no windows. Items with a null id still match but are
    omitted from `item_ids`. Returns one row per input row, even for null or duplicate ids. Empty
    input yields no rows, and an empty benchmark matches nothing. Other columns are not read.
    """
    scanned = _scan_for_matches(documents, benchmark, window_words, broadcast_bytes)
    return scanned.select("document.doc_id", "n_words", "n_hit", "spans", "item_ids")


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Remove the documents flagged by `find_contamination`, or only their matched spans.

    All columns are preserved regardless of name, and uncontaminated rows are unchanged.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Cannot remove {remove!r}; choose documents or spans")
    scanned = _scan_for_matches(documents, benchmark, window_words, broadcast_bytes)
    if remove == "documents":
        return scanned.filter("n_hit = 0").select("document.*")
    text = col("document.text")
    cleaned_text = remove_spans(text.cast("binary"), col("spans")).cast("string")
    cleaned_document = col("document").withField(
        "text", when(text.isNotNull(), cleaned_text)
    )
    return scanned.select(cleaned_document.alias("document")).select("document.*")


@dataclass(frozen=True)
class _Windows:
    """Distinct windows of a single length, stored as rows of word ids and sorted by hash."""

    words: np.ndarray
    hashes: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(cls, windows: np.ndarray, item_ids: pa.Array) -> "_Windows":
        order = np.lexsort([*windows.T, _hashes(windows)])
        windows = windows[order]
        group_starts = np.flatnonzero(np.diff(windows, axis=0, prepend=-1).any(axis=1))
        offsets = np.append(group_starts, len(windows)).astype(np.int32)
        item_id_lists = pa.ListArray.from_arrays(offsets, item_ids.take(order))
        return cls(windows[group_starts], _hashes(windows[group_starts]), item_id_lists)

    def find(
        self, word_ids: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and benchmark window index of each match."""
        starts, windows = _build_windows(word_ids, rows, self.words.shape[1])
        hashes = _hashes(windows)
        lower_bounds = np.searchsorted(self.hashes, hashes)
        candidate_counts = np.searchsorted(self.hashes, hashes, "right") - lower_bounds
        probe_idx = np.repeat(np.arange(len(starts)), candidate_counts)
        candidate_idx = (
            lower_bounds[probe_idx]
            + np.arange(len(probe_idx))
            - lengths_to_offsets(candidate_counts)[probe_idx]
        )
        is_match = (self.words[candidate_idx] == windows[probe_idx]).all(axis=1)
        return starts[probe_idx[is_match]], candidate_idx[is_match]


@dataclass(frozen=True)
class _WindowSet:
    """A benchmark's vocabulary, with one lookup table per window length."""

    vocabulary: pa.Array
    tables: list[_Windows]

    @classmethod
    def of(cls, items: pa.Table, window_words: int) -> "_WindowSet":
        words, rows = split_words(
            bytes_to_texts(*_normalize_bytes(items["text"].combine_chunks()))
        )
        encoded = words.dictionary_encode()
        item_ids = items["item_id"].combine_chunks()
        lengths = np.minimum(np.bincount(rows), window_words)[rows]
        tables = []
        for length in np.unique(lengths):
            word_ids = np.where(lengths == length, encoded.indices.to_numpy(), -1)
            starts, windows = _build_windows(word_ids, rows, length)
            tables.append(_Windows.of(windows, item_ids.take(rows[starts])))
        return cls(encoded.dictionary, tables)

    def scan(self, texts: pa.Array, previous_spans: pa.ListArray) -> pa.StructArray:
        """Find matches in a batch of texts and merge them with the spans from previous passes."""
        data, offsets = _normalize_bytes(texts)
        words, rows = split_words(bytes_to_texts(data, offsets))
        word_ids = pc.index_in(words, self.vocabulary).fill_null(-1).to_numpy()
        word_starts = find_word_starts(data, offsets)
        word_lengths = pc.binary_length(words).to_numpy()

        spans = [from_span_lists(previous_spans)]
        item_matches = [
            pa.table({"row": rows[:0], "item_id": pa.array([], pa.string())})
        ]
        for table in self.tables:
            first_word, window_idx = table.find(word_ids, rows)
            last_word = first_word + table.words.shape[1] - 1
            row = rows[first_word]
            stop = word_starts[last_word] + word_lengths[last_word]
            spans.append(
                (row, word_starts[first_word] - offsets[row], stop - offsets[row])
            )
            row, window_idx = np.divmod(
                np.unique(row * len(table.words) + window_idx), len(table.words)
            )
            items = table.item_ids.take(window_idx)
            item_rows = np.repeat(row, items.value_lengths())
            item_matches.append(
                pa.table({"row": item_rows, "item_id": items.flatten()})
            )

        row, start, stop = merged = merge_spans(
            *map(np.concatenate, zip(*spans, strict=True))
        )
        start_word, stop_word = np.searchsorted(
            word_starts, [offsets[row] + start, offsets[row] + stop]
        )
        items = (
            pa.concat_tables(item_matches)
            .drop_null()
            .group_by(["row", "item_id"])
            .aggregate([])
        )
        items = items.sort_by("row")
        fields = {
            "n_words": np.bincount(rows, minlength=len(texts)),
            "n_hit": np.bincount(row, stop_word - start_word, len(texts)).astype(
                np.int64
            ),
            "spans": to_span_lists(merged, len(texts)),
            "item_ids": build_list_array(
                items["item_id"].combine_chunks(), items["row"], len(texts)
            ),
        }
        return pa.StructArray.from_arrays(fields.values(), list(fields))


def _scan_for_matches(
    documents: DataFrame, benchmark: DataFrame, window_words: int, broadcast_bytes: int
) -> DataFrame:
    """Return each input row as a `document` struct, along with its benchmark matches."""
    scanned = with_columns(
        documents.select(struct("*").alias("document")),
        spans=f"CAST(array() AS {SPANS_TYPE})",
        item_ids="CAST(array() AS array<string>)",
    )
    for pass_index, items in enumerate(_split_benchmark(benchmark, broadcast_bytes)):
        if pass_index:
            scanned = materialize(scanned, "contamination")
        broadcast_windows = broadcast_model(
            documents.sparkSession, _WindowSet.of(items, window_words)
        )
        scanned = scanned.withColumn("hits", _hits(broadcast_windows)).selectExpr(
            "document",
            "hits.n_words",
            "hits.n_hit",
            "hits.spans",
            "sort_array(array_union(item_ids, hits.item_ids)) AS item_ids",
        )
    return scanned


def _split_benchmark(benchmark: DataFrame, size: int) -> Iterator[pa.Table]:
    """Yield one or more benchmark chunks, each exceeding `size` bytes by at most one item."""
    items = benchmark.filter("text IS NOT NULL").selectExpr(
        "string(item_id) AS item_id", "text"
    )
    item_bytes = "octet_length(concat_ws(' ', item_id, text)) + 8"
    total_bytes = aggregate(items, size=f"coalesce(sum({item_bytes}), 0)").first()[
        "size"
    ]
    if total_bytes <= size:
        yield items.toArrow()
        return
    items_with_offsets = checkpoint(
        with_prefix_sums(items, ["item_id", "text"], start=item_bytes)
    )
    for chunk_index in range(math.ceil(total_bytes / size)):
        yield items_with_offsets.filter(f"start div {size} = {chunk_index}").toArrow()


def _hits(broadcast_windows: Broadcast) -> Column:
    @arrow_udf(_HITS_TYPE)
    def scan_windows(texts: pa.Array, spans: pa.Array) -> pa.Array:
        batches = rebatch_by_size([pa.record_batch({"text": texts, "spans": spans})])
        return pa.concat_arrays(
            [broadcast_windows.value.scan(*batch.columns) for batch in batches]
        )

    # Mark as nondeterministic so Catalyst does not run the UDF for both a filter and a projection.
    return scan_windows.asNondeterministic()("document.text", "spans")


def _normalize_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return `bytes_of(texts)` with ASCII lowercased and word delimiters replaced by spaces."""
    data, offsets = bytes_of(texts)
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        offsets,
    )


def _build_windows(
    word_ids: np.ndarray, rows: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and word ids of windows that lie within one row and have no negative id."""
    num_windows = len(word_ids) - length + 1
    if num_windows <= 0:
        return rows[:0], np.empty((0, length), word_ids.dtype)
    unknown_cumsum = lengths_to_offsets(word_ids < 0)
    is_valid = (unknown_cumsum[length:] == unknown_cumsum[:num_windows]) & (
        rows[length - 1 :] == rows[:num_windows]
    )
    starts = np.flatnonzero(is_valid)
    return starts, sliding_window_view(word_ids, length)[starts]


def _hashes(windows: np.ndarray) -> np.ndarray:
    return windows.astype(np.uint64) @ np.cumprod(np.full(windows.shape[1], _HASH_BASE))
