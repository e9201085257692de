"""Helpers for tasks that process batches of text as flat Arrow and NumPy arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# Target batch size. Peak memory is a small multiple of this or of the longest text, if larger.
BLOCK_BYTES = 2 << 20
# Per-row overhead that keeps a batch of empty texts from growing unbounded.
_ROW_BYTES = 16


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = BLOCK_BYTES
) -> Batches:
    """Rebatch rows in order to about `size` bytes of `column` per batch, never splitting values."""
    pending, pending_bytes = [], 0
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        offsets = lengths_to_offsets(lengths.astype(np.int64) + _ROW_BYTES)
        start = 0
        while start < len(batch):
            stop = min(
                len(batch),
                int(np.searchsorted(offsets, offsets[start] + size - pending_bytes)),
            )
            pending.append(batch[start:stop])
            pending_bytes += offsets[stop] - offsets[start]
            start = stop
            if pending_bytes >= size:
                yield pa.concat_batches(pending)
                pending, pending_bytes = [], 0
    if pending:
        yield pa.concat_batches(pending)


def iter_text_blocks(texts: pa.Array, size: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a single array into blocks of about `size` bytes using `rebatch_by_size`."""
    return (
        batch["text"]
        for batch in rebatch_by_size([pa.record_batch({"text": texts})], size=size)
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated text bytes, and the offsets into it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_texts(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from bytes and offsets. Inverse of `bytes_of`."""
    offsets_buffer = pa.py_buffer(offsets.astype(np.int32))
    return pa.StringArray.from_buffers(
        len(offsets) - 1, offsets_buffer, pa.py_buffer(data)
    )


def build_list_array(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group values into one list per row. The values must already be sorted by row index."""
    offsets = lengths_to_offsets(np.bincount(row_indices, minlength=row_count))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace, returning the words in order and each word's row index."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    non_empty = pc.binary_length(words).to_numpy() > 0
    row_indices = np.repeat(
        np.arange(len(texts)), word_lists.value_lengths().fill_null(0)
    )
    return words.filter(non_empty), row_indices[non_empty]


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space: a space, or tab to carriage return."""
    return (data == 32) | ((data >= 9) & (data <= 13))


def find_word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the start offset in `data` of each word that `split_words` produces."""
    whitespace_mask = is_whitespace(data)
    after_boundary = np.concatenate([[True], whitespace_mask])
    after_boundary[offsets] = True
    return np.flatnonzero(after_boundary[:-1] & ~whitespace_mask)
