"""Sorting, front coding and merging of suffix runs within a single task.

A suffix starts at an anchor and represents the windows that share that anchor. It is truncated at
the end of the last window, and also stores the bytes from the start of the first window up to the
anchor. Both parts are zero-padded, and no window extends into the padding.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

from gatelag.llm.blocks import lengths_to_offsets

# `variant` distinguishes texts that share an id. `offset` is the anchor's position, and the
# suffix's windows start between `nearest` and `farthest` bytes before it.
ORIGIN = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("offset", "<i4"),
        ("nearest", "<i2"),
        ("farthest", "<i2"),
    ]
)
_HEADER_BYTES = ORIGIN.itemsize + 2


@dataclass(frozen=True)
class Suffixes:
    """A columnar batch with one row per suffix: its bytes, the preceding bytes and its origin."""

    ahead: np.ndarray
    behind: np.ndarray
    origins: np.ndarray

    def __len__(self) -> int:
        return len(self.origins)

    @classmethod
    def joined(cls, parts: Sequence["Suffixes"]) -> "Suffixes":
        """Concatenate the rows of all parts in order."""
        columns = zip(
            *((part.ahead, part.behind, part.origins) for part in parts), strict=True
        )
        return cls(*map(np.concatenate, columns))

    def take(self, rows: np.ndarray) -> "Suffixes":
        """Select rows by index, in the given order."""
        return Suffixes(
            *(
                column.take(rows, 0)
                for column in (self.ahead, self.behind, self.origins)
            )
        )


def as_strings(rows: np.ndarray) -> np.ndarray:
    """View a byte matrix as one fixed-width string per row, which NumPy sorts lexicographically."""
    return np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel()


def compute_lcp(rows: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row and the previous row."""
    mismatches = np.ones((len(rows), rows.shape[1] + 1), bool)
    np.not_equal(rows[1:], rows[:-1], out=mismatches[1:, :-1])
    return mismatches.argmax(axis=1)


def prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a boolean mask with the first `lengths[i]` columns set in row `i`."""
    return np.tri(width + 1, width, -1, bool).take(lengths, 0)


def sort_run(suffixes: Suffixes) -> tuple[Suffixes, np.ndarray]:
    """Sort the suffixes and return them with their LCP array."""
    run = suffixes.take(np.argsort(as_strings(suffixes.ahead), kind="stable"))
    return run, compute_lcp(run.ahead)


def front_encode(run: Suffixes) -> bytes:
    """Front-code a sorted run, replacing each common prefix with its length, and compress it."""
    lcp = compute_lcp(run.ahead).astype("<i2")
    headers = np.hstack(
        [part.view(np.uint8).reshape(len(run), -1) for part in (run.origins, lcp)]
    )
    ahead_mask, behind_mask = _stored_byte_masks(
        run.origins, lcp, run.ahead.shape[1], run.behind.shape[1]
    )
    parts = [
        np.int64(len(run)),
        headers.T,
        run.ahead[ahead_mask],
        run.behind[behind_mask],
    ]
    return zstandard.compress(b"".join(part.tobytes() for part in parts), 1)


def merge_runs(
    encoded_runs: Sequence[bytes], length: int, reach: int
) -> tuple[Suffixes, np.ndarray]:
    """Merge front-coded runs into one sorted run and return it with its LCP array."""
    suffixes, lcp, run_offsets = _decode_runs(encoded_runs, length, reach)
    order, lcp = _merge_with_loser_tree(suffixes.ahead, lcp, run_offsets)
    return suffixes.take(order), lcp


def _stored_byte_masks(
    origins: np.ndarray, lcp: np.ndarray, length: int, reach: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks of the `ahead` and `behind` bytes that an encoded run stores."""
    ahead_mask = prefix_mask(length - origins["nearest"], length) > prefix_mask(
        lcp, length
    )
    return ahead_mask, ~prefix_mask(reach - origins["farthest"], reach)


def _decode_runs(
    encoded_runs: Sequence[bytes], length: int, reach: int
) -> tuple[Suffixes, np.ndarray, np.ndarray]:
    """Decode runs and return the concatenated suffixes, their LCP array and the run offsets."""
    runs, lcp_arrays = [], []
    for encoded_run in encoded_runs:
        raw = np.frombuffer(zstandard.decompress(encoded_run), np.uint8)
        count = int(raw[:8].view(np.int64)[0])
        headers, payload = np.split(raw[8:], [count * _HEADER_BYTES])
        headers = headers.reshape(-1, count).T
        origins = headers[:, :-2].copy().view(ORIGIN).ravel()
        lcp_arrays.append(headers[:, -2:].copy().view("<i2").ravel())
        ahead_mask, behind_mask = _stored_byte_masks(
            origins, lcp_arrays[-1], length, reach
        )
        ahead = np.zeros(ahead_mask.shape, np.uint8)
        behind = np.zeros(behind_mask.shape, np.uint8)
        ahead[ahead_mask], behind[behind_mask] = np.split(
            payload, [np.count_nonzero(ahead_mask)]
        )
        runs.append(Suffixes(ahead, behind, origins))

    suffixes = Suffixes.joined(runs)
    lcp = np.concatenate(lcp_arrays).astype(np.int64)
    rows = np.arange(len(lcp))
    for column in range(length):
        rows = rows[lcp[rows] > column]
        source_rows = np.where(np.diff(rows, prepend=-1) > 1, rows - 1, 0)
        suffixes.ahead[rows, column] = suffixes.ahead[
            np.maximum.accumulate(source_rows), column
        ]
    return suffixes, lcp, lengths_to_offsets([len(run) for run in runs])


def _merge_with_loser_tree(
    keys: np.ndarray, lcp: np.ndarray, run_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the merged row order and LCP array using a loser tree (Bingmann et al., 2017).

    Each candidate has an offset-value code: the number of bytes left after its common prefix with
    the previous winner, and the first of those bytes. The smaller code wins without reading the
    keys. Bytes are compared only when codes tie, skipping the prefix already known to match.
    """
    (num_rows, length), num_runs = keys.shape, len(run_offsets) - 1
    key_bytes = keys.tobytes()
    empty_code = -1
    exhausted_code = (length + 1) << 8
    mismatch_bytes = keys[np.arange(num_rows), np.minimum(lcp, length - 1)]
    initial_codes = np.where(lcp < length, (length - lcp) << 8 | mismatch_bytes, 0)
    successor_codes = np.append(initial_codes[1:], exhausted_code)
    successor_codes[run_offsets[1:] - 1] = exhausted_code
    paths = [
        [leaf >> height for height in range(1, leaf.bit_length())]
        for leaf in range(num_runs, 2 * num_runs)
    ]
    losers = [0] * num_runs
    codes = [empty_code] * num_runs

    def replay_path(row: int, code: int, path: list[int]) -> tuple[int, int]:
        for node in path:
            node_code = codes[node]
            if node_code > code:
                continue
            if node_code < code:
                losers[node], codes[node], row, code = (
                    row,
                    code,
                    losers[node],
                    node_code,
                )
            elif 0 < code < exhausted_code:
                remaining = (code >> 8) - 1
                row_end = (row + 1) * length
                loser_end = (losers[node] + 1) * length
                while (
                    remaining
                    and key_bytes[row_end - remaining]
                    == key_bytes[loser_end - remaining]
                ):
                    remaining -= 1
                if (
                    remaining
                    and key_bytes[loser_end - remaining]
                    < key_bytes[row_end - remaining]
                ):
                    losers[node], row, loser_end = row, losers[node], row_end
                codes[node] = (
                    remaining and remaining << 8 | key_bytes[loser_end - remaining]
                )
        return row, code

    for start, path in zip(run_offsets[:-1].tolist(), paths, strict=True):
        row, code = replay_path(start, int(initial_codes[start]), path)
    run_ids = np.repeat(np.arange(num_runs), np.diff(run_offsets)).tolist()
    next_codes = successor_codes.tolist()
    order, winner_codes = [], []
    while code != exhausted_code:
        order.append(row)
        winner_codes.append(code)
        row, code = replay_path(row + 1, next_codes[row], paths[run_ids[row]])
    return np.array(order), length - (np.array(winner_codes) >> 8)
