"""Minimizer-based suffix sampling and duplicate window detection.

A window's anchor is the start of its minimizer: the seed (a short substring) with the smallest
hash. This depends only on the window's bytes, so equal windows have the same anchor offset, and
their suffixes share a prefix and sort together. Adjacent windows usually share an anchor (Roberts
et al., 2004), so only about one suffix in forty has to be sorted and no duplicate is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gatelag.llm.spans import merge_spans
from gatelag.llm.suffix_runs import (
    ORIGIN,
    Suffixes,
    as_strings,
    compute_lcp,
    prefix_mask,
)

DUPLICATE_SPAN_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("variant", "<i8"), ("start", "<i4"), ("stop", "<i4")]
)

_MAX_SEED_LENGTH = 24
_WINDOWS_PER_STEP = 1 << 16
_POSITION_BITS, _FILTER_BITS = 20, 24
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Anchoring:
    """Minimizer scheme that selects an anchor for each window of `length` bytes.

    `avoided` is a hash filter of very frequent seeds, which are selected only if a window has no
    other seed. This limits skew: windows around a passage shared by many texts do not all sort
    into one range.
    """

    length: int
    avoided: np.ndarray | None = None

    @property
    def seed(self) -> int:
        """Seed length in bytes. Suffixes of equal windows always share a prefix this long."""
        return min(_MAX_SEED_LENGTH, self.length // 2)

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from the start of a window to its anchor."""
        return self.length - self.seed

    def avoiding(self, seeds: np.ndarray) -> "Anchoring":
        """Return an `Anchoring` that deprioritizes `seeds`, given as concatenated bytes."""
        if not len(seeds):
            return self
        seed_filter = np.zeros(
            1 << min(_FILTER_BITS, len(seeds).bit_length() + 2), bool
        )
        seed_filter[_slots(self._hashes(seeds)[:: self.seed], seed_filter)] = True
        return replace(self, avoided=seed_filter)

    def suffixes(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        doc_ids: np.ndarray,
        variants: np.ndarray,
    ) -> Iterator[Suffixes]:
        """Yield the suffixes for all windows of the concatenated texts, in bounded batches."""
        length, reach = self.length, self.reach
        for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_STEP):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_STEP + length - 1]
            text_offsets = offsets - chunk_start
            anchors = self._anchors(chunk)
            is_boundary = np.concatenate([[True], anchors[1:] != anchors[:-1], [True]])
            is_boundary[
                np.concatenate([text_offsets, text_offsets - length + 1]).clip(
                    0, len(anchors)
                )
            ] = True
            boundaries = np.flatnonzero(is_boundary)
            text_idx = np.searchsorted(text_offsets, boundaries[:-1], "right") - 1
            in_bounds = boundaries[:-1] + length <= text_offsets[text_idx + 1]
            first_start = boundaries[:-1][in_bounds]
            last_start = boundaries[1:][in_bounds] - 1
            text_idx = text_idx[in_bounds]

            anchor_pos = anchors[first_start]
            origins = np.empty(len(anchor_pos), ORIGIN)
            origins["doc_id"], origins["variant"] = (
                doc_ids[text_idx],
                variants[text_idx],
            )
            origins["offset"] = anchor_pos - text_offsets[text_idx]
            origins["nearest"], origins["farthest"] = (
                anchor_pos - last_start,
                anchor_pos - first_start,
            )
            context_bytes = sliding_window_view(np.pad(chunk, reach), reach + length)[
                anchor_pos
            ]
            ahead = context_bytes[:, reach:] * prefix_mask(
                length - origins["nearest"], length
            )
            behind = context_bytes[:, :reach] * ~prefix_mask(
                reach - origins["farthest"], reach
            )
            yield Suffixes(ahead, behind, origins)

    def find_repeats(
        self, run: Suffixes, lcp: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find the windows in a sorted run that duplicate an earlier window.

        Returns their spans, and the indices of the rows that still have non-duplicate windows.

        Two windows with the same anchor offset are equal if the common prefixes cover them in both
        directions from the anchor: forward, in the run's sort order, and backward.
        """
        shares_seed = lcp >= self.seed
        rows = np.flatnonzero(shares_seed | np.roll(shares_seed, -1))
        origins = run.origins[rows]
        forward_lcp = lcp[rows]
        nearest = origins["nearest"]
        farthest = origins["farthest"]
        backward_keys = run.behind[rows, ::-1]
        backward_order = np.argsort(as_strings(backward_keys), kind="stable")
        backward_lcp = compute_lcp(backward_keys[backward_order])
        backward_rank = np.argsort(backward_order)
        origin_rank = _dense_ranks(origins, "doc_id", "variant", "offset")

        def compute_group_keys(
            candidates: np.ndarray, lookback: int, lookahead: int
        ) -> np.ndarray:
            forward_groups = np.cumsum(forward_lcp < lookahead)[candidates]
            return (
                forward_groups * (len(rows) + 1)
                + np.cumsum(backward_lcp < lookback)[backward_rank[candidates]]
            )

        def flag_duplicates(
            candidates: np.ndarray, group_keys: np.ndarray
        ) -> np.ndarray:
            _, first_idx, group_ids = np.unique(
                group_keys, return_index=True, return_inverse=True
            )
            return (
                origin_rank[candidates] > origin_rank[candidates[first_idx]][group_ids]
            )

        # Fast path: most duplicates match on the whole suffix, resolving all its windows at once.
        candidates = np.argsort(origin_rank)
        extent_keys = (
            nearest[candidates].astype(np.int64) * self.length + farthest[candidates]
        )
        group_keys = (
            compute_group_keys(candidates, self.reach, self.length) * self.length**2
            + extent_keys
        )
        is_full_match = flag_duplicates(candidates, group_keys)
        full_matches, candidates = candidates[is_full_match], candidates[~is_full_match]
        matches = [(full_matches, farthest[full_matches], nearest[full_matches])]

        seed_groups = np.cumsum(forward_lcp < self.seed)[candidates]
        candidates = candidates[np.bincount(seed_groups)[seed_groups] > 1]
        for lookback in range(self.reach + 1):
            eligible = candidates[
                (nearest[candidates] <= lookback) & (lookback <= farthest[candidates])
            ]
            if len(eligible) > 1:
                duplicates = eligible[
                    flag_duplicates(
                        eligible,
                        compute_group_keys(eligible, lookback, self.length - lookback),
                    )
                ]
                matches.append(
                    (
                        duplicates,
                        np.full(len(duplicates), lookback),
                        np.full(len(duplicates), lookback),
                    )
                )

        duplicate_idx, max_lookback, min_lookback = map(
            np.concatenate, zip(*matches, strict=True)
        )
        spans = np.empty(len(duplicate_idx), DUPLICATE_SPAN_DTYPE)
        spans[["doc_id", "variant"]] = origins[["doc_id", "variant"]][duplicate_idx]
        spans["start"] = origins["offset"][duplicate_idx] - max_lookback
        spans["stop"] = origins["offset"][duplicate_idx] - min_lookback + self.length
        keep_mask = np.ones(len(run), bool)
        keep_mask[rows] = (
            np.bincount(duplicate_idx, max_lookback - min_lookback + 1, len(rows))
            <= farthest - nearest
        )
        return _merge_duplicate_spans(spans), np.flatnonzero(keep_mask)

    def _anchors(self, chunk: np.ndarray) -> np.ndarray:
        """Return the position of each window's minimizer, taking the leftmost on ties."""
        hashes = self._hashes(chunk)
        min_keys = (hashes >> (_POSITION_BITS + 2) << _POSITION_BITS).view(np.int64)
        min_keys |= np.arange(len(min_keys))
        if self.avoided is not None:
            min_keys[self.avoided.take(_slots(hashes, self.avoided))] |= 1 << 62
        width = 1
        while step := min(width, self.reach + 1 - width):
            min_keys = np.minimum(min_keys[:-step], min_keys[step:])
            width = width + step
        return min_keys & ((1 << _POSITION_BITS) - 1)

    def _hashes(self, chunk: np.ndarray) -> np.ndarray:
        """Hash the seed at every position, processing eight bytes at a time."""
        num_seeds = len(chunk) - self.seed + 1
        words = np.ndarray(len(chunk), "<u8", np.pad(chunk, (0, 8)), strides=1).copy()
        hashes = np.zeros(num_seeds, np.uint64)
        for offset in range(0, self.seed, 8):
            hashes += words[offset : offset + num_seeds] << 8 * max(
                0, offset + 8 - self.seed
            )
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        return hashes


def _slots(hashes: np.ndarray, table: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (len(table) - 1)


def _dense_ranks(records: np.ndarray, *fields: str) -> np.ndarray:
    order = np.lexsort([records[field] for field in reversed(fields)])
    keys = records[list(fields)][order]
    ranks = np.zeros(len(records), np.int64)
    ranks[order[1:]] = np.cumsum(keys[1:] != keys[:-1])
    return ranks


def _merge_duplicate_spans(spans: np.ndarray) -> np.ndarray:
    text_ranks = _dense_ranks(spans, "doc_id", "variant")
    merged_ranks, starts, stops = merge_spans(text_ranks, spans["start"], spans["stop"])
    merged = spans[np.unique(text_ranks, return_index=True)[1][merged_ranks]]
    merged["start"], merged["stop"] = starts, stops
    return merged
