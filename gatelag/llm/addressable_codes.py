"""Directly addressable codes (Brisaboa, Ladra and Navarro, 2013) for sequences of token ids.

Each id is split into chunks, least significant bits first. Level 0 stores a chunk for every id;
later levels only store chunks for ids that need more bits. A level's continuation bitmap marks
those ids, and an id's rank (the number of set bits before it) is its position in the next level.
A rank directory makes rank queries O(1), allowing random access without decoding adjacent ids.

Binary format (little-endian): the number of levels (uint64), each level's chunk width and length
(uint64), then each level's chunks, bitmap (uint64) and rank directory (uint32), each padded to an
8-byte boundary. The last level has no bitmap or directory.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np

# Chunk width in bits for each level. The last width is reused for any further levels.
CHUNK_BITS = (8, 4)

# Number of 64-bit bitmap words covered by each rank directory entry.
_WORDS_PER_RANK = 8
_BITS_PER_RANK = 64 * _WORDS_PER_RANK


class BufferReader:
    """Sequential zero-copy reader for 8-byte-aligned arrays in a buffer."""

    def __init__(self, buffer: bytes | memoryview) -> None:
        self._buffer, self._at = buffer, 0

    def read(self, dtype: str, count: int) -> np.ndarray:
        """Return a view of the next `count` values and advance past any padding."""
        values = np.frombuffer(self._buffer, dtype, count, self._at)
        self._at += values.nbytes + -values.nbytes % 8
        return values


def padded(*arrays: np.ndarray) -> bytes:
    """Serialize arrays for `BufferReader`, padding each to an 8-byte boundary."""
    return b"".join(values.tobytes() + bytes(-values.nbytes % 8) for values in arrays)


@dataclass(frozen=True)
class _Level:
    bits: int
    length: int
    chunks: np.ndarray
    bitmap: np.ndarray
    directory: np.ndarray

    def chunks_at(self, positions: np.ndarray) -> np.ndarray:
        bit_offsets = positions * self.bits
        return self.chunks[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.bits) - 1
        )

    def chunks_between(self, start: int, stop: int) -> np.ndarray:
        chunks_per_byte = 8 // self.bits
        packed = self.chunks[start // chunks_per_byte : -(-stop // chunks_per_byte)]
        lanes = [
            packed >> shift & ((1 << self.bits) - 1) for shift in range(0, 8, self.bits)
        ]
        return np.column_stack(lanes).ravel()[start % chunks_per_byte :][: stop - start]

    def goes_on_at(self, positions: np.ndarray) -> np.ndarray:
        return self.bitmap.view(np.uint8)[positions >> 3] >> (positions & 7) & 1 == 1

    def goes_on_between(self, start: int, stop: int) -> np.ndarray:
        packed = self.bitmap.view(np.uint8)[start >> 3 : (stop + 7) >> 3]
        bits = np.unpackbits(packed, bitorder="little")
        return bits[start & 7 :][: stop - start].view(bool)

    def ranks(self, positions: np.ndarray) -> np.ndarray:
        entry_idx = positions // _BITS_PER_RANK
        word_idx = entry_idx[:, None] * _WORDS_PER_RANK + np.arange(_WORDS_PER_RANK)
        prefix_bits = (positions[:, None] - 64 * word_idx).clip(0, 64).astype(np.uint64)
        prefixes = np.where(
            prefix_bits > 0, self.bitmap[word_idx] << (64 - prefix_bits) % 64, 0
        )
        return self.directory[entry_idx] + np.bitwise_count(prefixes).sum(
            axis=1, dtype=np.int64
        )


@dataclass(frozen=True)
class AddressableCodes:
    """An encoded sequence of fewer than 2 ** 32 unsigned 32-bit ids."""

    levels: list[_Level]

    @classmethod
    def encode(
        cls, ids: np.ndarray, chunk_bits: Sequence[int] = CHUNK_BITS
    ) -> "AddressableCodes":
        """Encode the ids using as many levels as the largest id requires."""
        if not chunk_bits or not set(chunk_bits) <= {1, 2, 4, 8}:
            raise ValueError("A chunk has 1, 2, 4 or 8 bits")
        levels = []
        remaining = ids.astype(np.uint32, copy=False)
        while len(remaining) or not levels:
            bits = chunk_bits[min(len(levels), len(chunk_bits) - 1)]
            low_bits = np.pad(
                remaining.astype(np.uint8) & ((1 << bits) - 1),
                (0, -len(remaining) % (8 // bits)),
            )
            chunks = sum(
                low_bits[lane :: 8 // bits] << lane * bits for lane in range(8 // bits)
            )
            remaining = remaining >> bits
            has_next = remaining > 0
            num_entries = _count_rank_entries(len(remaining)) if has_next.any() else 0
            flags = np.pad(has_next, (0, _BITS_PER_RANK))[
                : num_entries * _BITS_PER_RANK
            ]
            bitmap = np.packbits(flags, bitorder="little").view("<u8")
            popcounts = (
                np.bitwise_count(bitmap)
                .reshape(num_entries, _WORDS_PER_RANK)
                .sum(axis=1)
            )
            directory = (np.cumsum(popcounts) - popcounts).astype("<u4")
            levels.append(_Level(bits, len(remaining), chunks, bitmap, directory))
            remaining = remaining.compress(has_next)
        return cls(levels)

    @classmethod
    def read(cls, reader: BufferReader) -> "AddressableCodes":
        """Load the output of `to_bytes` as a zero-copy view, without decoding any ids."""
        num_levels = int(reader.read("<u8", 1)[0])
        levels = []
        for bits, length in (
            reader.read("<u8", 2 * num_levels).reshape(num_levels, 2).tolist()
        ):
            num_entries = (
                _count_rank_entries(length) if len(levels) < num_levels - 1 else 0
            )
            chunks = reader.read("u1", -(-length * bits // 8))
            bitmap = reader.read("<u8", num_entries * _WORDS_PER_RANK)
            levels.append(
                _Level(bits, length, chunks, bitmap, reader.read("<u4", num_entries))
            )
        return cls(levels)

    def to_bytes(self) -> bytes:
        """Serialize to the binary format described in the module docstring."""
        level_headers = [
            value for level in self.levels for value in (level.bits, level.length)
        ]
        arrays = chain(
            *((level.chunks, level.bitmap, level.directory) for level in self.levels)
        )
        return padded(np.array([len(self.levels), *level_headers], "<u8"), *arrays)

    def at(self, positions: np.ndarray, depth: int = 0) -> np.ndarray:
        """Decode the ids at `positions`, using only their chunks and one rank query per level."""
        level = self.levels[depth]
        ids = level.chunks_at(positions).astype(np.uint32)
        if len(level.bitmap):
            has_next = level.goes_on_at(positions)
            ids[has_next] |= (
                self.at(level.ranks(positions[has_next]), depth + 1) << level.bits
            )
        return ids

    def between(self, start: int, stop: int, depth: int = 0) -> np.ndarray:
        """Decode the ids in `[start, stop)`, which maps to a contiguous range in every level."""
        level = self.levels[depth]
        ids = level.chunks_between(start, stop).astype(np.uint32)
        if len(level.bitmap):
            next_range = level.ranks(np.array([start, stop])).tolist()
            continuation_idx = np.flatnonzero(level.goes_on_between(start, stop))
            ids[continuation_idx] |= self.between(*next_range, depth + 1) << level.bits
        return ids


def _count_rank_entries(length: int) -> int:
    return length // _BITS_PER_RANK + 1
