"""Brute-force reference implementations of the corpus operators in plain Python."""

import math
import re
from collections import Counter
from collections.abc import Iterable

from xxhash import xxh64_intdigest

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
BENCHMARK_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None, pattern: re.Pattern = WORD_PATTERN) -> list[str]:
    return pattern.findall((text or "").encode().lower().decode())


def nulls_last_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def simhash(text: str | None, width: int = 4) -> int:
    tokens = words(text)
    starts = range(max(1, len(tokens) - width + 1) if tokens else 0)
    shingles = (" ".join(tokens[i : i + width]).encode() for i in starts)
    hashes = [f"{xxh64_intdigest(shingle, 42):064b}" for shingle in shingles]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_hamming_pairs(
    fingerprints: Iterable[int], radius: int
) -> set[tuple[int, int]]:
    ordered = sorted(set(fingerprints))
    return {
        (low, high)
        for i, high in enumerate(ordered)
        for low in ordered[:i]
        if ((low ^ high) % 2**64).bit_count() <= radius
    }


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def contamination(text: str | None, items: list[tuple], ngram_size: int = 10) -> tuple:
    """Return the word count, contaminated word count and matching benchmark item ids of a text."""
    tokens = words(text, BENCHMARK_WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_tokens = words(item_text, BENCHMARK_WORD_PATTERN)
        size = min(ngram_size, len(item_tokens))
        ngrams = {
            tuple(item_tokens[i : i + size]) for i in range(len(item_tokens) - size + 1)
        }
        for i in range(len(tokens) - size + 1 if size else 0):
            if tuple(tokens[i : i + size]) in ngrams:
                matched_positions.update(range(i, i + size))
                item_ids.add(item_id)
    return (
        len(tokens),
        len(matched_positions),
        tuple(sorted(map(str, item_ids - {None}))),
    )


def repeats(rows: list[tuple], length: int) -> dict[tuple, tuple]:
    """Map each (id, text) to the spans of previously seen substrings and the remaining bytes."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        {row[:2] for row in rows}, key=lambda row: nulls_last_key(row[0])
    ):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                mask[i : i + length] = b"x" * length
            seen.add(data[i : i + length])
        spans = tuple(run.span() for run in re.finditer(b"x+", mask))
        results[doc_id, text] = spans, bytes(
            byte for byte, masked in zip(data, mask) if not masked
        )
    return results


def unigram_score(text: str | None, counts: Counter) -> tuple[int, int, float]:
    """Return token count, in-vocabulary count and add-one log10 probability. None marks EOS."""
    freqs = [counts[token] for token in [*words(text), None]]
    total = counts.total() + len(counts) + 1
    return (
        len(freqs),
        sum(map(bool, freqs)),
        sum(math.log10((freq + 1) / total) for freq in freqs),
    )
