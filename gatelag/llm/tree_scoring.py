"""Score blocks of texts against a suffix tree of any size.

Every value in the tree has a 64-bit key. The highest counts are broadcast, and the remaining keys
are looked up in their buckets. Each block deduplicates its lookups, so hot keys do not cause skew.
A broadcast Bloom filter avoids most lookups for pruned contexts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from gatelag.llm.blocks import Batches, rebatch_by_size, lengths_to_offsets
from gatelag.llm.buckets import (
    choose_num_buckets,
    assign_buckets,
    partition_keys_by_bucket,
    argsort_by_bucket,
    unpack_keys,
    pack_columns,
    materialize_in_passes,
    unpack_columns,
)
from gatelag.llm.shuffles import broadcast_model, materialize
from gatelag.llm.suffix_tree import (
    SuffixTree,
    iter_column_blocks,
    traverse_contexts,
    extend_contexts,
    iter_symbol_blocks,
)
from gatelag.operators.frames import aggregate, with_columns

# Maximum number of counts to broadcast, applied separately to transitions and contexts.
MAX_BROADCAST_COUNTS = 300_000
# With more contexts than cells, the filter's false positives cause more unnecessary lookups.
_MOST_SIEVE_CELLS = 1 << 22
# Tasks build the filter in segments of this many cells, which the driver fetches one at a time.
_CELLS_PER_SEGMENT = 1 << 19
# A context's value packs its total into the high bits and its prior into this many low bits.
_PRIOR_BITS = 16

Summarizer = Callable[[pa.Table, np.ndarray, np.ndarray, np.ndarray], pa.Table]
# Pairs of arrays: positions in a block, and the key or value for each position.
Lists = Iterator[tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class _Sieve:
    """Single-hash Bloom filter over the retained contexts."""

    cells: np.ndarray

    @classmethod
    def of(cls, contexts: DataFrame) -> "_Sieve":
        cells = np.zeros(
            min(_MOST_SIEVE_CELLS, 1 << contexts.count().bit_length()), np.int64
        )
        indexed = with_columns(
            contexts, cell=f"shiftright(context, 6) & {len(cells) - 1}"
        )
        cell_masks = aggregate(
            indexed, ["cell"], bits="bit_or(shiftleft(1L, int(context & 63)))"
        )
        width = min(_CELLS_PER_SEGMENT, len(cells))

        def build_segment(group: pa.Table) -> pa.Table:
            segment = np.zeros(width, np.int64)
            segment[group["cell"].to_numpy() % width] = group["bits"].to_numpy()
            return pa.table(
                {"stretch": group["stretch"][:1], "bits": [segment.tobytes()]}
            )

        segmented = with_columns(cell_masks, stretch=f"int(cell DIV {width})")
        grouped = segmented.repartitionById(len(cells) // width, "stretch").groupBy(
            "stretch"
        )
        for i, bits in grouped.applyInArrow(
            build_segment, "stretch int, bits binary"
        ).toLocalIterator():
            cells[i * width : (i + 1) * width] = np.frombuffer(bits, np.int64)
        return cls(cells)

    def find(self, contexts: np.ndarray) -> np.ndarray:
        """Return 0 for each context that may be retained, and -1 otherwise."""
        return (
            (self.cells[(contexts >> 6) & (len(self.cells) - 1)] >> (contexts & 63)) & 1
        ) - 1


class _LookupTable:
    """Key-value lookup that sums the values of duplicate keys and returns 0 for missing keys."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        codes, unique_keys = pd.factorize(keys)
        self.keys = pd.Index(unique_keys)
        self.numbers = np.zeros(len(unique_keys) + 1, np.int64)
        np.add.at(self.numbers, codes, values)

    def of(self, keys: np.ndarray) -> np.ndarray:
        return self.numbers[self.keys.get_indexer(keys)]


def map_probabilities(
    texts: DataFrame,
    tree: SuffixTree,
    root_weight: int,
    summarize: Summarizer,
    schema: str,
    broadcast_counts: int = MAX_BROADCAST_COUNTS,
) -> DataFrame:
    """Score each row of symbol-encoded `texts` and map it to rows of `schema` with `summarize`.

    `summarize` receives the row, its symbols, their training counts, and each symbol's probability
    given its longest retained context. For the empty context, this is (count + 1) / `root_weight`.
    """
    spark = texts.sparkSession
    max_depth = tree.max_depth
    texts = materialize(
        with_columns(texts, block="monotonically_increasing_id()"), "scored-symbols"
    )
    input_size, num_entries = (
        aggregate(df, size="coalesce(sum(size), 0)").first()[0]
        for df in (texts, tree.followers)
    )
    num_buckets = choose_num_buckets(spark, input_size // 4 + num_entries)
    filter_cells = spark.sparkContext.broadcast(_Sieve.of(tree.contexts).cells)
    top_counts = broadcast_model(
        spark, _build_top_counts_lookup(tree, broadcast_counts)
    )

    def lookup_bucket(requests: pa.Table, entries: pa.Table) -> pa.Table:
        lookup = _LookupTable(
            unpack_keys(entries)[0], *unpack_columns(entries["piece"], 1)
        )
        keys, offsets = unpack_keys(requests)
        packed = [
            pack_columns([part]) for part in np.split(lookup.of(keys), offsets)[1:-1]
        ]
        return requests.drop_columns("keys").append_column(
            "piece", pa.array(packed, pa.binary())
        )

    def build_lookup_pass(pass_index: int, num_passes: int) -> DataFrame:
        def get_pass_indices(keys: np.ndarray) -> np.ndarray:
            return np.flatnonzero(
                (np.arange(num_buckets) % num_passes == pass_index)[
                    assign_buckets(keys, num_buckets)
                ]
            )

        def partition_contexts(batches: Batches) -> Batches:
            for context, total, prior in iter_column_blocks(batches):
                idx = get_pass_indices(context)
                yield partition_keys_by_bucket(
                    context[idx], num_buckets, total[idx] << _PRIOR_BITS | prior[idx]
                )

        def partition_transitions(batches: Batches) -> Batches:
            for block in rebatch_by_size(batches, "piece"):
                context, symbol, counts = unpack_columns(block["piece"], 3)
                idx = get_pass_indices(keys := _transition_keys(context, symbol))
                idx = idx[
                    (context[idx] == 0)
                    | (_Sieve(filter_cells.value).find(context[idx]) >= 0)
                ]
                yield partition_keys_by_bucket(keys[idx], num_buckets, counts[idx])

        def build_requests(batches: Batches) -> Batches:
            for batch in batches:
                for block_id, symbols in zip(
                    batch["block"], iter_symbol_blocks([batch]), strict=True
                ):
                    lookups = _iter_lookup_keys(
                        symbols, max_depth, _Sieve(filter_cells.value)
                    )
                    keys = np.concatenate(
                        [pd.unique(keys[get_pass_indices(keys)]) for _, keys in lookups]
                    )
                    bucketed = partition_keys_by_bucket(
                        keys[top_counts.value.of(keys) == 0], num_buckets
                    )
                    yield bucketed.append_column(
                        "block", pa.repeat(block_id, len(bucketed))
                    )

        key_schema = "bucket bigint, keys binary"
        entries = tree.contexts.mapInArrow(
            partition_contexts, f"{key_schema}, piece binary"
        )
        entries = entries.unionByName(
            tree.followers.mapInArrow(partition_transitions, entries.schema)
        )
        requests = texts.mapInArrow(build_requests, f"{key_schema}, block bigint")
        cogrouped = requests.groupBy("bucket").cogroup(entries.groupBy("bucket"))
        return cogrouped.applyInArrow(
            lookup_bucket, "bucket bigint, block bigint, piece binary"
        )

    def score_block(block: pa.Table, results: pa.Table) -> pa.Table:
        (symbols,) = iter_symbol_blocks(block.to_batches())
        (fetched_values,) = unpack_columns(results.sort_by("bucket")["piece"], 1)

        def get_values(keys: np.ndarray) -> np.ndarray:
            values = top_counts.value.of(keys)
            misses = np.flatnonzero(values == 0)
            values[
                misses[argsort_by_bucket(assign_buckets(keys[misses], num_buckets))]
            ] = fetched_values
            return values

        resolved = _resolve_lookups(
            _iter_lookup_keys(symbols, max_depth, _Sieve(filter_cells.value)),
            get_values,
        )
        _, counts = next(resolved)
        probs = (counts + 1) / root_weight
        for (positions, total), (_, prior), (_, n) in batched(resolved, 3):
            retained = np.flatnonzero(total)
            positions = positions[retained]
            prior = prior[retained]
            probs[positions] = (n[retained] + prior * probs[positions]) / (
                total[retained] + prior
            )
        return summarize(block, symbols, counts, probs)

    results = materialize_in_passes(build_lookup_pass, input_size, "looked-up-counts")
    return (
        texts.groupBy("block")
        .cogroup(results.groupBy("block"))
        .applyInArrow(score_block, schema)
    )


def get_top_counts(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to `limit` rows with the highest `n`.

    The collected histogram is small: counts that sum to N have under sqrt(2 N) distinct values.
    """
    histogram = aggregate(counts, ["n"], entries="count(*)").toArrow()
    histogram = histogram.sort_by([("n", "descending")])
    exceeds_limit = np.cumsum(histogram["entries"].to_numpy()) > limit
    threshold = histogram["n"].to_numpy()[exceeds_limit].max(initial=0)
    return counts.where(f"n > {threshold}").toArrow()


def _iter_lookup_keys(
    symbols: np.ndarray, max_depth: int, context_filter: _Sieve
) -> Lists:
    """Yield a block's lookup keys one array at a time, as together they are many times its size.

    Symbol count keys come first, followed by context and transition keys for each context length.
    """
    yield np.arange(len(symbols)), _transition_keys(np.zeros_like(symbols), symbols)
    for positions, context, _ in traverse_contexts(
        symbols, max_depth, context_filter.find
    ):
        yield positions, context
        yield positions, _transition_keys(context, symbols[positions])


def _resolve_lookups(
    lookups: Lists, get_values: Callable[[np.ndarray], np.ndarray]
) -> Lists:
    """Replace keys with their values, yielding totals and then priors for each array of contexts.

    `get_values` receives the distinct keys of each array, concatenated.
    """
    pending, keys = [], []
    for positions, requested_keys in lookups:
        codes, unique_keys = pd.factorize(requested_keys)
        pending.append((positions, codes.astype(np.min_scalar_type(len(unique_keys)))))
        keys.append(unique_keys)
    offsets = lengths_to_offsets(list(map(len, keys)))[1:-1]
    keys = np.concatenate(keys)
    results = zip(pending, np.split(get_values(keys), offsets), strict=True)
    for i, ((positions, codes), values) in enumerate(results):
        for part in np.divmod(values, 1 << _PRIOR_BITS) if i % 2 else [values]:
            yield positions, part[codes]


def _transition_keys(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return extend_contexts(~contexts, symbols)


def _build_top_counts_lookup(tree: SuffixTree, limit: int) -> _LookupTable:
    context, symbol, counts = map(
        np.asarray, get_top_counts(tree.repeated, limit).columns
    )
    context_counts = tree.contexts.withColumnRenamed("total", "n")
    context_keys, total, prior = map(
        np.asarray, get_top_counts(context_counts, limit).columns
    )
    keys = np.append(_transition_keys(context, symbol), context_keys)
    return _LookupTable(keys, np.append(counts, total << _PRIOR_BITS | prior))
