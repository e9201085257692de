"""A probabilistic suffix tree over 64-bit symbols (Ron, Singer and Tishby, 1996).

A context is the short symbol sequence preceding a position. It is identified by a 64-bit hash of
its oldest symbol and its parent (the context without that symbol). The empty context is 0.
Symbol 0 marks the end of a text and also serves as the start marker before its first symbol.

The tree grows with the corpus, so it is fitted and stored as distributed tables. Input rows follow
`ENCODED_TEXT_SCHEMA`, and each holds a block of complete texts.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from gatelag.llm.blocks import Batches
from gatelag.llm.buckets import (
    BUCKET_CHUNK_SCHEMA,
    choose_num_buckets,
    assign_buckets,
    partition_by_bucket,
    argsort_by_bucket,
    pack_columns,
    unpack_columns,
)
from gatelag.llm.shuffles import join_skewed, materialize
from gatelag.operators.frames import aggregate, create_small_frame, with_columns
from gatelag.sources import storage, workspace

END_SYMBOL = 0
ENCODED_TEXT_SCHEMA = "size bigint, symbols binary"

# Candidate weights (pseudocounts) for smoothing a context's counts with its parent's distribution.
# Each context uses the weight that predicts best.
_PRIOR_WEIGHTS = (1, 8, 64, 512, 4096, 32768)
_COUNT_COLUMNS = ("context", "parent", "symbol", "n", "total")
# `prior` is 0 until a context is scored, and `is_suffix` is 1 if a descendant is retained.
_BRANCH_COLUMNS = (*_COUNT_COLUMNS, "prior", "is_suffix")
_PACKED_SCHEMA = "size bigint, piece binary"

Steps = Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class TreeSettings:
    """Depth limit and pruning thresholds for the suffix tree.

    A context of up to `max_depth` symbols is a candidate if it occurs at least `min_count` times.
    It is retained if its next-symbol distribution diverges from its parent's by at least
    `min_divergence` nats, and by at least `min_evidence` summed over all its occurrences. A
    retained context keeps all its transition counts.

    Hot contexts, which precede at least `hot_share` of all symbols, are counted across many tasks.
    This does not affect the result.
    """

    max_depth: int = 4
    min_count: int = 4
    min_divergence: float = 0.01
    min_evidence: float = 8.0
    hot_share: float = 1e-4


@dataclass(frozen=True)
class SuffixTree:
    """The retained `contexts` (`context`, `total`, `prior`) and their transition counts.

    A symbol's probability given a context is (n + prior * p) / (total + prior), where p is its
    probability given the parent. `followers` holds the transitions as packed chunks (`size`,
    `piece`) of the columns `context`, `symbol` and `n`. It also covers the empty context and some
    pruned candidates. `repeated` holds them as unpacked rows, but may omit those seen only once.
    """

    max_depth: int
    contexts: DataFrame
    followers: DataFrame
    repeated: DataFrame


class _Level(NamedTuple):
    """Transition counts for the contexts at one depth of a set of subtrees.

    For each transition, `kind` is its context's index into `totals`, and `usual` is its
    leave-one-out probability under the parent context.
    """

    context: np.ndarray
    parent: np.ndarray
    symbol: np.ndarray
    n: np.ndarray
    usual: np.ndarray
    kind: np.ndarray
    totals: np.ndarray


def fit_tree(
    texts: DataFrame, root_df: DataFrame, total_symbols: int, settings: TreeSettings
) -> SuffixTree:
    """Fit a suffix tree to encoded `texts`, given their unigram counts `root_df` (`symbol`, `n`).

    The few hot contexts form the top of the tree. Each cold subtree below them is rare, and is
    counted and pruned in one task. Only hot contexts and subtree roots are joined to their parents.
    """
    spark = texts.sparkSession
    hot_contexts_bc = spark.sparkContext.broadcast(
        _find_hot_contexts(texts, total_symbols, settings)
    )
    hot_counts_df, parents = _count_hot_transitions(
        texts, hot_contexts_bc, total_symbols, settings
    )
    cold_df, packed_df = _count_cold_transitions(
        texts, hot_contexts_bc, total_symbols, settings
    )
    root_df = root_df.selectExpr(
        "0L AS context", "symbol", "n", f"{total_symbols}L AS total"
    )
    hot_df = hot_counts_df.drop("parent").unionByName(root_df)
    candidates_df = with_columns(hot_counts_df, prior="0L", is_suffix="0L").unionByName(
        cold_df
    )

    with storage.temporary_folder(spark, workspace.root(spark)) as temp_dir:
        scored_df = materialize(
            _compute_divergences(candidates_df.where("prior = 0"), hot_df),
            "tested-contexts",
            temp_dir,
        )
        shallow_df = _select_retained_contexts(scored_df, parents, settings)
        deep_df = cold_df.where("prior > 0").select(shallow_df.columns).distinct()
        contexts_df = materialize(shallow_df.unionByName(deep_df), "contexts")

    def pack_rows(batches: Batches) -> Batches:
        for columns in iter_column_blocks(batches):
            order = argsort_by_bucket(pd.factorize(columns[0])[0])
            chunk = pack_columns([column[order] for column in columns])
            yield pa.record_batch({"size": [len(order)], "piece": [chunk]})

    hot_df = hot_df.drop("total")
    transitions_df = materialize(
        hot_df.mapInArrow(pack_rows, _PACKED_SCHEMA), "hot-followers"
    ).unionByName(packed_df)
    repeated_df = cold_df.select(hot_df.columns).unionByName(hot_df)
    return SuffixTree(settings.max_depth, contexts_df, transitions_df, repeated_df)


def iter_column_blocks(
    batches: Batches, target_rows: int = 1 << 19
) -> Iterator[list[np.ndarray]]:
    """Yield NumPy columns in blocks of about `target_rows` rows, giving fewer, larger chunks."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= target_rows:
            yield [column.to_numpy() for column in pa.concat_batches(buffer).columns]
            buffer = []
    if buffer:
        yield [column.to_numpy() for column in pa.concat_batches(buffer).columns]


def to_encoded_row(symbols: np.ndarray) -> dict[str, list]:
    """Pack the symbols of complete texts into one `ENCODED_TEXT_SCHEMA` row."""
    return {"size": [len(symbols)], "symbols": [pack_columns([symbols])]}


def iter_symbol_blocks(batches: Batches) -> Iterator[np.ndarray]:
    """Yield the unpacked symbols of each `ENCODED_TEXT_SCHEMA` row."""
    for batch in batches:
        for row in range(len(batch)):
            yield unpack_columns(batch["symbols"][row : row + 1], 1)[0]


def extend_contexts(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Return the hash of each context with one symbol prepended, using SplitMix64 mixing."""
    hashes = (contexts.view(np.uint64) + 2) * 0x9E3779B97F4A7C15 + symbols.view(
        np.uint64
    )
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> shift
        hashes *= multiplier
    hashes ^= hashes >> 31
    return hashes.view(np.int64)


def traverse_contexts(
    symbols: np.ndarray, max_depth: int, lookup: Callable[[np.ndarray], np.ndarray]
) -> Steps:
    """Extend each position's context, up to `max_depth` symbols, until `lookup` returns -1.

    Yields, for each depth, the matched positions, their contexts and their lookup indices.
    """
    positions = np.arange(len(symbols))
    context = np.zeros(len(symbols), np.int64)
    for depth in range(1, max_depth + 1):
        oldest_symbols = symbols[positions - depth]
        context = extend_contexts(context, oldest_symbols)
        indices = lookup(context)
        matched = np.flatnonzero(indices >= 0)
        yield positions[matched], context[matched], indices[matched]
        active = matched[oldest_symbols[matched] != END_SYMBOL]
        positions = positions[active]
        context = context[active]


def _find_hot_contexts(
    texts: DataFrame, total_symbols: int, settings: TreeSettings
) -> pd.Index:
    """Find all contexts whose frequency reaches `hot_share`, and some that reach half of it.

    Each block emits only contexts whose local frequency reaches half the threshold. The omitted
    counts therefore sum to less than half the threshold, so a hot context keeps more than half.
    """
    min_share = settings.hot_share / 2

    def count_frequent_contexts(batches: Batches) -> Batches:
        for symbols in iter_symbol_blocks(batches):
            min_count = min_share * len(symbols)

            def index_frequent(
                contexts: np.ndarray, min_count: float = min_count
            ) -> np.ndarray:
                codes = pd.factorize(contexts)[0]
                return np.where(np.bincount(codes)[codes] >= min_count, codes, -1)

            for _, contexts, codes in traverse_contexts(
                symbols, settings.max_depth, index_frequent
            ):
                counts = np.bincount(codes)
                context_ids = np.zeros_like(counts)
                context_ids[codes] = contexts
                yield pa.record_batch(
                    {"context": context_ids[counts > 0], "n": counts[counts > 0]}
                )

    partial_counts_df = texts.mapInArrow(
        count_frequent_contexts, "context bigint, n bigint"
    )
    hot_contexts = (
        aggregate(partial_counts_df, ["context"], n="sum(n)")
        .where(f"n >= {min_share * total_symbols}D")
        .toArrow()
    )
    return pd.Index(hot_contexts["context"].to_numpy())


def _count_hot_transitions(
    texts: DataFrame,
    hot_contexts_bc: Broadcast,
    total_symbols: int,
    settings: TreeSettings,
) -> tuple[DataFrame, dict[int, int]]:
    """Count how often (`n`) each `symbol` follows each hot `context`.

    Returns the counts with each context's `parent` and `total`, and a context-to-parent mapping.
    """
    num_buckets = choose_num_buckets(texts.sparkSession, total_symbols)

    def compute_partial_counts(batches: Batches) -> Batches:
        for symbols in iter_symbol_blocks(batches):
            parents = np.zeros_like(symbols)
            partial_counts = []
            for positions, context, _ in traverse_contexts(
                symbols, settings.max_depth, hot_contexts_bc.value.get_indexer
            ):
                pair_codes, pair_rows = _factorize_pairs(context, symbols[positions])
                partial_counts.append(
                    [
                        context[pair_rows],
                        parents[positions[pair_rows]],
                        symbols[positions[pair_rows]],
                        np.bincount(pair_codes),
                    ]
                )
                parents[positions] = context
            context, parent, symbol, n = np.hstack(partial_counts)
            yield partition_by_bucket(
                assign_buckets(extend_contexts(context, symbol), num_buckets),
                [context, parent, symbol, n],
            )

    def merge_counts(bucket: pa.Table) -> pa.Table:
        context, parent, symbol, n = unpack_columns(bucket["piece"], 4)
        pair_codes, pair_rows = _factorize_pairs(context, symbol)
        sums = np.bincount(pair_codes, n).astype(np.int64)
        return pa.table(
            [context[pair_rows], parent[pair_rows], symbol[pair_rows], sums],
            _COUNT_COLUMNS[:-1],
        )

    grouped = texts.mapInArrow(compute_partial_counts, BUCKET_CHUNK_SCHEMA).groupBy(
        "bucket"
    )
    counts_df = materialize(
        grouped.applyInArrow(merge_counts, _bigint_schema(_COUNT_COLUMNS[:-1])),
        "trunk-followers",
    )
    totals_df = aggregate(counts_df, ["context", "parent"], total="sum(n)")
    totals_df = materialize(
        totals_df.where(f"total >= {settings.min_count}"), "trunk-totals"
    )
    parents = dict(totals_df.drop("total").collect())
    return counts_df.join(broadcast(totals_df.drop("parent")), "context"), parents


def _count_cold_transitions(
    texts: DataFrame,
    hot_contexts_bc: Broadcast,
    total_symbols: int,
    settings: TreeSettings,
) -> tuple[DataFrame, DataFrame]:
    """Count transitions in cold subtrees, bucketing each position by its shortest cold context.

    Returns those seen more than once as `_BRANCH_COLUMNS`, and all of them as `_PACKED_SCHEMA`.
    """
    num_buckets = choose_num_buckets(texts.sparkSession, total_symbols)
    max_depth = settings.max_depth

    def partition_by_subtree(batches: Batches) -> Batches:
        context_ids = np.append(0, hot_contexts_bc.value)
        for symbols in iter_symbol_blocks(batches):
            states, depths = np.zeros_like(symbols), np.ones_like(symbols)
            for positions, _, hot_indices in traverse_contexts(
                symbols, max_depth, hot_contexts_bc.value.get_indexer
            ):
                states[positions] = hot_indices + 1
                depths[positions] += np.where(
                    symbols[positions - depths[positions]] == END_SYMBOL, max_depth, 1
                )
            positions = np.flatnonzero(depths <= max_depth)
            depths = depths[positions]
            history = [
                np.where(
                    depths + step <= max_depth,
                    symbols.take(positions - depths - step, mode="wrap"),
                    0,
                )
                for step in range(max_depth)
            ]
            bucket_ids = assign_buckets(
                extend_contexts(context_ids[states[positions]], history[0]), num_buckets
            )
            yield partition_by_bucket(
                bucket_ids,
                [states[positions], symbols[positions], max_depth - depths, *history],
            )

    def count_and_prune(bucket: pa.Table) -> pa.Table:
        occurrences = unpack_columns(bucket["piece"], 3 + max_depth)
        occurrences[0] = np.append(0, hot_contexts_bc.value)[occurrences[0]]
        retained = pa.Table.from_batches(
            _prune_levels(list(_count_subtree_levels(occurrences, settings)), settings)
        )
        chunk = pack_columns(
            [retained[name].to_numpy() for name in ("context", "symbol", "n")]
        )
        packed = pa.table({"size": [len(retained)], "piece": [chunk]})
        repeated = retained.filter(retained["n"].to_numpy() > 1)
        return pa.concat_tables([repeated, packed], promote_options="default")

    grouped = texts.mapInArrow(partition_by_subtree, BUCKET_CHUNK_SCHEMA).groupBy(
        "bucket"
    )
    combined_df = materialize(
        grouped.applyInArrow(
            count_and_prune, f"{_bigint_schema(_BRANCH_COLUMNS)}, {_PACKED_SCHEMA}"
        ),
        "branches",
    )
    return combined_df.where("n > 1").select(*_BRANCH_COLUMNS), combined_df.where(
        "size > 0"
    ).drop(*_BRANCH_COLUMNS)


def _count_subtree_levels(
    occurrences: np.ndarray, settings: TreeSettings
) -> Iterator[_Level]:
    """Yield transition counts for the candidate contexts in complete subtrees, level by level.

    If no symbol follows a context twice, its leave-one-out counts are all zero. Neither it nor its
    descendants can then have a positive divergence, so they are skipped. If only one distinct
    symbol follows a context, all its descendants have a divergence of 0.
    """
    parent, symbols, remaining_depth, *history = occurrences
    rows = np.arange(len(symbols))
    parent_prob = np.broadcast_to(np.nan, len(symbols))
    for step, oldest_symbols in enumerate(history):
        codes, context_ids = pd.factorize(extend_contexts(parent, oldest_symbols[rows]))
        totals = np.bincount(codes)
        frequent = np.flatnonzero((totals >= settings.min_count)[codes])
        rows = rows[frequent]
        parent = parent[frequent]
        parent_prob = parent_prob[frequent]
        codes = codes[frequent]

        pair_codes, pair_rows = _factorize_pairs(context_ids[codes], symbols[rows])
        n = np.bincount(pair_codes)
        context_idx = codes[pair_rows]
        has_repeats = np.bincount(context_idx[n > 1], minlength=len(totals)) > 0
        pair_mask = has_repeats[context_idx]
        pair_rows = pair_rows[pair_mask]
        totals_idx = (np.cumsum(has_repeats) - 1)[context_idx[pair_mask]]
        counts = (
            context_ids[context_idx[pair_mask]],
            parent[pair_rows],
            symbols[rows[pair_rows]],
            n[pair_mask],
        )
        yield _Level(*counts, parent_prob[pair_rows], totals_idx, totals[has_repeats])

        if max(settings.min_divergence, settings.min_evidence) > 0:
            pair_mask &= n < totals[context_idx]
        active = (
            pair_mask[pair_codes]
            & (remaining_depth[rows] > step)
            & (oldest_symbols[rows] != END_SYMBOL)
        )
        rows = rows[active]
        pair_codes = pair_codes[active]
        codes = codes[active]
        parent = context_ids[codes]
        parent_prob = (n[pair_codes] - 1) / (totals[codes] - 1)


def _prune_levels(levels: list[_Level], settings: TreeSettings) -> Batches:
    """Yield the transitions of retained contexts, deepest first. The first level is not pruned."""
    parents = np.empty(0, np.int64)
    while levels:
        level = levels.pop()
        unscored = np.zeros_like(level.totals), np.ones(len(level.totals), bool)
        prior, is_divergent = _evaluate_level(level, settings) if levels else unscored
        is_suffix = pd.Index(level.context).isin(parents)
        retained = np.flatnonzero(is_divergent[level.kind] | is_suffix)
        retained = retained[argsort_by_bucket(level.kind[retained])]
        context, parents, symbol, n, _, context_idx = (
            column[retained] for column in level[:-1]
        )
        context_stats = (
            level.totals[context_idx],
            prior[context_idx],
            is_suffix[retained].astype(np.int64),
        )
        yield pa.record_batch(
            [context, parents, symbol, n, *context_stats], _BRANCH_COLUMNS
        )


def _evaluate_level(
    level: _Level, settings: TreeSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's best prior weight and whether it meets the divergence thresholds.

    Uses the same scoring as `_compute_divergences`.
    """
    repeated_rows = np.flatnonzero(level.n > 1)
    totals = level.totals
    n = level.n[repeated_rows]
    context_idx = level.kind[repeated_rows]
    lift = (n - 1) / level.usual[repeated_rows]
    best_divergence = np.full(len(totals), -np.inf)
    priors = np.zeros_like(totals)
    for prior in _PRIOR_WEIGHTS:
        sums = np.bincount(context_idx, n * np.log(1 + lift / prior), len(totals))
        divergence = np.round(sums / totals + np.log(prior / (totals - 1 + prior)), 9)
        priors[divergence >= best_divergence] = prior
        best_divergence = np.maximum(best_divergence, divergence)
    return priors, best_divergence >= np.maximum(
        settings.min_divergence, settings.min_evidence / totals
    )


def _factorize_pairs(
    contexts: np.ndarray, symbols: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Factorize (context, symbol) pairs into a code per row and a representative row per code."""
    pair_codes, uniques = pd.factorize(extend_contexts(contexts, symbols))
    pair_rows = np.empty(len(uniques), np.int64)
    pair_rows[pair_codes] = np.arange(len(pair_codes))
    return pair_codes, pair_rows


def _bigint_schema(names: tuple[str, ...]) -> str:
    return ", ".join(f"{name} bigint" for name in names)


def _compute_divergences(
    counts_df: DataFrame, parent_counts_df: DataFrame
) -> DataFrame:
    """Return each context's `total`, best `prior` weight and `divergence` from its `parent`.

    This is a leave-one-out estimate of the Kullback-Leibler divergence. The plug-in estimate would
    make any context with few observations appear divergent. A transition seen once contributes the
    same amount regardless of its parent probability, so it is excluded from the join.
    """
    parent_probs_df = parent_counts_df.where("n > 1").selectExpr(
        "context AS parent", "symbol", "(n - 1) / (total - 1) AS usual"
    )
    score_exprs = ", ".join(
        f"struct(rint(1e9 * (sum(n * ln(1 + (n - 1) / usual / {prior})) / total"
        f" + ln({prior} / (total - 1 + {prior})))) / 1e9 AS divergence, {prior}L AS prior)"
        for prior in _PRIOR_WEIGHTS
    )
    joined_df = join_skewed(
        counts_df.where("n > 1"), parent_probs_df, ["parent", "symbol"]
    )
    group_keys = ["context", "parent", "total", "is_suffix"]
    return aggregate(joined_df, group_keys, best=f"greatest({score_exprs})").select(
        *group_keys, "best.*"
    )


def _select_retained_contexts(
    scored_df: DataFrame, parents: dict[int, int], settings: TreeSettings
) -> DataFrame:
    """Select contexts that meet the divergence thresholds, plus their ancestors, which are hot."""
    threshold_expr = (
        f"greatest({settings.min_divergence}D, {settings.min_evidence}D / total)"
    )
    retain_condition = f"is_suffix = 1 OR divergence >= {threshold_expr}"
    ancestors = {0}
    for (context,) in (
        scored_df.where(retain_condition).select("parent").distinct().collect()
    ):
        while context not in ancestors:
            ancestors.add(context)
            context = parents[context]
    ancestors_df = create_small_frame(
        scored_df.sparkSession, zip(ancestors), "suffix bigint"
    )
    joined_df = scored_df.join(
        broadcast(ancestors_df), expr("context = suffix"), "left"
    )
    return joined_df.where(f"{retain_condition} OR suffix IS NOT NULL").select(
        "context", "total", "prior"
    )
