"""Tree-parallel random forest training on a training set of bounded size.

Spark bins the examples and distributes whole trees across tasks. This avoids one job per tree
level, and the cost per row scales with its active categories rather than the total cardinality.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import unwrap_udt

from gatelag.functions.sql import array
from gatelag.operators.encoding import VECTOR_COLUMN, TrainingData
from gatelag.operators.frames import aggregate, with_columns
from gatelag.sources.workspace import checkpoint

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A row goes to `left` if its feature value in `slot` is at most `threshold`. Both child pointers of
# a leaf refer to itself. `gain` is the Gini decrease and `weights` are the per-class weight totals.
NODE_SCHEMA = (
    "tree int, node int, left int, right int, slot int, threshold double, gain double, "
    "weights array<double>"
)
# One row per tree: distinct split conditions (`tests`), node count (`size`) and serialised `nodes`.
TREE_SCHEMA = (
    "tree int, size long, tests array<struct<slot int, threshold double>>, nodes binary"
)

_BLOCK_SCHEMA = "place bigint, bins array<smallint>, hot array<int>, label array<int>, weight array<double>"
# Smaller Gini decreases are treated as floating-point error.
_MIN_GAIN = 1e-14

Batches = Iterator[pa.RecordBatch]


class TreeLimits(NamedTuple):
    """Tree stopping criteria and the maximum number of bins per numeric feature."""

    max_depth: int
    min_rows_to_split: int
    min_rows_per_leaf: int
    max_bins: int


class _Rows(NamedTuple):
    """Training examples: bin indices, active one-hot slots, labels, weights and bootstrap counts.

    `bins` has one row per example, whereas `hot` has one column per example.
    """

    bins: np.ndarray
    hot: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    draws: np.ndarray

    def only(self, indices: np.ndarray) -> "_Rows":
        return _Rows(
            self.bins.take(indices, axis=0),
            *(arr.take(indices, axis=-1) for arr in self[1:]),
        )


def grow_trees(
    examples: TrainingData, limits: TreeLimits, seeds: Sequence[tuple]
) -> DataFrame:
    """Train one tree per seed as a `TREE_SCHEMA` row. Results do not depend on the task count."""
    features_df = checkpoint(_unpack_vectors(examples))
    dims = aggregate(
        features_df, classes="max(label) + 1", width="max(size(hot))"
    ).first()
    bin_edges = _compute_bin_edges(features_df, examples.numbers, limits.max_bins)
    builder = _TreeBuilder(limits, bin_edges, examples.slots, dims.classes)
    num_tasks = min(
        len(seeds), features_df.sparkSession.sparkContext.defaultParallelism
    )

    def build_binned_blocks(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            numeric_values = (
                batch["numbers"].flatten().to_numpy().reshape(len(batch), -1)
            )
            bins = np.empty(numeric_values.shape, np.int16)
            for slot, edges in enumerate(bin_edges):
                bins[:, slot] = np.searchsorted(edges, numeric_values[:, slot])
            arrays = (
                pa.array(bins.ravel()),
                batch["hot"].flatten(),
                batch["label"],
                batch["weight"],
            )
            list_arrays = (
                pa.ListArray.from_arrays([0, len(arr)], arr) for arr in arrays
            )
            yield pa.record_batch(
                [batch["place"][:1], *list_arrays], ["place", *_Rows._fields[:-1]]
            )

    def train_partition(batches: Batches) -> Batches:
        blocks = pa.Table.from_batches(list(batches)).sort_by("place")
        bins, hot, label, weight = (
            pc.list_flatten(blocks[name]).to_numpy() for name in _Rows._fields[:-1]
        )
        bins = bins.reshape(len(label), -1).astype(np.min_scalar_type(limits.max_bins))
        label = label.astype(np.intp)
        hot = np.ascontiguousarray(hot.reshape(len(label), -1).T, np.intp)
        for tree_id in range(blocks["task"][0].as_py(), len(seeds), num_tasks):
            rng = np.random.default_rng([part % 2**64 for part in seeds[tree_id]])
            draws = rng.poisson(1, len(label)).astype(float)
            bootstrap = _Rows(bins, hot, label, weight * draws, draws).only(
                np.flatnonzero(draws)
            )
            yield _serialise_tree(
                _build_node_batch(tree_id, list(builder.levels(bootstrap, rng)))
            )

    # Pad with an out-of-range slot index, which no split uses.
    padding = f"array_repeat({examples.slots}, {dims.width} - size(hot))"
    blocks_df = with_columns(features_df, hot=f"concat(hot, {padding})").mapInArrow(
        build_binned_blocks, _BLOCK_SCHEMA
    )
    replicated_df = with_columns(
        blocks_df, task=f"explode(sequence(0, {num_tasks - 1}))"
    )
    return replicated_df.repartitionById(num_tasks, "task").mapInArrow(
        train_partition, TREE_SCHEMA
    )


def explode_nodes(trees_df: DataFrame) -> DataFrame:
    """Explode serialised trees into one row per node."""

    def deserialise_nodes(batches: Batches) -> Batches:
        for batch in batches:
            yield from map(from_bundle, batch["nodes"])

    return trees_df.select("nodes").mapInArrow(deserialise_nodes, NODE_SCHEMA)


def to_bundle(nodes: pa.RecordBatch) -> bytes:
    """Serialise nodes to compressed Arrow IPC bytes, so Spark handles them as one opaque value."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, nodes.schema, options=options) as writer:
        writer.write_batch(nodes)
    return sink.getvalue().to_pybytes()


def from_bundle(bundle: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialise nodes written by `to_bundle`."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(bundle.as_py(), options=options).read_next_batch()


def _unpack_vectors(examples: TrainingData) -> DataFrame:
    """Unpack sparse or dense vectors into numeric values (`numbers`) and one-hot slots (`hot`)."""
    vectors_df = with_columns(
        examples.rows.withColumn("vector", unwrap_udt(VECTOR_COLUMN)),
        slots="coalesce(vector.indices, sequence(0, size(vector.values) - 1))",
        place="monotonically_increasing_id()",
    )
    numeric_values = array(
        f"coalesce(get(vector.values, int(array_position(slots, {slot})) - 1), 0D)"
        for slot in range(examples.numbers)
    )
    return vectors_df.selectExpr(
        "place",
        f"cast({numeric_values} AS array<double>) AS numbers",
        f"filter(slots, (slot, i) -> slot >= {examples.numbers} AND vector.values[i] > 0) AS hot",
        "int(label) AS label",
        "weight",
    )


def _compute_bin_edges(df: DataFrame, num_numeric: int, max_bins: int) -> np.ndarray:
    """Compute the upper bin edges of each numeric feature.

    Uses one bin per distinct value if `max_bins` allows it, and equal-frequency bins otherwise.
    """
    values_df = df.selectExpr("posexplode(numbers) AS (slot, value)")
    window = "OVER (PARTITION BY slot ORDER BY value)"
    counts_df = with_columns(
        aggregate(values_df, ["slot", "value"], n="count(*)"),
        cut=f"(value + lead(value) {window}) / 2",
        so_far=f"sum(n) {window}",
        total="sum(n) OVER (PARTITION BY slot)",
        kinds="count(*) OVER (PARTITION BY slot)",
    )
    is_bin_boundary = (
        f"so_far * {max_bins} DIV total > (so_far - n) * {max_bins} DIV total"
    )
    edges_df = counts_df.filter(f"kinds <= {max_bins} OR {is_bin_boundary}")
    bin_edges = np.full((num_numeric, max_bins), np.inf)
    for slot, edges in aggregate(
        edges_df, ["slot"], cuts="sort_array(collect_list(cut))"
    ).collect():
        bin_edges[slot, : len(edges)] = edges
    return bin_edges


@dataclass(frozen=True)
class _TreeBuilder:
    limits: TreeLimits
    cuts: np.ndarray
    slots: int
    classes: int

    def levels(
        self, rows: _Rows, rng: np.random.Generator
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Grow a tree breadth-first, yielding each level's slots, thresholds, gains and weights.

        Leaves have zero gain. Rows that have reached a leaf are assigned to a sentinel node after
        the level's last node.
        """
        node = np.zeros(len(rows.label), np.intp)
        num_nodes = 1
        totals = self._tally(rows, slice(None), node, num_nodes + 1)
        # Histogram subtraction is only safe if the weights sum without rounding error.
        sums_are_exact = not (
            rows.weight % np.spacing(2 * rows.weight.sum(initial=1))
        ).any()
        for depth in range(self.limits.max_depth + 1):
            can_split = totals[-1] >= self.limits.min_rows_to_split
            can_split &= ((totals[:-1] > 0).sum(axis=0) > 1) & (
                depth < self.limits.max_depth
            )
            can_split[num_nodes] = False
            if not can_split.any():
                yield np.zeros(num_nodes, np.intp), *np.zeros((2, num_nodes)), totals[
                    :-1, :num_nodes
                ].T
                return
            best_splits = self._best_splits(rows, node, totals, can_split, rng)
            slot, threshold, gain, right_rows, child_totals = best_splits
            yield slot[:num_nodes], threshold[:num_nodes], gain[:num_nodes], totals[
                :-1, :num_nodes
            ].T

            is_split = gain > 0
            if not (num_nodes := 2 * is_split.sum()):
                return
            node = np.where(is_split, 2 * np.cumsum(is_split) - 2, num_nodes).take(
                node, mode="clip"
            )
            node[right_rows] += 1
            if totals[-1, is_split].sum() < 0.8 * totals[-1].sum():
                active_rows = np.flatnonzero(node < num_nodes)
                rows = rows.only(active_rows)
                node = node[active_rows]
                sentinel_totals = np.zeros(len(totals))
            else:
                sentinel_totals = totals[:, ~is_split].sum(axis=1)
            if sums_are_exact:
                totals = np.column_stack([child_totals, sentinel_totals])
            else:
                totals = self._tally(rows, slice(None), node, num_nodes + 1)

    def _best_splits(
        self,
        rows: _Rows,
        node: np.ndarray,
        totals: np.ndarray,
        can_split: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[np.ndarray, ...]:
        """Find the best slot, threshold and Gini decrease for each splittable node.

        Also returns the indices of the rows that go right and the totals of the child nodes.
        For feature subsampling, the slots are permuted once per level. Each node evaluates a
        circular window of sqrt(slots) of them from a random start, so all subsets of that size are
        equally likely.
        """
        (num_numeric, num_bins), num_slots, num_nodes = (
            self.cuts.shape,
            self.slots,
            len(can_split),
        )
        subset_size = math.ceil(math.sqrt(num_slots))
        permutation = rng.permutation(num_slots)
        position = np.full(
            num_slots + 1, 2 * num_slots, np.min_scalar_type(-4 * num_slots)
        )
        position[permutation] = np.arange(num_slots)
        start = np.where(
            can_split, rng.integers(num_slots, size=num_nodes), -num_slots
        ).astype(position.dtype)

        is_sampled = (
            (position[:num_numeric] - start[:, None]) % num_slots < subset_size
        ) & can_split[:, None]
        numeric_node, numeric_slot = np.nonzero(is_sampled)
        bin_rows, candidate = _expand_split_candidates(node, is_sampled.sum(axis=1))
        bin_key = candidate * num_bins + rows.bins.take(
            bin_rows * num_numeric + numeric_slot[candidate], mode="clip"
        )
        bin_hist = self._tally(rows, bin_rows, bin_key, len(numeric_node) * num_bins)
        used_bins = np.flatnonzero(bin_hist[-1] > 0)
        cum_hist = (
            bin_hist.reshape(len(totals), -1, num_bins)
            .cumsum(axis=2)
            .reshape(len(totals), -1)
        )

        offset = position.take(rows.hot, mode="clip")
        offset -= start.take(node, mode="clip")
        # Modulo via unsigned overflow: a negative offset is huge until adding `num_slots` wraps it.
        offset = offset.view(f"u{position.itemsize}")
        offset = np.minimum(offset, offset + num_slots, out=offset).view(position.dtype)
        flat_idx = _sparse_flatnonzero(offset < subset_size)
        hot_rows = flat_idx - flat_idx // max(1, len(node)) * len(node)
        hot_key = node[hot_rows] * subset_size + offset.take(flat_idx, mode="clip")
        hot_hist = self._tally(rows, hot_rows, hot_key, num_nodes * subset_size)
        used_hot = np.flatnonzero(hot_hist[-1] > 0)

        parent = np.append(numeric_node[used_bins // num_bins], used_hot // subset_size)
        numeric_slot = numeric_slot[used_bins // num_bins]
        slot = np.append(
            numeric_slot,
            permutation[
                (start[used_hot // subset_size] + used_hot % subset_size) % num_slots
            ],
        )
        threshold = np.append(
            self.cuts[numeric_slot, used_bins % num_bins], np.full(len(used_hot), 0.5)
        )
        candidate_totals = np.hstack(
            [cum_hist.take(used_bins, axis=1), hot_hist.take(used_hot, axis=1)]
        )
        gain = self._gains(candidate_totals, totals.take(parent, axis=1))

        best_slot, best_threshold, best_gain = np.zeros(num_nodes, np.intp), *np.zeros(
            (2, num_nodes)
        )
        np.maximum.at(best_gain, parent, gain)
        tied = np.flatnonzero((gain == best_gain[parent]) & (gain > 0))
        tied = tied[
            np.argsort(
                (position[slot[tied]] - start[parent[tied]]) % num_slots, kind="stable"
            )
        ]
        split_nodes, first_idx = np.unique(parent[tied], return_index=True)
        best_idx = tied[first_idx]
        best_slot[split_nodes], best_threshold[split_nodes] = (
            slot[best_idx],
            threshold[best_idx],
        )

        bin_goes_right = np.zeros((len(numeric_node), num_bins), bool)
        hot_goes_right = np.zeros(num_nodes * subset_size, bool)
        split_bin = used_bins[best_idx[best_idx < len(used_bins)]]
        bin_goes_right[split_bin // num_bins] = (
            np.arange(num_bins) > (split_bin % num_bins)[:, None]
        )
        hot_goes_right[
            used_hot[best_idx[best_idx >= len(used_bins)] - len(used_bins)]
        ] = True
        bin_mask = bin_goes_right.take(bin_key)
        hot_mask = hot_goes_right.take(hot_key)
        right_rows = np.append(bin_rows.compress(bin_mask), hot_rows.compress(hot_mask))
        parent_totals = totals[:, split_nodes]
        best_totals = candidate_totals[:, best_idx]
        left_totals = np.where(
            best_idx < len(used_bins), best_totals, parent_totals - best_totals
        )
        child_totals = np.stack(
            [left_totals, parent_totals - left_totals], axis=2
        ).reshape(len(totals), -1)
        return best_slot, best_threshold, best_gain, right_rows, child_totals

    def _tally(
        self, rows: _Rows, indices: np.ndarray | slice, keys: np.ndarray, num_keys: int
    ) -> np.ndarray:
        """Build a histogram with a column per key: per-class weights, then the bootstrap count."""
        flat_idx = rows.label[indices] * np.intp(num_keys) + keys
        weights = np.bincount(flat_idx, rows.weight[indices], self.classes * num_keys)
        draws = np.bincount(keys, rows.draws[indices], num_keys)
        return np.append(weights, draws).reshape(self.classes + 1, num_keys)

    def _gains(self, child: np.ndarray, parent: np.ndarray) -> np.ndarray:
        """Return each split's Gini decrease from `child` and `parent` totals, or 0 if invalid."""

        def purity(totals: np.ndarray) -> np.ndarray:
            weights = totals[:-1]
            return (weights**2).sum(axis=0) / weights.sum(axis=0).clip(
                min=np.finfo(float).tiny
            )

        sibling = parent - child
        gain = (purity(child) + purity(sibling) - purity(parent)) / parent[:-1].sum(
            axis=0
        )
        is_valid = np.minimum(child[-1], sibling[-1]) >= self.limits.min_rows_per_leaf
        return np.where(is_valid & (gain > _MIN_GAIN), gain, 0)


def _expand_split_candidates(
    node: np.ndarray, candidate_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each row with its node's candidate features, as row and global candidate indices."""
    end_offsets = np.cumsum(candidate_counts)
    has_next = np.ones(end_offsets[-1], bool)
    has_next[end_offsets[candidate_counts > 0] - 1] = False
    row_indices = [np.flatnonzero((candidate_counts > 0).take(node, mode="clip"))]
    candidates = [(end_offsets - candidate_counts)[node[row_indices[0]]]]
    while len(remaining := np.flatnonzero(has_next[candidates[-1]])):
        row_indices.append(row_indices[-1][remaining])
        candidates.append(candidates[-1][remaining] + 1)
    return np.concatenate(row_indices), np.concatenate(candidates)


def _sparse_flatnonzero(mask: np.ndarray) -> np.ndarray:
    """Compute `np.flatnonzero` for a sparse boolean mask, skipping all-zero 8-byte words."""
    words = np.append(mask, np.zeros(-mask.size % 8, bool)).view(np.uint64)
    nonzero_words = np.flatnonzero(words != 0)
    compact_idx = np.flatnonzero(words[nonzero_words].view(bool))
    offsets = 8 * (nonzero_words - np.arange(len(nonzero_words)))
    return compact_idx + offsets[compact_idx >> 3]


def _serialise_tree(nodes: pa.RecordBatch) -> pa.RecordBatch:
    """Serialise a tree's nodes into a single `TREE_SCHEMA` row."""
    splits = nodes.select(["slot", "threshold"]).filter(
        pc.not_equal(nodes["left"], nodes["node"])
    )
    distinct = (
        pa.table(splits).group_by(splits.schema.names, use_threads=False).aggregate([])
    )
    conditions = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in distinct.columns], distinct.column_names
    )
    return pa.record_batch(
        {
            "tree": nodes["tree"][:1],
            "size": [len(nodes)],
            "tests": pa.ListArray.from_arrays([0, len(conditions)], conditions),
            "nodes": [to_bundle(nodes)],
        }
    )


def _build_node_batch(
    tree_id: int, levels: Sequence[tuple[np.ndarray, ...]]
) -> pa.RecordBatch:
    """Build a tree's node batch, merging sibling leaves that predict the same class as in MLlib."""
    slot, threshold, gain, weights = map(np.concatenate, zip(*levels, strict=True))
    is_split = gain > 0
    prediction = weights.argmax(axis=1)
    left = 2 * np.cumsum(is_split) - 1
    keep_mask = np.ones(len(gain), bool)
    for _ in levels:
        parents = np.flatnonzero(is_split)
        left_idx = left[parents]
        right_idx = left[parents] + 1
        prunable = (
            ~is_split[left_idx]
            & ~is_split[right_idx]
            & (prediction[left_idx] == prediction[right_idx])
        )
        is_split[parents[prunable]] = keep_mask[left_idx[prunable]] = keep_mask[
            right_idx[prunable]
        ] = False

    is_split = is_split[keep_mask]
    weights = weights[keep_mask]
    node = np.arange(len(is_split), dtype=np.int32)
    left = np.where(is_split, 2 * np.cumsum(is_split, dtype=np.int32) - 1, node)
    offsets = np.arange(0, weights.size + 1, weights.shape[1], dtype=np.int32)
    return pa.record_batch(
        {
            "tree": np.full_like(node, tree_id),
            "node": node,
            "left": left,
            "right": left + is_split,
            "slot": (slot[keep_mask] * is_split).astype(np.int32),
            "threshold": np.where(is_split, threshold[keep_mask], 0),
            "gain": gain[keep_mask] * is_split,
            "weights": pa.ListArray.from_arrays(offsets, weights.ravel().astype(float)),
        }
    )
