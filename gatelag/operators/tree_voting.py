"""Vectorised random forest inference on batches of rows.

A batch is a `features` matrix of shape (unencoded features, rows). No one-hot vector is built: a
category is stored as its vocabulary index, and a split on its one-hot slot checks for that index.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, sort_array

from gatelag.operators.tree_growing import Batches, from_bundle, to_bundle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The split thresholds for each feature slot, and each tree's node count and serialised arrays.
PackedForest = tuple[
    dict[int, list[float]], list[tuple[int, bytes, bytes, bytes, bytes]]
]
# The categories of each feature. Numeric features come first and have None.
Vocabularies = Sequence[Sequence[str] | None]

PACKED_SCHEMA = (
    "tree int, size long, slot binary, rank binary, children binary, shares binary"
)
_COMPRESSED_SCHEMA = "tree long, size long, parts array<binary>, lengths array<long>"
_PACKED_FIELDS = ("slot", "rank", "children", "shares")
_PACKED_DTYPES = (np.int32, np.int32, np.int32, np.float64)
# The number of traversal steps between checks for rows that have reached a leaf, and the fraction
# of such rows needed before they are filtered out. Filtering costs about as much as one step.
_STEPS_AT_ONCE, _SHARE_TO_SET_ASIDE = 3, 0.25
# Clipping an index is cheaper than a bounds check.
_take_clipped = partial(np.ndarray.take, mode="clip")


def collect_thresholds(splits: DataFrame) -> dict[int, list[float]]:
    """Return the sorted distinct `threshold` values for each `slot`."""
    return dict(
        splits.groupBy("slot").agg(sort_array(collect_set("threshold"))).collect()
    )


def pack_trees(nodes: DataFrame, thresholds: dict[int, list[float]]) -> DataFrame:
    """Pack each tree into one row of splits, threshold ranks and leaf class probabilities."""

    def serialise_by_tree(batches: Batches) -> Batches:
        """Serialise each batch's nodes into one row per tree before the shuffle."""
        for batch in filter(len, batches):
            ordered = batch.sort_by("tree")
            tree_ids, sizes = np.unique(ordered["tree"], return_counts=True)
            slices = map(ordered.slice, np.cumsum(sizes) - sizes, sizes)
            yield pa.record_batch(
                {"tree": tree_ids, "nodes": list(map(to_bundle, slices))}
            )

    def pack(group: pa.Table) -> pa.Table:
        tree = pa.Table.from_batches(map(from_bundle, group["nodes"]))
        return _pack_tree(tree.sort_by("node"), thresholds)

    serialised = nodes.drop("gain").mapInArrow(
        serialise_by_tree, "tree int, nodes binary"
    )
    return serialised.groupBy("tree").applyInArrow(pack, PACKED_SCHEMA)


def pack_whole_trees(trees: DataFrame, thresholds: dict[int, list[float]]) -> DataFrame:
    """Like `pack_trees`, but for the output of `grow_trees`, which needs no shuffle."""

    def pack(batches: Batches) -> Batches:
        for batch in batches:
            for nodes in map(from_bundle, batch["nodes"]):
                yield from _pack_tree(pa.table(nodes), thresholds).to_batches()

    return trees.select("nodes").mapInArrow(pack, PACKED_SCHEMA)


def broadcast_forest(
    packed: DataFrame, thresholds: dict[int, list[float]]
) -> Broadcast:
    """Broadcast a `PackedForest`, keeping its trees compressed until the workers load it."""

    def compress(batches: Batches) -> Batches:
        for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
            buffers = [row[name][0].as_py() for name in _PACKED_FIELDS]
            yield pa.record_batch(
                {
                    "tree": row["tree"].to_pylist(),
                    "size": row["size"].to_pylist(),
                    "parts": [
                        [
                            pa.compress(buffer, "zstd", asbytes=True)
                            for buffer in buffers
                        ]
                    ],
                    "lengths": [list(map(len, buffers))],
                }
            )

    rows = sorted(packed.mapInArrow(compress, _COMPRESSED_SCHEMA).collect())
    trees = [(row.size, *map(_CompressedBytes, row.parts, row.lengths)) for row in rows]
    return packed.sparkSession.sparkContext.broadcast((thresholds, trees))


def build_input_matrix(
    columns: Sequence[pa.Array], vocabularies: Vocabularies
) -> np.ndarray:
    """Build the feature matrix from the values of an encoder's `inputs`."""
    features = np.empty((len(columns), len(columns[0])))
    for i, (column, vocab) in enumerate(zip(columns, vocabularies, strict=True)):
        if vocab is not None:
            column = pc.index_in(column, pa.array(vocab, column.type)).fill_null(-1)
        features[i] = column
    return features


def predict_probabilities(
    forest: PackedForest,
    vocabularies: Vocabularies,
    features: np.ndarray,
    permuted: np.ndarray | None = None,
) -> np.ndarray:
    """Return each row's class probabilities, averaged over the trees.

    If `permuted` is given, return one such matrix per feature, computed with that feature's values
    taken from `permuted`.
    """
    num_numeric = vocabularies.count(None)
    num_rows = features.shape[1]
    widths = [1 if vocab is None else len(vocab) for vocab in vocabularies]
    offsets = np.repeat(np.arange(len(widths)), widths) * num_rows
    vocab_index = np.concatenate([np.arange(width) for width in widths])
    thresholds, packed_trees = forest
    # The spacing between category codes, which exceeds the gap between any two numeric codes.
    span = max(map(len, thresholds.values()), default=0) + 1
    dtype = np.min_scalar_type((max(widths) + 2) * span)

    def encode(values: np.ndarray) -> np.ndarray:
        ranks = [
            np.searchsorted(thresholds.get(i, []), values[i])
            for i in range(num_numeric)
        ]
        return np.vstack([*ranks, (values[num_numeric:] + 1) * span]).astype(dtype)

    codes = (
        encode(features)
        if permuted is None
        else np.stack([encode(features), encode(permuted)])
    )
    votes = 0
    for size, *buffers in packed_trees:
        slot, rank, children, leaf_probs = map(np.frombuffer, buffers, _PACKED_DTYPES)
        low = np.where(
            slot < num_numeric, rank + 1, (vocab_index[slot] + 1) * span
        ).astype(dtype)
        tree = _Tree(offsets[slot], low, dtype.type(span), children, size)
        leaves = tree.leaves(codes) if permuted is None else tree.swapped_leaves(codes)
        votes += _take_clipped(leaf_probs.reshape(size - len(slot), -1), leaves, axis=0)
    return votes / votes.sum(axis=-1, keepdims=True)


def to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(0, matrix.size + 1, matrix.shape[1], dtype=np.int32)
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _pack_tree(tree: pa.Table, thresholds: dict[int, list[float]]) -> pa.Table:
    """Pack all nodes of one tree into a `PACKED_SCHEMA` row. They must be sorted by node id."""
    node, left, right, slot, threshold = (
        tree[name].to_numpy() for name in ("node", "left", "right", "slot", "threshold")
    )
    is_split = left != node
    new_ids = (
        np.where(is_split, np.cumsum(is_split), is_split.sum() + np.cumsum(~is_split))
        - 1
    )
    weights = (
        pc.list_flatten(tree["weights"]).to_numpy().reshape(len(tree), -1)[~is_split]
    )
    rank = np.zeros_like(slot)
    for slot_id in (
        slot_id for slot_id, values in thresholds.items() if len(values) > 1
    ):
        rank[slot == slot_id] = np.searchsorted(
            thresholds[slot_id], threshold[slot == slot_id]
        )
    arrays = {
        "slot": slot[is_split],
        "rank": rank[is_split],
        "children": new_ids[np.column_stack([left, right])[is_split]].astype(np.int32),
        "shares": weights
        / weights.sum(axis=1, keepdims=True).clip(min=np.finfo(float).tiny),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"tree": tree["tree"][:1], "size": [len(tree)], **packed})


@dataclass(frozen=True)
class _CompressedBytes:
    """Compressed data that is decompressed to `length` bytes when unpickled, once per worker."""

    content: bytes
    length: int

    def __reduce__(self) -> tuple:
        return partial(pa.decompress, codec="zstd", asbytes=True), (
            self.content,
            self.length,
        )


class _Tree:
    """A decision tree in which a row goes right if its feature code is in `[low, low + span)`.

    Codes are unsigned, so one comparison checks both bounds. Leaves are numbered after the splits,
    and both children of a leaf point back to it.
    """

    def __init__(
        self,
        offsets: np.ndarray,
        low: np.ndarray,
        span: int,
        children: np.ndarray,
        size: int,
    ) -> None:
        self.splits = len(low)
        self.first_cell = offsets
        self.low = low
        self.span = span
        self.children = np.append(children, np.repeat(np.arange(len(low), size), 2))

    def leaves(self, codes: np.ndarray) -> np.ndarray:
        rows = np.arange(codes.shape[1])
        return self._descend(np.zeros_like(rows), rows, codes)

    def swapped_leaves(self, stacked_codes: np.ndarray) -> np.ndarray:
        """Return each row's leaf per swapped feature, given the original and permuted codes.

        A swapped row follows its original path up to the first split where the permuted value takes
        the other branch, so only the rest of the path is traversed again.
        """
        original, permuted = stacked_codes
        rows = np.arange(original.shape[1])
        same_path = np.ones(original.size, bool)
        node = np.zeros_like(rows)
        swaps = [rows[:0]]
        start_nodes = [rows[:0]]
        while (is_active := node < self.splits).any():
            flat_idx = _take_clipped(self.first_cell, node)
            low = _take_clipped(self.low, node)
            flat_idx += rows
            goes_right = _take_clipped(original, flat_idx) - low < self.span
            diverges = goes_right != (
                _take_clipped(permuted, flat_idx) - low < self.span
            )
            indices = np.flatnonzero(
                diverges & is_active & _take_clipped(same_path, flat_idx)
            )
            branch = 2 * node + goes_right
            swaps.append(_take_clipped(flat_idx, indices))
            start_nodes.append(
                _take_clipped(self.children, _take_clipped(branch, indices) ^ 1)
            )
            same_path[swaps[-1]] = False
            node = _take_clipped(self.children, branch)
        swapped = np.concatenate(swaps)
        leaves = np.tile(node - self.splits, len(original))
        row_idx = swapped - swapped // len(rows) * len(rows)
        leaves[swapped] = self._descend(
            np.concatenate(start_nodes), row_idx, stacked_codes, swapped
        )
        return leaves.reshape(original.shape)

    def _descend(
        self,
        node: np.ndarray,
        rows: np.ndarray,
        codes: np.ndarray,
        swapped: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return the leaf that each row reaches from its start node.

        The flat indices in `swapped` are read from the second (permuted) half of `codes`.
        """
        end_nodes, indices = node.copy(), np.arange(len(node))
        while num_active := np.count_nonzero(is_active := node < self.splits):
            if num_active <= (1 - _SHARE_TO_SET_ASIDE) * len(node):
                end_nodes[indices], active_idx = node, np.flatnonzero(is_active)
                indices, node, rows = (
                    _take_clipped(x, active_idx) for x in (indices, node, rows)
                )
                swapped = (
                    None if swapped is None else _take_clipped(swapped, active_idx)
                )
            for _ in range(_STEPS_AT_ONCE):
                flat_idx = _take_clipped(self.first_cell, node)
                flat_idx += rows
                if swapped is not None:
                    flat_idx[np.flatnonzero(flat_idx == swapped)] += codes.size // 2
                goes_right = (
                    _take_clipped(codes, flat_idx) - _take_clipped(self.low, node)
                    < self.span
                )
                node += node
                node += goes_right
                node = _take_clipped(self.children, node)
        end_nodes[indices] = node
        return end_nodes - self.splits
