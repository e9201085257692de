"""Shard documents with a k-d tree over their metadata (Bentley, 1975), using only Spark SQL.

A node covering n shards is split along its widest dimension at the byte-weighted median (for odd n,
at the quantile corresponding to n // 2 shards). Shards are roughly equal in size and each covers a
small bounding box of the metadata, so readers filtering by language or source can skip most shards.

All medians of a tree level are computed together by iterative histogram refinement. These passes
read narrow rows and shuffle only counts.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col
from pyspark.sql.types import (
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from gatelag.functions.sql import column
from gatelag.llm.documents import (
    TEXT_BYTES,
    join_decisions,
    row_key,
    with_occurrence_number,
)
from gatelag.llm.shuffles import array_literal, with_group_aggregates
from gatelag.operators.frames import aggregate, with_columns
from gatelag.operators.ranking import number_rows
from gatelag.sources.tables import write_table
from gatelag.sources.workspace import checkpoint

# Per-record storage overhead in a shard, excluding the text.
RECORD_BYTES = 16

# A position along a dimension packs a coordinate followed by two tiebreakers: the text hash, then
# bits that distinguish duplicates of a text whose group may be split.
_COORDINATE_BITS = 16
_TEXT_BITS = 26
_COPY_BITS = 20
_NO_SPLIT = 1 << (_COORDINATE_BITS + _TEXT_BITS + _COPY_BITS)

# As fractions of shard size: the largest duplicate group never split, and the split tolerance.
_WHOLE_GROUP_SHARE, _CUT_PRECISION = 0.01, 0.001
_BINS_PER_PASS = 1 << 14
_FEWEST_BINS_PER_NODE = 16

_ROW_ID_COLUMNS = ("row_key", "occurrence")
_ROW_HASH = f"xxhash64({', '.join(_ROW_ID_COLUMNS)})"


@dataclass(frozen=True)
class ShardSettings:
    """Sharding settings. If `shards` is None, the shard count is derived from `target_bytes`.

    Numeric `dimensions` use a logarithmic scale, while dates and timestamps use a linear scale.
    All other types are treated as categorical.
    """

    shards: int | None = None
    target_bytes: int = 1 << 30
    dimensions: Sequence[str] = ("lang", "source", "n_chars")

    def __post_init__(self) -> None:
        if (
            not self.dimensions
            or (self.target_bytes if self.shards is None else self.shards) < 1
        ):
            raise ValueError(
                "Sharding needs a dimension, and a positive count or size of shards"
            )


@dataclass
class _Node:
    """A k-d tree node covering `shards`. Positions above `cut` go to node `first_child + 1`."""

    shards: range
    first_child: int
    axis: int = 0
    cut: int = _NO_SPLIT


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split point `wanted` bytes into the position range [`low`, `high`]."""

    low: int
    high: int
    wanted: float


def assign_shards(
    documents: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign each document a zero-based `shard` and `slot`, with slots consecutive in id order.

    Also returns `doc_id`, `size` (the text's UTF-8 bytes plus `RECORD_BYTES`), `text_crc32`,
    `row_key` and `occurrence`. Identical texts map to one point in the tree and share a shard. Only
    duplicate groups larger than 1% of a shard may be split, when needed to balance shard sizes.

    Null text is treated as empty. A null category is a separate category; null and NaN numbers sort
    lowest. Duplicate rows and null ids each get a slot, with null ids first. Small inputs may leave
    some shards empty, and empty input returns no rows. Other columns are not read.
    """
    axes = [f"axis_{i}" for i in range(len(settings.dimensions))]
    fields = documents.selectExpr(*map(column, settings.dimensions)).schema
    rows = with_occurrence_number(
        documents.selectExpr(
            _row_key(settings),
            f"length({TEXT_BYTES}) + {RECORD_BYTES}L AS size",
            f"crc32({TEXT_BYTES}) AS text_crc32",
            f"xxhash64({TEXT_BYTES}) AS text_hash",
            *(
                f"{_coordinate_expr(column(field.name), field.dataType)} AS {axis}"
                for field, axis in zip(fields, axes, strict=True)
            ),
        )
    )
    extents = {axis: f"array(min({axis}), max({axis}))" for axis in axes}
    stats = aggregate(rows, total="coalesce(sum(size), 1)", **extents).first()
    num_shards = settings.shards or math.ceil(stats.total / settings.target_bytes)
    shard_bytes = stats.total / num_shards

    axis_aggs = {f"group_{axis}": ("min", axis) for axis in axes}
    grouped = with_group_aggregates(
        rows, "text_hash", _ROW_HASH, group_size=("sum", "size"), **axis_aggs
    )
    tiebreaker = _tiebreaker_expr(f"group_size > {shard_bytes * _WHOLE_GROUP_SHARE}D")
    positions = ", ".join(
        f"{_scaled(f'group_{axis}', *stats[axis])} | {tiebreaker}" for axis in axes
    )
    points = checkpoint(
        grouped.selectExpr(
            *_ROW_ID_COLUMNS, "size", "text_crc32", f"array({positions}) AS positions"
        )
    )

    nodes = _build_tree(points, len(axes), num_shards, shard_bytes * _CUT_PRECISION)
    shard_expr = f"{array_literal((node.shards[0] for node in nodes), 'int')}[node]"
    assignments = _with_node(points, nodes).selectExpr(
        "row_key.doc_id",
        "size",
        "text_crc32",
        f"{shard_expr} AS shard",
        *_ROW_ID_COLUMNS,
    )
    return with_columns(
        number_rows(assignments, ["shard"], _ROW_ID_COLUMNS, "slot"), slot="slot - 1"
    )


def shard_documents(
    documents: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Add `shard` and `slot` from `assign_shards`, overwriting any columns with those names."""
    assignments = assign_shards(documents, settings)
    joined = join_decisions(
        documents, _row_key(settings), assignments, "struct(shard, slot)"
    )
    document = col("document")
    for name in ("shard", "slot"):
        document = document.withField(name, col(f"decision.{name}"))
    return joined.select(document.alias("document")).select("document.*")


def write_shards(sharded: DataFrame, location: str) -> DataFrame:
    """Write the output of `shard_documents` as Parquet, partitioned by shard and sorted by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    return write_table(ordered, location, partition="shard")


def _build_tree(
    points: DataFrame, num_dimensions: int, num_shards: int, tolerance_bytes: float
) -> list[_Node]:
    """Build the k-d tree level by level until every leaf covers one shard or is empty."""
    nodes = [_Node(range(num_shards), first_child=0)]
    axis_exprs = [f"positions[{axis}]" for axis in range(num_dimensions)]
    bounds_aggs = {
        func: f"array({', '.join(f'{func}({expr})' for expr in axis_exprs)})"
        for func in ("min", "max")
    }
    for _ in range((num_shards - 1).bit_length()):
        node_stats = aggregate(
            _with_node(points, nodes), ["node"], total="sum(size)", **bounds_aggs
        ).collect()
        searches = {}
        for node_id, total_bytes, lows, highs in sorted(node_stats):
            node = nodes[node_id]
            node_shard_count = len(nodes[node_id].shards)
            if node_shard_count > 1:
                widths = [high - low for low, high in zip(lows, highs, strict=True)]
                node.axis = widths.index(max(widths))
                left_bytes = total_bytes * (node_shard_count // 2) / node_shard_count
                searches[node_id] = _SplitSearch(
                    lows[node.axis], highs[node.axis], left_bytes
                )
        for node_id, split_point in sorted(
            _find_split_points(points, nodes, searches, tolerance_bytes).items()
        ):
            node = nodes[node_id]
            middle = len(nodes[node_id].shards) // 2
            node.cut, node.first_child = split_point, len(nodes)
            for child_shards in (node.shards[:middle], node.shards[middle:]):
                nodes.append(_Node(child_shards, first_child=len(nodes)))
    return nodes


def _find_split_points(
    points: DataFrame,
    nodes: list[_Node],
    searches: dict[int, _SplitSearch],
    tolerance_bytes: float,
) -> dict[int, int]:
    """Find split points by refining each median bin until it is one point or within tolerance."""
    split_points = {}
    while searches:
        histograms = _compute_histograms(points, nodes, searches)
        pending = searches
        searches = {}
        for node_id, search in pending.items():
            remaining_bytes = search.wanted
            for bin_stats in histograms[node_id]:
                if remaining_bytes <= bin_stats.total:
                    break
                remaining_bytes -= bin_stats.total
            if bin_stats.low < bin_stats.high and bin_stats.total > tolerance_bytes:
                searches[node_id] = _SplitSearch(
                    bin_stats.low, bin_stats.high, remaining_bytes
                )
            else:
                split_points[node_id] = (
                    bin_stats.high
                    if remaining_bytes >= bin_stats.total / 2
                    else bin_stats.low - 1
                )
    return split_points


def _compute_histograms(
    points: DataFrame, nodes: list[_Node], searches: dict[int, _SplitSearch]
) -> dict[int, list[Row]]:
    """Return the total bytes and bounds of every non-empty bin in each node's search range."""
    num_bins = max(_FEWEST_BINS_PER_NODE, _BINS_PER_PASS // len(searches))
    ranges = [
        searches.get(node_id, _SplitSearch(0, -1, 0)) for node_id in range(len(nodes))
    ]
    split_axes = array_literal((node.axis for node in nodes), "int")
    node_points = _with_node(points, nodes).selectExpr(
        "node",
        "size",
        f"positions[{split_axes}[node]] AS position",
        f"{array_literal(search.low for search in ranges)}[node] AS start",
        f"{array_literal(search.high for search in ranges)}[node] AS stop",
    )
    bin_width = (
        f"((stop - start) div {array_literal([num_bins] * len(nodes))}[node] + 1)"
    )
    in_range = "position >= start AND position <= stop"
    binned = with_columns(
        node_points, bin=f"if({in_range}, (position - start) div {bin_width}, -1)"
    )
    histogram_df = aggregate(
        binned,
        ["node", "bin"],
        total="sum(size)",
        low="min(position)",
        high="max(position)",
    )
    histograms = defaultdict(list)
    for bin_stats in sorted(histogram_df.collect()):
        if bin_stats.bin >= 0:
            histograms[bin_stats.node].append(bin_stats)
    return histograms


def _with_node(points: DataFrame, nodes: list[_Node]) -> DataFrame:
    """Add each point's leaf index as `node`. A leaf's `first_child` points to itself."""
    first_children = array_literal((node.first_child for node in nodes), "int")
    split_axes = array_literal((node.axis for node in nodes), "int")
    split_points = array_literal(node.cut for node in nodes)
    levels = f"array_repeat(0, {(len(nodes[0].shards) - 1).bit_length()})"
    descend_expr = f"(at, level) -> {first_children}[at] + int(positions[{split_axes}[at]] > {split_points}[at])"
    return with_columns(points, node=f"aggregate({levels}, 0, {descend_expr})")


def _coordinate_expr(name: str, data_type: DataType) -> str:
    if isinstance(data_type, NumericType):
        clamped = f"least(greatest(double({name}), -1e100D), 1e100D)"
        return f"if({name} IS NULL OR isnan({name}), NULL, sign({name}) * log1p(abs({clamped})))"
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return f"double(timestamp({name}))"
    return f"double(xxhash64({name}))"


def _scaled(axis: str, low: float | None, high: float | None) -> str:
    """Return SQL that min-max scales a coordinate into the high bits of a position."""
    if low == high:
        return "0L"
    scaled_expr = (
        f"({axis} - ({low!r}D)) / {high - low!r}D * {(1 << _COORDINATE_BITS) - 1}"
    )
    return f"shiftleft(coalesce(bigint({scaled_expr}), 0L), {_TEXT_BITS + _COPY_BITS})"


def _tiebreaker_expr(splittable_expr: str) -> str:
    text_bits = (
        f"shiftleft(shiftrightunsigned(text_hash, {64 - _TEXT_BITS}), {_COPY_BITS})"
    )
    return f"{text_bits} | pmod(if({splittable_expr}, {_ROW_HASH}, text_hash), {1 << _COPY_BITS})"


def _row_key(settings: ShardSettings) -> str:
    return row_key(*map(column, settings.dimensions))
