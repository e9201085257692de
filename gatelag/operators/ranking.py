"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import dense_rank

from gatelag.functions.sql import column
from gatelag.operators.frames import aggregate, join_lookup, with_columns
from gatelag.schema import ID_COLUMNS, LINEAGE_COLUMNS
from gatelag.sources.workspace import checkpoint

SortOrder = Sequence[Column | str]


def get_top_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_column`.

    Spark pushes limits of up to 1,000 below the shuffle, which reduces skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(f"{rank_column} <= {limit}")


def get_top_distinct_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    limit: int,
    rank_column: str,
) -> DataFrame:
    """Like `get_top_rows`, but deduplicates rows. Intended for a few large groups.

    The top rows of each input partition are selected first, and only these candidates are shuffled
    and deduplicated. This avoids shuffling the whole table or sending a row's copies to one task.
    """
    local_rank = dense_rank().over(
        Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    )
    tagged_df = with_columns(df, _slice="spark_partition_id()")
    candidates_df = tagged_df.withColumn("_place", local_rank).filter(
        f"_place <= {limit}"
    )
    return get_top_rows(
        candidates_df.drop("_slice", "_place").distinct(),
        keys,
        order_by,
        limit,
        rank_column,
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, rank_column: str
) -> DataFrame:
    """Number the rows of each group from 1 without sorting a whole group in one task.

    Rows are range-partitioned and sorted within partitions. Each row number is then offset by the
    group's row count in the preceding partitions.
    """
    sorted_df = _range_partition(df, keys, order_by)
    stats_df = aggregate(sorted_df, ["_part"], _rows="count(*)", _last="max(_place)")
    running_count = "sum(_rows) OVER (PARTITION BY _part.owner ORDER BY _part.slice)"
    offsets_df = stats_df.selectExpr("_part", f"{running_count} - _last AS _shift")
    numbered_df = with_columns(
        join_lookup(sorted_df, offsets_df, "_part"), **{rank_column: "_place + _shift"}
    )
    return numbered_df.drop("_part", "_place", "_shift")


def with_running_sums(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, columns: Sequence[str]
) -> DataFrame:
    """Add an inclusive running sum (`*_so_far`) and a group total (`*_total`) for each column.

    As in `number_rows`, no task processes more than one range partition of a group.
    """
    sorted_df = _range_partition(df, keys, order_by)
    subtotals_df = aggregate(
        sorted_df, ["_part"], **{name: f"sum({name})" for name in columns}
    )
    partition_by = "PARTITION BY _part.owner"
    group_window = f"OVER ({partition_by} ORDER BY _part.slice)"
    offsets = {
        f"{name}_so_far": f"sum({name}) {group_window} - {name}" for name in columns
    }
    totals = {f"{name}_total": f"sum({name}) OVER ({partition_by})" for name in columns}
    joined_df = join_lookup(
        sorted_df,
        with_columns(subtotals_df, **offsets, **totals).drop(*columns),
        "_part",
    )
    local_window = "OVER (PARTITION BY _part ORDER BY _place)"
    running_sums = {
        f"{name}_so_far": f"{name}_so_far + sum({name}) {local_window}"
        for name in columns
    }
    return with_columns(joined_df, **running_sums).drop("_part", "_place")


def with_row_ids(df: DataFrame) -> DataFrame:
    """Add a deterministic, content-based `record_id` if there is no id column.

    The id is a hash of the row's values and its row number among duplicates, so it does not depend
    on row order, file layout or the cluster.
    """
    columns = sorted(name.lower() for name in df.columns)
    if set(columns) & set(ID_COLUMNS):
        return df
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    hash_inputs = (
        f"{column(c)}, {column(c)} IS NULL" for c in columns if c not in LINEAGE_COLUMNS
    )
    content_hash = f"xxhash64({', '.join(hash_inputs)})"
    hashed_df = with_columns(
        df, _content=content_hash, _copy="monotonically_increasing_id()"
    )
    # Checkpoint so that a retried task cannot send duplicates to different range partitions.
    numbered_df = number_rows(checkpoint(hashed_df), ["_content"], ["_copy"], "_number")
    record_id = "xxhash64(_content, _number) AS record_id"
    return numbered_df.selectExpr(record_id, *map(column, df.columns))


def _range_partition(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Range-partition and sort, adding `_part` (group and partition id) and `_place` (position).

    Spark samples the data to choose range boundaries, so the checkpoint keeps them stable.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    group_key = f"struct({', '.join(keys) or 'true'})"
    partition_key = f"struct({group_key} AS owner, spark_partition_id() AS slice)"
    return checkpoint(
        with_columns(
            sorted_df, _part=partition_key, _place="monotonically_increasing_id()"
        )
    )
