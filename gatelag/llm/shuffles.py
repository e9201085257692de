"""Shuffle utilities that keep partitions balanced when keys are skewed."""

import json
import pickle
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession

from gatelag.operators.frames import aggregate, with_columns
from gatelag.session import default_settings
from gatelag.sources import storage
from gatelag.sources.workspace import checkpoint, create_unique_location

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
# Caps both the number of hot keys in a join and the number of salts per key.
_MAX_SALTS = 1024


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def materialize(df: DataFrame, name: str, parent_dir: str | None = None) -> DataFrame:
    """Write a large intermediate result to shared storage and clean up its shuffle files.

    For a short-lived result, pass a temporary directory as `parent_dir`.
    """
    spark = df.sparkSession
    location = (
        storage.join(parent_dir, name)
        if parent_dir
        else create_unique_location(spark, name)
    )
    with default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(location, compression="zstd")
    return spark.read.schema(df.schema).parquet(location)


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object, using cloudpickle to include its class definition."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def array_literal(values: Iterable[float], element_type: str = "bigint") -> str:
    """Return SQL for a numeric array. Catalyst folds it to one literal regardless of length."""
    return f"from_json('{json.dumps(list(values))}', 'array<{element_type}>')"


def has_duplicates(rows: DataFrame, key: str) -> bool:
    """Return whether the `key` column contains duplicates, treating nulls as equal."""
    return aggregate(rows, [key], n="count(*)").filter("n > 1").count() > 0


def join_skewed(
    rows: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join skewed `rows` to a lookup table of any size that has one row per join key.

    A first pass estimates which keys may exceed one task's share of the rows. Rows with these hot
    keys are salted by input partition, and the matching lookup rows are replicated for every salt.
    The estimate does not affect the result. Join keys must not be null.
    """
    num_salts = min(get_shuffle_partitions(rows.sparkSession), _MAX_SALTS)
    key_hash = f"xxhash64({', '.join(join_keys)})"
    hot_keys = (
        rows.selectExpr(f"{key_hash} AS key")
        .freqItems(["key"], 1 / num_salts)
        .first()[0]
    )
    is_hot = (
        f"{key_hash} IN ({', '.join(f'{key}L' for key in hot_keys)})"
        if hot_keys
        else "false"
    )
    salted = with_columns(
        rows, _salt=f"if({is_hot}, spark_partition_id() % {num_salts}, 0)"
    )
    replicated = with_columns(
        lookup_df, _salt=f"explode(sequence(0, if({is_hot}, {num_salts - 1}, 0)))"
    )
    return salted.join(replicated, [*join_keys, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame, key: str, salt_by: str, /, **aggs: tuple[str, str]
) -> DataFrame:
    """Add group aggregates to every row, each specified as (`min`, `max` or `sum`, expression).

    Equivalent to a window over `key`, but avoids sending a whole group to one task: groups are
    salted by `salt_by` and only the partial aggregates are combined. The key must not be null, and
    `rows` is read twice.
    """
    num_salts = get_shuffle_partitions(rows.sparkSession)
    salted = with_columns(rows, _salt=f"pmod(xxhash64({salt_by}), {num_salts})")
    partial_aggs = {name: f"{func}({expr})" for name, (func, expr) in aggs.items()}
    final_aggs = {
        name: f"{aggs[name][0]}({name}) OVER (PARTITION BY {key})" for name in aggs
    }
    aggregated = with_columns(
        aggregate(salted, [key, "_salt"], **partial_aggs), **final_aggs
    )
    return salted.join(aggregated, [key, "_salt"]).drop("_salt")


def with_prefix_sums(
    rows: DataFrame, order_by: Sequence[Column | str], /, **exprs: str
) -> DataFrame:
    """Add an exclusive prefix sum for each named expression, ordered by `order_by`.

    Rows are range-partitioned and sorted, and each partition is offset by the total of the earlier
    partitions. The checkpoint pins the range boundaries, which Spark derives from a sample, and the
    order of tied rows.
    """
    sorted_df = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    index_columns = {
        "_range": "spark_partition_id()",
        "_place": "monotonically_increasing_id()",
    }
    indexed = checkpoint(with_columns(sorted_df, **index_columns, **exprs))
    sums = aggregate(indexed, ["_range"], **{name: f"sum({name})" for name in exprs})
    sums_by_partition = {row["_range"]: row for row in sums.collect()}
    num_partitions = max(sums_by_partition, default=0) + 1

    def prefix_sum_expr(name: str) -> str:
        totals = (
            sums_by_partition[i][name] if i in sums_by_partition else 0
            for i in range(num_partitions)
        )
        offsets = array_literal(accumulate(totals, initial=0), dict(sums.dtypes)[name])
        window_spec = "PARTITION BY _range ORDER BY _place ROWS UNBOUNDED PRECEDING"
        return f"{offsets}[_range] + sum({name}) OVER ({window_spec}) - {name}"

    partitioned = indexed.repartitionById(num_partitions, "_range")
    return with_columns(
        partitioned, **{name: prefix_sum_expr(name) for name in exprs}
    ).drop(*index_columns)
