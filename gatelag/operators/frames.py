"""General DataFrame helpers shared by the other operators."""

import uuid
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gatelag.functions.sql import column
from gatelag.schema import ID_COLUMNS
from gatelag.sources.workspace import checkpoint

# Narrow lookup tables with up to this many rows are broadcast.
BROADCAST_ROWS = 1_000_000
# Salt buckets per join key when the lookup table is too large to broadcast.
JOIN_SALT_BUCKETS = 64

# Spark does not create file splits smaller than its file open cost, 4 MiB by default.
_MIN_FILE_SPLIT_BYTES = 4 << 20
_MIN_TASK_BYTES = 128 << 10
_ROW_ID_COLUMNS = (*ID_COLUMNS, "run_id", "file_name", "line_no")


def with_columns(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add or replace columns in one projection. Expressions resolve against the input columns."""
    if not expressions:
        return df
    return df.withColumns({name: F.expr(expr) for name, expr in expressions.items()})


def aggregate(
    df: DataFrame, keys: Sequence[str] = (), /, **expressions: str
) -> DataFrame:
    """Compute the named aggregates per key. Without keys, return one row even for empty input."""
    agg_columns = [
        F.expr(f"{expr} AS {column(name)}") for name, expr in expressions.items()
    ]
    return df.groupBy(*keys).agg(*agg_columns)


def value_counts(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Count occurrences of each value, including null, in several columns of compatible types.

    Returns the keys, `column_name`, `value` and `weight`. Partial aggregation runs before the
    shuffle, so even a heavily skewed value produces only one row per task.
    """
    unpivoted_df = df.unpivot(list(keys), list(columns), "column_name", "value")
    return aggregate(unpivoted_df, [*keys, "column_name", "value"], weight="count(*)")


def require_columns(df: DataFrame, names: Iterable[str]) -> None:
    """Raise a ValueError listing all missing columns, if there are any."""
    missing = [name for name in dict.fromkeys(names) if name not in df.columns]
    if missing:
        raise ValueError(f"The input lacks these columns: {', '.join(missing)}")


def block_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent filter pushdown past this point while still allowing column pruning.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference to its column. After parsing or model scoring, that repeats the expensive step many
    times per row. An observed row count must see all rows, so no filter is pushed past it.
    """
    return df.observe(f"fence_{uuid.uuid4().hex}", F.expr("count(*) AS row_count"))


def estimated_bytes(df: DataFrame) -> int:
    """Return Spark's file-based size estimate for a batch DataFrame without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def repartition_if_small(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition an input that is too small to use all cores, before expensive per-row work.

    Larger inputs already have enough file splits and are not shuffled. A stream has no size
    estimate, so that of the batch DataFrame `sized_like` is used instead.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(df if sized_like is None else sized_like)
    num_partitions = min(num_cores, size_bytes // _MIN_TASK_BYTES)
    if num_partitions <= 1 + size_bytes // _MIN_FILE_SPLIT_BYTES:
        return df
    # Hash partitioning by ID avoids the sort that a round-robin shuffle needs for safe retries.
    return df.repartition(
        num_partitions, *(name for name in _ROW_ID_COLUMNS if name in df.columns)
    )


def join_lookup(
    rows: DataFrame, lookup_df: DataFrame, key: str, salt_by: str | None = None
) -> DataFrame:
    """Left-join a narrow lookup table with one row per key, whose size is only known at run time.

    The lookup is counted and broadcast if small. Otherwise both sides are shuffled. If the join key
    may be skewed, set `salt_by` to a column that varies within a key.
    """
    lookup_df = checkpoint(lookup_df)
    if lookup_df.count() <= BROADCAST_ROWS:
        return rows.join(broadcast(lookup_df), key, "left")
    if salt_by is None:
        return rows.join(lookup_df, key, "left")
    salted_df = with_columns(rows, _salt=f"pmod(hash({salt_by}), {JOIN_SALT_BUCKETS})")
    replicated_df = with_columns(
        lookup_df, _salt=f"explode(sequence(0, {JOIN_SALT_BUCKETS - 1}))"
    )
    return salted_df.join(replicated_df, [key, "_salt"], "left").drop("_salt")


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small result to the driver. Raise rather than truncate if it exceeds `limit` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit:,} {description}")
    return rows


def create_small_frame(
    spark: SparkSession, records: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from in-memory records, such as a model's coefficients."""
    spark_schema = StructType.fromDDL(schema)
    row_dicts = [
        dict(zip(spark_schema.names, record, strict=True)) for record in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(spark_schema)), spark_schema
    )
