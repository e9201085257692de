"""Reads, overwrites, idempotent appends and upserts for Parquet and CSV tables."""

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from gatelag.functions.sql import column
from gatelag.operators.sieve import Sieve, hash_keys
from gatelag.sources import storage

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}

# Expected entries in a table directory: data files, partitions and metadata that readers skip.
_TABLE_ENTRY_GLOB = "{part-*,*=*,_*,.*.crc,.spark-staging-*}"

# An upsert compacts the partitions it rewrites once any of them has more small files than this.
_MOST_SMALL_FILES = 16
_SMALL_FILE_BYTES = 4 << 20


def read_table(spark: SparkSession, location: str, what: str = "input") -> DataFrame:
    """Read a Parquet table. `what` describes the table in the error raised if it is missing."""
    storage.require_exists(spark, location, what)
    return spark.read.parquet(location)


def read_optional_table(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with `schema` if it does not exist."""
    if storage.exists(spark, location):
        return spark.read.parquet(location)
    return spark.createDataFrame([], schema)


def read_csv_table(
    spark: SparkSession, location: str, schema: StructType | str
) -> DataFrame:
    """Read a CSV table written by `write_table`, distinguishing empty strings from nulls."""
    # An unquoted empty field is always null. A custom nullValue preserves "" as an empty string.
    reader = spark.read.options(**_CSV_OPTIONS, nullValue="\0", multiLine=True)
    return reader.schema(schema).csv(location)


def is_complete(spark: SparkSession, location: str) -> bool:
    """Return whether the table has a `_SUCCESS` marker from a completed write."""
    return storage.exists(spark, storage.join(location, "_SUCCESS"))


def write_table(
    df: DataFrame,
    location: str,
    file_format: str = "parquet",
    partition: str | None = None,
) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back. Reruns do not duplicate rows.

    Raises an error if `location` contains anything other than previous table output.
    """
    spark = df.sparkSession
    storage.require_replaceable(spark, location, _TABLE_ENTRY_GLOB)
    options = _CSV_OPTIONS if file_format == "csv" else {}
    df.write.save(location, file_format, "overwrite", partition, **options)
    if file_format == "csv":
        stored_df = read_csv_table(spark, location, df.schema)
    else:
        stored_df = spark.read.load(location, file_format, df.schema)
    return stored_df.select(*map(column, df.columns)) if partition else stored_df


def write_table_with_count(
    df: DataFrame, location: str, file_format: str = "parquet"
) -> tuple[DataFrame, int]:
    """Like `write_table`, but also return the row count observed during the write."""
    observation = Observation()
    observed_df = df.observe(observation, expr("count(*) AS row_count"))
    return write_table(observed_df, location, file_format), observation.get["row_count"]


def filter_new_rows(rows: DataFrame, location: str, id_column: str) -> DataFrame:
    """Return the rows whose numeric ID is not in the table, so that appends are idempotent.

    Only stored IDs within the incoming ID range are read; Parquet statistics skip the rest. The
    anti-join is omitted when no stored IDs fall in that range.
    """
    spark = rows.sparkSession
    if not storage.exists(spark, location):
        return rows
    ids_df = rows.select(id_column)
    min_id, max_id = ids_df.agg(F.min(id_column), F.max(id_column)).first()
    stored_ids_df = spark.read.schema(ids_df.schema).parquet(location).select(id_column)
    in_range_df = stored_ids_df.filter(col(id_column).between(min_id, max_id))
    return (
        rows
        if in_range_df.count() == 0
        else rows.join(in_range_df, id_column, "left_anti")
    )


def append_rows(df: DataFrame, location: str, *partition_columns: str) -> None:
    """Append rows to a Parquet table.

    Hadoop commits all completed task files with the job's attempt ID, including any left by a
    killed job. A random attempt ID ensures that this write commits only its own files.
    """
    attempt_id = secrets.randbits(31)
    writer = df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
    writer.parquet(location, partitionBy=list(partition_columns) or None)


def replace_partitions(df: DataFrame, location: str, partition: str) -> None:
    """Overwrite the partitions present in `df`, leaving all others unchanged."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition).parquet(location)


def upsert(
    changes_df: DataFrame,
    location: str,
    keys: Sequence[str],
    partition: str,
    staging_dir: str,
    grouped: bool = False,
) -> None:
    """Upsert rows by key, rewriting only the affected partitions.

    The new partition contents are first written to `staging_dir`. If the commit is interrupted, the
    next upsert completes it before reading the table. `changes_df` is evaluated exactly once, as
    stateful streaming requires.

    If the changes are already `grouped` by partition, only keys and the stored rows that may be
    replaced are shuffled, until a partition has enough small files to need compaction.
    """
    spark = changes_df.sparkSession
    reader = spark.read.schema(changes_df.schema)
    changes_path, unchanged_path, marker_path = (
        storage.join(staging_dir, name)
        for name in ("changes", "carried", "receipt.json")
    )

    def commit(rows: DataFrame, compact: bool) -> None:
        output_df = rows.hint("rebalance", partition) if compact else rows
        replace_partitions(output_df, location, partition)
        storage.write_json(spark, marker_path, {})

    if storage.read_json(spark, marker_path):
        commit(reader.parquet(changes_path, unchanged_path), compact=True)
    if not storage.exists(spark, location):
        commit(changes_df, compact=not grouped)
        return
    changes_df = write_table(changes_df, changes_path)
    affected_partitions = [
        value for (value,) in changes_df.select(partition).distinct().collect()
    ]
    stored_df = reader.parquet(location).filter(
        col(partition).isin(affected_partitions)
    )
    if grouped:
        write_table(
            _exclude_replaced_rows(stored_df, changes_df, keys, partition),
            unchanged_path,
        )
    else:
        write_table(stored_df.join(changes_df, list(keys), "left_anti"), unchanged_path)
    storage.write_json(spark, marker_path, {"unpublished": True})
    commit(
        reader.parquet(changes_path, unchanged_path),
        not grouped or _needs_compaction(stored_df, partition),
    )


def _exclude_replaced_rows(
    stored: DataFrame, changes_df: DataFrame, keys: Sequence[str], partition: str
) -> DataFrame:
    """Anti-join on `keys`, keeping rows grouped by partition without shuffling most of them."""
    old_hashes_df, new_hashes_df = (
        df.selectExpr(f"{hash_keys(keys)} AS hash") for df in (stored, changes_df)
    )
    candidates_df, unmatched_df = Sieve.of(
        old_hashes_df.join(new_hashes_df, "hash", "left_semi")
    ).split(stored, keys)
    false_positives_df = candidates_df.join(changes_df, list(keys), "left_anti")
    return unmatched_df.unionByName(false_positives_df.hint("rebalance", partition))


def _needs_compaction(stored: DataFrame, partition: str) -> bool:
    files_df = stored.select(
        partition, "_metadata.file_name", "_metadata.file_size"
    ).distinct()
    counts_df = (
        files_df.filter(f"file_size < {_SMALL_FILE_BYTES}").groupBy(partition).count()
    )
    return not counts_df.filter(f"count > {_MOST_SMALL_FILES}").isEmpty()
