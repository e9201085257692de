"""Idempotent incremental loads into cleaned tables."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.sql import is_in
from gatelag.functions.values import parse_date
from gatelag.operators.cleaning import clean
from gatelag.operators.frames import require_columns, repartition_if_small, with_columns
from gatelag.operators.network import FLIGHT_KEY, HAS_FLIGHT_KEY, get_latest_versions
from gatelag.operators.outliers import fit_bounds
from gatelag.session import default_settings, run_concurrently
from gatelag.sources import storage
from gatelag.sources.tables import append_rows, filter_new_rows, upsert, write_table

# Table readers skip files whose names start with an underscore.
_BOUNDS_FILE = "_bounds.json"

_MONTH_COLUMN = "flight_month"
# Keep partitions small: write tasks sort rows by month, which takes ten times their on-disk size.
_SMALL_PARTITION_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "1m",
}


def write_base(records: DataFrame, table: str) -> None:
    """Write the initial load of a cleaned table, and store its fitted outlier bounds with it."""
    require_columns(records, ["record_id"])
    bounds = fit_bounds(records)
    write_table(
        with_columns(clean(repartition_if_small(records), bounds), appended="false"),
        table,
    )
    storage.write_json(records.sparkSession, storage.join(table, _BOUNDS_FILE), bounds)


def append_load(records: DataFrame, table: str) -> DataFrame:
    """Clean new records using the table's stored bounds, append them, and return the table."""
    require_columns(records, ["record_id"])
    spark = records.sparkSession
    bounds = storage.read_json(spark, storage.join(table, _BOUNDS_FILE))
    if bounds is None:
        raise FileNotFoundError(f"The base table or its bounds are missing: {table}")
    new_records = clean(
        repartition_if_small(filter_new_rows(records, table, "record_id")), bounds
    )
    append_rows(with_columns(new_records, appended="true"), table)
    return spark.read.parquet(table)


def merge_load(records: DataFrame, folder: str) -> DataFrame:
    """Upsert raw records into the table holding the latest row per flight, and return that table.

    Valid records are first added to the append-only log `records`; those without a complete flight
    key stay in its `status=quarantined` partition. Only the flights in this load are then looked up
    in the log, and only their month partitions of `current` are rewritten. Loads can therefore
    arrive in any order, and rerunning an interrupted load completes it.
    """
    require_columns(records, ["record_id", "loaded_at"])
    spark = records.sparkSession
    log_path = storage.join(folder, "records")
    current_path = storage.join(folder, "current")
    entries = with_columns(
        clean(repartition_if_small(filter_new_rows(records, log_path, "record_id"))),
        status=f"if({HAS_FLIGHT_KEY}, 'merged', 'quarantined')",
        flight_month=f"if({HAS_FLIGHT_KEY}, trunc(fl_date, 'month'), NULL)",
    )
    month_filter, _ = run_concurrently(
        spark,
        lambda: _build_month_partition_filter(records),
        lambda: append_rows(
            entries.hint("rebalance", _MONTH_COLUMN), log_path, "status", _MONTH_COLUMN
        ),
    )

    log_df = (
        spark.read.schema(entries.schema)
        .parquet(log_path)
        .filter(month_filter)
        .drop("status")
    )
    changes = get_latest_versions(log_df, records, _MONTH_COLUMN)
    with default_settings(spark, _SMALL_PARTITION_CONFIG):
        upsert(
            changes,
            current_path,
            FLIGHT_KEY,
            _MONTH_COLUMN,
            storage.join(folder, "staging"),
            grouped=True,
        )
    return spark.read.schema(changes.schema).parquet(current_path)


def read_quarantined_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the valid records that `merge_load` quarantined for an incomplete flight key."""
    log_df = spark.read.parquet(storage.join(folder, "records"))
    return log_df.filter("status = 'quarantined'").drop("status", _MONTH_COLUMN)


def _build_month_partition_filter(records: DataFrame) -> str:
    """Build a partition filter for the flight months in a load.

    Collecting them to the driver is safe, since valid dates span fewer than 120,000 months.
    """
    days = records.selectExpr("string(fl_date) AS day").distinct()
    months = (
        days.selectExpr(f"trunc({parse_date('day')}, 'month')").distinct().collect()
    )
    return is_in(_MONTH_COLUMN, [month for (month,) in months] or [None])
