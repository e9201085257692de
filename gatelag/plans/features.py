"""The job that builds the training table."""

import logging
from typing import NamedTuple

from pyspark.sql import SparkSession

from gatelag.operators.features import model_ready
from gatelag.operators.ranking import with_row_ids
from gatelag.sources import storage
from gatelag.sources.flight_tables import read_typed
from gatelag.sources.tables import write_table_with_count

log = logging.getLogger(__name__)


class TableShape(NamedTuple):
    """The row and column counts of a written table."""

    rows: int
    columns: int


def run_feature_build(
    spark: SparkSession,
    source: str,
    target: str,
    file_format: str = "parquet",
    source_format: str = "parquet",
) -> TableShape:
    """Write the model-ready table for the cleaned flights at `source`, and return its shape.

    Flights without ids get row ids derived from their features. CSV output omits the derived ids,
    since they are recomputed deterministically on read.
    """
    table = model_ready(
        read_typed(spark, source, source_format, "table of cleaned flights")
    )
    storage.require_no_overlap(spark, source, target)
    if file_format != "csv":
        table = with_row_ids(table)
    _, row_count = write_table_with_count(table, target, file_format)
    shape = TableShape(row_count, len(table.columns))
    log.info("Wrote %d rows and %d columns to %s", *shape, target)
    return shape
