"""Read raw CSV files into a DataFrame of numbered lines."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.frames import aggregate, join_lookup
from gatelag.sources import storage, workspace
from gatelag.sources.tables import write_table


def read_lines(spark: SparkSession, location: str) -> DataFrame:
    """Read a file, directory or glob as `file_name`, `line_no` (1-based) and `line_text`."""
    storage.require_exists(spark, location)
    scanned_df = with_blocks(spark.read.text(location))
    return number_lines(scanned_df, workspace.create_unique_location(spark, "lines"))


def with_blocks(text_df: DataFrame) -> DataFrame:
    """Return each `line_text` of a batch or streaming text scan with its source file `block`."""
    return text_df.selectExpr(
        "struct(_metadata.file_path AS file, _metadata.file_block_start AS start) AS block",
        "value AS line_text",
    )


def number_lines(scanned_df: DataFrame, staging_dir: str) -> DataFrame:
    """Assign per-file line numbers to the output of `with_blocks`, staging it in `staging_dir`.

    Large files are read as parallel blocks. Lines are numbered within each block and then offset by
    the line count of the preceding blocks, so no file is sorted or moved to a single partition.
    """
    lines_df = write_table(
        scanned_df.selectExpr("*", "monotonically_increasing_id() AS place"),
        staging_dir,
    )
    blocks_df = aggregate(lines_df, ["block"], size="count(*)", last="max(place)")
    running_total = "sum(size) OVER (PARTITION BY block.file ORDER BY block.start)"
    offsets_df = blocks_df.selectExpr("block", f"{running_total} - last AS shift")
    return join_lookup(lines_df, offsets_df, "block").selectExpr(
        "block.file AS file_name", "place + shift AS line_no", "line_text"
    )
