"""Read raw records, cleaned flights and the training table from Parquet or plain CSV."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.csv_fields import split_csv_line
from gatelag.functions.sql import column
from gatelag.functions.text import nullify_na_marker
from gatelag.functions.values import cast_value
from gatelag.operators.cleaning import lowercase_column_names
from gatelag.operators.features import DERIVED_CATEGORIES, DERIVED_FEATURES
from gatelag.operators.frames import with_columns
from gatelag.operators.ranking import with_row_ids
from gatelag.schema import (
    CLASS_THRESHOLDS,
    DATE_COLUMN,
    FLAG_COLUMNS,
    ID_COLUMNS,
    NUMBER_COLUMNS,
    PROBABILITY_COLUMNS,
    SCHEDULE_LENGTHS,
    SCHEDULE_MINUTES,
    build_ddl,
)
from gatelag.sources import storage

_CSV_OPTIONS = {"header": True, "escape": '"', "enforceSchema": False}
_CORRUPT_RECORD_COLUMN = "_uneven_line"

_LINEAGE_TYPES = {
    **dict.fromkeys((*ID_COLUMNS, "line_no"), "bigint"),
    "loaded_at": "timestamp_ntz",
}
# Types of the columns read by jobs downstream of cleaning. All other columns remain strings.
_COLUMN_TYPES = {
    **_LINEAGE_TYPES,
    DATE_COLUMN: "date",
    **dict.fromkeys(
        (*NUMBER_COLUMNS, *SCHEDULE_LENGTHS, *PROBABILITY_COLUMNS), "double"
    ),
    **dict.fromkeys((*FLAG_COLUMNS, *SCHEDULE_MINUTES, *CLASS_THRESHOLDS), "bigint"),
    **dict.fromkeys(("actual_class", "predicted_class"), "bigint"),
    **{name: "bigint" for name in DERIVED_FEATURES if name not in DERIVED_CATEGORIES},
}


def read_records(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read flight records from Parquet, or as strings from CSV files with a common header.

    Short lines are padded with nulls. Extra fields or a mismatched header raise an error; use
    `csv_files.read_lines` for such files.
    """
    storage.require_exists(spark, location, "table of flight records")
    if file_format != "csv":
        return spark.read.load(location, file_format)
    columns = tuple(map(column, spark.read.csv(location, **_CSV_OPTIONS).columns))
    reader = spark.read.schema(build_ddl((*columns, _CORRUPT_RECORD_COLUMN), "string"))
    raw_df = reader.csv(
        location, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, **_CSV_OPTIONS
    )
    has_extra_fields = (
        f"array_size({split_csv_line(_CORRUPT_RECORD_COLUMN)}) > {len(columns)}"
    )
    message = (
        f"concat_ws(' ', 'Too many fields in the line that starts with', {columns[0]})"
    )
    valid_df = raw_df.filter(
        f"if({has_extra_fields}, raise_error({message}), true)"
    ).drop(_CORRUPT_RECORD_COLUMN)
    return _cast_columns(lowercase_column_names(valid_df), _LINEAGE_TYPES)


def read_typed(
    spark: SparkSession, location: str, file_format: str, description: str
) -> DataFrame:
    """Read a table written by an upstream stage and lowercase its column names.

    For CSV, columns are cast to their declared types by name and NA markers become null. Values are
    otherwise unchanged.
    """
    storage.require_exists(spark, location, description)
    if file_format != "csv":
        return lowercase_column_names(spark.read.load(location, file_format))
    raw_df = lowercase_column_names(
        spark.read.csv(location, multiLine=True, **_CSV_OPTIONS)
    )
    normalized_df = with_columns(
        raw_df, **{name: nullify_na_marker(column(name)) for name in raw_df.columns}
    )
    return _cast_columns(normalized_df, _COLUMN_TYPES)


def read_model_ready(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read the training table, adding deterministic row IDs if it has none."""
    return with_row_ids(read_typed(spark, location, file_format, "model-ready table"))


def _cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    cast_exprs = {
        name: cast_value(name, types[name]) for name in df.columns if name in types
    }
    return with_columns(df, **cast_exprs)
