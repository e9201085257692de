"""Helpers for comparing results with each other and with reference SQL run in DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(statement: str, data_dir: Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            files = table_path / "*.parquet" if table_path.is_dir() else table_path
            connection.read_parquet(str(files)).create_view(table_path.stem)
        return pa.table(connection.sql(statement))


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and rounding in doubles."""
    actual = _to_arrow_table(actual)
    expected = _to_arrow_table(expected)
    assert _get_column_types(actual) == _get_column_types(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=True
    ):
        if actual_row != expected_row:
            cells = zip(actual.column_names, actual_row, expected_row, strict=True)
            mismatches = {name: (a, b) for name, a, b in cells if not _is_close(a, b)}
            assert not mismatches, f"{mismatches} in the row {actual_row}"


def _to_arrow_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, _type_name(field.type)) for field in table.schema]


def _type_name(data_type: pa.DataType) -> str:
    if pa.types.is_list(data_type):
        return f"list of {_type_name(data_type.value_type)}"
    return str(data_type)


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows by exact columns first and doubles last, so rounding cannot misalign them."""
    dtypes = [dtype for _, dtype in _get_column_types(table)]
    exact_indices = [
        i for i, dtype in enumerate(dtypes) if not dtype.endswith("double")
    ]
    double_indices = [i for i, dtype in enumerate(dtypes) if dtype == "double"]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows,
        key=lambda row: (
            repr([row[i] for i in exact_indices]),
            [-math.inf if row[i] is None else round(row[i], 6) for i in double_indices],
        ),
    )


def _is_close(a: object, b: object) -> bool:
    if isinstance(a, list) and isinstance(b, list):
        return len(a) == len(b) and all(map(_is_close, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b
