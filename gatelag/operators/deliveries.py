"""Parse raw CSV lines into source records, using each file's own header.

The input has one row per line: `file_name`, `line_no` and `line_text`. Headers are extracted by
aggregation and joined back, so a file's lines never have to be shuffled into a single task.
"""

from pyspark.sql import DataFrame

from gatelag.functions.csv_fields import split_csv_line, unquote_field
from gatelag.functions.sql import array, literal, total
from gatelag.functions.text import is_blank, nullify_na_marker
from gatelag.operators.frames import (
    aggregate,
    block_filter_pushdown,
    join_lookup,
    repartition_if_small,
    with_columns,
)
from gatelag.schema import SOURCE_COLUMNS

OK = "ok"
MALFORMED = "malformed"

_SOURCE_NAMES = array(map(literal, SOURCE_COLUMNS))


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each data line into its lineage columns, `status`, source columns and `line_text`.

    Values remain strings, and NA markers become null. A line is malformed, with all values null,
    if it or its header has invalid quoting or if it has more fields than the header.
    """
    non_blank_df = lines_df.filter(f"NOT {is_blank('line_text')}")
    headers_df = _extract_headers(non_blank_df).selectExpr(
        "file_name",
        "header_no",
        "header_fields",
        f"transform({_SOURCE_NAMES}, name -> int(array_position(names, name)) - 1) AS places",
    )
    records_df = _extract_records(non_blank_df, headers_df)
    validated_df = with_columns(
        records_df, fields="if(array_size(fields) <= header_fields, fields, NULL)"
    )
    projected_df = validated_df.selectExpr(
        *lines_df.drop("line_text").columns,
        f"if(fields IS NULL, '{MALFORMED}', '{OK}') AS status",
        *(
            f"get(fields, places[{i}]) AS {name}"
            for i, name in enumerate(SOURCE_COLUMNS)
        ),
        "line_text",
    )
    unquoted_df = with_columns(
        projected_df, **{name: unquote_field(name) for name in SOURCE_COLUMNS}
    )
    return block_filter_pushdown(
        with_columns(
            unquoted_df, **{name: nullify_na_marker(name) for name in SOURCE_COLUMNS}
        )
    )


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Return the valid records from `parse_lines`, with their lineage and source columns."""
    return parsed_df.filter(f"status = '{OK}'").drop("status", "line_text")


def malformed_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the file name, line number and raw text of each malformed line from `parse_lines`."""
    return parsed_df.filter(f"status = '{MALFORMED}'").select(
        "file_name", "line_no", "line_text"
    )


def audit_files(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with its missing and unknown columns and its line counts by type."""
    line_stats_df = with_columns(
        repartition_if_small(lines_df),
        blank=is_blank("line_text"),
        width=f"array_size({split_csv_line('line_text')})",
    )
    # Aggregate by file and field count in a single pass, keeping each group's first line as a
    # header candidate. The number of groups per file is bounded by its maximum field count.
    line_groups_df = aggregate(
        line_stats_df,
        ["file_name", "blank", "width"],
        weight="count(*)",
        line_no="min(line_no)",
        line_text="min_by(line_text, line_no)",
    )
    file_window = "OVER (PARTITION BY file_name ORDER BY blank, line_no)"
    line_groups_df = with_columns(
        line_groups_df,
        header=f"first(if(blank, NULL, line_text)) {file_window}",
        header_fields=f"coalesce(first(if(blank, NULL, width)) {file_window}, 0)",
        records=f"if(blank, 0, weight - int(row_number() {file_window} = 1))",
    )
    file_stats_df = aggregate(
        line_groups_df,
        ["file_name", "header", "header_fields"],
        ok_records=total("if(width <= header_fields, records, 0)"),
        malformed_records=total("if(width <= header_fields, 0, records)"),
        short_records=total("if(width < header_fields, records, 0)"),
        blank_lines=total("if(blank, weight, 0)"),
    )
    return with_columns(file_stats_df, names=_parse_header_names("header")).selectExpr(
        "file_name",
        "header_fields",
        f"sort_array(array_except({_SOURCE_NAMES}, names)) AS missing_columns",
        f"sort_array(array_except(names, {_SOURCE_NAMES})) AS unknown_columns",
        "ok_records",
        "malformed_records",
        "short_records",
        "blank_lines",
    )


def _parse_header_names(line: str) -> str:
    """Build an array expression of lowercase header names, empty if the quoting is invalid."""
    names = (
        f"transform({split_csv_line(line)}, field -> lower({unquote_field('field')}))"
    )
    return f"coalesce({names}, array())"


def _extract_headers(non_blank_df: DataFrame) -> DataFrame:
    first_lines_df = aggregate(
        non_blank_df,
        ["file_name"],
        header_no="min(line_no)",
        header="min_by(line_text, line_no)",
    )
    headers_df = with_columns(first_lines_df, names=_parse_header_names("header"))
    return with_columns(headers_df, header_fields="array_size(names)")


def _extract_records(non_blank_df: DataFrame, headers_df: DataFrame) -> DataFrame:
    joined_df = join_lookup(
        repartition_if_small(non_blank_df), headers_df, "file_name", salt_by="line_no"
    )
    return with_columns(
        joined_df.filter("line_no > header_no"), fields=split_csv_line("line_text")
    )
