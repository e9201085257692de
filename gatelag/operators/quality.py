"""Data quality metrics for cleaning: which rows were dropped or values nulled, and why."""

import json
import math
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from gatelag.functions import clock, text, values
from gatelag.functions.sql import column, count_where, case_when, is_in, struct, total
from gatelag.operators import cleaning
from gatelag.operators.cleaning import KEEP_ALL, REJECT_REASON, DropSwitches
from gatelag.operators.frames import (
    aggregate,
    create_small_frame,
    value_counts,
    with_columns,
)
from gatelag.operators.outliers import Bounds, ClipRange
from gatelag.schema import (
    CLOCK_COLUMNS,
    DATE_COLUMN,
    FLAG_COLUMNS,
    LINEAGE_COLUMNS,
    MEASURES,
    NUMBER_COLUMNS,
    SOURCE_COLUMNS,
)

LATE_AFTER_DAYS = 30

_WAS_MISSING = "_was_missing"

# Clipping never introduces or fills nulls, so computing only the counters needs no fitted bounds.
_INFINITE_BOUNDS = dict.fromkeys(MEASURES, ClipRange(lower=-math.inf, upper=math.inf))


@dataclass(frozen=True)
class AuditedCleaning:
    """A cleaning plan and a single aggregate expression that computes its quality report.

    The aggregate can run standalone, as an observed metric while the cleaned rows are written, or
    as a stateful streaming aggregation. In each case the records are scanned once.
    """

    records: DataFrame
    keeps: str
    report_json: str

    def cleaned(self, df: DataFrame) -> DataFrame:
        """Return the cleaned flights from `df`, which is `self.records` or an observed copy."""
        return df.filter(self.keeps).drop(REJECT_REASON, _WAS_MISSING)

    def report(self) -> dict[str, Any]:
        """Compute the quality counters without writing the cleaned rows."""
        return json.loads(self.records.selectExpr(self.report_json).first()[0])


def plan_audited_cleaning(
    df: DataFrame, bounds: Bounds = _INFINITE_BOUNDS, drop: DropSwitches = KEEP_ALL
) -> AuditedCleaning:
    """Build a cleaning plan that counts rows and missing values before and after cleaning."""
    input_types = {
        name: dtype for name, dtype in df.dtypes if name not in LINEAGE_COLUMNS
    }
    was_missing = struct(
        {name: _is_missing(name, dtype) for name, dtype in input_types.items()}
    )
    validated_df = cleaning.clean_and_validate(
        with_columns(df, **{_WAS_MISSING: was_missing}), bounds
    )

    columns = validated_df.columns
    keep_condition = drop.keeps(columns)
    metadata_columns = (*LINEAGE_COLUMNS, REJECT_REASON, _WAS_MISSING)
    counters = _build_row_counters(columns, keep_condition)
    for name in FLAG_COLUMNS:
        dropped_count = (
            counters[f"{name}_rows"] if name in drop.flags(columns) else "0L"
        )
        counters[f"dropped_{name}_rows"] = dropped_count
    counters["missing_before"] = struct(
        {
            name.lower(): count_where(f"{_WAS_MISSING}.{column(name)}")
            for name in input_types
        }
    )
    counters["missing_after"] = struct(
        {
            name: count_where(f"{column(name)} IS NULL AND {keep_condition}")
            for name in columns
            if name not in metadata_columns
        }
    )
    return AuditedCleaning(
        validated_df, keep_condition, f"to_json({struct(counters)}) AS report"
    )


def monthly_load_quality(df: DataFrame) -> DataFrame:
    """Count cleaning outcomes and late arrivals per load month, with a running output total."""
    validated_df = with_columns(
        cleaning.clean_and_validate(df), load_month="trunc(date(loaded_at), 'month')"
    )
    monthly_df = aggregate(
        validated_df,
        ["load_month"],
        **_build_row_counters(
            validated_df.columns, KEEP_ALL.keeps(validated_df.columns)
        ),
        late_rows=count_where(
            f"datediff(date(loaded_at), fl_date) > {LATE_AFTER_DAYS}"
        ),
    )
    # The unpartitioned window is safe because there is only one row per calendar month.
    return with_columns(
        monthly_df, output_rows_so_far="sum(output_rows) OVER (ORDER BY load_month)"
    )


def missing_value_causes(df: DataFrame) -> DataFrame:
    """Count the raw string values of each source column by parsing outcome."""
    df = cleaning.lowercase_column_names(df)
    columns = [name for name in SOURCE_COLUMNS if name in df.columns]
    counts_df = with_columns(
        value_counts(df, columns), number=values.parse_number("value")
    )
    is_unparseable = (
        f"column_name = '{DATE_COLUMN}' AND {values.parse_date('value')} IS NULL"
        f" OR {is_in('column_name', NUMBER_COLUMNS)} AND {values.finite_or_null('number')} IS NULL"
    )
    is_invalid_time = f"{is_in('column_name', CLOCK_COLUMNS)} AND {clock.clock_minutes('number')} IS NULL"
    outcomes = {
        "value IS NULL": "null_values",
        text.is_na_marker("value"): "markers",
        text.is_placeholder("value"): "placeholders",
        is_unparseable: "unreadable",
        is_invalid_time: "bad_clocks",
        "true": "usable",
    }
    classified_df = counts_df.selectExpr(
        "column_name", "weight", f"{case_when(outcomes)} AS fate"
    )
    all_columns_df = create_small_frame(
        df.sparkSession, zip(columns), "column_name string"
    )
    return aggregate(
        classified_df.unionByName(all_columns_df, allowMissingColumns=True),
        ["column_name"],
        **{
            outcome: total(f"if(fate = '{outcome}', weight, 0)")
            for outcome in outcomes.values()
        },
    )


def _is_missing(name: str, data_type: str) -> str:
    value = column(name)
    if data_type == "string":
        return f"coalesce({text.is_na_marker(value)}, true)"
    if data_type in ("float", "double"):
        return f"({value} IS NULL OR isnan({value}))"
    return f"{value} IS NULL"


def _build_row_counters(columns: list[str], keep_condition: str) -> dict[str, str]:
    """Build the row count aggregates. Flags are summed as is, so a flag of 2 counts twice."""
    return {
        "input_rows": "count(*)",
        "output_rows": count_where(keep_condition),
        **{
            f"invalid_{reason}_rows_removed": count_where(
                f"{REJECT_REASON} = '{reason}'"
            )
            for reason in (cleaning.SCHED_BLOCK, cleaning.ACTUAL_BLOCK)
        },
        **{
            f"{name}_rows": total(name) if name in columns else "0L"
            for name in FLAG_COLUMNS
        },
    }
