"""Clean and validate flight records.

Given fixed outlier bounds, every rule is row-level, so the plan has no shuffle and runs unchanged
on a stream. The input may be raw strings, typed columns, already cleaned data, or any subset of the
source columns: each rule applies whenever its required columns are present.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from gatelag.functions import clock, text, values
from gatelag.functions.flight import is_operated
from gatelag.functions.sql import all_of, column, case_when
from gatelag.operators.frames import block_filter_pushdown, with_columns
from gatelag.operators.outliers import Bounds
from gatelag.schema import (
    ARRIVAL_OUTCOMES,
    CAUSE_COLUMNS,
    CLOCK_COLUMNS,
    DATE_COLUMN,
    DEPARTURE_OUTCOMES,
    FLAG_COLUMNS,
    LINEAGE_COLUMNS,
    MEASURES,
    NUMBER_COLUMNS,
)

REJECT_REASON = "reject_reason"
SCHED_BLOCK = "sched_block"
ACTUAL_BLOCK = "actual_block"

_ROUTE_ENDPOINTS = ("origin", "dest")

# Column name prefixes for a flight's scheduled and actual legs.
_LEG_PREFIXES = {SCHED_BLOCK: "crs_", ACTUAL_BLOCK: ""}

_LEG_SOURCES = {
    leg: (DATE_COLUMN, f"{prefix}dep_time", f"{prefix}arr_time")
    for leg, prefix in _LEG_PREFIXES.items()
}

# Maps each derived column to its data type and source columns.
_DERIVED_COLUMNS = {
    **{f"{name}_min": ("bigint", (name,)) for name in CLOCK_COLUMNS},
    **{
        f"{prefix}{event}_dt": ("timestamp_ntz", _LEG_SOURCES[leg][:source_count])
        for leg, prefix in _LEG_PREFIXES.items()
        for event, source_count in (("dep", 2), ("arr", 3))
    },
    **{f"{leg}_mins": ("double", sources) for leg, sources in _LEG_SOURCES.items()},
    **{f"{name}_clean": ("double", (name,)) for name in MEASURES},
}

# Source columns dropped because other columns in the cleaned table hold the same information.
_REDUNDANT_COLUMNS = ("airline_dot", "origin_city", "dest_city")


@dataclass(frozen=True)
class DropSwitches:
    """Options for dropping cancelled and diverted flights. Both are kept by default for analysis."""

    cancelled: bool = False
    diverted: bool = False

    def flags(self, columns: Collection[str]) -> list[str]:
        """Return the flag columns to filter on, limited to those present in `columns`."""
        return [
            name for name in FLAG_COLUMNS if getattr(self, name) and name in columns
        ]

    def keeps(self, columns: Collection[str]) -> str:
        """Return a SQL predicate matching valid records that these options do not drop."""
        return all_of([f"{REJECT_REASON} IS NULL", is_operated(self.flags(columns))])


KEEP_ALL = DropSwitches()


def clean(
    df: DataFrame, bounds: Bounds | None = None, drop: DropSwitches = KEEP_ALL
) -> DataFrame:
    """Return the cleaned flights. Clipped `*_clean` columns are only added if `bounds` is given."""
    validated_df = clean_and_validate(df, bounds)
    return validated_df.filter(drop.keeps(validated_df.columns)).drop(REJECT_REASON)


def clean_and_validate(df: DataFrame, bounds: Bounds | None = None) -> DataFrame:
    """Clean every record and add a `reject_reason` column, which is null for valid records.

    Existing derived columns are recomputed if their source columns are present, and kept otherwise.
    """
    df = lowercase_column_names(df)
    input_columns = set(df.columns)
    stale_columns = [
        name
        for name, (_, sources) in _DERIVED_COLUMNS.items()
        if input_columns >= set(sources)
    ]
    flights_df = _cast_columns(df.drop(*stale_columns))
    columns = flights_df.columns
    location_exprs = _split_city_state(columns)
    flights_df = with_columns(
        flights_df, **_outcome_null_exprs(columns), **location_exprs
    )
    minute_exprs = {
        f"{name}_min": clock.clock_minutes(name)
        for name in _filter_present(CLOCK_COLUMNS, columns)
    }
    flights_df = with_columns(
        flights_df,
        **minute_exprs,
        **{name: text.trimmed(name) for name in location_exprs},
    )
    flights_df = with_columns(
        flights_df,
        **_normalize_location_case(columns),
        **_leg_time_exprs(columns),
        **_clip_measures(columns, bounds),
    )
    flights_df = with_columns(
        flights_df, **{REJECT_REASON: _reject_reason_expr(flights_df.columns)}
    )
    return block_filter_pushdown(flights_df.drop(*_REDUNDANT_COLUMNS))


def rejected(df: DataFrame) -> DataFrame:
    """Return the records that fail validation, with their original values and a `reason` column."""
    validated_df = clean_and_validate(df.selectExpr("*", "struct(*) AS _delivered"))
    invalid_df = validated_df.filter(f"{REJECT_REASON} IS NOT NULL")
    return invalid_df.selectExpr("_delivered.*", f"{REJECT_REASON} AS reason")


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase the column names. Source files vary in case, but the rules expect lowercase."""
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _filter_present(names: Collection[str], columns: Collection[str]) -> list[str]:
    return [name for name in names if name in columns]


def _cast_columns(df: DataFrame) -> DataFrame:
    """Cast each column to its expected type, parsing string values where needed."""
    cast_exprs, validation_exprs = {}, {}
    for name, data_type in df.dtypes:
        is_string = data_type == "string"
        if name == DATE_COLUMN:
            cast_exprs[name] = values.parse_date(name) if is_string else f"date({name})"
        elif name in NUMBER_COLUMNS:
            cast_exprs[name] = (
                values.parse_number(name) if is_string else f"double({name})"
            )
            validation_exprs[name] = (
                values.flag(name)
                if name in FLAG_COLUMNS
                else values.finite_or_null(name)
            )
        elif name in _DERIVED_COLUMNS:
            cast_exprs[name] = values.cast_value(name, _DERIVED_COLUMNS[name][0])
        elif is_string and name not in LINEAGE_COLUMNS:
            cast_exprs[name] = text.typed_text(column(name))
    return with_columns(with_columns(df, **cast_exprs), **validation_exprs)


def _outcome_null_exprs(columns: Collection[str]) -> dict[str, str]:
    """Build expressions that null out outcomes that do not apply to cancelled or diverted flights.

    These run before derived columns are computed, so the nulls propagate to those columns.
    """
    cancelled, diverted = (name if name in columns else "0" for name in FLAG_COLUMNS)
    is_cancelled = f"{cancelled} = 1"
    is_cancelled_or_diverted = f"{is_cancelled} OR {cancelled} = 0 AND {diverted} = 1"
    has_all_flags = all(name in columns for name in FLAG_COLUMNS)

    exprs = {name: f"if({is_cancelled}, NULL, {name})" for name in DEPARTURE_OUTCOMES}
    for name in ARRIVAL_OUTCOMES:
        # Causes are only reported for late flights, so null on an operated flight means 0 minutes.
        fill_with_zero = has_all_flags and name in CAUSE_COLUMNS
        value = (
            f"coalesce({name}, if({is_operated()}, 0D, NULL))"
            if fill_with_zero
            else name
        )
        exprs[name] = f"if({is_cancelled_or_diverted}, NULL, {value})"
    for name, (_, sources) in _DERIVED_COLUMNS.items():
        if _filter_present(sources, ARRIVAL_OUTCOMES):
            exprs[name] = f"if({is_cancelled_or_diverted}, NULL, {name})"
        elif _filter_present(sources, DEPARTURE_OUTCOMES):
            exprs[name] = f"if({is_cancelled}, NULL, {name})"
    if "cancelled" in columns:
        exprs["cancellation_code"] = "if(cancelled = 0, NULL, cancellation_code)"
    return {name: exprs[name] for name in _filter_present(exprs, columns)}


def _split_city_state(columns: Collection[str]) -> dict[str, str]:
    """Build expressions that split each `City, ST` column into city name and state."""
    exprs = {}
    for endpoint in _ROUTE_ENDPOINTS:
        if f"{endpoint}_city" in columns:
            exprs[f"{endpoint}_city_name"] = text.before_comma(f"{endpoint}_city")
            exprs[f"{endpoint}_state"] = text.after_comma(f"{endpoint}_city")
    return exprs


def _normalize_location_case(columns: Collection[str]) -> dict[str, str]:
    """Title-case city names and uppercase parsed states. A standalone state column keeps its case."""
    exprs = {}
    for endpoint in _ROUTE_ENDPOINTS:
        if _filter_present([f"{endpoint}_city", f"{endpoint}_city_name"], columns):
            exprs[f"{endpoint}_city_name"] = text.title_case(f"{endpoint}_city_name")
        if f"{endpoint}_city" in columns:
            exprs[f"{endpoint}_state"] = f"upper({endpoint}_state)"
    return exprs


def _leg_time_exprs(columns: Collection[str]) -> dict[str, str]:
    """Build expressions for the scheduled and actual departure, arrival and block times."""
    timestamp_exprs, block_time_exprs = {}, {}
    for leg, prefix in _LEG_PREFIXES.items():
        if DATE_COLUMN not in columns or f"{prefix}dep_time" not in columns:
            continue
        departure = f"{prefix}dep_time_min"
        arrival = f"{prefix}arr_time_min"
        timestamp_exprs[f"{prefix}dep_dt"] = clock.departure_time(
            DATE_COLUMN, departure
        )
        if f"{prefix}arr_time" in columns:
            timestamp_exprs[f"{prefix}arr_dt"] = clock.arrival_time(
                DATE_COLUMN, departure, arrival
            )
            block_time_exprs[f"{leg}_mins"] = clock.block_minutes(
                DATE_COLUMN, departure, arrival
            )
    return timestamp_exprs | block_time_exprs


def _clip_measures(columns: Collection[str], bounds: Bounds | None) -> dict[str, str]:
    if bounds is None:
        return {}
    return {
        f"{name}_clean": (
            values.clip(name, **bounds[name]) if name in bounds else "double(NULL)"
        )
        for name in _filter_present(MEASURES, columns)
    }


def _reject_reason_expr(columns: Collection[str]) -> str:
    """Build an expression that flags zero block times, checking the scheduled leg first."""
    checks = {
        f"{SCHED_BLOCK}_mins = 0": SCHED_BLOCK,
        f"{ACTUAL_BLOCK}_mins = 0 AND {is_operated(columns)}": ACTUAL_BLOCK,
    }
    applicable_checks = {
        condition: leg for condition, leg in checks.items() if f"{leg}_mins" in columns
    }
    return case_when(applicable_checks, otherwise="string(NULL)")
