"""Build the training table from cleaned flights, using only features known before departure."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType, StringType

from gatelag.functions import flight
from gatelag.functions.clock import hour_of
from gatelag.functions.sql import (
    all_of,
    count_where,
    case_when,
    literal,
    lookup,
    rows,
    total,
)
from gatelag.operators.frames import (
    aggregate,
    require_columns,
    create_small_frame,
    value_counts,
    with_columns,
)
from gatelag.schema import (
    CLASS_THRESHOLDS,
    FLAG_COLUMNS,
    ID_COLUMNS,
    SCHEDULE_COLUMNS,
    SCHEDULE_FEATURES,
    SCHEDULE_LENGTHS,
    SCHEDULE_MINUTES,
    TARGET,
)

# A flight is only used for training if all of these columns are non-null.
REQUIRED_COLUMNS = (
    "dep_delay",
    "airline",
    "origin",
    "dest",
    *SCHEDULE_MINUTES,
    *SCHEDULE_LENGTHS,
)

_DEP_HOUR = hour_of("crs_dep_time_min")

DERIVED_FEATURES = {
    "year": "bigint(year(fl_date))",
    "month": "bigint(month(fl_date))",
    "day": "bigint(day(fl_date))",
    "day_of_week": "bigint(weekday(fl_date))",
    "week_of_year": "bigint(weekofyear(fl_date))",
    "is_weekend": flight.indicator("weekday(fl_date)", flight.WEEKEND_DAYS),
    "dep_hour": _DEP_HOUR,
    "arr_hour": hour_of("crs_arr_time_min"),
    "dep_time_bucket": flight.day_part(_DEP_HOUR),
    "season": flight.season("month(fl_date)"),
    "is_morning_peak": flight.indicator(_DEP_HOUR, flight.MORNING_PEAK_HOURS),
    "is_evening_peak": flight.indicator(_DEP_HOUR, flight.EVENING_PEAK_HOURS),
    "is_red_eye": flight.indicator(_DEP_HOUR, flight.RED_EYE_HOURS),
    "distance_band": flight.distance_band("distance"),
}

DERIVED_CATEGORIES = ("dep_time_bucket", "season", "distance_band")

# The raw date is excluded because a model would overfit to individual days.
FEATURES = (*SCHEDULE_FEATURES, *DERIVED_FEATURES)

# 2**14 HyperLogLog registers give a distinct count with a standard error below 1%.
_SKETCH_BITS = 14


@dataclass(frozen=True)
class FeatureSet:
    """A model's feature columns, grouped by how they are encoded."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "FeatureSet":
        """Infer features from the numeric and string columns, excluding IDs and targets."""
        fields = [
            f for f in df.schema if f.name not in (*ID_COLUMNS, *CLASS_THRESHOLDS)
        ]
        return cls(
            numeric=tuple(
                f.name for f in fields if isinstance(f.dataType, NumericType)
            ),
            categorical=tuple(
                f.name for f in fields if isinstance(f.dataType, StringType)
            ),
        )


def get_id_column(flights_df: DataFrame) -> str:
    """Return the name of the row ID column."""
    for name in ID_COLUMNS:
        if name in flights_df.columns:
            return name
    raise ValueError(f"The input needs one of these columns: {', '.join(ID_COLUMNS)}")


def with_features(schedule_df: DataFrame) -> DataFrame:
    """Add date, time and distance features. Nulls propagate, except that indicators become 0."""
    require_columns(schedule_df, SCHEDULE_COLUMNS)
    return with_columns(schedule_df, **DERIVED_FEATURES)


def filter_complete_flights(flights_df: DataFrame) -> DataFrame:
    """Keep operated flights whose delay and other required training columns are non-null."""
    require_columns(flights_df, REQUIRED_COLUMNS)
    return flights_df.filter(all_of(_get_training_filters(flights_df).values()))


def model_ready(flights_df: DataFrame, targets: Sequence[str] = (TARGET,)) -> DataFrame:
    """Build the training table: the ID (if any), 25 features and targets of each complete flight.

    Targets come from the unclipped delay, since clipping would erase the severe classes.
    """
    require_columns(flights_df, (*SCHEDULE_COLUMNS, *REQUIRED_COLUMNS))
    target_exprs = [
        f"{flight.delay_class('dep_delay', target)} AS {target}" for target in targets
    ]
    features_df = with_features(filter_complete_flights(flights_df))
    id_columns = [name for name in ID_COLUMNS if name in flights_df.columns]
    return features_df.selectExpr(*id_columns[:1], *FEATURES, *target_exprs)


def with_route(flights_df: DataFrame) -> DataFrame:
    """Add the route, a sparse feature that the standard models exclude."""
    return with_columns(flights_df, route=flight.route())


def build_filter_funnel(flights_df: DataFrame) -> DataFrame:
    """Count the flights removed by each training filter, in order, and the flights remaining."""
    filters = _get_training_filters(flights_df)
    failure_cases = {
        f"({condition}) IS NOT TRUE": step_no
        for step_no, condition in enumerate(filters.values(), 1)
    }
    final_step = len(failure_cases) + 1
    exit_steps_df = flights_df.selectExpr(
        f"{case_when(failure_cases, otherwise=str(final_step))} AS step"
    )
    step_rows = (
        {
            "step_no": str(step_no),
            "outcome": literal(outcome),
            "flights": count_where(f"step = {step_no}"),
            "remaining": count_where(f"step > {step_no} OR step = {final_step}"),
        }
        for step_no, outcome in enumerate([*filters, "kept"], 1)
    )
    return exit_steps_df.selectExpr(rows(step_rows))


def profile_table(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the role and the row, null and exact distinct counts of each feature and the target."""
    features = FeatureSet.of(df)
    roles = {
        **dict.fromkeys(features.numeric, "numeric"),
        **dict.fromkeys(features.categorical, "categorical"),
        target: "target",
    }
    counts_df = create_small_frame(df.sparkSession, zip(roles), "column_name string")
    for column_group in (features.categorical, (*features.numeric, target)):
        group_counts_df = with_columns(
            value_counts(df, column_group), known="value IS NOT NULL"
        ).drop("value")
        counts_df = counts_df.unionByName(group_counts_df, allowMissingColumns=True)
    return aggregate(
        with_columns(counts_df, column_role=lookup("column_name", roles)),
        ["column_name", "column_role"],
        row_count=total("weight"),
        null_count=total("if(known, 0, weight)"),
        distinct_count=count_where("known"),
    )


def estimate_cardinality(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate how many categories each column would add to the encoding, using HyperLogLog."""

    def estimate_distinct(name: str) -> str:
        sketch = f"hll_sketch_agg(if({name} IS NULL, NULL, xxhash64({name})), {_SKETCH_BITS})"
        return f"hll_sketch_estimate({sketch})"

    cardinality_rows = (
        {
            "feature": literal(name),
            "non_null": f"count({name})",
            "distinct_estimate": estimate_distinct(name),
        }
        for name in columns
    )
    return df.selectExpr(rows(cardinality_rows))


def _get_training_filters(flights_df: DataFrame) -> dict[str, str]:
    """Return filter conditions keyed by rejection reason. Missing flag columns are skipped."""
    flag_filters = {
        name: f"{name} = 0" for name in FLAG_COLUMNS if name in flights_df.columns
    }
    return flag_filters | {
        f"no_{name}": f"{name} IS NOT NULL" for name in REQUIRED_COLUMNS
    }
