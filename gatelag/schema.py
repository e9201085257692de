"""Column names and declared schemas of the flight tables."""

DELAY_CAUSES = ("carrier", "weather", "nas", "security", "late_aircraft")
CAUSE_COLUMNS = tuple(f"delay_due_{cause}" for cause in DELAY_CAUSES)

# Columns of a raw flight record, in source file order.
SOURCE_COLUMNS = (
    "fl_date",
    "airline",
    "airline_dot",
    "airline_code",
    "dot_code",
    "fl_number",
    "origin",
    "origin_city",
    "dest",
    "dest_city",
    "crs_dep_time",
    "dep_time",
    "dep_delay",
    "taxi_out",
    "wheels_off",
    "wheels_on",
    "taxi_in",
    "crs_arr_time",
    "arr_time",
    "arr_delay",
    "cancelled",
    "cancellation_code",
    "diverted",
    "crs_elapsed_time",
    "elapsed_time",
    "air_time",
    "distance",
    *CAUSE_COLUMNS,
)

# Lineage metadata, added during ingestion and never modified by cleaning.
LINEAGE_COLUMNS = ("record_id", "loaded_at", "file_name", "line_no")

# Each table has one of these ID columns, which determines how rows are split and shuffled.
ID_COLUMNS = ("flight_id", "record_id")

DATE_COLUMN = "fl_date"
FLAG_COLUMNS = ("cancelled", "diverted")
TEXT_COLUMNS = (
    "airline",
    "airline_dot",
    "airline_code",
    "origin",
    "origin_city",
    "dest",
    "dest_city",
    "cancellation_code",
)
NUMBER_COLUMNS = tuple(
    name for name in SOURCE_COLUMNS if name not in (DATE_COLUMN, *TEXT_COLUMNS)
)

# Numeric columns that hold local times in HHMM format.
CLOCK_COLUMNS = (
    "crs_dep_time",
    "dep_time",
    "wheels_off",
    "wheels_on",
    "crs_arr_time",
    "arr_time",
)

# Measures with outlier bounds. Delays may be negative, durations may not.
DELAY_MEASURES = ("dep_delay", "arr_delay")
DURATION_MEASURES = ("taxi_out", "taxi_in", "air_time", "elapsed_time")
MEASURES = DELAY_MEASURES + DURATION_MEASURES

# Columns that are only known after departure and after arrival, respectively.
DEPARTURE_OUTCOMES = ("dep_time", "dep_delay", "taxi_out", "wheels_off")
ARRIVAL_OUTCOMES = (
    "wheels_on",
    "taxi_in",
    "arr_time",
    "arr_delay",
    "elapsed_time",
    "air_time",
    *CAUSE_COLUMNS,
)

# Features known before departure. To avoid leakage, models may only use these and the date.
SCHEDULE_CATEGORIES = (
    "airline",
    "airline_code",
    "origin",
    "dest",
    "origin_state",
    "dest_state",
)
SCHEDULE_MINUTES = ("crs_dep_time_min", "crs_arr_time_min")
SCHEDULE_LENGTHS = ("crs_elapsed_time", "distance", "sched_block_mins")
SCHEDULE_FEATURES = SCHEDULE_CATEGORIES + SCHEDULE_MINUTES + SCHEDULE_LENGTHS
SCHEDULE_COLUMNS = (DATE_COLUMN, *SCHEDULE_FEATURES)

TARGET = "delay_class_3"
FOUR_CLASS_TARGET = "delay_class_4"

# Inclusive upper bound on departure delay, in minutes, for every class except the last.
CLASS_THRESHOLDS = {TARGET: (15, 60), FOUR_CLASS_TARGET: (15, 60, 180)}

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
MODEL_KEYS = (LOGISTIC_REGRESSION, RANDOM_FOREST)


def get_target_classes(target: str) -> range:
    """Return the class labels of a target column."""
    return range(len(CLASS_THRESHOLDS[target]) + 1)


DELAY_CLASSES = get_target_classes(TARGET)
PROBABILITY_COLUMNS = tuple(f"prob_class_{label}" for label in DELAY_CLASSES)


def build_ddl(column_names: tuple[str, ...], data_type: str) -> str:
    """Build a DDL schema string for columns of the same type."""
    return ", ".join(f"{name} {data_type}" for name in column_names)


RAW_SCHEMA = (
    f"record_id bigint, loaded_at timestamp_ntz, {build_ddl(SOURCE_COLUMNS, 'string')}"
)

SCHEDULE_SCHEMA = (
    f"flight_id bigint, fl_date date, {build_ddl(SCHEDULE_CATEGORIES, 'string')}, "
    f"{build_ddl(SCHEDULE_MINUTES, 'bigint')}, {build_ddl(SCHEDULE_LENGTHS, 'double')}"
)

PREDICTION_SCHEMA = (
    "flight_id bigint, model_key string, fl_date date, airline string, origin string, "
    "dest string, crs_dep_time_min bigint, actual_class bigint, predicted_class bigint, "
    f"{build_ddl(PROBABILITY_COLUMNS, 'double')}"
)
