"""Display names for delay classes, models and features."""

from gatelag.functions.sql import literal, lookup
from gatelag.functions.text import title_case
from gatelag.schema import LOGISTIC_REGRESSION, RANDOM_FOREST, SCHEDULE_COLUMNS

# Display names for the three delay classes and the two models.
CLASS_LABELS = {0: "<=15 min", 1: "16-60 min", 2: ">60 min"}
MODEL_NAMES = {
    LOGISTIC_REGRESSION: "Logistic Regression",
    RANDOM_FOREST: "Random Forest",
}

# Dashboard column headers.
COLUMN_LABELS = {
    "model_name": "Model",
    "accuracy": "Accuracy",
    "f1_macro": "Macro F1",
    "f1_weighted": "Weighted F1",
    "precision_macro": "Precision Macro",
    "recall_macro": "Recall Macro",
    "metric": "Metric",
    "score": "Score",
    "class_label": "Delay Class",
    "precision_score": "Precision",
    "recall_score": "Recall",
    "f1_score": "F1 Score",
    "support": "Support",
    "clean_feature": "Feature",
    "importance": "Importance",
    "airline": "Airline",
    "origin": "Origin",
    "dest": "Destination",
    "departure_hour": "Departure Hour",
    "flight_month": "Month",
    "actual_label": "Actual Class",
    "predicted_label": "Predicted Class",
    "prob_class_0": "P(Class <=15)",
    "prob_class_1": "P(Class 16-60)",
    "prob_class_2": "P(Class >60)",
    "confidence": "Confidence",
}

# Display name overrides for unencoded features where title casing alone is unclear.
FEATURE_NAMES = {
    "CRS_DEP_TIME_MIN": "Scheduled Departure Time",
    "CRS_ARR_TIME_MIN": "Scheduled Arrival Time",
    "CRS_ELAPSED_TIME": "Scheduled Elapsed Time",
    "SCHED_BLOCK_MINS": "Scheduled Block Time",
    "FL_DATE": "Flight Date",
    "ORIGIN": "Origin Airport",
    "DEST": "Destination Airport",
    "DEST_STATE": "Destination State",
    "dep_hour": "Departure Hour",
    "arr_hour": "Arrival Hour",
    "day_of_week": "Day of Week",
    "is_weekend": "Weekend Flag",
    "dep_time_bucket": "Departure Time Bucket",
}

# Substring replacements that turn encoded feature names into display names, applied in order.
ENCODED_NAME_REPLACEMENTS = {
    "num__": "",
    "cat__": "",
    "CRS_DEP_TIME_MIN": "Scheduled Departure Time",
    "CRS_ARR_TIME_MIN": "Scheduled Arrival Time",
    "CRS_ELAPSED_TIME": "Scheduled Elapsed Time",
    "SCHED_BLOCK_MINS": "Scheduled Block Time",
    "DISTANCE": "Distance",
    "dep_hour": "Departure Hour",
    "arr_hour": "Arrival Hour",
    "day_of_week": "Day of Week",
    "is_weekend": "Weekend Flag",
    "month": "Month",
    "day": "Day",
    "year": "Year",
    "dep_time_bucket_Early Morning": "Departure Time: Early Morning",
    "dep_time_bucket_Evening": "Departure Time: Evening",
    "season_Summer": "Season: Summer",
    "season_Fall": "Season: Fall",
    "season_Winter": "Season: Winter",
    "season_Spring": "Season: Spring",
    "_": " ",
}


def class_label(delay_class: str) -> str:
    """Return the delay range label for class 0, 1 or 2, or null for any other value."""
    return lookup(delay_class, CLASS_LABELS)


def model_name(model_key: str) -> str:
    """Return a model's display name, falling back to its key."""
    return lookup(model_key, MODEL_NAMES, otherwise=model_key)


def format_feature_name(feature: str) -> str:
    """Uppercase schedule column names for importance tables. Derived features stay lowercase."""
    return lookup(
        feature, {name: name.upper() for name in SCHEDULE_COLUMNS}, otherwise=feature
    )


def format_encoded_name(feature: str, category: str) -> str:
    """Format an encoded feature name for importance tables: `num__DISTANCE`, `cat__ORIGIN_QVH`."""
    name = format_feature_name(feature)
    return (
        f"coalesce(concat('cat__', {name}, '_', {category}), concat('num__', {name}))"
    )


def feature_label(stored: str) -> str:
    """Return the display name of an unencoded feature."""
    return lookup(
        stored, FEATURE_NAMES, otherwise=title_case(f"replace({stored}, '_', ' ')")
    )


def encoded_feature_label(encoded: str) -> str:
    """Return the display name of an encoded feature."""
    label = encoded
    for substring, replacement in ENCODED_NAME_REPLACEMENTS.items():
        label = f"replace({label}, {literal(substring)}, {literal(replacement)})"
    return label
