"""Reporting views of predictions: labels, confidence, examples and the explorer view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, desc_nulls_last

from gatelag.functions.clock import hour_of
from gatelag.functions.labels import class_label
from gatelag.functions.sql import count_where
from gatelag.operators.classifiers import DelayModel
from gatelag.operators.features import get_id_column, with_features
from gatelag.operators.frames import aggregate, with_columns
from gatelag.operators.metrics import filter_valid_predictions
from gatelag.operators.ranking import number_rows, get_top_distinct_rows
from gatelag.schema import PROBABILITY_COLUMNS

EXAMPLES_PER_OUTCOME = 5
CONFIDENCE_BINS = 20

_OUTCOME = "if(actual_class = predicted_class, 'correct', 'incorrect')"

# Explorer view columns in display order, as (required source column, select expression).
_DISPLAY_COLUMNS = (
    ("airline", "airline"),
    ("origin", "origin"),
    ("dest", "dest"),
    ("crs_dep_time_min", f"{hour_of('crs_dep_time_min')} AS departure_hour"),
    ("month", "month AS flight_month"),
    ("actual_class", "actual_label"),
    ("predicted_class", "predicted_label"),
    *((name, name) for name in PROBABILITY_COLUMNS),
)


def with_labels(predictions_df: DataFrame) -> DataFrame:
    """Add both class labels, `is_correct` as 0 or 1, and the highest non-null probability."""
    probability_columns = [
        name for name in PROBABILITY_COLUMNS if name in predictions_df.columns
    ]
    return with_columns(
        predictions_df,
        actual_label=class_label("actual_class"),
        predicted_label=class_label("predicted_class"),
        is_correct="if(actual_class = predicted_class, 1L, 0L)",
        prediction_confidence=f"array_max(array({', '.join(probability_columns) or 'double(NULL)'}))",
    )


def build_dashboard_table(model: DelayModel, held_out_df: DataFrame) -> DataFrame:
    """Return held-out flights with their unencoded features, predictions, labels and probabilities."""
    return with_labels(model.score_labelled(held_out_df)).select(
        *held_out_df.drop(model.target).columns,
        "actual_class",
        "predicted_class",
        "actual_label",
        "predicted_label",
        *PROBABILITY_COLUMNS,
        "is_correct",
        "prediction_confidence",
    )


def forecast(model: DelayModel, schedule_df: DataFrame) -> DataFrame:
    """Predict the delay class of every scheduled flight. Stateless, so it also works on streams."""
    return model.score(with_features(schedule_df)).selectExpr(
        get_id_column(schedule_df),
        "fl_date",
        "origin",
        "dest",
        "predicted_class",
        f"{class_label('predicted_class')} AS predicted_label",
        *PROBABILITY_COLUMNS,
        "prediction_confidence",
    )


def get_most_confident_examples(
    labelled_df: DataFrame, keys: Sequence[str] = (), top_n: int = EXAMPLES_PER_OUTCOME
) -> DataFrame:
    """Return the most confident predictions per group and `outcome`, ranked by `example_no`."""
    valid_df = filter_valid_predictions(labelled_df).filter(
        "prediction_confidence IS NOT NULL"
    )
    order_by = [desc("prediction_confidence"), get_id_column(labelled_df)]
    examples_df = get_top_distinct_rows(
        with_columns(valid_df, outcome=_OUTCOME),
        [*keys, "outcome"],
        order_by,
        top_n,
        "example_no",
    )
    return examples_df.select(
        *keys, "outcome", "example_no", *labelled_df.drop(*keys).columns
    )


def confidence_histogram(
    labelled_df: DataFrame, keys: Sequence[str] = (), num_bins: int = CONFIDENCE_BINS
) -> DataFrame:
    """Compute counts and accuracy per group and equal-width confidence bin, including empty bins."""
    binned_df = with_columns(
        filter_valid_predictions(labelled_df).filter(
            "prediction_confidence IS NOT NULL"
        ),
        bin_no=f"int(greatest(0, least(floor(prediction_confidence * {num_bins}), {num_bins - 1})))",
    )
    counts_df = aggregate(
        binned_df,
        [*keys, "bin_no"],
        predictions="count(*)",
        correct=count_where("is_correct = 1"),
    )
    map_entry = "struct(bin_no, struct(predictions, correct))"
    bin_map_df = aggregate(
        counts_df, keys, bins=f"map_from_entries(collect_list({map_entry}))"
    )
    all_bins_df = with_columns(
        bin_map_df, bin_no=f"explode(sequence(0, {num_bins - 1}))"
    )
    return all_bins_df.selectExpr(
        *keys,
        "bin_no",
        f"bin_no / {num_bins} AS bin_start",
        "coalesce(bins[bin_no].predictions, 0) AS predictions",
        "coalesce(bins[bin_no].correct, 0) AS correct",
        "bins[bin_no].correct / bins[bin_no].predictions AS accuracy",
    )


def build_explorer_view(predictions_df: DataFrame) -> DataFrame:
    """Rank one model's correct and incorrect predictions separately by descending confidence.

    Accepts stored predictions or the dashboard table. Missing display columns are skipped.
    """
    id_column = get_id_column(predictions_df)
    if "fl_date" in predictions_df.columns:
        predictions_df = with_columns(predictions_df, month="bigint(month(fl_date))")
    display_exprs = {
        source: expr
        for source, expr in _DISPLAY_COLUMNS
        if source in predictions_df.columns
    }
    valid_df = predictions_df.filter(
        "actual_class IS NOT NULL AND predicted_class IS NOT NULL"
    )
    labelled_df = with_columns(
        with_labels(valid_df.select(id_column, *display_exprs).distinct()),
        outcome=_OUTCOME,
    )
    order_by = [desc_nulls_last("prediction_confidence"), id_column]
    return number_rows(labelled_df, ["outcome"], order_by, "list_position").selectExpr(
        "outcome",
        "list_position",
        id_column,
        *display_exprs.values(),
        "prediction_confidence AS confidence",
    )
