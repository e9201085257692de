"""Queries that evaluate the stored predictions of previously trained models."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.functions.labels import model_name
from gatelag.functions.sql import array
from gatelag.operators import metrics, predictions, thresholds
from gatelag.operators.report_views import explode_model_entries
from gatelag.queries.inputs import create_project, table, table_path
from gatelag.schema import DELAY_CLASSES, PREDICTION_SCHEMA, RANDOM_FOREST
from gatelag.sources.reports import read_training_reports
from gatelag.sources.tables import read_optional_table


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's predictions by actual and predicted class.

    All nine cells are returned per model, including zero counts. As with all metrics, rows with an
    unknown class are excluded.
    """
    return metrics.explode_confusion_matrix(_compute_model_metrics(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's per-class precision, recall, F1 and support, plus accuracy and averages.

    The per-class rows show performance on minority classes, which overall accuracy hides.
    """
    return metrics.classification_report(_compute_model_metrics(spark, data_dir))


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary metrics per model and identify the best model by macro F1.

    `majority_accuracy` is the baseline for accuracy: the result of always predicting the majority
    class.
    """
    return metrics.compare(_compute_model_metrics(spark, data_dir))


def per_class_metric_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the two standard models into columns, with one row per class and metric.

    Always returns nine rows, for use in a grouped bar chart. A model without predictions has null
    values.
    """
    return metrics.pivot_models(_compute_model_metrics(spark, data_dir))


def metrics_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics per origin airport, including recall on severe delays.

    This identifies airports where forecasts are unreliable. Flights with a null origin form a
    separate group.
    """
    severe_class = DELAY_CLASSES[-1]
    metrics_df = metrics.evaluate(
        table(spark, data_dir, "scored_flights"), ["model_key", "origin"]
    )
    return metrics_df.selectExpr(
        "model_key",
        "origin",
        "scored_rows",
        "accuracy",
        "f1_macro",
        "f1_weighted",
        f"class_support[{severe_class}] AS severe_rows",
        f"class_recall[{severe_class}] AS severe_recall",
    )


def label_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the model name, class labels, correctness and confidence to each stored prediction.

    Rows are not filtered or deduplicated. Confidence is the row's highest class probability.
    """
    return _load_labelled_predictions(spark, data_dir).selectExpr(
        "flight_id",
        "model_key",
        f"{model_name('model_key')} AS model_name",
        "actual_class",
        "predicted_class",
        "actual_label",
        "predicted_label",
        "is_correct",
        "prediction_confidence",
    )


def confidence_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 20-bin confidence histogram for each model, with the accuracy per bin.

    Accuracy should rise with confidence; otherwise the probabilities cannot be used to decide which
    flights to act on.
    """
    return predictions.confidence_histogram(
        _load_labelled_predictions(spark, data_dir), ["model_key"]
    )


def most_confident_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top five correct and top five incorrect predictions by confidence.

    The examples illustrate a model's strengths and failure modes. Duplicate rows are counted
    once.
    """
    predictions_df = _load_labelled_predictions(spark, data_dir).select(
        "model_key",
        "flight_id",
        "airline",
        "origin",
        "dest",
        "actual_class",
        "predicted_class",
        "prediction_confidence",
    )
    return predictions.get_most_confident_examples(predictions_df, ["model_key"])


def prediction_explorer_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the random forest's correct and incorrect predictions; empty if none are stored yet.

    Each flight appears once. `list_position` ranks each list by descending confidence, so it can be
    paginated with a range filter.
    """
    scored_df = read_optional_table(
        spark, table_path(data_dir, "scored_flights"), PREDICTION_SCHEMA
    )
    return predictions.build_explorer_view(
        scored_df.filter(f"model_key = '{RANDOM_FOREST}'")
    )


def class_threshold_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-vs-rest metrics and the F1-optimal threshold for each model and class.

    A minority class rarely has the highest probability, so alerting on it needs its own threshold.
    Every distinct probability is evaluated, and ties get half credit in the ROC AUC.
    """
    curves = thresholds.compute_threshold_curves(
        table(spark, data_dir, "scored_flights")
    )
    return thresholds.summarise_curves(curves)


def _compute_model_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.evaluate(table(spark, data_dir, "scored_flights"), ["model_key"])


def _load_labelled_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return predictions.with_labels(table(spark, data_dir, "scored_flights"))
