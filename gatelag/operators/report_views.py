"""Views over parsed training reports that feed the dashboard's charts.

Each report is one row, so ranking and counting within it use array functions and need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatelag.functions.labels import COLUMN_LABELS, class_label, model_name
from gatelag.functions.sql import literal, rows
from gatelag.operators.frames import aggregate, with_columns
from gatelag.operators.metrics import METRIC_NAMES
from gatelag.schema import DELAY_CLASSES, MODEL_KEYS

# Metrics shown in the comparison chart.
HEADLINE_METRICS = ("accuracy", "f1_macro", "f1_weighted")

# Sort a report's models by macro F1 descending, nulls last, breaking ties by key.
_MODEL_RANKING = """array_sort(transform(
    map_entries(report.metrics_summary),
    model -> struct(model.value.f1_macro IS NULL AS unscored, -model.value.f1_macro, model.key)
))"""


def explode_model_entries(reports_df: DataFrame) -> DataFrame:
    """Return one row per run and model, with its `model_name` and its metrics in `model`."""
    entries_df = reports_df.selectExpr(
        "*", "explode(report.metrics_summary) AS (model_key, model)"
    )
    return with_columns(entries_df, model_name=model_name("model_key"))


def model_summary(reports_df: DataFrame) -> DataFrame:
    """Return each model's main metrics, ranked by macro F1 within its run."""
    ranked_df = with_columns(
        reports_df,
        standings=f"{_MODEL_RANKING}.key",
        dataset_rows="get(report.dataset_shape, 0)",
    )
    return explode_model_entries(ranked_df).selectExpr(
        "run_id",
        "model_key",
        "model_name",
        *(
            f"model.{metric}"
            for metric in (*HEADLINE_METRICS, "precision_macro", "recall_macro")
        ),
        "int(array_position(standings, model_key)) AS f1_rank",
        "dataset_rows",
    )


def get_headline_metrics(reports_df: DataFrame) -> DataFrame:
    """Return one row per run, model and headline metric, including null scores."""
    metric_rows = (
        {"metric": literal(COLUMN_LABELS[metric]), "score": f"model.{metric}"}
        for metric in HEADLINE_METRICS
    )
    return explode_model_entries(reports_df).selectExpr(
        "run_id", "model_key", "model_name", rows(metric_rows)
    )


def class_metrics(reports_df: DataFrame) -> DataFrame:
    """Return one row per run, model and delay class that has metrics in the report."""
    class_rows = (
        {
            "delay_class": f"{class_id}L",
            "scores": f"model.classification_report.`{class_id}`",
        }
        for class_id in DELAY_CLASSES
    )
    scores_df = (
        explode_model_entries(reports_df)
        .selectExpr("*", rows(class_rows))
        .filter("scores IS NOT NULL")
    )
    return scores_df.selectExpr(
        "run_id",
        "model_key",
        "model_name",
        "delay_class",
        f"{class_label('delay_class')} AS class_label",
        *(
            f"scores.`{name}` AS {metric}_score"
            for metric, name in METRIC_NAMES.items()
        ),
        "try_cast(scores.support AS bigint) AS support",
    )


def pivot_class_metrics(
    reports_df: DataFrame, model_keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Pivot to a row per run, metric and class and a column per model, dropping unscored rows."""
    metric_rows = (
        {
            "metric": literal(name),
            "delay_class": f"{class_id}L",
            **{key: f"{key}.`{class_id}`.`{name}`" for key in model_keys},
        }
        for name in METRIC_NAMES.values()
        for class_id in DELAY_CLASSES
    )
    model_reports = {
        key: f"report.metrics_summary[{literal(key)}].classification_report"
        for key in model_keys
    }
    pivoted_df = with_columns(reports_df, **model_reports).selectExpr(
        "run_id", rows(metric_rows)
    )
    return pivoted_df.dropna(how="all", subset=list(model_keys))


def class_support(reports_df: DataFrame) -> DataFrame:
    """Return each run's test-set class support and the number of models reporting each value."""
    support_df = class_metrics(reports_df).filter("support IS NOT NULL")
    return aggregate(
        support_df, ["run_id", "delay_class", "support"], models="int(count(*))"
    )


def build_confusion_tables(reports_df: DataFrame) -> DataFrame:
    """Explode each complete three-class confusion matrix into one labelled row per actual class."""
    num_classes = len(DELAY_CLASSES)
    valid_df = explode_model_entries(reports_df).filter(
        f"array_size(model.confusion_matrix) = {num_classes} AND "
        f"forall(model.confusion_matrix, counts -> array_size(counts) = {num_classes}) AND "
        "forall(flatten(model.confusion_matrix), flights -> flights IS NOT NULL)"
    )
    exploded_df = valid_df.selectExpr(
        "*", "posexplode(model.confusion_matrix) AS (actual, counts)"
    )
    return exploded_df.selectExpr(
        "run_id",
        "model_key",
        "bigint(actual) AS actual_class",
        f"{class_label('actual')} AS actual_label",
        *(f"counts[{class_id}] AS predicted_{class_id}" for class_id in DELAY_CLASSES),
    )


def build_overview(reports_df: DataFrame, top_features_df: DataFrame) -> DataFrame:
    """Summarise each run with its best model, that model's metrics and the run's top feature."""
    ranked_df = with_columns(reports_df, leader=f"get({_MODEL_RANKING}, 0)")
    best_model_df = with_columns(
        ranked_df, best_model_key="if(leader.unscored, NULL, leader.key)"
    )
    summary_df = best_model_df.selectExpr(
        "run_id",
        "report IS NOT NULL AS readable",
        "coalesce(array_size(map_keys(report.metrics_summary)), 0) AS models",
        "best_model_key",
        f"{model_name('best_model_key')} AS best_model_name",
        *(
            f"report.metrics_summary[best_model_key].{name} AS {name}"
            for name in HEADLINE_METRICS
        ),
    )
    return summary_df.join(top_features_df, "run_id", "left")
