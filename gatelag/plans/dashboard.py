"""The job that publishes a project's results as small tables for the dashboard."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from gatelag.functions.labels import COLUMN_LABELS
from gatelag.operators import predictions, report_views
from gatelag.operators.explanation import CHARTED_FEATURES
from gatelag.plans.layout import Layout
from gatelag.schema import MODEL_KEYS, PREDICTION_SCHEMA
from gatelag.session import run_concurrently
from gatelag.sources import storage
from gatelag.sources.reports import read_training_reports
from gatelag.sources.tables import (
    is_complete,
    read_csv_table,
    read_optional_table,
    write_table,
)

# The feature importance exports of the explain and train jobs, in order of preference.
_IMPORTANCE_EXPORT_SCHEMAS = {
    "permutation_importance": "feature string, clean_feature string, importance double",
    "impurity_importance": (
        "feature string, category string, importance double, rank int, clean_feature string"
    ),
}


def run_dashboard(
    spark: SparkSession, layout: Layout, top_features: int = CHARTED_FEATURES
) -> dict[str, DataFrame]:
    """Write each view as one CSV file with readable headers, and return the views by name.

    Only the training report is required. Views whose other inputs are missing are empty.
    """
    report = read_training_reports(spark, layout.report("training"))
    scored = predictions.with_labels(
        read_optional_table(spark, layout.table("predictions"), PREDICTION_SCHEMA)
    )
    views = {
        "model_summary": report_views.model_summary(report).orderBy("f1_rank"),
        "model_comparison": report_views.get_headline_metrics(report),
        "confusion_matrices": report_views.build_confusion_tables(report),
        "class_metrics": report_views.class_metrics(report),
        "class_support": report_views.class_support(report).orderBy("delay_class"),
        "top_features": _read_top_features(spark, layout, top_features),
        "examples": predictions.build_explorer_view(
            predictions.get_most_confident_examples(scored)
        ),
        "confidence_histogram": predictions.confidence_histogram(scored),
    }

    def write_view(name: str) -> DataFrame:
        renamed = views[name].drop("run_id").withColumnsRenamed(COLUMN_LABELS)
        return write_table(renamed.coalesce(1), layout.view(name), "csv")

    published = run_concurrently(spark, *(partial(write_view, name) for name in views))
    return dict(zip(views, published, strict=True))


def _read_top_features(spark: SparkSession, layout: Layout, limit: int) -> DataFrame:
    for name, schema in _IMPORTANCE_EXPORT_SCHEMAS.items():
        is_stale = name == "permutation_importance" and not _explains_current_model(
            spark, layout
        )
        if is_complete(spark, layout.export(name)) and not is_stale:
            importances = read_csv_table(spark, layout.export(name), schema)
            top_features = importances.orderBy(
                desc("importance"), "clean_feature"
            ).limit(limit)
            return top_features.select("clean_feature", "importance")
    return spark.createDataFrame([], "clean_feature string, importance double")


def _explains_current_model(spark: SparkSession, layout: Layout) -> bool:
    """Return whether the explanation report's fingerprint matches a currently saved model."""
    report = storage.read_json(spark, layout.report("explanation")) or {}
    paths = (
        path for path in map(layout.model, MODEL_KEYS) if storage.exists(spark, path)
    )
    return report.get("model_fingerprint") in (
        storage.fingerprint(spark, path) for path in paths
    )
