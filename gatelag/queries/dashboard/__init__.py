"""Dashboard tables built from the reports and feature importances of past training runs."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import explanation, report_views
from gatelag.queries.inputs import table
from gatelag.sources.reports import parse_training_reports


def dashboard_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's best model, that model's metrics and the run's top feature.

    Every run has a row, including runs with a corrupt report, which `readable` identifies.
    """
    top_features = explanation.get_top_feature_per_run(
        table(spark, data_dir, "feature_scores")
    )
    return report_views.build_overview(_load_reports(spark, data_dir), top_features)


def report_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of metrics per run and model, ranked by macro F1.

    Metrics are read from the stored reports. As in all report views, unreadable reports are
    skipped.
    """
    return report_views.model_summary(_load_reports(spark, data_dir))


def report_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the headline metrics in long format for the comparison chart.

    Each run and model has three rows, even if a metric is missing, so the bars stay aligned.
    """
    return report_views.get_headline_metrics(_load_reports(spark, data_dir))


def report_per_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reported model's precision, recall, F1 and support per delay class.

    Use this to track performance on the rare severe class across runs.
    """
    return report_views.class_metrics(_load_reports(spark, data_dir))


def report_class_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each run's two standard models into columns for the precision, recall and F1 charts.

    There is one row per run, metric and class for which at least one model has a value.
    """
    return report_views.pivot_class_metrics(_load_reports(spark, data_dir))


def report_confusion_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored confusion matrices as a labelled table for heat maps.

    Each row holds an actual class and the counts of the three predicted classes. Matrices with any
    other shape are skipped.
    """
    return report_views.build_confusion_tables(_load_reports(spark, data_dir))


def report_class_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's test-set support per class, deduplicated across models.

    Multiple rows for one class mean that the run's models were evaluated on different test sets.
    """
    return report_views.class_support(_load_reports(spark, data_dir))


def permutation_importance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's permutation repeats into ranked importances with display names.

    The variation across repeats helps distinguish a small importance from noise.
    """
    return explanation.summarise_permutation_importances(
        table(spark, data_dir, "feature_scores")
    )


def top_impurity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's top 20 encoded features by impurity importance, with display names.

    Individual airports and airlines appear here, whereas permutation importance only scores whole
    columns.
    """
    return explanation.get_top_impurity_importances(
        table(spark, data_dir, "feature_scores")
    )


def importance_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 features for each run's chart, using whichever importance type it stored.

    Permutation importance is preferred. The two types are never mixed because their scales differ.
    """
    return explanation.get_chart_features(table(spark, data_dir, "feature_scores"))


def _load_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_training_reports(table(spark, data_dir, "training_reports"))
