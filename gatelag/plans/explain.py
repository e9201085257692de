"""The job that explains a saved model on its held-out flights."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.explanation import PERMUTATION_REPEATS, permutation_importance
from gatelag.operators.frames import repartition_if_small
from gatelag.operators.predictions import (
    get_most_confident_examples,
    build_dashboard_table,
)
from gatelag.plans.layout import Layout
from gatelag.sources import storage
from gatelag.sources.flight_tables import read_model_ready
from gatelag.sources.models import load_model
from gatelag.sources.tables import write_table
from gatelag.sources.workspace import checkpoint

REPORTED_FEATURES = 10


def run_explanation(
    spark: SparkSession,
    source: str,
    model_path: str,
    layout: Layout,
    repeats: int = PERMUTATION_REPEATS,
    source_format: str = "parquet",
) -> DataFrame:
    """Write permutation importances, example predictions and a report; return the importances."""
    table = read_model_ready(spark, source, source_format)
    saved = load_model(spark, model_path)
    fingerprint = storage.fingerprint(spark, model_path)
    scored = checkpoint(
        build_dashboard_table(
            saved.model, repartition_if_small(saved.split.test(table))
        )
    )

    importance = checkpoint(permutation_importance(saved.model, scored, repeats))
    export_df = importance.select(
        "feature", "clean_feature", "importance_mean", "importance_std"
    )
    write_table(export_df, layout.export("permutation_importance"), "csv")
    export_examples(scored, layout.export("prediction_examples"))

    top_features = export_df.orderBy("importance_rank").take(REPORTED_FEATURES)
    report = {
        "model_used": saved.model.settings.key,
        "model_path": model_path,
        "model_fingerprint": fingerprint,
        "input_data": source,
        "method": "Permutation Feature Importance",
        "metric_used": "weighted_f1",
        "repeats": repeats,
        "importance_table": layout.export("permutation_importance"),
        "examples_table": layout.export("prediction_examples"),
        f"top_{REPORTED_FEATURES}_features": [
            feature.asDict() for feature in top_features
        ],
    }
    storage.write_json(spark, layout.report("explanation"), report)
    return importance


def run_examples(
    spark: SparkSession, source: str, model_path: str, target: str
) -> DataFrame:
    """Write and return only the example predictions. Much cheaper than `run_explanation`."""
    table = read_model_ready(spark, source)
    saved = load_model(spark, model_path)
    return export_examples(
        build_dashboard_table(
            saved.model, repartition_if_small(saved.split.test(table))
        ),
        target,
    )


def export_examples(scored: DataFrame, target: str) -> DataFrame:
    """Write a dashboard table's most confident correct and incorrect predictions as CSV."""
    export_df = scored.drop("actual_label", "predicted_label", "is_correct")
    return write_table(get_most_confident_examples(export_df), target, "csv")
