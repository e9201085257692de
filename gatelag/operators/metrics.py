"""Classification metrics.

Predictions are aggregated in a single pass into one confusion matrix per group. Every metric is an
expression over that row, so its cost is independent of group size and the code also runs on streams.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from gatelag.functions.labels import model_name
from gatelag.functions.sql import array, count_where, is_in, literal, safe_divide, rows
from gatelag.operators.frames import aggregate, with_columns
from gatelag.schema import DELAY_CLASSES, MODEL_KEYS

CLASS_METRICS = ("precision", "recall", "f1")
AVERAGES = ("macro", "weighted")
SUMMARY_METRICS = (
    "accuracy",
    *(f"{metric}_{average}" for average in AVERAGES for metric in CLASS_METRICS),
)

# Display names for the per-class metrics in reports and charts.
METRIC_NAMES = {"precision": "precision", "recall": "recall", "f1": "f1-score"}


def filter_valid_predictions(
    predictions_df: DataFrame, classes: range = DELAY_CLASSES
) -> DataFrame:
    """Keep predictions whose actual and predicted class are both in `classes`."""
    return predictions_df.filter(
        f"{is_in('actual_class', classes)} AND {is_in('predicted_class', classes)}"
    )


def evaluate(
    predictions_df: DataFrame, keys: Sequence[str] = (), classes: range = DELAY_CLASSES
) -> DataFrame:
    """Compute one row of metrics per group from `actual_class` and `predicted_class`.

    Each row has the `confusion_matrix` (an array per actual class), `scored_rows`, `correct`, the
    summary metrics, and the arrays `class_support`, `class_occurs`, `class_precision`,
    `class_recall` and `class_f1`. 0/0 is treated as 0, and macro averages cover only the classes
    that occur as actual or predicted.
    """
    cell_index = f"actual_class * {len(classes)} + predicted_class"
    matrix_expr = array(
        array(
            count_where(f"_cell = {actual * len(classes) + predicted}")
            for predicted in classes
        )
        for actual in classes
    )
    indexed_df = with_columns(
        filter_valid_predictions(predictions_df, classes), _cell=cell_index
    )
    return _with_metrics(
        aggregate(indexed_df, keys, confusion_matrix=matrix_expr), classes
    )


def explode_confusion_matrix(metrics_df: DataFrame) -> DataFrame:
    """Explode each model's matrix into one row per cell, with its share of the actual class."""
    by_actual_df = metrics_df.selectExpr(
        "model_key", "class_support", "posexplode(confusion_matrix) AS (actual, counts)"
    )
    return by_actual_df.selectExpr(
        "*", "posexplode(counts) AS (predicted, flights)"
    ).selectExpr(
        "model_key",
        "bigint(actual) AS actual_class",
        "bigint(predicted) AS predicted_class",
        "flights",
        f"{safe_divide('flights', 'class_support[actual]')} AS share_of_actual",
    )


def get_per_class_metrics(
    metrics_df: DataFrame, keys: Sequence[str] = (), classes: range = DELAY_CLASSES
) -> DataFrame:
    """Return the support, confusion matrix row and metrics for each group and `delay_class`."""
    class_rows = (
        {
            "delay_class": f"{class_id}L",
            "support": f"class_support[{class_id}]",
            "predicted_counts": f"confusion_matrix[{class_id}]",
            **{
                f"{metric}_score": f"class_{metric}[{class_id}]"
                for metric in CLASS_METRICS
            },
        }
        for class_id in classes
    )
    return metrics_df.selectExpr(*keys, rows(class_rows))


def classification_report(metrics_df: DataFrame) -> DataFrame:
    """Build a report per model, with rows for each observed class, accuracy and both averages."""

    def build_row(
        name: str, metric_exprs: Sequence[str], support: str, condition: str = "true"
    ) -> dict[str, str]:
        metric_columns = {
            f"{metric}_score": expr
            for metric, expr in zip(CLASS_METRICS, metric_exprs, strict=True)
        }
        return {
            "row_name": literal(name),
            **metric_columns,
            "support": support,
            "shown": condition,
        }

    report_rows = [
        build_row(
            str(class_id),
            [f"class_{metric}[{class_id}]" for metric in CLASS_METRICS],
            f"class_support[{class_id}]",
            condition=f"class_occurs[{class_id}]",
        )
        for class_id in DELAY_CLASSES
    ]
    report_rows.append(
        build_row("accuracy", ["NULL", "NULL", "accuracy"], "scored_rows")
    )
    for average in AVERAGES:
        report_rows.append(
            build_row(
                f"{average} avg",
                [f"{metric}_{average}" for metric in CLASS_METRICS],
                "scored_rows",
            )
        )
    return (
        metrics_df.selectExpr("model_key", rows(report_rows))
        .filter("shown")
        .drop("shown")
    )


def compare(metrics_df: DataFrame) -> DataFrame:
    """Compare the models' summary metrics with the majority-class baseline and flag the best model.

    Models are ranked by macro F1, because accuracy rewards ignoring the rare severe delays.
    """
    summary_df = metrics_df.selectExpr(
        "model_key",
        f"{model_name('model_key')} AS model_name",
        "scored_rows",
        *SUMMARY_METRICS,
        "array_max(class_support) / scored_rows AS majority_accuracy",
    )
    best_df = summary_df.orderBy(F.expr("-round(f1_macro, 9)"), "model_key").limit(1)
    flagged_df = summary_df.join(
        broadcast(best_df.selectExpr("model_key", "true AS is_best")),
        "model_key",
        "left",
    )
    return with_columns(flagged_df, is_best="is_best IS NOT NULL")


def pivot_models(
    metrics_df: DataFrame, model_keys: Sequence[str] = MODEL_KEYS
) -> DataFrame:
    """Pivot to one row per metric and class, with a column per model (null if it has no metrics)."""
    pivot_rows = (
        {
            "metric": literal(name),
            "delay_class": f"{class_id}L",
            **{
                key: f"max(if(model_key = {literal(key)}, class_{metric}[{class_id}], NULL))"
                for key in model_keys
            },
        }
        for metric, name in METRIC_NAMES.items()
        for class_id in DELAY_CLASSES
    )
    return metrics_df.filter(is_in("model_key", model_keys)).selectExpr(
        rows(pivot_rows)
    )


def _with_metrics(matrices_df: DataFrame, classes: range) -> DataFrame:
    def map_classes(expr: str) -> str:
        return f"transform(sequence(0, {classes[-1]}), k -> {expr})"

    def sum_array(array_expr: str, zero: str = "0L") -> str:
        return f"aggregate({array_expr}, {zero}, (so_far, item) -> so_far + item)"

    counts_df = with_columns(
        matrices_df,
        class_support=map_classes(sum_array("confusion_matrix[k]")),
        _guesses=map_classes(
            sum_array("transform(confusion_matrix, counts -> counts[k])")
        ),
        _hits=map_classes("confusion_matrix[k][k]"),
    )
    class_metrics_df = with_columns(
        counts_df,
        scored_rows=sum_array("class_support"),
        correct=sum_array("_hits"),
        class_occurs=map_classes("class_support[k] + _guesses[k] > 0"),
        class_precision=map_classes(safe_divide("_hits[k]", "_guesses[k]")),
        class_recall=map_classes(safe_divide("_hits[k]", "class_support[k]")),
        class_f1=map_classes(
            safe_divide("2 * _hits[k]", "class_support[k] + _guesses[k]")
        ),
    )
    observed_class_count = sum_array(map_classes("int(class_occurs[k])"))
    average_exprs = {}
    for metric in CLASS_METRICS:
        weighted_expr = map_classes(f"class_{metric}[k] * class_support[k]")
        average_exprs[f"{metric}_macro"] = safe_divide(
            sum_array(f"class_{metric}", "0D"), observed_class_count
        )
        average_exprs[f"{metric}_weighted"] = safe_divide(
            sum_array(weighted_expr, "0D"), "scored_rows"
        )
    metrics_df = with_columns(
        class_metrics_df,
        accuracy=safe_divide("correct", "scored_rows"),
        **average_exprs,
    )
    return metrics_df.drop("_guesses", "_hits")
