"""One-vs-rest classification metrics across all probability thresholds."""

from pyspark.sql import DataFrame

from gatelag.functions.sql import array, count_where, is_in
from gatelag.operators.frames import aggregate, with_columns
from gatelag.operators.ranking import with_running_sums
from gatelag.schema import DELAY_CLASSES, PROBABILITY_COLUMNS

_CURVE_KEYS = ["model_key", "delay_class"]


def compute_threshold_curves(predictions_df: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 per model, class and distinct probability `threshold`.

    Rows at or above the threshold are predicted positive. `hits` and `misses` count the actual
    positives and negatives whose probability equals the threshold.
    """
    probabilities_df = predictions_df.filter(
        is_in("actual_class", DELAY_CLASSES)
    ).selectExpr(
        "model_key",
        "actual_class",
        f"posexplode({array(PROBABILITY_COLUMNS)}) AS (k, threshold)",
    )
    counts_df = aggregate(
        with_columns(
            probabilities_df.filter("threshold IS NOT NULL"), delay_class="bigint(k)"
        ),
        [*_CURVE_KEYS, "threshold"],
        hits=count_where("actual_class = k"),
        misses=count_where("actual_class != k"),
    )
    return with_columns(
        with_running_sums(
            counts_df, _CURVE_KEYS, [counts_df["threshold"].desc()], ["hits", "misses"]
        ),
        precision="hits_so_far / (hits_so_far + misses_so_far)",
        recall="try_divide(hits_so_far, hits_total)",
        f1="2 * hits_so_far / (hits_so_far + misses_so_far + hits_total)",
    )


def summarise_curves(curves_df: DataFrame) -> DataFrame:
    """Compute each curve's exact ROC AUC, average precision and highest F1-maximising threshold."""
    concordant_pairs = "sum(misses * (hits_so_far - hits / 2))"
    summary_df = aggregate(
        curves_df,
        _CURVE_KEYS,
        scored_rows="sum(hits + misses)",
        positives="sum(hits)",
        roc_auc=f"try_divide({concordant_pairs}, double(sum(hits)) * sum(misses))",
        average_precision="try_divide(sum(hits * precision), sum(hits))",
        best="max(struct(f1, threshold, precision, recall)) FILTER (WHERE hits_total > 0)",
    )
    best_columns = {
        f"best_{name}": f"best.{name}"
        for name in ("threshold", "precision", "recall", "f1")
    }
    return with_columns(summary_df, **best_columns).drop("best")
