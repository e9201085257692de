"""Measure feature drift between a model's training data and upcoming flights."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gatelag.functions.sql import lookup, total
from gatelag.operators.features import FeatureSet
from gatelag.operators.frames import (
    aggregate,
    create_small_frame,
    value_counts,
    with_columns,
)
from gatelag.operators.ranking import with_running_sums


def compute_feature_drift(training_df: DataFrame, upcoming_df: DataFrame) -> DataFrame:
    """Return one row per feature with each dataset's null share, `drift` and `novel_share`.

    Numeric features use the Kolmogorov-Smirnov distance, and values outside the training range are
    novel. Categorical features use total variation distance, and values unseen in training are
    novel. Both metrics are exact, and all steps after the initial count run on distinct values.
    """
    features = FeatureSet.of(training_df)
    columns = [
        *(f"double({name}) AS {name}" for name in features.numeric),
        *features.categorical,
    ]
    combined_df = training_df.selectExpr("false AS is_new", *columns)
    combined_df = combined_df.union(upcoming_df.selectExpr("true", *columns))
    counts_df = _count_feature_values(
        combined_df, features.numeric, "number"
    ).unionByName(
        _count_feature_values(combined_df, features.categorical, "category"),
        allowMissingColumns=True,
    )
    cumulative_df = with_running_sums(
        counts_df, ["column_name"], ["number", "category"], ["old", "new"]
    )

    roles = dict.fromkeys(features.numeric, "numeric")
    roles |= dict.fromkeys(features.categorical, "categorical")
    all_features_df = create_small_frame(
        training_df.sparkSession, zip(roles), "column_name string"
    )
    values_df = with_columns(
        cumulative_df.unionByName(all_features_df, allowMissingColumns=True),
        feature="column_name",
        column_role=lookup("column_name", roles),
        novel="old = 0 AND (number IS NULL OR old_so_far IN (0, old_total))",
    )

    def share_diff_expr(suffix: str) -> str:
        return f"abs(try_divide(old{suffix}, old_total) - try_divide(new{suffix}, new_total))"

    return aggregate(
        values_df,
        ["feature", "column_role"],
        training_null_share="try_divide(sum(old_rows - old), sum(old_rows))",
        upcoming_null_share="try_divide(sum(new_rows - new), sum(new_rows))",
        drift=f"if(column_role = 'numeric', max({share_diff_expr('_so_far')}), sum({share_diff_expr('')}) / 2)",
        novel_share="if(sum(old) > 0, try_divide(sum(if(novel, new, 0)), sum(new)), NULL)",
    )


def _count_feature_values(
    combined_df: DataFrame, features: Sequence[str], value_column: str
) -> DataFrame:
    """Count rows per feature value in each dataset. The `old` and `new` counts exclude nulls."""
    counts_df = aggregate(
        value_counts(combined_df, features, ["is_new"]),
        ["column_name", "value"],
        old_rows=total("if(is_new, 0, weight)"),
        new_rows=total("if(is_new, weight, 0)"),
    )
    non_null_counts = {
        dataset: f"if(value IS NULL, 0, {dataset}_rows)" for dataset in ("old", "new")
    }
    return with_columns(counts_df, **non_null_counts).withColumnRenamed(
        "value", value_column
    )
