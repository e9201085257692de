"""Feature importance: permutation importance and rankings of stored importance scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from gatelag.functions.labels import (
    encoded_feature_label,
    feature_label,
    format_feature_name,
)
from gatelag.functions.sql import array, literal
from gatelag.operators.classifiers import DelayModel
from gatelag.operators.features import get_id_column
from gatelag.operators.forest import Forest
from gatelag.operators.frames import aggregate, block_filter_pushdown, with_columns
from gatelag.operators.metrics import evaluate
from gatelag.operators.ranking import number_rows, get_top_rows
from gatelag.operators.sampling import SEED, with_permuted_columns
from gatelag.schema import get_target_classes
from gatelag.sources.workspace import checkpoint

PERMUTATION_REPEATS = 3
TOP_FEATURES = 20
CHARTED_FEATURES = 15

_PERMUTATION_FILTER = "kind = 'permutation' AND score IS NOT NULL"
_IMPURITY_FILTER = "kind = 'impurity' AND repeat_no = 1 AND score IS NOT NULL"


def permutation_importance(
    model: DelayModel,
    scored_df: DataFrame,
    repeats: int = PERMUTATION_REPEATS,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in weighted F1 when each unencoded feature is permuted, ranked from 1.

    `scored_df` contains the held-out rows with the model's predictions. It is read several times,
    so it should be materialised to avoid recomputation.
    """
    classes = get_target_classes(model.target)
    baseline_f1 = literal(
        evaluate(scored_df, classes=classes).select("f1_weighted").first()[0]
    )
    predictions_df = _predict_permuted(model, scored_df, repeats, seed)
    f1_drops_df = evaluate(
        predictions_df, ["feature_no", "repeat_no"], classes
    ).selectExpr(
        f"{array(map(literal, model.encoder.features))}[feature_no] AS feature",
        "repeat_no",
        f"{baseline_f1} - f1_weighted AS loss",
    )
    summary_df = aggregate(
        f1_drops_df,
        ["feature"],
        drops="array_sort(collect_list(struct(repeat_no, loss))).loss",
        importance_mean="avg(loss)",
        importance_std="stddev_pop(loss)",
    )
    # The unpartitioned window is safe: there is only one row per model feature.
    return with_columns(summary_df, stored=format_feature_name("feature")).selectExpr(
        "feature",
        f"{feature_label('stored')} AS clean_feature",
        f"{baseline_f1} AS baseline_f1",
        "drops",
        "importance_mean",
        "importance_std",
        "row_number() OVER (ORDER BY importance_mean DESC, feature) AS importance_rank",
    )


def _predict_permuted(
    model: DelayModel, scored_df: DataFrame, repeats: int, seed: int
) -> DataFrame:
    """Return each row's actual and predicted class per `repeat_no` and permuted `feature_no`.

    Rows are permuted once per repeat, not once per feature: each row is paired with one donor row,
    whose values are substituted one at a time. If a value is unchanged, the existing prediction is
    reused. A forest also re-evaluates only the parts of its trees affected by the donor's value.
    """
    id_column = get_id_column(scored_df)
    features = model.encoder.features
    original_df = scored_df.select(
        id_column, *features, "actual_class", "predicted_class"
    )
    unchanged_flags = array(f"donor.{name} <=> {name}" for name in features)
    paired_df = checkpoint(
        with_permuted_columns(original_df, id_column, features, repeats, seed)
    )
    output_columns = ["feature_no", "repeat_no", "actual_class", "predicted_class"]
    if isinstance(model.classifier, Forest):
        votes_df = model.classifier.with_swapped_votes(paired_df, model.encoder)
        exploded_df = votes_df.selectExpr(
            "*", "posexplode_outer(winners) AS (feature_no, winner)"
        )
        prediction_expr = f"bigint({array(map(literal, model.classes))}[winner])"
        return block_filter_pushdown(
            with_columns(exploded_df, predicted_class=prediction_expr).select(
                output_columns
            )
        )

    exploded_df = paired_df.selectExpr(
        "*", f"posexplode({unchanged_flags}) AS (feature_no, same)"
    )
    swap_exprs = {
        name: f"if(feature_no = {i}, donor.{name}, {name})"
        for i, name in enumerate(features)
    }
    rescored_df = model.score(
        with_columns(exploded_df.filter("NOT same"), **swap_exprs)
    )
    return rescored_df.select(output_columns).union(
        exploded_df.filter("same").select(output_columns)
    )


def summarise_permutation_importances(scores_df: DataFrame) -> DataFrame:
    """Aggregate each run's stored permutation repeats into ranked importances with display names."""
    repeats_df = scores_df.filter(_PERMUTATION_FILTER).drop("kind").distinct()
    summary_df = aggregate(
        repeats_df,
        ["run_id", "feature"],
        repeats="int(count(*))",
        importance_mean="avg(score)",
        importance_std="stddev_pop(score)",
        standing="-round(avg(score), 9)",
    )
    return number_rows(
        summary_df, ["run_id"], ["standing", "feature"], "place"
    ).selectExpr(
        "run_id",
        "feature",
        f"{feature_label('feature')} AS clean_feature",
        "repeats",
        "importance_mean",
        "importance_std",
        "int(place) AS importance_rank",
    )


def get_top_impurity_importances(
    scores_df: DataFrame, top_n: int = TOP_FEATURES
) -> DataFrame:
    """Return each run's top encoded features by impurity importance, with display names."""
    impurity_df = (
        scores_df.filter(_IMPURITY_FILTER)
        .select("run_id", "feature", "score")
        .distinct()
    )
    top_df = get_top_rows(
        impurity_df, ["run_id"], [desc("score"), "feature"], top_n, "importance_rank"
    )
    return top_df.selectExpr(
        "run_id",
        "importance_rank",
        "feature",
        f"{encoded_feature_label('feature')} AS clean_feature",
        "score AS importance",
    )


def get_top_feature_per_run(scores_df: DataFrame) -> DataFrame:
    """Return each run's `top_feature` by permutation importance, falling back to impurity."""
    sort_key = "struct(kind != 'permutation', -importance, feature)"
    return aggregate(
        _aggregate_importances(scores_df),
        ["run_id"],
        top_feature=f"min_by(feature, {sort_key})",
    )


def get_chart_features(
    scores_df: DataFrame, top_n: int = CHARTED_FEATURES
) -> DataFrame:
    """Return each run's top features to chart by permutation importance, falling back to impurity."""
    order_by = [expr("kind != 'permutation'"), desc("importance"), "feature"]
    top_df = with_columns(
        get_top_rows(
            _aggregate_importances(scores_df),
            ["run_id"],
            order_by,
            top_n,
            "importance_rank",
        ),
        charted="first(kind) OVER (PARTITION BY run_id ORDER BY importance_rank)",
    )
    labels = f"{feature_label('feature')}, {encoded_feature_label('feature')}"
    return top_df.filter("kind = charted").selectExpr(
        "run_id",
        "kind",
        "importance_rank",
        "feature",
        f"if(kind = 'permutation', {labels}) AS clean_feature",
        "importance",
    )


def _aggregate_importances(scores_df: DataFrame) -> DataFrame:
    """Compute one `importance` per run, kind and feature. Means are rounded so equal values tie."""
    valid_df = scores_df.filter(
        f"({_PERMUTATION_FILTER}) OR ({_IMPURITY_FILTER})"
    ).distinct()
    return aggregate(
        valid_df,
        ["run_id", "kind", "feature"],
        importance="if(kind = 'permutation', round(avg(score), 9), max(score))",
    )
