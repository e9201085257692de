"""Delay models: class-weighted classifiers bundled with their fitted preprocessing."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from gatelag.functions.sql import array, lookup
from gatelag.operators.encoding import VECTOR_COLUMN, Encoder, TrainingData
from gatelag.operators.features import FEATURES, get_id_column
from gatelag.operators.forest import Forest, ForestSettings
from gatelag.operators.frames import (
    aggregate,
    block_filter_pushdown,
    create_small_frame,
    with_columns,
)
from gatelag.operators.logistic import Logistic, LogisticSettings
from gatelag.operators.sampling import sample_classes
from gatelag.schema import TARGET, get_target_classes
from gatelag.session import run_concurrently

# Weights are quantized to multiples of this step so that their sums are exact in any order. This
# keeps a random forest's tie-breaking between splits independent of task completion order.
_WEIGHT_STEP = 2.0**-24

Settings = LogisticSettings | ForestSettings
DEFAULT_MODELS = (LogisticSettings(), ForestSettings())


def compute_class_weights(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Return the row count, share and balanced class weight for each observed class."""
    counts_df = aggregate(df, [target], flights="count(*)")
    totals_df = aggregate(
        counts_df, all_rows="sum(flights)", classes="collect_list(struct(*))"
    )
    return totals_df.selectExpr("*", "inline(classes)").selectExpr(
        target,
        "flights",
        "flights / all_rows AS share",
        "all_rows / (flights * size(classes)) AS class_weight",
    )


@dataclass(frozen=True)
class DelayModel:
    """A fitted classifier for unencoded features. `classes` lists the classes seen in training."""

    settings: Settings
    target: str
    classes: list[int]
    encoder: Encoder
    classifier: Logistic | Forest

    def score(self, flights_df: DataFrame) -> DataFrame:
        """Add `prob_class_*`, `prediction_confidence` and `predicted_class` to every row.

        Ties resolve to the lowest class. Classes not seen in training have probability 0.
        """
        scored_df = block_filter_pushdown(
            self.classifier.with_probabilities(flights_df, self.encoder)
        )
        prob_exprs = {
            f"prob_class_{class_id}": "0D"
            for class_id in get_target_classes(self.target)
        }
        for i, class_id in enumerate(self.classes):
            prob_exprs[f"prob_class_{class_id}"] = f"probability[{i}]"
        max_prob = "array_max(probability)"
        return with_columns(
            scored_df,
            **prob_exprs,
            prediction_confidence=max_prob,
            predicted_class=f"array_position({array(prob_exprs.values())}, {max_prob}) - 1",
        ).drop("probability")

    def score_labelled(self, df: DataFrame) -> DataFrame:
        """Score labelled rows and rename the target column to `actual_class`."""
        return self.score(df).withColumnRenamed(self.target, "actual_class")


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows and an encoder fitted on all of them, reusable across models."""

    rows: DataFrame
    target: str
    class_sizes: dict[int, int]
    encoder: Encoder
    # Samples cached by `max_rows`. They are only valid for these rows, so a modified copy has none.
    _samples: dict[int | None, DataFrame] = field(
        default_factory=dict, init=False, compare=False
    )

    @classmethod
    def prepare(
        cls, df: DataFrame, target: str = TARGET, models: Sequence[Settings] = ()
    ) -> "TrainingSet":
        """Count the rows per class and fit the encoder, excluding rows with a null target.

        Training samples for the given `models` are drawn concurrently with the encoder fit.
        """
        labelled_df = df.filter(f"{target} IS NOT NULL")

        def count_and_sample() -> tuple[dict[int, int], dict[int | None, DataFrame]]:
            class_sizes = dict(
                sorted(aggregate(labelled_df, [target], flights="count(*)").collect())
            )
            if len(class_sizes) < 2:
                raise ValueError(f"Training needs at least two classes of {target}")
            limits = {settings.max_rows for settings in models}
            return class_sizes, {
                limit: _sample_stratified(labelled_df, target, class_sizes, limit)
                for limit in limits
            }

        (class_sizes, samples), encoder = run_concurrently(
            df.sparkSession, count_and_sample, lambda: Encoder.fit(labelled_df)
        )
        training_set = cls(labelled_df, target, class_sizes, encoder)
        training_set._samples.update(samples)
        return training_set

    @property
    def classes(self) -> list[int]:
        """The observed classes, in ascending order."""
        return list(self.class_sizes)

    @property
    def row_count(self) -> int:
        """The number of labelled rows."""
        return sum(self.class_sizes.values())

    def quotas(self, settings: Settings) -> dict[int, int]:
        """Return the sample size per class: all rows, or a proportional share of `max_rows`."""
        return _compute_class_quotas(self.class_sizes, settings.max_rows)

    def examples(self, settings: Settings) -> TrainingData:
        """Return a model's training rows, encoded and weighted to balance the classes.

        Bootstrap sampling depends on partitioning and row order. Both are derived only from IDs and
        the standard features, so they are reproducible across clusters and with added features.
        """
        id_column = get_id_column(self.rows)
        quotas = self.quotas(settings)
        sample_df = self._samples.get(settings.max_rows)
        if sample_df is None:
            sample_df = _sample_stratified(
                self.rows, self.target, self.class_sizes, settings.max_rows
            )
        row_count = sum(quotas.values())
        weights = {
            k: _quantize_weight(row_count / (size * len(quotas)))
            for k, size in quotas.items()
        }
        labels = {k: float(i) for i, k in enumerate(quotas)}

        # Similar rows reach the same tree nodes, so sorting them together improves cache locality.
        cardinalities = {
            name: len(values) for name, values in self.encoder.categories.items()
        }
        sort_columns = sorted(
            (name for name in cardinalities if name in FEATURES), key=cardinalities.get
        )
        partitioned_df = sample_df.repartition(
            math.ceil(row_count / settings.rows_per_task), id_column
        )
        encoded_df = self.encoder.encode(
            partitioned_df.sortWithinPartitions(*sort_columns, id_column)
        )
        weighted_df = with_columns(
            encoded_df,
            label=lookup(self.target, labels),
            weight=lookup(self.target, weights),
        )
        training_df = weighted_df.select(id_column, VECTOR_COLUMN, "label", "weight")
        return TrainingData(
            training_df, row_count, len(self.encoder.terms), len(self.encoder.scales)
        )

    def fit(self, settings: Settings) -> DelayModel:
        """Train a model with the given settings."""
        classifier = settings.fit(self.examples(settings))
        return DelayModel(settings, self.target, self.classes, self.encoder, classifier)


def logistic_coefficients(
    training_set: TrainingSet, settings: LogisticSettings
) -> DataFrame:
    """Fit a logistic regression and return its per-class coefficients and final objective value."""
    logistic = training_set.fit(settings).classifier
    model = logistic.fitted
    terms = [("intercept", None), *training_set.encoder.terms]
    class_params = zip(
        training_set.classes,
        model.interceptVector,
        model.coefficientMatrix.toArray(),
        strict=True,
    )
    records = (
        (class_id, *term, float(coefficient), logistic.objective, logistic.iterations)
        for class_id, intercept, coefficients in class_params
        for term, coefficient in zip(terms, [intercept, *coefficients], strict=True)
    )
    return create_small_frame(
        training_set.rows.sparkSession,
        records,
        f"{training_set.target} bigint, feature string, category string, coefficient double, "
        "objective double, iterations int",
    )


def _compute_class_quotas(
    class_sizes: dict[int, int], max_rows: int | None
) -> dict[int, int]:
    row_count = sum(class_sizes.values())
    limit = min(max_rows or row_count, row_count)
    return {k: max(1, size * limit // row_count) for k, size in class_sizes.items()}


def _sample_stratified(
    df: DataFrame, target: str, class_sizes: dict[int, int], max_rows: int | None
) -> DataFrame:
    quotas = _compute_class_quotas(class_sizes, max_rows)
    return (
        df
        if quotas == class_sizes
        else sample_classes(df, get_id_column(df), target, quotas)
    )


def _quantize_weight(weight: float) -> float:
    return round(weight / _WEIGHT_STEP) * _WEIGHT_STEP
