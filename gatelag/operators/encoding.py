"""Feature preprocessing: imputation, standardisation and one-hot encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, unwrap_udt

from gatelag.functions.sql import array, literal, lookup
from gatelag.operators.features import FeatureSet
from gatelag.operators.frames import (
    aggregate,
    collect_bounded,
    block_filter_pushdown,
    create_small_frame,
    value_counts,
    with_columns,
)
from gatelag.operators.quantiles import compute_exact_quantiles
from gatelag.operators.ranking import number_rows
from gatelag.session import run_concurrently

VECTOR_COLUMN = "encoded"

# Each category is a model parameter held by every executor. A column with higher cardinality is an
# identifier rather than a feature, so fitting fails instead of dropping categories.
MAX_CATEGORIES = 1_000_000

_MODE_EXPR = "min_by(category, struct(-flights, category))"


def compute_numeric_statistics(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute each feature's exact median, and its mean and population stddev after imputation.

    Moments are centred on the median. This is numerically stable for columns such as the year,
    makes median-imputed values contribute 0, and gives a constant column a stddev of exactly 0.
    """
    numeric_df = table.selectExpr(*(f"double({name}) AS {name}" for name in features))
    counts_df = block_filter_pushdown(value_counts(numeric_df, features))
    medians_df = compute_exact_quantiles(
        counts_df, ["column_name"], {"median_value": 0.5}
    )
    deviation = "coalesce(value - median_value, 0)"
    moments_df = aggregate(
        counts_df.join(broadcast(medians_df), "column_name"),
        ["column_name", "n", "median_value"],
        shift=f"sum(weight * {deviation}) / sum(weight)",
        square=f"sum(weight * {deviation} * {deviation}) / sum(weight)",
    )
    all_features_df = create_small_frame(
        table.sparkSession, enumerate(features), "feature_no int, column_name string"
    )
    return all_features_df.join(
        broadcast(moments_df), "column_name", "left"
    ).selectExpr(
        "column_name AS feature",
        "feature_no",
        "coalesce(n, 0) AS non_null",
        "median_value",
        "median_value + shift AS mean_value",
        "sqrt(square - shift * shift) AS std_value",
    )


def count_categories(table: DataFrame, features: Sequence[str]) -> DataFrame:
    """Count `flights` per `feature` and non-null `category`."""
    counts_df = value_counts(table, features).filter("value IS NOT NULL")
    return counts_df.toDF("feature", "category", "flights")


def vocabulary(table: DataFrame, features: FeatureSet) -> DataFrame:
    """Return each category's count, whether it is the mode, and its index in the encoded vector."""
    counts_df = count_categories(table, features.categorical)
    feature_index = lookup(
        "feature", {name: i for i, name in enumerate(features.categorical)}
    )
    numbered_df = number_rows(counts_df, [], [expr(feature_index), "category"], "place")
    modes_df = aggregate(numbered_df, ["feature"], commonest=_MODE_EXPR)
    return numbered_df.join(broadcast(modes_df), "feature").selectExpr(
        *counts_df.columns,
        "category = commonest AS is_mode",
        f"int(place - 1 + {len(features.numeric)}) AS slot",
    )


def unseen_categories(
    new_df: DataFrame, known: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the categories in `new_df` that are absent from `known` and would encode as zeros.

    The pushdown barrier stops Catalyst from joining first and shuffling every flight by category.
    """
    counts_df = block_filter_pushdown(count_categories(new_df, features))
    unseen_df = counts_df.join(
        count_categories(known, features), ["feature", "category"], "left_anti"
    )
    return with_columns(unseen_df, share=f"try_divide(flights, {new_df.count()})")


def impute(table: DataFrame, known: DataFrame) -> DataFrame:
    """Impute each feature's nulls with its median or mode in the `known` rows.

    Only one value per feature is collected to the driver. Numeric features are cast to double, and
    `filled_count` holds the number of values imputed in each row.
    """
    features = FeatureSet.of(known)
    counts_df = count_categories(known, features.categorical)
    medians, modes = run_concurrently(
        known.sparkSession,
        compute_numeric_statistics(known, features.numeric)
        .select("feature", "median_value")
        .collect,
        aggregate(counts_df, ["feature"], mode=_MODE_EXPR).collect,
    )
    fill_values = {
        name: value for name, value in [*medians, *modes] if value is not None
    }
    return with_columns(
        with_columns(table, **{name: f"double({name})" for name in features.numeric}),
        **{
            name: f"coalesce({name}, {literal(value)})"
            for name, value in fill_values.items()
        },
        filled_count=" + ".join(f"int({name} IS NULL)" for name in fill_values) or "0",
    )


@dataclass(frozen=True)
class TrainingData:
    """Classifier input with `encoded`, `label` and `weight` columns. The mean weight is 1.

    The vector has `slots` elements: the first `numbers` are numeric, and the rest are one-hot.
    """

    rows: DataFrame
    row_count: int
    slots: int
    numbers: int


@dataclass(frozen=True)
class Encoder:
    """Fitted preprocessing parameters, held as plain values so they can be saved as model JSON.

    `fills` holds each feature's median or mode (None if always null). `scales` holds each numeric
    feature's mean and standard deviation, and `categories` each categorical's sorted values.
    """

    fills: dict[str, float | str | None]
    scales: dict[str, tuple[float | None, float | None]]
    categories: dict[str, list[str]]

    @classmethod
    def fit(cls, table: DataFrame, features: FeatureSet | None = None) -> "Encoder":
        """Fit the encoder on the training rows."""
        features = features or FeatureSet.of(table)
        numeric_stats, category_counts = run_concurrently(
            table.sparkSession,
            lambda: compute_numeric_statistics(table, features.numeric).collect(),
            lambda: collect_bounded(
                count_categories(table, features.categorical),
                MAX_CATEGORIES,
                "categories",
            ),
        )
        numeric_stats.sort(key=lambda row: row.feature_no)
        counts_by_feature: dict[str, dict[str, int]] = {
            name: {} for name in features.categorical
        }
        for feature, category, count in sorted(category_counts):
            counts_by_feature[feature][category] = count
        medians = {row.feature: row.median_value for row in numeric_stats}
        modes = {
            name: max(counts, key=counts.get, default=None)
            for name, counts in counts_by_feature.items()
        }
        return cls(
            fills=medians | modes,
            scales={
                row.feature: (row.mean_value, row.std_value) for row in numeric_stats
            },
            categories={
                name: list(counts) for name, counts in counts_by_feature.items()
            },
        )

    @property
    def features(self) -> list[str]:
        """The input column names: numeric features first, then categorical."""
        return list(self.fills)

    @property
    def inputs(self) -> list[str]:
        """One SQL expression per feature, which imputes it and, if numeric, standardises it."""
        return [*map(self._scaled, self.scales), *map(self._filled, self.categories)]

    @property
    def terms(self) -> list[tuple[str, str | None]]:
        """The (feature, category) pair at each vector index. Numeric features have no category."""
        one_hot_terms = [
            (name, value)
            for name, values in self.categories.items()
            for value in values
        ]
        return [(name, None) for name in self.scales] + one_hot_terms

    def without(self, feature: str) -> "Encoder":
        """Return a copy without `feature`, equivalent to refitting on the same rows without it."""
        mappings = self.fills, self.scales, self.categories
        return Encoder(
            *(
                {k: v for k, v in mapping.items() if k != feature}
                for mapping in mappings
            )
        )

    def encode(self, table: DataFrame) -> DataFrame:
        """Add the feature vector column `encoded`. Unseen categories are encoded as all zeros."""
        scaled_exprs = {f"_scaled_{name}": self._scaled(name) for name in self.scales}
        input_columns = (
            [*scaled_exprs, "_one_hot"] if self._tokens else list(scaled_exprs)
        )
        prepared_df = with_columns(
            self._with_one_hot(table) if self._tokens else table, **scaled_exprs
        )
        assembled_df = VectorAssembler(
            inputCols=input_columns, outputCol=VECTOR_COLUMN
        ).transform(prepared_df)
        # MLlib only needs the vector size; attribute names would be copied into every later plan.
        size_metadata = {"ml_attr": {"num_attrs": len(self.terms)}}
        return assembled_df.drop(*input_columns).withMetadata(
            VECTOR_COLUMN, size_metadata
        )

    def encode_as_arrays(self, table: DataFrame) -> DataFrame:
        """Add the encoded features as `scaled` and `hot_slots` arrays, plus the vector `width`."""
        if self._tokens:
            indices = unwrap_udt("_one_hot")["indices"]
            table = (
                self._with_one_hot(table).withColumn("_slots", indices).drop("_one_hot")
            )
        else:
            table = with_columns(table, _slots="cast(array() AS array<int>)")
        return with_columns(
            table,
            scaled=array(map(self._scaled, self.scales)),
            hot_slots=f"transform(_slots, slot -> slot + {len(self.scales)})",
            width=str(len(self.terms)),
        ).drop("_slots")

    @property
    def _tokens(self) -> list[str]:
        return [f"{name}={value}" for name, value in self.terms if value is not None]

    def _with_one_hot(self, table: DataFrame) -> DataFrame:
        """One-hot encode all categorical features in one step, using `feature=value` tokens."""
        tokens = array(
            f"concat('{name}=', {self._filled(name)})" for name in self.categories
        )
        vectorizer = CountVectorizerModel.from_vocabulary(
            self._tokens, "_words", "_one_hot"
        )
        return vectorizer.transform(with_columns(table, _words=tokens)).drop("_words")

    def _filled(self, name: str) -> str:
        value = f"double({name})" if name in self.scales else name
        return f"coalesce({value}, {literal(self.fills[name])})"

    def _scaled(self, name: str) -> str:
        mean, stddev = self.scales[name]
        if mean is None:
            return "0D"
        return f"({self._filled(name)} - {literal(mean)}) / {literal(stddev or 1.0)}"
