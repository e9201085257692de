"""Queries that build, split and preprocess the training table."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators import drift, encoding, features, sampling
from gatelag.operators.classifiers import compute_class_weights
from gatelag.operators.encoding import Encoder
from gatelag.operators.explanation import PERMUTATION_REPEATS
from gatelag.operators.features import FEATURES, FeatureSet
from gatelag.plans.features import run_feature_build
from gatelag.queries.inputs import (
    create_project,
    table,
    table_path,
    load_training_table,
    load_valid_records,
)
from gatelag.schema import FOUR_CLASS_TARGET, SCHEDULE_CATEGORIES, TARGET
from gatelag.sources.tables import write_table


def build_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from the flight history: 25 pre-departure features and a label.

    There is one row per operated flight with a complete schedule and a known delay. Features
    exclude flight outcomes to avoid target leakage, so model metrics apply to future flights.
    """
    target = create_project(spark, "features").table("model_ready")
    run_feature_build(spark, table_path(data_dir, "flight_history"), target)
    return spark.read.parquet(target)


def raw_to_model_ready(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table from raw records in one pass, as no outlier bounds are needed.

    Use this when the cleaned table itself is not required. Rows are keyed by `record_id`.
    """
    target = create_project(spark, "raw-features").table("model_ready")
    return write_table(
        features.model_ready(load_valid_records(spark, data_dir)), target
    )


def four_class_route_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the experimental training table and return each flight's route and both targets.

    The four-class target has a separate class for delays over three hours. The written table also
    includes the 25 features.
    """
    target_cols = (TARGET, FOUR_CLASS_TARGET)
    training_df = features.model_ready(
        table(spark, data_dir, "flight_history"), target_cols
    )
    path = create_project(spark, "experimental-features").table("model_ready")
    return write_table(features.with_route(training_df), path).select(
        "flight_id", "route", *target_cols
    )


def model_ready_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical flights by the first filter that excludes them from the training table.

    This reconciles the row counts of the two tables. Each of the twelve steps has a row with the
    number of flights remaining after it.
    """
    return features.build_filter_funnel(table(spark, data_dir, "flight_history"))


def feature_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the role, null count and distinct count of each training table column.

    Training treats strings as categorical and all other types as numeric, so use this to catch
    incorrect types and empty columns early.
    """
    return features.profile_table(load_training_table(spark, data_dir))


def feature_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each candidate categorical feature, including route and date.

    Each category adds a dimension to the feature vector, so this is a cheap way to estimate the
    cost of a new feature.
    """
    flights = features.filter_complete_flights(table(spark, data_dir, "flight_history"))
    candidate_cols = (*SCHEDULE_CATEGORIES, "fl_date", "route")
    return features.estimate_cardinality(features.with_route(flights), candidate_cols)


def upcoming_flight_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the 25 features for every scheduled flight, using the same logic as training.

    No flights are dropped: if an input is missing, its features are null and its indicators are 0.
    """
    schedule = table(spark, data_dir, "upcoming_flights")
    return features.with_features(schedule).select("flight_id", *FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each row to the train or test set, holding out exactly 20% of each class.

    The assignment is based on a hash of the flight ID, so every job can reproduce the test set
    without persisting it.
    """
    df = load_training_table(spark, data_dir)
    split = sampling.fit_split(df, "flight_id", TARGET)
    return df.selectExpr("flight_id", TARGET, f"{split.name} AS split_name")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and balanced training weight of each delay class.

    Without weights, a model would predict every flight as on time. With them, all classes
    contribute equally.
    """
    return compute_class_weights(load_training_table(spark, data_dir))


def numeric_feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric feature's median for imputation, and its mean and stddev for scaling.

    The mean and standard deviation are computed after imputation. `feature_no` is the feature's
    position in the feature vector.
    """
    training_df = load_training_table(spark, data_dir)
    return encoding.compute_numeric_statistics(
        training_df, FeatureSet.of(training_df).numeric
    )


def category_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each categorical feature's values, their one-hot indices and the feature's mode.

    Use this to interpret coefficients and importances. The indices are contiguous and start right
    after the numeric features.
    """
    training_df = load_training_table(spark, data_dir)
    return encoding.vocabulary(training_df, FeatureSet.of(training_df))


def impute_upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of scheduled flights, imputing missing values from the flight history.

    Numeric features use the median and categorical features use the mode. `filled_count` is the
    number of imputed values per flight.
    """
    training_df = load_training_table(spark, data_dir)
    feature_set = FeatureSet.of(training_df)
    imputed_df = encoding.impute(upcoming_flight_features(spark, data_dir), training_df)
    return imputed_df.select(
        "flight_id", *feature_set.numeric, *feature_set.categorical, "filled_count"
    )


def encode_upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode scheduled flights as standardised numeric features and one-hot indices.

    The encoder is fitted on the flight history. Unseen categories have no active index.
    """
    encoder = Encoder.fit(load_training_table(spark, data_dir))
    encoded_df = encoder.encode_as_arrays(upcoming_flight_features(spark, data_dir))
    return encoded_df.select("flight_id", "scaled", "hot_slots", "width")


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find airlines, airports and states in the schedule that are not in the training vocabulary.

    Models silently ignore unseen categories, so a growing `share` is a signal to retrain.
    """
    schedule = table(spark, data_dir, "upcoming_flights")
    training_df = load_training_table(spark, data_dir)
    return encoding.unseen_categories(schedule, training_df, SCHEDULE_CATEGORIES)


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each feature's drift between the training table and the upcoming schedule.

    `drift` ranges from 0 for identical distributions to 1 for disjoint ones. `novel_share` is the
    share of values unseen in training. Retrain if either is high.
    """
    upcoming_df = upcoming_flight_features(spark, data_dir)
    return drift.compute_feature_drift(
        load_training_table(spark, data_dir), upcoming_df
    )


def permute_feature_column(
    spark: SparkSession, data_dir: str, feature: str = "origin"
) -> DataFrame:
    """Permute one feature of the training table three times, recording each value's source row.

    This is the core step of permutation importance: it preserves the feature's distribution but
    breaks its association with the flights.
    """
    df = load_training_table(spark, data_dir).select("flight_id", feature)
    return sampling.with_permuted_columns(
        df, "flight_id", [feature], PERMUTATION_REPEATS
    ).selectExpr(
        "repeat_no",
        "flight_id",
        feature,
        "donor.flight_id AS donor_id",
        f"donor.{feature} AS shuffled_{feature}",
    )
