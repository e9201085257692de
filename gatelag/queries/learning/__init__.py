"""Queries that train the delay models, and apply and explain the saved random forest."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.classifiers import (
    DEFAULT_MODELS,
    TrainingSet,
    logistic_coefficients,
)
from gatelag.operators.features import model_ready
from gatelag.operators.logistic import LogisticSettings
from gatelag.operators.metrics import SUMMARY_METRICS
from gatelag.operators.sampling import fit_split
from gatelag.plans import clean, experiments, explain, predict, stages
from gatelag.queries.inputs import (
    get_or_create_history_project,
    create_project,
    get_or_train_forest,
    table,
    table_path,
    load_training_table,
)
from gatelag.schema import (
    FOUR_CLASS_TARGET,
    LOGISTIC_REGRESSION,
    PROBABILITY_COLUMNS,
    TARGET,
)
from gatelag.sources.models import SavedModel, load_model, save_model


def run_all_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline from raw records to dashboard predictions.

    Returns the row count per stage and both models' scores. As in `gatelag run`, each stage reads
    the previous stage's output.
    """
    layout = create_project(spark, "all-stages")
    stages.run_stages(spark, table_path(data_dir, "flights_raw"), layout)
    return stages.summarise_run(spark, layout)


def run_csv_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline on delivered CSV files, storing intermediate tables as CSV without row IDs.

    Returns the training table with each row's split assignment and, for test rows, the random
    forest's prediction. Each stage reproduces the split from the row contents.
    """
    layout = create_project(spark, "csv-stages")
    clean.clean_lines(table(spark, data_dir, "flight_lines"), layout, file_format="csv")
    downstream_stages = [name for name in stages.ALL_STAGES if name != "clean"]
    stages.run_stages(
        spark, layout.table("cleaned"), layout, downstream_stages, table_format="csv"
    )
    return stages.read_rows_with_predictions(spark, layout, "csv").drop("record_id")


def build_dashboard_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's test-set predictions with labels and confidence.

    Only held-out flights are scored, so the dashboard does not overstate model performance.
    Features are returned unencoded.
    """
    training_path, model_path = get_or_train_forest(spark, data_dir)
    layout = create_project(spark, "predictions")
    return predict.run_dashboard_predictions(
        spark,
        training_path,
        model_path,
        layout.table("predictions"),
        layout.report("dashboard"),
    )


def score_upcoming_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scheduled flight with the random forest.

    Missing values are imputed as in training and unseen categories are ignored, so every flight
    gets a prediction.
    """
    _, model_path = get_or_train_forest(spark, data_dir)
    target = create_project(spark, "forecast").table("forecast")
    return predict.run_forecast(
        spark, table_path(data_dir, "upcoming_flights"), model_path, target
    )


def explain_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the random forest's features by permutation importance (the drop in weighted F1).

    Unlike impurity importance, this evaluates whole features on held-out flights. A negative
    importance means that the feature did not help.
    """
    training_path, model_path = get_or_train_forest(spark, data_dir)
    return explain.run_explanation(
        spark, training_path, model_path, create_project(spark, "explanation")
    )


def local_prediction_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's top five correct and top five incorrect predictions by confidence.

    All features are included, and ties are broken by the lowest ID. High-confidence errors are the
    most useful for diagnosing the model.
    """
    training_path, model_path = get_or_train_forest(spark, data_dir)
    target = create_project(spark, "examples").export("prediction_examples")
    return explain.run_examples(spark, training_path, model_path, target)


def fit_logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit logistic regression on the full training table and return its coefficients.

    There is one row per class and term, whose sign shows how the term affects the odds. Numeric
    features are standardised, so their coefficient magnitudes are comparable.
    """
    training_set = TrainingSet.prepare(load_training_table(spark, data_dir))
    return logistic_coefficients(training_set, LogisticSettings())


def logistic_holdout_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload a logistic regression model, then score the test set.

    The predictions match what a downstream job gets from the saved model, including preprocessing.
    """
    df = load_training_table(spark, data_dir)
    split = fit_split(df, "flight_id", TARGET)
    model = TrainingSet.prepare(split.train(df)).fit(LogisticSettings())
    model_path = create_project(spark, "logistic").model(LOGISTIC_REGRESSION)
    save_model(spark, SavedModel(model, split), model_path)

    loaded = load_model(spark, model_path)
    scored_df = loaded.model.score_labelled(loaded.split.test(df))
    return scored_df.select(
        "flight_id", "actual_class", "predicted_class", *PROBABILITY_COLUMNS
    )


def train_four_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train logistic regression on the four-class target and return per-class metrics.

    The fourth class covers delays over three hours. This tests whether schedule features can
    distinguish them from other severe delays.
    """
    training_df = model_ready(
        table(spark, data_dir, "flight_history"), [FOUR_CLASS_TARGET]
    )
    return experiments.evaluate_target(
        training_df, FOUR_CLASS_TARGET, LogisticSettings()
    )


def backtest_delay_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest both models on each year, training on all preceding years.

    A random split leaks information because the train and test sets share the same days. This
    simulates yearly retraining and compares it with a majority-class baseline.
    """
    return experiments.backtest(load_training_table(spark, data_dir), DEFAULT_MODELS)
