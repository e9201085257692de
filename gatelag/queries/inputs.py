"""Shared query inputs: the tables in a data directory and the random forest trained on them."""

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.cleaning import clean
from gatelag.operators.features import model_ready
from gatelag.operators.forest import ForestSettings
from gatelag.operators.frames import repartition_if_small
from gatelag.plans.features import run_feature_build
from gatelag.plans.layout import Layout
from gatelag.plans.train import run_training
from gatelag.schema import RANDOM_FOREST
from gatelag.session import tune_session
from gatelag.sources import storage, workspace
from gatelag.sources.models import has_model
from gatelag.sources.tables import is_complete, read_table


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a Parquet table in the data directory."""
    return storage.join(data_dir, f"{name}.parquet")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_table(tune_session(spark), table_path(data_dir, name), f"table {name}")


def load_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw records and clean them on the fly, without adding clipped measures."""
    return clean(repartition_if_small(table(spark, data_dir, "flights_raw")))


def load_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the training table from the flight history on the fly."""
    return model_ready(table(spark, data_dir, "flight_history"))


def create_project(spark: SparkSession, purpose: str) -> Layout:
    """Create a layout with unique output paths for one query run."""
    return Layout(workspace.create_unique_location(tune_session(spark), purpose))


def get_or_create_history_project(spark: SparkSession, data_dir: str) -> Layout:
    """Return this application's flight history project, building its training table if needed.

    The directory name includes a fingerprint of the history files, so changed data gets new models.
    """
    history_path = table_path(data_dir, "flight_history")
    storage.require_exists(tune_session(spark), history_path, "table flight_history")
    project_name = f"history-{storage.fingerprint(spark, history_path)}"
    layout = Layout(storage.join(workspace.root(spark), project_name))
    if not is_complete(spark, layout.table("model_ready")):
        run_feature_build(spark, history_path, layout.table("model_ready"))
    return layout


def get_or_train_forest(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    """Return the training table and saved random forest paths, training the model if needed."""
    layout = get_or_create_history_project(spark, data_dir)
    training_path = layout.table("model_ready")
    model_path = layout.model(RANDOM_FOREST)
    if not has_model(spark, model_path):
        run_training(spark, training_path, layout, [ForestSettings()])
    return training_path, model_path
