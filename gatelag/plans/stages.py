"""The end-to-end pipeline, from raw records to explained predictions, as one restartable job."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gatelag.operators.classifiers import DEFAULT_MODELS, Settings
from gatelag.operators.cleaning import KEEP_ALL, DropSwitches
from gatelag.operators.features import get_id_column
from gatelag.operators.frames import create_small_frame
from gatelag.plans.clean import run_cleaning, run_file_cleaning
from gatelag.plans.explain import run_explanation
from gatelag.plans.features import run_feature_build
from gatelag.plans.layout import Layout
from gatelag.plans.predict import run_dashboard_predictions
from gatelag.plans.train import run_training
from gatelag.schema import MODEL_KEYS, PROBABILITY_COLUMNS, RANDOM_FOREST
from gatelag.session import run_concurrently
from gatelag.sources import storage
from gatelag.sources.flight_tables import read_model_ready, read_typed

log = logging.getLogger(__name__)

STANDARD_STAGES = ("clean", "features", "train", "predict")
# The explain stage scores every held-out flight dozens of times, so it is opt-in.
ALL_STAGES = (*STANDARD_STAGES, "explain")
# No stage depends on the outputs of these, so they run concurrently.
_TERMINAL_STAGES = ("predict", "explain")

# A Parquet or CSV table of records, or a directory of CSV files whose headers may differ.
SOURCE_FORMATS = ("parquet", "csv", "deliveries")


@dataclass(frozen=True)
class Stage:
    """A pipeline job with its inputs, outputs and the settings that affect its result."""

    run: Callable[[], object]
    inputs: Sequence[str]
    outputs: Sequence[str]
    settings: object = None


def run_stages(
    spark: SparkSession,
    source: str,
    layout: Layout,
    names: Sequence[str] = STANDARD_STAGES,
    *,
    source_format: str = "parquet",
    table_format: str = "parquet",
    drop: DropSwitches = KEEP_ALL,
    models: Sequence[Settings] = DEFAULT_MODELS,
    force: bool = False,
) -> list[str]:
    """Run the named stages in pipeline order, and return the names of those that were not skipped.

    A completed stage writes a manifest of its inputs and settings (see `Layout.receipt`). It is
    skipped while these are unchanged and its outputs exist, unless `force` is set. Intermediate
    tables are written in `table_format`.
    """
    unknown = set(names) - set(ALL_STAGES)
    if unknown:
        raise ValueError(
            f"Unknown stages {sorted(unknown)}; choose from {', '.join(ALL_STAGES)}"
        )
    stages = _build_stages(
        spark, source, layout, source_format, table_format, drop, models
    )
    jobs = {
        name: partial(_run_if_stale, spark, name, stage, layout.receipt(name), force)
        for name, stage in stages.items()
        if name in names
    }
    executed = [job() for name, job in jobs.items() if name not in _TERMINAL_STAGES]
    if terminal_jobs := [job for name, job in jobs.items() if name in _TERMINAL_STAGES]:
        executed += run_concurrently(spark, *terminal_jobs)
    return [
        name for name, was_executed in zip(jobs, executed, strict=True) if was_executed
    ]


def summarise_run(spark: SparkSession, layout: Layout) -> DataFrame:
    """Summarise a completed run's reports in one row: row counts, F1 scores and the best model."""
    cleaning, training, dashboard = (
        storage.read_json(spark, layout.report(name))
        for name in ("cleaning", "training", "dashboard")
    )
    f1_macro = {key: training["metrics_summary"][key]["f1_macro"] for key in MODEL_KEYS}
    summary_row = (
        cleaning["input_rows"],
        cleaning["output_rows"],
        training["dataset_shape"][0],
        training["train_rows"],
        training["test_rows"],
        dashboard["row_count"],
        *f1_macro.values(),
        max(f1_macro, key=f1_macro.get),
    )
    return create_small_frame(
        spark,
        [summary_row],
        "input_rows bigint, cleaned_rows bigint, model_ready_rows bigint, train_rows bigint, "
        "test_rows bigint, scored_rows bigint, logistic_f1_macro double, forest_f1_macro double, "
        "best_model_key string",
    )


def read_rows_with_predictions(
    spark: SparkSession, layout: Layout, table_format: str
) -> DataFrame:
    """Return a completed run's training table with each row's split name and prediction, if any."""
    table = read_model_ready(spark, layout.table("model_ready"), table_format)
    scored = read_typed(
        spark, layout.table("predictions"), table_format, "table of predictions"
    )
    id_column = get_id_column(table)
    prediction_columns = ["predicted_class", *PROBABILITY_COLUMNS]
    joined = table.join(
        scored.select(id_column, *prediction_columns), id_column, "left"
    )
    split_expr = "if(predicted_class IS NULL, 'train', 'test') AS split_name"
    return joined.selectExpr(*table.columns, split_expr, *prediction_columns)


def _build_stages(
    spark: SparkSession,
    source: str,
    layout: Layout,
    source_format: str,
    table_format: str,
    drop: DropSwitches,
    models: Sequence[Settings],
) -> dict[str, Stage]:
    cleaned, features, scored = map(
        layout.table, ("cleaned", "model_ready", "predictions")
    )
    forest = layout.model(RANDOM_FOREST)
    dashboard_report = layout.report("dashboard")
    formats = {"file_format": table_format, "source_format": table_format}

    def run_clean_stage() -> DataFrame:
        if source_format == "deliveries":
            return run_file_cleaning(spark, source, layout, drop, table_format)
        report = layout.report("cleaning")
        return run_cleaning(
            spark, source, cleaned, report, drop, table_format, source_format
        )

    return {
        "clean": Stage(
            run_clean_stage,
            inputs=[source],
            outputs=[cleaned, layout.report("cleaning")],
            settings=(source_format, table_format, drop),
        ),
        "features": Stage(
            lambda: run_feature_build(spark, cleaned, features, **formats),
            [cleaned],
            [features],
        ),
        "train": Stage(
            lambda: run_training(spark, features, layout, models, table_format),
            inputs=[features],
            outputs=[
                layout.report("training"),
                *(layout.model(model.key) for model in models),
            ],
            settings=tuple(models),
        ),
        "predict": Stage(
            lambda: run_dashboard_predictions(
                spark, features, forest, scored, dashboard_report, **formats
            ),
            inputs=[features, forest],
            outputs=[scored, dashboard_report],
        ),
        "explain": Stage(
            lambda: run_explanation(
                spark, features, forest, layout, source_format=table_format
            ),
            inputs=[features, forest],
            outputs=[layout.report("explanation")],
        ),
    }


def _run_if_stale(
    spark: SparkSession, name: str, stage: Stage, receipt: str, force: bool
) -> bool:
    for path in stage.inputs:
        storage.require_exists(spark, path, f"input of the stage '{name}'")
    manifest = {
        "inputs": {path: storage.fingerprint(spark, path) for path in stage.inputs},
        "settings": repr(stage.settings),
    }
    outputs_exist = all(storage.exists(spark, path) for path in stage.outputs)
    if outputs_exist and not force and storage.read_json(spark, receipt) == manifest:
        log.info("The stage '%s' is up to date", name)
        return False
    log.info("Running the stage '%s'", name)
    storage.write_json(spark, receipt, {})
    stage.run()
    storage.write_json(spark, receipt, manifest)
    return True
