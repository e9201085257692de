"""Clean flight records, learn how late departures will be, and publish the results."""

import argparse
import logging
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import SparkSession

from gatelag.operators.classifiers import Settings
from gatelag.operators.cleaning import DropSwitches
from gatelag.operators.deliveries import audit_files
from gatelag.operators.explanation import CHARTED_FEATURES, PERMUTATION_REPEATS
from gatelag.operators.forest import ForestSettings
from gatelag.operators.logistic import LogisticSettings
from gatelag.operators.metrics import SUMMARY_METRICS
from gatelag.operators.outliers import fit_bounds
from gatelag.plans import increments, stages
from gatelag.plans.clean import run_cleaning, run_file_cleaning, run_quarantine
from gatelag.plans.dashboard import run_dashboard
from gatelag.plans.explain import run_explanation
from gatelag.plans.features import run_feature_build
from gatelag.plans.layout import Layout
from gatelag.plans.predict import run_dashboard_predictions, run_forecast
from gatelag.plans.train import run_evaluation, run_training
from gatelag.queries import discover_queries
from gatelag.schema import PREDICTION_SCHEMA, RAW_SCHEMA, SCHEDULE_SCHEMA
from gatelag.session import build_session
from gatelag.sources import storage
from gatelag.sources.csv_files import read_lines
from gatelag.sources.flight_tables import read_records
from gatelag.sources.tables import read_table, write_table
from gatelag.streaming import flights, models
from gatelag.streaming.connectors import Sink, read_stream

_PROJECT_HELP = "folder for the tables, models and reports"
_FORMATS = ("parquet", "csv")

_DROP_OPTIONS = {
    "--drop-cancelled": {"action": "store_true", "help": "remove cancelled flights"},
    "--drop-diverted": {"action": "store_true", "help": "remove diverted flights"},
}
_FOREST_OPTIONS = {
    "--trees": {
        "type": int,
        "default": ForestSettings.trees,
        "help": "size of the forest",
    },
    "--max-depth": {
        "type": int,
        "default": ForestSettings.max_depth,
        "help": "at most 30",
    },
    "--max-rows": {
        "type": int,
        "default": ForestSettings.max_rows,
        "help": "labelled rows that the forest learns from; more are sampled by class",
    },
}
_FORMAT_OPTION = {
    "--format": {"choices": _FORMATS, "default": "parquet", "help": "of the output"}
}
_SOURCE_FORMAT_OPTION = {"--source-format": {"choices": _FORMATS, "default": "parquet"}}
_STREAM_LOCATIONS = {
    "source": "folder in which Parquet files arrive",
    "target": "what the stream keeps up to date",
    "checkpoint": "folder for its progress and state",
}
_STREAM_OPTIONS = {
    "--interval": {
        "help": "keep running, e.g. every '5 minutes', instead of ending when done"
    },
    "--files-per-batch": {
        "type": int,
        "help": "limit batches by files instead of by bytes",
    },
}

_parser = argparse.ArgumentParser(prog="gatelag", description=__doc__)
_commands = _parser.add_subparsers(required=True, metavar="COMMAND")

Handler = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Exit with a one-line error on missing input or an invalid path."""
    args = _parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("gatelag").setLevel(logging.INFO)
    try:
        args.handler(build_session(), args)
    except (FileNotFoundError, FileExistsError, ValueError) as error:
        _parser.exit(1, f"gatelag: {error}\n")


def _command(
    *options: dict[str, dict[str, Any]], **path_args: str
) -> Callable[[Handler], Handler]:
    """Register a function as a subcommand named after it, with its docstring as the help text."""

    def register(handler: Handler) -> Handler:
        name = handler.__name__.replace("_", "-")
        parser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        parser.set_defaults(handler=handler)
        for group in options:
            for flag, kwargs in group.items():
                parser.add_argument(flag, **kwargs)
        for arg_name, help_text in path_args.items():
            parser.add_argument(arg_name, help=help_text)
        return handler

    return register


@_command(
    {
        "--stages": {
            "nargs": "+",
            "choices": stages.ALL_STAGES,
            "default": stages.STANDARD_STAGES,
        },
        "--source-format": {"choices": stages.SOURCE_FORMATS, "default": "parquet"},
        "--force": {
            "action": "store_true",
            "help": "also redo stages that are up to date",
        },
    },
    _FORMAT_OPTION,
    _DROP_OPTIONS,
    _FOREST_OPTIONS,
    source="raw flight records",
    project=_PROJECT_HELP,
)
def run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Go from raw records to predictions, skipping the stages that are up to date."""
    stages.run_stages(
        spark,
        args.source,
        Layout(args.project),
        args.stages,
        source_format=args.source_format,
        table_format=args.format,
        drop=_get_drop_options(args),
        models=_get_model_settings(args),
        force=args.force,
    )


@_command(
    _SOURCE_FORMAT_OPTION,
    _FORMAT_OPTION,
    _DROP_OPTIONS,
    source="raw or already cleaned flight records",
    target="cleaned table",
    report="JSON report",
)
def clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean a table of flight records and report on it."""
    run_cleaning(
        spark,
        args.source,
        args.target,
        args.report,
        _get_drop_options(args),
        args.format,
        args.source_format,
    )


@_command(
    {"--format": {"choices": _FORMATS, "default": "csv", "help": "of the output"}},
    _DROP_OPTIONS,
    source="delivered CSV files",
    project=_PROJECT_HELP,
)
def clean_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV files with differing headers, and quarantine their damaged lines."""
    run_file_cleaning(
        spark, args.source, Layout(args.project), _get_drop_options(args), args.format
    )


@_command(source="delivered CSV files", target="table with a row per file")
def audit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Check the header and the lines of each delivered CSV file."""
    storage.require_no_overlap(spark, args.source, args.target)
    write_table(audit_files(read_lines(spark, args.source)), args.target).show()


@_command(source="raw flight records", target="table of rejected records")
def quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    """List the records that cleaning removes, as delivered and with the reason."""
    run_quarantine(spark, args.source, args.target)


@_command(
    {
        "--start": {
            "action": "store_true",
            "help": "begin the table with this load and its bounds",
        }
    },
    _SOURCE_FORMAT_OPTION,
    source="a load of raw flight records",
    target="growing cleaned table",
)
def append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a load to a cleaned table, under the outlier bounds of its first load."""
    storage.require_no_overlap(spark, args.source, args.target)
    write_fn = increments.write_base if args.start else increments.append_load
    write_fn(read_records(spark, args.source, args.source_format), args.target)


@_command(
    _SOURCE_FORMAT_OPTION,
    source="a load of raw flight records",
    target="folder of the merged flights",
)
def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a load into the table with one current row per flight."""
    storage.require_no_overlap(spark, args.source, args.target)
    increments.merge_load(
        read_records(spark, args.source, args.source_format), args.target
    )


@_command(
    _SOURCE_FORMAT_OPTION,
    _FORMAT_OPTION,
    source="cleaned table",
    target="model-ready table",
)
def features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the training table from cleaned flights."""
    run_feature_build(spark, args.source, args.target, args.format, args.source_format)


@_command(
    _SOURCE_FORMAT_OPTION,
    _FOREST_OPTIONS,
    source="model-ready table",
    project=_PROJECT_HELP,
)
def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train, save and evaluate the logistic model and the forest."""
    layout = Layout(args.project)
    metrics_df = run_training(
        spark, args.source, layout, _get_model_settings(args), args.source_format
    )
    metrics_df.select("model_key", *SUMMARY_METRICS).show()


@_command(
    _SOURCE_FORMAT_OPTION,
    _FORMAT_OPTION,
    source="model-ready table that the model was trained on",
    model="saved model",
    target="predictions table",
    report="JSON report",
)
def predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the flights that a model's training held out."""
    run_dashboard_predictions(
        spark,
        args.source,
        args.model,
        args.target,
        args.report,
        args.format,
        args.source_format,
    )


@_command(source="scheduled flights", model="saved model", target="forecast table")
def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Predict the delay class of flights that have not left yet."""
    run_forecast(spark, args.source, args.model, args.target)


@_command(
    {
        "--repeats": {
            "type": int,
            "default": PERMUTATION_REPEATS,
            "help": "shuffles per feature",
        }
    },
    _SOURCE_FORMAT_OPTION,
    source="model-ready table that the model was trained on",
    model="saved model",
    project=_PROJECT_HELP,
)
def explain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank the features by permutation importance, and pick example predictions."""
    layout = Layout(args.project)
    run_explanation(
        spark, args.source, args.model, layout, args.repeats, args.source_format
    )


@_command(source="stored predictions of one or more models", project=_PROJECT_HELP)
def evaluate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn stored predictions into a metrics report."""
    run_evaluation(
        read_table(spark, args.source, "table of predictions"), Layout(args.project)
    )


@_command(
    {"--top-features": {"type": int, "default": CHARTED_FEATURES}},
    project=_PROJECT_HELP,
)
def dashboard(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a project's results as small CSV tables for charts."""
    run_dashboard(spark, Layout(args.project), args.top_features)


@_command(
    {"result": {"choices": ("cleaned", "model-ready", "totals", "daily-delays")}},
    _STREAM_OPTIONS,
    **_STREAM_LOCATIONS,
)
def stream_records(spark: SparkSession, args: argparse.Namespace) -> None:
    """Follow arriving raw records. Bounds are fitted on those that are there at the first start."""
    raw_df = read_stream(spark, args.source, RAW_SCHEMA, args.files_per_batch)
    sink = _build_sink(args)
    query_starters = {
        "cleaned": lambda: flights.start_cleaning(
            raw_df, sink, lambda: fit_bounds(read_table(spark, args.source))
        ),
        "model-ready": lambda: flights.start_model_ready(raw_df, sink),
        "totals": lambda: flights.start_cleaning_totals(raw_df, sink),
        "daily-delays": lambda: flights.start_daily_delay_mix(raw_df, sink),
    }
    query_starters[args.result]().awaitTermination()


@_command(
    _STREAM_OPTIONS,
    **_STREAM_LOCATIONS | {"source": "folder in which CSV files arrive"},
    quarantine="table of malformed lines",
)
def stream_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Clean CSV files as they are delivered, each by its own header."""
    flights.start_folder_cleaning(
        spark, args.source, _build_sink(args), args.quarantine, args.files_per_batch
    ).awaitTermination()


@_command(_STREAM_OPTIONS, model="saved model", **_STREAM_LOCATIONS)
def stream_forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast scheduled flights as they arrive."""
    schedule_df = read_stream(spark, args.source, SCHEDULE_SCHEMA, args.files_per_batch)
    models.start_forecast(schedule_df, _build_sink(args), args.model).awaitTermination()


@_command(_STREAM_OPTIONS, **_STREAM_LOCATIONS)
def stream_metrics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep each model's monthly scores up to date while predictions arrive."""
    predictions_df = read_stream(
        spark, args.source, PREDICTION_SCHEMA, args.files_per_batch
    )
    models.start_monthly_metrics(predictions_df, _build_sink(args)).awaitTermination()


@_command(
    {
        "name": {
            "choices": sorted(discover_queries()),
            "metavar": "name",
            "help": "one of %(choices)s",
        },
        "--output": {
            "help": "write the whole result here as Parquet, besides showing its start"
        },
    },
    data="folder with the tables as <name>.parquet",
)
def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of tables."""
    if args.output:
        storage.require_no_overlap(spark, args.data, args.output)
    result_df = discover_queries()[args.name](spark, args.data)
    (write_table(result_df, args.output) if args.output else result_df).show()


def _get_drop_options(args: argparse.Namespace) -> DropSwitches:
    return DropSwitches(args.drop_cancelled, args.drop_diverted)


def _get_model_settings(args: argparse.Namespace) -> Sequence[Settings]:
    return LogisticSettings(), ForestSettings(
        args.trees, args.max_depth, max_rows=args.max_rows
    )


def _build_sink(args: argparse.Namespace) -> Sink:
    return Sink(args.target, args.checkpoint, args.interval)
