"""End-to-end CLI tests, from a CSV file of raw records to the dashboard tables."""

import csv
import json

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from gatelag.cli import main
from gatelag.plans import stages
from gatelag.queries import plain_sql
from gatelag.schema import SOURCE_COLUMNS
from tests.comparing import assert_tables_equal, run_sql

pytestmark = pytest.mark.usefixtures("spark")


def gatelag(*args):
    main([str(arg) for arg in args])


def report(project, name):
    return json.loads(
        (project / "reports" / f"{name}.json").read_text(encoding="utf-8")
    )


def read_csv_rows(directory):
    texts = (
        file.read_text(encoding="utf-8") for file in sorted(directory.glob("*.csv"))
    )
    return [row for text in texts for row in csv.DictReader(text.split("\n"))]


@pytest.fixture(scope="module")
def data(sample_data):
    return sample_data / "sf0.001"


@pytest.fixture(scope="module")
def raw_csv(data, tmp_path_factory):
    """Write the raw records in their published format: one CSV, an uppercase header, no IDs."""
    records = pq.read_table(data / "flights_raw.parquet", columns=list(SOURCE_COLUMNS))
    path = tmp_path_factory.mktemp("delivery") / "flights.csv"
    pyarrow.csv.write_csv(
        records.rename_columns([name.upper() for name in SOURCE_COLUMNS]), path
    )
    return path


@pytest.fixture(scope="module")
def project(spark, raw_csv, tmp_path_factory):
    project_dir = tmp_path_factory.mktemp("project")
    options = ["--source-format", "csv", "--trees", 5, "--stages", *stages.ALL_STAGES]
    gatelag("run", raw_csv, project_dir, *options)
    return project_dir


def test_cleaned_csv_input_matches_reference_sql(spark, project, data):
    cleaned_df = spark.read.parquet(str(project / "tables" / "cleaned"))
    assert_tables_equal(
        cleaned_df,
        run_sql(plain_sql.load_statement("clean_flights"), data).drop("record_id"),
    )


def test_pipeline_reports_are_consistent(project):
    training = report(project, "training")
    dashboard = report(project, "dashboard")
    assert training["dataset_shape"] == [
        training["train_rows"] + training["test_rows"],
        26,
    ]
    assert (len(training["categorical_columns"]), len(training["numeric_columns"])) == (
        9,
        16,
    )
    assert (dashboard["row_count"], dashboard["column_count"]) == (
        training["test_rows"],
        35,
    )
    assert training["metrics_summary"]["random_forest"]["settings"]["max_depth"] == 30
    assert len(report(project, "explanation")["top_10_features"]) == 10
    assert len(read_csv_rows(project / "reports" / "per_class_metrics")) == 6


def test_dashboard_tables_match_reports(project):
    gatelag("dashboard", project, "--top-features", 5)
    views = {
        path.name: read_csv_rows(path) for path in (project / "dashboard").iterdir()
    }
    training = report(project, "training")
    best_f1 = max(model["f1_macro"] for model in training["metrics_summary"].values())
    assert float(views["model_summary"][0]["Macro F1"]) == best_f1
    top_features = report(project, "explanation")["top_10_features"][:5]
    assert [float(row["Importance"]) for row in views["top_features"]] == [
        feature["importance_mean"] for feature in top_features
    ]
    assert len(views["examples"]) == 10 and "P(Class >60)" in views["examples"][0]
    histogram_total = sum(
        int(row["predictions"]) for row in views["confidence_histogram"]
    )
    assert histogram_total == sum(int(row["Support"]) for row in views["class_support"])
    assert histogram_total == training["test_rows"]


def test_dashboard_requires_only_training_output(project, tmp_path):
    gatelag("train", project / "tables" / "model_ready", tmp_path, "--trees", 2)
    gatelag("dashboard", tmp_path)
    assert read_csv_rows(tmp_path / "dashboard" / "examples") == []
    assert len(read_csv_rows(tmp_path / "dashboard" / "top_features")) == 15


def test_csv_stages_reproduce_split_and_retraining_invalidates_explanation(
    project, tmp_path
):
    features_path = tmp_path / "ready"
    model_path = tmp_path / "models" / "random_forest"
    csv_args = ["--source-format", "csv"]
    forest_args = ["--trees", 2, "--max-depth", 3]
    gatelag(
        "features", project / "tables" / "cleaned", features_path, "--format", "csv"
    )
    assert len(read_csv_rows(features_path)[0]) == 26
    gatelag(
        "train", features_path, tmp_path, *csv_args, *forest_args, "--max-rows", 200
    )
    gatelag(
        "predict",
        features_path,
        model_path,
        tmp_path / "scored",
        tmp_path / "scored.json",
        *csv_args,
    )
    gatelag("explain", features_path, model_path, tmp_path, *csv_args, "--repeats", 1)

    capped_report = report(tmp_path, "training")
    full_report = report(project, "training")
    assert 197 < capped_report["metrics_summary"]["random_forest"]["fitted_rows"] <= 200
    assert all(
        capped_report[name] == full_report[name] for name in ("train_rows", "test_rows")
    )
    tables = map(
        pq.read_table, (tmp_path / "scored", project / "tables" / "predictions")
    )
    assert_tables_equal(*(table.select(range(27)) for table in tables))

    column_subset = ["record_id", "dep_hour", "season", "delay_class_3"]
    features = pq.read_table(project / "tables" / "model_ready")
    pq.write_table(
        features.select(column_subset).replace_schema_metadata(), tmp_path / "narrow"
    )
    gatelag("train", tmp_path / "narrow", tmp_path, *forest_args)
    gatelag("dashboard", tmp_path)
    labels = {
        row["Feature"] for row in read_csv_rows(tmp_path / "dashboard" / "top_features")
    }
    seasons = ("Winter", "Spring", "Summer", "Fall")
    assert labels == {"Departure Hour", *(f"Season: {name}" for name in seasons)}


@pytest.mark.parametrize("source", ["raw.csv", "*.csv"])
@pytest.mark.parametrize("command", [["clean"], ["predict", "model"]])
def test_report_does_not_overwrite_input(tmp_path, command, source, capsys):
    raw_path = tmp_path / "raw.csv"
    raw_path.write_text("origin\nAAA\n")
    with pytest.raises(SystemExit):
        args = [tmp_path / source, *command[1:], tmp_path / "out", raw_path]
        gatelag(command[0], *args, "--source-format", "csv")
    assert (
        "overlaps" in capsys.readouterr().err
        and raw_path.read_text() == "origin\nAAA\n"
    )


def test_clean_files_output_is_valid_input_for_clean_and_features(
    project, raw_csv, tmp_path
):
    first_run = tmp_path / "first"
    gatelag("clean-files", raw_csv.parent, first_run)
    assert report(first_run, "cleaning") == report(project, "cleaning") | {
        "malformed_lines": 0
    }

    output_paths = (tmp_path / "again", tmp_path / "reports" / "again.json")
    gatelag(
        "clean",
        first_run / "tables" / "cleaned",
        *output_paths,
        "--source-format",
        "csv",
    )
    assert (
        report(tmp_path, "again")["output_rows"]
        == report(first_run, "cleaning")["output_rows"]
    )
    gatelag(
        "features",
        first_run / "tables" / "cleaned",
        tmp_path / "ready",
        "--source-format",
        "csv",
    )
    assert (
        len(pq.read_table(tmp_path / "ready"))
        == report(project, "training")["dataset_shape"][0]
    )


def test_pipeline_accepts_deliveries_source_format(spark, project, raw_csv, tmp_path):
    options = ["--source-format", "deliveries", "--stages", "clean", "features"]
    gatelag("run", raw_csv.parent, tmp_path, *options)
    actual_df, expected_df = (
        spark.read.parquet(str(root / "tables" / "model_ready"))
        for root in (tmp_path, project)
    )
    assert_tables_equal(actual_df, expected_df)


def test_batch_and_streaming_forecasts_match(spark, project, data, tmp_path):
    schedule = data / "upcoming_flights.parquet"
    model = project / "models" / "logistic_regression"
    batch_path = str(tmp_path / "batch")
    stream_path = str(tmp_path / "stream")
    gatelag("forecast", schedule, model, batch_path)
    gatelag("stream-forecast", model, schedule, stream_path, tmp_path / "checkpoint")
    assert_tables_equal(spark.read.parquet(stream_path), spark.read.parquet(batch_path))


def test_ingestion_command_row_counts_match_cleaning_report(
    project, data, raw_csv, tmp_path
):
    raw_path = data / "flights_raw.parquet"
    counts = report(project, "cleaning")
    gatelag("audit", raw_csv, tmp_path / "audit")
    gatelag("quarantine", raw_path, tmp_path / "rejected")
    gatelag("append", raw_path, tmp_path / "grown", "--start")
    gatelag("append", raw_path, tmp_path / "grown")
    gatelag("merge", raw_path, tmp_path / "merged")
    gatelag(
        "stream-records",
        "cleaned",
        raw_path,
        tmp_path / "streamed",
        tmp_path / "checkpoint",
    )
    assert pq.read_table(tmp_path / "audit")["ok_records"].to_pylist() == [
        counts["input_rows"]
    ]
    assert (
        len(pq.read_table(tmp_path / "rejected"))
        == counts["input_rows"] - counts["output_rows"]
    )
    for table in ("grown", "merged/records", "streamed"):
        assert len(pq.read_table(tmp_path / table)) == counts["output_rows"]


def test_evaluation_commands_report_same_model_keys(data, tmp_path):
    scored_path = data / "scored_flights.parquet"
    gatelag("evaluate", scored_path, tmp_path)
    gatelag("query", "compare_models", data, "--output", tmp_path / "compared")
    gatelag(
        "stream-metrics", scored_path, tmp_path / "monthly", tmp_path / "checkpoint"
    )
    for table in ("compared", "monthly"):
        model_keys = set(pq.read_table(tmp_path / table)["model_key"].to_pylist())
        assert model_keys == report(tmp_path, "metrics")["metrics_summary"].keys()


def test_invalid_input_exits_with_one_line_error(data, tmp_path, capsys):
    with pytest.raises(SystemExit, match="1"):
        gatelag("features", data / "upcoming_flights.parquet", tmp_path / "ready")
    assert (
        capsys.readouterr().err == "gatelag: The input lacks these columns: dep_delay\n"
    )
    assert not any(tmp_path.iterdir())
