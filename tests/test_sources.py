"""Tests for reading and writing files. All file content is synthetic."""

import gc
import gzip
import tempfile
import time

import pytest

from gatelag.operators.deliveries import parse_lines
from gatelag.operators.frames import create_small_frame
from gatelag.operators.sampling import fit_split
from gatelag.queries.evaluation import prediction_explorer_view
from gatelag.session import default_settings
from gatelag.sources import storage, tables, workspace
from gatelag.sources.csv_files import read_lines
from gatelag.sources.flight_tables import read_model_ready, read_records, read_typed
from tests.comparing import assert_tables_equal


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    for name, count in (("a.csv", 3_000), ("b.csv", 5)):
        (tmp_path / name).write_text(
            "".join(f"{name} {n}\n" for n in range(1, count + 1))
        )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        lines_df = read_lines(spark, str(tmp_path))
    actual = lines_df.collect()
    assert len({line[:2] for line in actual}) == 3_005
    assert all(
        line.line_text == f"{line.file_name[-5:]} {line.line_no}" for line in actual
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'\xef\xbb\xbfORIGIN,dest_city\r\nAAA,"Brook, XB"\r\n\r\n'
    )
    (tmp_path / "b.csv.gz").write_bytes(
        gzip.compress(b'note,dest_city,origin\nx,NA,BBB\n"cut')
    )
    parsed_df = parse_lines(read_lines(spark, str(tmp_path))).orderBy(
        "file_name", "line_no"
    )
    assert parsed_df.select("line_no", "status", "origin", "dest_city").collect() == [
        (2, "ok", "AAA", "Brook, XB"),
        (2, "ok", "BBB", None),
        (3, "malformed", None, None),
    ]


def test_csv_reader_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("origin,dest\nAAA,BBB\n")
    (tmp_path / "b.csv").write_text("dest,origin\nAAA,BBB\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_records(spark, str(tmp_path), "csv").collect()


def test_csv_reader_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    (tmp_path / "short.csv").write_text(
        'RECORD_ID,origin,dest\n1,AAA,BBB\n2,"A,A"\n3\n'
    )
    df = read_records(spark, str(tmp_path / "short.csv"), "csv")
    assert df.collect() == [(1, "AAA", "BBB"), (2, "A,A", None), (3, None, None)]
    assert df.count() == 3
    (tmp_path / "long.csv").write_text("origin,dest\nAAA,BBB,CCC\n")
    with pytest.raises(Exception, match="Too many fields"):
        read_records(spark, str(tmp_path / "long.csv"), "csv").collect()


def test_read_typed_restores_csv_types_and_nulls_only_na_markers(spark, tmp_path):
    lines = [
        "ORIGIN,dep_hour,distance,flight_id",
        " NONE,7.0,1e2,9007199254740993",
        '"",NA,inf,',
    ]
    (tmp_path / "a.csv").write_text("\n".join(lines))
    actual = read_typed(spark, str(tmp_path), "csv", "table").collect()
    assert actual == [(" NONE", 7, 100.0, 9007199254740993), (None, None, None, None)]


def test_split_of_rows_without_ids_is_independent_of_file_layout(spark, tmp_path):
    lines = [f"A{n % 150},,{n % 3}" for n in range(900)] + [
        f",A{n},{n % 3}" for n in range(100)
    ]

    def collect_test_rows(name, files, split_bytes):
        (tmp_path / name).mkdir()
        for i, file_lines in enumerate(files):
            text = "\n".join(["origin,dest,delay_class_3", *file_lines])
            (tmp_path / name / f"{i}.csv").write_text(text)
        with default_settings(
            spark, {"spark.sql.files.maxPartitionBytes": split_bytes}
        ):
            df = read_model_ready(spark, str(tmp_path / name), "csv")
        assert df.select("record_id").distinct().count() == len(lines)
        return sorted(fit_split(df, "record_id", "delay_class_3").test(df).collect())

    expected = collect_test_rows("whole", [lines], "1m")
    assert len(expected) == 201
    assert (
        collect_test_rows("dealt", [lines[::-1][i::4] for i in range(4)], "1k")
        == expected
    )


def test_csv_tables_round_trip(spark, tmp_path):
    texts = [
        None,
        "",
        " padded ",
        'a "b", c',
        "back\\slash\\",
        "#hash",
        "é\ttab",
        "x" * 50_000,
    ]
    texts += ["two\nlines", "carriage\rreturn", '""']
    df = create_small_frame(
        spark, ((text, 0.1 + 0.2) for text in texts), "text string, x double"
    )
    assert_tables_equal(tables.write_table(df, str(tmp_path / "out"), "csv"), df)


def test_write_table_overwrites_only_previous_output(spark, tmp_path):
    for _ in range(2):
        tables.write_table(spark.range(3), str(tmp_path))
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("keep me")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            tables.write_table(spark.range(1), str(path))
    assert unrelated_file.read_text() == "keep me"


def test_json_is_replaced_on_write_and_truncated_json_reads_as_none(spark, tmp_path):
    path = str(tmp_path / "deep" / "report.json")
    storage.write_json(spark, path, {"a": "a much longer document"})
    storage.write_json(spark, path, {"é": 0.1 + 0.2})
    assert storage.read_json(spark, path) == {"é": 0.1 + 0.2}
    assert [file.name for file in (tmp_path / "deep").glob("[!.]*")] == ["report.json"]
    with open(path, encoding="utf-8") as reader:
        storage.write_json(spark, path, {})
        assert "é" in reader.read()
    (tmp_path / "cut.json").write_text('{"a": ')
    assert storage.read_json(spark, str(tmp_path / "cut.json")) is None


def test_upsert_recovers_from_interrupted_commit_without_data_loss(
    spark, tmp_path, monkeypatch
):
    table_path = tmp_path / "table"

    def upsert(*rows):
        changes_df = create_small_frame(spark, rows, "id int, value string, part int")
        tables.upsert(
            changes_df, str(table_path), ["id"], "part", str(tmp_path / "staging")
        )

    def fail_mid_commit(*_):
        for file in table_path.glob("part=1/*.parquet"):
            file.unlink()
        raise InterruptedError

    upsert((1, "old", 1), (2, "kept", 1), (3, "elsewhere", 2))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", fail_mid_commit)
        upsert((1, "new", 1), (4, "added", 1))
    upsert((4, "added", 1))
    actual = dict(spark.read.parquet(str(table_path)).select("id", "value").collect())
    assert actual == {1: "new", 2: "kept", 3: "elsewhere", 4: "added"}


def test_explorer_view_is_empty_when_predictions_are_missing(spark, tmp_path):
    view_df = prediction_explorer_view(spark, str(tmp_path))
    assert view_df.collect() == [] and "confidence" in view_df.columns


def test_work_dirs_use_checkpoint_dir_when_configured(spark):
    base_dir = spark.conf.get(workspace.CHECKPOINT_DIR_KEY, tempfile.gettempdir())
    assert storage.is_within(
        spark, workspace.create_unique_location(spark, "test"), base_dir
    )


def test_temporary_folder_cleans_up_on_error_and_preserves_siblings(spark, tmp_path):
    (tmp_path / "neighbour").write_text("stays")
    with pytest.raises(KeyError), storage.temporary_folder(
        spark, str(tmp_path)
    ) as temp_dir:
        storage.write_json(spark, storage.join(temp_dir, "inner", "draft.json"), {})
        raise KeyError
    assert [path.name for path in tmp_path.iterdir()] == ["neighbour"]


def test_checkpoint_is_deleted_once_unreferenced(spark):
    def get_checkpoint_path(df):
        return df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()

    derived_df = workspace.checkpoint(spark.range(5)).filter("id > 2")
    unreferenced_path = get_checkpoint_path(workspace.checkpoint(spark.range(5)))
    deadline = time.monotonic() + 60
    while storage.exists(spark, unreferenced_path) and time.monotonic() < deadline:
        gc.collect()
        spark._jvm.System.gc()
        time.sleep(0.5)
    assert not storage.exists(spark, unreferenced_path)
    assert derived_df.count() == 2


def test_cluster_requires_checkpoint_dir_config():
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
        workspace.create_local_temp_dir("yarn")
