"""Tests that incremental appends and merges are idempotent and independent of load order."""

import pyarrow.parquet as pq
import pytest

from gatelag.operators import sieve
from gatelag.plans import increments
from gatelag.session import default_settings
from gatelag.sources import tables
from tests.comparing import assert_tables_equal
from tests.made_up import make_raw_table, record, write


@pytest.fixture
def load(spark):
    return lambda *records: spark.createDataFrame(make_raw_table(records))


def test_append_reuses_base_bounds_and_skips_duplicates(load, tmp_path):
    table_path = str(tmp_path)
    increments.write_base(
        load(*(record(10 * n, dep_delay=str(n)) for n in (1, 2, 3, 4))), table_path
    )
    base_files = {file: file.read_bytes() for file in tmp_path.glob("*.parquet")}

    new_records = [record(15, dep_delay="500"), record(99, dep_delay="-500")]
    increments.append_load(load(new_records[0]), table_path)
    result_df = increments.append_load(
        load(*new_records, record(10, dep_delay="1")), table_path
    )

    assert sorted(
        result_df.select("record_id", "appended", "dep_delay_clean").collect()
    ) == [
        (10, False, 1),
        (15, True, 7.75),
        (20, False, 2),
        (30, False, 3),
        (40, False, 4),
        (99, True, -2.75),
    ]
    assert all(file.read_bytes() == content for file, content in base_files.items())


def test_task_files_from_aborted_append_are_not_committed(load, tmp_path):
    increments.write_base(load(record(1)), str(tmp_path))
    orphaned_file = (
        tmp_path / "_temporary" / "0" / "task_1_0001_m_000000" / "part-00000.parquet"
    )
    write(pq.read_table(tmp_path), orphaned_file)
    assert increments.append_load(load(record(2)), str(tmp_path)).count() == 2


def test_append_requires_base_table(load, tmp_path):
    with pytest.raises(FileNotFoundError, match="base table"):
        increments.append_load(load(record(1)), str(tmp_path))


@pytest.mark.parametrize("job", ["write_base", "append_load", "merge_load"])
def test_load_without_record_id_is_rejected(job, load, tmp_path):
    with pytest.raises(ValueError, match="record_id"):
        getattr(increments, job)(load(record(1)).drop("record_id"), str(tmp_path))


FIRST_BATCH = (
    record(5, "2021-03-05"),
    record(6, fl_date="2019-01-01"),
    record(7, origin="NA"),
)
SECOND_BATCH = (
    record(1, "2023-01-01", dep_delay="40"),
    record(2, "2023-01-01", dep_delay=None, fl_number="12.0"),
    record(3, "2023-06-01", crs_arr_time="900"),
    record(4, "2023-01-01", origin="aaa"),
)


def test_merge_keeps_latest_valid_record_regardless_of_load_order(
    spark, load, tmp_path
):
    def merge_batches(name, *batches):
        return [
            increments.merge_load(load(*batch), str(tmp_path / name))
            for batch in batches
        ][-1]

    merged_df = merge_batches("in order", FIRST_BATCH, SECOND_BATCH)
    assert sorted(merged_df.select("record_id", "dep_delay", "versions").collect()) == [
        (2, None, 3),
        (4, 5, 1),
        (6, 5, 1),
    ]
    assert_tables_equal(
        merge_batches("shuffled", SECOND_BATCH, FIRST_BATCH, SECOND_BATCH, FIRST_BATCH),
        merged_df,
    )
    quarantined_df = increments.read_quarantined_records(
        spark, str(tmp_path / "shuffled")
    )
    assert [row.record_id for row in quarantined_df.collect()] == [7]


def test_retry_completes_interrupted_merge(load, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "replace_partitions", raise_interrupted)
        increments.merge_load(load(*SECOND_BATCH), str(tmp_path))
    merged_df = increments.merge_load(load(*SECOND_BATCH), str(tmp_path))
    assert sorted(merged_df.select("record_id", "versions").collect()) == [
        (2, 2),
        (4, 1),
    ]


def test_merge_rewrites_only_affected_month_partitions(load, tmp_path):
    def snapshot_files():
        return {
            file: file.read_bytes()
            for file in (tmp_path / "current").glob("*/*.parquet")
        }

    days = ("2021-02-28", "2021-03-04", "2021-03-31", "2021-04-01")
    initial_batch = (record(i, fl_date=day) for i, day in enumerate(days))
    increments.merge_load(load(*initial_batch), str(tmp_path))
    before = snapshot_files()
    merged_df = increments.merge_load(
        load(record(9, "2022-01-01", dep_delay="77")), str(tmp_path)
    )
    changed_partitions = {
        file.parent.name for file, _ in before.items() ^ snapshot_files().items()
    }
    assert len(before) == 3 and changed_partitions == {"flight_month=2021-03-01"}
    actual = sorted(merged_df.select("record_id", "dep_delay", "versions").collect())
    assert actual == [(0, 5, 1), (2, 5, 1), (3, 5, 1), (9, 77, 2)]


def get_shuffle_write_bytes(spark):
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()


def test_merge_shuffles_full_records_only_when_writing_log(spark, load, tmp_path):
    row_count, padding_bytes = 400, 20_000
    # Add incompressible padding so that full records, not keys, dominate the shuffle size.
    digests = f"transform(sequence(1, {padding_bytes // 32}), n -> sha2(concat(record_id, '-', n), 256))"
    padding_expr = f"unhex(array_join({digests}, '')) AS padding"
    initial_batch = [record(i, fl_number=str(i)) for i in range(row_count)]
    update_batch = [record(row_count, "2023-01-01", fl_number="7")]
    bytes_before = get_shuffle_write_bytes(spark)
    with default_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for batch in (initial_batch, update_batch):
            padded_df = load(*batch).selectExpr("*", padding_expr)
            stored_df = tables.write_table(
                padded_df.coalesce(1), str(tmp_path / f"load-{len(batch)}")
            )
            merged_df = increments.merge_load(stored_df, str(tmp_path / "merged"))
    assert (
        get_shuffle_write_bytes(spark) - bytes_before < 2.5 * row_count * padding_bytes
    )
    assert merged_df.count() == row_count
    assert merged_df.filter("versions > 1").select("record_id").collect() == [
        (row_count,)
    ]


@pytest.mark.parametrize("cells", [1, sieve.CELLS])
def test_merge_of_time_overlapping_loads_is_independent_of_filter_size(
    cells, load, tmp_path, monkeypatch
):
    monkeypatch.setattr(sieve, "CELLS", cells)
    versions = [(f"2022-01-{i * 7 % 28 + 1:02}", i, i % 90) for i in range(120)]
    for batch in (versions[::4] + versions[1::4], versions[2::4] + versions[3::4]):
        records = (
            record(i, day, fl_number=str(flight_no)) for day, i, flight_no in batch
        )
        merged_df = increments.merge_load(load(*records), str(tmp_path))
    expected = [
        (max(versions[flight_no::90])[1], len(versions[flight_no::90]))
        for flight_no in range(90)
    ]
    assert sorted(merged_df.select("record_id", "versions").collect()) == sorted(
        expected
    )


def test_merge_compacts_partition_with_many_small_files(load, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "_MOST_SMALL_FILES", 1)
    for i in range(3):
        merged_df = increments.merge_load(
            load(record(i, fl_number=str(i))), str(tmp_path)
        )
    assert (
        merged_df.count() == 3
        and len(list((tmp_path / "current").glob("*/*.parquet"))) == 1
    )
