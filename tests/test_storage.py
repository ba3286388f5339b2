"""Tests for table and snapshot writes, including isolation from failed and concurrent writes."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from mainsight.session import get_scratch_dir
from mainsight.storage import tables
from mainsight.storage.buckets import BucketedTable
from mainsight.storage.snapshots import SnapshotStore
from mainsight.storage.tables import ConcurrentWriteError, TableNotFoundError, Table
from tests.building import collect_sorted
from tests.comparing import collect_rows


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table"), key=["name", "day"], partition_by="day"
    )


@pytest.fixture
def days(spark):
    def make_df(*rows):
        values = ", ".join(
            f"('{name}', DATE '2026-01-{day:02d}', {value})"
            for name, day, value in rows
        )
        return spark.sql(f"VALUES {values}").toDF("name", "day", "value")

    return make_df


def test_upsert_writes_only_affected_partitions(table, days):
    assert table.upsert(days(("a", 1, 10), ("a", 2, 20), ("b", 2, 21))) == 3
    unaffected_files = table.read(["2026-01-01"]).inputFiles()
    assert table.upsert(days(("a", 2, 22), ("c", 3, 30))) == 2
    assert collect_sorted(table.read(), "name", "value") == [
        ("a", 10),
        ("a", 22),
        ("b", 21),
        ("c", 30),
    ]
    assert table.read(["2026-01-01"]).inputFiles() == unaffected_files
    assert [Path(folder).parts[-2:] for folder in table.superseded_folders()] == [
        ("version=1", "day=2026-01-02")
    ]


def test_upsert_skips_unchanged_rows_and_rewrites_only_changed_piece(
    spark, tmp_path, days
):
    table = Table(
        spark, str(tmp_path), key=["name", "day"], partition_by="day", pieces=4
    )
    rows = [
        (name, day, "NULL" if name == "b" else 1)
        for name in "abcdefghijkl"
        for day in (1, 2)
    ]
    table.upsert(days(*rows))
    initial_files = set(table.read().inputFiles())
    assert table.upsert(days(*rows)) == 24 and [
        path.name for path in tmp_path.iterdir()
    ] == ["version=1"]

    reopened_table = Table(spark, str(tmp_path), table.key, table.partition_by)
    assert reopened_table.upsert(days(("a", 1, 1), ("b", 2, 7))) == 2
    (rewritten_file,) = set(table.read().inputFiles()) - initial_files
    assert (
        "version=2/day=2026-01-02/piece=" in rewritten_file and len(initial_files) > 4
    )
    assert table.read().count() == 24 and collect_sorted(
        table.read(["2026-01-02"]).filter("value > 1"), "name"
    ) == ["b"]
    assert len(table.superseded_folders()) == 1


@pytest.mark.parametrize(
    ("sort", "partition_by"), [(Table, "day"), (Table, None), (BucketedTable, "day")]
)
def test_upsert_appends_new_keys_and_rewrites_piece_on_update(
    spark, tmp_path, days, sort, partition_by
):
    table = sort(spark, str(tmp_path), ["name", "day"], partition_by)
    table.upsert(days(("a", 1, 10), ("b", 1, 20)))
    initial_files = set(table.read().inputFiles())
    live_df = table.live()
    assert table.upsert(days(("b", 1, 20), ("c", 1, 30))) == 2
    assert collect_sorted(
        spark.read.parquet(*set(table.read().inputFiles()) - initial_files), "value"
    ) == [30]
    assert (
        collect_sorted(table.read(), "value")
        == collect_sorted(live_df, "value")
        == [10, 20, 30]
    )
    assert table.superseded_folders() == []

    table.upsert(days(("c", 1, 31), ("d", 2, 40)))
    assert (
        collect_sorted(table.read(), "value")
        == collect_sorted(live_df, "value")
        == [10, 20, 31, 40]
    )
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "version=1",
        "version=2",
    ]


def test_appended_rows_are_preserved_across_writes_and_compacted(
    table, days, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS_PER_PIECE", 3)
    file_counts = []
    for name, day in zip("abcde", (1, 1, 2, 1, 1), strict=True):
        table.upsert(days((name, day, 0)))
        file_counts.append(len(table.read(["2026-01-01"]).inputFiles()))
    assert file_counts == [1, 2, 2, 3, 1] and collect_sorted(
        table.read(), "name"
    ) == list("abcde")


def test_remove_deletes_appended_rows_and_is_noop_for_missing_rows(table, days):
    table.upsert(days(("a", 1, 10), ("a", 2, 20)))
    table.upsert(days(("b", 1, 11), ("b", 2, 21)))
    for _ in range(2):
        table.remove(days(("a", 1, 10), ("b", 1, 11), ("a", 2, 0), ("b", 2, 21)))
    assert (
        collect_sorted(table.read(), "value") == [20] and table.contents().version == 3
    )


def test_reads_are_snapshot_isolated_and_failed_write_leaves_table_unchanged(
    table, days
):
    table.upsert(days(("a", 1, 10)))
    snapshot_df = table.read()
    failing_expr = F.when(F.col("name") == "b", F.raise_error("disk full")).otherwise(1)
    with pytest.raises(Exception, match="disk full"):
        table.replace(
            days(("a", 1, 11), ("b", 2, 12))
            .repartition(2)
            .withColumn("value", failing_expr)
        )
    assert collect_sorted(table.read(), "value") == [10]
    table.upsert(days(("a", 1, 13)))
    assert collect_sorted(table.read(), "value") == [13]
    assert collect_sorted(snapshot_df, "value") == [10]
    assert [Path(folder).name for folder in table.superseded_folders()] == [
        "version=1",
        "version=2",
    ]


def test_upsert_aborts_on_concurrent_write(spark, tmp_path, table, days, monkeypatch):
    def read_with_concurrent_write(partitions, original_read=table.read):
        existing_df = original_read(partitions)
        Table(spark, str(tmp_path / "a table"), table.key, table.partition_by).upsert(
            days(("b", 1, 20))
        )
        return existing_df

    table.upsert(days(("a", 1, 10)))
    with monkeypatch.context() as patch, pytest.raises(ConcurrentWriteError):
        patch.setattr(table, "read", read_with_concurrent_write)
        table.upsert(days(("c", 1, 30)))
    assert collect_sorted(table.read(), "value") == [10, 20]


def test_replace_clears_partitions_with_no_remaining_rows(table, days):
    table.replace(days(("a", 1, 10), ("a", 2, 20), ("b", 2, 21), ("a", 3, 30)))
    table.replace_groups(
        days(("a", 1, 0), ("a", 2, 0)).drop("value"), days(("a", 2, 22))
    )
    assert collect_sorted(table.read(), "value") == [21, 22, 30]
    table.replace(days(("c", 4, 40)))
    assert collect_rows(table.read()) == [("c", date(2026, 1, 4), 40)]


def test_empty_batch_creates_empty_table_with_schema(table, days):
    with pytest.raises(TableNotFoundError):
        table.read()
    for _ in range(2):
        assert table.upsert(days(("a", 1, 10)).filter("value < 0")) == 0
    assert table.read().dtypes == [
        ("name", "string"),
        ("day", "date"),
        ("value", "int"),
    ]
    assert table.read().isEmpty()


def test_storing_existing_run_overwrites_only_its_snapshot(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    snapshots.store_runs(
        spark.sql("VALUES (1L, '001'), (2L, '002'), (3L, '002')").toDF("id", "run_id")
    )
    snapshots.store("001", spark.range(7, 8))
    assert collect_rows(snapshots.read("001")) == [(7, "001")]
    assert collect_rows(snapshots.read()) == [(2, "002"), (3, "002")]
    snapshots.store("003", spark.range(0))
    assert snapshots.run_ids() == ["001", "002", "003"] and snapshots.read().isEmpty()


def test_missing_snapshot_or_invalid_run_id_raises_descriptive_error(spark, tmp_path):
    snapshots = SnapshotStore(spark, str(tmp_path))
    with pytest.raises(TableNotFoundError, match="No snapshot is stored"):
        snapshots.read()
    snapshots.store("001", spark.range(1))
    with pytest.raises(
        TableNotFoundError, match="No snapshot of run 002.*the latest is 001"
    ):
        snapshots.read("002")
    with pytest.raises(ValueError, match="run id"):
        snapshots.store("../001", spark.range(1))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_dir_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
