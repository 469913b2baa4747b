"""Tests for versioned tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from pagetempo.operators.upserts import upsert
from pagetempo.plans.summary.rebuild import publish_summary
from pagetempo.site_data import SiteData
from pagetempo.sources.changes import with_tombstones
from pagetempo.sources.folders import NULL_PARTITION, Folder
from pagetempo.sources.scratch import (
    LoopCheckpointer,
    Workspace,
    materialize,
    release_scratch,
    get_shared_folder,
)
from pagetempo.sources.tables import CROWDED_FOLDERS, VersionedTable
from tests.compare import to_sorted_tuples


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(
        spark, f"{tmp_path}/numbers", {"parity": col("id") % 2}, ["id"]
    )


def numbers(df) -> list[int]:
    return [number for (number,) in to_sorted_tuples(df)]


def test_replace_drops_stale_partitions_and_preserves_reader_snapshot(spark, table):
    table.replace(spark.range(4))
    snapshot_df = table.read()
    table.replace(spark.range(10, 11))
    assert numbers(table.read()) == [10]
    assert numbers(snapshot_df) == [0, 1, 2, 3]
    assert len(table.retired_folders()) == 2


def test_interrupted_write_leaves_table_unchanged_and_can_be_retried(
    spark, table, fail_commit
):
    table.replace(spark.range(2))
    fail_commit("numbers")
    with pytest.raises(InterruptedError):
        table.replace(spark.range(5, 7))
    assert numbers(table.read()) == [0, 1]
    table.replace(spark.range(5, 7))
    assert numbers(table.read()) == [5, 6]


def test_commit_from_stale_version_is_rejected(spark, table):
    base_version, df = table.version(), spark.range(2)
    staged = table.stage(df)
    table.replace(spark.range(7, 8))
    with pytest.raises(FileExistsError):
        table.commit(base_version, df.schema, staged)
    assert numbers(table.read()) == [7]


def test_replayed_batch_is_ignored(spark, table):
    for batch_id in (0, 0, 1, 1):
        table.append(spark.range(batch_id, batch_id + 1), batch_id=batch_id)
    assert numbers(table.read()) == [0, 1]


def test_partition_with_many_appends_is_compacted_into_one_folder(spark, table):
    for i in range(CROWDED_FOLDERS + 1):
        table.without_shuffle().append(spark.range(2 * i, 2 * i + 1, numPartitions=1))
    assert len(table.version().folders) == 1
    assert numbers(table.read()) == list(range(0, 2 * CROWDED_FOLDERS + 1, 2))


def test_compacted_folders_are_rewritten_only_when_their_tier_exceeds_threshold(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr("pagetempo.sources.tables.CROWDED_FOLDERS", 2)
    for i in range(10):
        table.append(spark.range(2 * i, 2 * i + 1))
    assert len(table.version().folders) == 2 and numbers(table.read()) == list(
        range(0, 20, 2)
    )
    assert (
        sum(pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet"))
        == 10 + 9 + 9
    )


def test_keyed_table_readers_see_only_latest_non_deleted_rows(
    spark, tmp_path, monkeypatch
):
    def make_stock_df(values: str):
        return spark.sql(f"VALUES {values} AS rows(id, shelf, price)")

    monkeypatch.setattr("pagetempo.sources.tables.CROWDED_FOLDERS", 2)
    reader = VersionedTable(spark, str(tmp_path), {"place": col("shelf")})
    writer = VersionedTable(
        spark, reader.root, reader.partition_by, key=["id"], name="stock"
    )
    writer.append(make_stock_df("(1, 'a', 10), (2, 'a', 20), (NULL, 'a', 30)"))
    for price in (31, 32, 33):
        writer.append(make_stock_df(f"(CAST(NULL AS INT), 'a', {price})"))
    writer.append(
        with_tombstones(
            make_stock_df("(1, 'b', 11), (2, 'a', 21)"),
            make_stock_df("(1, 'a', 0), (2, 'a', 0)").drop("price"),
        )
    )
    for _ in range(2):
        for actual_df in (reader.read(), spark.table("stock").drop("place")):
            assert to_sorted_tuples(actual_df) == [
                (None, "a", 33),
                (1, "b", 11),
                (2, "a", 21),
            ]
        reader.append(make_stock_df("(2, 'a', 21)"))


def test_commit_log_is_listed_only_once(spark, table, monkeypatch):
    table.replace(spark.range(1))
    VersionedTable(spark, table.root, table.partition_by).append(spark.range(1, 2))
    monkeypatch.delattr(Folder, "find_last")
    assert numbers(table.read()) == [0, 1]


def test_upsert_does_not_rewrite_unaffected_partitions(spark, table):
    table.replace(spark.range(4))
    odd_folder = table.version().folders[1]
    upsert(table, {"parity=0"}, spark.range(1), spark.range(8, 9))
    assert numbers(table.read()) == [1, 2, 3, 8]
    assert odd_folder in table.version().folders


def test_read_raises_for_missing_table_but_not_for_empty_table(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(0))
    assert table.read().columns == ["id"] and table.read().isEmpty()


def test_summary_is_partitioned_by_utc_day_and_sorted_by_metric(
    spark, odd_site, tmp_path
):
    publish_summary(SiteData(spark, odd_site).daily_events(), str(tmp_path))
    files = list(tmp_path.glob("write=*/event_day=*/*.parquet"))
    assert len(files) == len({file.parent for file in files}) > 20
    for file in files:
        columns = pq.ParquetFile(file).read().to_pydict()
        day = file.parent.name.removeprefix("event_day=")
        assert set(columns["event_date"]) == {
            None if day == NULL_PARTITION else day.replace("-", "")
        }
        assert columns["metric_name"] == sorted(columns["metric_name"])


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file:"))


def test_workspace_uses_shared_folder_and_deletes_only_its_own_files(spark):
    session_file = get_first_input_file(materialize(spark.range(3)))
    with Workspace(spark) as workspace:
        workspace_file = get_first_input_file(workspace.materialize(spark.range(3)))
        assert (
            workspace_file.is_relative_to(
                get_shared_folder(spark).removeprefix("file:")
            )
            and workspace_file.exists()
        )
    assert session_file.exists() and not workspace_file.exists()


def test_release_scratch_deletes_only_own_files_and_keeps_session_usable(spark):
    other_session = spark.newSession()
    retained_file, released_file = (
        get_first_input_file(materialize(session.range(3)))
        for session in (spark, other_session)
    )
    release_scratch(other_session)
    assert (
        retained_file.exists()
        and not released_file.exists()
        and numbers(materialize(other_session.range(2))) == [0, 1]
    )


def test_loop_checkpointer_keeps_only_latest_checkpoint(spark):
    checkpointer = LoopCheckpointer()
    first_df = checkpointer.store(spark.range(3))
    second_df = checkpointer.store(first_df.select((col("id") + 1).alias("id")))
    assert (
        numbers(second_df) == [1, 2, 3] and not get_first_input_file(first_df).exists()
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        get_shared_folder(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
