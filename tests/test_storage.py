"""Tests for atomic warehouse writes and scratch tables on shared storage."""

from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from fundsift.sources import scratch
from fundsift.sources.warehouse import KeyedTable
from tests.support.compare import assert_rows
from tests.support.tables import make_df, setting

SCHEMA = "key string, value bigint"


def _local_path(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path)


def test_failed_write_preserves_last_committed_version(spark, warehouse):
    def fail_verification(_):
        raise ValueError("wrong count")

    table = warehouse.table("figures")
    table.replace(make_df(spark, [("a", 1)], SCHEMA))
    snapshot_df = table.read()
    with pytest.raises(ValueError, match="wrong count"):
        table.replace(make_df(spark, [("b", 2)], SCHEMA), verify=fail_verification)
    assert_rows(table.read(), [("a", 1)])

    table.replace(make_df(spark, [("c", 3)], SCHEMA))
    assert_rows(table.read(), [("c", 3)])
    assert_rows(snapshot_df, [("a", 1)])
    assert len(table.superseded_folders()) == 1
    assert len(table.unfinished_folders()) == 1


def test_missing_table_reads_as_empty_only_when_schema_is_provided(warehouse):
    assert warehouse.table("figures", SCHEMA).read().collect() == []
    with pytest.raises(FileNotFoundError):
        warehouse.table("figures").read()


def test_append_once_is_idempotent_per_batch_id(spark, warehouse, monkeypatch):
    monkeypatch.setattr("fundsift.sources.warehouse._MARKERS_PER_PAGE", 2)
    table = warehouse.table("log", SCHEMA)
    for batch_id in (1, 10, 10):
        table.append_once(make_df(spark, [("batch", batch_id)], SCHEMA), batch_id)
    assert_rows(table.read(), [("batch", 1), ("batch", 10)])

    table.replace(table.read())
    table.append_once(make_df(spark, [("batch", 11)], SCHEMA), 11)
    assert_rows(table.read(), [("batch", 1), ("batch", 10), ("batch", 11)])
    assert len(table.current_folders()) == 2


def test_upsert_replaces_by_key_and_compacts_above_max_parts(spark, warehouse):
    table = KeyedTable(spark, warehouse.path("keyed"), ["key"], max_parts=2)
    table.upsert(make_df(spark, [("a", 1), (None, 1), ("b", 1)], SCHEMA))
    table.upsert(make_df(spark, [("a", 2), (None, 2)], SCHEMA))
    assert_rows(table.read(), [("a", 2), (None, 2), ("b", 1)])
    assert_rows(
        table.read(matching=make_df(spark, [(None,)] * 2, "key string")), [(None, 2)]
    )

    table.upsert(make_df(spark, [("b", 0)], SCHEMA))
    assert len(table.current_folders()) == 1
    table.upsert(make_df(spark, [("a", -1)], SCHEMA))
    assert_rows(table.read(), [("a", -1), (None, 2), ("b", 0)])


def test_appended_parts_are_compacted_without_rewriting_large_base(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("fundsift.sources.warehouse._MARKERS_PER_PAGE", 3)
    table = warehouse.table("log")
    table.replace(spark.range(100, 100_000, numPartitions=1))
    base_dir = table.latest_folder()
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 5, 6):
        table.append_once(spark.range(batch_id, batch_id + 1), batch_id, max_parts=3)
    assert len(table.current_folders()) <= 4 and table.current_folders()[-1] == base_dir
    assert_rows(table.read().filter("id <= 100"), [(n,) for n in (*range(7), 100)])


def test_key_lookup_reads_only_matching_buckets(spark, warehouse):
    table = KeyedTable(spark, warehouse.path("keyed"), ["key"], buckets=4, max_parts=2)
    for rows in (
        [],
        [(f"k{n}", 0) for n in range(40)],
        [("k7", 1)],
        [("k7", 2), (None, 2)],
    ):
        assert_rows(table.upsert(make_df(spark, rows, SCHEMA)), rows)
    assert table.read().count() == 41
    result_df = table.read(matching=make_df(spark, [("k7",)], "key string"))
    # Corrupt all other buckets so that the read fails unless they are pruned.
    files = list(Path(table.path).glob("*/*/*.parquet"))
    matching_buckets = {
        f.parent.name
        for f in files
        if "k7" in pq.ParquetFile(f).read()["key"].to_pylist()
    }
    for file in files:
        if file.parent.name not in matching_buckets:
            file.write_bytes(b"x" * file.stat().st_size)
    assert len(matching_buckets) == 1
    assert_rows(result_df, [("k7", 2)])


def test_precedence_column_overrides_upsert_order(spark, warehouse):
    table = warehouse.keyed_table("keyed", ["key"], precedence="value")
    table.upsert(make_df(spark, [("a", 9), ("b", None)], SCHEMA))
    table.upsert(make_df(spark, [("a", 3), ("b", 3)], SCHEMA))
    assert_rows(table.read(), [("a", 9), ("b", 3)])


def test_scratch_tables_use_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    with setting(session, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", False):
        session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert _local_path(scratch.materialize(session.range(3))).is_relative_to(tmp_path)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_spark, "table")


def test_scratch_scope_drops_only_tables_created_in_scope(spark):
    outer_file = _local_path(scratch.materialize(spark.range(3)))
    with scratch.scratch_scope(spark):
        scoped_file = _local_path(scratch.materialize(spark.range(3)))
        assert scoped_file.exists()
    assert outer_file.exists()
    assert not scoped_file.exists()


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    state = scratch.IterationState()
    first_df = state.advance(spark.range(3))
    first_file = _local_path(first_df)
    assert_rows(state.advance(first_df.selectExpr("id + 1")), [(1,), (2,), (3,)])
    assert not first_file.exists()
