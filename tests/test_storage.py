"""Tests for scratch storage, partitioned tables and keyed table upserts."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from gigledger.sources.keyed_table import KeyedTable
from gigledger.sources.scratch import (
    materialize,
    materialize_result,
    create_scratch_folder,
    scratch_scope,
    get_scratch_root,
)
from gigledger.sources.tables import overwrite_event_table
from tests.support import get_file_mtimes, collect_tuples


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5).selectExpr("uuid() AS drawn"))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )
    assert materialized_df.union(materialized_df).distinct().count() == 5


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_root_requires_checkpoint_dir_on_cluster(master):
    session = Mock(conf={})
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(session)


def test_scratch_scope_removes_only_its_own_folders(spark):
    outer_dir = create_scratch_folder(spark)
    with scratch_scope():
        inner_dir = create_scratch_folder(spark)
        assert Path(inner_dir).exists()
    assert Path(outer_dir).exists() and not Path(inner_dir).exists()


def test_output_file_count_scales_with_partition_size(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    ids_df = session.range(80_000, numPartitions=8)
    events_df = ids_df.selectExpr(
        "IF(id % 100 = 0, 2005, 2024) AS edition", "xxhash64(id) AS content"
    )
    overwrite_event_table(events_df, str(tmp_path))
    assert len(get_file_mtimes(tmp_path / "edition=2024")) == 8
    assert len(get_file_mtimes(tmp_path / "edition=2005")) == 1


def test_upsert_keeps_latest_rows_across_compactions_and_replays(spark, tmp_path):
    schema = {"id": "bigint", "version": "int"}
    table = KeyedTable(spark, str(tmp_path), ["id"], schema)
    assert table.read().isEmpty()

    expected = {}
    for batch_id in range(5):
        batch_df = spark.range(batch_id, batch_id + 3)
        table.upsert(batch_df.selectExpr("id", f"{batch_id} AS version"), batch_id)
        table.upsert(batch_df.selectExpr("id", "-1 AS version"), batch_id)
        expected.update(dict.fromkeys(range(batch_id, batch_id + 3), batch_id))
        assert sorted(collect_tuples(table.read())) == sorted(expected.items())
    assert [commit.number for commit in table.live_commits()] == [4]


def test_small_batches_avoid_full_table_scan_and_rewrite(spark, tmp_path):
    schema = {"id": "bigint", "version": "int"}
    table = KeyedTable(
        spark, str(tmp_path), ["id"], schema, order="id", rows_per_file=1000
    )
    table.upsert(spark.range(30_000).selectExpr("id", "0 AS version"), 0)
    mtimes_before = get_file_mtimes(tmp_path)
    for batch_id in range(1, 41):
        batch_df = spark.range(batch_id, 30_000, 29_000, numPartitions=1)
        table.upsert(batch_df.selectExpr("id", f"{batch_id} AS version"), batch_id)

    mtimes_after = get_file_mtimes(tmp_path)
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and len(mtimes_after) <= len(mtimes_before) + 8
    )
    matched_df = table.matching(spark.range(7, 30_000, 29_000))
    assert sorted(collect_tuples(matched_df)) == [(7, 7), (29_007, 7)]
    assert sum("0000000000-changes" in path for path in matched_df.inputFiles()) == 2
    assert collect_tuples(table.read().selectExpr("count(*)", "sum(version)")) == [
        (30_000, 40 * 41)
    ]


def test_writer_retains_superseded_folders_from_previous_writers(spark, tmp_path):
    for batch_id in range(4):
        table = KeyedTable(spark, str(tmp_path), ["id"], {"id": "bigint"})
        table.upsert(spark.range(1), batch_id)
    assert [Path(folder).exists() for folder in table.superseded_folders()] == [
        True,
        True,
    ]


def test_materialize_result_removes_intermediate_folders(spark):
    scratch_dirs = []

    def compute():
        scratch_dirs.append(create_scratch_folder(spark))
        return materialize(spark.range(3))

    assert (
        materialize_result(spark, compute).count() == 3
        and not Path(scratch_dirs[0]).exists()
    )
