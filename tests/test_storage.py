"""Tests for state tables, append tables and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit, raise_error

from earshot.storage.append_table import AppendTable
from earshot.storage.paths import OwnedPath
from earshot.storage.scratch import (
    create_scratch_dir,
    scratch_scope,
    get_checkpoint_dir,
)
from earshot.storage.state_table import StateTable, delete_if, publish_table

SCHEMA = "key string, value bigint"


@pytest.fixture
def rows(spark):
    return lambda **values: spark.createDataFrame(list(values.items()), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> StateTable:
    table = StateTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(rows(a=1, b=1), 0, {"step": "first"})
    table.upsert(rows(a=2, c=None), 2, {"step": "second"})
    table.upsert(rows(a=None, b=0).select("*", delete_if(col("key") == "b")), 5)
    table.upsert(rows(b=7), 6)
    return table


STATES = {
    0: {"a": 1, "b": 1},
    2: {"a": 2, "b": 1, "c": None},
    5: {"a": None, "c": None},
    6: {"a": None, "b": 7, "c": None},
}


def states(table: StateTable) -> dict:
    return {
        version: dict(table.read(version).collect()) for version in table.versions()
    }


def test_reopened_table_reads_all_versions(spark, tmp_path, table):
    reader = StateTable.open(spark, str(tmp_path))
    assert states(reader) == STATES
    assert dict(reader.read(4).collect()) == STATES[2]
    assert reader.read(-1).collect() == []
    assert reader.notes(2) == {"step": "second"}


def test_duplicate_and_stale_writes_are_ignored(table, rows):
    table.upsert(rows(a=99), 6)
    table.replace(rows(a=99), 3)
    assert states(table) == STATES


def test_failed_write_leaves_no_version_or_staged_files(tmp_path, table, rows):
    with pytest.raises(Exception, match="broken"):
        table.upsert(rows(a=3).withColumn("value", raise_error(lit("broken"))), 7)
    assert table.versions() == list(STATES)
    assert not list(tmp_path.glob("_draft*/**/*.parquet"))


def test_snapshot_read_is_isolated_from_later_writes(table, rows):
    version, snapshot_df = table.read_latest()
    table.replace(rows(z=0))
    table.tidy()
    assert (version, dict(snapshot_df.collect())) == (6, STATES[6])


def test_compaction_retains_latest_versions_and_is_idempotent(table):
    for _ in range(2):
        table.compact(keep=3)
        assert states(table) == {version: STATES[version] for version in (2, 5, 6)}
    assert table.notes(2) == {"step": "second"}
    assert [Path(directory).name for directory in table.retired_folders()] == [
        "table_version=0",
        "table_version=2",
    ]
    with pytest.raises(LookupError, match="retired"):
        table.read(0)


def test_failed_compaction_preserves_all_versions(table, monkeypatch):
    monkeypatch.setattr(
        OwnedPath, "publish", Mock(side_effect=OSError("simulated crash"))
    )
    with pytest.raises(OSError):
        table.compact(keep=1)
    assert states(table) == STATES


def test_cleanup_deletes_only_expired_directories_owned_by_writer(
    spark, tmp_path, table, rows
):
    writer = StateTable.open(spark, str(tmp_path))
    writer.upsert(rows(d=1), 7)
    writer.compact(keep=1)
    writer.tidy(grace_seconds=0)

    assert sorted(path.name for path in (tmp_path / "changes").iterdir()) == [
        f"table_version={n}" for n in STATES
    ]
    assert states(writer) == {7: {**STATES[6], "d": 1}}


def test_key_matching_is_null_safe(spark, tmp_path):
    table = publish_table(
        spark.createDataFrame([(None, 1), ("a", 1)], SCHEMA), str(tmp_path), ["key"]
    )
    table.upsert(spark.createDataFrame([(None, 2)], SCHEMA), 1)

    assert dict(table.read().collect()) == {None: 2, "a": 1}
    assert table.read(
        matching=spark.createDataFrame([(None,)], "key string")
    ).collect() == [(None, 2)]


def test_table_without_keys_keeps_latest_row(spark, tmp_path, rows):
    table = StateTable(spark, str(tmp_path), SCHEMA, keys=[])
    for version in range(4):
        table.upsert(rows(total=version), version)
    table.compact(keep=3)
    assert states(table) == {version: {"total": version} for version in (1, 2, 3)}


def test_redeclaring_table_with_different_keys_raises(spark, tmp_path):
    StateTable(spark, str(tmp_path), SCHEMA, ["key"])
    with pytest.raises(ValueError, match="other columns or keys"):
        StateTable(spark, str(tmp_path), SCHEMA, ["value"])


def test_append_is_idempotent_per_epoch(spark, tmp_path, rows):
    table = AppendTable(spark, str(tmp_path), SCHEMA)
    assert table.read().collect() == []
    for epoch, batch_df in [(0, rows(a=1)), (1, rows(b=2)), (1, rows(c=3))]:
        table.append(batch_df, epoch)

    assert sorted(table.read().collect()) == [("a", 1), ("b", 2)]
    assert table.read(before=1).collect() == [("a", 1)]
    assert sorted(spark.read.parquet(str(tmp_path)).collect()) == [
        ("a", 1, 0),
        ("b", 2, 1),
    ]


def test_scratch_dir_is_created_under_checkpoint_dir_and_deleted_on_scope_exit(spark):
    outer_dir = Path(create_scratch_dir(spark, "outer"))
    with scratch_scope():
        inner_dir = Path(create_scratch_dir(spark, "inner"))
        assert (
            inner_dir.parent == Path(get_checkpoint_dir(spark)) and inner_dir.exists()
        )
    assert outer_dir.exists() and not inner_dir.exists()


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(mock_spark)
