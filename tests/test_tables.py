"""Tests for result tables and scratch storage."""

from types import SimpleNamespace

import pytest

from linkloom.schema import INT, TEXT, layout
from linkloom.sources import filesystem, result_tables
from linkloom.sources.archive import Archive
from linkloom.sources.result_tables import (
    AppendTable,
    Commits,
    KeyedTable,
    publish,
    read_published,
)
from linkloom.sources.tables import create_metadata_df
from linkloom.sources.workspace import (
    Workspace,
    keeping_only_result,
    materialize,
    release,
    scratch_scope,
    shared_folder,
)
from tests.support import rows

KEY_VALUE_SCHEMA = layout(key=TEXT, value=INT)


def create_key_value_df(spark, **values):
    return create_metadata_df(spark, values.items(), KEY_VALUE_SCHEMA)


def test_uncommitted_write_is_not_visible_to_readers(spark, tmp_path):
    root = str(tmp_path / "odd [name]")
    with pytest.raises(FileNotFoundError):
        read_published(spark, root)
    publish(create_key_value_df(spark, a=1), root)
    with pytest.raises(OSError, match="stopped"), Commits(
        spark, root
    ).create() as commit_dir:
        create_key_value_df(spark, half=2).write.parquet(commit_dir)
        raise OSError("stopped")
    assert rows(read_published(spark, root)) == [("a", 1)]
    publish(create_key_value_df(spark, b=3), root)
    assert rows(read_published(spark, root)) == [("b", 3)]


def test_named_append_is_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    assert rows(table.read()) == []
    for name, value in (("batch-1", 1), ("batch-1", 2), ("batch-10", 3)):
        table.append(create_key_value_df(spark, a=value), name)
    assert rows(table.read()) == [("a", 1), ("a", 3)]
    assert rows(table.read("batch-1")) == [("a", 1)]


def test_compaction_bounds_directories_read_and_keeps_appends_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(result_tables, "MAX_FOLDERS", 3)
    table = AppendTable(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA)
    for batch_id in range(20):
        table.append(create_key_value_df(spark, a=batch_id), f"batch-{batch_id}")
        assert len({file.rpartition("/")[0] for file in table.read().inputFiles()}) <= 3
    assert rows(table.read("batch-2")) == [("a", 2)]
    table.commits.retire_superseded(Archive(spark, str(tmp_path / "archive")))
    table.append(create_key_value_df(spark, again=2), "batch-2")
    assert rows(table.read()) == [("a", batch_id) for batch_id in range(20)]


def test_concurrent_compactions_add_no_duplicates_and_preserve_in_flight_append(
    spark, tmp_path
):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    with table.commits.create("slow") as in_flight_dir:
        create_key_value_df(spark, slow=1).write.parquet(in_flight_dir)
        table.append(create_key_value_df(spark, quick=2), "quick")
        active_commits = table.commits.in_force()
        snapshot_df = table.read()
        for _ in range(2):
            with table.commits.fold(active_commits) as compaction_dir:
                snapshot_df.write.parquet(compaction_dir)
    assert rows(table.read()) == [("quick", 2), ("slow", 1)]


def test_small_merges_do_not_rewrite_large_table(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending=2)
    table.replace(spark.range(20_000).selectExpr("string(id) AS key", "0 AS value"))
    for changes in ({"1": 1, "2": 1}, {"1": None}, {"2": 2, "3": None}, {"3": 3}):
        table.merge(
            create_key_value_df(spark, **changes).selectExpr(
                "*", "value IS NULL AS deleted"
            )
        )
    assert [commit.name for commit in table.commits.in_force()] == ["snapshot", "fold"]
    assert len(table.commits.history("snapshot")) == 1
    assert rows(table.read().filter("key IN ('0', '1', '2', '3')")) == [
        ("0", 0),
        ("2", 2),
        ("3", 3),
    ]


def test_keyed_table_matches_reference_dict_across_merges_and_rewrites(
    spark, tmp_path, tmp_path_factory
):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_pending=3)
    expected = {}
    for changes in (
        {"a": 1, "x": None},
        {"a": 2, "b": 1},
        {"a": None},
        {"a": 3, "c": 1},
        {},
        {"b": None, "c": 2},
    ):
        table.merge(
            create_key_value_df(spark, **changes).selectExpr(
                "*", "value IS NULL AS deleted"
            )
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert rows(table.read()) == sorted(expected.items())
    assert [commit.name for commit in table.commits.history()].count("snapshot") == 2

    table.commits.retire_superseded(
        Archive(spark, str(tmp_path_factory.mktemp("archive")))
    )
    assert [commit.name for commit in table.commits.history()] == [
        "snapshot",
        "changes",
        "changes",
    ]
    assert rows(table.read()) == sorted(expected.items())


def test_materialize_writes_to_shared_folder(spark):
    file, *_ = materialize(create_key_value_df(spark, a=1)).inputFiles()
    assert filesystem.qualify_path(spark, file).startswith(
        filesystem.qualify_path(spark, shared_folder(spark))
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    outer_df = materialize(create_key_value_df(spark, a=1))
    with scratch_scope():
        scoped_files = materialize(outer_df).inputFiles()
    assert scoped_files and not any(
        filesystem.exists(spark, file) for file in scoped_files
    )
    assert rows(outer_df) == [("a", 1)]


def test_operator_cleans_up_intermediates_and_result_can_be_released(spark):
    intermediate_files = []

    @keeping_only_result
    def duplicate_rows(df):
        intermediate_df = materialize(df)
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.union(intermediate_df)

    result_df = duplicate_rows(create_key_value_df(spark, a=1))
    release(result_df.select("key"), None)
    assert intermediate_files and rows(result_df) == [("a", 1)] * 2
    release(result_df)
    assert not any(
        filesystem.exists(spark, file)
        for file in [*intermediate_files, *result_df.inputFiles()]
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def mock_cluster_session(conf: dict[str, str]) -> SimpleNamespace:
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(
            mock_cluster_session({"spark.checkpoint.dir": "hdfs:///checkpoints"})
        )
        == "hdfs:///checkpoints"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(mock_cluster_session({}))


def test_workspace_deletes_only_its_own_files(spark):
    own_workspace = Workspace(spark, "test")
    other_workspace = Workspace(spark, "test")
    for workspace in (own_workspace, other_workspace):
        filesystem.touch(spark, workspace.path("file"))
    for folder, name in (
        (other_workspace.root, "file"),
        (own_workspace.root, f"../{other_workspace.root.rpartition('/')[2]}/file"),
    ):
        with pytest.raises(ValueError, match="not made in the workspace"):
            own_workspace.retire(folder, [name])
    own_workspace.retire(own_workspace.root, ["file"])
    assert filesystem.exists(
        spark, other_workspace.path("file")
    ) and not filesystem.exists(spark, own_workspace.path("file"))
