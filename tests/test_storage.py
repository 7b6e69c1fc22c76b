"""Tests for table and snapshot read consistency after writes, retries and failures."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from ratecast.session import run_concurrently, scoped_setting
from ratecast.storage import files
from ratecast.storage.buckets import UpsertTable
from ratecast.storage.scratch import materialize, get_scratch_dir
from ratecast.storage.snapshots import SnapshotTable
from ratecast.storage.tables import Table
from tests.compare import collect_sorted_rows
from tests.samples import day

ROW_SCHEMA = "key int, version int, text string"
MAY, JUNE = day("2026-05-01"), day("2026-06-01")


@pytest.fixture
def table(spark, tmp_path) -> Table:
    return Table(spark, str(tmp_path / "table"), ROW_SCHEMA)


def test_table_is_empty_until_written(table):
    assert not table.exists()
    assert table.read().dtypes == [
        ("key", "int"),
        ("version", "int"),
        ("text", "string"),
    ]
    assert table.read().count() == 0


def test_tagged_append_is_idempotent_across_compactions(table, frame):
    df = frame([(1, 1, "a")], ROW_SCHEMA)
    table.append(df, tag="first")
    table.compact()
    table.compact()
    table.append(df, tag="first")
    table.append(df)
    assert collect_sorted_rows(table.read()) == [(1, 1, "a")] * 2


def test_delete_keeps_rows_where_predicate_is_null(table, frame):
    table.append(frame([(1, 1, "a"), (2, 1, None), (3, 1, "b")], ROW_SCHEMA))
    for _ in range(3):
        table.delete_where(F.col("text") == "a")
    assert collect_sorted_rows(table.read(), "key") == [(2,), (3,)]
    assert len(list(Path(table.path).glob("copy-*"))) == 2


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_uncommitted_write_is_not_visible(table, frame, write):
    table.replace(frame([(1, 1, "kept")], ROW_SCHEMA))
    with mock.patch(
        "ratecast.storage.files.create_marker", side_effect=OSError
    ), pytest.raises(OSError):
        write(table, frame([(2, 1, "lost")], ROW_SCHEMA))
    assert collect_sorted_rows(table.read(), "text") == [("kept",)]
    table.replace(frame([(3, 1, "next")], ROW_SCHEMA))
    assert collect_sorted_rows(table.read(), "text") == [("next",)]


@pytest.mark.parametrize(
    "rewrite", [Table.compact, lambda table: table.delete_where(F.col("key") == 0)]
)
def test_rewrite_preserves_concurrent_append(table, frame, rewrite):
    table.append(frame([(1, 1, "before")], ROW_SCHEMA))
    concurrent_df = frame([(2, 1, "meanwhile")], ROW_SCHEMA)
    write_text = files.write_text

    def append_then_write(*args):
        table.append(concurrent_df, tag="late")
        write_text(*args)

    with mock.patch.object(files, "write_text", append_then_write):
        rewrite(table)
    for _ in range(2):
        assert collect_sorted_rows(table.read(), "text") == [
            ("before",),
            ("meanwhile",),
        ]
        table.append(concurrent_df, tag="late")
        table.compact()


@pytest.fixture
def keyed(spark, tmp_path) -> UpsertTable:
    return UpsertTable(
        spark, str(tmp_path / "keyed"), ROW_SCHEMA, "key", ("key",), ("version",)
    )


def test_merge_resolves_conflicts_by_precedence_then_write_order_across_compactions(
    keyed, frame
):
    keyed.replace(
        frame(
            [
                (1, 5, "stored"),
                (2, 5, "stored"),
                (3, None, "stored"),
                (4, 1, "untouched"),
            ],
            ROW_SCHEMA,
        )
    )
    keyed.merge(frame([(1, 4, "older"), (2, 5, "equal"), (3, 0, "any")], ROW_SCHEMA))
    expected = [(1, 5, "stored"), (2, 5, "equal"), (3, 0, "any"), (4, 1, "untouched")]
    assert collect_sorted_rows(keyed.read()) == expected
    for n in range(8):
        keyed.merge(frame([(5, 1, f"merge {n}")], ROW_SCHEMA))
    assert collect_sorted_rows(keyed.read()) == [*expected, (5, 1, "merge 7")]
    assert max(map(len, keyed.folders())) == 1
    change_kinds = ["unchanged", "updated", "updated", "unchanged", "inserted"]
    assert collect_sorted_rows(keyed.read_with_changes(), "key", "change_kind") == list(
        enumerate(change_kinds, start=1)
    )
    assert len(list(Path(keyed.path).glob("write-*"))) < 8


def test_small_merge_writes_only_affected_bucket(spark, keyed, frame):
    keyed.replace(
        spark.range(20_000).selectExpr(
            "id AS key", "1 AS version", "md5(string(id)) AS text"
        )
    )
    initial_folders = keyed.folders()
    keyed.merge(frame([], ROW_SCHEMA))
    assert keyed.folders() == initial_folders
    for text in ("first", "second"):
        keyed.merge(update_df := frame([(7, 1, text)], ROW_SCHEMA))
    (bucket,) = keyed.buckets_of(update_df)
    assert [len(folders) for folders in keyed.folders()] == [
        3 if n == bucket else 1 for n in range(len(initial_folders))
    ]
    assert all(
        f"bucket={bucket}/" in path for path in keyed.read([bucket]).inputFiles()
    )
    for _ in range(2):
        assert collect_sorted_rows(keyed.read().where("key = 7")) == [(7, 1, "second")]
        keyed.compact([bucket])
    assert [
        n for n, folders in enumerate(keyed.folders()) if folders != initial_folders[n]
    ] == [bucket]
    assert keyed.read().count() == 20_000


def test_replace_buckets_rejects_rows_outside_target_buckets(keyed, frame):
    with pytest.raises(ValueError, match="not being replaced"):
        keyed.replace_buckets([], frame([(1, 1, "stray")], ROW_SCHEMA))
    assert not keyed.exists()


@pytest.mark.parametrize("file_format", ["parquet", "json"])
def test_snapshot_write_overwrites_only_target_date_partition(
    spark, tmp_path, frame, file_format
):
    schema = "snapshot_date date, kind string, n int"
    snapshots = SnapshotTable(
        spark, str(tmp_path / "snapshots"), schema, ("kind",), file_format
    )
    assert snapshots.read().count() == 0
    snapshots.write(frame([(MAY, "01", 1), (JUNE, "01", 2), (JUNE, "b", 3)], schema))
    snapshots.write(frame([(MAY, "01", 8), (JUNE, "01", 9)], schema), JUNE)
    assert collect_sorted_rows(snapshots.read()) == [(MAY, "01", 1), (JUNE, "01", 9)]
    assert collect_sorted_rows(snapshots.read(JUNE)) == [(JUNE, "01", 9)]
    snapshots.write(frame([], schema), JUNE)
    assert collect_sorted_rows(snapshots.read()) == [(MAY, "01", 1)]
    assert (
        snapshots.read(JUNE).count() == snapshots.read(day("2020-01-01")).count() == 0
    )


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    (file_path,) = materialize(spark.range(1, numPartitions=1), "example").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_dir(mock_spark, "example")


def test_concurrent_actions_complete_when_one_fails(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_scoped_setting_restores_previous_value(spark):
    with scoped_setting(spark, "spark.sql.shuffle.partitions", "3"), scoped_setting(
        spark, "example.key", "x"
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("example.key", None),
    ) == ("8", None)


def test_merge_on_read_shuffles_once_without_duplicating_precedence_columns(
    spark, tmp_path, frame, capsys
):
    upsert_table = UpsertTable(
        spark, str(tmp_path / "keyed"), ROW_SCHEMA, "key", ("key",), ("version",)
    )
    with scoped_setting(spark, "spark.ratecast.buckets", "1"):
        upsert_table.replace(frame([(n, 1, str(n)) for n in range(2000)], ROW_SCHEMA))
    upsert_table.merge(frame([(0, 1, None), (1, 0, "stale")], ROW_SCHEMA))
    upsert_table.read().explain()
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split(
        "Exchange hashpartitioning"
    )
    assert "Sort" not in pre_shuffle_plan and "max_by" not in post_shuffle_plan
    assert collect_sorted_rows(upsert_table.read().where("key < 2")) == [
        (0, 1, None),
        (1, 1, "1"),
    ]
