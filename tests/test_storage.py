"""Tests for the commit log, hold store, other persisted tables and scratch directory."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from holdlake import errors
from holdlake.plans.layout import cluster_table
from holdlake.plans.load import insert_or_ignore
from holdlake.plans.summary import MonthlySummary
from holdlake.schema import HOLDS, INTEGER, TEXT, struct_of
from holdlake.scratch import materialize, scratch_scope
from holdlake.sources.editions import CommitLog
from holdlake.sources.filesystem import FileSystem
from holdlake.sources.frames import create_local_df
from holdlake.sources.store import LINES_PER_FILE, HoldStore
from holdlake.sources.tables import Tables
from holdlake.sources.versioned import UpsertTable
from tests.support import files_below, make_hold, sort_rows, rows

KEY_VALUE_SCHEMA = struct_of(key=TEXT, value=INTEGER)


def test_failed_write_leaves_latest_commit_unchanged(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    with commits.new("good"):
        pass
    with pytest.raises(ZeroDivisionError), commits.new("bad"):
        raise ZeroDivisionError
    assert commits.latest().label == "good"
    assert not commits.has("bad")


def test_slower_concurrent_writer_is_rejected(spark, tmp_path):
    commits = CommitLog(spark, str(tmp_path))
    with pytest.raises(errors.ConcurrentWriteError), commits.new("slow"), commits.new(
        "fast"
    ):
        pass
    assert [commit.label for commit in commits.finished()] == ["fast"]


def test_commit_label_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(errors.InvalidArgumentError), CommitLog(
        spark, str(tmp_path)
    ).new("../up"):
        pass


def test_operations_on_missing_store_raise(spark, tmp_path, holds_of):
    store = HoldStore(spark, str(tmp_path / "none"))
    target = HoldStore(spark, str(tmp_path / "copy"))
    operations = [
        store.read,
        lambda: store.append(holds_of([])),
        lambda: cluster_table(store, target),
    ]
    for operation in operations:
        with pytest.raises(errors.MissingTableError):
            operation()
    assert not files_below(tmp_path)


def test_create_preserves_existing_store_unless_replace_is_set(lake, holds_of):
    lake.store.append(holds_of([make_hold()]))
    assert not lake.store.create()
    assert rows(lake.store.read()) == [make_hold()]
    assert lake.store.create(replace=True)
    assert rows(lake.store.read()) == []
    assert lake.store.read().schema == HOLDS


def test_read_raises_on_schema_mismatch(lake):
    (metadata_path,) = Path(lake.store.path).rglob("_table.json")
    metadata_path.write_text(
        metadata_path.read_text().replace("item_type", "media_type")
    )
    with pytest.raises(errors.SchemaMismatchError):
        lake.store.read()


def test_reloading_deleted_batch_does_not_restore_old_rows(lake, holds_of):
    store = lake.store
    later_hold = make_hold(date_inserted=20180301)
    store.append(holds_of([make_hold(line_id=1), make_hold(line_id=2), later_hold]))
    store.delete_through(20180111)
    store.append(holds_of([make_hold(item_type="NEW")]))
    store.delete_through(20170101)
    assert rows(store.read()) == sort_rows([make_hold(item_type="NEW"), later_hold])
    assert store.batches() == [20180111, 20180301]
    (obsolete_folder,) = store.obsolete_folders()
    assert not any(obsolete_folder in path for path in store.read().inputFiles())


def test_store_path_supports_special_characters(spark, tmp_path, holds_of):
    store = HoldStore(spark, str(tmp_path / "a [b] {c} 100% x=1"))
    store.create()
    store.append(holds_of([make_hold()]))
    assert rows(store.read()) == [make_hold()]


def test_large_batch_is_written_by_multiple_tasks(lake, holds_of):
    lake.store.append(
        holds_of([make_hold(line_id=block * LINES_PER_FILE) for block in range(20)])
    )
    assert len(lake.store.read().inputFiles()) > 1


def test_skewed_batch_is_balanced_across_write_tasks(spark, lake):
    columns = {name: F.lit(value) for name, value in zip(HOLDS.names, make_hold())}
    lake.store.append(
        spark.range(1_000_000).withColumns({**columns, "line_id": F.col("id")})
    )
    row_counts = [
        row[1]
        for row in lake.store.read().groupBy(F.input_file_name()).count().collect()
    ]
    assert sum(row_counts) == 1_000_000 and max(row_counts) < 400_000


def test_appended_returns_only_rows_from_given_append(lake, holds_of):
    lake.store.append(holds_of([make_hold(line_id=1)]))
    second_append = lake.store.append(
        holds_of([make_hold(line_id=2)]).withColumn("origin", F.lit("b.lst"))
    )
    assert rows(lake.store.appended(second_append, [20180111])) == [
        (*make_hold(line_id=2), "b.lst")
    ]
    assert lake.store.read().schema == HOLDS


@pytest.mark.parametrize("kind", ["store", "table"])
def test_modifying_shallow_clone_leaves_source_unchanged(
    spark, lake, holds_of, tmp_path, kind
):
    old = make_hold(date_inserted=20170101)
    new = make_hold()
    table_path = f"{lake.root}/a [table] 100%"
    holds_of([old, new]).write.parquet(table_path)
    lake.store.append(holds_of([old, new, make_hold(date_inserted=20160101)]))
    lake.store.delete_through(20160101)
    files_before = files_below(lake.root)
    clone = HoldStore(spark, str(tmp_path / "clone"))

    clone.create_as_clone(lake.store.path if kind == "store" else table_path)
    assert rows(HoldStore(spark, clone.path).read()) == [old, new]
    assert not list(Path(clone.path).rglob("*.parquet"))
    insert_or_ignore(
        clone, holds_of([make_hold(item_type="TAKEN"), make_hold(line_id=2)])
    )
    clone.delete_through(20170101)
    assert (rows(clone.read()), clone.batches()) == (
        [new, make_hold(line_id=2)],
        [20180111],
    )
    clone.create(replace=True)
    assert rows(clone.read()) == []
    assert all(folder.startswith(clone.path) for folder in clone.obsolete_folders())
    assert files_below(lake.root) == files_before


def test_clone_cannot_overwrite_existing_store(lake):
    with pytest.raises(errors.InvalidArgumentError):
        lake.store.create_as_clone(lake.store.path)


def test_tables_reads_holds_from_lake_store(spark, lake, holds_of):
    lake.store.append(holds_of([make_hold()]))
    assert rows(Tables(spark, lake.root).holds) == [make_hold()]


def test_clustering_writes_compacted_sorted_copy(spark, lake, holds_of, tmp_path):
    records = [
        make_hold(line_id=i, date_inactive=20180131 - i, item_type=None)
        for i in range(24)
    ]
    for start in range(6):
        lake.store.append(holds_of(records[start::6]))
    files_before = files_below(lake.root)
    target = HoldStore(spark, str(tmp_path / "copy"))
    cluster_table(lake.store, target)
    cluster_table(lake.store, target)

    assert rows(target.read()) == sort_rows(records)
    assert files_below(lake.root) == files_before
    assert len(target.read().inputFiles()) < len(lake.store.read().inputFiles())
    for path in target.read().inputFiles():
        inactive_dates = [
            row.date_inactive for row in spark.read.parquet(path).collect()
        ]
        assert inactive_dates == sorted(inactive_dates)


def test_store_can_be_clustered_in_place(lake, holds_of):
    lake.store.append(holds_of([make_hold()]))
    cluster_table(lake.store, lake.store)
    assert rows(lake.store.read()) == [make_hold()]


def test_summary_updates_are_idempotent(spark, tmp_path, holds_of):
    initial_df = holds_of([make_hold(), make_hold(date_inactive=None)])
    late_df = holds_of([make_hold(), make_hold(item_type=None)])
    summary = MonthlySummary(spark, str(tmp_path))
    assert summary.merge(initial_df, "first") and summary.merge(late_df, "second")
    reopened = MonthlySummary(spark, str(tmp_path))
    assert not reopened.merge(late_df, "second")
    assert reopened.subtract(initial_df, "purge") and not reopened.subtract(
        initial_df, "purge"
    )
    assert rows(summary.read()) == [
        (201801, "NORTH", "FILLED", None, 1),
        (201801, "NORTH", "FILLED", "BOOK", 1),
    ]


def test_upserts_keep_latest_row_across_compaction_and_replays(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(UpsertTable, "MAX_LAYERS", 2)
    table = UpsertTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"])
    expected = {}
    assert rows(table.read()) == []
    for step, keys in enumerate(["ab", "bc", "d", "ad", "e"]):
        updates = {key: step for key in [*keys, None]}
        assert table.upsert(
            create_local_df(spark, updates.items(), KEY_VALUE_SCHEMA), f"step{step}"
        )
        assert not table.upsert(
            create_local_df(spark, [("a", -1)], KEY_VALUE_SCHEMA), f"step{step}"
        )
        expected |= updates
        assert rows(table.read()) == sort_rows(expected.items())
    in_use = {Path(path).parent.name for path in table.read().inputFiles()}
    obsolete = {Path(folder).name for folder in table.obsolete_folders()}
    assert len(in_use) <= 2
    assert len(in_use | obsolete) == len(in_use) + len(obsolete) == 5


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_path = materialize(spark.range(3)).inputFiles()[0]
        assert FileSystem(spark, scoped_path).exists(scoped_path)
    assert not FileSystem(spark, scoped_path).exists(scoped_path)
    assert unscoped_df.count() == 3
