from datetime import datetime
from pathlib import Path

import pytest

from holdlake.errors import MissingTableError
from holdlake.lake import Lake
from holdlake.plans.load import insert_typed, load_activity
from holdlake.sources.store import HoldStore
from tests.deliveries import LOADED_ROWS, deliver_mixed_files
from tests.support import (
    write_activity_file,
    create_unreadable_file,
    files_below,
    make_hold,
    sort_rows,
    line,
    rows,
)


def test_loads_valid_lines_and_quarantines_invalid_lines(lake):
    deliver_mixed_files(lake.landing.root)
    result = load_activity(lake)

    assert rows(lake.store.read()) == LOADED_ROWS
    assert (result.files, result.failed_files, result.inserted) == (5, 2, 9)
    assert rows(result.summary.drop("file_id", "modified_at")) == [
        ("Holds_activity_for_20200301.lst", 11, 6, 0, 5, "failed"),
        ("Holds_activity_for_20200302.lst", 2, 2, 0, 0, "ok"),
        ("Holds_activity_for_20200302_b.lst", 3, 1, 2, 0, "ok"),
        ("Holds_activity_for_20200303.lst", 0, 0, 0, 0, "ok"),
        ("Holds_activity_for_latest.lst", 1, 0, 0, 1, "failed"),
    ]
    assert rows(lake.quarantine.read(), "line_id", "reject_reason") == [
        (1, "bad_batch_date"),
        (4, "field_count"),
        (5, "field_count"),
        (7, "bad_integer"),
        (10, "bad_integer"),
        (11, "field_count"),
    ]


def test_load_is_idempotent(lake):
    deliver_mixed_files(lake.landing.root)
    load_activity(lake)
    store_files = files_below(lake.store.path)
    quarantined_rows = rows(lake.quarantine.read())
    assert load_activity(lake).inserted == 0
    assert files_below(lake.store.path) == store_files
    assert rows(lake.quarantine.read()) == quarantined_rows


def test_load_raises_and_writes_nothing_when_store_is_missing(spark, tmp_path):
    lake = Lake(spark, str(tmp_path))
    deliver_mixed_files(lake.landing.root)
    files_before = files_below(tmp_path)
    with pytest.raises(MissingTableError):
        load_activity(lake)
    assert files_below(tmp_path) == files_before


def test_unreadable_file_fails_without_blocking_other_files(lake):
    create_unreadable_file(lake.landing.root, "20180110.lst")
    write_activity_file(lake.landing.root, "20180111 10:30.lst", [line()])
    result = load_activity(lake)
    assert (result.files, result.failed_files) == (2, 1)
    assert rows(result.summary, "line_count", "load_status") == [
        (0, "failed"),
        (1, "ok"),
    ]
    assert rows(lake.store.read()) == [make_hold()]


def test_load_succeeds_on_empty_landing_folder(lake):
    assert load_activity(lake).files == 0


def test_keep_full_codes_disables_truncation(lake):
    write_activity_file(
        lake.landing.root, "20180111.lst", [line(pickup_library="SOUTHWEST")]
    )
    lake.keep_full_codes()
    load_activity(lake)
    assert rows(lake.store.read()) == [make_hold(pickup_library="SOUTHWEST")]


def test_deduplication_orders_by_file_name_before_mtime_and_skips_rejected_lines(lake):
    write_activity_file(
        lake.landing.root,
        "20180111.lst",
        [line(item_type="EARLY")] * 2,
        datetime(2018, 1, 11),
    )
    write_activity_file(
        lake.landing.root,
        "20180111-b.lst",
        [line(item_type="FIRST"), ""],
        datetime(2018, 2, 1),
    )
    load_activity(lake)
    assert rows(lake.store.read(), "line_id", "item_type") == [
        (1, "FIRST"),
        (2, "EARLY"),
    ]


def test_repaired_file_inserts_missing_rows_without_updating_existing_rows(lake):
    write_activity_file(
        lake.landing.root,
        "20180111.lst",
        [line(item_type="A"), "torn"],
        datetime(2018, 1, 11),
    )
    load_activity(lake)
    repaired_lines = [line(item_type="EDITED"), line(item_type="B")]
    write_activity_file(
        lake.landing.root, "20180111.lst", repaired_lines, datetime(2018, 1, 12)
    )
    assert rows(load_activity(lake).added, "line_id") == [(2,)]
    assert rows(lake.store.read(), "line_id", "item_type") == [(1, "A"), (2, "B")]


@pytest.mark.parametrize(
    "written", ["false", "line_id < 3", "date_inserted = 20200302", "true"]
)
def test_rerun_completes_interrupted_load(lake, monkeypatch, written):
    def append_then_fail(df):
        HoldStore.append(lake.store, df.filter(written))
        raise ConnectionError

    deliver_mixed_files(lake.landing.root)
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(lake.store, "append", append_then_fail)
        load_activity(lake)
    assert set(rows(lake.store.read())) <= set(LOADED_ROWS)
    load_activity(lake)
    assert rows(lake.store.read()) == LOADED_ROWS


def test_load_ignores_uncommitted_files_from_killed_job(lake, holds_of):
    # Hadoop stages a completed task's output here until the job commits.
    (version_dir,) = Path(lake.store.path).glob("*-created")
    task_dir = version_dir / "_temporary/0/task_202003010000_0001_m_000000"
    holds_of([make_hold()]).write.partitionBy("date_inserted").parquet(str(task_dir))
    write_activity_file(lake.landing.root, "20180111.lst", [line()])
    assert load_activity(lake).inserted == 1
    assert rows(lake.store.read()) == [make_hold()]


def test_insert_typed_enforces_not_null_and_unique_key_constraints(lake, holds_of):
    lake.store.append(holds_of([make_hold(line_id=1)]))
    valid_rows = [
        make_hold(line_id=2, pickup_library="", item_type=None),
        make_hold(line_id=3, item_type="A"),
    ]
    duplicate_rows = [
        make_hold(line_id=1, item_type="OTHER"),
        make_hold(line_id=3, item_type="B"),
    ]
    incomplete_rows = [
        make_hold(line_id=2, pickup_library=None),
        make_hold(line_id=None),
        make_hold(date_inserted=None),
    ]
    input_df = holds_of(valid_rows + duplicate_rows + incomplete_rows)

    assert rows(insert_typed(lake.store, input_df)) == [
        (None, 1, 1, 0, 0),
        (20180111, 6, 2, 2, 2),
    ]
    assert rows(insert_typed(lake.store, input_df), "inserted") == [(0,), (0,)]
    assert rows(lake.store.read()) == sort_rows([make_hold(line_id=1), *valid_rows])
