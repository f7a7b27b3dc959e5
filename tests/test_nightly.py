from datetime import datetime
from pathlib import Path

import pytest

from holdlake.errors import InvalidArgumentError
from holdlake.plans.archive import rebuild_store
from holdlake.plans.nightly import find_files_to_repair, run_nightly
from holdlake.sources.store import HoldStore
from tests.deliveries import LINE_COUNT, LOADED_ROWS, deliver_mixed_files
from tests.support import (
    write_activity_file,
    create_unreadable_file,
    files_below,
    line,
    rows,
    settings,
)

NIGHT = datetime(2020, 3, 8, 2, 30)
NEXT_NIGHT = datetime(2020, 3, 9, 2, 30)


@pytest.fixture
def source(tmp_path):
    return str(tmp_path / "source")


def test_processes_each_file_once_without_modifying_source(lake, source):
    deliver_mixed_files(source)
    source_files = files_below(source)
    first_run = run_nightly(lake, source, NIGHT)
    assert (first_run.status, first_run.archived_lines) == (
        "failed: 2 of 5 files",
        LINE_COUNT,
    )
    assert rows(lake.store.read()) == LOADED_ROWS

    second_run = run_nightly(lake, source, NEXT_NIGHT)
    assert (second_run.status, second_run.load.files, second_run.archived_lines) == (
        "ok",
        0,
        0,
    )
    assert rows(lake.load_log.read(), "handled_at") == [(NIGHT,)] * 5
    assert files_below(source) == source_files


def test_files_are_not_marked_processed_until_archived(lake, source, monkeypatch):
    def fail_append(_lines):
        raise OSError("disk full")

    deliver_mixed_files(source)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(lake.archive, "append", fail_append)
        run_nightly(lake, source, NIGHT)
    assert rows(lake.load_log.read()) == []
    assert len(lake.landing.deliveries()) == 5

    rerun = run_nightly(lake, source, NEXT_NIGHT)
    assert (rerun.load.inserted, rerun.archived_lines) == (0, LINE_COUNT)
    assert rows(lake.store.read()) == LOADED_ROWS


@pytest.mark.parametrize("size", [2, 100_001])
def test_failed_landing_file_of_any_size_can_be_repaired_in_place(
    spark, lake, source, size
):
    write_activity_file(source, "20200301.lst", [line()] * (size - 1) + ["torn"])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2m"}):
        run_nightly(lake, source, NIGHT)
    (failed_file,) = find_files_to_repair(lake).collect()
    landing_path = Path(lake.landing.root, failed_file.file_id)
    last_part = max(landing_path.glob("part-*")) if size > 2 else landing_path
    last_part.write_text(
        last_part.read_text().replace("torn", line(item_type="MENDED"))
    )

    rerun = run_nightly(lake, source, NEXT_NIGHT)
    assert (rerun.status, rerun.archived_lines) == ("ok", size)
    assert rows(rerun.load.added, "line_id", "item_type") == [(size, "MENDED")]
    assert rows(find_files_to_repair(lake)) == []
    rebuilt = HoldStore(spark, f"{lake.root}/rebuilt")
    rebuild_store(rebuilt, lake.archive.read())
    assert rebuilt.read().count() == lake.store.read().count() == size
    assert rebuilt.read().exceptAll(lake.store.read()).isEmpty()


def test_unreadable_file_fails_every_run_until_readable(lake, source):
    unreadable_file = create_unreadable_file(source, "20200301.lst")
    for run_time in (NIGHT, NEXT_NIGHT):
        assert run_nightly(lake, source, run_time).status == "failed: 1 of 1 files"
    assert rows(find_files_to_repair(lake), "file_name") == [(unreadable_file.name,)]
    assert not lake.archive.exists()

    unreadable_file.unlink()
    write_activity_file(source, "20200301.lst", [line()])
    rerun = run_nightly(lake, source, NEXT_NIGHT)
    assert (rerun.status, rerun.load.inserted, rerun.archived_lines) == ("ok", 1, 1)
    assert rows(find_files_to_repair(lake)) == []


def test_processed_file_is_not_reloaded_after_purge(lake, source):
    write_activity_file(source, "20200301.lst", [line(), "torn"])
    run_nightly(lake, source, NIGHT)
    lake.store.delete_through(20200301)
    run_nightly(lake, source, NEXT_NIGHT)
    assert rows(lake.store.read()) == []


def test_missing_source_folder_raises(lake, source):
    with pytest.raises(InvalidArgumentError):
        run_nightly(lake, source, NIGHT)
