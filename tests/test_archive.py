from datetime import datetime
from pathlib import Path

from holdlake.plans.archive import (
    archive_raw,
    rebuild_store,
    repair_store,
    unpack_archive,
)
from holdlake.plans.load import load_activity
from holdlake.schema import ARCHIVE_LINES
from holdlake.sources.frames import create_local_df
from holdlake.sources.landing import Landing
from holdlake.sources.store import HoldStore
from tests.deliveries import LINE_COUNT, LOADED_ROWS, deliver_mixed_files
from tests.support import write_activity_file, make_hold, line, rows

MARCH = datetime(2020, 3, 8, 2, 30)
APRIL = datetime(2020, 4, 1)


def test_archive_deduplicates_file_versions(lake):
    for folder in ("a", "b"):
        write_activity_file(
            f"{lake.landing.root}/{folder}", "x.lst", ["raw", ""], MARCH
        )
    assert (archive_raw(lake, MARCH), archive_raw(lake, APRIL)) == (2, 0)
    write_activity_file(f"{lake.landing.root}/a", "x.lst", ["changed"], APRIL)
    assert archive_raw(lake, APRIL) == 1
    assert rows(lake.archive.read().drop("file_name")) == [
        (MARCH, MARCH, 1, "raw"),
        (MARCH, MARCH, 2, ""),
        (APRIL, APRIL, 1, "changed"),
    ]


def test_rebuild_from_archive_matches_loaded_rows(spark, lake, tmp_path):
    deliver_mixed_files(lake.landing.root)
    assert archive_raw(lake, MARCH) == LINE_COUNT
    rebuilt_store = HoldStore(spark, str(tmp_path / "rebuilt"))
    for _ in range(2):
        rebuild_store(rebuilt_store, lake.archive.read())
        assert rows(rebuilt_store.read()) == LOADED_ROWS


def test_rebuild_prefers_first_archived_version_and_fills_gaps_from_later_ones(lake):
    write_activity_file(
        lake.landing.root, "20180111_z.lst", [line(item_type="FIRST"), "torn"], APRIL
    )
    archive_raw(lake, MARCH)
    write_activity_file(
        lake.landing.root, "20180111.lst", [line(item_type="LATER")] * 2, MARCH
    )
    archive_raw(lake, APRIL)
    rebuild_store(lake.store, lake.archive.read())
    assert rows(lake.store.read(), "line_id", "item_type") == [
        (1, "FIRST"),
        (2, "LATER"),
    ]


def test_repair_preserves_existing_rows_and_skips_purged_batches(lake, holds_of):
    deliver_mixed_files(lake.landing.root)
    archive_raw(lake, MARCH)
    lake.store.append(
        holds_of([make_hold(date_inserted=20200302, line_id=2, item_type="KEPT")])
    )
    assert (
        repair_store(lake.store, lake.archive.read(), purged_through=20200301).count()
        == 2
    )
    assert (
        repair_store(lake.store, lake.archive.read(), purged_through=20200301).count()
        == 0
    )
    assert rows(lake.store.read(), "line_id", "item_type") == [
        (1, "CD"),
        (2, "KEPT"),
        (3, "DVD"),
    ]


def test_unpacked_files_match_originals(spark, lake, tmp_path):
    deliver_mixed_files(lake.landing.root)
    archive_raw(lake, MARCH)
    destination = Landing(spark, str(tmp_path / "unpacked"))
    written, rejected = unpack_archive(lake.archive.read(), destination)
    assert (len(written), rejected) == (4, [])
    for delivery in written:
        original = Path(lake.landing.root, delivery.file_name)
        assert (
            Path(destination.root, delivery.file_id).read_bytes()
            == original.read_bytes()
        )
    assert unpack_archive(lake.archive.read(), destination) == ([], [])


def test_unpack_and_load_preserve_line_ids_across_gaps(spark, lake):
    line_ids_by_day = {"20180111": [1, 2, 5], "20180112": [0, 1], "20180113": [2**40]}
    branch = "\N{BYTE ORDER MARK}EAST"
    archived_rows = [
        (
            f"Holds_activity_for_{day}.lst",
            MARCH,
            APRIL,
            line_id,
            line(pickup_library=branch),
        )
        for day in line_ids_by_day
        for line_id in line_ids_by_day[day]
    ]
    written, rejected = unpack_archive(
        create_local_df(spark, archived_rows, ARCHIVE_LINES), lake.landing
    )
    assert (len(written), len(rejected)) == (1, 2)
    load_activity(lake)
    assert rows(lake.store.read()) == [
        make_hold(pickup_library=branch, line_id=n) for n in (1, 2, 5)
    ]
