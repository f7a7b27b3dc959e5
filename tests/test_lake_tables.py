"""Tests for built-in queries and SQL over a lake's store, landing folder, archive and backups."""

from datetime import datetime

import pytest

from holdlake.analytics.queries import holds_by_year_with_backups
from holdlake.audits import queries as audits
from holdlake.errors import MissingTableError
from holdlake.lake import Lake
from holdlake.plans.nightly import list_cleared_files, run_nightly
from holdlake.plans.purge import purge
from holdlake.plans.queries import repair_store_from_archive
from holdlake.sources.tables import Tables
from holdlake.sources.views import register_views, run_sql
from tests.deliveries import deliver_mixed_files
from tests.hostile import write_tables
from tests.support import write_activity_file, files_below, make_hold, line, rows


@pytest.fixture(scope="module")
def used(spark, tmp_path_factory):
    """Return a lake after one nightly run and a purge, with one new, unprocessed landing file."""
    folder = tmp_path_factory.mktemp("used")
    lake = Lake(spark, str(folder / "lake"))
    lake.store.create()
    deliver_mixed_files(folder / "source")
    run_nightly(lake, str(folder / "source"), datetime(2020, 3, 8))
    purge(lake, 20200301, confirmed=True)
    write_activity_file(
        lake.landing.root, "20200302_c.lst", [line(item_type="CD"), line(), "torn"]
    )
    return lake


def test_audits_only_unprocessed_files(spark, used):
    assert rows(audits.key_conflicts(spark, used.root).drop("file_id")) == [
        (2, 20200302, None, "item_type")
    ]
    assert rows(audits.quarantine_rejected_lines(spark, used.root), "line_text") == [
        ("torn",)
    ]


def test_reconciles_archive_with_store(spark, used):
    assert rows(audits.archive_reconciliation(spark, used.root)) == [
        (20200301, 0, 0, 0, 6, True),
        (20200302, 3, 0, 0, 0, True),
    ]


def test_counts_purged_holds_from_backups(spark, used):
    assert rows(holds_by_year_with_backups(spark, used.root)) == [
        (2018, "NORTH", 8, 8, 5),
        (2018, "SOUTHW", 1, 1, 1),
    ]


def test_repair_dry_run_does_not_modify_lake(spark, used):
    files_before = files_below(used.root)
    assert repair_store_from_archive(spark, used.root).count() == 6
    assert files_below(used.root) == files_before


def test_failed_and_pending_files_are_not_cleared(used):
    assert [path.rpartition("_for_")[2] for path in list_cleared_files(used)] == [
        "20200302.lst",
        "20200302_b.lst",
        "20200303.lst",
    ]


def test_missing_table_raises_and_is_not_registered_as_view(spark, used):
    with pytest.raises(MissingTableError):
        Tables(spark, used.root).checkouts.count()
    views = register_views(spark, used.root)
    assert views == ["hold_history", "quarantine", "load_log", "inactive_holds"]
    assert [spark.table(name).count() for name in views] == [3, 6, 5, 3]


def test_sql_supports_staff_table_and_column_aliases(spark, tmp_path):
    tables = {
        "hold_history": [
            make_hold(),
            make_hold(line_id=2, override_flag="Y", pickup_notices=3),
        ],
        "checkouts": [(20180131120000, "NORTH", 1)],
        "catalog_copies": [(1, "CD")],
    }
    folder = write_tables(tmp_path, tables)
    overrides_query = (
        "SELECT Id, NumberOfPickupNotices FROM inactive_holds WHERE Override = 'Y'"
    )
    checkouts_query = "SELECT Date, Branch, Type FROM item, ckos WHERE Id = ItemId"
    assert rows(run_sql(spark, folder, overrides_query)) == [(2, 3)]
    assert rows(run_sql(spark, folder, checkouts_query)) == [
        (20180131120000, "NORTH", "CD")
    ]
