from pathlib import Path

import pytest

from holdlake.errors import (
    ConcurrentWriteError,
    IncompleteOutputError,
    InvalidArgumentError,
)
from holdlake.plans.purge import back_up, import_dump, purge, restore_backups
from holdlake.sources.delimited import export_delimited, scan_backups
from tests.deliveries import LOADED_ROWS
from tests.support import files_below, make_hold, rows


@pytest.fixture
def filled(lake, holds_of):
    lake.store.append(holds_of(LOADED_ROWS))
    return lake


@pytest.mark.parametrize(
    "milestone, expired", [(20200301, 6), ("2020-03-01", 6), ("20200302", 9)]
)
def test_purge_includes_cutoff_date_and_can_be_restored(
    spark, filled, milestone, expired
):
    assert purge(filled, milestone, confirmed=True) == expired
    assert filled.store.read().count() == 9 - expired
    name = f"remove_{str(milestone).replace('-', '')}.bak"
    assert (
        rows(scan_backups(spark, filled.backups), "backup_name") == [(name,)] * expired
    )
    assert (restore_backups(filled).count(), restore_backups(filled).count()) == (
        expired,
        0,
    )
    assert rows(filled.store.read()) == LOADED_ROWS


def test_purge_requires_valid_date_confirmation_and_expired_rows(filled):
    files_before = files_below(filled.root)
    for invalid_date in (
        "202003",
        "99999999",
        "20210229",
        "2020030100",
        "\uff120200301",
        "",
    ):
        with pytest.raises(InvalidArgumentError):
            purge(filled, invalid_date, confirmed=True)
    assert purge(filled, 20200302) == 0
    assert purge(filled, 20200229, confirmed=True) == 0
    assert files_below(filled.root) == files_before


def test_repeated_purge_preserves_first_backup(filled):
    purge(filled, 20200301, confirmed=True)
    files_before = files_below(filled.root)
    assert purge(filled, 20200301, confirmed=True) == 0
    assert files_below(filled.root) == files_before


@pytest.mark.parametrize("code", ["A|B", "A\nB"])
def test_purge_aborts_if_backup_is_not_restorable(lake, holds_of, code):
    lake.store.append(holds_of([make_hold(), make_hold(line_id=2, item_type=code)]))
    with pytest.raises(IncompleteOutputError):
        purge(lake, 20200101, confirmed=True)
    assert lake.store.read().count() == 2
    assert (
        files_below(lake.backups) and scan_backups(lake.spark, lake.backups).isEmpty()
    )


def test_backup_and_dump_round_trips_preserve_leading_bom(lake, holds_of, tmp_path):
    records = [
        make_hold(pickup_library="\N{BYTE ORDER MARK}EAST", line_id=n)
        for n in range(1, 4)
    ]
    lake.store.append(holds_of(records))
    purge(lake, 20200101, confirmed=True)
    assert rows(restore_backups(lake)) == records
    export_delimited(lake.store.read(), str(tmp_path / "dump"))
    lake.store.create(replace=True)
    assert rows(import_dump(lake, str(tmp_path / "dump"))) == records


def test_purge_aborts_on_concurrent_append_during_backup(filled, holds_of, monkeypatch):
    def back_up_with_concurrent_append(*args):
        filled.store.append(holds_of([make_hold()]))
        return back_up(*args)

    monkeypatch.setattr("holdlake.plans.purge.back_up", back_up_with_concurrent_append)
    with pytest.raises(ConcurrentWriteError):
        purge(filled, 20200301, confirmed=True)
    assert filled.store.read().count() == len(LOADED_ROWS) + 1


def test_purge_can_be_retried_after_failure_between_backup_and_delete(
    filled, monkeypatch
):
    def fail_delete(_milestone):
        raise ConnectionError

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(filled.store, "delete_through", fail_delete)
        purge(filled, 20200301, confirmed=True)
    first_backup = files_below(filled.backups)
    assert rows(filled.store.read()) == LOADED_ROWS

    assert purge(filled, 20200301, confirmed=True) == 6
    assert first_backup.items() < files_below(filled.backups).items()
    restore_backups(filled)
    assert rows(filled.store.read()) == LOADED_ROWS


def test_restores_plain_backup_file_and_quarantines_malformed_lines(lake):
    # Synthetic backup lines, two of them deliberately malformed.
    valid = "N|FILLED||1|T|N|0|0|0||20140101|5"
    truncated = valid[:12]
    no_key = valid.replace("20140101", "")
    Path(lake.backups).mkdir()
    Path(lake.backups, "remove_20140101.bak").write_text(
        "\n".join([valid, truncated, valid, no_key])
    )
    Path(lake.backups, "notes.txt").write_text("not a backup\n")
    restore_backups(lake)
    assert rows(lake.store.read()) == [
        ("N", "FILLED", None, 1, "T", "N", 0, 0, 0, "", 20140101, 5)
    ]
    assert rows(lake.backup_rejects.read()) == [
        ("remove_20140101.bak", "bad_integer", no_key),
        ("remove_20140101.bak", "field_count", truncated),
    ]
