from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from holdlake import schema
from holdlake.functions.days import DayRange
from holdlake.session import SHUFFLE_PARTITIONS_CONF
from holdlake.sources.frames import create_local_df
from holdlake.streaming import monitors
from holdlake.streaming.ingest import ingest_new_files
from holdlake.streaming.runner import StreamJob, read_parquet_stream
from tests.deliveries import LINE_COUNT, LOADED_ROWS, deliver_mixed_files
from tests.support import write_activity_file, make_hold, line, rows, settings


class StreamSource:
    def __init__(self, spark, folder, source_schema):
        self.stream = read_parquet_stream(spark, str(folder), source_schema)
        self._folder = str(folder)

    def send(self, *records: tuple) -> None:
        df = create_local_df(self.stream.sparkSession, records, self.stream.schema)
        df.coalesce(1).write.mode("append").parquet(self._folder)


@pytest.fixture
def holds(spark, tmp_path):
    return StreamSource(spark, tmp_path / "holds", schema.HOLDS)


@pytest.fixture
def checkouts(spark, tmp_path):
    return StreamSource(spark, tmp_path / "checkouts", schema.CHECKOUTS)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


def crash_and_replay(job: StreamJob) -> None:
    """Fail the job between processing a micro-batch and its checkpoint commit, then restart it."""

    def process_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise ConnectionError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        replace(job, handle=process_then_fail).catch_up()
    job.catch_up()


def test_replayed_ingest_matches_single_batch_load(lake):
    deliver_mixed_files(lake.landing.root)
    crash_and_replay(ingest_new_files(lake))
    assert rows(lake.store.read()) == LOADED_ROWS
    assert lake.archive.read().count() == LINE_COUNT
    assert lake.quarantine.read().count() == 6
    assert sum(row.inserted for row in lake.load_log.read().collect()) == len(
        LOADED_ROWS
    )


def test_ingest_keeps_first_record_per_key_and_accepts_late_files(lake):
    landing = lake.landing.root
    write_activity_file(
        landing, "20200301_z.lst", [line(item_type="EARLY")], datetime(2020, 3, 1)
    )
    write_activity_file(landing, "20200301.lst", [line(), "torn"], datetime(2020, 3, 2))
    ingest_new_files(lake).catch_up()

    write_activity_file(
        landing,
        "20200301_z.lst",
        [line(item_type="READ_AGAIN")] * 9,
        datetime(2020, 3, 1),
    )
    write_activity_file(
        landing, "20200301.lst", [line(item_type="MENDED")] * 2, datetime(2020, 3, 3)
    )
    write_activity_file(
        landing, "20100101.lst", [line(item_type="OLD")], datetime(2010, 1, 1)
    )
    ingest_new_files(lake).catch_up()
    ingest_new_files(lake).catch_up()
    assert rows(lake.store.read(), "date_inserted", "line_id", "item_type") == [
        (20100101, 1, "OLD"),
        (20200301, 1, "EARLY"),
        (20200301, 2, "MENDED"),
    ]
    assert lake.archive.read().count() == 6 and lake.load_log.read().count() == 4


def test_multipart_delivery_spanning_micro_batches_is_fully_loaded(lake):
    parts_dir = Path(lake.landing.root, "Holds_activity_for_20200301.lst")
    job = ingest_new_files(lake)
    parts_dir.mkdir(parents=True)
    (parts_dir / "part-0").write_text(f"{line(item_type='A')}\n{line(item_type='B')}\n")
    job.catch_up()
    (parts_dir / "part-1").write_text(f"{line(item_type='C')}\n")
    job.catch_up()
    assert rows(lake.load_log.read()) == []
    (parts_dir / "_SUCCESS").touch()
    job.catch_up()
    assert rows(lake.store.read(), "line_id", "item_type") == [
        (1, "A"),
        (2, "B"),
        (3, "C"),
    ]


def test_file_health_marks_file_failed_on_malformed_line(spark, tmp_path, path):
    names = ["Holds_activity_for_20200301.lst", "Holds_activity_for_x.lst", "notes.lst"]
    file_metadata = [
        (file_id, name, datetime(2020, 3, 1)) for file_id, name in enumerate(names)
    ]
    lines = StreamSource(spark, tmp_path / "lines", schema.ACTIVITY_LINES)
    monitor = monitors.file_health(
        lines.stream, create_local_df(spark, file_metadata, schema.ACTIVITY_FILES), path
    )
    lines.send((0, 1, line()), (2, 1, ""), (9, 1, ""))
    monitor.catch_up()
    assert rows(monitor.read()) == [(0, names[0], 1, 0, 0, 0, "ok")]

    lines.send((0, 2, ""), (0, 3, line(pickup_notices="1.0")), (1, 1, ""))
    crash_and_replay(monitor)
    assert rows(monitor.read()) == [
        (0, names[0], 3, 0, 1, 1, "failed"),
        (1, names[1], 1, 1, 0, 0, "failed"),
    ]


def test_streaming_report_counts_late_holds_exactly_once(holds, path):
    report = monitors.stream_holds_report(holds.stream, DayRange.years(2018), path)
    holds.send(
        make_hold(date_inserted=20200101),
        make_hold(item_type=None),
        make_hold(date_inactive=20190101),
    )
    crash_and_replay(report)
    holds.send(make_hold())
    report.catch_up()
    assert rows(report.read(), "item_type", "hold_count", "latest_batch") == [
        (None, 0, 20180111),
        ("BOOK", 2, 20200101),
    ]


def test_small_state_uses_few_partitions_and_preserves_session_conf(spark, holds, path):
    holds.send(make_hold())
    with settings(spark, {SHUFFLE_PARTITIONS_CONF: "500"}):
        monitors.stream_holds_report(
            holds.stream, DayRange.years(2018), path
        ).catch_up()
        assert spark.conf.get(SHUFFLE_PARTITIONS_CONF) == "500"
    state_partitions = list(Path(path).glob("_progress/state/0/[0-9]*"))
    assert len(state_partitions) == monitors.SMALL_STATE_PARTITIONS


def test_out_of_order_checkout_increments_count_without_changing_last_seen(
    checkouts, path
):
    monitor = monitors.item_last_seen(checkouts.stream, path)
    checkouts.send((20180301120000, "A", 1), (20180301120000, None, 2), (0, "A", 3))
    crash_and_replay(monitor)
    checkouts.send(
        (20170101120000, "Z", 1), (20180301120000, "B", 1), (20180301120000, None, 1)
    )
    monitor.catch_up()
    assert rows(monitor.read()) == [
        (1, 20180301120000, "B", 4),
        (2, 20180301120000, None, 1),
    ]


def test_weekly_windows_start_on_monday_and_accept_late_data(
    checkouts, catalog_of, path
):
    monitor = monitors.weekly_checkouts(checkouts.stream, catalog_of([(1, None)]), path)
    checkouts.send(
        (20180107235959, None, 1), (20180108000000, None, 1), (20180230120000, "A", 1)
    )
    crash_and_replay(monitor)
    checkouts.send((20180101000000, None, 1), (20180101000000, None, 2))
    monitor.catch_up()
    assert rows(monitor.read()) == [
        (20180101, None, None, 2),
        (20180108, None, None, 1),
    ]


def test_hold_share_updates_when_either_stream_advances(
    holds, checkouts, catalog_of, path
):
    monitor = monitors.stream_monthly_hold_share(
        holds.stream, checkouts.stream, catalog_of([(1, "X")]), path
    )
    holds.send(make_hold(pickup_library="SOUTHW"), make_hold(inactive_reason="EXPIRED"))
    monitor.catch_up()
    assert rows(monitor.read()) == [(201801, "SOUTHW", 1, 0, None)]
    checkouts.send(*[(20180131120000, "SOUTHWEST", 1)] * 4, (20180131120000, "EAST", 2))
    crash_and_replay(monitor)
    assert rows(monitor.read()) == [(201801, "SOUTHW", 1, 4, 0.25)]
