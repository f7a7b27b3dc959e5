import csv
from pathlib import Path

import pytest

from holdlake.errors import IncompleteOutputError, InvalidArgumentError
from holdlake.functions.days import DayRange
from holdlake.operators.ordering import order_report
from holdlake.plans import reports
from holdlake.plans.requests import answer_report_requests
from holdlake.schema import JOB_REQUESTS
from holdlake.sources.delimited import write_report_csv
from holdlake.sources.frames import create_local_df
from tests.support import make_hold, rows, settings

JANUARY = DayRange(20180101, 20180131)


def read_csv_rows(path) -> list[list[str]]:
    with open(path, newline="", encoding="utf-8") as csv_file:
        return list(csv.reader(csv_file))


@pytest.fixture(scope="module")
def holds(holds_of):
    item_types = ['7" DISC, MONO', " BOOK ", " BOOK ", "", None]
    out_of_range = [make_hold(date_inactive=day) for day in (20171231, 20180201, None)]
    return holds_of(
        [make_hold(item_type=item_type) for item_type in item_types] + out_of_range
    )


@pytest.fixture(scope="module")
def checkouts(checkouts_of):
    times = [
        20171231235959,
        20180101000000,
        20180131000000,
        20180131000001,
        20180201000000,
    ]
    edge_cases = [(20180115120000, None, item_id) for item_id in (3, 99, None)]
    return checkouts_of([(time, "NORTH", 1) for time in times] + edge_cases)


@pytest.fixture(scope="module")
def catalog(catalog_of):
    return catalog_of([(1, "BOOK"), (2, "CD"), (3, None)])


def test_holds_report_is_single_sorted_csv_file(holds, tmp_path):
    report = reports.publish_holds_report(holds, JANUARY, str(tmp_path))
    assert read_csv_rows(report.path) == [
        ["Branch", "Inactive reason", "Item type", "Count", "2018-01-01", "2018-01-31"],
        ["NORTH", "FILLED", "", "0", "", ""],
        ["NORTH", "FILLED", "", "1", "", ""],
        ["NORTH", "FILLED", " BOOK ", "2", "", ""],
        ["NORTH", "FILLED", '7" DISC, MONO', "1", "", ""],
    ]
    assert rows(report.rows, "row_no", "hold_count") == [(1, 0), (2, 1), (3, 2), (4, 1)]


def test_distributed_sort_produces_identical_report_file(spark, holds, tmp_path):
    baseline = reports.publish_holds_report(holds, JANUARY, str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sorted_df = order_report(
            baseline.rows.drop("row_no"), reports.HOLD_GROUP_COLUMNS, one_task_rows=1
        )
    path = write_report_csv(
        sorted_df, str(tmp_path), "long", reports.HOLDS_HEADER, JANUARY
    )
    assert rows(sorted_df) == rows(baseline.rows)
    assert Path(path).read_bytes() == Path(baseline.path).read_bytes()


def test_publish_raises_if_report_is_not_written(holds, tmp_path, monkeypatch):
    monkeypatch.setattr(
        "holdlake.sources.delimited.write_parts", lambda lines, folder: {}
    )
    with pytest.raises(IncompleteOutputError):
        reports.publish_holds_report(holds, JANUARY, str(tmp_path))


def test_report_handles_single_day_and_reversed_ranges(holds, tmp_path):
    one_day = reports.publish_holds_report(
        holds, DayRange(20180201, 20180201), str(tmp_path)
    )
    reversed_range = reports.publish_holds_report(
        holds, DayRange(20180131, 20180101), str(tmp_path)
    )
    assert [row[-2:] for row in read_csv_rows(one_day.path)] == [
        ["2018-02-01"] * 2,
        ["", ""],
    ]
    assert len(read_csv_rows(reversed_range.path)) == 1


@pytest.mark.parametrize("whole_end_day, books", [(False, "2"), (True, "3")])
def test_checkouts_report_stops_at_start_of_end_date_unless_whole_end_day(
    checkouts, catalog, tmp_path, whole_end_day, books
):
    report = reports.publish_checkouts_report(
        checkouts, catalog, JANUARY, str(tmp_path), whole_end_day=whole_end_day
    )
    assert read_csv_rows(report.path) == [
        ["Branch", "Item type", "Count", "2018-01-01", "2018-01-31"],
        ["", "", "1", "", ""],
        ["NORTH", "BOOK", books, "", ""],
    ]


def test_parse_period_validates_input_format():
    assert reports.parse_period(" 20180101 , 20180231 ,urgent") == DayRange(
        20180101, 20180231
    )
    for raw_period in (
        "",
        "20180101",
        "2018-01-01,2018-12-31",
        "20180101,201812310",
        "last year",
    ):
        with pytest.raises(InvalidArgumentError):
            reports.parse_period(raw_period)


def test_each_request_output_matches_standalone_report(
    spark, holds, checkouts, catalog, tmp_path
):
    raw_requests = [
        (1, "holds", "20180101,20180131"),
        (2, "checkouts", " 20180101, 20180131,soon"),
        (3, "holds", "20180131,20180101"),
        (4, "holds", "January"),
        (5, "checkouts", None),
        (6, "purge", "20180101"),
    ]
    requests = create_local_df(spark, raw_requests, JOB_REQUESTS)
    folder = str(tmp_path)
    output = answer_report_requests(requests, holds, checkouts, catalog, folder)

    def read_report(request_id: int) -> list[list[str]]:
        (path,) = Path(output.folder, f"reports/request_id={request_id}").glob("part-*")
        return read_csv_rows(path)

    assert read_report(1) == read_csv_rows(
        reports.publish_holds_report(holds, JANUARY, folder).path
    )
    standalone_report = reports.publish_checkouts_report(
        checkouts, catalog, JANUARY, folder
    )
    assert read_report(2) == read_csv_rows(standalone_report.path)
    assert len(read_report(3)) == 1
    assert rows(spark.read.json(f"{output.folder}/refused"), "request_id") == [
        (4,),
        (5,),
    ]
