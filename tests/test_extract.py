from holdlake.plans.extract import extract_inactive_holds, write_extract
from holdlake.sources.landing import scan_activity_files
from tests.support import line, live_hold, rows

RUN_DAY = 20200601


def test_extracts_filled_holds_next_day_and_others_after_90_days(
    live_holds_of, catalog_of
):
    cases = [("FILLED", day) for day in (20200601, 20200531, 20200302, 0, None)]
    cases += [("EXPIRED", 20200303), ("EXPIRED", 20200302), (None, 20200302)]
    live_rows = [
        live_hold(1, inactive_reason=reason, date_inactive=day) for reason, day in cases
    ]
    live_rows += [live_hold(None), live_hold(99)]
    extracted = extract_inactive_holds(
        live_holds_of(live_rows), catalog_of([(1, "BOOK")]), RUN_DAY
    )
    assert rows(extracted, "selection", "inactive_reason", "date_inactive") == [
        (1, "FILLED", 20200302),
        (1, "FILLED", 20200531),
        (2, None, 20200302),
        (2, "EXPIRED", 20200302),
        (2, "FILLED", 20200302),
    ]


def test_writes_filled_selection_first(spark, tmp_path, live_holds_of, catalog_of):
    filled = {"date_inactive": 20200531}
    expired = {"inactive_reason": "EXPIRED"}
    live_df = live_holds_of(
        [live_hold(1, **expired), live_hold(1, **filled)] * 20
    ).repartition(3)
    write_extract(live_df, catalog_of([(1, None)]), RUN_DAY, str(tmp_path))
    lines = scan_activity_files(spark, str(tmp_path)).orderBy("line_id").collect()
    assert {row.file_name for row in lines} == {"Holds_activity_for_20200601.lst"}
    expected = [line(item_type="", **filled)] * 20 + [
        line(item_type="", **expired)
    ] * 20
    assert [row.line_text for row in lines] == expected


def test_rerun_overwrites_only_its_run_date(spark, tmp_path, live_holds_of, catalog_of):
    live_df = live_holds_of([live_hold(1, date_inactive=20200530)])
    for day, item_type in [(20200531, "EVE"), (RUN_DAY, "WRONG"), (RUN_DAY, "RIGHT")]:
        write_extract(live_df, catalog_of([(1, item_type)]), day, str(tmp_path))
    assert rows(scan_activity_files(spark, str(tmp_path)), "line_text") == [
        (line(date_inactive=20200530, item_type=item_type),)
        for item_type in ("EVE", "RIGHT")
    ]
