"""Synthetic activity files, deliberately malformed to cover each kind of data quality issue."""

from tests.support import write_activity_file, make_hold, sort_rows, line

MIXED_FILE = [
    line(),
    line(),
    line(pickup_library="SOUTHWEST", item_type="LARGE_PRINT_PAPERBACK_XL"),
    "NORTH|FILLED|20180110",
    "",
    line(item_type=""),
    line(date_inactive="NEVER"),
    line(pickup_notices=" +2 ").rstrip("|"),
    line(date_inactive=20180230, item_type='7" DISC, MONO'),
    line(pickup_notices=""),
    line() + "EXTRA",
]

LOADED_ROWS = sort_rows(
    [
        make_hold(date_inserted=20200301, line_id=1),
        make_hold(date_inserted=20200301, line_id=2),
        make_hold(
            date_inserted=20200301,
            line_id=3,
            pickup_library="SOUTHW",
            item_type="LARGE_PRINT_PAPERBAC",
        ),
        make_hold(date_inserted=20200301, line_id=6, item_type=""),
        make_hold(date_inserted=20200301, line_id=8, pickup_notices=2),
        make_hold(
            date_inserted=20200301,
            line_id=9,
            date_inactive=20180230,
            item_type='7" DISC, MONO',
        ),
        make_hold(date_inserted=20200302, line_id=1, item_type="CD"),
        make_hold(date_inserted=20200302, line_id=2, item_type="CD"),
        make_hold(date_inserted=20200302, line_id=3, item_type="DVD"),
    ]
)
LINE_COUNT = 17


def deliver_mixed_files(landing_dir) -> None:
    write_activity_file(landing_dir, "20200301.lst", MIXED_FILE)
    write_activity_file(landing_dir, "20200302.lst", [line(item_type="CD")] * 2)
    write_activity_file(landing_dir, "20200302_b.lst", [line(item_type="DVD")] * 3)
    write_activity_file(landing_dir, "20200303.lst", [])
    write_activity_file(landing_dir, "latest.lst", [line()])
    write_activity_file(landing_dir, "20200304.lst.converted", [line()])
