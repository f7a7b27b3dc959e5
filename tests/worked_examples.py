"""Synthetic inputs and hand-calculated expected results for each exact analysis and audit.

The input rows cover boundary values, ties and nulls for each query.
"""

from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from typing import NamedTuple

from tests.support import make_hold, line, live_hold

NOON = 20180615120000
LONG_TYPE = "L" * 20
EARLY = datetime(2019, 2, 1)
LATE = datetime(2019, 2, 2)


class Example(NamedTuple):
    """A query's input ``tables`` and its ``expected`` result rows after the ``where`` filter."""

    tables: Mapping[str, Sequence[tuple]]
    expected: Sequence[tuple]
    where: str = "true"


def history(*changes: dict) -> dict[str, list[tuple]]:
    """Build one hold history row per dict of overrides, with sequential line IDs by default."""
    return {
        "hold_history": [
            make_hold(**{"line_id": n, **overrides})
            for n, overrides in enumerate(changes, 1)
        ]
    }


def make_pending_files(
    lines_by_suffix: Mapping[str, Sequence[str]],
) -> dict[str, list[tuple]]:
    """Build the activity tables from lines keyed by filename suffix, with file IDs from 1."""
    indexed_suffixes = list(enumerate(lines_by_suffix, 1))
    return {
        "activity_files": [
            (n, f"Holds_activity_for_{suffix}", EARLY) for n, suffix in indexed_suffixes
        ],
        "activity_lines": [
            (n, *row)
            for n, suffix in indexed_suffixes
            for row in enumerate(lines_by_suffix[suffix])
        ],
    }


def archived(
    suffix: str, lines: Mapping[int, str], timestamp: datetime = EARLY
) -> list[tuple]:
    return [
        (f"Holds_activity_for_{suffix}", timestamp, timestamp, *row)
        for row in lines.items()
    ]


def make_backup_line(**changes) -> str:
    return "|".join(map(str, make_hold(**changes)))


def waited(days: int, **changes) -> dict:
    return {
        "date_available": int(f"{date(2018, 1, 1) + timedelta(days):%Y%m%d}"),
        **changes,
    }


HOLD_SHARE_TABLES = {
    **history(
        {"date_inactive": 20180101},
        {"date_inactive": 20181231},
        {"date_inactive": 20171231},
        {"date_inactive": 20190101},
        {"inactive_reason": "filled"},
        {"item_type": None},
        {"item_type": "GONE"},
        {"item_type": LONG_TYPE, "pickup_library": "SOUTHW"},
    ),
    "checkouts": [
        (20180101000000, "NORTH", 1),
        *[(20171231235959, "NORTH", 1)] * 2,
        (20190101000000, "NORTH", 1),
        (NOON, "NORTH", 99),
        (20181231235959, None, 2),
        *[(NOON, "SOUTHWEST", 3)] * 2,
        *[(NOON, "A", 3), (NOON, "B", 4)] * 3,
    ],
    "catalog_copies": [
        (1, "BOOK"),
        (2, None),
        (3, f"{LONG_TYPE}1"),
        (4, LONG_TYPE),
        (5, "BOOK"),
    ],
    "item_types": [
        ("BOOK", None, "main"),
        (f"{LONG_TYPE}2", "teen", "other"),
        (f"{LONG_TYPE}1", "adult", "other"),
    ],
    "job_requests": [
        (1, "checkouts", "20171231,20180101"),
        (2, "holds", " 20181231,20181231"),
        (3, "holds", "20181231,20180101"),
        (4, "purge", "20180101,20181231"),
    ],
}
RESENT_HOLD_TABLES = history(
    *({"date_inserted": batch} for batch in (1, 1, 2, 2, 3, 4, 4)),
    *({"date_inserted": batch, "item_type": None} for batch in (1, 2, 3, 3)),
    {"date_inserted": 4, "item_type": ""},
)
CONFLICTING_HOLD_TABLES = {
    **history({"item_type": None}, {"line_id": 9}),
    **make_pending_files(
        {
            "20180111_b.lst": [
                line(),
                line(hold_type="C", item_type="CD"),
                line(item_type="CD"),
            ],
            "20180111.lst": [line(item_type=""), line(), "torn"],
            "20180111_c.lst": ["torn", line(pickup_notices="+1")],
            "20190301.lst": [line(), line(date_inactive=20190101)],
            "20190302.lst": [],
            "undated.lst": [line()],
            "20190303.lst.tmp": [line()],
        }
    ),
}
BACKUP_TABLES = {
    **history({}, {"date_inactive": 20131231}),
    "backup_lines": [
        ("a.bak", make_backup_line(pickup_library="LOST")),
        *[
            (
                "a.bak",
                make_backup_line(
                    line_id=3, date_inactive=20140101, inactive_reason="EXPIRED"
                ),
            )
        ]
        * 2,
        ("b.bak", make_backup_line(line_id=3)),
        ("b.bak", make_backup_line(line_id=4)),
        ("b.bak", "torn"),
    ],
}
MONDAYS = [
    int(f"{date(2017, 11, 6) + timedelta(weeks=n):%Y%m%d}120000") for n in range(8)
]

EXAMPLES = {
    "hold_share_by_branch_type": Example(
        HOLD_SHARE_TABLES,
        [
            ("NORTH", "BOOK", 2, 1, 2.0),
            ("NORTH", "", 1, 0, None),
            ("NORTH", "GONE", 1, 0, None),
            ("", "", 0, 1, 0.0),
            ("SOUTHW", LONG_TYPE, 1, 2, 0.5),
            ("A", LONG_TYPE, 0, 3, 0.0),
            ("B", LONG_TYPE, 0, 3, 0.0),
        ],
    ),
    "hold_share_by_year": Example(
        HOLD_SHARE_TABLES,
        [
            *((year, 0, 0, None, None) for year in (2014, 2015, 2016)),
            (2017, 1, 2, 0.5, None),
            (2018, 5, 10, 0.5, 0.5),
        ],
    ),
    "hold_share_by_audience": Example(
        HOLD_SHARE_TABLES,
        [
            ("unknown", "main", 2, 1, 2.0),
            ("unknown", "unknown", 2, 1, 2.0),
            ("adult", "other", 1, 8, 0.125),
            ("unknown", None, 4, 2, 2.0),
            ("adult", None, 1, 8, 0.125),
            (None, "main", 2, 1, 2.0),
            (None, "unknown", 2, 1, 2.0),
            (None, "other", 1, 8, 0.125),
            (None, None, 5, 10, 0.5),
        ],
    ),
    "collection_turnover": Example(
        HOLD_SHARE_TABLES,
        [
            ("BOOK", 2, 1, 1, 2, 0.5, 2.0),
            ("", 1, 1, 1, 1, 1.0, 1.0),
            (LONG_TYPE, 2, 2, 8, 1, 4.0, 0.125),
            ("GONE", 0, 0, 0, 1, None, None),
        ],
    ),
    "floating_candidates": Example(
        HOLD_SHARE_TABLES,
        [(LONG_TYPE, "A", 3, 0.0, 3, 1), (LONG_TYPE, "B", 3, 0.0, 3, 2)],
    ),
    "run_analysis_requests": Example(
        HOLD_SHARE_TABLES,
        [
            (1, "NORTH", "BOOK", 2, 3, 2 / 3, None, None, 7),
            (1, None, "BOOK", 2, 3, 2 / 3, 2, 1.5, 7),
            (2, "NORTH", "BOOK", 1, 0, None, None, None, 7),
            (2, None, "BOOK", 1, 0, None, 2, 0.0, 7),
            (2, "", "", 0, 1, 0.0, None, None, None),
            (2, None, "", 0, 1, 0.0, 1, 1.0, None),
        ],
    ),
    "match_holds_to_checkouts": Example(
        {
            "live_holds": [
                live_hold(n, date_inactive=20180228) for n in (1, 1, 2, None)
            ],
            "checkouts": [
                *(
                    (time, "NORTH", 1)
                    for time in (20180227235959, 20180229120000, 20180303000000)
                ),
                *(
                    (time, "NORTH", 1)
                    for time in (20180228000000, 20180302235959, 20180302235959)
                ),
                (20180228120000, "SOUTH", 2),
            ],
        },
        [
            (1, "NORTH", 20180228, 2, 3, 20180228000000),
            (2, "NORTH", 20180228, 1, 0, None),
        ],
    ),
    "holds_by_year_with_backups": Example(
        BACKUP_TABLES, [(2014, "NORTH", 1, 0, 1), (2018, "NORTH", 2, 2, 1)]
    ),
    "backup_integrity": Example(
        BACKUP_TABLES, [("a.bak", 3, 0, 1, 0, 1, 1), ("b.bak", 3, 1, 0, 1, 0, 1)]
    ),
    "monthly_hold_trend": Example(
        history(
            *(
                {"date_inactive": day}
                for day in (20140101, 20140131, 20150105, 20150230)
            )
        ),
        [
            ("NORTH", 201401, 2, 2, None, None),
            ("NORTH", 201412, 0, 2, None, None),
            ("NORTH", 201501, 1, 1, 2, -0.5),
            ("NORTH", 201502, 0, 1, 0, None),
            ("NORTH", 201812, 0, 0, 0, None),
        ],
        where="close_month IN (201401, 201412, 201501, 201502) OR close_month >= 201812",
    ),
    "daily_hold_backlog": Example(
        history(
            {"date_hold_placed": 20171230, "date_inactive": 20180102},
            {"date_hold_placed": 20180102, "date_inactive": 20180102},
            {"date_hold_placed": 20181231, "date_inactive": 20190105},
            {"date_hold_placed": 20180301, "date_inactive": 20180201},
        ),
        [
            ("NORTH", 20180101, 0, 0, 1),
            ("NORTH", 20180102, 1, 2, 0),
            ("NORTH", 20181231, 1, 0, 1),
        ],
        where="placed_holds + closed_holds + open_holds <> 0",
    ),
    "peak_shelf_load": Example(
        history(
            {"date_available": 20180130, "date_inactive": 20180205},
            {"date_available": 20180131, "date_inactive": 20180201},
            {"date_available": 20180205, "date_inactive": 20180205},
            {"date_available": 0},
        ),
        [("NORTH", 2, 20180131, 3, 10)],
    ),
    "hold_wait_times": Example(
        history(*map(waited, (-1, 0, 2, 3, 995)), waited(4, item_type=None)),
        [("NORTH", "BOOK", 4, 250.0, 2, 995, 995), ("NORTH", None, 1, 4.0, 4, 4, 4)],
    ),
    "adjusted_branch_waits": Example(
        history(
            waited(2, pickup_library="A"),
            waited(6, pickup_library="B"),
            waited(730, pickup_library="C", item_type=None),
            waited(731, pickup_library="C"),
        ),
        [("A", 1, 2.0, 244.0), ("B", 1, 6.0, 248.0), ("C", 1, 730.0, 246.0)],
    ),
    "pickup_outcomes_by_notices": Example(
        history(
            {"pickup_notices": 3},
            {
                "pickup_notices": 255,
                "inactive_reason": "UNCLAIMED",
                "date_available": 20180110,
            },
            {"pickup_notices": -1, "hold_type": None},
            {"pickup_notices": None, "hold_type": None},
            {"date_available": 20180111},
        ),
        [("T", "N", "3+", 2, 1, 0.5, 1.0), (None, "N", "unknown", 2, 2, 1.0, 2.0)],
    ),
    "open_hold_queues": Example(
        {
            "live_holds": [
                *[live_hold(1, date_inactive=0, date_hold_placed=20190430)] * 2,
                live_hold(
                    1,
                    date_inactive=None,
                    date_hold_placed=20190501,
                    pickup_library=None,
                ),
                live_hold(1, date_inactive=0, date_hold_placed=20190502),
                live_hold(1),
                live_hold(None, date_inactive=0),
            ]
        },
        [*[(1, "NORTH", 20190430, 1, 3, 1)] * 2, (1, None, 20190501, 3, 3, 0)],
    ),
    "time_to_fill_curve": Example(
        {
            "live_holds": [
                live_hold(1, date_inactive=20180101),
                live_hold(1, date_inactive=20180105, inactive_reason="CANCELLED"),
                live_hold(1),
                live_hold(1, date_inactive=0, date_hold_placed=20190422),
                live_hold(1, date_inactive=20171231),
                live_hold(2),
            ],
            "catalog_copies": [(1, None)],
        },
        [(None, 0, 4, 1, 0.75), (None, 9, 2, 1, 0.375)],
    ),
    "checkout_hour_profile": Example(
        {
            "checkouts": [
                *[(20180101000000, None, None)] * 3,
                (20180107235959, None, 1),
                (20180101240000, None, 1),
            ]
        },
        [(None, 1, 0, 3, 0.75), (None, 7, 23, 1, 0.25)],
    ),
    "top_items_per_branch": Example(
        {
            "checkouts": [(NOON, None, n) for n in [*range(1, 12), *[12] * 5, 99]],
            "catalog_copies": [(n, "CD") for n in range(1, 13)],
        },
        [
            (None, 1, 12, "CD", 5, 5 / 16),
            *((None, n + 1, n, "CD", 1, 1 / 16) for n in range(1, 10)),
        ],
    ),
    "idle_copies": Example(
        {
            "catalog_copies": [(n, None) for n in range(1, 5)],
            "checkouts": [
                (20181231235959, "A", 1),
                *(
                    (time, "A", 2)
                    for time in (20171231235959, 20171299000000, 20190101000000)
                ),
            ],
            "live_holds": [live_hold(3, date_inactive=None), live_hold(4)],
        },
        [(2, None, 20171231235959, 1), (4, None, None, 0)],
    ),
    "purge_preview": Example(
        {
            **history({}, {}, {"date_inserted": 20180112}),
            "job_requests": [
                (1, "purge", "2018-01-11"),
                (2, "purge", "20180110"),
                (3, "purge", "20180229"),
                (4, "purge", None),
                (5, "Purge", "20180111"),
            ],
        },
        [
            (1, 20180111, "purge", 2, 1, 1),
            (2, 20180110, "nothing_to_purge", 0, 0, 3),
            (3, 20180229, "not_a_date", None, None, None),
            (4, None, "bad_format", None, None, None),
        ],
    ),
    "hold_lookups": Example(
        history(
            {"pickup_library": "LBALDR", "date_inactive": 20180331, "hold_type": "C"},
            {"pickup_library": "LBALDR", "date_inactive": 20180607, "hold_type": None},
            {
                "pickup_library": "lbcent",
                "date_inserted": 20180604,
                "line_id": 7,
                "hold_type": "C",
            },
        ),
        [
            *(
                (name, 0, None, None)
                for name in ("branch", "reason", "item_type", "available")
            ),
            ("hold_type", 2, 20180111, 20180604),
            ("closed", 1, 20180111, 20180111),
            ("branch_closed", 1, 20180111, 20180111),
            ("key", 1, 20180604, 20180604),
        ],
    ),
    "holds_report_subtotals": Example(
        history(
            {},
            {"item_type": None},
            {"inactive_reason": ""},
            {"date_inactive": 20190101},
        ),
        [
            (3, "NORTH", "FILLED", "BOOK", 1),
            (3, "NORTH", "FILLED", None, 0),
            (3, "NORTH", "", "BOOK", 1),
            (2, "NORTH", "FILLED", None, 1),
            (2, "NORTH", "", None, 1),
            (1, "NORTH", None, None, 2),
            (0, None, None, None, 2),
        ],
    ),
    "clipped_code_collisions": Example(
        make_pending_files(
            {
                "20180111.lst": [
                    line(hold_type=code) for code in ("TT", "TT1", "TT1", "tt1")
                ]
            }
        ),
        [("hold_type", "TT", "TT", 1, 2), ("hold_type", "TT1", "TT", 2, 2)],
    ),
    "key_conflicts": Example(
        CONFLICTING_HOLD_TABLES,
        [
            (1, 1, 20180111, None, "item_type"),
            (2, 1, 20180111, None, "item_type"),
            (1, 2, 20180111, 2, "hold_type,item_type"),
        ],
    ),
    "report_restatement": Example(
        CONFLICTING_HOLD_TABLES,
        [
            ("NORTH", "FILLED", "BOOK", 1, 3, 2, 20190301),
            ("NORTH", "FILLED", "CD", 0, 1, 1, 20180111),
        ],
    ),
    "waiting_batches": Example(
        CONFLICTING_HOLD_TABLES,
        [(20180111, 3, 8), (20190301, 1, 2), (20190302, 1, 0), (None, 1, 1)],
    ),
    "missing_batch_days": Example(
        {
            **CONFLICTING_HOLD_TABLES,
            **history({"date_inserted": 20190101}, {"date_inserted": 20190230}),
        },
        [(20190102, 20190228, 58), (20190303, 20190430, 59)],
    ),
    "truncated_batches": Example(
        {
            **CONFLICTING_HOLD_TABLES,
            **history({"line_id": 2}, {"date_inserted": 20190301, "line_id": 2}),
        },
        [(20180111, 1, 2, 3)],
    ),
    "extract_losses": Example(
        {
            "live_holds": [
                live_hold(1),
                live_hold(1, date_inactive=20190430, pickup_notices=None),
                live_hold(None, date_inactive=20190130, inactive_reason="EXPIRED"),
                live_hold(1, date_inactive=20190131, inactive_reason="EXPIRED"),
            ],
            "catalog_copies": [(1, None)],
        },
        [("NORTH", 4, 1, 1, 2)],
    ),
    "history_quality_checks": Example(
        history(
            {"date_notified": 0, "date_available": 0},
            {
                "item_type": None,
                "inactive_reason": "",
                "pickup_library": "N ",
                "hold_type": None,
            },
            {"date_inactive": 20170229, "date_notified": None, "pickup_notices": -1},
            {"date_inactive": 20171231, "override_flag": "y"},
            {"date_hold_placed": 0},
        ),
        [
            (20180111, "missing_text", 1, 5),
            (20180111, "padded_text", 1, 5),
            (20180111, "bad_code", 2, 5),
            (20180111, "bad_close_date", 1, 5),
            (20180111, "bad_optional_date", 1, 5),
            (20180111, "bad_notices", 1, 5),
            (20180111, "closed_before_placed", 1, 5),
            (20180111, "bad_placed_date", 1, 5),
        ],
    ),
    "code_spelling_variants": Example(
        history(
            {}, {}, {"item_type": "book "}, {"item_type": "BOOKS"}, {"item_type": None}
        ),
        [("item_type", "book ", "BOOK", 1, 20180111)],
    ),
    "line_id_gaps": Example(
        history(*({"line_id": n} for n in (-4, 0, 3, 63, 64, 66))),
        [(20180111, 1, 2, 2), (20180111, 4, 62, 59), (20180111, 65, 65, 1)],
    ),
    "arrival_lag_profile": Example(
        history(
            {}, {}, *({"date_inactive": day} for day in (20180112, 20171231, 20180100))
        ),
        [("FILLED", -1, 1, 0.25), ("FILLED", 1, 2, 0.75), ("FILLED", 11, 1, 1.0)],
    ),
    "purge_impact_by_year": Example(
        history(
            {"date_inserted": 20160101},
            {"date_inserted": 20160102},
            {"date_inactive": 0},
        ),
        [(2018, "FILLED", 1, 1, 0.5), (None, "FILLED", 0, 1, 0.0)],
    ),
    "archive_reconciliation": Example(
        {
            **history({}, {"item_type": None}, {}),
            "archive_lines": [
                *archived(
                    "20180111.lst",
                    {1: line(), 2: line(item_type=""), 3: "torn", 4: line()},
                ),
                *archived("20180111.lst", {1: line(item_type="EDITED")}, LATE),
                *archived("20180112.lst", {1: line()}),
            ],
        },
        [(20180111, 1, 1, 1, 1, False), (20180112, 0, 0, 0, 1, True)],
    ),
    "recover_full_codes": Example(
        {
            **history({"hold_type": "TT"}, {"hold_type": "TT"}, {"item_type": None}),
            **make_pending_files(
                {"20180111.lst": [*[line(hold_type="TT3")] * 2, line(item_type="")]}
            ),
            "archive_lines": [
                *archived("20180111.lst", {1: line(hold_type="TT2")}, LATE),
                *archived(
                    "20180111_z.lst",
                    {1: line(hold_type="TT1"), 2: line(hold_type="CC")},
                ),
            ],
        },
        [
            (*make_hold(hold_type="TT1"), "archive"),
            (*make_hold(hold_type="TT3", line_id=2), "delivery"),
            (*make_hold(item_type=None, line_id=3), "none"),
        ],
    ),
    "identical_batches": Example(RESENT_HOLD_TABLES, [(2, 1, 3)]),
    "repeated_payload_inflation": Example(
        RESENT_HOLD_TABLES, [("NORTH", "FILLED", 12, 3, 4, 5)]
    ),
    "unmatched_checkouts": Example(
        {
            "checkouts": [*((None, None, n) for n in (None, 1, 9, 9)), (0, "A", 1)],
            "catalog_copies": [(1, None)],
        },
        [(None, 4, 1, 2, 1, 0.75), ("A", 1, 0, 0, 0, 0.0)],
    ),
    "unusual_branch_days": Example(
        {
            "checkouts": [
                *[(time, "A", None) for time in MONDAYS] * 10,
                *[(20180102120000, "A", 1)] * 4,
                *[(20180103120000, "A", 1)] * 3,
            ]
        },
        [("A", 20180101, 0, 10.0, "low"), ("A", 20180102, 4, 0.0, "high")],
    ),
}
