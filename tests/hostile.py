"""Small fuzz-test tables filled with edge-case values that their schemas allow.

All data is synthetic, and the text is deliberately corrupted. The data is also skewed: one branch,
one barcode, one batch and one file each account for about a third of their table.
"""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from holdlake import schema

SCHEMAS = {
    "hold_history": schema.HOLDS,
    "activity_files": schema.ACTIVITY_FILES,
    "activity_lines": schema.ACTIVITY_LINES,
    "archive_lines": schema.ARCHIVE_LINES,
    "backup_lines": schema.BACKUP_LINES,
    "live_holds": schema.LIVE_HOLDS,
    "checkouts": schema.CHECKOUTS,
    "catalog_copies": schema.CATALOG_COPIES,
    "copy_locations": schema.COPY_LOCATIONS,
    "item_types": schema.ITEM_TYPES,
    "job_requests": schema.JOB_REQUESTS,
}

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
BRANCHES = ["LBCENT"] * 6 + [
    "LBALDR",
    "LBCENTKIDS",
    "lbcent",
    " LBALD",
    "",
    "EAST",
    "WEST",
]
BRANCHES += ["\U0001f3b2" * 7, "\uff5eWIDE", "#7"]
REASONS = ["FILLED"] * 8 + ["EXPIRED", "UNCLAIMED", "FILLED ", "filled", "", "X" * 25]
TYPES = ["BOOK"] * 4 + [
    "CONSOLE_GAME",
    "",
    None,
    'LP 12", MONO',
    "A\\B",
    " PAD ",
    "A\u2028B",
]
TYPES += [
    "FRAN\u00c7AIS",
    "FRANC\u0327AIS",
    "L" * 20,
    "L" * 20 + "_FIC",
    "L" * 20 + "_NF",
    "NULL",
]
EDGE_CASE_DAYS = [
    None,
    0,
    -1,
    -20180101,
    180105,
    20180230,
    20181300,
    20180100,
    20180229,
    20160229,
]
EDGE_CASE_DAYS += [
    19000229,
    15821010,
    10000101,
    99991231,
    99999999,
    20190131,
    20190501,
    20181231,
]
EDGE_CASE_DAYS += [LARGEST, SMALLEST]
EDGE_CASE_TIMES = [
    None,
    0,
    20180615,
    20181231000000,
    20181231000001,
    20181231235959,
    20180101000000,
]
EDGE_CASE_TIMES += [
    20180615240000,
    20180615126000,
    20180615120060,
    20180230120000,
    20181231999999,
]
EDGE_CASE_TIMES += [10000106000000, 99991231235959, -20180615120000, LARGEST, SMALLEST]
EDGE_CASE_INTEGERS = [
    "",
    " 7 ",
    "+7",
    "-0",
    "1.0",
    "1e3",
    "NULL",
    "\uff11",
    "7\t",
    "7\u0085",
    "- 7",
    "+",
]
EDGE_CASE_INTEGERS += [
    "0" * 30 + "7",
    str(LARGEST),
    str(LARGEST + 1),
    str(SMALLEST),
    "0x10",
    "1_000",
]
BATCH_DATES = [20180604] * 4 + [
    20140701,
    20160101,
    20160102,
    20171231,
    20190105,
    20190230,
    -3,
    LARGEST,
]
FILE_NAMES = [
    f"Holds_activity_for_{suffix}"
    for suffix in (
        "20180604.lst",
        "20180604.lst",
        "20180604-b.lst",
        "20190301.lst",
        "20190301 (copy) [1]{a,b}*?.lst",
        "20190302+%20#\u00e9\\=.lst",
        "20190303 12:30.lst",
        "20140701.lst",
        "00000007.lst",
        "2019-03-04.lst",
        "\uff12\uff10190305.lst",
        ".lst",
        "20190306.lst.tmp",
        "20190307.lst.lst",
    )
] + ["holds_activity_for_20190308.lst", "_notes.lst"]
JOB_ARGUMENTS = [
    "20180101,20181231",
    " 20180401 , 20180615 ,x",
    "20181231,20180101",
    "20180101",
    "",
]
JOB_ARGUMENTS += [
    "00000000,99999999",
    "20181231,20181231",
    "20180101,\t20181231",
    None,
    "2016-01-01",
]
JOB_ARGUMENTS += [
    "20170229",
    "09990101",
    "10000101",
    "99991231",
    "up to 20180604",
    "\uff120160101",
]


def write_tables(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written empty."""
    for name, table_schema in SCHEMAS.items():
        records = [
            dict(zip(table_schema.names, row, strict=True))
            for row in tables.get(name, ())
        ]
        table = pa.Table.from_pylist(records, to_arrow_schema(table_schema))
        pq.write_table(table, data_dir / f"{name}.parquet", row_group_size=200)
    return str(data_dir)


def generate_fuzz_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every table, keyed by table name."""
    return _RowGenerator(seed).tables()


class _RowGenerator(random.Random):
    def tables(self) -> dict[str, list[tuple]]:
        history = self.history()
        files = [(100 + i, name, self.moment()) for i, name in enumerate(FILE_NAMES)]
        jobs = [
            (job, args)
            for job in ("holds", "checkouts", "purge", "Holds")
            for args in JOB_ARGUMENTS
        ]
        return {
            "hold_history": history,
            "activity_files": [
                *files,
                (99, "Holds_activity_for_20190131.lst", self.moment()),
            ],
            "activity_lines": self.activity_lines(
                [file_id for file_id, _, _ in files] + [7]
            ),
            "archive_lines": self.archive_lines(files, history),
            "backup_lines": self.with_copies([self.backup_line() for _ in range(200)]),
            "live_holds": self.with_copies([self.live_hold() for _ in range(400)]),
            "checkouts": self.with_copies([self.checkout() for _ in range(1500)]),
            "catalog_copies": [
                (item, self.choice(TYPES)) for item in [*range(1, 70), LARGEST]
            ],
            "item_types": [
                (
                    code,
                    self.choice(["adult", "teen", None]),
                    self.choice(["main", "other", None]),
                )
                for code in sorted(set(TYPES) - {None, "NULL"})
            ],
            "job_requests": [
                (i, *job) for i, job in enumerate([*jobs, (None, JOB_ARGUMENTS[0])])
            ],
            "copy_locations": [
                (item, self.choice([*BRANCHES, None])) for item in range(5, 80)
            ],
        }

    def sometimes(self, alternatives: Sequence, default, probability: float = 0.15):
        return self.choice(alternatives) if self.random() < probability else default

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.choices(rows, k=40) + rows[:1] * 60

    def moment(self) -> datetime:
        return datetime(2019, 3, 10, 2) + timedelta(
            milliseconds=self.randrange(-(10**11), 10**11)
        )

    def days(self, count: int) -> list[int | None]:
        start = self.choice(
            [date(2018, 6, 1)] * 3 + [date(2017, 12, 1), date(2019, 3, 20)]
        )
        offsets = sorted(self.randrange(40) for _ in range(count))
        return [
            self.sometimes(EDGE_CASE_DAYS, int(f"{start + timedelta(n):%Y%m%d}"))
            for n in offsets
        ]

    def item(self) -> int | None:
        item_id = self.sometimes([1], self.randrange(2, 60), 0.35)
        return self.sometimes([None, 900, 901, LARGEST, SMALLEST], item_id, 0.1)

    def payload(self) -> tuple:
        date_placed, date_available, date_inactive = self.days(3)
        return (
            self.choice(BRANCHES),
            self.choice(REASONS),
            date_inactive,
            date_placed,
            self.sometimes([None, "", "t", "TITLE"], self.choice("TC")),
            self.sometimes([None, "", "YES"], self.choice("YN")),
            self.sometimes([None, -1, 255, SMALLEST], self.randrange(4)),
            self.sometimes(EDGE_CASE_DAYS, date_available),
            date_available,
            self.choice(TYPES),
        )

    def history(self) -> list[tuple]:
        edge_case_ids = [0, -5, 63, 64, 2**22, 2**22 - 1, 2**40, LARGEST, SMALLEST]
        keys = {
            (
                self.choice(BATCH_DATES),
                self.sometimes(edge_case_ids, self.randrange(1, 400), 0.05),
            )
            for _ in range(900)
        }
        shared_payload = self.payload()
        rows = [
            (*self.sometimes([shared_payload], self.payload()), *key)
            for key in sorted(keys)
        ]
        redelivered = [row[:10] for row in rows if row[10] == 20160102]
        rows += [
            (*payload, 20160103, i)
            for i, payload in enumerate(reversed(redelivered), 1)
        ]
        return rows + [
            (*payload, 20160104, i) for i, payload in enumerate(redelivered[1:], 1)
        ]

    def text(self, values: Sequence) -> str:
        fields = ["" if value is None else str(value) for value in values]
        index = self.choice([2, 3, 6, 7, 8])
        fields[index] = self.sometimes(EDGE_CASE_INTEGERS, fields[index], 0.25)
        return "|".join(fields)

    def activity_line(self) -> str:
        text = self.text(self.payload()) + self.sometimes(["", "||", "|x", "| "], "|")
        return self.sometimes(
            ["", " ", "|" * 9, text[:20], text * 2, "\ufeff" + text], text, 0.1
        )

    def activity_lines(self, file_ids: list[int]) -> list[tuple]:
        rows = []
        for file_id in file_ids:
            offsets = self.sample(
                range(-(2**21), 2**23), 250 if file_id == file_ids[0] else 30
            )
            rows += [
                (file_id, offset, self.activity_line())
                for offset in [*offsets, LARGEST]
            ]
            rows.append(
                (file_id, SMALLEST, self.choice(["\ufeff", ""]) + self.activity_line())
            )
        return self.sample(rows, len(rows))

    def archive_lines(self, files: list[tuple], history: list[tuple]) -> list[tuple]:
        versions = [(name, self.moment()) for name in FILE_NAMES]
        run_times = [self.moment() for _ in range(3)]
        stored_payloads = {row[11]: row[:10] for row in history if row[10] == 20180604}
        return [
            (
                name,
                modified_at,
                run_time,
                line_id,
                (
                    self.text(stored_payloads[line_id])
                    if line_id in stored_payloads
                    else self.activity_line()
                ),
            )
            for name, modified_at in [*versions, files[3][1:]]
            for run_time in [self.choice(run_times)]
            for line_id in range(1, self.randrange(10, 60))
        ]

    def backup_line(self) -> tuple:
        key = self.sometimes([None], self.choice([20140701, 20140101])), self.randrange(
            1, 60
        )
        text = self.text([*self.payload(), *key])
        name = self.choice(
            ["remove_20140401.bak", "remove_20140701.bak", "remove 2014+%.bak"]
        )
        return name, self.sometimes([text[:30], text + "|", ""], text)

    def live_hold(self) -> tuple:
        branch, reason, date_inactive, *rest = self.payload()[:9]
        branch = self.sometimes([None], branch)
        reason = self.sometimes([None], reason)
        return (
            self.item(),
            branch,
            reason,
            self.sometimes([0, None], date_inactive, 0.3),
            *rest,
        )

    def checkout(self) -> tuple:
        (day,) = self.days(1)
        time_of_day = self.choice([0, 90000, 90000, 123456, 235959])
        day_in_range = day is not None and 20000000 < day < 21000000
        checkout_time = (
            day * 10**6 + time_of_day if day_in_range else self.choice(EDGE_CASE_TIMES)
        )
        return (
            checkout_time,
            self.sometimes([None], self.choice(BRANCHES), 0.05),
            self.item(),
        )
