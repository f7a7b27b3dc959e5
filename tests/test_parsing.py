"""Test line validation and parsing against a pure-Python reference on malformed input."""

import random
import re

import pytest

from holdlake.operators import parsing
from holdlake.schema import HOLDS, INTEGER, KEY_COLUMNS, PAYLOAD, TEXT, struct_of
from holdlake.sources.frames import create_local_df
from tests.hostile import EDGE_CASE_INTEGERS
from tests.support import make_hold, rows

LINES_SCHEMA = struct_of(number=INTEGER, file_name=TEXT, line_text=TEXT)
EDGE_CASE_FIELDS = [
    *EDGE_CASE_INTEGERS,
    "9" * 18,
    "9" * 19,
    " ",
    "A B",
    "\U0001f3b2",
    '"',
    "\\",
]


def make_malformed_lines(num_fields: int) -> list[str]:
    """Build lines with each edge case in each field, two mutations, or a varying field count."""
    valid = [str(value) for value in make_hold()[:num_fields]]
    rng = random.Random(3)
    mutated = [
        [*valid[:i], value, *valid[i + 1 :]]
        for i in range(num_fields)
        for value in EDGE_CASE_FIELDS
    ]
    spliced = [rng.choice(mutated)[:5] + rng.choice(mutated)[5:] for _ in range(200)]
    resized = [(valid * 2)[:size] for size in range(2 * num_fields)]
    return [
        "|".join(fields) + suffix
        for fields in mutated + spliced + resized
        for suffix in ("", "|", "||")
    ]


def parse_fields_reference(
    raw_fields: list[str], schema, nullable_columns=()
) -> tuple[str | None, list]:
    if len(raw_fields) != len(schema):
        return parsing.FIELD_COUNT, []
    values = []
    for text, field in zip(raw_fields, schema):
        if field.dataType == TEXT:
            values.append(text)
        elif re.fullmatch(r" *[+-]?[0-9]+ *", text) and -(2**63) <= int(text) < 2**63:
            values.append(int(text))
        elif text == "" and field.name in nullable_columns:
            values.append(None)
        else:
            return parsing.BAD_INTEGER, []
    return None, values


def activity_by_hand(text: str) -> tuple[str | None, list]:
    raw_fields = text.split("|")
    return parse_fields_reference(
        raw_fields[:10] if raw_fields[10:] == [""] else raw_fields, PAYLOAD
    )


def backup_by_hand(text: str) -> tuple[str | None, list]:
    return parse_fields_reference(
        text.split("|"), HOLDS, set(HOLDS.names) - set(KEY_COLUMNS)
    )


@pytest.mark.parametrize(
    "layout, check, parse, by_hand",
    [
        (PAYLOAD, parsing.check_activity, parsing.parse_activity, activity_by_hand),
        (HOLDS, parsing.check_backup, parsing.parse_backup, backup_by_hand),
    ],
    ids=["activity", "backup"],
)
def test_each_line_is_parsed_or_rejected_with_first_validation_error(
    spark, layout, check, parse, by_hand
):
    numbered_lines = list(enumerate(make_malformed_lines(len(layout))))
    file_name = "Holds_activity_for_20200301.lst"
    lines_df = create_local_df(
        spark,
        [(number, file_name, text) for number, text in numbered_lines],
        LINES_SCHEMA,
    )
    expected = [(number, *by_hand(text)) for number, text in numbered_lines]

    assert rows(check(lines_df), "number", "reject_reason") == [
        row[:2] for row in expected
    ]
    assert rows(parse(lines_df), "number", *layout.names) == [
        (number, *values) for number, reason, values in expected if reason is None
    ]
