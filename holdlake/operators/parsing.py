"""Parse text lines into typed rows. Malformed lines get a reject reason and never fail a job.

Validation and casting are separate steps. A fast-path regex accepts typical valid lines, so only
the few others are validated field by field, and finding rejects avoids splitting the rest.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdlake.functions.logic import any_of, evaluate_once
from holdlake.functions.text import (
    batch_date,
    truncate_text,
    nth_field,
    parse_integer,
    split_line,
)
from holdlake.schema import CODE_WIDTHS, HOLDS, INTEGER, PAYLOAD, PAYLOAD_COLUMNS

BAD_BATCH_DATE = "bad_batch_date"
FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"

# Up to 18 digits always fit in a 64-bit integer.
_SIMPLE_INTEGER_PATTERN = " *[+-]?[0-9]{1,18} *"


def split_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` by splitting ``line_text`` on pipes. Quoting is not supported."""
    return lines.withColumn("fields", evaluate_once(split_line("line_text")))


def has_valid_field_count(fields: Column) -> Column:
    """Whether ``fields`` contains the ten payload fields, allowing for a trailing pipe."""
    size, expected = F.size(fields), len(PAYLOAD)
    return (size == expected) | (
        (size == expected + 1) & (F.get(fields, expected) == "")
    )


def cast_fields(df: DataFrame, schema: StructType = PAYLOAD) -> DataFrame:
    """Replace the ``fields`` array of validated lines with the typed columns of ``schema``."""
    columns = []
    for position, field in enumerate(schema):
        raw_expr = f"get(fields, {position})"
        typed_expr = (
            f"try_cast(nullif({raw_expr}, '') AS BIGINT)"
            if field.dataType == INTEGER
            else raw_expr
        )
        columns.append(f"{typed_expr} AS {field.name}")
    return df.selectExpr("* EXCEPT (fields)", *columns)


def line_reject_reason() -> Column:
    """Return an activity line's first reject reason based on ``line_text`` alone, or null."""
    return (
        F.when(_matches_simple_format(PAYLOAD, ending=r"\|?"), None)
        .when(~has_valid_field_count(split_line("line_text")), FIELD_COUNT)
        .when(_has_bad_integer(PAYLOAD), BAD_INTEGER)
    )


def check_activity(lines: DataFrame, known_fault: Column | None = None) -> DataFrame:
    """Add ``reject_reason``: the first validation rule a line fails, or null if it is valid.

    Keeps every line and supports streaming DataFrames. If the source does not provide
    ``date_inserted``, it is derived from each line's ``file_name``. Sources that store a
    precomputed ``line_reject_reason`` pass it as ``known_fault``.
    """
    if "date_inserted" not in lines.columns:
        lines = lines.withColumn(
            "date_inserted", evaluate_once(batch_date("file_name"))
        )
    line_reason = line_reject_reason() if known_fault is None else known_fault
    reason = F.when(F.col("date_inserted").isNull(), BAD_BATCH_DATE).otherwise(
        line_reason
    )
    return lines.withColumn("reject_reason", reason)


def check_backup(lines: DataFrame) -> DataFrame:
    """Validate the ``line_text`` of a backup or dump and add ``reject_reason``.

    Dumps write nulls as empty strings, so empty integer fields are allowed except in the key.
    """
    reason = (
        F.when(_matches_simple_format(HOLDS), None)
        .when(F.size(split_line("line_text")) != len(HOLDS), FIELD_COUNT)
        .when(_has_bad_integer(HOLDS, may_be_empty=PAYLOAD_COLUMNS), BAD_INTEGER)
    )
    return lines.withColumn("reject_reason", reason)


def filter_valid_lines(checked_df: DataFrame) -> DataFrame:
    """Return the lines that passed validation."""
    return checked_df.filter(F.col("reject_reason").isNull()).drop("reject_reason")


def rejected(checked_df: DataFrame) -> DataFrame:
    """Return the lines that failed validation."""
    return checked_df.filter(F.col("reject_reason").isNotNull())


def parse_valid_lines(checked_df: DataFrame, schema: StructType = PAYLOAD) -> DataFrame:
    """Parse the lines that passed validation into the columns of ``schema``."""
    return cast_fields(split_fields(filter_valid_lines(checked_df)), schema)


def parse_activity(lines: DataFrame) -> DataFrame:
    """Parse valid activity lines, adding ``date_inserted`` and the untruncated payload columns."""
    return parse_valid_lines(check_activity(lines))


def parse_backup(lines: DataFrame) -> DataFrame:
    """Parse the valid lines of a backup or dump into the twelve stored columns."""
    return parse_valid_lines(check_backup(lines), HOLDS)


def truncate_codes(df: DataFrame) -> DataFrame:
    """Truncate codes to the store's column widths. Distinct codes may collide as a result."""
    return df.withColumns(
        {name: truncate_text(name, width) for name, width in CODE_WIDTHS.items()}
    )


def apply_code_widths(df: DataFrame, full_codes: bool) -> DataFrame:
    """Truncate codes to the store's column widths unless ``full_codes`` is set."""
    return df if full_codes else truncate_codes(df)


def load_status(rejected_count: Column) -> Column:
    """Return ``failed`` if a file has any rejected lines, else ``ok``. Valid lines still load."""
    return F.when(rejected_count > 0, "failed").otherwise("ok")


def _matches_simple_format(schema: StructType, ending: str = "") -> Column:
    field_patterns = [
        _SIMPLE_INTEGER_PATTERN if field.dataType == INTEGER else "[^|]*"
        for field in schema
    ]
    return F.col("line_text").rlike(r"\A" + r"\|".join(field_patterns) + ending + r"\z")


def _has_bad_integer(schema: StructType, may_be_empty: Collection[str] = ()) -> Column:
    conditions = []
    for position, field in enumerate(schema, 1):
        if field.dataType == INTEGER:
            text = nth_field("line_text", position)
            is_invalid = parse_integer(text).isNull()
            conditions.append(
                is_invalid & (text != "") if field.name in may_be_empty else is_invalid
            )
    return any_of(conditions)
