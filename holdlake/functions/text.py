"""String helpers for codes, delimited lines and activity file names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdlake.schema import CODE_WIDTHS

# The source system delivers files named <prefix>YYYYMMDD<suffix>, with unquoted fields.
ACTIVITY_PREFIX = "Holds_activity_for_"
ACTIVITY_SUFFIX = ".lst"
SEPARATOR = "|"

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def activity_file_name(day: int) -> str:
    """Return the activity file name for a ``yyyymmdd`` day."""
    return f"{ACTIVITY_PREFIX}{day}{ACTIVITY_SUFFIX}"


def is_activity_file(column: str) -> Column:
    """Check a base name for the activity file prefix and suffix, without validating the date."""
    return F.col(column).startswith(ACTIVITY_PREFIX) & F.col(column).endswith(
        ACTIVITY_SUFFIX
    )


def batch_date(column: str) -> Column:
    """Extract the eight digits after the prefix in an activity file name or path, or null."""
    base_name = F.substring_index(column, "/", -1)
    return parse_eight_digits(F.substring(base_name, len(ACTIVITY_PREFIX) + 1, 8))


def parse_eight_digits(text: Column) -> Column:
    """Parse exactly eight ASCII digits as a long. Any other input yields null."""
    return F.when(text.rlike(r"\A[0-9]{8}\z"), text.try_cast("long"))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits, with an optional sign and surrounding spaces, as a long.

    Malformed or overflowing input yields null. A plain cast would also accept tabs and other
    control characters.
    """
    return F.when(text.rlike(r"\A *[+-]?[0-9]+ *\z"), text.try_cast("long"))


def truncate_text(text: Column | str, width: int) -> Column:
    """Truncate text to ``width`` code points, without padding."""
    return F.substring(text, 1, width)


def branch_join_key(column: str) -> Column:
    """Normalize a branch code as a load does, for joining checkouts to stored holds."""
    return F.coalesce(truncate_text(column, CODE_WIDTHS["pickup_library"]), F.lit(""))


def item_type_join_key(column: str = "item_type") -> Column:
    """Normalize an item type as a load does, for joining copies to stored holds."""
    return F.coalesce(truncate_text(column, CODE_WIDTHS["item_type"]), F.lit(""))


def split_line(column: str) -> Column:
    """Split a line into fields, keeping trailing empty fields."""
    return F.split(column, f"\\{SEPARATOR}", -1)


def nth_field(column: str, position: int) -> Column:
    """Extract the field at a 1-based position (negative counts from the end). It must exist."""
    return F.substring_index(
        F.substring_index(column, SEPARATOR, position),
        SEPARATOR,
        -1 if position > 0 else 1,
    )


def join_fields(columns: Iterable[str], *, closed: bool = False) -> Column:
    """Join columns into an unquoted line, nulls as empty. ``closed`` adds a trailing separator."""
    fields = [F.coalesce(F.col(name).cast("string"), F.lit("")) for name in columns]
    return F.concat_ws(SEPARATOR, *fields, *([F.lit("")] if closed else []))


def escape_leading_bom(text: Column, opens_file: Column) -> Column:
    """Double a leading byte order mark on a file's first line, since readers strip one."""
    needs_escape = opens_file & text.startswith(BYTE_ORDER_MARK)
    return F.when(needs_escape, F.concat(F.lit(BYTE_ORDER_MARK), text)).otherwise(text)


def csv_line(columns: Iterable[Column]) -> Column:
    """Format columns as one line of RFC 4180 CSV.

    Nulls become empty fields. Empty and padded strings are quoted so that readers preserve them.
    """
    fields = []
    for column in columns:
        text = column.cast("string")
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        needs_quotes = text.rlike(r'\A\z|\A\s|\s\z|[",\r\n]')
        fields.append(F.coalesce(F.when(needs_quotes, quoted), text, F.lit("")))
    return F.concat_ws(",", *fields)
