"""Helpers for integer-encoded days (``yyyymmdd``) and times (``yyyymmddhhmmss``).

A *valid day* has eight digits and exists in the Gregorian calendar; a *valid time* is a valid day
followed by a valid time of day. Reports compare the raw integers, which Parquet can use to skip
row groups. Only date arithmetic needs the conversions here.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError

# A time is encoded as yyyymmdd * TIME_OF_DAY_MODULUS + hhmmss.
TIME_OF_DAY_MODULUS = 1_000_000
LAST_SECOND = 235959


def parse_day(day: int) -> date:
    """Parse a ``yyyymmdd`` integer as a date, raising ``InvalidArgumentError`` if invalid."""
    try:
        if day >= 10000101:
            return date(day // 10000, day // 100 % 100, day % 100)
    except (ValueError, OverflowError):
        pass
    raise InvalidArgumentError(f"{day} is not a calendar date of the form yyyymmdd")


def shift_day(day: int, offset_days: int) -> int:
    """Add ``offset_days`` calendar days to a ``yyyymmdd`` integer."""
    shifted = parse_day(day) + timedelta(days=offset_days)
    return shifted.year * 10000 + shifted.month * 100 + shifted.day


def day_label(day: int) -> str:
    """Format an eight-digit day as ``yyyy-mm-dd`` for report headers, without validating it."""
    digits = f"{day:08d}"
    return f"{digits[:4]}-{digits[4:6]}-{digits[6:]}"


@dataclass(frozen=True)
class DayRange:
    """An inclusive range of days, compared as integers. A reversed range is empty."""

    start: int
    end: int

    @classmethod
    def years(cls, first: int, last: int | None = None) -> DayRange:
        """Return the range covering one full year, or the years ``first`` through ``last``."""
        return cls(first * 10000 + 101, (last or first) * 10000 + 1231)

    def has_day(self, column: str) -> Column:
        """Return whether a day column is in the range."""
        return F.col(column).between(self.start, self.end)

    def has_time(self, column: str, *, whole_end_day: bool = True) -> Column:
        """Return whether a time column is in the range.

        If ``whole_end_day`` is false, the range ends at 00:00:00 on its last day.
        """
        end_time = self.end * TIME_OF_DAY_MODULUS + (
            LAST_SECOND if whole_end_day else 0
        )
        return F.col(column).between(self.start * TIME_OF_DAY_MODULUS, end_time)

    def dates(self) -> Column:
        """Return an array of the dates in the range. Both bounds must be valid days."""
        start_date = parse_day(self.start)
        end_date = parse_day(self.end)
        if start_date > end_date:
            return F.array().cast("array<date>")
        return F.sequence(F.lit(start_date), F.lit(end_date))


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime, matching stored timestamps."""
    return datetime.now(timezone.utc).replace(tzinfo=None)


def utc_literal(timestamp: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, unaffected by the system or session time zone."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def div(value: Column | str, divisor: int) -> Column:
    """Perform exact integer division, truncating toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def _calendar_parts(day: str) -> tuple[str, str, str]:
    return f"({day} div 10000)", f"({day} div 100 % 100)", f"({day} % 100)"


def _is_valid_day_sql(day: str) -> str:
    year, month, day_of_month = _calendar_parts(day)
    return f"""
        {day} BETWEEN 10000101 AND 99991231
        AND {month} BETWEEN 1 AND 12
        AND {day_of_month} >= 1
        AND {day_of_month} <= CASE
            WHEN {month} IN (4, 6, 9, 11) THEN 30
            WHEN {month} <> 2 THEN 31
            WHEN {year} % 4 = 0 AND ({year} % 100 <> 0 OR {year} % 400 = 0) THEN 29
            ELSE 28
        END"""


def _make_date(day: str) -> Column:
    return F.expr(f"make_date({', '.join(_calendar_parts(day))})")


def _time_to_day_sql(time_column: str) -> str:
    return f"(`{time_column}` div {TIME_OF_DAY_MODULUS})"


def is_valid_day(column: str) -> Column:
    """Return whether a column contains a valid day, or null for null input."""
    return F.expr(_is_valid_day_sql(f"`{column}`"))


def is_valid_time(column: str) -> Column:
    """Return whether a column contains a valid time, or null for null input."""
    time_check = f"`{column}` % 1000000 < 240000 AND `{column}` % 10000 < 6000 AND `{column}` % 100 < 60"
    return F.expr(f"{time_check} AND {_is_valid_day_sql(_time_to_day_sql(column))}")


def day_to_date(column: str) -> Column:
    """Convert a day column to a date, or null if the day is invalid."""
    return F.when(is_valid_day(column), _make_date(f"`{column}`"))


def time_to_date(column: str) -> Column:
    """Convert a time column to a date, or null if the time is invalid."""
    return F.when(is_valid_time(column), _make_date(_time_to_day_sql(column)))


def date_to_day(value: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer."""
    return (F.year(value) * 10000 + F.month(value) * 100 + F.dayofmonth(value)).cast(
        "long"
    )


def days_between(start_column: str, end_column: str) -> Column:
    """Return the calendar days between two day columns, or null if either is invalid."""
    return F.datediff(day_to_date(end_column), day_to_date(start_column)).cast("long")


def month_of_day(column: str) -> Column:
    """Extract the ``yyyymm`` part of a day column."""
    return div(column, 100)


def month_of_time(column: str) -> Column:
    """Extract the ``yyyymm`` part of a time column."""
    return div(column, 100 * TIME_OF_DAY_MODULUS)


def format_day(column: str) -> Column:
    """Insert dashes after a day column's fourth and sixth characters, without validating it."""
    text = F.col(column).cast("string")
    dash = F.lit("-")
    dashed = F.concat(
        text.substr(1, 4), dash, text.substr(5, 2), dash, F.substr(text, F.lit(7))
    )
    return F.when(F.octet_length(text) >= 6, dashed).otherwise(text)


def normalize_day_key(column: str) -> Column:
    """Extract a day from free-form text with exactly eight ASCII digits; otherwise return null."""
    digits = F.regexp_replace(column, "[^0-9]", "")
    return F.when(F.length(digits) == 8, digits.try_cast("long"))
