"""Row filters. All compare raw integers, so they can be pushed down to the Parquet scan."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.functions.days import DayRange, shift_day
from holdlake.functions.holds import is_closed, is_filled


def filter_day_range(df: DataFrame, column: str, period: DayRange) -> DataFrame:
    """Return rows whose day is in ``period``. Keeps invalid dates in range and drops nulls."""
    return df.filter(period.has_day(column))


def filter_timestamp_range(
    df: DataFrame, column: str, period: DayRange, *, whole_end_day: bool = False
) -> DataFrame:
    """Return rows whose timestamp is in ``period``.

    By default the range ends at the midnight that *starts* the last day, so figures stay comparable
    with historical checkout reports. Set ``whole_end_day`` to include the rest of that day.
    """
    return df.filter(period.has_time(column, whole_end_day=whole_end_day))


def split_at_milestone(holds: DataFrame, milestone: int) -> tuple[DataFrame, DataFrame]:
    """Split holds into (expired, retained) for a purge. The milestone batch itself expires."""
    is_expired = F.col("date_inserted") <= milestone
    return holds.filter(is_expired), holds.filter(~is_expired)


def filter_filled_holds(holds: DataFrame, period: DayRange) -> DataFrame:
    """Return holds that were filled during ``period``."""
    return filter_day_range(holds, "date_inactive", period).filter(is_filled())


def is_filled_before(run_day: int) -> Column:
    """Whether a live hold was filled before ``run_day``."""
    return is_closed() & is_filled() & (F.col("date_inactive") < run_day)


def is_inactive_older_than(run_day: int, days: int) -> Column:
    """Whether a live hold closed, for any reason, more than ``days`` days before ``run_day``."""
    return is_closed() & (F.col("date_inactive") < shift_day(run_day, -days))
