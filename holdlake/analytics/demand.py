"""Hold demand metrics: yearly and monthly counts, daily backlog and pickup shelf occupancy."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import (
    DayRange,
    date_to_day,
    day_to_date,
    div,
    is_valid_day,
    month_of_day,
)
from holdlake.functions.holds import is_filled
from holdlake.operators.filters import filter_filled_holds, filter_day_range
from holdlake.operators.keys import (
    collect_batch_dates,
    filter_batches,
    get_rows_to_insert,
)
from holdlake.operators.parsing import parse_backup
from holdlake.operators.series import fill_calendar
from holdlake.plans.purge import BACKUP_ORDER
from holdlake.schema import HOLD_COLUMNS


def union_with_backups(holds: DataFrame, backup_lines: DataFrame) -> DataFrame:
    """Union stored holds with purged holds (flagged ``from_backup``), one row per key."""
    backups = parse_backup(backup_lines)
    purged = get_rows_to_insert(
        backups, filter_batches(holds, collect_batch_dates(backups)), BACKUP_ORDER
    )
    return holds.withColumn("from_backup", F.lit(False)).unionByName(
        purged.select(*HOLD_COLUMNS, F.lit(True).alias("from_backup"))
    )


def yearly_holds(
    holds: DataFrame, backup_lines: DataFrame, period: DayRange
) -> DataFrame:
    """Count holds per closing year and branch, including purged holds from backups."""
    year = div("date_inactive", 10_000).cast("int").alias("report_year")
    return (
        filter_day_range(
            union_with_backups(holds, backup_lines), "date_inactive", period
        )
        .groupBy(year, "pickup_library")
        .agg(
            F.count("*").alias("hold_count"),
            F.count_if(is_filled()).alias("filled_holds"),
            F.count_if("from_backup").alias("from_backups"),
        )
    )


def monthly_trend(holds: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Count filled holds per branch in every month, with YTD and year-over-year metrics."""
    months = [
        year * 100 + month
        for year in range(first_year, last_year + 1)
        for month in range(1, 13)
    ]
    monthly_counts = (
        filter_filled_holds(holds, DayRange.years(first_year, last_year))
        .filter(is_valid_day("date_inactive"))
        .groupBy("pickup_library", month_of_day("date_inactive").alias("close_month"))
        .agg(F.count("*").alias("filled_holds"))
    )
    month_window = Window.partitionBy("pickup_library").orderBy("close_month")
    # yyyymm values differ by at most 11 within a year and by more across years.
    ytd_window = month_window.rangeBetween(-11, 0)
    return (
        fill_calendar(monthly_counts, "pickup_library", "close_month", F.lit(months))
        .withColumn("year_to_date", F.sum("filled_holds").over(ytd_window))
        .withColumn("year_before", F.lag("filled_holds", 12).over(month_window))
        .withColumn(
            "growth",
            F.try_divide(F.col("filled_holds") - F.col("year_before"), "year_before"),
        )
    )


def daily_backlog(holds: DataFrame, period: DayRange) -> DataFrame:
    """Count holds placed, closed and open at end of day, per branch and day in ``period``.

    Uses a running total of daily deltas to avoid exploding each hold into one row per day.
    """
    deltas = _daily_span_counts(holds, "date_hold_placed", "date_inactive")
    open_holds = _running_open_count().alias("open_holds")
    return (
        fill_calendar(deltas, "pickup_library", "date", period.dates())
        .select(
            "pickup_library",
            date_to_day("date").alias("report_day"),
            F.col("began").alias("placed_holds"),
            F.col("ended").alias("closed_holds"),
            open_holds,
        )
        .filter(period.has_day("report_day"))
    )


def peak_shelf_occupancy(holds: DataFrame) -> DataFrame:
    """Return each branch's peak daily pickup shelf occupancy, first peak day and days at peak."""
    deltas = _daily_span_counts(
        holds, "date_available", "date_inactive", last_day_counts=True
    )
    next_date = F.lead("date").over(
        Window.partitionBy("pickup_library").orderBy("date")
    )
    is_peak = F.col("level") == F.col("peak_holds")
    return (
        deltas.withColumns(
            {"level": _running_open_count(), "days": F.datediff(next_date, "date")}
        )
        .withColumn(
            "peak_holds", F.max("level").over(Window.partitionBy("pickup_library"))
        )
        .groupBy("pickup_library", "peak_holds")
        .agg(
            date_to_day(F.min(F.when(is_peak, F.col("date")))).alias("first_peak_day"),
            F.sum(F.when(is_peak, F.col("days"))).alias("peak_days"),
            F.sum(F.col("level") * F.col("days")).alias("shelf_days"),
        )
    )


def _daily_span_counts(
    holds: DataFrame, start_col: str, end_col: str, *, last_day_counts: bool = False
) -> DataFrame:
    """Count the valid date intervals that ``began`` and ``ended``, per branch and date."""
    endpoints = F.array(
        day_to_date(start_col), F.date_add(day_to_date(end_col), int(last_day_counts))
    )
    return (
        holds.filter(
            (F.col(start_col) <= F.col(end_col))
            & is_valid_day(start_col)
            & is_valid_day(end_col)
        )
        .select("pickup_library", F.posexplode(endpoints).alias("is_end", "date"))
        .groupBy("pickup_library", "date")
        .agg(F.sum(1 - F.col("is_end")).alias("began"), F.sum("is_end").alias("ended"))
    )


def _running_open_count() -> Column:
    date_window = Window.partitionBy("pickup_library").orderBy("date")
    return F.sum(F.col("began") - F.col("ended")).over(date_window)
