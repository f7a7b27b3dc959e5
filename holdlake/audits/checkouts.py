"""Audits for checkout data quality issues that distort comparisons with holds."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.analytics.circulation import daily_checkouts
from holdlake.functions.days import DayRange, date_to_day, shift_day
from holdlake.functions.logic import sum_where
from holdlake.operators.joins import mark_catalogued
from holdlake.operators.series import fill_calendar

BASELINE_WEEKS = 8


def count_unmatched_checkouts(checkouts: DataFrame, catalog: DataFrame) -> DataFrame:
    """Count checkouts per branch that reports drop because of a null or uncatalogued item ID."""
    is_null_item = F.col("item_id").isNull()
    is_unknown_item = ~is_null_item & ~F.col("catalogued")
    return (
        checkouts.groupBy("branch_code", "item_id")
        .count()
        .transform(mark_catalogued, catalog)
        .groupBy("branch_code")
        .agg(
            F.sum("count").alias("checkout_count"),
            sum_where(is_null_item).alias("null_item_rows"),
            sum_where(is_unknown_item).alias("unknown_item_rows"),
            F.count_if(is_unknown_item).alias("unknown_items"),
            (sum_where(is_null_item | is_unknown_item) / F.sum("count")).alias(
                "lost_share"
            ),
        )
    )


def find_anomalous_days(checkouts: DataFrame, period: DayRange) -> DataFrame:
    """Find days when a branch's checkout count deviates from its trailing mean for that weekday.

    The deviation must exceed both three standard deviations of Poisson noise and half the
    baseline, so normal variation is not flagged at either low-volume or high-volume branches.
    """
    extended_period = DayRange(shift_day(period.start, -7 * BASELINE_WEEKS), period.end)
    daily_counts = fill_calendar(
        daily_checkouts(checkouts), "branch_code", "date", extended_period.dates()
    )
    weekday_window = Window.partitionBy("branch_code", F.weekday("date")).orderBy(
        "date"
    )
    baseline = F.avg("checkout_count").over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    expected = F.col("expected_count")
    deviation = F.col("checkout_count") - expected
    return (
        daily_counts.withColumns(
            {"expected_count": baseline, "report_day": date_to_day("date")}
        )
        .filter(period.has_day("report_day"))
        .filter(
            (deviation * deviation > 9 * (expected + 1))
            & (F.abs(deviation) > expected / 2)
        )
        .withColumn("direction", F.when(deviation > 0, "high").otherwise("low"))
        .select(
            "branch_code", "report_day", "checkout_count", "expected_count", "direction"
        )
    )
