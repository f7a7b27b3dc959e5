"""Standard reports: closed holds and checkouts for a period, by branch and item type."""

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.functions.days import DayRange
from holdlake.functions.logic import sum_where
from holdlake.operators.filters import filter_day_range, filter_timestamp_range
from holdlake.operators.joins import join_checkout_items
from holdlake.operators.ordering import order_report
from holdlake.sources.delimited import write_report_csv

HOLD_GROUP_COLUMNS = ("pickup_library", "inactive_reason", "item_type")
CHECKOUT_GROUP_COLUMNS = ("branch_code", "item_type")

# Map column names to the CSV headers that report consumers expect.
HOLDS_HEADER = {
    "pickup_library": "Branch",
    "inactive_reason": "Inactive reason",
    "item_type": "Item type",
    "hold_count": "Count",
}
CHECKOUTS_HEADER = {
    "branch_code": "Branch",
    "item_type": "Item type",
    "checkout_count": "Count",
}


@dataclass(frozen=True)
class Report:
    """The path of a published CSV report and its rows, numbered by ``row_no``."""

    path: str
    rows: DataFrame


def parse_period(typed: str) -> DayRange:
    """Parse a user-entered ``start,end`` date range, ignoring spaces and extra fields."""
    match = re.match(r" *([0-9]{8}) *, *([0-9]{8}) *(?:,|\Z)", typed)
    if not match:
        raise InvalidArgumentError(
            f"{typed!r} is not a range of the form yyyymmdd,yyyymmdd"
        )
    return DayRange(int(match[1]), int(match[2]))


def count_holds_by_branch(holds_df: DataFrame, period: DayRange) -> DataFrame:
    """Count holds closed in ``period`` by branch, reason and item type. Null types count as 0.

    Holds can arrive more than a year after closing, so the period cannot be used for partition
    pruning; data skipping relies on Parquet statistics for ``date_inactive`` instead.
    """
    closed_df = filter_day_range(holds_df, "date_inactive", period)
    return closed_df.groupBy(*HOLD_GROUP_COLUMNS).agg(
        F.count("item_type").alias("hold_count")
    )


def count_holds_with_subtotals(holds_df: DataFrame, period: DayRange) -> DataFrame:
    """Count holds with rollup totals by branch and reason (level 2), branch (1) and overall (0)."""
    detail_level = F.lit(len(HOLD_GROUP_COLUMNS)) - F.bit_count(F.grouping_id())
    return (
        count_holds_by_branch(holds_df, period)
        .rollup(*HOLD_GROUP_COLUMNS)
        .agg(
            detail_level.cast("int").alias("detail_level"),
            F.sum("hold_count").alias("hold_count"),
        )
        .select("detail_level", *HOLD_GROUP_COLUMNS, "hold_count")
    )


def count_checkouts_by_branch(
    checkouts_df: DataFrame,
    catalog_df: DataFrame,
    period: DayRange,
    *,
    whole_end_day: bool = False,
) -> DataFrame:
    """Count checkouts of catalogued copies in ``period`` by branch and item type."""
    in_period_df = filter_timestamp_range(
        checkouts_df, "checkout_time", period, whole_end_day=whole_end_day
    )
    return (
        join_checkout_items(in_period_df, catalog_df, ["branch_code"])
        .groupBy(*CHECKOUT_GROUP_COLUMNS)
        .agg(F.sum("checkout_count").alias("checkout_count"))
    )


def count_checkouts_past_cutoff(
    checkouts_df: DataFrame, catalog_df: DataFrame, period: DayRange
) -> DataFrame:
    """Count checkouts through the full end date, and how many the midnight cutoff excludes."""
    in_period_df = filter_timestamp_range(
        checkouts_df, "checkout_time", period, whole_end_day=True
    )
    is_past_cutoff = (~period.has_time("checkout_time", whole_end_day=False)).alias(
        "missed"
    )
    return (
        join_checkout_items(in_period_df, catalog_df, ["branch_code", is_past_cutoff])
        .groupBy(*CHECKOUT_GROUP_COLUMNS)
        .agg(
            F.sum("checkout_count").alias("checkout_count"),
            sum_where(F.col("missed"), "checkout_count").alias("missed_count"),
        )
    )


def publish_holds_report(
    holds_df: DataFrame, period: DayRange, output_dir: str
) -> Report:
    """Write the holds report for ``period`` as CSV under ``output_dir``."""
    report_df = order_report(
        count_holds_by_branch(holds_df, period), HOLD_GROUP_COLUMNS
    )
    return Report(
        write_report_csv(report_df, output_dir, "holds", HOLDS_HEADER, period),
        report_df,
    )


def publish_checkouts_report(
    checkouts_df: DataFrame,
    catalog_df: DataFrame,
    period: DayRange,
    output_dir: str,
    *,
    whole_end_day: bool = False,
) -> Report:
    """Write the checkouts report for ``period`` as CSV under ``output_dir``."""
    counts_df = count_checkouts_by_branch(
        checkouts_df, catalog_df, period, whole_end_day=whole_end_day
    )
    report_df = order_report(counts_df, CHECKOUT_GROUP_COLUMNS)
    return Report(
        write_report_csv(report_df, output_dir, "checkouts", CHECKOUTS_HEADER, period),
        report_df,
    )
