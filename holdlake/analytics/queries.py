"""Query entry points that run each analysis against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from holdlake.analytics import (
    circulation,
    demand,
    estimates,
    floating,
    hold_share,
    swaps,
    waits,
)
from holdlake.analytics.periods import answer_analysis_requests
from holdlake.defaults import FIRST_YEAR, LAST_YEAR, REPORT_PERIOD, RUN_DAY
from holdlake.functions.days import DayRange
from holdlake.scratch import new_scratch_path
from holdlake.sources.tables import Tables


def hold_share_by_branch_type(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return the share of checkouts that came from holds, per branch and item type."""
    tables = Tables(spark, data_dir)
    return hold_share.share_by_branch_and_type(
        tables.holds, tables.checkouts, tables.catalog, period
    )


def hold_share_by_year(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the system-wide share of checkouts that came from holds, per year."""
    tables = Tables(spark, data_dir)
    return hold_share.share_by_year(
        tables.holds, tables.checkouts, tables.catalog, first_year, last_year
    )


def hold_share_by_audience(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return hold share by audience (adult, teen, juvenile) and language group, with subtotals."""
    shares = hold_share_by_branch_type(spark, data_dir, period)
    return hold_share.share_by_audience(shares, Tables(spark, data_dir).item_types)


def collection_turnover(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return copy and checkout counts, turnover and hold share per collection."""
    tables = Tables(spark, data_dir)
    return hold_share.turnover_by_type(
        tables.holds, tables.checkouts, tables.catalog, period
    )


def run_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hold share, turnover and median wait for each staff-requested period."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "analyses")
    return answer_analysis_requests(
        tables.job_requests, tables.holds, tables.checkouts, tables.catalog, output_dir
    ).rows


def floating_candidates(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Rank branches where swapping other-language stock would reach the most browsing borrowers."""
    shares = hold_share_by_branch_type(spark, data_dir, period)
    return hold_share.low_hold_share_collections(
        shares, Tables(spark, data_dir).item_types
    )


def collection_swap_plan(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Plan swaps of stale other-language copies between branches."""
    tables = Tables(spark, data_dir)
    stock_tables = tables.catalog, tables.copy_locations, tables.item_types
    return swaps.swap_plan(tables.holds, tables.checkouts, *stock_tables, run_day)


def match_holds_to_checkouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each filled live hold to its subsequent checkouts."""
    tables = Tables(spark, data_dir)
    return hold_share.checkouts_after_holds(tables.live_holds, tables.checkouts)


def holds_by_year_with_backups(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count holds per year and branch, including purged holds."""
    tables = Tables(spark, data_dir)
    period = DayRange.years(first_year, last_year)
    return demand.yearly_holds(tables.holds, tables.backup_lines, period)


def monthly_hold_trend(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Count filled holds per branch and month."""
    return demand.monthly_trend(Tables(spark, data_dir).holds, first_year, last_year)


def daily_hold_backlog(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Count open holds per branch and day."""
    return demand.daily_backlog(Tables(spark, data_dir).holds, period)


def peak_shelf_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each branch's peak pickup shelf occupancy, for capacity planning."""
    return demand.peak_shelf_occupancy(Tables(spark, data_dir).holds)


def hold_wait_times(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return wait time statistics per branch and item type."""
    return waits.wait_statistics(Tables(spark, data_dir).holds, period)


def adjusted_branch_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return wait times per branch, adjusted for differences in item type mix."""
    return waits.adjusted_waits(Tables(spark, data_dir).holds)


def pickup_outcomes_by_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hold pickup outcomes and time to pickup by notices sent."""
    return waits.pickup_outcomes(Tables(spark, data_dir).holds)


def open_hold_queues(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Return the queue position of each open hold."""
    return waits.queue_positions(Tables(spark, data_dir).live_holds, run_day)


def time_to_fill_curve(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Return a survival curve per item type: the probability a hold is unfilled after N days."""
    tables = Tables(spark, data_dir)
    return waits.unfilled_survival_curve(tables.live_holds, tables.catalog, run_day)


def checkout_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checkouts per branch, weekday and hour."""
    return circulation.hour_profile(Tables(spark, data_dir).checkouts)


def top_items_per_branch(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return the ten most borrowed items per branch."""
    tables = Tables(spark, data_dir)
    return circulation.top_items_by_branch(tables.checkouts, tables.catalog, period)


def idle_copies(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return copies with no checkouts in the period and no open holds."""
    tables = Tables(spark, data_dir)
    return circulation.unused_copies(
        tables.catalog, tables.checkouts, tables.live_holds, period
    )


def item_moves_between_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statistics on moves between branches, inferred from consecutive checkouts."""
    return floating.move_statistics(Tables(spark, data_dir).checkouts)


def floating_stock_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the distribution of floating copies across branches."""
    return floating.stock_projection(Tables(spark, data_dir).checkouts)


def branch_exchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clusters of branches that mostly exchange copies with each other."""
    return floating.exchange_groups(Tables(spark, data_dir).checkouts)


def approx_distinct_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct items checked out per branch, monthly and overall."""
    sketches = estimates.ItemSketches(spark, new_scratch_path(spark, "sketches"))
    sketches.build(Tables(spark, data_dir).checkouts)
    return sketches.distinct_items()


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 wait times per item type over the full history."""
    return estimates.wait_percentiles(Tables(spark, data_dir).holds)


def approx_heavy_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: barcodes checked out too often to belong to a single copy."""
    return estimates.frequent_items(Tables(spark, data_dir).checkouts)


def sampled_checkouts_report(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Estimate the checkouts report from a 10% sample."""
    tables = Tables(spark, data_dir)
    return estimates.sampled_checkouts(tables.checkouts, tables.catalog, period)
