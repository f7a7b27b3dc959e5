"""Compute the *hold share*: the fraction of checkouts that came from holds rather than browsing.

Codes are truncated in stored holds but not in checkouts or the catalogue, so both sides are
truncated before comparison. The two sides are counted separately and never joined at row level.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import (
    TIME_OF_DAY_MODULUS,
    DayRange,
    date_to_day,
    day_to_date,
    div,
    is_valid_day,
    is_valid_time,
)
from holdlake.functions.holds import hold_share, is_filled
from holdlake.functions.text import branch_join_key, item_type_join_key
from holdlake.operators.filters import filter_filled_holds
from holdlake.operators.joins import join_checkout_items
from holdlake.operators.series import with_grand_total
from holdlake.scratch import checkpoint

# The language group of material that is not in the library's main language.
OTHER_LANGUAGE = "other"


def share_by_branch_and_type(
    holds: DataFrame, checkouts: DataFrame, catalog: DataFrame, period: DayRange
) -> DataFrame:
    """Return filled holds, checkouts and hold share per truncated branch code and item type."""
    filled_holds = filter_filled_holds(holds, period).select(
        branch_join_key("pickup_library").alias("branch_code"),
        "item_type",
        F.lit(1).alias("filled_holds"),
    )
    checkout_counts = join_checkout_items(
        checkouts.filter(period.has_time("checkout_time")), catalog, ["branch_code"]
    )
    keys = [
        branch_join_key("branch_code").alias("branch_code"),
        item_type_join_key().alias("item_type"),
    ]
    return _aggregate_hold_share([filled_holds, checkout_counts], keys)


def share_by_year(
    holds: DataFrame,
    checkouts: DataFrame,
    catalog: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Return the system-wide hold share per year, along with the previous year's share."""
    period = DayRange.years(first_year, last_year)
    month_day_range = DayRange(101, 1231)
    filled_holds = (
        filter_filled_holds(holds, period)
        .withColumn("month_day", F.col("date_inactive") % 10_000)
        .filter(month_day_range.has_day("month_day"))
        .select(
            div("date_inactive", 10_000).alias("year"), F.lit(1).alias("filled_holds")
        )
    )
    period_checkouts = (
        checkouts.filter(period.has_time("checkout_time"))
        .withColumn(
            "month_day_clock", F.col("checkout_time") % (10_000 * TIME_OF_DAY_MODULUS)
        )
        .filter(month_day_range.has_time("month_day_clock"))
    )
    checkout_counts = join_checkout_items(
        period_checkouts,
        catalog,
        [div("checkout_time", 10_000 * TIME_OF_DAY_MODULUS).alias("year")],
    )
    years = holds.sparkSession.range(first_year, last_year + 1, numPartitions=1).toDF(
        "year"
    )
    shares = _aggregate_hold_share(
        [years, filled_holds, checkout_counts],
        [F.col("year").cast("int").alias("report_year")],
    )
    # An unpartitioned window is safe here because there is only one row per year.
    return shares.withColumn(
        "previous_share", F.lag("hold_share").over(Window.orderBy("report_year"))
    )


def share_by_audience(shares: DataFrame, item_types: DataFrame) -> DataFrame:
    """Aggregate branch and type ``shares`` by audience and language. Null keys mark subtotals."""
    dimensions = ("audience", "language_group")
    # Item types can collide after truncation; keep the one whose full code sorts first.
    type_lookup = (
        item_types.groupBy(item_type_join_key().alias("clipped_type"))
        .agg(F.min(F.struct("item_type", *dimensions)).alias("first"))
        .select(
            F.col("clipped_type").alias("item_type"),
            *[f"first.{name}" for name in dimensions],
        )
    )
    subtotals = (
        shares.join(type_lookup, "item_type", "left")
        .fillna("unknown", dimensions)
        .cube(*dimensions)
        .agg(*_sum_columns("filled_holds", "checkout_count"))
    )
    return with_grand_total(subtotals, dimensions).withColumn(
        "hold_share", hold_share()
    )


def turnover_by_type(
    holds: DataFrame, checkouts: DataFrame, catalog: DataFrame, period: DayRange
) -> DataFrame:
    """Return copy and checkout counts, turnover and hold share per item type."""
    checkout_counts = (
        checkouts.filter(period.has_time("checkout_time"))
        .groupBy("item_id")
        .agg(F.count("*").alias("checkout_count"), F.lit(1).alias("lent_copies"))
    )
    copies = catalog.withColumn("copy_count", F.lit(1)).join(
        checkout_counts, "item_id", "left"
    )
    filled_holds = filter_filled_holds(holds, period).select(
        "item_type", F.lit(1).alias("filled_holds")
    )
    return (
        copies.unionByName(filled_holds, allowMissingColumns=True)
        .groupBy(item_type_join_key().alias("item_type"))
        .agg(
            *_sum_columns("copy_count", "lent_copies", "checkout_count", "filled_holds")
        )
        .withColumn("turnover", F.try_divide("checkout_count", "copy_count"))
        .withColumn("hold_share", hold_share())
    )


def other_language_types(item_types: DataFrame) -> DataFrame:
    """Return the truncated item type codes of other-language material."""
    matching_types = item_types.filter(F.col("language_group") == OTHER_LANGUAGE)
    return matching_types.select(item_type_join_key().alias("item_type"))


def with_overall_share(shares: DataFrame) -> DataFrame:
    """Add ``overall_share``, the hold share across all rows, to branch and type ``shares``."""
    checkpointed = checkpoint(shares)
    overall = checkpointed.agg(*_sum_columns("filled_holds", "checkout_count")).select(
        hold_share()
    )
    return checkpointed.withColumn("overall_share", overall.scalar())


def low_hold_share_collections(shares: DataFrame, item_types: DataFrame) -> DataFrame:
    """Rank other-language collections below the overall hold share, most browsed first.

    Their borrowers mostly pick from the shelf, so these collections benefit most from new stock.
    """
    rank_window = Window.partitionBy("item_type").orderBy(
        F.desc("browsed_checkouts"), "branch_code"
    )
    browsed_count = (F.col("checkout_count") - F.col("filled_holds")).alias(
        "browsed_checkouts"
    )
    return (
        with_overall_share(shares)
        .filter(F.col("hold_share") < F.col("overall_share"))
        .join(other_language_types(item_types), "item_type", "semi")
        .select(
            "item_type", "branch_code", "checkout_count", "hold_share", browsed_count
        )
        .withColumn("priority", F.row_number().over(rank_window).cast("long"))
    )


def checkouts_after_holds(
    live_holds: DataFrame, checkouts: DataFrame, within_days: int = 2
) -> DataFrame:
    """Match filled holds to checkouts of the same copy and branch up to ``within_days`` later.

    This checks the hold share's assumption that every filled hold results in a checkout.
    Both sides are pre-aggregated by copy, branch and day, so the range join becomes an equi-join
    on a few days and shared barcodes cannot cause join fan-out.
    """
    hold_key = ["item_id", "pickup_library", "date_inactive"]
    candidate_day = date_to_day(F.date_add("closed_on", "days_later")).alias("day")
    valid_holds = live_holds.filter(is_filled() & is_valid_day("date_inactive")).dropna(
        subset=hold_key
    )
    # Live holds are recent and checkouts go back for years, so this bound prunes most of the scan.
    first_day = valid_holds.agg(F.min("date_inactive")).first()[0] or 0
    hold_counts = (
        valid_holds.groupBy(*hold_key)
        .agg(F.count("*").alias("hold_count"))
        .withColumn("closed_on", day_to_date("date_inactive"))
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(within_days))))
        .select(*hold_key, "hold_count", candidate_day)
    )
    checkout_counts = (
        checkouts.filter(F.col("checkout_time") >= first_day * TIME_OF_DAY_MODULUS)
        .filter(is_valid_time("checkout_time"))
        .withColumnRenamed("branch_code", "pickup_library")
        .groupBy(
            "item_id",
            "pickup_library",
            div("checkout_time", TIME_OF_DAY_MODULUS).alias("day"),
        )
        .agg(
            F.count("*").alias("matching_checkouts"),
            F.min("checkout_time").alias("first_time"),
        )
    )
    return (
        hold_counts.join(checkout_counts, ["item_id", "pickup_library", "day"], "left")
        .groupBy(*hold_key, "hold_count")
        .agg(
            *_sum_columns("matching_checkouts"),
            F.min("first_time").alias("first_checkout_time"),
        )
    )


def _sum_columns(*columns: str) -> list[Column]:
    return [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in columns]


def _aggregate_hold_share(
    dfs: Sequence[DataFrame], keys: Sequence[Column]
) -> DataFrame:
    combined_df, *other_dfs = dfs
    for df in other_dfs:
        combined_df = combined_df.unionByName(df, allowMissingColumns=True)
    totals = combined_df.groupBy(*keys).agg(
        *_sum_columns("filled_holds", "checkout_count")
    )
    return totals.withColumn("hold_share", hold_share())
