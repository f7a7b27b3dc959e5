"""Streaming aggregate tables over activity lines, holds and checkouts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.functions.days import (
    DayRange,
    date_to_day,
    is_valid_day,
    is_valid_time,
    month_of_day,
    month_of_time,
    time_to_date,
)
from holdlake.functions.holds import hold_share, is_filled
from holdlake.functions.logic import sum_where
from holdlake.functions.text import branch_join_key
from holdlake.operators import parsing
from holdlake.operators.filters import filter_day_range
from holdlake.operators.joins import join_checkout_items, mark_catalogued
from holdlake.operators.sizing import SMALL_TABLE_ROWS
from holdlake.plans.reports import CHECKOUT_GROUP_COLUMNS, HOLD_GROUP_COLUMNS
from holdlake.sources.captured import join_file_metadata
from holdlake.streaming.runner import (
    StreamingTable,
    create_count_stream,
    create_upsert_stream,
)

# Sufficient for state with one row per file or code group, whose input is already pre-aggregated.
SMALL_STATE_PARTITIONS = 4


def file_health(lines: DataFrame, files: DataFrame, path: str) -> StreamingTable:
    """Maintain running counts of invalid lines per listed file to detect bad deliveries early."""
    reason = F.col("reject_reason")
    counts = (
        parsing.check_activity(join_file_metadata(files, lines))
        .groupBy("file_id", "file_name")
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(reason == parsing.BAD_BATCH_DATE).alias("bad_date_lines"),
            F.count_if(reason == parsing.FIELD_COUNT).alias("field_count_lines"),
            F.count_if(reason == parsing.BAD_INTEGER).alias("bad_integer_lines"),
            parsing.load_status(F.count(reason)).alias("load_status"),
        )
    )
    return create_upsert_stream(counts, ["file_id"], path, SMALL_STATE_PARTITIONS)


def stream_holds_report(
    holds: DataFrame, period: DayRange, path: str
) -> StreamingTable:
    """Maintain the holds report for ``period``, including each group's latest batch date."""
    counts = (
        filter_day_range(holds, "date_inactive", period)
        .groupBy(*HOLD_GROUP_COLUMNS)
        .agg(
            F.count("item_type").alias("hold_count"),
            F.max("date_inserted").alias("latest_batch"),
        )
    )
    return create_upsert_stream(
        counts, HOLD_GROUP_COLUMNS, path, SMALL_STATE_PARTITIONS
    )


def item_last_seen(checkouts: DataFrame, path: str) -> StreamingTable:
    """Track each copy's latest checkout time and branch, and its total checkout count.

    The state is one small row per copy. For a large catalog, use the RocksDB state store, which
    ``build_session`` configures on a cluster.
    """
    latest_checkout = F.max(F.struct("checkout_time", "branch_code"))
    item_stats = (
        checkouts.filter(F.col("item_id").isNotNull() & is_valid_time("checkout_time"))
        .groupBy("item_id")
        .agg(
            latest_checkout["checkout_time"].alias("last_checkout_time"),
            latest_checkout["branch_code"].alias("last_branch"),
            F.count("*").alias("checkout_count"),
        )
    )
    return create_upsert_stream(item_stats, ["item_id"], path)


def weekly_checkouts(
    checkouts: DataFrame, catalog: DataFrame, path: str
) -> StreamingTable:
    """Count checkouts of catalogued copies by week (starting Monday), branch and item type."""
    keys = ["week_start", *CHECKOUT_GROUP_COLUMNS]
    checkouts_with_week = (
        checkouts.filter(is_valid_time("checkout_time"))
        .withColumn("date", time_to_date("checkout_time"))
        .select(
            "item_id",
            "branch_code",
            F.date_sub("date", F.weekday("date")).alias("monday"),
        )
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        return (
            join_checkout_items(
                batch, _prune_catalog(batch, catalog), ["branch_code", "monday"]
            )
            .groupBy("monday", *CHECKOUT_GROUP_COLUMNS)
            .agg(F.sum("checkout_count").alias("checkout_count"))
            .withColumn("week_start", date_to_day("monday"))
            .select(*keys, "checkout_count")
        )

    return create_count_stream(checkouts_with_week, aggregate_batch, keys, path)


def stream_monthly_hold_share(
    holds: DataFrame, checkouts: DataFrame, catalog: DataFrame, path: str
) -> StreamingTable:
    """Track filled holds, checkouts and hold share by month and truncated branch code.

    The streams are unioned rather than joined, so they can advance independently without
    buffering rows in state.
    """
    keys = ["report_month", "branch_code"]
    filled_holds = holds.filter(is_filled() & is_valid_day("date_inactive")).select(
        month_of_day("date_inactive").alias("report_month"),
        branch_join_key("pickup_library").alias("branch_code"),
        F.lit(True).alias("is_hold"),
    )
    valid_checkouts = checkouts.filter(is_valid_time("checkout_time")).select(
        month_of_time("checkout_time").alias("report_month"),
        branch_join_key("branch_code").alias("branch_code"),
        F.lit(False).alias("is_hold"),
        "item_id",
    )

    def aggregate_batch(batch: DataFrame) -> DataFrame:
        item_counts = batch.groupBy(*keys, "is_hold", "item_id").count()
        flagged_counts = mark_catalogued(item_counts, _prune_catalog(batch, catalog))
        return flagged_counts.groupBy(*keys).agg(
            sum_where(F.col("is_hold")).alias("filled_holds"),
            sum_where(F.col("catalogued")).alias("checkout_count"),
        )

    events = filled_holds.unionByName(valid_checkouts, allowMissingColumns=True)
    return create_count_stream(
        events, aggregate_batch, keys, path, derived={"hold_share": hold_share()}
    )


def _prune_catalog(batch: DataFrame, catalog: DataFrame) -> DataFrame:
    """Filter the catalog to the copies in a micro-batch, if the batch is small enough to broadcast.

    This avoids shuffling the entire catalog for every small batch of checkouts.
    """
    if batch.count() > SMALL_TABLE_ROWS:
        return catalog
    return catalog.join(F.broadcast(batch.select("item_id")), "item_id", "semi")
