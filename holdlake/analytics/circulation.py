"""Circulation metrics: checkouts by item, branch and time, and unused copies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import (
    TIME_OF_DAY_MODULUS,
    DayRange,
    day_to_date,
    div,
    is_valid_time,
    time_to_date,
)
from holdlake.functions.holds import is_open
from holdlake.operators.joins import join_checkout_items


def daily_checkouts(checkouts: DataFrame) -> DataFrame:
    """Count checkouts per branch and ``date``, excluding null branches and invalid timestamps."""
    return (
        checkouts.filter(
            F.col("branch_code").isNotNull() & is_valid_time("checkout_time")
        )
        .groupBy("branch_code", div("checkout_time", TIME_OF_DAY_MODULUS).alias("day"))
        .agg(F.count("*").alias("checkout_count"))
        .select("branch_code", day_to_date("day").alias("date"), "checkout_count")
    )


def hour_profile(checkouts: DataFrame) -> DataFrame:
    """Count checkouts per branch, weekday (Monday = 1) and hour, with share of the branch total."""
    weekday = (F.weekday(time_to_date("checkout_time")) + 1).alias("weekday_no")
    hour = (div("checkout_time", 10_000) % 100).cast("int").alias("hour_of_day")
    branch_total = F.sum("checkout_count").over(Window.partitionBy("branch_code"))
    return (
        checkouts.filter(is_valid_time("checkout_time"))
        .groupBy("branch_code", weekday, hour)
        .agg(F.count("*").alias("checkout_count"))
        .withColumn("branch_share", F.col("checkout_count") / branch_total)
    )


def top_items_by_branch(
    checkouts: DataFrame, catalog: DataFrame, period: DayRange, top_n: int = 10
) -> DataFrame:
    """Return each branch's ``top_n`` most borrowed copies and their share of its checkouts.

    Branch totals are aggregated separately so that the rank is the only window function. Spark
    can then push the limit down and keep only each task's ``top_n`` rows per branch before the
    shuffle.
    """
    period_checkouts = checkouts.filter(period.has_time("checkout_time"))
    item_counts = join_checkout_items(period_checkouts, catalog, ["branch_code"])
    branch_totals = item_counts.groupBy(F.col("branch_code").alias("of_branch")).agg(
        F.sum("checkout_count").alias("branch_total")
    )
    rank_window = Window.partitionBy("branch_code").orderBy(
        F.desc("checkout_count"), "item_id"
    )
    return (
        item_counts.withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= top_n)
        .join(branch_totals, F.col("branch_code").eqNullSafe(F.col("of_branch")))
        .select(
            "branch_code",
            F.col("item_rank").cast("long"),
            "item_id",
            "item_type",
            "checkout_count",
            (F.col("checkout_count") / F.col("branch_total")).alias("branch_share"),
        )
    )


def unused_copies(
    catalog: DataFrame, checkouts: DataFrame, live_holds: DataFrame, period: DayRange
) -> DataFrame:
    """Return copies with no checkout in ``period`` and no open hold, with earlier and later use."""
    day = div("checkout_time", TIME_OF_DAY_MODULUS)
    is_valid = is_valid_time("checkout_time")
    prior_checkout_time = F.when(
        (day < period.start) & is_valid, F.col("checkout_time")
    )
    item_usage = checkouts.groupBy("item_id").agg(
        F.bool_or(period.has_time("checkout_time")).alias("lent_in_period"),
        F.max(prior_checkout_time).alias("last_checkout_time"),
        F.count_if((day > period.end) & is_valid).alias("later_checkouts"),
    )
    items_on_hold = live_holds.filter(is_open()).select("item_id").distinct()
    return (
        catalog.join(item_usage, "item_id", "left")
        .filter(~F.col("lent_in_period").eqNullSafe(True))
        .join(items_on_hold, "item_id", "left_anti")
        .fillna(0, ["later_checkouts"])
        .select("item_id", "item_type", "last_checkout_time", "later_checkouts")
    )
