"""Hold wait times and pickup outcomes.

Wait times are whole days, so their histogram is small and exact. Calculations that require
sorting run on these aggregated counts rather than on individual holds.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import DayRange, day_to_date, is_valid_day, parse_day
from holdlake.functions.holds import is_filled, is_open, shelf_days, wait_days
from holdlake.functions.logic import evaluate_once
from holdlake.operators.filters import filter_filled_holds
from holdlake.operators.ordering import repeat_rows
from holdlake.operators.series import weighted_percentiles
from holdlake.operators.sizing import coalesce_if_small

# Longer waits are data entry errors that would dominate a mean or a fitted model.
MAX_PLAUSIBLE_WAIT_DAYS = 730


def with_wait(holds: DataFrame, max_days: int | None = None) -> DataFrame:
    """Add ``wait_days`` and keep holds with a non-negative wait, up to ``max_days`` if given."""
    valid_holds = holds.withColumn("wait_days", evaluate_once(wait_days())).filter(
        F.col("wait_days") >= 0
    )
    return (
        valid_holds
        if max_days is None
        else valid_holds.filter(F.col("wait_days") <= max_days)
    )


def wait_statistics(holds: DataFrame, period: DayRange) -> DataFrame:
    """Return the mean, median, p90 and maximum wait of filled holds per branch and item type."""
    group_keys = ["pickup_library", "item_type"]
    histogram = (
        with_wait(filter_filled_holds(holds, period))
        .groupBy(*group_keys, "wait_days")
        .count()
    )
    statistics = weighted_percentiles(
        histogram,
        group_keys,
        "wait_days",
        "count",
        {"median_wait": 50, "p90_wait": 90},
        F.sum("count").alias("hold_count"),
        (F.sum(F.col("wait_days") * F.col("count")) / F.sum("count")).alias(
            "mean_wait"
        ),
        F.max("wait_days").alias("max_wait"),
    )
    return statistics.select(
        *group_keys, "hold_count", "mean_wait", "median_wait", "p90_wait", "max_wait"
    )


def adjusted_waits(holds: DataFrame, num_iterations: int = 10) -> DataFrame:
    """Return each branch's mean wait, both raw and adjusted for its mix of item types.

    Fits *wait = type level + branch effect* by backfitting. The fit needs only counts and sums
    per branch and item type, so the holds are scanned once.
    """
    group_totals = coalesce_if_small(
        with_wait(holds.filter(is_filled()), MAX_PLAUSIBLE_WAIT_DAYS)
        .groupBy("pickup_library", "item_type")
        .agg(F.count("*").alias("holds"), F.sum("wait_days").alias("days"))
    )

    def mean_residual(effect_column: str, group_key: str) -> Column:
        window = Window.partitionBy(group_key)
        residual = F.col("days") - F.col("holds") * F.col(effect_column)
        return F.sum(residual).over(window) / F.sum("holds").over(window)

    fitted = group_totals.withColumn("effect", F.lit(0.0))
    for _ in range(num_iterations):
        fitted = fitted.withColumn(
            "level", mean_residual("effect", group_key="item_type")
        )
        fitted = fitted.withColumn(
            "effect", mean_residual("level", group_key="pickup_library")
        )
    mean_wait = F.sum("days") / F.sum("holds")
    return (
        fitted.groupBy("pickup_library", "effect")
        .agg(F.sum("holds").alias("hold_count"), mean_wait.alias("mean_wait"))
        .withColumn(
            "adjusted_wait", group_totals.agg(mean_wait).scalar() + F.col("effect")
        )
        .drop("effect")
    )


def pickup_outcomes(holds: DataFrame) -> DataFrame:
    """Return the pickup rate and mean shelf days by hold type, override flag and notice count."""
    notices = F.col("pickup_notices")
    notice_band = (
        F.when(notices >= 3, "3+")
        .when(notices >= 0, notices.cast("string"))
        .otherwise("unknown")
    )
    return (
        holds.withColumn("shelf_days", evaluate_once(shelf_days()))
        .filter(F.col("shelf_days") >= 0)
        .groupBy("hold_type", "override_flag", notice_band.alias("notice_band"))
        .agg(
            F.count("*").alias("hold_count"),
            F.count_if(is_filled()).alias("filled_holds"),
            (F.count_if(is_filled()) / F.count("*")).alias("pickup_rate"),
            (F.sum("shelf_days") / F.count("*")).alias("mean_shelf_days"),
        )
    )


def queue_positions(live_holds: DataFrame, run_day: int) -> DataFrame:
    """Return each open hold's position in its item's queue, the queue length and days waiting.

    Holds with the same item, branch and day have identical results, so they are aggregated before
    ranking and expanded afterwards. This avoids skew from hot keys such as an "on order" barcode.
    """
    group_keys = ["item_id", "pickup_library", "date_hold_placed"]
    item_window = Window.partitionBy("item_id")
    prior_days_window = item_window.orderBy("date_hold_placed").rangeBetween(
        Window.unboundedPreceding, -1
    )
    days_waiting = F.datediff(
        F.lit(parse_day(run_day)), day_to_date("date_hold_placed")
    )
    ranked = (
        live_holds.filter(is_open() & F.col("item_id").isNotNull())
        .filter(
            (F.col("date_hold_placed") <= run_day) & is_valid_day("date_hold_placed")
        )
        .groupBy(*group_keys)
        .count()
        .select(
            *group_keys,
            (F.coalesce(F.sum("count").over(prior_days_window), F.lit(0)) + 1).alias(
                "queue_place"
            ),
            F.sum("count").over(item_window).alias("queue_length"),
            days_waiting.cast("long").alias("days_waiting"),
            "count",
        )
    )
    return repeat_rows(ranked, "count")


def unfilled_survival_curve(
    live_holds: DataFrame, catalog: DataFrame, run_day: int
) -> DataFrame:
    """Return the Kaplan-Meier estimate of the share of unfilled holds by item type and days waited.

    Open and cancelled holds are right-censored: they count as at risk for their observed wait.
    Excluding them would underestimate wait times.
    """
    end_date = F.when(is_open(), F.lit(parse_day(run_day))).otherwise(
        day_to_date("date_inactive")
    )
    duration = F.datediff(end_date, day_to_date("date_hold_placed")).cast("long")
    counts_by_copy = (
        live_holds.withColumn("wait_days", evaluate_once(duration))
        .filter(F.col("wait_days") >= 0)
        .groupBy("item_id", "wait_days")
        .agg(
            F.count("*").alias("ended"),
            F.count_if(~is_open() & is_filled()).alias("filled"),
        )
    )
    type_window = Window.partitionBy("item_type")
    survival_factor = 1 - F.col("filled_holds") / F.col("at_risk")
    return (
        counts_by_copy.join(catalog, "item_id")
        .groupBy("item_type", "wait_days")
        .agg(F.sum("ended").alias("ended"), F.sum("filled").alias("filled_holds"))
        .withColumn(
            "at_risk", F.sum("ended").over(type_window.orderBy(F.desc("wait_days")))
        )
        .filter(F.col("filled_holds") > 0)
        .withColumn(
            "unfilled_share",
            F.product(survival_factor).over(type_window.orderBy("wait_days")),
        )
        .select("item_type", "wait_days", "at_risk", "filled_holds", "unfilled_share")
    )
