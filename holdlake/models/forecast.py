"""Forecast daily checkouts per branch for the coming weeks."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.analytics.circulation import daily_checkouts
from holdlake.functions.days import date_to_day, div, parse_day
from holdlake.functions.logic import sum_where
from holdlake.models.evaluation import (
    EvaluationResult,
    compute_mae,
    build_evaluation_result,
)
from holdlake.operators.series import fill_calendar
from holdlake.scratch import checkpoint

RECENT_WEEKS = 8
WEEKS_PER_YEAR = 52
# Weekly pseudocount (additive smoothing) that stabilizes the seasonal lift at low volumes.
SEASON_PRIOR_PER_WEEK = 210


def forecast_daily_counts(
    daily_df: DataFrame, last_known_day: int, horizon: int
) -> DataFrame:
    """Return ``forecast_count`` and ``baseline_count`` per branch and date after ``last_known_day``.

    The forecast is the branch's recent median weekly count, allocated by its average weekday shares
    over the past year, times the seasonal lift across all branches in the same weeks of last year.
    Counts are not clipped, but the forecast is robust to a day of duplicate checkouts because it
    uses medians and weights each week equally. The baseline is the recent mean for the weekday.
    """
    origin = F.lit(parse_day(last_known_day))
    week = F.col("week")
    checkout_count = F.col("checkout_count")
    history_df = daily_df.filter(F.col("date") <= origin).withColumns(
        {"week": div(F.datediff(origin, "date"), 7), "weekday": F.weekday("date")}
    )
    calendar = F.sequence(F.lit(0), F.lit(WEEKS_PER_YEAR + RECENT_WEEKS))
    weekly_df = fill_calendar(
        history_df.select("branch_code", week, checkout_count),
        "branch_code",
        "week",
        calendar,
    )

    def weekly_median(weeks_ago: int, num_weeks: int) -> Column:
        return F.median(
            F.when(week.between(weeks_ago, weeks_ago + num_weeks - 1), checkout_count)
        )

    horizon_weeks = math.ceil(horizon / 7)
    last_year_horizon = (
        weekly_median(WEEKS_PER_YEAR - horizon_weeks, horizon_weeks)
        + SEASON_PRIOR_PER_WEEK
    )
    last_year_lookback = (
        weekly_median(WEEKS_PER_YEAR, RECENT_WEEKS) + SEASON_PRIOR_PER_WEEK
    )
    has_last_year = weekly_median(WEEKS_PER_YEAR + RECENT_WEEKS, 1) * weekly_median(
        WEEKS_PER_YEAR - horizon_weeks, 1
    )
    weekly_totals = weekly_df.groupBy(week).agg(
        F.sum(checkout_count).alias("checkout_count")
    )
    lift = weekly_totals.agg(
        F.when(has_last_year > 0, last_year_horizon / last_year_lookback).otherwise(1.0)
    ).scalar()

    share_of_week = checkout_count / F.sum(checkout_count).over(
        Window.partitionBy("branch_code", week)
    )
    total_weight = F.sum("votes").over(Window.partitionBy("branch_code"))
    recent_mean = sum_where(week < RECENT_WEEKS, "checkout_count") / RECENT_WEEKS
    weekday_profile = (
        history_df.withColumn("vote", F.when(week < WEEKS_PER_YEAR, share_of_week))
        .groupBy("branch_code", "weekday")
        .agg(F.sum("vote").alias("votes"), recent_mean.alias("baseline_count"))
        .withColumn("share", F.col("votes") / total_weight)
    )
    forecast_dates = F.sequence(F.date_add(origin, 1), F.date_add(origin, horizon))
    return (
        weekly_df.groupBy("branch_code")
        .agg(weekly_median(0, RECENT_WEEKS).alias("level"))
        .withColumn("date", F.explode(forecast_dates))
        .withColumn("weekday", F.weekday("date"))
        .join(weekday_profile, ["branch_code", "weekday"], "left")
        .fillna(0.0, ["share", "baseline_count"])
        .withColumn("forecast_count", F.col("level") * F.col("share") * lift)
        .select("branch_code", "date", "forecast_count", "baseline_count")
    )


def backtest_checkout_forecast(
    checkouts: DataFrame, last_known_day: int, horizon: int = 28
) -> EvaluationResult:
    """Forecast from the data up to ``last_known_day`` and evaluate against actual checkouts."""
    daily_df = checkpoint(daily_checkouts(checkouts))
    backtest_df = checkpoint(
        forecast_daily_counts(daily_df, last_known_day, horizon)
        .join(daily_df, ["branch_code", "date"], "left")
        .withColumn("actual_count", F.coalesce("checkout_count", F.lit(0)))
    )
    forecast_day = date_to_day("date").alias("forecast_day")
    return build_evaluation_result(
        "checkout forecast",
        backtest_df.select(
            "branch_code", forecast_day, "actual_count", "forecast_count"
        ),
        compute_mae(backtest_df, "actual_count", "forecast_count", "baseline_count"),
    )
