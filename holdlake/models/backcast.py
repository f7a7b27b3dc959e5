"""Backcast the hold share for years that have hold data but no checkout data.

Deriving the missing checkouts from the holds would only reproduce the current share. Instead, they
are extrapolated from observed checkouts, using a seasonal level per calendar month and one annual
growth rate. This assumes constant growth, which the available data cannot confirm.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import (
    TIME_OF_DAY_MODULUS,
    DayRange,
    div,
    is_valid_day,
    is_valid_time,
    month_of_day,
    month_of_time,
)
from holdlake.operators.filters import filter_filled_holds
from holdlake.operators.joins import join_checkout_items

# Holidays and weekends can close all branches for this many days at the start or end of a month.
MAX_INACTIVE_DAYS = 4
STANDARD_ERRORS = 2
# For Gaussian noise: the ratio of standard deviation to median absolute deviation (MAD), and the
# ratio of the median's standard error to the mean's.
_DEVIATIONS_PER_MAD = 1.4826
_MEDIAN_PENALTY = 1.2533


def compute_monthly_volumes(
    holds: DataFrame, checkouts: DataFrame, catalog: DataFrame, period: DayRange
) -> DataFrame:
    """Count, per month, the filled holds in ``period`` and all catalogued checkouts since its start.

    A month is ``covered`` if it has checkouts on most days, and near both its start and its end.
    """
    monthly_holds = (
        filter_filled_holds(holds, period)
        .filter(is_valid_day("date_inactive"))
        .groupBy(month_of_day("date_inactive").alias("month"))
        .agg(F.count("*").alias("filled_holds"))
    )
    month = month_of_time("checkout_time")
    valid_checkouts = checkouts.filter(
        is_valid_time("checkout_time") & (month >= period.start // 100)
    )
    monthly_checkouts = (
        join_checkout_items(valid_checkouts, catalog, [month.alias("month")])
        .groupBy("month")
        .agg(F.sum("checkout_count").alias("checkout_count"))
    )
    return monthly_holds.join(monthly_checkouts, "month", "full").join(
        _compute_monthly_coverage(valid_checkouts), "month", "full"
    )


def with_estimates(monthly_df: DataFrame) -> DataFrame:
    """Add ``recorded``, ``estimate`` and ``spread``, the estimate's margin of error in log space.

    Months from the first covered month to the last count as recorded and keep their actual counts,
    including outliers. All of them are used in the fit, which takes medians of log counts to be
    robust to closures and bulk duplicates. The window functions process only one row per month.
    """
    global_window = Window.partitionBy()
    season_window = Window.partitionBy(F.col("month") % 100)
    covered_month = F.when(F.col("covered"), F.col("month"))
    year = div("month", 100)
    covered_bounds = [agg(covered_month).over(global_window) for agg in (F.min, F.max)]
    is_recorded = F.col("recorded")
    checkout_count = F.coalesce("checkout_count", F.lit(0))
    observation = F.when(
        is_recorded & (checkout_count > 0),
        F.struct(year.alias("year"), F.log(checkout_count).alias("log")),
    )
    prior_years_window = season_window.orderBy("month").rowsBetween(
        Window.unboundedPreceding, -1
    )
    annual_log_growth = (F.col("known.log") - F.col("before.log")) / (
        year - F.col("before.year")
    )

    def global_median(value: Column | str) -> Column:
        return F.median(value).over(global_window)

    # Clamp the global median between the season's lower and upper medians, since values closer to
    # the global median are more plausible.
    median_low, median_high = (
        s * F.percentile_approx(s * F.col("flat"), 0.5).over(season_window)
        for s in (1, -1)
    )
    seasonal_level = F.greatest(median_low, F.least(median_high, global_median("flat")))
    num_growth_samples = F.count("rise").over(global_window)
    centered_year = year - F.avg("known.year").over(global_window)
    robust_stddev = _DEVIATIONS_PER_MAD * global_median(
        F.abs(F.col("rise") - F.col("growth"))
    )
    leverage = centered_year**2 / num_growth_samples + 0.5 / F.count("known").over(
        global_window
    )
    margin = F.when(
        num_growth_samples > 1,
        STANDARD_ERRORS * _MEDIAN_PENALTY * robust_stddev * F.sqrt(leverage),
    )
    return (
        monthly_df.withColumn(
            "recorded", F.col("month").between(*covered_bounds).eqNullSafe(True)
        )
        .withColumn("known", observation)
        .withColumn(
            "before", F.last("known", ignorenulls=True).over(prior_years_window)
        )
        .withColumn("rise", annual_log_growth)
        .withColumn("growth", F.coalesce(global_median("rise"), F.lit(0.0)))
        .withColumn("flat", F.col("known.log") - year * F.col("growth"))
        .withColumns(
            {"fitted": F.exp(seasonal_level + year * F.col("growth")), "margin": margin}
        )
        .select(
            *monthly_df.columns,
            is_recorded,
            F.when(is_recorded, checkout_count)
            .otherwise(F.col("fitted"))
            .alias("estimate"),
            F.when(is_recorded, 0.0).otherwise(F.col("margin")).alias("spread"),
        )
    )


def backcast_shares(
    holds: DataFrame,
    checkouts: DataFrame,
    catalog: DataFrame,
    first_year: int,
    last_year: int,
) -> DataFrame:
    """Estimate each year's hold share with error bounds, using recorded checkouts where available.

    Only months with filled holds are included, so gaps in the hold data do not lower the share.
    """
    period = DayRange.years(first_year, last_year)
    monthly_df = with_estimates(
        compute_monthly_volumes(holds, checkouts, catalog, period)
    )

    def compute_share(checkout_count: Column) -> Column:
        has_no_nulls = F.count(checkout_count) == F.count("*")
        return F.when(
            has_no_nulls, F.try_divide(F.sum("filled_holds"), F.sum(checkout_count))
        )

    estimate = F.col("estimate")
    error_factor = F.exp("spread")
    estimated_months = F.count_if(~F.col("recorded"))
    shares = (
        monthly_df.filter(F.col("filled_holds").isNotNull())
        .groupBy(div("month", 100).alias("report_year"))
        .agg(
            F.sum("filled_holds").alias("filled_holds"),
            F.count_if("recorded").alias("recorded_months"),
            estimated_months.alias("estimated_months"),
            F.sum("estimate").alias("estimated_checkouts"),
            compute_share(estimate).alias("hold_share"),
            compute_share(estimate * error_factor).alias("share_low"),
            compute_share(estimate / error_factor).alias("share_high"),
            F.when(estimated_months == 0, "recorded")
            .otherwise("backcast")
            .alias("basis"),
        )
    )
    years = holds.sparkSession.range(first_year, last_year + 1, numPartitions=1).toDF(
        "report_year"
    )
    defaults = {
        "filled_holds": 0,
        "recorded_months": 0,
        "estimated_months": 0,
        "basis": "no_holds",
    }
    yearly_df = years.join(shares, "report_year", "left").fillna(defaults)
    return yearly_df.withColumn("report_year", F.col("report_year").cast("int"))


def _compute_monthly_coverage(checkouts: DataFrame) -> DataFrame:
    active_days = checkouts.select(
        div("checkout_time", TIME_OF_DAY_MODULUS).alias("day")
    ).distinct()
    days_in_month = F.day(
        F.last_day(F.make_date(div("month", 100), F.col("month") % 100, F.lit(1)))
    )
    max_boundary_gap = F.greatest(
        F.min("day") % 100 - 1, days_in_month - F.max("day") % 100
    )
    is_covered = (2 * F.count("*") > days_in_month) & (
        max_boundary_gap <= MAX_INACTIVE_DAYS
    )
    by_month = active_days.withColumn("month", month_of_day("day")).groupBy("month")
    return by_month.agg(is_covered.alias("covered"))
