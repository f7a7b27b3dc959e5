"""Query entry points that run the models on a data directory. Evaluation metrics are logged."""

from pyspark.sql import DataFrame, SparkSession

from holdlake.analytics.demand import union_with_backups
from holdlake.defaults import (
    FIRST_TEST_BATCH,
    FIRST_YEAR,
    FORECAST_ORIGIN,
    LAST_YEAR,
    RUN_DAY,
)
from holdlake.models import backcast, forecast, segments, unclaimed, wait_days
from holdlake.sources.tables import Tables


def predict_unclaimed_holds(
    spark: SparkSession, data_dir: str, first_test_batch: int = FIRST_TEST_BATCH
) -> DataFrame:
    """Return the unclaimed risk and actual outcome of test-set holds that reached the shelf."""
    return unclaimed.evaluate_unclaimed_model(
        Tables(spark, data_dir).holds, first_test_batch
    ).predictions


def predict_wait_days(
    spark: SparkSession, data_dir: str, first_test_batch: int = FIRST_TEST_BATCH
) -> DataFrame:
    """Return the predicted and actual wait of each test-set hold."""
    return wait_days.evaluate_wait_model(
        Tables(spark, data_dir).holds, first_test_batch
    ).predictions


def shelf_holds_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unclaimed risk of each hold currently on a pickup shelf."""
    tables = Tables(spark, data_dir)
    return unclaimed.score_shelf_holds(
        tables.holds, tables.live_holds, tables.catalog, full_codes=tables.full_codes
    )


def expected_hold_arrivals(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Return the expected arrival day and days overdue of each pending hold."""
    tables = Tables(spark, data_dir)
    return wait_days.predict_arrivals(
        tables.holds,
        tables.live_holds,
        tables.catalog,
        run_day,
        full_codes=tables.full_codes,
    )


def forecast_branch_checkouts(
    spark: SparkSession, data_dir: str, last_known_day: int = FORECAST_ORIGIN
) -> DataFrame:
    """Return four weeks of forecast and actual daily checkouts for each branch."""
    return forecast.backtest_checkout_forecast(
        Tables(spark, data_dir).checkouts, last_known_day
    ).predictions


def branch_demand_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster branches into four segments by the item types their borrowers reserve."""
    return segments.cluster_branches_by_demand(Tables(spark, data_dir).holds)


def backcast_hold_share(
    spark: SparkSession,
    data_dir: str,
    first_year: int = FIRST_YEAR,
    last_year: int = LAST_YEAR,
) -> DataFrame:
    """Return the yearly hold share, including purged holds and estimating missing checkouts."""
    tables = Tables(spark, data_dir)
    holds = union_with_backups(tables.holds, tables.backup_lines)
    return backcast.backcast_shares(
        holds, tables.checkouts, tables.catalog, first_year, last_year
    )
