"""Compute management metrics for all staff-requested periods in a single pass over the data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.functions.days import LAST_SECOND
from holdlake.functions.holds import hold_share, is_filled, wait_days
from holdlake.functions.logic import evaluate_once
from holdlake.functions.text import branch_join_key, item_type_join_key
from holdlake.operators.series import weighted_percentiles
from holdlake.plans.requests import (
    RequestResults,
    count_checkouts_in_ranges,
    count_in_ranges,
    split_requests,
)
from holdlake.session import get_shuffle_partitions
from holdlake.sources.editions import CommitLog
from holdlake.sources.frames import read_parquet_paths

_KEYS = ("request_id", "branch_code", "item_type")


def answer_analysis_requests(
    requests: DataFrame,
    holds: DataFrame,
    checkouts: DataFrame,
    catalog: DataFrame,
    folder: str,
) -> RequestResults:
    """Write each valid request's metrics to ``figures/request_id=...`` and record rejected ones."""
    spark, (valid_requests, rejected_requests) = requests.sparkSession, split_requests(
        requests
    )
    metrics = metrics_per_request(valid_requests, holds, checkouts, catalog)
    with CommitLog(spark, folder).new("analyses") as version_dir:
        repartitioned = metrics.repartition(get_shuffle_partitions(spark), "request_id")
        repartitioned.write.partitionBy("request_id").parquet(f"{version_dir}/figures")
        rejected_requests.write.json(f"{version_dir}/refused")
    saved_metrics = read_parquet_paths(
        spark, [f"{version_dir}/figures"], metrics.schema
    )
    return RequestResults(
        version_dir, saved_metrics.select(*metrics.columns), rejected_requests
    )


def metrics_per_request(
    valid_requests: DataFrame,
    holds: DataFrame,
    checkouts: DataFrame,
    catalog: DataFrame,
) -> DataFrame:
    """Compute hold share and median wait per request, branch and item type, using truncated codes.

    Rows with a null branch aggregate all branches and include the type's copy count and turnover.
    """
    filled = count_in_ranges(
        holds.filter(is_filled()), "date_inactive", valid_requests, _wait_histogram
    )
    checkout_counts = count_checkouts_in_ranges(
        valid_requests, checkouts, catalog, end_clock=LAST_SECOND
    )
    branch_rollup_keys = F.array(branch_join_key("branch_code"), F.lit(None))
    count_cols = ("filled_holds", "checkout_count")
    totals = [F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols]
    histogram = (
        filled.unionByName(
            checkout_counts.withColumnRenamed("row_count", "checkout_count"), True
        )
        .withColumn("item_type", item_type_join_key())
        .withColumn("branch_code", F.explode(branch_rollup_keys))
        .groupBy(*_KEYS, "wait_days")
        .agg(*totals)
        .withColumn("waits", F.when(F.isnotnull("wait_days"), F.col("filled_holds")))
    )
    copies_by_type = catalog.groupBy(item_type_join_key().alias("item_type")).count()
    copy_count = F.when(F.isnull("branch_code"), F.coalesce("count", F.lit(0)))
    return (
        weighted_percentiles(
            histogram, _KEYS, "wait_days", "waits", {"median_wait": 50}, *totals
        )
        .join(copies_by_type, "item_type", "left")
        .select(
            *_KEYS,
            *count_cols,
            hold_share().alias("hold_share"),
            copy_count.alias("copy_count"),
            F.try_divide("checkout_count", copy_count).alias("turnover"),
            "median_wait",
        )
    )


def _wait_histogram(filled: DataFrame) -> DataFrame:
    valid_wait = F.when(F.col("wait") >= 0, F.col("wait")).alias("wait_days")
    return (
        filled.withColumn("wait", evaluate_once(wait_days()))
        .groupBy(
            "stretch",
            F.col("pickup_library").alias("branch_code"),
            "item_type",
            valid_wait,
        )
        .agg(F.count("*").alias("filled_holds"))
    )
