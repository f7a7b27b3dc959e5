"""Approximate aggregations using fixed-size sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from holdlake.analytics.waits import with_wait
from holdlake.functions.days import DayRange, is_valid_time, month_of_time
from holdlake.operators.filters import filter_timestamp_range
from holdlake.operators.series import with_grand_total
from holdlake.plans.reports import count_checkouts_by_branch
from holdlake.schema import INTEGER, TEXT, struct_of
from holdlake.scratch import checkpoint
from holdlake.sources.versioned import SnapshotTable

# 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
DISTINCT_SKETCH_LOG2 = 14
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000
# Merge frequent-item sketches across this many tasks to avoid a single-task bottleneck.
SKETCH_MERGE_PARTITIONS = 256

_ITEM_SKETCHES = struct_of(
    branch_code=TEXT, report_month=INTEGER, checkout_count=INTEGER, items=BinaryType()
)


class ItemSketches:
    """Persisted HyperLogLog sketches of the items checked out per branch and month.

    Distinct counts are not additive, but sketches can be merged, so rollups do not need to
    rescan checkouts.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = SnapshotTable(spark, path, _ITEM_SKETCHES)

    def build(self, checkouts: DataFrame) -> None:
        """Build sketches from ``checkouts``, overwriting the stored ones."""
        self._table.replace(
            checkouts.dropna()
            .filter(is_valid_time("checkout_time"))
            .groupBy(
                "branch_code", month_of_time("checkout_time").alias("report_month")
            )
            .agg(
                F.count("*").alias("checkout_count"),
                F.hll_sketch_agg("item_id", DISTINCT_SKETCH_LOG2).alias("items"),
            )
        )

    def distinct_items(self) -> DataFrame:
        """Estimate distinct items, rolled up by branch and month. Null keys mark totals."""
        keys = ["branch_code", "report_month"]
        checkout_count = F.sum("checkout_count").alias("checkout_count")
        item_count = F.hll_sketch_estimate(F.hll_union_agg("items")).alias(
            "distinct_items"
        )
        return with_grand_total(
            self._table.read().rollup(*keys).agg(checkout_count, item_count), keys
        )


def wait_percentiles(
    holds: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate wait time percentiles per item type. Values are observed, not interpolated."""
    fractions = [percentile / 100 for percentile in percentiles]
    wait_quantiles = F.percentile_approx("wait_days", fractions, PERCENTILE_ACCURACY)
    wait_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), wait_quantiles)
    return (
        with_wait(holds)
        .groupBy("item_type")
        .agg(F.count("*").alias("hold_count"), wait_by_percentile.alias("points"))
        .select("*", F.explode("points").alias("percent_point", "wait_days"))
        .select("item_type", "percent_point", "hold_count", "wait_days")
    )


def frequent_items(checkouts: DataFrame, one_in_n: int = 1000) -> DataFrame:
    """Find heavy hitters: all barcodes with at least ``1 / one_in_n`` of the checkouts.

    Barcodes below half that threshold are never returned. Each task keeps a frequent-items sketch,
    so the shuffle does not grow with the catalogue. With ``24 * one_in_n`` counters, the error is
    under a quarter of the threshold, so the cutoff can be set at 75% of the threshold.
    """
    num_counters = 24 * one_in_n
    partial_top_k = checkpoint(
        checkouts.filter(F.col("item_id").isNotNull())
        .select(
            "item_id",
            (F.spark_partition_id() % SKETCH_MERGE_PARTITIONS).alias("merger"),
        )
        .groupBy("merger")
        .agg(
            F.count("*").alias("loans"),
            F.expr(f"approx_top_k(item_id, {num_counters}, {num_counters})").alias(
                "frequent"
            ),
        )
    )
    return (
        partial_top_k.select(F.inline("frequent"))
        .groupBy(F.col("item").alias("item_id"))
        .agg(F.sum("count").alias("estimated_checkouts"))
        .withColumn("total_checkouts", partial_top_k.agg(F.sum("loans")).scalar())
        .filter(
            F.col("estimated_checkouts") >= 0.75 * F.col("total_checkouts") / one_in_n
        )
    )


def sampled_checkouts(
    checkouts: DataFrame,
    catalog: DataFrame,
    period: DayRange,
    one_in_n: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Estimate the checkouts report from a Bernoulli sample with fraction ``1 / one_in_n``."""
    # Filter first, because Spark does not push predicates down through a sample.
    period_checkouts = filter_timestamp_range(checkouts, "checkout_time", period)
    return (
        count_checkouts_by_branch(
            period_checkouts.sample(1 / one_in_n, seed), catalog, period
        )
        .withColumnRenamed("checkout_count", "sample_rows")
        .withColumn("estimated_count", F.col("sample_rows") * one_in_n)
    )
