"""Audits for duplicate holds. Deduplicating by key misses files resent under another date."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import DayRange
from holdlake.functions.logic import sum_where
from holdlake.operators.filters import filter_day_range
from holdlake.plans.reports import HOLD_GROUP_COLUMNS
from holdlake.schema import PAYLOAD_COLUMNS
from holdlake.scratch import checkpoint

# LSH banding: large batches with a similarity of 0.6 match in 33 bands on average. At a
# similarity of 0.05, only 1 pair in 600 matches in any band.
BANDS = 256
BINS_PER_BAND = 4
# Sketches are exact up to 2**13 payloads and accurate to about 1% beyond that.
SKETCH_SIZE_LOG2 = 13


def payload_hash(seed: int) -> Column:
    """Return a 64-bit payload hash. Null flags are included because Spark's hash skips nulls."""
    return F.xxhash64(F.lit(seed), *PAYLOAD_COLUMNS, *map(F.isnull, PAYLOAD_COLUMNS))


def find_resent_batches(holds: DataFrame) -> DataFrame:
    """Find batches with the same multiset of payloads as an earlier batch (``original_date``).

    A batch's fingerprint is its row count and the exact sums of two independent hashes. Sums are
    order-independent and allow map-side partial aggregation, so no raw rows are shuffled.
    """
    hash_sums = [F.sum(payload_hash(seed).cast("decimal(28)")) for seed in (1, 2)]
    fingerprint_window = Window.partitionBy("row_count", "fingerprint")
    return (
        holds.groupBy("date_inserted")
        .agg(F.count("*").alias("row_count"), F.struct(*hash_sums).alias("fingerprint"))
        .withColumn("original_date", F.min("date_inserted").over(fingerprint_window))
        .filter(F.col("original_date") < F.col("date_inserted"))
        .select("date_inserted", "original_date", "row_count")
    )


def report_without_resends(holds: DataFrame, period: DayRange) -> DataFrame:
    """Return holds report counts before and after excluding exact duplicate batches."""
    resent = find_resent_batches(holds).select(
        "date_inserted", F.lit(True).alias("is_resent")
    )
    reported_count = F.sum("typed")
    resent_count = sum_where(F.col("is_resent"), "typed")
    return (
        filter_day_range(holds, "date_inactive", period)
        .groupBy("date_inserted", *HOLD_GROUP_COLUMNS)
        .agg(F.count("item_type").alias("typed"))
        .join(resent, "date_inserted", "left")
        .groupBy(*HOLD_GROUP_COLUMNS)
        .agg(
            reported_count.alias("reported_count"),
            resent_count.alias("resent_count"),
            (reported_count - resent_count).alias("corrected_count"),
        )
    )


def find_similar_batch_pairs(holds: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Find batch pairs whose payload sets have a Jaccard similarity of at least ``threshold``.

    Each batch is reduced to two fixed-size summaries before any shuffle: a one-permutation
    MinHash signature (the minimum payload hash per bin) and a theta sketch. Batches that match
    in a full LSH band become candidate pairs, whose similarity is estimated from the sketches.
    """
    hashed = holds.select("date_inserted", payload_hash(0).alias("payload"))
    band_hashes = (
        hashed.groupBy(
            "date_inserted", F.pmod("payload", BANDS * BINS_PER_BAND).alias("bin")
        )
        .agg(F.min("payload").alias("smallest"))
        .groupBy("date_inserted", F.col("bin") % BANDS)
        .agg(F.bit_xor("smallest").alias("band"))
        .select("date_inserted", "band")
    )
    sketches = checkpoint(
        hashed.groupBy("date_inserted").agg(
            F.theta_sketch_agg("payload", SKETCH_SIZE_LOG2)
        )
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("earlier", "later")
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("earlier", "later", SKETCH_SIZE_LOG2 + 1)
    )
    return (
        band_hashes.toDF("earlier_batch", "band")
        .join(band_hashes.toDF("later_batch", "band"), "band")
        .filter(F.col("earlier_batch") < F.col("later_batch"))
        .select("earlier_batch", "later_batch")
        .distinct()
        .join(sketches.toDF("earlier_batch", "earlier"), "earlier_batch")
        .join(sketches.toDF("later_batch", "later"), "later_batch")
        .withColumn(
            "estimated_similarity", F.least(intersection_size / union_size, F.lit(1.0))
        )
        .filter(F.col("estimated_similarity") >= threshold)
        .select("earlier_batch", "later_batch", "estimated_similarity")
    )


def count_duplicate_payloads(holds: DataFrame, period: DayRange) -> DataFrame:
    """Count the period's duplicate payloads within and across batches, per branch and reason.

    Distinct holds can have identical payloads, so this is an upper bound on double counting.
    """
    return (
        filter_day_range(holds, "date_inactive", period)
        .groupBy(*PAYLOAD_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.countDistinct("date_inserted").alias("batches"),
        )
        .groupBy("pickup_library", "inactive_reason")
        .agg(
            F.sum("copies").alias("row_count"),
            F.count("*").alias("distinct_payloads"),
            F.sum(F.col("copies") - F.col("batches")).alias("repeats_within_batches"),
            F.sum(F.col("batches") - 1).alias("repeats_across_batches"),
        )
    )
