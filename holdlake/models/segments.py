"""K-means segmentation of branches by the mix of item types their borrowers reserve."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.errors import HoldlakeError
from holdlake.scratch import checkpoint

_MAX_ITERATIONS = 1000
_MAX_STARTS = 20


def build_demand_profiles(holds: DataFrame) -> DataFrame:
    """Return each branch's ``hold_count`` and ``profile`` (item type shares, sorted by type)."""
    counts = checkpoint(
        holds.filter(F.col("item_type").isNotNull())
        .groupBy("pickup_library", "item_type")
        .count()
    )
    all_types = counts.agg(F.sort_array(F.collect_set("item_type"))).scalar()
    shares = F.transform(
        "all_types",
        lambda item_type: F.coalesce(F.col("by_type")[item_type], F.lit(0))
        / F.col("hold_count"),
    )
    return (
        counts.groupBy("pickup_library")
        .agg(
            F.sum("count").alias("hold_count"),
            F.map_from_entries(F.collect_list(F.struct("item_type", "count"))).alias(
                "by_type"
            ),
        )
        .withColumn("all_types", all_types)
        .select("pickup_library", "hold_count", shares.alias("profile"))
    )


def cluster_branches_by_demand(holds: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster branches into non-empty k-means segments, each labelled by its lowest branch code."""
    segment_window = Window.partitionBy("segment")
    segment_type_window = Window.partitionBy("segment", "type_no")
    return (
        _assign_segments(checkpoint(build_demand_profiles(holds)), num_segments)
        .withColumn("segment_code", F.min("pickup_library").over(segment_window))
        .select("*", F.posexplode("profile").alias("type_no", "share"))
        .withColumn("offset", F.col("share") - F.avg("share").over(segment_type_window))
        .groupBy("pickup_library", "hold_count", "segment_code")
        .agg(F.sqrt(F.sum(F.col("offset") * F.col("offset"))).alias("centre_distance"))
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    """Add ``segment`` by running k-means to convergence, reseeding if any cluster is empty."""
    if profiles.select("profile").distinct().count() <= num_segments:
        return profiles.withColumn("segment", F.col("profile"))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(k=num_segments, tol=0.0, maxIter=_MAX_ITERATIONS, seed=seed)
        clustered_df = (
            kmeans.setPredictionCol("segment").fit(features_df).transform(features_df)
        )
        if clustered_df.select("segment").distinct().count() == num_segments:
            return clustered_df.drop("features")
    raise HoldlakeError(
        f"k-means found no {num_segments} non-empty segments in {_MAX_STARTS} starts"
    )
