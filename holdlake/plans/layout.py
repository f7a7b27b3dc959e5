"""Cluster the store for data skipping, which speeds up selective filters like a database index."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.session import get_shuffle_partitions
from holdlake.sources.store import HoldStore

# line_id comes last so that range partitioning can split a skewed (batch, day, branch) group.
CLUSTER_ORDER = ("date_inserted", "date_inactive", "pickup_library", "line_id")


def cluster_table(source: HoldStore, target: HoldStore) -> None:
    """Overwrite ``target`` with a compacted, sorted copy of ``source``, which is not modified.

    Batch filters use partition pruning. Within a batch, each file and page covers a narrow range
    of close dates and branches, so Parquet statistics let readers skip non-matching data.
    """
    if source.full_codes:
        target.keep_full_codes()
    partitioned_df = source.read().repartitionByRange(
        get_shuffle_partitions(source.spark), *CLUSTER_ORDER
    )
    target.replace_with(partitioned_df.sortWithinPartitions(*CLUSTER_ORDER))


def count_filter_matches(
    holds_df: DataFrame, filters: Mapping[str, Column]
) -> DataFrame:
    """Compute the matching row count and first and last batch per named filter in a single scan."""
    filter_stats = []
    for name, predicate in filters.items():
        matched_batch = F.when(predicate, F.col("date_inserted"))
        filter_stats.append(
            F.struct(
                F.lit(name).alias("lookup_name"),
                F.count(matched_batch).alias("row_count"),
                F.min(matched_batch).alias("first_batch"),
                F.max(matched_batch).alias("last_batch"),
            )
        )
    return holds_df.agg(F.array(*filter_stats).alias("answers")).select(
        F.inline("answers")
    )
