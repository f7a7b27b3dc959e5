"""Size-based execution strategies. They affect performance only, never results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.functions.days import div
from holdlake.scratch import checkpoint

# A narrow table of this many rows is a few megabytes.
SMALL_TABLE_ROWS = 100_000
# Keys with fewer rows than this do not cause significant task skew.
HOT_KEY_ROWS = 200_000
_HOT_KEY_SAMPLE_HITS = 50


def broadcast_if_small(
    lookup: DataFrame, max_rows: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Count a narrow table and add a broadcast hint if it has at most ``max_rows`` rows.

    Larger tables use a shuffle join, where adaptive query execution splits skewed partitions.
    """
    return F.broadcast(lookup) if lookup.count() <= max_rows else lookup


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint the narrow side of a join and add a broadcast hint if it is small."""
    return broadcast_if_small(checkpoint(df))


def coalesce_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Checkpoint an aggregate and coalesce it to one partition if it is small.

    Downstream windows and aggregations then avoid shuffles, which dominate the cost of an
    iterative fit. A larger aggregate stays distributed and goes through the same steps.
    """
    checkpointed_df = checkpoint(df)
    return (
        checkpointed_df.coalesce(1)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def find_hot_keys(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame | None:
    """Return the ``key`` values with roughly ``hot_rows`` rows or more, or None if there are none.

    Frequencies are estimated from a sample. The result gets a broadcast hint if it is small.
    """
    sample_df = (
        df.select(key)
        .sample(min(1.0, _HOT_KEY_SAMPLE_HITS / hot_rows), seed=1)
        .dropna()
    )
    hot_key_counts = (
        sample_df.groupBy(key)
        .count()
        .filter(F.col("count") >= min(_HOT_KEY_SAMPLE_HITS, hot_rows))
    )
    hot_keys = checkpoint(hot_key_counts.select(key))
    return None if hot_keys.isEmpty() else broadcast_if_small(hot_keys)


def split_by_keys(
    df: DataFrame, keys_df: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (unmatched, matched) against ``keys_df``. No rows are dropped."""
    if keys_df is None:
        return df, df.limit(0)
    unmatched_df, matched_df = (
        df.join(keys_df, keys_df.columns, join_type)
        for join_type in ("left_anti", "left_semi")
    )
    return unmatched_df.select(*df.columns), matched_df.select(*df.columns)


def growing_block_index(position: Column, initial_size: int, max_size: int) -> Column:
    """Return the block index for ``position``, with block sizes growing up to ``max_size``.

    Without counting rows, this keeps a small group in one block, splits a larger one across
    several tasks, and spreads a very large one across all tasks without producing small files.
    """
    sqrt_index = F.floor(F.sqrt(F.abs(position / min(initial_size, max_size))))
    return F.greatest(sqrt_index, F.abs(div(position, max_size)))
