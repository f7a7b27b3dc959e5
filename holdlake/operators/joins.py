"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.operators.sizing import (
    HOT_KEY_ROWS,
    prepare_lookup,
    find_hot_keys,
    split_by_keys,
)


def attach_item_type(
    rows: DataFrame,
    catalog: DataFrame,
    hot_rows: int = HOT_KEY_ROWS,
    *,
    keep_unknown: bool = False
) -> DataFrame:
    """Join unaggregated rows to the catalogue to add ``item_type``.

    Unmatched rows are dropped, or kept with a null item type if ``keep_unknown`` is set.

    The catalogue grows with the data, so most rows use a shuffle join. Hot keys (shared barcodes)
    would each be shuffled to a single task, so their rows use a broadcast join instead.
    """
    join_type = "left" if keep_unknown else "inner"
    has_item_id = F.col("item_id").isNotNull()
    hot_keys = find_hot_keys(rows, "item_id", hot_rows)
    regular_df, skewed_df = split_by_keys(rows.filter(has_item_id), hot_keys)
    joined_df = regular_df.join(catalog, "item_id", join_type)
    if hot_keys is not None:
        _, hot_items = split_by_keys(catalog, hot_keys)
        joined_df = joined_df.unionByName(
            skewed_df.join(prepare_lookup(hot_items), "item_id", join_type)
        )
    return (
        joined_df.unionByName(rows.filter(~has_item_id), True)
        if keep_unknown
        else joined_df
    )


def mark_catalogued(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add a ``catalogued`` flag for whether ``item_id`` is in the catalogue. Keeps all rows."""
    catalog_ids = catalog.select("item_id", F.lit(True).alias("catalogued"))
    return rows.join(catalog_ids, "item_id", "left").fillna(False, ["catalogued"])


def join_checkout_items(
    checkouts: DataFrame, catalog: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``checkout_count`` per catalogued copy and ``group_by``, with its ``item_type``.

    All uncatalogued material shares one barcode. Aggregating before the join reduces that barcode
    to one row per group, which avoids skew regardless of the join strategy.
    """
    counts = checkouts.groupBy("item_id", *group_by).agg(
        F.count("*").alias("checkout_count")
    )
    return counts.join(catalog, "item_id")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, join_key: str, output_col: str, unseen: float
) -> DataFrame:
    """Add ``value`` as ``output_col`` by a null-safe join on ``code``, defaulting to ``unseen``."""
    joined_df = rows.join(lookup, F.col(join_key).eqNullSafe(F.col("code")), "left")
    return joined_df.select(
        *rows.columns, F.coalesce("value", F.lit(unseen)).alias(output_col)
    )
