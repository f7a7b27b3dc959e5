"""Column expression and naming helpers shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not already in ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_lookup(
    df: DataFrame, key: Column, lookup_df: DataFrame, name: str
) -> DataFrame:
    """Add column ``name`` with a null-safe left join to a (key, value) table with unique keys."""
    join_key = unique_column_name(df, f"{name}_key")
    return df.join(
        lookup_df.toDF(join_key, name), key.eqNullSafe(F.col(join_key)), "left"
    ).drop(join_key)


def assign_block(key: Column | str, num_blocks: Column | str) -> Column:
    """Hash-partition keys into ``num_blocks`` blocks and return the zero-based block index."""
    return F.pmod(F.xxhash64(key), num_blocks)
