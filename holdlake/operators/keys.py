"""NOT NULL and unique key constraints for the store, which Parquet cannot enforce."""

from collections import Counter
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.logic import any_of
from holdlake.functions.text import batch_date
from holdlake.schema import KEY_COLUMNS, PAYLOAD_COLUMNS, REQUIRED_COLUMNS


def has_required_columns() -> Column:
    """Whether the branch, reason and key columns are all non-null. Empty strings are allowed."""
    return ~any_of(F.col(name).isNull() for name in REQUIRED_COLUMNS)


def enforce_not_null(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, invalid) by whether all required columns are non-null."""
    is_valid = has_required_columns()
    return df.filter(is_valid), df.filter(~is_valid)


def deduplicate_by_key(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, ordered by ``order_by``.

    Spark applies the window group limit on both sides of the shuffle, so even a heavily
    duplicated key shuffles only one row per task.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*KEY_COLUMNS).orderBy(*order_by)
    )
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def filter_new_keys(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return incoming rows with new keys. Identical payloads are separate holds and are kept."""
    new_df = incoming_df.join(
        existing_df.select(*KEY_COLUMNS), list(KEY_COLUMNS), "left_anti"
    )
    return new_df.select(*incoming_df.columns)


def get_rows_to_insert(
    incoming_df: DataFrame, existing_df: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Return the first valid incoming row for each key that is not already stored."""
    valid_df, _ = enforce_not_null(incoming_df)
    return filter_new_keys(deduplicate_by_key(valid_df, order_by), existing_df)


def collect_batch_dates(df: DataFrame) -> set[int]:
    """Collect the distinct batch dates: one value per delivery day, regardless of row count."""
    dates = df.select("date_inserted").dropna().distinct()
    return {row.date_inserted for row in dates.collect()}


def count_files_per_batch(files: DataFrame) -> Counter[int]:
    """Count files by the batch date in their name. Expects one row per delivered file."""
    dates = files.select(batch_date("file_name").alias("date_inserted")).dropna()
    return Counter(row.date_inserted for row in dates.collect())


def filter_batches(holds: DataFrame, batches: Collection[int]) -> DataFrame:
    """Filter holds to the given batches, to prune the scan before a join on the key."""
    return holds.filter(F.col("date_inserted").isin(sorted(batches)))


def payload() -> Column:
    """Return the ten payload columns as a struct, for null-safe comparison."""
    return F.struct(*PAYLOAD_COLUMNS)
