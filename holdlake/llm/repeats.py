"""Assign an occurrence index to duplicate rows, using only DataFrame operations.

Hash partitioning cannot spread a row whose duplicates make up a third of a table, since they all
hash to the same value. An occurrence index can.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.columns import unique_column_name, with_lookup
from holdlake.operators.ordering import block_row_offset
from holdlake.operators.sizing import prepare_lookup
from holdlake.scratch import materialize


def with_occurrence_index(df: DataFrame, key: Column, output_col: str) -> DataFrame:
    """Add a new column ``output_col`` numbering each ``key``'s rows from 0, in arbitrary order.

    Rows are not shuffled by key: each task numbers its own rows, and only the per-task counts are
    aggregated. The numbered rows are materialized so that executor loss cannot change an index.
    """
    run_col = unique_column_name(df, "run")
    row_id_col = unique_column_name(df, "place")
    numbered = materialize(
        df.sortWithinPartitions(key)
        .withColumn(
            run_col, F.struct(key.alias("key"), F.spark_partition_id().alias("task"))
        )
        .withColumn(row_id_col, F.monotonically_increasing_id())
    )
    offset = block_row_offset(["run.key"], ["first"], "rows") - F.col("first")
    offsets = prepare_lookup(
        numbered.groupBy(F.col(run_col).alias("run"))
        .agg(F.count("*").alias("rows"), F.min(row_id_col).alias("first"))
        .select("run", offset.alias("shift"))
    )
    with_offsets = with_lookup(numbered, F.col(run_col), offsets, output_col)
    return with_offsets.withColumn(
        output_col, F.col(output_col) + F.col(row_id_col)
    ).drop(run_col, row_id_col)
