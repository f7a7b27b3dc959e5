"""Row numbering and lag for groups that are too large for a single task.

A plain window shuffles a whole group to one task. These operators split each group into ordered
blocks, process the blocks in parallel and combine the results using one summary row per block.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import div
from holdlake.operators.sizing import SMALL_TABLE_ROWS, prepare_lookup
from holdlake.scratch import checkpoint, materialize

POSITIONS_PER_BLOCK = 1 << 16
BLOCKS_PER_SUPERBLOCK = 1 << 24
REPEATS_PER_BLOCK = 50_000


def block_row_offset(
    keys: Sequence[str], order_by: Sequence[Column | str], size_col: str
) -> Column:
    """Return each block's row offset: the sum of ``size_col`` over earlier blocks in its group."""
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(size_col).over(window), F.lit(0))


def number_lines(lines: DataFrame, block_width: int = POSITIONS_PER_BLOCK) -> DataFrame:
    """Replace ``line_pos`` with ``line_id``, the 1-based line number within each ``file_id``.

    Positions are bucketed into blocks, and blocks into superblocks. This splits their 64 bits
    across three windows, bounding each window partition however the positions are distributed.
    """

    def with_row_offsets(
        df: DataFrame, position_col: str, widths: Sequence[int]
    ) -> DataFrame:
        if not widths:
            return df.withColumn(
                "_before", block_row_offset(["file_id"], [position_col], "_size")
            )
        block_col = f"{position_col}_block"
        bucketed_df = df.withColumn(block_col, div(position_col, widths[0]))
        block_sizes = bucketed_df.groupBy("file_id", block_col).agg(
            F.sum("_size").alias("_size")
        )
        block_offsets = with_row_offsets(
            block_sizes, block_col, widths[1:]
        ).withColumnRenamed("_before", "_start")
        return (
            bucketed_df.withColumn(
                "_before",
                block_row_offset(["file_id", block_col], [position_col], "_size"),
            )
            .join(block_offsets.drop("_size"), ["file_id", block_col], "left")
            .withColumn("_before", F.col("_start") + F.col("_before"))
            .drop(block_col, "_start")
        )

    widths = [block_width, BLOCKS_PER_SUPERBLOCK]
    offsets_df = with_row_offsets(
        lines.withColumn("_size", F.lit(1)), "line_pos", widths
    )
    return offsets_df.withColumn("line_id", F.col("_before") + 1).drop(
        "line_pos", "_size", "_before"
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per group, ordered by ``order_by``. Tied rows share a task.

    The blocks are the range partitions of a distributed sort. Their boundaries are sampled, so the
    sorted rows are materialized before they are counted.
    """
    sorted_df = materialize(
        df.orderBy(*keys, *order_by).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    ).withColumn("_group", F.struct(*keys))
    blocks = sorted_df.groupBy("_group", "_range").agg(
        F.count("*").alias("size"), F.min("_place").alias("first_place")
    )
    offset = block_row_offset(["_group"], ["_range"], "size") - F.col("first_place") + 1
    block_offsets = prepare_lookup(
        blocks.select("_group", "_range", offset.alias("_shift"))
    )
    return (
        sorted_df.join(block_offsets, ["_group", "_range"])
        .withColumn(output_col, F.col("_place") + F.col("_shift"))
        .select(*df.columns, output_col)
    )


def with_previous_row(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], block_id: Column
) -> DataFrame:
    """Add ``previous``: the preceding row's ``order_by`` columns, or null for a group's first row.

    ``block_id`` must be non-decreasing in ``order_by``, whose columns must be non-null. Each
    block's last row is found by aggregation and copied into the group's next block, so only one
    row per block goes through the window that spans the whole group.
    """

    def lag_over(
        value: Column | str, partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        return F.lag(value).over(
            Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        )

    bucketed_df, (leading_col, *tie_breakers) = (
        df.withColumn("_block", block_id),
        order_by,
    )
    boundary_df = (
        # Pre-aggregate on a primitive column so Spark does not have to sort all rows.
        bucketed_df.groupBy(*keys, "_block", *tie_breakers)
        .agg(F.max(leading_col).alias(leading_col))
        .groupBy(*keys, "_block")
        .agg(F.max(F.struct(*order_by)).alias("_last"))
        .select(*keys, "_block", lag_over("_last", keys, ["_block"]).alias("_last"))
        .dropna(subset="_last")
        .select(*keys, "_block", "_last.*", F.lit(True).alias("_lent"))
    )
    return (
        bucketed_df.unionByName(boundary_df, allowMissingColumns=True)
        .withColumn(
            "previous", lag_over(F.struct(*order_by), [*keys, "_block"], order_by)
        )
        .filter(F.col("_lent").isNull())
        .select(*df.columns, "previous")
    )


def repeat_rows(
    df: DataFrame, count_col: str, block_size: int = REPEATS_PER_BLOCK
) -> DataFrame:
    """Explode each row into ``count_col`` copies. Large counts are split across tasks."""
    columns = [name for name in df.columns if name != count_col]
    count = F.col(count_col)
    blocks = (
        df.filter(count > block_size)
        .withColumn(
            "_start", F.explode(F.sequence(F.lit(0), count - 1, F.lit(block_size)))
        )
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *columns, "_start"
        )
        .select(
            *columns,
            F.least(count - F.col("_start"), F.lit(block_size)).alias(count_col),
        )
    )
    return (
        df.filter(count.between(1, block_size))
        .unionByName(blocks)
        .select(*columns, F.explode(F.sequence(F.lit(1), count)))
        .select(*columns)
    )


def order_report(
    report_df: DataFrame, keys: Sequence[str], one_task_rows: int = SMALL_TABLE_ROWS
) -> DataFrame:
    """Checkpoint a report and add ``row_no``, sorting by ``keys`` in byte order with nulls first.

    A report has one row per combination of codes. Small reports are sorted in a single partition.
    """
    checkpointed_df = checkpoint(report_df)
    if checkpointed_df.count() > one_task_rows:
        return number_rows(checkpointed_df, [], keys, "row_no")
    sorted_df = checkpointed_df.coalesce(1).sortWithinPartitions(*keys)
    return sorted_df.withColumn("row_no", F.monotonically_increasing_id() + 1)
