"""Time series and distributions over pre-aggregated counts, so windows never process raw facts."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.scratch import checkpoint


def fill_calendar(
    counts: DataFrame, key: str, period_col: str, calendar: Column
) -> DataFrame:
    """Zero-fill gaps so that each ``key`` has a row for every value in the ``calendar`` array.

    Rows outside the calendar are kept. All columns except ``key`` and ``period_col`` are counts.
    """
    checkpointed_df = checkpoint(counts)
    measures = [name for name in counts.columns if name not in (key, period_col)]
    zeros = [F.lit(0).alias(name) for name in measures]
    spine_df = (
        checkpointed_df.select(key)
        .distinct()
        .select(key, F.explode(calendar).alias(period_col), *zeros)
    )
    totals = [F.sum(name).alias(name) for name in measures]
    return checkpointed_df.unionByName(spine_df).groupBy(key, period_col).agg(*totals)


def with_grand_total(subtotals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Ensure a rollup of counts has a grand total row, which Spark omits for empty input."""
    measures = [name for name in subtotals.columns if name not in keys]
    zeros_df = subtotals.sparkSession.range(1).select(
        [F.lit(0).alias(name) for name in measures]
    )
    padded_df = subtotals.unionByName(zeros_df, allowMissingColumns=True)
    return padded_df.groupBy(*keys).agg(*[F.sum(name).alias(name) for name in measures])


def weighted_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Return, per group, the smallest value whose cumulative weight reaches each percentile.

    With counts as weights this is the exact nearest-rank percentile. ``extra_aggs`` are additional
    aggregates to compute over the histogram.
    """
    window = Window.partitionBy(*keys)
    cumulative_df = histogram.withColumns(
        {
            "_reached": F.sum(weight_col).over(window.orderBy(value_col)),
            "_total": F.sum(weight_col).over(window),
        }
    )
    cumulative_weight = F.col("_reached")
    total_weight = F.col("_total")
    percentile_aggs = [
        F.min(
            F.when(cumulative_weight * 100 >= total_weight * percent, F.col(value_col))
        ).alias(name)
        for name, percent in percentiles.items()
    ]
    return cumulative_df.groupBy(*keys).agg(*percentile_aggs, *extra_aggs)
