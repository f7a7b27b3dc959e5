"""Process staff-entered report and purge requests in a single pass over the data."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import (
    TIME_OF_DAY_MODULUS,
    format_day,
    is_valid_day,
    normalize_day_key,
)
from holdlake.functions.text import parse_eight_digits
from holdlake.operators.joins import attach_item_type
from holdlake.plans.reports import (
    CHECKOUT_GROUP_COLUMNS,
    CHECKOUTS_HEADER,
    HOLD_GROUP_COLUMNS,
    HOLDS_HEADER,
)
from holdlake.scratch import checkpoint
from holdlake.session import get_shuffle_partitions
from holdlake.sources.delimited import format_report_line
from holdlake.sources.editions import CommitLog

log = logging.getLogger(__name__)

_GROUP_COLUMNS = ("branch_code", "inactive_reason", "item_type")
_RANGE_COLUMNS = ("range_start", "range_end")


@dataclass(frozen=True)
class RequestResults:
    """The result ``rows`` of all valid requests, and the rejected requests in ``refused``.

    ``folder`` has a ``request_id=...`` partition per report, and rejected requests under ``refused``.
    """

    folder: str
    rows: DataFrame
    refused: DataFrame


def validate_report_requests(requests: DataFrame) -> DataFrame:
    """Parse each report request's ``range_start`` and ``range_end``, and flag whether both parsed."""
    range_parts = F.split("job_argument", ",", -1)
    start, end = (parse_eight_digits(F.trim(F.get(range_parts, i))) for i in (0, 1))
    return (
        requests.filter(F.col("job_name").isin("holds", "checkouts"))
        .withColumns({"range_start": start, "range_end": end})
        .withColumn(
            "usable", F.col("range_start").isNotNull() & F.col("range_end").isNotNull()
        )
    )


def split_requests(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split report requests into valid ones with their parsed range and invalid ones as entered."""
    validated_df = validate_report_requests(requests)
    return validated_df.filter("usable"), validated_df.filter(~F.col("usable")).select(
        *requests.columns
    )


def answer_report_requests(
    requests: DataFrame,
    holds: DataFrame,
    checkouts: DataFrame,
    catalog: DataFrame,
    folder: str,
) -> RequestResults:
    """Write each usable request's CSV report to ``reports/request_id=...``, and list the others.

    The large tables are read once, however many requests there are and however they overlap.
    """
    valid_df, rejected_df = split_requests(requests)
    checkout_counts = count_checkouts_in_ranges(
        valid_df.filter(F.col("job_name") == "checkouts"), checkouts, catalog
    )
    results_df = checkpoint(
        _count_holds_in_ranges(valid_df, holds)
        .unionByName(checkout_counts, allowMissingColumns=True)
        .groupBy("request_id", "job_name", *_GROUP_COLUMNS)
        .agg(F.sum("row_count").alias("row_count"))
    )
    with CommitLog(requests.sparkSession, folder).new("answers") as commit_dir:
        _write_reports(valid_df, results_df, f"{commit_dir}/reports")
        rejected_df.write.json(f"{commit_dir}/refused")
    log.info("reports and refused requests are in %s", commit_dir)
    return RequestResults(commit_dir, results_df, rejected_df)


def preview_purges(requests: DataFrame, holds: DataFrame) -> DataFrame:
    """Dry-run each purge request, returning its verdict and what it would delete and retain."""
    purge_requests = requests.filter(F.col("job_name") == "purge").select(
        "request_id", normalize_day_key("job_argument").alias("milestone")
    )
    batch_sizes = holds.groupBy("date_inserted").count().toDF("milestone", "size")
    # The timeline has one row per batch and per request, so one running total covers all requests.
    timeline_df = batch_sizes.unionByName(purge_requests, allowMissingColumns=True)
    running_window = Window.orderBy("milestone")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    batch_size = F.coalesce("size", F.lit(0))
    counts = {
        "expired_rows": F.sum(batch_size).over(running_window),
        "expired_batches": F.count("size").over(running_window),
        "kept_rows": F.sum(batch_size).over(full_window)
        - F.sum(batch_size).over(running_window),
    }
    is_valid_date = is_valid_day("milestone")
    verdict = (
        F.when(F.col("milestone").isNull(), "bad_format")
        .when(~is_valid_date, "not_a_date")
        .when(F.col("expired_rows") == 0, "nothing_to_purge")
        .otherwise("purge")
    )
    return (
        timeline_df.withColumns(counts)
        .filter(F.col("size").isNull())
        .select(
            "request_id",
            "milestone",
            verdict.alias("verdict"),
            *[F.when(is_valid_date, F.col(name)).alias(name) for name in counts],
        )
    )


def count_checkouts_in_ranges(
    requests: DataFrame, checkouts: DataFrame, catalog: DataFrame, end_clock: int = 0
) -> DataFrame:
    """Return partial counts by request, branch and item type, up to ``end_clock`` on the last day.

    A copy is rarely checked out twice in one interval, so pre-aggregating by copy would save little.
    Checkouts are shuffled once for the catalog join; those with a shared barcode are not shuffled.
    """

    def count_by_interval(df: DataFrame) -> DataFrame:
        enriched_df = attach_item_type(
            df.select("item_id", "branch_code", "stretch"), catalog
        )
        return enriched_df.groupBy("stretch", *CHECKOUT_GROUP_COLUMNS).agg(
            F.count("*").alias("row_count")
        )

    bounds = {
        name: F.col(name) * TIME_OF_DAY_MODULUS + time
        for name, time in zip(_RANGE_COLUMNS, (0, end_clock))
    }
    return count_in_ranges(
        checkouts, "checkout_time", requests.withColumns(bounds), count_by_interval
    )


def count_in_ranges(
    df: DataFrame,
    column: str,
    requests: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the partial counts that sum to the totals for each request's range of ``column``.

    The range boundaries split the timeline into intervals, each fully inside or outside any given
    range. ``count_fn`` aggregates by interval (the ``stretch`` column), and the small result is
    equi-joined to the requests. Only the distinct boundaries are collected to the driver.
    """
    requests = requests.filter(F.col("range_start") <= F.col("range_end"))
    boundaries_df = requests.select(
        F.explode(F.array("range_start", F.col("range_end") + 1))
    ).distinct()
    boundaries = sorted(boundary for (boundary,) in boundaries_df.collect()) or [0]
    interval, first, last = (
        F.expr(_build_interval_index_sql(name, boundaries))
        for name in (column, *_RANGE_COLUMNS)
    )
    binned_df = df.filter(
        F.col(column).between(boundaries[0], boundaries[-1] - 1)
    ).withColumn("stretch", interval)
    covered_intervals = F.explode(F.sequence(first, last)).alias("stretch")
    return count_fn(binned_df).join(
        requests.select("request_id", "job_name", covered_intervals), "stretch"
    )


def _build_interval_index_sql(
    column: str, boundaries: Sequence[int], offset: int = 0
) -> str:
    """Build a SQL binary search that counts the sorted ``boundaries`` at or below ``column``."""
    if not boundaries:
        return str(offset)
    mid = len(boundaries) // 2
    left_sql = _build_interval_index_sql(column, boundaries[:mid], offset)
    right_sql = _build_interval_index_sql(
        column, boundaries[mid + 1 :], offset + mid + 1
    )
    return f"IF({column} < {boundaries[mid]}, {left_sql}, {right_sql})"


def _count_holds_in_ranges(valid_requests: DataFrame, holds: DataFrame) -> DataFrame:
    def count_by_interval(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("stretch", *HOLD_GROUP_COLUMNS)
        counts = grouped.agg(F.count("item_type").alias("row_count"))
        return counts.withColumnRenamed("pickup_library", "branch_code")

    hold_requests = valid_requests.filter(F.col("job_name") == "holds")
    return count_in_ranges(holds, "date_inactive", hold_requests, count_by_interval)


def _choose_by_job(holds_value: Column | str, checkouts_value: Column | str) -> Column:
    return F.when(F.col("job_name") == "holds", holds_value).otherwise(checkouts_value)


def _write_reports(
    valid_requests: DataFrame, results_df: DataFrame, folder: str
) -> None:
    labels = _choose_by_job(
        ",".join(HOLDS_HEADER.values()), ",".join(CHECKOUTS_HEADER.values())
    )
    headers = valid_requests.withColumns(
        {name: F.format_string("%08d", name) for name in _RANGE_COLUMNS}
    ).select(
        "request_id",
        F.concat_ws(",", labels, *map(format_day, _RANGE_COLUMNS)).alias("line"),
    )
    line = _choose_by_job(
        format_report_line([*_GROUP_COLUMNS, "row_count"]),
        format_report_line([*CHECKOUT_GROUP_COLUMNS, "row_count"]),
    )
    (
        # Header rows have a null job_name, so they sort first.
        headers.unionByName(
            results_df.withColumn("line", line), allowMissingColumns=True
        )
        .repartition(get_shuffle_partitions(results_df.sparkSession), "request_id")
        .sortWithinPartitions("request_id", "job_name", *_GROUP_COLUMNS)
        .select("request_id", "line")
        .write.partitionBy("request_id")
        .text(folder)
    )
