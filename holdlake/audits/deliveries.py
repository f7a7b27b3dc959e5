"""Dry-run audits that report the effects of loading a set of deliveries.

``files`` lists the pending deliveries and ``lines`` contains their unnumbered lines.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import DayRange, date_to_day
from holdlake.functions.logic import any_of, sum_where
from holdlake.functions.text import batch_date, truncate_text
from holdlake.operators.filters import filter_day_range
from holdlake.operators.joins import mark_catalogued
from holdlake.operators.keys import (
    collect_batch_dates,
    count_files_per_batch,
    filter_batches,
    payload,
    get_rows_to_insert,
)
from holdlake.operators.parsing import apply_code_widths, parse_activity
from holdlake.plans.extract import select_holds_to_extract
from holdlake.plans.load import NAME_ORDER
from holdlake.plans.reports import HOLD_GROUP_COLUMNS, count_holds_by_branch
from holdlake.schema import CODE_WIDTHS, INTEGER, KEY_COLUMNS, PAYLOAD, PAYLOAD_COLUMNS
from holdlake.sources.captured import (
    filter_activity_files,
    join_file_metadata,
    number_activity_lines,
)


def find_code_collisions(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Find distinct codes in valid ``lines`` that collide when truncated to the stored widths."""
    code_structs = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).alias("raw_value"),
            truncate_text(name, width).alias("clipped_value"),
        )
        for name, width in CODE_WIDTHS.items()
    ]
    raw_value_count = F.count("*").over(
        Window.partitionBy("column_name", "clipped_value")
    )
    return (
        parse_activity(join_file_metadata(files, lines))
        .select(F.inline(F.array(*code_structs)))
        .groupBy("column_name", "raw_value", "clipped_value")
        .agg(F.count("*").alias("line_count"))
        .withColumn("merged_values", raw_value_count)
        .filter(F.col("merged_values") > 1)
    )


def find_conflicting_lines(
    files: DataFrame, lines: DataFrame, holds: DataFrame, full_codes: bool = False
) -> DataFrame:
    """Find valid lines a load would skip as duplicate keys even though their payload differs.

    ``winner_file_id`` identifies the retained row's file, or is null if that row is already stored.
    """
    conflict_batches = _batches_with_possible_conflicts(files, holds)
    incoming = _parse_loadable_rows(
        number_activity_lines(
            files.filter(_is_file_in_batches(conflict_batches)), lines
        ),
        full_codes,
    )
    candidates = filter_batches(holds, conflict_batches).unionByName(
        incoming, allowMissingColumns=True
    )
    # Keys are unique within a file. Stored rows have a null file name, so they sort first.
    precedence_window = Window.partitionBy(*KEY_COLUMNS).orderBy(*NAME_ORDER)
    differing_columns = [
        F.when(~F.col(name).eqNullSafe(F.col(f"winner.{name}")), name)
        for name in PAYLOAD_COLUMNS
    ]
    retained_row_columns = {
        "winner": F.first(payload()).over(precedence_window),
        "winner_file_id": F.first("file_id").over(precedence_window),
    }
    return (
        candidates.withColumns(retained_row_columns)
        .withColumn("differing_columns", F.concat_ws(",", *differing_columns))
        .filter(F.col("differing_columns") != "")
        .select(
            "file_id", "line_id", "date_inserted", "winner_file_id", "differing_columns"
        )
    )


def find_restated_groups(
    files: DataFrame,
    lines: DataFrame,
    holds: DataFrame,
    period: DayRange,
    full_codes: bool = False,
) -> DataFrame:
    """Find holds report groups for ``period`` whose counts would increase after loading ``lines``.

    Batches with no possible key conflicts load every valid line, so they skip line numbering.
    """
    conflict_batches = _batches_with_possible_conflicts(files, holds)
    candidates = _parse_loadable_rows(
        number_activity_lines(
            files.filter(_is_file_in_batches(conflict_batches)), lines
        ),
        full_codes,
    )
    conflict_free_rows = _parse_loadable_rows(
        join_file_metadata(files.filter(~_is_file_in_batches(conflict_batches)), lines),
        full_codes,
    )
    deduplicated = get_rows_to_insert(
        candidates, filter_batches(holds, conflict_batches), NAME_ORDER
    )
    new_rows = deduplicated.unionByName(conflict_free_rows, allowMissingColumns=True)
    added_counts = (
        filter_day_range(new_rows, "date_inactive", period)
        .groupBy(*HOLD_GROUP_COLUMNS)
        .agg(
            F.count("item_type").alias("added_holds"),
            F.max("date_inserted").alias("latest_batch"),
        )
    )
    count_before = F.coalesce("hold_count", F.lit(0))
    return added_counts.join(
        count_holds_by_branch(holds, period), list(HOLD_GROUP_COLUMNS), "left"
    ).select(
        *HOLD_GROUP_COLUMNS,
        count_before.alias("count_before"),
        (count_before + F.col("added_holds")).alias("count_after"),
        "added_holds",
        "latest_batch",
    )


def find_batch_date_gaps(
    files: DataFrame, holds: DataFrame, period: DayRange
) -> DataFrame:
    """Find ranges of consecutive days in ``period`` with no stored or delivered batch."""
    delivered_days = filter_activity_files(files).select(
        batch_date("file_name").alias("day")
    )
    covered_days = holds.select(F.col("date_inserted").alias("day")).union(
        delivered_days
    )
    calendar = holds.sparkSession.range(1).select(
        F.explode(period.dates()).alias("date")
    )
    # Gaps and islands: date minus row number is constant across consecutive dates.
    # The unpartitioned window has at most one row per day of the period.
    gap_key = F.date_sub("date", F.row_number().over(Window.orderBy("date")))
    return (
        calendar.withColumn("day", date_to_day("date"))
        .join(
            filter_day_range(covered_days, "day", period).distinct(), "day", "left_anti"
        )
        .withColumn("run", gap_key)
        .groupBy("run")
        .agg(
            F.min("day").alias("first_missing"),
            F.max("day").alias("last_missing"),
            F.count("*").alias("missing_days"),
        )
        .drop("run")
    )


def find_truncated_batches(
    files: DataFrame, lines: DataFrame, archive: DataFrame, holds: DataFrame
) -> DataFrame:
    """Find stored batches whose last line number is below the longest file's length for that date.

    This indicates an interrupted load, which leaves no gaps between line numbers.
    """
    pending_counts = (
        lines.groupBy("file_id")
        .agg(F.count("*").alias("length"))
        .join(files, "file_id")
    )
    archived_counts = archive.groupBy("file_name").agg(F.max("line_id").alias("length"))
    max_line_counts = (
        filter_activity_files(
            archived_counts.unionByName(pending_counts.select("file_name", "length"))
        )
        .groupBy(batch_date("file_name").alias("date_inserted"))
        .agg(F.max("length").alias("file_lines"))
    )
    return (
        holds.groupBy("date_inserted")
        .agg(
            F.count("*").alias("stored_rows"),
            F.max("line_id").alias("last_stored_line"),
        )
        .join(max_line_counts, "date_inserted")
        .filter(F.col("file_lines") > F.col("last_stored_line"))
    )


def count_extract_outcomes(
    live_holds: DataFrame, catalog: DataFrame, run_day: int
) -> DataFrame:
    """Count the daily extract's expected, dropped, rejected and loadable lines per branch.

    The extract drops holds whose copy is not in the catalogue. It writes null integers as empty
    fields, which causes the load to reject those lines.
    """
    has_null_integer = any_of(
        F.col(field.name).isNull() for field in PAYLOAD if field.dataType == INTEGER
    )
    is_catalogued = F.col("catalogued")
    return (
        select_holds_to_extract(live_holds, run_day)
        .groupBy("pickup_library", "item_id", has_null_integer.alias("blank"))
        .count()
        .transform(mark_catalogued, catalog)
        .groupBy("pickup_library")
        .agg(
            F.sum("count").alias("due_lines"),
            sum_where(~is_catalogued).alias("dropped_lines"),
            sum_where(is_catalogued & F.col("blank")).alias("rejected_lines"),
            sum_where(is_catalogued & ~F.col("blank")).alias("loadable_lines"),
        )
    )


def _batches_with_possible_conflicts(files: DataFrame, holds: DataFrame) -> set[int]:
    """Return batches that may have duplicate keys: those already stored or with multiple files."""
    file_counts = count_files_per_batch(filter_activity_files(files))
    stored_batches = collect_batch_dates(filter_batches(holds, file_counts))
    return {
        batch
        for batch, count in file_counts.items()
        if count > 1 or batch in stored_batches
    }


def _is_file_in_batches(batches: set[int]) -> Column:
    return batch_date("file_name").isin(sorted(batches))


def _parse_loadable_rows(lines: DataFrame, full_codes: bool) -> DataFrame:
    return apply_code_widths(parse_activity(lines), full_codes).drop("line_text")
