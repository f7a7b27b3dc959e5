"""Standalone queries for each step of the load, report, extract and purge jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.defaults import NEXT_PURGE_MILESTONE, REPORT_PERIOD, RUN_DAY
from holdlake.functions.days import DayRange
from holdlake.functions.logic import any_of
from holdlake.functions.text import batch_date
from holdlake.operators import filters, joins, keys, parsing
from holdlake.plans.extract import RETENTION_DAYS
from holdlake.plans.load import NAME_ORDER
from holdlake.plans.purge import count_purgeable
from holdlake.plans.reports import publish_holds_report
from holdlake.schema import CODE_WIDTHS, KEY_COLUMNS, REQUIRED_COLUMNS
from holdlake.scratch import new_scratch_path
from holdlake.sources.captured import filter_activity_files, number_activity_lines
from holdlake.sources.delimited import scan_dump
from holdlake.sources.tables import Tables


def stored_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hold history as every job reads it: twelve columns in schema order."""
    return Tables(spark, data_dir).holds


def waiting_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 1: assign a line ID to each line of the pending files."""
    tables = Tables(spark, data_dir)
    lines_df = number_activity_lines(tables.activity_files, tables.activity_lines)
    return lines_df.select(
        "file_id", "file_name", "modified_at", "line_id", "line_text"
    )


def waiting_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 2: count files and lines per batch date (null for undated file names)."""
    tables = Tables(spark, data_dir)
    line_count = F.coalesce(F.sum("count"), F.lit(0))
    return (
        filter_activity_files(tables.activity_files)
        .join(tables.activity_lines.groupBy("file_id").count(), "file_id", "left")
        .groupBy(batch_date("file_name").alias("date_inserted"))
        .agg(F.count("*").alias("file_count"), line_count.alias("line_count"))
    )


def line_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 3: explode each line into one row per field, numbered from 1."""
    fields = F.posexplode("fields").alias("field_no", "field_text")
    split_df = parsing.split_fields(waiting_lines(spark, data_dir))
    return split_df.select("file_id", "line_id", fields).withColumn(
        "field_no", F.col("field_no") + 1
    )


def line_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 4: return each line's field count and whether it passes validation."""
    return parsing.split_fields(waiting_lines(spark, data_dir)).select(
        "file_id",
        "line_id",
        F.size("fields").alias("field_count"),
        parsing.has_valid_field_count(F.col("fields")).alias("passes"),
    )


def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 5: return the rows that violate the store's NOT NULL constraints."""
    lines_df = waiting_lines(spark, data_dir).withColumn(
        "date_inserted", batch_date("file_name")
    )
    _, incomplete_df = keys.enforce_not_null(
        parsing.cast_fields(parsing.split_fields(lines_df))
    )
    return incomplete_df.select("file_id", *REQUIRED_COLUMNS)


def clipped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 6: return the valid lines with overlong codes, truncated as they are stored."""
    too_long = any_of(F.length(name) > width for name, width in CODE_WIDTHS.items())
    truncated_df = parsing.truncate_codes(
        _parse_valid_lines(spark, data_dir).filter(too_long)
    )
    return truncated_df.select("file_id", "line_id", *CODE_WIDTHS)


def key_suppliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 7: deduplicate by key and return the source file of each retained row."""
    deduplicated_df = keys.deduplicate_by_key(
        _parse_valid_lines(spark, data_dir), NAME_ORDER
    )
    return deduplicated_df.select(*KEY_COLUMNS, "file_id")


def lines_with_free_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load step 8: return the valid lines whose keys are not yet in the store."""
    tables = Tables(spark, data_dir)
    stored_df = keys.filter_batches(
        tables.holds, keys.count_files_per_batch(tables.activity_files)
    )
    return keys.filter_new_keys(
        _parse_valid_lines(spark, data_dir).select(*KEY_COLUMNS, "file_id"), stored_df
    )


def reported_holds(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return the individual holds aggregated by the holds report."""
    return filters.filter_day_range(
        Tables(spark, data_dir).holds, "date_inactive", period
    )


def holds_report_lines(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return the lines of the holds report CSV, including the header."""
    holds_df = Tables(spark, data_dir).holds
    output_dir = new_scratch_path(spark, "reports")
    return scan_dump(spark, publish_holds_report(holds_df, period, output_dir).path)


def reported_checkouts(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return the individual checkouts within the checkouts report's time range."""
    return filters.filter_timestamp_range(
        Tables(spark, data_dir).checkouts, "checkout_time", period
    )


def reported_copies(
    spark: SparkSession, data_dir: str, period: DayRange = REPORT_PERIOD
) -> DataFrame:
    """Return the checkouts report's counts broken down by copy and branch."""
    checkouts_df = reported_checkouts(spark, data_dir, period)
    return joins.join_checkout_items(
        checkouts_df, Tables(spark, data_dir).catalog, ["branch_code"]
    )


def filled_live_holds(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Return the extract's first selection: live holds filled before the run day."""
    return Tables(spark, data_dir).live_holds.filter(filters.is_filled_before(run_day))


def aged_live_holds(
    spark: SparkSession, data_dir: str, run_day: int = RUN_DAY
) -> DataFrame:
    """Return the extract's second selection: live holds inactive beyond the retention period."""
    is_past_retention = filters.is_inactive_older_than(run_day, RETENTION_DAYS)
    return Tables(spark, data_dir).live_holds.filter(is_past_retention)


def typed_live_holds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the live holds that the extract matches to the catalog, with their item type."""
    tables = Tables(spark, data_dir)
    return joins.attach_item_type(tables.live_holds, tables.catalog)


def expiring_holds(
    spark: SparkSession, data_dir: str, milestone: int = NEXT_PURGE_MILESTONE
) -> DataFrame:
    """Return the individual holds that a purge would move to its backup."""
    expired_df, _ = filters.split_at_milestone(Tables(spark, data_dir).holds, milestone)
    return expired_df


def purge_size(
    spark: SparkSession, data_dir: str, milestone: int = NEXT_PURGE_MILESTONE
) -> DataFrame:
    """Return the expected count that a purge uses to verify its backup."""
    return count_purgeable(Tables(spark, data_dir).holds, milestone)


def _parse_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsing.parse_activity(waiting_lines(spark, data_dir))
