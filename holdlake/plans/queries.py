"""Expose the jobs as predefined queries over a data directory.

Jobs that modify a store run against a temporary store in the scratch directory, and the query
returns the result. This provides a dry run of a purge, repair or restore.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake import defaults
from holdlake.functions.days import DayRange, format_day
from holdlake.functions.text import join_fields, nth_field
from holdlake.lake import Lake
from holdlake.operators.filters import split_at_milestone
from holdlake.plans import (
    archive,
    extract,
    layout,
    load,
    migration,
    purge,
    reports,
    requests,
)
from holdlake.plans.summary import MonthlySummary
from holdlake.schema import HOLD_COLUMNS, KEY_COLUMNS
from holdlake.scratch import new_scratch_path
from holdlake.sources.delimited import export_delimited, scan_backups, scan_dump
from holdlake.sources.landing import Landing, scan_activity_files
from holdlake.sources.store import HoldStore
from holdlake.sources.tables import Tables


def holds_report(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Return closed hold counts by branch, reason and item type, as written to the CSV report."""
    holds_df = Tables(spark, data_dir).holds
    return reports.publish_holds_report(
        holds_df, period, new_scratch_path(spark, "reports")
    ).rows


def holds_report_subtotals(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Return the holds report with subtotals and a grand total."""
    return reports.count_holds_with_subtotals(Tables(spark, data_dir).holds, period)


def checkouts_report(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Return checkout counts by branch and item type, as written to the CSV report."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    return reports.publish_checkouts_report(
        tables.checkouts, tables.catalog, period, output_dir
    ).rows


def checkouts_report_whole_days(
    spark: SparkSession, data_dir: str, period: DayRange = defaults.REPORT_PERIOD
) -> DataFrame:
    """Count checkouts by branch and item type through the full end date, and how many that adds."""
    tables = Tables(spark, data_dir)
    return reports.count_checkouts_past_cutoff(tables.checkouts, tables.catalog, period)


def run_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows for every staff request with a valid date range."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "reports")
    return requests.answer_report_requests(
        tables.job_requests, tables.holds, tables.checkouts, tables.catalog, output_dir
    ).rows


def purge_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each requested purge would run and how much it would delete."""
    tables = Tables(spark, data_dir)
    return requests.preview_purges(tables.job_requests, tables.holds)


def dashed_date_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored hold's four dates, formatted with dashes for readability."""
    return Tables(spark, data_dir).holds.select(
        *KEY_COLUMNS,
        format_day("date_inactive").alias("closed_on"),
        format_day("date_hold_placed").alias("placed_on"),
        format_day("date_notified").alias("notified_on"),
        format_day("date_available").alias("available_on"),
    )


def hold_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matches for one example of each kind of filter that staff run on the store."""
    branch = F.col("pickup_library")
    in_first_quarter = DayRange(20180101, 20180331).has_day("date_inactive")
    filters = {
        "branch": branch == "LBCENT",
        "reason": F.col("inactive_reason") == "EXPIRED",
        "item_type": F.col("item_type") == "CONSOLE_GAME",
        "hold_type": F.col("hold_type") == "C",
        "closed": DayRange(20180601, 20180607).has_day("date_inactive"),
        "available": F.col("date_available") == 20180615,
        "branch_closed": (branch == "LBALDR") & in_first_quarter,
        "key": (F.col("date_inserted") == 20180604) & (F.col("line_id") == 7),
    }
    return layout.count_filter_matches(Tables(spark, data_dir).holds, filters)


def create_hold_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report a store's size after each step: create, append, repeat create and explicit replace."""
    store = HoldStore(spark, new_scratch_path(spark, "store"))

    def get_store_stats(stage: str) -> DataFrame:
        store_df = store.read()
        return store_df.agg(
            F.lit(stage).alias("stage"),
            F.count("*").alias("row_count"),
            F.countDistinct("date_inserted").alias("batch_count"),
            F.lit(",".join(store_df.columns)).alias("column_list"),
        )

    store.create()
    stage_stats = [get_store_stats("created")]
    store.append(Tables(spark, data_dir).holds)
    stage_stats.append(get_store_stats("filled"))
    store.create()
    stage_stats.append(get_store_stats("kept"))
    store.create(replace=True)
    stage_stats.append(get_store_stats("replaced"))
    return reduce(DataFrame.unionByName, stage_stats)


def cluster_hold_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of a compacted, sorted copy of the store."""
    lake = Lake.trial(spark, Tables(spark, data_dir).holds_path)
    clustered_store = HoldStore(spark, new_scratch_path(spark, "store"))
    layout.cluster_table(lake.store, clustered_store)
    return clustered_store.read()


def export_history_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all holds to a pipe-delimited dump and return its lines with their keys."""
    output_dir = new_scratch_path(spark, "dump")
    export_delimited(Tables(spark, data_dir).holds, output_dir)
    return _with_key_columns(scan_dump(spark, output_dir))


def purge_old_batches(
    spark: SparkSession, data_dir: str, cutoff: str | int = "2016-01-01"
) -> DataFrame:
    """Run a purge and return each hold as a text line with its location (backup or store)."""
    lake = Lake.trial(spark)
    lake.store.append(Tables(spark, data_dir).holds)
    purge.purge(lake, cutoff, confirmed=True)
    backup_df = _with_key_columns(scan_backups(spark, lake.backups)).withColumn(
        "kept_in", F.lit("backup")
    )
    retained_df = lake.store.read().select(
        *KEY_COLUMNS,
        F.lit("store").alias("kept_in"),
        join_fields(HOLD_COLUMNS).alias("line_text"),
    )
    return retained_df.unionByName(backup_df)


def restore_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store from the raw archive alone and return its rows."""
    store = HoldStore(spark, new_scratch_path(spark, "store"))
    archive.rebuild_store(store, Tables(spark, data_dir).archive_lines)
    return store.read()


def unpack_archived_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the activity files from the archive and return their lines."""
    target = Landing(spark, new_scratch_path(spark, "unpacked"))
    archive.unpack_archive(Tables(spark, data_dir).archive_lines, target)
    return scan_activity_files(spark, target.root).drop("file_id")


def repair_store_from_archive(
    spark: SparkSession,
    data_dir: str,
    purged_through: int = defaults.LAST_PURGE_MILESTONE,
) -> DataFrame:
    """Backfill missing rows from the archive and return them with their source file names."""
    tables = Tables(spark, data_dir)
    store = Lake.trial(spark, tables.holds_path).store
    return archive.repair_store(store, tables.archive_lines, purged_through)


def recover_full_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a copy of the store with truncated codes restored from the raw files."""
    tables = Tables(spark, data_dir)
    target = HoldStore(spark, new_scratch_path(spark, "store"))
    return migration.migrate_to_full_codes(
        tables.holds,
        tables.archive_lines,
        tables.activity_files,
        tables.activity_lines,
        target,
    )


def merge_monthly_summary(
    spark: SparkSession,
    data_dir: str,
    built_through: int = 20180615,
    purge_cutoff: int = defaults.NEXT_PURGE_MILESTONE,
) -> DataFrame:
    """Return the monthly summary after an increment and a purge, each repeated to mimic a retry."""
    holds_df = Tables(spark, data_dir).holds
    initial_df, incremental_df = split_at_milestone(holds_df, built_through)
    purged_df, _ = split_at_milestone(holds_df, purge_cutoff)
    summary = MonthlySummary(spark, new_scratch_path(spark, "summary"))
    summary.merge(initial_df, f"through_{built_through}")
    for _ in range(2):
        summary.merge(incremental_df, f"after_{built_through}")
    for _ in range(2):
        summary.subtract(purged_df, f"purge_{purge_cutoff}")
    return summary.read()


def extract_daily_activity(
    spark: SparkSession, data_dir: str, run_day: int = defaults.RUN_DAY
) -> DataFrame:
    """Extract the activity file for ``run_day`` from the live system and return its lines."""
    tables = Tables(spark, data_dir)
    output_dir = new_scratch_path(spark, "extracts")
    path = extract.write_extract(tables.live_holds, tables.catalog, run_day, output_dir)
    file_name = F.lit(path.rpartition("/")[2]).alias("file_name")
    return scan_dump(spark, path).select(file_name, "line_text")


def extract_load_report(
    spark: SparkSession,
    data_dir: str,
    run_day: int = defaults.RUN_DAY,
    period: DayRange = defaults.CURRENT_PERIOD,
) -> DataFrame:
    """Load the daily extract into an empty store and return its holds report."""
    tables = Tables(spark, data_dir)
    lake = Lake.trial(spark)
    extract.write_extract(tables.live_holds, tables.catalog, run_day, lake.landing.root)
    load.load_activity(lake)
    return reports.publish_holds_report(
        lake.store.read(), period, lake.reports
    ).rows.drop("row_no")


def _with_key_columns(dump_df: DataFrame) -> DataFrame:
    return dump_df.select(
        nth_field("line_text", -2).try_cast("long").alias("date_inserted"),
        nth_field("line_text", -1).try_cast("long").alias("line_id"),
        "line_text",
    )
