"""CLI command handlers. A handler returns 1 if manual intervention is required."""

import inspect
from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdlake import schema
from holdlake.analytics.periods import answer_analysis_requests
from holdlake.errors import InvalidArgumentError, MissingTableError
from holdlake.functions.days import utc_now
from holdlake.lake import Lake
from holdlake.plans import (
    archive,
    extract,
    layout,
    load,
    nightly,
    purge,
    reports,
    requests,
)
from holdlake.plans.migration import migrate_to_full_codes
from holdlake.registry import option_name, discover_queries
from holdlake.sources.delimited import export_delimited
from holdlake.sources.landing import Landing
from holdlake.sources.store import HoldStore
from holdlake.sources.tables import Tables, scan_table
from holdlake.sources.views import run_sql
from holdlake.streaming import monitors
from holdlake.streaming.ingest import ingest_new_files
from holdlake.streaming.runner import read_parquet_stream

LIVE_TABLES = (
    "file-health",
    "holds-report",
    "weekly-checkouts",
    "hold-share",
    "item-last-seen",
)
# Maps each option of the query command to the parser for its value.
QUERY_OPTIONS = {
    "period": reports.parse_period,
    "run_day": purge.parse_milestone,
    "milestone": purge.parse_milestone,
    "purged_through": purge.parse_milestone,
    "built_through": purge.parse_milestone,
    "first_test_batch": purge.parse_milestone,
    "last_known_day": purge.parse_milestone,
    "first_year": int,
    "last_year": int,
}


def create(spark: SparkSession, args: Namespace) -> None:
    """Create the hold store."""
    created = Lake(spark, args.lake).create_store(replace=args.replace)
    _open_lake_for_load(spark, args)
    print(
        "created an empty store"
        if created
        else "kept the existing store; --replace empties it"
    )


def insert(spark: SparkSession, args: Namespace) -> None:
    """Insert a Parquet table of typed holds, such as history from another system."""
    holds = scan_table(spark, args.table, schema.HOLDS)
    _show_rows(
        load.insert_typed(Lake(spark, args.lake).store, holds).orderBy("date_inserted")
    )


def import_dump(spark: SparkSession, args: Namespace) -> int:
    """Import a pipe-delimited database dump with twelve fields per line."""
    lake = Lake(spark, args.lake)
    return _report_restored(lake, purge.import_dump(lake, args.dump))


def extract_day(spark: SparkSession, args: Namespace) -> None:
    """Extract a day's activity file from the live holds."""
    tables = Tables(spark, args.data)
    print(extract.write_extract(tables.live_holds, tables.catalog, args.day, args.out))


def fetch(spark: SparkSession, args: Namespace) -> int:
    """Copy new files from a source folder to the landing folder."""
    fetched, unreadable = nightly.fetch_files(
        Lake(spark, args.lake), Landing(spark, args.source)
    )
    print(f"fetched {len(fetched)} files")
    for delivery in unreadable:
        print(f"unreadable: {delivery.file_id}")
    return 1 if unreadable else 0


def load_landed(spark: SparkSession, args: Namespace) -> int:
    """Load and archive all files in the landing folder, including those already processed."""
    lake = _open_lake_for_load(spark, args)
    return _report_cycle(
        nightly.ingest_deliveries(
            lake, lake.landing.take(lake.landing.deliveries()), utc_now()
        )
    )


def run_nightly(spark: SparkSession, args: Namespace) -> int:
    """Fetch, load, archive and clear new files."""
    return _report_cycle(
        nightly.run_nightly(_open_lake_for_load(spark, args), args.source, utc_now())
    )


def watch(spark: SparkSession, args: Namespace) -> int:
    """Load and archive files as they land."""
    lake = _open_lake_for_load(spark, args)
    ingest_new_files(lake).start(args.every).awaitTermination()
    return 0 if nightly.find_files_to_repair(lake).isEmpty() else 1


def archive_landed(spark: SparkSession, args: Namespace) -> None:
    """Archive the landing folder without loading it."""
    print(f"archived {archive.archive_raw(Lake(spark, args.lake), utc_now())} lines")


def unpack(spark: SparkSession, args: Namespace) -> int:
    """Export the archived activity files as text."""
    archived = _read_archive(Lake(spark, args.lake))
    written, rejected = archive.unpack_archive(archived, Landing(spark, args.out))
    print(f"unpacked {len(written)} files")
    for delivery in rejected:
        print(f"impossible line numbers: {delivery.file_id}")
    return 1 if rejected else 0


def rebuild(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a lost store from the full archive, including purged batches."""
    lake = Lake(spark, args.lake)
    archived = _read_archive(lake)
    lake.create_store()
    archive.rebuild_store(lake.store, archived)
    print(f"the store holds {lake.store.read().count()} rows")


def repair(spark: SparkSession, args: Namespace) -> None:
    """Backfill missing rows from the archive for batches after the last purge cutoff."""
    lake = Lake(spark, args.lake)
    purged_through = purge.parse_milestone(args.milestone)
    print(
        f"added {archive.repair_store(lake.store, _read_archive(lake), purged_through).count()} rows"
    )


def purge_batches(spark: SparkSession, args: Namespace) -> None:
    """Back up and delete batches up to and including the cutoff date (milestone)."""
    purged = purge.purge(Lake(spark, args.lake), args.milestone, confirmed=args.yes)
    print(
        f"purged {purged} rows" if args.yes else "changed nothing; add --yes to purge"
    )


def undo_purges(spark: SparkSession, args: Namespace) -> int:
    """Restore purged rows from the lake's text backups."""
    lake = Lake(spark, args.lake)
    return _report_restored(lake, purge.restore_backups(lake))


def cluster(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted, sorted copy of the store. Pass the store's own path to replace it."""
    layout.cluster_table(Lake(spark, args.lake).store, HoldStore(spark, args.out))


def recover_codes(spark: SparkSession, args: Namespace) -> None:
    """Migrate to a new lake with full-length codes recovered from the raw files."""
    tables = Tables(spark, args.data)
    dest = Lake(spark, args.out)
    migrated = migrate_to_full_codes(
        tables.holds,
        tables.archive_lines,
        tables.activity_files,
        tables.activity_lines,
        dest.store,
    )
    dest.keep_full_codes()
    _show_rows(migrated.groupBy("code_source").count())


def dump(spark: SparkSession, args: Namespace) -> None:
    """Export the entire store to a new folder as pipe-delimited text."""
    export_delimited(Lake(spark, args.lake).store.read(), args.out)


def status(spark: SparkSession, args: Namespace) -> int:
    """Show the store's batches, paths that are safe to delete, and files that need repair."""
    lake = Lake(spark, args.lake)
    batches = lake.store.batches()
    print(
        f"{len(batches)} batches, {batches[0]} to {batches[-1]}"
        if batches
        else "no batches"
    )
    for folder in lake.store.obsolete_folders():
        print(f"obsolete: {folder}")
    for path in nightly.list_cleared_files(lake):
        print(f"cleared: {path}")
    files_to_repair = nightly.find_files_to_repair(lake).orderBy("file_id").collect()
    for row in files_to_repair:
        if row.rejected:
            print(f"to mend: {lake.landing.root}/{row.file_id} ({row.rejected} lines)")
        else:
            print(f"unreadable: {row.file_id}")
    return 1 if files_to_repair else 0


def holds_report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of closed holds by branch, reason and item type."""
    period = reports.parse_period(args.period)
    holds = Tables(spark, args.data).holds
    print(reports.publish_holds_report(holds, period, args.out).path)


def checkouts_report(spark: SparkSession, args: Namespace) -> None:
    """Write the CSV report of checkouts by branch and item type."""
    period = reports.parse_period(args.period)
    tables = Tables(spark, args.data)
    report = reports.publish_checkouts_report(
        tables.checkouts,
        tables.catalog,
        period,
        args.out,
        whole_end_day=args.whole_end_day,
    )
    print(report.path)


def answer_requests(spark: SparkSession, args: Namespace) -> int:
    """Write every report in the requests table and list the rejected requests."""
    tables = Tables(spark, args.data)
    handler = (
        answer_analysis_requests if args.analyses else requests.answer_report_requests
    )
    result = handler(
        tables.job_requests, tables.holds, tables.checkouts, tables.catalog, args.out
    )
    rejected_count = result.refused.count()
    print(f"{result.folder}\n{rejected_count} requests were refused")
    return 1 if rejected_count else 0


def follow(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a table from Parquet files that arrive in the feed folders."""
    tables, path = Tables(spark, args.data), args.out

    def read_feed(name: str, feed_schema: StructType) -> DataFrame:
        return read_parquet_stream(spark, f"{args.feeds}/{name}", feed_schema)

    holds = read_feed("holds", schema.HOLDS)
    checkouts = read_feed("checkouts", schema.CHECKOUTS)
    match args.live_table:
        case "file-health":
            lines = read_feed("lines", schema.ACTIVITY_LINES)
            job = monitors.file_health(lines, tables.activity_files, path)
        case "holds-report":
            period = reports.parse_period(args.period or "00000000,99999999")
            job = monitors.stream_holds_report(holds, period, path)
        case "weekly-checkouts":
            job = monitors.weekly_checkouts(checkouts, tables.catalog, path)
        case "hold-share":
            job = monitors.stream_monthly_hold_share(
                holds, checkouts, tables.catalog, path
            )
        case _:
            job = monitors.item_last_seen(checkouts, path)
    job.start(args.every).awaitTermination()
    _show_rows(job.read())
    for folder in job.table.obsolete_folders():
        print(f"obsolete: {folder}")


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query, and show the first rows or save the full result."""
    query_fn = discover_queries()[args.name]
    kwargs = {}
    for name, parse in QUERY_OPTIONS.items():
        if (raw_value := getattr(args, name)) is None:
            continue
        if name not in inspect.signature(query_fn).parameters:
            raise InvalidArgumentError(f"{args.name} takes no {option_name(name)}")
        kwargs[name] = parse(raw_value)
    _save_or_show(query_fn(spark, args.data, **kwargs), args.save)


def sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query on the tables, and show the first rows or save the full result."""
    _save_or_show(run_sql(spark, args.data, args.statement), args.save)


def _open_lake_for_load(spark: SparkSession, args: Namespace) -> Lake:
    lake = Lake(spark, args.lake)
    lake.store.require()
    if args.full_codes:
        lake.keep_full_codes()
    return lake


def _read_archive(lake: Lake) -> DataFrame:
    if not lake.archive.exists():
        raise MissingTableError(f"there is no archive in {lake.root}")
    return lake.archive.read()


def _report_cycle(cycle: nightly.CycleResult) -> int:
    print(
        f"{cycle.status}; {cycle.load.inserted} rows loaded, {cycle.archived_lines} lines archived"
    )
    return 1 if cycle.load.failed_files else 0


def _report_restored(lake: Lake, restored_df: DataFrame) -> int:
    unreadable_count = lake.backup_rejects.read().count()
    print(
        f"restored {restored_df.count()} rows; {unreadable_count} lines were unreadable"
    )
    return 1 if unreadable_count else 0


def _save_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        _show_rows(df)


def _show_rows(df: DataFrame) -> None:
    df.show(50, truncate=100)
