"""Archive the raw lines of every delivered file, and rebuild or repair the store from them."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.functions.days import utc_literal
from holdlake.functions.text import batch_date, is_activity_file
from holdlake.lake import Lake
from holdlake.operators.keys import count_files_per_batch, get_rows_to_insert
from holdlake.operators.parsing import apply_code_widths, parse_activity
from holdlake.plans.load import insert_or_ignore
from holdlake.schema import HOLD_COLUMNS, INTEGER, TEXT, struct_of
from holdlake.session import get_shuffle_partitions
from holdlake.sources.frames import create_local_df
from holdlake.sources.landing import Delivery, Landing
from holdlake.sources.store import HoldStore

log = logging.getLogger(__name__)

# Deduplicating in this order makes a replay keep the line that was originally loaded first.
ARCHIVE_ORDER = ("archived_at", "file_name", "modified_at")
# A file version missing more lines than this is assumed to have corrupt line numbers.
MAX_MISSING_LINES = 100_000_000

_BLANKS_PER_BLOCK = 100_000


def archive_lines(
    lake: Lake, deliveries: Sequence[Delivery], lines_df: DataFrame, run_time: datetime
) -> int:
    """Archive the numbered lines of new file versions and return the number of lines added."""
    unarchived = lake.landing.unlisted(deliveries, lake.archive.versions())
    # Deduplicate versions that were delivered more than once, keeping the first path.
    new_file_ids = {
        delivery.version: delivery.file_id for delivery in reversed(unarchived)
    }
    if not new_file_ids:
        return 0
    new_lines_df = lines_df.filter(F.col("file_id").isin(list(new_file_ids.values())))
    line_count = lake.archive.append(
        new_lines_df.withColumn("archived_at", utc_literal(run_time))
    )
    log.info("archived %d lines of %d files", line_count, len(new_file_ids))
    return line_count


def archive_raw(
    lake: Lake, run_time: datetime, deliveries: Sequence[Delivery] | None = None
) -> int:
    """Archive the given landing files (all by default), leaving the files in place."""
    to_archive = lake.landing.deliveries() if deliveries is None else deliveries
    return archive_lines(lake, to_archive, lake.landing.read(to_archive), run_time)


def unpack_archive(
    archive_df: DataFrame, target: Landing
) -> tuple[list[Delivery], list[Delivery]]:
    """Reconstruct the original files from the archive so staff can inspect, fix or share them.

    Filter ``archive_df`` by name or time to export a subset. Versions already in ``target`` are
    skipped. Missing lines are written as blanks to preserve the other lines' numbers and keys.
    Returns the versions written and the versions rejected for invalid line numbers.
    """
    existing_versions = {delivery.version for delivery in target.deliveries(prefix="")}
    version_dir = F.date_format("modified_at", "yyyyMMdd'T'HHmmss.SSSSSS")
    lines_df = archive_df.filter(is_activity_file("file_name")).withColumn(
        "file_id", F.concat_ws("/", version_dir, "file_name")
    )
    stats_df = lines_df.groupBy(*Delivery._fields).agg(
        F.min("line_id"), F.max("line_id"), F.count("*")
    )
    written, rejected, files_with_gaps = [], [], []
    for *fields, min_line_id, max_line_id, line_count in stats_df.collect():
        delivery = Delivery(*fields)
        if min_line_id < 1 or max_line_id - line_count > MAX_MISSING_LINES:
            rejected.append(delivery)
        elif delivery.version not in existing_versions:
            written.append(delivery)
            files_with_gaps += (
                [(delivery.file_id, max_line_id)] if max_line_id > line_count else []
            )
    target.write(
        _fill_missing_lines(lines_df, files_with_gaps),
        {delivery.file_id: delivery for delivery in written},
    )
    return written, rejected


def parse_archived_rows(archive_df: DataFrame, full_codes: bool = False) -> DataFrame:
    """Parse the valid lines of every archived version into the rows a load would store."""
    parsed_df = parse_activity(archive_df.filter(is_activity_file("file_name")))
    return apply_code_widths(parsed_df, full_codes).select(
        *HOLD_COLUMNS, *ARCHIVE_ORDER
    )


def get_archived_batch_dates(archive_df: DataFrame) -> set[int]:
    """Return the batch dates parsed from the archived file names."""
    return set(count_files_per_batch(archive_df.select("file_name").distinct()))


def rebuild_store(store: HoldStore, archive_df: DataFrame) -> None:
    """Recreate a lost store by replaying the full archive. Idempotent and safe to restart."""
    store.create()
    parsed_df = parse_archived_rows(archive_df, store.full_codes)
    store.append(get_rows_to_insert(parsed_df, store.read(), ARCHIVE_ORDER))


def repair_store(
    store: HoldStore, archive_df: DataFrame, purged_through: int
) -> DataFrame:
    """Backfill missing rows from the archive, excluding purged batches.

    Returns the inserted rows with their source ``file_name``.
    """
    retained_df = archive_df.filter(batch_date("file_name") > purged_through)
    parsed_df = parse_archived_rows(retained_df, store.full_codes).withColumn(
        "origin", F.col("file_name")
    )
    batches = {
        batch
        for batch in get_archived_batch_dates(archive_df)
        if batch > purged_through
    }
    inserted_df = insert_or_ignore(store, parsed_df, ARCHIVE_ORDER, batches)
    return inserted_df.withColumnRenamed("origin", "file_name")


def _fill_missing_lines(
    lines_df: DataFrame, max_line_ids: Sequence[tuple[str, int]]
) -> DataFrame:
    """Fill line number gaps with blank lines, up to each listed file's maximum line number."""
    if not max_line_ids:
        return lines_df
    spark = lines_df.sparkSession
    block_start = F.col("start")
    block_line_ids = F.sequence(
        block_start, F.least(block_start + _BLANKS_PER_BLOCK - 1, "last")
    )
    blanks_df = (
        create_local_df(spark, max_line_ids, struct_of(file_id=TEXT, last=INTEGER))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(1), "last", F.lit(_BLANKS_PER_BLOCK)))
        )
        .repartition(get_shuffle_partitions(spark))
        .select(
            "file_id",
            F.explode(block_line_ids).alias("line_id"),
            F.lit("").alias("line_text"),
        )
        .join(lines_df, ["file_id", "line_id"], "anti")
    )
    return lines_df.select(*blanks_df.columns).union(blanks_df)
