"""Nightly ingestion pipeline: fetch, load and archive files, then mark them as processed."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.functions.days import utc_literal
from holdlake.functions.text import ACTIVITY_PREFIX
from holdlake.lake import Lake, was_unreadable
from holdlake.plans.archive import archive_lines
from holdlake.plans.load import NAME_ORDER, LoadResult, load_lines
from holdlake.sources.landing import Delivery, IngestBatch, Landing

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleResult:
    """Result of a single ingestion run."""

    load: LoadResult
    archived_lines: int

    @property
    def status(self) -> str:
        failed_count = self.load.failed_files
        return (
            f"failed: {failed_count} of {self.load.files} files"
            if failed_count
            else "ok"
        )


def run_nightly(lake: Lake, source_dir: str, run_time: datetime) -> CycleResult:
    """Fetch new files from ``source_dir``, load and archive them, and mark them as processed.

    A file counts as processed once it has a load log entry. The log is written last, so the next
    run completes an interrupted one. Files are never deleted. A failed file stays in the landing
    directory; fixing it updates its modification time, and the next run loads the new version.
    Unreadable files, at the source or in the landing directory, also fail and are retried.
    """
    lake.store.require()
    _, unreadable = fetch_files(lake, Landing(lake.spark, source_dir))
    ingest_batch = lake.landing.take(lake.waiting_deliveries())
    failed_fetches = [
        file for file in unreadable if file.file_name.startswith(ACTIVITY_PREFIX)
    ]
    return ingest_deliveries(
        lake,
        ingest_batch._replace(unreadable=[*ingest_batch.unreadable, *failed_fetches]),
        run_time,
    )


def ingest_deliveries(
    lake: Lake,
    ingest_batch: IngestBatch,
    run_time: datetime,
    order_by: Sequence[str] = NAME_ORDER,
) -> CycleResult:
    """Load and archive landed files, marking them as processed only after both steps finish."""
    load_result = load_lines(lake, ingest_batch, order_by)
    result = CycleResult(
        load_result,
        archive_lines(lake, ingest_batch.deliveries, ingest_batch.lines, run_time),
    )
    if load_result.files:
        join_key = F.struct(
            "file_id", "modified_at", was_unreadable().alias("unreadable")
        )
        logged_df = lake.load_log.read().select(join_key.alias("logged"))
        unlogged_df = load_result.summary.join(
            logged_df, join_key == F.col("logged"), "anti"
        )
        lake.load_log.append(
            unlogged_df.withColumn("handled_at", utc_literal(run_time)).coalesce(1)
        )
    log.info("load cycle %s", result.status)
    return result


def fetch_files(lake: Lake, source: Landing) -> tuple[list[Delivery], list[Delivery]]:
    """Copy unprocessed ``.lst`` files that are not yet in the landing directory.

    The copy runs on the executors. Each version goes in a subdirectory named after its
    modification time, so a newer version never overwrites a pending one. Returns the copied files
    and the unreadable files.
    """
    if not source.exists():
        raise InvalidArgumentError(f"the source folder {source.root} does not exist")
    landed_ids = {delivery.file_id for delivery in lake.landing.deliveries(prefix="")}
    copies, unreadable = {}, []
    for source_file in lake.unhandled(source.deliveries(prefix="")):
        separator = "-" if "/" in source_file.file_id else "/"
        target_id = f"{source_file.modified_at:%Y%m%dT%H%M%S.%f}{separator}{source_file.file_id}"
        if target_id in landed_ids:
            continue
        if source.can_read(source_file):
            copies[source_file] = source_file._replace(file_id=target_id)
        else:
            unreadable.append(source_file)
    lake.landing.copy(source, copies)
    log.info(
        "fetched %d files from %s; %d unreadable",
        len(copies),
        source.root,
        len(unreadable),
    )
    return list(copies.values()), unreadable


def find_files_to_repair(lake: Lake) -> DataFrame:
    """Return logged files whose latest version has rejected lines or has never been readable."""
    window = Window.partitionBy("file_name").orderBy(
        F.desc("modified_at"), was_unreadable()
    )
    ranked_df = lake.load_log.read().withColumn("_age", F.rank().over(window))
    return ranked_df.filter(
        (F.col("_age") == 1) & (F.col("load_status") == "failed")
    ).drop("_age")


def list_cleared_files(lake: Lake) -> list[str]:
    """List landing files that are no longer needed: loaded, archived and not awaiting repair."""
    landed_files = lake.landing.deliveries()
    pending_ids = {
        file.file_id
        for file in [
            *lake.unhandled(landed_files),
            *find_files_to_repair(lake).collect(),
        ]
    }
    return [
        f"{lake.landing.root}/{file.file_id}"
        for file in landed_files
        if file.file_id not in pending_ids
    ]
