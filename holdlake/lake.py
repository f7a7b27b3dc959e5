"""Data lake layout for one library system's hold history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake import schema
from holdlake.errors import InvalidArgumentError
from holdlake.scratch import new_scratch_path
from holdlake.sources.archive import RawArchive
from holdlake.sources.filesystem import FileSystem
from holdlake.sources.landing import Delivery, Landing
from holdlake.sources.store import FULL_CODES_MARKER, HoldStore
from holdlake.sources.versioned import LogTable, SnapshotTable


class Lake:
    """The hold store and its supporting tables under ``root``. The constructor writes nothing.

    Attributes:
        landing: landing zone for delivered activity files.
        store: table of closed holds.
        archive: raw lines of every file version, from which the store can be rebuilt.
        quarantine: rejected activity lines, with their source location and rejection reason.
        load_log: one row per delivery that the nightly cycle processed or could not read.
        backup_rejects: lines that the latest backup restore could not parse.
        backups, reports: text output directories.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.landing = Landing(spark, f"{root}/landing")
        self.store = HoldStore(spark, f"{root}/hold_store")
        self.archive = RawArchive(spark, f"{root}/archive")
        self.quarantine = LogTable(
            spark,
            f"{root}/quarantine",
            schema.QUARANTINED_LINES,
            keys=("file_id", "modified_at", "line_id"),
        )
        self.load_log = LogTable(spark, f"{root}/load_log", schema.LOAD_LOG)
        self.backup_rejects = SnapshotTable(
            spark, f"{root}/backup_rejects", schema.REJECTED_BACKUP_LINES
        )
        self.backups = f"{root}/backups"
        self.reports = f"{root}/reports"

    @classmethod
    def trial(cls, spark: SparkSession, history_path: str | None = None) -> Lake:
        """Create a lake in the scratch directory for a trial run of a job.

        Its store is empty, or a shallow clone of the store or Parquet table at ``history_path``.
        """
        lake = cls(spark, new_scratch_path(spark, "lake"))
        if history_path is None:
            lake.store.create()
        else:
            lake.store.create_as_clone(history_path)
        return lake

    def create_store(self, *, replace: bool = False) -> bool:
        """Call ``HoldStore.create``, restoring the code width setting if the store was lost."""
        if FileSystem(self.spark, self.root).exists(f"{self.root}/{FULL_CODES_MARKER}"):
            self.store.keep_full_codes()
        return self.store.create(replace=replace)

    def keep_full_codes(self) -> None:
        """Disable code truncation for all subsequent jobs.

        Raises ``InvalidArgumentError`` if files were already loaded with truncated codes, since
        a rebuild from the archive would no longer reproduce the store.
        """
        self.store.require()
        if not self.store.full_codes and self.store.batches() and self.archive.exists():
            raise InvalidArgumentError(
                f"{self.root} has clipped codes; use recover-codes"
            )
        fs = FileSystem(self.spark, self.root)
        marker = f"{self.root}/{FULL_CODES_MARKER}"
        if not fs.exists(marker):
            fs.touch(marker)
        self.store.keep_full_codes()

    def handled(self) -> DataFrame:
        """Return the load log rows for deliveries that were loaded and archived."""
        return self.load_log.read().filter(~was_unreadable())

    def unhandled(self, deliveries: Sequence[Delivery]) -> list[Delivery]:
        """Return the deliveries whose file version has not been processed yet."""
        return self.landing.unlisted(deliveries, self.handled()) if deliveries else []

    def waiting_deliveries(self) -> list[Delivery]:
        """Return the unprocessed activity files in the landing zone."""
        return self.unhandled(self.landing.deliveries())


def was_unreadable() -> Column:
    """Match load summary or load log rows for files that failed before any line was read."""
    return (F.col("load_status") == "failed") & (F.col("line_count") == 0)
