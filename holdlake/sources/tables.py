"""Read the input tables in a data directory using their declared schemas."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdlake import schema
from holdlake.errors import MissingTableError
from holdlake.lake import Lake
from holdlake.sources.delimited import scan_backups
from holdlake.sources.filesystem import FileSystem
from holdlake.sources.frames import read_parquet_paths
from holdlake.sources.landing import Delivery


def scan_table(spark: SparkSession, path: str, table_schema: StructType) -> DataFrame:
    """Read a Parquet table in schema column order, without running a schema inference job."""
    if not FileSystem(spark, path).exists(path):
        raise MissingTableError(f"there is no table at {path}")
    return read_parquet_paths(spark, [path], table_schema).select(*table_schema.names)


class Tables:
    """A directory with one ``<name>.parquet`` file or dataset per table.

    If the directory is a lake, the holds, pending deliveries, archive and backups are read from
    the lake, so every query runs the same way on a lake as on exported tables.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    @property
    def holds(self) -> DataFrame:
        """Closed holds."""
        return (
            self._lake.store.read()
            if self._lake
            else self._scan("hold_history", schema.HOLDS)
        )

    @property
    def full_codes(self) -> bool:
        """Whether ``holds`` contains full-length codes."""
        return bool(self._lake) and self._lake.store.full_codes

    @property
    def holds_path(self) -> str:
        """The storage path of ``holds``."""
        return self._lake.store.path if self._lake else self._path("hold_history")

    @property
    def activity_files(self) -> DataFrame:
        """Deliveries pending ingestion, one row per file version."""
        if not self._lake:
            return self._scan("activity_files", schema.ACTIVITY_FILES)
        files = self._lake.landing.describe(self._waiting)
        return files.withColumn("file_id", F.xxhash64("file_id"))

    @property
    def activity_lines(self) -> DataFrame:
        """Lines of the pending deliveries; ``line_pos`` gives their order within a file."""
        if not self._lake:
            return self._scan("activity_lines", schema.ACTIVITY_LINES)
        return self._lake.landing.read(self._waiting).select(
            F.xxhash64("file_id").alias("file_id"),
            F.col("line_id").alias("line_pos"),
            "line_text",
        )

    @property
    def archive_lines(self) -> DataFrame:
        """Raw lines of previously processed files."""
        if not self._lake:
            return self._scan("archive_lines", schema.ARCHIVE_LINES)
        return self._lake.archive.read()

    @property
    def backup_lines(self) -> DataFrame:
        """Lines of the text backups written by previous purges."""
        if not self._lake:
            return self._scan("backup_lines", schema.BACKUP_LINES)
        return scan_backups(self.spark, self._lake.backups)

    @property
    def live_holds(self) -> DataFrame:
        """Open and recently closed holds in the live system."""
        return self._scan("live_holds", schema.LIVE_HOLDS)

    @property
    def checkouts(self) -> DataFrame:
        """One row per checkout."""
        return self._scan("checkouts", schema.CHECKOUTS)

    @property
    def catalog(self) -> DataFrame:
        """One row per copy, with its item type."""
        return self._scan("catalog_copies", schema.CATALOG_COPIES)

    @property
    def copy_locations(self) -> DataFrame:
        """The current branch of each copy; null if the copy is in transit or lost."""
        return self._scan("copy_locations", schema.COPY_LOCATIONS)

    @property
    def item_types(self) -> DataFrame:
        """The audience and language group of each item type."""
        return self._scan("item_types", schema.ITEM_TYPES)

    @property
    def job_requests(self) -> DataFrame:
        """Arguments entered by staff for reports and purges."""
        return self._scan("job_requests", schema.JOB_REQUESTS)

    @cached_property
    def _lake(self) -> Lake | None:
        lake = Lake(self.spark, self.folder)
        return lake if lake.store.exists() else None

    @cached_property
    def _waiting(self) -> list[Delivery]:
        return self._lake.waiting_deliveries()

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _scan(self, name: str, table_schema: StructType) -> DataFrame:
        return scan_table(self.spark, self._path(name), table_schema)
