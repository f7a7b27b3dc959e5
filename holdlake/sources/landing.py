"""Landing directories for delivered text files.

A *delivery* is a ``.lst`` file at any depth under the root. A delivery too large for a single task
to write is a ``.lst`` directory with a ``_SUCCESS`` marker, whose part files are concatenated in
path order. Its modification time is the latest among its files, so modifying any part creates a
new version, just as it does for a single-file delivery.
"""

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdlake.functions.text import (
    ACTIVITY_PREFIX,
    ACTIVITY_SUFFIX,
    BYTE_ORDER_MARK,
    batch_date,
    escape_leading_bom,
)
from holdlake.operators.ordering import block_row_offset
from holdlake.operators.parsing import check_activity, line_reject_reason
from holdlake.operators.sizing import prepare_lookup
from holdlake.schema import DELIVERIES, INTEGER, TEXT, VERSION_COLUMNS, struct_of
from holdlake.scratch import materialize
from holdlake.session import at_most, get_shuffle_partitions
from holdlake.sources.editions import CommitLog, is_commit_name
from holdlake.sources.filesystem import FileSystem
from holdlake.sources.frames import create_empty_df, create_local_df, read_text_paths
from holdlake.sources.parts import (
    LINES_PER_PART,
    commit_parts,
    part_name_for_line,
    write_parts,
)

SUCCESS_MARKER = "_SUCCESS"

_EPOCH = datetime(1970, 1, 1)
_SCAN_SCHEMA = struct_of(path=TEXT, split_start=INTEGER, line_text=TEXT)
_BOM_LINES = "marked"


class Delivery(NamedTuple):
    """One version of a file. ``file_id`` is its root-relative path; ``modified_at`` is in UTC."""

    file_id: str
    file_name: str
    modified_at: datetime

    @property
    def version(self) -> tuple[str, datetime]:
        return self.file_name, self.modified_at


class IngestBatch(NamedTuple):
    """Deliveries that have been read for ingestion.

    ``lines`` includes line numbers and ``reject_reason``. Summing ``line_count`` over a file's
    ``splits`` gives its total line count. ``unreadable`` deliveries appear in neither DataFrame.
    """

    deliveries: Sequence[Delivery]
    unreadable: Sequence[Delivery]
    lines: DataFrame
    splits: DataFrame


class Landing:
    """Lists, reads and writes the deliveries under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._fs = FileSystem(spark, root)

    def exists(self) -> bool:
        return self._fs.exists(self.root)

    def deliveries(self, prefix: str = ACTIVITY_PREFIX) -> list[Delivery]:
        """List complete deliveries whose name starts with ``prefix``, including empty ones."""
        return [
            delivery
            for delivery in self._walk(self.root)
            if delivery.file_name.startswith(prefix)
        ]

    def describe(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Return the delivery metadata as a DataFrame."""
        return create_local_df(self.spark, deliveries, DELIVERIES)

    def unlisted(
        self, deliveries: Sequence[Delivery], versions: DataFrame
    ) -> list[Delivery]:
        """Return the deliveries whose version is not in ``versions``, using a Spark anti join."""
        if not deliveries:
            return []
        unmatched_df = self.describe(deliveries).join(
            versions, list(VERSION_COLUMNS), "anti"
        )
        return sorted(
            Delivery(*row) for row in unmatched_df.select(*Delivery._fields).collect()
        )

    def can_read(self, delivery: Delivery) -> bool:
        """Return whether every file in a delivery can be opened."""
        return self._fs.can_read(f"{self.root}/{delivery.file_id}")

    def scan(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read the raw lines of the deliveries with their file path and split offset."""
        if not deliveries:
            return create_empty_df(self.spark, _SCAN_SCHEMA)
        paths = [f"{self.root}/{delivery.file_id}" for delivery in deliveries]
        return read_text_paths(self.spark, paths).select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("split_start"),
            F.col("value").alias("line_text"),
        )

    def read(self, deliveries: Sequence[Delivery]) -> DataFrame:
        """Read every physical line with its delivery metadata, batch date and ``line_id``."""
        lines, _ = self._number(self.scan(deliveries), deliveries)
        return lines

    def take(self, deliveries: Sequence[Delivery]) -> IngestBatch:
        """Read deliveries for ingestion, validating each line once during the scan."""
        unreadable = [
            delivery for delivery in deliveries if not self.can_read(delivery)
        ]
        readable = [delivery for delivery in deliveries if delivery not in unreadable]
        scan_df = self.scan(readable).withColumn("fault", line_reject_reason())
        lines, splits = self._number(scan_df, readable)
        checked_df = check_activity(lines, known_fault=F.col("fault")).drop("fault")
        return IngestBatch(
            readable, unreadable, checked_df, splits.select("file_id", "line_count")
        )

    def write(
        self,
        lines: DataFrame,
        targets: Mapping[str | int, Delivery],
        lines_per_part: int = LINES_PER_PART,
    ) -> None:
        """Write numbered lines as deliveries; ``targets`` maps each ``file_id`` to its delivery.

        Executors write to a hidden staging directory. Each delivery is then published with a
        single rename.
        """
        if not targets:
            return
        parts_df = _assign_parts(
            lines.filter(F.col("file_id").isin(list(targets))), lines_per_part
        )
        file_ids = {
            hashlib.sha256(str(file_id).encode()).hexdigest(): file_id
            for file_id in targets
        }
        self._deliver(
            parts_df.repartition(get_shuffle_partitions(self.spark), "part"),
            targets,
            file_ids,
        )

    def copy(self, source: "Landing", targets: Mapping[Delivery, Delivery]) -> None:
        """Copy deliveries from ``source`` split by split, in one pass and without a shuffle."""
        if not targets:
            return
        targets_by_id = {
            delivery.file_id: target for delivery, target in targets.items()
        }
        scan_df = source.scan(list(targets))
        # Prevent Spark from splitting small files just to use all cores.
        with at_most(self.spark, "spark.sql.files.minPartitionNum", 1):
            deferred = self._deliver(
                assign_parts_by_split(scan_df), targets_by_id, source._files_of(scan_df)
            )
        if deferred:
            retry_deliveries = [
                delivery for delivery in targets if delivery.file_id in deferred
            ]
            self.write(source.read(retry_deliveries), deferred)

    def _files_of(self, scan_df: DataFrame) -> dict[str, str]:
        """Map the URI key of each input file to its ``file_id``, in path order."""
        paths = create_local_df(
            self.spark, zip(sorted(scan_df.inputFiles())), struct_of(path=TEXT)
        )
        return dict(paths.select(_file_uri_key(), self._file_id_of("path")).collect())

    def _number(
        self, scan_df: DataFrame, deliveries: Sequence[Delivery]
    ) -> tuple[DataFrame, DataFrame]:
        """Assign line numbers and return the numbered lines and the split metadata.

        A task reads its split in order, so a line number is the position within the split plus
        the line count of the preceding splits. Large files are thus numbered in parallel without a
        sort. The scan is materialized first, which also isolates later steps from file changes.
        """
        split_keys = ["path", "split_start"]
        indexed_df = materialize(
            scan_df.withColumn("_place", F.monotonically_increasing_id())
        )
        row_offset = block_row_offset(["file_id"], split_keys, "line_count")
        splits = prepare_lookup(
            indexed_df.groupBy(*split_keys)
            .agg(F.count("*").alias("line_count"), F.min("_place").alias("first_place"))
            .withColumn("file_id", self._file_id_of("path"))
            .withColumn("_shift", row_offset - F.col("first_place") + 1)
            .join(self.describe(deliveries), "file_id")
            .withColumn("date_inserted", batch_date("file_name"))
        )
        line_id = (F.col("_place") + F.col("_shift")).alias("line_id")
        columns = [
            *DELIVERIES.names,
            "date_inserted",
            line_id,
            *scan_df.drop(*split_keys).columns,
        ]
        return indexed_df.join(splits, split_keys).select(*columns), splits

    def _deliver(
        self, parts_df: DataFrame, targets: Mapping, file_ids: Mapping[str, str | int]
    ) -> dict:
        """Write parts, publish their deliveries and return the targets deferred due to BOM lines.

        Each part name starts with a file key. ``file_ids`` maps those keys, in output order, to
        their ``file_id``.
        """
        paths_by_key = {key: [] for key in file_ids}
        paths_by_id = defaultdict(list)
        deferred = {}
        with self._fs.working_folder(self.root) as staging_dir:
            for part_name, path in write_parts(
                parts_df, f"{staging_dir}/parts"
            ).items():
                key, _, suffix = part_name.partition("_")
                paths_by_key[key].append(path)
                if suffix.endswith(_BOM_LINES):
                    deferred[file_ids[key]] = targets[file_ids[key]]
            for key, paths in paths_by_key.items():
                paths_by_id[file_ids[key]] += paths
            for index, (file_id, target) in enumerate(targets.items()):
                if file_id not in deferred:
                    self._publish(
                        paths_by_id[file_id], f"{staging_dir}/{index}", target
                    )
        return deferred

    def _publish(
        self, part_paths: list[str], staging_path: str, target: Delivery
    ) -> None:
        files = commit_parts(self._fs, part_paths, staging_path)
        if len(part_paths) != 1:
            files.append(
                f"{staging_path}/{SUCCESS_MARKER}" if part_paths else staging_path
            )
            self._fs.touch(files[-1])
        for path in files:
            self._fs.set_modified(
                path, (target.modified_at - _EPOCH) // timedelta(milliseconds=1)
            )
        self._fs.publish(staging_path, f"{self.root}/{target.file_id}")

    def _walk(self, directory: str) -> Iterator[Delivery]:
        entries = self._fs.entries(directory)
        has_commits = any(is_commit_name(entry.name) for entry in entries)
        if has_commits and (commits := CommitLog(self.spark, directory).finished()):
            yield from self._walk(commits[-1].path)
            return
        for entry in entries:
            path = f"{directory}/{entry.name}"
            if not entry.name.endswith(ACTIVITY_SUFFIX):
                yield from self._walk(path) if entry.is_folder else ()
            elif not entry.is_folder:
                yield self._delivery(path, entry.modified_ms)
            elif self._fs.exists(marker := f"{path}/{SUCCESS_MARKER}"):
                mtimes = [
                    self._fs.modified_ms(marker),
                    *self._fs.files_below(path).values(),
                ]
                yield self._delivery(path, max(mtimes))

    def _delivery(self, path: str, modified_ms: int) -> Delivery:
        modified_at = _EPOCH + timedelta(milliseconds=modified_ms)
        return Delivery(
            path.removeprefix(f"{self.root}/"), path.rpartition("/")[2], modified_at
        )

    def _file_id_of(self, uri_col: str) -> Column:
        """Extract the delivery's ``file_id`` from a file URI column."""
        root_regex = rf"^[^/]*(?://[^/]*)?(?:/[^/]+){{{self._fs.depth(self.root)}}}/"
        encoded_id = F.regexp_extract(
            uri_col, rf"(?s){root_regex}(.*?\{ACTIVITY_SUFFIX})(?:/|\z)", 1
        )
        return F.url_decode(F.replace(encoded_id, F.lit("+"), F.lit("%2B")))


def scan_activity_files(spark: SparkSession, directory: str) -> DataFrame:
    """Read numbered lines from all activity files under ``directory``; empty if there are none."""
    landing = Landing(spark, directory)
    return landing.read(landing.deliveries()).drop("date_inserted")


def assign_parts_by_split(scan_df: DataFrame) -> DataFrame:
    """Assign scanned lines to one output part per input split.

    A line that starts with a byte order mark (BOM) can be written only if its line number is
    known. Such lines are routed to a separate part, which defers publishing their delivery.
    """
    bom_suffix = F.when(F.col("line_text").startswith(BYTE_ORDER_MARK), _BOM_LINES)
    return scan_df.select(
        F.concat_ws(
            "_", _file_uri_key(), F.lpad("split_start", 19, "0"), bom_suffix
        ).alias("part"),
        F.monotonically_increasing_id().alias("place"),
        F.col("line_text").alias("text"),
    )


def _file_uri_key() -> Column:
    """Hash the file URI to a hex key, treating empty and omitted hosts as equivalent."""
    return F.hex(F.xxhash64(F.replace("path", F.lit(":///"), F.lit(":/"))))


def _assign_parts(lines: DataFrame, lines_per_part: int) -> DataFrame:
    index = F.col("line_id") - 1
    part_name = part_name_for_line(index, lines_per_part)
    is_part_start = (index == 0) | (
        part_name != part_name_for_line(index - 1, lines_per_part)
    )
    return lines.select(
        F.concat_ws("_", F.sha2(F.col("file_id").cast("string"), 256), part_name).alias(
            "part"
        ),
        index.alias("place"),
        escape_leading_bom(F.col("line_text"), is_part_start).alias("text"),
    )
