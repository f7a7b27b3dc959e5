"""The hold store: a Parquet table partitioned by batch date.

Key lookups scan only the batches being loaded and purges rewrite no data, so the cost of both
is independent of the size of the history.

Rows are appended to the directory of the latest commit. A delete creates a new commit whose
label acts as a tombstone for the expired batches in all earlier commits. This makes purges and
overwrites atomic, and allows a purged date to be reloaded without exposing its old files. The
library never removes those files; ``obsolete_folders`` lists them for external cleanup.
"""

from __future__ import annotations

import json
import math
import secrets
from collections.abc import Callable, Collection, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdlake import errors
from holdlake.operators.keys import collect_batch_dates, filter_batches
from holdlake.operators.sizing import growing_block_index
from holdlake.schema import HOLDS, INTEGER, TEXT, struct_of
from holdlake.session import get_shuffle_partitions
from holdlake.sources.editions import Commit, CommitLog
from holdlake.sources.filesystem import FileSystem
from holdlake.sources.frames import (
    conform_to_schema,
    create_empty_df,
    read_parquet_paths,
)

LINES_PER_FILE = 8_000_000
LINES_IN_FIRST_FILE = 32_768

_CREATED_LABEL = "created"
_DELETED_THROUGH_PREFIX = "deleted_through_"
_PARTITION_PREFIX = "date_inserted="
# Written when a store is created. Records its schema and, for a clone, its source datasets.
_METADATA_FILE = "_table.json"
FULL_CODES_MARKER = "_full_codes"

# In addition to the twelve public columns, each row stores its source file and append ID.
_SCHEMA_WITH_ORIGIN = StructType([*HOLDS, *struct_of(origin=TEXT)])
_STORAGE_SCHEMA = StructType([*_SCHEMA_WITH_ORIGIN, *struct_of(append_id=INTEGER)])


class _Dataset(NamedTuple):
    """A Parquet dataset with a subset of a store's batches, optionally partitioned by batch."""

    path: str
    partitioned: bool
    batches: Sequence[int]

    def only(self, predicate: Callable[[int], bool]) -> _Dataset:
        return self._replace(
            batches=[batch for batch in self.batches if predicate(batch)]
        )

    def after(self, cutoff: float) -> _Dataset:
        return self.only(lambda batch: batch > cutoff)

    def through(self, cutoff: float) -> _Dataset:
        return self.only(lambda batch: batch <= cutoff)

    def folders(self) -> list[str]:
        return [f"{self.path}/{_PARTITION_PREFIX}{batch}" for batch in self.batches]

    def scan(self, spark: SparkSession, schema: StructType) -> DataFrame:
        if self.partitioned:
            return read_parquet_paths(
                spark, self.folders(), schema, base_path=self.path
            )
        return filter_batches(
            read_parquet_paths(spark, [self.path], schema), self.batches
        )


class HoldStore:
    """The table of closed holds at ``path``. Supports a single writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._fs = FileSystem(spark, path)
        self._editions = CommitLog(spark, path)

    def exists(self) -> bool:
        return bool(self._editions.finished())

    def require(self) -> None:
        """Raise if the store does not exist, so a mistyped path cannot create a second one."""
        if not self.exists():
            raise errors.MissingTableError(
                f"no hold store at {self.path}; create it first"
            )

    def create(self, *, replace: bool = False) -> bool:
        """Create an empty store and return whether it was created.

        An existing store is overwritten only if ``replace`` is set.
        """
        if self.exists() and not replace:
            return False
        with self._editions.new(_CREATED_LABEL) as commit_dir:
            self._define(commit_dir)
        return True

    @property
    def full_codes(self) -> bool:
        """Whether codes are stored at full length instead of being truncated."""
        return self._fs.exists(f"{self.path}/{FULL_CODES_MARKER}")

    def keep_full_codes(self) -> None:
        """Disable code truncation for all subsequent loads, rebuilds and repairs."""
        if not self.full_codes:
            self._fs.touch(f"{self.path}/{FULL_CODES_MARKER}")

    def create_as_clone(self, source_path: str) -> None:
        """Create a shallow clone of the store or Parquet table of holds at ``source_path``.

        The clone reads the source rows in place and writes only its own changes, so a job can
        be tested against the full history without copying or modifying it.
        """
        if self.exists():
            raise errors.InvalidArgumentError(
                f"there is a hold store at {self.path} already"
            )
        source_store = HoldStore(
            self.spark, FileSystem(self.spark, source_path).absolute(source_path)
        )
        if source_store.exists():
            datasets, _ = source_store._layout()
        else:
            batches = collect_batch_dates(
                read_parquet_paths(self.spark, [source_path], HOLDS)
            )
            datasets = [_Dataset(source_store.path, False, sorted(batches))]
        with self._editions.new(_CREATED_LABEL) as commit_dir:
            self._define(commit_dir, datasets)
            if source_store.exists() and source_store.full_codes:
                self.keep_full_codes()

    def replace_with(self, rows: DataFrame) -> None:
        """Atomically overwrite the store with ``rows``, preserving their partitioning and order."""
        with self._editions.new(_CREATED_LABEL) as commit_dir:
            conform_to_schema(rows, HOLDS).write.partitionBy("date_inserted").parquet(
                commit_dir
            )
            self._define(commit_dir)

    def append(self, rows: DataFrame) -> int:
        """Append rows whose keys are known to be new; ``insert_or_ignore`` checks them first.

        The ``origin`` column is optional. Returns the append ID to pass to ``appended``.
        """
        self.require()
        commit = self._editions.latest()
        append_id = secrets.randbits(63)
        (
            conform_to_schema(
                rows, _SCHEMA_WITH_ORIGIN if "origin" in rows.columns else HOLDS
            )
            .transform(_repartition_by_line_block)
            .withColumn("append_id", F.lit(append_id).cast(INTEGER))
            .write.mode("append")
            # With a shared attempt ID, this write would also commit a killed job's pending output.
            .option("mapreduce.job.application.attempt.id", append_id % 2**31)
            .partitionBy("date_inserted")
            .parquet(commit.path)
        )
        if self._editions.latest() != commit:
            raise errors.ConcurrentWriteError(
                f"{self.path} was purged or replaced during a load"
            )
        return append_id

    def appended(self, append_id: int, batches: Collection[int]) -> DataFrame:
        """Read the rows that the given append wrote to ``batches``, including their ``origin``."""
        dataset = self._own_dataset(self._editions.latest()).only(
            lambda batch: batch in batches
        )
        rows = dataset.scan(self.spark, _STORAGE_SCHEMA)
        return rows.filter(F.col("append_id") == append_id).select(
            *_SCHEMA_WITH_ORIGIN.names
        )

    def delete_through(self, cutoff: int) -> None:
        """Logically delete all batches dated on or before ``cutoff``."""
        self.require()
        with self._editions.new(f"{_DELETED_THROUGH_PREFIX}{cutoff}") as commit_dir:
            self._fs.make_folder(commit_dir)

    def batches(self) -> list[int]:
        """Return the stored batch dates in ascending order, without scanning any data."""
        active, _ = self._layout()
        return sorted({batch for dataset in active for batch in dataset.batches})

    def read(self, predicate: Callable[[int], bool] = lambda batch: True) -> DataFrame:
        """Read the current rows in schema column order, pruning batches by ``predicate``."""
        active, _ = self._layout()
        selected = [dataset.only(predicate) for dataset in active]
        scans = [
            dataset.scan(self.spark, HOLDS) for dataset in selected if dataset.batches
        ]
        if not scans:
            return create_empty_df(self.spark, HOLDS)
        return reduce(DataFrame.unionByName, scans).select(*HOLDS.names)

    def obsolete_folders(self) -> list[str]:
        """List the directories of deleted partitions that this store owns but no longer reads."""
        _, deleted = self._layout()
        return [
            partition_dir for dataset in deleted for partition_dir in dataset.folders()
        ]

    def _layout(self) -> tuple[list[_Dataset], list[_Dataset]]:
        """Return the active and deleted datasets. The deleted ones exclude clone sources."""
        self.require()
        active, deleted = [], []
        # Iterate newest first, tracking the inclusive cutoff of the deletes in later commits.
        cutoff = -math.inf
        for commit in reversed(self._editions.finished()):
            dataset = self._own_dataset(commit)
            active.append(dataset.after(cutoff))
            deleted.append(dataset.through(cutoff))
            if commit.label != _CREATED_LABEL:
                cutoff = max(
                    cutoff, int(commit.label.removeprefix(_DELETED_THROUGH_PREFIX))
                )
            elif cutoff < math.inf:
                active += [source.after(cutoff) for source in self._sources(commit)]
                cutoff = math.inf
        return active, deleted

    def _own_dataset(self, commit: Commit) -> _Dataset:
        names = [
            name
            for name in self._fs.names(commit.path)
            if name.startswith(_PARTITION_PREFIX)
        ]
        return _Dataset(
            commit.path,
            True,
            [int(name.removeprefix(_PARTITION_PREFIX)) for name in names],
        )

    def _define(self, commit_dir: str, sources: Sequence[_Dataset] = ()) -> None:
        metadata = {"schema": HOLDS.jsonValue(), "sources": sources}
        self._fs.write_note(
            f"{commit_dir}/{_METADATA_FILE}", json.dumps(metadata, indent=1)
        )

    def _sources(self, create_commit: Commit) -> list[_Dataset]:
        metadata = json.loads(
            self._fs.read_note(f"{create_commit.path}/{_METADATA_FILE}")
        )
        # Validate the schema: columns missing from the Parquet files would silently read as null.
        if StructType.fromJson(metadata["schema"]) != HOLDS:
            raise errors.SchemaMismatchError(
                f"{self.path} was created with other columns"
            )
        return [_Dataset(*fields) for fields in metadata["sources"]]


def _repartition_by_line_block(rows: DataFrame) -> DataFrame:
    """Split each batch into blocks of consecutive lines, assigned to partitions round-robin."""
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    block_index = growing_block_index(
        F.col("line_id"), LINES_IN_FIRST_FILE, LINES_PER_FILE
    )
    return rows.repartitionById(
        num_partitions,
        F.pmod(F.hash("date_inserted") + block_index, num_partitions).cast("int"),
    )
