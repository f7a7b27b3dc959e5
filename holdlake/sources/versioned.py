"""Versioned Parquet tables that persist between job runs. Every change is one atomic commit."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from holdlake.functions.logic import any_of
from holdlake.sources.editions import Commit, CommitLog
from holdlake.sources.frames import (
    conform_to_schema,
    create_empty_df,
    read_parquet_paths,
)


class _StoredTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)
        self._editions = CommitLog(spark, path)

    def read(self) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written yet."""
        return self._scan(self._in_force())

    def obsolete_folders(self) -> list[str]:
        """List directories superseded by later writes or orphaned by failed ones."""
        active_commits = self._in_force()
        return (
            self._editions.folders_before(active_commits[0]) if active_commits else []
        )

    def _in_force(self) -> list[Commit]:
        return self._editions.finished()[-1:]

    def _write(self, df: DataFrame, label: str) -> str:
        with self._editions.new(label) as commit_dir:
            conform_to_schema(df, self.schema).write.parquet(commit_dir)
        return commit_dir

    def _scan(self, commits: Sequence[Commit]) -> DataFrame:
        return read_parquet_paths(
            self.spark, [commit.path for commit in commits], self.schema
        )


class SnapshotTable(_StoredTable):
    """A table that is fully overwritten on each write."""

    def replace(self, df: DataFrame) -> None:
        self._write(df, "snapshot")


class LogTable(_StoredTable):
    """An append-only table. Rows re-appended by a rerun are deduplicated by ``keys`` on read."""

    def read(self) -> DataFrame:
        commits = self._in_force()
        df = self._scan(commits)
        return df.dropDuplicates(self.keys) if self.keys and len(commits) > 1 else df

    def append(self, df: DataFrame) -> DataFrame:
        """Append rows and return them as read back from storage."""
        return read_parquet_paths(
            self.spark, [self._write(df, "appended")], self.schema
        )

    def _in_force(self) -> list[Commit]:
        return self._editions.finished()


class CountTable(_StoredTable):
    """Counts by ``keys``, updated incrementally from deltas. Suited to tables of code groups.

    ``derived`` defines additional columns, such as ratios, computed from the updated totals.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        derived: Mapping[str, Column] | None = None,
    ):
        self._counts = [name for name in schema.names if name not in keys]
        self._derived = dict(derived or {})
        storage_schema = (
            create_empty_df(spark, schema).withColumns(self._derived).schema
        )
        super().__init__(spark, path, storage_schema, keys)

    def add(self, deltas: DataFrame, change_id: str) -> bool:
        """Add signed deltas and drop all-zero groups, unless ``change_id`` was already applied."""
        if self._editions.has(change_id):
            return False
        totals = (
            deltas.unionByName(self.read().drop(*self._derived))
            .groupBy(*self.keys)
            .agg(*[F.sum(name).alias(name) for name in self._counts])
            .filter(any_of(F.col(name) != 0 for name in self._counts))
        )
        self._write(totals.withColumns(self._derived), change_id)
        return True


class UpsertTable(_StoredTable):
    """A merge-on-read table that keeps the latest row for each key.

    An upsert writes only the changed rows, so its cost scales with the change rather than the
    table. Once ``MAX_LAYERS`` commits are active, the next upsert compacts them into one.
    """

    MAX_LAYERS = 8
    _WHOLE, _CHANGED = "whole.", "changed."

    def read(self) -> DataFrame:
        layers = [self._scan([commit]) for commit in self._in_force()]
        return self._newest(layers) if layers else self._scan([])

    def has(self, change_id: str) -> bool:
        return any(
            self._editions.has(prefix + change_id)
            for prefix in (self._WHOLE, self._CHANGED)
        )

    def upsert(self, df: DataFrame, change_id: str) -> bool:
        """Upsert rows with unique keys, unless ``change_id`` was already applied."""
        if self.has(change_id):
            return False
        commits = self._in_force()
        if len(commits) < self.MAX_LAYERS:
            self._write(df, self._CHANGED + change_id)
        else:
            layers = [
                *(self._scan([commit]) for commit in commits),
                conform_to_schema(df, self.schema),
            ]
            self._write(self._newest(layers), self._WHOLE + change_id)
        return True

    def _in_force(self) -> list[Commit]:
        commits = self._editions.finished()
        snapshot_indices = [
            i
            for i, commit in enumerate(commits)
            if commit.label.startswith(self._WHOLE)
        ]
        return commits[max(snapshot_indices, default=0) :]

    def _newest(self, layers: Sequence[DataFrame]) -> DataFrame:
        if len(layers) == 1:
            return layers[0]
        indexed_layers = [
            layer.withColumn("_layer", F.lit(i)) for i, layer in enumerate(layers)
        ]
        recency_rank = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("_layer"))
        )
        ranked_df = reduce(DataFrame.unionByName, indexed_layers).withColumn(
            "_age", recency_rank
        )
        return ranked_df.filter(F.col("_age") == 1).select(*self.schema.names)
