"""Streaming sources and jobs that incrementally update stored tables."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from holdlake.scratch import scratch_scope
from holdlake.session import SHUFFLE_PARTITIONS_CONF, at_most, get_shuffle_partitions
from holdlake.sources.frames import (
    limit_listing_parallelism,
    create_empty_df,
    create_file_stream_reader,
)
from holdlake.sources.versioned import CountTable, UpsertTable

BatchHandler = Callable[[DataFrame, int], None]


def read_parquet_stream(
    spark: SparkSession, directory: str, schema: StructType
) -> DataFrame:
    """Read the Parquet files arriving under ``directory`` as a stream."""
    return create_file_stream_reader(spark, directory).schema(schema).parquet(directory)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame with its micro-batch handler and checkpoint location.

    ``state_partitions`` caps the number of state stores, each of which is checkpointed on every
    micro-batch. That number is fixed when the query first starts.
    """

    stream: DataFrame
    handle: BatchHandler
    progress_folder: str
    state_partitions: int | None = field(default=None, kw_only=True)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start from the checkpoint, triggering every ``interval`` or else as ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = self.stream.writeStream.outputMode("update").foreachBatch(
            self._handle_and_tidy
        )
        spark = self.stream.sparkSession
        max_partitions = self.state_partitions or get_shuffle_partitions(spark)
        with limit_listing_parallelism(spark), at_most(
            spark, SHUFFLE_PARTITIONS_CONF, max_partitions
        ):
            return writer.trigger(**trigger).start(
                checkpointLocation=self.progress_folder
            )

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self.start().awaitTermination()

    def _handle_and_tidy(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch.sparkSession):
            self.handle(batch, batch_id)


@dataclass(frozen=True)
class StreamingTable(StreamJob):
    """A streaming job that incrementally updates ``table``.

    The table records each micro-batch ID with its changes, so replays are idempotent. Batch IDs
    are specific to a checkpoint, so the checkpoint is stored inside the table directory.
    """

    table: CountTable | UpsertTable

    def read(self) -> DataFrame:
        return self.table.read()


def create_upsert_stream(
    agg_df: DataFrame,
    keys: Sequence[str],
    path: str,
    state_partitions: int | None = None,
) -> StreamingTable:
    """Upsert a streaming aggregate into ``path``. Spark keeps the state and emits changed rows."""
    table = UpsertTable(agg_df.sparkSession, path, agg_df.schema, keys)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch, f"batch_{batch_id}"):
            # State is committed only when the micro-batch is fully consumed.
            batch.write.format("noop").mode("append").save()

    checkpoint_dir = f"{path}/_progress"
    return StreamingTable(
        agg_df, write_batch, checkpoint_dir, table, state_partitions=state_partitions
    )


def create_count_stream(
    stream: DataFrame,
    count_fn: Callable[[DataFrame], DataFrame],
    keys: Sequence[str],
    path: str,
    derived: Mapping[str, Column] | None = None,
) -> StreamingTable:
    """Add each micro-batch's counts to the table at ``path``, which is the only state.

    ``count_fn`` is a regular batch query. Unlike a streaming aggregate, it can pre-aggregate skewed
    barcodes before the catalog join and aggregate again afterwards.
    """
    spark = stream.sparkSession
    table = CountTable(
        spark,
        path,
        count_fn(create_empty_df(spark, stream.schema)).schema,
        keys,
        derived,
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        table.add(count_fn(batch), f"batch_{batch_id}")

    return StreamingTable(stream, write_batch, f"{path}/_progress", table)
