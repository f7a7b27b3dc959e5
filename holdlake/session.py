"""Spark session configuration. The CLI builds its session here; library functions accept any session."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_settings_lock = threading.RLock()

_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Use a shuffled hash join to avoid the sort when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Recording a Python call site for every column operation slows planning noticeably.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_CLUSTER_SETTINGS = {
    # Per-copy streaming state does not fit in the heap for a large catalog.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _build_local_settings(cores: int) -> dict[str, str]:
    return {
        "spark.master": f"local[{cores}]",
        "spark.ui.showConsoleProgress": "false",
        SHUFFLE_PARTITIONS_CONF: str(cores),
        # A local disk opens and lists files far faster than Spark's defaults assume.
        "spark.sql.files.openCostInBytes": str(256 * 1024),
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    }


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the ``spark-submit`` cluster, or locally with ``local_cores`` cores."""
    mode_settings = (
        _build_local_settings(local_cores) if local_cores else _CLUSTER_SETTINGS
    )
    builder = SparkSession.builder.appName("holdlake")
    return builder.config(
        map={**_SETTINGS, **mode_settings, **(settings or {})}
    ).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, with all tasks in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for writes and streaming state, which AQE cannot size.

    This is the session's shuffle partition count, capped at two per core in local mode.
    """
    with _settings_lock:
        num_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS_CONF))
    return (
        min(num_partitions, 2 * spark.sparkContext.defaultParallelism)
        if is_local(spark)
        else num_partitions
    )


@contextmanager
def at_most(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    """Temporarily cap a numeric setting at ``limit``, restoring it on exit."""
    with _settings_lock:
        original_value = spark.conf.get(setting)
        spark.conf.set(setting, min(int(original_value or limit), limit))
        try:
            yield
        finally:
            if original_value is None:
                spark.conf.unset(setting)
            else:
                spark.conf.set(setting, original_value)
