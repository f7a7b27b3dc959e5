"""Store intermediate results in shared storage so that they survive executor loss."""

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from holdlake.errors import HoldlakeError
from holdlake.session import is_local
from holdlake.sources.filesystem import FileSystem

_current_scratch_dir: ContextVar[str | None] = ContextVar(
    "scratch_folder", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    scratch_root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not scratch_root:
        if not is_local(spark):
            raise HoldlakeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        scratch_root = os.path.join(
            tempfile.gettempdir(), f"holdlake-{uuid.uuid4().hex}"
        )
    if not checkpoint_dir:
        sc.setCheckpointDir(scratch_root)
    return scratch_root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    scratch_dir = _current_scratch_dir.get() or _get_scratch_root(spark)
    return f"{scratch_dir}/holdlake-{label}-{uuid.uuid4().hex}"


def new_session_path(spark: SparkSession, label: str) -> str:
    """Like ``new_scratch_path``, but for data that must outlive any ``scratch_scope``."""
    return f"{_get_scratch_root(spark)}/holdlake-{label}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back.

    Use this for results that grow with the input: downstream steps benefit from column pruning,
    and the optimizer sees the actual size when choosing a join strategy.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint. Use this for aggregates that are reused."""
    _get_scratch_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Place the block's scratch paths in a temporary directory that is deleted on exit."""
    scratch_root = _get_scratch_root(spark)
    with FileSystem(spark, scratch_root).working_folder(scratch_root) as scratch_dir:
        token = _current_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _current_scratch_dir.reset(token)
