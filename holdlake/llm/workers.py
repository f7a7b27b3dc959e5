"""Run NumPy code on Arrow batches inside Spark tasks."""

import io
import os
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from holdlake.llm.arrays import run_offsets, slice_by_budget
from holdlake.scratch import new_session_path
from holdlake.session import is_local
from holdlake.sources.filesystem import FileSystem

# Text is processed in chunks of this size so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 19

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 23
_ROW_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    _configure_workers(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Wrap a function on Arrow arrays as a UDF.

    The UDF is marked nondeterministic so that the optimizer does not re-evaluate it for a filter.
    """
    _configure_workers(spark)
    return F.arrow_udf(func, from_arrow_type(return_type)).asNondeterministic()


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: pa.DataType
) -> Callable[..., Column]:
    """Like ``make_arrow_udf``, but pass the first column in chunks, as lists of UTF-8 bytes."""

    def apply_in_chunks(column: pa.Array, *other_columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts, *(c[row_slice] for c in other_columns))
                for row_slice, texts in iter_text_chunks(column)
            ]
        )

    return make_arrow_udf(spark, apply_in_chunks, return_type)


def to_utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Convert a string column to a list of bytes, treating nulls as empty strings."""
    return (
        column.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def iter_text_chunks(
    column: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[slice, list[bytes]]]:
    """Yield the row slice and texts of each chunk of a string column. Texts are never split."""
    texts = to_utf8_bytes(column)
    return (
        (row_slice, texts[row_slice])
        for row_slice in slice_by_budget(list(map(len, texts)), CHUNK_BYTES)
    )


def rows_of(batches: Batches) -> Iterator[tuple]:
    """Yield rows as Python tuples. Columns must contain strings, bytes or non-null numbers."""
    for batch in batches:
        yield from zip(
            *(column.to_numpy(zero_copy_only=False).tolist() for column in batch)
        )


def rows_to_batches(rows: Iterable[tuple], schema: pa.Schema, sized_by: str) -> Batches:
    """Buffer rows into batches of about ``CHUNK_BYTES``, measured on the ``sized_by`` column."""
    size_col_idx = schema.get_field_index(sized_by)
    buffer = []
    buffered_bytes = 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row[size_col_idx]) + _ROW_BYTES
        if buffered_bytes >= CHUNK_BYTES:
            yield pa.record_batch(list(zip(*buffer)), schema=schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.record_batch(list(zip(*buffer)), schema=schema)


def rebatch_by_key(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch input that is sorted by ``key`` so that no group spans two batches.

    Unlike a grouped map, this lets a single call process thousands of small groups.
    """
    pending = []
    for batch in batches:
        last_group_start = int(run_offsets(batch[key].to_numpy())[-2])
        if last_group_start or (pending and pending[-1][key][0] != batch[key][0]):
            yield pa.Table.from_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.Table.from_batches(pending)


@cache
def _configure_workers(spark: SparkSession) -> None:
    """Make the package importable on workers and limit the Arrow batch size unless already set.

    If the package was imported from an archive, ``spark-submit`` has already distributed it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)
    package_dir = Path(__file__).resolve().parents[1]
    environment = spark.sparkContext.environment
    if is_local(spark):
        search_path = [str(package_dir.parent), environment.get("PYTHONPATH")]
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, search_path))
    elif package_dir.is_dir():
        spark.sparkContext.addPyFile(_create_package_archive(spark, package_dir))


def _create_package_archive(spark: SparkSession, package_dir: Path) -> str:
    buffer = io.BytesIO()
    path = f"{new_session_path(spark, 'library')}.zip"
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    fs = FileSystem(spark, path)
    fs.write_note(path, buffer.getvalue())
    return fs.absolute(path)
