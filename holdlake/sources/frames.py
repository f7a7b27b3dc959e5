"""Helpers for creating and reading DataFrames, shared by all sources."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from holdlake.session import at_most
from holdlake.sources.filesystem import FileSystem, literal_path

_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_RAW_FILE_OPTIONS = {
    "recursiveFileLookup": True,
    "__globPaths__": False,
    # Local checksum verification fails on manually edited files and on file names with a colon.
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_exprs = [
        f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
        for field in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).limit(0)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` by name, in schema order, and cast them to its types."""
    return df.selectExpr(
        *[f"CAST({f.name} AS {f.dataType.simpleString()})" for f in schema]
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of known size, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def read_parquet_paths(
    spark: SparkSession,
    paths: Sequence[str],
    schema: StructType,
    base_path: str | None = None,
) -> DataFrame:
    """Read zero or more Parquet directories into one DataFrame with an explicit schema.

    If ``base_path`` is given, the directories are read as partitions of the table at that path.
    """
    if not paths:
        return create_empty_df(spark, schema)
    reader = spark.read.option("basePath", base_path) if base_path else spark.read
    with limit_listing_parallelism(spark):
        return reader.schema(schema).parquet(*map(literal_path, paths))


def read_text_paths(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the lines of all files at or under ``paths``, allowing special characters in file names."""
    with limit_listing_parallelism(spark):
        return spark.read.options(**_RAW_FILE_OPTIONS).text(list(paths))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap file listing parallelism at one task per core while opening a reader.

    Spark otherwise starts one task per directory, which costs far more than the listing itself.
    """
    return at_most(
        spark, _LISTING_PARALLELISM_CONF, spark.sparkContext.defaultParallelism
    )


def create_file_stream_reader(spark: SparkSession, source_dir: str) -> DataStreamReader:
    """Create a streaming reader for files arriving anywhere under ``source_dir``, regardless of age.

    By default Spark silently skips files that are a week older than the newest it has seen.
    """
    FileSystem(spark, source_dir).make_folder(source_dir)
    return spark.readStream.options(recursiveFileLookup=True, maxFileAge="100000d")
