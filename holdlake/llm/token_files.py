"""Store a tokenized corpus in Parquet list columns, optimized for selective reads.

A token directory contains two tables:

* ``documents``: ``token_ids``, ``n_tokens`` and metadata for each document. Files, row groups and
  pages are all sorted by ``doc_id``, and each file has page indexes. A filter on the id therefore
  reads only a few pages, and a metadata query reads no tokens at all.
* ``parts``: each file's id range and its offset in the global token stream. It is written last
  and serves as the completion marker.

A null or empty text encodes to just the end-of-text id, and long texts are not truncated. Null ids
sort last. Rows with duplicate ids are all written, in an order determined by their texts. Empty
input is supported.
"""

import os
from collections.abc import Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from holdlake.errors import InvalidArgumentError
from holdlake.llm.arrays import flatten_list_array, to_list_array
from holdlake.llm.encoding import TOKEN_IDS, Encoder
from holdlake.llm.workers import Batches, map_batches, to_utf8_bytes
from holdlake.operators.ordering import block_row_offset
from holdlake.operators.sizing import (
    HOT_KEY_ROWS,
    broadcast_if_small,
    find_hot_keys,
    split_by_keys,
)
from holdlake.scratch import materialize
from holdlake.session import get_shuffle_partitions
from holdlake.sources.filesystem import literal_path

_TOKEN_COLUMNS_SCHEMA = pa.schema(
    {"part_start": pa.int64(), "n_tokens": pa.int64(), "token_ids": TOKEN_IDS}
)


@dataclass(frozen=True)
class ParquetLayout:
    """Row group, page and encoding settings for the Parquet writer.

    Attributes:
        encoding: ``dictionary`` or ``delta`` for the token ids. Dictionary is smaller for text.
        row_group_bytes: size of a row group, the unit by which readers split files.
        page_rows, page_bytes: size limits of a page, the unit that a filter can skip.
    """

    encoding: str = "dictionary"
    row_group_bytes: int = 1 << 24
    page_rows: int = 256
    page_bytes: int = 1 << 20
    compression: str = "zstd"

    def options(self) -> dict[str, str | int | bool]:
        if self.encoding not in ("dictionary", "delta"):
            raise InvalidArgumentError(
                f"{self.encoding!r} is neither dictionary nor delta"
            )
        return {
            "compression": self.compression,
            # The v2 writer delta-encodes integers when dictionary encoding is disabled.
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary#token_ids.list.element": self.encoding
            == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise InvalidArgumentError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(folder, name)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_token_id: int,
    *,
    metadata: Sequence[str] = (),
    layout: ParquetLayout = ParquetLayout(),
    specials_as_text: bool = False,
    hot_rows: int = HOT_KEY_ROWS,
) -> None:
    """Tokenize each text, append ``eos_token_id``, and write a new token directory.

    ``tokenizer_path`` is a tokenizer JSON file; executors do not need access to it. Of the input
    columns, only ``doc_id`` and those listed in ``metadata`` are kept. An id with about ``hot_rows``
    rows or more is salted across several tasks and files, even if its texts are identical.
    """
    reserved_names = {"doc_id", "text", "part", "start", *_TOKEN_COLUMNS_SCHEMA.names}
    if reserved_names.intersection(name.lower() for name in metadata):
        raise InvalidArgumentError(
            f"no metadata column may be named like one of {sorted(reserved_names)}"
        )
    spark = docs.sparkSession
    options = layout.options()
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    encoder = spark.sparkContext.broadcast(
        Encoder(tokenizer_json, specials_as_text=specials_as_text)
    )

    # Sort before tokenizing, so that range partition sampling does not run the tokenizer.
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("part")]
    sorted_docs = (
        _with_tie_break(docs.select("text", "doc_id", *metadata), "part", hot_rows)
        .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    output_schema = pa.schema(
        [*to_arrow_schema(sorted_docs.drop("text").schema), *_TOKEN_COLUMNS_SCHEMA]
    )

    def tokenize_partition(batches: Batches) -> Batches:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokens_written = 0
        for batch in batches:
            ids, offsets = flatten_list_array(
                encoder.value.encode(to_utf8_bytes(batch["text"]))
            )
            ids = np.insert(ids, offsets[1:], eos_token_id)
            offsets = offsets + np.arange(len(offsets))
            token_columns = [
                tokens_written + offsets[:-1],
                np.diff(offsets),
                to_list_array(ids, offsets),
            ]
            yield pa.record_batch(
                [*batch.columns[1:], *token_columns], names=output_schema.names
            )
            tokens_written += len(ids)

    map_batches(sorted_docs, tokenize_partition, output_schema).write.options(
        **options
    ).parquet(f"{folder}/documents")
    parts = (
        _scan(spark, folder, "documents")
        .groupBy("part")
        .agg(
            F.min("doc_id").alias("first_doc_id"),
            F.max("doc_id").alias("last_doc_id"),
            F.count("*").alias("n_documents"),
            F.sum("n_tokens").alias("n_tokens"),
        )
        .withColumn("start", block_row_offset([], ["part"], "n_tokens"))
    )
    parts.write.parquet(f"{folder}/parts")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read tokenized documents, each with its ``start`` offset in the global token stream.

    Supports predicate pushdown and column pruning.
    """
    part_offsets = broadcast_if_small(
        _scan(spark, folder, "parts").select("part", "start")
    )
    return (
        _scan(spark, folder, "documents")
        .join(part_offsets, "part")
        .withColumn("start", F.col("start") + F.col("part_start"))
        .drop("part", "part_start")
    )


def _with_tie_break(df: DataFrame, output_col: str, hot_rows: int) -> DataFrame:
    """Add a tiebreaker column that is unique within each hot id and stable across task retries."""
    keyed_df = df.withColumn(output_col, F.xxhash64("doc_id"))
    hot_keys = find_hot_keys(keyed_df, output_col, hot_rows)
    if hot_keys is None:
        return keyed_df
    regular_df, skewed_df = split_by_keys(keyed_df, hot_keys)
    return regular_df.union(
        materialize(skewed_df.withColumn(output_col, F.monotonically_increasing_id()))
    )


def _scan(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(literal_path(f"{folder}/{table}"))
