"""Helpers for building small test corpora. All text, including the toxic words, is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from holdlake.sources.frames import create_local_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
TOXIC_WORDS = ("zorblax", "quuxwit", "fnordle")
# The operators' internal column names, including case variants, plus a name containing a dot.
CONFLICTING_COLUMNS = (
    "_found _Quota _copy _range _key _identity _match _quota_key _threshold_key "
    "Size node root group row label count key draw a.b"
).split()

_SYLLABLES = "ba ke li mo nu ra se ti vo wu än çé".split()
_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return create_local_df(spark, rows, StructType.fromDDL(schema))


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential IDs starting at 0."""
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(n, text, "en", "web") for n, text in enumerate(texts)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS])


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    actual = (
        df.select(*[f"`{name}`" for name in CONFLICTING_COLUMNS]).distinct().collect()
    )
    assert actual == [("mine",) * len(CONFLICTING_COLUMNS)]


def words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(words(rng, count))


def insulting(rng: random.Random, count: int) -> str:
    tokens = words(rng, count) + rng.choices(TOXIC_WORDS, k=2)
    return " ".join(rng.sample(tokens, len(tokens)))


def junk(rng: random.Random, count: int) -> str:
    tokens = words(rng, count)
    repeated_tokens = [token for token in tokens[: count // 10] for _ in range(10)]
    return rng.choice(
        [" | ".join(tokens), "!! ".join(tokens).upper(), " ".join(repeated_tokens)]
    )


def tokenize_lowercase(pattern: str, text: str | None) -> list[str]:
    return re.findall(pattern, (text or "").translate(_ASCII_LOWER))


def write_corpus(data_dir, **tables: Iterable[Sequence]) -> str:
    """Write each corpus table to `data_dir` as Parquet. Omitted tables are written empty."""
    long_type, str_type = pa.int64(), pa.string()
    schemas = {
        "documents": {
            "doc_id": long_type,
            "text": str_type,
            "lang": str_type,
            "source": str_type,
        },
        "labels": {"doc_id": long_type, "quality": pa.int32(), "toxic": pa.int32()},
        "benchmark": {"item_id": long_type, "text": str_type},
        "pages": {"page_id": long_type, "url": str_type, "html": str_type},
        "embeddings": {"vec_id": long_type, "embedding": pa.list_(pa.float32())},
    }
    for name, columns in schemas.items():
        records = [dict(zip(columns, row, strict=True)) for row in tables.get(name, ())]
        table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(table, f"{data_dir}/{name}.parquet")
    return str(data_dir)
