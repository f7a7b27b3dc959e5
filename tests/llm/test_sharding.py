import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from holdlake.llm.sharding import histogram_sort, shard_documents, write_shards
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows


def group_by_shard(sharded_df):
    shards = defaultdict(list)
    for row in sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot)):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    return shards


def test_shard_sizes_are_balanced_despite_skewed_text(spark):
    rng = random.Random(2)
    texts = [prose(rng, int(rng.paretovariate(2) * 9)) for _ in range(4000)] + [
        "é" * 60
    ] * 2000
    docs_df = documents(spark, texts)
    sharded_df = shard_documents(docs_df, 5)
    plan = get_physical_plan(sharded_df)
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan
    sizes = [
        [len(row.text.encode()) + 1 for row in shard_rows]
        for shard_rows in group_by_shard(sharded_df).values()
    ]
    mean_shard_size = sum(map(sum, sizes)) / 5
    max_row_size = max(map(max, sizes))
    assert list(map(sum, sizes)) == pytest.approx(
        [mean_shard_size] * 5, abs=max(0.01 * mean_shard_size, max_row_size)
    )
    assert rows(sharded_df, *docs_df.columns) == rows(docs_df)
    assert rows(shard_documents(docs_df.repartition(7), 5)) == rows(sharded_df)


def test_histogram_sort_converges_on_tightly_clustered_keys(spark):
    keys = [None, -(1 << 63), *range(2996), 1 << 40, (1 << 63) - 1]
    df = create_df(spark, "key long, size long", [(key, 1) for key in reversed(keys)])
    shards = group_by_shard(
        histogram_sort(df, F.col("key"), F.col("size"), 3, 0.0, ties=["key"])
    )
    assert [[row.key for row in shard_rows] for shard_rows in shards.values()] == [
        keys[:1000],
        keys[1000:2000],
        keys[2000:],
    ]


def test_assigns_slots_to_null_empty_and_oversized_rows(spark):
    records = [(None, None, None, None)] * 3 + [
        (1, "", "en", "web"),
        (2, "x" * 500_000, "en", "web"),
    ]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, records)
    sharded_df = shard_documents(
        with_conflicting_columns(docs_df).selectExpr("*", "-1 AS Shard"), 8
    )
    assert rows(sharded_df, *docs_df.columns) == rows(docs_df)
    assert group_by_shard(sharded_df).keys() <= set(range(8))
    assert_conflicting_columns_preserved(sharded_df)


def test_shard_files_preserve_row_order(spark, tmp_path):
    sharded_df = shard_documents(documents(spark, map(str, range(500))), 2)
    write_shards(sharded_df, f"{tmp_path}/out")
    for shard, shard_rows in group_by_shard(sharded_df).items():
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        stored_ids = [
            doc_id
            for file in files
            for doc_id in pq.read_table(file)["doc_id"].to_pylist()
        ]
        assert len(files) > 1 and stored_ids == [row.doc_id for row in shard_rows]


@pytest.mark.parametrize("distinct", [0, 1500])
def test_duplicate_rows_are_distributed_across_shards_and_tasks(spark, distinct):
    records = [(7, "same " * 4, "en", "web")] * 1500 + [(None, None, None, None)] * 1500
    records += [(n, f"text {n}", "en", "web") for n in range(distinct)]
    docs_df = create_df(spark, DOCUMENTS_SCHEMA, records).repartition(5)
    sharded_df = shard_documents(with_conflicting_columns(docs_df), 8)
    assert not any(
        keyword in get_physical_plan(sharded_df) for keyword in ("Python", "Arrow")
    )
    sizes = [
        sum(len(row.text or "") + 1 for row in shard_rows)
        for shard_rows in group_by_shard(sharded_df).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.01)
    assert rows(sharded_df, *docs_df.columns) == rows(docs_df)
    resharded_df = shard_documents(docs_df.repartition(3), 8)
    assert rows(resharded_df) == rows(sharded_df, *resharded_df.columns)
