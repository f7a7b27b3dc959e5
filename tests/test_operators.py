"""Test that skew-handling operators match the results computed without splitting large groups."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdlake.functions.days import div
from holdlake.operators import ordering, series, sizing
from holdlake.operators.joins import attach_item_type
from holdlake.schema import ACTIVITY_LINES, INTEGER, TEXT, struct_of
from holdlake.sources.frames import create_local_df
from tests.support import sort_rows, get_physical_plan, rows, settings

KEY_VALUE_SCHEMA = struct_of(key=TEXT, value=INTEGER)


@pytest.fixture(scope="module")
def groups():
    rng = random.Random(1)
    sizes = {"hot": 400, "few": 5, "one": 1, None: 30}
    return {
        key: sorted(rng.sample(range(-500, 500), size)) for key, size in sizes.items()
    }


@pytest.fixture(scope="module")
def keyed(spark, groups):
    pairs = [(key, value) for key, values in groups.items() for value in values]
    return create_local_df(
        spark, random.Random(2).sample(pairs, len(pairs)), KEY_VALUE_SCHEMA
    )


@pytest.mark.parametrize("block_width", [1, 37, 10**6])
def test_line_numbers_are_independent_of_block_width(spark, groups, block_width):
    files = list(enumerate(groups.values()))
    lines = [
        (file_id, pos, str(pos)) for file_id, positions in files for pos in positions
    ]
    numbered = ordering.number_lines(
        create_local_df(spark, lines, ACTIVITY_LINES), block_width
    )
    assert rows(numbered, "file_id", "line_id", "line_text") == [
        (file_id, i, str(pos))
        for file_id, positions in files
        for i, pos in enumerate(positions, 1)
    ]


def test_row_numbers_are_consecutive_across_range_partitions(spark, keyed, groups):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered = ordering.number_rows(keyed, ["key"], [F.desc("value")], "place")
    assert rows(numbered) == sort_rows(
        (key, value, i)
        for key in groups
        for i, value in enumerate(reversed(groups[key]), 1)
    )


@pytest.mark.parametrize("block_width", [1, 3, 50, 10**6])
def test_finds_previous_row_across_block_boundaries(keyed, groups, block_width):
    lagged = ordering.with_previous_row(
        keyed, ["key"], ["value"], div("value", block_width)
    )
    assert rows(lagged, "key", "value", "previous.value") == sort_rows(
        (key, *pair)
        for key, values in groups.items()
        for pair in zip(values, [None, *values])
    )


def test_repeat_rows_matches_count_column(spark):
    counts = {"none": 0, "one": 1, "block": 4, "over": 5, "twice": 8, None: 23}
    repeated = ordering.repeat_rows(
        create_local_df(spark, counts.items(), KEY_VALUE_SCHEMA), "value", 4
    )
    assert Counter(row.key for row in repeated.collect()) == Counter(counts)


def test_split_isolates_hot_keys_without_losing_rows(keyed):
    regular_df, hot_df = sizing.split_by_keys(
        keyed, sizing.find_hot_keys(keyed, "key", hot_rows=100)
    )
    assert {row.key for row in hot_df.collect()} == {"hot"}
    assert rows(regular_df.union(hot_df)) == rows(keyed)


def test_split_without_hot_keys_returns_all_rows_as_regular(keyed):
    regular_df, hot_df = sizing.split_by_keys(keyed, sizing.find_hot_keys(keyed, "key"))
    assert (rows(regular_df), rows(hot_df)) == (rows(keyed), [])


def test_attach_item_type_uses_broadcast_join_for_hot_keys(
    spark, checkouts_of, catalog_of
):
    checkouts = checkouts_of(
        [(1, "A", 7)] * 300 + [(2, None, 8)] * 300 + [(3, "B", 9), (4, "B", None)]
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = attach_item_type(
            checkouts, catalog_of([(7, "SHARED"), (9, None)]), hot_rows=100
        )
        assert "BroadcastHashJoin" in get_physical_plan(
            joined
        ) and "SortMergeJoin" in get_physical_plan(joined)
        assert rows(joined) == [(7, 1, "A", "SHARED")] * 300 + [(9, 3, "B", None)]


def test_broadcasts_or_coalesces_only_within_row_threshold(spark):
    facts = spark.range(1000)
    lookup = spark.range(0, 10, numPartitions=3)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in get_physical_plan(
            facts.join(sizing.broadcast_if_small(lookup, 10), "id")
        )
        assert "Broadcast" not in get_physical_plan(
            facts.join(sizing.broadcast_if_small(lookup, 9), "id")
        )
    assert sizing.coalesce_if_small(lookup, 10).rdd.getNumPartitions() == 1
    assert sizing.coalesce_if_small(lookup, 9).rdd.getNumPartitions() == 3


def test_weighted_percentiles_use_nearest_rank(spark):
    histogram = [("a", 1, 5), ("a", 2, 4), ("a", 30, 1), (None, 7, 1)]
    df = create_local_df(
        spark, histogram, struct_of(key=TEXT, value=INTEGER, n=INTEGER)
    )
    percentiles = {"p50": 50, "p51": 51, "p90": 90, "p91": 91}
    assert rows(
        series.weighted_percentiles(df, ["key"], "value", "n", percentiles)
    ) == [
        (None, 7, 7, 7, 7),
        ("a", 1, 2, 2, 30),
    ]
