"""Tests that sketch- and sample-based estimates are within tolerance of the exact results."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql import functions as F

from holdlake.analytics import queries
from holdlake.analytics.estimates import frequent_items
from holdlake.analytics.sql import EXACT_DISTINCT_ITEMS, WAITED_HOLDS
from holdlake.audits.queries import similar_batches
from holdlake.audits.repeats import find_resent_batches, find_similar_batch_pairs
from holdlake.audits.sql import BATCH_SIMILARITIES
from holdlake.plans.sql import CHECKOUTS_REPORT
from tests.support import get_data_folder, make_hold, rows, run_sql


@pytest.fixture(params=["sample", "hostile"])
def folder(request, hostile_folder):
    return get_data_folder("sf0.1") if request.param == "sample" else hostile_folder


def index_by_pair(records) -> dict:
    return {tuple(row[:2]): tuple(row[2:]) for row in records}


def test_distinct_item_counts_are_within_five_percent(spark, folder):
    exact = index_by_pair(run_sql(folder, EXACT_DISTINCT_ITEMS).fetchall())
    estimated = index_by_pair(queries.approx_distinct_items(spark, folder).collect())
    assert estimated.keys() == exact.keys()
    for key, (checkout_count, distinct_count) in exact.items():
        assert estimated[key][0] == checkout_count
        assert abs(estimated[key][1] - distinct_count) <= max(0.05 * distinct_count, 2)


def test_wait_percentile_rank_error_is_within_half_a_percent(spark, folder):
    statement = (
        f"SELECT item_type, list_sort(list(wait_days)) FROM ({WAITED_HOLDS}) GROUP BY 1"
    )
    waits = dict(run_sql(folder, statement).fetchall())
    estimated = index_by_pair(queries.approx_wait_quantiles(spark, folder).collect())
    assert estimated.keys() == {
        (item_type, percentile) for item_type in waits for percentile in (50, 90, 99)
    }
    for (item_type, percentile), (count, wait) in estimated.items():
        assert count == len(waits[item_type]) and wait in waits[item_type]
        assert (
            bisect_left(waits[item_type], wait)
            <= (percentile / 100 + 0.005) * count + 1
        )
        assert (
            bisect_right(waits[item_type], wait)
            >= (percentile / 100 - 0.005) * count - 1
        )


def test_finds_frequent_items_when_sketches_overflow(checkouts_of):
    heavy_hitters = {-1: 60_000, -2: 260, -3: 251, -4: 180, -5: 120}
    items = [*Counter(heavy_hitters).elements(), *range(189_189)]
    random.Random(3).shuffle(items)
    checkouts_df = checkouts_of(
        [(None, None, item) for item in [*items, None]]
    ).coalesce(2)
    estimated = {row.item_id: row for row in frequent_items(checkouts_df).collect()}
    assert {-1, -2, -3} <= estimated.keys() <= {-1, -2, -3, -4}
    for item, row in estimated.items():
        assert row.total_checkouts == len(items) == 250_000
        assert abs(row.estimated_checkouts - heavy_hitters[item]) <= len(items) / 2000


def test_sampled_report_is_within_sampling_error(spark, folder):
    exact = {
        key: count
        for key, (count, _) in index_by_pair(
            run_sql(folder, CHECKOUTS_REPORT).fetchall()
        ).items()
    }
    sampled = index_by_pair(queries.sampled_checkouts_report(spark, folder).collect())
    assert sampled.keys() <= exact.keys()
    for key, count in exact.items():
        sample_count, estimate = sampled.get(key, (0, 0))
        assert sample_count <= count and estimate == 10 * sample_count
        assert abs(estimate - count) <= 18 * math.sqrt(count) + 50
    total = sum(exact.values())
    assert abs(
        sum(estimate for _, estimate in sampled.values()) - total
    ) <= 12 * math.sqrt(total)


def test_similar_batches_match_exact_pairwise_comparison(spark, folder):
    exact = index_by_pair(run_sql(folder, BATCH_SIMILARITIES).fetchall())
    estimated = index_by_pair(similar_batches(spark, folder).collect())
    expected_pairs = {
        pair for pair, (similarity,) in exact.items() if similarity >= 0.6
    }
    assert expected_pairs and expected_pairs <= estimated.keys()
    for pair, (estimate,) in estimated.items():
        assert estimate == pytest.approx(exact[pair][0], abs=0.03)


def test_estimates_similarity_for_batches_exceeding_sketch_size(holds_of):
    first_values = F.explode(F.lit([0, 10_000, 36_000])).alias("first_value")
    batches_df = (
        holds_of([make_hold()])
        .select("*", first_values)
        .withColumn("date_inserted", F.col("first_value"))
        .withColumn(
            "pickup_notices",
            F.explode(F.sequence("first_value", F.col("first_value") + 39_999)),
        )
    )
    assert rows(find_similar_batch_pairs(batches_df)) == [
        (0, 10_000, pytest.approx(0.6, abs=0.03))
    ]


def test_duplicate_batches_require_matching_payload_counts_and_null_positions(holds_of):
    a = {"date_notified": None, "date_available": 5}
    b = {"date_notified": 5, "date_available": None}
    payloads_by_batch = {
        1: [a, a, b],
        2: [b, a, a],
        3: [a, b, b],
        4: [a, a, a],
        5: [a, b, a],
    }
    payloads_by_batch |= {6: [{"item_type": None}], 7: [{"item_type": ""}]}
    holds = [
        make_hold(date_inserted=batch, line_id=index + batch, **overrides)
        for batch in payloads_by_batch
        for index, overrides in enumerate(payloads_by_batch[batch])
    ]
    assert rows(find_resent_batches(holds_of(holds))) == [(2, 1, 3), (5, 1, 3)]
