"""Tests for the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql import functions as F

from holdlake.analytics import queries as analytics
from holdlake.analytics.floating import moves_per_copy
from holdlake.audits import queries as audits
from holdlake.functions.days import DayRange
from holdlake.operators.filters import split_at_milestone
from holdlake.operators.keys import deduplicate_by_key
from holdlake.operators.parsing import (
    check_activity,
    parse_activity,
    rejected,
    parse_valid_lines,
)
from holdlake.operators.sizing import HOT_KEY_ROWS
from holdlake.plans import queries as jobs
from holdlake.plans.reports import count_checkouts_by_branch, count_holds_by_branch
from holdlake.plans.requests import count_checkouts_in_ranges, split_requests
from holdlake.sources.captured import join_file_metadata
from holdlake.sources.tables import Tables
from tests.support import (
    get_data_folder,
    write_activity_file,
    make_hold,
    line,
    get_physical_plan,
    rows,
    settings,
)

YEAR = DayRange.years(2018)


@pytest.fixture(autouse=True)
def as_on_large_tables(spark):
    conf_overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.maxMetadataStringLength": "2000",
    }
    with settings(spark, conf_overrides):
        yield


@pytest.fixture
def tables(spark):
    return Tables(spark, get_data_folder("sf0.001"))


def test_holds_report_reads_four_columns_and_shuffles_once(tables):
    plan = get_physical_plan(count_holds_by_branch(tables.holds, YEAR))
    assert "GreaterThanOrEqual(date_inactive,20180101)" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 4
    assert plan.count("Exchange") == 1


def test_checkouts_are_filtered_and_aggregated_before_catalog_join(tables):
    plan = get_physical_plan(
        count_checkouts_by_branch(tables.checkouts, tables.catalog, YEAR)
    )
    assert "LessThanOrEqual(checkout_time,20181231000000)" in plan
    assert "Broadcast" not in plan
    assert plan.index("Join") < plan.index("partial_count")


def test_batch_filters_prune_partitions(lake, holds_of):
    lake.store.append(
        holds_of([make_hold(date_inserted=20180101), make_hold(date_inserted=20180102)])
    )
    expired_df, _ = split_at_milestone(lake.store.read(), 20180101)
    assert re.search(
        r"PartitionFilters: \[[^]]*<= 20180101", get_physical_plan(expired_df)
    )
    assert len(lake.store.read(lambda batch: batch == 20180102).inputFiles()) == 1


def test_parsing_validates_and_splits_each_line_once_for_all_columns(tables):
    lines_df = join_file_metadata(tables.activity_files, tables.activity_lines)
    check_plan = get_physical_plan(
        rejected(check_activity(lines_df)).drop("reject_reason")
    )
    parse_plan = get_physical_plan(
        parse_activity(lines_df).where("pickup_notices < date_notified")
    )
    assert "Generate" not in check_plan
    assert parse_plan.count("[+-]?") == check_plan.count("[+-]?")
    assert parse_plan.count("split(") == check_plan.count("split(") + 1


def test_batch_date_is_extracted_once_per_archived_line(tables):
    check_plan = get_physical_plan(
        rejected(check_activity(tables.archive_lines)).drop("reject_reason")
    )
    parse_plan = get_physical_plan(
        parse_activity(tables.archive_lines).where("pickup_notices < date_inserted")
    )
    (generate_node,) = re.findall("Generate .*", check_plan)
    assert "split(" not in generate_node
    assert parse_plan.count("[0-9]{8}") == check_plan.count("[0-9]{8}") == 1
    assert parse_plan.count("[+-]?") == check_plan.count("[+-]?")
    assert parse_plan.count("split(") == check_plan.count("split(") + 1


def test_load_does_not_revalidate_lines_after_reading(lake):
    write_activity_file(lake.landing.root, "20180111.lst", [line(), "torn"])
    intake = lake.landing.take(lake.landing.deliveries())
    assert "[+-]?" not in get_physical_plan(rejected(intake.lines)) + get_physical_plan(
        parse_valid_lines(intake.lines)
    )
    assert "FileScan" not in get_physical_plan(intake.splits)


def test_requests_shuffle_regular_keys_once_and_broadcast_join_hot_keys(spark, tables):
    hot_key_row = [20180615120000, "NORTH", tables.catalog.first().item_id]
    checkouts = tables.checkouts.union(
        spark.range(3 * HOT_KEY_ROWS).select(*map(F.lit, hot_key_row))
    )
    raw_requests = spark.sql("VALUES (1, 'checkouts', '20180101,20181231')")
    valid_requests, _ = split_requests(raw_requests.toDF(*tables.job_requests.columns))
    counts_df = count_checkouts_in_ranges(valid_requests, checkouts, tables.catalog)
    plan = get_physical_plan(counts_df)
    # One of the two shuffles is on the catalog side of the join.
    assert len(re.findall(r"hashpartitioning\([^)]*item_id", plan)) == 2
    assert re.search("BroadcastHashJoin .* Inner", plan) and "UDF" not in plan
    expected = rows(count_checkouts_by_branch(checkouts, tables.catalog, YEAR))
    assert rows(counts_df, "branch_code", "item_type", "row_count") == expected


def test_moves_per_copy_does_not_rescan_checkouts_for_hot_keys(tables):
    plan = get_physical_plan(moves_per_copy(tables.checkouts, hot_rows=100))
    assert plan.count("checkouts.parquet") == 1 and "Union" in plan


def test_rankings_apply_window_group_limit_before_shuffle(spark, tables):
    for ranked_df in (
        deduplicate_by_key(tables.holds, ["item_type"]),
        analytics.top_items_per_branch(spark, tables.folder),
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_physical_plan(ranked_df))


@pytest.mark.parametrize(
    "query",
    [jobs.hold_lookups, audits.history_quality_checks, audits.identical_batches],
)
def test_multi_metric_queries_use_single_scan(spark, tables, query):
    assert get_physical_plan(query(spark, tables.folder)).count("FileScan") == 1


@pytest.mark.parametrize(
    "query",
    [
        jobs.purge_preview,
        audits.key_conflicts,
        audits.similar_batches,
        audits.unusual_branch_days,
        analytics.collection_swap_plan,
        analytics.daily_hold_backlog,
        analytics.floating_candidates,
        analytics.hold_share_by_year,
        analytics.match_holds_to_checkouts,
        analytics.monthly_hold_trend,
        analytics.open_hold_queues,
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(spark, tables, query):
    plan = get_physical_plan(query(spark, tables.folder))
    assert not re.search("Cartesian|NestedLoop|EvalPython|InPandas", plan)
