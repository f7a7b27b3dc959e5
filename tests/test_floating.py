"""Tests for copy movements between branches and the collection swap plan."""

from collections import Counter

import pytest

from holdlake.analytics import floating
from holdlake.analytics.queries import collection_swap_plan
from holdlake.analytics.sql import DATED_CHECKOUTS
from holdlake.analytics.swaps import pair_across_branches, swap_plan
from holdlake.schema import COPY_LOCATIONS, INTEGER, ITEM_TYPES, TEXT, struct_of
from holdlake.sources.frames import create_local_df
from holdlake.sources.tables import Tables
from tests.support import get_data_folder, make_hold, rows, run_sql


def make_route_checkouts(route_counts: dict[tuple[str, str], int]) -> list[tuple]:
    """Build checkout rows that move the given number of distinct copies along each route."""
    return [
        (checkout_time, branch, item_id)
        for item_id, route in enumerate(Counter(route_counts).elements())
        for checkout_time, branch in zip((20180101120000, 20180111120000), route)
    ]


def test_moves_per_copy_is_independent_of_hot_key_threshold(spark, hostile_folder):
    checkouts = Tables(spark, hostile_folder).checkouts
    expected = rows(floating.moves_per_copy(checkouts))
    assert rows(floating.moves_per_copy(checkouts, hot_rows=100)) == expected
    assert rows(floating.moves_per_copy(checkouts, hot_rows=1)) == expected


def test_long_branch_chain_forms_one_connected_component(checkouts_of):
    chain = "ABCDEFGHIJK"
    routes = {edge: weight for weight, edge in enumerate(zip(chain, chain[1:]), 1)}
    routes |= {("X", "Y"): 1, ("Y", "Z"): 1, ("Z", "X"): 1, ("ALONE", "ALONE"): 3}
    groups = floating.exchange_groups(checkouts_of(make_route_checkouts(routes)))
    assert Counter(rows(groups, "group_code", "group_size")) == {
        ("A", 11): 11,
        ("X", 3): 3,
        ("ALONE", 1): 1,
    }


def test_projected_stock_accumulates_in_absorbing_branch(checkouts_of):
    routes = {("A", "B"): 1, ("B", "SINK"): 1, ("C", "D"): 3, ("D", "C"): 1}
    projected = floating.stock_projection(
        checkouts_of(make_route_checkouts(routes)), steps=3
    )
    expected_sixths = {
        "A": (0, 0),
        "B": (1, 0),
        "SINK": (1, 2),
        "C": (1, 3),
        "D": (3, 1),
    }
    for branch, current_share, future_share in projected.collect():
        assert (current_share * 6, future_share * 6) == pytest.approx(
            expected_sixths.pop(branch)
        )
    assert not expected_sixths


def test_pairing_maximizes_cross_branch_pairs(spark):
    branches_by_type = {
        "even": "AABBCC",
        "odd": "ABC",
        "lopsided": "ABBBBBC",
        "one_branch": "AAA",
        "lone": "A",
    }
    copies = [
        (item_type, branch)
        for item_type, branches in branches_by_type.items()
        for branch in branches
    ]
    schema = struct_of(item_id=INTEGER, item_type=TEXT, branch_code=TEXT)
    df = create_local_df(
        spark, [(item_id, *copy) for item_id, copy in enumerate(copies)], schema
    )
    moves = pair_across_branches(df).collect()
    assert Counter(move.item_type for move in moves) == {
        "even": 6,
        "odd": 2,
        "lopsided": 4,
    }
    assert all(move.from_branch != move.to_branch for move in moves)


def test_swap_plan_excludes_branch_with_high_hold_share(
    spark, holds_of, checkouts_of, catalog_of
):
    stale = [
        (20170101120000, branch, item_id)
        for item_id, branch in enumerate(["A", "B", "HELD"])
    ]
    recent = [(20190101120000, "A", 8)] * 9 + [(20190101120000, "HELD", 9)]
    plan = swap_plan(
        holds_of(
            [
                make_hold(
                    pickup_library="HELD", item_type="LIVRE", date_inactive=20190101
                )
            ]
        ),
        checkouts_of(stale + recent),
        catalog_of([(item_id, "LIVRE") for item_id in range(10)]),
        create_local_df(
            spark, enumerate(["A", "B", "HELD", "C", "D", None, " "]), COPY_LOCATIONS
        ),
        create_local_df(spark, [("LIVRE", "adult", "other")], ITEM_TYPES),
        run_day=20190501,
    )
    assert rows(plan) == [
        ("LIVRE", 0, "A", "C", 3, 0, 850),
        ("LIVRE", 1, "B", "D", 4, 0, 850),
        ("LIVRE", 3, "C", "A", 0, 0, None),
        ("LIVRE", 4, "D", "B", 1, 0, None),
    ]


def test_swap_plan_satisfies_invariants_on_sample_data(spark):
    folder = get_data_folder("sf0.01")
    plan = collection_swap_plan(spark, folder).collect()
    moves = {move.item_id: move for move in plan}
    query = f"""
        SELECT item_id, (item_type, list(branch_code))
        FROM ({DATED_CHECKOUTS}) RIGHT JOIN catalog_copies USING (item_id)
        JOIN item_types USING (item_type)
        WHERE language_group = 'other' GROUP BY item_id, item_type"""
    histories = dict(run_sql(folder, query).fetchall())
    locations = dict(run_sql(folder, "FROM copy_locations").fetchall())

    assert len(moves) == len(plan) > 50
    for move in plan:
        item_type, branches = histories[move.item_id]
        partner = moves[move.partner_item_id]
        assert (
            move.from_branch == locations[move.item_id]
            and move.to_branch not in branches
        )
        assert move.item_type == partner.item_type == item_type
        assert (partner.partner_item_id, partner.to_branch) == (
            move.item_id,
            move.from_branch,
        )
