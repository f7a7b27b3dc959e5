"""Analyse the movement of floating copies between branches.

A copy stays at the branch where it is returned, so two consecutive checkouts of the same copy
define a *move*. The source and destination of a move may be the same branch.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from holdlake.functions.days import (
    TIME_OF_DAY_MODULUS,
    div,
    is_valid_time,
    time_to_date,
)
from holdlake.operators.ordering import with_previous_row
from holdlake.operators.sizing import (
    HOT_KEY_ROWS,
    coalesce_if_small,
    find_hot_keys,
    split_by_keys,
)
from holdlake.scratch import checkpoint, materialize

_LOAN_ORDER = ("checkout_time", "branch_code")
_ROUTE = ("from_branch", "to_branch")


def moves_per_copy(checkouts: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Count ``moves`` and sum elapsed ``days`` per copy, ``from_branch`` and ``to_branch``.

    Duplicate checkouts count once. A copy's first checkout has a null ``from_branch``.
    """
    gap_days = F.datediff(time_to_date("checkout_time"), time_to_date("previous_time"))
    # Aggregate before the union to reuse the shuffle that sorted each DataFrame's checkouts.
    regular_moves, hot_moves = (
        df.groupBy("item_id", *_ROUTE).agg(
            F.count("*").alias("moves"), F.sum(gap_days).alias("days")
        )
        for df in _consecutive_checkouts(checkouts, hot_rows)
    )
    return regular_moves.unionByName(hot_moves)


def move_statistics(checkouts: DataFrame) -> DataFrame:
    """Return the move count, distinct copy count and mean gap in days per branch pair."""
    return (
        moves_per_copy(checkouts)
        .filter(F.col("from_branch").isNotNull())
        .groupBy(*_ROUTE)
        .agg(
            F.sum("moves").alias("move_count"),
            F.count("*").alias("item_count"),
            (F.sum("days") / F.sum("moves")).alias("mean_gap_days"),
        )
    )


def stock_projection(checkouts: DataFrame, steps: int = 20) -> DataFrame:
    """Return each branch's current share of copies and its projected share after ``steps`` moves.

    Models historical moves as a Markov chain. Each edge holds the share of its source branch. A
    step sums the inflow to each branch, then propagates that sum from the branch's self-loop to
    its other outgoing edges.
    """
    src_window = Window.partitionBy("from_branch")
    dst_window = Window.partitionBy("to_branch")
    is_self_loop = F.col("from_branch") == F.col("to_branch")
    route_counts = _move_counts_by_route(checkouts)
    total_copies = (
        route_counts.filter(F.col("from_branch").isNull()).agg(F.sum("moves")).scalar()
    )
    departures = F.sum("moves").over(src_window)
    # Every checkout except a copy's last starts a move, so stock is arrivals minus departures.
    current_share = (F.sum("moves").over(dst_window) - departures) / total_copies
    transition_prob = F.coalesce(
        F.try_divide("moves", departures), is_self_loop.cast("double")
    )
    edges = coalesce_if_small(
        route_counts.union(route_counts.select("to_branch", "to_branch", F.lit(0)))
        .groupBy(*_ROUTE)
        .agg(F.sum("moves").alias("moves"))
        .withColumns({"current_share": current_share, "chance": transition_prob})
        .filter(F.col("from_branch").isNotNull())
    ).withColumn("projected_share", F.col("current_share"))

    src_share = F.max(F.when(is_self_loop, F.col("projected_share"))).over(src_window)
    inflow = F.sum(F.col("carried") * F.col("chance")).over(dst_window)
    for _ in range(steps):
        edges = edges.withColumn("carried", src_share).withColumn(
            "projected_share", inflow
        )
    branch = F.col("to_branch").alias("branch_code")
    return edges.filter(is_self_loop).select(branch, "current_share", "projected_share")


def exchange_groups(checkouts: DataFrame) -> DataFrame:
    """Find each branch's main exchange partner and its connected component in the partner graph."""
    route_counts = _move_counts_by_route(checkouts)
    cross_branch_routes = route_counts.filter(
        F.col("from_branch") != F.col("to_branch")
    )
    main_partner = F.min(F.struct(-F.col("exchange"), "partner"))["partner"]
    partners = (
        cross_branch_routes.toDF("branch_code", "partner", "moves")
        .unionByName(cross_branch_routes.toDF("partner", "branch_code", "moves"))
        .groupBy("branch_code", "partner")
        .agg(F.sum("moves").alias("exchange"))
        .groupBy("branch_code")
        .agg(main_partner.alias("main_partner"))
    )
    branches = route_counts.select(F.col("to_branch").alias("branch_code")).distinct()
    component_window = Window.partitionBy("core")
    return _with_component_id(branches.join(partners, "branch_code", "left")).select(
        "branch_code",
        "main_partner",
        F.min("branch_code").over(component_window).alias("group_code"),
        F.count("*").over(component_window).alias("group_size"),
    )


def _consecutive_checkouts(
    checkouts: DataFrame, hot_rows: int = HOT_KEY_ROWS
) -> list[DataFrame]:
    """Pair each distinct checkout with the previous checkout of the same item.

    Returns two DataFrames: one for regular items, which need a single shuffle, and one for hot
    keys (shared barcodes), which are sorted one day at a time to avoid skew.
    """
    valid_checkouts = checkouts.dropna().filter(is_valid_time("checkout_time"))
    hot_keys = find_hot_keys(checkouts, "item_id", hot_rows)
    regular_df, hot_df = split_by_keys(valid_checkouts, hot_keys)
    if hot_keys is not None:
        # The per-day sort reads its input twice, so materialize to avoid rescanning all checkouts.
        hot_df = materialize(hot_df.distinct())

    current = F.struct(*_LOAN_ORDER)
    previous = F.lag(current).over(Window.partitionBy("item_id").orderBy(*_LOAN_ORDER))
    regular_pairs = regular_df.withColumn("previous", previous).filter(
        ~current.eqNullSafe(F.col("previous"))
    )
    day = div("checkout_time", TIME_OF_DAY_MODULUS)
    hot_pairs = with_previous_row(hot_df, ["item_id"], _LOAN_ORDER, day)
    move_cols = {
        "from_branch": F.col("previous.branch_code"),
        "to_branch": F.col("branch_code"),
        "previous_time": F.col("previous.checkout_time"),
    }
    return [regular_pairs.withColumns(move_cols), hot_pairs.withColumns(move_cols)]


def _move_counts_by_route(checkouts: DataFrame) -> DataFrame:
    """Count ``moves`` per ``from_branch`` (null for first checkouts) and ``to_branch``."""
    regular_pairs, hot_pairs = _consecutive_checkouts(checkouts)
    by_route = regular_pairs.unionByName(hot_pairs).groupBy(*_ROUTE)
    return coalesce_if_small(by_route.agg(F.count("*").alias("moves")))


def _with_component_id(edges: DataFrame) -> DataFrame:
    """Add ``core``, the id of each branch's connected component in the main partner graph.

    Exchange volume never decreases along a chain of main partners, so each chain ends in a pair of
    mutual partners. Pointer jumping runs until every pointer reaches such a pair, which takes
    O(log n) iterations, where n is the length of the longest chain.
    """
    pointers = checkpoint(
        edges.withColumn("target", F.coalesce("main_partner", "branch_code"))
    )
    while True:
        next_hops = pointers.select("branch_code", "main_partner", "target").toDF(
            "target", "its_partner", "its_target"
        )
        pointers = checkpoint(
            pointers.join(next_hops, "target").select(
                "branch_code",
                "main_partner",
                F.col("its_target").alias("target"),
                F.least("target", "its_partner").alias("core"),
                (F.col("its_target") != F.col("target")).alias("moved"),
            )
        )
        if pointers.filter("moved").isEmpty():
            return pointers
