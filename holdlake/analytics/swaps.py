"""Plan swaps of low-circulation, other-language copies between branches.

This material is mostly found by browsing, so a copy that has stopped circulating at one branch
can reach new borrowers at another. The plan follows these rules:

* A copy must currently be located at a branch. It does not need any checkout history.
* A copy is *low-circulation* if its checkouts in the past year are below half its type's average.
* Both branches must have a hold share for the item type that is below the overall hold share.
* Swaps are one for one within an item type, so each branch's collection size is unchanged.
* A copy is never sent to a branch where it has been checked out before.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from holdlake.analytics.hold_share import (
    OTHER_LANGUAGE,
    share_by_branch_and_type,
    with_overall_share,
)
from holdlake.functions.days import (
    TIME_OF_DAY_MODULUS,
    DayRange,
    is_valid_time,
    parse_day,
    shift_day,
    time_to_date,
)
from holdlake.functions.text import branch_join_key, item_type_join_key
from holdlake.operators.ordering import number_rows
from holdlake.operators.sizing import prepare_lookup
from holdlake.scratch import materialize

LOOKBACK_DAYS = 365
LOW_CIRCULATION_RATIO = 0.5


def swap_plan(
    holds: DataFrame,
    checkouts: DataFrame,
    catalog: DataFrame,
    locations: DataFrame,
    item_types: DataFrame,
    run_day: int,
) -> DataFrame:
    """Return one row per copy to transfer, with its destination and swap partner.

    ``idle_days`` is the number of days since the copy's last checkout, or null if it has none.
    """
    lookback = DayRange(shift_day(run_day, -LOOKBACK_DAYS), shift_day(run_day, -1))
    other_language_types = item_types.filter(F.col("language_group") == OTHER_LANGUAGE)
    copies = catalog.join(other_language_types, "item_type", "semi")
    loan_stats = _loan_stats_by_copy_and_branch(checkouts, copies, lookback)

    high_hold_share = prepare_lookup(
        with_overall_share(
            share_by_branch_and_type(holds, checkouts, catalog, lookback)
        )
        .filter(
            (F.col("hold_share") >= F.col("overall_share"))
            & (F.col("filled_holds") > 0)
        )
        .select(
            F.col("branch_code").alias("held_at"), F.col("item_type").alias("held_type")
        )
    )
    join_condition = [
        branch_join_key("branch_code") == F.col("held_at"),
        item_type_join_key() == F.col("held_type"),
    ]
    moves = pair_across_branches(
        _low_circulation_copies(copies, loan_stats, locations, run_day).join(
            high_hold_share, join_condition, "anti"
        )
    )

    previous_branches = loan_stats.select("item_id", "branch_code")
    for join_keys in (["item_id", "to_branch"], ["partner_item_id", "from_branch"]):
        moves = moves.join(previous_branches.toDF(*join_keys), join_keys, "anti")
    route_columns = (
        "item_type",
        "item_id",
        "from_branch",
        "to_branch",
        "partner_item_id",
    )
    return moves.select(*route_columns, "recent_loans", "idle_days")


def pair_across_branches(copies: DataFrame) -> DataFrame:
    """Pair as many copies as possible with a copy of the same item type at another branch.

    Copies of each type are sorted by branch and paired at a fixed row offset, which avoids
    pairwise comparisons. The offset is at least the largest per-branch count, so partners are
    always at different branches and each branch ships to only a few others.
    """
    numbered = number_rows(copies, ["item_type"], ["branch_code", "item_id"], "place")
    offsets = prepare_lookup(
        numbered.groupBy("item_type", "branch_code")
        .count()
        .groupBy("item_type")
        .agg(F.greatest(F.ceil(F.sum("count") / 2), F.max("count")).alias("distance"))
    )
    pair_assignments = numbered.join(offsets, "item_type").withColumn(
        "pair", F.col("place") % F.col("distance")
    )
    partners = pair_assignments.select(
        "item_type",
        "pair",
        F.col("item_id").alias("partner_item_id"),
        F.col("branch_code").alias("to_branch"),
    )
    return (
        pair_assignments.withColumnRenamed("branch_code", "from_branch")
        .join(partners, ["item_type", "pair"])
        .filter(F.col("item_id") != F.col("partner_item_id"))
        .drop("place", "distance", "pair")
    )


def _loan_stats_by_copy_and_branch(
    checkouts: DataFrame, copies: DataFrame, lookback: DayRange
) -> DataFrame:
    """Return the loan count in ``lookback`` and the latest checkout time per copy and branch."""
    return materialize(
        checkouts.filter(
            F.col("checkout_time") < (lookback.end + 1) * TIME_OF_DAY_MODULUS
        )
        .filter((F.trim("branch_code") != "") & is_valid_time("checkout_time"))
        .groupBy("item_id", "branch_code")
        .agg(
            F.count_if(lookback.has_time("checkout_time")).alias("recent_loans"),
            F.max("checkout_time").alias("last_time"),
        )
        .join(copies, "item_id", "semi")
    )


def _low_circulation_copies(
    copies: DataFrame, loan_stats: DataFrame, locations: DataFrame, run_day: int
) -> DataFrame:
    loans_by_copy = loan_stats.groupBy("item_id").agg(
        F.max("last_time").alias("last_time"),
        F.sum("recent_loans").alias("recent_loans"),
    )
    copy_stats = copies.join(loans_by_copy, "item_id", "left").fillna(
        0, ["recent_loans"]
    )
    type_averages = prepare_lookup(
        copy_stats.groupBy("item_type").agg(F.avg("recent_loans").alias("average"))
    )
    idle_days = F.datediff(F.lit(parse_day(run_day)), time_to_date("last_time")).cast(
        "long"
    )
    return (
        copy_stats.join(type_averages, "item_type")
        .filter(F.col("recent_loans") < LOW_CIRCULATION_RATIO * F.col("average"))
        .join(locations.withColumnRenamed("current_branch", "branch_code"), "item_id")
        .filter(F.trim("branch_code") != "")
        .select(
            "item_id",
            "item_type",
            "branch_code",
            "recent_loans",
            idle_days.alias("idle_days"),
        )
    )
