"""Link the members of each group by a pairwise predicate, without materializing all pairs.

Groups are split into *blocks* of bounded weight. A task processes *tiles* of one or two blocks,
compares only pairs that are not yet connected, and emits a spanning forest. Two passes cover
every pair:

1. Each block is linked internally and to a few *anchors* replicated to all blocks of its group.
   A very large group of near-duplicates becomes one component here, at linear cost.
2. In multi-block groups, members outside the largest component are then compared with all others.
"""

from collections.abc import Callable, Iterable
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.arrays import offsets_to_run_ids, run_offsets
from holdlake.llm.columns import assign_block
from holdlake.llm.components import LINK_SCHEMA, UnionFind, connected_components
from holdlake.llm.workers import Batches, map_batches, rebatch_by_key
from holdlake.operators.sizing import broadcast_if_small
from holdlake.scratch import materialize
from holdlake.session import get_shuffle_partitions

# Takes two arrays of row indices and returns a Boolean mask of the linked pairs.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ANCHORS = 16
_FIRST_STEPS = 3


def link_within_groups(
    members: DataFrame,
    weight: Column,
    make_predicate: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Return the connected components (``node``, ``root``) of linked pairs that share a ``group``.

    Args:
        members: a materialized table of ``group``, ``node`` and any columns the predicate needs.
        weight: the fraction of a block that a member occupies.
        make_predicate: builds the pair predicate for a batch of rows from ``members``.
    """
    large_groups = materialize(
        members.groupBy("group")
        .agg(F.count("*").alias("_members"), F.ceil(F.sum(weight)).alias("_blocks"))
        .filter(F.col("_blocks") > 1)
    )
    if large_groups.isEmpty():
        return connected_components(
            _link_tiles(members, F.lit([0]), F.col("node"), make_predicate)
        )
    large_groups = broadcast_if_small(large_groups)
    num_blocks = F.coalesce("_blocks", F.lit(1))
    num_anchors = F.least(F.lit(_ANCHORS), F.floor(F.col("_members") / num_blocks))
    is_anchor = assign_block(-F.col("node"), "_members") < num_anchors
    tiles = F.when(is_anchor, _index_sequence(num_blocks)).otherwise(
        F.array(assign_block("node", num_blocks))
    )
    members_with_counts = members.join(large_groups, "group", "left")
    roots = connected_components(
        _link_tiles(members_with_counts, tiles, F.col("node"), make_predicate)
    )

    large_group_members = (
        members.join(large_groups, "group", "semi")
        .join(broadcast_if_small(roots), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    cross_block_links = materialize(
        _link_across_blocks(large_group_members, weight, make_predicate)
    )
    return (
        roots
        if cross_block_links.isEmpty()
        else connected_components(roots.union(cross_block_links))
    )


def _link_across_blocks(
    members: DataFrame,
    weight: Column,
    make_predicate: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Compare each block outside a group's *core* (largest component) with every other block."""
    non_core_block_count = F.greatest(
        F.ceil(F.sum("weight") - F.max("weight")), F.lit(1)
    )
    layouts = materialize(
        members.groupBy("group", "root")
        .agg(F.sum(weight).alias("weight"))
        .groupBy("group")
        .agg(
            F.max_by("root", "weight").alias("_core"),
            F.ceil(F.max("weight")).alias("_core_blocks"),
            F.when(F.count("*") > 1, non_core_block_count).alias("_loose_blocks"),
        )
        .dropna()
    )
    num_non_core = F.col("_loose_blocks")
    num_core = F.col("_core_blocks")
    in_core = F.col("root") == F.col("_core")
    block = F.when(in_core, num_non_core + assign_block("node", num_core)).otherwise(
        assign_block("node", num_non_core)
    )
    other_blocks = F.array_remove(
        _index_sequence(
            F.when(in_core, num_non_core).otherwise(num_non_core + num_core)
        ),
        block,
    )
    tiles = F.transform(other_blocks, lambda other: F.sort_array(F.array(block, other)))
    members_with_layout = members.join(broadcast_if_small(layouts), "group")
    return _link_tiles(members_with_layout, tiles, F.col("root"), make_predicate)


def _link_tiles(
    members: DataFrame,
    tiles: Column,
    component: Column,
    make_predicate: Callable[[pa.Table], PairPredicate],
) -> DataFrame:
    """Replicate each member to its ``tiles`` in its group, and link the components in each tile."""

    def link_partition(batches: Batches) -> Batches:
        for table in rebatch_by_key(batches, "tile"):
            yield _spanning_forest(table, make_predicate(table)).links()

    tiled_df = (
        members.withColumn("tile", F.explode(tiles))
        .withColumns({"tile": F.xxhash64("group", "tile"), "node": component})
        .drop(
            "group", "root", *(name for name in members.columns if name.startswith("_"))
        )
        .repartition(get_shuffle_partitions(members.sparkSession), "tile")
        .sortWithinPartitions("tile")
    )
    return map_batches(tiled_df, link_partition, LINK_SCHEMA)


def _spanning_forest(table: pa.Table, is_linked: PairPredicate) -> UnionFind:
    """Build a spanning forest by comparing rows 1, 2, 3, ... positions apart in all tiles at once.

    The first few steps connect most of a tile of duplicates. Its largest component is then sorted
    to the end, and only the rows before it are compared with all others.
    """
    offsets = run_offsets(table["tile"].to_numpy())
    forest = UnionFind(table["node"].to_numpy())
    tile_ids = offsets_to_run_ids(offsets)
    last_in_tile = offsets[1:][tile_ids] - 1

    def link_pairs(
        order: np.ndarray, positions: np.ndarray, gaps: Iterable[int]
    ) -> None:
        for gap in gaps:
            positions = positions[positions + gap <= last_in_tile[positions]]
            if not len(positions):
                return
            candidates = positions[
                forest.apart(order[positions], order[positions + gap])
            ]
            if len(candidates):
                matches = candidates[
                    is_linked(order[candidates], order[candidates + gap])
                ]
                forest.unite(order[matches], order[matches + gap])

    row_indices = np.arange(len(table))
    link_pairs(row_indices, row_indices, range(1, _FIRST_STEPS + 1))
    roots = forest.trees(row_indices)
    order = np.lexsort((roots, np.bincount(roots)[roots], tile_ids))
    is_pending = (roots[order] != roots[order[last_in_tile]]) & (
        last_in_tile - offsets[tile_ids] > _FIRST_STEPS
    )
    link_pairs(order, np.flatnonzero(is_pending), count(1))
    return forest


def _index_sequence(length: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), length - 1)
