"""Split a table into sorted, byte-balanced shards by histogram sort, using only the DataFrame API.

A sample-based sort balances row counts, and only approximately. Here each pass counts the exact
bytes and rows between *probe* keys, and the next pass refines only the bins where a splitter is
still too far from its target. These passes read a narrow table of keys and sizes. The full rows
are shuffled once, at the end.

Each shard consists of several key *ranges*, one per task, so no task processes a whole shard. The
counts used to choose the splitters also give the starting slot of each range.
"""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.functions.days import div
from holdlake.llm.columns import unique_column_name
from holdlake.llm.repeats import with_occurrence_index
from holdlake.scratch import materialize
from holdlake.session import get_shuffle_partitions

TOLERANCE = 0.01
RANGE_BYTES = 1 << 28
# Each pass collects this many counts, or eight per splitter if that is more.
PROBES_PER_PASS = 1 << 12

_ID_BITS = 24
_MIN_KEY = -(1 << 63)


class _Splitter(NamedTuple):
    """A range boundary at ``key``, after ``rows_below`` rows; ``repeats_below`` share its key."""

    key: int
    rows_below: int
    repeats_below: int = 0


class _HistogramBin(NamedTuple):
    """Totals between two adjacent probes; ``low`` and ``high`` are the observed key bounds."""

    low: int
    high: int
    size: int
    rows: int


def document_size() -> Column:
    """Return a document's byte size in a shard: its UTF-8 text, if any, plus a separator."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1


def shard_documents(
    docs: DataFrame, num_shards: int, *, tolerance: float = TOLERANCE, seed: int = 0
) -> DataFrame:
    """Shuffle documents by a seeded hash and add ``shard`` and ``slot`` (position in the shard).

    Duplicate texts stay adjacent and are split only when balance requires it. The same applies to
    rows with identical id and text, null or not; each gets its own slot. A null text counts as one
    byte. With fewer documents than shards, some shards stay empty.
    """
    text_hash = F.shiftleft(F.xxhash64(F.lit(seed), "text"), _ID_BITS)
    id_hash = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 64 - _ID_BITS)
    key = text_hash.bitwiseOR(id_hash)
    return histogram_sort(
        docs,
        key,
        document_size(),
        num_shards,
        tolerance,
        ties=["doc_id", "text"],
        part_repeats=True,
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write a new directory per shard. Reading its files in name order gives rows in slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def histogram_sort(
    df: DataFrame,
    key: Column,
    size: Column,
    num_shards: int,
    tolerance: float = TOLERANCE,
    ties: Sequence[str] = (),
    part_repeats: bool = False,
) -> DataFrame:
    """Sort by an integer ``key``, nulls first, and add ``shard`` and a gapless per-shard ``slot``.

    Each shard's total ``size`` is within ``tolerance`` of the mean, or within the largest row's
    size if that is more. Rows with equal keys count as one row and are ordered by the ``ties``
    columns. With ``part_repeats`` they are assumed to be equally sized duplicates, and are split
    across ranges when neither end of the group is within tolerance.

    ``df`` must be deterministic: it is read twice, or three times if duplicates are split.
    """
    if num_shards < 1:
        raise InvalidArgumentError("there must be at least one shard")
    key = F.coalesce(key.cast("long"), F.lit(_MIN_KEY))
    sizes = materialize(
        df.select(key.alias("key"), F.coalesce(size, F.lit(0)).alias("size"))
    )
    *bin_stats, max_row_size = sizes.agg(*_bin_aggregates(), F.max("size")).first()
    root_bin = _HistogramBin(*bin_stats)
    if not root_bin.rows:
        return df.withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})

    num_tasks = max(
        get_shuffle_partitions(df.sparkSession), root_bin.size / RANGE_BYTES
    )
    ranges_per_shard = math.ceil(num_tasks / num_shards)
    max_error = (
        max(
            root_bin.size / num_shards * min(tolerance, 0.5 / ranges_per_shard),
            max_row_size,
        )
        / 2
    )
    splitters = _find_splitters(
        sizes, root_bin, num_shards * ranges_per_shard, max_error, part_repeats
    )

    range_col = unique_column_name(df, "range")
    key_col = unique_column_name(df, "key")
    first_slots = [
        splitter.rows_below - splitters[i - i % ranges_per_shard].rows_below
        for i, splitter in enumerate(splitters)
    ]
    row_index = (
        F.row_number().over(Window.partitionBy(range_col).orderBy(key_col, *ties)) - 1
    )
    return (
        _with_range_id(
            df.withColumn(key_col, key), F.col(key_col), splitters, range_col
        )
        .repartitionById(len(splitters), range_col)
        .withColumn("shard", div(range_col, ranges_per_shard).cast("int"))
        .withColumn(
            "slot", _long_array_literal(first_slots)[F.col(range_col)] + row_index
        )
        .drop(range_col, key_col)
    )


def _with_range_id(
    df: DataFrame, key: Column, splitters: list[_Splitter], output_col: str
) -> DataFrame:
    """Add each row's range id, based on its key, or on its rank if the key spans ranges."""
    range_by_key = _interval_index([splitter.key for splitter in splitters], key)
    split_keys = sorted(
        {splitter.key for splitter in splitters if splitter.repeats_below}
    )
    if not split_keys:
        return df.withColumn(output_col, range_by_key)
    rows_below_key = _long_array_literal(
        [s.rows_below - s.repeats_below for s in splitters]
    )[range_by_key]
    range_by_rank = _interval_index(
        [s.rows_below for s in splitters], F.col(output_col)
    )
    duplicates = (
        with_occurrence_index(df.filter(key.isin(split_keys)), key, output_col)
        .withColumn(output_col, rows_below_key + F.col(output_col))
        .withColumn(output_col, range_by_rank)
    )
    return (
        df.filter(~key.isin(split_keys))
        .withColumn(output_col, range_by_key)
        .union(duplicates)
    )


def _find_splitters(
    sizes: DataFrame,
    root_bin: _HistogramBin,
    num_ranges: int,
    max_error: float,
    part_repeats: bool,
) -> list[_Splitter]:
    """Find each range's start, within ``max_error`` bytes of its target if the keys allow."""
    targets = [root_bin.size * i // num_ranges for i in range(num_ranges)]
    bins, bins_to_refine = [], [root_bin]
    while bins_to_refine:
        bins = sorted(
            {*bins}.difference(bins_to_refine).union(_probe(sizes, bins_to_refine))
        )
        offsets = [0, *accumulate(b.size for b in bins)]
        bin_indices = [
            bisect_right(offsets, target, hi=len(bins)) - 1 for target in targets
        ]
        nearest_edges = [
            (
                min(
                    idx + (offsets[idx + 1] - target < target - offsets[idx]),
                    len(bins) - 1,
                )
                if target
                else 0
            )
            for idx, target in zip(bin_indices, targets)
        ]
        out_of_tolerance = {
            bins[idx]
            for idx, edge, target in zip(bin_indices, nearest_edges, targets)
            if abs(offsets[edge] - target) > max_error
        }
        bins_to_refine = sorted(b for b in out_of_tolerance if b.low < b.high)
    rows_below = [0, *accumulate(b.rows for b in bins)]

    def make_splitter(idx: int, edge: int, target: int) -> _Splitter:
        if not part_repeats or abs(offsets[edge] - target) <= max_error:
            return _Splitter(bins[edge].low, rows_below[edge])
        split_bin = bins[idx]
        repeats = min(
            round((target - offsets[idx]) * split_bin.rows / split_bin.size),
            split_bin.rows - 1,
        )
        return _Splitter(split_bin.low, rows_below[idx] + repeats, repeats)

    return list(map(make_splitter, bin_indices, nearest_edges, targets))


def _probe(sizes: DataFrame, bins: Sequence[_HistogramBin]) -> list[_HistogramBin]:
    """Run one pass: subdivide the sorted ``bins`` at evenly spaced probes and aggregate."""
    bits = max(PROBES_PER_PASS // len(bins), 8).bit_length() - 1
    shifts = [max((b.high - b.low).bit_length() - bits, 0) for b in bins]
    key, bin_idx = F.col("key"), F.col("cell")
    histogram = (
        sizes.filter(key.between(bins[0].low, bins[-1].high))
        .withColumn("cell", _interval_index([b.low for b in bins], key))
        .filter(key <= _long_array_literal([b.high for b in bins])[bin_idx])
        .groupBy(
            bin_idx,
            F.call_function(
                "shiftright", key, _long_array_literal(shifts)[bin_idx].cast("int")
            ),
        )
        .agg(F.struct(*_bin_aggregates()).alias("figures"))
    )
    return [
        _HistogramBin(*row.figures) for row in histogram.select("figures").collect()
    ]


def _bin_aggregates() -> list[Column]:
    return [F.min("key"), F.max("key"), F.sum("size"), F.count("*")]


def _interval_index(starts: Sequence[int], key: Column) -> Column:
    """Binary search the sorted ``starts`` for the index of the last value at most ``key``."""
    steps = [1 << bit for bit in reversed(range(len(starts).bit_length()))]
    bounds = _long_array_literal(starts)
    return F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda idx, step: F.when(
            F.get(bounds, idx + step) <= key, idx + step
        ).otherwise(idx),
    )


def _long_array_literal(values: Sequence[int]) -> Column:
    """Build an array literal that takes one query plan node regardless of its length."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")
