"""Approximate nearest neighbour search by inner product, using cross-polytope LSH.

Vectors are hashed by direction. Each query probes the most promising buckets across all tables,
and candidates are ranked by the exact inner product of the original vectors, in double precision.
The probe count is tuned to the minimum that reaches the target recall, measured against brute
force on a sample of the queries. Difficult data therefore costs run time rather than accuracy.

Adjacent buckets are grouped into *cells*. Vectors and queries are shuffled by cell, and skewed
cells are split into tiles on both sides, so no candidates are dropped. Edge cases:

* Rows with a null id are ignored, as are vectors that are null, empty or zero, or that contain a
  null or non-finite component. Shorter vectors are zero-padded.
* Duplicate ids are resolved by keeping the smallest vector. Score ties go to the smaller id.
* With no vectors or no queries, the result is empty.
"""

import logging
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.functions.days import div
from holdlake.llm import arrays
from holdlake.llm.columns import assign_block
from holdlake.llm.cross_polytope import CrossPolytope
from holdlake.llm.workers import Batches, make_arrow_udf, map_batches, rebatch_by_key
from holdlake.operators.sizing import broadcast_if_small
from holdlake.scratch import materialize
from holdlake.session import get_shuffle_partitions

log = logging.getLogger(__name__)

TABLES = 8
BUCKET_ROWS = 256
TILE_ROWS = 1 << 14
TARGET_RECALL = 0.96
SAMPLE_QUERIES = 200

_BUCKETS_PER_CELL = 32
_ELEMENTS_PER_CHUNK = 1 << 21
_NEIGHBOURS_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_ids": pa.list_(pa.int64()),
        "scores": pa.list_(pa.float64()),
    }
)
_PROBES_TYPE = pa.list_(
    pa.struct({"cell": pa.int64(), "buckets": pa.list_(pa.int64())})
)


class TuningResult(NamedTuple):
    """A probe count and the recall it achieved on the sampled queries."""

    probes: int
    recall: float


class _Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(cls, batch: pa.Table | pa.RecordBatch, width: int) -> "_Vectors":
        return cls(
            batch["vec_id"].to_numpy(), _lists_to_matrix(batch["embedding"], width)
        )

    def take(self, indices: np.ndarray | slice) -> "_Vectors":
        return _Vectors(self.ids[indices], self.matrix[indices])


class VectorIndex:
    """An LSH index with ``tables`` hash tables over all valid ``vec_id`` and ``embedding`` rows.

    The bucket count scales with the data, so each bucket holds about ``bucket_rows`` rows.
    """

    def __init__(
        self,
        vectors: DataFrame,
        *,
        tables: int = TABLES,
        bucket_rows: int = BUCKET_ROWS,
        tile_rows: int = TILE_ROWS,
        seed: int = 0,
    ):
        self._spark = vectors.sparkSession
        self._tile_rows = tile_rows
        max_dimension = F.greatest(F.max(F.array_size("embedding")), F.lit(1))
        count, dimension = vectors.agg(F.count("embedding"), max_dimension).first()
        bits = max(
            round(math.log2(1 + count / bucket_rows)), (2 * dimension - 1).bit_length()
        )
        self._hashing = hashing = CrossPolytope(dimension, tables, bits, seed)
        buckets_udf = make_arrow_udf(
            self._spark,
            lambda lists: arrays.matrix_to_list_array(
                hashing.buckets(_lists_to_matrix(lists, hashing.width))
            ),
            pa.list_(pa.int64()),
        )
        self._rows = materialize(
            _prepare_vectors(vectors).withColumn("buckets", buckets_udf("embedding"))
        )

    def search(
        self, queries: DataFrame, k: int, probes: int | None = None
    ) -> DataFrame:
        """Return ``rank``, ``vec_id`` and ``score`` of the top ``k`` matches per ``query_id``.

        A query never matches its own id. Queries with fewer than ``k`` candidates are retried with
        more probes, up to every bucket. If ``probes`` is omitted, ``tune`` chooses it.
        """
        if k < 1:
            raise InvalidArgumentError("k must be at least 1")
        pending = materialize(_prepare_vectors(queries, self._hashing.width))
        probes = probes or self.tune(pending, k).probes
        # Among duplicate vectors, only those with the smallest ids can appear in any top k.
        duplicate_rank = F.row_number().over(
            Window.partitionBy("embedding").orderBy("vec_id")
        )
        indexed = materialize(
            self._rows.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
        )
        results = None
        while True:
            top_k = materialize(
                _merge_top_k(self._probe(indexed, pending, k, probes), k)
            )
            is_exhaustive = probes >= self._hashing.all_buckets
            completed = (
                top_k if is_exhaustive else top_k.filter(F.array_size("vec_ids") == k)
            )
            results = results.union(completed) if results else completed
            pending = pending.join(
                completed.select(F.col("query_id").alias("vec_id")), "vec_id", "anti"
            )
            if is_exhaustive or (pending := materialize(pending)).isEmpty():
                return _explode_with_rank(results)
            probes *= 8

    def tune(
        self,
        queries: DataFrame,
        k: int,
        recall: float = TARGET_RECALL,
        sample: int = SAMPLE_QUERIES,
    ) -> TuningResult:
        """Find the minimum probe count that reaches ``recall`` at ``k`` on ``sample`` queries."""
        hashing = self._hashing
        sample_df = (
            _prepare_vectors(queries, hashing.width)
            .orderBy(F.xxhash64("vec_id"))
            .limit(sample)
        )
        sampled = _Vectors.of(sample_df.toArrow(), hashing.width)
        ground_truth = _explode_with_rank(
            _merge_top_k(self._brute_force(sampled, k), k)
        )
        # Safe to broadcast: the ground truth has at most sample * k rows.
        true_neighbours = self._rows.join(F.broadcast(ground_truth), "vec_id")
        targets = true_neighbours.select("query_id", "buckets").toArrow()
        if not len(targets):
            return TuningResult(hashing.all_buckets, 1.0)
        query_ids = targets["query_id"].to_numpy()
        target_buckets = arrays.flatten_list_array(targets["buckets"])[0].reshape(
            -1, hashing.tables
        )
        min_probes = np.full(len(targets), np.inf)
        depth = hashing.tables
        while np.isfinite(min_probes).mean() < min(recall, 1):
            depth *= 4
            for query_id, sequence in zip(
                sampled.ids, _iter_probe_sequences(hashing, sampled.matrix, depth)
            ):
                buckets = target_buckets[query_ids == query_id]
                sorter = np.argsort(sequence)
                positions = sorter.take(
                    np.searchsorted(sequence, buckets, sorter=sorter), mode="clip"
                )
                min_probes[query_ids == query_id] = np.where(
                    sequence[positions] == buckets, positions + 1, np.inf
                ).min(1)
        probes = int(np.quantile(min_probes, min(recall, 1), method="inverted_cdf"))
        tuning = TuningResult(probes, float((min_probes <= probes).mean()))
        log.info(
            "of %d buckets, probing %d gives a recall of %.3f",
            hashing.all_buckets,
            *tuning,
        )
        return tuning

    def _brute_force(self, queries: _Vectors, k: int) -> DataFrame:
        width = self._hashing.width

        def scan_partition(batches: Batches) -> Batches:
            top_k = []
            for batch in batches:
                if pairs := [
                    *top_k,
                    *_top_k_candidates(queries, _Vectors.of(batch, width), k),
                ]:
                    top_k = [_top_k_per_query(pairs, k)]
            return map(_pairs_to_record_batch, top_k)

        return map_batches(
            self._rows.select("vec_id", "embedding"), scan_partition, _NEIGHBOURS_SCHEMA
        )

    def _probe(
        self, indexed: DataFrame, queries: DataFrame, k: int, probes: int
    ) -> DataFrame:
        """Return the top ``k`` candidates for each query in each tile it probes."""
        hashing = self._hashing
        plan_udf = make_arrow_udf(
            self._spark,
            lambda lists: _group_probes_by_cell(hashing, lists, probes),
            _PROBES_TYPE,
        )
        planned = materialize(queries.withColumn("visits", plan_udf("embedding")))
        query_rows = planned.select(
            "vec_id", "embedding", F.inline("visits"), F.lit(True).alias("asks")
        )
        vector_rows = indexed.withColumn("bucket", F.explode("buckets")).select(
            "vec_id",
            "embedding",
            div("bucket", _BUCKETS_PER_CELL),
            F.array("bucket"),
            F.lit(False),
        )

        def search_tiles(batches: Batches) -> Batches:
            for tiles in rebatch_by_key(batches, "tile"):
                offsets = arrays.run_offsets(tiles["tile"].to_numpy()).tolist()
                for start, end in zip(offsets, offsets[1:]):
                    yield from _search_tile(tiles[start:end], hashing.width, k)

        return map_batches(
            _partition_into_tiles(query_rows.union(vector_rows), self._tile_rows),
            search_tiles,
            _NEIGHBOURS_SCHEMA,
        )


def _prepare_vectors(vectors: DataFrame, width: int | None = None) -> DataFrame:
    """Drop invalid vectors and deduplicate by id.

    Components beyond ``width`` are truncated, since they would only be multiplied by zeros.
    """
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    truncated = F.slice("embedding", 1, width) if width else F.col("embedding")
    return (
        vectors.filter(
            F.isnotnull("vec_id")
            & is_finite
            & F.exists(truncated, lambda value: value != 0)
        )
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(truncated).alias("embedding"))
    )


def _partition_into_tiles(df: DataFrame, tile_rows: int) -> DataFrame:
    """Repartition by tile, pairing each query block with each vector block of the same cell."""
    is_query = F.col("asks")
    skewed_cells = materialize(
        df.groupBy("cell")
        .agg(
            F.ceil(F.count_if(is_query) / tile_rows).alias("query_blocks"),
            F.ceil(F.count_if(~is_query) / tile_rows).alias("vector_blocks"),
        )
        .filter(F.greatest("query_blocks", "vector_blocks") > 1)
    )

    def explode_block_ids(is_split_side: Column, count_col: str) -> Column:
        num_blocks = F.greatest(count_col, F.lit(1))
        all_blocks = F.sequence(F.lit(0).cast("long"), num_blocks - 1)
        return F.explode(
            F.when(
                is_split_side, F.array(assign_block("vec_id", num_blocks))
            ).otherwise(all_blocks)
        )

    tile = F.xxhash64("cell", "query_block", "vector_block")
    return (
        df.join(broadcast_if_small(skewed_cells), "cell", "left")
        .withColumn("query_block", explode_block_ids(is_query, "query_blocks"))
        .withColumn("vector_block", explode_block_ids(~is_query, "vector_blocks"))
        .select(tile.alias("tile"), "asks", "vec_id", "embedding", "buckets")
        .repartition(get_shuffle_partitions(df.sparkSession), "tile")
        .sortWithinPartitions("tile", "asks")
    )


def _iter_probe_sequences(
    hashing: CrossPolytope, queries: np.ndarray, probes: int
) -> Iterator[np.ndarray]:
    elements_per_query = hashing.tables * (
        min(probes, hashing.all_buckets) + hashing.width
    )
    for chunk in arrays.slice_by_budget(
        np.full(len(queries), elements_per_query), _ELEMENTS_PER_CHUNK
    ):
        yield from hashing.probes(queries[chunk], probes)


def _group_probes_by_cell(
    hashing: CrossPolytope, embeddings: pa.Array, probes: int
) -> pa.Array:
    """Return the buckets each query probes, grouped by cell."""
    plans = []
    for sequence in _iter_probe_sequences(
        hashing, _lists_to_matrix(embeddings, hashing.width), probes
    ):
        buckets = np.sort(sequence)
        offsets = arrays.run_offsets(buckets // _BUCKETS_PER_CELL)
        columns = [
            buckets[offsets[:-1]] // _BUCKETS_PER_CELL,
            arrays.to_list_array(buckets, offsets),
        ]
        plans.append(pa.StructArray.from_arrays(columns, ["cell", "buckets"]))
    return arrays.to_list_array(
        pa.concat_arrays(plans), arrays.lengths_to_offsets(list(map(len, plans)))
    )


def _search_tile(tile: pa.Table, width: int, k: int) -> Batches:
    first_query = int(np.searchsorted(tile["asks"].to_numpy(), True))
    vectors = _Vectors.of(tile[:first_query], width)
    queries = _Vectors.of(tile[first_query:], width)
    vector_buckets, _ = arrays.flatten_list_array(tile["buckets"][:first_query])
    probed_buckets, offsets = arrays.flatten_list_array(tile["buckets"][first_query:])
    query_idx = arrays.offsets_to_run_ids(offsets)
    pairs = [
        candidates
        for bucket in np.intersect1d(vector_buckets, probed_buckets)
        for candidates in _top_k_candidates(
            queries.take(query_idx[probed_buckets == bucket]),
            vectors.take(vector_buckets == bucket),
            k,
        )
    ]
    if pairs:
        yield _pairs_to_record_batch(_top_k_per_query(pairs, k))


# Parallel arrays of query ids, vector ids and scores.
_Pairs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _top_k_candidates(queries: _Vectors, vectors: _Vectors, k: int) -> Iterator[_Pairs]:
    """Yield a superset of the top ``k`` vectors for each query.

    Candidates are preselected with a matrix product. Its rounding error depends on a row's
    position in the matrix, so scores are recomputed in a fixed order to be identical across tasks.
    """
    width = vectors.matrix.shape[1]
    max_norm = np.linalg.norm(vectors.matrix, axis=1).max()
    kth = max(len(vectors.ids) - k - 1, 0)
    for query_chunk in arrays.slice_by_budget(
        np.full(len(queries.ids), len(vectors.ids)), _ELEMENTS_PER_CHUNK
    ):
        ids, matrix = queries.take(query_chunk)
        approx_scores = matrix @ vectors.matrix.T
        tolerance = 1e-12 * max_norm * np.linalg.norm(matrix, axis=1)
        query_idx, vector_idx = np.nonzero(
            approx_scores
            >= (np.partition(approx_scores, kth)[:, kth] - tolerance)[:, None]
        )
        non_self = np.flatnonzero(ids[query_idx] != vectors.ids[vector_idx])
        for pair_chunk in arrays.slice_by_budget(
            np.full(len(non_self), width), _ELEMENTS_PER_CHUNK
        ):
            left = query_idx[non_self[pair_chunk]]
            right = vector_idx[non_self[pair_chunk]]
            yield ids[left], vectors.ids[right], (
                matrix[left] * vectors.matrix[right]
            ).sum(axis=1)


def _top_k_per_query(pairs: list[_Pairs], k: int) -> _Pairs:
    """Return the top ``k`` distinct vectors per query, sorted by query and descending score."""
    query_ids, vec_ids, scores = map(np.concatenate, zip(*pairs))
    order = np.lexsort((vec_ids, -scores, query_ids))
    is_first = np.ones(len(order), bool)
    is_first[1:] = (np.diff(query_ids[order]) != 0) | (np.diff(vec_ids[order]) != 0)
    order = order[is_first]
    top_idx = order[
        arrays.concat_ranges(0, np.diff(arrays.run_offsets(query_ids[order]))) < k
    ]
    return query_ids[top_idx], vec_ids[top_idx], scores[top_idx]


def _pairs_to_record_batch(pairs: _Pairs) -> pa.RecordBatch:
    query_ids, *columns = pairs
    offsets = arrays.run_offsets(query_ids)
    lists = [arrays.to_list_array(column, offsets) for column in columns]
    return pa.record_batch([query_ids[offsets[:-1]], *lists], schema=_NEIGHBOURS_SCHEMA)


def _merge_top_k(candidates: DataFrame, k: int) -> DataFrame:
    """Merge partial candidate lists into one row per query with its overall top ``k``."""

    def merge(batches: Batches) -> Batches:
        for batch in rebatch_by_key(batches, "query_id"):
            vec_ids, offsets = arrays.flatten_list_array(batch["vec_ids"])
            query_ids = batch["query_id"].to_numpy()[arrays.offsets_to_run_ids(offsets)]
            yield _pairs_to_record_batch(
                _top_k_per_query(
                    [
                        (
                            query_ids,
                            vec_ids,
                            arrays.flatten_list_array(batch["scores"])[0],
                        )
                    ],
                    k,
                )
            )

    by_query = candidates.repartition("query_id").sortWithinPartitions("query_id")
    return map_batches(by_query, merge, _NEIGHBOURS_SCHEMA)


def _explode_with_rank(top_k: DataFrame) -> DataFrame:
    return top_k.select(
        "query_id", "scores", F.posexplode("vec_ids").alias("at", "vec_id")
    ).select(
        "query_id",
        (F.col("at") + 1).alias("rank"),
        "vec_id",
        F.get("scores", "at").alias("score"),
    )


def _lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    values, offsets = arrays.flatten_list_array(lists)
    matrix = np.zeros((len(lists), width))
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix
