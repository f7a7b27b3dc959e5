"""Cluster near-duplicate documents with b-bit MinHash.

Texts are split into words on ASCII whitespace, with A to Z lowercased. Two documents are linked if
the Jaccard similarity of their word shingles meets the threshold; clusters are the connected
components of these links.

1. A single scan sketches every document. Identical sets are deduplicated to one representative.
2. Representatives that share an LSH band are candidates. Their packed signatures are compared by
   popcount, and pairs with a high enough estimated similarity form *candidate clusters*.
3. Only those documents are read again, and links within each candidate cluster are verified on
   the full sets (of 64-bit shingle hashes). An estimate alone never creates a link.

Bucket sizes are not capped: see ``linking``. Edge cases:

* A null text, or one without words, has an empty shingle set and is never linked.
* A text shorter than the shingle size becomes a single shingle. Long texts are not truncated.
* Each row is a document, even if its id is null or duplicated. Identical rows count as duplicates.
* An empty table produces an empty result.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.llm.arrays import matrix_to_list_array, lengths_to_offsets, mix64
from holdlake.llm.columns import unique_column_name
from holdlake.llm.linking import PairPredicate, link_within_groups
from holdlake.llm.minhash import MinHash
from holdlake.llm.workers import iter_text_chunks, make_text_udf
from holdlake.operators.sizing import broadcast_if_small
from holdlake.scratch import materialize

BLOCK_ROWS = 1024
BLOCK_BYTES = 1 << 23

_SKETCH_TYPE = pa.struct(
    {
        "n_shingles": pa.int64(),
        "set_high": pa.int64(),
        "set_low": pa.int64(),
        "signature": pa.binary(),
        "bands": pa.list_(pa.int64()),
    }
)


class NearDuplicates:
    """Near-duplicate clusters in ``docs``, which is rescanned for each result.

    A task compares at most two blocks of about ``block_rows`` documents at a time.
    """

    def __init__(
        self,
        docs: DataFrame,
        minhash: MinHash = MinHash(),
        block_rows: int = BLOCK_ROWS,
    ):
        self._docs = docs
        self._minhash = minhash
        self._row_weight = F.lit(1 / block_rows)
        sketch_udf = make_text_udf(
            docs.sparkSession,
            lambda texts: _compute_sketches(minhash, texts),
            _SKETCH_TYPE,
        )
        self._sketches = materialize(
            docs.select(*_row_key_columns(), sketch_udf("text").alias("sketch")).select(
                F.monotonically_increasing_id().alias("node"),
                "doc_id",
                "text_hash",
                "sketch.*",
            )
        )
        duplicate_links = self._equal_sets()
        roots = self._confirmed(self._neighbourhoods(duplicate_links))
        remapped_links = duplicate_links.join(
            roots.toDF("root", "final"), "root", "left"
        )
        self._roots = materialize(
            roots.union(remapped_links.select("node", F.coalesce("final", "root")))
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row.

        A component's id is its smallest ``doc_id``, and ``kept`` is true for rows with that id.
        """
        canonical_ids = self._members().select(
            "node", F.col("first.doc_id").alias("first_id")
        )
        component_id = F.coalesce("first_id", "doc_id")
        return self._sketches.join(canonical_ids, "node", "left").select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
        )

    def deduplicated(self) -> DataFrame:
        """Return one row of ``docs`` per cluster, keeping the smallest ``doc_id`` (nulls last)."""
        row_key = F.struct(*_row_key_columns())
        key_col = unique_column_name(self._docs, "identity")
        is_canonical = F.struct("doc_id", "text_hash") == F.struct(
            "first.doc_id", "first.text_hash"
        )
        duplicate_keys = materialize(
            self._members()
            .groupBy(
                F.struct("doc_id", "text_hash").alias(key_col),
                is_canonical.alias("is_first"),
            )
            .count()
            .filter(~F.col("is_first") | (F.col("count") > 1))
        )

        def filter_docs(keys_df: DataFrame, join_type: str) -> DataFrame:
            lookup = broadcast_if_small(keys_df.select(key_col))
            return self._docs.join(lookup, row_key == F.col(key_col), join_type)

        unique_docs = filter_docs(duplicate_keys, "anti")
        repeated_canonical_keys = duplicate_keys.filter("is_first")
        if repeated_canonical_keys.isEmpty():
            return unique_docs
        repeated_docs = filter_docs(repeated_canonical_keys, "semi").withColumn(
            key_col, row_key
        )
        return unique_docs.union(repeated_docs.dropDuplicates([key_col]).drop(key_col))

    def _equal_sets(self) -> DataFrame:
        """Link nodes with identical non-empty sets to one representative, omitting self-links."""
        set_hashes = self._sketches.filter("n_shingles > 0").select(
            "node", "set_high", "set_low"
        )
        representatives = materialize(
            set_hashes.groupBy("set_high", "set_low")
            .agg(F.when(F.count("*") > 1, F.min("node")).alias("root"))
            .dropna()
        )
        links = set_hashes.join(
            broadcast_if_small(representatives), ["set_high", "set_low"]
        )
        return materialize(links.filter("node != root").select("node", "root"))

    def _neighbourhoods(self, duplicate_links: DataFrame) -> DataFrame:
        minhash = self._minhash
        distinct_sketches = self._sketches.join(
            broadcast_if_small(duplicate_links), "node", "anti"
        )
        buckets = distinct_sketches.select("node", F.explode("bands").alias("group"))
        shared_buckets = materialize(
            buckets.groupBy("group").count().filter("count > 1").select("group")
        )
        members = materialize(
            buckets.join(shared_buckets, "group", "semi")
            .groupBy("node")
            .agg(F.collect_list("group").alias("groups"))
            .join(self._sketches.select("node", "n_shingles", "signature"), "node")
        ).select("node", "n_shingles", "signature", F.explode("groups").alias("group"))
        return link_within_groups(
            members,
            self._row_weight,
            lambda table: _make_candidate_predicate(minhash, table),
        )

    def _confirmed(self, candidate_clusters: DataFrame) -> DataFrame:
        minhash = self._minhash
        candidates = materialize(
            _add_root_self_links(candidate_clusters)
            .withColumnRenamed("root", "group")
            .join(self._sketches.drop("bands", "set_high", "set_low"), "node")
            .withColumn("identity", F.struct("doc_id", "text_hash"))
            .drop("doc_id", "text_hash")
        )
        texts = self._docs.select(
            F.struct(*_row_key_columns()).alias("identity"), "text"
        )
        members = materialize(
            texts.join(broadcast_if_small(candidates), "identity")
            .drop("identity")
            .dropDuplicates(["node"])
        )
        size_weight = F.least(F.octet_length("text") / BLOCK_BYTES, F.lit(1))
        weight = F.greatest(self._row_weight, size_weight)
        return link_within_groups(
            members, weight, lambda table: _make_similarity_predicate(minhash, table)
        )

    def _members(self) -> DataFrame:
        """Return the clustered rows, each with its cluster's canonical row key as ``first``."""
        row_keys = self._sketches.select("node", "doc_id", "text_hash")
        members = materialize(_add_root_self_links(self._roots).join(row_keys, "node"))
        min_key = F.min(
            F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
        )
        canonical_keys = materialize(
            members.groupBy("root").agg(min_key.alias("first"))
        )
        return members.join(broadcast_if_small(canonical_keys), "root")


def _row_key_columns() -> list[Column]:
    """Return the join key that identifies a row across scans, even with null or duplicate ids."""
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def _add_root_self_links(links: DataFrame) -> DataFrame:
    return links.union(links.select("root").distinct().select("root", "root"))


def _compute_sketches(minhash: MinHash, texts: list[bytes]) -> pa.Array:
    shingles, offsets = minhash.shingle_sets(texts)
    sizes = np.diff(offsets)
    starts = offsets[:-1][sizes > 0]
    min_hashes = minhash.minima(shingles, starts)
    sketch_fields = {
        "set_high": pa.array(np.add.reduceat(shingles, starts).view(np.int64)),
        "set_low": pa.array(np.add.reduceat(mix64(shingles), starts).view(np.int64)),
        "signature": pa.array(
            [row.tobytes() for row in minhash.signatures(min_hashes)], pa.binary()
        ),
        "bands": matrix_to_list_array(minhash.band_keys(min_hashes)),
    }
    set_indices = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
    columns = [
        pa.array(sizes),
        *(column.take(set_indices) for column in sketch_fields.values()),
    ]
    return pa.StructArray.from_arrays(columns, ["n_shingles", *sketch_fields])


def _make_candidate_predicate(
    minhash: MinHash, table: pa.Table, max_shared: np.ndarray | None = None
) -> PairPredicate:
    """Build a predicate that filters pairs by set size bounds and estimated similarity.

    ``max_shared`` is an upper bound on the number of shingles each row can share with another.
    """
    sizes = table["n_shingles"].to_numpy()
    min_estimate = minhash.least_estimate
    max_shared = sizes if max_shared is None else max_shared
    packed = np.frombuffer(b"".join(table["signature"].to_numpy()), np.uint64)
    signatures = packed.reshape(len(table), minhash.bits, -1)

    def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        max_intersection = np.minimum(max_shared[left], max_shared[right])
        mask = minhash.reaches_threshold(
            max_intersection, sizes[left] + sizes[right] - max_intersection
        )
        estimates = minhash.estimate(signatures[left[mask]], signatures[right[mask]])
        mask[mask] = estimates >= min_estimate
        return mask

    return is_candidate


def _make_similarity_predicate(minhash: MinHash, table: pa.Table) -> PairPredicate:
    """Build a predicate for candidate pairs whose exact Jaccard similarity meets the threshold.

    Discounting shingles unique to one row prunes most pairs that only share a template.
    """
    shingle_sets = []
    for _, texts in iter_text_chunks(table["text"]):
        shingles, offsets = minhash.shingle_sets(texts)
        shingle_sets += np.split(shingles, offsets[1:-1])
    shingle_ids = (
        pa.array(np.concatenate(shingle_sets)).dictionary_encode().indices.to_numpy()
    )
    is_shared = (np.bincount(shingle_ids) > 1)[shingle_ids]
    starts = lengths_to_offsets(list(map(len, shingle_sets)))[:-1]
    is_candidate = _make_candidate_predicate(
        minhash, table, np.add.reduceat(is_shared, starts, dtype=np.int64)
    )

    def compute_overlap(left_idx: int, right_idx: int) -> tuple[int, int]:
        merged = np.sort(
            np.concatenate([shingle_sets[left_idx], shingle_sets[right_idx]]),
            kind="stable",
        )
        intersection_size = np.count_nonzero(merged[1:] == merged[:-1])
        return intersection_size, len(merged) - intersection_size

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = is_candidate(left, right)
        overlaps = np.array(
            list(map(compute_overlap, left[mask], right[mask]))
        ).reshape(-1, 2)
        mask[mask] = minhash.reaches_threshold(*overlaps.T)
        return mask

    return is_similar
