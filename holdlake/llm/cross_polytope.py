"""Cross-polytope hashing with multiprobe (Andoni, Indyk, Laarhoven, Razenshteyn, Schmidt, 2015)."""

import numpy as np

from holdlake.llm.arrays import concat_ranges

_SIGN_FLIP_ROUNDS = 3


class CrossPolytope:
    """LSH ``tables`` of ``2 ** bits`` buckets each, for vectors of up to ``dimension`` components.

    Each hash function applies a pseudo-random rotation to a unit vector and returns the nearest
    signed axis. A table concatenates enough functions to fill its bits; the last may use fewer
    axes. Bucket IDs are unique across tables.
    """

    def __init__(self, dimension: int, tables: int, bits: int, seed: int):
        self.width = 1 << (dimension - 1).bit_length()
        num_full_hashes, extra_bits = divmod(bits, self.width.bit_length())
        self._axes = [self.width] * num_full_hashes + (
            [1 << (extra_bits - 1)] if extra_bits else []
        )
        self.tables = tables
        self.buckets_per_table = 1 << bits
        shape = (tables, len(self._axes), _SIGN_FLIP_ROUNDS, self.width, 1)
        self._signs = np.random.default_rng(seed).choice(np.float32([-1, 1]), shape)

    @property
    def all_buckets(self) -> int:
        return self.tables * self.buckets_per_table

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket ID in every table."""
        columns, bucket_ids = _unit_columns(vectors), []
        for table in range(self.tables):
            bucket = np.full(len(vectors), table)
            for similarities in self._nearness(columns, table):
                bucket = bucket * similarities.shape[1] + similarities.argmax(axis=1)
            bucket_ids.append(bucket)
        return np.stack(bucket_ids, axis=1)

    def probes(self, queries: np.ndarray, k: int) -> np.ndarray:
        """Return each query's top ``k`` buckets across all tables, by descending axis similarity."""
        columns = _unit_columns(queries)
        scores = []
        buckets = []
        for table in range(self.tables):
            score = np.zeros((len(queries), 1), np.float32)
            bucket = np.full(score.shape, table)
            for similarities in self._nearness(columns, table):
                num_signed_axes = similarities.shape[1]
                axis_scores, axis_ids = _top_candidates(
                    similarities, np.arange(num_signed_axes)[None], k
                )
                # Prune pairs: the i-th best prefix with the j-th best axis ranks below i * j - 1 others.
                pair_counts = np.minimum(
                    k // np.arange(1, score.shape[1] + 1), axis_scores.shape[1]
                )
                i = np.arange(len(pair_counts)).repeat(pair_counts)
                j = concat_ranges(0, pair_counts)
                candidates = bucket[:, i] * num_signed_axes + axis_ids[:, j]
                score, bucket = _top_candidates(
                    score[:, i] + axis_scores[:, j], candidates, k
                )
            scores.append(score)
            buckets.append(bucket)
        return _top_candidates(np.hstack(scores), np.hstack(buckets), k)[1]

    def _nearness(self, columns: np.ndarray, table: int) -> list[np.ndarray]:
        """Return each vector's cosine similarity to each signed axis, per hash function in a table."""
        hash_functions = zip(self._signs[table], self._axes)
        rotated = (
            rotate(columns, signs)[:num_axes] for signs, num_axes in hash_functions
        )
        return [np.vstack([cosines, -cosines]).T for cosines in rotated]


def rotate(columns: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Rotate column vectors with random sign flips, each followed by a fast Hadamard transform."""
    width, num_vectors = columns.shape
    for flips in signs:
        columns = np.ascontiguousarray(columns * (flips * width**-0.5))
        for level in range(width.bit_length() - 1):
            upper, lower = columns.reshape(-1, 2, num_vectors << level).swapaxes(0, 1)
            upper[:], lower[:] = upper + lower, upper - lower
    return columns


def _unit_columns(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors.T / np.abs(vectors).max(axis=1)
    return np.ascontiguousarray(scaled / np.linalg.norm(scaled, axis=0), np.float32)


def _top_candidates(
    scores: np.ndarray, ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)
