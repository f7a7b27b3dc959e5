from collections import defaultdict

import numpy as np
import pytest

from holdlake.llm.cross_polytope import CrossPolytope, rotate
from holdlake.llm.neighbours import VectorIndex
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def test_rotation_without_sign_flips_equals_hadamard_matrix():
    hadamard_2 = np.array([[1, 1], [1, -1]])
    rotated = rotate(np.eye(8, dtype=np.float32), np.ones((1, 8, 1), np.float32))
    assert np.allclose(
        rotated, np.kron(hadamard_2, np.kron(hadamard_2, hadamard_2)) / 8**0.5
    )


def test_probe_sequence_starts_at_query_bucket_and_covers_all_buckets():
    lsh = CrossPolytope(dimension=4, tables=3, bits=8, seed=1)
    vectors = np.random.default_rng(0).normal(size=(20, 4))
    all_probes = lsh.probes(vectors, 10_000)
    assert (np.sort(all_probes) == np.arange(3 * 256)).all()
    assert (lsh.buckets(vectors) == lsh.buckets(vectors * 1e30)).all()
    assert (lsh.buckets(vectors) == all_probes[:, :1]).any(axis=1).all()


@pytest.mark.parametrize("spread_of_lengths", [0.0, 0.7])
def test_recall_against_brute_force_on_skewed_data(spark, spread_of_lengths):
    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(1800, 24))
    matrix[::3] = matrix[0] + rng.normal(0, 0.01, (600, 24))
    matrix = np.float32(matrix * rng.lognormal(0, spread_of_lengths, (1800, 1))).astype(
        float
    )
    vectors = create_df(spark, VECTORS_SCHEMA, enumerate(matrix.tolist()))
    queries = vectors.filter("vec_id % 5 = 0")
    index = VectorIndex(vectors, bucket_rows=8, tile_rows=200)
    tuning = index.tune(queries, 10, sample=100)
    assert tuning.recall >= 0.96 and tuning.probes < 8 * 256 / 4

    scores = matrix @ matrix.T
    neighbours = defaultdict(list)
    np.fill_diagonal(scores, -np.inf)
    for query_id, rank, vec_id, score in rows(index.search(queries, 10, tuning.probes)):
        neighbours[query_id].append(vec_id)
        assert rank == len(neighbours[query_id]) and score == pytest.approx(
            scores[query_id, vec_id], 1e-12
        )
    assert [len(neighbours[query_id]) for query_id in range(0, 1800, 5)] == [10] * 360
    assert all(
        (np.diff(scores[query_id, ids]) <= 0).all()
        for query_id, ids in neighbours.items()
    )
    hits = [
        np.isin(ids, np.argsort(-scores[query_id])[:10])
        for query_id, ids in neighbours.items()
    ]
    assert np.mean(hits) >= 0.9


def test_breaks_ties_by_vector_id(spark):
    vectors = create_df(
        spark, VECTORS_SCHEMA, [(n, [0.1, 0.7, 0.3]) for n in range(300)]
    )
    neighbours_df = VectorIndex(vectors).search(vectors.filter("vec_id IN (1, 200)"), 2)
    assert rows(neighbours_df.drop("score")) == [
        (1, 1, 0),
        (1, 2, 2),
        (200, 1, 0),
        (200, 2, 1),
    ]


def test_skips_invalid_vectors_and_returns_all_neighbours_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (1, [-1.0, -2.0]),
        (2, [3.0]),
        (2, [4.0, 4.0]),
    ]
    df = create_df(
        spark,
        VECTORS_SCHEMA,
        [*valid_rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)],
    )
    vectors = with_conflicting_columns(df).selectExpr("*", "1 AS buckets")
    assert rows(VectorIndex(vectors).search(vectors, 5, probes=1)) == [
        (0, 1, 2, 3.0),
        (0, 2, 1, -5.0),
        (1, 1, 2, -3.0),
        (1, 2, 0, -5.0),
        (2, 1, 0, 3.0),
        (2, 2, 1, -3.0),
    ]
