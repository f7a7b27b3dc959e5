import random
from itertools import combinations

import pytest

from holdlake.llm.components import connected_components
from holdlake.llm.minhash import MinHash
from holdlake.llm.near_duplicates import BLOCK_ROWS, NearDuplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    create_df,
    tokenize_lowercase,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import rows, settings


def brute_force_near_duplicates(texts, shingle_size):
    shingle_sets = []
    for tokens in (tokenize_lowercase(r"[^\x20\x09-\x0D]+", text) for text in texts):
        shingle_count = max(len(tokens) - shingle_size + 1, bool(tokens))
        shingle_sets.append(
            {tuple(tokens[n : n + shingle_size]) for n in range(shingle_count)}
        )
    roots = list(range(len(shingle_sets)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if left and 100 * len(left & right) >= 80 * (
            len(left) + len(right) - len(left & right)
        ):
            min_root, max_root = sorted([roots[i], roots[j]])
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (n, len(shingle_sets[n]), roots[n], roots[n] == n)
        for n in range(len(shingle_sets))
    ]


def mutate_text(rng, tokens, edit_count):
    mutated = list(tokens)
    for index in rng.sample(range(len(tokens)), edit_count):
        mutated[index] = f"new{rng.random()}"
    return " ".join(mutated)


@pytest.mark.parametrize("size, block_rows", [(2, BLOCK_ROWS), (2, 12), (5, 30)])
def test_clusters_match_brute_force_regardless_of_block_size(spark, size, block_rows):
    rng = random.Random(size)
    template = words(rng, 40 * size)
    chain_tokens = words(rng, 400)
    long_tokens = words(rng, 30_000)
    texts = [
        *(mutate_text(rng, template, rng.randint(0, 7)) for _ in range(150)),
        *(" ".join(chain_tokens[n : n + 100]) for n in range(0, 300, 8)),
        *(" ".join(template + words(rng, 12 * size)) for _ in range(30)),
        *(prose(rng, rng.randint(1, 50)) for _ in range(100)),
        *(" ".join(long_tokens[:count]) for count in (30_000, 29_000, 20_000)),
        *[None, None, "", " \n", "One", "ONE\t", "É", "é"],
        *["a b c d e", "a b c d e f", "b c d e f g"],
    ]
    rng.shuffle(texts)
    clusters = NearDuplicates(
        documents(spark, texts), MinHash(shingle_words=size), block_rows
    )
    expected = brute_force_near_duplicates(texts, size)
    assert rows(clusters.components()) == expected
    assert rows(clusters.deduplicated(), "doc_id") == [
        (n,) for n, *_, is_root in expected if is_root
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    pairs = [
        (1, "a"),
        (1, "a"),
        (2, "A"),
        (2, "b"),
        (None, "a"),
        (None, "c"),
        (None, "c"),
    ]
    pairs += [(3, None), (3, None), (4, "d"), (4, "d ")]
    docs = with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, [(*pair, None, None) for pair in pairs])
    )
    clusters = NearDuplicates(docs)
    deduplicated_df = clusters.deduplicated()
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.selectExpr("doc_id", "trim(text)")) == [
        (None, "c"),
        (1, "a"),
        (2, "b"),
        (3, None),
        (3, None),
        (4, "d"),
    ]
    assert rows(clusters.components().filter("NOT kept")) == [
        (None, 1, 1, False),
        (2, 1, 1, False),
    ]
    assert clusters.components().count() == len(pairs)


@pytest.mark.parametrize("bits", [1, 2, 4])
@pytest.mark.parametrize("shared, united", [(0, 40), (20, 40), (4, 5), (400, 500)])
def test_jaccard_estimate_is_unbiased_and_within_assumed_standard_error(
    bits, shared, united
):
    minhash = MinHash(shingle_words=1, bits=bits, threshold=max(shared / united, 1e-6))
    midpoint = (shared + united) // 2

    def build_signatures(token_ids):
        texts = [
            " ".join(f"{pair}-{n}" for n in token_ids).encode() for pair in range(300)
        ]
        shingles, offsets = minhash.shingle_sets(texts)
        return minhash.signatures(minhash.minima(shingles, offsets[:-1]))

    left = build_signatures(range(midpoint))
    right = build_signatures([*range(shared), *range(midpoint, united)])
    estimates = minhash.estimate(left, right)
    assert left[0].nbytes == 512 * bits // 8
    assert estimates.mean() == pytest.approx(shared / united, abs=0.01)
    assert (
        estimates.std()
        <= 1.15 * (minhash.threshold - minhash.least_estimate) / minhash.margin
    )


def test_connected_components_of_chain_and_star_graphs_spanning_partitions(spark):
    chain = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 300)),
        (7, 7),
        (999, 100),
    ]
    edges_df = create_df(
        spark, "node long, root long", [(max(edge), min(edge)) for edge in edges]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual = rows(connected_components(edges_df, links_per_step=10))
    assert actual == [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 300), 999]
    ]
