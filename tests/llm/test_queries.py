"""Tests for the built-in queries and the pipeline on sample, synthetic and empty tables."""

import random
import zlib
from collections import Counter
from functools import partial

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from holdlake.llm import queries, sql
from holdlake.llm.tables import Corpus
from holdlake.llm.token_files import vocabulary_path
from holdlake.registry import get_public_functions
from holdlake.scratch import materialize
from tests.llm.support import insulting, prose, with_conflicting_columns, write_corpus
from tests.support import get_data_folder, sort_rows, rows, run_checks_concurrently

QUERIES = {**get_public_functions(queries), "pipeline": corpus_pipeline.run}


@pytest.fixture(scope="module")
def samples(spark):
    return Corpus(spark, get_data_folder("sf0.001"))


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if hasattr(sql, name.upper())]
)
def test_exact_queries_match_reference_sql(spark, samples, name):
    connection = duckdb.connect()
    for table in ("documents", "pages", "benchmark"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{samples.folder}/{table}.parquet'"
        )
    expected = connection.sql(getattr(sql, name.upper()))
    result_df = QUERIES[name](spark, samples.folder)
    assert result_df.columns == expected.columns
    assert rows(result_df) == sort_rows(expected.fetchall())


@pytest.fixture(scope="module")
def run_on_empty_tables(request, spark, tmp_path_factory):
    def run_query(folder, name):
        return QUERIES[name](spark, folder).collect()

    return run_checks_concurrently(
        request, partial(run_query, write_corpus(tmp_path_factory.mktemp("corpus")))
    )


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_return_empty_results(run_on_empty_tables, name):
    assert run_on_empty_tables[name].result() == []


def test_nearest_neighbours_meet_recall_target(spark, samples):
    embeddings = np.array(
        [vector for _, vector in rows(samples.embeddings, "vec_id", "embedding")]
    )
    scores = embeddings @ embeddings.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (q, n)
        for q in range(0, len(embeddings), 20)
        for n in np.argsort(-scores[q])[:20]
    }
    actual = rows(
        queries.nearest_neighbours(spark, samples.folder), "query_id", "vec_id"
    )
    assert len(actual) == len(expected) and len(
        expected.intersection(actual)
    ) >= 0.9 * len(expected)


def test_token_checksums_match_reference_tokenizer(spark, samples):
    tokenizer = Tokenizer.from_file(vocabulary_path(queries.VOCABULARY))
    expected = []
    start = 0
    for doc_id, text in rows(samples.documents, "doc_id", "text"):
        token_ids = np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4"
        )
        expected.append((doc_id, start, len(token_ids), zlib.crc32(token_ids)))
        start += len(token_ids)
    assert rows(queries.token_checksums(spark, samples.folder)) == expected


@pytest.mark.parametrize(
    "query, label, fold, folds",
    [
        (queries.toxicity_scores, "toxic", 0, 5),
        (queries.quality_scores, "quality", 1, 3),
    ],
)
def test_classifiers_meet_accuracy_target_on_held_out_fold(
    spark, query, label, fold, folds
):
    corpus = Corpus(spark, get_data_folder("sf0.1"))
    scored = query(spark, corpus.folder).join(corpus.labels, "doc_id").collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % folds == fold)
        for row in scored
    )
    assert (
        np.mean([row.predicted == row[label] for row in scored if row.held_out]) >= 0.98
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(6)
    benchmark_text = prose(rng, 30)
    texts = [prose(rng, 80) for _ in range(200)] + [None, ""]
    toxic = {n: insulting(rng, 60) for n in range(300, 350)}
    duplicates = {400: texts[0], 401: texts[1].encode().upper().decode() + " end"}
    contaminated = {500: f"{prose(rng, 50_000)} {benchmark_text}"}
    texts_by_id = {**dict(enumerate(texts)), **toxic, **duplicates, **contaminated}
    folder = write_corpus(
        tmp_path,
        documents=[
            (n, text, None, ["a", "b", None][n % 3]) for n, text in texts_by_id.items()
        ],
        labels=[(n, 1, int(n in toxic)) for n in [*range(150), *range(300, 340)]],
        benchmark=[(0, benchmark_text)],
    )
    docs_df, id_counts = with_conflicting_columns(Corpus(spark, folder).documents), [
        Counter(texts_by_id.keys())
    ]
    columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, folder))
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    dropped_ids = [
        set(before - after) for before, after in zip(id_counts, id_counts[1:4])
    ]
    assert dropped_ids == [set(toxic), set(duplicates), set(contaminated)]
    assert (
        id_counts[4] == id_counts[5]
        and id_counts[4].keys() < id_counts[3].keys()
        and max(id_counts[4].values()) == 2
    )
    assert docs_df.columns == [*columns, "shard", "slot"]
    shard_columns = "doc_id", "shard", "slot"
    assert rows(corpus_pipeline.run(spark, folder), *shard_columns) == rows(
        docs_df, *shard_columns
    )
