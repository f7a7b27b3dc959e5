import random

import numpy as np
import pytest

from holdlake.llm import convnet
from holdlake.llm.labelled import LabelledCorpus, Sample
from holdlake.llm.quality import (
    document_frequencies,
    fit_hinge,
    fit_quality,
    ngram_sets,
)
from holdlake.llm.toxicity import ToxicityFilter, calibrate
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    TOXIC_WORDS,
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    insulting,
    junk,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

LABELS_SCHEMA = "doc_id long, label int"


def corpus(spark, make_minority_text, minority_label):
    """Build 600 documents, every sixth in the minority class, holding out the last 200 labels."""
    rng = random.Random(8)
    texts = [
        (prose if n % 6 else make_minority_text)(rng, rng.randint(20, 120))
        for n in range(600)
    ]
    labels = [(n, 1 - minority_label if n % 6 else minority_label) for n in range(600)]
    return (
        documents(spark, texts),
        create_df(spark, LABELS_SCHEMA, labels[:400]),
        labels[400:],
    )


def count_holdout_errors(scored_df, holdout_labels):
    predicted = {
        n: int(score >= 0.5) for n, score in rows(scored_df, "doc_id", "score")
    }
    return sum(predicted[n] != label for n, label in holdout_labels)


@pytest.fixture(scope="module")
def toxicity(spark):
    docs, labels, holdout_labels = corpus(spark, insulting, 1)
    return ToxicityFilter(docs, labels), docs, holdout_labels


def test_toxicity_on_held_out_documents(toxicity):
    model, docs, holdout_labels = toxicity
    assert count_holdout_errors(model.assess(docs), holdout_labels) <= 1
    assert "hashpartitioning" not in get_physical_plan(model.keep_clean(docs))


def test_rejects_long_text_ending_in_toxic_word_and_keeps_edge_case_rows(
    spark, toxicity
):
    model = toxicity[0]
    long_text = prose(random.Random(1), 200_000)
    clean_rows = [
        (None, None, None, None),
        (1, "", "xx", None),
        *[(2, long_text, None, None)] * 2,
    ]
    df = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [*clean_rows, (3, f"{long_text} {TOXIC_WORDS[0].upper()}!", "en", None)],
    )
    docs = with_conflicting_columns(df).selectExpr("*", "7 AS score", "7 AS Threshold")
    scored_df = model.assess(docs)
    assert [row.doc_id for row in scored_df.collect() if row.rejected] == [3]
    assert rows(scored_df.filter("doc_id < 3").select("threshold").distinct()) == [
        (0.5,)
    ]
    assert_conflicting_columns_preserved(scored_df)
    assert rows(model.keep_clean(docs)) == rows(
        docs.filter("doc_id IS DISTINCT FROM 3")
    )


def test_convnet_learns_toxic_phrase_made_of_benign_words():
    rng = random.Random(2)
    phrases = ["go {} away", "{} go away", "away go {}", "go away {}"] * 250
    texts = [
        f"{prose(rng, 9)} {p.format(prose(rng, 4))} {prose(rng, 9)}".encode()
        for p in phrases
    ]
    labels = np.array(["go away" in phrase for phrase in phrases])
    model = convnet.train(Sample(texts[:800], labels[:800]), epochs=8)
    margins = model.margins(convnet.Encoded.of(texts))
    assert ((margins[800:] >= 0) == labels[800:]).mean() >= 0.95
    unbatched_margins = [model.margins(convnet.Encoded.of([text]))[0] for text in texts]
    assert margins.tolist() == unbatched_margins


def test_calibrates_separating_threshold_per_language(spark):
    margins = [("en", 0.9, False), ("en", 2.0, True)] * 50 + [("rare", 9.0, False)]
    margins += [
        ("de", -9.0, False),
        ("de", -1.0, True),
        (None, 3.9, False),
        (None, 30.0, True),
    ] * 9
    cutoff, thresholds = calibrate(
        create_df(spark, "lang string, margin double, label boolean", margins)
    )
    logit_offsets = {
        lang: np.log(score / (1 - score)) for lang, score in rows(thresholds)
    }
    assert cutoff == 1 and logit_offsets == pytest.approx(
        {"en": 0, "rare": 0, "de": -2, None: 3}
    )


def test_quality_on_held_out_documents_and_edge_case_rows(spark):
    docs, labels, holdout_labels = corpus(spark, junk, 0)
    model = fit_quality(with_conflicting_columns(docs), labels)
    assert count_holdout_errors(model.score(docs), holdout_labels) <= 1
    rng = random.Random(1)
    edge_case_df = documents(spark, [None, "", prose(rng, 100_000), "ba ke", "ba ke"])
    scored_df = model.score(
        with_conflicting_columns(edge_case_df).selectExpr("*", "7 AS Score")
    )
    null, empty, long, short, duplicate = (
        score for _, score in rows(scored_df, "doc_id", "score")
    )
    assert 0 < null == empty < 1 and long >= 0.5 and short == duplicate
    assert_conflicting_columns_preserved(scored_df)


def test_dual_coordinate_descent_finds_maximum_margin():
    points = [[2, 0], [5, 3], [-2, 0], [-4, -4]]
    labels = np.array([True, True, False, False])
    sparse_vectors = [(np.arange(2), np.float32(point)) for point in points]
    weights, bias = fit_hinge(
        sparse_vectors, labels, cost=10, tolerance=1e-6, max_epochs=1000
    )
    assert [*weights[:2], bias] == pytest.approx([0.5, 0, 0], abs=1e-4)


def test_counts_ngram_once_per_document_across_partitions(spark):
    records = [("a a a b", True), ("a b", True), ("b c", False), (None, False)] * 3
    expected = np.zeros((2, 1 << 20))
    for text, label in records:
        expected[int(label), ngram_sets([(text or "").encode()])[0]] += 1
    labelled_df = create_df(spark, "text string, label boolean", records)
    assert (document_frequencies(labelled_df) == expected).all()


@pytest.mark.parametrize(
    "given, good, toxic", [([], 1, 0), ([(0, 0)], 0, 0), ([(0, 1)], 1, 1)]
)
def test_predicts_constant_label_when_a_class_is_missing(spark, given, good, toxic):
    docs = documents(spark, ["ba ke", None])
    labels = create_df(spark, LABELS_SCHEMA, given)
    assert (
        count_holdout_errors(
            fit_quality(docs, labels).score(docs), [(0, good), (1, good)]
        )
        == 0
    )
    scored_df = ToxicityFilter(docs, labels).assess(docs)
    assert count_holdout_errors(scored_df, [(0, toxic), (1, toxic)]) == 0


@pytest.mark.parametrize("broadcast_labels", [0, 100])
def test_ignores_invalid_labels_and_resolves_conflicts_by_majority_vote(
    spark, broadcast_labels
):
    records = [
        (0, 1),
        (0, 0),
        (1, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (3, 7),
        (None, 1),
        (99, 1),
    ]
    labels = create_df(spark, LABELS_SCHEMA, records)
    labelled_corpus = LabelledCorpus(documents(spark, "abcd"), labels, broadcast_labels)
    labelled_df = labelled_corpus.rows(lambda docs: docs.select("doc_id", "text"))
    assert rows(labelled_df) == [(0, "a", True), (1, "b", False)]


def test_sample_respects_limits_and_is_independent_of_partitioning(spark):
    docs, labels, _ = corpus(spark, junk, 0)
    sample = LabelledCorpus(docs, labels).sample(rows=20)
    assert (len(sample.texts), sample.labels.sum()) == (20, 10)
    duplicated_df = docs.union(docs).repartition(5)
    assert LabelledCorpus(duplicated_df, labels).sample(rows=20).texts == sample.texts
    assert (
        2000
        < sum(map(len, LabelledCorpus(docs, labels).sample(size=4000).texts))
        <= 4000
    )


def test_sample_deduplicates_by_doc_id(spark):
    records = [(0, f"ba {n:03d}", "en", "web") for n in range(300)] + [
        (1, "ke", "en", "web")
    ]
    labels = create_df(spark, LABELS_SCHEMA, [(0, 1), (1, 1)])
    labelled_corpus = LabelledCorpus(
        create_df(spark, DOCUMENTS_SCHEMA, records), labels
    )
    assert sorted(labelled_corpus.sample(rows=20).texts) == [b"ba 000", b"ke"]
