import random

import numpy as np
import pytest

from holdlake.llm.decontamination import BROADCAST_BYTES, Decontaminator, WindowSet
from holdlake.llm.words import LOWER_ALPHANUMERIC, TokenizedTexts, split_words
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    documents,
    create_df,
    tokenize_lowercase,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

ITEMS_SCHEMA = "item_id long, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BENCHMARK = [
    (9, "One two three four."),
    (10, "two three four"),
    (10, "Été"),
    (None, "anon"),
    (1, None),
]


def brute_force_contamination(text, items, ngram_size):
    tokens = tokenize_lowercase(WORD_PATTERN, text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_tokens = tokenize_lowercase(WORD_PATTERN, item_text)
        width = min(ngram_size, len(item_tokens))
        ngrams = [
            item_tokens[n : n + width]
            for n in range(len(item_tokens) - width + 1)
            if width
        ]
        for start in range(len(tokens)):
            if tokens[start : start + width] in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(str(item_id))
    return len(tokens), len(matched_positions), sorted(matched_ids)


@pytest.fixture(scope="module")
def three_words(spark):
    return Decontaminator(create_df(spark, ITEMS_SCHEMA, BENCHMARK), size=3)


@pytest.mark.parametrize("broadcast_bytes", [BROADCAST_BYTES, 200])
def test_detected_contamination_matches_brute_force(spark, broadcast_bytes):
    rng = random.Random(3)

    def random_text(length):
        separators = [" ", "_", ",\n"]
        return "".join(
            rng.choice("aAbcdéÉ1") + rng.choice(separators) for _ in range(length)
        )

    items = [
        (n, random_text(length))
        for n, length in enumerate([0, 2, 3, 3, 4, 5, 9, 12] * 2)
    ]
    texts = [
        None,
        "",
        "?!",
        random_text(20_000),
        *(random_text(rng.randint(1, 60)) for _ in range(150)),
    ] * 2
    decontaminator = Decontaminator(
        create_df(spark, ITEMS_SCHEMA, items), 4, broadcast_bytes
    )
    actual = rows(
        decontaminator.find(documents(spark, texts)),
        "doc_id",
        "n_words",
        "n_hit",
        "item_ids",
    )
    assert actual == [
        (n, *brute_force_contamination(text, items, 4)) for n, text in enumerate(texts)
    ]


def test_spans_are_byte_ranges_and_ngrams_do_not_cross_documents(spark, three_words):
    docs = documents(
        spark, ["é ONE, two-three four! x Été", "été one two", "three anon"]
    )
    matches_df = three_words.find(
        with_conflicting_columns(docs).selectExpr("*", "1 AS N_hit")
    )
    assert rows(matches_df, "doc_id", "n_hit", "item_ids", "spans") == [
        (0, 5, ["10", "9"], [(3, 22), (26, 31)]),
        (1, 0, [], []),
        (2, 1, [], [(6, 10)]),
    ]
    assert_conflicting_columns_preserved(matches_df)


def test_removes_contaminated_documents_or_only_matched_spans(spark, three_words):
    texts = ["Say: one two three; é.", "one two", None, "", "one two anon three"]
    docs = with_conflicting_columns(documents(spark, texts))
    clean_df = three_words.drop_documents(docs)
    redacted_df = three_words.cut_spans(docs)
    assert clean_df.columns == redacted_df.columns == docs.columns
    assert rows(clean_df, "doc_id", "text") == [(1, "one two"), (2, None), (3, "")]
    assert rows(redacted_df, "doc_id", "text") == [
        (0, "Say: ; é."),
        *rows(clean_df, "doc_id", "text"),
    ]
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_hash_collisions_do_not_cause_false_positives(monkeypatch):
    monkeypatch.setattr(
        TokenizedTexts, "hashes", lambda tokens: np.zeros(len(tokens.starts), np.uint64)
    )
    windows = WindowSet(["a", "b"], [b"x y", b"p q"], 2)
    matches = windows.occurrences(split_words([b"y x y z"], LOWER_ALPHANUMERIC))
    assert list(matches) == [(0, slice(1, 3), {"a"})]


def test_empty_benchmark_yields_no_matches(spark):
    matches_df = Decontaminator(create_df(spark, ITEMS_SCHEMA, [])).find(
        documents(spark, ["a b"])
    )
    assert rows(matches_df, "n_words", "n_hit") == [(2, 0)]
