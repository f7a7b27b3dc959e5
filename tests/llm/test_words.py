import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from holdlake.llm import arrays
from holdlake.llm.words import LOWER_ALPHANUMERIC, LOWER_NON_SPACE, split_words
from holdlake.llm.workers import rebatch_by_key
from tests.llm.support import tokenize_lowercase

TEXTS = st.lists(st.text("aAb0_.\0 \t\n\x0b\x1c\x7fÉé\u00a0", max_size=40), max_size=5)
ALPHABETS = st.sampled_from(
    [
        (LOWER_NON_SPACE, r"[^\x20\x09-\x0D]+"),
        (LOWER_ALPHANUMERIC, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ]
)


@settings(deadline=None)
@given(TEXTS, ALPHABETS, st.integers(1, 4))
def test_shingle_hashes_match_iff_words_match(texts, alphabet, size):
    translation_table, pattern = alphabet
    expected = [
        [
            " ".join(words[n : n + size])
            for n in range(max(len(words) - size + 1, bool(words)))
        ]
        for words in (tokenize_lowercase(pattern, text) for text in texts)
    ]
    hashes, _, offsets = split_words(
        [text.encode() for text in texts], translation_table
    ).shingles(size)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    shingles = [shingle for text_shingles in expected for shingle in text_shingles]
    assert len({*zip(shingles, hashes)}) == len({*shingles}) == len({*hashes})


def test_long_word_hash_depends_on_every_byte():
    words = [b"a" * n + b"b" + b"a" * (99 - n) for n in range(100)] + [
        b"a",
        b"a\0",
        b"a\0\0",
    ]
    assert len(set(split_words(words, LOWER_NON_SPACE).hashes())) == len(words)


@settings(deadline=None)
@given(st.lists(st.lists(st.integers(0, 3))))
def test_deduplicate_within_runs_returns_sorted_distinct_values(runs):
    flattened = np.array([value for run in runs for value in run], int)
    values, offsets = arrays.deduplicate_within_runs(
        flattened, arrays.lengths_to_offsets(list(map(len, runs)))
    )
    assert arrays.to_list_array(values, offsets).to_pylist() == [
        sorted({*run}) for run in runs
    ]


def test_rebatch_by_key_does_not_split_groups_across_tables():
    batches = [pa.record_batch({"k": keys}) for keys in ([1, 1], [1, 2, 3], [3], [4])]
    tables = [table["k"].to_pylist() for table in rebatch_by_key(batches, "k")]
    assert tables == [[1, 1, 1, 2], [3, 3], [4]]
