import random
from itertools import accumulate
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from holdlake.errors import InvalidArgumentError
from holdlake.llm import encoding
from holdlake.llm.token_files import (
    ParquetLayout,
    read_token_files,
    vocabulary_path,
    write_token_files,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    create_df,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, rows

FRAGMENTS = [
    *"as1.,'!~)é中 \n\r\t\0\x1c\x85\u00a0\u2003\u0301",
    " ",
    " ",
    "ll",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def vocabulary():
    return vocabulary_path("byte_bpe_50k.json")


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_encoders(request):
    path = vocabulary_path(request.param)
    return encoding.Encoder(Path(path).read_text("utf-8")), Tokenizer.from_file(path)


@settings(deadline=None, max_examples=500)
@given(texts=TEXTS)
def test_token_ids_match_reference_tokenizer(both_encoders, texts):
    encoder, tokenizer = both_encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encoder.encode([text.encode() for text in texts]).to_pylist() == expected


def test_full_cache_does_not_change_token_ids(vocabulary, monkeypatch):
    monkeypatch.setattr(encoding, "MEMORY_BYTES", 1000)
    encoder = encoding.Encoder(
        Path(vocabulary).read_text("utf-8"), specials_as_text=True
    )
    tokenizer = Tokenizer.from_file(vocabulary)
    rng = random.Random(0)
    tokenizer.encode_special_tokens = True
    for text in (prose(rng, 15) + "<|endoftext|>" for _ in range(20)):
        assert encoder.encode([text.encode()]).to_pylist() == [
            tokenizer.encode(text).ids
        ]


def test_token_files_round_trip_as_contiguous_stream_ordered_by_doc_id(
    spark, tmp_path, vocabulary
):
    rng = random.Random(4)
    pairs = [(-5, None), (0, ""), (0, ""), (1, prose(rng, 100_000))]
    pairs += [*((n, prose(rng, 20)) for n in range(2, 300)), (None, "no id")]
    shuffled = rng.sample(pairs, len(pairs))
    source_df = create_df(
        spark, DOCUMENTS_SCHEMA, [(*pair, None, "web") for pair in shuffled]
    )
    docs_df = with_conflicting_columns(source_df).selectExpr(
        "*", "1 AS part", "1 AS token_ids"
    )
    write_token_files(docs_df, str(tmp_path), vocabulary, 50256, metadata=["source"])

    columns = "start", "doc_id", "source", "n_tokens", "token_ids"
    stored_df = read_token_files(spark, str(tmp_path))
    starts, doc_ids, sources, counts, tokens = zip(*rows(stored_df, *columns))
    texts = Tokenizer.from_file(vocabulary).decode_batch(
        tokens, skip_special_tokens=False
    )
    assert list(zip(doc_ids, texts)) == [
        (n, f"{text or ''}<|endoftext|>") for n, text in pairs
    ]
    assert counts == tuple(map(len, tokens)) and starts == (0, *accumulate(counts[:-1]))
    assert set(sources) == {"web"}


@pytest.mark.parametrize(
    "name, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_predicate_pushdown_and_column_pruning(
    spark, tmp_path, vocabulary, name, stored_as
):
    rng = random.Random(4)
    docs_df = documents(spark, [prose(rng, 100) for _ in range(1200)])
    layout = ParquetLayout(name, row_group_bytes=1 << 15, page_rows=16)
    write_token_files(docs_df, str(tmp_path), vocabulary, 0, layout=layout)

    footers = [
        pq.read_metadata(file) for file in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    row_groups = [
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    ]
    bounds = [
        n
        for stats in (g.column(0).statistics for g in row_groups)
        for n in (stats.min, stats.max)
    ]
    assert len(row_groups) > len(footers) and bounds == sorted(bounds)
    for id_column, token_column in (
        (g.column(0), g.column(g.num_columns - 1)) for g in row_groups
    ):
        assert (
            id_column.has_column_index
            and token_column.has_offset_index
            and stored_as in token_column.encodings
        )
    filtered_df = (
        read_token_files(spark, str(tmp_path))
        .filter("doc_id = 700")
        .select("start", "n_tokens")
    )
    assert "token_ids" not in get_physical_plan(
        filtered_df
    ) and "EqualTo(doc_id,700)" in get_physical_plan(filtered_df)
    assert filtered_df.count() == 1


def test_rejects_metadata_with_reserved_column_name(spark, tmp_path, vocabulary):
    with pytest.raises(InvalidArgumentError):
        write_token_files(
            documents(spark, []), str(tmp_path), vocabulary, 0, metadata=["Start"]
        )


def test_duplicate_rows_are_distributed_across_files(spark, tmp_path, vocabulary):
    records = [(None, "a b", "en", "web")] * 3000 + [
        (n, "a b", "en", "web") for n in range(100)
    ]
    write_token_files(
        create_df(spark, DOCUMENTS_SCHEMA, records),
        str(tmp_path),
        vocabulary,
        0,
        hot_rows=100,
    )
    expected_ids = [*range(100), *[None] * 3000]
    actual = rows(read_token_files(spark, str(tmp_path)), "start", "doc_id")
    assert actual == [
        (3 * position, doc_id) for position, doc_id in enumerate(expected_ids)
    ]
    assert max(pq.read_table(tmp_path / "parts")["n_documents"].to_pylist()) < 1500
