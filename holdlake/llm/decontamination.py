"""Find and remove benchmark text in training documents.

Words are runs of letters, digits and non-ASCII characters, with A to Z lowercased. A *window* is
an n-gram of ``size`` words from a benchmark item, or the whole item if it is shorter. All window
hashes are broadcast. Tasks compute the same rolling hash over every document and verify each match
against the actual words, so hash collisions cause no false positives.

Edge cases:

* A null or empty document has no words and is uncontaminated; a null or empty item has no window.
* Every document row is checked independently and in full, even if it is a duplicate or has no ID.
* Items that share an ID count once. An item without an ID still matches, but is not listed.
* An empty benchmark matches nothing, and an empty corpus produces an empty result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdlake.errors import InvalidArgumentError
from holdlake.llm.arrays import offsets_to_run_ids
from holdlake.llm.columns import assign_block, unique_column_name, with_lookup
from holdlake.llm.words import (
    LOWER_ALPHANUMERIC,
    TokenizedTexts,
    split_words,
    iter_ngram_hashes,
)
from holdlake.llm.workers import make_text_udf, to_utf8_bytes
from holdlake.scratch import materialize

WINDOW_WORDS = 10
# Bytes of benchmark text per broadcast set. The set itself uses about ten times as much memory.
BROADCAST_BYTES = 1 << 24

_ITEM_OVERHEAD_BYTES = 16
_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "spans": pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()})),
        "remainder": pa.binary(),
    }
)


class Decontaminator:
    """Scans documents for n-gram overlap with a ``benchmark`` of ``item_id`` and ``text`` rows.

    A benchmark of up to ``broadcast_bytes`` needs one scan and no shuffle. A larger one is
    hash-partitioned into sets of that size. Each extra set adds a scan that stores only its matches.
    """

    def __init__(
        self,
        benchmark: DataFrame,
        size: int = WINDOW_WORDS,
        broadcast_bytes: int = BROADCAST_BYTES,
    ):
        if size < 1:
            raise InvalidArgumentError("a window needs at least one word")
        items_df = benchmark.select(F.col("item_id").cast("string"), "text").dropna(
            subset="text"
        )
        (total_bytes,) = items_df.agg(
            F.sum(F.octet_length("text") + _ITEM_OVERHEAD_BYTES)
        ).first()
        num_sets = math.ceil((total_bytes or 1) / broadcast_bytes)
        set_id = assign_block(F.struct("item_id", "text"), F.lit(num_sets))
        self._scans = [
            _make_overlap_udf(items_df.filter(set_id == n).distinct(), size)
            for n in range(num_sets)
        ]

    def find(self, docs_df: DataFrame) -> DataFrame:
        """Add columns describing each document's overlap with the benchmark.

        ``n_words`` is the word count and ``n_hit`` the number of words inside a matching window.
        ``spans`` holds the UTF-8 byte ranges of consecutive matched words, and ``item_ids`` the
        matching items, sorted as strings.
        """
        overlap_col = unique_column_name(docs_df, "found")
        new_columns = {
            name: F.col(overlap_col)[name]
            for name in ("n_words", "n_hit", "item_ids", "spans")
        }
        return (
            self._with_finding(docs_df, F.col("text"), overlap_col)
            .withColumns(new_columns)
            .drop(overlap_col)
        )

    def drop_documents(self, docs_df: DataFrame) -> DataFrame:
        """Drop documents that contain any benchmark window."""
        return self._without_hits(docs_df, F.col("text"))

    def cut_spans(self, docs_df: DataFrame) -> DataFrame:
        """Remove matching spans from ``text``, leaving all other columns unchanged.

        A document is dropped if removing a span creates a new match from the surrounding text.
        """
        overlap_col = unique_column_name(docs_df, "found")
        remainder = F.col(overlap_col)["remainder"].cast("string")
        filtered_df = self._without_hits(
            self._with_finding(docs_df, F.col("text"), overlap_col), remainder
        )
        return filtered_df.withColumn("text", F.coalesce(remainder, "text")).drop(
            overlap_col
        )

    def _without_hits(self, docs_df: DataFrame, text: Column) -> DataFrame:
        overlap_col = unique_column_name(docs_df, "found")
        return (
            self._with_finding(docs_df, text, overlap_col)
            .filter(F.col(overlap_col)["n_hit"] == 0)
            .drop(overlap_col)
        )

    def _with_finding(self, docs_df: DataFrame, text: Column, name: str) -> DataFrame:
        *previous_udfs, last_udf = self._scans
        if not previous_udfs:
            return docs_df.withColumn(name, last_udf(text))
        digest = F.sha2(text, 256)
        previous_matches = F.col(name)
        match_dfs = [
            materialize(
                docs_df.select(digest.alias("digest"), overlap_udf(text).alias("found"))
                .filter(F.col("found.n_hit") > 0)
                .select("digest", "found.spans", "found.item_ids")
            )
            for overlap_udf in previous_udfs
        ]
        by_digest = reduce(DataFrame.union, match_dfs).groupBy("digest")
        distinct_matches = F.collect_set(F.struct("spans", "item_ids"))
        lookup_df = materialize(by_digest.agg(distinct_matches.alias("findings")))
        overlap = last_udf(
            text,
            F.flatten(previous_matches["spans"]),
            F.flatten(previous_matches["item_ids"]),
        )
        return with_lookup(docs_df, digest, lookup_df, name).withColumn(name, overlap)


class WindowSet:
    """An index of benchmark windows sorted by hash, with a prefilter that rejects most misses."""

    def __init__(
        self, item_ids: Sequence[str | None], texts: Sequence[bytes], size: int
    ):
        self._item_ids = item_ids
        self._words = split_words(texts, LOWER_ALPHANUMERIC)
        self._item_sizes = np.minimum(self._words.counts, size)
        self._sizes = set(self._item_sizes.tolist())
        hashes, starts, offsets = self._words.shingles(size)
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._firsts = starts[order]
        self._items = offsets_to_run_ids(offsets)[order]
        bits = min((64 * len(hashes) + 1).bit_length(), 25)
        self._shift = 64 - bits
        self._filter = np.zeros(1 << bits, bool)
        self._filter[hashes >> self._shift] = True

    def occurrences(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, slice, frozenset]]:
        """Yield the text index, word slice and benchmark item IDs of each window match."""
        get_item_ids = cache(self._items_of)
        for size, hashes in iter_ngram_hashes(
            words.hashes(), max(self._sizes, default=0)
        ):
            if size not in self._sizes:
                continue
            starts = np.flatnonzero(
                self._filter[(hashes >> self._shift).view(np.int64)]
            )
            candidates = self._hashes.take(
                np.searchsorted(self._hashes, hashes[starts]), mode="clip"
            )
            starts = starts[candidates == hashes[starts]]
            text_ids = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + size <= words.offsets[text_ids + 1]
            for text_id, start in zip(
                text_ids[in_bounds].tolist(), starts[in_bounds].tolist()
            ):
                if item_ids := get_item_ids(hashes[start], words.window(start, size)):
                    yield text_id, slice(start, start + size), item_ids

    def _items_of(self, window_hash: np.uint64, window: bytes) -> frozenset:
        candidates = slice(
            *(
                np.searchsorted(self._hashes, window_hash, side)
                for side in ("left", "right")
            )
        )
        return frozenset(
            self._item_ids[item]
            for item, start in zip(self._items[candidates], self._firsts[candidates])
            if self._words.window(start, self._item_sizes[item]) == window
        )


def _make_overlap_udf(items_df: DataFrame, size: int) -> Callable[..., Column]:
    """Build an overlap UDF that takes a text and, optionally, spans and item IDs from other sets."""
    table = items_df.toArrow()
    windows = WindowSet(
        table["item_id"].to_pylist(), to_utf8_bytes(table["text"]), size
    )
    broadcast = items_df.sparkSession.sparkContext.broadcast(windows)

    def scan(texts: list[bytes], *previous: pa.Array) -> pa.Array:
        words = split_words(texts, LOWER_ALPHANUMERIC)
        is_match = np.zeros(len(words.starts), bool)
        item_ids = defaultdict(set)
        for row, word_slice, ids in [
            *broadcast.value.occurrences(words),
            *_iter_previous_matches(words, *previous),
        ]:
            is_match[word_slice] = True
            item_ids[row].update(ids)
        overlaps = [(count, 0, [], [], None) for count in words.counts.tolist()]
        for row, ids in item_ids.items():
            overlaps[row] = _build_overlap_result(
                texts[row], words, row, is_match, sorted(ids - {None})
            )
        return pa.array(overlaps, _OVERLAP_TYPE)

    return make_text_udf(items_df.sparkSession, scan, _OVERLAP_TYPE)


def _iter_previous_matches(
    words: TokenizedTexts, *columns: pa.Array
) -> Iterator[tuple[int, slice, list[str]]]:
    for row, (spans, ids) in enumerate(
        zip(*(column.to_pylist() for column in columns))
    ):
        for span in spans or ():
            bounds = words.text_starts[row] + [span["start"], span["end"]]
            yield row, slice(*np.searchsorted(words.starts, bounds)), ids


def _build_overlap_result(
    text: bytes, words: TokenizedTexts, row: int, is_match: np.ndarray, ids: list[str]
) -> tuple:
    word_slice = slice(words.offsets[row], words.offsets[row + 1])
    boundaries = np.flatnonzero(
        np.diff(is_match[word_slice], prepend=False, append=False)
    )
    starts = (
        words.starts[word_slice][boundaries[0::2]] - words.text_starts[row]
    ).tolist()
    ends = (
        words.ends[word_slice][boundaries[1::2] - 1] - words.text_starts[row]
    ).tolist()
    remainder = b"".join(text[a:b] for a, b in zip([0, *ends], [*starts, len(text)]))
    return (
        word_slice.stop - word_slice.start,
        is_match[word_slice].sum(),
        ids,
        list(zip(starts, ends)),
        remainder,
    )
