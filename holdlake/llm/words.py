"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from holdlake.llm.arrays import lengths_to_offsets, concat_ranges, mix64

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_NOT_ALPHANUMERIC = "".join(chr(code) for code in range(128) if not chr(code).isalnum())


def _build_translation_table(separators: str) -> bytes:
    return bytes.maketrans(separators.encode(), b" " * len(separators))


# Each translation table maps word bytes to their normalized form and separators to a space.
# Non-ASCII characters are always word characters, and lowercasing only applies to A-Z.
NON_SPACE = _build_translation_table(string.whitespace)
LOWER_NON_SPACE = NON_SPACE.lower()
LOWER_ALPHANUMERIC = _build_translation_table(_NOT_ALPHANUMERIC).lower()


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, stored as byte ranges of ``data``.

    Text ``i`` begins at ``text_starts[i]`` and contains the words ``offsets[i]:offsets[i + 1]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    text_starts: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        lengths = self.ends - self.starts
        hash_sums = self.prefix_hashes(8) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_words] - 1) // 8
        word_idx = long_words.repeat(extra_chunk_counts)
        chunk_idx = concat_ranges(1, extra_chunk_counts)
        chunks = self._load(self.starts[word_idx] + 8 * chunk_idx, self.ends[word_idx])
        chunk_hashes = mix64(mix64(chunks) + chunk_idx.astype(np.uint64))
        hash_sums[long_words] += np.add.reduceat(
            chunk_hashes, lengths_to_offsets(extra_chunk_counts)[:-1]
        )
        return mix64(hash_sums)

    def prefix_hashes(self, size: int) -> np.ndarray:
        """Return a hash of the first ``size`` bytes of each word. ``size`` must be at most 8."""
        return mix64(self._load(self.starts, self.ends) & _LOW_BYTE_MASKS[size])

    def shingles(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the hash and first word index of each ``size``-word shingle, and per-text offsets.

        A text with at least one word but fewer than ``size`` produces a single shingle.
        """
        counts = self.counts
        shingle_counts = np.maximum(counts - size + 1, counts > 0)
        first_words = concat_ranges(self.offsets[:-1], shingle_counts)
        offsets = lengths_to_offsets(shingle_counts)
        sizes = np.minimum(counts, size).repeat(shingle_counts)
        hashes = np.empty(len(first_words), np.uint64)
        for n, ngram_hashes in iter_ngram_hashes(self.hashes(), size):
            shingle_idx = np.flatnonzero(sizes == n)
            hashes[shingle_idx] = ngram_hashes[first_words[shingle_idx]]
        return hashes, first_words, offsets

    def window(self, first_word: int, size: int) -> bytes:
        """Return ``size`` words starting at index ``first_word``, joined by single spaces."""
        return b" ".join(
            self.data[
                self.starts[first_word] : self.ends[first_word + size - 1]
            ].split()
        )

    def _load(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Load up to eight bytes of each range as a little-endian integer."""
        unaligned_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return unaligned_view[starts] & _LOW_BYTE_MASKS[np.minimum(ends - starts, 8)]


def split_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedTexts:
    """Split UTF-8 ``texts`` into words."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(data, np.uint8) != ord(" ")
    starts, ends = (
        (np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    text_starts = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return TokenizedTexts(
        data, starts, ends, np.searchsorted(starts, text_starts), text_starts
    )


def iter_ngram_hashes(
    hashes: np.ndarray, max_n: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``n`` up to ``max_n`` with the rolling hash of the n-gram at every position.

    N-grams that cross text boundaries are included.
    """
    ngram_hashes = hashes
    yield 1, ngram_hashes
    for n in range(2, max_n + 1):
        ngram_hashes = ngram_hashes[:-1] * _GOLDEN_RATIO + hashes[n - 1 :]
        yield n, ngram_hashes
