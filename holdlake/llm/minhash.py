"""b-bit MinHash (Li and König, 2010): estimate Jaccard similarity from min-hash low bits."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np

from holdlake.errors import InvalidArgumentError
from holdlake.llm.arrays import deduplicate_within_runs, mix64
from holdlake.llm.words import LOWER_NON_SPACE, split_words


@dataclass(frozen=True)
class MinHash:
    """MinHash and LSH banding parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold is missed (no shared band, or too low an
    estimate) about once in 100,000 times; at a similarity of 0.85 it is once in a billion. A lower
    threshold needs shorter or more bands.

    Attributes:
        shingle_words: the number of consecutive words in a shingle.
        threshold: the minimum Jaccard similarity for two shingle sets to be linked.
        bands, band_minima: the number of LSH bands and of min-hashes per band. Two sets are
            candidates if all min-hashes in any one band match.
        bits: the number of low bits of each min-hash stored in the signature.
        margin: how many standard errors below the threshold an estimate may fall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 64
    band_minima: int = 8
    bits: int = 2
    margin: float = 5.0
    seed: int = 0

    def __post_init__(self):
        if min(self.shingle_words, self.bands, self.band_minima, self.bits) < 1:
            raise InvalidArgumentError("shingles, bands and signatures cannot be empty")
        if not 0 < self.threshold <= 1:
            raise InvalidArgumentError("the threshold must be above 0 and at most 1")

    @property
    def permutations(self) -> int:
        return self.bands * self.band_minima

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity for a candidate pair to get an exact comparison."""
        collision_prob = 0.5**self.bits
        match_prob = collision_prob + (1 - collision_prob) * self.threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.permutations) / (
            1 - collision_prob
        )
        return self.threshold - self.margin * std_error

    def shingle_sets(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes, and the per-text offsets."""
        hashes, _, offsets = split_words(texts, LOWER_NON_SPACE).shingles(
            self.shingle_words
        )
        return deduplicate_within_runs(mix64(hashes), offsets)

    def minima(self, shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Return one min-hash per permutation for each non-empty set beginning at ``starts``."""
        rng = np.random.default_rng(self.seed)
        multipliers = rng.integers(1 << 32, size=self.permutations, dtype=np.uint32) | 1
        values = (shingles >> 32).astype(np.uint32) | 1
        permuted = np.empty_like(values)
        min_hashes = np.empty((self.permutations, len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), starts, out=row
            )
        # A product's low bits correlate with the shingle's, so rehash to make them independent.
        return mix64(
            min_hashes.T.astype(np.uint64, "C") | (multipliers.astype(np.uint64) << 32)
        )

    def band_keys(self, min_hashes: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band."""
        return (
            min_hashes.reshape(-1, self.bands, self.band_minima)
            .sum(axis=2)
            .view(np.int64)
        )

    def signatures(self, min_hashes: np.ndarray) -> np.ndarray:
        """Pack the low bits of each set's min-hashes into bit planes of 64-bit words."""
        planes = np.stack(
            [(min_hashes >> bit & 1).astype(bool) for bit in range(self.bits)], axis=1
        )
        padded = np.pad(planes, [(0, 0), (0, 0), (0, -self.permutations % 64)])
        return np.packbits(padded, axis=2).view(np.uint64)

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate the Jaccard similarity of signature pairs, correcting for low-bit collisions."""
        num_mismatches = np.bitwise_count(
            np.bitwise_or.reduce(left ^ right, axis=1)
        ).sum(axis=1)
        return 1 - num_mismatches / self.permutations / (1 - 0.5**self.bits)

    def reaches_threshold(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether the Jaccard similarity meets the threshold, using integer arithmetic."""
        ratio = Fraction(str(self.threshold)).limit_denominator()
        return intersection_size * ratio.denominator >= union_size * ratio.numerator
