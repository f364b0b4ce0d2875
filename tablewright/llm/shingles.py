"""Sorted sets of hashed word shingles, and the size, overlap and prefix bounds implied by a Jaccard threshold."""

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_offsets,
)
from tablewright.llm.words import CASELESS, Words, ngram_hashes


def build_shingle_sets(
    texts: pa.Array, shingle_size: int, ranks: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as ascending 64-bit hashes, and the offsets of each text's set.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words. ``ranks`` is a
    permutation of the buckets (the leading bits of a hash); it reorders the shingles without introducing collisions.
    """
    words = Words.of(texts, CASELESS)
    hashes, word_counts = words.hashes(), words.counts
    ngrams = ngram_hashes(hashes, shingle_size)
    for length in np.unique(
        word_counts[(word_counts > 0) & (word_counts < shingle_size)]
    ):
        starts = words.bounds[:-1][word_counts == length]
        ngrams[starts] = ngram_hashes(
            hashes[(starts[:, None] + np.arange(length)).ravel()], length
        )[::length]
    shingle_counts = np.maximum(word_counts - shingle_size + 1, word_counts > 0)
    shingles = ngrams[concat_ranges(words.bounds[:-1], shingle_counts)]

    if ranks is not None:
        low_bits = 64 - (len(ranks) - 1).bit_length()
        bucket_ranks = ranks[assign_buckets(shingles, len(ranks))].astype(np.uint64)
        shingles = (bucket_ranks << low_bits) | (shingles & ((1 << low_bits) - 1))
    for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist()):
        shingles[start:end].sort()
    unique_indices = run_offsets(segment_ids(shingle_counts), shingles)[:-1]
    return shingles[unique_indices], np.searchsorted(
        unique_indices, lengths_to_offsets(shingle_counts)
    )


def assign_buckets(shingles: np.ndarray, n_buckets: int) -> np.ndarray:
    """Bucket each shingle by its leading bits. ``n_buckets`` must be a power of two."""
    return (shingles >> (64 - (n_buckets - 1).bit_length())).view(np.int64)


@dataclass(frozen=True)
class JaccardThreshold:
    """Exact integer bounds for sets whose Jaccard similarity is at least ``share``."""

    share: Fraction

    def smallest_partner(self, size: np.ndarray) -> np.ndarray:
        """Return the minimum size of a set similar to one of this size, which is also their minimum overlap."""
        return -(-size * self.share.numerator // self.share.denominator)

    def overlap(self, size: np.ndarray, other_size: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for sets of these sizes to meet the threshold."""
        return -(
            -(size + other_size)
            * self.share.numerator
            // (self.share.numerator + self.share.denominator)
        )

    def witnesses(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the number of prefix shingles a candidate pair must share in the index before it is verified.

        One is enough for correctness, but long texts share a few shingles by chance, and each additional required
        match costs only one more index entry.
        """
        return np.minimum(2 + smaller_size // 32, self.smallest_partner(smaller_size))

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the prefix length guaranteed to contain the required shingle matches with every similar set."""
        return size - self.smallest_partner(size) + self.witnesses(size)
