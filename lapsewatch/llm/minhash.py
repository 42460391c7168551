"""Word shingling, MinHash signatures (Broder, 1997) and near-duplicate similarity thresholds."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from lapsewatch.llm.arrays import to_python_list, distinct, lengths_to_offsets, ranges
from lapsewatch.llm.texts import Words, text_batches

NUM_PERMUTATIONS = 128
# A signature entry packs the coordinate index above this many bits of its minimum shingle.
_VALUE_BITS = 40
_SHINGLES_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: shingle sets with at least ``min_percent`` Jaccard similarity.

    The false negative probability is at most ``miss_rate``, and far lower for pairs above the
    threshold. There are no false positives.
    """

    shingle_words: int = 5
    min_percent: int = 80
    miss_rate: float = 1e-6

    @cached_property
    def min_collisions(self) -> int:
        """Minimum number of matching coordinates for a candidate pair (a binomial quantile)."""
        p, n = self.min_percent / 100, NUM_PERMUTATIONS
        cdf = accumulate(comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n))
        return max(1, sum(probability <= self.miss_rate for probability in cdf))

    def is_candidate(
        self, sketches: np.ndarray, sizes: np.ndarray, left, right
    ) -> np.ndarray:
        """Return whether rows ``left`` and ``right`` have enough collisions and similar sizes."""
        collisions = np.bitwise_count(
            (sketches[left] == sketches[right]).view(np.uint64)
        ).sum(-1)
        pair_sizes = sizes[left], sizes[right]
        passes_size_filter = self.links(
            np.minimum(*pair_sizes), np.maximum(*pair_sizes)
        )
        return passes_size_filter & (collisions >= self.min_collisions)

    def links(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether the given intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.min_percent * union_size


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's distinct ``shingle_size``-word shingles as 64-bit hashes.

    ASCII letters are lower-cased first. A text with fewer words yields a single shingle, and a
    text with no words yields none.
    """
    return [
        shingles
        for batch in text_batches(texts)
        for shingles in _compute_batch_shingle_sets(texts[batch], shingle_size)
    ]


def compute_signatures(shingle_sets: list[np.ndarray]) -> np.ndarray:
    """Return one MinHash signature per set, packing each coordinate-value pair into an integer."""
    min_hashes = np.zeros((len(shingle_sets), NUM_PERMUTATIONS), np.uint64)
    for row, shingles in enumerate(shingle_sets):
        if len(shingles):
            min_hashes[row] = _min_hash_shingles(shingles)
    values = (min_hashes >> np.uint64(64 - _VALUE_BITS)).astype(np.int64)
    return np.arange(NUM_PERMUTATIONS) << _VALUE_BITS | values


def compute_sketches(signatures: np.ndarray) -> np.ndarray:
    """Truncate signatures to one byte per coordinate.

    Comparing sketches occasionally overcounts collisions, but never undercounts them.
    """
    return (signatures >> (_VALUE_BITS - 8)).astype(np.uint8)


def _compute_batch_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    words = Words.of(texts, lower=True)
    offsets, encoded = words.offsets, words.encoded()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, to_python_list(encoded.dictionary)), np.uint64
    )
    word_hashes = np.pad(vocab_hashes[encoded.indices.to_numpy()], (0, shingle_size))

    n_words = np.diff(offsets)
    shingle_counts = np.maximum(n_words - shingle_size + 1, n_words > 0)
    starts = ranges(offsets[:-1], shingle_counts)
    text_lengths = np.repeat(n_words, shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for position in range(shingle_size):
        hashes = _splitmix64(
            hashes + word_hashes[starts + position] * (position < text_lengths)
        )
    return [
        distinct(hashes[start:end])
        for start, end in pairwise(lengths_to_offsets(shingle_counts).tolist())
    ]


def _min_hash_shingles(shingles: np.ndarray) -> np.ndarray:
    """Return the minimum shingle under each coordinate's permutation."""
    if len(shingles) > _SHINGLES_PER_BATCH:
        partial_minima = [
            _min_hash_shingles(half) for half in np.array_split(shingles, 2)
        ]
        shingles = distinct(np.concatenate(partial_minima))
    permuted_hashes = _MULTIPLIERS * shingles.astype(np.uint32)
    permuted_hashes += _INCREMENTS
    return shingles[permuted_hashes.argmin(axis=1)]


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the output function of the SplitMix64 generator."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


_SEEDS = _splitmix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))[:, None]
_MULTIPLIERS = _SEEDS.astype(np.uint32) | 1
_INCREMENTS = (_SEEDS >> np.uint64(32)).astype(np.uint32)
