"""Word shingling and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013)."""

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanecast.llm import ragged
from lanecast.llm.hashing import GOLDEN_RATIO_64, mix64, run_hashes, ngram_hashes

PERMUTATIONS_PER_BAND = 3
_SHINGLES_PER_CHUNK = 2048


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> list[np.ndarray]:
    """Return the sorted, deduplicated 64-bit shingle hashes of each text.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `words_per_shingle` words yields
    a single shingle, and a text with no words yields none.
    """
    data, offsets = ragged.flatten_bytes(pc.ascii_lower(texts))
    word_hashes, offsets = run_hashes(
        data, offsets, (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    )
    shingles = ngram_hashes(word_hashes, words_per_shingle)
    sets = []
    for start, end in pairwise(offsets.tolist()):
        if end - start >= words_per_shingle:
            text_shingles = np.sort(shingles[start : end - words_per_shingle + 1])
        else:
            text_shingles = ngram_hashes(word_hashes[start:end], max(end - start, 1))
        sets.append(text_shingles[ragged.run_starts(text_shingles)])
    return sets


def required_bands(similarity: float, miss_rate: float) -> int:
    """Return the LSH band count that limits the false negative rate to `miss_rate` at this Jaccard similarity."""
    band_match_prob = similarity ** (2 * PERMUTATIONS_PER_BAND)
    return (
        math.ceil(math.log(miss_rate) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )


class MinMaxHasher:
    """A MinHash variant that keeps both the minimum and the maximum hash under each permutation.

    Each matches between two sets with probability equal to their Jaccard similarity, so a signature needs half the
    permutations of standard MinHash. The two are sampled without replacement, which also lowers the variance.
    """

    def __init__(self, bands: int):
        seeds = mix64(
            np.arange(1, bands * PERMUTATIONS_PER_BAND + 1, dtype=np.uint64)
            * GOLDEN_RATIO_64
        )[:, None]
        # An affine map with an odd multiplier is a permutation of the 32-bit integers.
        self._factors = seeds.astype(np.uint32) | 1
        self._shifts = (seeds >> 32).astype(np.uint32)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a shingle set, with one (min, max) row per permutation."""
        min_max = np.zeros((len(self._factors), 2), np.uint32)
        min_max[:, 0] -= 1
        for start in range(0, len(shingles), _SHINGLES_PER_CHUNK):
            permuted = self._factors * (
                shingles[start : start + _SHINGLES_PER_CHUNK] >> 32
            ).astype(np.uint32)
            permuted += self._shifts
            np.minimum(min_max[:, 0], permuted.min(axis=1), out=min_max[:, 0])
            np.maximum(min_max[:, 1], permuted.max(axis=1), out=min_max[:, 1])
        return min_max

    def buckets(self, sets: list[np.ndarray]) -> np.ndarray:
        """Return LSH bucket keys, with one row per shingle set and one column per band."""
        bands = len(self._factors) // PERMUTATIONS_PER_BAND
        signatures = (
            np.array([self.signature(shingles) for shingles in sets], np.uint32)
            .ravel()
            .view(np.uint64)
        )
        keys = np.tile(np.arange(bands, dtype=np.uint64) * GOLDEN_RATIO_64, len(sets))
        for permutation in range(PERMUTATIONS_PER_BAND):
            keys = mix64(keys ^ signatures[permutation::PERMUTATIONS_PER_BAND])
        return keys.reshape(len(sets), bands)
