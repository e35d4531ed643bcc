"""Vectorised 64-bit hashing of words, lines and n-grams over batches of texts."""

import numpy as np

from lanecast.llm import ragged

# The increment and the two multipliers of SplitMix64 (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each `data[start:end]` span. The hash depends only on the bytes in the span."""
    counts = (ends - starts + 7) >> 3
    positions = ragged.ranges(starts, counts, 8)
    remaining = (np.repeat(ends, counts) - positions).view(np.uint64)
    chunks = sliding_uint64(data)[positions] << (64 - 8 * np.minimum(remaining, 8))
    return ragged.segment_sums(
        mix64(chunks + remaining * GOLDEN_RATIO_64), ragged.bounds_from_lengths(counts)
    )


def run_hashes(
    data: np.ndarray, bounds: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashes of each text's maximal byte runs selected by `mask`, such as words, and their per-text bounds."""
    continues_run = np.zeros(len(data) + 1, bool)
    np.logical_and(mask[:-1], mask[1:], out=continues_run[1 : len(data)])
    continues_run[bounds] = False
    starts = np.flatnonzero(mask > continues_run[:-1])
    ends = np.flatnonzero(mask > continues_run[1:]) + 1
    return span_hashes(data, starts, ends), np.searchsorted(starts, bounds)


def ngram_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash every `length` consecutive hashes, in order. Return an empty array if the input is too short."""
    count = max(len(hashes) - length + 1, 0)
    combined = hashes[:count].copy()
    for offset in range(1, length):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + count]
    return combined
