"""Suffix array construction for a bounded-size block by two-stage sorting (Itoh and Tanaka, 1999; Ko and Aluru, 2003).

A text is an array of symbols below 256, terminated by a unique 0 sentinel. A suffix is *S-type* if it is smaller than
its successor (the suffix starting one position later) and *L-type* otherwise. The last suffix is S-type.
"""

import numpy as np

from lanecast.llm import ragged
from lanecast.llm.hashing import sliding_uint64

_LEADING_SYMBOLS = 7


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order."""
    run_starts = np.flatnonzero(ragged.run_starts(text))
    run_lengths = np.diff(run_starts, append=len(text))
    symbols = text[run_starts]
    is_s_type = np.repeat(np.append(symbols[:-1] < symbols[1:], True), run_lengths)
    run_remaining = np.repeat(run_starts + run_lengths, run_lengths) - np.arange(
        len(text)
    )
    buckets = ragged.bounds_from_lengths(np.bincount(text))
    return _induce_l_type_suffixes(
        text,
        is_s_type,
        buckets,
        _sort_s_type_suffixes(text, is_s_type, buckets, run_remaining),
    )


def _sort_s_type_suffixes(
    text: np.ndarray,
    is_s_type: np.ndarray,
    buckets: np.ndarray,
    run_remaining: np.ndarray,
) -> np.ndarray:
    """Sort the S-type suffixes by their leading symbols, breaking ties by prefix doubling.

    Suffixes with equal `rank` share their first `prefix_len` symbols, so the ranks at that offset break the tie. L-type
    suffixes are not sorted here: their leading run of equal symbols ranks them well enough to skip past that run.
    """
    rank = buckets[text] + run_remaining - 1
    prefix_len = run_remaining
    s_suffixes = np.flatnonzero(is_s_type)
    s_slots = np.flatnonzero(_s_type_slots(text, is_s_type, buckets))
    is_s_padded = np.append(is_s_type, np.zeros(_LEADING_SYMBOLS, bool))

    max_s_offset = np.ones(len(text), np.uint8)
    for offset in range(2, _LEADING_SYMBOLS):
        np.maximum(
            max_s_offset,
            is_s_padded[offset : offset + len(text)] * np.uint8(offset),
            out=max_s_offset,
        )
    prefix_len[s_suffixes] = max_s_offset[s_suffixes]
    # The leading symbols and the S/L type of the last one determine all of their types, and therefore `prefix_len`.
    keys = (sliding_uint64(text)[s_suffixes].byteswap() >> 8 << 1) | is_s_padded[
        s_suffixes + _LEADING_SYMBOLS - 1
    ]

    tied = np.arange(len(s_suffixes))
    sort_kind = "quicksort"
    while len(tied):
        sort_indices = np.argsort(keys, kind=sort_kind)
        s_suffixes[tied] = suffixes = s_suffixes[tied[sort_indices]]
        is_group_start = ragged.run_starts(keys[sort_indices])
        rank[suffixes] = group_ranks = np.maximum.accumulate(
            s_slots[tied] * is_group_start
        )
        unresolved = np.flatnonzero(
            ~(is_group_start & np.append(is_group_start[1:], True))
        )
        tied = tied[unresolved]
        suffixes = suffixes[unresolved]
        next_positions = suffixes + prefix_len[suffixes]
        prefix_len[suffixes] += prefix_len[next_positions]
        keys = group_ranks[unresolved] * len(text) + rank[next_positions]
        sort_kind = "stable"
    return s_suffixes


def _s_type_slots(
    text: np.ndarray, is_s_type: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Return a mask of the suffix array's S-type slots, which are at the end of each first-symbol bucket."""
    s_counts = np.bincount(text, is_s_type).astype(np.int64)
    return np.repeat(
        np.tile([False, True], len(s_counts)),
        np.column_stack([np.diff(buckets) - s_counts, s_counts]).ravel(),
    )


def _induce_l_type_suffixes(
    text: np.ndarray, is_s_type: np.ndarray, buckets: np.ndarray, s_suffixes: np.ndarray
) -> np.ndarray:
    """Induce the L-type order: scan buckets left to right, inserting each suffix on reaching its smaller successor."""
    sa = np.empty(len(text), np.int64)
    is_s_slot = _s_type_slots(text, is_s_type, buckets)
    sa[is_s_slot] = s_suffixes
    bucket_heads = buckets[:-1].copy()

    def induce_predecessors(suffixes: np.ndarray) -> None:
        # Position 0 wraps around to the last suffix, which is S-type and therefore skipped.
        l_suffixes = suffixes[~is_s_type[suffixes - 1]] - 1
        symbols = text[l_suffixes]
        counts = np.bincount(symbols, minlength=len(bucket_heads))
        sa[ragged.ranges(bucket_heads, counts)] = l_suffixes[
            np.argsort(symbols, kind="stable")
        ]
        bucket_heads[:] += counts

    for symbol in np.flatnonzero(np.diff(buckets)):
        scan_start = buckets[symbol]
        while scan_start < (scan_end := bucket_heads[symbol]):
            induce_predecessors(sa[scan_start:scan_end])
            scan_start = scan_end
        induce_predecessors(sa[scan_start : buckets[symbol + 1]])
    return sa


def lcp_array(text: np.ndarray, sa: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix in `sa` with the previous entry; 0 for the first.

    If both suffixes are preceded by the same symbol, the LCP is one less than at the previous text position, so only
    the remaining (irreducible) pairs are compared (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    words = sliding_uint64(text).copy()
    match_ends = np.arange(len(text))
    irreducible = np.flatnonzero(ragged.run_starts(text[sa - 1]))[1:]
    suffixes = positions = sa[irreducible]
    prev_positions = sa[irreducible - 1]
    while len(suffixes):
        diff_bits = words[positions] ^ words[prev_positions]
        match_ends[suffixes] = positions + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        matching = np.flatnonzero(diff_bits == 0)
        suffixes = suffixes[matching]
        positions = positions[matching] + 8
        prev_positions = prev_positions[matching] + 8
    return np.maximum.accumulate(match_ends)[sa] - sa
