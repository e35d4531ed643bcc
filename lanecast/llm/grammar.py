"""Re-Pair grammar compression (Larsson and Moffat, 2000) of one bounded shard of token ids.

Each pass replaces many frequent pairs at once instead of only the most frequent, so it needs few array operations.
"""

from dataclasses import dataclass

import numpy as np

from lanecast.llm import ragged
from lanecast.llm.hashing import GOLDEN_RATIO_64

_PASSES = 6
# A rule costs about four symbols of storage and saves one per use.
_MIN_PAIR_COUNT = 5
_SLOT_BITS = 17
_MIN_SPARE_SYMBOLS, _MAX_RULES = 1 << 12, 1 << 15


@dataclass(frozen=True)
class Grammar:
    """A compressed symbol sequence and the rules that expand it to token ids.

    Attributes:
        first_rule: Symbols below this value are token ids. Symbol `first_rule + i` expands to the pair `rules[i]`.
        lengths: Number of token ids that each rule expands to.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop) as little-endian 32-bit integers.

        Expansion lengths are used to locate the symbols that cover this range, and only those are expanded.
        """
        symbol_lengths = np.concatenate(
            [np.ones(self.first_rule, np.int64), self.lengths]
        )
        bounds = ragged.bounds_from_lengths(symbol_lengths.take(self.sequence))
        first = np.searchsorted(bounds, start, "right") - 1
        end = np.searchsorted(bounds, stop)
        symbols = self.sequence[first:end]
        positions = bounds[first:end] - bounds[first]
        ids = np.empty(bounds[end] - bounds[first], self.sequence.dtype)
        while len(symbols):
            ids[positions] = symbols
            nonterminals = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols[nonterminals] - self.first_rule, axis=0
            ).T
            positions = positions[nonterminals]
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + symbol_lengths.take(left)]
            )
        return ids[start - bounds[first] : stop - bounds[first]].astype("<u4")


def symbol_dtype(first_rule: int) -> np.dtype:
    """Return uint16 if the token ids leave enough of its range for rules, otherwise uint32."""
    return np.dtype("<u2" if first_rule + _MIN_SPARE_SYMBOLS <= 1 << 16 else "<u4")


def compress(ids: np.ndarray) -> Grammar:
    """Iteratively replace frequent pairs with new symbols. Later rules can reference earlier ones."""
    first_rule = int(ids.max(initial=0)) + 1
    sequence = ids.astype(symbol_dtype(first_rule))
    max_rules = min(_MAX_RULES, np.iinfo(sequence.dtype).max + 1 - first_rule)
    rules = np.empty((0, 2), sequence.dtype)
    symbol_lengths = np.ones(first_rule, "<u4")
    passes, shrinking = 0, True
    # Repetitive shards keep shrinking, and extra passes over the shortened sequence are cheap.
    while len(sequence) > _MIN_PAIR_COUNT and (passes < _PASSES or shrinking):
        positions, pair_ids = _find_frequent_pairs(
            sequence, (max_rules - len(rules)) // 2
        )
        if not len(positions):
            break
        position_by_pair = np.empty(pair_ids.max() + 1, np.int64)
        position_by_pair[pair_ids] = positions
        new_rules = np.column_stack(
            [sequence[position_by_pair], sequence[position_by_pair + 1]]
        )
        sequence[positions] = len(symbol_lengths) + pair_ids
        rules = np.concatenate([rules, new_rules])
        symbol_lengths = np.append(
            symbol_lengths,
            symbol_lengths[new_rules[:, 0]] + symbol_lengths[new_rules[:, 1]],
        )
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        passes = passes + 1
        shrinking = 10 * len(positions) > len(sequence)
        sequence = sequence.compress(keep_mask)
    return Grammar(first_rule, rules, symbol_lengths[first_rule:], sequence)


def _find_frequent_pairs(
    sequence: np.ndarray, max_pairs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return non-overlapping positions of up to `max_pairs` frequent pairs, and the zero-based pair id of each."""
    key_type = np.dtype(f"<u{2 * sequence.itemsize}")
    keys = np.ndarray(
        len(sequence) - 1, key_type, sequence, strides=sequence.strides
    ).copy()
    sorted_keys = np.sort(keys)
    starts = np.flatnonzero(ragged.run_starts(sorted_keys))
    counts = np.diff(starts, append=len(keys))
    frequent = np.flatnonzero(counts >= _MIN_PAIR_COUNT)
    frequent = frequent[np.argsort(counts[frequent], kind="stable")][
        max(len(frequent) - max_pairs, 0) :
    ]
    # A pair's priority is its index in this array, in ascending frequency. 0 is reserved for all other pairs.
    candidate_keys = np.append(sorted_keys[:1], sorted_keys[starts[frequent]])

    def hash_to_slots(pair_keys: np.ndarray) -> np.ndarray:
        return (
            pair_keys * GOLDEN_RATIO_64.astype(key_type)
            >> (8 * key_type.itemsize - _SLOT_BITS)
        ).astype(np.intp)

    # On a hash collision, the less frequent pair is deferred to the next pass.
    table = np.zeros(1 << _SLOT_BITS, np.uint16)
    np.maximum.at(
        table,
        hash_to_slots(candidate_keys),
        np.arange(len(candidate_keys), dtype=np.uint16),
    )
    priority = table.take(hash_to_slots(keys))
    priority *= candidate_keys.take(priority) == keys

    # Where pairs overlap, select the more frequent one. In a run of one symbol, select alternating pairs.
    scores = priority << 1
    scores[::2] |= 1
    is_selected = priority > 0
    is_selected[1:] &= scores[1:] > scores[:-1]
    is_selected[:-1] &= scores[:-1] > scores[1:]
    positions = np.flatnonzero(is_selected)
    selected_pairs = priority[positions]
    meets_min_count = np.bincount(selected_pairs) >= _MIN_PAIR_COUNT
    keep_indices = np.flatnonzero(meets_min_count.take(selected_pairs))
    return positions[keep_indices], (np.cumsum(meets_min_count) - 1).take(
        selected_pairs[keep_indices]
    )
