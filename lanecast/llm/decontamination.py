"""Detect quoted or paraphrased benchmark items in a corpus.

Items and documents are both split into overlapping windows of two passages. Every document window is compared with
every item window by cosine similarity in a latent space. Candidates are then verified at the word level, using the
longest common subsequence (LCS), which tolerates substitutions, insertions and deletions, and whether the item's
answer appears nearby. An excerpt that covers too little of its item for those checks still matches if it is a long
verbatim quote. False candidates grow with the benchmark, so a vectorised upper bound on the LCS prunes them first.

The latent space downweights content shared by many documents, including widely copied excerpts and paraphrases. A
window is therefore also a candidate if a long n-gram, or enough rare words, of an item window appear nearby. Every
match meets one of these conditions, so a document's result does not depend on the rest of the corpus.

The corpus is only scanned, never shuffled. The benchmark is broadcast in slices of bounded size, each of which
takes two scans. Words are runs of letters and digits, so scripts without spaces are compared by whole phrases.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm import ragged
from lanecast.llm.hashing import ngram_hashes
from lanecast.llm.latent import (
    PASSAGE_WORDS,
    fit_latent_space,
    passage_bounds,
    build_term_matrix,
    hash_words,
)
from lanecast.llm.membership import may_be_among
from lanecast.llm.texts import (
    DOCUMENT_KEY_SCHEMA,
    apply_arrow_udf,
    document_key,
    map_batches,
    unused_column_name,
    sanitize_text,
)
from lanecast.sources.files import checkpoint_to_shared_folder

_WINDOW_WORDS = 2 * PASSAGE_WORDS
_CLOSING_WORDS = 3
_SCORES_AT_ONCE = 1 << 18
_CLUES_AT_ONCE = 1 << 16
_PAIRS_AT_ONCE = 1 << 13
_WORD_BITS, _CLUE_BITS = 11, 20
_MIN_RARE_WORDS = 5
_MATCHES_SCHEMA = f"document {DOCUMENT_KEY_SCHEMA}, item_id long, cosine double, overlap double, answered boolean"


@dataclass(frozen=True)
class MatchRules:
    """Thresholds and search settings for benchmark matching.

    Attributes:
        min_cosine: Cosine similarity in the latent space at which a window becomes a candidate.
        min_overlap: A candidate matches if this fraction of the item window's words appears in order nearby.
        min_answered_overlap: Overlap threshold used when the item's answer also appears nearby.
        min_quoted_words: A verbatim quote of this many words of the item window matches regardless of overlap.
        min_words: Shorter items never match, because they cannot be distinguished from chance matches.
        rank: Number of dimensions in the latent space.
        power_iterations: Number of extra corpus scans used to refine the latent space.
        slice_windows: Approximate number of item windows per benchmark slice.
    """

    min_cosine: float = 0.2
    min_overlap: float = 0.7
    min_answered_overlap: float = 0.5
    min_quoted_words: int = 13
    min_words: int = 5
    rank: int = 128
    power_iterations: int = 0
    slice_windows: int = 16384


@dataclass(frozen=True)
class _NgramIndex:
    """Inverted index from word n-grams to item windows.

    Attributes:
        length: Number of words per n-gram.
        hashes: Sorted n-gram hashes, repeated for each of the `windows` that contains the n-gram.
        positions: Bitmask of the word positions at which the n-gram starts in that window.
        bounds: Offsets into `hashes` for each value of the leading hash bits.
        needed: Number of each window's n-grams that must appear in order and close together in a text.
    """

    length: int
    hashes: np.ndarray
    windows: np.ndarray
    positions: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray


@dataclass(frozen=True)
class _ItemIndex:
    """Search index for one slice of item windows, broadcast to the executors.

    Attributes:
        word_slots: The `_word_slots` of each window's words, padded with a sentinel slot.
        least_words: Minimum LCS length at which each window can match.
    """

    columns_by_slot: np.ndarray
    term_vectors: np.ndarray
    vectors: np.ndarray
    word_slots: np.ndarray
    least_words: np.ndarray
    lengths: np.ndarray
    clues: tuple[_NgramIndex, ...]
    windows: list[dict]


def find_benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return one row per `document` key and matching `item_id`, with the maximum `cosine`, `overlap` and `answered`.

    The benchmark has `item_id`, `text` and optionally `answer`. An item without an answer is treated as a completion
    task, with its last three words as the answer. Duplicate items count once, and null or empty texts on either
    side never match.
    """
    windows = checkpoint_to_shared_folder(
        _build_item_windows(benchmark, rules.min_words)
    )
    num_slices = -(-windows.count() // rules.slice_windows)
    match_dfs = [docs.sparkSession.createDataFrame([], _MATCHES_SCHEMA).limit(0)]
    for slice_id in range(num_slices):
        window_slice = windows.filter(
            F.pmod("order", F.lit(num_slices)) == slice_id
        ).toArrow()
        if len(window_slice):
            match_dfs.append(
                _match_item_windows(
                    docs,
                    window_slice.sort_by("order").combine_chunks().to_batches()[0],
                    rules,
                )
            )
    by_item = reduce(DataFrame.union, match_dfs).groupBy("document", "item_id")
    return by_item.agg(
        *(F.max(name).alias(name) for name in ("cosine", "overlap", "answered"))
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Return `doc_id`, `contaminated`, sorted matching `item_ids` and maximum `overlap` (or 0) for each input row.

    Each row is evaluated on its own text, so null and duplicate ids are safe. An empty benchmark flags no rows.
    """
    by_document = find_benchmark_matches(docs, benchmark, rules).groupBy("document")
    matches_df = by_document.agg(
        F.sort_array(F.collect_set("item_id")).alias("items"),
        F.max("overlap").alias("best"),
    )
    return (
        docs.select(document_key(docs).alias("document"))
        .join(matches_df, "document", "left")
        .select(
            "document.doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("items", F.array()).alias("item_ids"),
            F.coalesce("best", F.lit(0.0)).alias("overlap"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: MatchRules = MatchRules()
) -> DataFrame:
    """Drop rows that contain a benchmark item. Only rows that pass a Bloom filter go through the anti join."""
    join_key = unused_column_name(docs)
    matches_df = checkpoint_to_shared_folder(
        find_benchmark_matches(docs, benchmark, rules)
        .select(F.col("document").alias(join_key))
        .distinct()
    )
    keyed_df = docs.withColumn(join_key, document_key(docs))
    might_match = may_be_among(keyed_df, matches_df, join_key)
    false_positives_df = keyed_df.filter(might_match).join(
        matches_df, join_key, "left_anti"
    )
    return (
        keyed_df.filter(~might_match)
        .drop(join_key)
        .union(false_positives_df.drop(join_key))
    )


def lcs_length(pattern: list[int], words: list[int]) -> int:
    """Return the longest common subsequence length, using a bit-parallel algorithm (Hyyrö, 2004)."""
    position_masks: dict[int, int] = {}
    for position, word in enumerate(pattern):
        position_masks[word] = position_masks.get(word, 0) | 1 << position
    unmatched = full_mask = (1 << len(pattern)) - 1
    for match_mask in filter(None, map(position_masks.get, words)):
        unmatched = (unmatched + (unmatched & match_mask)) | (unmatched & ~match_mask)
    return len(pattern) - (unmatched & full_mask).bit_count()


def _windowed_lcs_length(
    pattern: list[int], words: list[int], min_length: float
) -> int:
    """Return the maximum LCS length in any span of twice the pattern's length, or 0 if below `min_length`.

    The span is limited because common words spread over a longer one match by chance.
    """
    upper_bound, best = lcs_length(pattern, words), 0
    for start, word in enumerate(words if upper_bound >= min_length else ()):
        if best < upper_bound and word in pattern:
            best = max(
                best, lcs_length(pattern, words[start : start + 2 * len(pattern)])
            )
    return best if best >= min_length else 0


def _has_common_ngram(pattern: list[int], words: list[int], length: int) -> bool:
    """Return whether `pattern` and `words` share an n-gram of the given length."""
    ngrams = {
        tuple(pattern[start : start + length])
        for start in range(len(pattern) - length + 1)
    }
    return any(
        tuple(words[start : start + length]) in ngrams
        for start in range(len(words) - length + 1)
    )


def _build_item_windows(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Return one bounded-size row per window, with its `words` and its item's id, length and answer hash."""

    def split_into_windows(texts: pa.Array, answers: pa.Array) -> list[list[tuple]]:
        (words, bounds), (answer_words, answer_bounds), item_windows = (
            hash_words(texts),
            hash_words(answers),
            [],
        )
        for (start, end), answer_range in zip(
            pairwise(bounds), pairwise(answer_bounds)
        ):
            item, answer = words[start:end], answer_words[slice(*answer_range)]
            if len(item) < max(min_words, 1):
                item_windows.append([])
                continue
            answer = answer if len(answer) else item[-_CLOSING_WORDS:]
            metadata = (
                len(item),
                len(answer),
                ngram_hashes(answer, len(answer)).view(np.int64).item(),
            )
            offsets = range(0, max(len(item) - PASSAGE_WORDS, 1), PASSAGE_WORDS)
            item_windows.append(
                [
                    (item[offset : offset + _WINDOW_WORDS].view(np.int64), *metadata)
                    for offset in offsets
                ]
            )
        return item_windows

    answers = (
        sanitize_text(benchmark, "answer")
        if "answer" in benchmark.columns
        else F.lit("")
    )
    window_schema = (
        "struct<words:array<long>,item_words:long,answer_words:long,answer:long>"
    )
    windows = apply_arrow_udf(
        benchmark,
        split_into_windows,
        f"array<{window_schema}>",
        sanitize_text(benchmark),
        answers,
    )
    windows_df = benchmark.select(
        benchmark["item_id"].cast("long"), F.inline(windows)
    ).distinct()
    return windows_df.withColumn("order", F.xxhash64(*windows_df.columns))


def _match_item_windows(
    docs: DataFrame, windows: pa.RecordBatch, rules: MatchRules
) -> DataFrame:
    """Match the documents against one slice of item windows."""
    item_words = windows["words"].flatten().to_numpy().view(np.uint64)
    item_bounds = ragged.bounds_from_lengths(
        windows["words"].value_lengths().to_numpy()
    )
    columns_by_slot, term_vectors = fit_latent_space(
        docs, item_words, item_bounds, rules.rank, rules.power_iterations
    )
    item_vectors = (
        build_term_matrix(item_words, item_bounds, columns_by_slot) @ term_vectors
    )
    lengths = np.diff(item_bounds)
    word_slots = np.full((len(windows), _WINDOW_WORDS), 1 << _WORD_BITS, np.int16)
    word_slots[np.arange(_WINDOW_WORDS) < lengths[:, None]] = _word_slots(item_words)
    min_overlap = min(rules.min_overlap, rules.min_answered_overlap)
    min_lcs_lengths = np.maximum(
        np.minimum(lengths * min_overlap, rules.min_quoted_words), rules.min_words
    )
    min_overlap_words = np.maximum(lengths * min_overlap, min_lcs_lengths).astype(
        np.int64
    )
    ngram_indexes = _build_ngram_index(
        item_words, item_bounds, rules.min_quoted_words
    ), _build_rare_word_index(item_words, item_bounds, min_overlap_words)
    index = _ItemIndex(
        columns_by_slot,
        term_vectors,
        item_vectors,
        word_slots,
        min_lcs_lengths,
        lengths,
        ngram_indexes,
        windows.to_pylist(),
    )
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index)

    def find_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch_matches := list(
                _find_batch_matches(batch["text"], broadcast_index.value, rules)
            ):
                rows, item_ids, *metrics = zip(*batch_matches)
                columns = [
                    batch["document"].take(list(rows)),
                    pa.array(item_ids, pa.int64()),
                    *metrics,
                ]
                yield pa.record_batch(
                    columns, ["document", "item_id", "cosine", "overlap", "answered"]
                )

    texts_df = docs.select(
        document_key(docs).alias("document"), sanitize_text(docs).alias("text")
    )
    matches_df = checkpoint_to_shared_folder(
        map_batches(texts_df, find_items, _MATCHES_SCHEMA)
    )
    broadcast_index.destroy()
    return matches_df


def _build_ngram_index(
    words: np.ndarray, bounds: np.ndarray, length: int
) -> _NgramIndex:
    """Index every n-gram of `length` words in the item windows. A single hit produces a candidate."""
    starts = ragged.ranges(bounds[:-1], np.maximum(np.diff(bounds) - length + 1, 0))
    return _index_ngrams_at(
        starts, words, bounds, length, np.ones(len(bounds) - 1, np.int64)
    )


def _build_rare_word_index(
    words: np.ndarray, bounds: np.ndarray, min_overlap_words: np.ndarray
) -> _NgramIndex:
    """Index each item window's words, excluding those most frequent across the items.

    A text with k of a window's words in order still has k - n after any n are excluded, so no match is lost.
    """
    _, word_ids, counts = np.unique(words, return_inverse=True, return_counts=True)
    min_hits = np.minimum(min_overlap_words, _MIN_RARE_WORDS)
    frequency_order = np.lexsort((-counts[word_ids], ragged.parent_indices(bounds)))
    num_excluded = min_overlap_words - min_hits
    rare_positions = frequency_order[
        ragged.ranges(
            bounds[:-1] + num_excluded, np.maximum(np.diff(bounds) - num_excluded, 0)
        )
    ]
    return _index_ngrams_at(rare_positions, words, bounds, 1, np.maximum(min_hits, 1))


def _index_ngrams_at(
    starts: np.ndarray,
    words: np.ndarray,
    bounds: np.ndarray,
    length: int,
    min_hits: np.ndarray,
) -> _NgramIndex:
    """Index the item window n-grams that begin at the word offsets in `starts`."""
    hashes = ngram_hashes(words, length)
    windows = ragged.parent_indices(bounds)
    starts = starts[np.lexsort((starts, hashes[starts]))]
    hashes, windows = hashes[starts], windows[starts]
    group_starts = np.flatnonzero(
        ragged.run_starts(hashes) | ragged.run_starts(windows)
    )
    position_masks = ragged.segment_sums(
        1 << (starts - bounds[windows]), np.append(group_starts, len(starts))
    )
    slot_bounds = ragged.bounds_from_lengths(
        np.bincount(_ngram_slots(hashes[group_starts]), minlength=1 << _CLUE_BITS)
    )
    return _NgramIndex(
        length,
        hashes[group_starts],
        windows[group_starts],
        position_masks,
        slot_bounds.astype(np.int32),
        min_hits,
    )


def _ngram_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> (64 - _CLUE_BITS)).view(np.int64)


def _find_batch_matches(
    texts: pa.Array, index: _ItemIndex, rules: MatchRules
) -> Iterator[tuple]:
    """Yield (row, item id, cosine, overlap, answered) for each candidate in the batch that passes verification."""
    words, bounds = hash_words(texts)
    starts = passage_bounds(bounds)
    rows = np.searchsorted(bounds, starts[:-1], "right") - 1
    for passage, window, cosine in _generate_filtered_candidates(
        words, starts, rows, index, rules.min_cosine
    ):
        row, item = rows[passage], index.windows[window]
        text = words[bounds[row] : bounds[row + 1]]
        start = starts[passage] - bounds[row]
        # The item may begin before the window or end after it.
        length = len(item["words"])
        context = (
            text[max(start - length, 0) : start + _WINDOW_WORDS + length]
            .view(np.int64)
            .tolist()
        )
        if (
            overlap := _windowed_lcs_length(
                item["words"], context, index.least_words[window]
            )
            / length
        ):
            radius = item["item_words"] + item["answer_words"] + 2 * _WINDOW_WORDS
            ngrams = ngram_hashes(
                text[max(start - radius, 0) : start + radius], item["answer_words"]
            )
            has_answer = item["answer"] in ngrams.view(np.int64)
            is_similar = overlap >= rules.min_overlap or (
                has_answer and overlap >= rules.min_answered_overlap
            )
            if is_similar or _has_common_ngram(
                item["words"], context, rules.min_quoted_words
            ):
                yield row, item["item_id"], cosine, overlap, has_answer


def _generate_filtered_candidates(
    words: np.ndarray,
    starts: np.ndarray,
    rows: np.ndarray,
    index: _ItemIndex,
    min_cosine: float,
) -> Iterator[tuple]:
    """Yield (first passage, item window, cosine) for each candidate with enough of the item's words nearby."""
    vectors = (
        build_term_matrix(words, starts, index.columns_by_slot) @ index.term_vectors
    )
    vectors[:-1] += vectors[1:] * (rows[1:] == rows[:-1])[:, None]
    generators = [_find_cosine_candidates(vectors, index.vectors, min_cosine)]
    slots = _word_slots(words)
    generators += [
        _lookup_candidates(words, starts, vectors, index, ngram_index)
        for ngram_index in index.clues
    ]
    for passages, windows, cosines in chain(*generators):
        might_match = (
            _count_nearby_words(slots, starts[passages], index.word_slots[windows])
            >= index.least_words[windows]
        )
        yield from zip(
            passages[might_match].tolist(),
            windows[might_match].tolist(),
            cosines[might_match].tolist(),
        )


def _lookup_candidates(
    words: np.ndarray,
    starts: np.ndarray,
    vectors: np.ndarray,
    index: _ItemIndex,
    ngram_index: _NgramIndex,
) -> Iterator[tuple]:
    """Yield blocks of (first passages, item windows, cosines) for windows with enough n-gram hits nearby."""
    for block in _find_ngram_hits(words, ngram_index):
        windows, first_offsets, last_offsets = _find_ordered_hits(
            *block, ngram_index.needed, index.lengths
        )
        radius = index.lengths[windows]
        first_passages = np.searchsorted(
            starts[:-1], last_offsets + ngram_index.length - _WINDOW_WORDS - radius
        )
        counts = (
            np.searchsorted(starts[:-1], first_offsets + radius, "right")
            - first_passages
        )
        pairs = np.unique(
            ragged.ranges(first_passages, counts) * len(index.windows)
            + np.repeat(windows, counts)
        )
        for offset in range(0, len(pairs), _PAIRS_AT_ONCE):
            passages, items = np.divmod(
                pairs[offset : offset + _PAIRS_AT_ONCE], len(index.windows)
            )
            yield passages, items, _cosine_similarities(
                vectors[passages], index.vectors[items]
            )


def _find_ngram_hits(words: np.ndarray, ngram_index: _NgramIndex) -> Iterator[tuple]:
    """Yield (item windows, word offsets, position masks) for index hits in `words`, sorted by window and offset.

    Hits are yielded in blocks of bounded size, which overlap by the maximum span of a match.
    """
    hashes = ngram_hashes(words, ngram_index.length)
    slots = _ngram_slots(hashes)
    slot_starts = ngram_index.bounds.take(slots)
    counts = ngram_index.bounds.take(slots + 1) - slot_starts
    block_starts = np.flatnonzero(
        ragged.run_starts(np.cumsum(counts) // _CLUES_AT_ONCE)
    )
    for start, end in pairwise([*block_starts, len(hashes)]):
        candidates = start + np.flatnonzero(counts[start : end + 2 * _WINDOW_WORDS])
        entries = ragged.ranges(slot_starts[candidates], counts[candidates])
        word_offsets = np.repeat(candidates, counts[candidates])
        hits = np.flatnonzero(ngram_index.hashes[entries] == hashes[word_offsets])
        hit_keys = np.sort(ngram_index.windows[entries[hits]] << 32 | hits)
        order = hit_keys & 0xFFFFFFFF
        yield hit_keys >> 32, word_offsets[order], ngram_index.positions[entries[order]]


def _find_ordered_hits(
    windows: np.ndarray,
    word_offsets: np.ndarray,
    position_masks: np.ndarray,
    min_hits: np.ndarray,
    lengths: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Return the item window, start offset and earliest end offset of each span with enough in-order hits.

    Spans are twice their window's length. This is `lcs_length` on the hits alone, vectorised over all starting hits.
    """
    # A sentinel key larger than all others terminates every span.
    keys = np.append(windows << 32 | word_offsets, np.iinfo(np.int64).max)
    end_keys = keys[:-1] + 2 * lengths[windows]
    last_hits = np.arange(len(word_offsets)) + min_hits[windows] - 1
    first_hits = np.flatnonzero(keys.take(last_hits, mode="clip") < end_keys)
    unmatched = np.full(len(first_hits), -1)
    active = np.arange(len(first_hits))
    offset = 0
    while len(active):
        previous = unmatched[active]
        match_masks = position_masks[first_hits[active] + offset]
        unmatched[active] = (previous + (previous & match_masks)) | (
            previous & ~match_masks
        )
        offset += 1
        active = active[
            keys[first_hits[active] + offset] < end_keys[first_hits[active]]
        ]
    first_hits = first_hits[
        np.bitwise_count(~unmatched) >= min_hits[windows[first_hits]]
    ]
    return (
        windows[first_hits],
        word_offsets[first_hits],
        word_offsets[last_hits[first_hits]],
    )


def _word_slots(words: np.ndarray) -> np.ndarray:
    return (words >> (64 - _WORD_BITS)).astype(np.int16)


def _count_nearby_words(
    slots: np.ndarray, starts: np.ndarray, item_slots: np.ndarray
) -> np.ndarray:
    """For each start, count the slots in its row of `item_slots` that occur in that window or the adjacent ones.

    This is an upper bound on the LCS length: slot collisions and words from neighbouring texts only raise the count.
    """
    unique_starts, inverse = np.unique(starts, return_inverse=True)
    context_slots = slots.take(
        unique_starts[:, None] + np.arange(-_WINDOW_WORDS, 2 * _WINDOW_WORDS),
        mode="clip",
    )
    present = np.zeros((len(unique_starts), (1 << _WORD_BITS) + 1), bool)
    np.put_along_axis(present, context_slots, True, axis=1)
    return np.count_nonzero(present[inverse[:, None], item_slots], axis=1)


def _cosine_similarities(windows: np.ndarray, item_vectors: np.ndarray) -> np.ndarray:
    """Return each window's cosine similarity to its item window, normalised as in `_find_cosine_candidates`."""
    window_norms = np.linalg.norm(windows, axis=1)
    item_norms = np.linalg.norm(item_vectors, axis=1)
    scale = np.maximum(
        item_norms * np.maximum(window_norms, item_norms),
        np.finfo(item_vectors.dtype).tiny,
    )
    return np.einsum("ij,ij->i", windows, item_vectors) / scale


def _find_cosine_candidates(
    vectors: np.ndarray, item_vectors: np.ndarray, min_cosine: float
) -> Iterator[tuple]:
    """Yield (first passages, item windows, cosines) for similar windows, one block of the score matrix at a time.

    A window that shares a single rare word with an item has a similar direction but a much smaller norm. Its norm
    is therefore clamped to at least the item's.
    """
    item_norms = np.maximum(
        np.linalg.norm(item_vectors, axis=1), np.finfo(item_vectors.dtype).tiny
    )
    unit_vectors = (item_vectors / item_norms[:, None]).T
    block_size = max(_SCORES_AT_ONCE // len(item_vectors), 64)
    for offset in range(0, len(vectors), block_size):
        windows = vectors[offset : offset + block_size]
        projections = windows @ unit_vectors
        window, item = np.divmod(
            np.flatnonzero(projections >= min_cosine * item_norms), len(item_vectors)
        )
        window_norms = np.sqrt(np.einsum("ij,ij->i", windows, windows))
        cosines = projections[window, item] / np.maximum(
            window_norms[window], item_norms[item]
        )
        is_similar = cosines >= min_cosine
        yield offset + window[is_similar], item[is_similar], cosines[is_similar]
