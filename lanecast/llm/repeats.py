"""Exact substring deduplication: remove long byte strings that occur more than once in a corpus, using suffix arrays.

Instead of building a suffix array of the whole corpus on one machine, candidate duplicates are co-partitioned:

1. A *window* is `min_bytes` consecutive bytes of a document. Its *anchor* (minimizer) is the smallest hash of its
   fixed-length substrings, so equal windows have equal anchors. Consecutive windows sharing an anchor form a *segment*.
2. A segment with a unique anchor cannot contain a repeat, so most text is filtered out using only hashes.
3. Identical segments are deduplicated into one *variant* of their anchor, whose bytes are fetched only once.
4. Variants from many anchors are batched into blocks, with one suffix array per block. A window is a repeat if its
   suffix shares a prefix of `min_bytes` with an adjacent suffix in the array, or if its variant has multiple copies.

Skewed anchors, whose variants do not fit in one block, are split further into individual windows.

Word-level passages are found with the same steps, after encoding each word as a fixed-width code.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh32_digest

from lanecast.llm import ragged
from lanecast.llm.hashing import GOLDEN_RATIO_64, sliding_uint64, mix64
from lanecast.llm.scratch import scratch_tables
from lanecast.llm.suffix_array import lcp_array, suffix_array
from lanecast.llm.texts import (
    DOCUMENT_KEY_SCHEMA,
    apply_arrow_udf,
    document_key,
    map_batches,
    map_rows,
    sanitize_text,
)
from lanecast.session import shuffle_partitions
from lanecast.sources.files import checkpoint_to_shared_folder

_VARIANT_KEY = ["anchor", "variant"]
_WINDOWS_PER_SCAN = 1 << 15
_NUM_SALTS = 1024
# FE and FF never occur in UTF-8. After adding 1 to every byte, 0 terminates a block and 255 separates its segments.
_SEPARATOR, _BLOCK_END = b"\xfe", b"\xff"
_MARKER_TRANSLATION = bytes.maketrans(_SEPARATOR + _BLOCK_END, b"\x00\x01")
_CODE_BYTES = 4
_SPANS_SCHEMA = "array<struct<start:long,end:long>>"

TextEncoder = Callable[[bytes], bytes]


def remove_repeats(
    docs: DataFrame,
    min_bytes: int = 400,
    block_bytes: int = 1 << 19,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that also occurs elsewhere in the corpus.

    Matches are computed on the original input, may overlap and never cross document boundaries. All occurrences are
    removed, including the first.

    Returns:
        One row per input row, with `doc_id`, `n_bytes`, `spans` (maximal removed byte ranges, as `start` and exclusive
        `end`) and `kept` (the remaining bytes, possibly split mid-character). Nothing is removed from null, empty or
        short texts. Matching ignores IDs, so duplicate rows count as repeats. Empty input gives an empty result.

    Args:
        block_bytes: Each task sorts at most about twice this many bytes at a time. Does not affect the result.
        passage_words: If set, adds `passages`: the byte spans of maximal word runs covered by repeated sequences of
            this many words, regardless of byte length. Words are split on ASCII whitespace and compared by 32-bit
            hash. This requires a second search and does not remove any additional text.
    """
    if min_bytes < 8:
        raise ValueError("Repeats must be at least 8 bytes long")
    if passage_words is not None and passage_words < 2:
        raise ValueError("Passages must be at least 2 words long")
    texts = docs.select(
        document_key(docs).alias("document"),
        sanitize_text(docs).cast("binary").alias("data"),
    )
    df = texts.join(
        _find_repeated_ranges(texts, bytes, min_bytes, block_bytes), "document", "left"
    )
    result_cols = {
        "result": apply_arrow_udf(
            df, _cut_out, f"spans {_SPANS_SCHEMA}, kept binary", "data", "ranges"
        )
    }
    if passage_words:
        code_ranges = _find_repeated_ranges(
            texts, _encode_words, passage_words * _CODE_BYTES, block_bytes
        )
        df = df.join(
            code_ranges.withColumnRenamed("ranges", "code_ranges"), "document", "left"
        )
        result_cols["passages"] = apply_arrow_udf(
            df, _passages, _SPANS_SCHEMA, "data", "code_ranges"
        )
    df = df.withColumns({"n_bytes": F.length("data").cast("long"), **result_cols})
    return df.select(
        "document.doc_id",
        "n_bytes",
        "result.*",
        *(["passages"] if passage_words else []),
    )


def _find_repeated_ranges(
    texts: DataFrame, encode: TextEncoder, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the possibly overlapping repeated `ranges` in the encoded text of each document that has repeats."""
    with scratch_tables(texts.sparkSession, "repeats") as materialize:
        segments = materialize(_build_segments(texts, encode, min_bytes))
        shared_flags = segments.groupBy("anchor").agg(
            ((F.count("*") > 1) | F.bool_or("recurs")).alias("shared")
        )
        candidates = checkpoint_to_shared_folder(
            segments.join(
                materialize(shared_flags.filter("shared")), "anchor", "left_semi"
            ).drop("recurs")
        )
        representative = F.min(F.struct("document", "start", "length")).alias("example")
        variants = materialize(
            candidates.groupBy(*_VARIANT_KEY).agg(
                F.count("*").alias("copies"), representative
            )
        )
        skew_flags = variants.groupBy("anchor").agg(
            (F.sum("example.length") > block_bytes).alias("crowded")
        )
        variants = checkpoint_to_shared_folder(
            variants.join(materialize(skew_flags.filter("crowded")), "anchor", "left")
        )

    # Keep the remaining steps in one query plan so that every join with `texts` reuses the same shuffle.
    repeats = _find_repeats_by_sorting(
        _fetch_variant_bytes(variants.filter(F.isnull("crowded")), texts, encode),
        min_bytes,
        block_bytes,
    )
    if not variants.filter("crowded").isEmpty():
        repeats = repeats.unionByName(
            _find_skewed_repeats(
                _fetch_variant_bytes(variants.filter("crowded"), texts, encode),
                min_bytes,
            )
        )
    # A segment has at most `min_bytes` windows, so its first and last repeated windows cover every byte between them.
    repeated_range = F.array(
        F.col("start") + F.col("first"), F.col("start") + F.col("last") + min_bytes
    )
    return (
        candidates.join(repeats, _VARIANT_KEY)
        .groupBy("document")
        .agg(F.collect_set(repeated_range).alias("ranges"))
    )


def _encode_words(text: bytes) -> bytes:
    """Encode each word as a hash of `_CODE_BYTES` bytes."""
    return b"".join(map(xxh32_digest, text.split())).translate(_MARKER_TRANSLATION)


def _window_anchors(data: np.ndarray, min_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute each window's anchor, and flag windows that start with their anchor and share it with the next window.

    A segment can only contain an internal repeat if one of its windows is flagged.
    """
    hashes = mix64(sliding_uint64(data)[:-7] + GOLDEN_RATIO_64)
    hashed_bytes = 8
    while 4 * hashed_bytes <= min_bytes:
        hashes = (
            hashes[:-hashed_bytes] * (GOLDEN_RATIO_64 + np.uint64(hashed_bytes))
            + hashes[hashed_bytes:]
        )
        hashed_bytes *= 2
    anchors = hashes
    n_compared = 1
    hashes_per_window = min_bytes - hashed_bytes + 1
    while n_compared < hashes_per_window:
        step = min(n_compared, hashes_per_window - n_compared)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_compared = n_compared + step
    return anchors, (hashes[: len(anchors)] == anchors) & np.append(
        anchors[1:] == anchors[:-1], False
    )


def _iter_scan_batches(
    texts: Iterable[bytes], min_bytes: int
) -> Iterator[list[tuple[int, int, bytes]]]:
    """Yield batches of (row index, offset, chunk), splitting long texts and grouping short ones."""
    batch, batch_bytes = [], 0
    for row_index, text in enumerate(texts):
        for offset in range(0, len(text) - min_bytes + 1, _WINDOWS_PER_SCAN):
            chunk = text[offset : offset + _WINDOWS_PER_SCAN + min_bytes - 1]
            batch.append((row_index, offset, chunk))
            batch_bytes += len(chunk)
            if batch_bytes >= _WINDOWS_PER_SCAN:
                yield batch
                batch, batch_bytes = [], 0
    if batch:
        yield batch


def _split_segments(
    scan_batch: list[tuple[int, int, bytes]], min_bytes: int
) -> tuple[np.ndarray, ...]:
    """Segment a batch and return arrays of row indices, anchors, variants, starts, lengths and recurrence flags."""
    row_indices, offsets, chunks = zip(*scan_batch)
    text = b"".join(chunks)
    bounds = ragged.bounds_from_lengths([len(chunk) for chunk in chunks])
    anchors, recurs = _window_anchors(np.frombuffer(text, np.uint8), min_bytes)
    # Windows that cross a chunk boundary form separate segments, which are filtered out below.
    crossing_starts = bounds[1:] - min_bytes + 1
    is_boundary = ragged.run_starts(anchors)
    is_boundary[bounds[:-1]] = is_boundary[crossing_starts[:-1]] = True
    recurs[crossing_starts - 1] = False
    run_starts = np.flatnonzero(is_boundary)
    starts = ragged.ranges(
        run_starts, -(-np.diff(run_starts, append=len(anchors)) // min_bytes), min_bytes
    )
    ends, recurs = np.append(
        starts[1:], len(anchors)
    ) + min_bytes - 1, np.logical_or.reduceat(recurs, starts)
    chunk_indices = np.searchsorted(bounds, starts, "right") - 1
    within_chunk = starts < crossing_starts[chunk_indices]
    chunk_indices, starts, ends = (
        chunk_indices[within_chunk],
        starts[within_chunk],
        ends[within_chunk],
    )
    digests = [
        xxh3_64_intdigest(text[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    return (
        np.array(row_indices)[chunk_indices],
        anchors[starts].view(np.int64),
        np.array(digests, np.uint64).view(np.int64),
        (np.array(offsets)[chunk_indices] + starts - bounds[chunk_indices]).astype(
            np.int32
        ),
        (ends - starts).astype(np.int32),
        recurs[within_chunk],
    )


def _build_segments(texts: DataFrame, encode: TextEncoder, min_bytes: int) -> DataFrame:
    """Return one metadata row per document segment, without the segment's text."""
    column_names = ["document", *_VARIANT_KEY, "start", "length", "recurs"]

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scan_batches = _iter_scan_batches(
                map(encode, batch["data"].to_pylist()), min_bytes
            )
            if segments := [
                _split_segments(scan_batch, min_bytes) for scan_batch in scan_batches
            ]:
                row_indices, *columns = map(np.concatenate, zip(*segments))
                yield pa.record_batch(
                    [batch["document"].take(row_indices), *columns], column_names
                )

    schema = f"document {DOCUMENT_KEY_SCHEMA}, anchor long, variant long, start int, length int, recurs boolean"
    return map_batches(texts, extract_segments, schema)


def _fetch_variant_bytes(
    variants: DataFrame, texts: DataFrame, encode: TextEncoder
) -> DataFrame:
    """Fetch the bytes of each variant, grouping lookups so that each document is sent to Python only once."""
    lookup = F.struct(*_VARIANT_KEY, "copies", "start", "length")
    lookups = (
        variants.select("*", "example.*")
        .groupBy("document")
        .agg(F.collect_list(lookup).alias("wanted"))
    )

    def extract_variants(rows: Iterator[tuple]) -> Iterator[tuple]:
        for text, doc_lookups in rows:
            encoded = encode(text)
            for anchor, variant, copies, start, length in map(dict.values, doc_lookups):
                yield anchor, variant, copies, encoded[start : start + length]

    source_docs = texts.join(lookups, "document").select("data", "wanted")
    return map_rows(
        source_docs,
        extract_variants,
        "anchor long, variant long, copies long, data binary",
    )


def _find_repeats_by_sorting(
    variants: DataFrame, min_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the offsets of the `first` and `last` repeated windows for each variant that has repeats."""

    def find_partition_repeats(rows: Iterator[tuple]) -> Iterator[tuple]:
        block, buffered_bytes = [], 0
        for anchor, anchor_rows in groupby(rows, itemgetter(0)):
            # Deduplicate, since duplicate input rows each emit the same variant.
            distinct_rows = dict.fromkeys(anchor_rows)
            if all(copies > 1 for _, _, copies, _ in distinct_rows):
                # Skip sorting: every variant has multiple copies, so all windows are already known to repeat.
                yield from (
                    (anchor, variant, 0, len(data) - min_bytes)
                    for _, variant, _, data in distinct_rows
                )
                continue
            for row in distinct_rows:
                block.append(row)
                buffered_bytes += len(row[-1])
            # Keep blocks small enough to fit in the CPU cache.
            if 4 * buffered_bytes >= block_bytes:
                yield from _find_repeats_in_block(block, min_bytes)
                block, buffered_bytes = [], 0
        if block:
            yield from _find_repeats_in_block(block, min_bytes)

    by_anchor = variants.repartition(
        shuffle_partitions(variants.sparkSession), "anchor"
    ).sortWithinPartitions("anchor")
    return map_rows(
        by_anchor,
        find_partition_repeats,
        "anchor long, variant long, first int, last int",
    )


def _find_repeats_in_block(block: list[tuple], min_bytes: int) -> Iterator[tuple]:
    anchors, variants, copies, segments = zip(*block)
    text = np.frombuffer(_SEPARATOR.join(segments) + _BLOCK_END, np.uint8) + 1
    bounds = ragged.bounds_from_lengths([len(segment) + 1 for segment in segments])
    sa = suffix_array(text)
    match_indices = np.flatnonzero(lcp_array(text, sa) >= min_bytes)
    is_repeated = np.repeat(np.array(copies) > 1, np.diff(bounds))
    is_repeated[sa[match_indices]] = is_repeated[sa[match_indices - 1]] = True

    positions = np.flatnonzero(is_repeated)
    starts = np.searchsorted(positions, bounds[:-1])
    ends = np.searchsorted(positions, bounds[1:] - min_bytes)
    for index in np.flatnonzero(starts < ends).tolist():
        first = positions[starts[index]] - bounds[index]
        last = positions[ends[index] - 1] - bounds[index]
        yield anchors[index], variants[index], int(first), int(last)


def _find_skewed_repeats(variants: DataFrame, min_bytes: int) -> DataFrame:
    """Like `_find_repeats_by_sorting`, but for anchors too large for a block. Counts windows, salting hot keys."""
    repartitioned = variants.repartition(
        shuffle_partitions(variants.sparkSession), "variant"
    )
    windows = repartitioned.withColumn(
        "offset", F.explode(F.sequence(F.lit(0), F.length("data") - min_bytes))
    )
    windows = windows.withColumns(
        {
            "window": F.unhex(
                F.sha1(F.substring("data", F.col("offset") + 1, min_bytes))
            ),
            "salt": F.pmod("variant", F.lit(_NUM_SALTS)),
        }
    )
    salted = windows.groupBy("window", "salt").agg(F.sum("copies").alias("copies"))
    totals = salted.groupBy("window").agg(
        F.sum("copies").alias("copies"), F.collect_list("salt").alias("salts")
    )
    repeated = totals.filter(F.col("copies") > 1).select(
        "window", F.explode("salts").alias("salt")
    )
    by_variant = windows.join(repeated, ["window", "salt"], "left_semi").groupBy(
        *_VARIANT_KEY
    )
    return by_variant.agg(F.min("offset").alias("first"), F.max("offset").alias("last"))


def _merge_ranges(ranges: Iterable) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges into sorted spans."""
    spans, max_end = [], 0
    for start, end in sorted(ranges):
        if spans and start <= max_end:
            start = spans.pop()[0]
        max_end = max(max_end, end)
        spans.append((start, max_end))
    return spans


def _cut_out(texts: pa.Array, ranges: pa.Array) -> list[tuple]:
    """Remove possibly overlapping ranges from each text, returning the merged spans and the remaining bytes."""
    results = []
    for text, doc_ranges in zip(texts.to_pylist(), ranges.to_pylist()):
        spans = _merge_ranges(doc_ranges or ())
        retained_parts = []
        position = 0
        for start, end in spans:
            retained_parts.append(text[position:start])
            position = end
        results.append((spans, b"".join([*retained_parts, text[position:]])))
    return results


def _passages(texts: pa.Array, code_ranges: pa.Array) -> list[list[tuple]]:
    """Map word-code ranges to byte spans in each text, including only words whose code is fully within a range."""
    results = [[] for _ in range(len(texts))]
    for row_index, doc_ranges in enumerate(code_ranges.to_pylist()):
        if doc_ranges:
            data = np.frombuffer(texts[row_index].as_buffer(), np.uint8)
            is_whitespace = (data == 32) | ((data >= 9) & (data <= 13))
            starts, ends = (
                np.flatnonzero(np.diff(is_whitespace, prepend=True, append=True))
                .reshape(-1, 2)
                .T
            )
            word_ranges = _merge_ranges(
                (-(-start // _CODE_BYTES), end // _CODE_BYTES)
                for start, end in doc_ranges
            )
            results[row_index] = [
                (int(starts[first]), int(ends[end - 1])) for first, end in word_ranges
            ]
    return results
