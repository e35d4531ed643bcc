"""Document fingerprints for recovering the paragraphs that differ between two versions.

A fingerprint is an invertible Bloom lookup table of the digests of a text's distinct paragraphs (non-empty lines).
Its fixed size limits the number of recoverable *differences*, not the length of the texts. Identical texts have
identical fingerprints, as do texts that differ only in paragraph order or repetition.

Comparisons return a struct with the digests `removed` from the old version and `added` in the new one, `likeness`
(Jaccard similarity of the paragraph sets; 1 if both are empty), and the number of table `cells` used.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm import bloom_table, ragged
from lanecast.llm.hashing import run_hashes
from lanecast.llm.texts import apply_arrow_udf, sanitize_text

DEFAULT_WIDTH = 8

_COMPARISON_SCHEMA = (
    "removed array<long>, added array<long>, likeness double, cells long"
)
_BYTES_PER_WIDTH = 8 * bloom_table.PARTS * bloom_table.FIELDS


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and digest of each paragraph, deduplicated within each text."""
    data, bounds = ragged.flatten_bytes(texts)
    digests, bounds = run_hashes(
        data, bounds, (data != ord("\n")) & (data != ord("\r"))
    )
    rows = ragged.parent_indices(bounds)
    digests = digests[np.lexsort((digests, rows))]
    distinct = ragged.run_starts(digests) | ragged.run_starts(rows)
    return rows[distinct], digests[distinct]


def fingerprint(
    docs: DataFrame, column: str = "text", width: int = DEFAULT_WIDTH
) -> Column:
    """Return each text's Base64-encoded table of 3 x `width` cells. Null and empty texts produce an empty table."""

    def sketch_paragraphs(texts: pa.Array) -> pa.Array:
        tables = bloom_table.build_tables(*paragraph_digests(texts), len(texts), width)
        packed = tables.astype("<u8").ravel().view(np.uint8)
        return ragged.binary_array(
            packed, np.arange(len(texts) + 1) * width * _BYTES_PER_WIDTH
        )

    return F.replace(
        F.base64(
            apply_arrow_udf(
                docs, sketch_paragraphs, "binary", sanitize_text(docs, column)
            )
        ),
        F.lit("\r\n"),
    )


def compare_fingerprints(
    pairs: DataFrame, old_column: str, new_column: str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compare two columns of stored fingerprints without reading the original texts.

    The result is null if either fingerprint is null or has a different width, or if there are too many differences
    to decode. The limit is about twice the width.
    """

    def decode_differences(*packed: pa.Array) -> list:
        old_tables, new_tables = (
            ragged.flatten_bytes(array)[0]
            .view("<u8")
            .reshape(-1, bloom_table.PARTS, width, bloom_table.FIELDS)
            for array in packed
        )
        return _compare_tables(old_tables, new_tables)

    tables = [
        F.try_to_binary(pairs[column], F.lit("base64"))
        for column in (old_column, new_column)
    ]
    empty_table = bytes(width * _BYTES_PER_WIDTH)
    is_valid = (F.length(tables[0]) == len(empty_table)) & (
        F.length(tables[1]) == len(empty_table)
    )
    safe_tables = (F.when(is_valid, table).otherwise(empty_table) for table in tables)
    return F.when(
        is_valid,
        apply_arrow_udf(pairs, decode_differences, _COMPARISON_SCHEMA, *safe_tables),
    )


def compare_versions(
    pairs: DataFrame, old_column: str, new_column: str, width: int = DEFAULT_WIDTH
) -> Column:
    """Compare two text columns by fingerprint, retrying rows that fail to decode with double the width.

    The result is never null; null texts are treated as empty.
    """

    def reconcile(*texts: pa.Array) -> list:
        versions, current_width = [paragraph_digests(array) for array in texts], width
        results, pending_rows = [None] * len(texts[0]), np.arange(len(texts[0]))
        while len(pending_rows):
            attempts = _compare_tables(
                *(
                    bloom_table.build_tables(*version, len(pending_rows), current_width)
                    for version in versions
                )
            )
            for row, attempt in zip(pending_rows, attempts):
                results[row] = attempt
            failed = np.array([attempt is None for attempt in attempts])
            retry_indices = np.cumsum(failed) - 1
            versions = [
                (retry_indices[rows[failed[rows]]], digests[failed[rows]])
                for rows, digests in versions
            ]
            pending_rows, current_width = pending_rows[failed], 2 * current_width
        return results

    return apply_arrow_udf(
        pairs,
        reconcile,
        _COMPARISON_SCHEMA,
        sanitize_text(pairs, old_column),
        sanitize_text(pairs, new_column),
    )


def _compare_tables(
    old_tables: np.ndarray, new_tables: np.ndarray
) -> list[tuple | None]:
    """Return a comparison for each pair of tables, or None where their difference cannot be fully decoded."""
    decoded, rows, digests, signs = bloom_table.peel(new_tables - old_tables)
    group_ids = 2 * rows + (signs > 0)
    digests = digests.view(np.int64)[
        np.lexsort((digests.view(np.int64), group_ids))
    ].tolist()
    bounds = ragged.bounds_from_lengths(
        np.bincount(group_ids, minlength=2 * len(old_tables))
    ).tolist()
    results = [None] * len(old_tables)
    old_sizes = bloom_table.sizes(old_tables).tolist()
    for row in np.flatnonzero(decoded).tolist():
        start, middle, end = bounds[2 * row : 2 * row + 3]
        intersection_size = old_sizes[row] - (middle - start)
        union_size = old_sizes[row] + (end - middle)
        jaccard = intersection_size / union_size if union_size else 1.0
        results[row] = (
            digests[start:middle],
            digests[middle:end],
            jaccard,
            bloom_table.PARTS * old_tables.shape[2],
        )
    return results
