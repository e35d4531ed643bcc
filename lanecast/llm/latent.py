"""A latent semantic space shared by a corpus and a bounded set of query passages.

Each passage is a TF-IDF vector of unigrams and bigrams. Terms absent from all queries cannot add to any similarity,
so they get no column. The space is spanned by the leading right singular vectors of the matrix of all corpus passages
and all queries, with both groups weighted equally. They are computed by single-pass randomised SVD (Halko,
Martinsson and Tropp, 2011; Tropp, Yurtsever, Udell and Cevher, 2017): tasks multiply their rows by a random probe
matrix, and only the sum of these products, of shape columns x rank, is decomposed on the driver.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from lanecast.llm import ragged
from lanecast.llm.hashing import run_hashes, ngram_hashes
from lanecast.llm.texts import aggregate_to_array, sanitize_text

PASSAGE_WORDS = 16

_SLOT_BITS, _COLUMN_BITS = 22, 15
_OVERSAMPLING = 8
_ENTRIES_PER_CHUNK = 1024


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return case-insensitive hashes of all words (runs of letters and digits) and their per-text bounds."""
    data, bounds = ragged.flatten_bytes(
        pc.utf8_lower(pc.replace_substring_regex(texts, r"[^\x00-\x7f\pL\pN\pM]", " "))
    )
    return run_hashes(
        data, bounds, (data - ord("a") < 26) | (data - ord("0") < 10) | (data >= 0x80)
    )


def passage_bounds(bounds: np.ndarray) -> np.ndarray:
    """Split texts with the given word bounds into passages and return the passage bounds."""
    return np.append(
        ragged.ranges(bounds[:-1], -(-np.diff(bounds) // PASSAGE_WORDS), PASSAGE_WORDS),
        bounds[-1],
    )


@dataclass(frozen=True)
class TermMatrix:
    """A sparse binary matrix in CSR format: row i has ones at `columns[bounds[i]:bounds[i + 1]]`."""

    columns: np.ndarray
    bounds: np.ndarray

    def transposed(self, num_columns: int) -> "TermMatrix":
        by_column = np.argsort(self.columns, kind="stable")
        return TermMatrix(
            ragged.parent_indices(self.bounds)[by_column],
            ragged.bounds_from_lengths(self.column_sums(num_columns)),
        )

    def column_sums(self, num_columns: int) -> np.ndarray:
        return np.bincount(self.columns, minlength=num_columns)

    def __matmul__(self, dense: np.ndarray) -> np.ndarray:
        """Multiply by a dense matrix, batching rows that have the same number of nonzero entries."""
        lengths = np.diff(self.bounds)
        product = np.empty((len(lengths), dense.shape[1]), dense.dtype)
        by_length = np.argsort(lengths)
        for group in np.split(
            by_length, np.flatnonzero(ragged.run_starts(lengths[by_length]))
        )[1:]:
            entries = self.columns[
                self.bounds[group] + np.arange(lengths[group[0]])[:, None]
            ]
            step = _ENTRIES_PER_CHUNK // (len(entries) + 1) + 1
            for offset in range(0, len(group), step):
                product[group[offset : offset + step]] = dense.take(
                    entries[:, offset : offset + step], axis=0
                ).sum(axis=0)
        return product


def _term_slots(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash slot and passage index of every unigram, and of every bigram within a passage."""
    passages = ragged.parent_indices(bounds)
    same_passage = passages[1:] == passages[:-1]
    terms = np.concatenate([words, ngram_hashes(words, 2)[same_passage]])
    return (terms >> (64 - _SLOT_BITS)).view(np.int64), np.concatenate(
        [passages, passages[1:][same_passage]]
    )


def build_term_matrix(
    words: np.ndarray, bounds: np.ndarray, columns_by_slot: np.ndarray
) -> TermMatrix:
    """Build a binary passage-term matrix. Terms count once per passage, so repeated words cannot dominate."""
    slots, passages = _term_slots(words, bounds)
    columns = columns_by_slot.take(slots)
    in_vocabulary = np.flatnonzero(columns >= 0)
    entries = np.sort(passages[in_vocabulary] << _COLUMN_BITS | columns[in_vocabulary])
    entries = entries[ragged.run_starts(entries)]
    lengths = np.bincount(entries >> _COLUMN_BITS, minlength=len(bounds) - 1)
    return TermMatrix(
        (entries & ((1 << _COLUMN_BITS) - 1)).astype(np.int16),
        ragged.bounds_from_lengths(lengths),
    )


def fit_latent_space(
    docs: DataFrame,
    query_words: np.ndarray,
    query_bounds: np.ndarray,
    rank: int,
    power_iterations: int = 0,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit on the full corpus and return each hash slot's column (-1 if unused) and each column's latent vector.

    Multiplying a term matrix by these vectors gives the passage embeddings. The corpus is scanned once, plus once
    per power iteration. There are at most 2^15 columns; beyond that, terms share columns.
    """
    query_slots = np.unique(_term_slots(query_words, query_bounds)[0])
    columns_by_slot = np.full(1 << _SLOT_BITS, -1, np.int16)
    num_columns = min(len(query_slots), 1 << _COLUMN_BITS)
    columns_by_slot[query_slots] = np.arange(len(query_slots)) % num_columns
    queries = build_term_matrix(query_words, query_bounds, columns_by_slot)

    # Tasks use unweighted term counts so that the same pass can count frequencies. The driver applies IDF weights.
    probe = np.random.default_rng(0).standard_normal(
        (num_columns, min(rank + _OVERSAMPLING, num_columns))
    )
    for remaining in range(power_iterations, -1, -1):
        product, frequencies, num_passages = _compute_gram_product(
            docs, columns_by_slot, probe
        )
        idf = np.log1p(
            (num_passages + len(query_bounds))
            / (frequencies + queries.column_sums(num_columns))
        )[:, None]
        query_weights = 1 / (queries @ idf**2) / (len(query_bounds) - 1)
        product = product / max((frequencies @ idf**2).item(), 1)
        product = idf * (
            product
            + queries.transposed(num_columns) @ (query_weights * (queries @ probe))
        )
        if remaining:
            probe = idf * np.linalg.qr(product).Q
    components, singular_values = _nystrom_svd(probe / idf, product)
    # Damp components stronger than a single query's: they capture what many passages share, such as a language.
    damping = np.maximum(singular_values[:rank] * np.sqrt(len(query_bounds) - 1), 1)
    return columns_by_slot, (idf * components[:, :rank] / damping).astype(np.float32)


def _compute_gram_product(
    docs: DataFrame, columns_by_slot: np.ndarray, probe: np.ndarray
) -> tuple:
    """Return X'X @ probe for the corpus term matrix X, the passage count per column, and the total passage count."""
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
        (columns_by_slot, probe.astype(np.float32))
    )
    num_columns, sketch_size = probe.shape

    def add_passages(total: np.ndarray, batch: pa.RecordBatch) -> None:
        words, bounds = hash_words(batch.column(0))
        passages = build_term_matrix(
            words, passage_bounds(bounds), broadcast_arrays.value[0]
        )
        total[:-1, :-1] += passages.transposed(num_columns) @ (
            passages @ broadcast_arrays.value[1]
        )
        total[:, -1] += np.append(
            passages.column_sums(num_columns), len(passages.bounds) - 1
        )

    total = aggregate_to_array(
        docs.select(sanitize_text(docs)),
        add_passages,
        (num_columns + 1, sketch_size + 1),
        np.float32,
    )
    broadcast_arrays.destroy()
    return total[:-1, :-1], total[:-1, -1], total[-1, -1]


def _nystrom_svd(
    probe: np.ndarray, product: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the right singular vectors and singular values of A, given the product A'A @ probe."""
    core = probe.T @ product
    eigenvalues, eigenvectors = np.linalg.eigh((core + core.T) / 2)
    # If A has a lower rank than the probe, the remaining eigenvalues are rounding noise.
    significant = eigenvalues > 1e-5 * eigenvalues[-1]
    components, singular_values, _ = np.linalg.svd(
        product @ (eigenvectors[:, significant] / np.sqrt(eigenvalues[significant])),
        False,
    )
    return components, singular_values
