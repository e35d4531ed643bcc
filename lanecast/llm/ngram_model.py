"""Fit per-label byte n-gram models and use them to score short spans of text."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.llm import ragged
from lanecast.llm.hashing import GOLDEN_RATIO_64
from lanecast.llm.texts import aggregate_to_array, sanitize_text

# Limits the size of the broadcast model, which takes 1 MB per label.
MAX_LABELS = 256

_GRAM_BYTES, _BUCKET_BITS = 4, 18
_GRAMS_PER_SPAN = 32
_BACKOFF = 0.02


@dataclass(frozen=True)
class NgramModel:
    """Sorted labels and a log-probability matrix with one row per label and one column per n-gram hash bucket."""

    labels: tuple[str, ...]
    log_probabilities: np.ndarray


def get_distinct_labels(docs: DataFrame, label_col: str) -> tuple[str, ...]:
    """Return the distinct non-null values of `label_col` as sorted strings."""
    distinct_labels = (
        docs.select(docs[label_col].cast("string").alias("label")).dropna().distinct()
    )
    labels = tuple(
        sorted(label for (label,) in distinct_labels.limit(MAX_LABELS + 1).collect())
    )
    if len(labels) > MAX_LABELS:
        raise ValueError(f"The column {label_col} has more than {MAX_LABELS} values")
    return labels


def fit_ngrams(docs: DataFrame, label_col: str) -> NgramModel:
    """Fit a model from the n-gram counts of `text` for each value of `label_col`, skipping rows with a null label."""
    df = docs.select(
        docs[label_col].cast("string").alias("label"), sanitize_text(docs).alias("text")
    )
    df = df.filter(F.isnotnull("label"))
    labels = get_distinct_labels(docs, label_col)

    def count_ngrams(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        for label in batch["label"].unique().to_pylist():
            ngrams, _ = _hash_ngrams(
                batch["text"].filter(pc.equal(batch["label"], label))
            )
            counts[labels.index(label)] += np.bincount(
                ngrams, minlength=counts.shape[1]
            )

    frequencies = aggregate_to_array(
        df, count_ngrams, (len(labels), 1 << _BUCKET_BITS), np.float32
    )
    frequencies /= np.maximum(frequencies.sum(axis=1, keepdims=True), 1)
    # Back off to the pooled distribution. Unlike additive smoothing, this does not favour labels with little text.
    background = (frequencies.sum(axis=0) + 1 / frequencies.shape[1]) / (
        len(labels) + 1
    )
    return NgramModel(
        labels, np.log((1 - _BACKOFF) * frequencies + _BACKOFF * background)
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash buckets of the lowercased, space-padded texts, and each text's offsets into them."""
    padding, separator = pa.array([" " * (_GRAM_BYTES - 1), ""], texts.type)
    data, offsets = ragged.flatten_bytes(
        pc.binary_join_element_wise(padding, pc.utf8_lower(texts), separator)
    )
    padded = np.concatenate([data, np.full(_GRAM_BYTES, ord(" "), np.uint8)])
    ngrams = np.ndarray(len(data), "<u4", padded, strides=(1,)) * np.uint32(
        GOLDEN_RATIO_64 >> 32
    )
    ngrams >>= 32 - _BUCKET_BITS
    return ngrams.astype(np.intp), offsets


@dataclass(frozen=True)
class Spans:
    """Scored spans of a few words each, with at least one span per text.

    Attributes:
        likelihoods: One row per label and one column per span, relative to the span's most likely label.
        sizes: The number of n-grams in each span.
        bounds: The offsets that delimit each text's spans.
    """

    likelihoods: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the last axis over each text's spans."""
        return np.add.reduceat(values, self.bounds[:-1], axis=-1)

    def posteriors(self, priors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each span's posteriors and marginal likelihood, given one column of label priors per text."""
        joint = self.likelihoods * np.repeat(priors, np.diff(self.bounds), axis=1)
        marginal = joint.sum(axis=0)
        joint /= marginal
        return joint, marginal

    def of_texts(self, text_indices: np.ndarray) -> "Spans":
        """Return the spans of the texts at the given indices."""
        span_counts = np.diff(self.bounds)[text_indices]
        span_indices = ragged.ranges(self.bounds[text_indices], span_counts)
        return Spans(
            self.likelihoods.take(span_indices, axis=1),
            self.sizes[span_indices],
            ragged.bounds_from_lengths(span_counts),
        )


def score_spans(texts: pa.Array, log_probabilities: np.ndarray) -> Spans:
    """Split the texts into spans and score each span against every label."""
    ngrams, offsets = _hash_ngrams(texts)
    span_counts = np.maximum(
        (np.diff(offsets) + _GRAMS_PER_SPAN // 2) // _GRAMS_PER_SPAN, 1
    )
    starts = ragged.ranges(offsets[:-1], span_counts, _GRAMS_PER_SPAN)
    # N-grams overlap, so divide by their length to count each byte's evidence once.
    scores = (
        np.array(
            [np.add.reduceat(row.take(ngrams), starts) for row in log_probabilities],
            float,
        )
        / _GRAM_BYTES
    )
    return Spans(
        np.exp(scores - scores.max(axis=0)),
        np.diff(starts, append=len(ngrams)),
        ragged.bounds_from_lengths(span_counts),
    )
