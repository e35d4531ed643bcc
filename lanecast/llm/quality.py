"""A compression-based text quality classifier that compares two zstandard dictionaries.

One dictionary is trained on text labelled good and the other on text labelled bad. The difference in compressed size
per byte of text is converted to a probability by a logistic regression, fitted on labelled texts held out from
dictionary training. Highly compressible text shows little difference between the dictionaries, so the regression
also uses the compression ratio as a feature.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.llm.texts import apply_arrow_udf, sanitize_text
from lanecast.sources.files import checkpoint_to_shared_folder

_LEVEL, _BLOCK_BYTES = 5, 2048
# Many short excerpts cover more kinds of text than a few long ones.
_EXCERPT_BYTES, _MATCH_BYTES = 64, 8
# Added to every text length so that a one-byte difference has little effect on very short texts.
_FRAME_BYTES = 16
_CALIBRATE_EVERY = 3
_RIDGE, _NEWTON_STEPS = 0.05, 50


@dataclass(frozen=True)
class QualityModel:
    """The (bad, good) compression dictionaries and the logistic regression weights."""

    dictionaries: tuple[bytes, bytes]
    weights: tuple[float, ...]

    def score(self, docs: DataFrame) -> Column:
        """Return each text's probability of being good. Reads only `text` and treats null as an empty string."""
        dictionaries = docs.sparkSession.sparkContext.broadcast(self.dictionaries)
        weights = np.array(self.weights)

        def score_quality(texts: pa.Array) -> pa.Array:
            return pa.array(
                _sigmoid(
                    _compute_compression_features(texts.to_pylist(), dictionaries.value)
                    @ weights
                )
            )

        return apply_arrow_udf(
            docs, score_quality, "double", sanitize_text(docs).cast("binary")
        )


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 4000,
    bytes_per_label: int = 16 << 20,
    dictionary_bytes: int = 256 << 10,
) -> QualityModel:
    """Train on the documents whose `doc_id` has a `quality` of 0 (bad) or 1 (good) in `labels`.

    Invalid and conflicting labels are ignored, and duplicate rows count once. If either class has too few examples
    to calibrate, the model always predicts the smoothed fraction of good labels, or 0.5 if there are no labels.

    Args:
        rows_per_label, bytes_per_label: Limits on the deterministic pseudo-random training sample of whole texts.
    """
    mean_labels = (
        labels.filter(labels["quality"].isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = checkpoint_to_shared_folder(
        mean_labels.filter(F.col("label").isin(0, 1)).join(
            docs.select("doc_id"), "doc_id", "left_semi"
        )
    )
    label_counts = dict(valid_labels.groupBy("label").count().collect())
    texts_by_label = _sample_texts_by_label(
        docs, valid_labels, rows_per_label, bytes_per_label
    )

    held_out = [texts[1::_CALIBRATE_EVERY] for texts in texts_by_label]
    if not all(held_out):
        return QualityModel(
            (b"", b""),
            (
                0.0,
                0.0,
                float(
                    np.log((label_counts.get(1, 0) + 1) / (label_counts.get(0, 0) + 1))
                ),
            ),
        )
    dictionaries = tuple(
        _train_dictionary(
            [text for index, text in enumerate(texts) if index % _CALIBRATE_EVERY != 1],
            dictionary_bytes,
        )
        for texts in texts_by_label
    )
    # Both classes were sampled with the same limits, so reweight them to their true proportions.
    held_out_counts = np.array([len(texts) for texts in held_out])
    class_weights = (
        np.array([label_counts[0], label_counts[1]])
        / sum(label_counts.values())
        * held_out_counts.sum()
        / held_out_counts
    )
    features = _compute_compression_features(held_out[0] + held_out[1], dictionaries)
    return QualityModel(
        dictionaries,
        _fit_logistic_regression(
            features,
            np.repeat([0, 1], held_out_counts),
            np.repeat(class_weights, held_out_counts),
        ),
    )


def _sample_texts_by_label(
    docs: DataFrame, labels: DataFrame, rows_per_label: int, bytes_per_label: int
) -> list[list[bytes]]:
    """Return a deduplicated sample of texts for each of labels 0 and 1."""
    id_hash = F.xxhash64("doc_id")
    negatives, positives = (
        labels.filter(F.col("label") == label).orderBy(id_hash).limit(rows_per_label)
        for label in (0, 1)
    )
    texts = docs.select("doc_id", "text").join(
        F.broadcast(negatives.union(positives)), "doc_id"
    )
    texts = texts.select(
        "doc_id", "label", sanitize_text(texts).cast("binary").alias("text")
    )
    # Skip oversized texts so that no single one exhausts its label's byte budget.
    by_id = texts.filter(F.length("text") <= bytes_per_label // 8).groupBy(
        "doc_id", "label"
    )
    cumulative_bytes = F.sum(F.length("text")).over(
        Window.partitionBy("label").orderBy(id_hash)
    )
    texts = by_id.agg(F.min("text").alias("text")).withColumn("spent", cumulative_bytes)
    rows = (
        texts.filter(F.col("spent") <= bytes_per_label)
        .toArrow()
        .sort_by("doc_id")
        .sort_by("spent")
        .to_pylist()
    )
    return [
        list(dict.fromkeys(row["text"] for row in rows if row["label"] == label))
        for label in (0, 1)
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        trained = zstandard.train_dictionary(
            size, texts, k=_EXCERPT_BYTES, d=_MATCH_BYTES, level=_LEVEL, split_point=1
        )
    except zstandard.ZstdError:
        # Not enough training data, so fall back to using the raw text as the dictionary.
        return b"\n".join(texts)[-size:]
    return trained.as_bytes()


def _compute_compression_features(
    texts: list[bytes], dictionaries: Iterable[bytes]
) -> np.ndarray:
    """Return each text's features: per-byte savings of the good dictionary, best compression ratio and an intercept."""
    sizes = []
    for dictionary in dictionaries:
        compressor = zstandard.ZstdCompressor(
            _LEVEL, zstandard.ZstdCompressionDict(dictionary), write_dict_id=False
        )
        sizes.append(
            np.array(
                [
                    sum(map(len, map(compressor.compress, _split_into_blocks(text))))
                    for text in texts
                ]
            )
        )
    (bad_sizes, good_sizes), lengths = sizes, np.array(
        [len(text) + _FRAME_BYTES for text in texts]
    )
    return np.column_stack(
        [
            (bad_sizes - good_sizes) / lengths,
            np.minimum(bad_sizes, good_sizes) / lengths,
            np.ones(len(texts)),
        ]
    )


def _split_into_blocks(text: bytes) -> Iterable[bytes]:
    """Split a text into blocks to compress independently, so that a long text cannot act as its own dictionary."""
    return (
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[float, ...]:
    """Fit weighted logistic regression by Newton's method. A small L2 penalty prevents divergence on separable data."""
    scales = np.maximum(
        np.sqrt(np.average(features**2, axis=0, weights=sample_weights)), 1e-6
    )
    scaled = features / scales
    weights = np.zeros(features.shape[1])
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(scaled @ weights)
        gradient = scaled.T @ (sample_weights * (predicted - labels)) + _RIDGE * weights
        hessian = scaled.T * (
            sample_weights * predicted * (1 - predicted)
        ) @ scaled + _RIDGE * np.eye(len(weights))
        step = np.linalg.solve(hessian, gradient)
        weights -= step / (1 + np.sqrt(step @ gradient) / 4)
    return tuple((weights / scales).tolist())
