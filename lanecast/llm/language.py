"""Language identification with support for multilingual documents.

Each span of a document is assumed to come from one language. Expectation-maximisation (EM) estimates the document's
language proportions from the spans' n-gram likelihoods. Languages are then selected greedily by descending share,
as long as each improves the refitted likelihood by more than a penalty (following Lui, Lau and Baldwin, 2014).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm import ragged
from lanecast.llm.ngram_model import NgramModel, Spans, score_spans
from lanecast.llm.texts import apply_arrow_udf, sanitize_text

UNDETERMINED = "und"

_RESULT_SCHEMA = (
    "struct<lang:string,score:double,mixture:array<struct<lang:string,share:double>>>"
)
_TOLERANCE = 1e-3
# Pseudocount, in spans, added to each allowed language so that very short texts never get full confidence.
_PRIOR_SPANS = 0.05


def identify_languages(
    docs: DataFrame, model: NgramModel, penalty: float = 1.0
) -> Column:
    """Return a struct per text with its primary `lang`, a `score`, and the language `mixture` by descending `share`.

    The score is the primary language's share in a fit over all languages; ties go to the first label. The result is
    `und` with score 0 and an empty mixture if the text is null or has no letters, or if the model has no languages.
    Only the `text` column is read.

    Args:
        model: Model trained by `fit_ngrams` on documents labelled with their language.
        penalty: Log-likelihood penalty per additional language, scaled by the logarithm of the text's length.
    """
    undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array()).cast(
        _RESULT_SCHEMA
    )
    if not model.labels:
        return undetermined
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )
    labels = pa.array(model.labels)

    def infer_mixtures(texts: pa.Array) -> dict:
        full_mixture, selected_mixture = select_mixtures(
            score_spans(texts, broadcast_log_probs.value), penalty
        )
        ranking = np.argsort(-selected_mixture.T, kind="stable")
        shares = np.take_along_axis(selected_mixture.T, ranking, axis=1)
        mixture = pa.StructArray.from_arrays(
            [labels.take(ranking[shares > 0]), shares[shares > 0]], ["lang", "share"]
        )
        return {
            "lang": labels.take(ranking[:, 0]),
            "score": full_mixture[ranking[:, 0], np.arange(len(texts))],
            "mixture": ragged.list_array(
                mixture, ragged.bounds_from_lengths((shares > 0).sum(axis=1))
            ),
        }

    prediction = apply_arrow_udf(
        docs, infer_mixtures, _RESULT_SCHEMA, sanitize_text(docs)
    )
    return F.when(docs["text"].rlike(r"\p{L}"), prediction).otherwise(undetermined)


def select_mixtures(spans: Spans, penalty: float) -> tuple[np.ndarray, np.ndarray]:
    """Return proportions fitted over all languages and over the selected languages, with one column per text."""
    active = np.arange(len(spans.bounds) - 1)
    full_mixture, _ = _estimate_proportions(
        spans, np.ones((len(spans.likelihoods), len(active)), bool)
    )
    ranks = np.argsort(np.argsort(-full_mixture, axis=0, kind="stable"), axis=0)
    selected_mixture, log_likelihood = _estimate_proportions(spans, ranks == 0)
    penalties = penalty * np.log(spans.per_text(spans.sizes))
    for rank in range(1, len(ranks)):
        candidate_mixture, candidate_log_likelihood = _estimate_proportions(
            spans.of_texts(active), ranks[:, active] <= rank
        )
        improved = candidate_log_likelihood > log_likelihood[active] + penalties[active]
        active = active[improved]
        if not len(active):
            break
        selected_mixture[:, active], log_likelihood[active] = (
            candidate_mixture[:, improved],
            candidate_log_likelihood[improved],
        )
    return full_mixture, selected_mixture


def _estimate_proportions(
    spans: Spans, allowed: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM until each text converges, and return the allowed languages' proportions and the log-likelihood."""
    proportions = allowed / allowed.sum(axis=0)
    active = np.flatnonzero(allowed.sum(axis=0) > 1)
    while len(active):
        active_spans = spans.of_texts(active)
        expected = (
            active_spans.per_text(active_spans.posteriors(proportions[:, active])[0])
            + _PRIOR_SPANS * allowed[:, active]
        )
        expected /= expected.sum(axis=0)
        delta = np.abs(expected - proportions[:, active]).max(axis=0)
        proportions[:, active], active = expected, active[delta > _TOLERANCE]
    return proportions, spans.per_text(np.log(spans.posteriors(proportions)[1]))
