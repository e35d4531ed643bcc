"""Resample a corpus to target token proportions per domain, using soft domain assignments.

A classifier gives every document a posterior over the domains. Sampled at rate r, a document of n tokens with
posterior p adds r * n * p to the expected domain totals. The per-document rates, bounded by 0 and a maximum, are
fitted to the target totals by least squares using accelerated projected gradient descent (Beck and Teboulle, 2009).

Each step updates a document's rate by the dot product of its posterior and a vector shared by all documents. Every
rate can be recomputed from those few vectors, so no rates are stored between steps and each step is a single
aggregation over a narrow table.

A corpus can have several groupings at once, such as by source and by language. A single set of rates is then fitted
to the targets of all groupings.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.llm import ragged
from lanecast.llm.ngram_model import (
    NgramModel,
    fit_ngrams,
    get_distinct_labels,
    score_spans,
)
from lanecast.llm.scratch import scratch_tables
from lanecast.llm.texts import (
    apply_arrow_udf,
    aggregate_to_array,
    unused_column_name,
    sanitize_text,
)

log = logging.getLogger(__name__)


def domain_posteriors(docs: DataFrame, model: NgramModel) -> Column:
    """Return each text's naive Bayes posteriors, averaged over its spans, as an array in model label order.

    Each value is the expected fraction of the text in that domain. A model without labels yields empty arrays.
    """
    if not model.labels:
        return F.array().cast("array<double>")
    broadcast_log_probs = docs.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def predict_domains(texts: pa.Array) -> pa.Array:
        spans = score_spans(texts, broadcast_log_probs.value)
        scores = spans.per_text(
            spans.likelihoods * (spans.sizes / spans.likelihoods.sum(axis=0))
        )
        return ragged.list_array(
            (scores / scores.sum(axis=0)).T.ravel(),
            np.arange(len(texts) + 1) * len(scores),
        )

    return apply_arrow_udf(docs, predict_domains, "array<double>", sanitize_text(docs))


@dataclass(frozen=True)
class DomainGrouping:
    """A grouping of the corpus into domains: their `labels`, per-document `posteriors` and target `weights`."""

    labels: tuple[str, ...]
    posteriors: Column
    weights: Mapping[str, float]


def grouping_from_model(
    docs: DataFrame, model: NgramModel, weights: Mapping[str, float]
) -> DomainGrouping:
    """Build a grouping from the model's domain predictions."""
    return DomainGrouping(model.labels, domain_posteriors(docs, model), weights)


def grouping_from_column(
    docs: DataFrame, column: str, weights: Mapping[str, float]
) -> DomainGrouping:
    """Use a column's values as domains, even if their texts are similar. Only rows with a null value are classified."""
    labels = get_distinct_labels(docs, column)
    label_col = docs[column].cast("string")
    posteriors = F.array(*(label_col.eqNullSafe(label) for label in labels)).cast(
        "array<double>"
    )
    if labels and not docs.filter(label_col.isNull()).isEmpty():
        posteriors = F.when(
            label_col.isNull(), domain_posteriors(docs, fit_ngrams(docs, column))
        ).otherwise(posteriors)
    return DomainGrouping(labels, posteriors, weights)


def joint_posteriors(groupings: Mapping[str, DomainGrouping]) -> Column:
    """Concatenate the posteriors of all groupings, in order."""
    return F.concat(*(grouping.posteriors for grouping in groupings.values()))


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with the `available`, `targeted` and `expected` token counts per domain."""

    available: dict[str, float]
    targeted: dict[str, float]
    expected: dict[str, float]
    converged: bool
    first_rate: float
    max_rate: float
    steps: np.ndarray

    def rate(self, df: DataFrame, posteriors: Column) -> Column:
        """Return each document's sampling rate (expected number of copies) given its posteriors."""

        def compute_rates(batch: pa.Array) -> pa.Array:
            return pa.array(
                _replay_rate_updates(
                    _to_posterior_matrix(batch, len(self.available)),
                    self.steps,
                    self.first_rate,
                    self.max_rate,
                )[0]
            )

        return apply_arrow_udf(df, compute_rates, "double", posteriors)


def fit_mixture(
    memberships: DataFrame,
    domains: tuple[str, ...],
    weights: Mapping[str, float],
    total_tokens: float | None = None,
    max_rate: float = 1.0,
    tolerance: float = 1e-3,
    max_steps: int = 200,
    division_of: Sequence[str] | None = None,
) -> Mixture:
    """Fit sampling rates from each document's `n_tokens` and `posteriors` over `domains`, skipping rows with nulls.

    A domain without a weight has a target of 0. The weight of an empty domain is redistributed to the others, and if
    all weighted domains are empty, all rates stay at 1. Infeasible targets are approximated as closely as possible.

    Args:
        total_tokens: The size of the mixture. Defaults to the largest size the limiting domain can supply, reduced
            if needed to meet the targets of several groupings jointly.
        max_rate: The maximum sampling rate. Values above 1 allow documents to be repeated.
        tolerance: Fitting stops once every total is within this relative error of its target, or progress stalls.
            Reaching `max_steps` first logs a warning and leaves `converged` false.
        division_of: The grouping of each domain, if there are several. Posteriors and proportions sum to 1 within
            each grouping. A grouping whose weighted domains are all empty is left unconstrained.
    """
    if min(weights.values(), default=0) < 0 or max_rate <= 0:
        raise ValueError(
            "Weights cannot be negative, and the highest rate must be positive"
        )
    with scratch_tables(memberships.sparkSession, "mixing") as materialize:
        df, steps = materialize(
            memberships.select("n_tokens", "posteriors")
        ).dropna(), np.empty((0, len(domains)))
        available = _sum_domain_tokens(df, steps, 1.0, 1.0)[0]
        proportions = np.array([weights.get(domain, 0.0) for domain in domains]) * (
            available > 0
        )
        grouping_names, grouping_ids = np.unique(
            division_of or [""] * len(domains), return_inverse=True
        )
        weight_sums = np.bincount(grouping_ids, proportions)[grouping_ids]
        has_target = weight_sums > 0
        if has_target.any():
            proportions = proportions / np.where(has_target, weight_sums, 1)
            max_total = (
                max_rate
                * (available[proportions > 0] / proportions[proportions > 0]).min()
            )
            total = max_total if total_tokens is None else total_tokens
            initial_rate = min(total * len(grouping_names) / available.sum(), max_rate)
        else:
            max_total, total, initial_rate = 0.0, 0.0, min(1.0, max_rate)

        expected = lookahead = initial_rate * available
        targets, n_groupings = np.where(has_target, proportions * total, expected), max(
            len(set(grouping_ids[has_target])), 1
        )
        can_reduce_total = n_groupings > 1 and total_tokens is None
        # With errors weighted by 1 / available and rates by tokens, a step size of 1 / n_groupings cannot overshoot.
        scale, deltas = n_groupings * np.maximum(
            available, np.finfo(float).tiny
        ), np.full(len(domains), np.inf)
        while (
            not (
                converged := _has_converged(
                    expected[has_target],
                    targets[has_target],
                    deltas[has_target],
                    tolerance,
                )
            )
            and len(steps) < max_steps
        ):
            steps = np.vstack([steps, has_target * (targets - lookahead) / scale])
            expected, lookahead, deltas, extreme_totals = _sum_domain_tokens(
                df, steps, initial_rate, max_rate
            )
            if can_reduce_total and steps[-1] @ proportions > 0:
                # No feasible rates exceed `extreme_totals` along the step, which bounds the size of an on-target mixture.
                total = min(
                    total, steps[-1] @ extreme_totals / (steps[-1] @ proportions)
                )
                targets = np.where(has_target, proportions * total, targets)
        if can_reduce_total and total < max_total / 2:
            if total <= tolerance * max_total or not _has_converged(
                expected[has_target], targets[has_target], np.inf, tolerance
            ):
                log.warning(
                    "The targets of the divisions conflict, and are only approached"
                )
                return fit_mixture(
                    df,
                    domains,
                    weights,
                    max_total,
                    max_rate,
                    tolerance,
                    max_steps,
                    division_of,
                )
    if not converged:
        log.warning("The mixture has not settled after %d steps", max_steps)
    totals_by_domain = (
        dict(zip(domains, totals.tolist())) for totals in (available, targets, expected)
    )
    return Mixture(*totals_by_domain, converged, float(initial_rate), max_rate, steps)


def fit_joint_mixture(
    memberships: DataFrame, groupings: Mapping[str, DomainGrouping], **options
) -> Mixture:
    """Run `fit_mixture` on documents with the groupings' `joint_posteriors`. Domains are named `grouping=label`."""
    domains = [
        (name, label)
        for name, grouping in groupings.items()
        for label in grouping.labels
    ]
    weights = {
        f"{name}={label}": groupings[name].weights.get(label, 0.0)
        for name, label in domains
    }
    return fit_mixture(
        memberships,
        tuple(weights),
        weights,
        division_of=[name for name, _ in domains],
        **options,
    )


def draw(docs: DataFrame, seed: int = 0) -> Column:
    """Hash the seed, `doc_id` and `text` to a value in [0, 1). A document is sampled floor(rate + draw) times."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), docs["doc_id"], docs["text"]), 16
    ) / float(1 << 48)


def resample_to_mixture(
    docs: DataFrame,
    model: NgramModel,
    weights: Mapping[str, float],
    n_tokens: Column,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Resample the documents at the rates fitted by `fit_mixture`.

    Null and empty texts contribute no tokens but are sampled like any other. Duplicate rows all count and share the
    same random draw. Texts are classified twice, which is cheaper than shuffling them to join with their rates.
    """
    posteriors = domain_posteriors(docs, model)
    memberships = docs.select(
        n_tokens.alias("n_tokens"), posteriors.alias("posteriors")
    )
    return _sample_documents(
        docs,
        fit_mixture(memberships, model.labels, weights, **options),
        posteriors,
        seed,
    )


def resample_to_joint_mixture(
    docs: DataFrame,
    groupings: Mapping[str, DomainGrouping],
    n_tokens: Column,
    seed: int = 0,
    **options,
) -> DataFrame:
    """Resample as in `resample_to_mixture`, matching the weights of several named groupings at once."""
    posteriors = joint_posteriors(groupings)
    memberships = docs.select(
        n_tokens.alias("n_tokens"), posteriors.alias("posteriors")
    )
    return _sample_documents(
        docs, fit_joint_mixture(memberships, groupings, **options), posteriors, seed
    )


def _sample_documents(
    docs: DataFrame, mixture: Mixture, posteriors: Column, seed: int
) -> DataFrame:
    n_copies = F.floor(mixture.rate(docs, posteriors) + draw(docs, seed)).cast("int")
    copy_col = unused_column_name(docs)
    # Use `explode_outer`: with `explode`, Spark infers a filter that would run the classifier again.
    exploded = docs.withColumn(
        copy_col, F.explode_outer(F.array_repeat(F.lit(True), n_copies))
    )
    return exploded.filter(F.col(copy_col)).drop(copy_col)


def _has_converged(
    expected: np.ndarray,
    targets: np.ndarray,
    deltas: np.ndarray | float,
    tolerance: float,
) -> bool:
    errors = np.abs(expected - targets)
    return bool(
        (errors <= tolerance * targets).all()
        or np.sum(deltas) <= tolerance * errors.sum()
    )


def _to_posterior_matrix(posteriors: pa.Array, n_domains: int) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), n_domains)


def _replay_rate_updates(
    posteriors: np.ndarray, steps: np.ndarray, initial_rate: float, max_rate: float
) -> tuple[np.ndarray, ...]:
    """Apply the steps and return the rates, their momentum lookahead, and their absolute change in the last step."""
    rates = prev_rates = lookahead = np.full(len(posteriors), initial_rate)
    for iteration, step in enumerate(steps):
        rates, prev_rates = np.clip(lookahead + posteriors @ step, 0, max_rate), rates
        lookahead = rates + iteration / (iteration + 3) * (rates - prev_rates)
    return rates, lookahead, np.abs(rates - prev_rates)


def _sum_domain_tokens(
    df: DataFrame, steps: np.ndarray, initial_rate: float, max_rate: float
) -> np.ndarray:
    """Sum tokens by domain for the three `_replay_rate_updates` results and the extreme rates along the last step."""

    def accumulate_batch(totals: np.ndarray, batch: pa.RecordBatch) -> None:
        posteriors = _to_posterior_matrix(batch["posteriors"], steps.shape[1])
        extreme_rates = max_rate * (posteriors @ steps[-1:].sum(axis=0) > 0)
        rates = np.array(
            [
                *_replay_rate_updates(posteriors, steps, initial_rate, max_rate),
                extreme_rates,
            ]
        )
        totals += (rates * batch["n_tokens"].to_numpy()) @ posteriors

    return aggregate_to_array(df, accumulate_batch, (4, steps.shape[1]))
