from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lanecast.llm import mixing
from lanecast.llm.mixing import domain_posteriors, fit_mixture, resample_to_mixture
from lanecast.llm.ngram_model import fit_ngrams
from lanecast.llm.queries import LANGUAGE_WEIGHTS, domain_sampling_rates, read_table
from lanecast.llm.tokenizer import token_count
from tests.llm.corpus import documents, edge_case_rows, generate_text

DOMAINS = ("a", "b", "c")
TOKEN_COUNTS = np.random.default_rng(1).integers(0, 1000, 400)
POSTERIORS = np.random.default_rng(2).dirichlet([0.6, 0.2, 0.1], 400)


@pytest.fixture(scope="module")
def memberships(spark):
    rows = [*zip(TOKEN_COUNTS.tolist(), POSTERIORS.tolist()), (None, [1.0, 0.0, 0.0])]
    return spark.createDataFrame(
        rows, "n_tokens long, posteriors array<double>"
    ).coalesce(2)


def compute_sampling_rates(mixture, memberships):
    return np.array(
        memberships.dropna()
        .select(mixture.rate(memberships, F.col("posteriors")))
        .collect()
    ).ravel()


def test_expected_token_totals_match_targets_with_soft_memberships(memberships):
    mixture = fit_mixture(
        memberships,
        DOMAINS,
        {"a": 2, "b": 1, "c": 1},
        total_tokens=200_000,
        max_rate=2.6,
    )
    rates = compute_sampling_rates(mixture, memberships)
    assert mixture.converged and rates.min() >= 0 and rates.max() == 2.6
    assert (rates * TOKEN_COUNTS) @ POSTERIORS == pytest.approx(
        [100_000, 50_000, 50_000], rel=1e-3
    )


def test_infeasible_targets_use_least_squares_solution(spark):
    df = spark.createDataFrame(
        [(100, [0.5, 0.5]), (100, [0.0, 1.0])],
        "n_tokens long, posteriors array<double>",
    )
    mixture = fit_mixture(df.coalesce(1), DOMAINS[:2], {"a": 1})
    # The sampling rate r of the first row minimises (50r - 50)^2 / 50 + (50r)^2 / 150.
    assert mixture.converged and compute_sampling_rates(mixture, df) == pytest.approx(
        [0.75, 0], abs=0.01
    )


def test_reports_non_convergence_at_max_steps(memberships, caplog):
    assert not fit_mixture(
        memberships, DOMAINS, {"a": 1, "b": 1, "c": 1}, max_steps=1
    ).converged
    assert "has not settled" in caplog.text


@pytest.fixture(scope="module")
def corpus(spark):
    languages = ["en"] * 900 + ["de"] * 200 + ["fr"] * 100
    docs = documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 40, lang), lang)
            for doc_id, lang in enumerate(languages)
        ],
    )
    return docs, fit_ngrams(docs, "lang")


def test_mixed_language_document_has_fractional_posteriors(spark, corpus):
    german = generate_text("y", 900, "de").encode()[:1000].decode(errors="ignore")
    docs = documents(spark, [generate_text("x", 900)[:3000] + " " + german])
    assert docs.select(domain_posteriors(docs, corpus[1])).first()[0] == pytest.approx(
        [0.25, 0.75, 0], abs=0.02
    )


def test_resampled_documents_match_target_proportions(corpus):
    docs, model = corpus
    sampled = resample_to_mixture(
        docs, model, {"en": 0.25, "de": 0.25, "absent": 0.5}, F.lit(40), max_rate=2
    ).collect()
    assert Counter(row.lang for row in sampled) == pytest.approx(
        {"en": 400, "de": 400}, rel=0.1
    )
    assert set(sampled) <= set(docs.collect())


def test_resampling_leaves_edge_case_rows_unchanged_and_samples_duplicates_together(
    corpus, odd_docs
):
    sampled = resample_to_mixture(
        odd_docs, corpus[1], {"de": 1}, token_count(odd_docs)
    ).collect()
    counts_by_id = Counter(row.doc_id for row in sampled)
    assert (counts_by_id[6], counts_by_id[4]) == (2, 0) and set(sampled) <= set(
        odd_docs.collect()
    )


def test_keeps_all_rows_when_no_domain_is_weighted(corpus, odd_docs, no_docs):
    assert resample_to_mixture(
        odd_docs, corpus[1], {"absent": 1}, F.lit(1)
    ).count() == len(edge_case_rows())
    assert resample_to_mixture(
        odd_docs, fit_ngrams(no_docs, "lang"), {"en": 1}, F.lit(1)
    ).count() == len(edge_case_rows())
    assert resample_to_mixture(no_docs, corpus[1], {"en": 1}, F.lit(1)).collect() == []


def test_overrepresented_source_is_downsampled_to_target_weight(spark, tmp_path):
    sources = [f"src{doc_id % 10 if doc_id % 3 else 0}" for doc_id in range(3000)]
    rows = [
        (doc_id, generate_text(doc_id, 20), "en", source)
        for doc_id, source in enumerate(sources)
    ]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    rates = domain_sampling_rates(spark, str(tmp_path)).toPandas()
    tokens = (rates.n_tokens * rates.rate).groupby(rates.source).sum()
    assert (tokens / tokens.sum()).to_dict() == pytest.approx(
        dict.fromkeys(sources, 0.1), abs=0.001
    )
    sampled_df = corpus_pipeline.mix_to_weights(
        spark, read_table(spark, str(tmp_path), "documents"), str(tmp_path)
    )
    assert {row.doc_id for row in sampled_df.collect()} == set(
        rates.doc_id[rates.copies == 1]
    )


def test_classifies_only_rows_with_null_domain(spark):
    rows = [
        (1, generate_text(1, 900), None, "web"),
        (2, generate_text(2, 900, "de"), None, "books"),
        (3, generate_text(3, 9), None, "books"),
    ]
    docs = documents(spark, [*rows, (4, generate_text(4, 90))])
    posteriors = dict(
        docs.select(
            "doc_id", mixing.grouping_from_column(docs, "source", {}).posteriors
        ).collect()
    )
    assert posteriors[3] == [1, 0] and posteriors[4] == pytest.approx([0, 1], abs=0.02)


def test_fits_largest_mixture_satisfying_both_groupings(spark):
    data = [
        (100, [1.0, 0.0, 1.0, 0.0]),
        (100, [0.0, 1.0, 0.0, 1.0]),
        (25, [1.0, 0.0, 0.0, 1.0]),
    ]
    data = spark.createDataFrame(
        data, "n_tokens long, posteriors array<double>"
    ).coalesce(1)
    mixture = fit_mixture(
        data, tuple("abxy"), {"a": 3, "b": 1, "x": 1, "y": 1}, division_of=list("1122")
    )
    # The last row has to supply a quarter of the mixture.
    assert mixture.converged and compute_sampling_rates(mixture, data) == pytest.approx(
        [0.5, 0.25, 1], abs=0.01
    )


def test_conflicting_groupings_produce_non_empty_mixture(spark, caplog):
    data = [(100, [1.0, 0.0, 1.0, 0.0]), (100, [0.0, 1.0, 0.0, 1.0])]
    data = spark.createDataFrame(
        data, "n_tokens long, posteriors array<double>"
    ).coalesce(1)
    mixture = fit_mixture(
        data, tuple("abxy"), {"a": 3, "b": 1, "x": 1, "y": 1}, division_of=list("1122")
    )
    assert "conflict" in caplog.text and compute_sampling_rates(
        mixture, data
    ) == pytest.approx([5 / 6, 0.5], abs=0.01)


def test_true_language_proportions_match_weights_on_sample_tables(spark, tables):
    rates = (
        domain_sampling_rates(spark, tables)
        .join(read_table(spark, tables, "documents"), "doc_id")
        .toPandas()
    )
    tokens = (rates.n_tokens * rates.rate).groupby(rates.lang).sum()
    assert (tokens / tokens.sum()).to_dict() == pytest.approx(
        LANGUAGE_WEIGHTS, abs=0.005
    )
    assert rates.rate.between(0, 1).all() and set(rates.copies) == {0, 1}
