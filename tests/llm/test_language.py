import pytest

from lanecast.llm.language import identify_languages
from lanecast.llm.ngram_model import MAX_LABELS, fit_ngrams
from lanecast.llm.queries import language_mixtures, read_table
from tests.llm.corpus import SYLLABLES, documents, edge_case_rows, generate_text


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 150, lang), lang) for lang in SYLLABLES for i in range(20)
    ]
    return fit_ngrams(
        documents(
            spark, [*rows, (99, generate_text(99, 5000, "de"), None), (100, None, "en")]
        ),
        "lang",
    )


def predict_languages(docs_df, model):
    return [
        row[1]
        for row in docs_df.select("doc_id", identify_languages(docs_df, model))
        .orderBy("doc_id")
        .collect()
    ]


def test_identifies_languages_and_proportions_in_mixed_text(spark, model):
    word_counts = [
        {"de": 300},
        {"en": 210, "fr": 90},
        {"fr": 150, "de": 100, "en": 50},
        {"en": 3000, "de": 40},
        {"fr": 2},
    ]
    segments = [
        {lang: generate_text("unseen", count, lang) for lang, count in counts.items()}
        for counts in word_counts
    ]
    results = predict_languages(
        documents(spark, [" ".join(reversed(texts.values())) for texts in segments]),
        model,
    )
    for texts, result in zip(segments, results, strict=True):
        byte_sizes = {lang: len(text.encode()) for lang, text in texts.items()}
        proportions = {
            lang: size / sum(byte_sizes.values()) for lang, size in byte_sizes.items()
        }
        assert dict(result.mixture) == pytest.approx(proportions, abs=0.03)
        assert (
            result.lang
            == result.mixture[0].lang
            == max(proportions, key=proportions.get)
        )


def test_single_foreign_word_does_not_add_language_to_mixture(spark, model):
    (result,) = predict_languages(
        documents(spark, [f"{generate_text('a', 100)} schü {generate_text('b', 100)}"]),
        model,
    )
    assert dict(result.mixture) == {"en": 1}


def test_handles_edge_case_documents(model, odd_docs):
    rows = odd_docs.select(
        "text", "lang", identify_languages(odd_docs, model).alias("found")
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for text, lang, prediction in rows:
        if any(map(str.isalpha, text or "")):
            assert (
                prediction.lang in ([lang] if lang else SYLLABLES)
                and 0 < prediction.score <= 1
            )
        else:
            assert prediction == ("und", 0, [])


def test_empty_tables(model, odd_docs, no_docs):
    assert predict_languages(no_docs, model) == []
    assert {
        result.lang
        for result in predict_languages(odd_docs, fit_ngrams(no_docs, "lang"))
    } == {"und"}


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(ValueError, match="more than"):
        fit_ngrams(
            documents(spark, [(i, "text", str(i)) for i in range(MAX_LABELS + 1)]),
            "lang",
        )


def test_held_out_accuracy_on_sample_tables(spark, tables):
    held_out_df = language_mixtures(spark, tables).where("held_out")
    predictions = held_out_df.join(
        read_table(spark, tables, "documents"), "doc_id"
    ).toPandas()
    assert (
        len(predictions) > 200
        and (predictions.lang_pred == predictions.lang).mean() > 0.98
    )
