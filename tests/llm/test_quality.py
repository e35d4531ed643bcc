import numpy as np
import pytest

from lanecast.llm.quality import fit_quality
from lanecast.llm.queries import quality_scores, read_table
from tests.llm.corpus import documents, edge_case_rows, generate_text, words


def made_up(number):
    """Generate clean prose for even numbers and deliberately corrupted prose for odd numbers."""
    return (
        generate_text(number, 80)
        if number % 2 == 0
        else " ".join(f"{word.upper()}$$$" for word in words(number, 60))
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def collect_scores(model, docs):
    return [
        row[1]
        for row in docs.select("doc_id", model.score(docs)).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def training(spark):
    return documents(spark, map(made_up, range(120))), [
        (doc_id, 1 - doc_id % 2) for doc_id in range(120)
    ]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_quality(training[0], labels(spark, training[1]))


def test_classifies_unseen_documents_using_full_text(spark, model):
    text_with_clean_prefix = (
        made_up(500) + " " + " ".join(map(made_up, range(501, 541, 2)))
    )
    good, bad, mostly_bad = collect_scores(
        model, documents(spark, [made_up(200), made_up(201), text_with_clean_prefix])
    )
    assert good > 0.9 and bad < 0.1 and mostly_bad < 0.3


def test_edge_case_scores_are_valid_probabilities(model, odd_docs):
    scores = collect_scores(model, odd_docs)
    assert len(scores) == len(edge_case_rows()) and all(
        0 <= score <= 1 for score in scores
    )
    assert len(set(collect_scores(model, odd_docs.where("doc_id in (1, 2)")))) == 1


def test_training_ignores_invalid_labels_and_duplicate_rows(spark, training, model):
    docs, label_rows = training
    extra_docs = documents(
        spark,
        [
            (900, made_up(0)),
            (901, made_up(1)),
            (902, None),
            (None, made_up(3)),
            (4, made_up(4)),
        ],
    )
    invalid_labels = [
        (900, 0),
        (900, 1),
        (901, None),
        (902, 7),
        (None, 1),
        (5000, 0),
        label_rows[0],
    ]
    assert (
        fit_quality(docs.union(extra_docs), labels(spark, label_rows + invalid_labels))
        == model
    )


def test_training_sample_respects_row_and_byte_limits(spark, training):
    docs, label_rows = training
    small_model = fit_quality(docs, labels(spark, label_rows), rows_per_label=3)
    assert all(len(dictionary) < 3 * 1000 for dictionary in small_model.dictionaries)
    assert fit_quality(
        docs, labels(spark, label_rows), bytes_per_label=80
    ).dictionaries == (b"", b"")


def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, training, no_docs):
    docs = training[0].where("doc_id < 3")
    assert collect_scores(
        fit_quality(docs, labels(spark, [(0, 1), (2, 1)])), docs
    ) == pytest.approx([0.75] * 3)
    untrained = fit_quality(no_docs, labels(spark, []))
    assert (
        collect_scores(untrained, docs) == [0.5] * 3
        and collect_scores(untrained, no_docs) == []
    )


def test_predicts_held_out_labels_on_sample_tables(spark, data_dir):
    tables_dir = str(data_dir / "sf0.1")
    held_out = (
        quality_scores(spark, tables_dir)
        .where("held_out")
        .join(read_table(spark, tables_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert (held_out.predicted == held_out.quality).mean() > 0.97
    assert held_out.predicted[held_out.quality == 1].mean() > 0.99
    assert np.mean((held_out.score - held_out.quality) ** 2) < 0.02
