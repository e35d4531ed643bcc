import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanecast.llm import decontamination, latent, ragged
from lanecast.llm.decontamination import (
    MatchRules,
    lcs_length,
    flag_contamination,
    drop_contaminated,
)
from lanecast.llm.queries import benchmark_contamination, read_table
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text, words

ITEM_WORD_COUNTS = [5, 8, 15, 24, 33, 56, 300] * 30


def benchmark(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string, answer string")


def embed_passage(seed, passage):
    return f"{generate_text(f'before{seed}', seed % 37)} {passage} {generate_text(f'after{seed}', seed % 23)}"


@given(
    st.lists(st.integers(0, 4), max_size=32), st.lists(st.integers(0, 5), max_size=80)
)
def test_lcs_length_matches_dynamic_programming_reference(pattern, text):
    row = [0] * (len(pattern) + 1)
    for word in text:
        prev_row = row[:]
        for i, pattern_word in enumerate(pattern):
            row[i + 1] = (
                prev_row[i] + 1
                if word == pattern_word
                else max(prev_row[i + 1], row[i])
            )
    assert lcs_length(pattern, text) == row[-1]


@given(
    st.lists(st.integers(0, 40), min_size=1, max_size=32),
    st.lists(st.integers(0, 40), min_size=1),
    st.data(),
)
def test_nearby_word_count_is_upper_bound_on_lcs_length(pattern, text, data):
    start = data.draw(st.integers(0, len(text) - 1))
    (upper_bound,) = decontamination._count_nearby_words(
        np.array(text), np.array([start]), np.array([pattern])
    )
    nearby_words = text[
        max(start - len(pattern), 0) : start + 2 * latent.PASSAGE_WORDS + len(pattern)
    ]
    assert (
        lcs_length(pattern, nearby_words)
        <= upper_bound
        <= sum(word in text for word in pattern)
    )


def dense(texts, columns_by_slot, transform_bounds=lambda bounds: bounds):
    hashes, bounds = latent.hash_words(pa.array(texts))
    sparse = latent.build_term_matrix(hashes, transform_bounds(bounds), columns_by_slot)
    matrix = np.zeros((len(sparse.bounds) - 1, columns_by_slot.max() + 1))
    matrix[ragged.parent_indices(sparse.bounds), sparse.columns] = 1
    return matrix


def test_randomized_latent_space_matches_exact_svd(spark):
    items = [generate_text(i, 12) for i in range(6)]
    texts = [embed_passage(i, items[i % 3]) for i in range(60)]
    item_words = latent.hash_words(pa.array(items))
    columns, vectors = latent.fit_latent_space(
        documents(spark, texts), *item_words, rank=6, power_iterations=3
    )
    passages = dense(texts, columns, latent.passage_bounds)
    queries = dense(items, columns)
    idf = np.log1p(
        (len(passages) + len(queries) + 1)
        / (passages.sum(axis=0) + queries.sum(axis=0))
    )
    passage_tfidf, query_tfidf = passages * idf, queries * idf
    query_tfidf /= np.linalg.norm(query_tfidf, axis=1, keepdims=True)
    _, sigma, vt = np.linalg.svd(
        np.vstack(
            [block / np.linalg.norm(block) for block in (passage_tfidf, query_tfidf)]
        )
    )
    expected = idf[:, None] * vt[:6].T / np.maximum(sigma[:6] * np.sqrt(6), 1)
    assert vectors @ vectors.T == pytest.approx(expected @ expected.T, abs=0.005)


@pytest.mark.parametrize("slice_windows", [16384, 400])
def test_flags_verbatim_items_at_any_offset(spark, slice_windows):
    items = [
        (i, generate_text(f"item{i}", count), None)
        for i, count in enumerate(ITEM_WORD_COUNTS)
    ]
    texts = [embed_passage(i, text) for i, text, _ in items] + [
        generate_text(i, 400) for i in range(150)
    ]
    result_df = flag_contamination(
        documents(spark, texts),
        benchmark(spark, items),
        MatchRules(slice_windows=slice_windows),
    )
    matches = {
        row.doc_id: (row.item_ids, row.overlap)
        for row in result_df.collect()
        if row.contaminated
    }
    assert matches == {i: ([i], 1.0) for i in range(len(items))}


def test_flags_verbatim_items_when_item_count_far_exceeds_latent_rank(spark):
    items = [(i, generate_text(f"item{i}", 20), None) for i in range(5000)]
    texts = [embed_passage(i, items[i][1]) for i in range(200)] + [
        generate_text(seed, 100) for seed in range(100)
    ]
    rows = flag_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    assert {row.doc_id: row.item_ids for row in rows if row.contaminated} == {
        i: [i] for i in range(200)
    }


def test_flags_short_items_in_large_benchmark(spark):
    items = [(i, generate_text(f"item{i}", 5 + i % 4), None) for i in range(6000)]
    texts = [
        f"{generate_text(seed, 20 + seed % 16)} {items[seed][1]} {generate_text(-seed, 40)}"
        for seed in range(400)
    ]
    rows = flag_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    assert [row.doc_id for row in rows if row.doc_id not in row.item_ids] == []


def test_flags_13_word_excerpt_at_any_item_offset(spark):
    items = [(i, generate_text(f"item{i}", 70), "not given") for i in range(58)]
    excerpts = [
        text.split()[start : start + count]
        for count in (13, 12)
        for start, text, _ in items
    ]
    texts = [
        embed_passage(seed, f"quote {' '.join(excerpt)} unquote")
        for seed, excerpt in enumerate(excerpts)
    ]
    rows = flag_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    assert {row.doc_id: row.item_ids for row in rows if row.contaminated} == {
        i: [i] for i in range(58)
    }


def test_paraphrase_match_requires_high_ordered_overlap_or_answer(spark):
    question = words("question", 30)

    def paraphrase(keep_per_five):
        return " ".join(
            word if i % 5 < keep_per_five else f"other{i}"
            for i, word in enumerate(question)
        )

    cases = {
        "“" + ",\n".join(question).upper() + "”": True,
        paraphrase(4): True,
        " ".join(
            f"{word} indeed" if i % 4 == 0 else word for i, word in enumerate(question)
        ): True,
        paraphrase(3) + " It is Forty-Two.": True,
        paraphrase(3): False,
        paraphrase(1) + " It is forty two.": False,
        " ".join(reversed(question)): False,
        " ".join(question[:8]): False,
    }
    texts = [embed_passage(seed + 10, case) for seed, case in enumerate(cases)] + [
        generate_text(seed, 200) for seed in range(40)
    ]
    items = [(1, " ".join(question), "forty two")] + [
        (seed + 2, generate_text(f"i{seed}", 30), None) for seed in range(40)
    ]
    rows = sorted(
        flag_contamination(documents(spark, texts), benchmark(spark, items)).collect()
    )
    assert [row.contaminated for row in rows] == [*cases.values(), *[False] * 40]


def test_detects_item_with_high_document_frequency(spark):
    items = [(i, generate_text(f"item{i}", 15), None) for i in range(20)]
    texts = [
        generate_text(i, 60) if i % 3 else embed_passage(i, items[0][1])
        for i in range(300)
    ]
    clean_df = drop_contaminated(documents(spark, texts), benchmark(spark, items))
    assert sorted(row.doc_id for row in clean_df.collect()) == [
        i for i in range(300) if i % 3
    ]


@pytest.mark.parametrize(
    ("kept", "ending"),
    [
        (lambda pos: 9 <= pos < 22, ""),
        (lambda pos: pos % 4, ""),
        (lambda pos: pos % 5 < 3, "forty two"),
    ],
    ids=["excerpt", "paraphrase", "answered paraphrase"],
)
def test_detects_partial_item_with_high_document_frequency(spark, kept, ending):
    items = [(i, generate_text(f"item{i}", 32), "forty two") for i in range(20)]
    partial_item = " ".join(
        word if kept(pos) else f"other{pos}"
        for pos, word in enumerate(items[0][1].split())
    )
    texts = [
        generate_text(i, 60) if i % 3 else embed_passage(i, f"{partial_item} {ending}")
        for i in range(300)
    ]
    rows = flag_contamination(
        documents(spark, texts), benchmark(spark, items)
    ).collect()
    assert {
        row.doc_id: row.item_ids for row in rows if row.contaminated
    } == dict.fromkeys(range(0, 300, 3), [0])


def test_lookups_alone_match_all_pairs_comparison(spark):
    rng = np.random.default_rng(0)
    items = [
        (i, generate_text(f"item{i}", count), None)
        for i, count in enumerate(ITEM_WORD_COUNTS[:21])
    ]

    def perturb(text, edit_rate):
        # Synthetic noise: random word deletions, substitutions and insertions.
        edits = [rng.choice(["", "other", f"{word} indeed"]) for word in text.split()]
        return " ".join(
            np.where(rng.random(len(edits)) < edit_rate, edits, text.split())
        )

    docs_df = documents(
        spark,
        [
            embed_passage(seed, perturb(items[seed % 21][1], seed % 10 / 10))
            for seed in range(420)
        ],
    )
    all_pairs_rows, lookup_rows = (
        sorted(
            flag_contamination(
                docs_df, benchmark(spark, items), MatchRules(min_cosine=threshold)
            ).collect()
        )
        for threshold in (-np.inf, np.inf)
    )
    assert (
        lookup_rows == all_pairs_rows
        and 100 < sum(row.contaminated for row in all_pairs_rows) < 400
    )


def test_membership_filter_false_positives_do_not_drop_clean_rows(
    spark, odd_docs, monkeypatch
):
    monkeypatch.setattr(decontamination, "may_be_among", lambda *_: F.lit(True))
    clean_df = drop_contaminated(
        odd_docs, benchmark(spark, [(1, generate_text("one id", 20), None)])
    )
    assert clean_df.dtypes == odd_docs.dtypes
    assert sort_rows(clean_df.collect()) == sort_rows(
        row for row in odd_docs.collect() if row.text != generate_text("one id", 90)
    )


def test_handles_edge_case_documents_and_items(spark, odd_docs):
    suffix = " ".join(words("long", 60_000)[-20:])
    prefix = generate_text("twice", 20, "de")
    items = [
        (1, None, None),
        (2, "", ""),
        (3, "1234", None),
        (4, suffix, None),
        (4, suffix, None),
        (5, prefix, "?"),
    ]
    items = benchmark(
        spark,
        [
            *items,
            (None, generate_text("no id", 20), None),
            (6, generate_text("one id", 20), None),
        ],
    )
    rows = flag_contamination(odd_docs, items).collect()
    assert len(rows) == len(edge_case_rows())
    flagged = sort_rows((row.doc_id, row.item_ids) for row in rows if row.contaminated)
    assert flagged == [(4, [4]), (6, [5]), (6, [5]), (7, [6]), (None, [])]
    clean_rows = drop_contaminated(odd_docs, items).collect()
    assert len(clean_rows) == len(rows) - len(flagged) and set(clean_rows) <= set(
        odd_docs.collect()
    )


def test_empty_tables(spark, odd_docs, no_docs):
    assert drop_contaminated(odd_docs, benchmark(spark, [])).count() == len(
        edge_case_rows()
    )
    assert (
        flag_contamination(
            no_docs, benchmark(spark, [(1, generate_text(1, 20), None)])
        ).collect()
        == []
    )


def test_flags_exactly_the_verbatim_matches_in_sample_tables(spark, tables):
    def normalize(text):
        return " ".join(text.lower().split())

    items = [
        normalize(row.text) for row in read_table(spark, tables, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalize(row.text)
        for row in read_table(spark, tables, "documents").collect()
    }
    expected_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, tables).collect()
        if row.contaminated
    }
    assert expected_ids and flagged_ids == expected_ids
