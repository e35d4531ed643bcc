import os
import random
import re
from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.llm.queries import repeated_text_removal
from lanecast.llm.repeats import remove_repeats
from lanecast.llm.suffix_array import lcp_array, suffix_array
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text, words


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sampled_from([1, 2, 3, 255]), st.integers(1, 9)), max_size=25
    ),
    st.integers(1, 4),
)
def test_suffix_and_lcp_arrays_match_naive_sort(runs, repeats):
    text = (
        b"".join(bytes([symbol]) * length for symbol, length in runs) * repeats + b"\0"
    )
    symbols = np.frombuffer(text, np.uint8)
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    suffix_order = suffix_array(symbols)
    assert suffix_order.tolist() == expected
    expected_lcp = [
        len(os.path.commonprefix([text[i:], text[j:]])) for i, j in pairwise(expected)
    ]
    assert lcp_array(symbols, suffix_order).tolist() == [0, *expected_lcp]


def brute_force_remove_repeats(rows, min_bytes):
    texts = [(row[0], (row[1] or "").encode()) for row in rows]
    counts = Counter(
        hash(text[i : i + min_bytes])
        for _, text in texts
        for i in range(len(text) - min_bytes + 1)
    )
    for doc_id, text in texts:
        removal_mask = np.zeros(len(text), bool)
        for i in range(len(text) - min_bytes + 1):
            if counts[hash(text[i : i + min_bytes])] > 1:
                removal_mask[i : i + min_bytes] = True
        runs = [
            list(run)
            for is_removed, run in groupby(
                range(len(text)), removal_mask.tolist().__getitem__
            )
            if is_removed
        ]
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            text, "B"
        )[~removal_mask].tobytes()


def found(docs, **options):
    rows = remove_repeats(docs, **options).collect()
    return sort_rows(
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in rows
    )


def test_removes_minimum_length_repeats_without_crossing_document_boundaries(spark):
    passage = generate_text("passage", 200)[:400]
    short_passage = generate_text("other", 200)[:399]
    texts = [
        f"A{passage}B",
        f"CC{passage}",
        f"D{short_passage}E",
        f"F{short_passage}G",
        passage[:200],
        passage[200:],
        "é" * 201,
    ]
    result = found(documents(spark, texts))
    assert [spans for _, _, spans, _ in result] == [
        [(1, 401)],
        [(2, 402)],
        [],
        [],
        [],
        [],
        [(0, 402)],
    ]
    assert result == sort_rows(brute_force_remove_repeats(list(enumerate(texts)), 400))


@pytest.mark.parametrize("length, block_bytes", [(8, 1 << 19), (40, 2000), (70, 150)])
def test_removal_matches_brute_force_with_and_without_oversized_anchor_groups(
    spark, length, block_bytes
):
    rng = random.Random(length)
    source_text = generate_text("stock", 150, "de")

    def generate_fragment():
        start = rng.randrange(len(source_text))
        periodic = source_text[start : start + rng.randint(1, 30)] * rng.randint(1, 40)
        return rng.choice(
            [
                source_text[start : start + rng.randint(1, 3 * length)],
                periodic,
                generate_text(start, 9),
            ]
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 6))))
        for doc_id in range(90)
    ]
    rows += [(100 + i, rows[1][1]) for i in range(45)]
    result = found(documents(spark, rows), min_bytes=length, block_bytes=block_bytes)
    assert result == sort_rows(brute_force_remove_repeats(rows, length))


def test_edge_case_rows_match_brute_force(odd_docs):
    assert found(odd_docs) == sort_rows(
        brute_force_remove_repeats(edge_case_rows(), 400)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert found(no_docs) == []


def test_report_flags_documents_with_removed_text(spark, tmp_path):
    passage = generate_text("passage", 200)[:400]
    short_passage = generate_text("other", 200)[:399]
    texts = [
        f"A{passage}B",
        f"C{passage}D",
        f"E{short_passage}F",
        f"G{short_passage}H",
        generate_text("long", 900),
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = repeated_text_removal(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [(row.has_repeats, row.n_removed) for row in report] == [(True, 400)] * 2 + [
        (False, 0)
    ] * 4


def test_report_flags_passages_over_fifty_words_below_removal_threshold(
    spark, tmp_path
):
    passage = " ".join(f"w{n}é" for n in range(51))
    fifty_words = " ".join(f"v{n}" for n in range(50))
    rewrapped = passage.replace(" ", "\r\n", 5)
    texts = [
        f"a {passage} b",
        f"{passage}\n",
        f"c {rewrapped}",
        f"d {fifty_words} e",
        f"f {fifty_words} g",
        generate_text(1, 900),
        None,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    report = repeated_text_removal(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.n_passage_bytes for row in report] == [295, 295, 300, 0, 0, 0, 0]
    assert [row.has_repeated_passage for row in report] == [True] * 3 + [False] * 4
    assert [row.n_removed for row in report] == [0] * 7


def reference_repeated_passages(rows, min_words):
    def build_ngrams(word_matches):
        return [
            tuple(match[0] for match in word_matches[i : i + min_words])
            for i in range(len(word_matches) - min_words + 1)
        ]

    tokenized_docs = [
        (row[0], list(re.finditer(rb"\S+", (row[1] or "").encode()))) for row in rows
    ]
    counts = Counter(
        ngram
        for _, word_matches in tokenized_docs
        for ngram in build_ngrams(word_matches)
    )
    for doc_id, word_matches in tokenized_docs:
        covered = {
            i + offset
            for i, ngram in enumerate(build_ngrams(word_matches))
            if counts[ngram] > 1
            for offset in range(min_words)
        }
        passages = [
            list(run)
            for is_covered, run in groupby(
                range(len(word_matches)), covered.__contains__
            )
            if is_covered
        ]
        yield doc_id, [
            (word_matches[run[0]].start(), word_matches[run[-1]].end())
            for run in passages
        ]


@pytest.mark.parametrize(
    "length, block_bytes", [(2, 1 << 19), (12, 100), (51, 1 << 19)]
)
def test_passage_detection_matches_brute_force_and_does_not_affect_removal(
    spark, length, block_bytes
):
    rng = random.Random(length)
    source_words = words("stock", 60 * length, "de")

    def generate_fragment():
        start = rng.randrange(len(source_words))
        periodic = source_words[start : start + rng.randint(1, 3)] * rng.randint(
            1, length
        )
        fragment_words = rng.choice(
            [
                source_words[start : start + rng.randint(1, 3 * length)],
                periodic,
                words(start, 9),
            ]
        )
        return "".join(
            word + rng.choice([" ", " ", "\n", "\t\x0b "]) for word in fragment_words
        )

    rows = [
        (doc_id, "".join(generate_fragment() for _ in range(rng.randint(0, 6))))
        for doc_id in range(90)
    ] + edge_case_rows()
    result = remove_repeats(
        documents(spark, rows), block_bytes=block_bytes, passage_words=length
    ).collect()
    passages = [
        (row.doc_id, [tuple(passage) for passage in row.passages]) for row in result
    ]
    assert sort_rows(passages) == sort_rows(reference_repeated_passages(rows, length))
    removal_rows = [
        (row.doc_id, row.n_bytes, [tuple(span) for span in row.spans], bytes(row.kept))
        for row in result
    ]
    assert sort_rows(removal_rows) == sort_rows(brute_force_remove_repeats(rows, 400))
