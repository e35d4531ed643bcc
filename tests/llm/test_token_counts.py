import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lanecast.llm import tokenizer
from lanecast.llm.token_counts import (
    context_totals,
    length_histogram,
    length_profile,
    length_quantiles,
)
from tests.llm.corpus import edge_case_rows, generate_text

EDGE_CASE_FRAGMENTS = [
    *" \n\t\r.,'aZ1é中\xa0\x85 　 \x1c\x00—«",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
    "🙂",
]


def encode(batch_tokenizer, texts):
    ids, offsets = batch_tokenizer.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.fixture(scope="module")
def batch_tokenizer(vocabularies):
    return tokenizer.BatchTokenizer(
        (vocabularies / tokenizer.DEFAULT_VOCABULARY).read_text("utf-8")
    )


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=30).map("".join)
        | st.text(),
        max_size=5,
    )
)
def test_chunked_encoding_matches_full_text_encoding(batch_tokenizer, plain_ids, texts):
    assert encode(batch_tokenizer, texts) == list(map(plain_ids, texts))


def test_cache_eviction_does_not_affect_encoding(
    batch_tokenizer, plain_ids, monkeypatch
):
    monkeypatch.setattr(tokenizer, "_MEMO_BYTES", 5000)
    for text in (generate_text(seed, 100) for seed in range(6)):
        assert encode(batch_tokenizer, [text]) == [plain_ids(text)]


def test_other_vocabulary_type_falls_back_to_full_text_encoding(vocabularies):
    tokenizer_json = (vocabularies / "word_bpe_49k.json").read_text("utf-8")
    texts = ["Hello, World.\nAgain", ""]
    expected = [
        Tokenizer.from_str(tokenizer_json).encode(text, add_special_tokens=False).ids
        for text in texts
    ]
    assert encode(tokenizer.BatchTokenizer(tokenizer_json), texts) == expected


def test_histogram_counts_all_edge_case_rows(odd_docs, plain_ids):
    assert dict(length_histogram(odd_docs).collect()) == Counter(
        len(plain_ids(row[1])) for row in edge_case_rows()
    )


LENGTHS = sorted([0] * 7 + [1, 5, 5, 32767, 32768, 32769, 70000, 900000] + [40] * 85)


@pytest.fixture(scope="module")
def profile(spark):
    return length_profile(
        spark.createDataFrame(Counter(LENGTHS).items(), "n_tokens long, n_docs long")
    )


def test_suffix_sums_carry_across_blocks(profile):
    rows = sorted(profile.collect())
    assert [row.lowest_limit for row in rows] == [0] + [
        row.n_tokens + 1 for row in rows[:-1]
    ]
    for row in rows:
        assert (row.total_docs, row.total_tokens) == (len(LENGTHS), sum(LENGTHS))
        assert row.docs_at_least == sum(length >= row.n_tokens for length in LENGTHS)
        assert row.truncated_tokens == sum(
            min(length, row.n_tokens) for length in LENGTHS
        )
        assert row.quantile == sum(length <= row.n_tokens for length in LENGTHS) / len(
            LENGTHS
        )


def test_context_totals_support_arbitrary_limits(profile):
    limits = [0, 1, 3, 5, 2048, 32768, 65536, 900000, 2**40]
    retained_tokens = {
        limit: sum(min(length, limit) for length in LENGTHS) for limit in limits
    }
    expected = [
        (
            limit,
            retained_tokens[limit],
            sum(LENGTHS) - retained_tokens[limit],
            sum(length > limit for length in LENGTHS),
        )
        for limit in limits
    ]
    assert sorted(context_totals(profile, limits).collect()) == expected


def test_quantiles_are_exact(profile):
    probabilities = [0, 0.07, 0.071, 0.5, 0.96, 0.99, 1]
    expected = {
        p: LENGTHS[max(math.ceil(Fraction(str(p)) * len(LENGTHS)), 1) - 1]
        for p in probabilities
    }
    assert sorted(length_quantiles(profile, probabilities).collect()) == sorted(
        expected.items()
    )


def test_empty_input_returns_no_rows(no_docs):
    profile = length_profile(length_histogram(no_docs))
    assert profile.isEmpty() and context_totals(profile, [8]).isEmpty()
