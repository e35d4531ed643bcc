import zlib
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException

from lanecast.llm.grammar import compress
from lanecast.llm.queries import build_token_index
from lanecast.llm.token_shards import (
    read_documents,
    read_shards,
    read_token_range,
    write_token_shards,
)
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.lists(st.integers(0, 3), min_size=1, max_size=5), st.integers(1, 60)
        ),
        max_size=12,
    ),
    st.sampled_from([1, 20_000, 40_000]),
    st.data(),
)
def test_grammar_compression_round_trips_any_range(phrases, id_stride, data):
    ids = np.array(
        [
            id_stride * symbol
            for phrase, repeats in phrases
            for symbol in phrase * repeats
        ],
        np.uint32,
    )
    grammar = compress(ids)
    start, stop = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert grammar.expand(0, len(ids)).tolist() == ids.tolist()
    assert grammar.expand(start, stop).tolist() == ids[start:stop].tolist()


def test_replaces_more_frequent_of_two_overlapping_pairs():
    ids = [
        token_id
        for filler_id in range(10, 15)
        for token_id in (1, 2, 3, filler_id, 2, 3, filler_id + 10)
    ]
    grammar = compress(np.array(ids))
    assert grammar.rules.tolist() == [[2, 3], [1, grammar.first_rule]]


def test_periodic_input_compresses_to_nested_rules():
    grammar = compress(np.tile(np.arange(7), 20_000))
    assert (
        len(grammar.sequence) + 2 * len(grammar.rules) < 150
        and grammar.lengths.max() > 5000
    )


def unpack_token_ids(row):
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, plain_ids):
    """Write a multi-shard token store and return its path and each document's token IDs in stream order."""
    rows = [((i * 37) % 101, generate_text(i % 40, i)) for i in range(101)]
    path = str(tmp_path_factory.mktemp("tokens"))
    write_token_shards(documents(spark, rows), path, shard_tokens=1000, parts=5)
    return path, {doc_id: [*plain_ids(text), 0] for doc_id, text in sorted(rows)}


def test_documents_round_trip_in_id_order(spark, store):
    path, expected = store
    rows = sorted(read_documents(spark, path).collect())
    assert {row.doc_id: unpack_token_ids(row) for row in rows} == expected
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(map(len, expected.values()))
    )
    shards = read_shards(spark, path).collect()
    assert len({shard.part for shard in shards}) == 5 < len(shards)
    assert (
        sum(len(shard.sequence + shard.rules + shard.lengths) for shard in shards)
        < 2 * rows[-1].start
    )


def test_supports_random_access_by_document_id_and_token_offset(spark, store):
    path, expected = store
    stream = [token_id for ids in expected.values() for token_id in ids]
    actual = {
        row.doc_id: unpack_token_ids(row)
        for row in read_documents(spark, path, between=(40, 42)).collect()
    }
    assert actual == {doc_id: expected[doc_id] for doc_id in (40, 41, 42)}
    for start, stop in [
        (0, 1),
        (1234, 6789),
        (len(stream) - 3, len(stream) + 10),
        (50, 50),
    ]:
        chunks = sorted(read_token_range(spark, path, start, stop).collect())
        assert [token_id for chunk in chunks for token_id in chunk.ids] == stream[
            start:stop
        ]


def test_write_fails_if_store_already_exists(store, no_docs):
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_shards(no_docs, store[0])


def test_indexes_edge_case_rows(odd_docs, plain_ids, tmp_path):
    rows = build_token_index(odd_docs, str(tmp_path)).orderBy("start").collect()
    encoded = [
        (row[0], np.array([*plain_ids(row[1]), 0], "<u4")) for row in edge_case_rows()
    ]
    expected = ((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    assert sort_rows(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in rows
    ) == sort_rows(expected)
    assert [row.doc_id for row in rows] == [
        *sorted(row[0] for row in edge_case_rows() if row[0] is not None),
        None,
        None,
    ]
    assert [row.start + row.n_tokens for row in rows] == list(
        accumulate(row.n_tokens for row in rows)
    )


def test_empty_input_creates_empty_store(no_docs, tmp_path):
    assert build_token_index(no_docs, str(tmp_path)).collect() == []
