import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lanecast.llm import bloom_table
from lanecast.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
)
from tests.llm.corpus import edge_case_rows

DIGESTS = st.sets(st.integers(0, 2**64 - 1), max_size=20)


def build_bloom_table(digests, width):
    return bloom_table.build_tables(
        np.zeros(len(digests), int), np.array(list(digests), np.uint64), 1, width
    )


@settings(deadline=None)
@given(DIGESTS, DIGESTS, DIGESTS, st.sampled_from([2, 8, 64]))
def test_peel_returns_exact_difference_or_reports_failure(shared, old, new, width):
    old, new = old | shared, new | shared
    (decoded,), _, digests, signs = bloom_table.peel(
        build_bloom_table(new, width) - build_bloom_table(old, width)
    )
    expected = {(digest, 1) for digest in new - old} | {
        (digest, -1) for digest in old - new
    }
    assert sorted(zip(digests.tolist(), signs.tolist())) == (
        sorted(expected) if decoded else []
    )
    assert decoded or len(expected) > 1


def test_peel_terminates_on_corrupted_table():
    table = build_bloom_table({5}, 4)
    table[:, 1:] = 0
    assert not bloom_table.peel(table)[0].any()


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph number {number}." for number in numbers)


def compute_digests(lines):
    return sorted(
        paragraph_digests(pa.array(sorted(lines), pa.string()))[1]
        .view(np.int64)
        .tolist()
    )


TEXT_PAIRS = [
    (make_paragraphs(range(30_000)), make_paragraphs(range(2, 30_001))),
    (make_paragraphs(range(500)), make_paragraphs(range(300, 900))),
    (
        make_paragraphs([1, 2, 2, 3]),
        make_paragraphs([3, 1, 2]).replace("\n", "\r\n\r\n"),
    ),
    (make_paragraphs([1]), None),
    (None, "\n"),
    *(
        (make_paragraphs(range(count)), make_paragraphs(range(count // 3, count + 2)))
        for count in range(40)
    ),
]


def test_compare_versions_returns_added_and_removed_paragraph_digests(spark):
    pairs_df = spark.createDataFrame(TEXT_PAIRS, "old string, new string")
    results = [
        row[0]
        for row in pairs_df.select(compare_versions(pairs_df, "old", "new")).collect()
    ]
    for pair, result in zip(TEXT_PAIRS, results, strict=True):
        old, new = (set((text or "").splitlines()) - {""} for text in pair)
        assert (result.removed, result.added) == (
            compute_digests(old - new),
            compute_digests(new - old),
        )
        assert result.likeness == (len(old & new) / len(old | new) if old | new else 1)
    assert results[0].cells == 24 and results[1].cells > 700


def test_stored_fingerprints_recover_similarity_for_small_differences(spark):
    pairs_df = spark.createDataFrame(TEXT_PAIRS[:5], "old string, new string")
    stored = pairs_df.select(
        fingerprint(pairs_df, "old").alias("old"),
        fingerprint(pairs_df, "new").alias("new"),
    ).collect()
    assert (
        stored[2].old == stored[2].new
        and len({len(sketch) for row in stored for sketch in row}) == 1
    )
    stored = spark.createDataFrame(
        [*stored, (None, stored[0].new), ("not a fingerprint", stored[0].new)],
        pairs_df.schema,
    )
    similarities = stored.select(
        compare_fingerprints(stored, "old", "new")["likeness"]
    ).collect()
    assert [row[0] for row in similarities] == [
        29_998 / 30_001,
        None,
        1,
        0,
        1,
        None,
        None,
    ]


def test_edge_case_fingerprints_match_iff_texts_match(odd_docs):
    rows = odd_docs.select(
        "text", fingerprint(odd_docs), compare_versions(odd_docs, "text", "text")
    ).collect()
    assert len(rows) == len(edge_case_rows()) and {row[2].likeness for row in rows} == {
        1
    }
    distinct = {(row.text or "", row[1]) for row in rows}
    assert (
        len(distinct)
        == len({text for text, _ in distinct})
        == len({sketch for _, sketch in distinct})
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        no_docs.select(
            fingerprint(no_docs), compare_versions(no_docs, "text", "text")
        ).collect()
        == []
    )
