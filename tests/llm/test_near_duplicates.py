import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lanecast.llm.components import label_components
from lanecast.llm.minmax_hash import MinMaxHasher, shingle_sets
from lanecast.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.corpus import documents, sort_rows, edge_case_rows, generate_text, words


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[start : start + 5]) for start in range(max(len(tokens) - 4, 1))}
        if tokens
        else set()
    )


def brute_force_near_duplicates(rows, threshold_percent):
    sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in sets}
    for left, right in combinations(sets, 2):
        if sets[left] and 100 * len(
            sets[left] & sets[right]
        ) >= threshold_percent * len(sets[left] | sets[right]):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(sets[doc_id]), min(group), doc_id == min(group))
        for doc_id, group in groups.items()
    )


def test_shingling_splits_and_lowercases_by_ascii_rules_only():
    texts = [
        "A b\tc\x0bD\r\ne f",
        "a b c d e f",
        "a b c d e\xa0f",
        "É",
        "é",
        "a b",
        "a  B",
        "b a",
        " \n",
        "a " * 9,
    ]
    sets = [hashes.tolist() for hashes in shingle_sets(pa.array(texts), 5)]
    assert list(map(len, sets)) == [len(shingles(text)) for text in texts]
    for i, j in combinations(range(len(texts)), 2):
        assert (sets[i] == sets[j]) == (shingles(texts[i]) == shingles(texts[j]))


def test_min_and_max_hashes_are_unbiased_jaccard_estimators():
    hasher = MinMaxHasher(bands=30)
    rng = np.random.default_rng(1)
    pools = [rng.integers(0, 2**64, 100, np.uint64) for _ in range(200)]
    matches = np.array(
        [hasher.signature(pool[:80]) == hasher.signature(pool[20:]) for pool in pools]
    )
    assert matches.mean(axis=(0, 1)) == pytest.approx([0.6, 0.6], abs=0.015)
    assert matches.mean(axis=(1, 2)).var() < 0.7 * matches[:, :, 0].mean(axis=1).var()


def test_labels_components_of_shuffled_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(100, 160), 60)
    edges = [*zip(chain, chain[1:]), *((50, leaf) for leaf in range(40, 60)), (7, 7)]
    labels = dict(
        label_components(
            spark.createDataFrame(edges, "node long, other long")
        ).collect()
    )
    assert labels == dict.fromkeys(range(101, 160), 100) | dict.fromkeys(
        range(41, 60), 40
    )


def test_components_are_stable_with_nondeterministic_edges(spark):
    def generate_random_chain(_):
        nodes = random.SystemRandom().sample(range(30), 30)
        yield pa.record_batch({"node": nodes[1:], "other": nodes[:-1]})

    edges = spark.range(1, numPartitions=1).mapInArrow(
        generate_random_chain, "node long, other long"
    )
    assert dict(label_components(edges).collect()) == dict.fromkeys(range(1, 30), 0)


@pytest.fixture(scope="module")
def families():
    """Return a large near-threshold cluster, chained edits, templated texts, exact duplicates and boundary cases."""
    rng, texts = random.Random(5), []

    def replace_random_words(base, n_edits):
        edit_positions = dict.fromkeys(rng.sample(range(len(base)), n_edits))
        return [
            f"new{rng.randrange(3)}" if i in edit_positions else word
            for i, word in enumerate(base)
        ]

    texts += [
        replace_random_words(words("hot", 90), rng.randint(0, 3)) for _ in range(150)
    ]
    texts += [replace_random_words(text, 1) for text in texts[:30]]
    for step in range(25):
        texts.append(
            replace_random_words(texts[-1] if step else words("chain", 100), 1)
        )
    texts += [words("template", 80) + words(i // 2, 15) + [str(i)] for i in range(40)]
    texts += [words("template", 80) + words(f"own{i}", 20) for i in range(40)]
    texts += [words("copy", 30)] * 20 + [["one"], ["ONE"], [], []]
    texts += [
        words("edge", 24),
        words("edge", 21),
        words("under", 24),
        words("under", 20),
    ]
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize("percent, block_shingles", [(80, 1 << 18), (85, 4096)])
def test_groups_match_brute_force_with_and_without_oversized_buckets(
    spark, families, percent, block_shingles
):
    result = near_duplicates(
        documents(spark, families), percent, block_shingles=block_shingles
    )
    assert sorted(result.collect()) == brute_force_near_duplicates(families, percent)


def test_edge_case_rows_form_singleton_groups(odd_docs):
    expected = (
        (row[0], len(shingles(row[1])), row[0], True) for row in edge_case_rows()
    )
    assert sort_rows(near_duplicates(odd_docs).collect()) == sort_rows(expected)


def test_deduplication_keeps_one_unmodified_row_per_group(spark, odd_docs):
    duplicates_df = documents(
        spark,
        [
            (20, generate_text("twice", 119, "de")),
            (21, generate_text("two texts", 90, "fr")),
        ],
    )
    docs = odd_docs.unionByName(duplicates_df, allowMissingColumns=True)
    deduplicated = drop_near_duplicates(docs).collect()
    assert sort_rows([row.doc_id] for row in deduplicated) == sort_rows(
        [doc_id] for doc_id in [None, *{r[0] for r in edge_case_rows()}]
    )
    assert set(deduplicated) <= set(odd_docs.collect())


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []
