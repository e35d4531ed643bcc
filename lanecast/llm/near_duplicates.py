"""Groups of near-duplicate documents: banded min-max hashing proposes links, and full shingle sets confirm them.

No bucket is expanded into its pairs, and none is capped:

1. Documents with equal shingle sets become one *node*.
2. Every node of a bucket is compared with just its *leader*, the member that collides most with others. That
   settles a group of near copies of any size in linear time, since members linked to the leader are connected.
3. All buckets of a leader make one *circle*. Only its members that are still *loose* are compared with the others,
   in tiles of bounded size that return a spanning forest. In a crowded circle, members whose own shingles rule out
   any link are excused first. What remains costs loose members times all members, spread over tasks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from lanecast.llm import ragged
from lanecast.llm.components import label_components
from lanecast.llm.minmax_hash import MinMaxHasher, required_bands, shingle_sets
from lanecast.llm.scratch import Materializer, scratch_tables
from lanecast.llm.texts import apply_arrow_udf, unused_column_name, sanitize_text
from lanecast.sources.files import checkpoint_to_shared_folder

# Small sets count as this many shingles, which also bounds the number of sets in a block.
_LEAST_LOAD = 512
_SHINGLES_PER_PRODUCT = 4096


def near_duplicates(
    docs: DataFrame,
    min_percent: int = 80,
    words_per_shingle: int = 5,
    miss_rate: float = 1e-6,
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of `min_percent` or more, and group them.

    Returns:
        Per input row `doc_id`, `n_shingles`, `component_id` (the smallest id reachable, its own included) and `kept`
        (whether that is its own). A text without words, null too, is linked with nothing. So is a row without an id,
        which is kept with a null component. Rows that share an id are linked through any of their texts.

    Args:
        miss_rate: The chance that two sets right at the threshold share no bucket. It sets the number of bands.
        block_shingles: A tile compares two blocks of about this size. The result does not depend on it.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("The similarity is a percentage above 0")
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        signed = store(
            _compute_signatures(
                docs, words_per_shingle, required_bands(min_percent / 100, miss_rate)
            )
        )
        by_set = signed.filter(F.isnotnull("digest")).groupBy("digest")
        signature = (F.first(name).alias(name) for name in ("n_shingles", "buckets"))
        nodes = store(by_set.agg(F.min("doc_id").alias("node"), *signature))
        members = _get_bucket_members(nodes, store)
        sets = store(_recompute_shingles(docs, members, words_per_shingle))

        most_colliding = F.min_by("node", F.struct(-F.col("collisions"), "node"))
        leaders = members.groupBy("bucket").agg(most_colliding.alias("leader"))
        followers = members.join(store(leaders), "bucket").filter(
            F.col("node") != F.col("leader")
        )
        followers = store(followers.select("leader", "node", "n_shingles").distinct())
        links = store(_verify_leader_matches(followers, sets, min_percent))
        tested = followers.join(
            links.withColumn("linked", F.lit(True)), ["node", "leader"], "left"
        )
        tested = store(tested.withColumn("loose", F.isnull("linked")))
        components = label_components(
            _find_remaining_edges(
                tested, sets, min_percent, block_shingles, store
            ).union(links)
        )

        labels = nodes.join(components, "node", "left").select(
            "digest", F.coalesce("component", "node").alias("label")
        )
        component = F.coalesce("label", "doc_id")
        kept = component.eqNullSafe(F.col("doc_id"))
        rows = signed.join(labels, "digest", "left")
        return checkpoint_to_shared_folder(
            rows.select(
                "doc_id",
                "n_shingles",
                component.alias("component_id"),
                kept.alias("kept"),
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """The documents that `near_duplicates` keeps. Of rows with one id, or repeated rows without, only one stays."""
    dropped = (
        near_duplicates(docs, **options)
        .filter(~F.col("kept"))
        .select("doc_id")
        .hint("merge")
    )
    text_hash = F.xxhash64("text")
    place = unused_column_name(docs)
    same_document = Window.partitionBy(
        "doc_id", F.when(F.isnull("doc_id"), text_hash)
    ).orderBy(text_hash)
    rows = docs.join(dropped, docs["doc_id"] == dropped["doc_id"], "left_anti")
    return (
        rows.withColumn(place, F.row_number().over(same_document))
        .filter(F.col(place) == 1)
        .drop(place)
    )


def _meets_similarity_threshold(shared, size, other_size, min_percent: int):
    """The link rule in whole numbers, for columns or arrays."""
    return (100 + min_percent) * shared >= min_percent * (size + other_size)


def _compute_signatures(
    docs: DataFrame, words_per_shingle: int, bands: int
) -> DataFrame:
    """Each row's set size, buckets and set `digest`, which is null if the row cannot be linked."""
    hasher = MinMaxHasher(bands)

    def sign(texts: pa.Array) -> dict:
        sets = shingle_sets(texts, words_per_shingle)
        return {
            "n_shingles": [len(each) for each in sets],
            "digest": pa.array(
                [xxh3_128_digest(each) if len(each) else None for each in sets],
                pa.binary(),
            ),
            "buckets": ragged.list_array(
                hasher.buckets(sets).ravel().view(np.int64),
                np.arange(len(sets) + 1) * bands,
            ),
        }

    signature = apply_arrow_udf(
        docs,
        sign,
        "n_shingles long, digest binary, buckets array<long>",
        sanitize_text(docs),
    )
    rows = docs.select(
        docs["doc_id"].cast("long"), signature.alias("signature")
    ).select("doc_id", "signature.*")
    return rows.withColumn("digest", F.when(F.isnotnull("doc_id"), F.col("digest")))


def _get_bucket_members(nodes: DataFrame, store: Materializer) -> DataFrame:
    """The nodes of every bucket that has several. Of buckets with the very same nodes, one stands for all."""
    entries = nodes.withColumn("bucket", F.explode("buckets"))
    rosters = entries.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("digest")).alias("roster")
    )
    distinct = rosters.filter(F.col("size") > 1).groupBy("roster", "size")
    buckets = store(
        distinct.agg(
            F.min("bucket").alias("bucket"),
            F.sum(F.col("size") - 1).alias("collisions"),
        )
    )
    # A node has one row per band at most.
    collisions = (
        F.sum("collisions").over(Window.partitionBy("node")).alias("collisions")
    )
    return store(
        entries.join(buckets.hint("merge"), "bucket").select(
            "bucket", "node", "n_shingles", collisions
        )
    )


def _recompute_shingles(
    docs: DataFrame, members: DataFrame, words_per_shingle: int
) -> DataFrame:
    """The `shingles` of these nodes, made again from their texts, which are smaller to move."""

    def list_shingles(texts: pa.Array) -> list[np.ndarray]:
        return [each.view(np.int64) for each in shingle_sets(texts, words_per_shingle)]

    texts = docs.select(docs["doc_id"].cast("long").alias("node"), docs["text"])
    # Nodes and buckets grow with the corpus, so they are not broadcast even while they are few.
    texts = texts.join(
        members.select("node").distinct().hint("merge"), "node", "left_semi"
    ).distinct()
    return texts.select(
        "node",
        apply_arrow_udf(
            texts, list_shingles, "array<long>", sanitize_text(texts)
        ).alias("shingles"),
    )


def _verify_leader_matches(
    followers: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """The nodes that are similar to their leader, judged on the full sets."""
    both = followers.join(sets, "node").join(
        sets.toDF("leader", "leader_shingles"), "leader"
    )
    sizes = map(
        F.size,
        (
            F.array_intersect("shingles", "leader_shingles"),
            "shingles",
            "leader_shingles",
        ),
    )
    return both.filter(
        _meets_similarity_threshold(*(size.cast("long") for size in sizes), min_percent)
    ).select("node", "leader")


def _find_unresolved_groups(tested: DataFrame, block_shingles: int) -> DataFrame:
    """Circles where a loose member has someone left to meet, with the blocks that their two kinds of members fill."""
    load = F.greatest("n_shingles", F.lit(_LEAST_LOAD)) / block_shingles
    circles = tested.groupBy("leader").agg(
        F.ceil(
            F.sum(F.when(F.col("loose"), F.least(load, F.lit(1))).otherwise(0))
        ).alias("loose_blocks"),
        F.ceil(
            F.sum(F.when(F.col("loose"), 0).otherwise(F.least(load, F.lit(1))))
        ).alias("linked_blocks"),
        F.min("n_shingles").alias("smallest_set"),
        F.count("*").alias("size"),
    )
    return circles.filter((F.col("loose_blocks") > 0) & (F.col("size") > 1))


def _find_unlinkable_members(
    members: DataFrame, sets: DataFrame, min_percent: int
) -> DataFrame:
    """The loose members that cannot be linked in their circle, because too many of their shingles are theirs alone.

    Pages that fill one template with their own words are such a crowd.
    """
    shingles = sets.join(members, "node", "left_semi").select(
        "node", F.explode("shingles").alias("shingle")
    )
    holders = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("node").alias("node")
    )
    own = (
        holders.filter(F.col("holders") == 1)
        .groupBy("node")
        .agg(F.count("*").alias("own"))
    )
    totals = sets.groupBy("node").agg(F.sum(F.size("shingles")).alias("total"))
    common = own.join(totals, "node").select(
        "node", (F.col("total") - F.col("own")).alias("common")
    )
    possible = _meets_similarity_threshold(
        F.col("common"),
        F.col("n_shingles"),
        F.greatest("common", "smallest_set"),
        min_percent,
    )
    return (
        members.filter("loose")
        .join(common, "node")
        .filter(~possible & (F.col("common") < F.col("n_shingles")))
    )


def _find_remaining_edges(
    tested: DataFrame,
    sets: DataFrame,
    min_percent: int,
    block_shingles: int,
    store: Materializer,
) -> DataFrame:
    """Links that connect everything a loose member is similar to in its circle."""
    circles = store(_find_unresolved_groups(tested, block_shingles))
    crowded = circles.filter(F.col("loose_blocks") > 1)
    if crowded.count():
        hopeless = _find_unlinkable_members(
            store(tested.join(crowded, "leader")), sets, min_percent
        )
        tested = store(tested.join(hopeless, ["leader", "node"], "left_anti"))
        circles = store(_find_unresolved_groups(tested, block_shingles))

    # Loose blocks are numbered first. Each meets every other block, or itself if it is the only one.
    loose = F.col("loose")
    spread = F.xxhash64("node")
    loose_blocks = F.col("loose_blocks")
    blocks = loose_blocks + F.col("linked_blocks")
    block = F.when(loose, F.pmod(spread, loose_blocks)).otherwise(
        loose_blocks + F.pmod(spread, "linked_blocks")
    )
    partners = F.sequence(F.lit(0), F.when(loose, blocks).otherwise(loose_blocks) - 1)
    placed = (
        tested.join(circles, "leader").withColumn("block", block).join(sets, "node")
    )
    dealt = placed.withColumn("partner", F.explode(partners)).filter(
        (F.col("partner") != block) | (blocks == 1)
    )
    tiles = dealt.groupBy(
        "leader", F.least("block", "partner"), F.greatest("block", "partner")
    )
    tiles = tiles.agg(
        F.sort_array(F.collect_list(F.struct("node", "shingles"))).alias("tile")
    )

    def link_tiles(batch: pa.Array) -> list[list[tuple]]:
        return [
            _find_spanning_edges(*tile.values.flatten(), min_percent) for tile in batch
        ]

    return tiles.select(
        F.inline(
            apply_arrow_udf(
                tiles, link_tiles, "array<struct<node:long,other:long>>", "tile"
            )
        )
    )


def _find_spanning_edges(
    nodes: pa.Array, sets: pa.Array, min_percent: int
) -> list[tuple]:
    """Tie each node of a tile to the first one that similar sets connect it with."""
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    similar = _meets_similarity_threshold(
        _count_shared_shingles(sets.flatten().to_numpy(), sizes),
        sizes[:, None],
        sizes,
        min_percent,
    )
    nodes, unreached, links = nodes.to_pylist(), similar.any(axis=0), []
    while unreached.any():
        root = unreached.argmax()
        unreached[root], frontier = False, [root]
        while len(
            frontier := np.flatnonzero(similar[frontier].any(axis=0) & unreached)
        ):
            unreached[frontier] = False
            links += [(nodes[each], nodes[root]) for each in frontier]
    return links


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many shingles any two sets share, as products of their incidence matrix, some columns at a time."""
    order = np.argsort(shingles)
    leads = ragged.run_starts(shingles[order])
    shared = ~(leads & np.append(leads[1:], True))
    rows = np.repeat(np.arange(len(sizes)), sizes)[order[shared]]
    columns = np.cumsum(leads[shared]) - 1
    overlaps = np.zeros((len(sizes), len(sizes)))
    width = columns.max(initial=-1) + 1
    for first in range(0, width, _SHINGLES_PER_PRODUCT):
        start, end = np.searchsorted(columns, [first, first + _SHINGLES_PER_PRODUCT])
        incidence = np.zeros(
            (len(sizes), min(width - first, _SHINGLES_PER_PRODUCT)), np.float32
        )
        incidence[rows[start:end], columns[start:end] - first] = 1
        overlaps += incidence @ incidence.T
    return overlaps
