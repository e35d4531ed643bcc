"""Compare distributed operators with brute-force results on edge cases not covered by the sample tables."""

import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.functions.geo import EARTH_RADIUS_M
from lanecast.operators.components import connected_components
from lanecast.operators.neighbours import cluster_congested_roads, neighbour_pairs
from lanecast.operators.quantiles import summarise_with_quantiles
from lanecast.operators.regression import least_squares_by_group
from lanecast.sources.inputs import ROAD_LIST_SCHEMA
from lanecast.streaming.thinning import select_candidates
from tests.builders import T0, at, create_dataframe, collect_sorted_rows


def test_exact_quantiles_match_numpy_on_edge_cases(spark):
    rng = np.random.default_rng(5)
    groups = {
        "one": [7.0],
        "tied": [1.0] * 50 + [2.0] * 50,
        "crowded": 1 + rng.random(500) * 1e-7,
        "wide": rng.normal(size=501) * 10.0 ** rng.integers(-9, 200, 501),
        None: [-0.0, 0.0, -3.0, 3.0],
    }
    rows = [
        (key, float(value)) for key, values in groups.items() for value in values
    ] + [("one", None), ("none", None)]
    levels = {"lowest": 0, "low": 0.1, "median": 0.5, "highest": 1}
    df = create_dataframe(spark, "key string, x double", rows)
    summary = summarise_with_quantiles(
        df, ["key"], [F.count("x").alias("n")], F.col("x"), **levels
    )
    actual = {key: stats for key, *stats in summary.collect()}
    assert actual.pop("none") == [0, None, None, None, None]
    assert actual == {
        key: pytest.approx(
            [len(values), *np.quantile(values, list(levels.values()))], rel=1e-12
        )
        for key, values in groups.items()
    }


def test_regression_drops_constant_features_and_returns_null_for_collinear_features(
    spark,
):
    points = [(0.1, 0), (0.7, 1), (2.3, 0), (3.1, 1)]
    rows = [("exact", a, b, 1 + 2 * a - 3 * b) for a, b in points] + [
        ("constant", a, 1, 5 - a) for a, _ in points
    ]
    rows += [("dependent", a, 1 - 3 * a, b) for a, b in points] + [("single", 1, 1, 4)]
    df = create_dataframe(spark, "key string, a double, b double, y double", rows)
    fits = least_squares_by_group(
        df, ["key"], F.col("y"), by_a=F.col("a"), by_b=F.col("b")
    )
    assert {key: stats for key, *stats in fits.collect()} == {
        "exact": pytest.approx([4, 1, 2, -3, 0], abs=1e-7),
        "constant": pytest.approx([4, 5, -1, None, 0], abs=1e-7),
        "dependent": [4, None, None, None, None],
        "single": [1, 4, None, None, 0],
    }


def test_thinning_candidates_have_one_row_per_timestamp_for_hot_key(spark):
    polls = (
        spark.range(30_000)
        .selectExpr("'hot' AS site", "id DIV 300 AS second", "id AS arrival")
        .repartition(6)
    )
    assert collect_sorted_rows(
        select_candidates(polls, "site", "second", ["arrival"])
    ) == [("hot", n, 300 * n) for n in range(100)]


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = [("chain", n, n + 1) for n in range(600) if n != 399]
    star = [("star", 999, n) for n in range(200)] + [("star", 5, 5), ("star", 5, 999)]
    labels = connected_components(
        create_dataframe(spark, "graph string, one bigint, other bigint", chain + star),
        "graph",
    )
    component_stats = (
        labels.groupBy("graph", "component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(component_stats) == [
        ("chain", 0, 399, 400),
        ("chain", 400, 600, 201),
        ("star", 0, 999, 201),
    ]


@pytest.fixture(scope="module")
def places() -> dict[str, tuple[float, float]]:
    """Return (lng, lat) by road ID for roads across the antimeridian, near the pole and at identical coordinates."""
    rng = random.Random(2)
    coordinates = [
        ((rng.uniform(179.97, 180.03) + 180) % 360 - 180, rng.uniform(-0.03, 0.03))
        for _ in range(60)
    ]
    coordinates += [
        (rng.uniform(-180, 180), rng.uniform(89.97, 90)) for _ in range(40)
    ] + [(10.0, 50.0)] * 30
    return {f"r{i:03}": point for i, point in enumerate(coordinates)}


@pytest.fixture(scope="module")
def road_list(spark, places):
    rows = [
        {
            "line_no": line_no,
            "road_id": road,
            "center_lng": str(lng),
            "center_lat": str(lat),
        }
        for line_no, (road, (lng, lat)) in enumerate(places.items())
    ]
    return create_dataframe(spark, ROAD_LIST_SCHEMA, rows)


@pytest.fixture(scope="module")
def close_pairs(places) -> dict[tuple[str, str], float]:
    def haversine(road_a: str, road_b: str) -> float:
        (lng1, lat1), (lng2, lat2) = np.radians([places[road_a], places[road_b]])
        half_chord_sq = (
            np.sin((lat2 - lat1) / 2) ** 2
            + np.cos(lat1) * np.cos(lat2) * np.sin((lng2 - lng1) / 2) ** 2
        )
        return 2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(half_chord_sq))

    return {
        pair: distance
        for pair in permutations(places, 2)
        if (distance := haversine(*pair)) <= 1000
    }


def test_neighbour_pairs_match_brute_force(road_list, close_pairs):
    actual = collect_sorted_rows(neighbour_pairs(road_list, roads_per_shard=7))
    assert len(actual) == len(close_pairs)
    assert {
        (road_a, road_b): distance for road_a, road_b, distance in actual
    } == pytest.approx(close_pairs, abs=1e-6)


def test_congestion_clusters_match_brute_force(spark, places, road_list, close_pairs):
    rng = random.Random(4)
    congested_by_ts = {
        ts: {*rng.sample(sorted(places), size), "unlisted"}
        for ts, size in ((T0, 60), (at(900), 120))
    }
    expected = []
    for ts, roads in congested_by_ts.items():
        clusters = {road: {road} for road in roads}
        for road_a, road_b in close_pairs:
            if {road_a, road_b} <= roads:
                merged = clusters[road_a] | clusters[road_b]
                clusters |= dict.fromkeys(merged, merged)
        expected += [
            (ts, road, min(cluster), len(cluster)) for road, cluster in clusters.items()
        ]
    congested_df = create_dataframe(
        spark, "ts timestamp_ntz, road_id string", [row[:2] for row in expected]
    )
    assert collect_sorted_rows(
        cluster_congested_roads(congested_df, road_list, roads_per_shard=3)
    ) == sorted(expected)
