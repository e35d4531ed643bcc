"""Roads near each other: who they are, whether slowdowns pass between them, and the jam areas that they form."""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from lanecast.functions.clock import epoch_minute
from lanecast.functions.geo import (
    neighbor_cell_offsets,
    chord_length,
    grid_cell,
    great_circle_distance,
    to_cartesian,
)
from lanecast.functions.numeric import EPSILON
from lanecast.operators.components import connected_components
from lanecast.operators.relational import with_columns_evaluated_once, join_lookup
from lanecast.operators.roads import road_locations
from lanecast.operators.series import mask_unobserved
from lanecast.sources.files import checkpoint_to_shared_folder
from lanecast.sources.schemas import INT, LONG, NUMBER, TEXT, struct_type

NEIGHBOUR_RADIUS_M = 1000.0

_ROADS_PER_SHARD = 500
_SERIES_PER_BLOCK = 200
_LEAD_LAG_SCHEMA = struct_type(
    road_id=TEXT, neighbour_id=TEXT, lag_minutes=INT, pairs=LONG, correlation=NUMBER
)


def _road_points(road_list: DataFrame, cell_edge_m: float) -> DataFrame:
    roads = road_locations(road_list).where(F.isnotnull("lng"))
    points = with_columns_evaluated_once(roads, point=to_cartesian("lng", "lat"))
    return points.select(
        "road_id", "point", grid_cell("point", cell_edge_m).alias("cell")
    )


def _explode_offsets(steps: list[int]) -> Column:
    return F.explode(F.expr(f"array({', '.join(f'{step}L' for step in steps)})"))


def neighbour_pairs(
    road_list: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    roads_per_shard: int = _ROADS_PER_SHARD,
) -> DataFrame:
    """Every ordered pair of active roads whose centres are at most `radius_m` apart.

    Roads are compared only with those in adjacent grid cells, and a crowded cell is split into shards.
    """
    roads = _road_points(road_list, radius_m)
    cells = roads.groupBy("cell").agg(
        F.ceil(F.count("*") / roads_per_shard).alias("shards")
    )
    residents = join_lookup(roads, cells, "cell", "inner").select(
        "cell",
        F.pmod(F.xxhash64("road_id"), "shards").alias("shard"),
        F.col("road_id").alias("neighbour_id"),
        F.col("point").alias("neighbour_point"),
    )
    visits = roads.withColumn(
        "step", _explode_offsets(neighbor_cell_offsets(1))
    ).withColumn("cell", F.col("cell") + F.col("step"))
    visits = join_lookup(visits, cells, "cell", "inner")
    visits = visits.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    )
    pairs = visits.join(residents, ["cell", "shard"]).select(
        "road_id",
        "neighbour_id",
        great_circle_distance("point", "neighbour_point").alias("distance_m"),
    )
    return pairs.where(
        (F.col("road_id") != F.col("neighbour_id")) & (F.col("distance_m") <= radius_m)
    )


def lead_lag_correlations(
    series: DataFrame,
    pairs: DataFrame,
    lags: Sequence[int] = (0, 1, 2, 3),
    min_matches: int = 96,
) -> DataFrame:
    """Correlate each road's observed residuals with those of its neighbours some bins later.

    Pairs are worked through in tiles of nearby roads, so a series is shuffled once per tile and not once per pair.

    Args:
        series: One series per road, with `residuals`.
        pairs: The roads to compare, as `road_id` and `neighbour_id`.
        lags: How many bins later the neighbour is read.
        min_matches: A lag with fewer bins that both roads observed is left out.
    """
    enough = with_columns_evaluated_once(
        series.where(F.size("observed") >= min_matches),
        values=mask_unobserved("residuals"),
    )
    first_bin = (epoch_minute("first_ts") / F.col("bin_minutes")).cast("int")
    roads = checkpoint_to_shared_folder(
        enough.select("road_id", "bin_minutes", first_bin.alias("first_bin"), "values")
    )
    tiles = _assign_tiles(
        checkpoint_to_shared_folder(pairs.select("road_id", "neighbour_id"))
    )
    needed = tiles.select(
        "tile", F.explode(F.array("road_id", "neighbour_id")).alias("road_id")
    ).distinct()
    # Size estimates take every array for short, so this side must not be left to be broadcast.
    members = needed.withColumnRenamed("tile", "needed_in").join(
        roads.hint("merge"), "road_id"
    )
    schema = to_arrow_schema(_LEAD_LAG_SCHEMA)

    def correlate(wanted: pa.Table, held: pa.Table) -> pa.Table:
        known = {
            row["road_id"]: row | {"values": np.array(row["values"], float)}
            for row in held.to_pylist()
        }
        rows = []
        for pair in wanted.select(["road_id", "neighbour_id"]).to_pylist():
            road, neighbour = map(known.get, pair.values())
            for lag in lags if road and neighbour else ():
                shift = road["first_bin"] + lag - neighbour["first_bin"]
                own = road["values"][max(-shift, 0) :]
                other = neighbour["values"][max(shift, 0) :]
                both = np.array([own[: len(other)], other[: len(own)]])
                both = both[:, ~np.isnan(both).any(axis=0)]
                if (count := both.shape[1]) >= min_matches:
                    both -= both.mean(axis=1, keepdims=True)
                    (own_variance, covariance), (_, other_variance) = (
                        both @ both.T / count
                    )
                    varies = min(own_variance, other_variance) >= EPSILON
                    score = (
                        covariance / math.sqrt(own_variance * other_variance)
                        if varies
                        else None
                    )
                    rows.append(
                        pair
                        | {
                            "lag_minutes": lag * road["bin_minutes"],
                            "pairs": count,
                            "correlation": score,
                        }
                    )
        return pa.Table.from_pylist(rows, schema)

    return (
        tiles.groupBy("tile")
        .cogroup(members.groupBy("needed_in"))
        .applyInArrow(correlate, _LEAD_LAG_SCHEMA)
    )


def _assign_tiles(pairs: DataFrame) -> DataFrame:
    """Add a `tile`, which stands for the blocks of both roads.

    Roads with the same first neighbour lie close together, and form a block, or several if there are many.
    """
    homes = pairs.groupBy("road_id").agg(
        F.min(F.least("road_id", "neighbour_id")).alias("home")
    )
    shards = homes.groupBy("home").agg(
        F.ceil(F.count("*") / _SERIES_PER_BLOCK).alias("shards")
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("road_id"), "shards"))
    blocks = checkpoint_to_shared_folder(
        join_lookup(homes, shards, "home").select("road_id", block.alias("block"))
    )
    placed = pairs.join(blocks, "road_id").join(
        blocks.toDF("neighbour_id", "other_block"), "neighbour_id", "left"
    )
    return placed.select(
        "road_id", "neighbour_id", F.xxhash64("block", "other_block").alias("tile")
    )


def _filter_within_radius(
    visits: DataFrame,
    sites: DataFrame,
    scope: list[str],
    radius_m: float,
    per_shard: int,
) -> DataFrame:
    """The visits whose `point` is within reach of a site in their `other` cell, some of them more than once."""
    key = [*scope, "other"]
    targets = sites.withColumnsRenamed({"cell": "other", "point": "target"})
    counts = (
        rows.groupBy(key).agg(F.ceil(F.count("*") / per_shard))
        for rows in (visits, targets)
    )
    shards = checkpoint_to_shared_folder(
        next(counts).join(next(counts), key).toDF(*key, "rows", "columns")
    )

    def dealt(rows: DataFrame, point: str, own: str, across: str) -> DataFrame:
        placed = rows.join(shards, key).withColumn(own, F.pmod(F.xxhash64(point), own))
        copied = placed.withColumn(
            across, F.explode(F.sequence(F.lit(0), F.col(across) - 1))
        )
        return copied.withColumn("tile", F.struct(*key, "rows", "columns"))

    reachable = dealt(targets, "target", "columns", "rows").select(
        F.col("tile").alias("target_tile"), "target"
    )
    near = [
        F.col("tile") == F.col("target_tile"),
        great_circle_distance("point", "target") <= radius_m,
    ]
    return (
        dealt(visits, "point", "rows", "columns")
        .join(reachable, near, "left_semi")
        .select(visits.columns)
    )


def cluster_congested_roads(
    jammed: DataFrame,
    road_list: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    roads_per_shard: int = _ROADS_PER_SHARD,
) -> DataFrame:
    """Group the roads that are jammed at the same `ts` into areas connected by steps of at most `radius_m`.

    Pairs of roads are never listed. Grid cells are so small that all roads in one are linked, so the graph has a
    node per cell, and a semi join tells whether any two roads link two cells (as in Gan and Tao, 2015). Between
    crowded cells that join is split into shards of both.
    """
    roads = checkpoint_to_shared_folder(
        _road_points(road_list, chord_length(radius_m) / math.sqrt(3))
    )
    members = checkpoint_to_shared_folder(
        join_lookup(jammed.select("ts", "road_id"), roads, "road_id")
    )

    sites = roads.select("cell", "point").distinct()
    onward = sites.withColumn(
        "step",
        _explode_offsets([step for step in neighbor_cell_offsets(2) if step > 0]),
    )
    onward = onward.select("point", (F.col("cell") + F.col("step")).alias("other"))
    ever_linked = _filter_within_radius(
        onward, sites, [], radius_m, roads_per_shard
    ).distinct()
    jammed_sites = (
        members.where(F.isnotnull("cell")).select("ts", "cell", "point").distinct()
    )
    visits = checkpoint_to_shared_folder(jammed_sites.join(ever_linked, "point"))
    links = _filter_within_radius(
        visits, jammed_sites, ["ts"], radius_m, roads_per_shard
    )
    areas = connected_components(
        links.select("ts", F.col("cell").alias("one"), "other"), "ts"
    )

    unplaced = F.when(F.isnull("cell"), F.col("road_id"))
    labelled = members.join(
        areas.withColumnRenamed("node", "cell"), ["ts", "cell"], "left"
    ).select(
        "ts",
        "road_id",
        F.struct(
            F.coalesce("component", "cell").alias("cell"), unplaced.alias("road")
        ).alias("area"),
    )
    labelled = checkpoint_to_shared_folder(labelled)
    totals = labelled.groupBy("ts", "area").agg(
        F.min("road_id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return join_lookup(labelled, totals, ["ts", "area"], "inner").drop("area")
