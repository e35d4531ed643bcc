"""Approximate aggregations using fixed-size sketches that can be merged in any order."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.traffic import CONGESTED, SEVERE
from lanecast.operators.events import parse_events
from lanecast.operators.minutes import has_minute_key
from lanecast.sources.schemas import TRAFFIC_EVENT_SCHEMA

# A KLL sketch of this size retains about 1,200 values and has a rank error well under 1%.
_KLL_SIZE = 400

# A theta sketch of 2^14 hashes is exact up to that cardinality, with a relative standard error of 0.8% above it.
_THETA_LOG_SIZE = 14

# Partial sketches are first merged in this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 512


def daily_speed_sketches(minute_speeds: DataFrame) -> DataFrame:
    """Build a KLL quantile sketch of per-minute speeds for each road and day."""
    by_road_day = minute_speeds.groupBy(
        "road_id", F.col("ts").cast("date").alias("day")
    )
    sketches = by_road_day.agg(
        F.count("*").alias("minutes"),
        F.kll_sketch_agg_double("speed", _KLL_SIZE).alias("sketch"),
    )
    return sketches.withColumn("dt", F.col("day").cast("string")).drop("day")


def speed_quantiles(sketches: DataFrame) -> DataFrame:
    """Merge any set of daily sketches to estimate each road's p10, p50 and p90 speed."""
    merged = sketches.groupBy("road_id").agg(
        F.sum("minutes").alias("minutes"),
        F.kll_merge_agg_double("sketch", _KLL_SIZE).alias("sketch"),
    )
    quantiles = {"p10_speed": 0.1, "p50_speed": 0.5, "p90_speed": 0.9}
    estimates = {
        name: F.kll_sketch_get_quantile_double("sketch", F.lit(q))
        for name, q in quantiles.items()
    }
    return merged.withColumns(estimates).drop("sketch")


def count_reporting_roads(history: DataFrame) -> DataFrame:
    """Estimate distinct counts of roads and road-minutes per city and day, per city, and overall.

    The history is scanned once; higher rollup levels merge the city-day sketches. A theta sketch depends only on
    the set of values, so duplicate rows and merge order do not affect the estimates.
    """
    key_hashes = {
        "roads": F.xxhash64("road_id"),
        "road_minutes": F.xxhash64("road_id", "minute_bucket"),
    }
    city_days = history.filter(has_minute_key()).groupBy("city", "dt")
    city_days = city_days.agg(
        F.count("*").alias("row_count"),
        *(
            F.theta_sketch_agg(key_hash, _THETA_LOG_SIZE).alias(name)
            for name, key_hash in key_hashes.items()
        ),
    )
    scope = (
        F.when(F.grouping("city") == 1, "network")
        .when(F.grouping("dt") == 1, "city")
        .otherwise("city_day")
    )
    rolled_up = city_days.rollup("city", "dt").agg(
        scope.alias("scope"),
        F.sum("row_count").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, _THETA_LOG_SIZE)).alias(
                name
            )
            for name in key_hashes
        ),
    )
    return rolled_up.filter(F.col("row_count") > 0).select(
        "scope", "city", "dt", "row_count", *key_hashes
    )


def frequent_sections(messages: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the road sections that appear most often in congestion reports (heavy hitters).

    Every section above `min_share` is returned, and none below half of it. The frequent-items sketch has a count
    error of at most 3.5 / (items tracked) of the total; it is sized to keep that well within both margins.
    """
    section_key = ["road_id", "section_desc"]
    events = parse_events(
        messages, TRAFFIC_EVENT_SCHEMA, [*section_key, "section_status"]
    )
    reports = events.filter(F.col("section_status").isin(CONGESTED, SEVERE)).dropna(
        subset=section_key
    )
    k = F.lit(math.ceil(2 / min_share))
    max_items_tracked = F.lit(math.ceil(32 / min_share))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.to_json(F.array(*section_key)), max_items_tracked
    )
    partial_sketches = reports.withColumn(
        "part", F.spark_partition_id() % _MERGE_GROUPS
    ).groupBy("part")
    partial_sketches = partial_sketches.agg(
        F.count("*").alias("reports"), sketch.alias("sketch")
    )
    top_k = F.call_function(
        "approx_top_k_estimate",
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked),
        k,
    )
    # Group by a constant: Spark cannot combine zero sketches, which a global aggregate would try on empty partitions.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("reports").alias("total_reports"), top_k.alias("top")
    )
    section_counts = merged.select("total_reports", F.inline("top"))
    key_values = F.from_json("item", "array<string>")
    return section_counts.filter(
        F.col("count") > 0.75 * min_share * F.col("total_reports")
    ).select(
        *(key_values[index].alias(name) for index, name in enumerate(section_key)),
        F.col("count").alias("reports"),
        "total_reports",
    )
