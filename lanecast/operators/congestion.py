"""Congestion metrics by location, time and duration.

`minutes` is the output of `history.road_minutes`, enriched by `history.with_congestion`.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.arrays import sorted_quantile
from lanecast.functions.clock import (
    bin_start,
    epoch_minute,
    minutes_between,
    quarter_hour_of_day,
    seconds_between,
)
from lanecast.functions.numeric import share
from lanecast.functions.traffic import CONGESTED, FREE, SEVERE, valid_speed_or_null
from lanecast.operators.events import timed_events
from lanecast.operators.quantiles import summarise_with_quantiles
from lanecast.operators.relational import top_n_per_group
from lanecast.operators.timeline import assign_time_blocks, find_speed_runs
from lanecast.session import shuffle_partitions
from lanecast.sources.schemas import TRAFFIC_EVENT_SCHEMA


def compare_peak_to_off_peak(minutes: DataFrame) -> DataFrame:
    """Compute each road's speed, congestion and travel-time reliability for peak and off-peak hours.

    Rows per road are bounded by the time range regardless of traffic, so one shuffle and one sort cover all metrics.
    """
    keys = ["road_id", "is_peak"]
    # Repartition so the sort runs in its own small tasks instead of sharing memory with the join to the road list.
    partitioned = minutes.repartition(
        2 * shuffle_partitions(minutes.sparkSession), *keys
    )
    with_time_index = partitioned.withColumn(
        "time_index", F.col("free_flow_speed") / F.greatest("speed", F.lit(1.0))
    )
    time_index = F.col("time_index")
    aggregates = (
        F.count("*").alias("minutes"),
        F.avg("speed").alias("mean_speed"),
        share("congested").alias("congested_share"),
        F.avg(time_index).alias("mean_time_index"),
    )
    return summarise_with_quantiles(
        with_time_index,
        keys,
        aggregates,
        time_index,
        split_groups=False,
        p95_time_index=0.95,
    )


def typical_week(quarter_hours: DataFrame) -> DataFrame:
    """Compute each road's p10, median and p90 speed by weekday (Monday is 1) and quarter-hour slot."""
    slots = quarter_hours.groupBy(
        "road_id",
        (F.weekday("ts") + 1).alias("weekday"),
        quarter_hour_of_day("ts").alias("slot"),
    )
    weekly = slots.agg(
        F.count("*").alias("samples"),
        F.sort_array(F.collect_list("speed")).alias("one_per_week"),
    )
    levels = {"p10_speed": 0.1, "median_speed": 0.5, "p90_speed": 0.9}
    quantile_cols = {
        name: sorted_quantile("one_per_week", q) for name, q in levels.items()
    }
    return weekly.withColumns(quantile_cols).drop("one_per_week")


def hourly_rollup(minutes: DataFrame) -> DataFrame:
    """Aggregate hourly speed and congestion at district, city and network level."""
    measures = {
        "mean_speed": F.col("speed"),
        "mean_congestion_index": F.col("congestion_index"),
        "congested_share": F.col("congested").cast("double"),
    }
    # Pre-aggregate by road and hour so that up to 60x fewer rows are replicated across the three grouping sets.
    road_hours = minutes.groupBy(
        bin_start("ts", 60).alias("hour_ts"), "city", "district", "road_id"
    ).agg(
        *(F.sum(value).alias(f"{name}_sum") for name, value in measures.items()),
        *(F.count(value).alias(f"{name}_count") for name, value in measures.items()),
    )
    grouping_sets = [["hour_ts", "city", "district"], ["hour_ts", "city"], ["hour_ts"]]
    scope = (
        F.when(F.grouping("city") == 1, "network")
        .when(F.grouping("district") == 1, "city")
        .otherwise("district")
    )
    rollup = road_hours.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("mean_speed_count").alias("road_minutes"),
        F.count_distinct("road_id").alias("roads"),
        *(
            F.try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
            for name in measures
        ),
        scope.alias("scope"),
    )
    return rollup.select("scope", *rollup.columns[:-1])


def worst_roads(minutes: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top roads per city and day, ranked by mean peak-hour congestion index."""
    peak = minutes.filter(
        F.col("is_peak") & F.isnotnull("city") & F.isnotnull("congestion_index")
    )
    daily = peak.groupBy(
        "city", F.col("ts").cast("date").alias("cal_date"), "road_id"
    ).agg(
        F.count("*").alias("peak_minutes"),
        F.avg("congestion_index").alias("mean_index"),
        F.avg("speed").alias("mean_speed"),
    )
    ranked = top_n_per_group(
        daily, ["city", "cal_date"], [F.round("mean_index", 9).desc(), "road_id"], top_n
    )
    return ranked.select(
        "city",
        "cal_date",
        "place",
        "road_id",
        "peak_minutes",
        "mean_index",
        "mean_speed",
    )


def find_congestion_episodes(
    minutes: DataFrame, max_gap_minutes: int = 15
) -> DataFrame:
    """Sessionize congested minutes into episodes, ending each at an uncongested minute or a gap over the maximum."""

    def is_same_episode(previous: Column, current: Column) -> Column:
        return (
            previous["state"]
            & current["state"]
            & (minutes_between(previous["ts"], current["ts"]) <= max_gap_minutes)
        )

    valid_minutes = minutes.filter(F.isnotnull("congested"))
    return find_speed_runs(
        valid_minutes, F.col("congested"), is_same_episode, keep=F.col("first_state")
    ).select(
        "road_id",
        "first_ts",
        "last_ts",
        (minutes_between("first_ts", "last_ts") + 1).alias("duration_minutes"),
        "observations",
        "min_speed",
        (F.col("speed_sum") / F.col("observations")).alias("mean_speed"),
    )


def find_bottlenecks(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top road sections per city, ranked by number of distinct congested minutes."""
    section_keys = ["city", "road_id", "section_desc"]
    events = timed_events(
        messages,
        TRAFFIC_EVENT_SCHEMA,
        [*section_keys, "section_status", "congestion_distance", "speed"],
    )
    congested_events = events.filter(
        F.col("section_status").isin(CONGESTED, SEVERE)
    ).dropna(subset=section_keys)
    by_minute = congested_events.groupBy(*section_keys, epoch_minute("collect_ts")).agg(
        F.max("section_status").alias("status"),
        F.max("congestion_distance").alias("max_distance"),
        F.min(valid_speed_or_null("speed")).alias("min_speed"),
    )
    sections = by_minute.groupBy(*section_keys).agg(
        F.count("*").alias("congested_minutes"),
        F.count_if(F.col("status") == SEVERE).alias("severe_minutes"),
        F.max("max_distance").alias("max_distance"),
        F.min("min_speed").alias("min_speed"),
    )
    sort_keys = [
        F.desc("congested_minutes"),
        F.desc("severe_minutes"),
        "road_id",
        "section_desc",
    ]
    return top_n_per_group(sections, ["city"], sort_keys, top_n).select(
        "city", "place", *sections.columns[1:]
    )


def status_transition_probabilities(
    messages: DataFrame, max_gap_seconds: int = 120
) -> DataFrame:
    """Compute transition counts and probabilities for each road's overall status between consecutive polls."""
    events = timed_events(messages, TRAFFIC_EVENT_SCHEMA, ["road_id", "overall_status"])
    valid_events = events.filter(
        F.isnotnull("road_id") & F.col("overall_status").between(FREE, SEVERE)
    )
    polls = valid_events.groupBy("road_id", "collect_ts").agg(
        F.max("overall_status").alias("to_status")
    )
    window = Window.partitionBy("road_id", "block_start").orderBy("collect_ts")
    transitions = assign_time_blocks(
        polls, "collect_ts", math.ceil(max_gap_seconds / 60)
    ).withColumns(
        {
            "from_status": F.lag("to_status").over(window),
            "gap": seconds_between(F.lag("collect_ts").over(window), "collect_ts"),
        }
    )
    transition_counts = (
        transitions.filter(~F.col("is_copy") & (F.col("gap") <= max_gap_seconds))
        .groupBy("road_id", "from_status", "to_status")
        .agg(F.count("*").alias("transitions"))
    )
    from_status_total = F.sum("transitions").over(
        Window.partitionBy("road_id", "from_status")
    )
    return transition_counts.withColumn(
        "probability", F.col("transitions") / from_status_total
    )
