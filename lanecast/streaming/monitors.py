"""Monitoring tables for the current state of the road network, updated from the traffic topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.functions.clock import bin_start, format_date, format_time
from lanecast.functions.numeric import EPSILON, finite_or_null
from lanecast.functions.traffic import congestion_index
from lanecast.operators.events import readings
from lanecast.operators.history import with_congestion
from lanecast.operators.relational import max_row_per_key
from lanecast.operators.serving import quarter_hour_forecasts
from lanecast.settings import QUARTER_HOUR
from lanecast.sources import layouts
from lanecast.sources.files import cached
from lanecast.sources.inputs import read_road_list
from lanecast.sources.topics import Topic
from lanecast.streaming.revisions import RevisedTable
from lanecast.streaming.runner import (
    BatchReport,
    StreamRun,
    batch_summary_writer,
    run_streams,
)


def _weighted_mean_speed(speed_col: str) -> Column:
    """Return an aggregate expression for the mean of `speed_col`, weighted by the `readings` count."""
    return F.sum(F.col(speed_col) * F.col("readings")) / F.sum("readings")


def _latest_polls(polls: DataFrame, *extra_aggregates: Column) -> DataFrame:
    """Aggregate the readings at each road's latest collection time into one row."""
    aggregates = (
        F.sum("readings").alias("readings"),
        _weighted_mean_speed("speed").alias("speed"),
        *extra_aggregates,
    )
    return max_row_per_key(
        polls.groupBy("road_id", "collect_ts").agg(*aggregates),
        ["road_id"],
        ["collect_ts"],
    )


def road_states(path: str) -> RevisedTable:
    """Return the table maintained by `track_road_states`, which holds one current row per road."""

    def merge_revisions(revisions: DataFrame) -> DataFrame:
        latest = _latest_polls(
            revisions, F.max_by("free_flow_speed", "revision").alias("free_flow_speed")
        )
        return latest.withColumn(
            "congestion_index", congestion_index("speed", "free_flow_speed")
        )

    return RevisedTable(layouts.road_state_revisions(path), merge_revisions)


def track_road_states(
    spark: SparkSession, topic: Topic, road_list: str, output: str, run: StreamRun
) -> list[BatchReport]:
    """Maintain a table of each road's latest speed and congestion index, ignoring future-dated readings."""

    def summarise(batch: DataFrame) -> DataFrame:
        latest = _latest_polls(
            batch.withColumns({"speed": F.col("final_speed"), "readings": F.lit(1)})
        )
        return with_congestion(
            latest, read_road_list(batch.sparkSession, road_list)
        ).drop("congested")

    stream = readings(topic.stream(spark)).filter(
        F.col("collect_ts") <= F.col("arrived_at")
    )
    return run_streams(
        spark,
        run,
        states=batch_summary_writer(stream, summarise, road_states(output).revise),
    )


def _classify_speed() -> Column:
    live_speed = F.col("live_speed")
    lower = finite_or_null("lower_ci")
    upper = finite_or_null("upper_ci")
    return (
        F.when(lower.isNull() | upper.isNull(), "no_band")
        .when(live_speed < lower - EPSILON, "below")
        .when(live_speed > upper + EPSILON, "above")
        .otherwise("inside")
    )


def check_forecasts(
    spark: SparkSession, topic: Topic, served: str, output: str, run: StreamRun
) -> list[BatchReport]:
    """Maintain a table that checks live speeds against each quarter-hour forecast and its prediction interval.

    `served` is the table written by `serve_forecasts`. Each batch reads only the date partitions it needs. The table
    may be updated while the job runs: each quarter-hour is evaluated against the most recent forecast available when
    its latest reading was processed.
    """

    def upsert_checks(live_speeds: DataFrame, change_id: str) -> None:
        partitions = live_speeds.select(
            format_date("ts").alias("dt"), F.lit(QUARTER_HOUR.name).alias("granularity")
        )
        forecasts = quarter_hour_forecasts(
            layouts.latest_forecasts(served).read_beside(partitions)
        )
        matched = live_speeds.join(forecasts.drop("fallback_used"), ["road_id", "ts"])
        with cached(
            matched.withColumns(
                {"dt": format_date("ts"), "hour": format_time("ts").substr(12, 2)}
            )
        ) as updates:
            layouts.forecast_checks(output).upsert(updates, _merge_checks, change_id)

    return run_streams(
        spark,
        run,
        checks=batch_summary_writer(
            readings(topic.stream(spark)), _aggregate_quarter_hour_speeds, upsert_checks
        ),
    )


def _aggregate_quarter_hour_speeds(batch: DataFrame) -> DataFrame:
    grouped = batch.groupBy("road_id", bin_start("collect_ts", 15).alias("ts"))
    return grouped.agg(
        F.count("*").alias("readings"), F.avg("final_speed").alias("live_speed")
    )


def _merge_checks(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge each quarter-hour's stored and new readings, and evaluate them against its latest batch's forecast."""
    combined = stored.select(*fresh.columns).withColumn("is_fresh", F.lit(False))
    combined = combined.unionByName(fresh.withColumn("is_fresh", F.lit(True)))
    aggregates = F.sum("readings").alias("all_readings"), _weighted_mean_speed(
        "live_speed"
    ).alias("pooled_speed")
    merged = max_row_per_key(combined, ["road_id", "ts"], ["is_fresh"], *aggregates)
    merged = merged.withColumns(
        {"readings": F.col("all_readings"), "live_speed": F.col("pooled_speed")}
    )
    return merged.withColumns(
        {
            "error": F.col("pred_speed") - F.col("live_speed"),
            "verdict": _classify_speed(),
        }
    )
