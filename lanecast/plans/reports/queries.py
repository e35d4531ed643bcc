"""Congestion reports, spatial analyses, sketches, and the feeds for maps and charts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs.forecast import to_forecast_log, serve_forecasts
from lanecast.jobs.minute_table import sketch_speeds
from lanecast.operators import congestion, neighbours, serving, sketches
from lanecast.operators.baseline import with_residuals
from lanecast.operators.diagnostics import detect_slowdowns
from lanecast.operators.history import quarter_speeds, with_congestion
from lanecast.operators.series import fill_gaps
from lanecast.plans import inputs
from lanecast.plans.inputs import QUARTER_HOUR_SETTINGS, RUN_TIME
from lanecast.sources import layouts
from lanecast.sources.files import new_workspace


def latest_forecast_upsert(spark: SparkSession, tables: str) -> DataFrame:
    """Upsert the forecast log into a serving table and return the latest forecast per road and bin."""
    output_path = new_workspace(spark, "latest-forecasts")
    serve_forecasts(spark, inputs.path(spark, tables, "issued_forecasts"), output_path)
    return to_forecast_log(layouts.latest_forecasts(output_path).read(spark))


def road_map_snapshot(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a map snapshot with each active road's location, current speed and next forecast."""
    road_list = inputs.road_list(spark, tables)
    history = inputs.history(spark, tables)
    return serving.map_snapshot(
        road_list, history, inputs.issued_forecasts(spark, tables), run_time
    )


def trend_chart_feed(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Build a trend chart feed with each road's last day of speeds, its forecasts and their prediction intervals."""
    return serving.trend_feed(
        inputs.history(spark, tables), inputs.issued_forecasts(spark, tables), run_time
    )


def peak_speed_report(spark: SparkSession, tables: str) -> DataFrame:
    """Report each road's peak and off-peak speed, congestion and travel-time reliability."""
    return congestion.compare_peak_to_off_peak(
        inputs.minutes_with_congestion(spark, tables)
    )


def weekly_speed_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each road's median speed and speed range by weekday and quarter-hour."""
    return congestion.typical_week(quarter_speeds(inputs.minutes(spark, tables)))


def congestion_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Roll up hourly speed and congestion to district, city and network level."""
    return congestion.hourly_rollup(inputs.minutes_with_congestion(spark, tables))


def most_congested_roads(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most congested roads during peak hours per city and day."""
    return congestion.worst_roads(inputs.minutes_with_congestion(spark, tables))


def congestion_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Sessionise each road's history into congestion episodes with start, end and severity."""
    return congestion.find_congestion_episodes(
        inputs.minutes_with_congestion(spark, tables)
    )


def bottleneck_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Return the ten most frequently congested road sections per city."""
    return congestion.find_bottlenecks(inputs.traffic_topic(tables).retained(spark))


def status_transitions(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each road's congestion status transition probabilities between consecutive polls."""
    return congestion.status_transition_probabilities(
        inputs.traffic_topic(tables).retained(spark)
    )


def _quarter_residuals(
    spark: SparkSession, tables: str, run_time: datetime
) -> DataFrame:
    filled_series = fill_gaps(
        inputs.series(spark, tables, run_time, QUARTER_HOUR_SETTINGS)
    )
    return with_residuals(filled_series, QUARTER_HOUR_SETTINGS)


def speed_anomalies(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Detect likely incidents: quarter-hours in which a road's speed was far below its baseline."""
    return detect_slowdowns(_quarter_residuals(spark, tables, run_time)).drop(
        "run_time", "granularity"
    )


def road_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find pairs of active roads whose centres are within one kilometre of each other."""
    return neighbours.neighbour_pairs(inputs.road_list(spark, tables))


def neighbour_lead_lag(
    spark: SparkSession, tables: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute lead-lag correlations between the speed residuals of neighbouring roads."""
    return neighbours.lead_lag_correlations(
        _quarter_residuals(spark, tables, run_time), road_neighbours(spark, tables)
    )


def congestion_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Group neighbouring roads that are congested in the same quarter-hour into connected components."""
    road_list = inputs.road_list(spark, tables)
    quarter_hour_speeds = with_congestion(
        quarter_speeds(inputs.minutes(spark, tables)), road_list
    )
    return neighbours.cluster_congested_roads(
        quarter_hour_speeds.filter("congested"), road_list
    )


def approx_speed_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each road's low, median and free-flow speed over the full history from stored daily sketches."""
    output_path = new_workspace(spark, "speed-sketches")
    sketch_speeds(spark, inputs.path(spark, tables, "speed_history"), output_path)
    return sketches.speed_quantiles(layouts.speed_sketches(output_path).read(spark))


def approx_reporting_roads(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate distinct counts of reporting roads and road minutes per city and day, and across all days."""
    return sketches.count_reporting_roads(inputs.history(spark, tables))


def approx_frequent_sections(spark: SparkSession, tables: str) -> DataFrame:
    """Find the heavy-hitter road sections across all congestion reports, using bounded memory."""
    return sketches.frequent_sections(inputs.traffic_topic(tables).retained(spark))
