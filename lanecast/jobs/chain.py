"""End-to-end pipeline from landed traffic responses to forecast output."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from lanecast.jobs.forecast import RunSummary, run_forecast
from lanecast.settings import DEFAULT_SETTINGS, ForecastSettings
from lanecast.sources.topics import MessageFolder
from lanecast.streaming.collect import collect_traffic
from lanecast.streaming.runner import StreamRun
from lanecast.streaming.speeds import track_minute_speeds


def run_chain(
    spark: SparkSession,
    responses: str,
    road_list: str,
    root: str,
    run_times: Sequence[datetime] = (),
    settings: ForecastSettings = DEFAULT_SETTINGS,
) -> list[RunSummary]:
    """Publish new responses, update the per-minute speed table, and generate forecasts from it.

    All output is written under `root`, with forecasts in `root/forecasts`. Each stage reads the previous stage's
    output and tracks its own progress, so the pipeline can be stopped and resumed at any point.
    """
    topic = MessageFolder(f"{root}/events")
    minutes_path = f"{root}/minutes"
    collect_traffic(
        spark,
        responses,
        road_list,
        topic,
        f"{root}/unreadable",
        StreamRun(f"{root}/checkpoints/collect"),
    )
    track_minute_speeds(
        spark, topic, minutes_path, StreamRun(f"{root}/checkpoints/speeds")
    )
    return run_forecast(
        spark,
        minutes_path,
        road_list,
        f"{root}/forecasts",
        f"{root}/models",
        run_times,
        settings,
    )
