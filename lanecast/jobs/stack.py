"""A single entry point for both collectors and the three history streams."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass
from threading import Event

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from lanecast.sources import files, layouts
from lanecast.sources.tables import StoredTable
from lanecast.sources.topics import MessageFolder
from lanecast.streaming.collect import collect_traffic, collect_weather
from lanecast.streaming.detail import land_traffic, land_weather
from lanecast.streaming.runner import StreamRun
from lanecast.streaming.speeds import track_minute_speeds

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DataStatus:
    """Whether a topic or table contains data."""

    name: str
    has_data: bool


def history_tables(root: str) -> dict[str, StoredTable]:
    """Return the tables that the stack writes under `root`, keyed by SQL view name."""
    return {
        "traffic_detail": layouts.traffic_detail(f"{root}/traffic_detail"),
        "weather_detail": layouts.weather_detail(f"{root}/weather_detail"),
        "minute_speeds": layouts.live_minutes(f"{root}/minute_speeds"),
    }


def register_history_views(spark: SparkSession, root: str) -> None:
    """Create or replace a temporary view over the current contents of each history table."""
    for name, table in history_tables(root).items():
        table.read(spark).createOrReplaceTempView(name)


def run_stack(
    spark: SparkSession,
    traffic_responses: str,
    weather_responses: str,
    road_list: str,
    root: str,
    every_seconds: int | None = None,
) -> list[DataStatus]:
    """Publish landed responses and stream them into the history tables, running all five jobs concurrently.

    Each job has its own checkpoint under `root` and fails independently. By default the stack stops after processing
    all available data, then raises any failure. With `every_seconds` it runs until interrupted: at that interval,
    every job is rerun, including failed ones, and the SQL views are refreshed.
    """
    traffic_topic = MessageFolder(f"{root}/traffic_events")
    weather_topic = MessageFolder(f"{root}/weather_events")
    tables = history_tables(root)
    quarantine_path = f"{root}/unreadable"
    collectors = {
        "collect_traffic": (
            collect_traffic,
            traffic_responses,
            road_list,
            traffic_topic,
            f"{quarantine_path}/traffic",
        ),
        "collect_weather": (
            collect_weather,
            weather_responses,
            f"{root}/kept",
            weather_topic,
            f"{quarantine_path}/weather",
        ),
    }
    consumers = {
        "traffic_detail": (land_traffic, traffic_topic, tables["traffic_detail"].path),
        "weather_detail": (land_weather, weather_topic, tables["weather_detail"].path),
        "minute_speeds": (
            track_minute_speeds,
            traffic_topic,
            tables["minute_speeds"].path,
        ),
    }
    stop_event = Event()

    def run_job_loop(name: str, job: Callable, *job_args: object) -> None:
        while True:
            try:
                job(spark, *job_args, StreamRun(f"{root}/checkpoints/{name}"))
            except PySparkException:
                if every_seconds is None:
                    raise
                log.exception("%s failed, and will resume from its checkpoint", name)
            if every_seconds is None or stop_event.wait(every_seconds):
                return

    for topic in (traffic_topic, weather_topic):
        files.make_folder(spark, topic.location)
    with ThreadPoolExecutor(len(collectors | consumers)) as pool:
        futures = [
            pool.submit(run_job_loop, name, *job_spec)
            for name, job_spec in (collectors | consumers).items()
        ]
        try:
            while wait(futures, every_seconds).not_done:
                register_history_views(spark, root)
        finally:
            stop_event.set()
        # Rerun the consumers to pick up any events published after their last read.
        futures += [
            pool.submit(run_job_loop, name, *job_spec)
            for name, job_spec in consumers.items()
        ]
    register_history_views(spark, root)
    for future in futures:
        future.result()
    dfs_by_name = {
        "traffic_events": traffic_topic.retained(spark),
        "weather_events": weather_topic.retained(spark),
    }
    dfs_by_name |= {name: table.read(spark) for name, table in tables.items()}
    return [DataStatus(name, not df.isEmpty()) for name, df in dfs_by_name.items()]
