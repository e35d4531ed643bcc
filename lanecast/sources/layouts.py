"""Schema, partitioning and file format of each output table. Each layout is a factory that takes the table path."""

from collections.abc import Callable

from lanecast.sources.formats import CSV, HEADERLESS_CSV, PARQUET, FileFormat
from lanecast.sources.inputs import (
    FORECAST_SCHEMA,
    HISTORY_SCHEMA,
    QUARTER_HOUR_PARTITION,
)
from lanecast.sources.schemas import WEATHER_EVENT_SCHEMA, to_ddl
from lanecast.sources.tables import StoredTable


def _layout(
    schema: str,
    partition_by: tuple[str, ...] = ("dt",),
    file_format: FileFormat = PARQUET,
    unchecked_dt: bool = False,
) -> Callable[[str], StoredTable]:
    return lambda path: StoredTable(
        path, schema, partition_by, file_format, unchecked_dt
    )


def _batch_partitioned_layout(schema: str) -> Callable[[str], StoredTable]:
    """Build a layout partitioned by date and batch, so a replayed batch overwrites its earlier output."""
    return _layout(f"{schema}, batch string", partition_by=("dt", "batch"))


def _rotating_slot_layout(schema: str) -> Callable[[str], StoredTable]:
    """Build a layout with a fixed number of slot partitions, written round-robin."""
    return _layout(f"{schema}, slot string", partition_by=("slot",))


_MINUTE_SCHEMA = """dt string, minute_bucket string, city string, district string, road_id string, road_name string,
    avg_speed double, record_count bigint, api_count bigint, estimated_count bigint"""

_MODEL_SCHEMA = """road_id string, granularity string, model_version string, freq string, samples bigint,
    missing_rate double, ar array<double>, ma array<double>, seasonal_ar array<double>, seasonal_ma array<double>,
    orders array<int>, lead_in int, coefficient_limit double, aic double, converged boolean, artifact_name string"""

# Collection

response_archive = _layout(
    """kind string, response_id bigint, asked_for string, collected_at timestamp_ntz, archive_name string,
        body string, dt string""",
    partition_by=("kind", "dt"),
)
unreadable_responses = _layout(
    "response_id bigint, collected_at timestamp_ntz, body string, dt string"
)
sampled_weather_events = _batch_partitioned_layout(
    f"response_id bigint, site string, {to_ddl(WEATHER_EVENT_SCHEMA)}"
)

# Events

traffic_detail = _layout(
    """collect_time string, city string, district string, road_id string, road_name string,
        description string, overall_status int, overall_status_desc string, section_desc string, road_type int,
        congestion_distance int, speed double, section_status int, congestion_trend string, dt string""",
    unchecked_dt=True,
)
weather_detail = _layout(
    """collect_time string, country string, province string, city string, district string,
        district_id string, weather_text string, temperature double, feels_like double, humidity int,
        wind_class string, wind_dir string, precipitation_1h double, clouds int, visibility int, aqi int, pm25 int,
        pm10 int, pressure int, dt string""",
    file_format=HEADERLESS_CSV,
    unchecked_dt=True,
)
quarantine = _layout(
    "message_id bigint, arrived_at timestamp_ntz, reason string, payload string, dt string"
)
unique_messages = _batch_partitioned_layout(
    "message_id bigint, arrived_at timestamp_ntz, payload string, dt string"
)
seen_payloads = _rotating_slot_layout("digest binary, last bigint")
last_kept = _rotating_slot_layout("key string, last_kept bigint")
downsampled_weather = _batch_partitioned_layout(
    """message_id bigint, city string, collect_ts timestamp_ntz, weather_text string, temperature double,
        precipitation_1h double, dt string"""
)
readings_with_weather = _layout(
    """message_id bigint, road_id string, city string, collect_ts timestamp_ntz, final_speed double,
        weather_ts timestamp_ntz, weather_text string, temperature double, precipitation_1h double, dt string"""
)

# Minute speeds. The live table is partitioned by quarter-hour, the unit that updates overwrite and readers can prune.

live_minutes = _layout(
    f"{_MINUTE_SCHEMA}, {QUARTER_HOUR_PARTITION} string",
    ("dt", QUARTER_HOUR_PARTITION),
    CSV,
    unchecked_dt=True,
)
closed_minutes = _layout(_MINUTE_SCHEMA, unchecked_dt=True)
stored_minutes = _layout(
    f"{_MINUTE_SCHEMA}, free_flow_speed double, versions bigint, outcome string, messages array<bigint>",
    unchecked_dt=True,
)
rejected_history = _layout(HISTORY_SCHEMA)
speed_sketches = _layout("road_id string, minutes bigint, sketch binary, dt string")

# Live monitoring

district_speeds = _layout(
    """city string, district string, window_start timestamp_ntz, window_end timestamp_ntz, readings bigint,
        estimated_count bigint, avg_speed double, min_speed double, dt string"""
)
congestion_episodes = _layout(
    """road_id string, first_ts timestamp_ntz, last_ts timestamp_ntz, readings bigint, min_speed double,
        mean_speed double, dt string"""
)
road_activity = _layout("road_id string, ts timestamp_ntz, event string, dt string")
road_state_revisions = _rotating_slot_layout(
    """road_id string, collect_ts timestamp_ntz, readings bigint, speed double, free_flow_speed double,
        congestion_index double, revision bigint"""
)
forecast_checks = _layout(
    """road_id string, ts timestamp_ntz, readings bigint, live_speed double, pred_speed double,
        lower_ci double, upper_ci double, error double, verdict string, dt string, hour string""",
    partition_by=("dt", "hour"),
)

# Forecasts. Each run has its own partition, so a rerun overwrites its output instead of duplicating it.

forecast_log = _layout(
    f"{FORECAST_SCHEMA}, run string",
    partition_by=("dt", "granularity", "run"),
    file_format=CSV,
)
forecast_warnings = _layout(
    "road_id string, granularity string, fallback_reason string, samples bigint, missing_rate double, run string",
    partition_by=("run",),
)
live_forecast_revisions = _rotating_slot_layout(
    f"run_time timestamp_ntz, {FORECAST_SCHEMA}, revision bigint"
)
live_models = _layout(
    """road_id string, run_time timestamp_ntz, road_name string, history_free_flow double, median_speed double,
        p90_speed double, std_speed double, lags array<struct<yesterday_speed: double, lastweek_speed: double>>,
        state struct<coefficients: array<double>, residuals: array<double>, errors: array<double>, idle: int>,
        lower_delta double, upper_delta double, fallback_reason string, orders array<int>, granularity string""",
    partition_by=("granularity",),
)
latest_forecasts = _layout(
    f"{FORECAST_SCHEMA}, logged_dt string", partition_by=("dt", "granularity")
)
model_log = _layout(_MODEL_SCHEMA, partition_by=("granularity", "model_version"))
model_registry = _layout(
    f"{_MODEL_SCHEMA}, outcome string", partition_by=("granularity",)
)
backtest_report = _layout(
    """road_id string, granularity string, runs bigint, fallback_rate double, pairs bigint, mae double,
        peak_pairs bigint, peak_mae double""",
    partition_by=("granularity",),
)
