"""Tests for streaming jobs across micro-batch boundaries and restarts."""

import logging
import threading
import time
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from lanecast.jobs.audit import audit_sinks
from lanecast.jobs.chain import run_chain
from lanecast.jobs.forecast import serve_forecasts
from lanecast.operators.forecast import build_outlooks, predict_steps
from lanecast.plans.health.queries import sink_audit
from lanecast.settings import AR1_SETTINGS
from lanecast.sources import layouts
from lanecast.sources.inputs import FORECAST_SCHEMA
from lanecast.sources.topics import MessageTable
from lanecast.streaming import (
    alerts,
    dedup,
    detail,
    forecasts,
    monitors,
    speeds,
    thinning,
    weather_join,
)
from lanecast.streaming.runner import StreamRun
from tests.builders import (
    MESSAGES,
    T0,
    create_arrow_table,
    at,
    append_stream_file,
    forecast_row,
    message,
    collect_sorted_rows,
    write_table,
)
from tests.comparison import assert_same_rows, run_reference_sql

TRAFFIC = "traffic_messages"
WEATHER = "weather_messages"

# Maps each reference SQL query name to its job, inputs and output table.
JOBS = {
    "traffic_detail_stream": (detail.land_traffic, [TRAFFIC], layouts.traffic_detail),
    "weather_detail_stream": (detail.land_weather, [WEATHER], layouts.weather_detail),
    "minute_speed_stream": (
        speeds.track_minute_speeds,
        [TRAFFIC],
        layouts.live_minutes,
    ),
    "minute_speed_watermark_stream": (
        speeds.emit_minute_speeds,
        [TRAFFIC],
        layouts.closed_minutes,
    ),
    "sliding_speed_stream": (
        speeds.emit_district_speeds,
        [TRAFFIC],
        layouts.district_speeds,
    ),
    "traffic_dedup_stream": (dedup.drop_resends, [TRAFFIC], layouts.unique_messages),
    "weather_thinning_stream": (
        thinning.thin_weather,
        [WEATHER],
        layouts.downsampled_weather,
    ),
    "live_road_state_stream": (
        monitors.track_road_states,
        [TRAFFIC, "road_list"],
        monitors.road_states,
    ),
    "congestion_alert_stream": (
        alerts.report_congestion,
        [TRAFFIC],
        layouts.congestion_episodes,
    ),
    "silent_road_stream": (alerts.report_silence, [TRAFFIC], layouts.road_activity),
    "traffic_weather_join_stream": (
        weather_join.join_weather,
        [TRAFFIC, WEATHER],
        layouts.readings_with_weather,
    ),
    "forecast_monitor_stream": (
        monitors.check_forecasts,
        [TRAFFIC, "issued_forecasts"],
        layouts.forecast_checks,
    ),
}


def test_minute_speeds_are_upserted_and_batch_replay_is_idempotent(
    spark, tmp_path, feed
):
    for i, (speed, delay) in enumerate([(10, 1), (20, 5), (60, 86_400)]):
        feed(speeds.track_minute_speeds, [message(i, i, delay, speed=speed)])
    # Delete the last batch's commit log entry to simulate a crash between the write and the commit.
    for commit_file in ("2", ".2.crc"):
        (tmp_path / "checkpoint/minutes/commits" / commit_file).unlink()
    reports = feed(speeds.track_minute_speeds, [])
    assert (reports[0].batch_id, reports[0].input_rows) == (2, 1)
    (output_file,) = (tmp_path / "out/dt=2025-10-20").rglob("*.csv")
    assert output_file.read_text().splitlines() == [
        "minute_bucket,city,district,road_id,road_name,avg_speed,record_count,api_count,estimated_count,other_dt",
        "2025-10-20 08:00:00,Elm,North,r1,High Street,30.0,3,3,0,",
    ]


@pytest.mark.parametrize(
    "job", [detail.land_traffic, detail.land_weather, speeds.track_minute_speeds]
)
def test_batch_without_valid_rows_writes_no_data_files(tmp_path, feed, job):
    feed(job, [(1, T0, None)])
    assert not list((tmp_path / "out").rglob("part-*"))


def test_each_batch_reports_row_counts(feed):
    (report,) = feed(
        detail.land_traffic, [message(1, 0), message(2, 0, road_name=None)]
    )
    assert (report.input_rows, report.counts) == (2, {"landed": 1})


def test_emits_closed_minute_windows_and_counts_late_and_early_events(
    spark, tmp_path, feed
):
    table = layouts.closed_minutes(f"{tmp_path}/out")
    messages = [
        message(1, 0, speed=10),
        message(2, 9e6, -9e6),
        message(3, 59, 600, speed=20),
        message(4, 59, 601),
    ]
    reports = feed(speeds.emit_minute_speeds, [*messages, message(5, 700, speed=40)])
    assert reports[0].counts == {"late": 1, "early": 1}
    assert collect_sorted_rows(table.read(spark), "avg_speed") == [(15,)]
    feed(speeds.emit_minute_speeds, [], close=True)
    assert collect_sorted_rows(table.read(spark), "avg_speed") == [(15,), (40,)]
    with pytest.raises(ValueError, match="was closed"):
        feed(speeds.emit_minute_speeds, [message(6, 800)])


def test_reports_ongoing_road_inactivity(spark, tmp_path, feed):
    feed(
        alerts.report_silence,
        [message(1, 0), message(2, 600), message(3, 2500, road_id="other")],
    )
    activity_df = layouts.road_activity(f"{tmp_path}/out").read(spark)
    assert collect_sorted_rows(activity_df.drop("dt")) == [
        ("r1", T0, "began_reporting"),
        ("r1", at(600), "fell_silent"),
    ]


def test_late_event_merges_congestion_episodes_and_free_flow_ends_them(
    spark, tmp_path, feed
):
    feed(
        alerts.report_congestion,
        [
            message(1, 0, speed=10),
            message(2, 600, speed=20),
            message(3, 900, 0, speed=60),
        ],
    )
    feed(
        alerts.report_congestion,
        [message(4, 300, 600, speed=30), message(5, 2000, speed=60)],
    )
    episodes_df = layouts.congestion_episodes(f"{tmp_path}/out").read(spark)
    assert collect_sorted_rows(episodes_df.drop("dt")) == [
        ("r1", T0, at(600), 3, 10, 20)
    ]


def test_newer_forecast_updates_check_for_same_quarter_hour(spark, tmp_path, feed):
    checks_table = layouts.forecast_checks(f"{tmp_path}/out")
    serving_path = f"{tmp_path}/served"
    serve_forecasts(
        spark,
        append_stream_file(
            tmp_path / "log",
            create_arrow_table(FORECAST_SCHEMA, [forecast_row(T0, 50)]),
        ),
        serving_path,
    )
    # Verify partition pruning: this deliberately corrupt file in another day's partition fails any scan that reads it.
    (other_partition := tmp_path / "served/dt=2025-10-19/granularity=15m").mkdir(
        parents=True
    )
    (other_partition / "part.parquet").write_text("not parquet")
    feed(monitors.check_forecasts, [(0, T0, None)], serving_path)
    feed(
        monitors.check_forecasts,
        [message(1, 0, speed=20), message(2, 60, speed=25)],
        serving_path,
    )
    assert collect_sorted_rows(
        checks_table.read(spark), "readings", "live_speed", "pred_speed", "verdict"
    ) == [(2, 22.5, 50, "below")]

    log_path = append_stream_file(
        tmp_path / "log",
        create_arrow_table(FORECAST_SCHEMA, [forecast_row(T0, 32, horizon_minute=15)]),
    )
    serve_forecasts(spark, log_path, serving_path)
    feed(monitors.check_forecasts, [message(3, 120, speed=45)], serving_path)
    assert collect_sorted_rows(
        checks_table.read(spark), "readings", "live_speed", "pred_speed", "verdict"
    ) == [(3, 30, 32, "inside")]


def test_long_running_stream_processes_new_batches(spark, tmp_path, caplog):
    caplog.set_level(logging.INFO, "lanecast")
    topic = MessageTable(
        append_stream_file(
            tmp_path / "topic", create_arrow_table(MESSAGES, [message(1, 0)])
        )
    )
    reports = []
    run_config = StreamRun(f"{tmp_path}/checkpoint", every_seconds=1)
    job_thread = threading.Thread(
        target=lambda: reports.extend(
            detail.land_traffic(spark, topic, f"{tmp_path}/out", run_config)
        )
    )

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 60
        while f"batch_id={batch_id}" not in caplog.text and time.monotonic() < deadline:
            time.sleep(0.1)

    job_thread.start()
    try:
        wait_for_batch(0)
        append_stream_file(
            tmp_path / "topic",
            create_arrow_table(MESSAGES, [message(2, 5), message(3, 6)]),
        )
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.stop()
        job_thread.join()
    assert [report.counts["landed"] for report in reports] == [1, 2]


def test_pipeline_rerun_is_idempotent(spark, awkward_tables, tmp_path):
    input_paths = [
        f"{awkward_tables}/{name}.parquet"
        for name in ("traffic_responses", "road_list")
    ]
    tables = layouts.live_minutes(f"{tmp_path}/minutes"), layouts.forecast_log(
        f"{tmp_path}/forecasts"
    )
    results = []
    for _ in range(2):
        run_chain(
            spark,
            *input_paths,
            str(tmp_path),
            [at(2 * 86_400)],
            replace(AR1_SETTINGS, history_days=1),
        )
        results.append([table.read(spark).toArrow() for table in tables])
    for first, second in zip(*results, strict=True):
        assert first.num_rows
        assert_same_rows(second, first)


def test_audit_matches_stream_output(spark, awkward_tables):
    report = (
        sink_audit(spark, awkward_tables)
        .toPandas()
        .set_index(["sink", "dt"])
        .sort_index()
    )
    assert set(report.status) == {"ok"} and report.file_count.min() >= 1
    for sink, query_name in {
        "traffic_detail": None,
        "weather_detail": None,
        "avg_speed": "minute_speed_stream",
    }.items():
        expected_pdf = run_reference_sql(
            query_name or f"{sink}_stream", awkward_tables
        ).to_pandas()
        timestamps = expected_pdf["minute_bucket" if query_name else "collect_time"]
        valid_timestamps = timestamps[
            timestamps.str.fullmatch(r"2025-10-22 \d\d:\d\d:\d\d")
        ]
        assert (
            report.row_count[sink].to_dict()
            == expected_pdf.groupby("dt").size().to_dict()
        )
        assert (
            report.last_time[sink].astype(str).to_dict()
            == valid_timestamps.groupby(expected_pdf["dt"]).max().to_dict()
        )


def test_audit_reports_missing_and_empty_sinks(spark, tmp_path, feed):
    feed(detail.land_traffic, [(1, T0, None)])
    report_df = audit_sinks(
        spark, f"{tmp_path}/out", f"{tmp_path}/absent", f"{tmp_path}/absent"
    )
    assert (
        collect_sorted_rows(report_df.drop("sink")) == [(None, "empty", 0, 0, None)] * 3
    )
