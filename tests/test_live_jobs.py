"""Tests for out-of-order replay, micro-batch overhead, live forecasts and the job stack."""

import json
import random
import threading
import time
from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from lanecast.jobs.stack import run_stack
from lanecast.operators.forecast import build_outlooks, predict_steps
from lanecast.sources import layouts
from lanecast.sources.inputs import read_history
from lanecast.sources.schemas import MESSAGE_SCHEMA
from lanecast.sources.topics import MessageFolder, MessageTable
from lanecast.streaming import dedup, detail, forecasts, monitors, speeds
from lanecast.streaming.collect import collect_traffic
from lanecast.streaming.replay import replay_tables
from lanecast.streaming.runner import (
    BatchReport,
    StreamRun,
    compact_reports,
    foreach_batch_writer,
    run_streams,
)
from tests.builders import (
    MESSAGES,
    T0,
    TRAFFIC_RESPONSE_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    create_arrow_table,
    at,
    append_stream_file,
    create_dataframe,
    message,
    collect_sorted_rows,
    write_table,
)

BAND_COLUMNS = ("pred_speed", "lower_ci", "upper_ci")
# Synthetic traffic API response.
RESPONSE_BODY = json.dumps(
    {"road_traffic": [{"road_name": "Lane", "congestion_sections": [{"speed": 12}]}]}
)


@pytest.mark.parametrize("batch_limit", [1, 2])
def test_unordered_files_are_replayed_in_arrival_order_across_restarts(
    spark, tmp_path, batch_limit
):
    run_config = StreamRun(f"{tmp_path}/checkpoint")
    batches = []
    for first_id in (0, 100):
        ids = random.Random(first_id).sample(range(first_id, first_id + 100), 100)
        for part in range(4):
            topic = append_stream_file(
                tmp_path / "topic",
                create_arrow_table(
                    MESSAGES, [(n, at(n // 30), "") for n in ids[part::4]]
                ),
            )
        (stream_df,) = replay_tables(
            spark,
            run_config,
            [topic],
            MESSAGE_SCHEMA,
            ["arrived_at", "message_id"],
            batch_limit,
        )
        run_streams(
            spark,
            run_config,
            copy=foreach_batch_writer(
                stream_df,
                lambda batch_df, _: batches.append(
                    collect_sorted_rows(batch_df, "message_id")
                ),
            ),
        )
    assert len(batches) == 8 // batch_limit and [
        n for batch in batches for (n,) in batch
    ] == list(range(200))


def test_on_time_row_behind_watermark_fails_job(feed):
    feed(speeds.emit_minute_speeds, [message(1, 7200)])
    with pytest.raises(RuntimeError, match="out of order"):
        feed(speeds.emit_minute_speeds, [message(2, 0)])


def test_report_compaction_sums_oldest_batches():
    reports = compact_reports(
        (BatchReport("q", n, 10, {"late": n}, 0) for n in range(5)), kept=2
    )
    metrics = [
        (report.batch_id, report.input_rows, report.counts["late"])
        for report in reports
    ]
    assert metrics == [(2, 30, 3), (3, 10, 3), (4, 10, 4)]


def test_dt_is_preserved_when_invalid_as_partition_name(spark, tmp_path, feed):
    dt_values = ["2025-10-20", "_other", "x" * 300, "日\0"]
    feed(detail.land_traffic, [message(n, 0, dt=dt) for n, dt in enumerate(dt_values)])
    assert collect_sorted_rows(
        layouts.traffic_detail(f"{tmp_path}/out").read(spark), "dt"
    ) == [(dt,) for dt in dt_values]


def test_read_history_prunes_quarter_hour_partitions_outside_window(
    spark, tmp_path, feed
):
    feed(
        speeds.track_minute_speeds,
        [
            message(1, 600, dt="1999-01-01"),
            message(2, 900, dt="x" * 300),
            message(3, -60),
        ],
    )
    feed(speeds.track_minute_speeds, [message(4, 900, dt="y" * 300), message(5, 1800)])
    for pruned_quarter in ("202510200745", "202510200830"):
        # Deliberately corrupt gzip file: any scan that reads it will fail.
        (
            tmp_path / f"out/dt=2025-10-20/quarter_start={pruned_quarter}/a.csv.gz"
        ).write_text("not compressed")
    history_df = read_history(spark, f"{tmp_path}/out", (at(300), at(1799)))
    assert collect_sorted_rows(history_df, "minute_bucket") == [
        (str(at(600)),),
        (str(at(900)),),
        (str(at(900)),),
    ]


def test_revision_writes_only_changed_rows_and_ring_buffer_stays_bounded(
    spark, tmp_path
):
    table = replace(monitors.road_states(str(tmp_path)), slots=3)
    schema = table.stored.schema.partition(", revision")[0]

    def make_polls(roads, speed):
        return create_dataframe(
            spark, schema, [(f"r{road}", T0, 1, speed, 100, None) for road in roads]
        )

    table.revise(make_polls(range(1000), 0), "0")
    snapshot_files = set((tmp_path / "slot=0").iterdir())
    for revision in (1, 2, 2, 3, 3, 4):
        assert (set((tmp_path / "slot=0").iterdir()) == snapshot_files) or revision >= 3
        table.revise(make_polls([7], 10 * revision), str(revision))
    assert pq.read_table(tmp_path / "slot=1").num_rows == 1
    assert table.read(spark).count() == 1000
    assert collect_sorted_rows(table.read(spark).filter("road_id = 'r7'")) == [
        ("r7", T0, 5, 20, 100, 0.8)
    ]
    assert (
        len(list(tmp_path.glob("slot=*"))) == 3
        and len(list(tmp_path.glob("_applied/[0-9]*"))) == 2
    )


def test_dedup_emits_immediately_and_retains_only_recent_digests(spark, tmp_path, feed):
    feed(
        dedup.drop_resends,
        [(1, at(0), "old"), (2, at(700), "new"), (3, at(701), "new")],
    )
    assert collect_sorted_rows(
        layouts.unique_messages(f"{tmp_path}/out").read(spark), "message_id"
    ) == [(1,), (2,)]
    dedup_state = pq.read_table(tmp_path / "checkpoint/seen/slot=1")
    assert (dedup_state.column_names, dedup_state.num_rows) == (["digest", "last"], 1)


def test_running_collector_picks_up_road_list_changes(spark, tmp_path):
    def append_responses(batch_id):
        responses = [
            (10 * batch_id + n, f"r{n}", at(60 * batch_id), RESPONSE_BODY)
            for n in (1, 2)
        ]
        return append_stream_file(
            tmp_path / "landed", create_arrow_table(TRAFFIC_RESPONSE_SCHEMA, responses)
        )

    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 90
        while (
            job_thread.is_alive()
            and not list(tmp_path.glob(f"events/*-{batch_id}"))
            and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    roads_path = tmp_path / "roads.csv"
    topic = MessageFolder(f"{tmp_path}/events")
    roads_path.write_text("road_id,road_name\nr1,First\n")
    job_args = (
        spark,
        append_responses(0),
        str(roads_path),
        topic,
        f"{tmp_path}/unreadable",
        StreamRun(f"{tmp_path}/checkpoint", 1),
    )
    job_thread = threading.Thread(target=collect_traffic, args=job_args)
    job_thread.start()
    try:
        wait_for_batch(0)
        roads_path.write_text("road_id,road_name\nr2,Second\n")
        append_responses(1)
        wait_for_batch(1)
    finally:
        for query in spark.streams.active:
            query.processAllAvailable()
        spark.streams.active[0].stop()
        job_thread.join()
    events = [json.loads(row.payload) for row in topic.retained(spark).collect()]
    assert sorted((event["collect_time"], event["road_id"]) for event in events) == [
        (str(T0), "r1"),
        (str(at(60)), "r2"),
    ]


def test_stack_isolates_failed_job_and_resumes_on_restart(spark, tmp_path):
    (tmp_path / "roads.csv").write_text("road_id,road_name,city\nr1,Lane,Elm\n")
    paths = [
        f"{tmp_path}/{name}" for name in ("traffic", "weather", "roads.csv", "root")
    ]
    append_stream_file(
        tmp_path / "traffic",
        create_arrow_table(TRAFFIC_RESPONSE_SCHEMA, [(1, "r1", T0, RESPONSE_BODY)]),
    )
    with pytest.raises(PySparkException, match="weather"):
        run_stack(spark, *paths)
    assert collect_sorted_rows(
        spark.sql("SELECT dt, record_count FROM minute_speeds")
    ) == [("2025-10-20", 1)]

    append_stream_file(
        tmp_path / "traffic",
        create_arrow_table(
            TRAFFIC_RESPONSE_SCHEMA, [(2, "r1", at(86_400), RESPONSE_BODY)]
        ),
    )
    weather_body = json.dumps({"result": {"location": {"city": "Elm"}}})
    append_stream_file(
        tmp_path / "weather",
        create_arrow_table(WEATHER_RESPONSE_SCHEMA, [(1, "site", T0, weather_body)]),
    )
    assert [status.has_data for status in run_stack(spark, *paths)] == [True] * 5
    assert collect_sorted_rows(
        spark.sql("SELECT dt, record_count FROM minute_speeds")
    ) == [("2025-10-20", 1), ("2025-10-21", 1)]
