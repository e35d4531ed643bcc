"""Tests for ingesting responses into events, readings and the minute table. Malformed bodies are synthetic."""

import json

import pytest

from lanecast.jobs.archive import (
    archive_files,
    archive_responses,
    archived_responses,
    quarantine_messages,
)
from lanecast.jobs.minute_table import (
    backfill_minutes,
    compact_history,
    merge_backlog,
    sketch_speeds,
)
from lanecast.operators.events import assess, parse_events
from lanecast.operators.responses import (
    to_json_payloads,
    flatten_traffic,
    flatten_weather,
    traffic_events,
)
from lanecast.sources import layouts
from lanecast.sources.inputs import HISTORY_SCHEMA, ROAD_LIST_SCHEMA
from lanecast.sources.schemas import TRAFFIC_EVENT_SCHEMA, WEATHER_EVENT_SCHEMA
from lanecast.sources.tables import StoredTable
from lanecast.sources.topics import MessageFolder, MessageTable
from lanecast.streaming.collect import collect_traffic, collect_weather
from lanecast.streaming.runner import StreamRun
from tests.builders import (
    MESSAGES,
    T0,
    TRAFFIC_RESPONSE_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    create_arrow_table,
    at,
    append_stream_file,
    create_dataframe,
    history_row,
    message,
    collect_sorted_rows,
    write_table,
)

DAY_SECONDS = 86_400
RESPONSE_BODY = {
    "status": 0,
    "road_traffic": [
        {"road_name": "𠮷路", "congestion_sections": [{"speed": 12.0, "lanes": 2}]}
    ],
}


def collect_outcomes(spark, cases: list[dict]) -> list[tuple]:
    assessed_df = assess(
        create_dataframe(
            spark, MESSAGES, [message(n, 0, **fields) for n, fields in enumerate(cases)]
        )
    )
    rows = collect_sorted_rows(
        assessed_df, "message_id", "final_speed", "speed_source", "reason"
    )
    return [reason or (speed, source) for _, speed, source, reason in rows]


def read_published_lines(directory) -> list[str]:
    return [
        line
        for file in directory.rglob("part-*")
        for line in file.read_text("utf-8").splitlines()
    ]


def test_speed_estimate_uses_most_severe_status(spark):
    severe = (18, "estimated_severe")
    congested = (30, "estimated_congested")
    slow = (45, "estimated_slow")
    free_flow = (60, "estimated_free_flow")
    expected = {
        ("严重拥堵", 1, 1): severe,
        ("拥堵", None, None): congested,
        (None, 4, 1): severe,
        (None, None, 3): congested,
        ("缓行", 1, None): slow,
        (None, 2, None): slow,
        ("畅通", 9, None): free_flow,
        ("通畅", None, None): free_flow,
        (None, None, None): free_flow,
        (None, 0, 3): "unknown_status",
        ("未知", 0, None): "unknown_status",
        ("未知", None, None): free_flow,
    }
    fields = ("overall_status_desc", "section_status", "overall_status")
    assert collect_outcomes(
        spark, [dict(zip(fields, case, strict=True)) for case in expected]
    ) == list(expected.values())


def test_implausible_speeds_are_estimated_or_rejected(spark):
    free_flow = (60, "estimated_free_flow")
    cases = [{"speed": speed} for speed in (-0.1, 0, 150, 150.1)]
    cases += [
        {"speed": 150.1, "free_flow_speed": None},
        {"free_flow_speed": -10},
        {"dt": None},
        {"collect_time": "x"},
    ]
    rejection_reasons = ["no_free_flow", "out_of_range", "missing_key", "bad_time"]
    assert collect_outcomes(spark, cases) == [
        free_flow,
        (0, "api"),
        (150, "api"),
        free_flow,
        *rejection_reasons,
    ]


def test_flatten_keeps_roads_without_sections_and_drops_responses_without_roads(spark):
    road_lists = [
        [],
        [{}],
        [{"congestion_sections": []}],
        [{"congestion_sections": [{"speed": 5}, {"speed": 6}]}],
    ]
    responses = [
        (n, "r1", T0, json.dumps({"road_traffic": roads}))
        for n, roads in enumerate(road_lists)
    ]
    flattened_df = flatten_traffic(
        create_dataframe(spark, TRAFFIC_RESPONSE_SCHEMA, responses)
    )
    assert collect_sorted_rows(flattened_df, "response_id", "section_no", "speed") == [
        (1, 0, None),
        (2, 0, None),
        (3, 1, 5),
        (3, 2, 6),
    ]


def test_array_elements_of_any_type_are_preserved_as_raw_json(spark):
    entries = [
        "n/a",
        'a "b"\n𠮷',
        '{"speed":5}',
        "5",
        5,
        True,
        None,
        [1],
        {},
        {"speed": 7.5},
    ]
    bodies = [
        {"road_traffic": [{"congestion_sections": entries}]},
        {"road_traffic": ["closed"]},
    ]
    responses_df = create_dataframe(
        spark,
        TRAFFIC_RESPONSE_SCHEMA,
        [(n, "r1", T0, json.dumps(body)) for n, body in enumerate(bodies)],
    )
    events_df = traffic_events(
        responses_df,
        create_dataframe(
            spark, ROAD_LIST_SCHEMA, [{"line_no": 1, "road_id": "r1", "road_name": "A"}]
        ),
    )
    payloads_df = to_json_payloads(
        events_df.orderBy("response_id", "section_no"), TRAFFIC_EVENT_SCHEMA
    )
    *sections, road = (json.loads(row.payload) for row in payloads_df.collect())
    assert [section["raw_json_section"] for section in sections] == entries and road[
        "raw_json_road"
    ] == "closed"
    assert [section["speed"] for section in sections] == [None] * 9 + [7.5]


def test_numbers_in_string_fields_keep_original_formatting(spark):
    body = '{"result": {"location": {"id" : 110101.50}, "now": {"uptime":20251022083000.0, "temp": 1.50}}}'
    flattened_df = flatten_weather(
        create_dataframe(spark, WEATHER_RESPONSE_SCHEMA, [(1, "site", T0, body)])
    )
    assert collect_sorted_rows(
        flattened_df, "district_id", "raw_collect_time", "temperature"
    ) == [("110101.50", "20251022083000.0", 1.5)]
    payload = (
        '{"district_id": 1e3, "city": "\\"city\\": 1.0", "raw_json": {"city": 2.5}}'
    )
    events_df = parse_events(
        create_dataframe(spark, MESSAGES, [(1, T0, payload)]), WEATHER_EVENT_SCHEMA
    )
    assert collect_sorted_rows(events_df, "district_id", "city", "raw_json") == [
        ("1e3", '"city": 1.0', '{"city":2.5}')
    ]


def test_parse_events_rejects_json_injection(spark):
    payloads = [
        '{"road_id":"b"}],"x":[1',
        '{"road_id":"a"}],"closed":true}',
        "{},{}",
        "{}]}",
        '{"road_id":01}',
        "{}",
    ]
    messages_df = create_dataframe(
        spark, MESSAGES, [(n, T0, payload) for n, payload in enumerate(payloads)]
    )
    assert collect_sorted_rows(
        parse_events(messages_df, TRAFFIC_EVENT_SCHEMA), "message_id"
    ) == [(5,)]


def test_traffic_is_published_once_as_single_line_json(spark, tmp_path):
    (tmp_path / "roads.csv").write_text("road_id,road_name,city\nr1,Listed name,Elm\n")
    body = json.dumps(RESPONSE_BODY, indent=2)
    first_batch = [
        (1, "r1", T0, body),
        (2, "r1", T0, "<html>"),
        (3, "unlisted", T0, body),
    ]
    batches = [first_batch, [(4, "r1", at(60), body)], []]
    for responses in batches:
        collect_traffic(
            spark,
            append_stream_file(
                tmp_path / "landed",
                create_arrow_table(TRAFFIC_RESPONSE_SCHEMA, responses),
            ),
            f"{tmp_path}/roads.csv",
            MessageFolder(f"{tmp_path}/events"),
            f"{tmp_path}/unreadable",
            StreamRun(f"{tmp_path}/checkpoint"),
        )
    lines = read_published_lines(tmp_path / "events")
    assert sorted(json.loads(line)["collect_time"] for line in lines) == [
        str(T0),
        str(at(60)),
    ]
    assert "\\u" not in lines[0]
    event = json.loads(lines[0])
    assert list(event) == TRAFFIC_EVENT_SCHEMA.names
    assert (event["road_name"], event["city"], event["description"]) == (
        "𠮷路",
        "Elm",
        None,
    )
    assert (event["raw_json_full"], event["raw_json_section"]) == (
        RESPONSE_BODY,
        {"speed": 12.0, "lanes": 2},
    )
    unreadable_df = layouts.unreadable_responses(f"{tmp_path}/unreadable").read(spark)
    assert collect_sorted_rows(unreadable_df, "response_id", "body") == [(2, "<html>")]


def test_weather_throttle_state_persists_across_runs(spark, tmp_path):
    for seconds in ([650, 0, 100, 600], [700, 1249, 1250]):
        responses = [
            (n, "site", at(n), "cut off {" if n == 600 else '{"status": 1}')
            for n in seconds
        ]
        collect_weather(
            spark,
            append_stream_file(
                tmp_path / "landed",
                create_arrow_table(WEATHER_RESPONSE_SCHEMA, responses),
            ),
            f"{tmp_path}/kept",
            MessageFolder(f"{tmp_path}/events"),
            f"{tmp_path}/unreadable",
            StreamRun(f"{tmp_path}/checkpoint"),
        )
    events = [json.loads(line) for line in read_published_lines(tmp_path / "events")]
    assert sorted(event["collect_time"] for event in events) == [
        str(at(n)) for n in (0, 650, 1250)
    ]
    assert list(events[0]) == WEATHER_EVENT_SCHEMA.names
    assert (events[0]["raw_json"], events[0]["dt"], events[0]["temperature"]) == (
        {"status": 1},
        str(T0.date()),
        None,
    )


def test_archive_round_trips_responses_without_duplicates(
    spark, awkward_tables, tmp_path
):
    sources = [
        f"{awkward_tables}/{name}.parquet"
        for name in ("traffic_responses", "weather_responses", "road_list")
    ]
    archive_responses(spark, *sources, str(tmp_path), enabled=False)
    assert not list(tmp_path.iterdir())
    for _ in range(2):
        archive_responses(spark, *sources, str(tmp_path))
    for kind, source in zip(("traffic", "weather"), sources, strict=False):
        expected_df = spark.read.parquet(source).filter("body IS NOT NULL")
        assert collect_sorted_rows(
            archived_responses(spark, str(tmp_path), kind)
        ) == collect_sorted_rows(expected_df)


def test_archive_reads_each_file_as_one_response(spark, tmp_path):
    (tmp_path / "roads.csv").write_text(
        "road_id,road_name\nr1,环 路\nr2,Twin\nr3,Twin\n", "utf-8"
    )
    (tmp_path / "raw").mkdir()
    body = json.dumps(RESPONSE_BODY, indent=2, ensure_ascii=False)
    for stem in (
        "traffic_环_路_20251020_080000",
        "traffic_Twin_20251020_080100",
        "weather_20251020_080200",
        "a+b%",
    ):
        (tmp_path / "raw" / f"{stem}.json").write_text(body, "utf-8")
    archive_files(spark, f"{tmp_path}/raw", f"{tmp_path}/roads.csv", f"{tmp_path}/out")
    traffic_df, weather_df = (
        archived_responses(spark, f"{tmp_path}/out", kind)
        for kind in ("traffic", "weather")
    )
    assert collect_sorted_rows(traffic_df.drop("response_id")) == [
        (None, at(60), body),
        ("r1", T0, body),
    ]
    assert collect_sorted_rows(weather_df.drop("response_id")) == [
        (None, at(120), body)
    ]


def test_quarantine_retains_messages_expired_from_topic(spark, tmp_path):
    for name, ids in {"earlier": (1, 2), "later": (2, 3)}.items():
        topic = MessageTable(
            write_table(
                tmp_path / f"{name}.parquet", MESSAGES, [(n, T0, None) for n in ids]
            )
        )
        quarantine_messages(spark, topic, f"{tmp_path}/out")
    assert collect_sorted_rows(
        layouts.quarantine(f"{tmp_path}/out").read(spark), "message_id"
    ) == [(1,), (2,), (3,)]


@pytest.fixture
def compacted(spark, tmp_path):
    road_attributes = {"road_name": "High Street", "city": "Elm", "district": "North"}
    rows = [
        history_row("r1", T0, 10, **road_attributes),
        history_row("r1", T0, 20, record_count=3, api_count=3, **road_attributes),
        history_row("r1", at(60), "n/a", **road_attributes),
        history_row("r1", at(7200), 44, **road_attributes),
        history_row("r1", at(-DAY_SECONDS), 55, **road_attributes),
        history_row(None, T0, 1),
    ]
    history_path = write_table(tmp_path / "history.parquet", HISTORY_SCHEMA, rows)
    compact_history(spark, history_path, f"{tmp_path}/minutes", f"{tmp_path}/rejected")
    return layouts.stored_minutes(f"{tmp_path}/minutes")


@pytest.fixture
def backlog(tmp_path):
    messages = [message(n, 60 * n, speed=60) for n in range(3)]
    return MessageTable(write_table(tmp_path / "backlog.parquet", MESSAGES, messages))


def test_compaction_rejects_invalid_rows_and_is_idempotent(spark, tmp_path, compacted):
    compact_history(
        spark, f"{tmp_path}/history.parquet", compacted.path, f"{tmp_path}/rejected"
    )
    assert collect_sorted_rows(compacted.read(spark), "avg_speed", "versions") == [
        (None, 1),
        (20, 2),
        (44, 1),
        (55, 1),
    ]
    assert collect_sorted_rows(
        layouts.rejected_history(f"{tmp_path}/rejected").read(spark), "road_id"
    ) == [(None,)]


def test_incremental_maintenance_preserves_earlier_partitions(
    spark, tmp_path, compacted
):
    sketches = layouts.speed_sketches(f"{tmp_path}/sketches")
    sketch_speeds(spark, f"{tmp_path}/history.parquet", sketches.path)
    mismatched_dt_rows = [
        history_row(road, at(-DAY_SECONDS), 9, dt=str(T0.date()))
        for road in ("r2", "r3")
    ]
    rows = [
        history_row("r1", T0, 70),
        history_row("r1", at(-DAY_SECONDS), 80),
        *mismatched_dt_rows,
    ]
    new_history_path = write_table(tmp_path / "newer.parquet", HISTORY_SCHEMA, rows)

    compact_history(
        spark, new_history_path, compacted.path, f"{tmp_path}/rejected", since=T0.date()
    )
    sketch_speeds(spark, new_history_path, sketches.path, since=T0.date())
    assert collect_sorted_rows(compacted.read(spark), "road_id", "avg_speed") == [
        ("r1", 55),
        ("r1", 70),
        ("r2", 9),
        ("r3", 9),
    ]
    sketch_rows = collect_sorted_rows(sketches.read(spark), "dt", "road_id", "minutes")
    assert sketch_rows == [("2025-10-19", "r1", 1), ("2025-10-20", "r1", 1)]


def test_backlog_merge_is_idempotent(spark, compacted, backlog):
    for _ in range(2):
        merge_backlog(spark, backlog, compacted.path)
    merged_rows = collect_sorted_rows(
        compacted.read(spark), "minute_bucket", "avg_speed", "record_count", "outcome"
    )
    assert [row[1:] for row in merged_rows] == [
        (55, 1, None),
        (30, 4, "combined"),
        (60, 1, "replaced"),
        (60, 1, "inserted"),
        (44, 1, "kept"),
    ]


def test_overlapping_backlogs_are_deduplicated_after_interrupted_merge(
    spark, tmp_path, compacted, backlog, monkeypatch
):
    def interrupt_write(self, df):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(StoredTable, "_write", interrupt_write)
        merge_backlog(spark, backlog, compacted.path)
    messages = [message(n, 60 * n, speed=60) for n in range(3)] + [
        message(9, 5, speed=80)
    ]
    merge_backlog(
        spark,
        MessageTable(write_table(tmp_path / "longer.parquet", MESSAGES, messages)),
        compacted.path,
    )
    merged_rows = collect_sorted_rows(
        compacted.read(spark), "minute_bucket", "avg_speed", "record_count"
    )
    assert [row[1:] for row in merged_rows] == [
        (55, 1),
        (40, 5),
        (60, 1),
        (60, 1),
        (44, 1),
    ]


def test_backfill_overwrites_only_affected_date_partitions(spark, compacted, backlog):
    for _ in range(2):
        backfill_minutes(spark, backlog, compacted.path)
    assert (
        collect_sorted_rows(compacted.read(spark), "dt", "avg_speed")
        == [("2025-10-19", 55)] + [("2025-10-20", 60)] * 3
    )
