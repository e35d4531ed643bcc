"""Small synthetic versions of all input tables for edge-case tests, with deliberately corrupted text and JSON.

Values are sampled from short lists of ties, boundary values and invalid values, so rare combinations occur often.
"""

import json
import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lanecast.operators.registry import TERMS
from lanecast.sources.inputs import FORECAST_SCHEMA, HISTORY_SCHEMA, ROAD_LIST_SCHEMA
from tests.builders import (
    MESSAGES,
    TRAFFIC_RESPONSE_SCHEMA,
    WEATHER_RESPONSE_SCHEMA,
    event,
    history_row,
    write_table,
)

NOW = datetime(2025, 10, 22, 8, 30)

_ROADS = ["a", "A", "002", "2", "a:b", "环𠮷", "ｚ", "", " a", None]
_NAMES = ["Ring", 'Say "hi", then\r\ngo\\', " padded ", "𠮷/路 ²", "", None]
_CITIES = ["Elm", "Elm", "Elm", "Oak", "", None]
_BAD_TIMES = [
    "2025-10-22 8:00:00",
    "2025-10-22T08:00:00",
    "2025-02-30 08:00:00",
    "2025-10-22 08:00:00\n",
    "",
    None,
]
_BAD_BODIES = [
    None,
    "",
    "[]",
    "null",
    "<html>",
    '{"status": 0',
    '{"status": 0} x',
    '[{"status": 0}]',
    "{}",
]
_BAD_SPEEDS = [
    None,
    "",
    "NaN",
    "n/a",
    "1e999",
    "60d",
    "0x10",
    " 41.5 ",
    "4.25E1",
    "+.5",
    "-3",
    "151",
]
_STATUS_DESCRIPTIONS = ["严重拥堵", "拥堵", "缓行", "畅通", "通畅", "未知", None]
_STATUS_CODES = [1, 2, 3, 3, 4, 4, 0, 9, None, "3", 2.5, 2**40]


def write_edge_case_tables(output_dir: Path, seed: int = 1) -> str:
    draw = random.Random(seed)
    tables = {
        "road_list": (ROAD_LIST_SCHEMA, _generate_road_list(draw)),
        "speed_history": (HISTORY_SCHEMA, _generate_history(draw)),
        "issued_forecasts": (FORECAST_SCHEMA, _generate_forecasts(draw)),
        "traffic_messages": (
            MESSAGES,
            _generate_messages(draw, _generate_traffic_fields),
        ),
        "weather_messages": (
            MESSAGES,
            _generate_messages(draw, _generate_weather_fields),
        ),
        "traffic_responses": (
            TRAFFIC_RESPONSE_SCHEMA,
            _generate_responses(draw, _ROADS, _generate_traffic_body),
        ),
        "weather_responses": (
            WEATHER_RESPONSE_SCHEMA,
            _generate_responses(draw, ["1,2", "1, 2", ""], _generate_weather_body),
        ),
        "calendar_days": (
            "cal_date date, day_type string, holiday_name string",
            _generate_calendar(draw),
        ),
    }
    for name, (schema, rows) in tables.items():
        write_table(
            output_dir / f"{name}.parquet", schema, draw.sample(rows, len(rows))
        )
    pq.write_table(
        pa.Table.from_pylist(_generate_saved_models(draw)),
        output_dir / "saved_models.parquet",
    )
    return str(output_dir)


def _generate_road_list(draw: random.Random) -> list[dict]:
    return [
        {
            "line_no": line_no,
            "road_id": draw.choice(
                [*_ROADS, "\tdense　", "daily", "stuck", "listed only"]
            ),
            "road_name": draw.choice(_NAMES),
            "city": draw.choice(_CITIES),
            "center_lng": draw.choice(
                ["179.996", "-179.997", "180", "179.996", " 179.99", "181", "east"]
            ),
            "center_lat": draw.choice(["10", "10.004", "10.004", "1.0008e1", None]),
            "free_flow_speed": draw.choice(
                ["60", "60.0", " 80\t", "100", "200", "0", "-10", "tbd", "NaN", None]
            ),
            "is_active": draw.choice(["1", "1", " 1 ", None, "0", "", "true"]),
        }
        for line_no in range(1, 60)
    ]


def _generate_history(draw: random.Random) -> list[dict]:
    # Per road: interval in minutes, first and last row in minutes before NOW, and the fraction of missing rows.
    series_specs = {
        "dense": (1, 1700, -40, 0.05),
        "daily": (15, 22 * 1440, -150, 0.1),
        "a": (15, 9 * 1440, 1470, 0.1),
        "A": (60, 22 * 1440, -120, 0.5),
        "002": (5, 3000, 0, 0.3),
        "2": (15, 95 * 15, 0, 0),
        "a:b": (1, 94, 0, 0),
        "环𠮷": (15, 12 * 1440, 8 * 1440, 0.1),
        "ｚ": (1, 21 * 1440 + 1, 21 * 1440, 0),
        "": (61, 2000, 0, 0),
        None: (60, 500, 0, 0),
    }
    rows = []
    for road_id, (step, first, last, missing_rate) in series_specs.items():
        for minutes_ago in range(first, last - 1, -step):
            for _ in range(
                draw.choice([1, 1, 1, 2, 3]) if draw.random() >= missing_rate else 0
            ):
                speed = round(
                    40
                    + 15 * math.sin(minutes_ago / 229)
                    + draw.gauss(0, 4)
                    - 30 * (draw.random() < 0.02)
                )
                fields = {
                    "road_name": draw.choice(_NAMES),
                    "city": draw.choice(_CITIES),
                    "district": draw.choice(["North", None]),
                    "record_count": draw.choice([None, 0, 1, 2, 2]),
                    "api_count": draw.choice([None, 0, 1]),
                    "free_flow_speed": draw.choice([None, None, "55", "0", "x"]),
                }
                if missing_rate and draw.random() < 0.02:
                    fields["minute_bucket"] = draw.choice(
                        [*_BAD_TIMES, "2025-10-22 08:00:30"]
                    )
                if draw.random() < 0.01:
                    fields["dt"] = draw.choice(["", "2024-01-01", "a/b=c%20"])
                if missing_rate and draw.random() < 0.05:
                    speed = draw.choice(_BAD_SPEEDS)
                rows.append(
                    history_row(
                        road_id, NOW - timedelta(minutes=minutes_ago), speed, **fields
                    )
                )
    rows += [
        history_row("stuck", NOW - timedelta(minutes=15 * n), 30, city="Oak")
        for n in range(300)
        if n % 150 > 4
    ]
    rows += [history_row("silent", NOW - timedelta(minutes=n), None) for n in (5, 2000)]
    return rows


def _generate_forecasts(draw: random.Random) -> list[dict]:
    rows = []
    for _ in range(600):
        target_ts = NOW + timedelta(
            minutes=draw.choice(
                [-1455, -1440, -60, -45, -30, -29, -15, 0, 15, 30, 120, 135]
            )
        )
        rows.append(
            {
                "road_id": draw.choice(["a", "A", "002", "dense", "daily", ""]),
                "road_name": draw.choice(_NAMES),
                "predict_time": draw.choice(
                    [str(target_ts)] * 20 + _BAD_TIMES[:-1] + ["2025-10-22 08:00:30"]
                ),
                "horizon_minute": draw.choice([15, 30]),
                "granularity": draw.choice(["15m", "15m", "15m", "1m", "5m", ""]),
                "pred_speed": draw.choice([30.0, 41.5, 55.0, math.nan, math.inf, None]),
                "pred_congestion_index": draw.choice([0.25, None]),
                "lower_ci": draw.choice([20.0, 30.0, 45.0, -math.inf, None]),
                "upper_ci": draw.choice([30.0, 60.0, 60.0, math.inf, None]),
                "model_version": draw.choice(["20251022070000", "fallback"]),
                "fallback_used": draw.random() < 0.3,
                "dt": draw.choice([str(target_ts.date()), "2025-01-01"]),
            }
        )
    return rows + rows[:50]


def _generate_traffic_fields(draw: random.Random) -> dict:
    return {
        "road_id": draw.choice(_ROADS + ["a", "002"] * 4),
        "road_name": draw.choice(_NAMES),
        "district": draw.choice(["North", "", None]),
        "speed": draw.choice([0, 12.5, 30, 30, 150, 150.1, -0.1, "45.5", None]),
        "free_flow_speed": draw.choice([60, 60, 60, 0, -10, 200, None]),
        "overall_status": draw.choice(_STATUS_CODES),
        "overall_status_desc": draw.choice(_STATUS_DESCRIPTIONS),
        "section_status": draw.choice(_STATUS_CODES),
        "section_desc": draw.choice(["east", "west", 7, None]),
        "congestion_distance": draw.choice([100, 900, "5", None]),
        "raw_json_road": draw.choice(
            [{"road_name": "𠮷\\uD842\\uDFB7", "extra": [1, None]}, None]
        ),
    }


def _generate_weather_fields(draw: random.Random) -> dict:
    return {
        "weather_text": draw.choice(
            ["rain", " rain ", "sun", "  ", 'a,\n"b"\r', "#", "", None]
        ),
        "temperature": draw.choice([-3.5, 20, 999999, "20", None]),
        "humidity": draw.choice([50, 61.5, 999999]),
        "precipitation_1h": draw.choice([0, 0, 0, 2.5, 2.6, -1, 999999, None]),
        "visibility": draw.choice([800, 999999, None]),
        "aqi": draw.choice([30, 90, None]),
        "raw_collect_time": draw.choice(["20251022080000", 20251022080000, True]),
    }


def _generate_messages(draw: random.Random, generate_fields) -> list[tuple]:
    messages = []
    for _ in range(500):
        collected_at = NOW + timedelta(
            seconds=300 * draw.randrange(-30, 6) + draw.choice([0, 0, 0, 1, 120, 121])
        )
        bad_fields = draw.choice(
            [{}] * 12
            + [
                {"collect_time": draw.choice(_BAD_TIMES)},
                {"dt": draw.choice(["", None])},
            ]
        )
        payload = event(
            collected_at,
            city=draw.choice(_CITIES),
            **generate_fields(draw),
            **bad_fields,
        )
        payload = draw.choice(_BAD_BODIES) if draw.random() < 0.08 else payload
        arrived_at = collected_at + timedelta(
            seconds=draw.choice(
                [0, 0.5, 5, 5, 300, 600, 600.000001, -0.001, -9000, 4000]
            )
        )
        for _ in range(draw.choice([1, 1, 1, 2, 3])):
            messages.append((arrived_at, payload))
            arrived_at += timedelta(seconds=draw.choice([0, 1, 400, 600, 600.000001]))
    return [
        (message_id, *message)
        for message_id, message in enumerate(draw.sample(messages, len(messages)))
    ]


def _generate_traffic_body(draw: random.Random) -> dict:
    def make_section() -> dict:
        return {
            "section_desc": draw.choice(_NAMES),
            "speed": draw.choice([20, 35.5, "9", 200]),
            "status": pick_status(),
        }

    def pick_status():
        return draw.choice(_STATUS_CODES)

    def make_road() -> dict:
        sections = draw.choice(
            [None, [], "none", [make_section()], [make_section(), {}, make_section()]]
        )
        return draw.choice([{"congestion_sections": sections}] * 4 + [{}]) | {
            "road_name": draw.choice(_NAMES)
        }

    return {
        "status": draw.choice([0, 0, 302, "302", None]),
        "evaluation": draw.choice(
            [
                {
                    "status": pick_status(),
                    "status_desc": draw.choice(_STATUS_DESCRIPTIONS),
                }
            ]
            * 3
            + [None, "ok", []]
        ),
        "road_traffic": draw.choice(
            [None, [], {}, [make_road()], [make_road()], [make_road(), make_road()]]
        ),
        "description": draw.choice(_NAMES),
    }


def _generate_weather_body(draw: random.Random) -> dict:
    weather = {
        "text": draw.choice(_NAMES),
        "temp": draw.choice([3, 3.5, "3"]),
        "rh": draw.choice([5, 5.5, 999999]),
    }
    return {
        "status": 0,
        "result": draw.choice(
            [None, [], {"now": weather}, {"now": weather, "location": {"id": 900}}]
        ),
    }


def _generate_responses(
    draw: random.Random, request_keys: list, generate_body
) -> list[tuple]:
    return [
        (
            response_id,
            draw.choice(request_keys),
            NOW
            + timedelta(
                seconds=300 * draw.randrange(-20, 2) + draw.choice([0, 0, 0.5, 59, 60])
            ),
            (
                draw.choice(_BAD_BODIES)
                if draw.random() < 0.2
                else json.dumps(generate_body(draw), indent=2, ensure_ascii=False)
            ),
        )
        for response_id in range(300)
    ]


def _generate_saved_models(draw: random.Random) -> list[dict]:
    coef_values = [0.5, -0.7, 0.0, 1.0, -1.0] * 4 + [1.5, math.nan, None]
    models = [
        {
            "road_id": road_id,
            "granularity": granularity,
            "model_version": f"202510{day}000000",
            "freq": f"{granularity}in",
            "samples": 100,
            "missing_rate": 0.0,
            "coef": (
                {term: draw.choice(coef_values) for term in TERMS}
                if draw.random() < 0.9
                else None
            ),
        }
        for road_id in ("a", "dense", "daily", "stuck", "环𠮷", "retired")
        for granularity in ("15m", "1m", "5m")
        for day in (10, 20, 30)
    ]
    return models + models[:9]


def _generate_calendar(draw: random.Random) -> list[tuple]:
    days = (date(2025, 9, 25) + timedelta(days=n) for n in range(30))
    day_types = ["workday", "weekend", "holiday", "makeup_workday"]
    return [(day, draw.choice(day_types), None) for day in days if draw.random() < 0.8]
