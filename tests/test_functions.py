"""Edge-case tests for column expressions. The malformed text and JSON inputs are synthetic."""

import json
from datetime import datetime, time

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from lanecast.functions import arrays, clock, documents, geo, numeric, text, traffic
from lanecast.sources.schemas import INT, NUMBER, TEXT, struct_type
from tests.builders import evaluate_expression, create_dataframe

# This local time does not exist in the test session's time zone because daylight saving time starts that night.
IN_DAYLIGHT_SAVING_GAP = datetime(2025, 3, 9, 2, 37, 5)


def test_timestamp_parsing_requires_exact_format(spark):
    invalid = [
        "2026-4-17 08:31:00",
        "2026-04-17T08:31:00",
        "2026-02-30 08:31:00",
        "2026-04-17 24:00:00",
        "xx",
        None,
    ]
    invalid += [
        " 2026-04-17 08:31:00",
        "2026-04-17 08:31:00\n",
        "2026-04-17 08:31:00Z",
        "2026-04-17 08:31:60",
    ]
    values = ["2026-04-17 08:31:00", "2026-04-17 08:31:05", *invalid]
    aligned_ts = datetime(2026, 4, 17, 8, 31)
    unaligned_ts = datetime(2026, 4, 17, 8, 31, 5)
    assert evaluate_expression(spark, "string", values, clock.parse_time("value")) == [
        aligned_ts,
        unaligned_ts,
    ] + [None] * len(invalid)
    assert evaluate_expression(
        spark, "string", values, clock.parse_minute("value")
    ) == [aligned_ts, None] + [None] * len(invalid)


def test_clock_functions_ignore_session_time_zone(spark):
    results = F.struct(
        clock.format_time("value"),
        clock.format_minute("value"),
        clock.format_compact_timestamp("value", "_"),
        clock.bin_start("value", 15),
        clock.quarter_hour_of_day("value"),
        clock.from_event_time(clock.to_event_time("value")),
    )
    assert tuple(
        evaluate_expression(spark, "timestamp_ntz", [IN_DAYLIGHT_SAVING_GAP], results)[
            0
        ]
    ) == (
        "2025-03-09 02:37:05",
        "2025-03-09 02:37:00",
        "20250309_023705",
        datetime(2025, 3, 9, 2, 30),
        10,
        IN_DAYLIGHT_SAVING_GAP,
    )


def test_bin_start_rounds_down_before_unix_epoch(spark):
    starts = evaluate_expression(
        spark,
        "timestamp_ntz",
        [datetime(1969, 12, 31, 23, 59, 59)],
        clock.bin_start("value", 15),
    )
    assert starts == [datetime(1969, 12, 31, 23, 45)]


@pytest.mark.parametrize(
    ("windows", "expected"),
    [
        (clock.PEAK_WINDOWS, [False, True, True, False, False]),
        ("x-y, 7:00 - 09:00,,08:00", [False, True, True, False, False]),
        ("22:00-02:00", [False] * 5),
        ("", [False] * 5),
    ],
)
def test_peak_window_bounds_are_inclusive(spark, windows, expected):
    times = [time(6, 59, 59), time(7), time(9), time(9, 0, 1), time(23)]
    timestamps = [
        datetime.combine(datetime(2026, 4, 17), time_of_day) for time_of_day in times
    ]
    assert (
        evaluate_expression(
            spark, "timestamp_ntz", timestamps, clock.is_peak("value", windows)
        )
        == expected
    )


def test_parse_decimal_accepts_only_finite_decimals(spark):
    valid = {"45": 45, " -4.5 ": -4.5, "+.5": 0.5, "5.": 5, "4.25E1": 42.5}
    invalid = [
        "",
        "NaN",
        "inf",
        "Infinity",
        "1e999",
        "60d",
        "60km/h",
        "0x10",
        "1,5",
        "４５",
        ".",
        None,
    ]
    assert evaluate_expression(
        spark, "string", [*valid, *invalid], text.parse_decimal("value")
    ) == [*valid.values()] + [None] * len(invalid)


def test_strip_and_sanitize_filename(spark):
    assert evaluate_expression(
        spark, "string", ["\t a  b　\n", " ", None], text.strip("value")
    ) == ["a  b", "", None]
    assert evaluate_expression(
        spark, "string", ["环路/A-1_²", "a 🚗."], text.sanitize_filename("value")
    ) == ["环路_A-1_²", "a___"]


def test_clip_preserves_null(spark):
    assert evaluate_expression(
        spark, "double", [-1, 5, 151, None], numeric.clip("value", 0, 150)
    ) == [0, 5, 150, None]


def test_congestion_index(spark):
    assert evaluate_expression(
        spark, "double", [0, 30, 60, 90], traffic.congestion_index("value", F.lit(60.0))
    ) == [1, 0.5, 0, 0]
    assert evaluate_expression(
        spark, "double", [0, None], traffic.congestion_index(F.lit(10.0), "value")
    ) == [0, None]


def test_json_type_mismatch_does_not_affect_other_fields(spark):
    cases = {
        '{"i": "3", "d": "45.5", "s": "x"}': (None, None, "x"),
        '{"i": 4.5, "d": 45, "s": 12}': (None, 45.0, "12"),
        '{"i": 2147483648, "d": "NaN", "s": {"c": [1, 2]}}': (
            None,
            None,
            '{"c":[1,2]}',
        ),
        '{"I": 1, "other": {"i": 2}}': (None, None, None),
    }
    parsed = evaluate_expression(
        spark,
        "string",
        cases,
        documents.parse_json_object("value", struct_type(i=INT, d=NUMBER, s=TEXT)),
    )
    assert list(map(tuple, parsed)) == list(cases.values())


def _is_json_object(candidate: str) -> bool:
    try:
        return isinstance(json.loads(candidate), dict)
    except ValueError:
        return False


_KEYS = st.sampled_from(["i", "s", "other"])
_JSON = st.recursive(
    st.none() | st.integers() | st.text(max_size=4),
    lambda children: st.lists(children, max_size=2) | st.dictionaries(_KEYS, children),
    max_leaves=6,
)


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.dictionaries(_KEYS, _JSON) | _JSON, min_size=10, max_size=20))
def test_parse_json_object_requires_single_complete_object(spark, values):
    payloads = [json.dumps(value) for value in values]
    candidates = [
        payload[:end] for payload in payloads for end in range(len(payload) + 1)
    ]
    candidates += [
        payload[start:] for payload in payloads for start in range(len(payload))
    ]
    candidates += [
        payload + suffix
        for payload in payloads
        for suffix in (" \n", "}", "]", ",", ",{}", "{}", " x", ',"i":1')
    ]
    is_parseable = documents.parse_json_object(
        "value", struct_type(i=INT, s=TEXT)
    ).isNotNull()
    results = evaluate_expression(spark, "string", candidates, is_parseable)
    assert [
        candidate
        for candidate, result in zip(candidates, results, strict=True)
        if result != _is_json_object(candidate)
    ] == []


def test_compact_json_is_equivalent_and_unescaped(spark):
    document = {
        "name": "𠮷 路 🚗",
        "literal": "\\uD842\\uDFB7",
        "lines": "a\nb",
        "n": [45.0, None],
    }
    (compacted,) = evaluate_expression(
        spark, "string", [json.dumps(document, indent=2)], documents.compact("value")
    )
    assert compacted == json.dumps(document, ensure_ascii=False, separators=(",", ":"))


def test_array_statistics(spark):
    samples = [[3.0], [4.0, 1.0], [5.0, 1.0, 9.0, 2.0, 2.0]]
    stats = F.array(
        arrays.mean("value"),
        arrays.median("value"),
        arrays.quantiles("value", high=0.9)["high"],
    )
    results = evaluate_expression(spark, "array<double>", [*samples, []], stats)
    np.testing.assert_allclose(
        results[:-1],
        [[np.mean(sample), *np.quantile(sample, [0.5, 0.9])] for sample in samples],
    )
    assert results[-1] == [None] * 3
    assert evaluate_expression(
        spark, "array<double>", samples, arrays.tail("value", 2)
    ) == [[3], [4, 1], [2, 2]]


def test_great_circle_distance_across_antimeridian_and_pole(spark):
    coordinates_df = create_dataframe(
        spark,
        "a double, b double, c double, d double",
        [(179.5, 0, -179.5, 0), (0, 89.5, 180, 89.5)],
    )
    distance = geo.great_circle_distance(
        geo.to_cartesian("a", "b"), geo.to_cartesian("c", "d")
    )
    meters_per_degree = np.radians(1) * geo.EARTH_RADIUS_M
    assert [
        row[0] for row in coordinates_df.select(distance).collect()
    ] == pytest.approx([meters_per_degree] * 2)
