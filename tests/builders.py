"""Builders for small test inputs. All roads, locations and readings are synthetic."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

MESSAGES = "message_id bigint, arrived_at timestamp_ntz, payload string"
TRAFFIC_RESPONSE_SCHEMA = (
    "response_id bigint, road_id string, collected_at timestamp_ntz, body string"
)
WEATHER_RESPONSE_SCHEMA = (
    "response_id bigint, site string, collected_at timestamp_ntz, body string"
)

T0 = datetime(2025, 10, 20, 8)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<int>": pa.list_(pa.int32()),
    "array<double>": pa.list_(pa.float64()),
}


def at(seconds: float) -> datetime:
    return T0 + timedelta(seconds=seconds)


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_dataframe(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_table(path: Path, schema: str, rows) -> str:
    pq.write_table(create_arrow_table(schema, rows), path)
    return str(path)


def append_stream_file(source_dir: Path, table: pa.Table) -> str:
    """Add a Parquet file to a streaming source directory, with a later modification time than the previous files."""
    source_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(source_dir.iterdir()))
    staging_path = source_dir / ".incoming"
    pq.write_table(table, staging_path)
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(source_dir / f"part-{file_index:04}.parquet")
    return str(source_dir)


def collect_sorted_rows(df, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def evaluate_expression(spark, dtype: str, values, expression) -> list:
    """Evaluate an expression over a `value` column of the given values, returning the results in input order."""
    indexed_df = create_dataframe(
        spark, f"n int, value {dtype}", list(enumerate(values))
    )
    return [
        result
        for _, result in sorted(
            indexed_df.select("n", expression).collect(), key=lambda row: row.n
        )
    ]


def event(collected_at: datetime, **fields) -> str:
    """Build the JSON payload of a traffic or weather event."""
    defaults = {
        "road_id": "r1",
        "road_name": "High Street",
        "city": "Elm",
        "district": "North",
        "free_flow_speed": 60,
    }
    time_fields = {
        "collect_time": f"{collected_at:%Y-%m-%d %H:%M:%S}",
        "dt": f"{collected_at:%Y-%m-%d}",
    }
    return json.dumps(defaults | time_fields | fields, ensure_ascii=False)


def message(
    message_id: int, offset_seconds: float, delay: float = 1, **fields
) -> tuple:
    """Build a message with an event time `offset_seconds` after `T0` and an arrival time `delay` seconds later."""
    return message_id, at(offset_seconds + delay), event(at(offset_seconds), **fields)


def history_row(road_id: str | None, ts: datetime, speed, **fields) -> dict:
    speed_str = None if speed is None else str(speed)
    keys = {
        "road_id": road_id,
        "minute_bucket": f"{ts:%Y-%m-%d %H:%M:%S}",
        "dt": f"{ts:%Y-%m-%d}",
    }
    return (
        keys
        | {
            "avg_speed": speed_str,
            "record_count": 1,
            "api_count": 1,
            "estimated_count": 0,
        }
        | fields
    )


def forecast_row(ts: datetime, speed: float, **fields) -> dict:
    """Build an issued forecast for the 15-minute bucket at `ts`, with a prediction interval of +/- 5 km/h."""
    keys = {
        "road_id": "r1",
        "granularity": "15m",
        "predict_time": str(ts),
        "dt": f"{ts:%Y-%m-%d}",
    }
    run_metadata = {"horizon_minute": 30, "model_version": "1", "fallback_used": False}
    return (
        keys
        | run_metadata
        | {"pred_speed": speed, "lower_ci": speed - 5, "upper_ci": speed + 5}
        | fields
    )
