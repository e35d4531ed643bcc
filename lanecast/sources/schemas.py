"""Schemas for API responses and for the flattened events on the traffic and weather topics."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
NUMBER = DoubleType()
TIME = TimestampNTZType()


def struct_type(**fields: DataType) -> StructType:
    """Build a StructType with nullable fields."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def to_ddl(schema: StructType) -> str:
    """Format a schema as a DDL string (`name type, ...`). Unlike `StructType.toDDL`, this needs no SparkSession."""
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )


MESSAGE_SCHEMA = struct_type(message_id=LONG, arrived_at=TIME, payload=TEXT)
LANDED_TRAFFIC_SCHEMA = struct_type(
    response_id=LONG, road_id=TEXT, collected_at=TIME, body=TEXT
)
LANDED_WEATHER_SCHEMA = struct_type(
    response_id=LONG, site=TEXT, collected_at=TIME, body=TEXT
)

# Roads and sections are first read as JSON strings so that events retain the raw JSON, including unknown fields.
TRAFFIC_RESPONSE_SCHEMA = struct_type(
    status=INT,
    message=TEXT,
    description=TEXT,
    evaluation=struct_type(status=INT, status_desc=TEXT),
    road_traffic=ArrayType(TEXT),
)
TRAFFIC_ROAD_SCHEMA = struct_type(road_name=TEXT, congestion_sections=ArrayType(TEXT))
TRAFFIC_SECTION_SCHEMA = struct_type(
    section_desc=TEXT,
    road_type=INT,
    congestion_distance=INT,
    speed=NUMBER,
    status=INT,
    congestion_trend=TEXT,
)

WEATHER_RESPONSE_SCHEMA = struct_type(
    status=INT,
    message=TEXT,
    result=struct_type(
        location=struct_type(
            country=TEXT, province=TEXT, city=TEXT, name=TEXT, id=TEXT
        ),
        now=struct_type(
            text=TEXT,
            temp=NUMBER,
            feels_like=NUMBER,
            rh=INT,
            wind_class=TEXT,
            wind_dir=TEXT,
            prec_1h=NUMBER,
            clouds=INT,
            vis=INT,
            aqi=INT,
            pm25=INT,
            pm10=INT,
            pressure=INT,
            uptime=TEXT,
        ),
    ),
)

_COMMON_EVENT_FIELDS = dict(
    source=TEXT,
    data_type=TEXT,
    api_status=INT,
    api_message=TEXT,
    collect_time=TEXT,
    dt=TEXT,
)

TRAFFIC_EVENT_SCHEMA = struct_type(
    **_COMMON_EVENT_FIELDS,
    road_id=TEXT,
    city=TEXT,
    district=TEXT,
    center_lng=TEXT,
    center_lat=TEXT,
    free_flow_speed=NUMBER,
    road_name=TEXT,
    description=TEXT,
    overall_status=INT,
    overall_status_desc=TEXT,
    section_desc=TEXT,
    road_type=INT,
    congestion_distance=INT,
    speed=NUMBER,
    section_status=INT,
    congestion_trend=TEXT,
    raw_json_full=TEXT,
    raw_json_road=TEXT,
    raw_json_section=TEXT,
)

# A traffic event with additional lineage fields.
TRACED_TRAFFIC_EVENT_SCHEMA = StructType(
    [
        *struct_type(response_id=LONG, road_no=INT, section_no=INT, edition=INT),
        *TRAFFIC_EVENT_SCHEMA,
    ]
)

WEATHER_EVENT_SCHEMA = struct_type(
    **_COMMON_EVENT_FIELDS,
    country=TEXT,
    province=TEXT,
    city=TEXT,
    district=TEXT,
    district_id=TEXT,
    weather_text=TEXT,
    temperature=NUMBER,
    feels_like=NUMBER,
    humidity=INT,
    wind_class=TEXT,
    wind_dir=TEXT,
    precipitation_1h=NUMBER,
    clouds=INT,
    visibility=INT,
    aqi=INT,
    pm25=INT,
    pm10=INT,
    pressure=INT,
    raw_collect_time=TEXT,
    raw_json=TEXT,
)


def nested_fields(event_schema: StructType) -> list[str]:
    """Return the names of the fields that hold raw JSON from the original response."""
    return [name for name in event_schema.names if name.startswith("raw_json")]


def flat_fields(event_schema: StructType) -> list[str]:
    """Return the names of the fields that hold scalar values rather than raw JSON."""
    return [
        name for name in event_schema.names if name not in nested_fields(event_schema)
    ]
