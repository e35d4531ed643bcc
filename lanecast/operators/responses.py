"""Flatten nested traffic and weather API responses into events. Supports batch and streaming DataFrames."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanecast.functions.clock import (
    format_date,
    format_compact_timestamp,
    format_time,
    parse_time,
)
from lanecast.functions.documents import (
    compact,
    get_array_element_json,
    build_json_message,
    parse_json_lossless,
    parse_json_fields,
    parse_json_object,
    unescape_surrogate_pairs,
)
from lanecast.functions.text import sanitize_filename
from lanecast.operators.relational import with_columns_evaluated_once, join_lookup
from lanecast.operators.roads import active_road_rows, deduplicate_roads
from lanecast.sources import schemas

_ARCHIVE_NAME_PATTERN = r"^(traffic|weather)_(?:(.+)_)?(\d{8}_\d{6})\.json\z"

# Maps each event column to its field path in the weather response.
_WEATHER_FIELDS = {
    "api_status": "status",
    "api_message": "message",
    "country": "result.location.country",
    "province": "result.location.province",
    "city": "result.location.city",
    "district": "result.location.name",
    "district_id": "result.location.id",
    "weather_text": "result.now.text",
    "temperature": "result.now.temp",
    "feels_like": "result.now.feels_like",
    "humidity": "result.now.rh",
    "wind_class": "result.now.wind_class",
    "wind_dir": "result.now.wind_dir",
    "precipitation_1h": "result.now.prec_1h",
    "clouds": "result.now.clouds",
    "visibility": "result.now.vis",
    "aqi": "result.now.aqi",
    "pm25": "result.now.pm25",
    "pm10": "result.now.pm10",
    "pressure": "result.now.pressure",
    "raw_collect_time": "result.now.uptime",
}


def is_json_object(body: Column | str) -> Column:
    """Return whether `body` is a single, complete JSON object."""
    return parse_json_object(body, schemas.struct_type(status=schemas.INT)).isNotNull()


def flatten_traffic(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each response into one row per road and congested section.

    A road without sections gets a single row with `section_no` 0. `passthrough_cols` are copied to every output row.
    """

    def extract_top_level_fields(response: Column) -> Column:
        return F.struct(
            response["status"].alias("api_status"),
            response["message"].alias("api_message"),
            response["description"].alias("description"),
            response["evaluation"]["status"].alias("overall_status"),
            response["evaluation"]["status_desc"].alias("overall_status_desc"),
            response["road_traffic"].alias("roads"),
        )

    # Expand the response into top-level columns first: Spark's nested column pruning fails on the steps below.
    top_level_fields = F.inline(
        F.transform(
            F.array(parse_json_object("body", schemas.TRAFFIC_RESPONSE_SCHEMA)),
            extract_top_level_fields,
        )
    )
    parsed = with_columns_evaluated_once(
        responses.select("*", top_level_fields), body=compact("body")
    )
    roads = parsed.select("*", F.posexplode("roads").alias("road_index", "entry"))
    roads = with_columns_evaluated_once(
        roads,
        raw_json_road=get_array_element_json(
            "body", "road_traffic", F.col("road_index"), F.col("entry")
        ),
    )
    sections = with_columns_evaluated_once(
        roads.drop("entry"),
        road=parse_json_fields("raw_json_road", schemas.TRAFFIC_ROAD_SCHEMA),
    ).select(
        "*",
        F.posexplode_outer("road.congestion_sections").alias("section_index", "entry"),
    )
    section_json = get_array_element_json(
        "raw_json_road", "congestion_sections", F.col("section_index"), F.col("entry")
    )
    sections = with_columns_evaluated_once(sections, raw_json_section=section_json)
    return with_columns_evaluated_once(
        sections,
        section=parse_json_fields("raw_json_section", schemas.TRAFFIC_SECTION_SCHEMA),
    ).select(
        "response_id",
        (F.col("road_index") + 1).alias("road_no"),
        F.coalesce(F.col("section_index") + 1, F.lit(0)).alias("section_no"),
        "road_id",
        "collected_at",
        "api_status",
        "api_message",
        "road.road_name",
        "description",
        "overall_status",
        "overall_status_desc",
        "section.section_desc",
        "section.road_type",
        "section.congestion_distance",
        "section.speed",
        F.col("section.status").alias("section_status"),
        "section.congestion_trend",
        F.col("body").alias("raw_json_full"),
        *(
            unescape_surrogate_pairs(name).alias(name)
            for name in ("raw_json_road", "raw_json_section")
        ),
        *passthrough_cols,
    )


def flatten_weather(responses: DataFrame) -> DataFrame:
    """Return one typed row per parseable response, with its body as `raw_json`. Missing nested fields become null."""
    parsed = with_columns_evaluated_once(
        responses, reply=parse_json_lossless("body", schemas.WEATHER_RESPONSE_SCHEMA)
    )
    return parsed.filter(F.col("reply").isNotNull()).select(
        "response_id",
        "site",
        "collected_at",
        *(
            F.col(f"reply.{field_path}").alias(name)
            for name, field_path in _WEATHER_FIELDS.items()
        ),
        compact("body").alias("raw_json"),
    )


def _with_event_metadata(df: DataFrame, data_type: str) -> DataFrame:
    return df.withColumns(
        {
            "source": F.lit(f"map_{data_type}"),
            "data_type": F.lit(data_type),
            "collect_time": format_time("collected_at"),
            "dt": format_date("collected_at"),
        }
    )


def traffic_events(responses: DataFrame, road_list: DataFrame) -> DataFrame:
    """Build events for pollable roads, enriched with the requested road's location and free-flow speed."""
    road_cols = ("city", "district", "center_lng", "center_lat", "free_flow_speed")
    roads = deduplicate_roads(
        active_road_rows(road_list)
        .filter("pollable")
        .select("road_id", *road_cols, "line_no")
    )
    # Join before exploding so that each body is shuffled once rather than once per section.
    events = flatten_traffic(
        join_lookup(responses, roads, "road_id", "inner"), *road_cols
    )
    return _with_event_metadata(events, "traffic").select(
        "response_id", "road_no", "section_no", *schemas.TRAFFIC_EVENT_SCHEMA.names
    )


def weather_events(responses: DataFrame) -> DataFrame:
    """Build one event per parseable response, with `response_id` and `site` as the leading columns."""
    return _with_event_metadata(flatten_weather(responses), "weather").select(
        "response_id", "site", *schemas.WEATHER_EVENT_SCHEMA.names
    )


def to_json_payloads(events: DataFrame, event_schema: StructType) -> DataFrame:
    """Serialise each event to a single-line JSON `payload`."""
    message = build_json_message(
        schemas.flat_fields(event_schema), schemas.nested_fields(event_schema)
    )
    return events.select(message.alias("payload"))


def _road_labels(road_list: DataFrame) -> DataFrame:
    """Return the `label` used in file names for each active road that has a name."""
    road_names = deduplicate_roads(
        active_road_rows(road_list).select("road_id", "road_name", "line_no")
    )
    return road_names.filter(F.col("road_name") != "").select(
        "road_id", sanitize_filename("road_name").alias("label")
    )


def build_archive_entries(
    traffic: DataFrame, weather: DataFrame, road_list: DataFrame
) -> DataFrame:
    """Build an entry for every non-null body, parseable or not, with a safe file name from its road and timestamp."""
    labelled_traffic = join_lookup(
        traffic, _road_labels(road_list), "road_id"
    ).withColumns(
        {"kind": F.lit("traffic"), "label": F.coalesce("label", F.lit("unknown_road"))}
    )
    responses = labelled_traffic.unionByName(
        weather.withColumn("kind", F.lit("weather")), allowMissingColumns=True
    )
    stem = F.concat_ws(
        "_", "kind", "label", format_compact_timestamp("collected_at", "_")
    )
    return responses.filter(F.col("body").isNotNull()).select(
        "kind",
        "response_id",
        F.coalesce("road_id", "site").alias("asked_for"),
        "collected_at",
        F.concat(stem, F.lit(".json")).alias("archive_name"),
        "body",
        format_date("collected_at").alias("dt"),
    )


def documents_to_archive_entries(
    documents: DataFrame, road_list: DataFrame
) -> DataFrame:
    """Build archive entries from single-response files named as in `build_archive_entries`.

    Kind, timestamp and road are parsed from the file name. The road is null unless exactly one road has that label.
    Files that do not match the naming pattern are ignored.
    """
    kind, label, compact_ts = (
        F.regexp_extract("file_name", _ARCHIVE_NAME_PATTERN, group)
        for group in (1, 2, 3)
    )
    formatted_ts = F.regexp_replace(
        compact_ts, r"(....)(..)(..)_(..)(..)(..)", "$1-$2-$3 $4:$5:$6"
    )
    parsed = documents.withColumns(
        {"kind": kind, "label": label, "collected_at": parse_time(formatted_ts)}
    )
    unique_road_id = F.when(F.count("*") == 1, F.min("road_id"))
    roads = (
        _road_labels(road_list).groupBy("label").agg(unique_road_id.alias("asked_for"))
    )
    return join_lookup(
        parsed.filter(F.isnotnull("collected_at")), roads, "label"
    ).select(
        "kind",
        F.xxhash64("path").alias("response_id"),
        "asked_for",
        "collected_at",
        F.col("file_name").alias("archive_name"),
        "body",
        format_date("collected_at").alias("dt"),
    )


def archive_listing(entries: DataFrame) -> DataFrame:
    """List each archive entry with its body size in bytes and the number of entries sharing its file name."""
    duplicate_names = (
        entries.groupBy("archive_name")
        .agg(F.count("*").alias("same_name"))
        .filter(F.col("same_name") > 1)
    )
    body_sizes = entries.select(
        "kind",
        "response_id",
        "archive_name",
        F.octet_length("body").cast("long").alias("body_bytes"),
    )
    return (
        join_lookup(body_sizes, duplicate_names, "archive_name")
        .fillna({"same_name": 1})
        .select(*body_sizes.columns, "same_name")
    )


def polling_report(responses: DataFrame) -> DataFrame:
    """Count responses by outcome (unreadable, productive, refused or empty) and records produced per polling round."""
    response = F.col("reply")

    def add_record_count(acc: Column, road_json: Column) -> Column:
        sections = parse_json_fields(road_json, schemas.TRAFFIC_ROAD_SCHEMA)[
            "congestion_sections"
        ]
        return acc + F.greatest(F.array_size(sections), F.lit(1))

    partial_schema = schemas.struct_type(
        status=schemas.LONG,
        road_traffic=schemas.TRAFFIC_RESPONSE_SCHEMA["road_traffic"].dataType,
    )
    parsed = with_columns_evaluated_once(
        responses, reply=parse_json_object("body", partial_schema)
    )
    parsed = with_columns_evaluated_once(
        parsed,
        rows=F.coalesce(
            F.aggregate(response["road_traffic"], F.lit(0), add_record_count), F.lit(0)
        ),
    )
    outcome = (
        F.when(response.isNull(), "unreadable")
        .when(F.col("rows") > 0, "productive")
        .when(response["status"] != 0, "refused")
        .otherwise("empty_replies")
    )
    return parsed.groupBy("collected_at").agg(
        F.count("*").alias("responses"),
        F.count_distinct("road_id").alias("roads"),
        *(
            F.count_if(outcome == name).alias(name)
            for name in ("unreadable", "productive", "refused", "empty_replies")
        ),
        F.sum("rows").alias("records"),
    )
