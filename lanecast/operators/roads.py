"""Clean and validate the manually maintained road list: polling status, locations and free-flow speeds."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanecast.functions.geo import is_valid_position
from lanecast.functions.text import parse_decimal, strip
from lanecast.functions.traffic import SPEED_MAX
from lanecast.operators.relational import max_row_per_key, join_lookup

_TEXT_COLUMNS = (
    "road_id",
    "road_name",
    "city",
    "district",
    "center_lng",
    "center_lat",
    "display_order",
    "remark",
)


def _clean_road_list(road_list: DataFrame) -> DataFrame:
    return road_list.select(
        "line_no",
        *(F.coalesce(strip(name), F.lit("")).alias(name) for name in _TEXT_COLUMNS),
        parse_decimal(strip("free_flow_speed")).alias("free_flow_speed"),
        F.coalesce(strip("is_active"), F.lit("1")).alias("is_active"),
    )


def active_road_rows(road_list: DataFrame) -> DataFrame:
    """Return cleaned active rows, treating a null flag as active. Only roads with a name are `pollable`."""
    active = _clean_road_list(road_list).filter(F.col("is_active") == "1")
    return active.drop("is_active").withColumn("pollable", F.col("road_name") != "")


def deduplicate_roads(roads: DataFrame) -> DataFrame:
    """Deduplicate by `road_id`, keeping the last row in the file, which is the latest edit."""
    return max_row_per_key(roads, ["road_id"], ["line_no"])


def free_flow_speeds(road_list: DataFrame) -> DataFrame:
    """Return each road's last positive free-flow speed and its line number. Includes inactive roads."""
    valid_roads = _clean_road_list(road_list).filter(
        (F.col("road_id") != "") & (F.col("free_flow_speed") > 0)
    )
    return deduplicate_roads(
        valid_roads.select("road_id", "free_flow_speed", "line_no")
    )


def road_locations(road_list: DataFrame) -> DataFrame:
    """Return one row per active road, with `lng` and `lat` both null unless they form a valid position."""
    lng = parse_decimal("center_lng")
    lat = parse_decimal("center_lat")
    roads = active_road_rows(road_list).filter(F.col("road_id") != "")
    return deduplicate_roads(
        roads.select(
            "road_id",
            "road_name",
            "city",
            "district",
            F.when(is_valid_position(lng, lat), lng).alias("lng"),
            F.when(is_valid_position(lng, lat), lat).alias("lat"),
            "line_no",
        )
    ).drop("line_no")


def listed_road_ids(road_list: DataFrame) -> DataFrame:
    """Return each distinct non-empty `road_id`, flagged as `active` if any of its rows is active."""
    roads = _clean_road_list(road_list).filter(F.col("road_id") != "")
    return roads.groupBy("road_id").agg(
        F.bool_or(F.col("is_active") == "1").alias("active")
    )


def audit_road_list(road_list: DataFrame) -> DataFrame:
    """Return a data quality report for the road list's maintainers, with one row per line and failed check."""
    roads = _clean_road_list(road_list)
    speed = F.col("free_flow_speed")
    positive_speed = F.when(speed > 0, speed)
    duplicates = (
        roads.filter(F.col("road_id") != "")
        .groupBy("road_id")
        .agg(
            (F.count("*") > 1).alias("repeated"),
            (F.min(positive_speed) != F.max(positive_speed)).alias("conflicting"),
        )
        .filter("repeated")
    )
    failure_conditions = {
        "missing_id": F.col("road_id") == "",
        "missing_name": F.col("road_name") == "",
        "repeated_id": F.col("repeated"),
        "bad_free_flow": positive_speed.isNull() | (speed > SPEED_MAX),
        "conflicting_free_flow": F.col("conflicting"),
        "bad_position": ~is_valid_position(
            parse_decimal("center_lng"), parse_decimal("center_lat")
        ),
        "bad_active_flag": ~F.col("is_active").isin("0", "1"),
    }
    problems = F.array_compact(
        F.array(
            *(F.when(condition, name) for name, condition in failure_conditions.items())
        )
    )
    return join_lookup(roads, duplicates, "road_id").select(
        "line_no", F.explode(problems).alias("problem"), "road_id"
    )
