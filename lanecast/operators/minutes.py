"""The minute table: one average speed per road and minute, with the counts needed to merge averages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.clock import parse_minute
from lanecast.functions.numeric import EPSILON, clip
from lanecast.functions.text import parse_decimal
from lanecast.functions.traffic import MEASURED_SOURCE, SPEED_MAX, SPEED_MIN
from lanecast.operators.relational import estimate_partition_count

MINUTE_KEY = ("dt", "minute_bucket", "city", "district", "road_id", "road_name")
COUNTS = ("record_count", "api_count", "estimated_count")
MEASURES = ("avg_speed", *COUNTS)

# Range partitioning on this key splits a skewed day or road and co-locates similar rows, shrinking shuffles and files.
_STORED_SORT_KEY = ("dt", "road_id", "minute_bucket")
# Struct aggregates are sort-based, and sorting is fastest when the key starts with the strings that differ earliest.
_SORT_KEY = ("road_id", "minute_bucket", "dt", "city", "district", "road_name")


def minute_averages(
    readings: DataFrame, *window: Column, traced: bool = False
) -> DataFrame:
    """Average the readings of each road and minute, counting measured and estimated ones.

    Streaming callers also pass the minute as an event-time `window`, so the watermark can finalise the groups.
    If `traced` is set, the `message_digest` of each reading is collected into `messages`.
    """
    is_measured = F.col("speed_source") == MEASURED_SOURCE
    return readings.groupBy(*MINUTE_KEY, *window).agg(
        F.avg("final_speed").alias("avg_speed"),
        F.count("*").alias("record_count"),
        F.count_if(is_measured).alias("api_count"),
        F.count_if(~is_measured).alias("estimated_count"),
        F.max("free_flow_speed").alias("free_flow_speed"),
        *([F.collect_list(message_digest()).alias("messages")] if traced else []),
    )


def message_digest() -> Column:
    """Return a hash that identifies a message within its road and minute, even if another topic reuses its id."""
    return F.xxhash64("message_id", "arrived_at")


def filter_unmerged_readings(readings: DataFrame, minutes: DataFrame) -> DataFrame:
    """Return the readings whose digest is not yet in the `messages` of their road and minute."""
    merged_digests = minutes.select(
        "road_id", "minute_bucket", F.explode("messages").alias("message")
    )
    return (
        readings.withColumn("message", message_digest())
        .join(merged_digests, merged_digests.columns, "left_anti")
        .drop("message")
    )


def merge_minutes(
    stored: DataFrame, updates: DataFrame, arranged: bool = False
) -> DataFrame:
    """Upsert new minute averages into the stored ones, recording the action for each minute in `outcome`.

    Averages of the same minute are weighted by their counts. A stored row without a speed or a count cannot be
    weighted and is replaced. Both inputs must have one row per key. If `updates` has `messages`, the lists from both
    sides are concatenated. If `arranged` is set, the result is range-partitioned by day, road and minute, which costs
    a second scan but pays off when merging whole days.
    """
    trace_columns = [name for name in updates.columns if name == "messages"]
    values = F.struct(*MEASURES, "free_flow_speed", *trace_columns)
    df = stored.select(*MINUTE_KEY, values.alias("old"))
    df = df.unionByName(
        updates.select(*MINUTE_KEY, values.alias("new")), allowMissingColumns=True
    )
    if arranged:
        df = df.repartitionByRange(
            estimate_partition_count(stored, updates), *_STORED_SORT_KEY
        )
    paired = df.groupBy(*_SORT_KEY).agg(
        *(F.first(side, ignorenulls=True).alias(side) for side in ("old", "new"))
    )
    old, new = F.col("old"), F.col("new")
    outcome = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .when(old["avg_speed"].isNotNull() & (old["record_count"] >= 1), "combined")
        .otherwise("replaced")
    )
    counts = {name: F.coalesce(old[name], F.lit(0)) + new[name] for name in COUNTS}
    speed_sum = (
        old["avg_speed"] * old["record_count"] + new["avg_speed"] * new["record_count"]
    )
    combined = F.struct(
        (speed_sum / counts["record_count"]).alias("avg_speed"),
        *(count.alias(name) for name, count in counts.items()),
        F.greatest(old["free_flow_speed"], new["free_flow_speed"]).alias(
            "free_flow_speed"
        ),
        *(
            F.concat(F.coalesce(old[name], F.array()), new[name]).alias(name)
            for name in trace_columns
        ),
    )
    merged = F.when(F.col("outcome") == "combined", combined).otherwise(
        F.coalesce(new, old)
    )
    return (
        paired.withColumn("outcome", outcome)
        .withColumn("merged", merged)
        .select(*MINUTE_KEY, "merged.*", "outcome")
    )


def has_minute_key() -> Column:
    """Return whether a history row has a non-null `road_id` and a parseable `minute_bucket`."""
    return F.isnotnull("road_id") & parse_minute("minute_bucket").isNotNull()


def deduplicate_minutes(
    history: DataFrame,
    *extra_aggregates: Column,
    order: Sequence[str] = _STORED_SORT_KEY,
) -> DataFrame:
    """Keep the latest running aggregate appended for each minute key, i.e. the one with the highest `record_count`.

    `versions` counts the rows per key, and `extra_aggregates` are computed over the same rows. Few rows are
    superseded, so the history is range-partitioned by the key columns in `order` without pre-aggregation. Writing or
    grouping by those columns needs no further shuffle.
    """
    df = history.filter(has_minute_key()).select(
        *MINUTE_KEY, *MEASURES, "free_flow_speed"
    )
    df = df.repartitionByRange(estimate_partition_count(history), *order)
    df = df.withColumns(
        {name: parse_decimal(name) for name in ("avg_speed", "free_flow_speed")}
    )
    version = F.struct(
        "record_count", "avg_speed", "api_count", "estimated_count", "free_flow_speed"
    )
    latest = df.groupBy(*_SORT_KEY).agg(
        F.max(version).alias("last"), F.count("*").alias("versions"), *extra_aggregates
    )
    value_columns = (
        f"last.{name}" for name in ("avg_speed", "free_flow_speed", *COUNTS)
    )
    return latest.select(
        *MINUTE_KEY, *value_columns, *latest.columns[len(MINUTE_KEY) + 1 :]
    )


def superseded_bias(history: DataFrame) -> DataFrame:
    """Measure each road's minute speed bias from superseded and duplicate rows, which compaction would remove.

    Forecasts and reports average all rows of a minute. Readings of 10, 20 and 60 that were appended as the running
    means 10, 15 and 30 therefore average to 18.3 instead of 30, a bias of -11.7.
    """
    speed = clip("avg_speed", SPEED_MIN, SPEED_MAX)
    totals = F.sum(speed).alias("speed_sum"), F.count(speed).alias("speeds")
    deduplicated = deduplicate_minutes(
        history, *totals, order=("road_id", "minute_bucket")
    )
    uncompacted_mean = F.try_divide(F.sum("speed_sum"), F.sum("speeds"))
    minute_bias = (
        deduplicated.groupBy("road_id", "minute_bucket")
        .agg((uncompacted_mean - F.avg(speed)).alias("bias"))
        .dropna()
    )
    return minute_bias.groupBy("road_id").agg(
        F.count("*").alias("minutes"),
        F.count_if(F.abs("bias") > EPSILON).alias("biased_minutes"),
        F.avg("bias").alias("mean_bias"),
        F.avg(F.abs("bias")).alias("mean_abs_bias"),
        F.max(F.abs("bias")).alias("max_abs_bias"),
    )
