"""Build training examples from `history.quarter_speeds` for models pooled over all roads.

Features are normalised by each road's own speed level, so one linear model fits both minor roads and motorways, and
they use only past data. A window partition holds four weeks of a road, or one of its rows per day. A road's typical
(`usual`) value is its mean at the same time on earlier days of the same type, working or non-working; its weight
(`trust`) grows with the number of such days. `tasks` sets the partition count for the window operations; by default
Spark derives it from the compressed data size.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lanecast.functions.clock import (
    bin_start,
    epoch_minute,
    is_peak,
    add_minutes,
    quarter_hour_of_day,
)
from lanecast.functions.numeric import clip
from lanecast.operators.relational import repartition_by_keys
from lanecast.operators.timeline import assign_time_blocks, with_cumulative_means
from lanecast.operators.workdays import with_working_day_flag
from lanecast.sources.files import checkpoint_to_shared_folder

SPEED_HORIZON_MINUTES = 60
ONSET_HORIZON_MINUTES = 30

_QUARTER_MINUTES = 15
_BLOCK_MINUTES = 28 * 24 * 60
# Each example needs history covering the forecast horizon plus the hour before it.
_LOOKBACK_MINUTES = max(SPEED_HORIZON_MINUTES, ONSET_HORIZON_MINUTES) + 60


def build_speed_examples(
    quarters: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    tasks: int | None = None,
) -> DataFrame:
    """Build one example per quarter-hour (`actual_speed`) that also has a speed an hour earlier (`last_speed`).

    The `label` is the change between the two as a fraction of `level`, the road's cumulative mean speed.
    """
    valid_weather = weather.filter(F.col("precipitation_1h") >= 0)
    rain = valid_weather.groupBy(
        "city", bin_start("observed_ts", _QUARTER_MINUTES).alias("ts")
    )
    rain = rain.agg(F.avg("precipitation_1h").alias("rain"))
    df = _with_typical_values(
        quarters.join(rain, ["city", "ts"], "left").drop("city"),
        calendar,
        tasks,
        usual=F.col("speed"),
    )
    df = _with_lookback(df, tasks, level=F.col("speed")).withColumns(
        {
            "level": F.greatest("level", F.lit(1.0)),
            "hour_mean": F.avg("speed").over(_lookback_window(3)),
        }
    )
    origin_features = F.struct(
        "speed", "usual", "level", "hour_mean", "rain", "rush_hour"
    )
    examples = _with_lagged_value(df, origin_features, SPEED_HORIZON_MINUTES).filter(
        F.isnotnull("then")
    )
    lagged = F.col("then")
    typical_weight = F.col("trust")

    def relative_change(start: Column, end: Column) -> Column:
        return clip((end - start) / lagged["level"], -2, 2)

    return examples.select(
        "road_id",
        "ts",
        lagged["speed"].alias("last_speed"),
        F.col("speed").alias("actual_speed"),
        lagged["level"].alias("level"),
        relative_change(lagged["speed"], F.col("speed")).alias("label"),
        _feature_vector(
            relative_change(lagged["hour_mean"], lagged["speed"]),
            relative_change(lagged["speed"], F.col("usual")) * typical_weight,
            relative_change(lagged["usual"], F.col("usual")) * typical_weight,
            relative_change(lagged["speed"], lagged["level"]) * (1 - typical_weight),
            (F.col("rush_hour") - lagged["rush_hour"]) * (1 - typical_weight),
            F.col("rush_hour") * (1 - typical_weight),
            F.log1p(lagged["rain"]),
        ),
    )


def build_onset_examples(
    rated_quarters: DataFrame, calendar: DataFrame, tasks: int | None = None
) -> DataFrame:
    """Build one example per uncongested quarter-hour with a speed 30 minutes later; `onset` flags congestion then."""
    congested = F.col("congested").cast("double")
    ratio = clip(F.col("speed") / F.col("free_flow_speed"), 0, 2)
    labelled = rated_quarters.filter(F.isnotnull("congested")).drop(
        "city", "congestion_index"
    )
    df = _with_typical_values(
        labelled, calendar, tasks, usual_ratio=ratio, usual_jams=congested
    )
    origin_features = {
        "ratio": ratio,
        "trend": ratio - F.avg(ratio).over(_lookback_window(3)),
        "level": F.col("mean_ratio"),
        "jam_proneness": F.sqrt("jam_share"),
    }
    df = _with_lookback(df, tasks, mean_ratio=ratio, jam_share=congested).withColumns(
        origin_features
    )
    df = _with_lagged_value(
        df, F.struct("congested", *origin_features), ONSET_HORIZON_MINUTES
    )
    lagged = F.col("then")
    typical_weight = F.col("trust")
    return df.filter(~lagged["congested"]).select(
        "road_id",
        add_minutes("ts", -ONSET_HORIZON_MINUTES).alias("ts"),
        F.col("congested").alias("onset"),
        congested.alias("label"),
        _feature_vector(
            *(lagged[name] for name in origin_features),
            # An uncongested road has a ratio above 0.5, and the odds of congestion rise steeply near that threshold.
            F.log(lagged["ratio"] - 0.45),
            (F.col("usual_ratio") - lagged["ratio"]) * typical_weight,
            F.col("usual_jams") * typical_weight,
            F.col("rush_hour") * (1 - typical_weight),
            typical_weight,
        ),
    )


def _with_typical_values(
    quarters: DataFrame, calendar: DataFrame, tasks: int | None, **values: Column
) -> DataFrame:
    """Add the typical value of each named expression, their weight (`trust`) and a working-day `rush_hour` flag."""
    df = with_working_day_flag(quarters, F.col("ts").cast("date"), calendar)
    df = df.withColumns(
        {
            "quarter": F.floor(epoch_minute("ts") / _QUARTER_MINUTES),
            "slot": quarter_hour_of_day("ts"),
        }
    )
    df = repartition_by_keys(df, tasks, "road_id", "working", "slot")
    slot_window = Window.partitionBy("road_id", "working", "slot").orderBy("quarter")
    prior_days_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    return df.withColumns(
        {
            **{
                name: F.avg(value).over(prior_days_window)
                for name, value in values.items()
            },
            "trust": 1 - 1 / F.row_number().over(slot_window),
            "rush_hour": (F.col("working") & is_peak("ts")).cast("double"),
        }
    ).drop("working", "slot")


def _with_lookback(df: DataFrame, tasks: int | None, **values: Column) -> DataFrame:
    """Assign rows to time blocks that overlap by the lookback period, and add each value's cumulative mean per road."""
    blocks = assign_time_blocks(
        checkpoint_to_shared_folder(df), "ts", _LOOKBACK_MINUTES, _BLOCK_MINUTES
    )
    # Use the same ordering as `_lookback_window` so that all windows over a block share one sort.
    return with_cumulative_means(blocks, "road_id", "quarter", tasks, **values)


def _lookback_window(max_lag: int, min_lag: int = 0) -> WindowSpec:
    """Return a window over a road's rows from `max_lag` to `min_lag` quarter-hours before the current row."""
    return (
        Window.partitionBy("road_id", "block_start")
        .orderBy("quarter")
        .rangeBetween(-max_lag, -min_lag)
    )


def _with_lagged_value(blocks: DataFrame, value: Column, lag_minutes: int) -> DataFrame:
    """Add the road's value exactly `lag_minutes` earlier as `then` (null if missing) and drop block overlap copies."""
    steps = lag_minutes // _QUARTER_MINUTES
    return blocks.withColumn(
        "then", F.first(value).over(_lookback_window(steps, steps))
    ).filter(~F.col("is_copy"))


def _feature_vector(*values: Column) -> Column:
    """Assemble a feature vector, replacing nulls with zero so that they have no effect."""
    return array_to_vector(
        F.array(*(F.coalesce(value, F.lit(0.0)) for value in values))
    ).alias("features")
