"""A residual model with rain and rest days as exogenous regressors."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.clock import (
    epoch_minute,
    from_epoch_minute,
    is_peak,
    wall_clock,
)
from lanecast.functions.columns import let
from lanecast.models.arima import ArimaOrder
from lanecast.operators.baseline import blend_all
from lanecast.operators.forecast import build_outlooks
from lanecast.operators.history import (
    filter_time_range,
    prune_date_partitions,
    parse_history,
)
from lanecast.operators.relational import (
    with_columns_evaluated_once,
    max_row_per_key,
    join_lookup,
)
from lanecast.operators.residual_models import fit_arima
from lanecast.operators.weather import MAX_OBSERVATION_AGE_MINUTES
from lanecast.operators.workdays import with_working_day_flag
from lanecast.session import shuffle_partitions
from lanecast.settings import ForecastSettings

# The regressors, in the same order as a model's `effects`.
EFFECTS = ("rain_effect", "rest_day_effect", "rest_peak_effect")

# The baseline and regressors leave residuals centred on zero, so differencing would only add noise.
RECOMMENDED_ORDER = ArimaOrder(1, 0, 1, 0, 0, 1, 96)


def forecast_with_exogenous(
    history: DataFrame,
    weather: DataFrame,
    calendar: DataFrame,
    run_time: datetime,
    settings: ForecastSettings,
) -> DataFrame:
    """Build outlooks whose residual model is a regression on `EFFECTS` with seasonal ARIMA errors.

    The residual is speed minus baseline, so each regressor has its own baseline subtracted in the same way: rain is
    measured relative to yesterday and last week. After the run time, calendar values are known and rain is
    forward-filled from the last observation. `settings` must specify exactly one granularity.

    No bias correction is applied: the regressors and autoregression already capture the level, so it would count twice.
    """
    (granularity,) = settings.granularities
    settings = replace(settings, align_to_run_time=True)

    def to_bin_index(ts: Column | str) -> Column:
        return F.floor(epoch_minute(ts) / granularity.minutes)

    start = settings.history_start(run_time)
    first_bin = to_bin_index(wall_clock(start))
    run_bin = to_bin_index(wall_clock(run_time))
    all_bins = F.sequence(first_bin, run_bin + granularity.steps)
    past_weather = weather.filter(
        F.col("observed_ts").between(wall_clock(start), wall_clock(run_time))
    )
    rain = _rain_by_city(
        past_weather,
        to_bin_index("observed_ts"),
        all_bins,
        run_bin,
        MAX_OBSERVATION_AGE_MINUTES // granularity.minutes,
    )
    rest_flags = _rest_day_flags(
        calendar, all_bins, granularity.minutes, settings.peak_windows
    )
    cities = _primary_city_by_road(
        filter_time_range(
            prune_date_partitions(history, start, run_time, settings.dt_slack_days),
            start,
            run_time,
        )
    )

    def subtract_baseline(values: Column) -> Column:
        start_offset = (to_bin_index("first_ts") - first_bin).cast("int")
        aligned = F.slice(
            values, start_offset + 1, F.col("run_offset") + F.col("steps") + 1
        )
        return let(
            aligned,
            lambda bins: F.zip_with(
                bins, blend_all(bins, F.lit(0.0), settings), lambda a, b: a - b
            ),
        )

    def fit(series: DataFrame, fit_settings: ForecastSettings) -> DataFrame:
        enriched = join_lookup(series.join(cities, "road_id", "left"), rain, "city")
        # The join may put a large city, or all the small rows, in one partition. Repartition to fit in parallel.
        enriched = enriched.repartition(
            shuffle_partitions(series.sparkSession), "road_id"
        )
        enriched = with_columns_evaluated_once(enriched, rest=rest_flags.scalar())
        zero_rain = F.array_repeat(F.lit(0.0), F.size("rest"))
        regressors = F.array(
            F.coalesce("rain", zero_rain), "rest.all_day", "rest.at_peak"
        )
        enriched = with_columns_evaluated_once(
            enriched,
            inputs=F.when(
                F.isnotnull("residuals"), F.transform(regressors, subtract_baseline)
            ),
        )
        return fit_arima(
            enriched.drop("rain", "rest"), fit_settings, inputs=F.col("inputs")
        ).drop("inputs")

    return build_outlooks(history, [run_time], settings, fit).withColumn(
        "bias", F.lit(0.0)
    )


def _primary_city_by_road(history: DataFrame) -> DataFrame:
    city_counts = (
        parse_history(history)
        .filter(F.isnotnull("city"))
        .groupBy("road_id", "city")
        .count()
    )
    return max_row_per_key(city_counts, ["road_id"], ["count", "city"]).drop("count")


def _rain_by_city(
    weather: DataFrame,
    bin_index: Column,
    all_bins: Column,
    run_bin: Column,
    max_fill_bins: int,
) -> DataFrame:
    """Return an array of rainfall per bin for each city. Gaps are forward-filled up to a limit, then zero-filled."""
    valid_weather = weather.filter(F.col("precipitation_1h") >= 0)
    means = valid_weather.groupBy("city", bin_index.alias("bin")).agg(
        F.avg("precipitation_1h").alias("mm")
    )
    grid = (
        means.select("city")
        .distinct()
        .withColumn("bin", F.explode(all_bins))
        .join(means, ["city", "bin"], "left")
    )
    fill_window = (
        Window.partitionBy("city")
        .orderBy(F.least("bin", run_bin))
        .rangeBetween(-max_fill_bins, 0)
    )
    latest_rain = F.max_by("mm", F.when(F.isnotnull("mm"), F.col("bin"))).over(
        fill_window
    )
    filled = grid.withColumn("mm", F.coalesce(latest_rain, F.lit(0.0)))
    return filled.groupBy("city").agg(
        F.sort_array(F.collect_list(F.struct("bin", "mm")))["mm"].alias("rain")
    )


def _rest_day_flags(
    calendar: DataFrame, all_bins: Column, bin_minutes: int, peak_windows: str
) -> DataFrame:
    """Return one row with an array of per-bin flags for rest days and for peak hours on rest days."""
    bins = calendar.sparkSession.range(1).select(F.explode(all_bins).alias("bin"))
    ts = from_epoch_minute(F.col("bin") * bin_minutes)
    is_rest_day = ~F.col("working")
    flags = F.struct(
        "bin",
        is_rest_day.cast("double").alias("all_day"),
        (is_rest_day & is_peak(ts, peak_windows)).cast("double").alias("at_peak"),
    )
    return with_working_day_flag(bins, ts.cast("date"), calendar).agg(
        F.sort_array(F.collect_list(flags))
    )
