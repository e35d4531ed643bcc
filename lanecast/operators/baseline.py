"""Seasonal baseline forecasts from the same time yesterday and last week, and their residuals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column
from lanecast.functions.numeric import clip
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.operators.series import bin_time, bins_in_days
from lanecast.settings import ForecastSettings


def blend(
    yesterday: ColumnOrName,
    lastweek: ColumnOrName,
    default: ColumnOrName,
    settings: ForecastSettings,
) -> Column:
    """Return the weighted blend of both values, falling back to whichever is non-null and then to `default`."""
    day_weight, week_weight = settings.weights
    return F.coalesce(
        day_weight * as_column(yesterday) + week_weight * as_column(lastweek),
        yesterday,
        lastweek,
        default,
    )


def lag_days(values: ColumnOrName, offset: Column, days: int) -> Column:
    """Return the value `days` days before `offset`, or null if that falls outside the series."""
    return F.get(values, offset - bins_in_days(days))


def blend_all(
    values: ColumnOrName, default: ColumnOrName, settings: ForecastSettings
) -> Column:
    """Compute `blend` for every bin of an array without nulls. Only bins after the first week need weighting."""
    (day_weight, week_weight), n_bins, day_bins, week_bins = (
        settings.weights,
        F.array_size(values),
        bins_in_days(1),
        bins_in_days(7),
    )

    def slice_values(offset: Column | int, length: Column) -> Column:
        return F.when(length > 0, F.slice(values, offset + 1, length)).otherwise(
            F.array()
        )

    yesterday = slice_values(week_bins - day_bins, n_bins - week_bins)
    lastweek = slice_values(0, n_bins - week_bins)
    blended = F.zip_with(
        yesterday,
        lastweek,
        lambda day_lag, week_lag: day_weight * day_lag + week_weight * week_lag,
    )
    return F.concat(
        F.array_repeat(default, F.least(n_bins, day_bins)),
        slice_values(0, F.least(n_bins, week_bins) - day_bins),
        blended,
    )


def with_residuals(
    filled: DataFrame, settings: ForecastSettings, condition: Column | None = None
) -> DataFrame:
    """Add `baselines` and `residuals` arrays over each filled series' history, only where `condition` holds if set."""
    baselines = blend_all("speeds", "median_speed", settings)
    series = with_columns_evaluated_once(
        filled,
        baselines=baselines if condition is None else F.when(condition, baselines),
    )
    return with_columns_evaluated_once(
        series,
        residuals=F.zip_with(
            "speeds", "baselines", lambda speed, baseline: speed - baseline
        ),
    )


def with_future_lags(filled: DataFrame) -> DataFrame:
    """Add `lags`: for each step after the run time, the filled speeds one and seven days earlier."""

    def build_lags(step: Column) -> Column:
        offset = F.col("run_offset") + step
        return F.struct(
            lag_days("speeds", offset, 1).alias("yesterday_speed"),
            lag_days("speeds", offset, 7).alias("lastweek_speed"),
        )

    return with_columns_evaluated_once(
        filled, lags=F.transform(F.sequence(F.lit(1), "steps"), build_lags)
    )


def explode_future_steps(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Explode `lags` into one row per forecast step, with its `step`, `predict_ts` and weighted `baseline`."""
    steps = series.select("*", F.posexplode("lags").alias("index", "lag"))
    steps = steps.select("*", "lag.*", (F.col("index") + 1).alias("step")).drop(
        "lags", "lag", "index"
    )
    return steps.withColumns(
        {
            "predict_ts": bin_time(F.col("run_offset") + F.col("step")),
            "baseline": blend(
                "yesterday_speed", "lastweek_speed", "median_speed", settings
            ),
        }
    )


def fallback_prediction(settings: ForecastSettings) -> Column:
    """Predict the first non-null of yesterday, last week and the median, with a band of one standard deviation."""
    seasonal = F.coalesce("yesterday_speed", "lastweek_speed", "median_speed")
    speed = clip(seasonal, settings.speed_min, settings.speed_max)
    return F.struct(
        speed.alias("pred_speed"),
        (speed - F.col("std_speed")).alias("lower_ci"),
        (speed + F.col("std_speed")).alias("upper_ci"),
    )


def fallback_source() -> Column:
    """Return the name of the source that `fallback_prediction` uses."""
    return (
        F.when(F.isnotnull("yesterday_speed"), "yesterday")
        .when(F.isnotnull("lastweek_speed"), "lastweek")
        .otherwise("median")
    )
