"""Evaluate forecasts against observed speeds."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from math import lcm

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions import arrays
from lanecast.functions.clock import (
    bin_start,
    is_peak,
    parse_time,
    add_minutes,
    wall_clock,
)
from lanecast.functions.columns import let, lookup
from lanecast.functions.numeric import EPSILON, finite_or_null, share
from lanecast.functions.traffic import is_congested
from lanecast.operators.baseline import fallback_prediction
from lanecast.operators.forecast import (
    apply_model,
    build_model_inputs,
    model_speed,
    filter_eligible_series,
    build_outlooks,
    predict_steps,
)
from lanecast.operators.history import (
    bucket_between,
    filter_time_range,
    prune_date_partitions,
    road_minutes,
)
from lanecast.operators.quantiles import summarise_with_quantiles
from lanecast.operators.relational import (
    with_columns_evaluated_once,
    join_lookup,
    repartition_by_keys,
    estimate_partition_count,
)
from lanecast.operators.residual_models import fit_ar1, with_calibration
from lanecast.operators.roads import free_flow_speeds
from lanecast.operators.series import observed_series
from lanecast.settings import ForecastSettings
from lanecast.sources.files import checkpoint_to_shared_folder

_BIN_KEY = ["road_id", "bin_minutes", "predict_ts"]


def _actual_speeds(history: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute the mean observed speed per road and bin at every granularity. Gaps are not filled."""
    bin_widths = F.lit([granularity.minutes for granularity in settings.granularities])
    minutes = road_minutes(history).withColumn("bin_minutes", F.explode(bin_widths))
    minutes = minutes.withColumn("predict_ts", bin_start("ts", F.col("bin_minutes")))
    return minutes.groupBy(*_BIN_KEY).agg(F.avg("speed").alias("actual_speed"))


def _actuals_for_runs(
    history: DataFrame, run_times: Sequence[datetime], settings: ForecastSettings
) -> DataFrame:
    """Return `_actual_speeds` within the runs' forecast horizons. Other history is filtered out before parsing."""
    horizon = timedelta(
        minutes=max((g.steps + 1) * g.minutes for g in settings.granularities)
    )
    time_range = min(run_times), max(run_times) + horizon
    in_horizon = F.greatest(
        F.lit(False),
        *(bucket_between(run_time, run_time + horizon) for run_time in run_times),
    )
    pruned_history = filter_time_range(
        prune_date_partitions(history, *time_range, settings.dt_slack_days), *time_range
    )
    return _actual_speeds(pruned_history.filter(in_horizon), settings)


def _deduplicate_and_join_actuals(
    forecasts: DataFrame,
    history: DataFrame,
    bin_widths: Sequence[int],
    num_partitions: int,
) -> DataFrame:
    """Deduplicate forecasts and add the `actual_speed` of each forecast's bin.

    Both sides are co-partitioned by road and time span. The span is the least common multiple of 15 minutes and all
    bin widths, at most a day. Deduplication, grouping and the join all run within those partitions.
    """
    span_minutes = lcm(15, *bin_widths)
    join_keys = ["road_id", "span_ts"]
    minutes = road_minutes(history, tasks=num_partitions).withColumnRenamed(
        "quarter_ts", "span_ts"
    )
    if span_minutes > 15:
        minutes = repartition_by_keys(
            minutes.withColumn("span_ts", bin_start("ts", span_minutes)),
            num_partitions,
            *join_keys,
        )
    observed = minutes.groupBy(*join_keys).agg(
        F.collect_list(F.struct("ts", "speed")).alias("minutes")
    )
    deduplicated = repartition_by_keys(
        forecasts.withColumn("span_ts", bin_start("predict_ts", span_minutes)),
        num_partitions,
        *join_keys,
    ).distinct()

    start = F.col("predict_ts")
    width = F.col("bin_minutes")
    end = F.when(bin_start(start, width) == start, add_minutes(start, width))
    joined = deduplicated.withColumn("bin_end", end).join(observed, join_keys, "left")
    minutes_in_bin = F.filter(
        "minutes",
        lambda minute: (start <= minute["ts"]) & (minute["ts"] < F.col("bin_end")),
    )
    return with_columns_evaluated_once(
        joined, actual_speed=let(F.sort_array(minutes_in_bin)["speed"], arrays.mean)
    )


def _mae(error: Column | str) -> Column:
    return F.avg(F.abs(error))


def _metric_aggregations() -> list[Column]:
    peak_error = F.when(F.col("is_peak"), F.col("error"))
    return [
        share("fallback_used").alias("fallback_rate"),
        F.count("error").alias("pairs"),
        _mae("error").alias("mae"),
        F.count(peak_error).alias("peak_pairs"),
        _mae(peak_error).alias("peak_mae"),
    ]


def join_with_actuals(
    raw_forecasts: DataFrame, history: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Join distinct forecasts to observed speeds, adding the error and a prediction interval coverage flag."""
    bin_widths = {
        granularity.name: granularity.minutes for granularity in settings.granularities
    }
    bin_columns = {
        "bin_minutes": lookup("granularity", bin_widths),
        "predict_ts": parse_time("predict_time"),
    }
    forecasts = with_columns_evaluated_once(raw_forecasts, **bin_columns).dropna(
        subset=_BIN_KEY
    )
    # Most history usually predates the first forecast, so filter it out before parsing.
    recent_history = history.filter(
        F.col("minute_bucket") >= raw_forecasts.agg(F.min("predict_time")).scalar()
    )
    joined = _deduplicate_and_join_actuals(
        forecasts,
        recent_history,
        [*bin_widths.values()],
        estimate_partition_count(history, raw_forecasts),
    )
    joined = joined.withColumns(
        {name: finite_or_null(name) for name in ("pred_speed", "lower_ci", "upper_ci")}
    )
    actual = F.col("actual_speed")
    lower = F.col("lower_ci")
    upper = F.col("upper_ci")
    return joined.select(
        "road_id",
        "granularity",
        "predict_ts",
        "horizon_minute",
        "model_version",
        "fallback_used",
        "pred_speed",
        lower,
        upper,
        actual,
        (F.col("pred_speed") - actual).alias("error"),
        F.when(
            lower.isNotNull() & upper.isNotNull(),
            actual.between(lower - EPSILON, upper + EPSILON),
        ).alias("in_band"),
        is_peak("predict_ts", settings.peak_windows).alias("is_peak"),
    )


def accuracy_by_road(pairs: DataFrame) -> DataFrame:
    """Compute overall MAE, peak-hour MAE and fallback rate per road and granularity."""
    return pairs.groupBy("road_id", "granularity").agg(
        F.count("*").alias("forecasts"), *_metric_aggregations()
    )


def error_by_horizon(pairs: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Compute error metrics, interval coverage and the offsets needed to reach nominal coverage per horizon."""
    group_keys = ["granularity", "fallback_used", "horizon_minute"]
    error = F.col("error")
    scored = checkpoint_to_shared_folder(
        pairs.filter(error.isNotNull()).select(*group_keys, error, "in_band")
    )
    aggregates = [
        F.count("*").alias("pairs"),
        _mae(error).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(error).alias("mean_error"),
        share("in_band").alias("coverage"),
    ]
    lower, upper = settings.band_quantiles
    return summarise_with_quantiles(
        scored, group_keys, aggregates, -error, needed_lower=lower, needed_upper=upper
    )


def error_by_day_type(pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute error for workdays, weekends, holidays and make-up workdays. Dates not in the calendar are `unknown`."""
    scored = pairs.filter(F.isnotnull("error")).withColumn(
        "cal_date", F.col("predict_ts").cast("date")
    )
    joined = scored.join(
        calendar.select("cal_date", "day_type"), "cal_date", "left"
    ).fillna({"day_type": "unknown"})
    return joined.groupBy("day_type", "granularity", "is_peak").agg(
        F.count_distinct("cal_date").alias("dates"),
        F.count_distinct("road_id").alias("roads"),
        F.count("*").alias("pairs"),
        _mae("error").alias("mae"),
        F.avg("error").alias("mean_error"),
    )


def evaluate_congestion_warnings(pairs: DataFrame, road_list: DataFrame) -> DataFrame:
    """Evaluate forecasts as congestion warnings, counting hits, misses and false alarms per horizon.

    Congestion is rare, so a forecast can have a low mean error and still miss every occurrence. Roads without a
    free-flow speed in the road list cannot be classified and are excluded.
    """
    joined = join_lookup(
        pairs.filter(F.isnotnull("error")),
        free_flow_speeds(road_list),
        "road_id",
        "inner",
    )
    predicted, actual = (
        is_congested(speed, "free_flow_speed")
        for speed in ("pred_speed", "actual_speed")
    )
    return joined.groupBy("granularity", "horizon_minute").agg(
        F.count("*").alias("pairs"),
        F.count_if(predicted & actual).alias("hits"),
        F.count_if(~predicted & actual).alias("misses"),
        F.count_if(predicted & ~actual).alias("false_alarms"),
        share(F.when(actual, predicted)).alias("hit_rate"),
        share(F.when(predicted, ~actual)).alias("false_alarm_ratio"),
    )


def recalibrate_bands(
    pairs: DataFrame, cutoff: datetime, settings: ForecastSettings
) -> DataFrame:
    """Compute the `margin` to widen both prediction interval bounds by, per granularity, fallback flag and horizon.

    The margin is a quantile of the nonconformity scores (distance outside the interval) before the cutoff, and is
    negative if the intervals were too wide (conformalised quantile regression; Romano, Patterson and Candes, 2019).
    Coverage with and without the margin is measured on the holdout bins from the cutoff onwards.
    """
    group_keys = ["granularity", "fallback_used", "horizon_minute"]
    actual = F.col("actual_speed")
    before_cutoff = F.col("predict_ts") < wall_clock(cutoff)
    nonconformity = F.greatest(
        F.col("lower_ci") - actual, actual - F.col("upper_ci")
    ).alias("overshoot")
    scored = checkpoint_to_shared_folder(
        pairs.filter(F.isnotnull("in_band")).select(
            *group_keys, "predict_ts", "in_band", nonconformity
        )
    )

    lower, upper = settings.band_quantiles
    margins = summarise_with_quantiles(
        scored.filter(before_cutoff),
        group_keys,
        [F.count("*").alias("earlier_pairs")],
        F.col("overshoot"),
        margin=upper - lower,
    )
    holdout = join_lookup(scored.filter(~before_cutoff), margins, group_keys).fillna(
        {"earlier_pairs": 0}
    )
    return holdout.groupBy(*margins.columns).agg(
        F.count("*").alias("pairs"),
        share("in_band").alias("coverage"),
        share(F.col("overshoot") <= F.col("margin") + EPSILON).alias(
            "recalibrated_coverage"
        ),
    )


def backtest(
    history: DataFrame, run_times: Sequence[datetime], settings: ForecastSettings
) -> DataFrame:
    """Rerun the forecast at each past run time and aggregate metrics per road and granularity across all runs."""
    steps = predict_steps(build_outlooks(history, run_times, settings), settings)
    joined = steps.join(
        _actuals_for_runs(history, run_times, settings), _BIN_KEY, "left"
    ).withColumns(
        {
            "error": F.col("pred_speed") - F.col("actual_speed"),
            "is_peak": is_peak("predict_ts", settings.peak_windows),
        }
    )
    return joined.groupBy("road_id", "granularity").agg(
        F.count_if(F.col("step") == 1).alias("runs"), *_metric_aggregations()
    )


def compare_methods(
    history: DataFrame, run_time: datetime, settings: ForecastSettings
) -> DataFrame:
    """Compare the MAE of the fallback, baseline, AR(1) and configured model on the same bins after `run_time`."""
    inputs = build_model_inputs(
        filter_eligible_series(
            observed_series(history, [run_time], settings), settings
        ),
        settings,
    )
    with_ar1 = with_calibration(fit_ar1(inputs, settings), settings).select(
        *inputs.columns,
        F.col("model.path").alias("ar1_path"),
        F.col("bias").alias("ar1_bias"),
    )
    steps = predict_steps(
        apply_model(with_ar1, settings).filter(F.isnull("fallback_reason")), settings
    )
    methods = {
        "fallback": fallback_prediction(settings)["pred_speed"],
        "baseline": F.col("baseline"),
        "ar1": model_speed(
            F.get("ar1_path", F.col("step") - 1), F.col("ar1_bias"), settings
        ),
        "default": F.col("pred_speed"),
    }
    predictions = steps.select(
        *_BIN_KEY,
        "granularity",
        (F.col("step") * F.col("bin_minutes")).alias("horizon_minute"),
        *(speed.alias(name) for name, speed in methods.items()),
    )
    joined = predictions.join(
        _actuals_for_runs(history, [run_time], settings), _BIN_KEY
    )
    return joined.groupBy("granularity", "horizon_minute").agg(
        F.count("*").alias("pairs"),
        *(
            _mae(F.col(name) - F.col("actual_speed")).alias(f"{name}_mae")
            for name in methods
        ),
    )
