"""Diagnostics that validate the forecast's assumptions. Each function takes a series DataFrame."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanecast.functions import arrays
from lanecast.functions.numeric import EPSILON
from lanecast.operators.baseline import lag_days
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.operators.series import SERIES_KEY, bin_time, filled_bins
from lanecast.settings import ForecastSettings

# Scales the median absolute deviation (MAD) to the standard deviation for normally distributed values.
_MAD_TO_SIGMA = 1.4826


def tune_baseline_weights(
    filled_series: DataFrame, settings: ForecastSettings, grid_steps: int = 10
) -> DataFrame:
    """Grid-search the weight of yesterday versus last week that minimises each series' MAE on observed bins.

    Weights from 0 to 1 are evaluated in `grid_steps` steps. Ties are broken by distance to the configured weight,
    then by the smaller weight.
    """

    def with_lags(obs: Column) -> Column:
        yesterday, lastweek = (
            lag_days("speeds", obs["offset"], days) for days in (1, 7)
        )
        return F.struct(
            obs["speed"].alias("speed"),
            yesterday.alias("yesterday"),
            lastweek.alias("lastweek"),
        )

    def mae_for_weight(weight: float) -> Column:
        return F.avg(
            F.abs(
                F.col("speed")
                - (weight * F.col("yesterday") + (1 - weight) * F.col("lastweek"))
            )
        )

    default_weight = settings.weights[0]
    weights = (step / grid_steps for step in range(grid_steps + 1))
    candidates = sorted(
        weights, key=lambda weight: round(abs(weight - default_weight), 9)
    )
    bins = filled_series.select(
        *SERIES_KEY, F.inline(F.transform("observed", with_lags))
    ).dropna()
    scored = bins.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("bins"),
        F.array(
            *(
                F.struct(F.lit(w).alias("weight"), mae_for_weight(w).alias("mae"))
                for w in candidates
            )
        ).alias("trials"),
        mae_for_weight(default_weight).alias("default_mae"),
    )
    best = F.filter(
        "trials", lambda trial: trial["mae"] <= F.array_min("trials.mae") + EPSILON
    )[0]
    return scored.select(
        *SERIES_KEY,
        "bins",
        best["weight"].alias("yesterday_weight"),
        best["mae"].alias("best_mae"),
        "default_mae"
    )


def evaluate_imputation(series: DataFrame, mask_every: int = 11) -> DataFrame:
    """Mask whole hours of observed speeds, impute them like real gaps, and score each fill rule against the actuals.

    An hour is masked if day of month plus hour is divisible by `mask_every`, so the masked hours shift each day.
    """

    def is_masked(ts: Column) -> Column:
        return (F.dayofmonth(ts) + F.hour(ts)) % mask_every == 0

    masked = with_columns_evaluated_once(
        series,
        observed=F.filter("observed", lambda obs: ~is_masked(bin_time(obs["offset"]))),
    )
    actuals = series.select(
        *SERIES_KEY, "first_ts", "bin_minutes", F.inline_outer("observed")
    ).select(
        *SERIES_KEY,
        bin_time(F.col("offset")).alias("ts"),
        F.col("speed").alias("hidden_speed")
    )
    in_masked_hour = is_masked(F.col("ts"))
    joined = (
        filled_bins(masked)
        .filter(in_masked_hour)
        .join(actuals.filter(in_masked_hour), [*SERIES_KEY, "ts"])
    )
    error = F.col("speed") - F.col("hidden_speed")
    return joined.groupBy(*SERIES_KEY, "fill_source").agg(
        F.count("*").alias("hidden_bins"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("mean_error"),
    )


def autocorrelations(series: DataFrame, lags: Sequence[int]) -> DataFrame:
    """Compute the autocorrelation of each series' `residuals` at every given lag shorter than the series."""
    series = with_columns_evaluated_once(
        series.select(*SERIES_KEY, "samples", "residuals"),
        centre=arrays.mean("residuals"),
    )
    series = with_columns_evaluated_once(
        series,
        centred=F.transform("residuals", lambda value: value - F.col("centre")),
        energy=arrays.sum_of_squares("residuals", F.col("centre")),
    )

    def autocorrelation_at(lag: Column) -> Column:
        lagged_product = arrays.dot(
            arrays.drop_first("centred", lag), arrays.drop_last("centred", lag)
        )
        return F.struct(
            lag.alias("lag_bins"),
            (F.col("samples") - lag).alias("pairs"),
            F.when(F.col("energy") >= EPSILON, lagged_product / F.col("energy")).alias(
                "autocorrelation"
            ),
        )

    valid_lags = F.filter(F.lit(list(lags)), lambda lag: lag < F.col("samples"))
    return series.select(
        *SERIES_KEY, F.inline(F.transform(valid_lags, autocorrelation_at))
    )


def detect_slowdowns(
    series: DataFrame, min_observed: int = 96, threshold: float = -3.000001
) -> DataFrame:
    """Return the observed bins whose residual has a robust z-score below `threshold`.

    The scale is floored at 1 km/h to avoid flagging minor fluctuations on low-variance roads. The default threshold
    is just below -3 so that floating-point error cannot cause a score of exactly -3 to be flagged.
    """
    series = series.filter(F.size("observed") >= min_observed)
    series = with_columns_evaluated_once(
        series,
        seen=F.transform("observed", lambda obs: F.get("residuals", obs["offset"])),
    )
    series = with_columns_evaluated_once(series, centre=arrays.median("seen"))
    mad = arrays.median(
        F.transform("seen", lambda value: F.abs(value - F.col("centre")))
    )
    series = with_columns_evaluated_once(
        series, scale=F.greatest(_MAD_TO_SIGMA * mad, F.lit(1.0))
    )

    def score_bin(obs: Column, residual: Column) -> Column:
        return F.struct(
            obs["offset"].alias("offset"),
            obs["speed"].alias("speed"),
            F.get("baselines", obs["offset"]).alias("baseline"),
            residual.alias("residual"),
            ((residual - F.col("centre")) / F.col("scale")).alias("score"),
        )

    bins = series.select(
        *SERIES_KEY,
        "first_ts",
        "bin_minutes",
        F.inline(F.zip_with("observed", "seen", score_bin))
    )
    return bins.filter(F.col("score") < threshold).select(
        *SERIES_KEY,
        bin_time(F.col("offset")).alias("ts"),
        "speed",
        "baseline",
        "residual",
        "score"
    )
