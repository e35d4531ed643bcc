"""Models of what the baseline leaves unexplained.

A *residual model* takes a series frame with `residuals` and adds a `model` struct, which is null where the
residuals are:

    coefficients     in the order ar, ma, seasonal_ar, seasonal_ma
    errors           the one-step errors over the history
    path             the residuals forecast for the series' steps
    log_likelihood   Gaussian, of the values that have an error
    converged        false if the search for the coefficients ran out of iterations
    failure          why the series has no model, in which case the other fields mean nothing
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BooleanType

from lanecast.functions import arrays
from lanecast.functions.columns import lookup
from lanecast.functions.numeric import EPSILON, is_finite
from lanecast.models import estimation
from lanecast.models.arima import ArimaOrder
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.operators.series import DEFAULT_SPEED_STDDEV, SERIES_KEY
from lanecast.settings import AR1, ForecastSettings
from lanecast.sources.schemas import INT, NUMBER, TEXT, struct_type

ResidualModel = Callable[[DataFrame, ForecastSettings], DataFrame]

_DOUBLE_ARRAY = ArrayType(NUMBER)
_MODEL_SCHEMA = struct_type(
    coefficients=_DOUBLE_ARRAY,
    errors=_DOUBLE_ARRAY,
    path=_DOUBLE_ARRAY,
    log_likelihood=NUMBER,
    converged=BooleanType(),
    failure=TEXT,
    effects=_DOUBLE_ARRAY,
)


def lag_bins() -> Column:
    """The number of bins from a series' last bin to the bin of the run time."""
    return (F.col("run_offset") - F.col("samples") + 1).cast("int")


def _skipped_steps(settings: ForecastSettings) -> Column:
    return lag_bins() if settings.align_to_run_time else F.lit(0)


def configured_orders(settings: ForecastSettings) -> Column:
    """The array p, d, q, P, D, Q, s that the settings name for a row's `granularity`."""
    return lookup(
        "granularity", {each.name: list(each.order) for each in settings.granularities}
    )


def fit_configured(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Fit the orders that the settings name, without Python if they are all first-order autoregressions."""
    closed_form = all(each.order == AR1 for each in settings.granularities)
    return (fit_ar1 if closed_form else fit_arima)(series, settings)


def fit_ar1(series: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Fit x(t) = phi x(t-1) + e(t) in closed form, which is both the least-squares and the likelihood estimate."""
    earlier, later, phi, energy = map(F.col, ("earlier", "later", "phi", "energy"))
    paired = series.withColumns(
        {
            "earlier": arrays.drop_last("residuals"),
            "later": arrays.drop_first("residuals"),
        }
    )
    fitted = with_columns_evaluated_once(
        paired,
        energy=arrays.sum_of_squares(earlier),
        overlap=arrays.dot(earlier, later),
    )
    fitted = with_columns_evaluated_once(
        fitted, phi=F.when(energy < EPSILON, 0.0).otherwise(F.col("overlap") / energy)
    )
    fitted = with_columns_evaluated_once(
        fitted,
        errors=F.zip_with(earlier, later, lambda before, value: value - phi * before),
    )
    count = F.array_size("errors")
    variance = F.greatest(
        F.try_divide(arrays.sum_of_squares("errors"), count), F.lit(EPSILON)
    )
    path = F.transform(
        F.sequence(F.lit(1), "steps"),
        lambda step: F.pow(phi, _skipped_steps(settings) + step)
        * F.element_at("residuals", -1),
    )
    model = F.struct(
        F.array(phi).alias("coefficients"),
        "errors",
        path.alias("path"),
        (-0.5 * count * (F.log(2 * math.pi * variance) + 1)).alias("log_likelihood"),
        F.lit(True).alias("converged"),
        F.when(~F.forall(path, is_finite), "not_finite").alias("failure"),
    )
    return with_columns_evaluated_once(
        fitted, model=F.when(F.isnotnull("residuals"), model)
    ).select(*series.columns, "model")


def fit_arima(
    series: DataFrame,
    settings: ForecastSettings,
    stored: Column | None = None,
    inputs: Column | None = None,
) -> DataFrame:
    """Fit each granularity's seasonal ARIMA order. A series that fails says why and stops no other.

    Args:
        stored: The `orders` and `coefficients` of models to apply as they are, instead of fitting.
        inputs: Arrays of explanatory values from the series' first bin to its last step. Their coefficients are
            estimated together with the model's and returned as `effects`.
    """
    estimate = getattr(estimation, settings.estimator)
    result_type = to_arrow_type(_MODEL_SCHEMA)

    def model_one(request: pa.StructScalar) -> dict:
        arguments = {
            name: request[name].as_py() for name in ("steps", "skipped", "coefficients")
        }
        if request["inputs"].is_valid:
            arguments["inputs"] = np.array(
                [each.values.to_numpy() for each in request["inputs"].values]
            )
        residuals = request["residuals"].values.to_numpy()
        order = ArimaOrder(*request["orders"].as_py())
        try:
            with np.errstate(all="ignore"):
                return estimation.fit_and_forecast(
                    residuals, order, estimate, **arguments
                )
        except (ArithmeticError, ValueError) as error:
            return {"failure": f"model_error: {error}"}

    @F.arrow_udf(_MODEL_SCHEMA)
    def model_batch(requests: pa.Array) -> pa.Array:
        return pa.array(
            [model_one(request) if request.is_valid else None for request in requests],
            result_type,
        )

    request = F.struct(
        (configured_orders(settings) if stored is None else stored["orders"]).alias(
            "orders"
        ),
        "residuals",
        "steps",
        _skipped_steps(settings).alias("skipped"),
        F.lit(None if stored is None else stored["coefficients"])
        .cast(_DOUBLE_ARRAY)
        .alias("coefficients"),
        F.lit(inputs).cast(ArrayType(_DOUBLE_ARRAY)).alias("inputs"),
    )
    return with_columns_evaluated_once(
        series, model=model_batch(F.when(F.isnotnull("residuals"), request))
    )


def with_calibration(modelled: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Add what a model's errors say about it: `mse`, `aic`, the recent `bias`, and the band's offsets."""
    errors = F.col("model.errors")
    recent = F.greatest(
        (F.lit(settings.bias_window_minutes) / F.col("bin_minutes")).cast("int"),
        F.lit(1),
    )
    lower, upper = settings.band_quantiles
    # Known to be free of nulls and outside any lambda, the errors are sorted as plain numbers rather than as objects.
    ranked = modelled.withColumn("ascending", F.sort_array(F.array_compact(errors)))
    measured = with_columns_evaluated_once(
        ranked,
        mse=F.try_divide(arrays.sum_of_squares(errors), F.array_size(errors)),
        bias=F.coalesce(arrays.mean(arrays.tail(errors, recent)), F.lit(0.0)),
        lower_delta=F.coalesce(
            arrays.sorted_quantile("ascending", lower), F.lit(-DEFAULT_SPEED_STDDEV)
        ),
        upper_delta=F.coalesce(
            arrays.sorted_quantile("ascending", upper), F.lit(DEFAULT_SPEED_STDDEV)
        ),
    )
    return measured.withColumns(
        {
            "aic": 2
            * (F.array_size("model.coefficients") + 1 - F.col("model.log_likelihood")),
            "model": F.col("model").dropFields("errors"),
        }
    ).drop("ascending")


def coefficient_parts(settings: ForecastSettings) -> dict[str, Column]:
    """The arrays `ar`, `ma`, `seasonal_ar` and `seasonal_ma` within a series' model coefficients."""
    parts, start = {}, F.lit(1)
    for name in AR1.term_counts:
        count = lookup(
            "granularity",
            {
                each.name: each.order.term_counts[name]
                for each in settings.granularities
            },
        )
        parts[name] = F.slice("model.coefficients", start, count)
        start = start + count
    return parts


def compare_orders(series: DataFrame, max_p: int = 2, max_q: int = 1) -> DataFrame:
    """One row per series and ARMA order up to (`max_p`, `max_q`), with its AIC; the lowest is `chosen`.

    All orders are scored on the same bins, those after the first `max_p`, so that their criteria are comparable.
    A smaller order therefore ignores the first `lead_in` values.
    """
    candidates = ArrayType(
        struct_type(
            p=INT,
            q=INT,
            ar=_DOUBLE_ARRAY,
            ma=_DOUBLE_ARRAY,
            mse=NUMBER,
            converged=BooleanType(),
        )
    )
    result_type = to_arrow_type(candidates)

    def fit_one(residuals: np.ndarray, p: int, q: int) -> dict:
        terms, errors, _, converged = estimation.fit_nested_arma(
            residuals[max_p - p :], p, q
        )
        return {
            "p": p,
            "q": q,
            "ar": terms[:p],
            "ma": terms[p:],
            "mse": np.mean(errors**2),
            "converged": converged,
        }

    @F.arrow_udf(candidates)
    def fit_batch(histories: pa.Array) -> pa.Array:
        orders = [(p, q) for p in range(max_p + 1) for q in range(max_q + 1)]
        fits = [
            [fit_one(history.values.to_numpy(), *order) for order in orders]
            for history in histories
        ]
        return pa.array(fits, result_type)

    def ranked(fit: Column) -> Column:
        misfit = (F.col("samples") - max_p) * F.log(
            F.greatest(fit["mse"], F.lit(EPSILON))
        )
        aic = misfit + 2 * (fit["p"] + fit["q"] + 1)
        return F.struct(
            aic.alias("aic"),
            *(fit[name].alias(name) for name in candidates.elementType.names),
        )

    fitted = with_columns_evaluated_once(
        series.where(F.col("samples") > max_p), fits=fit_batch("residuals")
    )
    about = (*SERIES_KEY, "bin_minutes", "samples", "missing_rate")
    rows = fitted.select(
        *about,
        F.posexplode(F.sort_array(F.transform("fits", ranked))).alias("rank", "fit"),
    )
    return rows.select(
        *about,
        "fit.*",
        (max_p - F.col("fit.p")).alias("lead_in"),
        (F.col("rank") == 0).alias("chosen"),
    )
