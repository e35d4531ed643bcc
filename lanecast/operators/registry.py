"""Registry of residual models, storing the parameters needed to forecast each series without refitting.

A model record has a coefficient array for each term type, plus the model specification: its `orders` (p, d, q,
P, D, Q, s) and `lead_in`, the number of initial values to skip. Coefficients whose magnitude exceeds
`coefficient_limit` are treated as corrupt.
"""

from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions import arrays
from lanecast.functions.clock import format_compact_timestamp
from lanecast.functions.numeric import finite_or_null, is_finite
from lanecast.functions.text import sanitize_filename
from lanecast.operators.forecast import apply_model, build_model_inputs
from lanecast.operators.relational import max_row_per_key
from lanecast.operators.residual_models import (
    coefficient_parts,
    configured_orders,
    fit_arima,
)
from lanecast.settings import AR1, DEFAULT_SETTINGS, ForecastSettings

MODEL_KEY = ["road_id", "granularity"]
TERMS = tuple(AR1.term_counts)

# Index into `orders` of the coefficient count for each term type.
_TERM_ORDER_INDEX = dict(zip(TERMS, (0, 2, 3, 5), strict=True))


def _with_artifact_name(models: DataFrame) -> DataFrame:
    return models.withColumn(
        "artifact_name", F.concat_ws("/", sanitize_filename("road_id"), "granularity")
    )


def _build_model_records(
    fits: DataFrame, orders: Column, lead_in: Column, terms: dict[str, Column]
) -> DataFrame:
    return _with_artifact_name(
        fits.select(
            *MODEL_KEY,
            format_compact_timestamp("run_time").alias("model_version"),
            F.concat(F.col("bin_minutes").cast("string"), F.lit("min")).alias("freq"),
            "samples",
            "missing_rate",
            *(
                terms.get(name, F.array()).cast("array<double>").alias(name)
                for name in TERMS
            ),
            orders.alias("orders"),
            lead_in.alias("lead_in"),
            F.lit(None).cast("double").alias("coefficient_limit"),
            "aic",
            "converged",
        )
    )


def fitted_model_records(outlooks: DataFrame, settings: ForecastSettings) -> DataFrame:
    """Build records for the models fitted in a run, versioned by its run time."""
    fitted = outlooks.filter(F.isnull("fallback_reason")).withColumn(
        "converged", F.col("model.converged")
    )
    return _build_model_records(
        fitted, configured_orders(settings), F.lit(0), coefficient_parts(settings)
    )


def selected_model_records(candidates: DataFrame) -> DataFrame:
    """Build records for the models selected by `compare_orders`, each with its own orders."""
    orders = F.array("p", F.lit(0), "q", *[F.lit(0)] * 4)
    return _build_model_records(
        candidates.filter("chosen"),
        orders,
        F.col("lead_in"),
        {"ar": F.col("ar"), "ma": F.col("ma")},
    )


def import_models(saved_models: DataFrame, verbatim: bool = False) -> DataFrame:
    """Build records with the default orders from a table whose `coef` holds one coefficient in [-1, 1] per term type.

    Coefficients that the default orders do not use are dropped, unless `verbatim` is set.
    """
    orders = configured_orders(DEFAULT_SETTINGS)
    terms = {
        name: F.when((orders[index] > 0) | verbatim, F.col(f"coef.{name}"))
        for name, index in _TERM_ORDER_INDEX.items()
    }
    return _with_artifact_name(
        saved_models.select(
            *MODEL_KEY,
            "model_version",
            "freq",
            "samples",
            "missing_rate",
            *(
                F.array_compact(F.array(term)).alias(name)
                for name, term in terms.items()
            ),
            orders.alias("orders"),
            F.lit(0).alias("lead_in"),
            F.lit(1.0).alias("coefficient_limit"),
            F.lit(None).cast("double").alias("aic"),
            F.lit(None).cast("boolean").alias("converged"),
        )
    )


def latest_models(models: DataFrame) -> DataFrame:
    """Return the latest model version for each series, preferring fitted over imported models on a tie."""
    return max_row_per_key(models, MODEL_KEY, ["model_version", F.isnotnull("aic")])


def replace_models(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Upsert the `fresh` models into `stored`, recording the action for each series in `outcome`."""
    combined = stored.select(*fresh.columns, F.lit(False).alias("is_fresh"))
    combined = combined.unionByName(fresh.withColumn("is_fresh", F.lit(True)))
    current = max_row_per_key(
        combined, MODEL_KEY, ["is_fresh"], F.count("*").alias("candidates")
    )
    outcome = (
        F.when(~F.col("is_fresh"), "kept")
        .when(F.col("candidates") > 1, "replaced")
        .otherwise("inserted")
    )
    return current.select(*fresh.columns, outcome.alias("outcome"))


def coefficient_drift(models: DataFrame) -> DataFrame:
    """Compute each model's largest coefficient change and its training data changes since the previous version.

    Large drift between runs on similar data indicates a poorly identified, over-parameterised model. Coefficients
    that are missing or non-finite in either version are not compared.
    """
    versions = models.dropDuplicates([*MODEL_KEY, "model_version"])
    snapshot = F.struct("model_version", "samples", "missing_rate", *TERMS)
    # Window partitions stay small: a series has one version per run, however many rows its road has.
    paired = versions.withColumn(
        "before",
        F.lag(snapshot).over(Window.partitionBy(*MODEL_KEY).orderBy("model_version")),
    )
    deltas = (
        F.zip_with(
            name, f"before.{name}", lambda new, old: finite_or_null(F.abs(new - old))
        )
        for name in TERMS
    )
    return paired.filter(F.isnotnull("before")).select(
        *MODEL_KEY,
        "model_version",
        F.col("before.model_version").alias("previous_version"),
        F.array_max(F.concat(*deltas)).alias("largest_move"),
        *(
            (F.col(name) - F.col(f"before.{name}")).alias(f"{name}_change")
            for name in ("samples", "missing_rate")
        ),
    )


def matches_orders() -> Column:
    """Return whether a record has valid `orders` and exactly the coefficient counts they specify."""
    size_checks = (
        F.array_size(name) == F.get("orders", index)
        for name, index in _TERM_ORDER_INDEX.items()
    )
    has_valid_orders = (F.array_size("orders") == len(AR1)) & F.forall(
        "orders", lambda order: order >= 0
    )
    return F.coalesce(reduce(and_, size_checks, has_valid_orders), F.lit(False))


def latest_valid_models(models: DataFrame) -> DataFrame:
    """Return each series' latest record whose coefficients match its orders, are finite and are within its limit."""
    limit = F.coalesce("coefficient_limit", F.lit(float("inf")))
    has_valid_terms = F.forall(
        F.concat(*TERMS), lambda term: is_finite(term) & (F.abs(term) <= limit)
    )
    return latest_models(models.filter(matches_orders() & has_valid_terms))


def outlooks_from_models(
    series: DataFrame, models: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Forecast observed series with their stored models, regardless of the orders in `settings`.

    No model is fitted: a series without a valid model uses the fallback forecast.
    """
    model = F.struct(
        "model_version", "orders", "lead_in", F.concat(*TERMS).alias("coefficients")
    )
    entries = F.collect_list(F.struct("granularity", model))
    models_by_road = (
        latest_valid_models(models)
        .groupBy("road_id")
        .agg(F.map_from_entries(entries).alias("stored"))
    )
    stored_model = F.try_element_at("stored", F.col("granularity"))
    inputs = build_model_inputs(series, settings).join(
        models_by_road, "road_id", "left"
    )
    outlooks = apply_model(
        inputs.withColumn(
            "residuals", arrays.drop_first("residuals", stored_model["lead_in"])
        ),
        settings,
        partial(fit_arima, stored=stored_model),
    )
    reason = F.coalesce("fallback_reason", F.when(stored_model.isNull(), "no_model"))
    metadata = {
        "fallback_reason": reason,
        "model_version": stored_model["model_version"],
        "orders": stored_model["orders"],
    }
    return outlooks.withColumns(metadata).drop("stored")
