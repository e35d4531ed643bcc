"""Grouped ordinary least squares regression, computed from aggregated moments."""

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A predictor is collinear with the earlier ones if they leave less than this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-10


def least_squares_by_group(
    df: DataFrame, keys: Sequence[str], target: Column, **predictors: Column
) -> DataFrame:
    """Fit OLS per group, returning `samples`, `intercept`, a coefficient named after each predictor, and `rmse`.

    Rows are reduced to a covariance matrix before the shuffle, so group size does not matter. A predictor that is
    constant within a group is excluded and gets a null coefficient. If the remaining predictors are collinear, all
    results except `samples` are null.
    """
    variables = {
        name: value.cast("double")
        for name, value in (predictors | {"target": target}).items()
    }
    moments = df.select(
        *keys, *(value.alias(name) for name, value in variables.items())
    ).groupBy(*keys)
    moments = moments.agg(
        F.count("*").alias("samples"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *((F.min(name) < F.max(name)).alias(f"varies_{name}") for name in predictors),
        *(
            F.covar_pop(a, b).alias(_covariance_column_name(a, b))
            for a, b in combinations_with_replacement(variables, 2)
        ),
    )
    equations = moments.withColumns(
        {
            **{
                _covariance_column_name(b, a): F.col(_covariance_column_name(a, b))
                for a, b in combinations_with_replacement(variables, 2)
            },
            **{
                f"variance_{name}": F.col(_covariance_column_name(name, name))
                for name in predictors
            },
            "solvable": F.lit(True),
        }
    )
    for name in predictors:
        equations = _gauss_jordan_step(equations, name, list(variables))

    coefficients = {
        name: F.when(
            F.col(f"varies_{name}"), F.col(_covariance_column_name(name, "target"))
        )
        for name in predictors
    }
    mean_contribution = sum(
        F.coalesce(coefficient, F.lit(0.0)) * F.col(f"mean_{name}")
        for name, coefficient in coefficients.items()
    )
    results = {
        "intercept": F.col("mean_target") - mean_contribution,
        **coefficients,
        "rmse": F.sqrt(
            F.greatest(_covariance_column_name("target", "target"), F.lit(0.0))
        ),
    }
    return equations.select(
        *keys,
        "samples",
        *(
            F.when(F.col("solvable"), value).alias(name)
            for name, value in results.items()
        ),
    )


def _covariance_column_name(row: str, column: str) -> str:
    return f"{row}__{column}"


def _gauss_jordan_step(
    equations: DataFrame, predictor: str, variables: list[str]
) -> DataFrame:
    """Apply one Gauss-Jordan step to the covariance matrix, skipping groups in which the predictor is constant."""
    pivot = F.col(_covariance_column_name(predictor, predictor))
    has_variance = F.col(f"varies_{predictor}")
    is_valid_pivot = has_variance & (
        pivot > F.col(f"variance_{predictor}") * _COLLINEARITY_TOLERANCE
    )
    updates = {"solvable": F.col("solvable") & (is_valid_pivot | ~has_variance)}
    for column in variables[variables.index(predictor) + 1 :]:
        scaled = F.try_divide(_covariance_column_name(predictor, column), pivot)
        for row in variables:
            current = F.col(_covariance_column_name(row, column))
            updated = (
                scaled
                if row == predictor
                else current - F.col(_covariance_column_name(row, predictor)) * scaled
            )
            updates[_covariance_column_name(row, column)] = F.when(
                is_valid_pivot, updated
            ).otherwise(current)
    return equations.withColumns(updates)
