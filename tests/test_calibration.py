"""Tests for calibration statistics computed from model residuals."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanecast.operators.residual_models import with_calibration
from lanecast.settings import DEFAULT_SETTINGS
from tests.builders import create_dataframe, collect_sorted_rows


def test_prediction_interval_uses_single_sort_of_non_null_values(spark, capsys):
    errors = np.random.default_rng(3).normal(0, 4, 200)
    errors_df = create_dataframe(
        spark,
        "n int, errors array<double>",
        list(enumerate([errors.tolist(), [2.0], [], None])),
    )
    model = F.struct(
        "errors", F.lit([0.5]).alias("coefficients"), F.lit(0.0).alias("log_likelihood")
    )
    models_df = errors_df.repartition(2).select(
        "n", F.lit(15).alias("bin_minutes"), model.alias("model")
    )
    calibrated_df = with_calibration(models_df, DEFAULT_SETTINGS)
    assert collect_sorted_rows(
        calibrated_df, "n", "mse", "bias", "lower_delta", "upper_delta"
    ) == [
        pytest.approx(
            (
                0,
                np.mean(errors**2),
                errors[-4:].mean(),
                *np.quantile(errors, [0.1, 0.9]),
            ),
            abs=1e-12,
        ),
        (1, 4, 2, 2, 2),
        (2, None, 0, -5, 5),
        (3, None, 0, -5, 5),
    ]
    calibrated_df.explain()
    assert re.findall(r"sort_array\((\w+)", capsys.readouterr().out) == [
        "knownnotcontainsnull"
    ]
