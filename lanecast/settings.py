"""Parameters of a forecast run."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timedelta

from lanecast.functions.clock import MINUTES_PER_DAY, PEAK_WINDOWS, parse_peak_windows
from lanecast.functions.traffic import SPEED_MAX, SPEED_MIN
from lanecast.models.arima import ArimaOrder

AR1 = ArimaOrder(1, 0, 0)
ESTIMATORS = ("least_squares", "likelihood")

# Baseline weights for yesterday and last week.
DEFAULT_WEIGHTS = (0.6, 0.4)


@dataclass(frozen=True)
class Granularity:
    """A bin width with its forecast horizon (in bins) and residual model order."""

    minutes: int
    steps: int
    order: ArimaOrder
    peak_only: bool = False

    def __post_init__(self):
        if self.minutes < 1 or MINUTES_PER_DAY % self.minutes:
            raise ValueError(f"A bin of {self.minutes} minutes does not divide a day")
        if min(self.order) < 0 or (any(self.order[3:6]) and self.order.season < 2):
            raise ValueError(
                f"Orders cannot be negative, and seasonal ones need a season: {self.order}"
            )

    @property
    def name(self) -> str:
        return f"{self.minutes}m"


QUARTER_HOUR = Granularity(minutes=15, steps=8, order=ArimaOrder(1, 1, 1, 1, 1, 1, 96))
MINUTE = Granularity(minutes=1, steps=30, order=ArimaOrder(1, 0, 1), peak_only=True)


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for time series preprocessing and forecasting.

    Attributes:
        granularities: The granularities to forecast for each road.
        history_days: Lookback period before the run time. This also bounds the length of a series.
        min_samples: Minimum number of bins required to fit a model.
        max_missing_rate: Maximum fraction of missing bins allowed when fitting a model.
        bias_window_minutes: Trailing window whose mean model error is added to the forecast as a bias correction.
        band_quantiles: Model error quantiles that define the prediction interval.
        peak_windows: Time windows in which `peak_only` granularities are forecast.
        estimator: `least_squares` (conditional, coefficients in [-0.98, 0.98]) or `likelihood` (exact, unconstrained).
        align_to_run_time: Whether to first forecast across the gap when a series ends before the run time. By
            default, the first forecast step maps to the first bin after the run time, regardless of the gap.
        dt_slack_days: Known maximum difference between the history's `dt` and the event date. If set, day
            partitions outside the window are pruned. By default, only the event time is used for filtering.
    """

    granularities: tuple[Granularity, ...] = (QUARTER_HOUR, MINUTE)
    history_days: int = 21
    min_samples: int = 96
    max_missing_rate: float = 0.20
    speed_min: float = SPEED_MIN
    speed_max: float = SPEED_MAX
    yesterday_weight: float = DEFAULT_WEIGHTS[0]
    lastweek_weight: float = DEFAULT_WEIGHTS[1]
    bias_window_minutes: int = 60
    band_quantiles: tuple[float, float] = (0.10, 0.90)
    peak_windows: str = PEAK_WINDOWS
    estimator: str = "least_squares"
    align_to_run_time: bool = False
    dt_slack_days: int | None = None

    def __post_init__(self):
        if self.estimator not in ESTIMATORS:
            raise ValueError(
                f"Unknown estimator {self.estimator!r}; choose one of {ESTIMATORS}"
            )
        if not 0 <= self.band_quantiles[0] <= self.band_quantiles[1] <= 1:
            raise ValueError(
                f"Band quantiles must ascend within 0 to 1, not {self.band_quantiles}"
            )
        if len({g.minutes for g in self.granularities}) < max(
            1, len(self.granularities)
        ):
            raise ValueError("Give at least one granularity, and no bin width twice")

    @property
    def weights(self) -> tuple[float, float]:
        """The yesterday and last-week weights normalised to sum to 1, or the defaults if their sum is not positive."""
        total = self.yesterday_weight + self.lastweek_weight
        return (
            (self.yesterday_weight / total, self.lastweek_weight / total)
            if total > 0
            else DEFAULT_WEIGHTS
        )

    def history_start(self, run_time: datetime) -> datetime:
        """Return the start of a run's lookback window."""
        return run_time - timedelta(days=self.history_days)

    def window(self, run_times: Sequence[datetime]) -> tuple[datetime, datetime]:
        """Return the start and end of the lookback window covering all given runs."""
        return self.history_start(min(run_times)), max(run_times)

    def granularities_at(self, run_time: datetime) -> list[Granularity]:
        """Return the granularities to forecast at the given run time."""
        is_peak = any(
            start <= run_time.time() <= end
            for start, end in parse_peak_windows(self.peak_windows)
        )
        return [
            g
            for g in self.granularities
            if g.steps > 0 and (is_peak or not g.peak_only)
        ]

    def only(self, granularity: Granularity) -> "ForecastSettings":
        """Return a copy restricted to one granularity, with `peak_only` disabled."""
        return replace(self, granularities=(replace(granularity, peak_only=False),))

    def with_order(self, order: ArimaOrder) -> "ForecastSettings":
        """Return a copy that uses the given residual model order for every granularity."""
        return replace(
            self,
            granularities=tuple(replace(g, order=order) for g in self.granularities),
        )


DEFAULT_SETTINGS = ForecastSettings()
AR1_SETTINGS = DEFAULT_SETTINGS.with_order(AR1)
