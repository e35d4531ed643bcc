"""Congestion definitions: status tiers, speed estimates and the congestion index."""

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column, lookup
from lanecast.functions.numeric import EPSILON, clip

# Valid speed range, in km/h.
SPEED_MIN = 0.0
SPEED_MAX = 150.0

# Source label for measured speeds reported by the traffic API.
MEASURED_SOURCE = "api"

# Traffic API status codes.
FREE, SLOW, CONGESTED, SEVERE = 1, 2, 3, 4

_MIN_FREE_FLOW_SPEED = 1e-6


class CongestionTier(NamedTuple):
    """A congestion level with its source label, API status code, keywords and fraction of free-flow speed."""

    source: str
    code: int
    words: tuple[str, ...]
    factor: float


# Match the most severe tier first: its status text, 严重拥堵, also contains the second tier's keyword.
CONGESTION_TIERS = (
    CongestionTier("estimated_severe", SEVERE, ("严重",), 0.30),
    CongestionTier("estimated_congested", CONGESTED, ("拥堵",), 0.50),
    CongestionTier("estimated_slow", SLOW, ("缓行",), 0.75),
    CongestionTier("estimated_free_flow", FREE, ("畅通", "通畅"), 1.00),
)


def valid_speed_or_null(speed: ColumnOrName) -> Column:
    """Replace speeds outside the valid range with null."""
    speed = as_column(speed)
    return F.when(speed.between(SPEED_MIN, SPEED_MAX), speed)


def status_tier(code: Column, text: Column) -> Column:
    """Return the source label of the most severe tier matching the code or text. A null code defaults to free flow."""
    code = F.coalesce(code, F.lit(FREE))
    return F.coalesce(
        *(
            F.when(
                reduce(or_, map(text.contains, tier.words), code == tier.code),
                tier.source,
            )
            for tier in CONGESTION_TIERS
        )
    )


def tier_factor(source: ColumnOrName) -> Column:
    """Look up the fraction of free-flow speed for a tier's source label."""
    return lookup(source, {tier.source: tier.factor for tier in CONGESTION_TIERS})


def congestion_index(speed: ColumnOrName, free_flow_speed: ColumnOrName) -> Column:
    """Return the congestion index, from 0 (free-flow speed or above) to 1 (standstill), or null for null inputs."""
    return clip(
        1
        - as_column(speed) / clip(free_flow_speed, _MIN_FREE_FLOW_SPEED, float("inf")),
        0,
        1,
    )


def is_congested(speed: ColumnOrName, free_flow_speed: ColumnOrName) -> Column:
    """Check whether the speed is at most half the free-flow speed."""
    return as_column(speed) <= as_column(free_flow_speed) / 2 + EPSILON
