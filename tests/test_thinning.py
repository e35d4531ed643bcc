"""Tests that downsampling by time block matches a single sequential pass over each key."""

import random

import pytest

from lanecast.functions.clock import MICROS_PER_SECOND
from lanecast.streaming.thinning import thin_batch


def generate_arrivals() -> list[tuple]:
    """Return (key, event time, arrival order) rows with dense, sparse, constant, out-of-order and future-outlier timestamps."""
    rng = random.Random(0)
    seconds_by_key = {
        "dense": range(-1500, 1500),
        "sparse": sorted(rng.sample(range(100_000), 200)),
        "stuck": [7] * 300,
        "disordered": [second + rng.randint(-40, 40) for second in range(3000)],
        "leaping": [second + 800 * (rng.random() < 0.002) for second in range(3000)],
    }
    rows = [
        (i / len(timestamps), key, ts)
        for key, timestamps in seconds_by_key.items()
        for i, ts in enumerate(timestamps)
    ]
    return [
        (key, ts * MICROS_PER_SECOND, arrival_order)
        for arrival_order, (_, key, ts) in enumerate(sorted(rows))
    ]


@pytest.mark.parametrize("interval_seconds", [1, 7, 600])
def test_downsampling_across_batches_matches_single_pass(spark, interval_seconds):
    rows = generate_arrivals()
    expected = []
    last_kept_by_key = {}
    for key, ts, arrival_order in rows:
        if (
            key not in last_kept_by_key
            or ts >= last_kept_by_key[key] + interval_seconds * MICROS_PER_SECOND
        ):
            last_kept_by_key[key] = ts
            expected.append(arrival_order)

    actual = []
    state_df = spark.createDataFrame([], "key string, last_kept long")
    for batch_rows in (rows[:4000], rows[4000:]):
        batch_df = spark.createDataFrame(
            batch_rows + batch_rows[::9], "site string, time long, turn long"
        ).repartition(3)
        downsampled_df, state_df = thin_batch(
            batch_df, state_df, "site", "time", ["turn"], interval_seconds
        )
        actual += [row.turn for row in downsampled_df.collect()]
    assert sorted(actual) == expected
    assert dict(state_df.collect()) == last_kept_by_key
