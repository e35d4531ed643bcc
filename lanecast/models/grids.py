"""Binning, gap filling and lags for bounded time series, computed on Arrow batches within a task."""

from collections.abc import Iterable, Iterator
from math import ceil, floor

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Sources for a bin's speed in priority order, mapped to their lag in days.
FILL_LAG_DAYS = {"observed": 0, "yesterday": 1, "lastweek": 7}
FILL_SOURCES = (*FILL_LAG_DAYS, "interpolated", "edge", "zero")


def rebatch_by_road(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by `road_id` so that no road spans multiple batches."""

    def concat_chunks(chunks: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        chunks = list(filter(len, chunks))
        return (
            pa.Table.from_batches(chunks).combine_chunks().to_batches()
            if chunks
            else []
        )

    pending, pending_road = [], None
    for batch in filter(len, batches):
        last_road = batch["road_id"][-1]
        if last_road != pending_road:
            split_index = pc.index(batch["road_id"], last_road).as_py()
            yield from concat_chunks([*pending, batch[:split_index]])
            pending = []
            pending_road = last_road
            batch = batch[split_index:]
        pending.append(batch)
    yield from concat_chunks(pending)


def bin_speeds(
    minutes: pa.RecordBatch, windows: Iterable[tuple[int, float, float, int]]
) -> Iterator[pa.RecordBatch]:
    """Bin each road's speeds for every window. `minutes` must be non-empty and sorted by `road_id` and `ts`.

    Each window is a tuple of run number, first and last epoch minute, and bin width. The rows are decoded once and
    never copied, regardless of how many windows overlap.
    """
    roads = pc.run_end_encode(minutes["road_id"])
    n_rows = len(minutes)
    road_bounds = np.append(0, roads.run_ends.to_numpy())
    epoch_minute = minutes["ts"].cast(pa.int64()).to_numpy() // 60_000_000
    speed = minutes["speed"].to_numpy(zero_copy_only=False)
    has_speed, has_name, has_free_flow = (
        minutes[name].is_valid().to_numpy(zero_copy_only=False)
        for name in ("speed", "road_name", "free_flow_speed")
    )
    rows_with_name = np.append(np.flatnonzero(has_name), n_rows)
    rows_with_free_flow = np.append(-1, np.flatnonzero(has_free_flow))

    for run, start, end, bin_minutes in windows:
        in_window = (ceil(start) <= epoch_minute) & (epoch_minute <= floor(end))
        rows = np.flatnonzero(in_window)
        if not len(rows):
            continue
        bounds = rows.searchsorted(road_bounds)
        road_indices = np.flatnonzero(bounds[:-1] < bounds[1:])
        first_row = rows[bounds[road_indices]]
        last_row = rows[bounds[road_indices + 1] - 1]
        first_bin = epoch_minute[first_row] // bin_minutes
        name_row = rows_with_name[rows_with_name.searchsorted(first_row)]
        free_flow_row = rows_with_free_flow[
            rows_with_free_flow.searchsorted(last_row, "right") - 1
        ]

        observed_rows = np.flatnonzero(in_window & has_speed)
        observed_bounds = np.append(
            observed_rows.searchsorted(first_row), len(observed_rows)
        )
        offsets = epoch_minute[observed_rows] // bin_minutes - first_bin.repeat(
            np.diff(observed_bounds)
        )
        columns = {
            "road_id": roads.values.take(road_indices),
            "first_bin": first_bin,
            "samples": epoch_minute[last_row] // bin_minutes - first_bin + 1,
            "observed": _bin_means(
                offsets.astype(np.int32), speed[observed_rows], observed_bounds
            ),
            "road_name": minutes["road_name"].take(
                pa.array(name_row, mask=name_row > last_row)
            ),
            "free_flow_speed": minutes["free_flow_speed"].take(
                pa.array(free_flow_row, mask=free_flow_row < first_row)
            ),
            "run": np.full(len(road_indices), run, np.int32),
            "bin_minutes": np.full(len(road_indices), bin_minutes, np.int32),
        }
        yield pa.RecordBatch.from_pydict(columns)


def _bin_means(
    offsets: np.ndarray, speeds: np.ndarray, bounds: np.ndarray
) -> pa.ListArray:
    """Compute the mean speed and minute count per distinct offset, within each segment delimited by `bounds`."""
    is_bin_start = np.ones(len(offsets) + 1, bool)
    is_bin_start[1:-1] = offsets[1:] != offsets[:-1]
    is_bin_start[bounds] = True
    starts = np.flatnonzero(is_bin_start)
    counts = np.diff(starts)
    means = np.bincount(is_bin_start[:-1].cumsum() - 1, speeds) / counts
    fields = [offsets[starts[:-1]], means, counts.astype(np.int32)]
    bins = pa.StructArray.from_arrays(fields, ["offset", "speed", "minutes"])
    return pa.ListArray.from_arrays(starts.searchsorted(bounds).astype(np.int32), bins)


def filled(
    observed: pa.StructArray, samples: int, day_bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fill gaps in a series, returning each bin's speed and the index of its source in `FILL_SOURCES`.

    Only observed values are copied to later days, so imputed values never propagate.
    """
    if not len(observed):
        return np.zeros(samples), np.full(samples, FILL_SOURCES.index("zero"), np.int8)
    offsets, observed_speeds = (
        observed.field(name).to_numpy() for name in ("offset", "speed")
    )
    speeds = np.empty(samples)
    sources = np.full(samples, FILL_SOURCES.index("interpolated"), np.int8)
    for source, days in reversed(list(enumerate(FILL_LAG_DAYS.values()))):
        shifted_offsets = (
            offsets[: offsets.searchsorted(samples - days * day_bins)] + days * day_bins
        )
        speeds[shifted_offsets], sources[shifted_offsets] = (
            observed_speeds[: len(shifted_offsets)],
            source,
        )
    known_bins = np.flatnonzero(sources < len(FILL_LAG_DAYS))
    sources[: known_bins[0]] = sources[known_bins[-1] + 1 :] = FILL_SOURCES.index(
        "edge"
    )
    return np.interp(np.arange(float(samples)), known_bins, speeds[known_bins]), sources


def quantiles(values: np.ndarray, *levels: float) -> Iterator[float]:
    """Yield exact quantiles using linear interpolation."""
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    for level in levels:
        rank, fraction = divmod(last_index * level, 1)
        low = sorted_values[int(rank)]
        high = sorted_values[min(int(rank) + 1, last_index)]
        yield low + (high - low) * fraction


def squared_deviation(values: np.ndarray) -> float:
    """Return the sum of squared deviations from the mean, accumulated left to right to match Spark's array sums."""
    return np.square(values - values.cumsum()[-1] / len(values)).cumsum()[-1]


def future_lags(
    speeds: np.ndarray, run_offset: int, steps: int, day_bins: int
) -> list[tuple]:
    """Return the 1-day and 7-day lagged speeds for each step after `run_offset`. Out-of-range lags are None."""

    def get_speed(offset: int) -> float | None:
        return speeds.item(offset) if 0 <= offset < len(speeds) else None

    return [
        (get_speed(offset - day_bins), get_speed(offset - 7 * day_bins))
        for offset in range(run_offset + 1, run_offset + steps + 1)
    ]


def residuals(
    speeds: np.ndarray,
    median: float,
    day_bins: int,
    day_weight: float,
    week_weight: float,
) -> np.ndarray:
    """Subtract the seasonal baseline from the speeds.

    The baseline is the median on the first day, the 1-day lag for the rest of the first week, and the weighted blend
    of the 1-day and 7-day lags after that.
    """
    week_bins = 7 * day_bins
    baselines = np.full(len(speeds), median)
    baselines[day_bins:] = speeds[:-day_bins]
    baselines[week_bins:] = (
        day_weight * baselines[week_bins:] + week_weight * speeds[:-week_bins]
    )
    return speeds - baselines
