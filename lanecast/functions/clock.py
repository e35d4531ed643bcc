"""Column expressions for wall-clock timestamps.

All timestamps are local times without a time zone (`timestamp_ntz`). These expressions never use the session
time zone, so results are consistent across sessions and daylight saving transitions.
"""

import logging
from datetime import datetime, time
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from lanecast.functions.columns import ColumnOrName, as_column

log = logging.getLogger(__name__)

MINUTES_PER_DAY = 24 * 60
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND

# Morning and evening rush hours.
PEAK_WINDOWS = "07:00-09:00,17:00-19:00"

_UNIX_EPOCH = datetime(1970, 1, 1)
_MICROSECOND = "INTERVAL '0.000001' SECOND"
_MINUTE_PREFIX_PATTERN = r"^\d{4}-\d\d-\d\d \d\d:\d\d"
_SEPARATORS = {5: b"-", 8: b"-", 11: b" ", 14: b":"}


def wall_clock(moment: datetime) -> Column:
    """Create a `timestamp_ntz` literal, discarding any time zone."""
    return F.lit(moment.replace(tzinfo=None).isoformat(" ")).cast("timestamp_ntz")


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    text = as_column(text)
    return F.when(
        text.rlike(_MINUTE_PREFIX_PATTERN + r":\d\d\z"), text.try_cast("timestamp_ntz")
    )


def parse_minute(text: ColumnOrName) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:00 format, returning null if invalid."""
    text = as_column(text).cast("string")
    # With separator positions validated, the cast accepts only digits between them. This is much cheaper than a regex.
    raw_bytes = text.cast("binary")
    separator_checks = (
        raw_bytes.substr(pos, 1) == F.lit(separator)
        for pos, separator in _SEPARATORS.items()
    )
    matches_format = reduce(
        and_, separator_checks, (F.octet_length(text) == 19) & text.endswith(":00")
    )
    return F.when(matches_format, text.try_cast("timestamp_ntz"))


def format_time(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss."""
    return as_column(ts).cast("string").substr(1, 19)


def format_minute(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd HH:mm:00."""
    return F.concat(as_column(ts).cast("string").substr(1, 17), F.lit("00"))


def format_date(ts: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM-dd."""
    return as_column(ts).cast("date").cast("string")


def format_compact_timestamp(ts: ColumnOrName, separator: str = "") -> Column:
    """Format a timestamp as yyyyMMdd and HHmmss, joined by `separator` (at most one character)."""
    return F.translate(format_time(ts), " -:", separator)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.call_function(
        "div", as_column(end) - as_column(start), F.expr(_MICROSECOND)
    )


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, including fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of minutes from `start` to `end`, rounded down."""
    return F.floor(micros_between(start, end) / MICROS_PER_MINUTE)


def add_minutes(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Add `minutes` to a timestamp."""
    return as_column(ts) + F.expr("INTERVAL '1' MINUTE") * minutes


def epoch_micros(ts: ColumnOrName) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return micros_between(wall_clock(_UNIX_EPOCH), ts)


def from_epoch_micros(micros: ColumnOrName) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp. Inverse of `epoch_micros`."""
    return wall_clock(_UNIX_EPOCH) + F.expr(_MICROSECOND) * as_column(micros)


def epoch_minute(ts: ColumnOrName) -> Column:
    """Convert a timestamp to minutes since the Unix epoch, rounded down."""
    return minutes_between(wall_clock(_UNIX_EPOCH), ts)


def from_epoch_minute(minute: ColumnOrName) -> Column:
    """Convert an `epoch_minute` value to the timestamp at the start of that minute."""
    return add_minutes(wall_clock(_UNIX_EPOCH), as_column(minute))


def bin_start(ts: ColumnOrName, minutes: Column | int) -> Column:
    """Floor a timestamp to the start of its epoch-aligned bin of width `minutes`."""
    return from_epoch_minute(F.floor(epoch_minute(ts) / minutes) * minutes)


def quarter_hour_of_day(ts: ColumnOrName) -> Column:
    """Return the index of the 15-minute interval within the day, from 0 to 95."""
    return F.hour(ts) * 4 + (F.minute(ts) / 15).cast("int")


def to_event_time(ts: ColumnOrName) -> Column:
    """Interpret a wall-clock timestamp as UTC, because watermarks require time-zone-aware timestamps."""
    return F.timestamp_micros(epoch_micros(ts))


def from_event_time(event_time: ColumnOrName) -> Column:
    """Convert a UTC event time back to a wall-clock timestamp. Inverse of `to_event_time`."""
    return from_epoch_micros(F.unix_micros(event_time))


def parse_peak_windows(windows: str) -> list[tuple[time, time]]:
    """Parse time ranges such as `07:00-09:00,17:00-19:00`, skipping malformed entries with a warning."""
    intervals = []
    for entry in filter(str.strip, windows.split(",")):
        try:
            start, end = (
                datetime.strptime(part.strip(), "%H:%M").time()
                for part in entry.split("-")
            )
        except ValueError:
            log.warning("Skipping malformed peak window %r", entry)
        else:
            intervals.append((start, end))
    return intervals


def is_peak(ts: ColumnOrName, windows: str = PEAK_WINDOWS) -> Column:
    """Check whether the time of day is in a peak window. Bounds are inclusive: 09:00:00 matches, 09:00:01 does not."""
    micros_of_day = F.pmod(epoch_micros(ts), F.lit(MINUTES_PER_DAY * MICROS_PER_MINUTE))
    conditions = (
        micros_of_day.between(
            *(
                (bound.hour * 60 + bound.minute) * MICROS_PER_MINUTE
                for bound in interval
            )
        )
        for interval in parse_peak_windows(windows)
    )
    return reduce(or_, conditions, F.lit(False))
