"""Working-day calendar lookups and a calendar-aware baseline forecast."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanecast.functions.clock import MINUTES_PER_DAY
from lanecast.operators.baseline import blend, explode_future_steps, with_future_lags
from lanecast.operators.relational import with_columns_evaluated_once
from lanecast.operators.series import bin_time, bins_in_days
from lanecast.settings import ForecastSettings

WORKING_DAY_TYPES = ("workday", "makeup_workday")
REST_DAY_TYPES = ("weekend", "holiday")

_LOOKBACK_WEEKS = 3
_SATURDAY = 5


def with_working_day_flag(df: DataFrame, day: Column, calendar: DataFrame) -> DataFrame:
    """Add a `working` flag for `day`. Dates missing from the calendar default to a Monday-to-Friday working week."""
    joined = df.join(
        calendar.select("cal_date", "day_type"), day == F.col("cal_date"), "left"
    )
    is_working_day = F.coalesce(
        F.col("day_type").isin(*WORKING_DAY_TYPES), F.weekday(day) < _SATURDAY
    )
    return joined.select(*df.columns, is_working_day.alias("working"))


def comparable_days(calendar: DataFrame, start_date: date, end_date: date) -> DataFrame:
    """For each `day` from `start_date` to `end_date`, find earlier dates with the same working-day flag.

    `near_date` is the latest match, and `week_date` is the latest match on the same weekday within three weeks.
    """
    lookback_start = F.date_sub(
        F.least(F.min("cal_date"), F.lit(start_date)), 7 * _LOOKBACK_WEEKS
    )
    date_spine = calendar.agg(
        F.sequence(lookback_start, F.lit(end_date)).alias("days")
    ).select(F.explode("days").alias("day"))
    days = with_working_day_flag(date_spine, F.col("day"), calendar)
    prev_same_weekday = F.lag("day").over(
        Window.partitionBy("working", F.weekday("day")).orderBy("day")
    )
    matched = days.select(
        "day",
        F.lag("day")
        .over(Window.partitionBy("working").orderBy("day"))
        .alias("near_date"),
        F.when(
            F.datediff("day", prev_same_weekday) <= 7 * _LOOKBACK_WEEKS,
            prev_same_weekday,
        ).alias("week_date"),
    )
    return matched.filter(F.col("day") >= F.lit(start_date))


def calendar_baselines(
    filled: DataFrame, calendar: DataFrame, run_date: date, settings: ForecastSettings
) -> DataFrame:
    """Return the forecast steps for a run on `run_date`, with a `calendar_baseline` based on `comparable_days`."""
    horizon_days = (
        max(
            granularity.steps * granularity.minutes
            for granularity in settings.granularities
        )
        // MINUTES_PER_DAY
        + 1
    )
    matches = comparable_days(
        calendar, run_date, run_date + timedelta(days=horizon_days)
    )
    date_lookup = matches.agg(
        F.map_from_entries(
            F.collect_list(F.struct("day", F.struct("near_date", "week_date")))
        )
    )

    def add_comparable_day_fields(lag: Column, index: Column) -> Column:
        offset = F.col("run_offset") + index + 1
        day = bin_time(offset).cast("date")
        for prefix in ("near", "week"):
            comparable_date = F.col("by_day")[day][f"{prefix}_date"]
            speed = F.get(
                "speeds", offset - F.datediff(day, comparable_date) * bins_in_days(1)
            )
            lag = lag.withField(f"{prefix}_date", comparable_date).withField(
                f"{prefix}_speed", speed
            )
        return lag

    series = with_columns_evaluated_once(
        with_future_lags(filled), by_day=date_lookup.scalar()
    )
    steps = explode_future_steps(
        with_columns_evaluated_once(
            series, lags=F.transform("lags", add_comparable_day_fields)
        ),
        settings,
    )
    return steps.withColumn(
        "calendar_baseline", blend("near_speed", "week_speed", "median_speed", settings)
    )
