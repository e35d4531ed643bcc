"""Command-line interface: `python -m lanecast JOB ...`, with one subcommand per job."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from lanecast.jobs import archive, audit, chain, forecast, learning, minute_table, stack
from lanecast.models.arima import ArimaOrder
from lanecast.plans import named_queries
from lanecast.session import build_session
from lanecast.settings import DEFAULT_SETTINGS, ESTIMATORS, ForecastSettings
from lanecast.sources.inputs import index_history
from lanecast.sources.topics import Topic, open_topic
from lanecast.streaming import (
    alerts,
    collect,
    dedup,
    detail,
    forecasts,
    monitors,
    speeds,
    thinning,
    weather_join,
)
from lanecast.streaming.runner import StreamRun


def check_sinks(
    spark: SparkSession,
    traffic_detail: str,
    weather_detail: str,
    avg_speed: str,
    strict: bool = True,
) -> int:
    """Print an audit report for the three main sinks. Exit with 0 if all contain data, else 1 (2 when not strict)."""
    report = (
        audit.audit_sinks(spark, traffic_detail, weather_detail, avg_speed)
        .orderBy("sink", "dt")
        .collect()
    )
    for row in report:
        print(json.dumps(row.asDict(), default=str))
    return audit.exit_code([row.status for row in report], strict)


def run_query(
    spark: SparkSession, name: str, tables: str, run_times: Sequence[datetime] = ()
) -> DataFrame:
    """Run a named query on a directory of tables.

    If provided, `run_times` overrides the query's default `run_time`, `run_times` or training `cutoff`.
    """
    queries = named_queries()
    if name not in queries:
        raise SystemExit(
            f"Unknown query {name!r}. Choose one of: {', '.join(sorted(queries))}"
        )
    parameter_names = inspect.signature(queries[name]).parameters.keys()
    if run_times and "run_times" in parameter_names:
        return queries[name](spark, tables, tuple(run_times))
    max_run_times = len(parameter_names & {"run_time", "cutoff"})
    if len(run_times) > max_run_times:
        raise SystemExit(
            f"The query {name!r} takes {'one' if max_run_times else 'no'} run time"
        )
    return queries[name](spark, tables, *run_times)


JOBS: dict[str, Callable] = {
    "collect-traffic": collect.collect_traffic,
    "collect-weather": collect.collect_weather,
    "archive": archive.archive_responses,
    "archive-files": archive.archive_files,
    "unarchive": archive.archived_responses,
    "quarantine": archive.quarantine_messages,
    "traffic-detail": detail.land_traffic,
    "weather-detail": detail.land_weather,
    "minute-speeds": speeds.track_minute_speeds,
    "closed-minutes": speeds.emit_minute_speeds,
    "district-speeds": speeds.emit_district_speeds,
    "drop-resends": dedup.drop_resends,
    "thin-weather": thinning.thin_weather,
    "join-weather": weather_join.join_weather,
    "congestion-alerts": alerts.report_congestion,
    "silent-roads": alerts.report_silence,
    "road-states": monitors.track_road_states,
    "check-forecasts": monitors.check_forecasts,
    "live-forecast": forecasts.refresh_forecasts,
    "backfill": minute_table.backfill_minutes,
    "compact": minute_table.compact_history,
    "merge-backlog": minute_table.merge_backlog,
    "sketch-speeds": minute_table.sketch_speeds,
    "index-history": index_history,
    "forecast": forecast.run_forecast,
    "forecast-saved": forecast.forecast_from_models,
    "forecast-weather": forecast.forecast_with_weather,
    "promote-models": forecast.promote_models,
    "serve-forecasts": forecast.serve_forecasts,
    "backtest": forecast.run_backtest,
    "speed-model": learning.run_speed_model,
    "onset-model": learning.run_onset_model,
    "chain": chain.run_chain,
    "stack": stack.run_stack,
    "audit": check_sinks,
    "query": run_query,
}

_DATETIME_ARG_OPTIONS = {
    "type": datetime.fromisoformat,
    "metavar": "'YYYY-MM-DD HH:MM:SS'",
}
_TYPE_PARSERS = {int: int, float: float, str: str, date: date.fromisoformat}

# Scalar settings without a fixed set of choices; the remaining settings have custom CLI options.
_SCALAR_SETTINGS = {
    field.name: field
    for field in fields(ForecastSettings)
    if field.name not in ("granularities", "band_quantiles", "estimator")
}


def _add_option(
    parser: argparse.ArgumentParser, name: str, arg_type: object, default: object
) -> None:
    flag = "--" + name.replace("_", "-")
    if arg_type is bool:
        parser.add_argument(
            flag,
            action=argparse.BooleanOptionalAction,
            default=default,
            help="default: %(default)s",
        )
    elif arg_type is datetime:
        parser.add_argument(flag, required=True, **_DATETIME_ARG_OPTIONS)
    elif arg_type == Sequence[datetime]:
        parser.add_argument(
            flag,
            "--now",
            nargs="+",
            required=default is inspect.Parameter.empty,
            default=(),
            **_DATETIME_ARG_OPTIONS,
        )
    elif default is inspect.Parameter.empty:
        parser.add_argument(
            flag, required=True, help=open_topic.__doc__ if arg_type is Topic else None
        )
    else:
        converter = next(
            parse for cls, parse in _TYPE_PARSERS.items() if issubclass(cls, arg_type)
        )
        parser.add_argument(
            flag, type=converter, default=default, help="default: %(default)s"
        )


def _parse_arima_order(text: str) -> ArimaOrder:
    terms = [int(part) for part in text.split(",")]
    if len(terms) not in (3, 7):
        raise argparse.ArgumentTypeError("expected p,d,q or p,d,q,P,D,Q,s")
    return ArimaOrder(*terms)


def _add_settings_options(parser: argparse.ArgumentParser) -> None:
    for setting in _SCALAR_SETTINGS.values():
        _add_option(parser, setting.name, setting.type, setting.default)
    parser.add_argument(
        "--band-quantiles", type=float, nargs=2, default=DEFAULT_SETTINGS.band_quantiles
    )
    parser.add_argument(
        "--estimator", choices=ESTIMATORS, default=DEFAULT_SETTINGS.estimator
    )
    for granularity in DEFAULT_SETTINGS.granularities:
        _add_option(parser, f"steps_{granularity.name}", int, granularity.steps)
        parser.add_argument(
            f"--order-{granularity.name}",
            type=_parse_arima_order,
            default=granularity.order,
            metavar="p,d,q[,P,D,Q,s]",
        )


def _build_settings(options: dict) -> ForecastSettings:
    granularities = tuple(
        replace(
            granularity,
            steps=options[f"steps_{granularity.name}"],
            order=options[f"order_{granularity.name}"],
        )
        for granularity in DEFAULT_SETTINGS.granularities
    )
    scalar_settings = {name: options[name] for name in (*_SCALAR_SETTINGS, "estimator")}
    return ForecastSettings(
        granularities,
        band_quantiles=tuple(options["band_quantiles"]),
        **scalar_settings,
    )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="where progress is kept between runs"
    )
    parser.add_argument(
        "--batch-limit",
        type=int,
        help="the most files (Kafka: messages) per batch of a topic",
    )
    parser.add_argument(
        "--allow-drops",
        action="store_true",
        help="only warn if disorder makes a watermark drop rows",
    )
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--every-seconds",
        type=int,
        help="keep running; by default the job stops once caught up",
    )
    mode_group.add_argument(
        "--close",
        action="store_true",
        help="the input is complete: emit the open windows too",
    )


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(job).parameters.values()
        if param.annotation is not SparkSession
    ]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser from the job function signatures so CLI options stay in sync with them."""
    parser = argparse.ArgumentParser(
        prog="lanecast",
        description="Road-speed collection, monitoring and forecasting.",
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=doc.splitlines()[0],
            description=doc,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for param in _get_job_parameters(job):
            if param.annotation is StreamRun:
                _add_stream_options(subparser)
            elif param.annotation is ForecastSettings:
                _add_settings_options(subparser)
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
        if inspect.signature(job).return_annotation is DataFrame:
            subparser.add_argument(
                "--output", help="a new folder for the result, as Parquet"
            )
            subparser.add_argument(
                "--show",
                type=int,
                default=5,
                help="without --output: how many rows to print",
            )
    return parser


def build_job_kwargs(options: dict) -> dict:
    """Convert parsed CLI options to keyword arguments for the selected job."""

    def resolve_argument(param: inspect.Parameter) -> object:
        if param.annotation is StreamRun:
            return StreamRun(
                options["checkpoint"],
                options["every_seconds"],
                options["close"],
                options["allow_drops"],
            )
        if param.annotation is ForecastSettings:
            return _build_settings(options)
        if param.annotation is Topic:
            return open_topic(options[param.name], options.get("batch_limit"))
        return options[param.name]

    return {
        param.name: resolve_argument(param)
        for param in _get_job_parameters(JOBS[options["job"]])
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return its exit code. Run summaries and batch reports are printed as JSON lines."""
    options = vars(build_parser().parse_args(argv))
    job_kwargs = build_job_kwargs(options)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("lanecast").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        f"lanecast {options['job']}"
    )
    result = JOBS[options["job"]](spark, **job_kwargs)
    if isinstance(result, int):
        return result
    if isinstance(result, DataFrame) and options["output"]:
        result.write.parquet(options["output"])
    elif isinstance(result, DataFrame):
        result.show(options["show"], truncate=False)
    else:
        for report in result or ():
            print(json.dumps(asdict(report), default=str, ensure_ascii=False))
    return 0
