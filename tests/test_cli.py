"""Tests for the command-line interface."""

import inspect
import json
from datetime import date

import pytest

from lanecast import cli
from lanecast.sources.topics import KafkaTopic
from lanecast.streaming.runner import StreamRun
from tests.builders import T0, event, collect_sorted_rows

FORECAST_ARGS = [
    "forecast",
    "--history",
    "h",
    "--road-list",
    "r",
    "--output",
    "o",
    "--models",
    "m",
]


def arguments(*argv: str) -> dict:
    return cli.build_job_kwargs(vars(cli.build_parser().parse_args(argv)))


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_help_and_defaults_match_job_function(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    assert inspect.getdoc(cli.JOBS[name]) in capsys.readouterr().out
    _, *parameters = inspect.signature(cli.JOBS[name]).parameters.values()
    required = [
        "checkpoint" if p.annotation is StreamRun else p.name
        for p in parameters
        if p.default is p.empty
    ]
    job_kwargs = arguments(
        name, *(f"--{option.replace('_', '-')}=2025-10-22" for option in required)
    )
    assert all(
        job_kwargs[p.name] == p.default for p in parameters if p.default is not p.empty
    )


def test_since_option_is_parsed_as_date():
    assert arguments(
        "sketch-speeds", "--history=h", "--output=o", "--since=2025-10-21"
    )["since"] == date(2025, 10, 21)


def test_parses_stream_options():
    options = [
        "--topic",
        "kafka://host:9092/traffic",
        "--output",
        "o",
        "--checkpoint",
        "c",
        "--every-seconds",
        "60",
    ]
    assert arguments("minute-speeds", *options, "--batch-limit", "500") == {
        "topic": KafkaTopic("kafka://host:9092/traffic", 500),
        "output": "o",
        "run": StreamRun("c", every_seconds=60),
    }


def test_ingest_audit_and_forecast_end_to_end(spark, tmp_path, capsys):
    (tmp_path / "topic").mkdir()
    (tmp_path / "topic/messages.json").write_text(event(T0, speed=42))
    sinks = {
        "traffic-detail": "traffic-detail",
        "weather-detail": "weather-detail",
        "minute-speeds": "avg-speed",
    }
    audit_args = ["audit", *(f"--{sink}={tmp_path}/{sink}" for sink in sinks.values())]

    assert (cli.main(audit_args), cli.main([*audit_args, "--no-strict"])) == (1, 2)
    for job, sink in sinks.items():
        path_args = (
            f"--topic={tmp_path}/topic",
            f"--output={tmp_path}/{sink}",
            f"--checkpoint={tmp_path}/state/{job}",
        )
        assert cli.main([job, *path_args]) == 0
    assert cli.main(audit_args) == 0

    capsys.readouterr()
    forecast_path_args = [
        f"--{name}={tmp_path}/{name}" for name in ("road-list", "output", "models")
    ]
    assert (
        cli.main(
            [
                "forecast",
                f"--history={tmp_path}/avg-speed",
                *forecast_path_args,
                "--now",
                str(T0),
            ]
        )
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert (summary["rows_written"], summary["first_warnings"]) == (
        38,
        ["r1:15m", "r1:1m"],
    )


def test_query_command_writes_output_and_rejects_unknown_name(spark, tables, tmp_path):
    assert (
        cli.main(
            [
                "query",
                "--name=free_flow_lookup",
                f"--tables={tables}",
                f"--output={tmp_path}/out",
            ]
        )
        == 0
    )
    assert not spark.read.parquet(f"{tmp_path}/out").isEmpty()
    with pytest.raises(SystemExit, match="Unknown query"):
        cli.main(["query", "--name=nothing", f"--tables={tables}"])


def test_query_command_reads_csv_directories_at_given_run_time(spark, tmp_path):
    (tmp_path / "speed_history/dt=2030-01-01").mkdir(parents=True)
    lines = [
        "road_id,minute_bucket,avg_speed",
        "002,2030-01-01 07:00:00,40",
        "002,2030-01-01 09:00:00,50",
    ]
    (tmp_path / "speed_history/dt=2030-01-01/part.csv").write_text("\n".join(lines))
    (tmp_path / "road_list.csv").write_text("road_id\n002\n")
    options = (
        f"--tables={tmp_path}",
        f"--output={tmp_path}/out",
        "--now=2030-01-01 08:30:00",
    )
    assert cli.main(["query", "--name=road_coverage_audit", *options]) == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "road_id", "lag_minutes", "status"
    ) == [("002", 90, "stale")]
    with pytest.raises(SystemExit, match="takes no run time"):
        cli.main(["query", "--name=active_roads", *options])
