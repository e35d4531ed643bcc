"""Tests for skipping external history files by their indexed time ranges. The malformed text is synthetic."""

import gzip
import os
from pathlib import Path

import pytest

from lanecast.operators.history import parse_history_between
from lanecast.sources import spans
from lanecast.sources.inputs import index_history, read_history
from tests.builders import at, collect_sorted_rows, write_table

WINDOW = at(0), at(600)


@pytest.fixture(params=["csv.gz", "parquet"])
def write_day(request, tmp_path):
    def write_partition(day: str, **minute_by_road) -> Path:
        path = tmp_path / f"dt={day}/part [1].{request.param}"
        path.parent.mkdir(exist_ok=True)
        rows = [
            (road_id, str(minute), "40") for road_id, minute in minute_by_road.items()
        ]
        if request.param == "parquet":
            write_table(
                path, "road_id string, minute_bucket string, avg_speed string", rows
            )
        else:
            lines = ["road_id,minute_bucket,avg_speed", *map(",".join, rows)]
            path.write_bytes(gzip.compress("\n".join(lines).encode()))
        return path

    return write_partition


def corrupt_file(path: Path) -> None:
    """Corrupt a file but preserve its size and timestamps, so the corruption is only detected on read."""
    original_stat = path.stat()
    path.write_bytes(b"x" * original_stat.st_size)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def read_road_ids(spark, history_dir: Path, window=WINDOW) -> list[str]:
    return [
        road_id
        for (road_id,) in collect_sorted_rows(
            parse_history_between(
                read_history(spark, str(history_dir), window), *window
            ),
            "road_id",
        )
    ]


def test_skips_files_outside_window_regardless_of_partition_date(
    spark, tmp_path, write_day
):
    write_day("1999-01-01", misfiled=at(600), later=at(660))
    write_day("2025-10-19", earlier=at(-60), first=at(0))
    out_of_window_paths = [
        write_day("2025-10-20", old=at(-60), bad="soon"),
        write_day("2025-10-21", bad=""),
    ]
    index_history(spark, str(tmp_path))
    for path in out_of_window_paths:
        corrupt_file(path)
    assert read_road_ids(spark, tmp_path) == ["first", "misfiled"]
    assert read_road_ids(spark, tmp_path, (at(6000), at(9000))) == []


def test_new_and_modified_files_are_read_and_indexed_incrementally(
    spark, tmp_path, write_day
):
    unchanged_path = write_day("2025-10-21", old=at(-60))
    write_day("2025-10-19", old=at(-120))
    index_history(spark, str(tmp_path))
    corrupt_file(unchanged_path)
    write_day("2025-10-19", old=at(-120), appended=at(60))
    write_day("2025-10-20", new=at(120))
    assert read_road_ids(spark, tmp_path) == ["appended", "new"]
    for unindexed_count in (2, 0):
        assert (
            spans.find_unindexed_files(spark, str(tmp_path)).count() == unindexed_count
        )
        index_history(spark, str(tmp_path))
    assert read_road_ids(spark, tmp_path) == ["appended", "new"]
