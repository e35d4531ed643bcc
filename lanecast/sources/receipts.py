"""Track the changes applied to a table so that replays can be detected."""

import json
from contextlib import suppress
from typing import NamedTuple

from pyspark.sql import SparkSession

from lanecast.sources import files

# A short history is enough because a stream only replays its last micro-batch.
_MAX_RECENT_CHANGE_IDS = 100


class Receipts(NamedTuple):
    """The number of applied changes and the most recent change IDs."""

    count: int
    recent: list[str]


def read_receipts(spark: SparkSession, table_path: str) -> Receipts:
    """Return the table's latest receipts, ignoring files that contain invalid JSON."""
    candidates = [Receipts(0, [])]
    for name in files.list_names(spark, f"{table_path}/_applied"):
        with suppress(json.JSONDecodeError):
            candidates.append(
                Receipts(
                    *json.loads(
                        files.read_marker(spark, f"{table_path}/_applied/{name}")
                    )
                )
            )
    return max(candidates)


def add_receipt(spark: SparkSession, table_path: str, change_id: str) -> None:
    """Record an applied change. Writes alternate between two files, so an interrupted write leaves one intact."""
    count, recent_ids = read_receipts(spark, table_path)
    receipts = Receipts(count + 1, [*recent_ids, change_id][-_MAX_RECENT_CHANGE_IDS:])
    files.write_marker(
        spark, f"{table_path}/_applied/{count % 2}", json.dumps(receipts)
    )
