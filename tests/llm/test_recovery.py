"""Check that results are unchanged when completed shuffle output is lost mid-run, as on executor failure."""

import threading
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest

import corpus_pipeline
from lanecast.llm import queries
from lanecast.session import temporary_defaults
from tests.comparison import assert_same_rows


@contextmanager
def losing_shuffles(spark) -> Iterator[set[int]]:
    """Unregister each new shuffle's map output once, as soon as it completes. Yield the affected shuffle IDs."""
    sc = spark.sparkContext._jsc.sc()
    tracker = sc.env().mapOutputTracker()
    baseline_id = sc.newShuffleId()
    lost_shuffle_ids = set()
    stop_event = threading.Event()

    def drop_completed_shuffles() -> None:
        while not stop_event.wait(0.002):
            registered_ids = map(
                int, tracker.shuffleStatuses().keys().mkString(" ").split()
            )
            for shuffle_id in {
                sid for sid in registered_ids if sid > baseline_id
            } - lost_shuffle_ids:
                status = tracker.shuffleStatuses().get(shuffle_id)
                if (
                    status.isDefined()
                    and status.get().findMissingPartitions().isEmpty()
                ):
                    status.get().removeOutputsOnExecutor(sc.env().executorId())
                    lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        watcher = pool.submit(drop_completed_shuffles)
        try:
            yield lost_shuffle_ids
        finally:
            stop_event.set()
            watcher.result()


@pytest.mark.parametrize(
    "query",
    [
        queries.token_length_profile,
        queries.repeated_text_removal,
        queries.near_duplicate_groups,
        queries.secret_findings,
        corpus_pipeline.run,
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tables, query):
    with temporary_defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        expected = query(spark, tables).toArrow()
        with losing_shuffles(spark) as lost_shuffle_ids:
            actual = query(spark, tables).toArrow()
    assert lost_shuffle_ids
    assert_same_rows(actual, expected)
