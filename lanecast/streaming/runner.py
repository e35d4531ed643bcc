"""Start, monitor and stop streaming queries."""

import logging
from collections import Counter, deque
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lanecast.session import temporary_defaults
from lanecast.sources.files import cached, spooled
from lanecast.sources.tables import MergeFunction, StoredTable

log = logging.getLogger(__name__)

_MAX_REPORTS = 1000

_STREAMING_CONF = {
    # Merge session windows before the shuffle, so a high-volume road is not merged in a single task afterwards.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep state on disk: catching up on a backlog opens far more windows than fit in memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamRun:
    """Run configuration for a streaming job.

    Attributes:
        checkpoint: Location of progress and state. A job restarted with the same location resumes where it stopped.
        every_seconds: Trigger interval for a long-running job. By default the job stops once it has caught up.
        close: Treat the input as complete and flush all open windows after catching up. This is irreversible,
            because every subsequent message would be late.
        allow_drops: Only log a warning when out-of-order input causes the watermark to drop on-time rows.
            By default the job fails after that batch.
    """

    checkpoint: str
    every_seconds: int | None = None
    close: bool = False
    allow_drops: bool = False

    def __post_init__(self):
        if self.close and self.every_seconds is not None:
            raise ValueError("A stream that keeps running cannot be closed")


@dataclass(frozen=True)
class BatchReport:
    """Metrics for one micro-batch of a query: input rows, observed counts and rows dropped by the watermark."""

    query: str
    batch_id: int
    input_rows: int
    counts: dict[str, int]
    dropped_rows: int

    def __add__(self, later: "BatchReport") -> "BatchReport":
        """Sum the metrics of both reports, keeping the later report's batch ID."""
        counts = Counter(self.counts)
        counts.update(later.counts)
        input_rows = self.input_rows + later.input_rows
        dropped_rows = self.dropped_rows + later.dropped_rows
        return BatchReport(
            later.query, later.batch_id, input_rows, dict(counts), dropped_rows
        )


def compact_reports(
    reports: Iterable[BatchReport], kept: int = _MAX_REPORTS
) -> list[BatchReport]:
    """Return the latest `kept` reports, preceded by one rollup of all earlier reports for each query."""
    totals, latest = {}, deque()
    for report in reports:
        latest.append(report)
        if len(latest) > kept:
            oldest = latest.popleft()
            totals[oldest.query] = (
                totals[oldest.query] + oldest if oldest.query in totals else oldest
            )
    return [*totals.values(), *latest]


def run_streams(
    spark: SparkSession, run: StreamRun, **writers: DataStreamWriter
) -> list[BatchReport]:
    """Run the named queries, log every batch, and return the reports as compacted by `compact_reports`.

    Queries with an `availableNow` trigger run sequentially, so each sees the full output of the earlier ones.
    """
    query_groups = (
        [[name] for name in writers] if run.every_seconds is None else [list(writers)]
    )
    reports = []
    for names in query_groups:
        queries = {}
        try:
            for name in names:
                queries[name] = _start_query(
                    spark, writers[name], f"{run.checkpoint}/{name}", run.every_seconds
                )
            reports += compact_reports(_monitor_queries(queries, run.allow_drops))
        finally:
            for query in queries.values():
                query.stop()
    return reports


def _start_query(
    spark: SparkSession,
    writer: DataStreamWriter,
    checkpoint: str,
    every_seconds: int | None,
) -> StreamingQuery:
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    # A query copies the session configuration when it starts.
    with temporary_defaults(spark, _STREAMING_CONF):
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)


def _monitor_queries(
    queries: dict[str, StreamingQuery], allow_drops: bool
) -> Iterator[BatchReport]:
    """Log and yield a report for every batch until any query terminates. Raise if that query failed."""
    last_batch_ids = dict.fromkeys(queries, -1)
    terminated = False
    while not terminated:
        for name, query in queries.items():
            terminated = query.awaitTermination(1) or terminated
            for progress in query.recentProgress:
                if (
                    progress.batchId > last_batch_ids[name]
                    and "addBatch" in progress.durationMs
                ):
                    last_batch_ids[name] = progress.batchId
                    report = _build_batch_report(name, progress)
                    log.log(
                        logging.WARNING if report.dropped_rows else logging.INFO,
                        "%s",
                        report,
                    )
                    if report.dropped_rows and not allow_drops:
                        raise RuntimeError(
                            f"The input is out of order, and the watermark dropped rows: {report}"
                        )
                    yield report


def _build_batch_report(name: str, progress: StreamingQueryProgress) -> BatchReport:
    counts = {
        key: count or 0
        for row in progress.observedMetrics.values()
        for key, count in row.asDict().items()
    }
    dropped_rows = sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )
    return BatchReport(
        name, progress.batchId, progress.numInputRows, counts, dropped_rows
    )


def foreach_batch_writer(
    stream: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls `process_batch(batch, change_id)` for each micro-batch.

    The change ID is stable when a batch is replayed and unique across queries, whose batch IDs all start at 0.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch, f"{query_id}-{batch_id}")

    return stream.writeStream.foreachBatch(write_batch)


def batch_summary_writer(
    stream: DataFrame,
    summarise: Callable[[DataFrame], DataFrame],
    apply_changes: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Return a writer that calls `apply_changes(summarise(batch), change_id)`, skipping empty summaries."""

    def write_batch(batch: DataFrame, change_id: str) -> None:
        with cached(summarise(batch)) as changes:
            if changes.count():
                apply_changes(changes, change_id)

    return foreach_batch_writer(stream, write_batch)


def stateful_append_writer(
    stream: DataFrame,
    output_table: StoredTable,
    state_table: StoredTable,
    transform: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
    publish: Callable[[DataFrame, str], None] | None = None,
) -> DataStreamWriter:
    """Return an exactly-once writer for stateful jobs that evaluate only a few columns but output full rows.

    `transform(batch, state)` returns the rows to append and the state for the next batch, which must not be empty.
    The state table alternates between two partitions, so a replayed batch reads the same state as its first attempt.
    """

    def process_batch(batch: DataFrame, change_id: str) -> None:
        commit_count, recent_change_ids = output_table.recover(batch.sparkSession)
        if change_id in recent_change_ids:
            return
        state = (
            state_table.read(batch.sparkSession)
            .filter(F.col("slot") == str(commit_count % 2))
            .drop("slot")
        )
        rows, state = transform(batch, state)
        state_table.replace_partitions(
            state.withColumn("slot", F.lit(str(1 - commit_count % 2)))
        )
        if publish:
            publish(rows, change_id)
        output_table.apply(
            rows.withColumn("batch", F.lit(str(commit_count))), change_id
        )

    def write_batch(batch: DataFrame, change_id: str) -> None:
        with spooled(batch, f"{state_table.path}/_batch") as spooled_batch:
            if not spooled_batch.select().isEmpty():
                process_batch(spooled_batch, change_id)

    return foreach_batch_writer(stream, write_batch)


def upsert_writer(
    stream: DataFrame,
    table: StoredTable,
    summarise: Callable[[DataFrame], DataFrame],
    merge: MergeFunction,
) -> DataStreamWriter:
    """Return a writer that upserts each batch's summary into a table exactly once.

    The table replaces streaming state, so arbitrarily late data can update a row without any state being held in
    memory.
    """
    return batch_summary_writer(
        stream,
        summarise,
        lambda changes, change_id: table.upsert(changes, merge, change_id),
    )
