"""Keyed merge-on-read tables in which each micro-batch writes only its own rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanecast.sources.tables import StoredTable


@dataclass(frozen=True)
class RevisedTable:
    """A ring buffer of `slots` partitions: slot 0 holds a snapshot, and each other slot holds one batch's changes.

    When the buffer is full, all revisions are compacted into a new snapshot and the other slots are reused.

    Attributes:
        stored: The underlying table, with a `revision` number on each row, partitioned by `slot`.
        combine: Merges multiple revisions into the current rows, dropping the `revision` and `slot` columns.
    """

    stored: StoredTable
    combine: Callable[[DataFrame], DataFrame]
    slots: int = 32

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the current rows by merging the snapshot with later revisions."""
        return self.combine(self._since_snapshot(spark))

    def revise(self, changes: DataFrame, change_id: str) -> None:
        """Write a batch as a new revision, idempotently by `change_id`. Only compaction reads existing rows."""
        spark = changes.sparkSession
        revision, recent_change_ids = self.stored.recover(spark)
        if change_id in recent_change_ids:
            return
        revision_cols = {
            "revision": F.lit(revision).cast("long"),
            "slot": F.lit(str(revision % self.slots)),
        }
        rows = changes.withColumns(revision_cols)
        needs_compaction = revision > 0 and revision % self.slots == 0
        if needs_compaction:
            rows = self.combine(
                self._since_snapshot(spark).unionByName(rows)
            ).withColumns(revision_cols)
        self.stored.apply(rows, change_id, staged=needs_compaction)

    def _since_snapshot(self, spark: SparkSession) -> DataFrame:
        snapshot_revision = (
            self.stored.read(spark)
            .filter(F.col("slot") == "0")
            .agg(F.max("revision"))
            .scalar()
        )
        return self.stored.read(spark).filter(
            F.col("revision") >= F.coalesce(snapshot_revision, F.lit(0))
        )
