"""File-based partitioned tables with idempotent writes."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from lanecast.session import temporary_defaults
from lanecast.sources import files
from lanecast.sources.formats import PARQUET, FileFormat
from lanecast.sources.receipts import Receipts, add_receipt, read_receipts

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]

# The folder name Spark uses when a partition value is an empty string.
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Pattern for `dt` values that are safe as folder names on any filesystem, and the fallback partition for the rest.
_SAFE_DAY = r"^[ -~]{0,64}\z"
_OTHER_DAYS = "_other"
# By default, each task sorts its rows by partition and writes one file at a time. Concurrent writers skip that sort,
# falling back to sorting the remaining rows only once more than a month of daily files are open.
_CONCURRENT_WRITER_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select and cast columns to match the schema's order and types. Missing columns and failed casts become null."""
    input_columns = set(df.columns)
    return df.select(
        *(
            (F.col(field.name) if field.name in input_columns else F.lit(None))
            .try_cast(field.dataType)
            .alias(field.name)
            for field in StructType.fromDDL(schema)
        )
    )


def _partition_folders(spark: SparkSession, parent: str) -> Iterator[tuple[str, str]]:
    """Yield the value and path of each partition folder directly under `parent`."""
    for name in files.list_names(spark, parent):
        if "=" in name:
            yield unquote(name.partition("=")[2]).replace(
                _HIVE_DEFAULT_PARTITION, ""
            ), f"{parent}/{name}"


@dataclass(frozen=True)
class StoredTable:
    """A partitioned table stored as a folder of data files. The `partition_by` columns must be non-null strings.

    Set `unchecked_dt` when `dt` comes unvalidated from the producer. Rows whose value is not a safe folder name are
    then written to `dt=_other`, with the original value in a trailing `other_dt` column. Reads restore it to `dt`.
    """

    path: str
    schema: str
    partition_by: tuple[str, ...]
    file_format: FileFormat = PARQUET
    unchecked_dt: bool = False
    rebalances: bool = True

    def __post_init__(self):
        if not self.partition_by:
            raise ValueError(
                "A stored table needs partitions; without them a write would replace the whole folder"
            )

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def for_arranged_rows(self) -> "StoredTable":
        """Return a copy of this table that skips the shuffle and sort on write.

        Use it when rows are already balanced across tasks and each task writes to only a few partitions.
        """
        return replace(self, rebalances=False)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return self._load(spark, [self.path] if self._has_partitions(spark) else [])

    def read_beside(self, df: DataFrame) -> DataFrame:
        """Read only the partitions present in `df`, without listing the files of any other partition."""
        return self._load(df.sparkSession, self._folders_holding(df))

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`. An empty DataFrame writes no data."""
        self.recover(df.sparkSession)
        self._write(df)

    def stream_writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends to the table with exactly-once semantics."""
        writer = self._as_stored(df).writeStream.format(self.file_format.name)
        return writer.options(
            path=self.path, **self.file_format.write_options
        ).partitionBy(*self.partition_by)

    def upsert(
        self, updates_df: DataFrame, merge: MergeFunction, change_id: str | None = None
    ) -> None:
        """Overwrite the partitions present in `updates_df` with `merge(existing_df, updates_df)`.

        The merged rows are fully staged before any partition is overwritten, and the next upsert completes an
        interrupted one, so a crash loses no data. Passing a `change_id` makes the upsert idempotent, which additive
        merges require. `updates_df` is evaluated twice. Concurrent writers are not supported.
        """
        if change_id in self.recover(updates_df.sparkSession).recent:
            return
        partition_paths = self._folders_holding(updates_df)
        merged_df = merge(
            self._load(updates_df.sparkSession, partition_paths), updates_df
        )
        # Skip staging when there are no existing rows and no change ID: nothing can be lost or double-counted.
        self.apply(
            merged_df,
            change_id or uuid.uuid4().hex,
            staged=bool(partition_paths or change_id),
        )

    def apply(self, df: DataFrame, change_id: str, staged: bool = False) -> None:
        """Overwrite partitions and record the change. `staged` must be set if `df` derives from those partitions."""
        spark = df.sparkSession
        if not staged:
            self._write(df)
            add_receipt(spark, self.path, change_id)
            return
        staging = files.StagingFolder(
            spark,
            self._staging_root,
            f"{read_receipts(spark, self.path).count}_{change_id}",
        )
        df.select(*self.columns).write.parquet(staging.path)
        files.write_marker(spark, f"{staging.path}/_READY")
        self.apply(spark.read.schema(self.schema).parquet(staging.path), change_id)
        staging.discard()

    def recover(self, spark: SparkSession) -> Receipts:
        """Complete an interrupted staged change, if any, and return the table's resulting receipts."""
        for name in files.list_names(spark, self._staging_root):
            staged, (sequence_number, _, change_id) = (
                f"{self._staging_root}/{name}",
                files.StagingFolder.label_of(name).partition("_"),
            )
            if sequence_number == str(
                read_receipts(spark, self.path).count
            ) and files.exists(spark, f"{staged}/_READY"):
                self.apply(spark.read.schema(self.schema).parquet(staged), change_id)
        return read_receipts(spark, self.path)

    @property
    def _staging_root(self) -> str:
        return f"{self.path}/_staged"

    def _as_stored(self, df: DataFrame) -> DataFrame:
        df = df.select(*self.columns)
        is_safe = F.col("dt").rlike(_SAFE_DAY) & (F.col("dt") != _OTHER_DAYS)
        dt_columns = {
            "dt": F.when(is_safe, F.col("dt")).otherwise(_OTHER_DAYS),
            "other_dt": F.when(~is_safe, F.col("dt")),
        }
        return df.withColumns(dt_columns) if self.unchecked_dt else df

    def _write(self, df: DataFrame) -> None:
        output_df = self._as_stored(df)
        # Rebalancing limits the file count for small partitions and splits large ones across many tasks.
        balanced_df = (
            output_df.hint("rebalance", *self.partition_by)
            if self.rebalances
            else output_df
        )
        writer = balanced_df.write.format(self.file_format.name).options(
            **self.file_format.write_options
        )
        with temporary_defaults(
            df.sparkSession, {} if self.rebalances else _CONCURRENT_WRITER_CONF
        ):
            writer.partitionBy(*self.partition_by).save(
                self.path, mode="overwrite", partitionOverwriteMode="dynamic"
            )

    def _has_partitions(self, spark: SparkSession) -> bool:
        return any(_partition_folders(spark, self.path))

    def _folders_holding(self, df: DataFrame) -> list[str]:
        """Return the paths of the existing partitions that match the partition values in `df`."""
        spark = df.sparkSession
        if not self._has_partitions(spark):
            return []
        # Only one row per table partition is collected to the driver.
        output_df = self._as_stored(conform_to_schema(df, self.schema))
        target_partitions = [
            tuple(values)
            for values in output_df.select(*self.partition_by).distinct().collect()
        ]
        paths_by_prefix = {(): self.path}
        for depth in range(1, len(self.partition_by) + 1):
            prefixes = {values[:depth] for values in target_partitions}
            paths_by_prefix = {
                (*prefix, value): folder
                for prefix, parent in paths_by_prefix.items()
                for value, folder in _partition_folders(spark, parent)
                if (*prefix, value) in prefixes
            }
        return list(paths_by_prefix.values())

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        if not paths:
            return conform_to_schema(spark.range(0), self.schema).limit(0)
        schema = f"{self.schema}, other_dt string" if self.unchecked_dt else self.schema
        df = (
            self.file_format.reader(spark)
            .schema(schema)
            .load(paths, basePath=self.path)
        )
        df = df.fillna("", list(self.partition_by))
        if self.unchecked_dt and files.exists(spark, f"{self.path}/dt={_OTHER_DAYS}"):
            # Use a union so that filters on `dt` can still prune the regular partitions.
            is_fallback = F.col("dt") == _OTHER_DAYS
            df = df.filter(~is_fallback).union(
                df.filter(is_fallback).withColumn("dt", F.col("other_dt"))
            )
        return df.select(*self.columns)
