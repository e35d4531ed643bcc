"""Hadoop FileSystem helpers that work with local, HDFS and object store paths."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()


def path_of(uri: str) -> str:
    """Convert a file URI reported by Spark to a loadable path by decoding it and escaping glob characters."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", unquote(uri))


def list_names(spark: SparkSession, directory: str) -> Iterator[str]:
    """Lazily yield the names of a directory's direct children, or nothing if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, directory)
    if fs.exists(hadoop_path):
        for status in fs.listStatus(hadoop_path):
            yield status.getPath().getName()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Write a small marker file, for example to record that a change has been applied."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def read_marker(spark: SparkSession, path: str) -> str:
    """Read the contents of a file written by `write_marker`."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def set_modification_time(spark: SparkSession, path: str, epoch_seconds: int) -> None:
    """Set a file's modification time, in seconds since the Unix epoch."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.setTimes(hadoop_path, 1000 * epoch_seconds, -1)


class StagingFolder:
    """A uniquely named staging directory under `parent`. This library never deletes any other kind of path."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}.{uuid.uuid4().hex}"

    @staticmethod
    def label_of(name: str) -> str:
        """Extract the label from a staging directory name."""
        return name.rpartition(".")[0]

    def publish(self, destination: str) -> None:
        """Publish all staged files in a single rename to `destination`, which must not exist."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        if exists(self._spark, destination) or not fs.rename(
            hadoop_path, _resolve_hadoop_path(self._spark, destination)[1]
        ):
            raise OSError(f"Cannot publish {self.path} as {destination}")

    def discard(self) -> None:
        """Recursively delete the staging directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def shared_folder(spark: SparkSession) -> str:
    """This application's folder below `spark.checkpoint.dir`, which every executor can reach.

    Only a single-machine session may leave the setting out; it then uses a folder that Spark removes at its end.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or f"{SparkFiles.getRootDirectory()}/shared")
    return sc.getCheckpointDir()


def new_workspace(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory for one job run's outputs and checkpoints."""
    return f"{shared_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint_to_shared_folder(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the DataFrame for the duration of a `with` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def spooled(rows: DataFrame, parent: str) -> Iterator[DataFrame]:
    """Materialise a wide DataFrame as temporary Parquet files under `parent` for the duration of a `with` block.

    Caching stores each input split uncompressed, and a task must read the whole split to access any column. Parquet
    supports column pruning and is read at Spark's normal split size.
    """
    staging = StagingFolder(rows.sparkSession, parent, "rows")
    try:
        rows.write.parquet(staging.path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(staging.path)
    finally:
        staging.discard()
