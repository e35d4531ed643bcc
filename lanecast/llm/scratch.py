"""Intermediate tables materialized in the shared folder so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from lanecast.session import temporary_defaults
from lanecast.sources.files import StagingFolder, shared_folder

Materializer = Callable[[DataFrame], DataFrame]

# Shuffle files are never reused once a table is written, so delete them without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Materializer]:
    """Yield a function that writes a DataFrame to a temporary table and reads it back. Tables are deleted on exit.

    Spark knows the actual size of a materialized table, so it only broadcasts small ones. It can also apply skew join
    optimization between materialized tables, which it cannot do if one side is a direct aggregation on the join key.
    """
    staging_folder = StagingFolder(spark, shared_folder(spark), label)
    table_ids = count()

    def materialize(df: DataFrame) -> DataFrame:
        path = f"{staging_folder.path}/{next(table_ids)}"
        with temporary_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield materialize
    finally:
        staging_folder.discard()
