"""Helpers for processing text in Python in small Arrow batches and aggregating the results across tasks."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from lanecast.session import shuffle_partitions

DOCUMENT_KEY_SCHEMA = "struct<doc_id:long,text_hash:long>"

# By default, Spark reads 4,096 rows per batch regardless of their size and sends batches of up to 64 MB to Python.
_SMALL_BATCH_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": 128,
    "spark.sql.execution.arrow.maxBytesPerBatch": 1 << 21,
}
_ROWS_PER_RESULT_BATCH = 2048
_ELEMENTS_PER_BLOCK = 1 << 14


def sanitize_text(docs: DataFrame, column: str = "text") -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(docs[column].cast("string")), F.lit(""))


def document_key(docs: DataFrame) -> Column:
    """Build a join key that tolerates null or duplicate IDs. Only rows with the same ID and text share a key."""
    return F.struct(docs["doc_id"], F.xxhash64(docs["text"])).cast(DOCUMENT_KEY_SCHEMA)


def unused_column_name(docs: DataFrame) -> str:
    """Return a temporary column name that cannot collide with an existing column."""
    return "_" * (1 + max(map(len, docs.columns)))


def _limit_batch_sizes(df: DataFrame) -> None:
    """Lower the session's batch sizes unless explicitly set, since intermediate arrays are much larger than a batch.

    The settings are not restored, because Spark only reads them when the lazy result is evaluated.
    """
    conf = df.sparkSession.conf
    for key, size in _SMALL_BATCH_CONF.items():
        if conf.get(key, None) is None:
            conf.set(key, size)


def apply_arrow_udf(
    df: DataFrame, func: Callable, return_type: str, *cols: Column | str
) -> Column:
    """Apply `func` as an Arrow UDF to the given columns of `df`.

    `func` takes Arrow arrays and returns an Arrow array, a list of Python values, or a dict of arrays for a struct.
    """
    _limit_batch_sizes(df)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def evaluate(*arrays):
        values = func(*arrays)
        if isinstance(values, dict):
            values = pa.StructArray.from_arrays(list(values.values()), list(values))
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    evaluate.__name__ = func.__name__
    return F.arrow_udf(evaluate, spark_type)(*cols)


def map_batches(df: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Apply `mapInArrow` with small batches."""
    _limit_batch_sizes(df)
    return df.mapInArrow(func, schema)


def map_rows(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each partition as an iterator of tuples, using Arrow batches for serialization."""
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def evaluate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = iter(
            func(row for batch in batches for row in zip(*batch.to_pydict().values()))
        )
        while chunk := list(islice(results, _ROWS_PER_RESULT_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), arrow_schema)

    evaluate.__name__ = func.__name__
    return map_batches(df, evaluate, schema)


def aggregate_to_array(
    df: DataFrame,
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
    shape: tuple[int, ...],
    dtype=np.float64,
) -> np.ndarray:
    """Aggregate `df` into a zero-initialized array, where `accumulate(array, batch)` adds each batch in place.

    Each task computes a partial sum. These are merged block by block on the executors, so the driver gets one array.
    """
    spark = df.sparkSession

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            accumulate(total, batch)
        for start in range(0, total.size, _ELEMENTS_PER_BLOCK):
            block = total.ravel()[start : start + _ELEMENTS_PER_BLOCK]
            if block.any():
                yield pa.record_batch({"start": [start], "block": [block.tobytes()]})

    def merge_partial_sums(blocks: Iterator[tuple]) -> Iterable[tuple]:
        merged = defaultdict(float)
        for start, block in blocks:
            merged[start] += np.frombuffer(block, dtype).astype(np.float64)
        return (
            (start, block.astype(dtype).tobytes()) for start, block in merged.items()
        )

    schema = "start long, block binary"
    n_tasks = max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)
    result = np.zeros(shape, dtype)
    partials = map_batches(df.coalesce(n_tasks), compute_partial_sums, schema)
    partials = (
        partials.repartition("start")
        if result.size > _ELEMENTS_PER_BLOCK
        else partials.repartition(1)
    )
    for start, block in map_rows(partials, merge_partial_sums, schema).collect():
        result.ravel()[start : start + _ELEMENTS_PER_BLOCK] = np.frombuffer(
            block, dtype
        )
    return result
