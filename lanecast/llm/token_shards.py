"""Store a corpus as a single stream of token ids, in grammar-compressed shards that support random access.

The stream holds the documents in ascending `doc_id` order, each followed by an end-of-document token. A store is a
directory with two Parquet tables, so it works on any file system that Spark can write to and a failed task leaves no
partial output:

- `shards` has one row per shard: its `part`, its `offset` and `n_tokens` within that part, the `doc_ids` and
  `doc_lengths` of its documents with their `min_id` and `max_id`, and the fields of a `Grammar` as little-endian
  arrays. Documents never span shards.
- `parts` maps each part (the output of one task) to its start position `part_start` in the stream.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanecast.llm import ragged
from lanecast.llm.grammar import Grammar, compress, symbol_dtype
from lanecast.llm.texts import map_batches, sanitize_text
from lanecast.llm.tokenizer import EncodeFn, make_encoder
from lanecast.session import shuffle_partitions

_SHARDS_SCHEMA = (
    "part int, offset long, n_tokens long, min_id long, max_id long, doc_ids array<long>, doc_lengths array<long>,"
    " first_rule long, rules binary, lengths binary, sequence binary"
)
_PARTS_SCHEMA = "part int, part_start long"
# Rows are large, so keep row groups small to avoid loading many shards when reading just one.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": False,
}


def write_token_shards(
    docs: DataFrame,
    path: str,
    vocabulary: str | None = None,
    end_id: int = 0,
    shard_tokens: int = 1 << 19,
    parts: int | None = None,
) -> None:
    """Tokenize all documents and write a new store at `path`. Fails without modifying the store if one exists.

    A null or empty text produces only `end_id`. Rows with a null id sort last, rows with the same id are ordered by
    text hash, and duplicate rows are kept. Empty input produces a store with no shards.

    Args:
        shard_tokens: Target shard size. A shard ends with the first document that brings it to this many tokens.
        parts: Number of encoding tasks. Defaults to the session's number of shuffle partitions.
    """
    spark = docs.sparkSession
    encode = make_encoder(spark, vocabulary)
    schema = to_arrow_schema(StructType.fromDDL(_SHARDS_SCHEMA))

    def compress_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        offset = 0
        for shard in _rebatch_by_shard(
            (_encode_batch(batch, encode, end_id) for batch in batches), shard_tokens
        ):
            row = _build_shard_row(shard, offset)
            offset += row["n_tokens"]
            yield pa.RecordBatch.from_pylist([row], schema)

    texts = docs.select(docs["doc_id"].cast("long"), sanitize_text(docs).alias("text"))
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    partitioned = texts.repartitionByRange(
        parts or shuffle_partitions(spark), *sort_keys
    )
    ordered = partitioned.sortWithinPartitions(*sort_keys).withColumn(
        "part", F.spark_partition_id()
    )
    map_batches(ordered, compress_shards, _SHARDS_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(f"{path}/shards")

    # One row per task of the write job above.
    parts = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("size"))
    )
    part_start = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts.select("part", part_start.alias("part_start")).write.parquet(f"{path}/parts")


def _encode_batch(
    batch: pa.RecordBatch, encode: EncodeFn, end_id: int
) -> pa.RecordBatch:
    """Replace the `text` column with token `ids`, appending `end_id` to each document."""
    ids, bounds = encode(batch["text"])
    terminated_ids = ragged.list_array(
        np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
    )
    return batch.drop_columns("text").append_column("ids", terminated_ids)


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], shard_tokens: int
) -> Iterator[pa.RecordBatch]:
    """Regroup the documents into one batch per shard."""
    pending, tokens_needed = [], shard_tokens
    for batch in batches:
        bounds = batch["ids"].offsets.to_numpy().astype(np.int64)
        start = 0
        while (end := np.searchsorted(bounds, bounds[start] + tokens_needed)) < len(
            bounds
        ):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending = []
            tokens_needed = shard_tokens
            start = end
        pending.append(batch[start:])
        tokens_needed -= bounds[-1] - bounds[start]
    if tokens_needed < shard_tokens:
        yield pa.concat_batches(pending)


def _build_shard_row(shard: pa.RecordBatch, offset: int) -> dict:
    ids = shard["ids"].flatten().to_numpy()
    grammar = compress(ids)
    return {
        "part": shard["part"][0].as_py(),
        "offset": offset,
        "n_tokens": len(ids),
        "min_id": pc.min(shard["doc_id"]).as_py(),
        "max_id": pc.max(shard["doc_id"]).as_py(),
        "doc_ids": shard["doc_id"].to_pylist(),
        "doc_lengths": shard["ids"].value_lengths().to_pylist(),
        "first_rule": grammar.first_rule,
        "rules": grammar.rules.tobytes(),
        "lengths": grammar.lengths.tobytes(),
        "sequence": grammar.sequence.tobytes(),
    }


def _deserialize_grammar(shard: dict) -> Grammar:
    dtype = symbol_dtype(shard["first_rule"])
    rules = np.frombuffer(shard["rules"], dtype).reshape(-1, 2)
    sequence = np.frombuffer(shard["sequence"], dtype)
    return Grammar(
        shard["first_rule"], rules, np.frombuffer(shard["lengths"], "<u4"), sequence
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read the shards, adding `start`, the stream position of each shard's first token."""
    parts = spark.read.schema(_PARTS_SCHEMA).parquet(f"{path}/parts")
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .parquet(f"{path}/shards")
        .join(F.broadcast(parts), "part")
    )
    return shards.withColumn("start", F.col("part_start") + F.col("offset")).drop(
        "part_start"
    )


def read_documents(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read one row per document: `doc_id`, `start`, `n_tokens` and `ids` (packed little-endian 32-bit integers).

    Args:
        between: Inclusive `doc_id` range to read. Shards outside the range are not loaded.
    """

    def decode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            bounds = ragged.bounds_from_lengths(shard["doc_lengths"])
            ids = ragged.binary_array(
                _deserialize_grammar(shard).expand(0, shard["n_tokens"]), bounds
            ).cast(pa.binary())
            columns = [
                pa.array(shard["doc_ids"], pa.int64()),
                shard["start"] + bounds[:-1],
                np.diff(bounds),
                ids,
            ]
            yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])

    shards = read_shards(spark, path)
    doc_filter = F.lit(True)
    if between:
        shards = shards.where(
            (F.col("max_id") >= between[0]) & (F.col("min_id") <= between[1])
        )
        doc_filter = F.col("doc_id").between(*between)
    return map_batches(
        shards, decode_documents, "doc_id long, start long, n_tokens long, ids binary"
    ).where(doc_filter)


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the tokens at stream positions [`start`, `stop`), as one row of `start` and `ids` per overlapping shard.

    Only the parts that contain the range are read, and only the symbols that cover it are expanded.
    """

    def decode_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            local_start = max(start - shard["start"], 0)
            local_stop = min(stop - shard["start"], shard["n_tokens"])
            ids = (
                _deserialize_grammar(shard)
                .expand(local_start, local_stop)
                .astype(np.int64)
            )
            yield pa.record_batch(
                {"start": [shard["start"] + local_start], "ids": [ids]}
            )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards = read_shards(spark, path).where(overlaps)
    part_filter = F.col("part").between(
        *map(F.lit, shards.agg(F.min("part"), F.max("part")).first())
    )
    return map_batches(
        shards.where(part_filter), decode_range, "start long, ids array<long>"
    )
