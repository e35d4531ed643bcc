"""Message topics. Every backend exposes `message_id`, `arrived_at` and `payload` for streaming and batch reads."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from lanecast.sources import files
from lanecast.sources.schemas import MESSAGE_SCHEMA, to_ddl
from lanecast.sources.tables import conform_to_schema

KAFKA_SCHEME = "kafka://"


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType,
    batch_limit: int | None = None,
    **options: str,
) -> DataFrame:
    """Stream a Parquet file or folder, oldest file first, with at most `batch_limit` files per micro-batch."""
    reader = spark.readStream.schema(schema).options(
        **_limit_option("maxFilesPerTrigger", batch_limit), **options
    )
    if files.is_file(spark, path):
        # The file source requires a folder or glob, so turn a single file path into a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path).select(*schema.names)


def _limit_option(option: str, value: int | None) -> dict[str, int]:
    return {option: value} if value else {}


@dataclass(frozen=True)
class Topic(ABC):
    """Base class for message topics. `batch_limit` caps the number of files (or Kafka messages) per micro-batch."""

    location: str
    batch_limit: int | None = None

    @abstractmethod
    def stream(self, spark: SparkSession) -> DataFrame:
        """Read messages as a streaming DataFrame."""

    @abstractmethod
    def retained(self, spark: SparkSession) -> DataFrame:
        """Read all retained messages as a batch DataFrame."""

    def publish(self, payloads_df: DataFrame, batch_id: str) -> None:
        """Publish the `payload` column. `batch_id` identifies these rows and must be stable across retries."""
        raise ValueError(
            f"Cannot publish to the message table {self.location}; give a Kafka topic or a folder"
        )


class MessageTable(Topic):
    """A read-only topic stored as Parquet, with the broker's message IDs and arrival times."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return stream_parquet(spark, self.location, MESSAGE_SCHEMA, self.batch_limit)

    def retained(self, spark: SparkSession) -> DataFrame:
        return (
            spark.read.schema(MESSAGE_SCHEMA)
            .parquet(self.location)
            .select(*MESSAGE_SCHEMA.names)
        )


class MessageFolder(Topic):
    """Text files with one message per line, published exactly once. Arrival time is the file's modification time."""

    def stream(self, spark: SparkSession) -> DataFrame:
        return self._read(
            spark.readStream.options(
                **_limit_option("maxFilesPerTrigger", self.batch_limit)
            )
        )

    def retained(self, spark: SparkSession) -> DataFrame:
        return (
            self._read(spark.read)
            if files.exists(spark, self.location)
            else conform_to_schema(spark.range(0), to_ddl(MESSAGE_SCHEMA))
        )

    def publish(self, payloads_df: DataFrame, batch_id: str) -> None:
        spark = payloads_df.sparkSession
        batch_path = f"{self.location}/{batch_id}"
        if not files.exists(spark, batch_path):
            staging = files.StagingFolder(spark, self.location, "_publishing")
            payloads_df.select("payload").write.text(staging.path)
            staging.publish(batch_path)

    def _read(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        # Line numbers are not available, so identical lines in the same file get the same message ID.
        return reader.text(self.location, recursiveFileLookup=True).select(
            F.xxhash64("_metadata.file_path", "value").alias("message_id"),
            F.col("_metadata.file_modification_time")
            .cast("timestamp_ntz")
            .alias("arrived_at"),
            F.col("value").alias("payload"),
        )


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A topic at `kafka://host:port[,host:port]/topic[?option=value&...]`. Requires Spark's Kafka connector.

    Query parameters are passed to the connector, such as `startingOffsets=earliest` (by default a new stream starts
    at the latest offset) or `kafka.security.protocol=SSL`.

    Arrival times are broker timestamps in the session time zone, which must match the time zone the collectors use.
    Kafka delivery is at-least-once; `streaming.dedup` removes the duplicates.
    """

    # The producer waits for all replicas and retries a failed send three times.
    PRODUCER = {"kafka.acks": "all", "kafka.retries": "3"}

    def stream(self, spark: SparkSession) -> DataFrame:
        rate_limit = _limit_option("maxOffsetsPerTrigger", self.batch_limit)
        reader = spark.readStream.format("kafka").options(
            startingOffsets="latest", **rate_limit
        )
        return self.as_messages(reader.load(**self.connection("subscribe")))

    def retained(self, spark: SparkSession) -> DataFrame:
        return self.as_messages(
            spark.read.format("kafka").load(**self.connection("subscribe"))
        )

    def publish(self, payloads_df: DataFrame, batch_id: str) -> None:
        records_df = payloads_df.select(F.col("payload").alias("value"))
        records_df.write.format("kafka").save(
            **self.PRODUCER | self.connection("topic")
        )

    def connection(self, topic_option: str) -> dict[str, str]:
        """Parse the URL into connector options, including the brokers and the topic name under `topic_option`."""
        address, _, query_string = self.location.partition("?")
        servers, _, topic_name = address.removeprefix(KAFKA_SCHEME).partition("/")
        if not servers or not topic_name:
            raise ValueError(f"Expected {KAFKA_SCHEME}host:port/topic, not {address}")
        return dict(parse_qsl(query_string)) | {
            "kafka.bootstrap.servers": servers,
            topic_option: topic_name,
        }

    @staticmethod
    def as_messages(records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the message schema. IDs are unique and increase within each partition."""
        return records_df.select(
            (F.shiftleft("offset", 16) + F.col("partition")).alias("message_id"),
            F.col("timestamp").cast("timestamp_ntz").alias("arrived_at"),
            F.col("value").cast("string").alias("payload"),
        )


def open_topic(location: str, batch_limit: int | None = None) -> Topic:
    """Return the topic for a `kafka://` URL, a `.parquet` message table or, by default, a folder of JSON Lines files."""
    if location.startswith(KAFKA_SCHEME):
        return KafkaTopic(location, batch_limit)
    location = location.rstrip("/")
    return (MessageTable if location.endswith(".parquet") else MessageFolder)(
        location, batch_limit
    )
