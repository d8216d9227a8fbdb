"""Tick message topics, backed by Kafka or by a directory when no broker is available.

Both are read with the columns ``seq``, ``topic_partition``, ``received_at`` and ``value``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.operators.messages import encode_ticks
from tickloom.schemas import MESSAGE_SCHEMA
from tickloom.sources.parquet import stream_parquet

# Maximum number of Kafka partitions supported when packing an offset and a partition into one ``seq``.
_MAX_PARTITIONS = 1 << 16


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet files with one row per message."""

    path: str
    max_bytes_per_batch: int = 64 << 30

    def publish(self, messages: DataFrame) -> None:
        """Append messages. Those from another topic keep their ``seq``, partition and arrival time.

        Other messages get a ``seq`` that is unique only within this call, so it is a tiebreaker, not an ID.
        """
        metadata_defaults = {
            "seq": F.monotonically_increasing_id(),
            "topic_partition": F.lit(0),
            "received_at": F.current_timestamp(),
        }
        missing_columns = {
            name: default
            for name, default in metadata_defaults.items()
            if name not in messages.columns
        }
        messages.withColumns(missing_columns).select(
            *metadata_defaults, "value"
        ).write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        return spark.read.schema(MESSAGE_SCHEMA).parquet(self.path)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message."""
        return stream_parquet(
            spark, self.path, MESSAGE_SCHEMA, self.max_bytes_per_batch
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires the ``spark-sql-kafka`` connector on the classpath."""

    servers: str
    name: str
    max_messages_per_batch: int = 100_000_000

    def publish(self, messages: DataFrame) -> None:
        """Send each row's ``value`` as an unkeyed message."""
        messages.select("value").write.format("kafka").options(
            **self._connection, topic=self.name
        ).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all available messages as a batch."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self._subscription).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the topic as a stream, starting from the earliest offsets."""
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", self.max_messages_per_batch
        )
        return from_kafka_records(reader.options(**self._subscription).load())

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers}

    @property
    def _subscription(self) -> dict[str, str]:
        return {
            **self._connection,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }


Topic = FolderTopic | KafkaTopic


def open_topic(location: str) -> Topic:
    """Return a Kafka topic if ``location`` is ``kafka://host:port/name``, otherwise a directory-backed topic."""
    if not location.startswith("kafka://"):
        return FolderTopic(location)
    servers, _, name = location.removeprefix("kafka://").partition("/")
    if not servers or not name:
        raise ValueError(f"Expected kafka://host:port/topic, not {location!r}.")
    return KafkaTopic(servers, name)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to the topic message schema."""
    return records.select(
        (F.col("offset") * _MAX_PARTITIONS + F.col("partition")).alias("seq"),
        F.col("partition").alias("topic_partition"),
        F.col("timestamp").alias("received_at"),
        "value",
    )


def read_tick_stream(spark: SparkSession, location: str) -> DataFrame:
    """Subscribe to the topic at ``location`` from its earliest message."""
    return open_topic(location).stream(spark)


def publish_ticks(ticks: DataFrame, topic: Topic) -> None:
    """Publish each tick as one unkeyed UTF-8 JSON message, including null fields."""
    topic.publish(encode_ticks(ticks))
