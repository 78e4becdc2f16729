"""Topics of keyed messages, backed by a Kafka broker or by a folder that emulates one.

Both produce the `reading_messages` schema, so every streaming job can run on either.
"""

from dataclasses import dataclass
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.schemas import TABLE_SCHEMAS
from pulseward.sources.tables import stream_files
from pulseward.storage.folders import children

KAFKA_SCHEME = "kafka://"

# `seq` interleaves the offsets of up to this many partitions, which keeps it unique and ordered per key.
MAX_PARTITIONS = 1024


def from_kafka_records(records: DataFrame, cluster_id: int) -> DataFrame:
    """Convert records from Spark's Kafka source to the `reading_messages` schema."""
    partition_limit_error = F.raise_error(
        F.lit(f"topics of more than {MAX_PARTITIONS} partitions are not supported")
    )
    partition = F.when(
        F.col("partition") < MAX_PARTITIONS, F.col("partition")
    ).otherwise(partition_limit_error)
    return records.select(
        (F.col("offset") * MAX_PARTITIONS + partition).alias("seq"),
        F.lit(cluster_id).cast("bigint").alias("cluster_id"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").alias("payload"),
        F.col("timestamp").alias("received_at"),
    )


def _select_publish_columns(messages: DataFrame, order: str | None) -> DataFrame:
    return messages.select(
        *([order] if order else []), "msg_key", F.col("payload").cast("string")
    )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Micro-batches are capped at `max_batch_messages`, so a backlog is consumed in full without overflowing the cache.
    """

    servers: str
    name: str
    cluster_id: int = 1
    max_batch_messages: int = 10_000_000

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream messages from the latest offsets, or from the job's checkpoint if it has one."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "latest",
            "maxOffsetsPerTrigger": self.max_batch_messages,
        }
        return from_kafka_records(
            spark.readStream.load(format="kafka", **options), self.cluster_id
        )

    def publish(self, messages: DataFrame, order: str | None = None) -> DataFrame:
        """Publish each `payload` keyed by `msg_key`, sorted per key by the `order` column, and return those columns.

        Per-key ordering requires a single producer, so with `order` one task sends all messages for a key.
        """
        ordered_df = (
            messages.repartition("msg_key").sortWithinPartitions(order)
            if order
            else messages
        )
        records = ordered_df.select(
            F.col("msg_key").alias("key"), F.col("payload").alias("value")
        )
        records.write.save(
            format="kafka",
            **{"kafka.bootstrap.servers": self.servers, "topic": self.name},
        )
        return _select_publish_columns(messages, order)


@dataclass(frozen=True)
class FolderTopic:
    """A folder of Parquet files that emulates a Kafka topic. Supports one publisher at a time."""

    path: str
    cluster_id: int = 1

    def subscribe(self, spark: SparkSession) -> DataFrame:
        """Stream the existing and future messages in the folder."""
        return stream_files(spark, self.path, TABLE_SCHEMAS["reading_messages"])

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the messages published so far."""
        return spark.read.schema(TABLE_SCHEMAS["reading_messages"]).parquet(self.path)

    def publish(self, messages: DataFrame, order: str | None = None) -> DataFrame:
        """Append each `payload` and `msg_key` after the existing messages, sequenced by the `order` column.

        `order` must hold unique numbers. Returns those columns read back from the folder, to avoid recomputing them.
        """
        spark = messages.sparkSession
        seq_offset = 0
        is_new = F.lit(True)
        last_seq = (
            self.read(spark).agg(F.max("seq")).first()[0]
            if children(spark, self.path)
            else None
        )
        if last_seq is not None:
            min_position = (
                messages.agg(F.zeroifnull(F.min(order))).first()[0] if order else 0
            )
            seq_offset = last_seq + 1 - min_position
            is_new = F.col("seq") > last_seq
        position = F.col(order) if order else F.monotonically_increasing_id()
        messages.select(
            (position.cast("bigint") + seq_offset).alias("seq"),
            F.lit(self.cluster_id).cast("bigint").alias("cluster_id"),
            "msg_key",
            F.col("payload").cast("binary"),
            F.current_timestamp().alias("received_at"),
        ).write.mode("append").parquet(self.path)
        return _select_publish_columns(
            self.read(spark)
            .filter(is_new)
            .withColumn(order or "seq", F.col("seq") - seq_offset),
            order,
        )


def open_topic(location: str) -> KafkaTopic | FolderTopic:
    """Return a `KafkaTopic` for a `kafka://<servers>/<name>` URL, or a `FolderTopic` for any other path.

    A Kafka URL may include settings as query parameters, e.g. `?cluster_id=7&max_batch_messages=500000`.
    """
    if not location.startswith(KAFKA_SCHEME):
        return FolderTopic(location)
    address, _, query = location.removeprefix(KAFKA_SCHEME).partition("?")
    servers, _, name = address.partition("/")
    if not servers or not name:
        raise ValueError(f"expected {KAFKA_SCHEME}<servers>/<topic>, not {location!r}")
    return KafkaTopic(
        servers, name, **{setting: int(value) for setting, value in parse_qsl(query)}
    )
