"""Streaming jobs that consume the readings topic directly."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.operators.lookups import join_dimension
from pulseward.operators.messages import (
    DEAD_LETTER_SCHEMA,
    dead_letters,
    decode_messages,
    is_valid,
)
from pulseward.storage.keyed import KeyedTable
from pulseward.storage.logs import BatchLog
from pulseward.storage.points import PointStore
from pulseward.streaming.job import StreamJob, TopicJob


class SubscriptionTracker(TopicJob):
    """Tracks message counts per cluster. A subscriber skips messages received before its cluster started."""

    def __init__(self, spark: SparkSession, root: str, clusters: DataFrame) -> None:
        super().__init__(spark, root)
        schema = (
            "cluster_id bigint, skipped bigint, consumed bigint, payload_bytes bigint, "
            "first_seq bigint, last_seq bigint"
        )
        self.table = KeyedTable(spark, f"{root}/subscriptions", schema, ["cluster_id"])
        self._launches = clusters.select("cluster_id", "started_at")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select(
            "seq", "cluster_id", "received_at", F.octet_length("payload").alias("size")
        )

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        is_consumed = F.col("received_at") >= F.col("started_at")
        batch_stats = (
            join_dimension(
                messages, self._launches, ["cluster_id"], salt="seq", reread=True
            )
            .groupBy("cluster_id")
            .agg(
                F.count_if(~is_consumed).alias("skipped"),
                F.count_if(is_consumed).alias("consumed"),
                F.sum(F.when(is_consumed, F.col("size"))).alias("payload_bytes"),
                F.min(F.when(is_consumed, F.col("seq"))).alias("first_seq"),
                F.max(F.when(is_consumed, F.col("seq"))).alias("last_seq"),
            )
        )
        self.table.accumulate(batch_stats, batch_id, first_seq=F.min, last_seq=F.max)

    def read(self) -> DataFrame:
        """Return one row per known cluster, with zero counts for clusters that have no messages."""
        cluster_stats = self._launches.select("cluster_id").join(
            self.table.read(), "cluster_id", "left"
        )
        return cluster_stats.fillna(0, ["skipped", "consumed", "payload_bytes"])


class LatestReadings(StreamJob):
    """Maintains the latest reading for each bed. The streaming state holds one row per bed."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "bed_number string, ts timestamp, heart_rate int, seq bigint, cluster_id bigint"
        self.table = KeyedTable(spark, f"{root}/latest", schema, ["bed_number"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        latest_reading = F.max(F.struct("ts", "seq", "heart_rate", "cluster_id")).alias(
            "newest"
        )
        readings = decode_messages(stream).filter(is_valid())
        return (
            readings.groupBy("bed_number")
            .agg(latest_reading)
            .select("bed_number", "newest.*")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch, batch_id)


class ReadingDeduplicator(StreamJob):
    """Emits each reading once, in the first batch that contains it. Duplicates may arrive arbitrarily late.

    Unlike `dropDuplicates`, an aggregation combines duplicates before the shuffle. Its state holds the start
    times of the first and latest batches containing a reading, which are equal only on first occurrence.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.output = BatchLog(
            spark, f"{root}/readings", "bed_number string, ts timestamp, heart_rate int"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = (
            decode_messages(stream)
            .filter(is_valid())
            .withColumn("batch_time", F.current_timestamp())
        )
        is_new = (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        return readings.groupBy("bed_number", "ts", "heart_rate").agg(is_new)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.output.append(batch.filter("is_new"), batch_id)


class PointIngest(StreamJob):
    """Merges the topic into a point store. Both tables are keyed, so redelivery needs no streaming state."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.points = PointStore(spark, f"{root}/points")
        self.dead_letters = KeyedTable(
            spark, f"{root}/dead_letters", DEAD_LETTER_SCHEMA, ["seq"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).drop("msg_key")

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            partial(self.points.merge, batch.filter(is_valid())),
            partial(self.dead_letters.upsert, dead_letters(batch), batch_id),
        )
