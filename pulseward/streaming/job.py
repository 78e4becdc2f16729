"""Base classes for streaming jobs: checkpointing, triggers and micro-batch handling."""

import threading
from abc import ABC, abstractmethod
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseward.concurrency import run_concurrently
from pulseward.functions.times import MILLISECOND, SECOND
from pulseward.operators.frames import cached, empty
from pulseward.session import default_settings
from pulseward.storage.keyed import DayPartitionedTable

# State can outgrow the heap, so use RocksDB unless the session configures another state store.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Each task aggregates its input split in memory, where a reading takes ten times its on-disk size.
_SMALL_SPLITS_CONF = {"spark.sql.files.maxPartitionBytes": "16m"}
_QUERY_START_LOCK = threading.Lock()


class StreamJob(ABC):
    """A streaming query whose micro-batches update tables under `root`."""

    output_mode = "append"

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self._writing = threading.Lock()

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""
        return stream

    def condense(self, batch: DataFrame) -> DataFrame:
        """Reduce a micro-batch to what `process` needs. The result is cached.

        If `prepare` is stateful, this must scan the batch exactly once, which a join does not guarantee.
        """
        return batch

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables. After a restart, a batch may be replayed with the same `batch_id`."""

    def on_idle(self) -> None:
        """Called once per trigger interval while the stream has no new data, since Spark runs no batch then."""

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        """Condense, cache and process one micro-batch of `prepare` output."""
        # AQE is disabled in a stateful query's session. A union inherits its left side's session, which restores it.
        adaptive_batch = empty(self.spark, batch.schema.toDDL()).union(batch)
        # Spark commits state only if the whole batch is read, so read it even when a replay has nothing to write.
        with cached(self.condense(adaptive_batch)) as (
            condensed_batch,
            count,
        ), self._writing:
            if count:
                self.process(condensed_batch, batch_id)

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or with `availableNow` if no interval is given."""
        trigger = (
            {"processingTime": f"{trigger_interval // MILLISECOND} milliseconds"}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = (
            self.prepare(stream)
            .writeStream.foreachBatch(self.handle)
            .trigger(**trigger)
        )
        # A query copies the session config on start, so these settings only need to apply during this call.
        with _QUERY_START_LOCK, default_settings(
            self.spark, _ROCKSDB_STATE_CONF | _SMALL_SPLITS_CONF
        ):
            return writer.start(
                outputMode=self.output_mode, checkpointLocation=f"{self.root}/progress"
            )

    def run(self, stream: DataFrame, follow_every_s: float | None = None) -> None:
        """Process all data since the last run and return, or keep running if `follow_every_s` is set."""
        if not follow_every_s:
            self.start(stream).awaitTermination()
            return
        query = self.start(stream, follow_every_s * SECOND)
        try:
            while not query.awaitTermination(follow_every_s):
                if query.lastProgress and not query.status["isDataAvailable"]:
                    with self._writing:
                        self.on_idle()
        finally:
            query.stop()


class TopicJob(StreamJob):
    """A job that deduplicates messages (`seq`, `received_at`), however often or late they are redelivered.

    `dropDuplicates` would need unbounded state and shuffles all copies of a message to a single task. Here
    duplicates are combined map-side, and each batch is checked against the matching range of a table of seen offsets.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        schema = "seq bigint, received_at timestamp, batch_id bigint"
        self._seen = DayPartitionedTable(
            spark, f"{root}/seen", schema, ["seq", "received_at"], "received_at"
        )

    @abstractmethod
    def consume(self, messages: DataFrame, batch_id: int) -> None:
        """Handle the messages first seen in this batch. A replayed batch receives the same messages."""

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def _consume_and_remember(self, messages: DataFrame, batch_id: int) -> None:
        offsets = messages.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        run_concurrently(
            self.spark,
            partial(self.consume, messages, batch_id),
            partial(self._seen.upsert, offsets, batch_id),
        )

    def _seen_before(self, batch: DataFrame, batch_id: int) -> DataFrame:
        in_range = F.col("seq").between(*batch.agg(F.min("seq"), F.max("seq")).first())
        return self._seen.read_near(batch).filter(
            in_range & (F.col("batch_id") < batch_id)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # Offsets increase, so the batch's range is usually unseen and the anti-join and second cache can be skipped.
        if (
            self._seen.is_new()
            or (seen_offsets := self._seen_before(batch, batch_id)).isEmpty()
        ):
            self._consume_and_remember(batch, batch_id)
            return
        with cached(batch.join(seen_offsets, "seq", "left_anti")) as (
            new_messages,
            count,
        ):
            if count:
                self._consume_and_remember(new_messages, batch_id)
