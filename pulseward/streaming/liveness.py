"""Streaming jobs that consume the liveness topic.

Heartbeats are stored as sessions, with one row per period of continuous activity. A late heartbeat
extends or merges sessions, and any output that it invalidates is retracted.
"""

from collections.abc import Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseward.functions.times import (
    EPOCH,
    MICROSECOND,
    SECOND,
    to_utc,
    timestamp_literal,
    shift_time,
)
from pulseward.operators.frames import cached, empty, union_by_name
from pulseward.operators.heartbeats import (
    decode_beats,
    launch_spans,
    heartbeat_timeout_us,
    filter_timed_out_spans,
    filter_since_launch,
)
from pulseward.operators.lookups import join_dimension
from pulseward.operators.ordered import as_of_join
from pulseward.operators.stretches import sessions, total
from pulseward.rules import LIVENESS_TIMEOUT, ALL_SILENT_RULE, MASTER_SILENT_RULE
from pulseward.storage.days import get_earliest_day
from pulseward.storage.keyed import DayPartitionedTable, KeyedTable
from pulseward.streaming.job import StreamJob, TopicJob

RECOVERED = "recovered"


class SessionTable:
    """Incrementally updated heartbeat sessions, keyed by cluster and any additional string `label_cols`.

    Sessions are partitioned by the day of their last heartbeat, so a new one only affects that day or later ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        label_cols: Sequence[str],
        max_gap: timedelta,
    ) -> None:
        self.keys = ["cluster_id", *label_cols]
        self._max_gap = max_gap
        key_schema = ", ".join(
            ["cluster_id bigint", *(f"{label} string" for label in label_cols)]
        )
        schema = f"{key_schema}, first_ts timestamp, last_ts timestamp, n_beats bigint"
        self.table = DayPartitionedTable(
            spark, root, schema, [*self.keys, "last_ts"], "last_ts"
        )

    def sessions_of(self, heartbeats: DataFrame) -> DataFrame:
        """Sessionize the given heartbeats, ignoring stored sessions."""
        return sessions(
            heartbeats, self.keys, self._max_gap, n_beats=total(F.lit(1))
        ).select(*self.table.columns)

    def _united(self, spans: DataFrame) -> DataFrame:
        # Stored and new sessions each number at most one per `max_gap`, so the time range bounds the window size.
        window = Window.partitionBy(*self.keys).orderBy("first_ts", "last_ts")
        max_previous_end = F.max("last_ts").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            spans.withColumn(
                "opens", shift_time(max_previous_end, self._max_gap) < F.col("first_ts")
            )
            .withColumn("session", F.count_if("opens").over(window))
            .groupBy(*self.keys, "session")
            .agg(
                F.min("first_ts").alias("first_ts"),
                F.max("last_ts").alias("last_ts"),
                F.sum("n_beats").alias("n_beats"),
            )
        )

    def add(self, new_sessions: DataFrame, batch_id: int) -> None:
        """Merge a batch's `sessions_of` output with the stored sessions within `max_gap` of it."""
        if self.table.is_new():
            self.table.upsert(new_sessions, batch_id)
            return
        merge_bounds = new_sessions.groupBy(*self.keys).agg(
            shift_time(F.min("first_ts"), -self._max_gap).alias("reach_from"),
            shift_time(F.max("last_ts"), self._max_gap).alias("reach_to"),
        )
        stored_sessions = self.table.read(
            since=get_earliest_day(merge_bounds, "reach_from")
        )
        affected_sessions = stored_sessions.join(merge_bounds, self.keys).filter(
            "last_ts >= reach_from AND first_ts <= reach_to"
        )
        self.table.revise(
            affected_sessions,
            self._united(union_by_name([affected_sessions, new_sessions])),
            batch_id,
        )


class HeartbeatSessions(TopicJob):
    """Groups each consumer's heartbeats into sessions of continuous activity."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.sessions = SessionTable(
            spark, f"{root}/sessions", ["consumer_id"], LIVENESS_TIMEOUT
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_beats(stream).select(
            "seq", "cluster_id", "consumer_id", F.col("ts").alias("received_at")
        )

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        self.sessions.add(
            self.sessions.sessions_of(messages.withColumnRenamed("received_at", "ts")),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return all sessions so far, including open ones."""
        return self.sessions.table.read().withColumnsRenamed(
            {"first_ts": "first_beat", "last_ts": "last_beat"}
        )


class HeartbeatMonitor(StreamJob):
    """Reports `master_silent`, `all_silent` and `recovered` events. Does not start or stop any process.

    The current time is the latest heartbeat across all clusters minus `allowed_lateness`, so a silent cluster is
    reported without waiting for its next heartbeat. While the whole topic is idle, wall-clock time is used instead.

    Events before a cluster's latest session are final unless a late heartbeat precedes that session. The monitor
    keeps the latest sessions in a separate table and rereads the full history only for such late heartbeats.
    """

    RULES = (MASTER_SILENT_RULE, ALL_SILENT_RULE)

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        clusters: DataFrame,
        until: datetime | None = None,
        allowed_lateness: timedelta = 2 * SECOND,
    ) -> None:
        super().__init__(spark, root)
        min_timeout = min(rule.after_beat for rule in self.RULES)
        self.activity = SessionTable(spark, f"{root}/activity", ["rule"], min_timeout)
        schema = "cluster_id bigint, event_name string, event_ts timestamp"
        self.events = DayPartitionedTable(
            spark,
            f"{root}/events",
            schema,
            ["cluster_id", "event_name", "event_ts"],
            "event_ts",
        )
        schema = f"{self.activity.table.schema}, is_beat boolean, checked_at timestamp"
        self.newest = KeyedTable(spark, f"{root}/newest", schema, self.activity.keys)
        self._clusters = clusters
        self._lateness = allowed_lateness
        self._until = to_utc(until or datetime.max)

    def prepare(self, stream: DataFrame) -> DataFrame:
        heartbeats = decode_beats(
            stream.filter(F.col("received_at") <= timestamp_literal(self._until))
        )
        return heartbeats.select("cluster_id", "consumer_id", "ts")

    def condense(self, batch: DataFrame) -> DataFrame:
        matching_rules = (
            F.when(F.col("consumer_id").isin(*rule.consumers), rule.name)
            for rule in self.RULES
        )
        heartbeats = filter_since_launch(batch, self._clusters).withColumn(
            "rule", F.explode(F.array(*matching_rules))
        )
        return self.activity.sessions_of(heartbeats.filter(F.isnotnull("rule")))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.activity.add(batch, batch_id)
        self._report(_max_timestamp(batch, "last_ts") - self._lateness, batch)

    def on_idle(self) -> None:
        self.tick(datetime.now(UTC) - self._lateness)

    def _limit(self) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("rule") == rule.name, heartbeat_timeout_us(rule))
                for rule in self.RULES
            )
        )

    def _anchors(self, now: datetime, batch: DataFrame) -> DataFrame:
        """Return the span after which events may change, per cluster and rule with new heartbeats or a new timeout.

        This is the latest session, or the launch span for a late heartbeat. History is needed from `read_from` onward.
        """
        keys = self.activity.keys
        span = F.struct("first_ts", "last_ts", "is_beat")
        rules = F.explode(F.lit([rule.name for rule in self.RULES])).alias("rule")
        is_late = F.col("newest.is_beat") & (
            F.col("heard_from") < F.col("newest.first_ts")
        )
        anchor = F.when(is_late | F.isnull("newest"), F.col("launch")).otherwise(
            F.col("newest")
        )
        read_from = F.when(is_late, F.col("launch.first_ts")).otherwise(
            F.col("heard_from")
        )
        deadline = F.timestamp_micros(F.unix_micros("last_ts") + self._limit())
        is_newly_timed_out = (deadline >= F.coalesce("checked_at", "last_ts")) & (
            deadline < timestamp_literal(now)
        )
        return (
            launch_spans(self._clusters)
            .select("cluster_id", rules, span.alias("launch"))
            .join(
                self.newest.read().select(*keys, span.alias("newest"), "checked_at"),
                keys,
                "left",
            )
            .join(
                batch.groupBy(*keys).agg(F.min("first_ts").alias("heard_from")),
                keys,
                "left",
            )
            .withColumns({"anchor": anchor, "read_from": read_from})
            .select(*keys, "anchor.*", "read_from", "checked_at")
            .filter(F.isnotnull("read_from") | is_newly_timed_out)
        )

    def _revise_after(self, anchors: DataFrame, now: datetime) -> None:
        keys = self.activity.keys
        since = get_earliest_day(anchors, "read_from")
        rule = F.col("rule")
        anchor_ends = anchors.select(*keys, F.col("last_ts").alias("anchor_end"))
        later_sessions = (
            self.activity.table.read(since=since)
            .join(anchor_ends, keys)
            .filter("last_ts >= anchor_end")
        )
        # The window stays small because its rows are sessions, at least several seconds apart, not raw heartbeats.
        window = Window.partitionBy(*keys).orderBy("first_ts", "is_beat", "last_ts")
        spans = union_by_name(
            [anchors, later_sessions.withColumn("is_beat", F.lit(True))]
        )
        spans = spans.withColumn("next_ts", F.lead("first_ts").over(window))

        recovered_at = F.when(rule == MASTER_SILENT_RULE.name, F.col("next_ts"))
        events = F.explode(
            F.create_map(rule, "detected_at", F.lit(RECOVERED), recovered_at)
        )
        due_events = filter_timed_out_spans(spans, self._limit(), now).select(
            "cluster_id", events.alias("event_name", "event_ts")
        )
        event_rule = F.when(
            F.col("event_name") == RECOVERED, MASTER_SILENT_RULE.name
        ).otherwise(F.col("event_name"))
        stored_events = (
            self.events.read(since=since)
            .withColumn("rule", event_rule)
            .join(anchor_ends, keys)
        )
        self.events.revise(
            stored_events.filter("event_ts > anchor_end"),
            due_events.filter(F.isnotnull("event_ts")),
        )
        self.newest.upsert(
            spans.filter(F.isnull("next_ts")).withColumn(
                "checked_at", timestamp_literal(now)
            )
        )

    def _report(self, now: datetime, batch: DataFrame) -> None:
        if not self.newest.is_new():
            # Keep time monotonic: never evaluate earlier than a previous check.
            now = max(now, _max_timestamp(self.newest.read(), "checked_at"))
        now = min(now, self._until)
        with cached(self._anchors(now, batch)) as (anchors, count):
            if count:
                self._revise_after(anchors, now)

    def tick(self, now: datetime) -> None:
        """Write any pending events that are due by `now`. Do not call this while the job is running."""
        self._report(to_utc(now), empty(self.spark, self.activity.table.schema))


def _max_timestamp(df: DataFrame, time: str) -> datetime:
    return EPOCH + (df.agg(F.unix_micros(F.max(time))).first()[0] or 0) * MICROSECOND


class UncoveredMessageDetector(StreamJob):
    """Flags messages that arrived while their cluster had no live consumer.

    Run it on the output of `both_topics`. Only flagged messages are stored, since a covered message stays covered.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root)
        self.coverage = SessionTable(spark, f"{root}/coverage", [], LIVENESS_TIMEOUT)
        schema = "seq bigint, cluster_id bigint, msg_key string, received_at timestamp"
        self.uncovered = DayPartitionedTable(
            spark, f"{root}/uncovered", schema, ["seq", "received_at"], "received_at"
        )

    @staticmethod
    def both_topics(messages: DataFrame, heartbeats: DataFrame) -> DataFrame:
        """Union the message and heartbeat streams. Heartbeat rows have a null `seq`."""
        decoded_heartbeats = decode_beats(heartbeats).select(
            "cluster_id", F.col("ts").alias("received_at")
        )
        return union_by_name([messages.drop("payload"), decoded_heartbeats])

    def condense(self, batch: DataFrame) -> DataFrame:
        return batch.distinct()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        heartbeats = batch.filter(F.isnull("seq")).withColumnRenamed(
            "received_at", "ts"
        )
        self.coverage.add(self.coverage.sessions_of(heartbeats), batch_id)

        earliest_arrivals = batch.groupBy("cluster_id").agg(
            F.min("received_at").alias("reach_from")
        )
        since = get_earliest_day(batch, shift_time("received_at", -LIVENESS_TIMEOUT))
        stored_messages = join_dimension(
            self.uncovered.read(since=since),
            earliest_arrivals,
            ["cluster_id"],
            salt="seq",
            reread=True,
        )
        flagged_messages = stored_messages.filter("received_at >= reach_from")
        new_messages = batch.filter(F.isnotnull("seq")).join(
            flagged_messages, "seq", "left_anti"
        )
        covered_until = shift_time("last_ts", LIVENESS_TIMEOUT).alias("covered_until")
        coverage_intervals = self.coverage.table.read(since=since).select(
            "cluster_id", F.col("first_ts").alias("ts"), covered_until
        )
        messages_with_coverage = as_of_join(
            union_by_name([new_messages, flagged_messages]),
            coverage_intervals,
            ["cluster_id"],
            "received_at",
        )
        self.uncovered.revise(
            flagged_messages,
            messages_with_coverage.filter(
                "covered_until IS NULL OR received_at > covered_until"
            ),
            batch_id,
        )
