"""Consumer liveness from heartbeats. Heartbeats are timed by receipt, never by the sender's clock."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    micros_between,
    parse_iso,
    seconds_between,
    shift_time,
    duration_micros,
)
from pulseward.operators.frames import with_columns_no_pushdown, union_by_name
from pulseward.operators.json_objects import STRING, decode_utf8, with_json_fields
from pulseward.operators.lookups import join_dimension
from pulseward.operators.ordered import sum_over_ranges, with_preceding_aggregates
from pulseward.operators.stretches import (
    BUCKETS_PER_SLICE,
    aggregate_time_buckets,
    sessions,
    sessionize,
)
from pulseward.rules import LIVENESS_TIMEOUT, CONSUMERS, MASTER, FailoverRule

HEARTBEAT_FIELDS = {"consumer_id": STRING, "timestamp": STRING}


def decode_beats(messages: DataFrame) -> DataFrame:
    """Decode the liveness topic into `seq`, `cluster_id`, `consumer_id`, `ts` and the sender's `sent_at`.

    Malformed messages and unknown consumers are dropped. Redeliveries are not deduplicated, as most
    callers are unaffected by duplicates.
    """
    parsed = with_json_fields(messages, decode_utf8("payload"), HEARTBEAT_FIELDS)
    heartbeats = with_columns_no_pushdown(
        parsed, consumer_id=F.when(F.col("is_object"), F.col("consumer_id_text"))
    )
    return heartbeats.filter(F.col("consumer_id").isin(*CONSUMERS)).select(
        "seq",
        "cluster_id",
        "consumer_id",
        F.col("received_at").alias("ts"),
        parse_iso("timestamp_text").alias("sent_at"),
    )


def with_clock_skew(heartbeats: DataFrame) -> DataFrame:
    """Add `skew_us`: how far the sender's clock was behind the broker's."""
    return heartbeats.withColumn("skew_us", micros_between("sent_at", "ts"))


def filter_since_launch(heartbeats: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep heartbeats from known clusters that were received at or after the cluster's launch."""
    launch_times = clusters.select("cluster_id", "started_at")
    joined = join_dimension(
        heartbeats, launch_times, ["cluster_id"], salt="ts", reread=True
    )
    return joined.filter("ts >= started_at").drop("started_at")


def launch_spans(clusters: DataFrame) -> DataFrame:
    """Return each cluster's launch as a zero-length span, so a cluster with no heartbeats still has a gap."""
    return clusters.selectExpr(
        "cluster_id",
        "started_at AS first_ts",
        "started_at AS last_ts",
        "false AS is_beat",
    )


def filter_timed_out_spans(
    spans: DataFrame, timeout_us: Column, as_of: datetime
) -> DataFrame:
    """Keep spans whose gap from `last_ts` to `next_ts` exceeds the timeout, adding its expiry as `detected_at`."""
    with_deadline = spans.withColumn(
        "detected_at", F.timestamp_micros(F.unix_micros("last_ts") + timeout_us)
    )
    return with_deadline.filter(
        F.coalesce("next_ts", timestamp_literal(as_of)) > F.col("detected_at")
    )


def heartbeat_timeout_us(
    rule: FailoverRule, is_heartbeat_col: str = "is_beat"
) -> Column:
    """Return the rule's timeout in microseconds, depending on whether the span is heartbeats or a launch."""
    return F.when(F.col(is_heartbeat_col), duration_micros(rule.after_beat)).otherwise(
        duration_micros(rule.after_launch)
    )


def find_heartbeat_gaps(
    heartbeats: DataFrame, clusters: DataFrame, rule: FailoverRule, as_of: datetime
) -> DataFrame:
    """Return the heartbeat gaps of a rule's consumers that exceed its timeout, from cluster launch to `as_of`.

    Columns: `cluster_id`, `last_seen` (null if the gap started at launch), `detected_at` (when the
    timeout expired) and `resumed_at` (null while the gap is ongoing).
    """
    monitored = heartbeats.filter(
        F.col("consumer_id").isin(*rule.consumers)
        & (F.col("ts") <= timestamp_literal(as_of))
    )
    activity = aggregate_time_buckets(
        filter_since_launch(monitored, clusters), ["cluster_id"], rule.after_beat
    )
    spans = sessionize(
        union_by_name(
            [launch_spans(clusters), activity.withColumn("is_beat", F.lit(True))]
        ),
        ["cluster_id"],
        span=("first_ts", "last_ts"),
        state="is_beat",
        tie_break="is_beat",
        max_gap=rule.after_beat,
        slice_width=rule.after_beat * BUCKETS_PER_SLICE,
    )
    return filter_timed_out_spans(
        spans, heartbeat_timeout_us(rule, "state"), as_of
    ).selectExpr(
        "cluster_id",
        "if(state, last_ts, NULL) AS last_seen",
        "detected_at",
        "next_ts AS resumed_at",
    )


def compute_availability(
    heartbeats: DataFrame, clusters: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each cluster's uptime and availability since launch, for the master and for any consumer."""
    now = timestamp_literal(as_of)
    scopes = F.when(F.col("consumer_id") == MASTER, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    scoped = heartbeats.filter(F.col("ts") < now).withColumn(
        "master_only", F.explode(scopes)
    )
    # Sessions are more than LIVENESS_TIMEOUT apart, so they stay disjoint when each is extended by it.
    uptime_sessions = sessions(scoped, ["cluster_id", "master_only"], LIVENESS_TIMEOUT)
    overlap_us = micros_between(
        F.greatest("first_ts", "started_at"),
        F.least(shift_time("last_ts", LIVENESS_TIMEOUT), now),
    )

    def sum_uptime_seconds(scope: Column) -> Column:
        return F.sum(F.when(scope & (overlap_us > 0), overlap_us).otherwise(0)) / 1e6

    observed_s = seconds_between("started_at", now)
    master_up_s = sum_uptime_seconds(F.col("master_only"))
    any_up_s = sum_uptime_seconds(~F.col("master_only"))
    return (
        clusters.filter(F.col("started_at") < now)
        .join(uptime_sessions, "cluster_id", "left")
        .groupBy("cluster_id", "started_at")
        .agg(
            observed_s.alias("observed_s"),
            master_up_s.alias("master_up_s"),
            any_up_s.alias("any_up_s"),
            (master_up_s / observed_s).alias("master_share"),
            (any_up_s / observed_s).alias("any_share"),
        )
        .drop("started_at")
    )


def find_overlapping_sessions(heartbeats: DataFrame) -> DataFrame:
    """Return the periods (`from_ts`, `to_ts`) in which a cluster's `consumer_a` and `consumer_b` were both active.

    No self-join is needed: when a session starts, each other consumer has at most one open session,
    which a running maximum of session end times identifies.
    """
    consumer = F.col("consumer_id")
    session_starts = with_preceding_aggregates(
        sessions(heartbeats, ["cluster_id", "consumer_id"], LIVENESS_TIMEOUT).drop(
            "next_ts"
        ),
        ["cluster_id"],
        ["first_ts", "consumer_id"],
        slice_by=floor_time("first_ts", HOUR),
        **{
            f"{name}_until": (F.max, F.when(consumer == name, F.col("last_ts")))
            for name in CONSUMERS
        },
    )
    other_sessions = (
        F.struct(
            F.lit(name).alias("other"), F.col(f"{name}_until").alias("other_until")
        )
        for name in CONSUMERS
    )
    return (
        session_starts.select("*", F.inline(F.array(*other_sessions)))
        .filter("other_until > first_ts AND last_ts > first_ts")
        .select(
            "cluster_id",
            F.least(consumer, "other").alias("consumer_a"),
            F.greatest(consumer, "other").alias("consumer_b"),
            F.col("first_ts").alias("from_ts"),
            F.least("last_ts", "other_until").alias("to_ts"),
        )
    )


def with_message_count(periods: DataFrame, messages: DataFrame) -> DataFrame:
    """Add `n_messages`: the number of distinct messages the cluster received in `[from_ts, to_ts)`."""
    arrivals = messages.select(
        "seq", "cluster_id", F.col("received_at").alias("ts")
    ).distinct()
    return sum_over_ranges(
        periods,
        arrivals,
        ["cluster_id"],
        ["from_ts"],
        "to_ts",
        slice_width=MINUTE,
        n_messages=F.lit(1),
    )
