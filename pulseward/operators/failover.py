"""Failover analysis for master outages: promotion lock ownership, recovery and missed readings."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseward.functions.text import trim_whitespace
from pulseward.functions.times import (
    MICROSECOND,
    MINUTE,
    SECOND,
    timestamp_literal,
    seconds_between,
    shift_time,
)
from pulseward.operators.frames import union_by_name
from pulseward.operators.heartbeats import find_heartbeat_gaps
from pulseward.operators.ordered import (
    as_of_join,
    get_time_slice,
    with_preceding_aggregates,
)
from pulseward.operators.stretches import first_measure, sessionize
from pulseward.rules import (
    LIVENESS_TIMEOUT,
    ALL_SILENT_RULE,
    ESCALATION_DELAY,
    MASTER,
    MASTER_SILENT_RULE,
    STANDBYS,
    FailoverRule,
)
from pulseward.storage.folders import materialize

CLUSTER_KEY = ["cluster_id"]
_LOCK_BUCKET_DURATION = 5 * MINUTE


def _lock_changes(locks: DataFrame) -> DataFrame:
    # A release has a null holder. Wrap it in a struct because the as-of join skips null values.
    return locks.select(
        "cluster_id",
        "ts",
        "lock_seq",
        F.struct(trim_whitespace("holder").alias("holder")).alias("lock"),
    )


def _outage_end(as_of: datetime, resumed_at_col: str = "resumed_at") -> Column:
    return F.coalesce(resumed_at_col, timestamp_literal(as_of))


def with_lock_holder(df: DataFrame, locks: DataFrame, time_col: str) -> DataFrame:
    """Add the trimmed `holder` of the cluster's lock as of `time_col`, or null if the lock was free."""
    joined = as_of_join(
        df, _lock_changes(locks), CLUSTER_KEY, time_col, tie_break="lock_seq"
    )
    return joined.select(*df.columns, "lock.holder")


def find_master_outages(
    heartbeats: DataFrame,
    clusters: DataFrame,
    as_of: datetime,
    rule: FailoverRule = MASTER_SILENT_RULE,
) -> DataFrame:
    """Return the heartbeat gaps that trigger failover to the first standby.

    `kind` is `startup` if the gap precedes the first heartbeat, and `lag` otherwise.
    """
    kind = F.when(F.isnull("last_seen"), "startup").otherwise("lag").alias("kind")
    gaps = find_heartbeat_gaps(heartbeats, clusters, rule, as_of)
    return gaps.select("cluster_id", kind, "last_seen", "detected_at", "resumed_at")


def find_master_interruptions(
    heartbeats: DataFrame, clusters: DataFrame, as_of: datetime
) -> DataFrame:
    """Return `cluster_id`, `last_seen` and `resumed_at` for each outage of a previously running master."""
    outages = find_master_outages(heartbeats, clusters, as_of).filter(
        F.col("kind") == "lag"
    )
    return outages.select("cluster_id", "last_seen", "resumed_at")


def evaluate_timeouts(
    heartbeats: DataFrame,
    clusters: DataFrame,
    timeouts_s: Sequence[int],
    as_of: datetime,
) -> DataFrame:
    """Backtest candidate heartbeat timeouts for a running master, per cluster.

    `takeovers` counts the gaps that exceed the timeout, and `false_alarms` counts those that then ended
    within `LIVENESS_TIMEOUT`. `waited_s` is the time spent waiting in gaps longer than the shortest timeout.
    """
    rule = replace(MASTER_SILENT_RULE, after_beat=min(timeouts_s) * SECOND)
    gaps = find_heartbeat_gaps(heartbeats, clusters, rule, as_of).filter(
        F.isnotnull("last_seen")
    )
    gap_s = seconds_between("last_seen", _outage_end(as_of))
    timeout_s = F.col("limit_s")
    recovered_quickly = F.isnotnull("resumed_at") & (
        gap_s <= timeout_s + LIVENESS_TIMEOUT.total_seconds()
    )
    return (
        union_by_name([gaps, clusters.select("cluster_id")])
        .withColumn("limit_s", F.explode(F.lit(sorted(set(timeouts_s)))))
        .groupBy("cluster_id", "limit_s")
        .agg(
            F.count_if(gap_s > timeout_s).alias("takeovers"),
            F.count_if((gap_s > timeout_s) & recovered_quickly).alias("false_alarms"),
            F.sum(F.least(F.zeroifnull(gap_s), timeout_s)).alias("waited_s"),
        )
    )


def joint_outages(
    heartbeats: DataFrame,
    clusters: DataFrame,
    locks: DataFrame,
    as_of: datetime,
    rule: FailoverRule = ALL_SILENT_RULE,
    escalation_delay: timedelta = ESCALATION_DELAY,
) -> DataFrame:
    """Return joint outages of the master and first standby, and whether the lock `blocked` the second standby.

    The second standby checks the lock when it detects the outage and again after `escalation_delay`. It
    ignores heartbeats in between, so a `resumed_at` before `escalate_at` indicates a false alarm.
    """
    outages = find_heartbeat_gaps(heartbeats, clusters, rule, as_of).select(
        "cluster_id",
        "last_seen",
        "detected_at",
        shift_time("detected_at", escalation_delay).alias("escalate_at"),
        "resumed_at",
    )
    lock_checks = materialize(outages).withColumn(
        "looked_at", F.explode(F.array("detected_at", "escalate_at"))
    )
    lock_states = with_lock_holder(
        lock_checks, locks.filter(F.col("ts") <= timestamp_literal(as_of)), "looked_at"
    )
    return lock_states.groupBy(*outages.columns).agg(
        (F.count("holder") > 0).alias("blocked")
    )


def find_takeovers(locks: DataFrame) -> DataFrame:
    """Return `lock_seq`, `cluster_id`, `holder` and `promoted_at` for each lock acquisition by a new holder."""
    lock_sessions = sessionize(
        locks,
        CLUSTER_KEY,
        state=trim_whitespace("holder"),
        tie_break="lock_seq",
        slice_width=_LOCK_BUCKET_DURATION,
        lock_seq=first_measure("lock_seq"),
    )
    held = lock_sessions.filter(F.isnotnull("state"))
    return held.select(
        "lock_seq",
        "cluster_id",
        F.col("state").alias("holder"),
        F.col("first_ts").alias("promoted_at"),
    )


def with_recovery(promotions: DataFrame, heartbeats: DataFrame) -> DataFrame:
    """Add `recovered_at`, the master's first heartbeat after `promoted_at`, and `recovery_s`."""
    master_heartbeats = (
        heartbeats.filter(F.col("consumer_id") == MASTER)
        .select("cluster_id", "ts")
        .distinct()
    )
    recoveries = master_heartbeats.withColumn("recovered_at", F.col("ts"))
    matched = as_of_join(
        promotions, recoveries, CLUSTER_KEY, "promoted_at", forward=True, strict=True
    )
    return matched.withColumn(
        "recovery_s", seconds_between("promoted_at", "recovered_at")
    )


def build_failover_timeline(
    outages: DataFrame, locks: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the holder and time of the first lock acquisition during each outage, and the next release.

    `outages` is the output of `find_master_interruptions`.
    """
    events = with_preceding_aggregates(
        locks.filter(F.col("ts") <= timestamp_literal(as_of)),
        CLUSTER_KEY,
        ["ts", "lock_seq"],
        slice_by=get_time_slice(locks, "ts", _LOCK_BUCKET_DURATION),
        descending=True,
        released_at=(F.min, F.when(F.isnull("holder"), F.col("ts"))),
    )
    acquisition = F.struct(
        trim_whitespace("holder").alias("holder"),
        F.col("ts").alias("promoted_at"),
        "released_at",
    )
    acquisitions = events.filter(F.isnotnull("holder")).select(
        "cluster_id", "ts", "lock_seq", acquisition.alias("take")
    )
    matched = as_of_join(
        outages,
        acquisitions,
        CLUSTER_KEY,
        "last_seen",
        tie_break="lock_seq",
        forward=True,
        strict=True,
    )
    acquisition_in_outage = F.when(
        F.col("take.promoted_at") <= _outage_end(as_of), F.col("take")
    )
    return matched.withColumn("take", acquisition_in_outage).select(
        *outages.columns,
        "take.holder",
        "take.promoted_at",
        seconds_between("last_seen", "take.promoted_at").alias("takeover_s"),
        "take.released_at",
    )


def count_missed_readings(
    outages: DataFrame, readings: DataFrame, locks: DataFrame, as_of: datetime
) -> DataFrame:
    """Count the readings `covered` by a standby and the readings `missed` during each outage.

    `outages` is the output of `find_master_interruptions`. A single as-of join matches each reading to both
    its lock holder and the latest outage that started before it.
    """
    outage_starts = outages.select(
        "cluster_id",
        shift_time("last_seen", MICROSECOND).alias("ts"),
        F.struct("last_seen", "resumed_at").alias("outage"),
    )
    events = union_by_name([_lock_changes(locks), outage_starts])
    outage_readings = (
        as_of_join(readings, events, CLUSTER_KEY, "received_at", tie_break="lock_seq")
        .filter(
            F.isnotnull("outage")
            & (F.col("received_at") < _outage_end(as_of, "outage.resumed_at"))
        )
        .select("cluster_id", "outage.*", "bed_number", "lock.holder")
    )
    is_covered = F.coalesce(F.col("holder").isin(*STANDBYS), F.lit(False))
    missed_bed = F.when(~is_covered, F.col("bed_number"))
    return (
        union_by_name([outage_readings, outages])
        .groupBy(*outages.columns)
        .agg(
            F.count("bed_number").alias("n_messages"),
            F.count_if(is_covered).alias("covered"),
            F.count(missed_bed).alias("missed"),
            F.count_distinct(missed_bed).alias("beds_missed"),
        )
    )
