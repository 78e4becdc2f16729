"""Jobs that monitor consumer and service health: outages, failovers and status pages."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import failover, heartbeats, probes, status
from pulseward.operators.messages import extract_valid_readings
from pulseward.plans.common import SNAPSHOT_TIME, read_message_stream, get_output_folder
from pulseward.sources.tables import read_messages, read_table, stream_table
from pulseward.storage.folders import materialize
from pulseward.streaming.liveness import (
    HeartbeatSessions,
    HeartbeatMonitor,
    UncoveredMessageDetector,
)


def _read_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return heartbeats.decode_beats(read_table(spark, data_dir, "heartbeat_messages"))


def _clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "consumer_clusters")


def _locks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lock_events")


def _probes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "service_probes")


def decode_heartbeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the liveness topic into typed heartbeats, timestamped on receipt, with each sender's clock skew."""
    return heartbeats.with_clock_skew(_read_heartbeats(spark, data_dir).distinct())


def heartbeat_outages(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps in master heartbeats that were long enough to trigger failover to the first standby."""
    return failover.find_master_outages(
        _read_heartbeats(spark, data_dir), _clusters(spark, data_dir), as_of
    )


def joint_outages(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find simultaneous outages of the master and first standby, and whether the lock blocked the second standby."""
    return failover.joint_outages(
        _read_heartbeats(spark, data_dir),
        _clusters(spark, data_dir),
        _locks(spark, data_dir),
        as_of,
    )


def match_recoveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each takeover to the master's recovery time."""
    return failover.with_recovery(
        failover.find_takeovers(_locks(spark, data_dir)),
        _read_heartbeats(spark, data_dir),
    )


def failover_timeline(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Return the standby that took over, the failover latency and the lock release time for each master outage."""
    outages = failover.find_master_interruptions(
        _read_heartbeats(spark, data_dir), _clusters(spark, data_dir), as_of
    )
    return failover.build_failover_timeline(outages, _locks(spark, data_dir), as_of)


def failover_missed_readings(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count the readings in each master outage that arrived while no standby had taken over."""
    outages = failover.find_master_interruptions(
        _read_heartbeats(spark, data_dir), _clusters(spark, data_dir), as_of
    )
    readings = extract_valid_readings(
        read_messages(spark, data_dir), "cluster_id", "received_at"
    )
    return failover.count_missed_readings(
        outages, readings, _locks(spark, data_dir), as_of
    )


def failover_limit_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    limits_s: Sequence[int] = (5, 10, 15, 30, 60),
) -> DataFrame:
    """Compare takeovers, false alarms and wait time across several master heartbeat timeouts."""
    return failover.evaluate_timeouts(
        _read_heartbeats(spark, data_dir), _clusters(spark, data_dir), limits_s, as_of
    )


def dual_active_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find split-brain periods, when two consumers in a cluster were active, and count the messages both consumed."""
    periods = heartbeats.find_overlapping_sessions(_read_heartbeats(spark, data_dir))
    return heartbeats.with_message_count(
        periods, read_table(spark, data_dir, "reading_messages")
    )


def cluster_availability(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each cluster's availability: the fraction of time that its master, or any consumer, was active."""
    return heartbeats.compute_availability(
        _read_heartbeats(spark, data_dir), _clusters(spark, data_dir), as_of
    )


def classify_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a status to each logged health probe, using the rule for its probe type."""
    return probes.with_status(_probes(spark, data_dir)).select(
        "probe_id", "cluster_id", "service_name", "ts", "status"
    )


def system_health_check(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each cluster's health from the latest checks of its stores, tables and topic."""
    return probes.compute_cluster_health(_probes(spark, data_dir), as_of)


def service_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive downtime periods per cluster and service from the port probe log."""
    return probes.find_outages(_probes(spark, data_dir))


def manager_status(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Build each cluster's operations status page and write it to `documents` as JSON Lines."""
    out = get_output_folder(spark, out_dir, "manager_status")
    clusters = _clusters(spark, data_dir)
    consumers = status.get_consumer_status(
        clusters, _read_heartbeats(spark, data_dir), _locks(spark, data_dir), as_of
    )
    services = status.get_service_status(clusters, _probes(spark, data_dir), as_of)
    status_df = materialize(consumers.unionByName(services), f"{out}/status")
    status.build_status_documents(status_df).write.json(
        f"{out}/documents", ignoreNullFields=False
    )
    return status_df


def watch_heartbeats_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Monitor the liveness topic and emit events for master outages, joint outages and recoveries.

    Replays the topic up to `as_of`, or follows it in real time if `follow_every_s` is set.
    """
    out = get_output_folder(spark, out_dir, "watch_heartbeats_stream")
    monitor = HeartbeatMonitor(
        spark, out, _clusters(spark, data_dir), until=None if follow_every_s else as_of
    )
    monitor.run(
        read_message_stream(spark, data_dir, "heartbeat_messages", topic),
        follow_every_s,
    )
    monitor.tick(as_of)
    return monitor.events.read()


def heartbeat_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Sessionize each consumer's heartbeats into periods of continuous activity as they arrive."""
    job = HeartbeatSessions(
        spark, get_output_folder(spark, out_dir, "heartbeat_sessions_stream")
    )
    job.run(
        read_message_stream(spark, data_dir, "heartbeat_messages", topic),
        follow_every_s,
    )
    return job.read()


def uncovered_messages_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Stream readings and heartbeats, and flag messages that arrived while their cluster had no live consumer."""
    job = UncoveredMessageDetector(
        spark, get_output_folder(spark, out_dir, "uncovered_messages_stream")
    )
    messages, heartbeat_messages = (
        stream_table(spark, data_dir, name)
        for name in ("reading_messages", "heartbeat_messages")
    )
    job.run(job.both_topics(messages, heartbeat_messages), follow_every_s)
    return job.uncovered.read()
