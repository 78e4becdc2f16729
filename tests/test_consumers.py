"""Test streaming jobs across micro-batches: store failures, audit logs, early reporting and idle streams."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from pulseward.functions.times import HOUR, MINUTE, SECOND
from pulseward.operators.messages import extract_valid_readings
from pulseward.operators.routing import load_targets
from pulseward.plans.ingest import jobs
from pulseward.plans.runs.jobs import write_throughput_report
from pulseward.plans.services import show_alert_board
from pulseward.schemas import READINGS_SCHEMA, TABLE_SCHEMAS
from pulseward.sources.tables import read_table, stream_files
from pulseward.storage.logs import BatchLog
from pulseward.streaming.alerts import AlertChanges, LiveAlerts
from pulseward.streaming.ingest import Ingest, StandbyIngest, build_audit_log_name
from pulseward.streaming.liveness import HeartbeatMonitor
from pulseward.streaming.throughput import run_throughput_sweep
from tests.support import (
    at,
    make_heartbeat_payload,
    make_df,
    make_reading_payload,
    rows_of,
    read_part_file_lines,
)

MESSAGES = [
    (1, 1, "501", make_reading_payload("501", at(0), 80), at(1)),
    (2, 1, "502", make_reading_payload("502", at(0), 75), at(2)),
    (3, 1, "503", b"{made up to be invalid}", at(3)),
]


class FileStreamSource:
    """A streaming source backed by a Parquet directory that tests append rows to."""

    def __init__(self, spark, folder: Path, table: str) -> None:
        folder.mkdir()
        self.spark = spark
        self.path = str(folder)
        self.table = table
        self.stream = stream_files(spark, self.path, TABLE_SCHEMAS[table])

    def add(self, rows: list[tuple]):
        make_df(self.spark, self.table, rows).coalesce(1).write.parquet(
            self.path, "append"
        )
        return self.stream


class UnavailableStore:
    def append(self, _readings, _batch_id):
        raise ConnectionError("store is down")


@pytest.fixture
def topic(spark, tmp_path) -> FileStreamSource:
    return FileStreamSource(spark, tmp_path / "topic", "reading_messages")


@pytest.fixture
def stores(spark, tmp_path) -> dict:
    return {
        "a": BatchLog(spark, f"{tmp_path}/a", READINGS_SCHEMA),
        "down": UnavailableStore(),
        "b": BatchLog(spark, f"{tmp_path}/b", READINGS_SCHEMA),
    }


def test_store_failure_is_counted_and_does_not_affect_other_stores(
    spark, tmp_path, topic, stores
):
    original_conf = spark.conf.getAll
    ingest = Ingest(
        spark,
        str(tmp_path),
        stores,
        audit_name=build_audit_log_name(40, "baseline", at(0)),
    )
    ingest.run(topic.add(MESSAGES))
    assert ingest.counters().asDict() == {
        "received": 2,
        "processed": 2,
        "invalid": 1,
        "failed_writes": 2,
        "failed": 3,
    }
    assert (
        rows_of(stores["a"].read(), "seq")
        == rows_of(stores["b"].read(), "seq")
        == [(1,), (2,)]
    )
    assert rows_of(ingest.dead_letters.read(), "seq", "reject_reason") == [
        (3, "bad_json")
    ]
    report = write_throughput_report(spark, "", logs=str(tmp_path / "audit"))
    assert rows_of(report, "file_path", "written") == [
        ("master/write_times_40mpm_baseline_20250605T120000.log", 2)
    ]
    assert spark.conf.getAll == original_conf


def test_batch_that_fails_on_all_stores_is_replayed_after_restart(
    spark, tmp_path, topic, stores
):
    with pytest.raises(StreamingQueryException, match="reached no store"):
        Ingest(spark, str(tmp_path), {"a": UnavailableStore()}).run(topic.add(MESSAGES))
    restarted = Ingest(spark, str(tmp_path), {"a": stores["a"]})
    restarted.run(topic.add(MESSAGES))
    assert rows_of(restarted.account(stores["a"].read()), "seq", "outcome") == [
        (1, "stored"),
        (2, "stored"),
        (3, "rejected"),
    ]
    assert len(read_part_file_lines(tmp_path / "audit")) == 2


def test_running_ingest_deduplicates_across_batches(spark, tmp_path, topic, stores):
    query = Ingest(spark, str(tmp_path), {"a": stores["a"]}).start(
        topic.stream, SECOND / 10
    )
    try:
        for batch in (MESSAGES[:1], MESSAGES[:1], MESSAGES):
            topic.add(batch)
            query.processAllAvailable()
    finally:
        query.stop()
    assert rows_of(stores["a"].read(), "seq") == [(1,), (2,)]


def test_standby_skips_messages_before_takeover_and_logs_each_successful_write(
    spark, tmp_path, topic, stores
):
    standby = StandbyIngest(
        spark,
        str(tmp_path),
        stores,
        make_df(spark, "lock_events", [(1, 1, at(2), "standby2 ")]),
    )
    standby.run(topic.add(MESSAGES))
    assert rows_of(stores["b"].read()) == [(2, "502", at(0), 75)]
    assert (
        read_part_file_lines(tmp_path / "audit/standby2")
        == ["2025-06-05T12:00:02+00:00, 502, 75"] * 2
    )
    assert read_part_file_lines(tmp_path / "audit/standby1") == []
    assert standby.counters().failed == 2


def test_rejects_store_kind_not_in_profile(spark, odd_dir):
    with pytest.raises(ValueError, match="not one of the profile's kinds"):
        jobs.ingest_readings_stream(spark, odd_dir, active_db="TimescaleDB")


def test_ingest_four_stores_writes_each_store_in_its_own_format(
    spark, odd_dir, tmp_path, topic
):
    topic.add(MESSAGES[:1])
    jobs.ingest_four_stores(
        spark,
        odd_dir,
        topic=topic.path,
        out_dir=str(tmp_path),
        active_db="TimescaleDB",
        rate=60,
    )
    stores_dir = tmp_path / "stores"
    assert read_part_file_lines(stores_dir / "target-influxdb-master") == [
        "heart_rate,bed_number=501 heart_rate=80i 1749124800000000000"
    ]
    assert read_part_file_lines(stores_dir / "target-victoria-metrics") == [
        'heart_rate{bed="501"} 80 1749124800'
    ]
    assert spark.read.parquet(
        f"{stores_dir}/target-timescaledb/sensor_data/*/*"
    ).columns == ["time", "bed_number", "heart_rate"]
    assert (
        spark.read.parquet(
            f"{stores_dir}/target-baseline_sql/heart_rate_data/*/*"
        ).columns[1]
        == "timestamp"
    )
    assert (
        len(list(tmp_path.glob("audit/master/write_times_60mpm_timescaledb_*.log")))
        == 1
    )


def test_each_throughput_sweep_step_delivers_all_readings_to_every_store(
    spark, odd_dir, tmp_path
):
    messages = read_table(spark, odd_dir, "reading_messages")
    targets = load_targets(read_table(spark, odd_dir, "write_targets"), "test")
    metrics = run_throughput_sweep(
        messages, targets, str(tmp_path), steps=(2, 1)
    ).filter("rows_per_sec > 0")
    n = extract_valid_readings(messages).count()
    assert (
        rows_of(metrics, "n_batches", "rows_per_batch", "delivered")
        == [(1, n, n)] * 4 + [(2, n / 2, n)] * 4
    )
    assert {"audit", "dead_letters", "seen"} <= {
        folder.name for folder in (tmp_path / "in_2_batches").iterdir()
    }


def test_outage_is_reported_once_without_waiting_for_next_cluster_heartbeat(
    spark, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "beats", "heartbeat_messages")
    clusters = make_df(
        spark, "consumer_clusters", [(1, at(0), None, None), (2, at(0), None, None)]
    )
    monitor = HeartbeatMonitor(spark, str(tmp_path), clusters)

    def process_heartbeats(*heartbeats: tuple[int, int]) -> list[tuple]:
        monitor.run(
            source.add(
                [
                    (second, cluster, make_heartbeat_payload("master"), at(second))
                    for cluster, second in heartbeats
                ]
            )
        )
        return rows_of(monitor.events.read())

    outage_events = [(1, "all_silent", at(11)), (1, "master_silent", at(16))]
    assert process_heartbeats((1, 1), (2, 2), (2, 11), (2, 20)) == outage_events
    assert process_heartbeats((1, 22), (2, 28)) == [
        *outage_events,
        (1, "recovered", at(22)),
    ]
    assert (
        spark.read.parquet(
            f"{tmp_path}/events/changes", recursiveFileLookup=True
        ).count()
        == 3
    )


def test_monitor_in_follow_mode_uses_wall_clock_when_topic_is_idle(spark, tmp_path):
    stream = FileStreamSource(spark, tmp_path / "beats", "heartbeat_messages").add(
        [(1, 1, make_heartbeat_payload("master"), at(1))]
    )

    class StopOnIdleMonitor(HeartbeatMonitor):
        def on_idle(self) -> None:
            super().on_idle()
            raise InterruptedError

    monitor = StopOnIdleMonitor(
        spark,
        str(tmp_path),
        make_df(spark, "consumer_clusters", [(1, at(0), None, None)]),
    )
    with pytest.raises(InterruptedError):
        monitor.run(stream, follow_every_s=1)
    assert rows_of(monitor.events.read()) == [
        (1, "all_silent", at(11)),
        (1, "master_silent", at(16)),
    ]
    assert not spark.streams.active


def test_alert_board_is_readable_at_any_refresh_time_while_stream_is_idle(
    spark, tmp_path
):
    alerts = LiveAlerts(spark, str(tmp_path), HOUR)
    alerts.run(
        FileStreamSource(spark, tmp_path / "in", "readings").add(
            [(1, "501", at(-1800), 70), (2, "501", at(-10), 130)]
        )
    )
    assert rows_of(alerts.board(at(50))) == [("501", 3, 110.0, "elevated")]
    assert rows_of(alerts.board(at(55))) == [("501", 2, 100.0, "normal")]
    assert rows_of(alerts.board(at(1805))) == [("501", 1, 130.0, "critical")]
    assert rows_of(show_alert_board(spark, str(tmp_path))) == [
        ("501", 0, 0.0, "normal")
    ]
    with pytest.raises(ValueError, match="refresh interval"):
        alerts.board(at(1))


def test_late_reading_retracts_invalidated_alert_changes(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", "readings")
    job = AlertChanges(spark, str(tmp_path))
    job.run(source.add([(1, "501", at(0), 110), (2, "501", at(0) + MINUTE, 80)]))
    assert rows_of(job.changes.read(), "minute_start", "level") == [
        (at(0), "elevated"),
        (at(60), "normal"),
    ]
    job.run(source.add([(3, "501", at(5), 60)]))
    assert job.changes.read().isEmpty()
