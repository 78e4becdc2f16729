"""Test outages, takeovers and status against hand-computed timelines. Times are seconds since cluster launch."""

import json

import pytest

from pulseward.plans.liveness import jobs
from tests.support import (
    at,
    make_heartbeat_payload,
    rows_of,
    read_part_file_lines,
    write_tables,
)


@pytest.fixture
def cluster(tmp_path):
    def write_cluster_tables(
        locks=(), probes=(), **heartbeat_times: list[float]
    ) -> str:
        heartbeats = [
            (consumer, second)
            for consumer, seconds in heartbeat_times.items()
            for second in seconds
        ]
        return write_tables(
            tmp_path / "in",
            consumer_clusters=[(1, at(0), "live", None)],
            heartbeat_messages=[
                (seq, 1, make_heartbeat_payload(name), at(second))
                for seq, (name, second) in enumerate(heartbeats)
            ],
            lock_events=[
                (seq, 1, at(second), holder)
                for seq, (second, holder) in enumerate(locks)
            ],
            service_probes=[
                (seq, 1, name, "port", at(0), is_up, None, None, None)
                for seq, (name, is_up) in enumerate(probes)
            ],
        )

    return write_cluster_tables


def test_heartbeat_gap_equal_to_timeout_is_not_an_outage(spark, cluster):
    outages = jobs.heartbeat_outages(
        spark, cluster(master=[10, 25, 41], standby1=[30]), as_of=at(56)
    )
    assert rows_of(outages) == [(1, "lag", at(25), at(40), at(41))]


def test_slow_startup_is_an_outage_and_pre_launch_heartbeats_are_ignored(
    spark, cluster
):
    outages = jobs.heartbeat_outages(spark, cluster(master=[-1, 11]), as_of=at(20))
    assert rows_of(outages) == [(1, "startup", None, at(10), at(11))]


def test_lock_acquired_during_wait_blocks_second_standby(spark, cluster):
    outages = jobs.joint_outages(
        spark, cluster(master=[0], locks=[(15, "standby1")]), as_of=at(30)
    )
    assert rows_of(outages) == [(1, at(0), at(10), at(18), None, True)]


def test_second_standby_escalates_even_if_master_recovers(spark, cluster):
    outages = jobs.joint_outages(spark, cluster(master=[0, 12]), as_of=at(20))
    assert rows_of(outages) == [(1, at(0), at(10), at(18), at(12), False)]


def test_reacquiring_held_lock_is_not_a_takeover_and_recovery_is_next_master_heartbeat(
    spark, cluster
):
    input_dir = cluster(
        master=[0, 15, 40, 42],
        locks=[(15, "standby1"), (20, "standby1\n"), (45, None), (50, "")],
    )
    assert rows_of(jobs.match_recoveries(spark, input_dir)) == [
        (0, 1, "standby1", at(15), at(40), 25.0),
        (3, 1, "", at(50), None, None),
    ]


def test_status_document_has_consumer_store_and_container_sections(
    spark, cluster, tmp_path
):
    probes = [("influxdb-master", None), ("broker", True)]
    input_dir = cluster(
        master=[9.999],
        standby1=[10, 21],
        locks=[(12, " standby1"), (21, None)],
        probes=probes,
    )
    jobs.manager_status(spark, input_dir, out_dir=str(tmp_path), as_of=at(20))
    (document,) = map(json.loads, read_part_file_lines(tmp_path / "documents"))
    assert [
        (entry["name"], entry["role"], entry["status"])
        for entry in document["consumer"]
    ] == [
        ("consumer_master", "standby", "down"),
        ("consumer_standby1", "master", "active"),
        ("consumer_standby2", "standby", "down"),
    ]
    assert [
        (entry["name"], entry["status"])
        for entry in document["store"] + document["container"]
    ] == [
        ("influxdb-master", "DOWN"),
        ("broker", "active"),
    ]


def test_limit_sweep_returns_zeros_for_cluster_without_outages(spark, cluster):
    sweep = jobs.failover_limit_sweep(
        spark, cluster(master=[0, 2, 4]), as_of=at(5), limits_s=[3, 20]
    )
    assert rows_of(sweep) == [(1, 3, 0, 0, 0.0), (1, 20, 0, 0, 0.0)]
