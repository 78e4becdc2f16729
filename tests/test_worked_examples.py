"""Test jobs against small examples computed by hand from each job's rule, including boundary cases.

Unlike the SQL comparison tests, these catch errors shared by a job and its reference SQL.
"""

import pytest

from pulseward.cli import get_all_jobs
from tests.support import (
    TARGETS,
    at,
    make_heartbeat_payload,
    make_line_rows,
    make_reading_payload,
    rows_of,
    started_together,
    write_tables,
)

WARD_TABLES = {
    "zones": [("A", 9, 10)],
    "ward_requests": [
        (1, at(0), "2h", ["A", None, "unknown"], ["11", ""], " 8 "),
        (2, at(-30), "2H", None, None, "9"),
        (3, at(0), None, ["unknown"], [None], " "),
        (4, at(-9000), "2h", None, None, "9"),
    ],
    "readings": [
        (1, "9", at(-7201), 0),
        (2, "9", at(-7200), 123),
        (3, "9", at(-60), 50),
        (4, "9", at(-60), 120),
        (5, "9", at(0), 0),
        (6, "10", at(-61), 120),
        (7, "11", at(-1), 100),
        (8, "8", at(-1), 101),
        (9, " 8 ", at(-1), 200),
        (10, "8", at(-2), None),
    ],
}

# Fields: (service, kind, time offset in seconds, reachable, status, body, expected name).
PROBES = [
    ("a", "json", -9, True, 200, '{"status": "pass"}', None),
    ("a", "json", -9, True, 200, '{"checks": {"status": "pass"}}', None),
    ("a", "json", -20, True, 200, '["pass"]', None),
    ("a", "json", -30, True, 503, "busy", None),
    ("b", "text", 0, True, 500, "NOT OK", None),
    ("b", "text", 1, True, 200, "ok", None),
    ("B", "listing", -1, True, None, "heart_rate", None),
    ("a", "listing", -1, None, None, "heart_rate", "heart"),
    ("c", "listing", -1, True, None, "heart_rate", "heart"),
    ("d", "port", -1, None, None, None, None),
    ("d", "PORT", -1, True, None, None, None),
]
HEALTH_TABLES = {
    "service_probes": [
        (probe_id, 1, service, kind, at(second), *rest)
        for probe_id, (service, kind, second, *rest) in enumerate(PROBES)
    ]
}
EXPECTED_HEALTH_STATUSES = "healthy unhealthy unreachable unhealthy healthy unhealthy missing unreachable healthy error unknown".split()

# Fields: (seq, cluster, rate, receive time offset in seconds).
MESSAGES = [(1, 1, 80, 5), (2, 1, 80.0, 5), (3, 2, 80, 4), (4, 3, 80, 5), (5, 9, 80, 5)]
ROUTING_TABLES = {
    "write_targets": TARGETS,
    "consumer_clusters": [
        (1, at(99), None, "InfluxDB"),
        (2, at(0), "test", "baseline "),
        (3, at(0), "Live", None),
    ],
    "reading_messages": [
        (seq, cluster, None, make_reading_payload(501, at(0.0019), rate), at(second))
        for seq, cluster, rate, second in [*MESSAGES, MESSAGES[0]]
    ],
    "service_probes": [
        (
            probe_id,
            cluster,
            "influxdb-master",
            "port",
            at(5),
            reachable,
            None,
            None,
            None,
        )
        for probe_id, (cluster, reachable) in enumerate(
            [(1, True), (1, None), (2, False), (3, False)]
        )
    ],
}

SNAPSHOT_PATH = "s/system_conditions_10mpm_a.txt"
IDLE_PROCESSES = [f"p{index:02}" for index in range(13)]
PROCESS_LINES = [
    "before 99",
    " \r",
    "COMMAND %CPU",
    "b 2.5",
    " a 1: b\t2.5 \r",
    "b 2.5",
    "c 7%",
]
PROCESS_LINES += [f"{command} 1" for command in IDLE_PROCESSES]

RUN_LOG_FILES = {
    "s/global_resource_log_100mpm_a.csv": [
        "Timestamp,CPU%,Memory_MB",
        "2025-06-05T12:00:00Z,ERROR,ERROR",
    ],
    "s/global_resource_log_20mpm_a.csv": [
        "2025-06-05T12:00:00Z,1,10",
        "2025-06-05T12:00:05Z,2,30",
    ],
    "s/per_message_resource_log_20mpm_a.csv": [
        "2025-06-05T12:00:09Z,90,900",
        "2025-06-05T12:00:00Z,4,40",
    ],
    "s/per_message_resource_log_40mpm_a.csv": ["2025-06-05T12:00:00Z,90,900"],
    "s/write_times_20mpm_a.log": [
        f"2025-06-05T12:00:0{second}Z, 501, 80" for second in (4, 0, 4)
    ],
}
STORE_100, STORE_20, SENDER_20, _, WRITES_20 = RUN_LOG_FILES

FAILOVER_TABLES = {
    "consumer_clusters": [(1, at(-100), None, None)],
    "heartbeat_messages": [
        (age, 1, make_heartbeat_payload("master"), at(-age))
        for age in (200, 100, 85, 60, 16)
    ],
    "lock_events": [
        (event_id, 1, at(second), holder)
        for event_id, (second, holder) in enumerate(
            [(-85, "a"), (-70, None), (-60, " standby1 "), (-60, None), (1, "b")]
        )
    ],
}

EXAMPLES = {
    "ward_dashboard_alerts": (
        WARD_TABLES,
        [
            (1, "10", 2, 1, 120.0, "elevated"),
            (1, "11", 2, 2, 100.0, "normal"),
            (1, "8", 2, 2, 101.0, "elevated"),
            (1, "9", 2, 3, 121.0, "critical"),
            (2, "9", 1, 2, 120.0, "elevated"),
            (4, "9", 2, 0, 0.0, "normal"),
        ],
    ),
    "alert_summary": (
        WARD_TABLES,
        [(1, 4, "9", "10, 8", False), (2, 1, "", "9", False), (4, 1, "", "", True)],
    ),
    "bed_history": (
        WARD_TABLES,
        [
            ("8", 2, at(-1), 101),
            ("9", 1, at(-60), 120),
            ("9", 2, at(-7200), 123),
            ("9", 2, at(-60), 120),
        ],
    ),
    "episode_notice_delay": (
        WARD_TABLES,
        [
            (" 8 ", at(-1), at(-1), 200, 0, None, None),
            ("10", at(-61), at(-61), 120, 1, at(0), 61.0),
            ("8", at(-1), at(-1), 101, 1, at(0), 1.0),
            ("9", at(-7200), at(-7200), 123, 1, at(0), 7200.0),
            ("9", at(-60), at(-60), 120, 2, at(-30), 30.0),
        ],
    ),
    "alert_backtest": (
        {
            "readings": [
                (1, "a", at(0), 60),
                (2, "a", at(3540), 120),
                (3, "a", at(3599), 135),
                (4, "a", at(3600), 110),
            ]
        },
        [
            ("a", at(0), 2, 60.0, "normal"),
            ("a", at(3540), 3, 100.0, "normal"),
            ("a", at(3599), 5, 114.0, "elevated"),
            ("a", at(3600), 5, 122.0, "critical"),
        ],
    ),
    "classify_probes": (
        HEALTH_TABLES,
        [
            (probe_id, 1, probe[0], at(probe[2]), EXPECTED_HEALTH_STATUSES[probe_id])
            for probe_id, probe in enumerate(PROBES)
        ],
    ),
    "system_health_check": (HEALTH_TABLES, [(1, 5, 2, False, "B, a")]),
    "ingest_counters": (
        ROUTING_TABLES,
        [(1, 1, 1, 1, 1, 2), (2, 1, 1, 0, 0, 0), (3, 1, 1, 0, 0, 0)],
    ),
    "route_targets": (
        ROUTING_TABLES,
        [
            (1, name, 1, kind, n, "501", at(0.001), 80)
            for _, name, kind, n in TARGETS[:3]
        ],
    ),
    "top_processes": (
        {
            "run_log_lines": make_line_rows(
                {
                    SNAPSHOT_PATH: PROCESS_LINES,
                    "s/system_conditions_20mpm_a.txt": ["no blank 1"],
                }
            )
        },
        [
            (SNAPSHOT_PATH, rank, *process)
            for rank, process in enumerate(
                [
                    ("a 1: b", 2.5),
                    *[("b", 2.5)] * 2,
                    *((name, 1) for name in IDLE_PROCESSES[:12]),
                ],
                1,
            )
        ],
    ),
    "compare_backends": (
        {"run_log_lines": make_line_rows(RUN_LOG_FILES)},
        [
            ("avg_gap_ms", "a", 1, 20, WRITES_20, 2000.0),
            ("producer_cpu", "a", 1, 20, SENDER_20, 4.0),
            ("producer_mem", "a", 1, 20, SENDER_20, 40.0),
            ("store_cpu", "a", 1, 20, STORE_20, 1.5),
            ("store_cpu", "a", 2, 100, STORE_100, None),
            ("store_mem", "a", 1, 20, STORE_20, 20.0),
            ("store_mem", "a", 2, 100, STORE_100, None),
            ("writes_per_sec", "a", 1, 20, WRITES_20, 0.75),
        ],
    ),
    "failover_timeline": (
        FAILOVER_TABLES,
        [
            (1, at(-85), at(-60), "standby1", at(-60), 25.0, at(-60)),
            (1, at(-60), at(-16), None, None, None, None),
            (1, at(-16), None, None, None, None, None),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(job: str) -> list[tuple]:
        return rows_of(
            get_all_jobs()[job](spark, write_tables(base_dir / job, **EXAMPLES[job][0]))
        )

    with started_together(request, run_job, "job") as get_result:
        yield get_result


@pytest.mark.parametrize("job", EXAMPLES)
def test_job_output_matches_hand_computed_rows(results, job):
    assert results(job) == EXAMPLES[job][1]
