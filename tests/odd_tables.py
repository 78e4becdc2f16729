"""Small input tables of edge cases. All data is synthetic.

Timestamps fall on coarse grids around the rule thresholds, so ties and exact boundary values are common.
"""

import json
from datetime import timedelta, timezone
from random import Random

from tests.support import (
    TARGETS,
    at,
    make_heartbeat_payload,
    make_line_rows,
    make_reading_payload,
)

BEDS = [
    *(
        "501",
        "502",
        "503",
        "503",
        "503",
        "509",
        "510",
        "517",
        "0510",
        " 510",
        "510a",
        "510 ",
        "-2",
        "9" * 25,
    ),
    *(
        "",
        " ",
        "B 2,=",
        'say "hi"',
        "x\\n",
        "x\\",
        "two\nlines",
        "Säng4",
        "\U0001fac0",
        "￮",
        "null",
        "#1",
    ),
]
RATES = [-1, 0, 60, 80, 99, 100, 101, 110, 120, 121, 140, 300, 2**31 - 1]
BOUNDARY_OFFSETS_S = [
    0,
    -60,
    -3600,
    -2 * 3600,
    -6 * 3600,
    -12 * 3600,
    -86400,
    -2 * 86400,
    -30 * 86400,
]

MALFORMED_PAYLOADS = [
    *(
        None,
        b"",
        b"null",
        b"42",
        b"[]",
        b"{}",
        b"\xff\xfe",
        b"{not json}",
        b"{'consumer_id': 'master'}",
    ),
    b'{"consumer_id": "master"} again',
    b'{"consumer_id": "master",}',
    b'{"consumer_id": "Master"}',
    b'{"consumer_id": ["master"]}',
    b'{"consumer_id": "master", "consumer_id": "canary"}',
    b'{"bed_number": "1", "timestamp": "2025-06-05T11:00:00Z", "heart_rate": 80.0}',
    b'{"bed_number": "1", "timestamp": "2025-06-05T11:00:00Z", "heart_rate": 2147483648}',
    b'{"bed_number": "1", "timestamp": "2025-02-30T11:00:00Z", "heart_rate": 80}',
    b'{"bed_number": 1.5, "timestamp": "2025-06-05T11:00:00Z", "heart_rate": 80}',
    b'{"bed_number": "1", "timestamp": "2025-06-05T11:00:00Z", "heart_rate": 80, "spo2": NaN}',
]


def _random_reading_time(rng: Random):
    return at(
        rng.choice(BOUNDARY_OFFSETS_S)
        + rng.choice([-60, -5, -5, 0, 0, 0, 5, 55])
        + rng.choice([0, 0, 0, -1e-6])
    )


def _generate_readings(rng: Random) -> list[tuple]:
    def maybe_null(value):
        return None if rng.random() < 0.04 else value

    rows = [
        (
            maybe_null(rng.choice(BEDS)),
            maybe_null(_random_reading_time(rng)),
            maybe_null(rng.choice(RATES)),
        )
        for _ in range(900)
    ]
    rows += [
        ("ancient", at(-60 * 365 * 86400 - 0.0005), 130),
        ("far ahead", at(300 * 365 * 86400), 130),
    ]
    return [(seq, *row) for seq, row in enumerate(rows, 1)]


def _add_duplicates(rng: Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_reading_messages(rng: Random) -> list[tuple]:
    def random_payload() -> bytes | None:
        bed = rng.choice([*BEDS, 503, -7])
        time = _random_reading_time(rng)
        rate = rng.choice(RATES)
        non_utc_time = time.astimezone(
            timezone(timedelta(minutes=rng.choice([-1439, -330, -30, 120, 1200])))
        )
        reordered = {
            "heart_rate": rate,
            "device": {"heart_rate": 1},
            "timestamp": str(time)[:-6],
            "bed_number": bed,
        }
        variants = [
            make_reading_payload(bed, time, rate),
            make_reading_payload(bed, non_utc_time, rate),
            f" {json.dumps(reordered, ensure_ascii=False)}\r\n".encode(),
            b'{"heart_rate": "stale", ' + make_reading_payload(bed, time, rate)[1:],
            rng.choice(MALFORMED_PAYLOADS),
        ]
        return rng.choice(variants)

    rows = [
        (
            seq * 9000,
            rng.randint(1, 9),
            rng.choice([None, "503"]),
            random_payload(),
            at(rng.randint(-330, 20)),
        )
        for seq in range(1, 700)
    ]
    return _add_duplicates(rng, rows)


def _generate_heartbeat_messages(rng: Random) -> list[tuple]:
    rows = []
    for cluster in (1, 2, 3, 4, 5, 9):
        for consumer in ("master", "standby1", "standby2"):
            offset_s = rng.choice([-7500, -320, -300, -292, -290, -289])
            while offset_s < 20:
                bad_timestamp_payload = json.dumps(
                    {"timestamp": "soon", "consumer_id": consumer}
                ).encode()
                variants = [make_heartbeat_payload(consumer)] * 6 + [
                    bad_timestamp_payload,
                    rng.choice(MALFORMED_PAYLOADS),
                ]
                rows.append((len(rows), cluster, rng.choice(variants), at(offset_s)))
                offset_s += rng.choice(
                    [0, 2, 2, 8, 10, 10, 11, 15, 16, 40]
                    if offset_s > -340
                    else [1, 10, 890]
                )
    return _add_duplicates(rng, rows)


def _probes(rng: Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "OK",
        "NOT OK",
        "ok",
        '{"status": "pass"}',
        '{"a": {"status": "pass"}}',
        '["pass"]',
        "a%b",
    ]
    return [
        (
            probe_id,
            rng.randint(1, 9),
            rng.choice(
                ["influxdb-master", "influxdb-standby1", "timescaledb", "broker"]
            ),
            rng.choice(["port", "port", "port", "json", "text", "listing", "Port"]),
            at(rng.randrange(-660, 40, 20)),
            rng.choice([True, True, False, None]),
            rng.choice([200, 200, 503, None]),
            rng.choice(bodies),
            rng.choice([None, "", "a%b", "a_b"]),
        )
        for probe_id in range(1200)
    ]


def _generate_store_points(rng: Random) -> list[tuple]:
    return [
        (
            point_id,
            rng.choice(["master", "standby1", "standby2"] * 4 + ["Master"]),
            rng.choice(["heart_rate"] * 9 + ["spo2"]),
            rng.choice(
                [
                    None,
                    {},
                    {"bed_number": None},
                    *({"lead": "II", "bed_number": bed} for bed in BEDS),
                ]
            ),
            rng.choice(["heart_rate"] * 9 + ["quality"]),
            rng.choice([80.0, 80.0, 80.0, 80.0, 80.25, -1.0, 1e-7]),
            at(rng.choice([0, -86400, -30 * 86400]) + rng.choice([0, -1e-6])),
        )
        for point_id in range(1200)
    ]


def _generate_requests(rng: Random) -> list[tuple]:
    def random_selection(choices: list) -> list | None:
        return rng.choice([None, [], rng.choices([*choices, None, ""], k=3)])

    range_labels = [None, "1h", "2h", "6h", "12h", "24h", "3h", "24H"]
    zones = ["Low", "low", "Wide", "Backwards", "Negative"]
    bed_inputs = [None, "", " \t", " 503\n", "' OR 1=1", *BEDS]
    return [
        (
            request_id,
            _random_reading_time(rng),
            rng.choice(range_labels),
            random_selection(zones),
            random_selection(BEDS),
            rng.choice(bed_inputs[:3] * 5 + bed_inputs),
        )
        for request_id in range(120)
    ]


def _generate_device_lines(rng: Random) -> list[tuple]:
    export_fields = [
        '"Bed 007"',
        '"Bed 8"',
        '"Bed x"',
        '"bed 9"',
        '"HR";"090"',
        '"HR";"---"',
        '"HR";"2147483648"',
        "\r",
    ]
    sheet_beds = [
        "501",
        " 501 ",
        "",
        '""',
        '"a,b"',
        '"a""b"',
        '"open',
        'in"side',
        '"a"b',
        "Säng",
    ]
    sheet_rates = [
        ",80",
        ", -7\t",
        ',"81"',
        ",80\r",
        ",80.0",
        ",+80",
        ",2147483648",
        ",",
        "",
        ",80,extra",
    ]

    def random_sheet(header: str) -> list[str]:
        return [
            header,
            *(rng.choice(sheet_beds) + rng.choice(sheet_rates) for _ in range(80)),
        ]

    return make_line_rows(
        {
            "exports/a.csv": [
                ";".join(rng.choices(export_fields, k=4)) for _ in range(120)
            ],
            "other/exports/a.csv": ['"Bed 1";"HR";"70"'],
            "sheets/plain.csv": random_sheet("Bed Number,Heart Rate"),
            "sheets/windows.csv": random_sheet("Bed Number,Heart Rate\r"),
            "sheets/wrong.csv": random_sheet("Bed;Pulse"),
            "sheets/bare.csv": ["Bed Number,Heart Rate"],
        }
    )


def _generate_run_log_lines(rng: Random) -> list[tuple]:
    def random_timestamp() -> str:
        valid = at(rng.randrange(0, 200, 20)).isoformat()
        edge_cases = [
            " 2025-06-05 14:00:20.123456789+02:00\t",
            "2025-06-05T12:00:00",
            "2025-06-31T12:00:00Z",
            "12:00",
            "",
        ]
        return rng.choice([valid] * 12 + edge_cases)

    def random_number() -> str:
        return rng.choice(
            ["0.5", "0.5", "12", "93.25", "-3", " 7.5 ", "2\r"] * 4
            + ["ERROR", "nan", "1e3", ".5", "", "1,2"]
        )

    def random_host_line() -> str:
        keys = [
            "Timestamp",
            "Platform",
            "CPU Cores (all)",
            "CPU Usage",
            "Memory",
            "Memory ",
            "Memory Used",
            "Memory Usage",
        ]
        values = [" 8", " 7.5 %", "16.00 GB\r", "N/A", "", " True", "False", "a: 1"]
        key_value_line = f"{rng.choice([*keys, 'Battery', ' Battery', 'Plugged in'])}:{rng.choice(values)}"
        process_line = (
            rng.choice(["sh", "Sh", "db: worker 2", "Übersicht", ""])
            + rng.choice([" ", "\t ", ""])
            + random_number()
        )
        return rng.choice(
            [
                key_value_line,
                key_value_line,
                process_line,
                process_line,
                process_line,
                " \r",
                "Battery",
            ]
        )

    def random_stats_line() -> str:
        memory_used = rng.choice(
            [
                "1.5GiB",
                "128KiB",
                "384 KiB",
                "0.125MiB",
                "2.675MiB",
                " -1MiB",
                "0B",
                "1mib",
                "1,2MiB",
                "",
            ]
        )
        return f"{rng.choice(['0.40%', ' 7 % ', '--', ''])},{memory_used}{rng.choice([' / 8GiB', ''])}"

    line_factories = {
        "global_resource_log{}.csv": lambda: f"{random_timestamp()},{random_number()},{random_number()}",
        "per_message_resource_log{}.csv": lambda: f"{random_timestamp()},{random_number()},{random_number()}",
        "write_times{}.log": lambda: random_timestamp()
        + rng.choice([", 501, 80", ", B 2,=, x", ",", ""]),
        "system_conditions{}.txt": random_host_line,
        "container_stats{}.log": random_stats_line,
    }
    run_suffixes = [
        f"_{rate}mpm_{db}"
        for rate, db in [("11", "a"), ("011", "a"), ("2", "a"), ("0", "bb")]
    ]
    timestamps = [
        "",
        "_20250605T120000",
        "_20250605T120500",
        "_20250605T120501",
        "_20250631T120000",
    ]
    invalid_suffixes = ["_1234567mpm_a", "_11mpm_A", "_mpm_a", "_11mpm_a_2025"]
    files = {}
    for name_template, make_line in line_factories.items():
        for suffix in [
            *(run + timestamp for run in run_suffixes for timestamp in timestamps),
            *invalid_suffixes,
        ]:
            folder = rng.choice(["s1/x/", "s1/y/", "s1/x/", "s 2+%41ü/", ""])
            files[folder + name_template.format(suffix)] = [
                make_line() for _ in range(rng.choice([1, 2, 3, 12, 50]))
            ]
        files["s1/old_" + name_template.format(run_suffixes[0])] = [
            make_line(),
            make_line(),
        ]
    return make_line_rows(files)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate unordered rows for every input table, keyed by table name."""
    rng = Random(seed)
    settings = [
        ("live", None),
        (None, "InfluxDB"),
        ("test", "BASELINE"),
        ("test", " baseline"),
        ("Live", None),
    ]
    start_offsets_s = [-300, -300, -8000, -300, -100, -300, -10, 5]
    lock_holders = [
        None,
        None,
        None,
        "standby1",
        "standby1\n",
        " standby2",
        "Standby1",
        "master",
        "",
    ]
    tables = {
        "readings": _generate_readings(rng),
        "reading_messages": _generate_reading_messages(rng),
        "heartbeat_messages": _generate_heartbeat_messages(rng),
        "service_probes": _probes(rng),
        "store_points": _generate_store_points(rng),
        "ward_requests": _generate_requests(rng),
        "device_lines": _generate_device_lines(rng),
        "run_log_lines": _generate_run_log_lines(rng),
        "zones": [
            ("Low", 501, 510),
            ("Also low", 501, 502),
            ("Wide", 509, 1003),
            ("Backwards", 9, 3),
            ("Negative", -3, 0),
        ],
        "consumer_clusters": [
            (cluster_id, at(start), *settings[cluster_id % 5])
            for cluster_id, start in enumerate(start_offsets_s, 1)
        ],
        "write_targets": [*TARGETS, ("test", "tape/drive", "tape", 5)],
        "lock_events": [
            (
                event_id,
                rng.randint(2, 9),
                at(rng.randrange(-320, 30, 5)),
                rng.choice(lock_holders),
            )
            for event_id in range(260)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    verdicts = ["fault", "genuine", "Fault", "", None]
    reviews = [
        (review_id, rng.randint(1, 1000), rng.choice(verdicts))
        for review_id in range(400)
    ]
    return tables | {"reading_reviews": reviews}
