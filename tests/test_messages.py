"""Test validation of reading and heartbeat messages. All payloads, including corrupted ones, are synthetic."""

import json
import re
from datetime import UTC, datetime
from random import Random

from pulseward.operators.heartbeats import decode_beats
from pulseward.operators.messages import (
    dead_letters,
    decode_messages,
    extract_valid_readings,
)
from pulseward.sources.topics import from_kafka_records
from tests.support import at, make_df, make_reading_payload, rows_of

TIMESTAMP_JSON = '"2025-06-05T12:00:00Z"'


def make_messages_df(spark, payloads):
    return make_df(
        spark,
        "reading_messages",
        [(seq, 1, None, payload, at(0)) for seq, payload in enumerate(payloads)],
    )


def make_payload(bed='"501"', time=TIMESTAMP_JSON, rate="80", extra="") -> bytes:
    return f'{{"bed_number": {bed}, "timestamp": {time}, "heart_rate": {rate}{extra}}}'.encode()


def test_reject_reason_is_first_failed_validation(spark):
    cases = {
        make_payload(): None,
        make_payload(bed="501"): None,
        make_payload(time='"0001-01-01T00:00:00"'): None,
        make_payload(bed='""', rate="-2147483648"): None,
        make_payload(extra=', "note": {"a": 1, "a": 2}'): None,
        make_payload(rate='"x"', extra=', "heart_rate": 81'): None,
        b"\t" + make_payload() + b"\r\n": None,
        b"\xff" + make_payload(): "bad_encoding",
        None: "bad_json",
        b"null": "bad_json",
        make_payload() + b" again": "bad_json",
        make_payload() + b"]": "bad_json",
        make_payload() + b"," + make_payload(): "bad_json",
        b"[" + make_payload() + b"]": "bad_json",
        make_payload().replace(b'"', b"'"): "bad_json",
        make_payload(rate="NaN"): "bad_json",
        make_payload(rate="080"): "bad_json",
        make_payload(bed='"tab\tinside"'): "bad_json",
        make_payload(bed="null").replace(b"heart_rate", b"Heart_Rate"): "missing_key",
        make_payload(bed="null", rate="null"): "bad_bed",
        make_payload(bed="2147483648"): "bad_bed",
        make_payload(bed='{"a": 1, "a": 2}'): "bad_bed",
        make_payload(rate='"80"', time="null"): "bad_rate",
        make_payload(rate="80.0"): "bad_rate",
        make_payload(rate="8e1"): "bad_rate",
        make_payload(extra=', "heart_rate": null'): "bad_rate",
        make_payload(time='"12:00"'): "bad_time",
        make_payload(time="1749118028131"): "bad_time",
        make_payload(time='"9999-12-31T23:00:00-01:00"'): None,
        make_payload(time='"0001-01-01T00:00:00+01:00"'): None,
    }
    reasons = rows_of(
        decode_messages(make_messages_df(spark, cases)), "seq", "reject_reason"
    )
    assert dict(zip(cases, (reason for _, reason in reasons), strict=True)) == cases


def reference_decode(payload: bytes) -> tuple:
    """Decode and validate a payload in plain Python, returning (bed, timestamp, rate, reject reason)."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    def is_int32(value) -> bool:
        return type(value) is int and -(2**31) <= value < 2**31

    reason = "bad_encoding"
    try:
        text = payload.decode()
        reason = "bad_json"
        body = json.loads(text, parse_constant=reject_constant)
        assert isinstance(body, dict)
        reason = "missing_key"
        bed = body["bed_number"]
        time = body["timestamp"]
        rate = body["heart_rate"]
        reason = "bad_bed"
        assert isinstance(bed, str) or is_int32(bed)
        reason = "bad_rate"
        assert is_int32(rate)
        reason = "bad_time"
        assert re.fullmatch(
            r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d{1,9})?(Z|[+-]\d\d:[0-5]\d)?", time
        )
        ts = datetime.fromisoformat(time)
    except (ValueError, KeyError, TypeError, AssertionError):
        return None, None, None, reason
    return (
        str(bed),
        ts.replace(tzinfo=ts.tzinfo or UTC, microsecond=ts.microsecond // 1000 * 1000),
        rate,
        None,
    )


def test_decoding_fuzzed_payloads_matches_strict_reference_parser(spark):
    rng = Random(5)
    seed_payloads = [
        make_reading_payload("501", at(0.123456), 80),
        make_payload(extra=', "bed_number": "\\u00e4", "x": [1, {"y": null}]'),
    ]
    tokens = [
        b"",
        *(bytes([byte]) for byte in b'"\\,:{}[] 019.-eZ\n\xc3'),
        b"null",
        b'""',
        b'\\"',
    ]

    def make_fuzzed_payload() -> bytes:
        payload = rng.choice(seed_payloads)
        for _ in range(rng.randint(1, 3)):
            position = rng.randrange(len(payload) + 1)
            payload = (
                payload[:position]
                + rng.choice(tokens)
                + payload[position + rng.randint(0, 1) :]
            )
        return payload

    payloads = [make_fuzzed_payload() for _ in range(20_000)]
    decoded = rows_of(
        decode_messages(make_messages_df(spark, payloads)),
        "seq",
        "bed_number",
        "ts",
        "heart_rate",
        "reject_reason",
    )
    assert [
        (payloads[seq], *row)
        for seq, *row in decoded
        if tuple(row) != reference_decode(payloads[seq])
    ] == []


def test_messages_split_into_readings_and_dead_letters_with_original_payload(spark):
    messages = make_messages_df(
        spark, [make_payload(time='"2025-06-05T14:00:00.123999+02:00"'), b"\xff", None]
    )
    assert rows_of(extract_valid_readings(messages.union(messages))) == [
        (0, "501", at(0.123), 80)
    ]
    assert rows_of(dead_letters(decode_messages(messages)), "seq", "payload") == [
        (1, b"\xff"),
        (2, None),
    ]


def test_heartbeat_uses_receive_time_and_tolerates_invalid_timestamp(spark):
    payloads = [
        b'{"consumer_id": "master", "timestamp": "2025-06-05T11:59:00Z"}',
        b'{"timestamp": 7, "consumer_id": "standby\\u0032"}',
        b'{"consumer_id": "master "}',
        b'{"consumer_id": "master"}}',
    ]
    heartbeats = rows_of(
        decode_beats(make_messages_df(spark, payloads)), "consumer_id", "ts", "sent_at"
    )
    assert heartbeats == [("master", at(0), at(-60)), ("standby2", at(0), None)]


def test_kafka_record_seq_is_unique_across_partitions(spark):
    schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    records = make_df(
        spark,
        schema,
        [
            (b"501", make_payload(), partition, offset, at(1))
            for partition in (0, 1)
            for offset in (0, 1)
        ],
    )
    readings = extract_valid_readings(
        from_kafka_records(records, cluster_id=7),
        "cluster_id",
        "msg_key",
        "received_at",
    )
    assert rows_of(readings) == [
        (seq, "501", at(0), 80, 7, "501", at(1)) for seq in (0, 1, 1024, 1025)
    ]
