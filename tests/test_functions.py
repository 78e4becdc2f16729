"""Test column expressions on parsing and formatting edge cases."""

from datetime import UTC, date, datetime

import pytest

from pulseward.functions import levels, text, times, wire
from tests.support import at, make_df, rows_of


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, data_type: str, cases: dict):
        df = make_df(spark, f"value {data_type}", [(value,) for value in cases])
        assert dict(rows_of(df.select("value", column_fn("value")))) == cases

    return assert_cases


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_parse_iso_handles_offsets_and_truncates_to_microseconds(check):
    cases = {
        "2025-04-27T02:00:00.123999+02:00": utc(2025, 4, 27, 0, 0, 0, 123999),
        "2025-04-27 00:00:00.999999999": utc(2025, 4, 27, 0, 0, 0, 999999),
        "2025-04-27T00:00:00-00:30": utc(2025, 4, 27, 0, 30),
        "2025-04-27T23:59:00+23:59": utc(2025, 4, 27),
        "2024-02-29T00:00:00Z": utc(2024, 2, 29),
        "1969-12-31T23:59:59.5Z": utc(1969, 12, 31, 23, 59, 59, 500000),
    }
    check(times.parse_iso, "string", cases)


def test_parse_iso_returns_null_for_invalid_input(check):
    incomplete = [
        "",
        "2025",
        "12:00",
        "2025-04-27",
        "2025-04-27T00:00",
        "2025-4-27T00:00:00",
        None,
    ]
    out_of_range = [
        "2025-02-29T00:00:00",
        "2025-04-27T24:00:00",
        "2025-04-27T00:00:60",
        "0000-01-01T00:00:00",
    ]
    bad_suffixes = ["\n", " ", ".", ".1234567890", "z", "+0200", "+02:60", " UTC"]
    check(
        times.parse_iso,
        "string",
        dict.fromkeys(
            [
                *incomplete,
                *out_of_range,
                *(f"2025-04-27T00:00:00{suffix}" for suffix in bad_suffixes),
            ]
        ),
    )


def test_parse_stamp_accepts_only_valid_timestamps(check):
    cases = {
        "20250410T220922": utc(2025, 4, 10, 22, 9, 22),
        "20250431T220922": None,
        "20250410T240000": None,
        "": None,
    }
    check(times.parse_stamp, "string", cases)


def test_timestamps_are_formatted_in_utc_despite_session_dst_gap(check):
    dst_gap_ts = utc(2025, 9, 28, 3, 0)
    cases = {
        dst_gap_ts: "2025-09-28T03:00:00+00:00",
        at(-1.88): "2025-06-05T11:59:58.120000+00:00",
        utc(1969, 12, 31, 23, 59, 59, 1): "1969-12-31T23:59:59.000001+00:00",
    }
    check(times.iso_micros, "timestamp", cases)
    check(
        times.iso_millis,
        "timestamp",
        {
            at(0): "2025-06-05T12:00:00.000+00:00",
            at(-1e-6): "2025-06-05T11:59:59.999+00:00",
        },
    )


def test_utc_date_and_floor_time_round_down_before_and_after_epoch(check):
    pre_epoch_ts = utc(1969, 12, 31, 23, 59, 59, 999999)
    check(
        times.utc_date,
        "timestamp",
        {pre_epoch_ts: date(1969, 12, 31), utc(2025, 6, 5, 23, 59): date(2025, 6, 5)},
    )
    check(
        lambda name: times.floor_time(name, times.HOUR),
        "timestamp",
        {pre_epoch_ts: utc(1969, 12, 31, 23)},
    )


def test_number_parsers_accept_only_plain_decimals(check):
    invalid = ["nan", "1e3", "+7", "7.", ".5", " 7", "7\n", "٧", "", None]
    check(
        text.parse_number,
        "string",
        {"-0.50": -0.5, "007": 7.0, **dict.fromkeys(invalid)},
    )
    check(
        text.parse_integer,
        "string",
        {"-2147483648": -(2**31), "2147483648": None, "7.0": None, "007": 7},
    )


def test_extracts_leading_number_from_bed_id(check):
    cases = {
        " 510": 510,
        "0510": 510,
        "510a": 510,
        "a510": None,
        "-5": None,
        "9" * 25: None,
        "": None,
    }
    check(text.leading_number, "string", cases)


def test_whole_numbers_are_formatted_without_decimals(check):
    check(
        text.number_text,
        "double",
        {80.0: "80", 80.25: "80.25", 1e30: "1.0E30", float("inf"): "Infinity"},
    )


def test_alert_thresholds_are_exclusive(check):
    cases = {
        0.0: "normal",
        100.0: "normal",
        100.5: "elevated",
        120.0: "elevated",
        120.5: "critical",
    }
    check(levels.alert_level, "double", cases)


def test_unknown_range_defaults_to_one_hour(check):
    check(
        levels.range_hours,
        "string",
        {"24h": 24, "2h": 2, "3h": 1, "24H": 1, " 6h": 1, None: 1},
    )


def test_serializes_reading_to_wire_formats(spark):
    reading = make_df(
        spark, "readings", [(1, 'B 2,="\\\n', utc(2025, 4, 27, 0, 0, 0, 999000), 75)]
    )
    columns = (
        wire.format_point_line(),
        wire.format_metric_line(),
        wire.format_metric_line("ms"),
        wire.message_payload(),
    )
    assert rows_of(reading.select(*columns)) == [
        (
            r'heart_rate,bed_number=B\ 2\,\="\\n heart_rate=75i 1745712000999000000',
            r'heart_rate{bed="B 2,=\"\\\n"} 75 1745712000',
            r'heart_rate{bed="B 2,=\"\\\n"} 75 1745712000999',
            r'{"bed_number":"B 2,=\"\\\n","timestamp":"2025-04-27T00:00:00.999+00:00","heart_rate":75}',
        )
    ]


def test_line_formats_round_trip(spark):
    characters = ["", "\\", "n", "\n", " ", '"', "}", ","]
    beds = {a + b + c for a in characters for b in characters for c in characters}
    timestamps = [at(0), utc(1970, 1, 1), utc(1960, 1, 1), utc(2400, 1, 1)]
    readings = make_df(
        spark, "readings", [(1, bed, ts, -5) for bed in beds for ts in timestamps]
    ).drop("seq")
    for line, parse in [
        (wire.format_point_line(escape_backslash=True), wire.parse_point_line),
        (wire.format_metric_line(), wire.parse_metric_line),
    ]:
        assert rows_of(
            readings.select(line.alias("line")).select(*parse("line"))
        ) == rows_of(readings)


def test_rejects_unknown_time_unit(spark):
    with pytest.raises(ValueError, match="time unit"):
        wire.format_metric_line("ns")
