"""Test dashboard rules against hand-computed cases and time series jobs against plain Python implementations."""

import json
import math
from itertools import groupby, pairwise

import pytest

from pulseward.plans.stores.jobs import write_daily_store
from pulseward.plans.ward import jobs
from tests.support import (
    at,
    make_reading_payload,
    rows_of,
    read_series_by_bed,
    read_part_file_lines,
    write_tables,
)

ZONES = [("Corner A", 501, 502), ("Corner B", 502, 504)]


def test_bed_alerts_count_last_minute_twice_unless_overlap_is_disabled(spark, tmp_path):
    input_dir = write_tables(
        tmp_path,
        readings=[(1, "502a", at(-1800), 70), (2, "502a", at(-10), 130)],
        zones=ZONES,
    )
    assert rows_of(jobs.bed_alerts(spark, input_dir)) == [
        ("501", "Corner A", 0, 0.0, "normal"),
        ("502", "Corner A", 0, 0.0, "normal"),
        ("502a", "Corner A", 3, 110.0, "elevated"),
        ("503", "Corner B", 0, 0.0, "normal"),
        ("504", "Corner B", 0, 0.0, "normal"),
    ]
    assert ("502a", "Corner A", 2, 100.0, "normal") in rows_of(
        jobs.bed_alerts(spark, input_dir, overlap=False)
    )


def test_chart_series_range_is_start_inclusive_and_end_exclusive(spark, tmp_path):
    bed = 'x" or true'
    readings = [
        (1, bed, at(-3601), 60),
        (2, bed, at(-3600), 61),
        (3, bed, at(0), 62),
        (4, "x", at(-5), 63),
    ]
    input_dir = write_tables(tmp_path, readings=readings)
    assert rows_of(
        jobs.chart_series(spark, input_dir, bed=bed, range_label="3h"), "heart_rate"
    ) == [(61,)]
    with pytest.raises(ValueError, match="bed is required"):
        jobs.chart_series(spark, input_dir, bed="")


def test_chart_downsample_matches_between_daily_store_and_source_table(
    spark, odd_dir, tmp_path
):
    write_daily_store(spark, odd_dir, out_dir=str(tmp_path))
    store_chart_df = jobs.chart_downsample(spark, "", store=str(tmp_path / "store"))
    assert rows_of(store_chart_df) == rows_of(jobs.chart_downsample(spark, odd_dir))


def test_select_beds_sorts_checked_beds_numerically_with_manual_entry_last(
    spark, tmp_path
):
    requests = [
        (1, at(0), "1h", ["Corner A"], ["1000", "99", "501"], " 7 "),
        (2, at(0), "1h", ["Attic"], ["", None], " "),
    ]
    input_dir = write_tables(tmp_path / "in", ward_requests=requests, zones=ZONES)
    selected_df = jobs.select_beds(spark, input_dir, out_dir=str(tmp_path / "out"))
    assert rows_of(selected_df, "bed_position", "bed_number") == list(
        enumerate(["99", "501", "502", "1000", "7"], 1)
    )
    assert rows_of(spark.read.parquet(str(tmp_path / "out/errors"))) == [
        (2, "no bed selected")
    ]


def test_every_request_appears_in_either_results_or_errors(spark, odd_dir, tmp_path):
    result_ids = rows_of(
        jobs.select_beds(spark, odd_dir, out_dir=str(tmp_path))
        .select("request_id")
        .distinct()
    )
    error_ids = rows_of(spark.read.parquet(str(tmp_path / "errors")), "request_id")
    assert error_ids
    assert sorted(result_ids + error_ids) == rows_of(
        spark.read.parquet(f"{odd_dir}/ward_requests.parquet"), "request_id"
    )


def test_series_response_nests_real_time_and_historical_for_custom_time_range(
    spark, tmp_path
):
    bed = 'a"}'
    readings = [
        (1, bed, at(-30), 80),
        (2, bed, at(-40.5), 70),
        (3, bed, at(-7000), 60),
        (4, "quiet", at(-9e5), 60),
    ]
    jobs.bed_series_response(
        spark,
        write_tables(tmp_path, readings=readings),
        out_dir=str(tmp_path),
        as_of=at(30),
        range_label="2h",
    )
    latest_point = {"timestamp": "2025-06-05T11:59:30+00:00", "value": 80}
    earlier_points = [
        {"timestamp": "2025-06-05T10:03:20+00:00", "value": 60},
        {"timestamp": "2025-06-05T11:59:19.500000+00:00", "value": 70},
    ]
    assert [
        json.loads(line)
        for line in sorted(read_part_file_lines(tmp_path / "responses"))
    ] == [
        {
            "bed_number": bed,
            "real_time": [latest_point],
            "historical": [*earlier_points, latest_point],
        },
        {"bed_number": "quiet", "real_time": [], "historical": []},
    ]


def test_end_to_end_alert_pipeline_is_idempotent(spark, tmp_path):
    payloads = [
        make_reading_payload("501", at(-90), 80),
        make_reading_payload("501", at(-90), 130),
        b"broken",
    ]
    messages = [(seq, 1, "501", payload, at(0)) for seq, payload in enumerate(payloads)]
    input_dir = write_tables(tmp_path / "in", reading_messages=messages, zones=ZONES)
    for _ in range(2):
        alerts_df = jobs.topic_to_ward_alerts(
            spark, input_dir, out_dir=str(tmp_path / "out")
        )
        assert rows_of(alerts_df) == [("501", "Corner A", 1, 130.0, "critical")]
    assert rows_of(
        spark.read.parquet(str(tmp_path / "out/dead_letters/changes/*/*")),
        "seq",
        "payload",
    ) == [(2, b"broken")]


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_smoothed_heart_rate_matches_sequential_ewma(
    request, spark, monkeypatch, folder
):
    monkeypatch.setattr("pulseward.operators.ordered.MAX_ROWS_PER_SLICE", 64)
    input_dir = request.getfixturevalue(folder)
    smoothed = {
        (bed, ts): value
        for bed, ts, _, value in rows_of(jobs.smoothed_heart_rate(spark, input_dir))
    }
    for bed, series in read_series_by_bed(input_dir).items():
        prev_ts = None
        ewma = 0.0
        min_rate = math.inf
        max_rate = 0
        for ts, rate in (point for point in series if point[1] > 0):
            alpha = (
                -math.expm1(-(ts - prev_ts).total_seconds() / 60) if prev_ts else 1.0
            )
            decay = math.exp(-(ts - prev_ts).total_seconds() / 60) if prev_ts else 0.0
            prev_ts = ts
            ewma = decay * ewma + alpha * rate
            min_rate = min(min_rate, rate)
            max_rate = max(max_rate, rate)
            value = smoothed.pop((bed, ts))
            assert math.isclose(value, ewma, rel_tol=1e-11)
            assert min_rate <= value <= max_rate
    assert not smoothed


def max_interpolation_error(line: list[tuple]) -> float:
    (start_ts, start_rate), (end_ts, end_rate) = line[0], line[-1]
    return max(
        abs(
            start_rate
            + (end_rate - start_rate) * ((ts - start_ts) / (end_ts - start_ts))
            - rate
        )
        for ts, rate in line
    )


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_chart_simplify_stays_within_tolerance_without_redundant_points(
    request, spark, folder
):
    input_dir = request.getfixturevalue(folder)
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rows = rows_of(jobs.chart_simplify(session, input_dir))
    retained_points = set(rows)
    assert len(retained_points) == len(rows)
    for bed, series in read_series_by_bed(input_dir).items():
        last_day_points = (point for point in series if at(-86400) <= point[0] < at(0))
        for hour_points in (
            list(points)
            for _, points in groupby(last_day_points, lambda point: point[0].hour)
        ):
            vertex_indices = [
                index
                for index, point in enumerate(hour_points)
                if (bed, *point) in retained_points
            ]
            retained_points -= {(bed, *point) for point in hour_points}
            assert (vertex_indices[0], vertex_indices[-1]) == (0, len(hour_points) - 1)
            assert all(
                max_interpolation_error(hour_points[a : b + 1]) <= 5 + 1e-6
                for a, b in pairwise(vertex_indices)
            )
            assert all(
                max_interpolation_error(hour_points[a : b + 1]) >= 5
                for a, b in zip(vertex_indices, vertex_indices[2:], strict=False)
            )
    assert not retained_points


def test_overlapping_zones_of_any_width_resolve_by_lowest_start_then_name(
    spark, tmp_path
):
    zones = [
        ("wide", 40, 10**12),
        ("b", 30, 45),
        ("a", 30, 33),
        ("inside", 500, 508),
        ("top", 2**62, 2**63 - 1),
    ]
    expected_zones = {
        "29": "Other",
        "33": "a",
        "45x": "b",
        "501": "wide",
        str(10**12): "wide",
        str(10**12 + 1): "Other",
    }
    expected_zones |= {"0": "from below", str(2**63 - 1): "top"}
    readings = [(seq, bed, at(0), 80) for seq, bed in enumerate(expected_zones)]
    input_dir = write_tables(
        tmp_path,
        zones=[*zones, ("from below", -(2**63), 3), ("reversed", 35, 1)],
        readings=readings,
    )
    assert (
        dict(rows_of(jobs.assign_zone(spark, input_dir), "bed_number", "zone_name"))
        == expected_zones
    )
