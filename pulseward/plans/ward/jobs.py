"""Jobs for the ward dashboard: bed selection, time series, alerts and zones.

Jobs that accept `store` can read a daily store instead of the `readings` table, pruning out-of-range day partitions.
"""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.functions.times import DAY, HOUR, MINUTE, SECOND, timestamp_literal
from pulseward.operators import alerts, charts, selection, series
from pulseward.operators.frames import union_by_name
from pulseward.operators.points import (
    get_latest_points,
    get_recent_points,
    get_recent_points_for_all_beds,
)
from pulseward.operators.zones import with_zone, explode_zone_beds
from pulseward.plans.common import SNAPSHOT_TIME, read_message_stream, get_output_folder
from pulseward.rules import MAX_RANGE, REAL_TIME_SPAN, parse_range_label
from pulseward.sinks.files import set_aside
from pulseward.sources.tables import read_table, stream_table
from pulseward.storage.daily import DailyStore
from pulseward.storage.folders import materialize
from pulseward.storage.keyed import KeyedTable
from pulseward.streaming.alerts import (
    AlertChanges,
    LiveAlerts,
    ZoneMinutes,
    floor_to_tick,
)
from pulseward.streaming.readings import PointIngest

log = logging.getLogger(__name__)

ZONED_LEVELS_SCHEMA = (
    "bed_number string, zone_name string, n bigint, avg_hr double, level string"
)


def _read_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_latest_points(read_table(spark, data_dir, "readings"))


def _read_recent_points(
    spark: SparkSession,
    data_dir: str,
    store: str | None,
    span: timedelta,
    as_of: datetime,
) -> DataFrame:
    readings = (
        DailyStore(spark, store).read_trailing(span, as_of)
        if store
        else read_table(spark, data_dir, "readings")
    )
    return get_recent_points(readings, span, as_of)


def _read_selected_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    return selection.resolve_selected_beds(
        read_table(spark, data_dir, "ward_requests"),
        read_table(spark, data_dir, "zones"),
    )


def _compute_request_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    time_filter = selection.build_time_range_filter(
        read_table(spark, data_dir, "ward_requests")
    )
    points = get_latest_points(
        read_table(spark, data_dir, "readings").filter(time_filter)
    )
    return alerts.request_levels(_read_selected_beds(spark, data_dir), points)


def _report_empty_requests(spark: SparkSession, data_dir: str, out: str) -> None:
    empty = selection.find_empty_requests(
        read_table(spark, data_dir, "ward_requests"),
        read_table(spark, data_dir, "zones"),
    )
    set_aside(
        empty.withColumn("error", F.lit("no bed selected")),
        f"{out}/errors",
        "requests that select no bed",
    )


def bed_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    range_label: str = "24h",
    overlap: bool = True,
) -> DataFrame:
    """Return each bed's alert level and zone.

    Beds that appear only in a zone definition are included as normal, with `n` set to 0.
    """
    zones = read_table(spark, data_dir, "zones")
    span = parse_range_label(range_label)
    points = get_recent_points_for_all_beds(
        read_table(spark, data_dir, "readings"), span, as_of
    )
    levels = alerts.bed_levels(
        union_by_name([points, explode_zone_beds(zones)]), span, as_of, overlap=overlap
    )
    return with_zone(levels, zones).select(
        "bed_number", "zone_name", "n", "avg_hr", "level"
    )


def alerts_all_ranges(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Compute each bed's alert level for all five ranges, with and without double-counting the last minute."""
    points = get_recent_points_for_all_beds(
        read_table(spark, data_dir, "readings"), MAX_RANGE, as_of
    )
    return alerts.levels_for_all_ranges(points, as_of)


def zone_alert_rollup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Count each zone's critical, elevated, normal and silent beds over 24 hours, and identify its worst bed."""
    points = get_recent_points_for_all_beds(
        read_table(spark, data_dir, "readings"), DAY, as_of
    )
    return alerts.zone_rollup(
        with_zone(
            alerts.bed_levels(points, DAY, as_of), read_table(spark, data_dir, "zones")
        )
    )


def assign_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each reading with its bed's zone."""
    readings = read_table(spark, data_dir, "readings").select("seq", "bed_number")
    return with_zone(readings, read_table(spark, data_dir, "zones"), salt="seq")


def select_beds(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Expand each request into its ordered list of distinct beds. Empty requests are written to `errors`."""
    _report_empty_requests(
        spark, data_dir, get_output_folder(spark, out_dir, "select_beds")
    )
    selected_beds = selection.with_bed_position(_read_selected_beds(spark, data_dir))
    return selected_beds.select(
        "request_id", "bed_number", "bed_position", "typed_only"
    )


def readings_for_beds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the stored readings to beds selected by at least one request."""
    readings, requests, zones = (
        read_table(spark, data_dir, name)
        for name in ("readings", "ward_requests", "zones")
    )
    return selection.filter_to_selected_beds(readings, requests, zones)


def ward_dashboard_alerts(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Compute the alert level of each selected bed per request. Empty requests are written to `errors`."""
    out = get_output_folder(spark, out_dir, "ward_dashboard_alerts")
    report_errors = partial(_report_empty_requests, spark, data_dir, out)
    levels, _ = run_concurrently(
        spark, partial(_compute_request_levels, spark, data_dir), report_errors
    )
    return levels.select(
        "request_id", "bed_number", "range_hours", "n", "avg_hr", "level"
    )


def alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each request's alert banner, listing its critical and elevated beds in selection order."""
    return alerts.build_alert_banners(_compute_request_levels(spark, data_dir))


def bed_history(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Fetch the trailing history of each manually entered bed, for each requested range."""
    requests = read_table(spark, data_dir, "ward_requests")
    log.info(
        "requests without a typed bed: %d",
        requests.filter(selection.get_entered_bed().isNull()).count(),
    )
    return charts.manual_bed_histories(
        read_table(spark, data_dir, "readings"), requests, as_of
    )


def bed_realtime(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    store: str | None = None,
) -> DataFrame:
    """Fetch the last minute of readings for each bed."""
    return charts.with_age(
        _read_recent_points(spark, data_dir, store, REAL_TIME_SPAN, as_of), as_of
    )


def bed_series_response(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    range_label: str = "1h",
) -> DataFrame:
    """Build each bed's series response and write it to `responses` as JSON Lines."""
    out = get_output_folder(spark, out_dir, "bed_series_response")
    points = get_recent_points_for_all_beds(
        read_table(spark, data_dir, "readings"), parse_range_label(range_label), as_of
    )
    responses = materialize(
        charts.build_series_responses(points, as_of), f"{out}/series"
    )
    responses.select(charts.response_document()).write.text(f"{out}/responses")
    return responses


def chart_series(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    range_label: str = "24h",
    bed: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """Merge historical and real-time points into one chart series per bed, optionally filtered to `bed`."""
    points = _read_recent_points(
        spark, data_dir, store, parse_range_label(range_label), as_of
    )
    return charts.merge_series(
        points if bed is None else charts.filter_by_bed(points, bed), as_of
    )


def chart_downsample(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    step_minutes: int = 5,
    store: str | None = None,
) -> DataFrame:
    """Downsample each bed's 24-hour series into time buckets, preserving minimum and maximum values."""
    return charts.downsample(
        _read_recent_points(spark, data_dir, store, DAY, as_of), step_minutes * MINUTE
    )


def chart_simplify(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = SNAPSHOT_TIME,
    tolerance: int = 5,
    store: str | None = None,
) -> DataFrame:
    """Simplify each bed's 24-hour series, keeping the line within `tolerance` bpm of every reading."""
    return charts.simplify_series(
        _read_recent_points(spark, data_dir, store, DAY, as_of), tolerance
    )


def alert_backtest(
    spark: SparkSession, data_dir: str, *, range_label: str = "1h"
) -> DataFrame:
    """Backtest the alert rule over the full history, returning each bed's level as of each of its points."""
    return alerts.backtest_alerts(
        _read_points(spark, data_dir), parse_range_label(range_label)
    )


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every continuous period in which a bed's heart rate stayed above the elevated threshold."""
    return alerts.find_alert_episodes(_read_points(spark, data_dir))


def episode_notice_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the alert episodes that no dashboard request showed, and compute the detection delay for the rest."""
    inputs = alerts.find_alert_episodes(
        _read_points(spark, data_dir)
    ), _read_selected_beds(spark, data_dir)
    return alerts.detection_delays(
        *run_concurrently(spark, *(partial(materialize, df) for df in inputs))
    )


def reading_gaps(
    spark: SparkSession, data_dir: str, *, as_of: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Find gaps of over an hour in the readings, during which a bed appeared normal only because data was missing."""
    return series.find_reading_gaps(
        read_table(spark, data_dir, "readings"), HOUR, as_of
    )


def smoothed_heart_rate(
    spark: SparkSession, data_dir: str, *, time_constant_s: int = 60
) -> DataFrame:
    """Smooth each bed's positive heart rates with a time-decayed exponential moving average."""
    return series.with_exponential_moving_average(
        _read_points(spark, data_dir).filter("heart_rate > 0"), time_constant_s * SECOND
    )


def topic_to_ward_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    range_label: str = "1h",
    topic: str | None = None,
) -> DataFrame:
    """Run the end-to-end pipeline: ingest the topic into a point store, then write each bed's alert level and zone.

    Rerunning with the same `out_dir` ingests only new messages and overwrites the `alerts` table.
    """
    out = get_output_folder(spark, out_dir, "topic_to_ward_alerts")
    ingest = PointIngest(spark, out)
    ingest.run(read_message_stream(spark, data_dir, "reading_messages", topic))
    levels = alerts.bed_levels(
        ingest.points.read(), parse_range_label(range_label), as_of
    )
    table = KeyedTable(spark, f"{out}/alerts", ZONED_LEVELS_SCHEMA, ["bed_number"])
    table.replace(with_zone(levels, read_table(spark, data_dir, "zones")))
    return table.read()


def live_alerts_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    range_label: str = "24h",
    follow_every_s: int | None = None,
) -> DataFrame:
    """Update each bed's alert level at the dashboard's five-second refresh interval.

    Returns the level after each refresh that has new readings.
    """
    job = LiveAlerts(
        spark,
        get_output_folder(spark, out_dir, "live_alerts_stream"),
        parse_range_label(range_label),
    )
    job.run(stream_table(spark, data_dir, "readings"), follow_every_s)
    return job.alerts.read()


def live_alert_board(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Update the live alerts, then return each bed's level at the last refresh using only the stored state."""
    job = LiveAlerts(spark, get_output_folder(spark, out_dir, "live_alert_board"))
    tick = floor_to_tick(as_of)
    job.run(stream_table(spark, data_dir, "readings"))
    return job.board(tick).select(
        "bed_number", timestamp_literal(tick).alias("tick_ts"), "n", "avg_hr", "level"
    )


def alert_changes_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Record a change event for each minute in which a bed's alert level differs from its previous level."""
    job = AlertChanges(spark, get_output_folder(spark, out_dir, "alert_changes_stream"))
    job.run(stream_table(spark, data_dir, "readings"), follow_every_s)
    return job.changes.read()


def zone_minute_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Maintain per-minute aggregates for each zone from the readings stream."""
    job = ZoneMinutes(
        spark,
        get_output_folder(spark, out_dir, "zone_minute_stream"),
        read_table(spark, data_dir, "zones"),
    )
    job.run(stream_table(spark, data_dir, "readings"), follow_every_s)
    return job.read()
