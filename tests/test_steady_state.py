"""Test that batch cost does not grow with history: old day partitions are not read and old batches are not listed."""

import re
from collections.abc import Callable
from dataclasses import dataclass

import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from pulseward.storage import days, folders, keyed, logs
from pulseward.streaming.alerts import AlertChanges, LiveAlerts, ZoneMinutes
from pulseward.streaming.ingest import Ingest
from pulseward.streaming.job import StreamJob
from pulseward.streaming.liveness import (
    HeartbeatSessions,
    HeartbeatMonitor,
    UncoveredMessageDetector,
)
from tests.support import (
    at,
    make_heartbeat_payload,
    make_df,
    make_reading_payload,
    rows_of,
    started_together,
)

HISTORY_OFFSETS_S = [-86400 * day for day in range(7)]
TODAY, YESTERDAY = "2025-06-05", "2025-06-04"
ZONES = [("A", 501, 508)]


def readings(spark: SparkSession, seconds: list[int]) -> DataFrame:
    return make_df(
        spark,
        "readings",
        [(second, "501", at(second), 60 + second % 7 * 15) for second in seconds],
    )


def messages(spark: SparkSession, seconds: list[int]) -> DataFrame:
    rows = [
        (second, 1, "501", make_reading_payload("501", at(second), 80), at(second - 1))
        for second in seconds
    ]
    return make_df(spark, "reading_messages", rows)


def beats(spark: SparkSession, seconds: list[int]) -> DataFrame:
    return make_df(
        spark,
        "heartbeat_messages",
        [
            (second, 1, make_heartbeat_payload("master"), at(second))
            for second in seconds
        ],
    )


def watch(spark: SparkSession, root: str) -> HeartbeatMonitor:
    return HeartbeatMonitor(
        spark,
        root,
        make_df(
            spark, "consumer_clusters", [(1, at(min(HISTORY_OFFSETS_S)), None, None)]
        ),
    )


@dataclass
class SteadyStateCase:
    job: Callable[[SparkSession, str], StreamJob]
    rows: Callable[[SparkSession, list[int]], DataFrame]
    days: tuple[str, ...] = (TODAY,)
    idle: bool = False


CASES = {
    "live_alerts": SteadyStateCase(LiveAlerts, readings, (YESTERDAY, TODAY)),
    "alert_changes": SteadyStateCase(AlertChanges, readings),
    "zone_minutes": SteadyStateCase(
        lambda spark, root: ZoneMinutes(spark, root, make_df(spark, "zones", ZONES)),
        readings,
    ),
    "sessions": SteadyStateCase(HeartbeatSessions, beats),
    "watch": SteadyStateCase(watch, beats),
    "idle_watch": SteadyStateCase(watch, beats, (), idle=True),
    "uncovered": SteadyStateCase(
        UncoveredMessageDetector,
        lambda *args: UncoveredMessageDetector.both_topics(
            messages(*args), beats(*args)
        ),
    ),
    "ingest": SteadyStateCase(lambda spark, root: Ingest(spark, root, {}), messages),
}


@pytest.fixture(scope="module")
def days_opened(request, spark, tmp_path_factory):
    read_paths = []
    original_parquet = DataFrameReader.parquet
    base_dir = tmp_path_factory.mktemp("steady")

    def run_case(name: str) -> tuple[str, ...]:
        case = CASES[name]
        job = CASES[name].job(spark, str(base_dir / name))
        job.handle(job.prepare(case.rows(spark, HISTORY_OFFSETS_S)), 0)
        start_index = len(read_paths)
        if case.idle:
            job.tick(at(30))
        else:
            job.handle(job.prepare(case.rows(spark, [30])), 1)
        job_paths = " ".join(
            path for path in read_paths[start_index:] if path.startswith(f"{job.root}/")
        )
        return tuple(sorted(set(re.findall(r"day=([\d-]+)", job_paths))))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrameReader,
            "parquet",
            lambda reader, *paths: read_paths.extend(paths)
            or original_parquet(reader, *paths),
        )
        with started_together(request, run_case, "name") as get_result:
            yield get_result


@pytest.mark.parametrize("name", CASES)
def test_on_time_row_reads_only_partitions_in_lookback_range(days_opened, name):
    assert days_opened(name) == CASES[name].days


def test_live_alerts_read_hourly_panes_between_range_boundaries(spark, tmp_path):
    pane_counts = []

    class InstrumentedLiveAlerts(LiveAlerts):
        def _read_panes(self, *bounds) -> DataFrame:
            panes_df = super()._read_panes(*bounds)
            pane_counts.append(panes_df.count())
            return panes_df

    # Readings fall on each full hour and just before it, to cover both sides of every boundary.
    job = InstrumentedLiveAlerts(spark, str(tmp_path))
    history = [
        second - offset for second in range(-86400, 601, 300) for offset in (0, 1)
    ]
    for batch_id, seconds in enumerate([history, [897]]):
        job.handle(readings(spark, seconds), batch_id)
    rates = [
        60 + second % 7 * 15 for second in [*history, 897, 897] if second >= 900 - 86400
    ]
    expected = (len(rates), pytest.approx(sum(rates) / len(rates)))
    assert rows_of(job.alerts.read(), "tick_ts", "n", "avg_hr")[-1] == (
        at(900),
        *expected,
    )
    assert rows_of(job.board(at(900)), "n", "avg_hr") == [expected]
    assert max(pane_counts[1:]) < len(history) / 10
    batch_pane_count, board_pane_count = pane_counts[-2:]
    assert max(batch_pane_count, board_pane_count) < len(history) / 10


def test_file_listing_stays_bounded_and_second_reader_sees_latest_version(
    spark, tmp_path, monkeypatch
):
    listing_counts = []

    def list_and_count_children(session: SparkSession, path: str) -> list[str]:
        listing_counts[-1] += len(names := folders.children(session, path))
        return names

    monkeypatch.setattr(keyed, "COMPACT_AFTER_CHANGES", 2)
    for module in (keyed, days):
        monkeypatch.setattr(module, "children", list_and_count_children)
    writer, reader = (
        keyed.DayPartitionedTable(
            spark, str(tmp_path), "ts timestamp, n int", ["ts"], "ts"
        )
        for _ in range(2)
    )
    for version in range(10):
        listing_counts.append(0)
        writer.upsert(make_df(spark, writer.schema, [(at(0), version)]), 3 * version)
        assert rows_of(reader.read(), "n") == [(version,)]
    assert listing_counts[-2:] == listing_counts[4:6]


def test_batch_log_compacts_completed_segments_and_stays_idempotent(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "BATCHES_PER_SEGMENT", 2)
    log = logs.BatchLog(spark, str(tmp_path), "id bigint")
    batch_ids = [0, -1, 1, 5, 6, -2]
    assert all(
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
        for batch_id in batch_ids
    )
    assert not any(log.append(spark.range(1), batch_id) for batch_id in batch_ids)
    assert rows_of(log.read()) == [(batch_id,) for batch_id in sorted(batch_ids)]
    assert [int(folder[-10:]) for folder in log.superseded()] == [0, 1, 5]
    assert not any(
        folder in path
        for folder in log.superseded()
        for path in log.read().inputFiles()
    )
