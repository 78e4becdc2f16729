"""Tests that jobs avoid redundant scans and recomputation, including on edge cases.

All messages, including the malformed ones, are synthetic.
"""

import logging
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.operators import lookups
from pulseward.plans.ingest import jobs
from pulseward.schemas import READINGS_SCHEMA
from pulseward.sinks.remote import StoreFactory, StoreSettings
from pulseward.sources.tables import read_table
from pulseward.storage import logs
from pulseward.storage.backlog import Backlog
from pulseward.streaming.alerts import AlertChanges
from pulseward.streaming.ingest import RoutedIngest, redeliver_to_mirrors
from tests.support import (
    TARGETS,
    at,
    make_df,
    get_physical_plan,
    make_reading_payload,
    rows_of,
    stage_figures,
    write_tables,
)


def make_readings_df(spark: SparkSession, offsets: range) -> DataFrame:
    return make_df(spark, "readings", [(seq, "501", at(seq), 80) for seq in offsets])


def make_message(
    seq: int, bed: str, delay_s: int = 0, cluster: int | None = 1
) -> tuple:
    return (seq, cluster, None, make_reading_payload(bed, at(0), 80), at(delay_s))


def count_rows_read(stages: list[dict[str, int]]) -> int:
    return sum(stage["read"] for stage in stages)


def power_cut(*_arguments):
    raise OSError("power cut")


class ReplicatedStores:
    """Two replica stores and their failed-write backlog. Some writes to store `b` are recorded as failed."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.backlog = Backlog(spark, root)
        self.stores = {
            name: logs.BatchLog(spark, f"{root}/{name}", READINGS_SCHEMA)
            for name in "ab"
        }

    def ingest(self, batch_id: int, offsets: range, n_missed: int) -> None:
        self.stores["a"].append(make_readings_df(self.spark, offsets), batch_id)
        self.stores["b"].append(
            make_readings_df(self.spark, offsets[n_missed:]), batch_id
        )
        failure_columns = {"target_name": F.lit("b"), "reason": F.lit("store down")}
        self.backlog.failed.append(
            make_readings_df(self.spark, offsets[:n_missed]).withColumns(
                failure_columns
            ),
            batch_id,
        )

    def redeliver(self) -> DataFrame:
        return redeliver_to_mirrors(self.backlog, self.stores)


@pytest.fixture
def mirrors(spark, tmp_path) -> ReplicatedStores:
    return ReplicatedStores(spark, str(tmp_path))


def test_redelivery_compares_stores_in_one_pass_and_returns_rows_without_shuffle(
    spark, mirrors
):
    mirrors.ingest(0, range(1000), n_missed=10)
    with stage_figures(spark) as stages:
        stored_df = mirrors.redeliver()
    assert rows_of(stored_df.filter("redelivered"), "target_name", "seq") == [
        ("b", seq) for seq in range(10)
    ]
    # Allow four reads per failed write: to find it, batch it, send it and mark it as delivered.
    assert count_rows_read(stages) <= stored_df.count() + 4 * 10
    assert "Exchange" not in get_physical_plan(stored_df)


def test_previously_redelivered_rows_count_as_stored_and_stay_flagged(
    mirrors, monkeypatch, caplog
):
    caplog.set_level(logging.INFO, "pulseward")
    monkeypatch.setattr(logs, "BATCHES_PER_SEGMENT", 1)
    mirrors.ingest(0, range(5), n_missed=1)
    mirrors.redeliver()
    mirrors.ingest(1, range(5, 10), n_missed=2)
    with monkeypatch.context() as patch:
        patch.setattr(mirrors.stores["b"], "append", power_cut)
        assert rows_of(mirrors.redeliver().filter("redelivered"), "seq") == [(0,)]
    for _ in range(2):
        stored_df = mirrors.redeliver()
        assert (stored_df.count(), rows_of(stored_df.filter("redelivered"), "seq")) == (
            20,
            [(0,), (5,), (6,)],
        )
    assert [record.args for record in caplog.records if "differed" in record.msg] == [
        (1, 0),
        (2, 2),
        (2, 0),
        (0, 0),
    ]


def test_messages_with_same_offset_share_redelivered_flag(spark, tmp_path):
    same_offset = [make_message(1, "early"), make_message(1, "late", 60)]
    duplicates = [make_message(2, "", 60)] * 2
    input_dir = write_tables(
        tmp_path,
        write_targets=TARGETS[:2],
        reading_messages=[
            *same_offset,
            *duplicates,
            make_message(3, "stray", 60, cluster=None),
            (4, 1, None, None, at(60)),
        ],
        service_probes=[
            (1, 1, "influxdb-master", "port", at(30), None, None, None, None)
        ],
    )
    expected_rows = [(1, "early"), (1, "late"), (2, ""), (3, "stray")]
    assert rows_of(
        jobs.redeliver_failed_writes(spark, input_dir),
        "target_name",
        "seq",
        "bed_number",
        "redelivered",
    ) == [
        *(("influxdb-master", seq, bed, seq < 3) for seq, bed in expected_rows),
        *(("influxdb-standby1", seq, bed, False) for seq, bed in expected_rows),
    ]


def test_alert_changes_skip_state_scan_on_first_batch_and_scan_once_afterwards(
    spark, tmp_path
):
    job = AlertChanges(spark, str(tmp_path))
    n_minutes = 2000
    with stage_figures(spark) as first_batch_stages:
        job.handle(make_readings_df(spark, range(0, 60 * n_minutes, 60)), 0)
    with stage_figures(spark) as late_batch_stages:
        job.handle(make_df(spark, "readings", [(-1, "501", at(1), 200)]), 1)
    assert rows_of(job.changes.read(), "minute_start", "level") == [
        (at(0), "critical"),
        (at(60), "normal"),
    ]
    assert (
        count_rows_read(first_batch_stages) // n_minutes,
        count_rows_read(late_batch_stages) // n_minutes,
    ) == (0, 1)


@pytest.mark.parametrize("broadcast_bytes", [lookups.MAX_BROADCAST_BYTES, -1])
def test_alert_changes_handle_multiple_days_nulls_and_batch_retries(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", broadcast_bytes)
    job = AlertChanges(spark, str(tmp_path))
    day_s = 86400

    def crash_and_retry_batch(rows: list[tuple], batch_id: int) -> list[tuple]:
        batch_df = make_df(spark, "readings", [(0, *row) for row in rows])
        with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
            patch.setattr(job.levels, "upsert", power_cut)
            job.handle(batch_df, batch_id)
        job.handle(batch_df, batch_id)
        return rows_of(
            job.changes.read(), "minute_start", "avg_hr", "previous_level", "level"
        )

    rows_with_nulls = [(None, at(0), 130), ("", None, 130), ("", at(0), None)]
    job.handle(make_df(spark, "readings", [(0, *row) for row in rows_with_nulls]), 0)
    rates = [
        (0, 80),
        (60, 80),
        (day_s, 70),
        (day_s, 130),
        (day_s, 130),
        (3 * day_s, 110),
    ]
    assert crash_and_retry_batch(
        [*rows_with_nulls, *(("", at(offset_s), rate) for offset_s, rate in rates)], 1
    ) == [(at(day_s), 110, "normal", "elevated")]
    assert (
        crash_and_retry_batch([("", at(day_s), 70), ("", at(3 * day_s), 90)], 2) == []
    )
    assert rows_of(job.levels.read()) == [("", "normal")]


def make_routed_ingest(
    spark: SparkSession, base_dir: Path, clusters: list[tuple]
) -> RoutedIngest:
    """Build an ingest job whose point store always returns HTTP 503 and whose SQL store accepts all rows that fit its schema."""
    targets = [("live", "points", "influxdb", 1), ("live", "rows", "baseline", 2)]
    input_dir = write_tables(
        base_dir / "in", write_targets=targets, consumer_clusters=clusters
    )
    settings = dict.fromkeys(["points", "rows"], StoreSettings("http://store.invalid"))
    store_factory = StoreFactory(
        settings,
        lambda *_: lambda _body: 503,
        lambda *_: SimpleNamespace(append=rows_of),
    )
    config_dfs = (
        read_table(spark, input_dir, name)
        for name in ("consumer_clusters", "write_targets")
    )
    return RoutedIngest(spark, str(base_dir / "out"), store_factory, *config_dfs)


def process_batch(job: RoutedIngest, messages: list[tuple], batch_id: int) -> None:
    job.handle(job.prepare(make_df(job.spark, "reading_messages", messages)), batch_id)


def test_routed_batch_does_not_read_config_tables(spark, tmp_path):
    job = make_routed_ingest(spark, tmp_path, [(1, at(0), None, None)])
    n_messages = 1000
    # Empty the config tables so that messages can only be sent through precomputed routes.
    write_tables(tmp_path / "in")
    process_batch(job, [make_message(seq, "501") for seq in range(n_messages)], 0)
    assert (
        job.counters().failed_writes == job.backlog.failed.read().count() == n_messages
    )


def test_cluster_listed_twice_sends_twice_but_counts_each_message_once(spark, tmp_path):
    clusters = [
        (1, at(0), None, None),
        (1, at(0), "live", "BASELINE"),
        (None, at(0), None, None),
    ]
    undeliverable = [
        make_message(3, "501", cluster=None),
        make_message(4, "501", cluster=9),
        (5, 1, None, None, at(0)),
    ]
    for batch_id, messages in enumerate(
        [
            undeliverable,
            [make_message(1, ""), make_message(1, ""), make_message(2, "eleven long")],
        ]
    ):
        restarted_job = make_routed_ingest(spark, tmp_path, clusters)
        process_batch(restarted_job, messages, batch_id)
    assert rows_of(restarted_job.backlog.failed.read(), "seq", "reason") == sorted(
        [(1, "HTTP 503"), (2, "HTTP 503"), (2, "bed id too long")] * 2
    )
    assert rows_of(
        restarted_job.totals(), "cluster_id", "received", "invalid", "failed_writes"
    ) == [(None, 1, 0, 0), (1, 2, 1, 6), (9, 1, 0, 0)]
