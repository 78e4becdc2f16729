"""Tests for the cost of processing a large batch, measured in shuffled rows."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from pulseward.operators import lookups
from pulseward.operators.routing import load_targets
from pulseward.streaming import throughput
from pulseward.streaming.alerts import LiveAlerts, ZoneMinutes
from pulseward.streaming.ingest import Ingest
from tests.support import (
    TARGETS,
    at,
    make_df,
    make_reading_payload,
    rows_of,
    stage_figures,
)

N_BEDS, N_MINUTES = 20, 300
N_READINGS = N_BEDS * N_MINUTES


def make_readings_df(spark: SparkSession, first_minute: int = 0) -> DataFrame:
    minutes = range(first_minute, first_minute + N_MINUTES)
    rows = [
        (minute * N_BEDS + bed, str(bed), at(60 * minute), 80)
        for minute in minutes
        for bed in range(N_BEDS)
    ]
    return make_df(spark, "readings", rows)


def count_shuffled_rows(stages: list[dict[str, int]]) -> int:
    return sum(stage["rows"] for stage in stages)


def test_live_alerts_aggregate_panes_without_row_explosion(spark, tmp_path):
    job = LiveAlerts(spark, str(tmp_path))
    with stage_figures(spark) as stages:
        job.handle(make_readings_df(spark), 0)
    assert rows_of(job.alerts.read().filter("bed_number = '7'"), "n") == [
        (n + 2,) for n in range(N_MINUTES)
    ]
    assert N_READINGS <= max(stage["rows"] for stage in stages) <= 2 * N_READINGS


def test_zone_aggregation_does_not_shuffle_a_row_per_bed_and_minute(spark, tmp_path):
    job = ZoneMinutes(spark, str(tmp_path), make_df(spark, "zones", [("A", 0, N_BEDS)]))
    with stage_figures(spark) as stages:
        job.handle(make_readings_df(spark), 0)
    assert (
        rows_of(job.read(), "zone_name", "n", "avg_hr")
        == [("A", N_BEDS, 80)] * N_MINUTES
    )
    assert N_MINUTES <= count_shuffled_rows(stages) < N_READINGS / 4


def test_first_live_alerts_batch_does_not_read_pane_state(spark, tmp_path, monkeypatch):
    job = LiveAlerts(spark, str(tmp_path))
    first_batch_df = make_readings_df(spark)
    monkeypatch.setattr(
        job.panes, "read", lambda *_: pytest.fail("the panes were read back")
    )
    job.handle(first_batch_df, 0)

    restarted_job = LiveAlerts(spark, str(tmp_path))
    monkeypatch.setattr(lookups, "MAX_BROADCAST_BYTES", -1)
    for batch_id, batch_df in enumerate(
        [first_batch_df, make_readings_df(spark, -N_MINUTES)]
    ):
        restarted_job.handle(batch_df, batch_id)
    assert (
        rows_of(restarted_job.board(at(60 * N_MINUTES)), "n")
        == [(2 * N_MINUTES + 1,)] * N_BEDS
    )
    assert rows_of(restarted_job.alerts.read().filter("bed_number = '7'"), "n") == [
        (n + 2,) for n in range(2 * N_MINUTES)
    ]


def make_messages_df(spark: SparkSession, offsets: range) -> DataFrame:
    rows = [
        (seq, 1, "501", make_reading_payload("501", at(seq), 80), at(seq))
        for seq in offsets
    ]
    return make_df(spark, "reading_messages", rows)


def test_anti_join_runs_only_when_batch_overlaps_processed_offsets(spark, tmp_path):
    consumed = []

    class RecordingIngest(Ingest):
        def consume(self, new_messages_df: DataFrame, batch_id: int) -> None:
            consumed.append(
                (
                    new_messages_df.count(),
                    "LeftAnti"
                    in new_messages_df._jdf.queryExecution().analyzed().toString(),
                )
            )

    job = RecordingIngest(spark, str(tmp_path), {})
    for batch_id, offsets in enumerate([range(10), range(10, 20), range(17, 22)]):
        job.handle(job.prepare(make_messages_df(spark, offsets)), batch_id)
    assert consumed == [(10, False), (10, False), (2, True)]


def test_throughput_sweep_caps_warm_up_but_steps_process_full_topic(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(throughput, "WARM_UP_OFFSETS", 5)
    targets = load_targets(make_df(spark, "write_targets", TARGETS[:1]), "live")
    metrics_df = throughput.run_throughput_sweep(
        make_messages_df(spark, range(40)), targets, str(tmp_path), steps=(1,)
    )
    assert rows_of(metrics_df, "offered", "delivered") == [(40, 40)]
    assert Ingest(spark, str(tmp_path / "warm_up"), {}).counters().received == 5
