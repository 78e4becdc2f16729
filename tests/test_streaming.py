"""Test that streaming jobs match the batch result with out-of-order input and after a mid-batch crash."""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from pulseward.operators.routing import load_targets
from pulseward.plans.sql import load_job_statements
from pulseward.schemas import TABLE_SCHEMAS
from pulseward.sinks.stores import build_mirror_folders, read_all_targets
from pulseward.sources.tables import read_table, stream_files
from pulseward.streaming.alerts import AlertChanges, LiveAlerts, ZoneMinutes
from pulseward.streaming.ingest import Ingest, MonitoredIngest, StandbyIngest
from pulseward.streaming.job import StreamJob
from pulseward.streaming.liveness import (
    HeartbeatSessions,
    HeartbeatMonitor,
    UncoveredMessageDetector,
)
from pulseward.streaming.readings import (
    ReadingDeduplicator,
    LatestReadings,
    SubscriptionTracker,
)
from pulseward.streaming.runs import WriteRateMonitor
from tests.comparison import assert_same_rows, run_sql
from tests.support import at, started_together

N_BATCHES = 3


class StreamingHarness:
    """Runs a job on the shuffled edge-case tables in micro-batches, injecting one crash after a batch is written."""

    def __init__(self, spark: SparkSession, data_dir: str, folder: Path) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.folder = folder
        self.root = str(folder / "job")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        arrow_table = pq.read_table(f"{self.data_dir}/{name}.parquet")
        (self.folder / name).mkdir(parents=True)
        for batch_index in range(N_BATCHES):
            pq.write_table(
                arrow_table[batch_index::N_BATCHES],
                self.folder / name / f"{batch_index}.parquet",
            )
        return stream_files(
            self.spark, str(self.folder / name), TABLE_SCHEMAS[name], files_per_batch=1
        )

    def live_stores(self) -> dict:
        return build_mirror_folders(
            self.spark,
            f"{self.root}/stores",
            load_targets(self.table("write_targets"), "live"),
        )

    def run(self, job_class: type[StreamJob], source: str | DataFrame, *job_args):
        stream_df = self.stream(source) if isinstance(source, str) else source

        class CrashingJob(job_class):
            def process(self, batch: DataFrame, batch_id: int) -> None:
                super().process(batch, batch_id)
                assert batch_id == 0, "crash"

        with pytest.raises(StreamingQueryException, match="AssertionError: crash"):
            CrashingJob(self.spark, self.root, *job_args).run(stream_df)
        restarted_job = job_class(self.spark, self.root, *job_args)
        for _ in range(2):
            restarted_job.run(stream_df)
        return restarted_job


def watched(trial: StreamingHarness) -> DataFrame:
    monitor = trial.run(
        HeartbeatMonitor, "heartbeat_messages", trial.table("consumer_clusters"), at(0)
    )
    monitor.tick(at(0))
    return monitor.events.read()


def uncovered(trial: StreamingHarness) -> DataFrame:
    combined_df = UncoveredMessageDetector.both_topics(
        trial.stream("reading_messages"), trial.stream("heartbeat_messages")
    )
    return trial.run(UncoveredMessageDetector, combined_df).uncovered.read()


def mirrored(trial: StreamingHarness) -> DataFrame:
    return read_all_targets(
        trial.spark, trial.run(Ingest, "reading_messages", trial.live_stores()).stores
    )


def taken_over(trial: StreamingHarness) -> DataFrame:
    return trial.run(
        StandbyIngest,
        "reading_messages",
        trial.live_stores(),
        trial.table("lock_events"),
    ).consumed.read()


def totalled(trial: StreamingHarness) -> DataFrame:
    return trial.run(
        MonitoredIngest,
        "reading_messages",
        trial.live_stores(),
        trial.table("service_probes"),
    ).history()


def subscribed(trial: StreamingHarness) -> DataFrame:
    return trial.run(
        SubscriptionTracker, "reading_messages", trial.table("consumer_clusters")
    ).read()


STREAM_RUNNERS: dict[str, Callable[[StreamingHarness], DataFrame]] = {
    "watch_heartbeats_stream": watched,
    "uncovered_messages_stream": uncovered,
    "ingest_readings_stream": mirrored,
    "standby_takeover_ingest": taken_over,
    "ingest_totals_stream": totalled,
    "subscribe_from_latest": subscribed,
    "live_alerts_stream": lambda trial: trial.run(LiveAlerts, "readings").alerts.read(),
    "alert_changes_stream": lambda trial: trial.run(
        AlertChanges, "readings"
    ).changes.read(),
    "zone_minute_stream": lambda trial: trial.run(
        ZoneMinutes, "readings", trial.table("zones")
    ).read(),
    "heartbeat_sessions_stream": lambda trial: trial.run(
        HeartbeatSessions, "heartbeat_messages"
    ).read(),
    "latest_reading_stream": lambda trial: trial.run(
        LatestReadings, "reading_messages"
    ).table.read(),
    "dedupe_readings_stream": lambda trial: trial.run(
        ReadingDeduplicator, "reading_messages"
    ).output.read(),
    "write_rate_stream": lambda trial: trial.run(
        WriteRateMonitor, "run_log_lines"
    ).read(),
}


@pytest.fixture(scope="module")
def results(request, spark, odd_dir, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("trials")

    def run_job(job: str) -> pa.Table:
        return STREAM_RUNNERS[job](
            StreamingHarness(spark, odd_dir, base_dir / job)
        ).toArrow()

    with started_together(request, run_job, "job") as get_result:
        yield get_result


@pytest.mark.parametrize("job", STREAM_RUNNERS)
def test_out_of_order_stream_matches_reference_sql_after_restart(results, odd_dir, job):
    assert_same_rows(results(job), run_sql(load_job_statements()[job], odd_dir))
