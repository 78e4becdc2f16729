"""Commands for a deployed system. They require its settings or persisted state, not just the input tables."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pulseward.plans.common import read_message_stream, get_output_folder
from pulseward.rules import REPLICAS
from pulseward.sinks.remote import StoreFactory, load_settings
from pulseward.sinks.stores import discover_mirrors
from pulseward.sources.fallback import build_bed_response
from pulseward.sources.tables import read_table
from pulseward.storage.backlog import Backlog
from pulseward.streaming.alerts import LiveAlerts, floor_to_tick
from pulseward.streaming.ingest import Ingest, RoutedIngest, redeliver_to_mirrors
from pulseward.streaming.readings import PointIngest
from pulseward.streaming.replay import replay


def deliver_to_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: str,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Deliver topic messages to each cluster's HTTP and SQL stores, as configured in the TOML file `settings`.

    Returns each cluster's totals. Rejected readings are written to `failed_writes`, and rejected clusters to `errors`.
    """
    clusters, targets = (
        read_table(spark, data_dir, name)
        for name in ("consumer_clusters", "write_targets")
    )
    out = get_output_folder(spark, out_dir, "deliver_to_stores")
    job = RoutedIngest(
        spark, out, StoreFactory(load_settings(settings)), clusters, targets
    )
    job.run(
        read_message_stream(spark, data_dir, "reading_messages", topic), follow_every_s
    )
    return job.totals()


def show_ingest_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Read per-cluster totals from an ingest job's folder, whether the job is running, idle or stopped."""
    return Ingest(spark, folder, stores={}).totals()


def show_alert_board(
    spark: SparkSession, folder: str, *, tick: datetime | None = None
) -> DataFrame:
    """Read each bed's 24-hour alert level from the live alerts folder, by default as of the latest refresh."""
    return LiveAlerts(spark, folder).board(tick or floor_to_tick(datetime.now(UTC)))


def serve_bed(
    spark: SparkSession,
    folder: str,
    *,
    bed: str | None = None,
    range_label: str | None = None,
    replicas: Sequence[str] = REPLICAS,
    as_of: datetime | None = None,
) -> DataFrame:
    """Build the dashboard response for one bed from the first readable replica under `folder`."""
    replica_paths = {name: f"{folder}/{name}" for name in replicas}
    return build_bed_response(
        spark, replica_paths, bed, range_label, as_of or datetime.now(UTC)
    )


def redeliver_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Redeliver missed readings to the mirror stores in an ingest job's folder."""
    backlog = Backlog(spark, folder)
    return redeliver_to_mirrors(backlog, discover_mirrors(spark, f"{folder}/stores"))


def replay_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Replay the dead letters in a point ingest job's folder, repairing heart rates sent as strings or as `80.0`."""
    return replay(PointIngest(spark, folder))
