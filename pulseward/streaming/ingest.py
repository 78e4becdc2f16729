"""Consumers of the readings topic, which validate each message and deliver it to every store."""

import logging
import uuid
from collections import defaultdict
from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseward.concurrency import run_concurrently
from pulseward.functions.times import DAY, MINUTE, floor_time, format_compact_timestamp
from pulseward.functions.wire import format_audit_line
from pulseward.operators import routing
from pulseward.operators.failover import with_lock_holder
from pulseward.operators.frames import cached, union_by_name
from pulseward.operators.lookups import join_dimension
from pulseward.operators.messages import (
    DEAD_LETTER_SCHEMA,
    dead_letters,
    decode_messages,
    is_valid,
)
from pulseward.operators.ordered import with_preceding_aggregates
from pulseward.operators.run_logs import WRITE_LOG, build_run_file_name
from pulseward.rules import DEFAULT_ACTIVE_DB, MASTER, STANDBYS
from pulseward.sinks.files import write_and_count
from pulseward.sinks.remote import REMOTE_KINDS, StoreFactory
from pulseward.sinks.stores import (
    WriteOutcome,
    ProbeGatedStore,
    FilteredStore,
    Store,
    fan_out,
    read_all_targets,
)
from pulseward.storage.backlog import Backlog
from pulseward.storage.folders import children, materialize
from pulseward.storage.keyed import DayPartitionedTable, KeyedTable
from pulseward.storage.logs import BatchLog, TextLog
from pulseward.streaming.job import TopicJob

log = logging.getLogger(__name__)

DEFAULT_RATE = 100

PUBLISHED_COUNTERS = ("received", "processed", "failed")
_COUNTERS_SCHEMA = "received bigint, processed bigint, invalid bigint, failed_writes bigint, failed bigint"
_METRIC_LINE_FORMAT = 'ingest_%s_total{cluster="%d"} %d'
_CONSUMED_SCHEMA = "seq bigint, cluster_id bigint, consumer_id string, bed_number string, ts timestamp, heart_rate int"


class AllStoresFailed(RuntimeError):
    """Every store failed to write a batch. The job stops without committing it, so a restart replays the batch."""


def build_audit_log_name(
    rate: int = DEFAULT_RATE,
    active_db: str = DEFAULT_ACTIVE_DB,
    started: datetime | None = None,
) -> str:
    """Build the audit log name, which the throughput report uses to identify the run."""
    return build_run_file_name(
        WRITE_LOG,
        rate,
        active_db,
        format_compact_timestamp(started or datetime.now(UTC)),
    )


def _aggregate_counters(events: DataFrame, *keys: str) -> DataFrame:
    """Aggregate counters over decoded messages and failed writes. Only failed writes have a `target_name`."""
    received_count = F.count_if(is_valid() & F.isnull("target_name"))
    invalid_count = F.count("reject_reason")
    return events.groupBy(*keys).agg(
        received_count.alias("received"),
        received_count.alias("processed"),
        invalid_count.alias("invalid"),
        F.count("target_name").alias("failed_writes"),
        (invalid_count + F.count("target_name")).alias("failed"),
    )


class Ingest(TopicJob):
    """The master consumer. Dead-letters invalid messages, and counts failed writes and saves them to a backlog."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stores: Mapping[str, Store],
        audit_name: str | None = None,
    ) -> None:
        super().__init__(spark, root)
        self.stores = stores
        self.dead_letters = BatchLog(spark, f"{root}/dead_letters", DEAD_LETTER_SCHEMA)
        self.backlog = Backlog(spark, root)
        self._totals = KeyedTable(
            spark,
            f"{root}/totals",
            f"cluster_id bigint, {_COUNTERS_SCHEMA}",
            ["cluster_id"],
        )
        self._audit_name = audit_name or build_audit_log_name()

    def audit_log(self, consumer: str = MASTER) -> TextLog:
        """Return a consumer's audit log. A restarted job appends to its existing log."""
        folder = f"{self.root}/audit/{consumer}"
        name = min(children(self.spark, folder), default=self._audit_name)
        return TextLog(self.spark, f"{folder}/{name}", merge=False)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream).drop("msg_key")

    def _deliver(self, readings: DataFrame, batch_id: int) -> WriteOutcome:
        """Write readings to all stores and audit-log each one once, whether or not the writes succeed."""
        write_audit_log = partial(
            self.audit_log().append,
            readings.select(format_audit_line("received_at")),
            batch_id,
        )
        return run_concurrently(
            self.spark,
            partial(fan_out, readings, self.stores, batch_id),
            write_audit_log,
        )[0]

    def _count(self, events: DataFrame, batch_id: int) -> None:
        self._totals.accumulate(_aggregate_counters(events, "cluster_id"), batch_id)

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        outcome, _ = run_concurrently(
            self.spark,
            partial(self._deliver, messages.filter(is_valid()), batch_id),
            partial(self.dead_letters.append, dead_letters(messages), batch_id),
        )
        if self.stores and len(outcome.errors) == len(self.stores):
            raise AllStoresFailed(f"batch {batch_id} reached no store") from next(
                iter(outcome.errors.values())
            )
        if not outcome.failed.isEmpty():
            self.backlog.failed.append(outcome.failed, batch_id)
        self._count(union_by_name([messages, outcome.failed]), batch_id)
        if log.isEnabledFor(logging.INFO):
            log.info("totals after batch %d: %s", batch_id, self.counters().asDict())

    def account(self, stored_readings: DataFrame) -> DataFrame:
        """Return each consumed message with its `outcome`: `stored` if in `stored_readings`, or `rejected`."""
        rejected = self.dead_letters.read().select(
            "seq", F.lit("rejected").alias("outcome")
        )
        return union_by_name(
            [rejected, stored_readings.withColumn("outcome", F.lit("stored"))]
        )

    def totals(self) -> DataFrame:
        """Return each cluster's cumulative counters across all batches and restarts.

        Valid messages count as both `received` and `processed`. `failed` is the sum of `invalid` and `failed_writes`.
        """
        return self._totals.read()

    def counters(self) -> Row:
        """Return `totals` summed across all clusters."""
        return (
            self.totals()
            .agg(
                *(F.zeroifnull(F.sum(name)).alias(name) for name in self._totals.values)
            )
            .first()
        )


class MonitoredIngest(Ingest):
    """A master consumer that derives store availability from port probes and publishes metrics after each batch."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stores: Mapping[str, BatchLog],
        probes: DataFrame,
    ) -> None:
        super().__init__(
            spark,
            root,
            {name: ProbeGatedStore(store, name) for name, store in stores.items()},
        )
        keys = ["cluster_id", "minute_start"]
        schema = f"cluster_id bigint, minute_start timestamp, {_COUNTERS_SCHEMA}"
        self._minutes = DayPartitionedTable(
            spark, f"{root}/minutes", schema, keys, "minute_start"
        )
        self.metrics = TextLog(spark, f"{root}/metrics", merge=False)
        self._probes = probes

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        with cached(
            routing.with_down_targets(messages, self._probes, list(self.stores))
        ) as (probed_messages, _):
            super().consume(probed_messages, batch_id)

    def _count(self, events: DataFrame, batch_id: int) -> None:
        minute_counters = _aggregate_counters(
            events.withColumn("minute_start", floor_time("received_at", MINUTE)),
            *self._minutes.keys,
        )
        update_totals = partial(super()._count, events, batch_id)
        run_concurrently(
            self.spark,
            update_totals,
            partial(self._minutes.accumulate, minute_counters, batch_id),
        )
        metric_lines = (
            F.format_string(_METRIC_LINE_FORMAT, F.lit(name), "cluster_id", name)
            for name in PUBLISHED_COUNTERS
        )
        self.metrics.append(
            self.totals().select(F.explode(F.array(*metric_lines))), batch_id
        )

    def history(self) -> DataFrame:
        """Return each cluster's running totals at the end of every minute that has a message.

        Only per-minute counts are stored, so a late message updates one row and is reflected in all later totals.
        """
        preceding_sums = {
            f"{name}_before": (F.sum, name) for name in PUBLISHED_COUNTERS
        }
        minutes = with_preceding_aggregates(
            self._minutes.read(),
            ["cluster_id"],
            ["minute_start"],
            slice_by=floor_time("minute_start", DAY),
            **preceding_sums,
        )
        running_totals = (
            (F.col(name) + F.zeroifnull(f"{name}_before")).alias(name)
            for name in PUBLISHED_COUNTERS
        )
        return minutes.select(*self._minutes.keys, *running_totals)


class RoutedIngest(Ingest):
    """A master consumer that routes each cluster's readings to its profile's remote stores, named `<kind>/<target>`.

    Readings from misconfigured or unknown clusters are not delivered. Misconfigured clusters are listed in `errors`.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        store_factory: StoreFactory,
        clusters: DataFrame,
        write_targets: DataFrame,
    ) -> None:
        profiles_by_target = defaultdict(list)
        for target in routing.load_targets(write_targets):
            if target.target_kind in REMOTE_KINDS:
                profiles_by_target[target.target_name, target.target_kind].append(
                    target.profile_name
                )
        stores = {
            f"{kind}/{name}": FilteredStore(
                store_factory.store(spark, name, kind),
                F.col("profile_name").isin(profile_names),
            )
            for (name, kind), profile_names in profiles_by_target.items()
        }
        super().__init__(spark, root, stores)
        # Every write needs the routes. Materialize them under `root`, since the job may outlive a scratch directory.
        self._routes = materialize(
            routing.build_cluster_routes(clusters, write_targets),
            f"{root}/routes/{uuid.uuid4().hex}",
        )
        schema = (
            "cluster_id bigint, profile_name string, active_db string, error string"
        )
        self.errors = KeyedTable(spark, f"{root}/errors", schema, ["cluster_id"])

    def start(
        self, stream: DataFrame, trigger_interval: timedelta | None = None
    ) -> StreamingQuery:
        if rejected_count := write_and_count(
            routing.get_rejected_clusters(self._routes), self.errors.replace
        ):
            log.error(
                "wrongly configured clusters: %d, listed in %s",
                rejected_count,
                self.errors.root,
            )
        return super().start(stream, trigger_interval)

    def _deliver(self, readings: DataFrame, batch_id: int) -> WriteOutcome:
        accepted_routes = self._routes.filter("accepted").select(
            "cluster_id", "profile_name"
        )
        return super()._deliver(
            join_dimension(
                readings, accepted_routes, ["cluster_id"], salt="seq", reread=True
            ),
            batch_id,
        )


class StandbyIngest(Ingest):
    """The standby consumers. A standby consumes a message only if it held the cluster's lock at arrival time."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        stores: Mapping[str, Store],
        locks: DataFrame,
        audit_name: str | None = None,
    ) -> None:
        super().__init__(spark, root, stores, audit_name)
        self.consumed = BatchLog(spark, f"{root}/consumed", _CONSUMED_SCHEMA)
        self._locks = locks

    def consume(self, messages: DataFrame, batch_id: int) -> None:
        assigned_messages = with_lock_holder(
            messages, self._locks, "received_at"
        ).withColumnRenamed("holder", "consumer_id")
        with cached(assigned_messages.filter(F.col("consumer_id").isin(*STANDBYS))) as (
            standby_messages,
            count,
        ):
            if count:
                super().consume(standby_messages, batch_id)

    def _deliver(self, readings: DataFrame, batch_id: int) -> WriteOutcome:
        """Write readings to all stores and audit-log each one once per successful write."""
        outcome = fan_out(readings, self.stores, batch_id)
        attempts = readings.join(
            outcome.failed.groupBy("seq").agg(F.count("*").alias("n_failed")),
            "seq",
            "left",
        )
        success_count = (len(self.stores) - F.zeroifnull("n_failed")).cast("int")
        audit_lines = F.explode(
            F.array_repeat(format_audit_line("received_at"), success_count)
        )

        def write_audit_log(standby: str) -> None:
            standby_attempts = attempts.filter(F.col("consumer_id") == standby)
            self.audit_log(standby).append(
                standby_attempts.select(audit_lines), batch_id
            )

        audit_tasks = [
            partial(write_audit_log, standby)
            for standby in STANDBYS
            if len(outcome.errors) < len(self.stores)
        ]
        run_concurrently(
            self.spark, partial(self.consumed.append, readings, batch_id), *audit_tasks
        )
        return outcome


def _folders(mirrors: Mapping[str, BatchLog]) -> set[str]:
    return {folder for mirror in mirrors.values() for folder in mirror.folders()}


def _read_mirrors_with_flag(
    spark: SparkSession,
    mirrors: Mapping[str, BatchLog],
    flag_col: str,
    folders: set[str],
) -> DataFrame:
    """Read all mirrors, adding a boolean `flag_col` that is true for rows from `folders`."""
    flagged, unflagged = (
        read_all_targets(spark, mirrors, only=subset)
        for subset in (folders, _folders(mirrors) - folders)
    )
    return union_by_name(
        [
            flagged.withColumn(flag_col, F.lit(True)),
            unflagged.withColumn(flag_col, F.lit(False)),
        ]
    )


def redeliver_to_mirrors(
    backlog: Backlog, mirrors: Mapping[str, BatchLog]
) -> DataFrame:
    """Replay the backlog and return the mirrors' resulting contents, with a `redelivered` flag on each row."""
    spark = backlog.spark
    existing_folders = _folders(mirrors)
    is_cleared = backlog.redeliver(mirrors)

    # Redelivery only adds folders, so a single scan can compare the stores both before and after it.
    replica_counts = (
        _read_mirrors_with_flag(spark, mirrors, "was_held", existing_folders)
        .groupBy("seq")
        .agg(F.count_if("was_held").alias("before"), F.count("*").alias("now"))
    )
    mismatches_before, mismatches_after = replica_counts.agg(
        *(F.count_if(~F.col(name).isin(0, len(mirrors))) for name in ("before", "now"))
    ).first()
    log.info(
        "the stores differed in %d readings before the redelivery, and differ in %d now",
        mismatches_before,
        mismatches_after,
    )

    # If every store has each offset exactly once, the failed writes are exactly the rows written outside the stream.
    if is_cleared and not mismatches_after:
        redelivered_folders = {
            folder for mirror in mirrors.values() for folder in mirror.outside_folders()
        }
        return _read_mirrors_with_flag(
            spark, mirrors, "redelivered", redelivered_folders
        )
    stored_readings = read_all_targets(spark, mirrors)
    failed_writes = backlog.failed.read().select("target_name", "seq", "reason")
    redelivered = F.isnotnull("reason").alias("redelivered")
    return stored_readings.join(failed_writes, ["target_name", "seq"], "left").select(
        *stored_readings.columns, redelivered
    )
