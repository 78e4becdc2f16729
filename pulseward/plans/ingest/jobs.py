"""Jobs that ingest readings from bedside device files to the topic, and from the topic to the stores.

A `topic` is `kafka://<servers>/<name>` or a directory. Consumer jobs default to the `reading_messages` table.
They process the backlog and stop, or run continuously if `follow_every_s` is set.
"""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.functions.times import iso_millis
from pulseward.functions.wire import format_audit_line, parse_payload_suffix
from pulseward.operators import devices, routing
from pulseward.operators.frames import union_by_name
from pulseward.operators.messages import (
    compute_arrival_lag,
    decode_messages,
    encode_messages,
    is_valid,
    summarize_rejects,
    extract_valid_readings,
)
from pulseward.operators.points import is_complete
from pulseward.plans.common import SNAPSHOT_TIME, read_message_stream, get_output_folder
from pulseward.rules import DEFAULT_PROFILE
from pulseward.schemas import READING_COLUMNS
from pulseward.sinks.files import set_aside, filter_with_skip_count, write_csv
from pulseward.sinks.stores import (
    ProbeGatedStore,
    fan_out,
    summarize_target_contents,
    build_mirror_folders,
    build_native_folders,
    read_all_targets,
)
from pulseward.sources.tables import read_messages, read_table
from pulseward.sources.text_files import list_files, read_lines
from pulseward.sources.topics import open_topic
from pulseward.storage.backlog import Backlog
from pulseward.storage.folders import materialize
from pulseward.storage.logs import BatchLog
from pulseward.streaming import throughput
from pulseward.streaming.ingest import (
    DEFAULT_RATE,
    Ingest,
    MonitoredIngest,
    StandbyIngest,
    build_audit_log_name,
    redeliver_to_mirrors,
)
from pulseward.streaming.job import StreamJob
from pulseward.streaming.readings import (
    ReadingDeduplicator,
    LatestReadings,
    PointIngest,
    SubscriptionTracker,
)
from pulseward.streaming.replay import replay

log = logging.getLogger(__name__)

TEST_PROFILE = "test"


def _read_device_lines(
    spark: SparkSession, data_dir: str, folder: str | None, prefix: str
) -> DataFrame:
    if folder:
        return read_lines(spark, folder, strict=True)
    return read_table(spark, data_dir, "device_lines").filter(
        F.col("file_path").startswith(prefix)
    )


def _read_targets(
    spark: SparkSession, data_dir: str, profile: str | None
) -> list[routing.Target]:
    return routing.load_targets(read_table(spark, data_dir, "write_targets"), profile)


def _build_live_mirrors(
    spark: SparkSession, data_dir: str, out: str
) -> dict[str, BatchLog]:
    return build_mirror_folders(
        spark, f"{out}/stores", _read_targets(spark, data_dir, DEFAULT_PROFILE)
    )


def _routes(spark: SparkSession, data_dir: str) -> DataFrame:
    clusters, targets = (
        read_table(spark, data_dir, name)
        for name in ("consumer_clusters", "write_targets")
    )
    return routing.build_cluster_routes(clusters, targets)


def _run_consumer(
    job: StreamJob, data_dir: str, topic: str | None, follow_every_s: int | None
) -> None:
    job.run(
        read_message_stream(job.spark, data_dir, "reading_messages", topic),
        follow_every_s,
    )


def extract_device_exports(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    dumps: str | None = None,
) -> DataFrame:
    """Extract bed number and heart rate from monitor dumps (`device_lines` or the `dumps` directory) to `rates.csv`."""
    rates = devices.extract_rates(
        _read_device_lines(spark, data_dir, dumps, "exports/")
    )
    path = f"{get_output_folder(spark, out_dir, 'extract_device_exports')}/rates.csv"
    log.info("extracted %d readings", write_csv(rates, path, devices.SHEET_COLUMNS))
    return rates


def publish_rate_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    sheets: str | None = None,
    topic: str | None = None,
    start: datetime = SNAPSHOT_TIME,
    per_minute: int = 20,
) -> DataFrame:
    """Publish each CSV sheet record (from `device_lines` or the `sheets` directory) as a message keyed by bed.

    Timestamps are assigned from `start` at `per_minute` records per minute, but all records are sent at once.
    Malformed lines are quarantined in `bad_lines`, and files with an invalid header or no records in `errors`.
    """
    out = get_output_folder(spark, out_dir, "publish_rate_sheets")
    lines = materialize(
        devices.parse_sheet_lines(
            _read_device_lines(spark, data_dir, sheets, "sheets/")
        )
    )
    bad_lines = lines.filter(F.col("status") == "bad_line").select(
        "file_path", "line_no", "line_text"
    )
    rejected_sheets = devices.find_rejected_sheets(
        union_by_name([lines, list_files(spark, sheets)]) if sheets else lines
    )
    messages = encode_messages(devices.assign_timestamps(lines, start, per_minute))
    run_concurrently(
        spark,
        partial(open_topic(topic or f"{out}/topic").publish, messages),
        partial(set_aside, bad_lines, f"{out}/bad_lines", "lines that are no record"),
        partial(set_aside, rejected_sheets, f"{out}/errors", "refused sheets"),
    )
    time_text = iso_millis("ts").alias("time_text")
    return messages.select(
        "file_path", "line_no", "msg_key", "bed_number", time_text, "heart_rate"
    )


def publish_readings(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
) -> DataFrame:
    """Backfill a topic by publishing the stored readings as messages keyed by bed.

    Corrections are published after the readings they correct, so they still take precedence on re-ingestion.
    """
    destination = open_topic(
        topic or f"{get_output_folder(spark, out_dir, 'publish_readings')}/topic"
    )
    readings, get_skipped_count = filter_with_skip_count(
        read_table(spark, data_dir, "readings"), ~is_complete()
    )
    published = destination.publish(encode_messages(readings), "seq")
    log.info("readings skipped for nulls: %d", get_skipped_count())
    return published.select("*", *parse_payload_suffix("payload"))


def decode_readings(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Validate all messages and write them to `decoded`, partitioned by outcome.

    The `outcome=dead_letter` partition holds the rejected messages with their payloads.
    """
    path = f"{get_output_folder(spark, out_dir, 'decode_readings')}/decoded"
    decoded = decode_messages(
        read_messages(spark, data_dir).select("seq", "payload")
    ).distinct()
    outcome = F.when(is_valid(), "reading").otherwise("dead_letter")
    decoded.withColumn("outcome", outcome).write.parquet(path, partitionBy="outcome")
    return (
        spark.read.schema(decoded.schema)
        .parquet(path)
        .select(*READING_COLUMNS, "reject_reason")
    )


def dead_letter_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each cluster's rejected messages by reason, with counts and first occurrence."""
    return summarize_rejects(read_messages(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute broker arrival lag and the number of out-of-order readings per cluster and minute."""
    return compute_arrival_lag(read_messages(spark, data_dir))


def route_targets(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Fan out each valid reading to the stores in its cluster's profile. Misconfigured clusters go to `errors`."""
    routes = _routes(spark, data_dir)
    errors_path = f"{get_output_folder(spark, out_dir, 'route_targets')}/errors"
    set_aside(
        routing.get_rejected_clusters(routes),
        errors_path,
        "wrongly configured clusters",
    )
    readings = extract_valid_readings(read_messages(spark, data_dir), "cluster_id")
    return routing.fan_out_to_targets(readings, routes).select(
        "seq",
        "target_name",
        "cluster_id",
        "target_kind",
        "write_order",
        "bed_number",
        "ts",
        "heart_rate",
    )


def fan_out_outcomes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write each reading to the live stores that probes report as up, and count successes and failures per store.

    Writes to a store that was down are recorded in `failed_writes` and are not retried.
    """
    out = get_output_folder(spark, out_dir, "fan_out_outcomes")
    stores = _build_live_mirrors(spark, data_dir, out)
    readings = extract_valid_readings(
        read_messages(spark, data_dir), "cluster_id", "received_at"
    )
    probes = read_table(spark, data_dir, "service_probes")
    attempts = materialize(routing.with_down_targets(readings, probes, list(stores)))
    outcome = fan_out(
        attempts,
        {name: ProbeGatedStore(store, name) for name, store in stores.items()},
        batch_id=0,
    )
    if outcome.errors:
        raise ExceptionGroup(
            "some stores could not be written", list(outcome.errors.values())
        )
    Backlog(spark, out).failed.append(outcome.failed, batch_id=0)
    return routing.count_write_outcomes(attempts, list(stores))


def redeliver_failed_writes(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic through store outages, redeliver the failed writes, and return the contents of all stores."""
    out = get_output_folder(spark, out_dir, "redeliver_failed_writes")
    ingest_totals_stream(spark, data_dir, out_dir=out)
    return redeliver_to_mirrors(
        Backlog(spark, out), _build_live_mirrors(spark, data_dir, out)
    )


def replay_dead_letters(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Ingest the topic into a point store, then replay dead letters whose rate is a string or a float like `80.0`."""
    job = PointIngest(spark, get_output_folder(spark, out_dir, "replay_dead_letters"))
    _run_consumer(job, data_dir, topic=None, follow_every_s=None)
    return replay(job)


def ingest_totals_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Track each cluster's received, processed and failed totals during ingestion, and return their history by minute.

    After each batch, the current totals are written to `metrics` in the metrics text format.
    """
    out = get_output_folder(spark, out_dir, "ingest_totals_stream")
    probes = read_table(spark, data_dir, "service_probes")
    job = MonitoredIngest(spark, out, _build_live_mirrors(spark, data_dir, out), probes)
    _run_consumer(job, data_dir, topic, follow_every_s)
    return job.history()


def ingest_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cluster's received, processed and failed counters, as its consumer would report them."""
    target_names = sorted(
        {target.target_name for target in _read_targets(spark, data_dir, None)}
    )
    decoded = decode_messages(read_messages(spark, data_dir))
    return routing.compute_consumer_counters(
        decoded,
        _routes(spark, data_dir),
        read_table(spark, data_dir, "service_probes"),
        target_names,
    )


def write_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    rate: int = DEFAULT_RATE,
    as_of: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Append to the `message` and `target` audit logs.

    `message` uses the master's format (one line per reading), and `target` the standby's (one per reading and store).
    """
    out = get_output_folder(spark, out_dir, "write_audit_log")
    readings = extract_valid_readings(read_messages(spark, data_dir), "received_at")
    lines = materialize(
        readings.select("seq", format_audit_line("received_at").alias("line_text"))
    )
    copies_by_format = {
        "message": 1,
        "target": len(_read_targets(spark, data_dir, DEFAULT_PROFILE)),
    }

    def append_log(log_format: str) -> None:
        repeated = lines.select(
            F.explode(F.array_repeat("line_text", copies_by_format[log_format]))
        )
        repeated.write.mode("append").text(
            f"{out}/{log_format}/{build_audit_log_name(rate, started=as_of)}"
        )

    run_concurrently(
        spark, *(partial(append_log, log_format) for log_format in copies_by_format)
    )
    return union_by_name(
        lines.select(
            F.lit(log_format).alias("log_form"),
            "*",
            F.lit(copies).cast("bigint").alias("copies"),
        )
        for log_format, copies in copies_by_format.items()
        if copies
    )


def ingest_readings_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    active_db: str | None = None,
    rate: int = DEFAULT_RATE,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Run the main consumer: validate the topic's messages and mirror each reading to the live stores.

    Also writes dead letters, an audit log and counters. An `active_db` that is not in the profile is rejected.
    """
    out = get_output_folder(spark, out_dir, "ingest_readings_stream")
    targets = _read_targets(spark, data_dir, DEFAULT_PROFILE)
    audit_name = build_audit_log_name(
        rate, routing.resolve_active_db(targets, active_db)
    )
    stores = build_mirror_folders(spark, f"{out}/stores", targets)
    _run_consumer(
        Ingest(spark, out, stores, audit_name=audit_name),
        data_dir,
        topic,
        follow_every_s,
    )
    return read_all_targets(spark, stores)


def ingest_four_stores(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    active_db: str | None = None,
    rate: int = DEFAULT_RATE,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Run the consumer's test profile: write each reading to four store types and summarize each store's contents."""
    out = get_output_folder(spark, out_dir, "ingest_four_stores")
    targets = _read_targets(spark, data_dir, TEST_PROFILE)
    audit_name = build_audit_log_name(
        rate, routing.resolve_active_db(targets, active_db)
    )
    stores = build_native_folders(spark, f"{out}/stores", targets)
    _run_consumer(
        Ingest(spark, out, stores, audit_name=audit_name),
        data_dir,
        topic,
        follow_every_s,
    )
    return summarize_target_contents(read_all_targets(spark, stores))


def standby_takeover_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Run the promoted standby consumer: mirror the readings that arrive while it holds its cluster's lock."""
    out = get_output_folder(spark, out_dir, "standby_takeover_ingest")
    job = StandbyIngest(
        spark,
        out,
        _build_live_mirrors(spark, data_dir, out),
        read_table(spark, data_dir, "lock_events"),
    )
    _run_consumer(job, data_dir, topic, follow_every_s)
    return job.consumed.read()


def subscribe_from_latest(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Subscribe each cluster from its launch time, and report consumed and skipped messages."""
    clusters = read_table(spark, data_dir, "consumer_clusters")
    job = SubscriptionTracker(
        spark, get_output_folder(spark, out_dir, "subscribe_from_latest"), clusters
    )
    _run_consumer(job, data_dir, topic, follow_every_s)
    return job.read()


def latest_reading_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Maintain a table of the latest heart rate per bed, directly from the topic."""
    job = LatestReadings(
        spark, get_output_folder(spark, out_dir, "latest_reading_stream")
    )
    _run_consumer(job, data_dir, topic, follow_every_s)
    return job.table.read()


def dedupe_readings_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    topic: str | None = None,
    follow_every_s: int | None = None,
) -> DataFrame:
    """Deduplicate readings so that each is emitted exactly once, despite producer retries and broker redelivery."""
    job = ReadingDeduplicator(
        spark, get_output_folder(spark, out_dir, "dedupe_readings_stream")
    )
    _run_consumer(job, data_dir, topic, follow_every_s)
    return job.output.read()


def ingest_throughput_sweep(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Benchmark the throughput of ingesting the whole topic into each of the four store types as batch size grows."""
    out = get_output_folder(spark, out_dir, "ingest_throughput_sweep")
    return throughput.run_throughput_sweep(
        read_messages(spark, data_dir),
        _read_targets(spark, data_dir, TEST_PROFILE),
        out,
    )
