"""Jobs that load, export, back up, compact and repair the stores."""

import logging
import os
import uuid
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.functions import wire
from pulseward.functions.times import DAY, in_trailing_window
from pulseward.operators import replicas
from pulseward.operators.frames import create_literal_df, union_by_name
from pulseward.operators.messages import (
    DEAD_LETTER_SCHEMA,
    dead_letters,
    decode_messages,
    is_valid,
    extract_valid_readings,
)
from pulseward.operators.points import POINT_KEY, is_complete, get_latest_writes
from pulseward.plans.common import SNAPSHOT_TIME, get_output_folder
from pulseward.rules import BACKUP_RANGE, MASTER, SECOND_STANDBY
from pulseward.schemas import READINGS_SCHEMA
from pulseward.sinks import sql
from pulseward.sinks.files import set_aside, write_and_count_skipped
from pulseward.sinks.http import http_sender, send_lines
from pulseward.sources.tables import read_messages, read_table
from pulseward.storage import backups, retention
from pulseward.storage.daily import DailyStore, summarize_daily_contents
from pulseward.storage.folders import materialize, new_scratch_path
from pulseward.storage.keyed import KeyedTable
from pulseward.storage.points import HourlyRollup, PointStore
from pulseward.storage.replicas import ReplicaSet

log = logging.getLogger(__name__)


def _export_lines(
    readings: DataFrame,
    line: Column,
    folder: str,
    url: str | None,
    login_env: str | None,
) -> DataFrame:
    headers = {"Authorization": os.environ[login_env]} if login_env else {}

    def write_lines(df: DataFrame) -> None:
        if url is None:
            df.select(line).write.text(f"{folder}/lines")
        elif (
            delivery := send_lines(df.select(line), http_sender(url, headers))
        ).failed:
            raise ConnectionError(
                f"the store confirmed {delivery.sent} lines and not the other {delivery.failed}"
            )

    log.info(
        "readings skipped for nulls: %d",
        write_and_count_skipped(readings, ~is_complete(), write_lines),
    )
    return readings.filter(is_complete()).select("seq", line.alias("line_text"))


def _back_up_master(
    store_points: DataFrame, folder: str, as_of: datetime, days: int
) -> str:
    recent = replicas.filter_by_replica(store_points, MASTER).filter(
        in_trailing_window("ts", days * DAY, as_of)
    )
    path = backups.get_backup_path(folder, as_of)
    log.info(
        "wrote %d points to %s",
        backups.write_backup(replicas.get_current_points(recent), path),
        path,
    )
    return path


def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the append-only readings by bed and timestamp, keeping the latest write."""
    return get_latest_writes(read_table(spark, data_dir, "readings"))


def scan_points(
    spark: SparkSession,
    data_dir: str,
    *,
    measurement: str = "heart_rate",
    field: str = "heart_rate",
) -> DataFrame:
    """Flatten one series of the time-series store into plain rows."""
    return replicas.scan_points(
        read_table(spark, data_dir, "store_points"), measurement, field
    )


def write_line_protocol(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    url: str | None = None,
    login_env: str | None = None,
) -> DataFrame:
    """Export the readings in the time-series store's line protocol, to `lines` or by POST to `url`.

    `login_env` names the environment variable that holds the requests' `Authorization` header.
    """
    out = get_output_folder(spark, out_dir, "write_line_protocol")
    return _export_lines(
        read_table(spark, data_dir, "readings"),
        wire.format_point_line(),
        out,
        url,
        login_env,
    )


def write_metric_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    url: str | None = None,
    login_env: str | None = None,
    unit: str = "s",
) -> DataFrame:
    """Export the readings as metric lines with timestamps in `s` or `ms`, to `lines` or by POST to `url`.

    `login_env` names the environment variable that holds the requests' `Authorization` header.
    """
    out = get_output_folder(spark, out_dir, "write_metric_lines")
    return _export_lines(
        read_table(spark, data_dir, "readings"),
        wire.format_metric_line(unit),
        out,
        url,
        login_env,
    )


def append_sql_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    database: str | None = None,
    sensor_table: str = sql.SENSOR_DATA_LAYOUT.table,
    rate_table: str = sql.HEART_RATE_DATA_LAYOUT.table,
) -> DataFrame:
    """Append the readings to the two SQL tables, each with its own schema, and return the contents of both.

    `database` is a JDBC URL or a Spark catalog database, by default a new one. Rows whose bed ID exceeds
    the column length are appended to `set_aside`.
    """
    out = get_output_folder(spark, out_dir, "append_sql_tables")
    layouts = {
        sensor_table: sql.SENSOR_DATA_LAYOUT,
        rate_table: sql.HEART_RATE_DATA_LAYOUT,
    }
    tables = sql.open_tables(
        spark, database or f"pulseward_{uuid.uuid4().hex}", layouts, f"{out}/tables"
    )
    readings = read_table(spark, data_dir, "readings")
    id_fits = sql.fits_bed_column()
    run_concurrently(
        spark,
        partial(
            set_aside,
            readings.filter(~id_fits),
            f"{out}/set_aside",
            "readings with too long an id",
            mode="append",
        ),
        *(partial(table.append, readings.filter(id_fits)) for table in tables.values()),
    )
    return union_by_name(
        table.read().select(F.lit(name).alias("table_name"), "*")
        for name, table in tables.items()
    )


def write_daily_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write the readings partitioned by day, and summarize the store's contents by day and bed.

    Rows with a null timestamp or bed are written to the `set_aside` table. Rerunning overwrites both outputs.
    """
    out = get_output_folder(spark, out_dir, "write_daily_store")
    readings = read_table(spark, data_dir, "readings")
    has_key = F.isnotnull("ts") & F.isnotnull("bed_number")
    store = DailyStore(spark, f"{out}/store")
    rejects = KeyedTable(spark, f"{out}/set_aside", READINGS_SCHEMA, ["seq"])
    run_concurrently(
        spark,
        partial(store.replace_days, readings.filter(has_key)),
        partial(rejects.replace, readings.filter(~has_key)),
    )
    return summarize_daily_contents(store.read())


def store_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    days: int = BACKUP_RANGE.days,
) -> DataFrame:
    """Compact the daily `store`, loading it first if it is empty, and move rows older than `days` to `archive`.

    Nothing is deleted. The `obsolete` table lists the superseded folders so they can be purged.
    """
    out = get_output_folder(spark, out_dir, "store_retention")
    store = DailyStore(spark, f"{out}/store")
    if not store.days():
        store.replace_days(
            read_table(spark, data_dir, "readings").filter(F.isnotnull("ts"))
        )
    archive = retention.open_reading_archive(spark, f"{out}/archive")
    summary = materialize(retention.apply_retention(store, archive, as_of - days * DAY))
    obsolete = KeyedTable(spark, f"{out}/obsolete", "folder string", ["folder"])
    obsolete.replace(
        create_literal_df(
            spark, obsolete.schema, zip(store.superseded() + archive.superseded())
        )
    )
    return summary


def upsert_reading_store(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Upsert the topic's readings into the point store by bed and timestamp, keeping the latest write."""
    out = get_output_folder(spark, out_dir, "upsert_reading_store")
    store = PointStore(spark, f"{out}/points")
    rejects = KeyedTable(spark, f"{out}/dead_letters", DEAD_LETTER_SCHEMA, ["seq"])
    decoded, _ = run_concurrently(
        spark,
        partial(
            materialize, decode_messages(read_messages(spark, data_dir).drop("msg_key"))
        ),
        partial(store.start_from, read_table(spark, data_dir, "readings")),
    )
    run_concurrently(
        spark,
        partial(store.merge, decoded.filter(is_valid())),
        partial(rejects.upsert, dead_letters(decoded).distinct()),
    )
    return store.read()


def hourly_rollup_refresh(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Refresh the hourly per-bed rollup with the topic's readings, initializing it first if it is new."""
    rollup = HourlyRollup(
        spark, get_output_folder(spark, out_dir, "hourly_rollup_refresh")
    )
    readings = read_table(spark, data_dir, "readings")
    incoming = extract_valid_readings(read_messages(spark, data_dir))
    incoming, _ = run_concurrently(
        spark, partial(materialize, incoming), partial(rollup.start_from, readings)
    )
    rollup.refresh(incoming)
    return rollup.table.read()


def export_readings_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    days: int = BACKUP_RANGE.days,
) -> DataFrame:
    """Export the master replica's last `days` days to a CSV backup named after `as_of`, and return its contents."""
    out = get_output_folder(spark, out_dir, "export_readings_backup")
    path = _back_up_master(
        read_table(spark, data_dir, "store_points"), out, as_of, days
    )
    return backups.read_backup(spark, path).drop("ts")


def restore_from_backup(
    spark: SparkSession,
    data_dir: str,
    *,
    out_dir: str | None = None,
    as_of: datetime = SNAPSHOT_TIME,
    backup: str | None = None,
    replica: str = SECOND_STANDBY,
) -> DataFrame:
    """Restore a lagging replica from a CSV `backup`, by default a new backup of the master."""
    out = get_output_folder(spark, out_dir, "restore_from_backup")
    store_points = read_table(spark, data_dir, "store_points")
    backup = backup or _back_up_master(
        store_points, new_scratch_path(spark, "backup"), as_of, BACKUP_RANGE.days
    )
    store = KeyedTable(
        spark,
        f"{out}/{replica}",
        f"{replicas.REPLICA_POINT_SCHEMA}, change_kind string",
        POINT_KEY,
    )
    existing = (
        replicas.get_current_points(replicas.filter_by_replica(store_points, replica))
        if store.is_new()
        else store.read()
    )
    store.replace(replicas.apply_backup(existing, backups.read_backup(spark, backup)))
    return store.read()


def replica_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every point that differs across the three replicas."""
    return replicas.find_divergent_points(read_table(spark, data_dir, "store_points"))


def replica_repair(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Reconcile the three replicas, initializing them from `store_points` if they are new."""
    replica_set = ReplicaSet(spark, get_output_folder(spark, out_dir, "replica_repair"))
    replica_set.start_from(read_table(spark, data_dir, "store_points"))
    return replica_set.repair()
