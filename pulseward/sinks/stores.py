"""Target stores for ingested readings, and the fan-out that writes each batch to them."""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Protocol
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.functions import wire
from pulseward.operators.frames import empty, union_by_name
from pulseward.operators.routing import Target
from pulseward.schemas import READINGS_SCHEMA
from pulseward.sinks.http import Sender, send_with_failure_reasons
from pulseward.sinks.sql import (
    HEART_RATE_DATA_LAYOUT,
    SENSOR_DATA_LAYOUT,
    CatalogTable,
    JdbcTable,
    TableLayout,
    fits_bed_column,
)
from pulseward.storage.folders import children, materialize
from pulseward.storage.logs import BatchLog, TextLog

log = logging.getLogger(__name__)

_TARGET_PREFIX = "target-"


class Store(Protocol):
    """A sink for batches of readings. The simplest implementation is a `BatchLog` of readings."""

    def append(self, readings: DataFrame, batch_id: int, /) -> object:
        """Append the readings or raise. On partial failure, return the rejected rows with a `reason` column."""


class LineFolder:
    """A folder of text lines in a store's import format."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        line: Column,
        parse: Callable[[str], list[Column]],
    ) -> None:
        self.lines = TextLog(spark, root)
        self._line, self._parse = line, parse

    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Append the batch unless it has already been written."""
        self.lines.append(readings.select(self._line), batch_id)

    def read(self) -> DataFrame:
        """Parse the stored lines into readings, at the format's precision."""
        return self.lines.read().select(*self._parse("value"))


class TableFolder:
    """A folder of Parquet files with the schema of a SQL store's table."""

    def __init__(self, spark: SparkSession, root: str, layout: TableLayout) -> None:
        schema = layout.from_readings(empty(spark, READINGS_SCHEMA)).schema.toDDL()
        self.rows = BatchLog(spark, f"{root}/{layout.table}", schema)
        self._layout = layout

    def append(self, readings: DataFrame, batch_id: int) -> None:
        """Append the batch unless it has already been written."""
        self.rows.append(self._layout.from_readings(readings), batch_id)

    def read(self) -> DataFrame:
        """Return the stored readings."""
        return self._layout.to_readings(self.rows.read())


@dataclass(frozen=True)
class SqlStore:
    """A store backed by a SQL table. The table has no primary key, so redelivering a batch inserts duplicates."""

    table: CatalogTable | JdbcTable

    def append(self, readings: DataFrame, _batch_id: int) -> DataFrame:
        """Insert valid readings and return those whose bed id is too long, as they would abort the insert."""
        self.table.append(readings.filter(fits_bed_column()))
        return readings.filter(~fits_bed_column()).withColumn(
            "reason", F.lit("bed id too long")
        )


@dataclass(frozen=True)
class HttpStore:
    """A remote time-series or metrics store that receives each reading as one `line` over HTTP."""

    line: Column
    send: Sender

    def append(self, readings: DataFrame, _batch_id: int) -> DataFrame:
        """Send the readings and return those that the store did not acknowledge."""
        return materialize(
            send_with_failure_reasons(readings, self.line, self.send).filter(
                F.isnotnull("reason")
            )
        )


@dataclass(frozen=True)
class FilteredStore:
    """A store wrapper that forwards only readings matching the `chosen` predicate."""

    store: Store
    chosen: Column

    def append(self, readings: DataFrame, batch_id: int) -> object:
        """Forward the matching readings. Filtered-out rows do not count as rejected."""
        return self.store.append(readings.filter(self.chosen), batch_id)


@dataclass(frozen=True)
class ProbeGatedStore:
    """A folder store that rejects readings whose `down_targets` array contains its `name`."""

    store: BatchLog
    name: str

    def append(self, readings: DataFrame, batch_id: int) -> DataFrame:
        """Append the readings that arrived while the store was up, and return the rest as rejected."""
        is_down = F.array_contains("down_targets", self.name)
        self.store.append(readings.filter(~is_down), batch_id)
        return readings.filter(is_down).withColumn("reason", F.lit("store down"))


def _folder(root: str, target: Target) -> str:
    return f"{root}/{_TARGET_PREFIX}{quote(target.target_name, safe='')}"


def build_mirror_folders(
    spark: SparkSession, root: str, targets: Sequence[Target]
) -> dict[str, BatchLog]:
    """Return a folder store for each target that holds an exact copy of the readings, including `seq`."""
    return {
        target.target_name: BatchLog(spark, _folder(root, target), READINGS_SCHEMA)
        for target in targets
    }


def discover_mirrors(spark: SparkSession, root: str) -> dict[str, BatchLog]:
    """Return the mirror folders that exist under `root` (see `build_mirror_folders`)."""
    names = children(spark, root)
    return {
        unquote(name.removeprefix(_TARGET_PREFIX)): BatchLog(
            spark, f"{root}/{name}", READINGS_SCHEMA
        )
        for name in names
    }


def build_native_folders(
    spark: SparkSession, root: str, targets: Sequence[Target]
) -> dict[str, LineFolder | TableFolder]:
    """Return a folder store for each target of a supported kind, in that kind's native format."""
    factories = {
        "influxdb": partial(
            LineFolder,
            line=wire.format_point_line(escape_backslash=True),
            parse=wire.parse_point_line,
        ),
        "victoriametrics": partial(
            LineFolder, line=wire.format_metric_line(), parse=wire.parse_metric_line
        ),
        "timescaledb": partial(TableFolder, layout=SENSOR_DATA_LAYOUT),
        "baseline": partial(TableFolder, layout=HEART_RATE_DATA_LAYOUT),
    }
    supported_targets = (
        target for target in targets if target.target_kind in factories
    )
    return {
        target.target_name: factories[target.target_kind](spark, _folder(root, target))
        for target in supported_targets
    }


def read_all_targets(
    spark: SparkSession,
    folders: Mapping[str, BatchLog | LineFolder | TableFolder],
    **options,
) -> DataFrame:
    """Union the readings of all folders, adding `target_name`. `seq` is null for formats that do not store it.

    `options` are forwarded to each folder's `read`.
    """
    target_dfs = (
        folder.read(**options).withColumn("target_name", F.lit(name))
        for name, folder in folders.items()
    )
    return union_by_name(
        [empty(spark, f"target_name string, {READINGS_SCHEMA}"), *target_dfs]
    )


def summarize_target_contents(stored_df: DataFrame) -> DataFrame:
    """Aggregate the output of `read_all_targets` by target and bed, into metrics comparable across formats."""
    return stored_df.groupBy("target_name", "bed_number").agg(
        F.count("*").alias("n"),
        F.sum("heart_rate").alias("rate_sum"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


@dataclass(frozen=True)
class WriteOutcome:
    """One `failed` row per reading and `target_name`, with its `reason`, and the `errors` raised by each store."""

    failed: DataFrame
    errors: dict[str, Exception]


def fan_out(
    readings: DataFrame, stores: Mapping[str, Store], batch_id: int
) -> WriteOutcome:
    """Write a batch to all stores concurrently, without retries. If a store raises, all rows sent to it fail."""
    errors: dict[str, Exception] = {}
    empty_failures_df = readings.limit(0).withColumns(
        {"reason": F.lit(""), "target_name": F.lit("")}
    )

    def write_to_store(name: str) -> DataFrame:
        try:
            rejected = stores[name].append(readings, batch_id)
        except Exception as error:
            # Log only the exception type: the message may contain a URL with credentials.
            log.warning(
                "batch %d was not written to %s: %s",
                batch_id,
                name,
                type(error).__name__,
            )
            sent_df = (
                readings.filter(stores[name].chosen)
                if isinstance(stores[name], FilteredStore)
                else readings
            )
            errors[name], rejected = error, sent_df.withColumn(
                "reason", F.lit(type(error).__name__)
            )
        return (
            rejected.withColumn("target_name", F.lit(name))
            if isinstance(rejected, DataFrame)
            else empty_failures_df
        )

    failure_dfs = run_concurrently(
        readings.sparkSession, *(partial(write_to_store, name) for name in stores)
    )
    return WriteOutcome(union_by_name([empty_failures_df, *failure_dfs]), errors)
