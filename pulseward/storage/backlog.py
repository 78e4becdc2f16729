"""Tracks failed writes and redelivers them to their targets."""

import logging
from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.concurrency import run_concurrently
from pulseward.schemas import READING_COLUMNS, READINGS_SCHEMA
from pulseward.sinks.stores import Store, fan_out
from pulseward.storage.folders import read_folders, write_once
from pulseward.storage.keyed import KeyedTable
from pulseward.storage.logs import BatchLog

log = logging.getLogger(__name__)


class Backlog:
    """Tracks the readings that failed to reach each target, and which of them have been redelivered."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root
        self.failed = BatchLog(
            spark,
            f"{root}/failed_writes",
            f"target_name string, reason string, {READINGS_SCHEMA}",
        )

    def _folder(self, target: str) -> str:
        return f"{self.root}/redeliveries/target-{quote(target, safe='')}"

    def _delivered(self, target: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self._folder(target)}/delivered", "seq bigint", ["seq"]
        )

    def owed_to(self, target: str) -> DataFrame:
        """Return the readings still pending redelivery to a target."""
        failed_df = (
            self.failed.read()
            .filter(F.col("target_name") == target)
            .select(*READING_COLUMNS)
        )
        return failed_df.join(self._delivered(target).read(), "seq", "left_anti")

    def _redeliver_to(self, target: str, store: Store) -> bool:
        """Redeliver pending readings, staging each batch first so that a retry sends the same rows and batch id."""
        delivered = self._delivered(target)
        while not (pending_df := self.owed_to(target)).isEmpty():
            next_version = delivered.version() + 1
            batch_dir = f"{self._folder(target)}/parcels/{next_version:010d}"
            is_new = write_once(self.spark, batch_dir, pending_df.write.parquet)
            batch_df = read_folders(self.spark, [batch_dir], READINGS_SCHEMA)
            outcome = fan_out(batch_df, {target: store}, batch_id=-1 - next_version)
            if outcome.errors:
                return False
            delivered.upsert(
                batch_df.join(outcome.failed, "seq", "left_anti"), next_version
            )
            if not outcome.failed.isEmpty():
                log.warning(
                    "%s refused some readings again, which stay in its backlog", target
                )
                return False
            # Only a batch staged by an earlier attempt can be missing some of the pending readings.
            if is_new:
                break
        return True

    def redeliver(self, stores: Mapping[str, Store]) -> bool:
        """Redeliver pending readings to each store. A failing store keeps its backlog and does not block the others.

        Delivery to a folder store is exactly-once, even across interruptions and reruns.
        Returns whether every store accepted all of its pending readings.
        """
        return all(
            run_concurrently(
                self.spark,
                *(partial(self._redeliver_to, *item) for item in stores.items()),
            )
        )
