"""A table of additive measures that accepts increments without reading existing rows."""

from collections.abc import Collection, Sequence
from datetime import date
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.operators.frames import union_by_name
from pulseward.storage.folders import read_folders
from pulseward.storage.keyed import DayPartitionedTable


class _AdditiveTable(DayPartitionedTable):
    """Unions changes with the snapshot instead of replacing its rows, and sums them by key during compaction."""

    def _overlaid(
        self, snapshot: DataFrame, folders_by_change: list[list[str]]
    ) -> DataFrame:
        return union_by_name(
            [
                snapshot,
                read_folders(self.spark, list(chain(*folders_by_change)), self.schema),
            ]
        )

    def _write_snapshot(
        self, rows: DataFrame, version: int, days: Collection[date] | None = None
    ) -> None:
        totals = rows.groupBy(*self.keys).agg(
            *(F.sum(name).alias(name) for name in self.values)
        )
        super()._write_snapshot(totals, version, days)


class SummedTable:
    """Additive `bigint` measures, partitioned by the day of the `time` key column and sorted by key.

    A key may have several rows, which the reader must sum as part of its own aggregation. As a result,
    neither adding nor reading requires a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ) -> None:
        self._ledger = _AdditiveTable(spark, root, schema, keys, time)

    def is_new(self) -> bool:
        """Return True if nothing has been added yet."""
        return self._ledger.is_new()

    def add(self, increments: DataFrame, version: int) -> None:
        """Append a batch of increments, unless `version` has already been committed."""
        self._ledger.upsert(increments, version)

    def read(self, days: Collection[date] | None = None) -> DataFrame:
        """Return the partial sums for `days` (all by default), scanning only those partitions."""
        return self._ledger.read(days)

    def superseded(self) -> list[str]:
        """Return the obsolete folders, which the caller may delete once in-flight reads have finished."""
        return self._ledger.superseded()
