"""Tables with one row per key, where upsert cost scales with the size of the change rather than the table."""

from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import lru_cache, partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from pulseward.operators.frames import union_by_name
from pulseward.schemas import column_names
from pulseward.storage.days import (
    DAY_COLUMN,
    DayPartitionedFolders,
    day_folders,
    collect_distinct_days,
    to_partition_day,
    prune_day_folders,
)
from pulseward.storage.folders import children, exists, read_folders, write_once

COMPACT_AFTER_CHANGES = 64


class KeyedTable:
    """A merge-on-read table, stored as a snapshot plus versioned folders of subsequent changes.

    Keys must not be null. Streams pass their batch id as the `version` of a change, so replayed batches
    are ignored. Changes are grouped by the snapshot they follow, and snapshots are listed only on first
    use, so the cost of later listings does not grow with the table's history.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.keys = list(keys)
        self.columns = column_names(schema)
        self.values = [name for name in self.columns if name not in keys]
        self._known_snapshots: list[int] | None = None

    def _snapshot_folder(self, version: int) -> str:
        return f"{self.root}/snapshots/{version:010d}"

    def _changes_after(self, snapshots: list[int]) -> str:
        return f"{self.root}/changes/from-{snapshots[-1] + 1 if snapshots else 0:010d}"

    def _numbered(self, folder: str) -> dict[int, str]:
        return {int(name): f"{folder}/{name}" for name in children(self.spark, folder)}

    def _state(self) -> tuple[list[int], dict[int, str]]:
        """Return all snapshot versions and the uncompacted change folders, keyed by version."""
        snapshots = self._known_snapshots
        if snapshots is None or (
            snapshots and not exists(self.spark, self._snapshot_folder(snapshots[-1]))
        ):
            snapshots = list(self._numbered(f"{self.root}/snapshots"))
        while True:
            pending = self._numbered(self._changes_after(snapshots))
            latest_version = max([-1, *snapshots[-1:], *pending])
            # Compaction reuses the version of the last change, while `replace` uses the next version.
            candidates = (
                (latest_version, latest_version + 1)
                if pending
                else (latest_version + 1,)
            )
            new_snapshots = [
                version
                for version in candidates
                if exists(self.spark, self._snapshot_folder(version))
            ]
            if not new_snapshots:
                self._known_snapshots = snapshots or None
                return snapshots, pending
            snapshots = snapshots + new_snapshots

    def _pending(self) -> list[str]:
        return list(self._state()[1].values())

    def _overlaid(
        self, snapshot: DataFrame, folders_by_change: list[list[str]]
    ) -> DataFrame:
        if not (folders_by_change := list(filter(None, folders_by_change))):
            return snapshot
        folders = [
            folder for change_folders in folders_by_change for folder in change_folders
        ]
        changes = read_folders(
            self.spark, folders, f"{self.schema}, _removed boolean, _version bigint"
        )
        unchanged_df = snapshot.join(changes.select(*self.keys), self.keys, "left_anti")
        if len(folders_by_change) > 1:
            latest_change = F.max_by(
                F.struct(*self.values, "_removed"), "_version"
            ).alias("newest")
            changes = (
                changes.groupBy(*self.keys)
                .agg(latest_change)
                .select(*self.keys, "newest.*")
            )
        return union_by_name([unchanged_df, changes.filter("NOT _removed")]).select(
            *self.columns
        )

    def _write_snapshot(self, rows: DataFrame, version: int) -> None:
        write_once(self.spark, self._snapshot_folder(version), rows.write.parquet)

    def _change_writer(self, changes: DataFrame) -> DataFrameWriter:
        return changes.write

    def _write_changes(self, changes: DataFrame, version: int | None) -> None:
        snapshots, pending = self._state()
        latest_version = max([-1, *snapshots[-1:], *pending])
        version = latest_version + 1 if version is None else version
        if version <= latest_version:
            return
        versioned_df = changes.select(
            *self.columns, "_removed", F.lit(version).cast("bigint").alias("_version")
        )
        write_once(
            self.spark,
            f"{self._changes_after(snapshots)}/{version:010d}",
            self._change_writer(versioned_df).parquet,
        )
        if len(pending) + 1 >= COMPACT_AFTER_CHANGES:
            self.compact()

    def version(self) -> int:
        """Return the version of the latest write, or -1 if nothing has been written."""
        snapshots, pending = self._state()
        return max([-1, *snapshots[-1:], *pending])

    def is_new(self) -> bool:
        """Return True if nothing has been written yet."""
        return self.version() < 0

    def read(self) -> DataFrame:
        """Return the current rows."""
        snapshots, pending = self._state()
        snapshot = read_folders(
            self.spark,
            [self._snapshot_folder(version) for version in snapshots[-1:]],
            self.schema,
        )
        return self._overlaid(snapshot, [[folder] for folder in pending.values()])

    def read_near(self, _rows: DataFrame, /) -> DataFrame:
        """Read the data that may contain the given rows' keys. Without partitions, this is the whole table."""
        return self.read()

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the entire table with `rows`."""
        self._write_snapshot(rows.select(*self.columns), self.version() + 1)

    def upsert(self, rows: DataFrame, version: int | None = None) -> None:
        """Insert `rows`, replacing existing rows with the same key. Keys must be unique within `rows`."""
        self._write_changes(rows.withColumn("_removed", F.lit(False)), version)

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only the differences, including deletes."""

        def pack_values(rows: DataFrame, name: str) -> DataFrame:
            return rows.select(
                *self.keys,
                F.struct(F.lit(True).alias("_present"), *self.values).alias(name),
            )

        diff_df = (
            pack_values(old_df, "old")
            .join(pack_values(new_df, "new"), self.keys, "full")
            .filter("NOT old <=> new")
        )
        self._write_changes(
            diff_df.select(*self.keys, "new.*", F.isnull("new").alias("_removed")),
            version,
        )

    def accumulate(
        self, aggregates: DataFrame, version: int, **agg_funcs: Callable[[str], Column]
    ) -> None:
        """Merge a batch's partial aggregates, one row per key, into the table. Columns are summed by default."""
        if not self.is_new():
            existing_df = self.read_near(aggregates).join(
                aggregates.select(*self.keys), self.keys, "left_semi"
            )
            agg_exprs = (
                agg_funcs.get(name, F.sum)(name).alias(name) for name in self.values
            )
            aggregates = (
                union_by_name([existing_df, aggregates])
                .groupBy(*self.keys)
                .agg(*agg_exprs)
            )
        self.upsert(aggregates, version)

    def compact(self) -> None:
        """Merge pending changes into a new snapshot without changing the table's content or version."""
        if self._pending():
            self._write_snapshot(self.read(), self.version())

    def _superseded_snapshots(self) -> list[str]:
        return list(self._numbered(f"{self.root}/snapshots").values())[:-1]

    def superseded(self) -> list[str]:
        """Return the obsolete folders, which the caller may delete once in-flight reads have finished."""
        current_folder = self._changes_after(self._state()[0])
        change_folders = (
            f"{self.root}/changes/{name}"
            for name in children(self.spark, f"{self.root}/changes")
        )
        return [
            folder for folder in change_folders if folder < current_folder
        ] + self._superseded_snapshots()


class DayPartitionedTable(KeyedTable):
    """A keyed table whose snapshots and changes are partitioned by the day of `time`, one of its key columns."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        time: str,
    ) -> None:
        super().__init__(spark, root, schema, keys)
        self._time = time
        self._snapshots = DayPartitionedFolders(
            spark, f"{root}/snapshots", schema, time, keys, self._snapshot_names
        )
        self._days_of_change = lru_cache(2 * COMPACT_AFTER_CHANGES)(
            partial(day_folders, spark)
        )

    def _snapshot_names(self) -> list[str]:
        return [f"{version:010d}" for version in self._state()[0]]

    def _write_snapshot(
        self, rows: DataFrame, version: int, days: Collection[date] | None = None
    ) -> None:
        self._snapshots.write(
            f"{version:010d}",
            rows,
            also_clear=self._snapshots.current() if days is None else days,
        )

    def _change_writer(self, changes: DataFrame) -> DataFrameWriter:
        return changes.withColumn(
            DAY_COLUMN, to_partition_day(self._time)
        ).write.partitionBy(DAY_COLUMN)

    def _superseded_snapshots(self) -> list[str]:
        return self._snapshots.superseded()

    def read(
        self, days: Collection[date] | None = None, since: date = date.min
    ) -> DataFrame:
        """Return the current rows for `days` (all by default) on or after `since`, scanning only those partitions."""
        folders_by_change = [
            prune_day_folders(self._days_of_change(change), days, since)
            for change in self._pending()
        ]
        return self._overlaid(self._snapshots.read(days, since), folders_by_change)

    def read_near(self, rows: DataFrame, /) -> DataFrame:
        """Read the day partitions that may contain the given rows' keys."""
        return self.read(
            None if self.is_new() else collect_distinct_days(rows, self._time)
        )

    def compact(self) -> None:
        """Rewrite the day partitions that have pending changes without changing the table's content or version."""
        if pending := self._pending():
            days = {day for change in pending for day in self._days_of_change(change)}
            self._write_snapshot(self.read(days), self.version(), days)
