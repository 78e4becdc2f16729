"""Storage partitioned by UTC day, where each partition can be overwritten independently."""

from collections.abc import Callable, Collection, Iterable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseward.functions import ColumnOrName
from pulseward.functions.times import utc_date
from pulseward.storage.folders import children, make_folder, read_folders, write_once

DAY_COLUMN = "day"
MAX_LISTED_DAYS = 1000


def to_partition_day(time: ColumnOrName) -> Column:
    """Return the partition day of a timestamp: its UTC date, clamped to the years 1 to 9999."""
    day, (min_day, max_day) = utc_date(time), (
        F.expr(f"DATE '{bound}'") for bound in (date.min, date.max)
    )
    return F.when(day < min_day, min_day).when(day > max_day, max_day).otherwise(day)


def collect_distinct_days(rows: DataFrame, time: ColumnOrName) -> set[date] | None:
    """Collect the distinct partition days, or return None (meaning all days) if they exceed `MAX_LISTED_DAYS`."""
    days = rows.select(to_partition_day(time)).distinct().take(MAX_LISTED_DAYS + 1)
    return {row[0] for row in days} if len(days) <= MAX_LISTED_DAYS else None


def get_earliest_day(rows: DataFrame, time: ColumnOrName) -> date:
    """Return the earliest partition day, or `date.max` if there are no timestamps, so that no day is later."""
    return rows.agg(to_partition_day(F.min(time))).first()[0] or date.max


def day_folders(spark: SparkSession, folder: str) -> dict[date, str]:
    """Map each day in a day-partitioned folder to its partition path."""
    names = children(spark, folder)
    return {
        date.fromisoformat(name.removeprefix(f"{DAY_COLUMN}=")): f"{folder}/{name}"
        for name in names
    }


def prune_day_folders(
    folders_by_day: dict[date, str], days: Collection[date] | None, since: date
) -> list[str]:
    """Return the partition folders for `days` (all if None) on or after `since`."""
    return [
        folder
        for day, folder in folders_by_day.items()
        if day >= since and (days is None or day in days)
    ]


class DayPartitionedFolders:
    """Stores each write as a folder of complete day partitions. Reads use each day's last write in name order.

    Partitions are replaced atomically, so a retried or interrupted write neither loses nor duplicates rows.
    Writes are immutable, so their partition listings are cached. A caller that already knows the write names
    can pass `list_writes` to avoid listing the root.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        time: str,
        order: Sequence[str],
        list_writes: Callable[[], list[str]] | None = None,
    ) -> None:
        self.spark = spark
        self.root = root
        self.schema = schema
        self.time = time
        self.order = order
        self.writes = list_writes or partial(children, spark, root)
        self._listed: tuple[int, dict[date, str]] = (0, {})

    def _current_folders(self) -> dict[date, str]:
        (n_listed, folders), writes = self._listed, self.writes()
        for write_name in writes[n_listed:]:
            folders = folders | day_folders(self.spark, f"{self.root}/{write_name}")
        self._listed = (len(writes), folders)
        return folders

    def current(self) -> dict[date, str]:
        """Map each stored day to the name of the write that holds its rows."""
        return {
            day: folder.split("/")[-2]
            for day, folder in self._current_folders().items()
        }

    def write(
        self, name: str, rows: DataFrame, also_clear: Iterable[date] = ()
    ) -> None:
        """Overwrite the day partitions in `rows` and clear any others in `also_clear`. Timestamps must not be null.

        Range partitioning on the day and the `order` columns keeps file sizes even when days are skewed.
        """
        sort_columns = [DAY_COLUMN, *self.order]
        partitioned_df = rows.withColumn(
            DAY_COLUMN, to_partition_day(self.time)
        ).repartitionByRange(*sort_columns)

        def write_partitions(path: str) -> None:
            partitioned_df.sortWithinPartitions(*sort_columns).write.parquet(
                path, partitionBy=DAY_COLUMN
            )
            for day in also_clear:
                make_folder(self.spark, f"{path}/{DAY_COLUMN}={day}")

        write_once(self.spark, f"{self.root}/{name}", write_partitions)

    def read(
        self, days: Collection[date] | None = None, since: date = date.min
    ) -> DataFrame:
        """Return the rows for `days` (all by default) on or after `since`, scanning only those partitions."""
        return read_folders(
            self.spark,
            prune_day_folders(self._current_folders(), days, since),
            self.schema,
        )

    def superseded(self) -> list[str]:
        """Return the obsolete folders, which the caller may delete once in-flight reads have finished."""
        all_paths = [
            path
            for name in self.writes()
            for path in day_folders(self.spark, f"{self.root}/{name}").values()
        ]
        return sorted(set(all_paths).difference(self._current_folders().values()))
